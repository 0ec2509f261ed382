import random

import numpy as np
from pyspark.sql import functions as F

from corpus_rows import corpus, prose
from mercato.llm import quality

LABELS = "doc_id long, quality int, toxic int"


def junk(seed: int) -> str:
    """Deliberately corrupted text, made up for the test."""
    pick = random.Random(seed)
    return "".join(pick.choice("#$%XQZ|~0189}{ ") for _ in range(600))


def test_probabilities_sum_to_one(spark):
    model = quality.train(corpus(spark, [prose(i, 80) for i in range(20)] + [None, ""]))
    short = model.short.reshape(-1, quality.SYMBOLS)
    assert np.allclose(short.sum(axis=1), 1)
    own = model.own.toPandas()
    sums = own.groupby(own.gram // quality.SYMBOLS).own.sum()
    down = model.down.toPandas().set_index("context").weight
    assert np.allclose(sums + down[sums.index], 1), "what a context does not give its own grams goes to the short orders"


def test_frequent_and_joined_grams_give_the_plain_model(spark, monkeypatch):
    """With few frequent grams most come from the sharded counts; the result stays that of a direct evaluation."""
    monkeypatch.setattr(quality, "FREQUENT", 100)
    docs = corpus(spark, [prose(i, 40) for i in range(12)] + [junk(1), None, " "])
    model = quality.train(docs.where("doc_id <= 8"))
    assert 0 < len(model.frequent) - 1 <= 100
    own = {r.gram: r.own for r in model.own.collect()}
    down = {r.context: r.weight for r in model.down.collect()}
    rows = quality.perplexities(docs, model).collect()
    found, worst = ({r.doc_id: r[c] for r in rows} for c in ("perplexity", "worst"))
    assert len(found) == 15 and all(scores[i] is None for scores in (found, worst) for i in (14, 15))
    for doc in docs.where("doc_id <= 13").collect():
        grams = quality.long_grams(doc.text).tolist()
        logs = [np.log2(own.get(g, 0) + down.get(g // quality.SYMBOLS, 1) * model.short[g % quality.SYMBOLS**3]) for g in grams]
        assert np.isclose(found[doc.doc_id], 2 ** -np.mean(logs), rtol=1e-4)
        runs = np.lib.stride_tricks.sliding_window_view(logs, quality.RUN).mean(axis=1)
        assert np.isclose(worst[doc.doc_id], 2 ** -runs.min(), rtol=1e-4)


def test_contexts_of_the_trusted_texts_are_marked(spark):
    model = quality.train(corpus(spark, [prose(i, 40) for i in range(5)]))
    marked = np.flatnonzero(np.unpackbits(model.contexts, bitorder="little"))
    assert marked.tolist() == sorted(r.context for r in model.down.collect())


def test_held_out_documents(spark):
    texts = [prose(i, 120) for i in range(80)] + [junk(i) for i in range(40)] + [None, "", "  \n"]
    docs = corpus(spark, texts)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 41)] + [(i, 1, 0) for i in range(1, 5)] + [(None, 1, 0), (90, 0, None)], LABELS)
    kept = quality.accept(docs, labels)
    assert kept.columns == [*docs.columns, "perplexity"]
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & set(range(41, 81))) >= 38, "clean held-out documents stay"
    assert not ids & set(range(81, 124)), "garbled, null and blank documents go"


def test_without_labels_only_blank_texts_go(spark):
    docs = corpus(spark, [prose(1, 20), None, junk(1)])
    none = spark.createDataFrame([], LABELS)
    assert {r.doc_id for r in quality.accept(docs, none).collect()} == {1, 3}
    assert quality.accept(docs.limit(0), none).count() == 0


def test_short_trusted_texts_do_not_loosen_the_limit_of_long_ones(spark):
    """Deliberately odd texts, made up for the test: two-word trusted ones, and long ones with a garbled part."""
    texts = [prose(i, 150) for i in range(150)] + [f"{junk(i)[:12]} {prose(i, 1)}" for i in range(60)] + [f"{prose(i, 80)} {junk(i)[:250]}" for i in range(300, 320)]
    docs = corpus(spark, texts).withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 211)], LABELS)
    ids = {r.doc_id for r in quality.accept(docs, labels).collect()}
    assert not ids & set(range(211, 231)), "partly garbled long documents go"
    assert len(ids & set(range(1, 151))) >= 147, "clean long documents stay"


def test_insults_in_normal_prose(spark):
    """The insults are made up for the test."""
    insulted = [f"{prose(i, 150)} you pathetic worthless clown {prose(i + 1, 150)}" for i in range(400, 420)]
    docs = corpus(spark, [prose(i, 300) for i in range(150)] + insulted).withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 101)] + [(i, 1, 1) for i in range(151, 161)], LABELS)
    ids = {r.doc_id for r in quality.accept(docs, labels).collect()}
    assert not ids & set(range(151, 171)), "documents with a few insults go, labelled or not"
    assert len(ids & set(range(1, 151))) >= 145, "clean documents stay"
