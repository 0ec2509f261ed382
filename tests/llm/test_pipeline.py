"""The credential in the corpus is made up for the test."""

import corpus_pipeline
from corpus_rows import SHAPE, corpus, prose


def test_every_stage_takes_effect(spark, tmp_path):
    item = prose(500, 40)
    texts = [prose(i, 120) for i in range(40)] + [prose(0, 120), f"{prose(60, 50)} {item}", "#$%~|" * 80, None, f"{prose(61, 80)} password=Zk3Tq9LmXw27"]
    docs = corpus(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(1, 41)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        seen[name] = {r.doc_id: r.text for r in kept.collect()}
    assert not {43, 44} & set(seen["quality"]) and {41, 42, 45} <= set(seen["quality"])
    assert set(seen["quality"]) - set(seen["near_duplicates"]) == {41}
    assert set(seen["near_duplicates"]) - set(seen["decontamination"]) == {42}
    assert seen["credentials"][45] == f"{prose(61, 80)} [SECRET]"
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(seen["credentials"])


def test_missing_and_repeated_ids(spark, tmp_path):
    item = prose(500, 40)
    rows = [(None, prose(1, 90)), (None, prose(2, 90)), (None, prose(2, 90)), (7, prose(3, 90)), (7, prose(3, 90)), (7, prose(4, 90)),
            (9, prose(5, 90)), (None, prose(5, 90)), (8, f"{prose(5, 90)} end"), (None, f"{prose(6, 50)} {item}"), (7, f"{prose(7, 50)} {item}")]
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in rows], SHAPE)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    single = corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path))
    assert single.columns == docs.columns
    wanted = [rows[i] for i in (0, 1, 3, 5, 8)]
    assert sorted(map(str, single.select("doc_id", "text").collect())) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in wanted + rows[9:])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, str(tmp_path))
    assert sorted(map(str, clean.select("doc_id", "text").collect())) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in wanted)
    packed = corpus_pipeline.pack_sequences(spark, corpus_pipeline.mask_credentials(spark, clean, str(tmp_path)), str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {None, 7, 8}
