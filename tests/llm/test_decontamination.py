import numpy as np

from corpus_rows import corpus, prose
from mercato.llm.decontamination import find_leaks, tile


def test_reordered_passages_are_found(spark):
    item = prose(1, 60).split()
    moved = " ".join(item[40:] + ["between"] + item[20:40] + ["again"] + item[:20])
    texts = [f"{prose(2, 500)} {' '.join(item).upper()}! {prose(3, 500)}", moved, " ".join(item[:30]), prose(4, 400), None, ""]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, "too short"), (9, None), (None, prose(4, 400))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.n_words, r.n_covered, r.n_tiles) for r in find_leaks(corpus(spark, texts), benchmark).collect()}
    assert found == {(1, 7): (60, 60, 1), (2, 7): (60, 60, 3)}


def test_tiles_take_the_longest_run_first():
    doc, item = "a b c d e f x c d e f g h".split(), "a b c d e f g h".split()
    shared = [(i, j) for i in range(len(doc) - 1) for j in range(len(item) - 1) if doc[i:i + 2] == item[j:j + 2]]
    at = np.array(shared)
    assert tile(at[:, 0], at[:, 1], 2) == (8, 2)


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, prose(1, 20))], "item_id long, text string")
    assert find_leaks(corpus(spark, ["x"]).limit(0), benchmark).count() == 0
    assert find_leaks(corpus(spark, [prose(1, 20)]), benchmark.limit(0)).count() == 0
