import hashlib
from collections import Counter

import numpy as np
import pytest

from corpus_rows import corpus, prose
from mercato.llm import repeats
from mercato.llm.suffixes import suffix_array


def brute_force(texts: list[str | None], length: int) -> dict[int, tuple]:
    data = {i: (t or "").encode() for i, t in enumerate(texts, 1)}
    seen = Counter(b[i:i + length] for b in data.values() for i in range(len(b) - length + 1))
    out = {}
    for doc_id, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        out[doc_id] = (len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("key_bytes", [repeats.KEY_BYTES, 0], ids=["sorted", "counted"])
def test_removal_equals_brute_force(spark, monkeypatch, key_bytes):
    monkeypatch.setattr(repeats, "KEY_BYTES", key_bytes)
    passage = prose(7, 30)
    texts = [None, "", "short", "ab" * 90, "x" * 60, "x" * 400, "é" * 29 + "y", passage, *[f"{prose(i, 40)} {passage} {prose(i + 50, 40)}" for i in range(8)],
             prose(3, 200), prose(3, 200), f"{passage[20:]}{passage[:120]}", prose(90, 100)]
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(corpus(spark, texts), length=60).collect()}
    assert found == brute_force(texts, 60)


def test_repeated_ids_with_other_texts(spark):
    docs = corpus(spark, [prose(1, 100), prose(2, 10)])
    other = corpus(spark, [prose(3, 5), prose(1, 100)])
    found = sorted((r.n_bytes, r.n_removed) for r in repeats.remove_repeats(docs.union(other), length=60).collect())
    whole = len(prose(1, 100))
    assert found == sorted([(whole, whole), (whole, whole), (len(prose(2, 10)), 0), (len(prose(3, 5)), 0)])


def test_empty_table(spark):
    assert repeats.remove_repeats(corpus(spark, ["x"]).limit(0)).count() == 0


def test_suffix_array_orders_suffixes():
    rng = np.random.default_rng(5)
    for text in (rng.integers(1, 4, 300), np.ones(50, np.int64), np.array([1, 2] * 40), np.array([3])):
        order = suffix_array(text, len(text))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
