"""All credentials here are made up for the test."""

import hashlib
import re

from corpus_rows import SHAPE, corpus, prose
from mercato.llm import secrets

LIVE, COPIED = "Zk3Tq9LmXw27", "example-token-1"
PATTERNS = (
    ("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
TEXTS = [None, "", "no credentials", f"é😀 PassWord = '{LIVE}' and token:abc", "password=secret=token=abcdef", "AKIA" + "B7" * 8, "AKIAAKIA" + "C" * 11,
         "secret: " + "0a" * 20, "x" + "f0" * 12 + "g" + "f" * 23, f"{prose(1, 3_000)} api_key:{LIVE} {prose(2, 3_000)}", "token = token = abcdefg"]


def spans(text: str | None) -> list[tuple[int, int, int]]:
    return sorted((m.start(), rank, m.end()) for rank, (_, pattern, group, least) in enumerate(PATTERNS)
                  for m in re.finditer(pattern, text or "") if len(m[group]) >= least)


def test_spans_equal_a_plain_scan(spark):
    found = {r.doc_id: r for r in secrets.scan(corpus(spark, TEXTS)).collect()}
    assert len(found) == len(TEXTS)
    for doc_id, text in enumerate(TEXTS, 1):
        listed = ",".join(f"{PATTERNS[rank][0]}:{start}:{end}" for start, rank, end in spans(text))
        assert found[doc_id].spans == listed
        assert found[doc_id].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert (found[doc_id].n_assign, found[doc_id].n_access, found[doc_id].n_hex) == tuple(sum(s[1] == k for s in spans(text)) for k in range(3))


def test_widely_copied_examples_are_not_live(spark):
    docs = corpus(spark, [f"token={COPIED} password={LIVE}", f"password={LIVE}"], 1, None)
    for i, owner in enumerate("abc"):
        docs = docs.union(corpus(spark, [f"token={COPIED}"], 10 + i, owner))
    assert {r.doc_id: r.n_live for r in secrets.scan(docs).collect()} == {1: 1, 2: 1, 10: 0, 11: 0, 12: 0}
    masked = secrets.mask_live(docs)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts == {1: f"token={COPIED} {secrets.MASK}", 2: secrets.MASK, **{10 + i: f"token={COPIED}" for i in range(3)}}


def test_missing_and_repeated_ids_keep_their_own_credentials(spark):
    clean = "quite another text without any secret in it"
    rows = [(None, f"password={LIVE}"), (None, clean), (7, clean), (7, f"ab token:{LIVE}"), (7, None)]
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in rows], SHAPE)
    masked = [(r.doc_id, r.text) for r in secrets.mask_live(docs).collect()]
    assert sorted(masked, key=str) == sorted([(None, secrets.MASK), (None, clean), (7, clean), (7, f"ab {secrets.MASK}"), (7, None)], key=str)
    assert sorted((str(r.doc_id), r.n_assign, r.n_live) for r in secrets.scan(docs).collect()) == [
        ("7", 0, 0), ("7", 0, 0), ("7", 1, 1), ("None", 0, 0), ("None", 1, 1)]


def test_empty_table(spark):
    assert secrets.scan(corpus(spark, ["x"]).limit(0)).count() == 0
    assert secrets.mask_live(corpus(spark, [None, ""])).count() == 2
