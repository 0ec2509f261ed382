import random
import re

import numpy as np
import xxhash
from corpus_rows import corpus, prose
from mercato.llm import fingerprints
from mercato.llm.fingerprints import close_classes, links, near_duplicates


def fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def classes(values: list[int], radius: int) -> list[int]:
    low = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a in range(len(values)):
            for b in range(a):
                if low[a] != low[b] and (values[a] ^ values[b]).bit_count() <= radius:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return low


def scattered(seed: int, groups: int, size: int) -> list[int]:
    pick, found = random.Random(seed), [0, 2**64 - 1, 2**63]
    for _ in range(groups):
        value = pick.getrandbits(64)
        for _ in range(size):
            found.append(value)
            value ^= 1 << pick.randrange(64) | 1 << pick.randrange(64) | (pick.random() < 0.2) << pick.randrange(64)
    return list(dict.fromkeys(found))


def partition(labels: list) -> set[frozenset]:
    return {frozenset(i for i, other in enumerate(labels) if other == label) for label in set(labels)}


def test_tiles_find_all_classes(monkeypatch):
    monkeypatch.setattr(fingerprints, "TILE", 16)
    for radius in (0, 1, 2, 4):
        values = scattered(radius, 12, 15)
        assert partition(close_classes(np.array(values, np.uint64), radius).tolist()) == partition(classes(values, radius))


def test_large_groups_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "GROUP", 10)
    values = scattered(7, 6, 40)
    rows = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    found = list(values)
    edges = [(r.a % 2**64, r.b % 2**64) for r in links(rows, 2).collect()]
    for _ in values:
        for a, b in edges:
            i, j = values.index(a), values.index(b)
            found[i] = found[j] = min(found[i], found[j])
    assert partition(found) == partition(classes(values, 2))


def test_documents(spark):
    texts = [None, "", " \t", "One two", "one  TWO", "one two three", "É x y z", "é x y z", "a b c d"]
    for seed in range(6):
        words = prose(seed, 900).split()
        for change in range(12):
            copy = list(words)
            copy[change * 70] = "changed"
            texts.append(" ".join(copy))
    docs = corpus(spark, texts)
    prints = [fingerprint(text) for text in texts]
    found = sorted(near_duplicates(docs).collect())
    assert [r.fingerprint for r in found] == [f"{p:016x}" for p in prints]
    assert [r.component_id for r in found] == [low + 1 for low in classes(prints, 2)]
    assert len({r.component_id for r in found}) < len(set(prints))


def test_repeated_and_missing_ids_and_empty_table(spark):
    docs = corpus(spark, [prose(1, 50), prose(2, 50)])
    nameless = docs.selectExpr("CAST(NULL AS LONG) AS doc_id", *docs.columns[1:])
    assert sorted(r.component_id for r in near_duplicates(docs.union(docs).union(nameless)).collect()) == [1, 1, 1, 2, 2, 2]
    same_id = docs.selectExpr("7L AS doc_id", *docs.columns[1:])
    assert near_duplicates(same_id).select("fingerprint").distinct().count() == 2
    assert [r.component_id for r in near_duplicates(nameless).collect()] == [None, None]
    assert near_duplicates(docs.limit(0)).count() == 0
