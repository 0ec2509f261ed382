import random
import re

from corpus_rows import WORDS, corpus, prose
from mercato.llm.similarity import near_duplicates


def altered(text: str, seed: int, changes: int) -> str:
    pick, words = random.Random(seed), text.split()
    for _ in range(changes):
        words[pick.randrange(len(words))] = pick.choice(WORDS)
    return " ".join(words)


def brute_force(texts: list[str | None], k: int, percent: int) -> dict[int, tuple[int, int]]:
    def shingles(text: str | None) -> set:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()

    sets = {i: shingles(t) for i, t in enumerate(texts, 1)}
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and low[a] != low[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return {i: (len(s), low[i]) for i, s in sets.items()}


def test_classes_equal_all_pairs(spark):
    texts = [None, "", " \t", "One two", "one  TWO", "one two three", "É x", "é x"]
    for i, words in enumerate((6, 20, 40, 110, 130, 150, 400, 2_000)):
        base = prose(i, words)
        texts += [base, base.upper(), *[altered(base, seed, 1 + seed * words // 200) for seed in range(8)]]
    for k, percent in ((4, 85), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(corpus(spark, texts), k, percent).collect()}
        assert found == brute_force(texts, k, percent)


def test_repeated_rows_and_empty_table(spark):
    docs = corpus(spark, [prose(1, 50), prose(2, 50)])
    found = near_duplicates(docs.union(docs)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 2), (2, 2)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_id_lead_no_class(spark):
    docs = corpus(spark, [prose(1, 50), prose(1, 50)])
    found = near_duplicates(docs.union(docs.selectExpr("CAST(NULL AS LONG) AS doc_id", *docs.columns[1:]))).collect()
    assert sorted(r.component_id for r in found) == [1, 1, 1, 1]
