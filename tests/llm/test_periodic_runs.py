import hashlib
import random

from corpus_rows import corpus, prose
from mercato.llm.periodic_runs import find_runs, lyndon_lengths, runs, summarize


def brute_force(words: list, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def collapse(words: list[str], found: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def strings(seed: int) -> list[int]:
    pick = random.Random(seed)
    root = [pick.randrange(3) for _ in range(pick.randrange(1, 9))]
    mixed = [pick.randrange(1 + seed % 4) for _ in range(pick.randrange(1, 60))]
    return mixed + root * pick.randrange(1, 6) + mixed[:pick.randrange(len(mixed))] + root * 3


def test_lyndon_lengths_equal_their_definition():
    for seed in range(150):
        text = strings(seed)
        wanted = [max(n for n in range(1, len(text) - i + 1) if all(text[i:i + n] < text[i + k:i + n] for k in range(1, n))) for i in range(len(text))]
        assert lyndon_lengths(text, 4) == wanted


def test_runs_equal_brute_force():
    fibonacci, other = "ab", "a"
    while len(fibonacci) < 300:
        fibonacci, other = fibonacci + other, fibonacci
    for text in [*map(strings, range(300)), fibonacci, "a", "a" * 500, "ab" * 90 + "a" * 40]:
        for least in (2, 5, 12):
            assert [tuple(row) for row in runs([str(c).encode() for c in text], least)] == brute_force(list(text), least)


def test_documents(spark):
    pick = random.Random(5)
    texts = [None, "", " \t\n", "one", "la " * 50_000, "La la " * 6, "x y " * 6, "a\x0bb\tc " * 7]
    for seed in range(60):
        words = prose(seed, 200).split()
        for _ in range(seed % 4):
            at, period = pick.randrange(len(words)), pick.randrange(1, 30)
            words[at:at] = (words[at:at + period] * 4)[:pick.randrange(2, 4 * period + 2)]
        texts.append(" ".join(words))
    docs = corpus(spark, texts)
    found = {r.doc_id: r for r in find_runs(docs.union(docs.limit(1))).collect()}
    for doc_id, text in enumerate(texts, 1):
        words = (text or "").encode().split()
        wanted = [(0, 50_000, 1)] if len(words) == 50_000 else brute_force(words, 12)
        assert [tuple(run) for run in found[doc_id].runs] == wanted
        assert found[doc_id].collapsed == collapse([word.decode() for word in words], wanted)
    assert sum(len(row.runs) > 0 for row in found.values()) > 20
    assert find_runs(docs.limit(0)).count() == 0


def test_summary(spark):
    docs = corpus(spark, ["a b c " * 5 + "x " * 15 + "y", "plain words", None])
    long, plain, empty = summarize(find_runs(docs)).orderBy("doc_id").collect()
    assert long[1:6] == (2, 0, 15, 3, 5000) and plain[1:6] == empty[1:6] == (0, None, None, None, None)
    assert long.runs_sha256 == hashlib.sha256(b"0,15,3\n15,15,1\n").hexdigest()
    assert long.collapsed_sha256 == hashlib.sha256(b"a b c x y").hexdigest()
    assert empty.runs_sha256 == empty.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
