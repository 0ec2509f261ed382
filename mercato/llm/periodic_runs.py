"""Find every periodic stretch of words in texts and collapse it to its first period.

A run is a stretch that repeats with a smallest period and can't be longer. Each run
holds a Lyndon word of one period's length that is the longest one starting at its
place, either in the order of the words' codes or in the reverse order. So the steps are:

1. Group the suffixes of a text as the first phase of Baier's suffix sorter does. The
   groups' contexts are the longest Lyndon words, so both Lyndon arrays come without
   sorting a single suffix.
2. Extend every such root to both sides as far as the words one period apart agree.

Only stretches whose short word strings recur in the same text can hold a run; the
others are left out before grouping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.words import blocks, mix, rolling, word_hashes

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(letters: list[int], alphabet: int) -> list[int]:
    """Length of the longest Lyndon word that starts at each place; letters are codes below ``alphabet``.

    Suffixes start in one group per letter. From the highest group down, each group's
    context is appended to that of the nearest lower suffix to the left of each member.
    Suffixes that gain equally much move to a new group right above their old one.
    """
    n = len(letters)
    members: list[list[int]] = [[] for _ in range(alphabet)]
    for place, letter in enumerate(letters):
        members[letter].append(place)
    group, length = list(letters), [1] * n
    below, above = list(range(-1, alphabet - 1)), list(range(1, alphabet + 1))
    left = list(range(n + 1))
    current = alphabet - 1
    while current >= 0:
        settled = [place for place in members[current] if group[place] == current]
        members[current] = []
        for place in settled:
            left[place + 1] = place
        gains: dict[int, int] = {}
        for place in settled:
            lower = place
            while left[lower] != lower:
                left[lower] = left[left[lower]]
                lower = left[lower]
            left[place + 1] = lower
            if lower:
                gains[lower - 1] = gains.get(lower - 1, 0) + 1
        if gains:
            context = length[settled[0]]
            moved: dict[tuple[int, int], list[int]] = {}
            for place, times in gains.items():
                length[place] += times * context
                moved.setdefault((times, group[place]), []).append(place)
            for times, old in sorted(moved, reverse=True):
                new, upper = len(members), above[old]
                places = moved[times, old]
                members.append(places)
                below.append(old)
                above.append(upper)
                above[old] = new
                if upper < new:
                    below[upper] = new
                for place in places:
                    group[place] = new
        current = below[current]
    return length


def _names(letters: np.ndarray) -> list[np.ndarray]:
    """Names of all strings of 1, 2, 4, ... letters by their start: equal strings, and only those, share a name."""
    levels = [letters]
    while 2 << (len(levels) - 1) <= len(letters):
        last, step = levels[-1], 1 << (len(levels) - 1)
        pairs = last[:-step] * (int(last.max()) + 1) + last[step:]
        levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int64))
    return levels


def _agreement(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How many letters from a on equal those from b on (a < b), or those before a and before b."""
    a, b, total = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step, names = 1 << k, levels[k]
        at = np.flatnonzero(b < len(names) if forward else a >= step)
        shift = 0 if forward else step
        at = at[names[a[at] - shift] == names[b[at] - shift]]
        total[at] += step
        a[at] += step if forward else -step
        b[at] += step if forward else -step
    return total


def runs(words: list[bytes], least: int) -> np.ndarray:
    """The runs of at least ``least`` words and two periods: rows (start, length, period) by start, then period."""
    codes: dict[bytes, int] = {}
    letters = [codes.setdefault(word, len(codes)) for word in words]
    top = len(codes) - 1
    place, levels, found = np.arange(len(letters)), _names(np.array(letters, np.int64)), []
    for ordered in (letters, [top - letter for letter in letters]):
        period = np.array(lyndon_lengths(ordered, top + 1), np.int64)
        before = _agreement(levels, place, place + period, forward=False)
        length = before + period + _agreement(levels, place, place + period, forward=True)
        kept = length >= np.maximum(least, 2 * period)
        found.append(np.stack((place - before, period, length), axis=1)[kept])
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def recurring(hashes: np.ndarray, at: np.ndarray, width: int) -> Iterator[tuple[int, int, int]]:
    """Yield (text, start, end) of the longest stretches covered by ``width``-word strings that recur in their text."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    strings = rolling(hashes, width)
    first = np.flatnonzero(text[:len(strings)] == text[width - 1:]) if len(strings) else np.empty(0, np.int64)
    keys = mix(strings[first] ^ (text[first].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    again = first[np.unique(np.concatenate((order[1:][equal], order[:-1][equal])))]
    if not len(again):
        return
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + width, -1)
    covered = np.cumsum(cover[:-1]) > 0
    begins, ends = covered.copy(), covered.copy()
    same_text = text[1:] == text[:-1]
    begins[1:] &= ~(covered[:-1] & same_text)
    ends[:-1] &= ~(covered[1:] & same_text)
    for start, end in zip(np.flatnonzero(begins), np.flatnonzero(ends) + 1, strict=True):
        own = int(text[start])
        yield own, int(start - at[own]), int(end - at[own])


def _dropped(found: np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie in a run beyond its first period."""
    cover = np.zeros(n + 1, np.int64)
    np.add.at(cover, found[:, 0] + found[:, 2], 1)
    np.add.at(cover, found[:, 0] + found[:, 1], -1)
    return np.cumsum(cover[:-1]) > 0


def summarize(found: DataFrame) -> DataFrame:
    """Per row of ``find_runs``: the number of runs, the longest one and digests of all runs and of the collapsed text.

    Of equally long runs the one with the smallest start, then period, is named; without
    runs its columns are null. ``exponent_milli`` is a thousand times its length in periods.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    named = found.withColumn("longest", longest).withColumn("listed", F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return named.select("doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).cast("long").alias("exponent_milli"), F.sha2("listed", 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def find_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """One row per document: doc_id, its runs by start, then period, and the text without the repetitions.

    Words are cut at ASCII white space and numbered from 0. A run is a stretch of
    consecutive words with a smallest period, at least two periods and ``least`` words
    long, that no neighbouring word extends. ``collapsed`` holds the words outside runs
    and the first period of each run, joined by one space. A null or blank text has no
    run and collapses to an empty one. Rows are handled one by one, so repeated or
    missing ids don't matter. Only ``doc_id`` and ``text`` are read.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in blocks(batch, "text"):
                stretches: dict[int, list[np.ndarray]] = {}
                texts = [data[bounds[i]:bounds[i + 1]].tobytes().split() for i in range(high - low)]
                for text, start, end in recurring(*word_hashes(data, bounds), (least + 1) // 2):
                    found = runs(texts[text][start:end], least) if end - start >= least else np.empty((0, 3), np.int64)
                    if len(found):
                        stretches.setdefault(text, []).append(found + np.array([start, 0, 0]))
                listed, collapsed = [], []
                for text, words in enumerate(texts):
                    found = np.concatenate(stretches[text]) if text in stretches else np.empty((0, 3), np.int64)
                    listed.append(found)
                    if len(found):
                        words = [word for word, gone in zip(words, _dropped(found, len(words)), strict=True) if not gone]
                    collapsed.append(b" ".join(words))
                flat = np.concatenate(listed)
                spans = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in flat.T], fields=list(_RUNS.value_type))
                ends = pa.array(np.cumsum([0, *map(len, listed)]), pa.int32())
                yield pa.record_batch([batch.column("doc_id").slice(low, high - low), pa.ListArray.from_arrays(ends, spans),
                                       pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
