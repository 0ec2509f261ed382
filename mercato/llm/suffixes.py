"""Suffix arrays by induced sorting, with numpy over whole buckets at a time.

Only the order of the first ``depth`` characters is guaranteed, which is all that
finding repeats of that length needs.
"""

from __future__ import annotations

import numpy as np

from mercato.llm.words import mix

_BASE = 0x9E3779B97F4A7C15 | 1


def prefix_hashes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums that give the hash of any slice by ``slice_hashes``: (prefix sums, inverse powers)."""
    n = len(values)
    powers, inverse = np.full(n + 1, _BASE, np.uint64), np.full(n + 1, pow(_BASE, -1, 2**64), np.uint64)
    powers[0] = inverse[0] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(values.astype(np.uint64) + np.uint64(0xA5A5A5A5A5)) * powers[:n], out=sums[1:])
    return sums, inverse


def slice_hashes(hashes: tuple[np.ndarray, np.ndarray], start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    sums, inverse = hashes
    return mix((sums[end] - sums[start]) * inverse[start])


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Order all suffixes from ordered leftmost-smaller ones.

    Going up through the buckets places each larger-type suffix behind its successor;
    going down does the same for the smaller types. A bucket's new entries are
    handled together; runs of one character need a further step per repeat.
    """
    order = np.full(len(text), -1, np.int64)
    begins = np.concatenate(([0], ends[:-1]))

    def spread(found: np.ndarray, kind: bool, at: np.ndarray, step: int) -> None:
        """Append the predecessors of ``found`` that are of this type to their buckets, in order."""
        before = found[found > 0] - 1
        before = before[smaller[before] == kind]
        if not len(before):
            return
        bucket = text[before]
        ranked = np.argsort(bucket, kind="stable")
        before, bucket = before[ranked], bucket[ranked]
        first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        counts = np.diff(np.append(first, len(bucket)))
        place = np.arange(len(bucket)) - np.repeat(first, counts)
        order[at[bucket] + step * place] = before
        at[bucket[first]] += step * counts

    bucket = text[seeds]
    held = np.bincount(bucket, minlength=len(ends))
    from_end = np.concatenate(([0], np.cumsum(held)))
    heads, used = begins.copy(), np.flatnonzero(ends > begins)
    for c in used:
        done = begins[c]
        while done < heads[c]:
            wave = order[done:heads[c]]
            done = heads[c]
            spread(wave, False, heads, 1)
        spread(seeds[from_end[c]:from_end[c + 1]], False, heads, 1)
    tails = ends - 1
    for c in used[::-1]:
        done = ends[c] - 1
        while done > tails[c]:
            wave = order[tails[c] + 1:done + 1][::-1]
            done = tails[c]
            spread(wave, True, tails, -1)
        spread(order[begins[c]:heads[c]][::-1], True, tails, -1)
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes, ordered by their first ``depth`` values at least. Values are small integers from 1 on."""
    text = np.append(text, 0).astype(np.int64)
    n = len(text)
    if n == 1:
        return np.empty(0, np.int64)
    change = np.append(np.sign(np.diff(text)), -1)
    change[-1] = 1
    next_change = np.minimum.accumulate(np.where(change != 0, np.arange(n), n)[::-1])[::-1]
    smaller = change[next_change] > 0
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.cumsum(np.bincount(text))

    rough = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")], ends)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    rough = rough[is_leftmost[rough]]
    stop = np.full(n, n, np.int64)
    stop[leftmost[:-1]] = leftmost[1:] + 1
    pieces = slice_hashes(prefix_hashes(text), rough, stop[rough])
    names = np.zeros(n, np.int64)
    names[rough] = np.cumsum(np.concatenate(([0], pieces[1:] != pieces[:-1]))) + 1
    rank, span = names[leftmost], 1
    while rank.max() < len(rank) and 2 * span < 2 * depth:
        following = np.append(rank[span:], np.zeros(min(span, len(rank)), np.int64))
        both = rank * (len(rank) + 1) + following
        ranked = np.argsort(both, kind="stable")
        fresh = both[ranked]
        rank = np.empty_like(rank)
        rank[ranked] = np.cumsum(np.concatenate(([0], fresh[1:] != fresh[:-1]))) + 1
        span *= 2
    return _induce(text, smaller, leftmost[np.argsort(rank, kind="stable")], ends)[1:]


def repeated_starts(text: np.ndarray, inside: np.ndarray, length: int) -> np.ndarray:
    """Which positions start a string of ``length`` that also starts elsewhere.

    ``inside`` marks where such a string may start. Neighbours in suffix order are
    compared by their common prefix; the comparison is by hash, in text order.
    """
    order = suffix_array(text, length)
    order = order[inside[order]]
    found = np.zeros(len(text), bool)
    if len(order) > 1:
        whole = np.zeros(len(text), np.uint64)
        at = np.flatnonzero(inside)
        whole[at] = slice_hashes(prefix_hashes(text), at, at + length)
        same = whole[order[1:]] == whole[order[:-1]]
        found[order[1:][same]] = True
        found[order[:-1][same]] = True
    return found
