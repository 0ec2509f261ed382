"""Word and shingle hashes of whole Arrow string columns, without Python strings.

A column's UTF-8 bytes are hashed with numpy in one pass per block of rows, so
the cost per byte is a few array operations and memory is bounded by the block
(or by one text, where a text is larger than a block).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_POWERS = 1 << 16


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_BYTE = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint64)
_SPACE = np.isin(_BYTE, [9, 10, 11, 12, 13, 32])
_ALNUM = ((_LOWER >= 97) & (_LOWER <= 122)) | ((_BYTE >= 48) & (_BYTE <= 57)) | (_BYTE >= 128)
_CODES = mix(_LOWER + np.uint64(0x9E3779B97F4A7C15))
_POW = _powers(0x9E3779B97F4A7C15 | 1, _POWERS)
ROLL = _powers(0xD1342543DE82EF95, 64)


def blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row bounds within the bytes) of a string column; null texts are empty."""
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, bounds: np.ndarray, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts that ``bounds`` cuts out of ``data``.

    A-Z counts as a-z. Words are runs of non-space bytes, or with
    ``letters_only`` runs of letters and digits (any non-ASCII byte counts as a
    letter). Returns the hashes and each text's bounds within them.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    solid = (_ALNUM if letters_only else ~_SPACE)[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    cuts = bounds[bounds < len(data)]
    begins[cuts] = solid[cuts]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    tail = data[at[0]:]
    place = np.arange(at[0], len(data)) - np.repeat(at, np.diff(at, append=len(data)))
    values = np.where(solid[at[0]:], _CODES[tail] * _POW[place % _POWERS], np.uint64(0))
    if len(data) > _POWERS and int(place.max()) >= _POWERS:
        values *= (2 * (place // _POWERS) + 1).astype(np.uint64)
    return mix(np.add.reduceat(values, at - at[0])), np.searchsorted(at, bounds)


def rolling(words: np.ndarray, k: int) -> np.ndarray:
    """Karp-Rabin fingerprints of all runs of k words: a polynomial in the word hashes, then mixed."""
    n = len(words) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n] * ROLL[0]
    for j in range(1, k):
        total = total + words[j:j + n] * ROLL[j]
    return mix(total)


def shingle_set(words: np.ndarray, k: int) -> np.ndarray:
    """The sorted distinct k-word shingles of one text; a shorter text is one shingle, an empty one none."""
    if not len(words):
        return np.empty(0, np.uint64)
    found = rolling(words, min(k, len(words)))
    if len(words) < k:
        return mix(found + np.uint64(len(words)))
    found.sort()
    return found[np.concatenate(([True], found[1:] != found[:-1]))]
