"""Exact token counts and ids of whole texts.

Byte-pair tokenizers first split a text into pre-tokens and then encode each one
by itself, so a text's token count is the sum of its pre-tokens', and each distinct
pre-token need be encoded only once per worker. The splits below are
applied to texts of plain Latin characters, where they agree with the
tokenizers' own; any other text, and any text that may hold a special token's
string, goes through the tokenizer whole.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Letters, numbers and white space among the characters up to U+024F.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", r"\t-\r\x20"
#: The pre-token patterns of the two kinds of byte-pair vocabulary; the first for Latin text.
WORD_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d|[{_L}]+|[{_N}]|[^{_S}{_L}{_N}]+"
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_beyond_latin = re.compile(r"[^\x00-\x84\x86-\x9f¡-ɏ]").search
#: What a lower-casing vocabulary's split handles: no control characters but line breaks and tabs, and letters that stay in range in lower case.
_lower_latin = "".join(c for c in map(chr, range(0xA1, 0x250)) if c != "\xad" and len(c.lower()) == 1 and c.lower() <= "\u024f")
_beyond_words = re.compile(rf"[^\t\n\r\x20-\x7e{_lower_latin}]").search
CACHE_ENTRIES = 1_000_000


class PieceCache(dict):
    """What ``encode`` gives for a pre-token, remembered; emptied when it holds ``CACHE_ENTRIES``."""

    def __init__(self, encode: Callable[[str], object]):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> object:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        found = self[piece] = self._encode(piece)
        return found


def is_plain(text: str) -> bool:
    """Whether the patterns above split the text as the tokenizers do: Latin text without "<|", which may start a special token."""
    return "<|" not in text and (text.isascii() or not _beyond_latin(text))


@lru_cache(maxsize=4)
def tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_bytes(path: str, text: str) -> bytes:
    """The text's ids as little-endian unsigned 32-bit integers, by the tokenizer alone."""
    return np.array(tokenizer(path).encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


@lru_cache(maxsize=4)
def _byte_encoder(path: str) -> tiktoken.Encoding:
    """The rank-based encoder for a byte-level vocabulary whose ids are in merge order; it gives the same ids faster."""
    letters = {chr(b): b for b in (*range(33, 127), *range(161, 173), *range(174, 256))}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in letters)}
    special = {t.content for t in tokenizer(path).get_added_tokens_decoder().values()}
    ranks = {bytes(letters[c] for c in w): i for w, i in tokenizer(path).get_vocab().items() if w not in special}
    return tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=4)
def length_cache(path: str) -> PieceCache:
    """Pre-tokens to token counts, for word vocabularies; one cache serves all tasks of a worker."""
    model = tokenizer(path).model
    return PieceCache(lambda piece: len(model.tokenize(piece) if piece.isascii() else
                                        tokenizer(path).encode(piece, add_special_tokens=False)))


_split_words = re.compile(WORD_PATTERN).findall


def encode_bytes(path: str, text: str) -> bytes:
    """The ids of a text under a byte-level vocabulary, as ``token_bytes`` gives them."""
    if not is_plain(text):
        return token_bytes(path, text)
    ids = _byte_encoder(path).encode_ordinary(text)
    return struct.pack(f"<{len(ids)}I", *ids)


def frequent_lengths(path: str) -> dict[str, int]:
    """Token counts of the whole words in a word vocabulary.

    A vocabulary learned by merging frequent pairs holds the frequent words whole,
    so this table covers most running text; it has no more entries than the vocabulary.
    """
    words = [w.removesuffix("</w>") for w in tokenizer(path).get_vocab() if w.endswith("</w>")]
    words = [w for w in words if w.isascii() and w.isalpha()]
    return {w: len(e) for w, e in zip(words, tokenizer(path).encode_batch(words, add_special_tokens=False), strict=True)}


def count_text(path: str, lengths: PieceCache, text: str) -> int:
    """The number of tokens of a text under a lower-casing word vocabulary."""
    if "<|" in text or _beyond_words(text):
        return len(tokenizer(path).encode(text, add_special_tokens=False))
    return sum(map(lengths.__getitem__, _split_words(text.lower())))


def count_tokens(docs: DataFrame, path: str, limit: int = 2048) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    ``path`` names a word vocabulary's tokenizer file, readable on every executor.
    Lengths of frequent words come from a broadcast table bounded by the
    vocabulary, those of other words from each worker's cache; nothing is
    shuffled. No token is added at the ends. A null or empty text has 0 bytes and
    0 tokens; repeated rows are counted each; other columns are not read.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = length_cache(path)
        for batch in batches:
            lengths.update(table.value)
            counts = [count_text(path, lengths, t.as_py() or "") for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
