import os

import pytest
from tokenizers import Tokenizer

from corpus_rows import corpus, prose
from mercato.llm import tokens

TEXTS = [None, "", "   ", "It's  here, we'LL see 12a!\n\n x  ", "<|endoftext|> inside", "naïve Łódź ſ's", "İstanbul ΑΣ 東京", "\x1cx \x85c\x0b­",
         "a" * 30_000, prose(1, 5_000), prose(1, 5_000)]


@pytest.fixture
def word_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_library(spark, word_file):
    library = Tokenizer.from_file(word_file)
    found = {r.doc_id: r for r in tokens.count_tokens(corpus(spark, TEXTS), word_file, limit=2048).collect()}
    for doc_id, text in enumerate(TEXTS, 1):
        n = len(library.encode(text or "", add_special_tokens=False))
        assert (found[doc_id].n_bytes, found[doc_id].n_tokens, found[doc_id].over_limit) == (len((text or "").encode()), n, n > 2048)


def test_every_latin_and_control_character_counts_as_in_the_library(word_file):
    library, lengths = Tokenizer.from_file(word_file), tokens.length_cache(word_file)
    texts = [shape.replace("@", chr(code)) for code in range(0x260) for shape in ("a@b", "@", "A @@ 1@", "don@t")]
    wanted = [len(e) for e in library.encode_batch(texts, add_special_tokens=False)]
    found = [tokens.count_text(word_file, lengths, text) for text in texts]
    assert [(t, a, b) for t, a, b in zip(texts, found, wanted, strict=True) if a != b] == []


def test_byte_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for text in TEXTS:
        assert tokens.encode_bytes(path, text or "") == tokens.token_bytes(path, text or "")


def test_empty_table(spark, word_file):
    assert tokens.count_tokens(corpus(spark, ["x"]).limit(0), word_file).count() == 0
