import os
import zlib
from collections import defaultdict

import numpy as np

from corpus_rows import corpus, prose
from mercato.llm import packing, tokens


def test_pieces_tile_documents_and_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", *[prose(i, 5 + 37 * i % 400) for i in range(60)], prose(99, 3_000), prose(5, 100), prose(5, 100)]
    rows = packing.pack(corpus(spark, texts), path, capacity=256, end_id=2, keep_ids=True).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        documents[r.doc_id].append((r.piece, r.start, r.length, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(texts, 1):
        pieces = sorted(documents[doc_id])
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert [p[1] for p in pieces] == np.cumsum([0, *[p[2] for p in pieces]])[:-1].tolist()
        assert all(p[2] == 256 for p in pieces[1:])
        assert b"".join(p[3] for p in pieces) == tokens.token_bytes(path, text or "") + (2).to_bytes(4, "little")
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 256 + 1


def test_plan_places_every_length_once():
    rng = np.random.default_rng(3)
    for counts in (np.bincount(rng.integers(1, 65, 4_000), minlength=65), np.zeros(65, np.int64), np.eye(65, dtype=np.int64)[64] * 7):
        runs = packing.plan_runs(counts)
        assert np.array_equal(np.bincount(runs[:, 0], weights=runs[:, 2], minlength=65), counts)


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack(corpus(spark, ["x"]).limit(0), path).count() == 0
