import os

import numpy as np
import pytest
from basketlens.llm.packing import hilbert_keys, pack_along_curve
from tokenizers import Tokenizer


def test_hilbert_neighbours_touch():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    along = cells[np.argsort(keys)]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


# Made-up texts; the odd ones hold signs that vocabularies treat in special ways.
TEXTS = ["one two three " * 40, None, "", "don't STOP, <|endoftext|> xé 日本 12ab. \tend", "one two three " * 40,
         "\x00 \x1c a\x85b", "long " * 9000]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_restore_every_document(spark, vocabulary):
    rows = [(i % 5, text, "x", 7) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, place int")
    pieces = pack_along_curve(docs, vocabulary, length=64).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    expected = sorted((i % 5, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
                      for i, text in enumerate(TEXTS))
    at = {}
    for piece in pieces:
        at.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    filled = {}
    for sequence, spans in at.items():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end and length > 0
            end += length
        filled[sequence] = end
    assert all(filled[s] == 64 for s in range(max(filled)))
    # One document after the other along the sequences.
    found, open_ids = [], []
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.start == len(open_ids)
        open_ids += np.frombuffer(piece.ids, "<u4").tolist()
        assert len(open_ids) <= piece.doc_tokens
        if len(open_ids) == piece.doc_tokens:
            found.append((piece.doc_id, open_ids))
            open_ids = []
    assert not open_ids and sorted(found) == expected


def test_empty_table(spark, vocabulary):
    assert pack_along_curve(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
