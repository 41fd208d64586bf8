"""Piece ids against the library that defines the file format, and round trips."""

from __future__ import annotations

import os
import random

from sentencepiece import SentencePieceProcessor

from petstar.llm import pieces
from petstar.llm.pieces import decode_texts, encode_texts, piece_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_texts():
    """Invented texts of words, stray spaces, letters without a piece and long runs."""
    draw = random.Random(9)
    parts = ["the", "internation", "alization", " ", "   ", "\n", "\t", "é", "日本語", "𐍈", "<s>", "<0x0A>", "don't", "aaaa", "1234", "."]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(400)]
    return ["", " ", "a", " a ", "x" * 5000, "ab" * 9000, "word " * 20_000, *texts]


def test_ids_equal_the_library_and_decode():
    table, library = piece_table(PATH), SentencePieceProcessor(model_file=PATH)
    for text in made_texts():
        ids = table.encode(text)
        assert ids.tolist() == library.encode(text), text[:80]
        assert table.decode(ids) == text


def test_ids_stay_right_when_words_leave_memory(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 3)
    table, library = pieces.Pieces(PATH), SentencePieceProcessor(model_file=PATH)
    for text in made_texts():
        assert table.encode(text).tolist() == library.encode(text)
        assert len(table._recent) <= 3 and len(table._older) <= 3


def test_tables(spark):
    rows = [(i, t, 1) for i, t in enumerate(made_texts())] + [(None, "a b", 2), (1, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    found = decode_texts(encode_texts(docs, PATH), PATH).collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == sorted((str(i), t or "") for i, t, _ in rows)
    assert encode_texts(docs.limit(0), PATH).count() == 0
