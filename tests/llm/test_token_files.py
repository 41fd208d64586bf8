"""Token blocks and files: exact round trips, and ids as the tokenizer gives them for whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from petstar.llm.token_files import pack, read_tokens, token_digests, unpack, write_tokens
from petstar.llm.tokens import encoder, token_lengths

# Invented texts with odd white space, marks of the tokenizer's own, and letters outside the basic plane.
TEXTS = [
    "Hello, World's  end\n\n", None, "", " \t", "a b\x1cc ΑΣ Σ", "<|endoftext|>x <|endoftext|>", "日本語 𐍈 é", "don't 123 " * 3000,
    "ÀÉÎ ß ŒUVRE ǅ İi naïve's L'ÉTÉ, ½ x² a\xa0b \xad- e\u0301 ''s 'S 'ſ (a)[b] <|endoftext|", " ".join(map(chr, range(33, 1500))),
    "".join(map(chr, range(33, 600))),
]


def test_blocks_round_trip():
    draw = np.random.default_rng(1)
    for ids in (draw.integers(0, 5, 7), draw.zipf(1.2, 70_001) % (1 << 32), np.arange(70_000) * 9, np.zeros(0)):
        assert (unpack(pack(ids.astype(np.uint32))) == ids.astype(np.uint32)).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    found = [np.split(ids, np.cumsum(sizes)[:-1]) for ids, sizes in encoder(path).slices(pa.array(TEXTS))]
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert [x.tolist() for part in found for x in part] == expected


def test_files_hold_all_documents_in_order(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i * 7 % 50, TEXTS[i % len(TEXTS)], i) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(5)
    write_tokens(docs, f"{scratch}/tokens", path, 1, block_tokens=500)
    found = token_digests(read_tokens(spark, f"{scratch}/tokens")).collect()
    plain, start, expected = Tokenizer.from_file(path), 0, []
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, found)) == expected
    lengths = {r.doc_id: r.length + 1 for r in token_lengths(docs, path).collect()}
    assert lengths == {i: n for i, _, n, _ in expected}


def test_rows_without_text_or_id(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.createDataFrame([(None, "a"), (2, None)], "doc_id long, text string"), f"{scratch}/odd", path, 1)
    found = token_digests(read_tokens(spark, f"{scratch}/odd")).collect()
    assert sorted((str(r.doc_id), r.start, r.n_tokens) for r in found) == [("2", 2, 1), ("None", 0, 2)]
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", path, 1)
    assert token_digests(read_tokens(spark, f"{scratch}/none")).count() == 0
