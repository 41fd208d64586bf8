"""Alignments against whole texts encoded at once and cut at common bytes."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from petstar.llm.token_alignment import alignment_report, byte_of_letter

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
LETTERS = byte_of_letter()


def made_texts():
    """Invented texts: split characters, control strings, runs of spaces, U+2581 and single letters of all kinds."""
    draw = random.Random(4)
    parts = ["the ", "internation", "alization", " ", "  ", "\n", "\n\n", "\t", "é", "日本語", "𐍈", "<s>", "<|endoftext|>", "<0x0A>", "don't",
             "1234", ".", "\xa0", "　", "\x1c", "ﬁ", "é", "▁", "\x00", "👩‍👩‍👧"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(500)]
    return [None, "", " ", "a", " a ", "x" * 5000, "word " * 120_000, "▁", *texts]


def expected(texts):
    """Each row of the report, from the tokens of whole texts."""
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    rows, links, count = [], [], Counter()
    for text in texts:
        data = b" " + (text or "").encode()
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(LETTERS[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [
            bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, map(b.id_to_piece, ids_b))
        ]
        own, groups = Counter(), []
        if text and b"".join(bytes_a) == data == b"".join(bytes_b):
            of_a = [i for i, part in enumerate(bytes_a) for _ in part]
            of_b = [i for i, part in enumerate(bytes_b) for _ in part]
            own = Counter((ids_a[i], ids_b[j]) for i, j in set(zip(of_a, of_b)))
            start = 0
            for end in range(1, len(data) + 1):
                if end == len(data) or (of_a[end] != of_a[end - 1] and of_b[end] != of_b[end - 1]):
                    sides = [dict.fromkeys(of[start:end]) for of in (of_a, of_b)]
                    groups.append("|".join(",".join(str(ids[i]) for i in side) for ids, side in zip((ids_a, ids_b), sides)))
                    start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        rows.append((len(ids_a) * bool(groups), len(ids_b) * bool(groups), len(groups), sum(own.values()), digest))
        links.append(own)
        count.update(own)
    highest = defaultdict(int)
    for (_, j), n in count.items():
        highest[j] = max(highest[j], n)
    best = [sum(n for pair, n in own.items() if count[pair] == highest[pair[1]]) for own in links]
    sums = [sum(n * count[pair] for pair, n in own.items()) for own in links]
    return [(*row[:4], n, total, row[4]) for row, n, total in zip(rows, best, sums)]


def test_report(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, links int").repartition(4)
    found = {r.doc_id: tuple(r)[1:] for r in alignment_report(docs, *PATHS).collect()}
    for i, row in enumerate(expected(texts)):
        assert found[i] == row, (i, texts[i] and texts[i][:80])


def test_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (2, None)], "doc_id long, text string")
    found = sorted(map(tuple, alignment_report(docs, *PATHS).collect()), key=str)
    assert [r[:5] for r in found] == [(1, 2, 2, 2, 2)] * 2 + [(2, 0, 0, 0, 0), (None, 1, 1, 1, 1)]
    assert alignment_report(docs.limit(0), *PATHS).count() == 0
