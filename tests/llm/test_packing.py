"""Length buckets against an exhaustive search, and batches that hold every text once."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from petstar.llm.packing import bucket_lengths, length_batches


def test_bucket_lengths_minimise_padding():
    draw = np.random.default_rng(6)
    for _ in range(20):
        lengths = np.sort(draw.choice(200, 9, replace=False)).astype(float)
        counts = draw.integers(1, 50, 9)
        for buckets in (1, 2, 4, 20):
            padding = lambda bounds: sum(c * min(b - n for b in bounds if b >= n) for n, c in zip(lengths, counts))
            choices = combinations(lengths[:-1], min(buckets, 9) - 1)
            best = min(padding([*c, lengths[-1]]) for c in choices)
            assert padding(bucket_lengths(lengths, counts, buckets)) == best


def test_batches_hold_every_text_once(spark):
    draw = np.random.default_rng(8)
    rows = [(int(i), int(n)) for i, n in enumerate(draw.zipf(1.5, 2000) % 3000)]
    rows += [(5, 7), (5, 7), (None, 9), (6, None), (7, 0), (9000, 1_000_000)]
    batches = length_batches(spark.createDataFrame(rows, "doc_id long, length long"), 6, 4096, 300).collect()
    held = [(t.doc_id, t.length) for b in batches for t in b.texts]
    assert sorted(held, key=str) == sorted(((i, n or 0) for i, n in rows), key=str)
    assert len({b.batch_id for b in batches}) == len(batches) and len({b.bucket_length for b in batches}) == 6
    for b in batches:
        assert b.n_texts == len(b.texts) and b.n_tokens == sum(t.length for t in b.texts)
        assert b.n_padding == b.bucket_length * b.n_texts - b.n_tokens >= 0
        assert b.bucket_length * b.n_texts <= 4096 or b.n_texts == 1


def test_empty_table(spark):
    assert length_batches(spark.createDataFrame([], "doc_id long, length long")).count() == 0
