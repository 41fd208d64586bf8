"""Exact duplicates against a plain dictionary of normalised texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from petstar.llm.exact_copies import bucket_depths, exact_duplicates

# Invented rows: white-space variants, null and empty texts, repeated rows, a missing id, one long text.
ROWS = [
    (5, "a  b\tc"), (3, "a b c"), (9, "a b\n\nc"), (4, " a b c"), (7, None), (6, ""), (8, " "), (2, "a b c"),
    (11, "same"), (11, "same"), (12, "same"), (None, "a b c"), (13, "long " * 50_000), (14, "long\n" * 50_000),
]


def expected(rows):
    groups = defaultdict(list)
    texts = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    for i, text in texts:
        groups[text].append(i)
    return sorted(
        (str(i), min(x for x in groups[t] if x is not None), len(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for i, t in texts
    )


def test_groups_match_a_dictionary_for_any_bucket_size(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").selectExpr("*", "'x' AS hash", "1 AS keep_id")
    for bucket_texts in (1, 1000):
        found = exact_duplicates(docs, bucket_texts, 8).collect()
        assert sorted((str(r.doc_id), r.keep_id, r.group_size, r.text_sha256) for r in found) == expected(ROWS)
        assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_directory_splits_only_overfull_buckets():
    depths = bucket_depths({0b000: 5, 0b001: 5, 0b010: 1, 0b100: 3, 0b111: 3}, 6, 3)
    assert depths == {0b100: 1, 0b111: 1, 0b010: 2, 0b000: 3, 0b001: 3}
