"""Near duplicates: edited copies are found, texts that only share a passage are not."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa

from petstar.llm.near_copies import KMER_WORDS, aligned_share, covered_words, labelled_kmers, may_align, near_duplicates, word_profiles
from petstar.llm.words import hashed_words


def made_groups():
    """Invented texts: groups of copies with a few edited words, and unlike texts that share a passage."""
    draw = random.Random(11)
    word = lambda: f"v{draw.randint(0, 5000)}"
    shared = [word() for _ in range(60)]
    rows, groups = [], {}
    for group in range(40):
        base = [word() for _ in range(draw.choice([12, 60, 200, 900]))]
        for copy in range(draw.choice([1, 1, 2, 5, 25])):
            words = list(base)
            for _ in range(len(words) // 40 if copy else 0):
                words[draw.randrange(len(words))] = word()
            rows.append((len(rows), " ".join(words)))
            groups[rows[-1][0]] = group
    for _ in range(30):
        text = [word() for _ in range(200)] + shared + [word() for _ in range(100)]
        rows.append((len(rows), " ".join(text)))
        groups[rows[-1][0]] = f"alone {len(rows)}"
    return rows, groups


def test_groups_of_edited_copies(spark):
    rows, groups = made_groups()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS member", "'k' AS keys")
    found = {r.doc_id: r.group_id for r in near_duplicates(docs).collect()}
    first = {}
    for i in sorted(groups):
        first.setdefault(groups[i], i)
    assert found == {i: first[group] for i, group in groups.items()}


def test_copies_that_resemble_the_original_but_not_each_other(spark):
    """Invented texts: each copy lacks, or has rewritten, another part of its original."""
    draw = random.Random(5)
    rows, first = [], {}
    for group, copies in enumerate([6] * 60 + [20] * 60 + [200] * 3):
        base = [f"g{group}w{i}" for i in range(300)]
        start = len(rows)
        for copy in range(copies + 1):
            words = list(base)
            size = 0 if not copy else 54 if copies == 200 else 50
            at = draw.randrange(300 - size)
            words[at : at + size] = [f"c{len(rows)}x{i}" for i in range(size)] if copies == 200 else []
            first[len(rows)] = start
            rows.append((len(rows), " ".join(words)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in found} == first


def test_word_counts_rule_out_no_similar_pair():
    draw = random.Random(8)
    for _ in range(60):
        left = [f"v{draw.randint(0, 40)}" for _ in range(draw.randint(5, 900))]
        right = [w if draw.random() > 0.05 else "z" for w in left][draw.randint(0, 3) :]
        (words,) = hashed_words(pa.array([" ".join(left), " ".join(right)]))
        text, labels = labelled_kmers(words, KMER_WORDS)
        share = aligned_share(labels[text == 0], labels[text == 1], tuple(words.counts), KMER_WORDS, 0.8)
        profiles = word_profiles(words)
        assert share < 0.8 or may_align(profiles[:1], profiles[1:], words.counts[:1], words.counts[1:], 0.8).all()
        covered = covered_words(labels[text == 0], [labels[text == 1], labels[text == 0]])
        assert share * max(words.counts) <= covered[0] + 1e-6 and covered[1] >= words.counts[0]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " "), (4, "hi"), (5, "hi"), (5, "hi"), (None, "hi"), (6, "a b c"), (7, "x " * 40_000)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.group_id) for r in found) == sorted(
        [("1", 1), ("2", 2), ("3", 3), ("4", 4), ("5", 4), ("5", 4), ("None", None), ("6", 6), ("7", 7)], key=str
    )
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_alignment_stays_below_the_common_words_of_both_texts():
    draw = random.Random(3)
    for _ in range(40):
        left = [draw.choice("abcdefghij") for _ in range(draw.randint(1, 80))]
        right = [w if draw.random() > 0.05 else "z" for w in left]
        (words,) = hashed_words(pa.array([" ".join(left), " ".join(right)]))
        text, labels = labelled_kmers(words, KMER_WORDS)
        share = aligned_share(labels[text == 0], labels[text == 1], (len(left), len(right)), KMER_WORDS, 0.8)
        common = sum(b.size for b in SequenceMatcher(None, left, right, autojunk=False).get_matching_blocks())
        assert 0 <= share <= common / len(left) + 1e-9
        assert share == 1 or left != right


def test_equal_spans_hash_alike_anywhere():
    first, second = ("k", "a b c d e f"), ("a b c", "zz  d\te f")
    (words,) = hashed_words(pa.array([*first, *second]))
    _, hashes = words.spans(3)
    assert len(set(hashes.tolist())) == 4 + 2 - 1 and len(np.unique(words.hashes)) == 8
