"""Removal of repeated passages against a brute-force index of all windows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from petstar.llm.repeated_passages import passage_report, remove_repeated_passages, sliding_minimum


def brute_force(rows):
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][p : p + 50]), i)
    out = {}
    for i, words in texts.items():
        gone = set()
        for p in range(len(words) - 49):
            if first[tuple(words[p : p + 50])] < i:
                gone.update(range(p, p + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def made_rows():
    """Invented texts that share passages of 49 to 120 words, with odd rows among them."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["é", "日本", "a b"]
    passages = [draw.choices(vocabulary, k=k) for k in (49, 50, 51, 80, 120)]
    rows = []
    for i in range(60):
        words = []
        for _ in range(draw.randint(0, 4)):
            words += draw.choices(vocabulary, k=draw.randint(0, 70)) + draw.choice(passages)
        rows.append((i * 3, "".join(w + draw.choice([" ", "  ", "\n", "\t\r\n"]) for w in words)))
    rows += [(1000, None), (1001, ""), (1002, " \n "), (1003, rows[7][1]), (1, rows[9][1]), (1004, "x " * 30_000)]
    return rows


def test_windows_match_brute_force(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passage_report(docs).collect()}
    assert found == brute_force(rows)
    assert sum(removed > 0 for _, removed, _ in found.values()) > 20


def test_other_columns_and_layout_stay(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, f"one\n{passage}\nend", "s", None), (2, f" two\n\n{passage}  tail\tx ", None, 4), (None, passage, "t", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, starts string, prefix long")
    out = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert out[2].text == " two\n\ntail\tx " and out[1].text == rows[0][1] and out[None].text == passage
    assert (out[1].starts, out[2].prefix) == ("s", 4)


def test_rows_with_one_id_and_different_texts(spark):
    passage, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "pq")
    rows = [(1, passage), (2, f"a {passage}"), (2, "short"), (2, other), (2, passage), (3, other), (3, other), (4, f"{other} {passage}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = sorted((r.doc_id, r.text) for r in remove_repeated_passages(docs).collect())
    assert found == sorted([(1, passage), (2, "a "), (2, "short"), (2, other), (2, ""), (3, ""), (3, ""), (4, "")])


def test_empty_table(spark):
    assert passage_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sliding_minimum():
    values = np.random.default_rng(1).integers(0, 99, 40)
    for width in (1, 2, 3, 7, 35, 40, 41):
        expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
        assert sliding_minimum(values, width).tolist() == expected
