"""Text statistics against plain counting, limits against a plain median, and verdicts on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from petstar.llm.compression_rules import CHUNK_BYTES, WIDE_LIMITS, apply_rules, band_limits, text_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    runs = list(zip(words, words[1:], words[2:]))
    twice = {run for run, n in Counter(runs).items() if n > 1}
    repeated = {i + k for i, run in enumerate(runs) if run in twice for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def made_prose(draw, words):
    """Invented words in a random order, which compress like prose."""
    syllables = "ba ten lor mi shu dra vel kop ir ast en ou th ga né ſü".split()
    lexicon = ["".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(3000)]
    return " ".join(draw.choices(lexicon, k=words))


def test_statistics(spark):
    draw = random.Random(5)
    parts = ["a", "b", "b a", " ", "\n", "\n\n", "\t", "#", "a#b", "日本 é", "\x1c", "\xa0", "a b b\n"]
    texts = [None, "", " \n ", "a", "a a a", "a a a a", "one line\n" * 4, "x" * 9000, "b a \n" * 90_000]
    texts += ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "a", 0), (1, "b", 1)], "doc_id long, text string, band int")
    rows = text_statistics(docs).collect()
    assert len(rows) == len(texts) + 2
    found = {r.doc_id: tuple(r)[1:6] for r in rows if r.doc_id != 1}
    assert found.pop(None)[0] == 1
    assert found == {i: counted(t) for i, t in enumerate(texts) if i != 1}
    assert {r.doc_id: len(r.chunk_ratios) for r in rows}[7] == -(-9000 // CHUNK_BYTES)


def test_limits():
    ratios = [500] * 50 + [480] * 40 + [600] * 40 + [100] * 9
    limits = band_limits([(8, r, n) for r, n in Counter(ratios).items()] + [(9, 300, 5)])
    spread = 4 * 1.4826 * np.median([abs(r - 500) for r in ratios]) / 1000
    assert np.allclose(limits[8], (0.5 - spread, 0.5 + spread)) and np.allclose(limits[9], np.add(limits[8], (-0.03, 0.03)))
    assert band_limits([]) == {} and band_limits([(3, 400, 99)]) == {3: WIDE_LIMITS}


def test_verdicts(spark):
    draw = random.Random(2)
    good = [made_prose(draw, draw.choice([80, 400, 3000])) for _ in range(600)]
    noise = lambda n: "".join(chr(draw.randint(33, 0x2FF)) for _ in range(n))
    bad = [
        "too short",
        "the same few words again " * 30,
        " ".join(noise(12) for _ in range(100)),
        # Few different words in no repeated order: the basic rules pass it, compression doesn't.
        " ".join(draw.choice([a + b for a in "abcde" for b in "abcde"]) for _ in range(600)),
        # A long good text with a bad stretch of a third of it.
        made_prose(draw, 3000) + " " + " ".join(noise(12) for _ in range(600)),
    ]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in apply_rules(docs).collect()}
    assert sum(kept[i] for i in range(len(good))) >= 0.99 * len(good)
    assert not any(kept[i] for i in range(len(good), len(kept)))
    assert apply_rules(docs.limit(0)).count() == 0
