"""Quality rules on how well texts compress, after basic rules on words and repetition.

Text that repeats itself compresses too well, noise too badly. How well normal
text compresses depends on its length, so each band of lengths has its own
limits: the median of all texts in the band that pass the basic rules, give or
take a number of robust standard deviations. Long texts are also looked at in
chunks of one size, so that a bad stretch shows in a long good text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.llm.scratch import stored
from petstar.llm.words import Words, hashed_words, mix

CHUNK_BYTES = 4096
LEVEL = 3
#: Limits lie this many robust standard deviations from a band's median, and never closer than LEAST_MARGIN.
DEVIATIONS = 4.0
LEAST_MARGIN = 0.03
#: A band needs this many texts (or chunks) for limits of its own; if none has them, WIDE_LIMITS hold.
LEAST_TEXTS = 100
WIDE_LIMITS = (0.2, 0.85)
#: A text fails when more than this share of its chunks lies outside the limits of chunks.
BAD_CHUNKS = 0.25
MIN_WORDS = 50
MAX_REPEATED = 0.5
_CHUNKS = -1
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_STATISTICS = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "band int, ratio double, chunk_ratios array<double>"
)


def _sums(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of ``marks`` are set between each two neighbours of ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[bounds])


def _repeated_words(words: Words) -> np.ndarray:
    """Per text, the words that lie in runs of three which the text holds at least twice."""
    at, runs = words.spans(3)
    own = np.searchsorted(words.bounds, at, side="right").astype(np.uint64)
    keys = mix(runs + mix(own))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
    covered = np.zeros(len(words.hashes), dtype=bool)
    for step in range(3):
        covered[twice + step] = True
    return _sums(covered, words.bounds)


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from zstandard import ZstdCompressor

    size = lambda data: len(packer.compress(data)) / len(data)
    packer = ZstdCompressor(level=LEVEL)
    for batch in batches:
        first = 0
        for words in hashed_words(batch.column("text")):
            data, bounds = words.data, words.offsets
            solid = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(solid, words.starts, 1)
            np.add.at(solid, words.ends, -1)
            inside = np.cumsum(solid[:-1]) > 0
            texts = [data[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            lasts = [range(CHUNK_BYTES, len(t) + CHUNK_BYTES, CHUNK_BYTES) if len(t) >= CHUNK_BYTES else () for t in texts]
            columns = [
                batch.column("doc_id").slice(first, len(texts)),
                words.counts,
                _sums(inside & (data & 0xC0 != 0x80), bounds),
                _sums(_SYMBOLS[data], bounds),
                [_repeated_lines(t) for t in texts],
                _repeated_words(words),
                [int(2 * np.log2(len(t))) if t else 0 for t in texts],
                [size(t) if t else 1.0 for t in texts],
                # The last chunk ends with the text and may overlap the one before.
                [[size(t[min(end, len(t)) - CHUNK_BYTES : end]) for end in ends] for t, ends in zip(texts, lasts)],
            ]
            first += len(texts)
            names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "band", "ratio", "chunk_ratios"]
            types = [pa.int64()] * 6 + [pa.int32(), pa.float64(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [c.cast(t) if isinstance(c, pa.Array) else pa.array(c, type=t) for c, t in zip(columns, types)], names=names
            )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol, repetition and compression statistics of every row's whole text; null counts as empty.

    n_repeat_words counts the words in runs of three that the text holds twice
    or more; n_dup_lines the lines with a word that equal an earlier line. band
    is twice the binary logarithm of the text's bytes, rounded down.
    """
    return docs.select("doc_id", "text").mapInArrow(_statistics, _STATISTICS)


def band_limits(rows: Iterable[tuple[int, int, int]]) -> dict[int, tuple[float, float]]:
    """The (lowest, highest) ratio allowed in each band, from rows of (band, ratio in thousandths, texts).

    A band with few texts takes limits between those of its neighbours, and a little wider.
    """
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
    bands = np.unique(table[:, 0])
    found = {}
    for band in bands:
        _, ratios, texts = table[table[:, 0] == band].T
        if texts.sum() >= LEAST_TEXTS:
            middle = _median(ratios, texts)
            margin = max(DEVIATIONS * 1.4826 * _median(abs(ratios - middle), texts) / 1000, LEAST_MARGIN)
            found[int(band)] = (middle / 1000 - margin, middle / 1000 + margin)
    if not found:
        return {int(band): WIDE_LIMITS for band in bands}
    lows, highs = np.array(list(found.values())).T
    between = lambda band, values: float(np.interp(band, list(found), values))
    others = {
        int(band): (between(band, lows) - LEAST_MARGIN, between(band, highs) + LEAST_MARGIN) for band in bands if band not in found
    }
    return found | others


def _median(values: np.ndarray, counts: np.ndarray) -> int:
    order = np.argsort(values)
    return int(values[order][np.searchsorted(np.cumsum(counts[order]), counts.sum() / 2)])


def apply_rules(docs: DataFrame) -> DataFrame:
    """The statistics of every row of ``docs`` (doc_id, text) and whether it is kept.

    base_failed: fewer than 50 words, or over half of them in repeated runs.
    Other texts are kept when their compression ratio lies within the limits of
    their length, and so do three quarters of their chunks. Limits come from
    histograms over all rows that pass the basic rules, of at most a thousand
    steps for each of some sixty bands. Repeated rows are judged one by one;
    an empty table gives an empty result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rows = stored(text_statistics(docs).withColumn("base_failed", failed), "compression")
    passed = rows.where("NOT base_failed")
    ratios = passed.select("band", "ratio").unionAll(passed.select(F.lit(_CHUNKS), F.explode("chunk_ratios")))
    histogram = ratios.groupBy("band", F.round(F.col("ratio") * 1000).cast("int").alias("step")).agg(F.count(F.lit(1)))
    steps = [tuple(row) for row in histogram.collect()]
    limits = band_limits(row for row in steps if row[0] != _CHUNKS)
    low, high = band_limits(row for row in steps if row[0] == _CHUNKS).get(_CHUNKS, WIDE_LIMITS)
    outside = F.size(F.filter("chunk_ratios", lambda r: ~r.between(low, high)))
    fits = _within(F.col("ratio"), F.col("band"), limits) & (outside <= BAD_CHUNKS * F.size("chunk_ratios"))
    return rows.select(
        *rows.columns[:6], "base_failed", (~F.col("base_failed") & fits).alias("kept"), F.round("ratio", 4).alias("ratio")
    )


def _within(ratio: Column, band: Column, limits: dict[int, tuple[float, float]]) -> Column:
    fits = F.lit(True)
    for own, (low, high) in limits.items():
        fits = F.when(band == own, ratio.between(low, high)).otherwise(fits)
    return fits
