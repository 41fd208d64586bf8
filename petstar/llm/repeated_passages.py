"""Passages that repeat across documents, by prefix-partitioned suffix trees.

A suffix tree over all documents, cut off at 50 words, has a node at that depth
for each distinct window of 50 words; the node repeats if suffixes of several
documents pass through it. One document stands for all that have the same words:
its copies repeat as a whole. The tree is never held in one place. It is grown by
prefix, in two levels of different length:

1. Each window is filed under its smallest 16-word run (by hash), which equal
   windows share. Only a twentieth of all suffixes start such a run. Those seen
   in one document only are leaves, and their subtrees need no further look.
2. Under the prefixes that are left, all windows are spread over the cluster by
   their full 50 words, and each deep node passes its smallest document back.

Overlapping repeated windows of a document join to its maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.llm.exact_copies import normalised
from petstar.llm.scratch import stored, with_ids
from petstar.llm.words import Words, hashed_words, mix, span_hashes

WINDOW_WORDS = 50
PREFIX_WORDS = 16
#: Stands for the mark of a window whose document has one text only.
ANY_WORDS = -1


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``values[i:i + width]`` for each i that has so many values after it."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:]) if len(values) > reach else values[:0]
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if len(values) > rest else values[:0]


def filed_windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and prefix (its smallest 16-word run) of each window of 50 words."""
    starts, hashes = words.spans(WINDOW_WORDS)
    runs = np.full(len(words.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    at, values = words.spans(PREFIX_WORDS)
    runs[at] = values
    return starts, hashes, sliding_minimum(runs, WINDOW_WORDS - PREFIX_WORDS + 1)[starts] if len(starts) else hashes


def window_marks(hashes: np.ndarray) -> np.ndarray:
    """Small numbers from 0 on that tell different windows at one place apart."""
    return (hashes >> np.uint64(33)).astype(np.int64)


def _identity_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, done = batch.column("doc_id").to_numpy(zero_copy_only=False), 0
        for words in hashed_words(batch.column("text")):
            counts = words.counts
            other = span_hashes(mix(words.hashes), words.bounds[:-1], words.bounds[1:])
            long = counts >= WINDOW_WORDS
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[done : done + len(counts)][long], type=pa.int64()),
                    pa.array(words.whole()[long].view(np.int64)),
                    pa.array(other[long].view(np.int64)),
                    pa.array(counts[long].astype(np.int32)),
                ],
                names=["doc_id", "words", "other", "n_words"],
            )
            done += len(counts)


def _prefix_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, done = batch.column("doc_id").to_numpy(zero_copy_only=False), 0
        for words in hashed_words(batch.column("text")):
            starts, _, prefixes = filed_windows(words)
            text = np.searchsorted(words.bounds, starts, side="right") - 1
            first = np.ones(len(starts), dtype=bool)
            first[1:] = (prefixes[1:] != prefixes[:-1]) | (text[1:] != text[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefixes[first].view(np.int64)), pa.array(ids[done + text[first]], type=pa.int64())],
                names=["prefix", "doc_id"],
            )
            done += len(words.counts)


def _window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, done = batch.column("doc_id").to_numpy(zero_copy_only=False), 0
        lists = batch.column("prefixes")
        for words in hashed_words(batch.column("text")):
            starts, hashes, prefixes = filed_windows(words)
            text = np.searchsorted(words.bounds, starts, side="right") - 1
            wanted = lists.slice(done, len(words.counts)).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            # A prefix shared by another text of the slice only adds windows that no other document has.
            live = np.isin(prefixes, wanted)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(prefixes[live].view(np.int64)),
                    pa.array(hashes[live].view(np.int64)),
                    pa.array(ids[done + text[live]], type=pa.int64()),
                    pa.array((starts - words.bounds[text])[live].astype(np.int32)),
                ],
                names=["prefix", "window", "doc_id", "start"],
            )
            done += len(words.counts)


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done, cut = 0, []
        lists = batch.column(batch.num_columns - 1)
        for words in hashed_words(batch.column("text")):
            own = lists.slice(done, len(words.counts))
            found = own.flatten()
            text = np.repeat(np.arange(len(words.counts)), own.value_lengths().to_numpy(zero_copy_only=False))
            begins = found.field("start").to_numpy(zero_copy_only=False) + words.bounds[text]
            marks = found.field("mark").to_numpy(zero_copy_only=False)
            # Another row with the same doc_id may have other words there, or none.
            fits = begins + WINDOW_WORDS <= words.bounds[text + 1]
            begins, marks = begins[fits], marks[fits]
            same = (marks == ANY_WORDS) | (marks == window_marks(span_hashes(words.hashes, begins, begins + WINDOW_WORDS)))
            cut.append(_without(words, begins[same]))
            done += len(words.counts)
        columns = batch.columns[:-1]
        columns[batch.schema.get_field_index("text")] = pa.concat_arrays(cut)
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])


def _without(words: Words, begins: np.ndarray) -> pa.Array:
    """The texts without the words of the windows that start at ``begins``, nor the white space after them."""
    depth = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(depth, begins, 1)
    np.add.at(depth, begins + WINDOW_WORDS, -1)
    gone = np.cumsum(depth)[:-1] > 0
    ends = np.append(words.starts[1:], len(words.data))
    last = words.bounds[1:][words.counts > 0] - 1
    ends[last] = words.offsets[1:][words.counts > 0]
    edges = np.zeros(len(words.data) + 1, dtype=np.int8)
    np.add.at(edges, words.starts[gone], 1)
    np.add.at(edges, ends[gone], -1)
    keep = np.cumsum(edges)[:-1] == 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    return pa.Array.from_buffers(
        pa.large_string(),
        len(words.counts),
        [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep])],
    ).cast(pa.string())


def copied_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words) of each document of 50 words or more whose words a document with a smaller doc_id has in the same order.

    A doc_id whose rows have different texts is never one of them.
    """
    rows = docs.mapInArrow(_identity_batches, "doc_id long, words long, other long, n_words int")
    same = ["words", "other", "n_words"]
    single = rows.groupBy("doc_id").agg(*[F.min(c).alias(c) for c in same], *[F.max(c).alias(f"last_{c}") for c in same])
    known = stored(single.where(" AND ".join(f"{c} = last_{c}" for c in same)).select("doc_id", *same), "document-words")
    firsts = known.groupBy(*same).agg(F.min("doc_id").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return known.join(stored(firsts, "first-copies"), same).where("doc_id > low").select("doc_id", "n_words")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, windows): each document's windows that a document with a smaller doc_id has too, by word position and mark.

    Of a copy, only as many windows are listed as cover its words. Both levels
    combine rows before they shuffle, so a passage that a third of all documents
    share costs one row per task and window.
    """
    copies = stored(copied_documents(docs), "copied-documents")
    last = F.col("n_words") - WINDOW_WORDS
    starts = F.array_append(F.sequence(F.lit(0), last, F.lit(WINDOW_WORDS)), last)
    covered = copies.select(
        "doc_id", F.transform(starts, lambda x: F.struct(x.alias("start"), F.lit(ANY_WORDS).alias("mark"))).alias("windows")
    )
    prefixes = stored(
        docs.mapInArrow(_prefix_batches, "prefix long, doc_id long").join(copies.select("doc_id"), "doc_id", "left_anti"),
        "passage-prefixes",
    )
    shared = prefixes.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    live = stored(
        prefixes.join(shared, "prefix").groupBy("doc_id").agg(F.collect_set("prefix").alias("prefixes")), "live-prefixes"
    )
    ids = stored(live.select("doc_id"), "live-documents")
    windows = stored(
        with_ids(docs, ids)
        .join(live, "doc_id")
        .select("doc_id", "text", "prefixes")
        .mapInArrow(_window_batches, "prefix long, window long, doc_id long, start int"),
        "live-windows",
    )
    # Stored, so that the join below reads plain shuffles, of which Spark splits the crowded partitions.
    nodes = stored(
        windows.groupBy("prefix", "window")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high")
        .drop("high"),
        "repeated-nodes",
    )
    repeats = windows.join(nodes, ["prefix", "window"]).where("doc_id > low").groupBy("doc_id")
    found = F.struct("start", F.shiftrightunsigned("window", 33).cast("int").alias("mark"))
    return stored(repeats.agg(F.collect_list(found).alias("windows")).unionByName(covered), "repeated-windows")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with each passage of 50 words or more only in the document with the smallest doc_id.

    A word goes if it lies in a window of 50 words that also starts in a
    document with a smaller doc_id, judged on the texts as given; the white
    space after it goes too, the rest of the text stays as it is. All columns
    are kept; other texts, null ones included, are returned unchanged. Rows
    that repeat a doc_id count as one document and keep what only they share,
    as do rows without a doc_id.
    """
    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    repeats = repeated_windows(known)
    ids = stored(repeats.select("doc_id"), "repeating-documents")
    windows = "windows" + "_" * max(map(len, docs.columns))  # a name that no column has
    touched = with_ids(docs, ids).join(repeats.withColumnRenamed("windows", windows), "doc_id")
    cut = touched.select(*docs.columns, windows).mapInArrow(_cut_batches, docs.schema)
    return with_ids(docs, ids, "left_anti").select(*docs.columns).unionByName(cut)


def passage_report(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and the digest of the words that stay, joined by one space."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    left = remove_repeated_passages(docs.select("doc_id", "text", words.alias("n_words")))
    return left.select(
        "doc_id",
        "n_words",
        (F.col("n_words") - words).alias("n_removed"),
        F.sha2(F.trim(normalised(F.col("text"))), 256).alias("kept_sha256"),
    )
