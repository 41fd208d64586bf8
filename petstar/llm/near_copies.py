"""Near duplicates by order-sensitive MinHash, verified by banded alignment.

A document's k-mers (runs of five words) are labelled with their occurrence
number, so that repetitions count. Each of several hash orders picks the
document's smallest labelled k-mers and keeps them in text order; documents
that agree on such a pick are candidates. Unlike plain MinHash, this rewards a
common order of the text, as edit similarity does. Candidates are verified by
aligning their labelled k-mers near the diagonal.

Texts with a common pick form a bucket. First, each is compared with one text
of its bucket, the hub. That joins most copies, but not those that resemble
other copies and not the hub. So all pairs of a bucket that are still in
different groups are compared as well: first a few for each text, chosen by
hash, then more, until every pair had its turn. As groups grow together,
most pairs need no comparison any more. Of the others, word counts rule out
those that cannot align. A task that holds two blocks of a bucket's texts
compares them there, each pair in one bucket only, and returns nothing but the
links that join two groups.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.llm.scratch import discard, stored, with_ids
from petstar.llm.words import Words, hashed_words, mix
from petstar.operators.graph import member_components

KMER_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
PICKS = 2
HUB_ORDERS = 3
#: Pairs that a text is compared in per bucket, about, before groups are joined anew; each round has so many times more.
TURNS = 32
#: Texts of a bucket, and words in them, that one row holds while pairs are compared; a longer text is a block of its own.
BLOCK_TEXTS = 1024
BLOCK_WORDS = 500_000
PROFILE_BINS = 128
_PAIRS_AT_ONCE = 1 << 15
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
_ODD = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def labelled_kmers(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, label) of every k-mer in text order; label is a hash of the k-mer and its occurrence number.

    A text of fewer than ``length`` words has one k-mer, all its words; an
    empty text has none.
    """
    at, hashes = words.spans(length)
    short = np.flatnonzero((words.counts > 0) & (words.counts < length))
    if len(short):
        at = np.concatenate([at, words.bounds[short]])
        hashes = np.concatenate([hashes, words.whole()[short]])
        order = np.argsort(at, kind="stable")
        at, hashes = at[order], hashes[order]
    text = np.searchsorted(words.bounds, at, side="right") - 1
    own = mix(hashes + text.astype(np.uint64) * _ODD[0])
    order = np.argsort(own, kind="stable")
    place = np.arange(len(own))
    heads = np.concatenate([[True], own[order][1:] != own[order][:-1]]) if len(own) else np.zeros(0, dtype=bool)
    occurrence = np.empty(len(own), dtype=np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(heads, place, 0))
    return text, mix(hashes + occurrence * _ODD[1])


def order_sketches(text: np.ndarray, labels: np.ndarray, sketches: int, picks: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text with k-mers, one hash per sketch of its ``picks`` smallest k-mers in text order."""
    heads = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    sizes = np.diff(np.append(heads, len(text)))
    place = np.arange(len(text))
    found = np.empty((len(heads), sketches), dtype=np.uint64)
    for sketch in range(sketches):
        ranks = mix(labels ^ _ODD[2 + sketch])
        chosen, places = [], []
        for _ in range(picks):
            least = np.minimum.reduceat(ranks, heads)
            hit = ranks == np.repeat(least, sizes)
            chosen.append(least)
            places.append(np.maximum.reduceat(np.where(hit, place, -1), heads))
            ranks[hit] = _LAST
        order = np.argsort(np.stack(places), axis=0, kind="stable")
        combined = np.full(len(heads), sketch, dtype=np.uint64)
        for least in np.take_along_axis(np.stack(chosen), order, axis=0):
            combined = mix(combined * _ODD[0] + least)
        found[:, sketch] = combined
    return text[heads], found


def word_profiles(words: Words) -> np.ndarray:
    """For each text, how many of its words fall in each of ``PROFILE_BINS`` classes, up to 255."""
    texts = len(words.counts)
    cells = np.repeat(np.arange(texts), words.counts) * PROFILE_BINS + (words.hashes % np.uint64(PROFILE_BINS)).astype(np.int64)
    found = np.bincount(cells, minlength=texts * PROFILE_BINS)
    return np.minimum(found, 255).astype(np.uint8).reshape(texts, PROFILE_BINS)


def may_align(left: np.ndarray, right: np.ndarray, n: np.ndarray, m: np.ndarray, similarity: float) -> np.ndarray:
    """Whether pairs of texts with these profiles and numbers of words can have enough words in common.

    Each word that only one text has changes one class by one, so the profiles
    differ by no more than such words.
    """
    apart = np.abs(left.astype(np.int16) - right).sum(axis=1, dtype=np.int64)
    longest = np.maximum(n, m)
    return (np.minimum(n, m) >= similarity * longest) & ((n + m - apart) / 2 >= similarity * longest - 1e-6)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for words in hashed_words(batch.column("text")):
            texts = len(words.counts)
            keys = np.zeros((texts, SKETCHES), dtype=np.uint64)
            text, labels = labelled_kmers(words, KMER_WORDS)
            if len(text):
                which, found = order_sketches(text, labels, SKETCHES, PICKS)
                keys[which] = found
            empty = words.counts == 0
            profiles = pa.py_buffer(word_profiles(words))
            profile_ends = pa.py_buffer(np.arange(texts + 1, dtype=np.int32) * PROFILE_BINS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(done, texts),
                    pa.array(words.whole().view(np.int64), mask=empty),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(texts + 1, dtype=np.int32) * SKETCHES), pa.array(keys.view(np.int64).ravel())
                    ),
                    pa.array(words.counts.astype(np.int64)),
                    pa.Array.from_buffers(pa.binary(), texts, [None, profile_ends, profiles]),
                ],
                names=["doc_id", "content", "keys", "words", "profile"],
            )
            done += texts


def aligned_share(left: np.ndarray, right: np.ndarray, words: tuple[int, int], length: int, similarity: float) -> float:
    """Share of the longer text's words that align with the other text in order.

    ``left`` and ``right`` are the texts' labelled k-mers. Equal labels whose
    places differ by more than the edits that ``similarity`` allows lie outside
    the band and are left out; of the rest, the longest series that ascends in
    both texts counts, with all words that its k-mers cover.
    """
    longest = max(words)
    if not longest or min(words) < similarity * longest:
        return 0.0
    _, a, b = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    near = np.abs(a - b) <= (1 - similarity) * longest + 1
    order = np.argsort(a[near])
    a, b = a[near][order], b[near][order]
    if len(b) and not (np.diff(b) > 0).all():
        a, b = _ascending(a, b)
    if not len(b):
        return 0.0
    if min(words) < length:
        return min(words) / longest
    return min(int(np.minimum(np.diff(x), length).sum()) + length for x in (a, b)) / longest


def _ascending(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest part of the pairs, ordered by ``a``, in which ``b`` ascends."""
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(b)
    for i, value in enumerate(b.tolist()):
        k = bisect_left(tails, value)
        before[i] = ends[k - 1] if k else -1
        tails[k : k + 1] = [value]
        ends[k : k + 1] = [i]
    series, i = [], ends[-1]
    while i >= 0:
        series.append(i)
        i = before[i]
    series.reverse()
    return a[series], b[series]


def _text_kmers(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for words in hashed_words(texts):
        text, labels = labelled_kmers(words, KMER_WORDS)
        cuts = np.searchsorted(text, np.arange(len(words.counts) + 1))
        for i, count in enumerate(words.counts):
            yield int(count), labels[cuts[i] : cuts[i + 1]]


def _verified_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [
            aligned_share(left, right, (n, m), KMER_WORDS, SIMILARITY) >= SIMILARITY
            for (n, left), (m, right) in zip(
                _text_kmers(batch.column("text")), _text_kmers(batch.column("hub_text")), strict=True
            )
        ]
        yield batch.select(["member", "hub"]).filter(pa.array(near, type=pa.bool_()))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (member, hub) whose ``texts`` (doc_id, text) are similar."""
    return stored(
        pairs.join(texts.withColumnRenamed("doc_id", "member"), "member")
        .join(texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text")), "hub")
        .select("member", "hub", "text", "hub_text")
        .mapInArrow(_verified_batches, "member long, hub long"),
        "near-links",
    )


def _components(links: DataFrame) -> DataFrame:
    edges = links.union(links.select(F.col("hub").alias("member"), "hub"))
    return member_components(edges.select("member"), edges)


def _kmer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled k-mers by half of their bits, which tell those of two texts apart well enough."""
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            part = batch.slice(first, 500)
            kmers = [labels.astype(np.uint32).tobytes() for _, labels in _text_kmers(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(kmers, type=pa.binary())], names=["member", "kmers"])


class _Block:
    """Texts of a bucket, column by column."""

    def __init__(self, rows: pa.StructArray) -> None:
        self.member, self.label, self.words = (rows.field(x).to_numpy() for x in ("member", "label", "words"))
        self.keys = rows.field("keys").flatten().to_numpy().reshape(-1, SKETCHES)
        self.profiles = np.frombuffer(b"".join(rows.field("profile").to_pylist()), dtype=np.uint8).reshape(-1, PROFILE_BINS)
        self.kmers = [np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in rows.field("kmers")]


def _candidates(one: _Block, other: _Block, key: int, members: int, first: int, last: int) -> Iterator[tuple[int, int]]:
    """Pairs of different groups whose turn it is, whose first common bucket this is and that have enough in common to align."""
    step = max(1, _PAIRS_AT_ONCE // len(other.member))
    for at in range(0, len(one.member), step):
        part = slice(at, at + step)
        turn = mix(mix(one.member[part].view(np.uint64))[:, None] + mix(other.member.view(np.uint64))[None, :])
        turn = (turn >> np.uint64(11)).astype(float) * (members / (1 << 53))
        x, y = np.nonzero((one.label[part, None] != other.label[None, :]) & (turn >= first) & (turn < last))
        x += at
        same = one.keys[x] == other.keys[y]
        own = one.keys[x, same.argmax(axis=1)] == key
        x, y = x[own], y[own]
        near = may_align(one.profiles[x], other.profiles[y], one.words[x], other.words[y], SIMILARITY)
        x, y = x[near], y[near]
        for i, rows in zip(*_groups(x)):
            longest = np.maximum(one.words[i], other.words[y[rows]])
            enough = covered_words(one.kmers[i], [other.kmers[j] for j in y[rows].tolist()]) >= SIMILARITY * longest - 1e-6
            yield from ((int(i), j) for j in y[rows][enough].tolist())


def _groups(values: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """The distinct ``values``, which ascend, and where each stands."""
    found, starts = np.unique(values, return_index=True)
    return found, [slice(a, b) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(values)])]


def covered_words(text: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """For each other text, at most how many of its words lie in k-mers that ``text`` has too, in whatever order."""
    sizes = np.array([len(kmers) for kmers in others])
    kmers, own = np.concatenate(others), np.repeat(np.arange(len(others)), sizes)
    place = np.searchsorted(known := np.sort(text), kmers)
    at = np.flatnonzero(known[np.minimum(place, len(known) - 1)] == kmers)
    # A k-mer covers the words up to the next common one, if that begins in it.
    steps = np.where(np.diff(own[at], append=-1) == 0, np.diff(at, append=0), KMER_WORDS)
    return np.bincount(own[at], np.minimum(steps, KMER_WORDS), minlength=len(others))


def _joining_links(first: int, last: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares the pairs of two blocks whose turn is in first..last and returns links that join two groups.

    Without ``outside``, a block's texts that are not in the hub's group are compared with all of the block.
    A pair's turn is a hash of it, spread evenly over the number of texts in the bucket.
    """

    def links(one: _Block, other: _Block, key: int, members: int) -> list[tuple[int, int]]:
        above: dict[int, int] = {}

        def group(label: int) -> int:
            while label in above:
                label = above[label]
            return label

        found = []
        for i, j in _candidates(one, other, key, members, first, last):
            a, b = group(int(one.label[i])), group(int(other.label[j]))
            if a == b:
                continue
            sizes = int(one.words[i]), int(other.words[j])
            if aligned_share(one.kmers[i], other.kmers[j], sizes, KMER_WORDS, SIMILARITY) >= SIMILARITY:
                above[max(a, b)] = min(a, b)
                found.append((int(one.member[i]), int(other.member[j])))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, members, outside, block in zip(*(batch.column(x) for x in ("key", "members", "outside", "block"))):
                one = outside.values if outside.is_valid else block.values.filter(block.values.field("apart"))
                found += links(_Block(one), _Block(block.values), key.as_py(), members.as_py())
            table = np.array(found, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(table.max(axis=1)), pa.array(table.min(axis=1))], names=["member", "hub"])

    return run


def _open_blocks(
    buckets: DataFrame, hubs: DataFrame, texts: DataFrame, labels: DataFrame, candidates: DataFrame, more_than: int
) -> DataFrame:
    """(key, members, parts, part, block): texts of buckets in which some, marked ``apart``, are not in the hub's group.

    ``more_than`` leaves out smaller buckets.
    """
    heads = (
        hubs.where(F.col("members") > more_than)
        .join(labels.select(F.col("member").alias("hub"), F.col("label").alias("hub_label")), "hub")
        .select("key", "members", "parts", "hub_label")
    )
    placed = buckets.join(labels, "member").join(heads, "key")
    parted = stored(placed.where("label <> hub_label").select("key").distinct(), "open-buckets")
    texts_due = stored(placed.join(parted, "key", "left_semi"), "open-places")
    ids = stored(texts_due.select(F.col("member").alias("doc_id")).distinct(), "open-ids")
    kmers = stored(with_ids(candidates, ids).mapInArrow(_kmer_batches, "member long, kmers binary"), "open-kmers")
    entry = F.struct("member", "label", "words", "keys", "profile", "kmers", (F.col("label") != F.col("hub_label")).alias("apart"))
    blocks = stored(
        texts_due.join(texts.select("member", "words", "keys", "profile"), "member")
        .join(kmers, "member")
        .groupBy("key", "members", "parts", F.pmod(F.xxhash64("member"), F.col("parts")).cast("int").alias("part"))
        .agg(F.collect_list(entry).alias("block")),
        "open-blocks",
    )
    discard(parted, texts_due, ids, kmers)
    return blocks


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (member, label) after ``links`` joined some of their groups."""
    ends = (labels.select(F.col("member").alias(end), F.col("label").alias(f"{end}_label")) for end in ("member", "hub"))
    groups = links.join(next(ends), "member").join(next(ends), "hub")
    groups = groups.select(F.col("member_label").alias("member"), F.col("hub_label").alias("hub")).distinct()
    moved = stored(_components(groups).select(F.col("member").alias("label"), F.col("label").alias("joined")), "joined-groups")
    return stored(labels.join(moved, "label", "left").select("member", F.coalesce("joined", "label").alias("label")), "group-labels")


def _all_groups(links: DataFrame, buckets: DataFrame, hubs: DataFrame, texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """(member, label) after comparing all pairs of each bucket that are not in one group yet."""
    labels = texts.select("member").join(_components(links), "member", "left")
    labels = stored(labels.select("member", F.coalesce("label", "member").alias("label")), "group-labels")
    first, last = 0, TURNS
    while True:
        # A bucket of two is its hub and one other text, which have been compared.
        blocks = _open_blocks(buckets, hubs, texts, labels, candidates, max(first, 2))
        largest = blocks.agg(F.max("members")).first()[0]
        if largest is None:
            return labels
        outside = F.filter("block", lambda text: text["apart"])
        whole = blocks.where("parts = 1").select("key", "members", F.lit(None).cast(blocks.schema["block"].dataType).alias("outside"), "block")
        others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        parted = (
            blocks.where("parts > 1")
            .select("key", "members", "parts", outside.alias("outside"))
            .where(F.size("outside") > 0)
            .select("key", "members", "outside", others)
            .join(blocks.select("key", "part", "block"), ["key", "part"])
        )
        new = stored(
            whole.unionByName(parted.select(*whole.columns)).mapInArrow(_joining_links(first, last), "member long, hub long"),
            "joining-links",
        )
        discard(blocks)
        if new.limit(1).count():
            labels = _joined(labels, new)
        if largest <= last:
            return labels
        first, last = last, last * TURNS


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, group_id, kept.

    Documents of which at least 0.8 aligns, over runs of five words, form a
    group with all that they reach through such links. Pairs that share at least
    0.8 of all their runs (Jaccard) practically always meet. With edits scattered
    over the text, few runs stay equal, so that such pairs may be missed although
    they align. A group's group_id is its smallest
    doc_id and the document with it is kept. Texts with the same words are
    compared once. Every two documents that share a bucket are compared, unless
    other links have joined them before. Null, empty and
    blank texts resemble nothing and stay. Rows that repeat a doc_id share its
    group; rows without one stay ungrouped, with a null group_id.
    """
    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    sketched = stored(
        known.mapInArrow(_sketch_batches, "doc_id long, content long, keys array<long>, words long, profile binary")
        .withColumn("content", F.when(F.col("content").isNotNull(), F.struct("content", F.col("keys")[0].alias("key")))),
        "order-sketches",
    )
    texts = stored(
        sketched.where("content IS NOT NULL")
        .groupBy("content")
        .agg(F.min("doc_id").alias("member"), *(F.first(x).alias(x) for x in ("keys", "words", "profile"))),
        "sketched-texts",
    )
    picks = texts.select("member", "words", F.posexplode("keys").alias("sketch", "key"))
    parts = F.greatest(F.ceil(F.col("members") / BLOCK_TEXTS), F.ceil(F.col("words") / BLOCK_WORDS)).cast("int")
    turn = F.xxhash64("member", F.col("sketch") % HUB_ORDERS)
    hubs = stored(
        picks.groupBy("sketch", "key")
        .agg(F.min(F.struct(turn.alias("turn"), "member"))["member"].alias("hub"), F.count(F.lit(1)).alias("members"), F.sum("words").alias("words"))
        .where("members > 1")
        .select("key", "hub", "members", parts.alias("parts")),
        "bucket-hubs",
    )
    buckets = stored(picks.select("key", "member").join(hubs.select("key", "hub"), "key"), "buckets")
    pairs = stored(
        buckets.where("member <> hub")
        .select(F.least("member", "hub").alias("hub"), F.greatest("member", "hub").alias("member"))
        .distinct(),
        "candidate-pairs",
    )
    ids = stored(pairs.select(F.explode(F.array("member", "hub")).alias("doc_id")).distinct(), "candidate-ids")
    candidates = stored(with_ids(known, ids), "candidate-texts")
    labels = _all_groups(_verified(pairs, candidates), buckets.select("key", "member"), hubs, texts, candidates)
    groups = texts.join(labels, "member").select("content", F.col("label").alias("group_id"))
    found = sketched.join(groups, "content", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))
    unnamed = docs.where("doc_id IS NULL").select("doc_id", F.lit(None).cast("long").alias("group_id"))
    return found.unionByName(unnamed).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("group_id")))
