"""The trie of conversations that start with the same turns, as a table of its nodes.

Conversations are sorted by their turns, so those that share a prefix stand
together. What matters of two neighbours is how many turns they share. Over
these numbers, a sparse table gives the minimum of any range, and each prefix
finds the first and last conversation that have it by binary search, on its
own. All measures of a node then follow from sums over its range.

Sorting spreads even equal conversations over all tasks, and a task works on
blocks of bounded size. A node that reaches past a block's edge is put together
from its parts; a block has no more of them than its outer conversations turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.llm.scratch import stored
from petstar.session import checkpoint_dir

BLOCK_CONVERSATIONS = 100_000
WORD = r"[^\x20\x09-\x0D]+"
_NO_IDS = hashlib.sha256(b"").hexdigest()
_PARTS = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, key binary, parent_key binary, ends array<long>"
)


def conversation_turns(rows: DataFrame) -> DataFrame:
    """(conv_id, turns): the turns (role, text) of each conversation of ``rows`` (conv_id, turn, role, text).

    They stand in order of turn, null first; ties in order of role and text.
    Null roles and texts are empty.
    """
    blank = lambda name: F.coalesce(name, F.lit("")).alias(name)
    turns = F.transform(F.array_sort(F.collect_list("row")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.select("conv_id", F.struct("turn", blank("role"), blank("text")).alias("row")).groupBy("conv_id").agg(turns.alias("turns"))


class SparseTable:
    """Minima over ranges of ``values``: level k holds those of all ranges of 2**k values."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from each ``first`` to its ``last``, both included."""
        found = np.empty(len(first), dtype=self.levels[0].dtype)
        level = np.frexp(last - first + 1)[1] - 1
        for k, values in enumerate(self.levels):
            own = level == k
            found[own] = np.minimum(values[first[own]], values[last[own] - (1 << k) + 1])
        return found

    def right_extent(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last place that is reached from ``start`` over values of ``least`` or more."""
        at = start.copy()
        for k, values in reversed(list(enumerate(self.levels))):
            fits = at + 1 < len(values)
            fits[fits] = values[at[fits] + 1] >= least[fits]
            at[fits] += 1 << k
        return at

    def left_extent(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first place from which ``start`` is reached over values of ``least`` or more."""
        at = start.copy()
        for k, values in reversed(list(enumerate(self.levels))):
            begin = at - (1 << k) + 1
            fits = begin >= 0
            fits[fits] = values[begin[fits]] >= least[fits]
            at[fits] -= 1 << k
        return at


def shared_turns(one: list[bytes] | None, other: list[bytes] | None) -> int:
    """How many turns both begin with; -1 if either is no conversation."""
    if one is None or other is None:
        return -1
    same = 0
    for a, b in zip(one, other):
        if a != b:
            break
        same += 1
    return same


def _key(turns: list[bytes], depth: int) -> bytes:
    return hashlib.sha256(b"".join(turns[:depth])).digest()


def block_nodes(ids: list[int], turns: list[list[bytes]], words: list[list[int]], before: int, after: int) -> pa.RecordBatch:
    """The nodes of a run of sorted conversations, or their parts in it.

    ``before`` and ``after`` are the turns shared with the conversations next to
    the run, -1 at either end of the table. A node that goes on there has a key,
    and the ids that end at it as a list. If its parent has one, parent_key says so.
    """
    count = len(ids)
    conv = np.array(ids, dtype=np.int64)
    sizes = np.array([len(t) for t in turns], dtype=np.int64)
    shared = np.array([before, *map(shared_turns, turns, turns[1:]), after], dtype=np.int64)
    # Within the block, the first conversation starts every one of its prefixes.
    inner = shared[:-1].copy()
    inner[0] = -1
    table = SparseTable(inner)
    spoken = np.concatenate([[0], np.cumsum([n for own in words for n in own], dtype=np.int64)])
    text_start = np.concatenate([[0], np.cumsum(sizes)])
    # Words in the first d turns of conversation i; none for the root's depth of 0 and less.
    said = lambda i, d: spoken[text_start[i] + np.maximum(d, 0)] - spoken[text_start[i]]

    new = sizes - inner
    start = np.repeat(np.arange(count), new)
    first_node = np.concatenate([[0], np.cumsum(new)])
    depth = np.arange(first_node[-1]) - np.repeat(first_node[:-1], new) + np.repeat(inner, new) + 1
    last = table.right_extent(start, depth)
    node_at = lambda i, d: first_node[i] + d - inner[i] - 1
    parent = np.where(depth > 0, node_at(table.left_extent(start, depth - 1), depth - 1), -1)

    total = lambda values: np.concatenate([[0], np.cumsum(values)])
    between = lambda sums: sums[last + 1] - sums[start]
    leaf = between(total(shared[1:] < sizes))
    # A conversation saves the words that it shares with the one before it, from the node's own turn on.
    follows = shared[:-1][start] >= depth
    kept = between(total(said(np.arange(count), shared[:-1]))) - np.where(follows, 0, said(start, shared[:-1][start]))
    saved = kept - (last - start + follows) * said(start, depth - 1)
    own = node_at(table.left_extent(np.arange(count), sizes), sizes)
    ends = np.bincount(own, minlength=len(depth))
    begun = depth > shared[:-1][start]
    children = np.bincount(parent[begun & (parent >= 0)], minlength=len(depth))

    going_on = (~begun) | (shared[1:][last] >= depth)
    keys = [_key(turns[i], d) if on else None for i, d, on in zip(start.tolist(), depth.tolist(), going_on.tolist())]
    smallest = SparseTable(conv).minimum(start, last)
    finished, lists = [], []
    for i, n, on in zip(start.tolist(), ends.tolist(), going_on.tolist()):
        # Those that end at a node are the first of its range.
        finished.append(None if on else hashlib.sha256(",".join(map(str, ids[i : i + n])).encode()).hexdigest() if n else _NO_IDS)
        lists.append(ids[i : i + n] if on else None)
    columns = {
        "conv_id": smallest,
        "depth": depth,
        "parent_conv_id": pa.array(smallest[parent], mask=(parent < 0) | going_on[parent]),
        "n_convs": last - start + 1,
        "n_children": children,
        "n_leaves": leaf,
        "saved_tokens": saved,
        "ends_sha256": pa.array(finished, type=pa.string()),
        "key": pa.array(keys, type=pa.binary()),
        "parent_key": pa.array([keys[p] if p >= 0 else None for p in parent.tolist()], type=pa.binary()),
        "ends": pa.array(lists, type=pa.list_(pa.int64())),
    }
    return pa.RecordBatch.from_pydict(columns)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = first or batch.slice(0, 1)
            last = batch.slice(batch.num_rows - 1)
    if first:
        yield pa.RecordBatch.from_arrays([first.column("part"), first.column("keys"), last.column("keys")], names=["part", "first", "last"])


def _parts(joints: dict[int, tuple[int, int]], block: int):
    """Cuts a task's sorted conversations into blocks; ``joints`` has the turns shared across each task's edges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, turns, words, before, part = [], [], [], -1, None
        for batch in batches:
            for i, own_part, own, said in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "keys", "words"))):
                if part is None:
                    part, before = own_part, joints[own_part][0]
                if len(ids) == block:
                    after = shared_turns(turns[-1], own)
                    yield block_nodes(ids, turns, words, before, after)
                    ids, turns, words, before = [], [], [], after
                ids.append(i)
                turns.append(own)
                words.append(said)
        if ids:
            yield block_nodes(ids, turns, words, before, joints[part][1])

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each key's ids, which come in order; only the digest's own state stays in memory."""
    key, digest = None, None
    row = lambda: pa.RecordBatch.from_pydict({"key": pa.array([key], type=pa.binary()), "digest": [digest.hexdigest()]})
    for batch in batches:
        for own, i in zip(batch.column("key").to_pylist(), batch.column("id").to_pylist()):
            if own != key:
                if digest:
                    yield row()
                key, digest = own, hashlib.sha256(str(i).encode())
            else:
                digest.update(f",{i}".encode())
    if digest:
        yield row()


def prefix_nodes(conversations: DataFrame, block: int = BLOCK_CONVERSATIONS) -> DataFrame:
    """One row per distinct sequence of first turns in ``conversations`` (conv_id, turns).

    Columns: conv_id, the smallest of the conversations that start with it (its
    members); depth, its turns, 0 for the root; parent_conv_id, that of the
    prefix one turn shorter; n_convs, members; n_children, prefixes one turn
    longer; n_leaves, childless ones among itself and all longer ones;
    saved_tokens, the words of turns that members need not repeat if each
    prefix from here on is stored once; ends_sha256, the SHA-256 of the ids of
    members that end here, ascending and joined by commas.

    Rows without a conv_id are no conversations. Null turns are none; repeated
    rows count as often as they stand there. An empty table has no nodes.
    """
    spark = conversations.sparkSession
    checkpoint_dir(spark)
    turn_key = lambda t: F.unhex(F.md5(F.concat_ws(":", F.char_length(t["role"]), t["role"], t["text"]).cast("binary")))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    ranged = (
        conversations.where("conv_id IS NOT NULL")
        .select(
            "conv_id",
            F.transform(turns, turn_key).alias("keys"),
            F.transform(turns, lambda t: F.regexp_count(t["text"], F.lit(WORD))).alias("words"),
        )
        .repartitionByRange("keys", "conv_id")
        .sortWithinPartitions("keys", "conv_id")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    # One row per task: its first and last conversation.
    edges = ranged.mapInArrow(_edges, "part int, first array<binary>, last array<binary>").collect()
    edges.sort(key=lambda e: e["part"])
    between = [shared_turns(a["last"], b["first"]) for a, b in zip(edges, edges[1:])]
    joints = {e["part"]: joint for e, *joint in zip(edges, [-1, *between], [*between, -1])}
    parts = stored(ranged.mapInArrow(_parts(joints, block), _PARTS), "trie-parts")

    crossing = parts.where("key IS NOT NULL")
    ends = crossing.select("key", F.explode("ends").alias("id")).repartition("key").sortWithinPartitions("key", "id")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    joined = stored(
        crossing.groupBy("key", "depth", "parent_key")
        .agg(F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in sums))
        .join(ends.mapInArrow(_digests, "key binary, digest string"), "key", "left")
        .withColumn("ends_sha256", F.coalesce("digest", F.lit(_NO_IDS))),
        "trie-joined",
    )
    columns = ["conv_id", "depth", *sums, "ends_sha256", "parent_key"]
    whole = parts.where("key IS NULL").select(*columns, "parent_conv_id").unionByName(
        joined.select(*columns, F.lit(None).cast("long").alias("parent_conv_id"))
    )
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    named = whole.where("parent_key IS NULL").drop("parent_key")
    return named.unionByName(whole.where("parent_key IS NOT NULL").drop("parent_conv_id").join(parents, "parent_key").drop("parent_key")).select(
        "conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"
    )
