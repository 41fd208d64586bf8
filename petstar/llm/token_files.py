"""Token ids as compact binary blocks, in order of doc_id.

A block holds the ids of consecutive documents. Its ids are replaced by their
rank of frequency in the block, so that common ids are small, and each rank
takes one to four bytes. The lengths stand apart from the data, as two bits
per id in control bytes: a reader looks four lengths up at once in a table of
256 rows and spreads the data with numpy, without a loop over ids.

Layout of a block (little-endian): 4 bytes ``TOKR``, uint32 number of ids,
uint32 number of ranks; uint32 id of each rank; control bytes; data bytes.
Blocks are stored in a Parquet column beside the documents' ids and token
counts, because Spark commits such files once per task even if a task runs
twice, on any shared file system.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petstar.llm.tokens import encoder

BLOCK_TOKENS = 1 << 21
#: Ids below this are counted in a table with a place for each; larger ones are sorted.
COUNTED_IDS = 1 << 22
_HEAD = "<4sII"
_HEAD_BYTES = struct.calcsize(_HEAD)
_MAGIC = b"TOKR"
#: The lengths, less one, of the four ids that a control byte describes.
_LENGTHS = np.arange(256, dtype=np.uint8)[:, None] >> np.array([0, 2, 4, 6], dtype=np.uint8) & 3
_COLUMNS = np.arange(4, dtype=np.uint8)
BLOCKS = "part int, tokens_before long, tokens long, doc_ids array<long>, doc_tokens array<long>, block binary"


def pack(ids: np.ndarray) -> bytes:
    """The block of an array of ids."""
    if len(ids) and ids.max() < COUNTED_IDS:
        counts, place = np.bincount(ids), ids
        found = np.arange(len(counts), dtype=np.uint32)
    else:
        found, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.empty(len(found), dtype=np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    values = rank[place]
    sizes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    codes[: len(ids)] = sizes
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[_COLUMNS <= sizes[:, None]]
    head = struct.pack(_HEAD, _MAGIC, len(ids), len(order))
    return b"".join([head, found[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()])


def unpack(block: bytes) -> np.ndarray:
    """The ids of a block."""
    magic, count, ranks = struct.unpack_from(_HEAD, block)
    if magic != _MAGIC:
        raise ValueError("not a token block")
    table = np.frombuffer(block, dtype="<u4", count=ranks, offset=_HEAD_BYTES)
    at = _HEAD_BYTES + 4 * ranks
    control = np.frombuffer(block, dtype=np.uint8, count=-(-count // 4), offset=at)
    sizes = _LENGTHS[control].reshape(-1)[:count]
    values = np.zeros((count, 4), dtype=np.uint8)
    values[_COLUMNS <= sizes[:, None]] = np.frombuffer(block, dtype=np.uint8, offset=at + len(control))
    return table[values.view("<u4").reshape(-1)]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every text of ``docs`` and write the blocks to the new folder ``path``.

    Each document is followed by ``end_id``; null and empty texts have nothing
    else. Blocks close after the document that fills them. Documents are dealt
    out by ranges of doc_id, so ``part`` and ``tokens_before`` (ids in earlier
    blocks of the part) give the order of all ids. Rows that repeat a doc_id
    follow each other; rows without one come first.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        ids, sizes, docs_ids = [], [], []

        def full() -> pa.RecordBatch:
            tokens = np.concatenate(ids)
            row = [part, before, len(tokens), docs_ids, np.concatenate(sizes).tolist(), pack(tokens)]
            return pa.RecordBatch.from_arrays([pa.array([v], type=f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            for found, lengths in encoder(tokenizer).slices(batch.column("text")):
                ids.append(np.insert(found, np.cumsum(lengths), end_id))
                sizes.append(lengths + 1)
                docs_ids += names[: len(lengths)]
                names = names[len(lengths) :]
                if sum(map(len, ids)) >= block_tokens:
                    yield full()
                    before += sum(map(len, ids))
                    ids, sizes, docs_ids = [], [], []
        if docs_ids:
            yield full()

    schema = pa.schema(
        [
            ("part", pa.int32()), ("tokens_before", pa.int64()), ("tokens", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("block", pa.binary()),
        ]
    )
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(blocks, BLOCKS)
        .write.option("compression", "none")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The blocks in ``path`` with ``start``, the number of ids in all blocks before."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("own"))  # one row per writing task
    starts = parts.select("part", (F.sum("own").over(Window.orderBy("part")) - F.col("own")).alias("part_start"))
    return blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("part_start") + F.col("tokens_before"))


def token_digests(blocks: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids of each document, decoded from its block."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, names, sizes, block = (batch.column(c)[row] for c in ("start", "doc_ids", "doc_tokens", "block"))
                ids = unpack(block.as_buffer())
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), pa.array(sums, type=pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return blocks.select("start", "doc_ids", "doc_tokens", "block").mapInArrow(
        digests, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
