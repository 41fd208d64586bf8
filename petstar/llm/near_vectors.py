"""Vectors with a cosine of 0.9 or more, by a forest of random-projection trees.

Each tree splits the space again and again by a random direction, at the median
of a sample. Vectors near a cut go to both sides, so close vectors seldom part,
and hardly ever in all trees. Only vectors of one leaf are compared. A leaf may
hold a crowd of copies: it is then cut into blocks, and each pair of blocks is
a task of bounded size. A pair that meets in several leaves counts in the first
of them only, so links are counted without being listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.llm.scratch import stored
from petstar.operators.graph import member_components

COSINE = 0.9
TREES = 4
#: Vectors that a leaf should hold before those near its cuts are added.
LEAF_VECTORS = 1000
#: Half the width of the strip around a cut whose vectors go to both sides.
MARGIN = 0.03
#: Vectors from which the cuts are taken, whatever the input.
SAMPLE_VECTORS = 50_000
BLOCK_VECTORS = 2000


class Forest:
    """Random directions for each level of each tree, and a cut for each node."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int) -> None:
        draw = np.random.default_rng(17)
        self.depth = depth
        self.directions = draw.normal(size=(trees, depth, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.cuts = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            places = sample @ self.directions[tree].T
            node = np.ones(len(sample), dtype=np.int64)
            for level in range(depth):
                for own in range(1 << level, 2 << level):
                    inside = places[node == own, level]
                    self.cuts[tree, own] = np.median(inside) if len(inside) else 0.0
                node = 2 * node + (places[:, level] > self.cuts[tree, node])

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for each leaf that each row belongs to, ordered by row."""
        rows, leaves = [], []
        for tree, (directions, cuts) in enumerate(zip(self.directions, self.cuts)):
            places = vectors @ directions.T
            row, node = np.arange(len(vectors)), np.ones(len(vectors), dtype=np.int64)
            for level in range(self.depth):
                beyond = places[row, level] - cuts[node]
                left, right = beyond <= MARGIN, beyond >= -MARGIN
                row = np.concatenate([row[left], row[right]])
                node = np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            leaves.append(node + (tree << (self.depth + 1)))
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort([leaf, row])
        return row[order], leaf[order]


def _placed(forest: Forest):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = np.stack(batch.column("unit").to_numpy(zero_copy_only=False))
            row, leaf = forest.leaves(vectors)
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            own = pa.ListArray.from_arrays(pa.array(bounds), pa.array(leaf))
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf), batch.column("vec_id").take(pa.array(row)), batch.column("unit").take(pa.array(row)), own.take(pa.array(row))],
                names=["leaf", "vec_id", "unit", "leaves"],
            )

    return place


def _met_before(left: pd.Series, right: pd.Series, leaf: int) -> np.ndarray:
    """Whether the vectors of each pair share a leaf before ``leaf``."""
    earlier = sorted({x for own in (*left, *right) for x in own if x < leaf})
    place = {x: i for i, x in enumerate(earlier)}

    def members(lists: pd.Series) -> np.ndarray:
        found = np.zeros((len(lists), len(earlier)), dtype=np.float32)
        for i, own in enumerate(lists):
            found[i, [place[x] for x in own if x < leaf]] = 1
        return found

    return members(left) @ members(right).T > 0


def compare_blocks(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """For the vectors of two blocks of a leaf: new links of each, and a smaller vector that it reaches here."""
    leaf, low, high = key
    a = rows[rows["block"] == low]
    b = rows[rows["block"] == high] if high != low else a
    near = np.stack(a["unit"]) @ np.stack(b["unit"]).T >= COSINE if len(a) and len(b) else np.zeros((len(a), len(b)), dtype=bool)
    if low == high:
        np.fill_diagonal(near, False)
    rows_a, rows_b = near.any(axis=1), near.any(axis=0)
    a, b, near = a[rows_a], b[rows_b], near[np.ix_(rows_a, rows_b)]
    if not near.size:
        return pd.DataFrame({"vec_id": [], "links": [], "hub": []}).astype("int64")
    new = near & ~_met_before(a["leaves"], b["leaves"], leaf)
    ids_a, ids_b = a["vec_id"].to_numpy(), b["vec_id"].to_numpy()
    hub_a, hub_b = ids_a.copy(), ids_b.copy()
    most = np.iinfo(np.int64).max
    while True:
        next_a = np.minimum(hub_a, np.where(near, hub_b[None, :], most).min(axis=1))
        next_b = np.minimum(hub_b, np.where(near, next_a[:, None], most).min(axis=0))
        if (next_a == hub_a).all() and (next_b == hub_b).all():
            break
        hub_a, hub_b = next_a, next_b
    found = pd.DataFrame({"vec_id": ids_a, "links": new.sum(axis=1), "hub": np.minimum(hub_a, hub_b) if low == high else hub_a})
    if low != high:
        found = pd.concat([found, pd.DataFrame({"vec_id": ids_b, "links": new.sum(axis=0), "hub": hub_b})])
    return found


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """One row per vec_id: n_links, component_id (smallest vec_id in reach) and kept.

    Two vectors link if their cosine, in double precision, is 0.9 or more.
    Vectors that are null, zero, or hold a null or non-finite component link
    with nothing, nor do vectors of different sizes. Rows that repeat a vec_id
    count as one vector, the smallest of them; rows without a vec_id as one.
    """
    vectors = embeddings.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    wide = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(wide, F.lit(0.0), lambda total, x: total + x * x))
    units = stored(
        vectors.where("vec_id IS NOT NULL")
        .select("vec_id", wide.alias("wide"), norm.alias("norm"))
        .where("norm > 0 AND norm < double('infinity')")
        .select("vec_id", F.transform("wide", lambda x: x / F.col("norm")).alias("unit"), F.size("wide").alias("width")),
        "unit-vectors",
    )
    found = None
    for width, count in sorted(units.groupBy("width").count().collect()):
        links = _links(units.where(F.col("width") == width).drop("width"), count)
        found = links if found is None else found.unionByName(links)
    if found is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = stored(found, "vector-links")
    edges = found.select(F.explode(F.array("vec_id", "hub")).alias("member"), "hub").distinct()
    labels = member_components(edges.select("member"), edges).withColumnsRenamed({"member": "vec_id", "label": "component_id"})
    return (
        vectors.select("vec_id")
        .join(found.groupBy("vec_id").agg(F.sum("links").alias("n_links")), "vec_id", "left")
        .join(labels, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _links(units: DataFrame, count: int) -> DataFrame:
    sample = units.select("unit").sample(min(1.0, SAMPLE_VECTORS / count), seed=3).limit(2 * SAMPLE_VECTORS).toPandas()
    depth = max(0, math.ceil(math.log2(max(1, min(count / LEAF_VECTORS, len(sample) / 32)))))
    width = len(units.select("unit").first()["unit"])
    forest = Forest(np.stack(sample["unit"]) if len(sample) else np.zeros((0, width)), TREES, depth)
    placed = stored(units.mapInArrow(_placed(forest), "leaf long, vec_id long, unit array<double>, leaves array<long>"), "tree-leaves")
    # At most one row per leaf, and the sample bounds the number of leaves.
    blocks = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("blocks"))
    dealt = placed.join(F.broadcast(blocks), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    return (
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .groupBy("leaf", "low", "high")
        .applyInPandas(compare_blocks, "vec_id long, links long, hub long")
    )
