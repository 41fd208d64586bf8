"""Connected components of a bipartite graph, by min-label propagation on Spark.

Members (such as customer snapshots) link through hubs (such as an email or
a source id) instead of to each other, so a group of m members costs m edges,
never m^2 pairs. Every round sends each hub the smallest label among its
members and each member the smallest label among its hubs; each round is two
aggregations with map-side combine, so a huge hub is one partial row per task.
A label is itself a member of the component, so each round also replaces a
member's label by its label's label (pointer jumping): a label travels twice
as far per round, and a long chain settles in about log2(length) rounds
instead of one round per link. Members that share a label look it up in parts,
so that a component with a large share of all members is no single task. Labels are checkpointed every round to keep
the lineage short, and the loop ends when no label changes.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petstar.session import checkpoint_dir

LABEL_PARTS = 64


def member_components(members: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(member, label): label is the smallest member in its component.

    ``members`` has a column ``member``; ``edges`` has ``member`` and ``hub``.
    Members without edges form their own components. Rounds go on until no
    label changes, unless ``max_rounds`` sets a limit, beyond which this raises.
    """
    checkpoint_dir(members.sparkSession)
    links = edges.select("member", "hub").distinct().checkpoint(eager=True)
    labels = members.select("member").distinct().withColumn("label", F.col("member")).checkpoint(eager=True)
    for _ in count() if max_rounds is None else range(max_rounds):
        hubs = links.join(labels, "member").groupBy("hub").agg(F.min("label").alias("hub_label"))
        reached = links.join(hubs, "hub").groupBy("member").agg(F.min("hub_label").alias("reached"))
        stepped = labels.join(reached, "member", "left").select(
            "member",
            F.least("label", F.coalesce("reached", "label")).alias("label"),
            F.col("label").alias("old"),
            F.pmod(F.xxhash64("member"), F.lit(LABEL_PARTS)).alias("part"),
        )
        # The current label of each label in use, once for every part of its members.
        jumps = stepped.select("label", "part").distinct().join(
            labels.select(F.col("member").alias("label"), F.col("label").alias("jump")), "label"
        )
        updated = (
            stepped.join(jumps, ["label", "part"], "left")
            .select("member", F.least("label", F.coalesce("jump", "label")).alias("label"), "old")
            .checkpoint(eager=True)
        )
        changed = updated.where(F.col("label") < F.col("old")).limit(1).count()
        labels = updated.select("member", "label")
        if changed == 0:
            return labels
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
