"""Connected components of a bipartite membership graph by min-label propagation.

Items (here book keys) belong to groups (a shared page, a shared normalised
name); two items are connected when they share a group, transitively. Each
round, a group takes the smallest label among its members, and an item the
smallest label among its groups. Both steps are grouped ``min`` aggregates
that combine map-side, so a very large group never gathers its members in one
task, and no pair of members is ever formed. Each round also jumps pointers:
a label is itself an item of the component, so an item takes its label's
label too. Plain propagation needs as many rounds as the longest chain of
shared groups; with the jump, a chain of n keys settles in about log2(n)
rounds. Labels are checkpointed every round to keep the plan short; rounds
stop when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from lectern.session import materialise


def connected_components(membership: DataFrame, item: str = "item", group: str = "group",
                         max_rounds: int | None = None) -> DataFrame:
    """(item, component, size): the component's label is its smallest item."""
    edges = materialise(membership.select(item, group).distinct())
    labels = materialise(edges.groupBy(item).agg(F.min(item).alias("label")))
    rounds, changed = 0, 1
    while changed:
        if max_rounds is not None and rounds == max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
        rounds += 1
        group_label = (edges.join(labels, item).groupBy(group).agg(F.min("label").alias("glabel")))
        proposed = (edges.join(group_label, group).groupBy(item).agg(F.min("glabel").alias("label")))
        step = (proposed.join(labels.withColumnRenamed("label", "old"), item)
                .select(item, F.least("label", "old").alias("label"), "old"))
        # Pointer jump: many items share one label, but each label is one item's row,
        # so the lookup side holds one row per key and a skewed label is split by AQE.
        via = step.select(F.col(item).alias("via"), F.col("label").alias("via_label"))
        merged = materialise(
            step.join(via, step["label"] == via["via"], "left")
            .select(item, F.least("label", F.coalesce("via_label", "label")).alias("label"), "old"))
        changed = merged.where(F.col("label") != F.col("old")).limit(1).count()
        labels = merged.select(item, "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(item, F.col("label").alias("component"), "size")
