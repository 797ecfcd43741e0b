"""Similar sets among many, by MinHash sketches, without forming pairs within a group.

A sketch keeps the least value of each of ``HASHES`` hash functions over an item's members. Two
sketches agree in a place with the probability that is the Jaccard similarity of the two sets, so
the share of agreeing places estimates it, to about 0.09 for sets half alike. Sketches are sorted
in several trees, each by other hash functions; alike items come to stand close together there,
and each item is compared only with its next neighbours. The work grows with the number of items,
however many of them share a member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASHES = 32
DEPTH = 4  # hash functions that order one tree


def sketches(members: DataFrame, item: str, *member_cols: str) -> DataFrame:
    """(item, sketch) for each item. Repeated members change nothing, and partial minima
    combine before the shuffle."""
    least = [F.min(F.hash(*member_cols, F.lit(i))).alias(f"h{i}") for i in range(HASHES)]
    return members.groupBy(item).agg(*least).select(item, F.array(*[f"h{i}" for i in range(HASHES)]).alias("sketch"))


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of places in which two sketches agree."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, same: n + same) / HASHES


def neighbours(sketched: DataFrame, item: str, *carried: str, reach: int = 4) -> DataFrame:
    """(item, other, likeness, and the ``carried`` columns of the other) for items that stand within
    ``reach`` places of each other in a tree and agree in its first hash function.

    Each pair comes in both directions, and once from every tree that brings it together. Sketches
    are compared where they stand side by side, so that they aren't sent to every pair.
    """
    placed = sketched.select(item, "sketch", *carried, F.explode(F.sequence(F.lit(0), F.lit(HASHES // DEPTH - 1))).alias("tree"))
    placed = placed.withColumns({f"d{d}": F.get("sketch", F.col("tree") * DEPTH + d) for d in range(DEPTH)})
    order = Window.partitionBy("tree", "d0").orderBy(*[f"d{d}" for d in range(1, DEPTH)], item)
    this = F.struct(item, "sketch", *carried)
    following = placed.select(this.alias("this"), F.array(*[F.lead(this, n).over(order) for n in range(1, reach + 1)]).alias("next"))
    near = following.select("this", F.explode(F.array_compact("next")).alias("that"))
    near = near.select("this", "that", likeness("this.sketch", "that.sketch").alias("likeness"))

    def direction(one: str, other: str) -> Column:
        return F.struct(F.col(f"{one}.{item}").alias(item), F.col(f"{other}.{item}").alias("other"), "likeness",
                        *[F.col(f"{other}.{c}").alias(c) for c in carried])

    return near.select(F.explode(F.array(direction("this", "that"), direction("that", "this"))).alias("pair")).select("pair.*")
