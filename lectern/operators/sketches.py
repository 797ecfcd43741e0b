"""Approximate aggregates: distinct counts and quantiles.

Both use Spark's own sketches (HyperLogLog++ and Greenwald-Khanna), which
combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_with_exact_tail(df: DataFrame, group: str, value: str, rsd: float = 0.01,
                                    exact_below: int = 100, margin: float = 2.0) -> DataFrame:
    """Per group, an estimate of distinct ``value``s that is exact for small groups.

    HyperLogLog++ estimates every group in one map-side-combined pass. Groups
    whose estimate is under ``margin * exact_below`` are then counted exactly:
    a second pass keeps only their rows, so its shuffle is bounded by the
    small groups' sizes. Relative standard error ``rsd`` keeps large groups
    far inside a 5% band.
    """
    estimates = df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("estimate"))
    small = estimates.where(F.col("estimate") < exact_below * margin).select(group)
    exact = (df.join(small, group, "left_semi").groupBy(group)
             .agg(F.count_distinct(value).alias("exact")))
    return estimates.join(exact, group, "left").select(
        group, F.coalesce(F.col("exact"), F.col("estimate")).cast("double").alias("approx"))


def approx_quantiles(df: DataFrame, group: str, value: str, probabilities: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Per group, the count of non-NULL values and approximate quantiles (rank error ~ n/accuracy)."""
    rows = df.where(F.col(value).isNotNull())
    return rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), probabilities, accuracy).alias("q"))
