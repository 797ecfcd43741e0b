"""Per-day extraction quality counts kept current while snapshot rows stream in.

The counts are a streaming aggregation by ``run_date`` without a watermark:
a late row still counts for its own day whenever it arrives, and the state
holds one row per run date. Each micro-batch emits the updated days, which
replace those days in a versioned output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lectern.functions.text import SENTINEL
from lectern.plans.history import days_late
from lectern.sources.versioned import VersionedTable

DAILY_QUALITY = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("failed", T.LongType()),
    T.StructField("null_title", T.LongType()),
    T.StructField("late", T.LongType()),
    T.StructField("failed_rate", T.DoubleType()),
])


def daily_quality_counts(rows: DataFrame) -> DataFrame:
    """Running counts per run date; works on a stream or a batch alike."""
    return rows.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("Title") == SENTINEL, True)).alias("failed"),
        F.count(F.when(F.col("Title").isNull(), True)).alias("null_title"),
        F.count(F.when(days_late() > 0, True)).alias("late"),
    ).withColumn("failed_rate", (F.col("failed") / F.col("rows")).cast("double"))


def start_daily_quality(spark: SparkSession, stream: DataFrame, output: VersionedTable,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; each batch's updated days replace those days in ``output``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        updated = batch.select(*[F.col(f.name).cast(f.dataType) for f in DAILY_QUALITY.fields])
        kept = output.read().join(updated.select("run_date"), "run_date", "left_anti")
        output.write(kept.unionByName(updated))

    writer = (daily_quality_counts(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(apply))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
