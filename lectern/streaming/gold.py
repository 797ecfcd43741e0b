"""Gold kept current from a stream of snapshot rows.

The state is gold itself plus, for every book the stream has seen, the run
date of its latest sighting, its raw (Title, Author) and the sort key of the
day's surviving listing. A micro-batch is merged in per book: a newer run
date replaces the row, an equal run date keeps the smaller survivor, an older
one changes nothing. This merge is a max/min, so it does not depend on arrival
order or batch split, and replaying a batch after a restart is harmless.
Books the stream never touches keep their prior gold row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lectern.functions import surrogate_key
from lectern.operators.relational import DuplicateKeyError, survivor_struct
from lectern.plans.models import LISTING_ORDER, latest_listings, silver_columns
from lectern.plans.stamps import run_stamp_col
from lectern.schemas import GOLD
from lectern.sources.versioned import VersionedTable
from lectern.session import materialise

RAW_FIELDS = ["URL", "fetched_at", "Genre", "NumberOfPages", "PublishDate", "RatingCount",
              "AverageRating", "ReviewCount", "ISBN"]


def _nullable(dt: T.DataType) -> T.DataType:
    """The same type with every struct field nullable, so stored and computed states cast."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _nullable(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_nullable(dt.elementType), True)
    return dt


def _state_schema(candidate_type: T.DataType) -> T.StructType:
    return T.StructType([*GOLD.fields,
                         T.StructField("seen_run_date", T.DateType()),
                         T.StructField("raw_title", T.StringType()),
                         T.StructField("raw_author", T.StringType()),
                         T.StructField("survivor", candidate_type)])


def batch_candidates(rows: DataFrame) -> DataFrame:
    """Per raw (Title, Author) in a batch, the survivor of its latest run date by the silver order."""
    return latest_listings(rows).select(
        surrogate_key("Title", "Author").alias("book_id"), F.col("run_date").alias("seen_run_date"),
        F.col("Title").alias("raw_title"), F.col("Author").alias("raw_author"),
        survivor_struct(LISTING_ORDER, RAW_FIELDS).alias("survivor"))


def merge_candidates(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """New state after merging candidates; raises when one book has two raw pairs on its latest day."""
    touched = candidates.select("book_id").distinct()
    untouched = state.join(touched, "book_id", "left_anti")
    seen = (state.where(F.col("seen_run_date").isNotNull()).join(touched, "book_id", "left_semi")
            .select("book_id", "seen_run_date", "raw_title", "raw_author", "survivor")
            .unionByName(candidates))
    latest = seen.groupBy("book_id").agg(F.max("seen_run_date").alias("latest_day"))
    on_latest = seen.join(latest, "book_id").where(F.col("seen_run_date") == F.col("latest_day"))
    merged = on_latest.groupBy("book_id", "seen_run_date").agg(
        F.min("survivor").alias("survivor"),
        F.count_distinct(F.struct("raw_title", "raw_author")).alias("pairs"),
        F.first("raw_title").alias("raw_title"), F.first("raw_author", ignorenulls=False).alias("raw_author"))
    clash = merged.where(F.col("pairs") > 1).limit(1).collect()
    if clash:
        raise DuplicateKeyError(f"silver of {clash[0]['seen_run_date']}: key {clash[0]['book_id']} occurs twice")
    row = F.col("survivor.row")
    as_listing = merged.select(
        "book_id", "seen_run_date", "raw_title", "raw_author", "survivor",
        F.col("raw_title").alias("Title"), F.col("raw_author").alias("Author"),
        *[row.getField(c).alias(c) for c in RAW_FIELDS])
    silver = as_listing.select("seen_run_date", "raw_title", "raw_author", "survivor",
                               *silver_columns(strict=False))
    refreshed = silver.withColumn("insertdatetime", run_stamp_col("seen_run_date"))
    new_rows = refreshed.select(*[F.col(f.name).cast(f.dataType) for f in GOLD.fields],
                                "seen_run_date", "raw_title", "raw_author", "survivor")
    return untouched.unionByName(new_rows)


def seed_state(prior_gold: DataFrame, candidate_type: T.DataType) -> DataFrame:
    """The state before the first batch: prior gold rows, never seen by the stream."""
    return prior_gold.select(
        *[F.col(f.name).cast(f.dataType) for f in GOLD.fields],
        F.lit(None).cast("date").alias("seen_run_date"), F.lit(None).cast("string").alias("raw_title"),
        F.lit(None).cast("string").alias("raw_author"), F.lit(None).cast(candidate_type).alias("survivor"))


def start_gold_upsert(spark: SparkSession, stream: DataFrame, state_path: str, prior_gold: DataFrame,
                      checkpoint: str, available_now: bool = True) -> tuple[StreamingQuery, VersionedTable]:
    """Start the stream; every batch rewrites the buckets of the books it holds, as one new state."""
    probe = batch_candidates(spark.createDataFrame([], stream.schema))
    candidate_type = _nullable(probe.schema["survivor"].dataType)
    table = VersionedTable(spark, state_path, _state_schema(candidate_type), "book_id", seed=seed_state(prior_gold, candidate_type))

    def apply(batch: DataFrame, batch_id: int) -> None:
        candidates = materialise(batch_candidates(batch))
        table.replace(candidates, merge_candidates(table.matching(candidates), candidates))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), table


def gold_of(table: VersionedTable) -> DataFrame:
    """The gold columns of the current state."""
    return table.read().select(*GOLD.fieldNames())
