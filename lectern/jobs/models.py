"""Jobs building the curated models: gold upserts, dimensions, fact, key tests, calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import surrogate_key, top_shelf
from lectern.functions.text import SENTINEL
from lectern.jobs.common import FIRST_RUN, as_date, as_timestamp, latest_run_date, run_stamp
from lectern.operators.relational import load_passes, mark_value, require_unique
from lectern.plans import models
from lectern.plans.models import book_silver as silver_plan, to_gold_rows
from lectern.plans.pipeline import build_star, report_key_tests, upsert_fact, upsert_gold as upsert_into_gold
from lectern.plans.warehouse import Warehouse
from lectern.session import materialise
from lectern.sources.tables import gold_books, snapshots


def _silver_of_day(spark: SparkSession, data_dir: str, run_date) -> tuple[DataFrame, object]:
    rows = snapshots(spark, data_dir)
    day = as_date(run_date) or latest_run_date(rows)
    return silver_plan(rows.where(F.col("run_date") == F.lit(day)), strict=False), day


def upsert_gold(spark: SparkSession, data_dir: str, run_date=None, run_ts=None,
                warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert one run date's silver into gold and return gold's new version.

    Gold starts as the stored ``gold_books``; the result is written as a new
    version and then read back. A key twice in the day's silver fails the job
    and keeps the old gold.
    """
    silver, day = _silver_of_day(spark, data_dir, run_date)
    stamp = as_timestamp(run_ts) or run_stamp(day)
    wh = warehouse or Warehouse.fresh(spark, "upsert-gold", prior_gold=gold_books(spark, data_dir))
    silver = materialise(silver)
    require_unique(silver, ["book_id"], "gold upsert source")
    upsert_into_gold(wh, silver, stamp)
    return wh.gold.read()


def _stamp(spark: SparkSession, data_dir: str, run_ts):
    return gold_books(spark, data_dir), (as_timestamp(run_ts) or FIRST_RUN)


def dim_author(spark: SparkSession, data_dir: str, run_ts=None,
               warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the author dimension from gold, replacing the table in full."""
    gold, stamp = _stamp(spark, data_dir, run_ts)
    wh = warehouse or Warehouse.fresh(spark, "dim-author")
    wh.dim_author.write(models.dim_author(gold, stamp), stamp)
    return wh.dim_author.read()


def dim_genre(spark: SparkSession, data_dir: str, run_ts=None,
              warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the genre dimension from gold, replacing the table in full."""
    gold, stamp = _stamp(spark, data_dir, run_ts)
    wh = warehouse or Warehouse.fresh(spark, "dim-genre")
    wh.dim_genre.write(models.dim_genre(gold, stamp), stamp)
    return wh.dim_genre.read()


def fact_book(spark: SparkSession, data_dir: str, run_ts=None,
              warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert the fact table from gold (created on the first run); gold keys must be unique."""
    gold, stamp = _stamp(spark, data_dir, run_ts)
    wh = warehouse or Warehouse.fresh(spark, "fact-book")
    require_unique(gold, ["book_id"], "gold")
    upsert_fact(wh, gold, stamp)
    return wh.fact.read()


def quality_report(spark: SparkSession, data_dir: str, run_date=None,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """The ten key tests over the models one run of ``run_date`` builds; stored per run.

    Silver uses lenient dates; gold is the upsert of the day onto the stored
    gold; the dimensions and the fact come from that gold. Failures only warn.
    """
    silver, day = _silver_of_day(spark, data_dir, run_date)
    stamp = run_stamp(day)
    wh = warehouse or Warehouse.fresh(spark, "quality-report", prior_gold=gold_books(spark, data_dir))
    with wh.log.together():
        wh.silver.write(silver)
        upsert_into_gold(wh, wh.silver.read(), stamp)
        build_star(wh, stamp)
    return report_key_tests(wh, stamp)


def dim_date(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """The 36-column calendar for 1500-01-01 up to 2049-12-31 (no input tables needed)."""
    return models.dim_date(spark)


def incremental_high_water_mark(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """The target's newest stamp, whether a load stamped ``run_ts`` applies, and rows at the mark.

    One grouped count per stamp feeds both the mark and its row count.
    """
    gold, stamp = _stamp(spark, data_dir, run_ts)
    per_stamp = gold.groupBy("insertdatetime").agg(F.count(F.lit(1)).alias("n"))
    mark = per_stamp.agg(F.max("insertdatetime").alias("mark"),
                         F.max_by("n", "insertdatetime").alias("rows_at_mark"))
    ts = F.lit(stamp).cast("timestamp_ntz")
    return mark.select(
        "mark", ts.alias("run_ts"),
        (F.col("mark").isNull() | (ts >= F.col("mark"))).alias("passes"),
        F.coalesce(F.col("rows_at_mark"), F.lit(0)).cast("bigint").alias("rows_at_mark"))


def fact_key_orphans(spark: SparkSession, data_dir: str, run_ts=None) -> DataFrame:
    """Fact rows whose author or genre key is NULL or missing from its dimension."""
    gold, stamp = _stamp(spark, data_dir, run_ts)
    authors = models.dim_author(gold, stamp).select("author_dim_id", F.lit(True).alias("a_known")).distinct()
    genres = models.dim_genre(gold, stamp).select("genre_dim_id", F.lit(True).alias("g_known")).distinct()
    names = gold.select("book_id", "author", "genre",
                        models.dimension_key("author").alias("author_dim_id"),
                        models.dimension_key("genre").alias("genre_dim_id"))
    checked = names.join(authors, "author_dim_id", "left").join(genres, "genre_dim_id", "left")
    problem = (F.when(F.col("author_dim_id").isNull(), F.lit("null_author_key"))
               .when(F.col("a_known").isNull(), F.lit("unknown_author_key"))
               .when(F.col("genre_dim_id").isNull(), F.lit("null_genre_key"))
               .when(F.col("g_known").isNull(), F.lit("unknown_genre_key")))
    return checked.select("book_id", "author", "genre", problem.alias("problem")).where(
        F.col("problem").isNotNull())


def top_shelf_changes(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Books whose top-shelf state differs before and after a run date is upserted into gold.

    A key twice in the day's silver fails the job, as it fails the upsert.
    """
    silver, day = _silver_of_day(spark, data_dir, run_date)
    silver = materialise(silver)
    require_unique(silver, ["book_id"], "gold upsert source")
    stamp = run_stamp(day)
    before = gold_books(spark, data_dir)
    if not load_passes(stamp, mark_value(before, "insertdatetime")):
        return spark.createDataFrame([], "book_id string, title string, genre string, "
                                         "before_flag bigint, after_flag bigint")
    after = to_gold_rows(silver, stamp).select("book_id", "title", "genre", top_shelf().alias("after_flag"))
    before_flags = before.groupBy("book_id").agg(F.max(top_shelf()).alias("before_flag"))
    joined = after.join(before_flags, "book_id", "left").withColumn(
        "before_flag", F.coalesce("before_flag", F.lit(0)).cast("bigint"))
    return joined.where(F.col("before_flag") != F.col("after_flag")).select(
        "book_id", "title", "genre", "before_flag", "after_flag")


def new_arrivals(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Silver books of a run date whose key is in neither gold nor any earlier day's listings."""
    rows = snapshots(spark, data_dir)
    day = as_date(run_date) or latest_run_date(rows)
    silver = silver_plan(rows.where(F.col("run_date") == F.lit(day)), strict=False)
    earlier = (rows.where((F.col("run_date") < F.lit(day)) & (F.col("Title") != SENTINEL))
               .select(surrogate_key("Title", "Author").alias("book_id")))
    # Only the day's own keys matter; one row each keeps a popular book from swelling the join.
    known = (gold_books(spark, data_dir).select("book_id").unionByName(earlier)
             .join(silver.select("book_id"), "book_id", "left_semi").distinct())
    return silver.join(known, "book_id", "left_anti").select(
        "book_id", "title", "author", "genre", "ratingcount", "averagerating", "bookurl")

