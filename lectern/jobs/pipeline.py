"""The daily chain: ingest a day's stored pages, transform into the star schema, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.jobs.common import as_date, latest_run_date
from lectern.jobs.crawl import pages_of_day
from lectern.jobs.history import resume_after_stop
from lectern.operators import extract
from lectern.plans.pipeline import (
    bronze_of, catch_up, clean_up, daily_pipeline, daily_series, load_bronze, run_states, transform_day,
)
from lectern.plans.stamps import run_stamp
from lectern.plans.warehouse import Warehouse
from lectern.sources.tables import crawl_pages, gold_books, snapshots


def daily_ingest(spark: SparkSession, data_dir: str, run_date=None,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """Extract a crawl day's listings, land them as the day's snapshot and replace bronze.

    Returns bronze after the load.
    """
    pages, day = pages_of_day(spark, data_dir, run_date)
    wh = warehouse or Warehouse.fresh(spark, "daily-ingest")
    load_bronze(wh, extract.extract_books(pages), day)
    return bronze_of(wh)


def daily_transform(spark: SparkSession, data_dir: str, run_date=None, strict: bool = True,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Refine one run date's stored listings into the star schema; return the fact table.

    Gold starts as the stored gold. With ``strict`` an unparseable date fails
    the run before any table is written.
    """
    rows = snapshots(spark, data_dir)
    day = as_date(run_date) or latest_run_date(rows)
    wh = warehouse or Warehouse.fresh(spark, "daily-transform", prior_gold=gold_books(spark, data_dir))
    bronze = rows.where(F.col("run_date") == F.lit(day))
    return transform_day(wh, bronze, run_stamp(day), strict=strict)


def top_shelf_report(wh: Warehouse) -> DataFrame:
    """Top-shelf fact rows with author and genre names joined back from the dimensions."""
    fact = wh.fact.read().where(F.col("topshelf") == 1)
    authors = wh.dim_author.read().select("author_dim_id", "author")
    genres = wh.dim_genre.read().select("genre_dim_id", "genre")
    named = fact.join(authors, "author_dim_id", "left").join(genres, "genre_dim_id", "left")
    return named.select("book_id", "title", "author", "genre", "averagerating", "ratingcount",
                        "reviewcount", "bookurl")


def daily_refresh(spark: SparkSession, data_dir: str, run_date=None,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """From a crawl day's stored pages to the checked star schema; return the top-shelf report.

    Runs the ingest, then the transformation on the new bronze with strict
    dates; the first failed step stops the chain.
    """
    pages, day = pages_of_day(spark, data_dir, run_date)
    wh = warehouse or Warehouse.fresh(spark, "daily-refresh", prior_gold=gold_books(spark, data_dir))
    daily_pipeline(wh, pages, day, run_stamp(day), strict=True)
    return top_shelf_report(wh)


def successive_daily_loads(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                           keep_states: int = 7) -> DataFrame:
    """Load every crawl day in turn on one warehouse and return what each run changed.

    With a warehouse only the days it hasn't loaded yet are run, each on the gold and fact that
    the run before it left. The tables stay readable as the latest ``keep_states`` runs left them.
    """
    return daily_series(warehouse or Warehouse.fresh(spark, "daily-series"), crawl_pages(spark, data_dir), keep_states)


def warehouse_cleanup(spark: SparkSession, data_dir: str, keep_states: int = 2, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the days the warehouse lacks, give up all but the latest states of its tables, and
    return the rows of each table in each state that is left."""
    wh = warehouse or Warehouse.fresh(spark, "warehouse-cleanup")
    daily_series(wh, crawl_pages(spark, data_dir))
    clean_up(wh, keep_states)
    states, found = wh.log.states(), spark.createDataFrame([], "run_date date, table_name string, rows long")
    for day, number in run_states(wh).items():
        for name, table in (("gold", wh.gold), ("fact", wh.fact), ("dim_author", wh.dim_author), ("dim_genre", wh.dim_genre)):
            rows = table.read(states[number]).agg(F.count(F.lit(1)).alias("rows"))
            found = found.unionByName(rows.select(F.lit(day).alias("run_date"), F.lit(name).alias("table_name"), "rows"))
    return found


def catch_up_missed_days(spark: SparkSession, data_dir: str, end=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Rerun every daily load missed through ``end`` from the stored pages; return gold."""
    wh = warehouse or Warehouse.fresh(spark, "catch-up", prior_gold=gold_books(spark, data_dir))
    missed = [row["run_date"] for row in resume_after_stop(spark, data_dir, end).select("run_date").collect()]
    return catch_up(wh, missed, crawl_pages(spark, data_dir), snapshots(spark, data_dir))
