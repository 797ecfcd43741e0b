"""Jobs over the raw listings: decoding, keys, casts, survivors, silver and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.jobs.common import as_date, latest_run_date
from lectern.plans import cleaning
from lectern.plans.models import book_silver as silver_plan, dedupe_listings as dedupe_plan
from lectern.plans.warehouse import Warehouse
from lectern.sources.tables import snapshots


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw Title or Author text with its entity-decoded form."""
    return cleaning.raw_text_decoding(snapshots(spark, data_dir))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book key of every raw (Title, Author) pair ever listed."""
    return cleaning.listing_keys(snapshots(spark, data_dir))


def parse_publish_dates(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every distinct publish-date text, parsed and flagged."""
    return cleaning.publish_date_texts(snapshots(spark, data_dir), strict=strict)


def safe_cast_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct number text read as BIGINT and as DECIMAL(38,9)."""
    return cleaning.number_texts(snapshots(spark, data_dir))


def _day(spark: SparkSession, data_dir: str, run_date) -> tuple[DataFrame, object]:
    rows = snapshots(spark, data_dir)
    day = as_date(run_date) or latest_run_date(rows)
    return rows.where(F.col("run_date") == F.lit(day)), day


def dedupe_listings(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """One surviving listing per raw (Title, Author) on a run date, with its listing count."""
    rows, _ = _day(spark, data_dir, run_date)
    return dedupe_plan(rows, count_as="listings")


def book_silver(spark: SparkSession, data_dir: str, run_date=None, strict: bool = True,
                warehouse: Warehouse | None = None) -> DataFrame:
    """Build and store the silver table of one run date; return it as stored.

    The table is replaced in full by a new version; with ``strict`` an
    unparseable date fails the write and the previous silver stays.
    """
    rows, _ = _day(spark, data_dir, run_date)
    wh = warehouse or Warehouse.fresh(spark, "book-silver")
    wh.silver.write(silver_plan(rows, strict=strict))
    return wh.silver.read()


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver keys occurring more than once on a run date (lenient dates)."""
    return cleaning.key_collisions(snapshots(spark, data_dir))


def silver_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date, how raw listings shrink on their way to silver."""
    return cleaning.silver_daily_counts(snapshots(spark, data_dir))


def bronze_validation(spark: SparkSession, data_dir: str,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Quarantine raw rows with field problems, per run date; return the flagged rows.

    Flagged rows go to the quarantine table partitioned by run date. Clean rows
    stay where they are.
    """
    wh = warehouse or Warehouse.fresh(spark, "bronze-validation")
    checked = cleaning.validate_bronze(snapshots(spark, data_dir))
    flagged = checked.where(F.size("problems") > 0)
    (flagged.write.partitionBy("run_date").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(wh.quarantine))
    stored = spark.read.schema(flagged.schema).parquet(wh.quarantine)
    return stored.select("URL", "run_date", "fetched_at", "Title", "Author", "Genre", "NumberOfPages",
                         "PublishDate", "RatingCount", "AverageRating", "ReviewCount", "ISBN", "problems")
