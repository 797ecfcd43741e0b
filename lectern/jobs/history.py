"""Jobs over the whole snapshot history and the load's task log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lectern.jobs.common import as_date, latest_run_date
from lectern.plans import catalogue, forecast, history, lineage, operations
from lectern.sources.tables import load_runs, snapshots


def book_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = snapshots(spark, data_dir)
    return history.book_sightings(rows, latest_run_date(rows))


def book_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.book_metric_history(snapshots(spark, data_dir))


def trending_books(spark: SparkSession, data_dir: str, end=None, window_days: int = 7, k: int = 10) -> DataFrame:
    rows = snapshots(spark, data_dir)
    return history.trending_books(rows, as_date(end) or latest_run_date(rows), window_days, k)


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.listing_churn(snapshots(spark, data_dir))


def multi_genre_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.multi_genre_books(snapshots(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.genre_cooccurrence(snapshots(spark, data_dir))


def url_identity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.url_identity_drift(snapshots(spark, data_dir))


def isbn_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.isbn_conflicts(snapshots(spark, data_dir))


def sentinel_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.sentinel_rate_by_day(snapshots(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.late_rows_report(snapshots(spark, data_dir))


# The task log runs until the load stopped; reruns are planned through this day by default.
DEFAULT_RESUME_END = dt.date(2025, 3, 9)


def resume_after_stop(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    """Run dates whose daily load must be rerun, from the first logged day through ``end``."""
    return operations.resume_after_stop(load_runs(spark, data_dir), as_date(end) or DEFAULT_RESUME_END)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.load_reconciliation(snapshots(spark, data_dir), load_runs(spark, data_dir))


def genre_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each genre's mean listed rating moves from week to week."""
    return history.genre_rating_drift(snapshots(spark, data_dir))


def repair_failed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing history without holes: failed extractions filled from the page's last good one."""
    return lineage.repair_failed_listings(snapshots(spark, data_dir))


def listing_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the load: what the models made of every raw listing."""
    return lineage.listing_lineage(snapshots(spark, data_dir))


def book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each book page's descriptive fields, with its period of validity."""
    return lineage.book_history(snapshots(spark, data_dir))


def series_reading_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.series_reading_order(snapshots(spark, data_dir))


def top_shelf_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.top_shelf_forecast(snapshots(spark, data_dir))


def most_read_forecast(spark: SparkSession, data_dir: str, cutoff=None, horizon: int = 7) -> DataFrame:
    """Which books each genre's list will show in the ``horizon`` days after ``cutoff`` (by default
    as many days before the latest run date)."""
    rows = snapshots(spark, data_dir)
    day = as_date(cutoff) or latest_run_date(rows) - dt.timedelta(days=horizon)
    return forecast.most_read_forecast(rows, day, horizon)
