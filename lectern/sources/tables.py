"""Input tables stored as ``<folder>/<name>.parquet``, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.schemas import INPUT_TABLES
from lectern.session import limit_batches, limit_scans, table_path


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table; a declared column missing from the files reads as NULL."""
    reader = spark.read
    schema = INPUT_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_scans(spark)
    return load_table(spark, data_dir, "book_snapshots")


def gold_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "gold_books")


def crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_batches(spark)
    return load_table(spark, data_dir, "crawl_pages")


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "load_runs")
