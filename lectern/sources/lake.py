"""The snapshot lake and the catalog tables over it.

Daily snapshots are Parquet under ``year=/month=/run_date=`` folders, so a
filter on ``run_date`` prunes to one folder and a rerun of a day overwrites
only that day (dynamic partition overwrite).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lectern.schemas import BRONZE, BRONZE_COLUMNS, LAKE
from lectern.sources import storage


def _as_date(run_date) -> dt.date:
    return run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(str(run_date))


def lake_frame(df: DataFrame, run_date=None) -> DataFrame:
    """Bronze strings, fetch time (NULL when unknown) and the partition columns.
    ``run_date`` fixes the day when the rows do not carry one."""
    day = F.lit(_as_date(run_date)) if run_date is not None else F.col("run_date")
    fetched = F.col("fetched_at") if "fetched_at" in df.columns else F.lit(None)
    return df.select(*[F.col(c).cast("string").alias(c) for c in BRONZE_COLUMNS],
                     fetched.cast("timestamp_ntz").alias("fetched_at"),
                     F.year(day).alias("year"), F.month(day).alias("month"), day.alias("run_date"))


def write_snapshot(df: DataFrame, lake: str, run_date=None) -> None:
    """Land records in the lake, replacing only the days present in ``df``.

    With ``run_date`` all rows belong to that day; otherwise each row's own
    ``run_date`` column decides. Dynamic partition overwrite stages the new
    files and swaps in the touched day folders at commit, so a failed write
    keeps the old day and leaves every other day untouched. A given day
    without records is overwritten with an empty file.
    """
    written = Observation()
    frame = lake_frame(df, run_date)
    (frame.observe(written, F.count(F.lit(1)).alias("rows")).write
     .partitionBy("year", "month", "run_date")
     .mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .parquet(lake))
    if run_date is not None and not written.get["rows"]:
        day = _as_date(run_date)
        (frame.limit(0).drop("year", "month", "run_date").write.mode("overwrite")
         .parquet(f"{lake}/year={day.year}/month={day.month}/run_date={day}"))


def read_lake(spark: SparkSession, lake: str) -> DataFrame:
    """The whole lake with the declared schema (empty when nothing was written)."""
    if not storage.exists(spark, lake):
        return spark.createDataFrame([], LAKE)
    return spark.read.schema(LAKE).option("basePath", lake).parquet(lake)


def read_snapshot(spark: SparkSession, lake: str, run_date) -> DataFrame:
    """Exactly one day's rows: ten bronze strings plus ``run_date``.

    The equality filter on the partition column prunes the scan to that day's
    folder. A day without data gives no rows.
    """
    day = _as_date(run_date)
    rows = read_lake(spark, lake).where(F.col("run_date") == F.lit(day))
    return rows.select(*BRONZE_COLUMNS, "run_date")


def read_snapshot_range(spark: SparkSession, lake: str, first, last) -> DataFrame:
    """Rows of the days from ``first`` through ``last`` with their fetch times,
    pruned to those folders."""
    rows = read_lake(spark, lake).where(
        F.col("run_date").between(F.lit(_as_date(first)), F.lit(_as_date(last))))
    return rows.select(*BRONZE_COLUMNS, "fetched_at", "run_date")


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def register_external(spark: SparkSession, name: str, path: str, schema: StructType = BRONZE) -> None:
    """Drop the external table if it exists and recreate it over ``path``; files survive."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{path}'")


def ensure_table(spark: SparkSession, name: str, schema: StructType, location: str) -> None:
    """Create the fixed-schema table if it is absent."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def truncate_and_load(spark: SparkSession, name: str, src: DataFrame) -> None:
    """Empty the table, then insert ``src`` in table column order.

    This is the insert of rows "whose title is not there yet" into an emptied
    table: nothing can match, so it is a full replace without deduplication.
    """
    columns = spark.table(name).columns
    src.select(*columns).write.insertInto(name, overwrite=True)
