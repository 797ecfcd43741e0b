"""The load's own bookkeeping: which days to rerun, and whether lake and task log agree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.plans.history import days_late

INSERT_TASK = "insert_bronze"
TRANSFORM_TASK = "transform_models"
SUCCESS = "success"
RUNNING = "running"


def resume_after_stop(load_runs: DataFrame, end: dt.date) -> DataFrame:
    """Dates from the first logged day through ``end`` whose load must be rerun.

    A date is done when both the bronze insert and the model transformation
    have a successful attempt. Otherwise the reason is ``never_run`` (no
    attempt), ``stopped`` (the latest attempt is still running) or ``failed``.
    """
    runs = load_runs.distinct()
    per_day = runs.groupBy("run_date").agg(
        F.max(F.when((F.col("task") == INSERT_TASK) & (F.col("state") == SUCCESS), 1)).alias("inserted"),
        F.max(F.when((F.col("task") == TRANSFORM_TASK) & (F.col("state") == SUCCESS), 1)).alias("transformed"),
        F.max_by(F.struct("task", "state"), F.struct("started_at", "run_id")).alias("latest"),
        F.count_distinct("run_id").alias("attempts"))
    calendar = runs.agg(F.min("run_date").alias("first")).select(
        F.explode(F.when(F.col("first") <= F.lit(end), F.sequence("first", F.lit(end)))).alias("run_date"))
    days = calendar.join(per_day, "run_date", "left")
    done = (F.col("inserted") == 1) & (F.col("transformed") == 1)
    reason = (F.when(F.col("latest").isNull(), F.lit("never_run"))
              .when(F.col("latest.state") == RUNNING, F.lit("stopped"))
              .otherwise(F.lit("failed")))
    return days.where(~F.coalesce(done, F.lit(False))).select(
        "run_date", reason.alias("reason"), F.col("latest.task").alias("last_task"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"))


def load_reconciliation(snapshots: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per date in the lake or logged as loaded: rows, whether logged, late rows, status."""
    lake = snapshots.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.count(F.when(days_late() > 0, True)).alias("late_rows"))
    logged = (load_runs.where((F.col("task") == INSERT_TASK) & (F.col("state") == SUCCESS))
              .select("run_date").distinct().withColumn("logged", F.lit(True)))
    days = lake.join(logged, "run_date", "full")
    rows = F.coalesce(F.col("snapshot_rows"), F.lit(0)).cast("bigint")
    is_logged = F.coalesce(F.col("logged"), F.lit(False))
    status = (F.when(is_logged & (rows == 0), F.lit("missing_snapshot"))
              .when((rows > 0) & ~is_logged, F.lit("unlogged")).otherwise(F.lit("ok")))
    return days.select("run_date", rows.alias("snapshot_rows"), is_logged.alias("logged"),
                       F.coalesce(F.col("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
                       status.alias("status"))
