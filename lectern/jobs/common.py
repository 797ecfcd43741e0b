"""Defaults shared by the jobs: which run date, which stamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.plans.stamps import run_stamp


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def latest_run_date(df: DataFrame, col: str = "run_date") -> dt.date:
    """The greatest run date of a table: one aggregate, one scalar."""
    return df.agg(F.max(col).alias("d")).first()["d"]


def latest_two_run_dates(df: DataFrame, col: str = "run_date") -> tuple[dt.date, dt.date]:
    """The second latest and the latest run dates."""
    days = df.select(col).distinct().orderBy(F.col(col).desc()).limit(2).collect()
    return days[-1][col], days[0][col]


# The stamp of the first daily run onto the stored gold, which jobs without a run date use.
FIRST_RUN = run_stamp(dt.date(2025, 1, 6))
