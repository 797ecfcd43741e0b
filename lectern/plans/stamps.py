"""Load stamps: the daily transformation runs at 15:00, and a run's stamp is its
run date at that time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TRANSFORM_HOUR = 15


def run_stamp(run_date: dt.date) -> dt.datetime:
    """The load stamp of a run date: that day at 15:00:00."""
    return dt.datetime.combine(run_date, dt.time(TRANSFORM_HOUR))


def run_stamp_col(run_date: Column | str) -> Column:
    """``run_stamp`` as a column expression over a DATE column."""
    d = F.col(run_date) if isinstance(run_date, str) else run_date
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                F.lit(TRANSFORM_HOUR), F.lit(0), F.lit(0))
