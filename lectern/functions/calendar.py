"""Calendar attributes of a date column, for the date dimension.

Sunday is day 1 of ``day_of_week``; Monday is day 1 of ``day_of_week_iso``.
``week_of_year`` counts Sunday-based weeks from 0, like strftime('%U').
Dates use the proleptic Gregorian calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sunday_week_of_year(d: Column) -> Column:
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint")


def _week_start(d: Column) -> Column:
    return F.date_sub(d, F.dayofweek(d) - 1)


def _week_end(d: Column) -> Column:
    return F.date_add(d, 7 - F.dayofweek(d))


def _prior_year(d: Column) -> Column:
    return F.add_months(d, -12)


def _year_over_year(d: Column) -> Column:
    return F.date_sub(d, 364)


def date_offsets(d: Column) -> list[Column]:
    """The day itself, the days either side, a year earlier and 364 days earlier."""
    return [
        d.alias("date_day"),
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        _prior_year(d).alias("prior_year_date_day"),
        _year_over_year(d).alias("prior_year_over_year_date_day"),
    ]


def day_attributes(d: Column) -> list[Column]:
    """Weekday numbers (Sunday = 1, and ISO Monday = 1) and names; day of month and year."""
    return [
        F.dayofweek(d).cast("bigint").alias("day_of_week"),
        (F.weekday(d) + 1).cast("bigint").alias("day_of_week_iso"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        F.date_format(d, "EEE").alias("day_of_week_name_short"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"),
        F.dayofyear(d).cast("bigint").alias("day_of_year"),
    ]


def week_attributes(d: Column) -> list[Column]:
    """Sunday-based week bounds for the day and 364 days earlier, and the week number."""
    yoy = _year_over_year(d)
    return [
        _week_start(d).alias("week_start_date"),
        _week_end(d).alias("week_end_date"),
        _week_start(yoy).alias("prior_year_week_start_date"),
        _week_end(yoy).alias("prior_year_week_end_date"),
        _sunday_week_of_year(d).alias("week_of_year"),
    ]


def iso_week_attributes(d: Column) -> list[Column]:
    """ISO week bounds for the day and 364 days earlier, and the ISO week number."""
    yoy = _year_over_year(d)
    return [
        F.trunc(d, "week").alias("iso_week_start_date"),
        F.date_add(F.trunc(d, "week"), 6).alias("iso_week_end_date"),
        F.trunc(yoy, "week").alias("prior_year_iso_week_start_date"),
        F.date_add(F.trunc(yoy, "week"), 6).alias("prior_year_iso_week_end_date"),
        F.weekofyear(d).cast("bigint").alias("iso_week_of_year"),
    ]


def prior_year_week_numbers(d: Column) -> list[Column]:
    """Sunday-based and ISO week numbers of the day 364 days earlier."""
    yoy = _year_over_year(d)
    return [
        _sunday_week_of_year(yoy).alias("prior_year_week_of_year"),
        F.weekofyear(yoy).cast("bigint").alias("prior_year_iso_week_of_year"),
    ]


def month_attributes(d: Column) -> list[Column]:
    """Month number, names and bounds, and the bounds of the month a year earlier."""
    py = _prior_year(d)
    return [
        F.month(d).cast("bigint").alias("month_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(py, "month").alias("prior_year_month_start_date"),
        F.last_day(py).alias("prior_year_month_end_date"),
    ]


def quarter_attributes(d: Column) -> list[Column]:
    """Quarter number and bounds."""
    start = F.trunc(d, "quarter")
    return [
        F.quarter(d).cast("bigint").alias("quarter_of_year"),
        start.alias("quarter_start_date"),
        F.last_day(F.add_months(start, 2)).alias("quarter_end_date"),
    ]


def year_attributes(d: Column) -> list[Column]:
    """Year number and bounds."""
    return [
        F.year(d).cast("bigint").alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("year_end_date"),
    ]


def calendar_columns(d: Column) -> list[Column]:
    """The 36 calendar columns, in dimension order, for the date ``d``."""
    return (date_offsets(d) + day_attributes(d) + week_attributes(d) + iso_week_attributes(d)
            + prior_year_week_numbers(d) + month_attributes(d) + quarter_attributes(d)
            + year_attributes(d))
