"""Which books the most-read lists will show next, learned from how listings went on before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How many examples a broader group's rate counts for in a narrower group's.
PRIOR = 10.0
CELL = ["recent", "earlier", "since"]


def _views(ages: DataFrame, horizon: int, shifts: list[int]) -> DataFrame:
    """Each pair as it stood ``shift`` days before the cutoff, if it had been listed by then.

    recent = days listed in the ``horizon`` days up to that date, earlier = days listed in the three
    periods before, in bands of three, since = days since the last listing, in doubling bands.
    ``went_on`` tells whether it was listed within the ``horizon`` days that followed.
    """
    seen = ages.select("*", F.explode(F.array(*map(F.lit, shifts))).alias("shift")).withColumns({
        "past": F.expr("transform(filter(ages, a -> a >= shift), a -> a - shift)"),
        "went_on": F.expr(f"exists(ages, a -> a < shift and a >= shift - {horizon})")}).where("size(past) > 0")
    return seen.withColumns({
        "recent": F.expr(f"size(filter(past, a -> a < {horizon}))"),
        "earlier": F.expr(f"size(filter(past, a -> a >= {horizon} and a < {4 * horizon})) div 3"),
        "since": F.expr("cast(least(log2(array_min(past) + 1), 5) as int)")})


def most_read_forecast(snapshots: DataFrame, cutoff: dt.date, horizon: int = 7) -> DataFrame:
    """Per (Genre, URL) listed by ``cutoff``: the chance that the genre lists the book on any of the
    next ``horizon`` days, and whether it did.

    The chance is the share of pairs in the same state (``_views``) that were listed again, over all
    earlier dates a whole number of horizons before the cutoff. Dates with less than four horizons of
    history behind them are left out, but for the latest one. Small groups lean on the rate of
    their ``recent`` count, and that on the rate of all. Later rows only decide ``listed``.
    """
    age = F.datediff(F.lit(cutoff), "run_date")
    ages = snapshots.groupBy("Genre", "URL").agg(
        F.collect_set(F.when(age >= 0, age)).alias("ages"),
        F.coalesce(F.max((age < 0) & (age >= -horizon)), F.lit(False)).alias("listed")).where("size(ages) > 0")
    span = snapshots.agg(F.max(age)).first()[0] or 0
    shifts = [horizon, *range(2 * horizon, span - 4 * horizon + 2, horizon)]
    examples = _views(ages, horizon, shifts).groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("went_on").cast("double")).alias("hits"))
    total = examples.agg(F.sum("hits") / F.sum("n")).first()[0]
    overall = F.lit(0.5 if total is None else total)
    by_recent = examples.groupBy("recent").agg(
        ((F.sum("hits") + PRIOR * overall) / (F.sum("n") + PRIOR)).alias("broad"))
    now = _views(ages, horizon, [0]).join(examples, CELL, "left").join(by_recent, "recent", "left")
    broad = F.coalesce("broad", overall)
    chance = (F.coalesce("hits", F.lit(0.0)) + PRIOR * broad) / (F.coalesce("n", F.lit(0)) + PRIOR)
    return now.select("Genre", "URL", chance.alias("probability"), "listed")
