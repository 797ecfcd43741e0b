"""Properties of the merges and survivors, and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lectern.plans.models import book_gold, book_silver, dedupe_listings, fact_book
from lectern.plans.pipeline import replay_snapshots
from lectern.plans.warehouse import Warehouse
from lectern.schemas import BRONZE_COLUMNS, GOLD, SNAPSHOT
from lectern.sources import lake
from lectern.sources.tables import snapshots
from tests.conftest import spark_rows

TITLES = st.sampled_from(["A", "B", "B ", "a-b", "C &amp; D", "None", None])
AUTHORS = st.sampled_from(["x", "y", "b-c", None])
GENRES = st.sampled_from(["art", "fiction", "poetry"])
NUMBERS = st.sampled_from(["1", "12.0", "None", "-1", "300000"])
RATINGS = st.sampled_from(["4.5", "4.49", "None", "3.0"])
DAYS = st.sampled_from([dt.date(2025, 1, 6), dt.date(2025, 1, 7), dt.date(2025, 1, 9)])

ROW = st.tuples(st.sampled_from(["u1", "u2", "u3"]), DAYS, TITLES, AUTHORS, GENRES, NUMBERS,
                RATINGS, NUMBERS)


def frame(spark, rows):
    full = [(url, day, dt.datetime.combine(day, dt.time(9)), title, author, genre, pages, "None",
             count, rating, count, "None") for url, day, title, author, genre, pages, rating, count in rows]
    return spark.createDataFrame(full, SNAPSHOT)


def as_set(df):
    return spark_rows(df)


FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(rows=st.lists(ROW, min_size=1, max_size=25), parts=st.integers(1, 4), seed=st.integers(0, 99))
def test_dedupe_ignores_order_and_partitioning(spark, rows, parts, seed):
    df = frame(spark, rows)
    shuffled = df.orderBy(F.rand(seed)).repartition(parts)
    assert as_set(dedupe_listings(df, count_as="n")) == as_set(dedupe_listings(shuffled, count_as="n"))


@FAST
@given(rows=st.lists(ROW, min_size=1, max_size=20))
def test_upsert_is_idempotent_and_fact_matches_gold(spark, rows):
    rows = [r for r in rows if r[2] not in ("a-b",) and r[3] != "b-c"]
    day = dt.date(2025, 1, 9)
    silver = book_silver(frame(spark, rows).where(F.col("run_date") == F.lit(day)), strict=False)
    ts = dt.datetime(2025, 1, 9, 15)
    empty = spark.createDataFrame([], GOLD)
    once = book_gold(silver, empty, ts).checkpoint()
    twice = book_gold(silver, once, ts)
    assert as_set(once) == as_set(twice)
    assert fact_book(once, ts).count() == once.count()


@FAST
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_replay_equals_day_by_day(spark, rows):
    rows = [r for r in rows if r[2] not in ("a-b",) and r[3] != "b-c"]
    df = frame(spark, rows)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="lectern-prop-"), namespace="prop")
    replayed = as_set(replay_snapshots(wh, df))
    gold = spark.createDataFrame([], GOLD)
    for day in sorted({r[1] for r in rows}):
        silver = book_silver(df.where(F.col("run_date") == F.lit(day)), strict=False)
        gold = book_gold(silver, gold, dt.datetime.combine(day, dt.time(15))).checkpoint()
    assert replayed == as_set(gold)


def test_read_snapshot_prunes_to_one_partition(spark, small_dir):
    root = tempfile.mkdtemp(prefix="lectern-plan-")
    lake.write_snapshot(snapshots(spark, small_dir), f"{root}/lake")
    day = dt.date(2025, 2, 1)
    plan = lake.read_snapshot(spark, f"{root}/lake", day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan and "2025-02-01" in plan
    assert lake.read_snapshot(spark, f"{root}/lake", day).columns == BRONZE_COLUMNS + ["run_date"]
    assert lake.read_snapshot(spark, f"{root}/lake", dt.date(1999, 1, 1)).count() == 0


def test_no_python_outside_extraction(spark, small_dir):
    from lectern.jobs import cleaning, history, models, reports
    for df in (cleaning.book_silver(spark, small_dir), reports.best_in_genre(spark, small_dir),
               history.genre_cooccurrence(spark, small_dir), models.fact_book(spark, small_dir),
               history.listing_churn(spark, small_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_filters_reach_the_scan(spark, small_dir):
    from lectern.jobs import cleaning, reports
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = cleaning.dedupe_listings(spark, small_dir, "2025-02-01")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(run_date), IsNotNull(Title), EqualTo(run_date,2025-02-01)" in plan
    plan = reports.top_shelf_books(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ratingcount,100000)" in plan


def test_genre_pairs_come_without_a_join(spark, small_dir):
    from lectern.jobs import history
    plan = history.genre_cooccurrence(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_no_cross_joins_anywhere(spark, small_dir):
    from lectern.jobs import discovery, history
    for df in (discovery.read_next_by_genre_overlap(spark, small_dir), history.listing_churn(spark, small_dir),
               discovery.book_identity_groups(spark, small_dir)):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
