"""Runs that build on each other, and missed days made up for. The small tables are made up."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lectern.functions import surrogate_key
from lectern.jobs import pipeline
from lectern.plans.pipeline import (
    build_star, catch_up, clean_up, replay_snapshots, run_states, stored_history, transform_day, withdraw_day,
)
from lectern.plans.stamps import run_stamp
from lectern.plans.warehouse import Warehouse
from lectern.schemas import GOLD
from lectern.session import new_workspace
from lectern.sources import lake
from lectern.sources.tables import crawl_pages
from tests.conftest import spark_rows
from tests.test_edge_cases import DAY, listing


def test_each_run_builds_on_the_last(spark, small_dir):
    runs = pipeline.successive_daily_loads(spark, small_dir).orderBy("run_date").collect()
    assert len(runs) == crawl_pages(spark, small_dir).select("run_date").distinct().count()
    held = 0
    for run in runs:
        assert run["inserted"] + run["replaced"] == run["silver_rows"] <= run["bronze_rows"]
        held += run["inserted"]
        assert run["gold_rows"] == held
    assert any(run["replaced"] for run in runs[1:])


def test_a_named_warehouse_goes_on_where_it_stopped(spark, small_dir):
    root = new_workspace(spark, "test-series")
    first = spark_rows(pipeline.successive_daily_loads(spark, small_dir, Warehouse.at(spark, root)))
    gold = Warehouse.at(spark, root).gold.version()
    assert spark_rows(pipeline.successive_daily_loads(spark, small_dir, Warehouse.at(spark, root))) == first
    assert Warehouse.at(spark, root).gold.version() == gold


def test_a_recovered_day_never_hides_a_newer_one(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(4)]
    old = {f.name: None for f in GOLD.fields} | {"book_id": "kept", "title": "Kept", "genre": "g", "bookurl": "u",
                                                "insertdatetime": dt.datetime(2030, 1, 1)}
    gold = spark.createDataFrame([tuple(old[f.name] for f in GOLD.fields)] * 2, GOLD)
    history = (listing(spark, "Both", days[0], RatingCount="1").union(listing(spark, "Early", days[0]))
               .union(listing(spark, "Both", days[2], RatingCount="3")))
    pages = spark.createDataFrame([], "page_id long, url string, run_date date, fetched_at timestamp_ntz, http_status int, html string")
    wh = Warehouse.fresh(spark, "test-catch-up", prior_gold=gold)
    found = spark_rows(catch_up(wh, [days[0], days[3]], pages, history).select("title", "ratingcount"))
    assert sorted(found, key=str) == sorted([("Both", 3), ("Early", 1), ("Kept", None), ("Kept", None)], key=str)
    log = spark.read.parquet(wh.recovered_days).select("run_date", "outcome")
    assert spark_rows(log) == [(days[0], "from_listings"), (days[3], "skipped")]
    assert spark_rows(catch_up(wh, [days[0], days[3]], pages, history).select("title", "ratingcount")) == found


def test_old_states_go_once_nobody_reads_them(spark, small_dir):
    wh = Warehouse.fresh(spark, "test-cleanup")
    runs = {r["run_date"]: r for r in pipeline.successive_daily_loads(spark, small_dir, wh).collect()}
    first, *later = run_states(wh).items()
    assert len(later) == 2
    old = wh.gold.read(wh.log.states()[first[1]])
    with wh.log.reading(first[1]) as state:
        assert clean_up(wh, 1) == [] and len(run_states(wh)) == 3  # all wait for the reader
        assert wh.gold.read(state).count() == old.count() == runs[first[0]]["gold_rows"]
    kept = spark_rows(pipeline.warehouse_cleanup(spark, small_dir, 2, wh))
    figure = {"gold": "gold_rows", "fact": "gold_rows", "dim_author": "authors", "dim_genre": "genres"}
    assert sorted(kept) == sorted((day, name, runs[day][column]) for day, _ in later for name, column in figure.items())
    assert first[0] not in run_states(wh)
    with pytest.raises(Exception, match="(?i)not.?exist"):
        old.count()
    files = storage_names(spark, wh.root)
    assert spark_rows(pipeline.warehouse_cleanup(spark, small_dir, 2, wh)) == kept and storage_names(spark, wh.root) == files
    assert pipeline.successive_daily_loads(spark, small_dir, wh).count() == 3
    # Another session may give states up, but leaves the files to whoever made them.
    other = Warehouse(spark, wh.root, "other")
    left = clean_up(other, 1)
    assert left and len(run_states(other)) == 1 and all(Path(path).exists() for path in left)


def storage_names(spark, root: str) -> list[str]:
    return sorted(str(path) for path in Path(root, "curated").rglob("*.parquet"))


def test_a_withdrawn_day_leaves_no_trace_until_it_is_loaded_again(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(3)]
    prior = {f.name: None for f in GOLD.fields} | {"title": "Prior", "genre": "g", "bookurl": "u", "insertdatetime": dt.datetime(2024, 1, 1)}
    gold = spark.createDataFrame([tuple({**prior, "book_id": None}[f.name] for f in GOLD.fields)], GOLD).withColumn(
        "book_id", surrogate_key(F.lit("Prior"), F.lit("Ann")))
    wh = Warehouse.fresh(spark, "test-withdraw", prior_gold=gold)
    listings = [listing(spark, "Back", days[0], RatingCount="1").union(listing(spark, "Other", days[0])),
                listing(spark, "Back", days[1], RatingCount="2").union(listing(spark, "Gone", days[1], Genre="only")).union(
                    listing(spark, "Prior", days[1])).union(listing(spark, "Later", days[1])),
                listing(spark, "Later", days[2])]
    for day, rows in zip(days, listings):
        lake.write_snapshot(rows, wh.lake, day)
        transform_day(wh, rows, run_stamp(day))
    tables = [wh.gold, wh.dim_author, wh.dim_genre, wh.fact]
    before = [spark_rows(table.read()) for table in tables]
    changed = withdraw_day(wh, days[1])
    assert {(r["action"], r["title"], r["ratingcount"]) for r in changed.collect()} == {
        ("restored", "Back", 1), ("restored", "Prior", None), ("removed", "Gone", 1)}
    after = [spark_rows(table.read()) for table in tables]
    assert len(after[0]) == len(after[3]) == 4 and "only" not in {r["genre"] for r in wh.dim_genre.read().collect()}
    build_star(wh, run_stamp(days[2]))
    assert [spark_rows(table.read()) for table in tables] == after
    assert withdraw_day(wh, days[1]).count() == 0
    assert days[1] not in {r["run_date"] for r in stored_history(wh).select("run_date").distinct().collect()}
    replay_snapshots(wh, lake.read_lake(spark, wh.lake).where(F.col("run_date") == days[1]), skip_older=False)
    build_star(wh, run_stamp(days[2]))
    assert [spark_rows(table.read()) for table in tables] == before
