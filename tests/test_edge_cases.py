"""Small made-up inputs for cases the stored tables lack: empty days, rebuilds over newer
gold, unreadable pages, and values at the edge of a rule."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from lectern.functions.casts import is_integer_text, safe_cast_integer
from lectern.functions.text import normalise_text
from lectern.jobs.models import top_shelf_changes
from lectern.operators.extract import book_page_record
from lectern.operators.relational import DuplicateKeyError
from lectern.plans.discovery import approx_top_authors
from lectern.plans.history import DAYS_PER_MASK, listing_churn, sentinel_rate_by_day
from lectern.plans.operations import resume_after_stop
from lectern.plans.pipeline import replay_snapshots
from lectern.plans.warehouse import Warehouse
from lectern.schemas import BRONZE_COLUMNS, GOLD
from lectern.sources import lake

DAY = dt.date(2025, 1, 7)


def listing(spark, title="A book", run_date=DAY, **values):
    base = dict.fromkeys(BRONZE_COLUMNS, "1") | {"Title": title, "Author": "Ann", "PublishDate": "May 2, 2023", "URL": "u"} | values
    schema = ", ".join(f"{c} string" for c in BRONZE_COLUMNS) + ", fetched_at timestamp_ntz, run_date date"
    return spark.createDataFrame([(*(base[c] for c in BRONZE_COLUMNS), None, run_date)], schema)


def test_an_empty_rerun_clears_the_day_and_no_other(spark):
    wh = Warehouse.fresh(spark, "test-empty-day")
    rows = listing(spark)
    for day in (DAY, DAY + dt.timedelta(days=1)):
        lake.write_snapshot(rows, wh.lake, day)
    lake.write_snapshot(rows.limit(0), wh.lake, DAY)
    assert lake.read_snapshot(spark, wh.lake, DAY).count() == 0
    assert lake.read_lake(spark, wh.lake).count() == 1


def test_a_rebuild_ignores_newer_gold(spark):
    stale = {f.name: None for f in GOLD.fields} | {
        "book_id": "stale", "title": "Gone", "genre": "g", "bookurl": "u", "insertdatetime": dt.datetime(2030, 1, 1)}
    gold = spark.createDataFrame([tuple(stale[f.name] for f in GOLD.fields)], GOLD)
    wh = Warehouse.fresh(spark, "test-rebuild", prior_gold=gold)
    rebuilt = replay_snapshots(wh, listing(spark), onto_gold=False).collect()
    assert [r["title"] for r in rebuilt] == ["A book"]


def test_unreadable_json_never_stops_a_page():
    def page(body: str) -> str:
        return f'<script type="application/ld+json">{body}</script>'

    assert book_page_record(page("[" * 100_000))["Title"] == "None"
    doc = {"name": "Half \ud83d", "author": [{"name": "x"}], "numberOfPages": 3,
           "aggregateRating": {"ratingCount": 1, "ratingValue": 4.5, "reviewCount": 1}}
    assert book_page_record(page(json.dumps(doc)))["Title"] == "Half ?"


def test_values_at_the_edge(spark):
    row = spark.createDataFrame([("12\n", "Straße", "STRASSE")], "n string, a string, b string").select(
        is_integer_text("n").alias("shape"), safe_cast_integer("n").alias("cast"),
        (normalise_text("a") == normalise_text("b")).alias("same")).first()
    assert (row["shape"], row["cast"], row["same"]) == (False, 12, True)
    # Beyond 64 bits is still an integer text; a float text is not.
    rates = listing(spark, NumberOfPages="9" * 30).union(listing(spark, NumberOfPages="12.0"))
    assert sentinel_rate_by_day(rates).first()["bad_numbers"] == 1


def test_no_missed_days_before_the_log_begins(spark):
    runs = spark.createDataFrame([(1, DAY, "insert_bronze", 1, "failed", dt.datetime(2025, 1, 7, 12))],
                                 "run_id long, run_date date, task string, try_number int, state string, started_at timestamp_ntz")
    assert resume_after_stop(runs, DAY - dt.timedelta(days=3)).count() == 0
    assert resume_after_stop(runs, DAY + dt.timedelta(days=1)).count() == 2


def test_top_authors_at_any_support(spark):
    rows = spark.range(1000).select(F.lit("t").alias("Title"), F.when(F.col("id") < 60, "often").when(
        F.col("id") < 105, "less").otherwise(F.concat(F.lit("a"), "id")).alias("Author"))
    assert {(r["Author"], r["approx_rows"], r["share"]) for r in approx_top_authors(rows, support=0.05).collect()} == {("often", 60.0, 0.06)}


def test_top_shelf_changes_refuse_a_repeated_key(spark, tmp_path):
    rows = listing(spark, "a-b", Author="c").unionByName(listing(spark, "a", Author="b-c"))
    rows.write.parquet(str(tmp_path / "book_snapshots.parquet"))
    spark.createDataFrame([], GOLD).write.parquet(str(tmp_path / "gold_books.parquet"))
    with pytest.raises(DuplicateKeyError):
        top_shelf_changes(spark, str(tmp_path))


def test_listing_churn_over_a_long_history(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=n + (n > 70)) for n in range(2 * DAYS_PER_MASK + 3)]  # a gap after 70 days
    listed = {("art", day, f"u{u}") for n, day in enumerate(days) for u in range(1, 9) if (n + u) // u % 2}
    listed |= {("war", days[0], "u1"), ("war", days[DAYS_PER_MASK - 1], "u1"), ("war", days[-1], "u1")}
    days = sorted({day for _, day, _ in listed})
    expected = set()
    for before, day in zip(days, days[1:]):
        for genre in ("art", "war"):
            now, then = ({u for g, d, u in listed if (g, d) == (genre, at)} for at in (day, before))
            if now | then:
                expected.add((genre, day, before, len(now), len(now - then), len(then - now)))
    churn = listing_churn(spark.createDataFrame(sorted(listed) * 2, "Genre string, run_date date, URL string"))
    assert sorted(tuple(r) for r in churn.collect()) == sorted(expected)
    # The days of a book combine before they are shuffled.
    assert not re.search(r"hashpartitioning\([^)]*run_date[^)]*URL", churn._jdf.queryExecution().toString())
