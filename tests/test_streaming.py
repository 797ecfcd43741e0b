"""Streams end equal to their batch counterparts, whatever the batch split,
and a restart from the checkpoint continues without counting anything twice."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lectern.jobs import crawl, streams
from lectern.operators.extract import extract_books
from lectern.sources.tables import crawl_pages, snapshots
from lectern.streaming.gold import batch_candidates
from tests.conftest import duck, duck_rows, spark_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "lectern" / "jobs"


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(streams, "BATCH_BYTES", 1)


def split_table(spark, df, name: str, parts: int, seed: int = 7) -> str:
    """Write ``df`` as ``parts`` shuffled part files of ``<tmp>/<name>.parquet``; return ``<tmp>``."""
    folder = tempfile.mkdtemp(prefix="lectern-stream-in-")
    df.orderBy(__import__("pyspark.sql.functions", fromlist=["rand"]).rand(seed)) \
        .repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return folder


def fresh_root() -> str:
    return tempfile.mkdtemp(prefix="lectern-stream-out-")


DAILY_QUALITY_SQL = """
SELECT run_date, count(*) AS rows, count(*) FILTER (WHERE Title = 'None') AS failed,
       count(*) FILTER (WHERE Title IS NULL) AS null_title,
       count(*) FILTER (WHERE CAST(fetched_at AS DATE) > run_date) AS late,
       CAST(count(*) FILTER (WHERE Title = 'None') AS DOUBLE) / count(*) AS failed_rate
FROM book_snapshots GROUP BY run_date
"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_quality_stream_matches_batch(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    folder = split_table(spark, snapshots(spark, data_dir), "book_snapshots", 5)
    got = spark_rows(streams.streaming_daily_quality(spark, folder, root=fresh_root()))
    assert got == duck_rows(duck(data_dir), DAILY_QUALITY_SQL)


def test_daily_quality_stream_restarts_without_double_counting(spark, small_dir):
    rows = snapshots(spark, small_dir)
    folder = split_table(spark, rows, "book_snapshots", 6)
    parts = sorted(Path(folder, "book_snapshots.parquet").glob("part-*"))
    held = Path(tempfile.mkdtemp(prefix="lectern-held-"))
    for part in parts[3:]:
        part.rename(held / part.name)
    root = fresh_root()
    streams.streaming_daily_quality(spark, folder, root=root).collect()
    for part in held.iterdir():
        part.rename(Path(folder, "book_snapshots.parquet", part.name))
    got = spark_rows(streams.streaming_daily_quality(spark, folder, root=root))
    assert got == duck_rows(duck(small_dir), DAILY_QUALITY_SQL)


def test_page_stream_matches_batch_extraction(spark, small_dir):
    pages = crawl_pages(spark, small_dir)
    folder = split_table(spark, pages, "crawl_pages", 5)
    got = spark_rows(streams.streaming_page_extract(spark, folder, root=fresh_root()))
    batch = extract_books(pages).drop("fetched_at")
    assert got == spark_rows(batch)
    days = [r[0] for r in pages.select("run_date").distinct().collect()]
    per_day = sum(crawl.extract_books(spark, small_dir, d).count() for d in days)
    assert len(got) == per_day


def test_page_stream_completes_days_as_later_days_arrive(spark, small_dir):
    pages = crawl_pages(spark, small_dir)
    folder = split_table(spark, pages.orderBy("run_date"), "crawl_pages", 6, seed=11)
    got = spark_rows(streams.streaming_page_extract(spark, folder, root=fresh_root(), complete_after_days=1))
    assert got == spark_rows(extract_books(pages).drop("fetched_at"))


@pytest.mark.parametrize("batch_bytes, batches", [(1, 4), (1 << 30, 1)])
@pytest.mark.parametrize("job", ["streaming_daily_quality", "streaming_snapshot_upsert", "streaming_page_extract"])
def test_batches_follow_the_data_and_not_the_files(spark, small_dir, monkeypatch, job, batch_bytes, batches):
    monkeypatch.setattr(streams, "BATCH_BYTES", batch_bytes)
    name, table = ("crawl_pages", crawl_pages) if job == "streaming_page_extract" else ("book_snapshots", snapshots)
    folder, root = split_table(spark, table(spark, small_dir), name, 4), fresh_root()
    Path(folder, "gold_books.parquet").symlink_to(Path(small_dir, "gold_books.parquet"))
    getattr(streams, job)(spark, folder, root=root)
    assert len([f for f in Path(root, "checkpoint", "commits").iterdir() if f.name.isdigit()]) == batches


def test_a_batch_keeps_only_the_latest_day_of_a_book(spark):
    # Made-up listings of one book on 30 days, twice a day.
    days = [dt.date(2025, 1, d) for d in range(1, 31)]
    rows = spark.createDataFrame([("u", day, "T", "A", genre) for day in days for genre in ("b", "a")],
                                 "URL string, run_date date, Title string, Author string, Genre string")
    padded = rows.select("*", F.lit(None).cast("timestamp_ntz").alias("fetched_at"), *[
        F.lit("1").alias(c) for c in ("NumberOfPages", "PublishDate", "RatingCount", "AverageRating", "ReviewCount", "ISBN")])
    kept = batch_candidates(padded).collect()
    assert [(r["seen_run_date"], r["survivor"]["row"]["Genre"]) for r in kept] == [(days[-1], "a")]
