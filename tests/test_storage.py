"""The lake, bronze and versioned tables: reruns are idempotent, failures keep the old state."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lectern.jobs import history, pipeline
from lectern.plans.warehouse import Warehouse
from lectern.schemas import GOLD
from lectern.sources import lake
from lectern.sources.tables import snapshots
from lectern.sources.versioned import VersionedTable
from tests.conftest import duck_rows, spark_rows


def rows(df):
    return spark_rows(df)


def fresh(spark, name="t"):
    return Warehouse(spark, tempfile.mkdtemp(prefix="lectern-store-"), namespace=f"s_{name}")


def test_write_snapshot_replaces_only_its_day(spark, small_dir):
    wh = fresh(spark, "snap")
    all_rows = snapshots(spark, small_dir)
    d1, d2 = dt.date(2025, 1, 6), dt.date(2025, 1, 7)
    lake.write_snapshot(all_rows.where(F.col("run_date") == d1), wh.lake, d1)
    lake.write_snapshot(all_rows.where(F.col("run_date") == d2), wh.lake, d2)
    before_d1 = rows(lake.read_snapshot(spark, wh.lake, d1))
    once = rows(lake.read_snapshot(spark, wh.lake, d2))
    lake.write_snapshot(all_rows.where(F.col("run_date") == d2), wh.lake, d2)
    assert rows(lake.read_snapshot(spark, wh.lake, d2)) == once
    assert rows(lake.read_snapshot(spark, wh.lake, d1)) == before_d1
    assert len(once) == all_rows.where(F.col("run_date") == d2).count()


def test_failed_write_keeps_the_current_version(spark):
    path = tempfile.mkdtemp(prefix="lectern-versions-")
    table = VersionedTable(spark, path, GOLD)
    good = spark.createDataFrame([("k1", "t", None, "g", None, None, None, None, None, None, "u",
                                   dt.datetime(2025, 1, 6, 15))], GOLD)
    table.write(good)
    # A row whose evaluation fails midway, standing in for a job that dies during the write.
    broken = good.withColumn("title", F.raise_error(F.lit("boom")).cast("string"))
    with pytest.raises(PySparkException):
        table.write(broken)
    assert rows(table.read()) == rows(good)
    table.write(good.withColumn("title", F.lit("t2")))
    assert table.read().first()["title"] == "t2"


def test_daily_ingest_rerun_gives_same_bronze(spark, small_dir):
    wh = fresh(spark, "ingest")
    first = rows(pipeline.daily_ingest(spark, small_dir, "2025-03-08", warehouse=wh))
    second = rows(pipeline.daily_ingest(spark, small_dir, "2025-03-08", warehouse=wh))
    assert first == second
    from lectern.jobs.crawl import extract_books
    assert first == rows(extract_books(spark, small_dir, "2025-03-08"))
    assert spark.read.parquet(wh.load_log).first()["rows_written"] == len(first)


def test_daily_transform_fails_on_bad_dates_and_writes_nothing(spark, odd_dir):
    wh = fresh(spark, "strict")
    with pytest.raises(Exception):
        pipeline.daily_transform(spark, odd_dir, "2025-02-14", warehouse=wh)
    assert not wh.silver.exists() and not wh.fact.exists()


def test_daily_transform_rerun_is_idempotent(spark, small_dir):
    from lectern.plans.pipeline import transform_day
    from lectern.plans.stamps import run_stamp
    from lectern.sources.tables import gold_books
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="lectern-rerun-"), namespace="rerun",
                   prior_gold=gold_books(spark, small_dir))
    day = dt.date(2025, 3, 6)
    bronze = snapshots(spark, small_dir).where(F.col("run_date") == day)
    first = rows(transform_day(wh, bronze, run_stamp(day)))
    gold_first = rows(wh.gold.read())
    second = rows(transform_day(wh, bronze, run_stamp(day)))
    assert first == second and rows(wh.gold.read()) == gold_first


def test_resume_after_stop_on_the_task_log(spark, small_dir):
    got = [(str(r["run_date"]), r["reason"]) for r in
           history.resume_after_stop(spark, small_dir).orderBy("run_date").collect()]
    assert got == [("2025-02-20", "failed"), ("2025-03-07", "stopped"),
                   ("2025-03-08", "never_run"), ("2025-03-09", "never_run")]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_refresh_matches_transform_of_extracted_bronze(spark, small_dir, odd_dir, which):
    """The flagship run equals: extract the day, then the reference transformation SQL on it."""
    from pathlib import Path

    import duckdb

    from lectern.jobs.crawl import extract_books
    from lectern.jobs.pipeline import daily_refresh

    data_dir = small_dir if which == "small" else odd_dir
    day = spark.read.parquet(f"{data_dir}/crawl_pages.parquet").agg(F.max("run_date")).first()[0]
    bronze = extract_books(spark, data_dir, day).toPandas()
    bronze["run_date"] = day
    bronze["fetched_at"] = None
    con = duckdb.connect()
    con.register("bronze_rows", bronze)
    con.execute("CREATE VIEW book_snapshots AS SELECT URL, run_date, CAST(fetched_at AS TIMESTAMP) AS fetched_at, "
                "Title, Author, Genre, NumberOfPages, PublishDate, RatingCount, AverageRating, ReviewCount, ISBN "
                "FROM bronze_rows")
    con.execute(f"CREATE VIEW gold_books AS SELECT * FROM read_parquet('{data_dir}/gold_books.parquet')")
    sql = (Path(__file__).resolve().parents[1] / "lectern" / "jobs" / "daily_transform.sql").read_text()
    fact = con.execute(sql).fetchdf()
    con.register("fact_rows", fact)
    gold_names = con.execute(
        "SELECT DISTINCT md5(author) AS author_dim_id, author FROM gold_books WHERE author IS NOT NULL "
        "UNION SELECT DISTINCT md5(replace(replace(replace(Author, '&apos;', ''''), '&amp;', '&'), '&quot;', '\"')), "
        "replace(replace(replace(Author, '&apos;', ''''), '&amp;', '&'), '&quot;', '\"') FROM book_snapshots "
        "WHERE Author IS NOT NULL").fetchdf()
    con.register("names", gold_names)
    want = duck_rows(con, """
        SELECT f.book_id, f.title, n.author, g.genre, CAST(f.averagerating AS DECIMAL(38, 9)),
               f.ratingcount, f.reviewcount, f.bookurl
        FROM fact_rows f
        LEFT JOIN names n ON n.author_dim_id = f.author_dim_id
        LEFT JOIN (SELECT DISTINCT genre FROM (SELECT genre FROM gold_books UNION SELECT Genre FROM book_snapshots)) g
          ON md5(g.genre) = f.genre_dim_id
        WHERE f.topshelf = 1""")
    got = spark_rows(daily_refresh(spark, data_dir))
    assert got == want


def gold_row(spark, key: str, **values):
    row = dict.fromkeys(GOLD.fieldNames()) | {"book_id": key, "title": "t", "author": "a", "genre": "g", "bookurl": "u",
                                              "insertdatetime": dt.datetime(2025, 1, 6, 15)} | values
    return spark.createDataFrame([tuple(row[c] for c in GOLD.fieldNames())], GOLD)


def test_an_upsert_of_one_book_writes_one_bucket(spark, small_dir):
    from lectern.sources.tables import gold_books
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="lectern-buckets-"), GOLD, "book_id", mark="insertdatetime", rows_per_bucket=10)
    gold = gold_books(spark, small_dir)
    table.write(gold)
    before = table.entry()
    assert before["buckets"] == -(-gold.count() // 10) > 2
    one = gold.limit(1).withColumn("title", F.lit("changed")).withColumn("insertdatetime", F.lit(dt.datetime(2026, 1, 1)))
    table.upsert(one)
    after = table.entry()["parts"]
    assert sum(part != after[bucket] for bucket, part in before["parts"].items()) == 1
    want = gold.join(one, "book_id", "left_anti").unionByName(one)
    assert rows(table.read()) == rows(want)
    scan = table.matching(one)._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryFileIndex(1 paths)" in scan
    assert table.figures() == {"rows": gold.count(), "repeated": 0, "missing": 0, "mark": "2026-01-01 00:00:00"}
    assert table.high_water_mark() == dt.datetime(2026, 1, 1)


def test_buckets_multiply_with_the_rows_and_report_their_keys(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="lectern-growth-"), GOLD, "book_id", rows_per_bucket=5)
    table.upsert(gold_row(spark, "k0"))
    many = spark.range(1, 30).join(gold_row(spark, "x").drop("book_id")).select(F.concat(F.lit("k"), "id").alias("book_id"), "*").drop("id")
    table.upsert(many)
    assert table.entry()["buckets"] == 6 and table.read().count() == 30
    table.write(many.unionByName(many.limit(3)).unionByName(gold_row(spark, None)))
    figures = table.figures()
    assert (figures["rows"], figures["repeated"], figures["missing"]) == (33, 3, 1)


def test_tables_change_together_or_not_at_all(spark, monkeypatch):
    """A run stopped while any of its tables is written leaves all of them, and the files, as before."""
    from lectern.plans.pipeline import transform_day
    from tests.test_edge_cases import listing
    wh = fresh(spark, "together")
    first, second = dt.datetime(2025, 1, 7, 15), dt.datetime(2025, 1, 8, 15)
    transform_day(wh, listing(spark, "One").union(listing(spark, "Two", Author="Bo")), first)
    tables = [wh.silver, wh.gold, wh.dim_author, wh.dim_genre, wh.fact]
    before = [rows(table.read()) for table in tables]
    write = VersionedTable._put
    for stopped in [*(table.name for table in tables), "state"]:
        def put(self, *args):
            write(self, *args)
            if self.name == stopped:
                raise KeyboardInterrupt
        monkeypatch.setattr(VersionedTable, "_put", put)
        if stopped == "state":
            monkeypatch.setattr("lectern.sources.storage.write_new_text", lambda *args: 1 / 0)
        with pytest.raises((KeyboardInterrupt, ZeroDivisionError)):
            transform_day(wh, listing(spark, "Two", Author="Cy").union(listing(spark, "Three")), second)
        assert [rows(table.read()) for table in tables] == before
        assert rows(Warehouse(spark, wh.root, "reader").fact.read()) == before[-1]
        monkeypatch.undo()
    transform_day(wh, listing(spark, "Two", Author="Cy").union(listing(spark, "Three")), second)
    assert wh.gold.read().count() == 4


def test_changed_rows_keep_dimensions_and_fact_as_a_rebuild_would(spark):
    from lectern.plans.pipeline import build_star, transform_day
    from tests.test_edge_cases import listing
    wh = fresh(spark, "members")
    stamps = [dt.datetime(2025, 1, day, 15) for day in (7, 8, 9)]
    transform_day(wh, listing(spark, "One", Genre="old").union(listing(spark, "Two", Author=None)), stamps[0])
    transform_day(wh, listing(spark, "One", Genre="new").union(listing(spark, "Three", Genre="new")), stamps[1])
    derived = [wh.dim_author, wh.dim_genre, wh.fact]
    assert {r["genre"] for r in wh.dim_genre.read().collect()} == {"1", "new"}  # "old" went with its last book
    updated = [rows(table.read()) for table in derived]
    build_star(wh, stamps[1])
    assert [rows(table.read()) for table in derived] == updated
    # A run older than gold's newest load changes no book.
    transform_day(wh, listing(spark, "One", Genre="late"), stamps[0])
    assert {r["genre"] for r in wh.gold.read().collect()} == {"1", "new"}


def test_replay_keeps_one_row_per_book_and_finds_hidden_repeats(spark, monkeypatch):
    # Made-up listings: one book on 20 days; "a-b" by "c" and "a" by "b-c" share a key on the first day only.
    from lectern.operators.relational import DuplicateKeyError
    from lectern.plans import pipeline
    from lectern.schemas import SNAPSHOT
    days = [dt.date(2025, 1, d) for d in range(1, 21)]

    def listings(*books):
        rows = [{"URL": "u", "run_date": day, "Title": title, "Author": author, "Genre": "g"} for day, title, author in books]
        return spark.createDataFrame([tuple(r.get(f) for f in SNAPSHOT.fieldNames()) for r in rows],
                                     "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in SNAPSHOT.fields) + ">")

    stored = []
    monkeypatch.setattr(pipeline, "materialise", lambda df: stored.append(df.count()) or df)
    daily = [(day, "T", "A") for day in days]
    latest, seen = pipeline.latest_rows(listings(*daily))
    assert [r["insertdatetime"].date() for r in latest.collect()] == [days[-1]] and sorted(seen) == days
    assert stored == [1]
    repeated = [(days[0], "a-b", "c"), (days[0], "a", "b-c"), (days[5], "a", "b-c")]
    with pytest.raises(DuplicateKeyError, match="2025-01-01"):
        pipeline.latest_rows(listings(*daily, *repeated))
    assert pipeline.latest_rows(listings(*daily, *repeated[1:]))[0].count() == 2


def test_tables_limit_what_one_task_holds(spark, small_dir):
    from lectern.sources.tables import crawl_pages, snapshots
    limits = {"spark.sql.files.maxPartitionBytes": ("128MB", 16 << 20), "spark.sql.execution.arrow.maxRecordsPerBatch": ("10000", 1000)}
    for name, (default, _) in limits.items():
        spark.conf.set(name, default)
    snapshots(spark, small_dir), crawl_pages(spark, small_dir)
    assert all(int(spark.conf.get(name).rstrip("b")) <= most for name, (_, most) in limits.items())
