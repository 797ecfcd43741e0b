"""The daily runs: ingest a day's pages, transform bronze into the star schema,
replay stored snapshots. The curated tables change together, in one new state of
the warehouse; a run that fails or stops leaves them all as they were."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from lectern.functions import surrogate_key
from lectern.functions.text import SENTINEL
from lectern.operators.extract import extract_books
from lectern.operators.relational import DuplicateKeyError, duplicate_keys, load_passes, require_unique
from lectern.plans.models import (
    book_silver, dimension_members, drop_failed_rows, fact_rows, latest_listings, latest_silver_per_book, silver_columns, to_gold_rows,
)
from lectern.plans.stamps import run_stamp, run_stamp_col
from lectern.plans.warehouse import Warehouse
from lectern.schemas import BRONZE, BRONZE_COLUMNS, QUALITY_REPORT
from lectern.sources import storage
from lectern.sources.lake import (
    ensure_table, read_lake, register_external, truncate_and_load, write_snapshot,
)
from lectern.sources.versioned import VersionedTable, few
from lectern.session import materialise


def load_bronze(wh: Warehouse, records: DataFrame, run_date: dt.date) -> int:
    """Land a day's records and replace bronze with them; return the rows written.

    The snapshot is written under year/month/run_date (replacing that day
    only); the external table is dropped and recreated over the day's
    folder; bronze is created if absent, emptied and loaded from it.
    """
    spark = wh.spark
    write_snapshot(records, wh.lake, run_date)
    wh.ensure_raw_database()
    day_folder = f"{wh.lake}/year={run_date.year}/month={run_date.month}/run_date={run_date.isoformat()}"
    register_external(spark, wh.external_table, day_folder, BRONZE)
    ensure_table(spark, wh.bronze_table, BRONZE, wh.bronze_location)
    truncate_and_load(spark, wh.bronze_table, spark.table(wh.external_table))
    written = spark.table(wh.bronze_table).count()
    log = spark.createDataFrame([(run_date, written)], "run_date date, rows_written bigint")
    (log.write.partitionBy("run_date").mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .parquet(wh.load_log))
    return written


def checked_silver(bronze: DataFrame, strict: bool = True) -> DataFrame:
    """Silver of a day, materialised once and checked for repeated keys.

    The checkpoint evaluates every surviving date (so a strict parse fails
    here, before any table is written) and cuts the lineage that the key
    check and the write would otherwise both recompute.
    """
    silver = materialise(book_silver(bronze, strict=strict))
    require_unique(silver, ["book_id"], "silver")
    return silver


def report_key_tests(wh: Warehouse, run_ts: dt.datetime) -> DataFrame:
    """Report the ten key tests of the current tables and store the report for the run; failures
    only warn. The counts were taken bucket by bucket as the buckets were written."""
    rows = []
    for table in (wh.silver, wh.gold, wh.fact, wh.dim_author, wh.dim_genre):
        figures = table.figures()
        for test, failures in (("unique", figures["repeated"]), ("not_null", figures["missing"])):
            rows.append((table.name, table.key, test, failures, "warn" if failures else "pass", run_ts))
    stamped = wh.spark.createDataFrame(rows, StructType([*QUALITY_REPORT.fields, StructField("run_ts", TimestampNTZType())]))
    (stamped.write.partitionBy("run_ts").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(wh.quality))
    stored = wh.spark.read.schema(stamped.schema).parquet(wh.quality)
    return stored.where(F.col("run_ts") == F.lit(run_ts).cast("timestamp_ntz")).drop("run_ts")


def dimensions(wh: Warehouse) -> list[tuple[VersionedTable, str]]:
    """Each dimension's table and the gold column that it lists."""
    return [(wh.dim_author, "author"), (wh.dim_genre, "genre")]


def upsert_gold(wh: Warehouse, silver: DataFrame, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Upsert a day's silver into gold; return the new rows and those they replaced.

    A run stamped before gold's newest load changes nothing. Only buckets that hold one of the
    day's books are read and rewritten.
    """
    passes = load_passes(run_ts, wh.gold.high_water_mark())
    changes = materialise(to_gold_rows(silver if passes else silver.limit(0), run_ts))
    replaced = materialise(wh.gold.matching(changes))
    wh.gold.upsert(changes)
    return changes, replaced


def upsert_fact(wh: Warehouse, gold: DataFrame, run_ts: dt.datetime, lost: DataFrame | None = None) -> None:
    """Carry gold rows into the fact, whose rows all get the run's stamp, and drop ``lost`` books.
    A run older than the fact's stamp changes nothing."""
    entry, rows = wh.fact.entry(), fact_rows(gold, run_ts)
    if entry is None:
        wh.fact.write(rows, run_ts, wh.gold.version())
    elif load_passes(run_ts, dt.datetime.fromisoformat(entry["stamp"])):
        keys = rows.select("book_id") if lost is None else rows.select("book_id").unionByName(lost.select("book_id"))
        wh.fact.replace(keys, rows, run_ts, wh.gold.version())


def in_step(wh: Warehouse, version: str | None) -> bool:
    """Whether dimensions and fact were made from that version of gold."""
    tables = [wh.fact, *(table for table, _ in dimensions(wh))]
    return version is not None and all(table.exists() and table.entry()["source"] == version for table in tables)


def build_star(wh: Warehouse, run_ts: dt.datetime) -> None:
    """Build both dimensions and the fact from all of gold."""
    gold = wh.gold.read()
    for table, name in dimensions(wh):
        table.write(dimension_members(gold, name, table.key), run_ts, wh.gold.version())
    wh.fact.write(fact_rows(gold, run_ts), run_ts, wh.gold.version())


def update_star(wh: Warehouse, changes: DataFrame, replaced: DataFrame, run_ts: dt.datetime) -> None:
    """Bring dimensions and fact up to date with the rows that changed in gold.

    A dimension counts the books of each member. New rows add to the counts, replaced ones are
    taken off, and a member goes with its last book. So does the fact row of a book that gold lost.
    """
    for table, name in dimensions(wh):
        moves = changes.select(name, F.lit(1).alias("n")).unionByName(replaced.select(name, F.lit(-1).alias("n")))
        moved = materialise(moves.groupBy(name).agg(F.sum("n").alias("n")).where("n <> 0").select(
            surrogate_key(name).alias(table.key), name, "n"))
        held = table.matching(moved).select(table.key, "books")
        now = moved.join(held, table.key, "left").withColumn("books", F.coalesce("books", F.lit(0)) + F.col("n")).where("books > 0")
        table.replace(moved, now, run_ts, wh.gold.version())
    lost = replaced.join(changes.select("book_id"), "book_id", "left_anti")
    upsert_fact(wh, changes, run_ts, lost)


def transform_day(wh: Warehouse, bronze: DataFrame, run_ts: dt.datetime, strict: bool = True) -> DataFrame:
    """Bronze to silver, upsert gold, carry its changes to dimensions and fact, report key tests.

    All tables change together: a run that fails or stops at any point leaves every one of them
    as it was. An unparseable date (when strict) or a key twice in silver fails the run. Returns
    the fact table.
    """
    silver = checked_silver(bronze, strict)
    with wh.log.together() as state:
        before = wh.gold.version()
        wh.silver.write(silver)
        changes, replaced = upsert_gold(wh, silver, run_ts)
        if in_step(wh, before):
            update_star(wh, changes, replaced, run_ts)
        else:
            build_star(wh, run_ts)
        state["run_date"] = run_ts.date().isoformat()
        note_days(state, [run_ts.date()])
    report_key_tests(wh, run_ts)
    return wh.fact.read()


def note_days(state: dict, days: Iterable[dt.date], held: bool = True) -> None:
    """Note which run dates gold holds, and that a day just loaded is no longer withdrawn."""
    named, notes = {day.isoformat() for day in days}, state["notes"]
    before = set(notes.get("days", []))
    notes["days"] = sorted(before | named if held else before - named)
    withdrawn = set(notes.get("withdrawn", []))
    notes["withdrawn"] = sorted(withdrawn - named if held else withdrawn | named)


def noted_days(wh: Warehouse, note: str) -> list[dt.date]:
    return [dt.date.fromisoformat(day) for day in wh.log.current()["notes"].get(note, [])]


def stored_history(wh: Warehouse) -> DataFrame:
    """All listings in the lake but those of withdrawn days."""
    return read_lake(wh.spark, wh.lake).where(~F.col("run_date").isin(noted_days(wh, "withdrawn"))).select(
        *BRONZE_COLUMNS, "fetched_at", "run_date")


def latest_rows(rows: DataFrame) -> tuple[DataFrame, list[dt.date]]:
    """The gold row of each book's latest day in ``rows``, and the days.

    That is the last of the days' silver (lenient dates), stamped with its run date at 15:00. A
    key twice within one day's silver raises ``DuplicateKeyError``, also if a later day hides it.
    """
    listings = materialise(latest_listings(rows).select("run_date", *silver_columns(strict=False)))
    # Only keys that several raw pairs share can occur twice in a day.
    shared = duplicate_keys(listings, ["book_id"]).select("book_id")
    if not shared.isEmpty():
        pairs = drop_failed_rows(rows).select("run_date", "Title", "Author", surrogate_key("Title", "Author").alias("book_id"))
        clash = duplicate_keys(pairs.join(few(shared), "book_id", "left_semi").distinct(), ["run_date", "book_id"]).limit(1).collect()
        if clash:
            raise DuplicateKeyError(f"silver of {clash[0]['run_date']}: key {clash[0]['book_id']} occurs twice")
    days = [row["run_date"] for row in drop_failed_rows(rows).select("run_date").distinct().collect()]  # one row per day
    return latest_silver_per_book(listings.withColumn("insertdatetime", run_stamp_col("run_date"))), days


def replay_snapshots(wh: Warehouse, rows: DataFrame, onto_gold: bool = True, skip_older: bool = True) -> DataFrame:
    """Apply stored days in run-date order onto gold in one pass; return the new gold.

    Per book the row of its latest day wins, and books not seen keep their gold row. This equals
    upserting the days one by one, because a later day's row always replaces an earlier one. Days
    stamped before gold's newest load are skipped, as a day-by-day upsert would refuse them. With
    ``skip_older`` off they fill gaps instead: gold's stamps tell which books have been seen since,
    and those keep their rows. Without ``onto_gold`` gold is rebuilt from these days alone.
    """
    # In a rebuild, what gold held before neither stays nor hides a day.
    mark = wh.gold.high_water_mark() if skip_older and onto_gold else None
    if mark is not None:
        rows = rows.where(run_stamp_col("run_date") >= F.lit(mark))
    latest, days = latest_rows(rows)
    with wh.log.together() as state:
        if not onto_gold:
            state["notes"]["days"] = []
            wh.gold.write(latest)
        elif skip_older:
            wh.gold.upsert(latest)
        else:
            held = wh.gold.matching(latest).groupBy("book_id").agg(F.max("insertdatetime").alias("held_at"))
            wh.gold.upsert(latest.join(held, "book_id", "left").where("held_at is null or held_at <= insertdatetime"))
        note_days(state, days)
    return wh.gold.read()


def withdraw_day(wh: Warehouse, day: dt.date) -> DataFrame:
    """Take one day's load back; return every gold row that changed.

    A book last seen that day goes back to its latest other day in the lake, else to its row in the
    gold the warehouse began with (``restored``); one seen only then disappears (``removed``).
    Only these books' listings are read. Gold, dimensions and fact change together, and the day's
    snapshot is set aside: later replays skip it until the day is loaded again.
    """
    stamp = F.lit(run_stamp(day)).cast("timestamp_ntz")
    loaded = materialise(wh.gold.read().where(F.col("insertdatetime") == stamp))
    keys = few(loaded.select("book_id").distinct())
    others = stored_history(wh).where((F.col("run_date") != F.lit(day)) & (F.col("Title") != SENTINEL))
    seen, _ = latest_rows(others.withColumn("book_id", surrogate_key("Title", "Author")).join(keys, "book_id", "left_semi").drop("book_id"))
    restored = seen
    if wh.gold.seed is not None:
        prior = wh.gold.seed.select(seen.columns).join(keys, "book_id", "left_semi")
        restored = seen.unionByName(prior.join(seen.select("book_id"), "book_id", "left_anti"))
    restored = materialise(restored)
    with wh.log.together() as state:
        before = wh.gold.version()
        wh.gold.replace(loaded, restored)
        if in_step(wh, before):
            update_star(wh, restored, loaded, dt.datetime.fromisoformat(wh.fact.entry()["stamp"]))
        note_days(state, [day], held=False)
    removed = loaded.join(restored.select("book_id"), "book_id", "left_anti")
    return (restored.select(F.lit("restored").alias("action"), *loaded.columns)
            .unionByName(removed.select(F.lit("removed").alias("action"), *loaded.columns)))


def daily_pipeline(wh: Warehouse, pages: DataFrame, run_date: dt.date, run_ts: dt.datetime,
                   strict: bool = True) -> DataFrame:
    """One day from stored pages to the checked star schema; returns the fact table.

    Extracts the day's records, lands the snapshot and bronze, then runs the
    transformation on the new bronze. The first failing step stops the chain
    and leaves the curated tables as they were.
    """
    load_bronze(wh, extract_books(pages.where(F.col("run_date") == F.lit(run_date))), run_date)
    return transform_day(wh, bronze_of(wh), run_ts, strict=strict)


def append_log(spark: SparkSession, path: str, row: tuple, schema: str) -> None:
    """Write one row about a run date, replacing what the log held about that date."""
    (spark.createDataFrame([row], schema).write.partitionBy("run_date").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*spark.createDataFrame([], schema).columns)


DAILY_RUNS = ("run_date date, bronze_rows bigint, silver_rows bigint, inserted bigint, replaced bigint, "
              "gold_rows bigint, authors bigint, genres bigint, top_shelf bigint")
RECOVERED_DAYS = "run_date date, outcome string"


def recorded_runs(wh: Warehouse) -> DataFrame:
    """What each daily run changed, one row per run date."""
    runs = wh.log.current()["notes"].get("runs", {})
    return wh.spark.createDataFrame([(dt.date.fromisoformat(day), *figures) for day, figures in runs.items()], DAILY_RUNS)


def recorded_day(wh: Warehouse, pages: DataFrame, run_date: dt.date) -> None:
    """Run one day on the warehouse's stored state and record, in the same state, what it changed."""
    with wh.log.together() as state:
        before = wh.gold.read().select("book_id")
        fact = daily_pipeline(wh, pages, run_date, run_stamp(run_date))
        silver_rows = wh.silver.figures()["rows"]
        replaced = wh.silver.read().join(before, "book_id", "left_semi").count()
        sizes = [table.figures()["rows"] for table in (wh.gold, wh.dim_author, wh.dim_genre)]
        figures = [bronze_of(wh).count(), silver_rows, silver_rows - replaced, replaced, *sizes, fact.where("topshelf = 1").count()]
        state["notes"]["runs"] = state["notes"].get("runs", {}) | {run_date.isoformat(): figures}


def daily_series(wh: Warehouse, pages: DataFrame, keep_states: int | None = None) -> DataFrame:
    """Run every crawl day the warehouse hasn't loaded yet, in date order; return the record of all runs.

    A day that fails is logged as an error and ends the series: the days after it wait until it
    has been loaded. With ``keep_states`` older states than that many run dates are given up.
    """
    waiting = pages.select("run_date").distinct().join(recorded_runs(wh).select("run_date"), "run_date", "left_anti")
    for day in sorted(row["run_date"] for row in waiting.collect()):  # one row per day
        try:
            recorded_day(wh, pages, day)
        except (DuplicateKeyError, PySparkException):
            logging.getLogger(__name__).exception("the load of %s failed; later days are not loaded", day)
            break
        if keep_states:
            clean_up(wh, keep_states)
    return recorded_runs(wh)


def run_states(wh: Warehouse) -> dict[dt.date, int]:
    """The number of the state that each run date left, in date order, as far as it is kept."""
    found = {dt.date.fromisoformat(s["run_date"]): n for n, s in sorted(wh.log.states().items()) if s.get("run_date")}
    return dict(sorted(found.items()))


def clean_up(wh: Warehouse, keep_states: int = 2) -> list[str]:
    """Give up all states but those of the latest run dates, and free what only they used.

    A state that someone reads stays until a later clean-up. The lake and the record of runs
    stay whole. Returns files of earlier sessions that are no longer used; only files of this one
    are removed here.
    """
    if keep_states < 1:
        raise ValueError("at least one state must be kept")
    numbers = list(run_states(wh).values())[-keep_states:]
    return wh.log.remove_before(min(numbers)) if numbers else []


def catch_up(wh: Warehouse, missed: list[dt.date], pages: DataFrame, history: DataFrame) -> DataFrame:
    """Rerun missed days in date order and bring gold to where it would stand without the gap.

    A day's records come from its stored pages, else from its stored listings; a day with
    neither is skipped and stays missed. Each day is landed in the lake and noted, so that after a
    stop the next call goes on with the first unfinished day. The days that gold lacks are then
    applied at once: per book the latest day wins, so an old day recovered late never hides a newer
    sighting.
    """
    columns = [*BRONZE_COLUMNS, "fetched_at", "run_date"]
    finished = read_log(wh.spark, wh.recovered_days, RECOVERED_DAYS).where("outcome <> 'skipped'")
    recovered = {row["run_date"] for row in finished.collect()}
    crawled, listed = ({row["run_date"] for row in df.where(F.col("run_date").isin(missed)).select("run_date").distinct().collect()}
                       for df in (pages, history))
    for day in sorted(set(missed) - recovered):
        of_day = F.col("run_date") == F.lit(day)
        outcome = "from_pages" if day in crawled else "from_listings" if day in listed else "skipped"
        if outcome != "skipped":
            write_snapshot(extract_books(pages.where(of_day)) if day in crawled else history.where(of_day), wh.lake, day)
            recovered.add(day)
        append_log(wh.spark, wh.recovered_days, (day, outcome), RECOVERED_DAYS)
    # Gold already holds the other days; their listings needn't be read again.
    held, is_recovered = noted_days(wh, "days"), F.col("run_date").isin(sorted(recovered))
    rows = history.where(~is_recovered).select(*columns).unionByName(
        read_lake(wh.spark, wh.lake).where(is_recovered).select(*columns))
    return replay_snapshots(wh, rows.where(~F.col("run_date").isin(held)), skip_older=False)


def bronze_of(wh: Warehouse) -> DataFrame:
    return wh.spark.table(wh.bronze_table)

