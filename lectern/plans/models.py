"""The refinement models: silver, gold, the dimensions, the fact and the calendar.

Each is a pure function from DataFrames to a DataFrame; storage and the order
of runs live in ``lectern.plans.pipeline``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions import (
    clean_text, parse_publish_date, safe_cast_decimal, safe_cast_integer, sentinel_to_null,
    surrogate_key, top_shelf,
)
from lectern.functions.calendar import calendar_columns
from lectern.functions.text import SENTINEL
from lectern.operators.relational import (
    first_per_group, load_passes, mark_value, require_unique, upsert,
)
from lectern.schemas import FACT, GOLD

# Survivor order among listings of one raw (Title, Author): genre first, so a
# book listed in several genres keeps the alphabetically first one.
LISTING_ORDER = ["Genre", "URL", "fetched_at", "NumberOfPages", "PublishDate", "RatingCount",
                 "AverageRating", "ReviewCount", "ISBN"]


def drop_failed_rows(df: DataFrame, col: str = "Title") -> DataFrame:
    """Keep rows whose title is present and not the failure sentinel."""
    return df.where(F.col(col) != SENTINEL)


def dedupe_listings(bronze: DataFrame, count_as: str | None = None) -> DataFrame:
    """One listing per raw (Title, Author) among the non-failed rows."""
    order = [c for c in LISTING_ORDER if c in bronze.columns]
    return first_per_group(drop_failed_rows(bronze), ["Title", "Author"], order, count_as=count_as)


def latest_listings(rows: DataFrame) -> DataFrame:
    """Per raw (Title, Author), the surviving listing of its latest run date.

    The same as building every day's silver and keeping the last, but rows combine per book before
    the shuffle, so its size follows the books and not the days they were listed.
    """
    return first_per_group(drop_failed_rows(rows), ["Title", "Author"], [F.negative(F.unix_date("run_date")), *LISTING_ORDER])


def silver_columns(strict: bool = True) -> list:
    """Key, decode and type a surviving listing into the silver columns."""
    return [
        surrogate_key("Title", "Author").alias("book_id"),
        clean_text("Title").alias("title"),
        clean_text("Author").alias("author"),
        sentinel_to_null("ISBN").cast("string").alias("isbn"),
        F.col("Genre").cast("string").alias("genre"),
        parse_publish_date("PublishDate", strict=strict).alias("publishdate"),
        safe_cast_integer("NumberOfPages").alias("numberofpages"),
        safe_cast_integer("RatingCount").alias("ratingcount"),
        safe_cast_decimal("AverageRating").alias("averagerating"),
        safe_cast_integer("ReviewCount").alias("reviewcount"),
        F.col("URL").cast("string").alias("bookurl"),
    ]


def book_silver(bronze: DataFrame, strict: bool = True) -> DataFrame:
    """Drop failed rows, keep one row per raw (Title, Author), key, decode and type.

    The key hashes the raw text, so two encodings of one title are two books
    and colliding raw pairs give two rows with one ``book_id``. Dates are
    parsed only on the survivors; when ``strict`` an unparseable date fails
    the query that evaluates it.
    """
    return dedupe_listings(bronze).select(*silver_columns(strict))


def stamp_load_time(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add ``insertdatetime``: one constant stamp for the whole run."""
    return df.withColumn("insertdatetime", F.lit(run_ts).cast("timestamp_ntz"))


def to_gold_rows(silver: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Silver columns in gold order, stamped with ``run_ts`` (or an existing stamp column)."""
    if run_ts is not None:
        silver = stamp_load_time(silver, run_ts)
    return silver.select(*[F.col(f.name).cast(f.dataType) for f in GOLD.fields])


def book_gold(silver: DataFrame, previous: DataFrame, run_ts: dt.datetime,
              check_keys: bool = True) -> DataFrame:
    """Upsert one day's silver into the previous gold on ``book_id``.

    When ``run_ts`` is older than the previous gold's newest stamp no row
    passes and the previous gold is returned unchanged; an empty target lets
    every row pass. A matched book is replaced whole, stamp and genre
    included. A source holding a key twice raises ``DuplicateKeyError``.
    """
    if not load_passes(run_ts, mark_value(previous, "insertdatetime")):
        return previous.select(*GOLD.fieldNames())
    src = to_gold_rows(silver, run_ts)
    if check_keys:
        require_unique(src, ["book_id"], "gold upsert source")
    return upsert(previous.select(*GOLD.fieldNames()), src, ["book_id"])


def dim_author(gold: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One row per distinct author (NULL included), keyed by a hash of the name."""
    authors = gold.select("author").distinct()
    return authors.select(surrogate_key("author").alias("author_dim_id"), "author",
                          F.lit(run_ts).cast("timestamp_ntz").alias("insertdatetime"))


def dim_genre(gold: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One row per distinct genre (NULL included), keyed by a hash of the genre."""
    genres = gold.select("genre").distinct()
    return genres.select(surrogate_key("genre").alias("genre_dim_id"), "genre",
                         F.lit(run_ts).cast("timestamp_ntz").alias("insertdatetime"))


def dimension_members(gold: DataFrame, name: str, key: str) -> DataFrame:
    """One row per distinct ``name`` (NULL included): its key, the name and how many books have it."""
    return gold.groupBy(name).agg(F.count(F.lit(1)).alias("books")).select(surrogate_key(name).alias(key), name, "books")


def dimension_key(c: str) -> F.Column:
    """The key a dimension lookup on ``c`` returns: the member's hash, NULL for NULL.

    Both dimensions are rebuilt from the same gold as the fact, so every
    non-NULL name has its member and the lookup is exactly this hash; the
    equality lookup is not null-safe, so a NULL name gets no key. Computing it
    in place spares the fact a shuffle join against a dimension that grows
    with the catalogue.
    """
    return F.when(F.col(c).isNotNull(), surrogate_key(c))


def fact_rows(gold: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Gold with dimension keys instead of names, the top-shelf flag and the run stamp."""
    return gold.select(
        "book_id", "title",
        dimension_key("author").alias("author_dim_id"),
        dimension_key("genre").alias("genre_dim_id"),
        "publishdate", "numberofpages", "ratingcount", "averagerating", "reviewcount",
        top_shelf().alias("topshelf"),
        "isbn", "bookurl",
        F.lit(run_ts).cast("timestamp_ntz").alias("insertdatetime"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in FACT.fields])


def fact_book(gold: DataFrame, run_ts: dt.datetime, previous: DataFrame | None = None,
              check_keys: bool = True) -> DataFrame:
    """The fact table, upserted on ``book_id`` onto ``previous`` when given.

    It reads all of gold, so every row is restamped on every run. Gold holding
    a key twice raises ``DuplicateKeyError``.
    """
    if check_keys:
        require_unique(gold, ["book_id"], "gold")
    rows = fact_rows(gold, run_ts)
    if previous is None:
        return rows
    if not load_passes(run_ts, mark_value(previous, "insertdatetime")):
        return previous.select(*FACT.fieldNames())
    return upsert(previous.select(*FACT.fieldNames()), rows, ["book_id"])


# The calendar runs from this day up to, not including, the end day.
CALENDAR_START = dt.date(1500, 1, 1)
CALENDAR_END = dt.date(2049, 12, 31)


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START,
               end: dt.date = CALENDAR_END, partitions: int | None = None) -> DataFrame:
    """One row per day from ``start`` up to ``end`` (exclusive)."""
    days = (end - start).days
    ids = spark.range(0, days, numPartitions=partitions) if partitions else spark.range(0, days)
    return ids.select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """The 36-column calendar dimension."""
    return date_spine(spark, start, end).select(*calendar_columns(F.col("d")))


def latest_silver_per_book(daily_silver: DataFrame) -> DataFrame:
    """Per ``book_id``, the gold row of its latest run date.

    ``daily_silver`` holds each day's silver rows with ``run_date`` and the
    day's stamp in ``insertdatetime``. Grouping by key with a max over
    (run_date, row) combines map-side, so a heavily listed book does not pile
    up in one task.
    """
    return first_per_group(daily_silver.select("run_date", *GOLD.fieldNames()), ["book_id"],
                           ["run_date"], last=True).select(*GOLD.fieldNames())

