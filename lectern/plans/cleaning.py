"""Profiles of the raw listing texts and how they shrink on the way to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions import (
    clean_text, is_integer_text, parse_publish_date, publish_date_is_valid, safe_cast_decimal,
    safe_cast_integer, surrogate_key,
)
from lectern.functions.casts import DECIMAL_SHAPE
from lectern.functions.text import SENTINEL
from lectern.operators.relational import first_per_group, survivor_struct
from lectern.plans.models import LISTING_ORDER, dedupe_listings, silver_columns


def raw_text_decoding(snapshots: DataFrame) -> DataFrame:
    """Each distinct non-NULL Title or Author text with its decoded form."""
    raw = (snapshots.select(F.explode(F.array("Title", "Author")).alias("raw"))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.select("raw", clean_text("raw").alias("clean")).withColumn(
        "changed", F.col("clean") != F.col("raw"))


def listing_keys(snapshots: DataFrame) -> DataFrame:
    """Each raw (Title, Author) pair ever listed with its book key and listing count."""
    pairs = (snapshots.where(F.col("Title") != SENTINEL).groupBy("Title", "Author")
             .agg(F.count(F.lit(1)).alias("listings")))
    return pairs.select("Title", "Author", surrogate_key("Title", "Author").alias("book_id"), "listings")


def publish_date_texts(snapshots: DataFrame, strict: bool = False) -> DataFrame:
    """Each distinct PublishDate text with its date, validity and row count.

    When ``strict`` the query fails on the first text that is neither the
    sentinel nor a real date.
    """
    texts = snapshots.groupBy(F.col("PublishDate").alias("text")).agg(F.count(F.lit(1)).alias("rows"))
    valid = publish_date_is_valid("text")
    out = texts.select("text", parse_publish_date("text", strict=False).alias("publishdate"),
                       valid.alias("valid"), "rows")
    if strict:
        out = out.withColumn("valid", F.when(F.col("valid") | F.col("text").isNull(), F.col("valid"))
                             .otherwise(F.raise_error(F.concat(F.lit("unparseable publish date: "),
                                                               F.col("text"))).cast("boolean")))
    return out


def number_texts(snapshots: DataFrame) -> DataFrame:
    """Each distinct non-NULL number text with its BIGINT and DECIMAL(38,9) readings."""
    texts = (snapshots.select(F.explode(F.array("NumberOfPages", "RatingCount", "ReviewCount",
                                                "AverageRating")).alias("text"))
             .where(F.col("text").isNotNull()).distinct())
    return texts.select("text", safe_cast_integer("text").alias("as_bigint"),
                        safe_cast_decimal("text").alias("as_decimal"))


def daily_silver(snapshots: DataFrame, strict: bool = False) -> DataFrame:
    """Silver of every run date at once, each day deduplicated on its own.

    Grouping by (run_date, Title, Author) builds all days' silver in one
    aggregate; ``run_date`` is kept beside the silver columns.
    """
    survivors = first_per_group(snapshots.where(F.col("Title") != SENTINEL),
                                ["run_date", "Title", "Author"], LISTING_ORDER)
    return survivors.select("run_date", *silver_columns(strict))


def key_collisions(snapshots: DataFrame) -> DataFrame:
    """(run_date, book_id) pairs that occur in more than one silver row of the day."""
    silver = daily_silver(snapshots, strict=False)
    return (silver.groupBy("run_date", "book_id").agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def silver_daily_counts(snapshots: DataFrame) -> DataFrame:
    """Per run date: raw rows, failed and NULL titles, silver rows, multi-genre books, bad dates.

    One aggregate by (run_date, Title, Author) gives each pair's row count,
    genre count and survivor; a second rolls the pairs up per day.
    """
    per_pair = snapshots.groupBy("run_date", "Title", "Author").agg(
        F.count(F.lit(1)).alias("n"),
        # A pair's genres are at most the genre list, so a set is small and avoids
        # the row expansion a distinct count would add beside the survivor.
        F.size(F.collect_set("Genre")).alias("genres"),
        F.min(survivor_struct(LISTING_ORDER, ["PublishDate"])).alias("s"),
    )
    kept = (F.col("Title") != SENTINEL)
    date_ok = publish_date_is_valid(F.col("s.row.PublishDate"))
    return per_pair.groupBy("run_date").agg(
        F.sum("n").cast("bigint").alias("bronze_rows"),
        F.coalesce(F.sum(F.when(F.col("Title") == SENTINEL, F.col("n"))), F.lit(0)).cast("bigint").alias("failed_rows"),
        F.coalesce(F.sum(F.when(F.col("Title").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_title_rows"),
        F.count(F.when(kept, True)).cast("bigint").alias("silver_rows"),
        F.count(F.when(kept & (F.col("genres") > 1), True)).cast("bigint").alias("multi_genre_books"),
        F.count(F.when(kept & ~F.coalesce(date_ok, F.lit(False)), True)).cast("bigint").alias("bad_dates"),
    )


# Problem names in the order they are listed for a quarantined row.
PROBLEMS = ["failed_extraction", "null_title", "null_author", "bad_date", "bad_pages",
            "bad_rating_count", "bad_review_count", "bad_rating"]


def row_problems(df: DataFrame) -> F.Column:
    """The problems of one raw row, as an array in ``PROBLEMS`` order."""
    def count_bad(c: str) -> F.Column:
        return (F.col(c) != SENTINEL) & ~is_integer_text(c, signs="-")
    checks = [
        F.col("Title") == SENTINEL,
        F.col("Title").isNull(),
        F.col("Author").isNull(),
        (F.col("PublishDate") != SENTINEL) & ~F.coalesce(publish_date_is_valid("PublishDate"), F.lit(False)),
        count_bad("NumberOfPages"),
        count_bad("RatingCount"),
        count_bad("ReviewCount"),
        (F.col("AverageRating") != SENTINEL) & ~F.coalesce(F.col("AverageRating").rlike(DECIMAL_SHAPE), F.lit(False)),
    ]
    flagged = [F.when(F.coalesce(check, F.lit(False)), F.lit(name)) for name, check in zip(PROBLEMS, checks)]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def validate_bronze(snapshots: DataFrame) -> DataFrame:
    """Every raw row with a ``problems`` array (empty when the row is clean)."""
    return snapshots.withColumn("problems", row_problems(snapshots))


__all__ = ["dedupe_listings", "daily_silver", "key_collisions", "listing_keys", "number_texts",
           "publish_date_texts", "raw_text_decoding", "silver_daily_counts", "validate_bronze"]
