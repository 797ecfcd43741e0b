"""Dashboard queries over the current catalogue (gold): detail, rankings, summaries.

Gold can hold exact repeated rows, so every report first drops them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions import top_shelf
from lectern.functions.flags import top_shelf_met
from lectern.plans.models import CALENDAR_END, CALENDAR_START
from lectern.schemas import RATING_TYPE

GOLD_ORDER_REST = ["title", "author", "genre", "numberofpages", "publishdate", "ratingcount",
                   "averagerating", "reviewcount", "isbn", "bookurl", "insertdatetime"]


def book_detail(gold: DataFrame) -> DataFrame:
    """One row per gold row with the top-shelf flag and its publish date's calendar attributes.

    The attributes are those of the calendar dimension's row for the date,
    computed in place: dates from 1500-01-01 through 2049-12-31 have them, and a
    date outside it (or NULL) gets NULL attributes while the book is kept.
    """
    d = F.col("publishdate")
    in_calendar = (d >= F.lit(CALENDAR_START)) & (d <= F.lit(CALENDAR_END))
    return gold.select(
        "book_id", "title", "author", "genre", "publishdate", "numberofpages", "ratingcount",
        "averagerating", "reviewcount", "isbn", "bookurl",
        top_shelf().alias("topshelf"),
        F.when(in_calendar, F.year(d)).cast("bigint").alias("publish_year"),
        F.when(in_calendar, F.quarter(d)).cast("bigint").alias("publish_quarter"),
        F.when(in_calendar, F.date_format(d, "MMMM")).alias("publish_month_name"),
        F.when(in_calendar, F.date_format(d, "EEEE")).alias("publish_day_name"),
    )


RANKABLE_METRICS = ("ratingcount", "reviewcount", "averagerating")


def top_books(gold: DataFrame, metric: str = "ratingcount", k: int = 10) -> DataFrame:
    """The first ``k`` books by ``metric`` descending (NULLs last), ties by ``book_id``.

    The ordered limit runs as a top-k on each partition before one final
    merge, so only ``k`` rows per partition move; ranks are numbered after.
    """
    if metric not in RANKABLE_METRICS:
        raise ValueError(f"metric must be one of {RANKABLE_METRICS}")
    order = [F.col(metric).desc_nulls_last(), F.col("book_id").asc_nulls_last()] + \
        [F.col(c).asc_nulls_last() for c in GOLD_ORDER_REST]
    top = gold.distinct().orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("rank", "book_id", "title", "author", "genre",
                         F.col(metric).cast(RATING_TYPE).alias("value"))


def best_in_genre(gold: DataFrame, min_reviews: int = 10_000, k: int = 10,
                  genres: Sequence[str] | None = None) -> DataFrame:
    """Per genre, the ``k`` best-rated books with at least ``min_reviews`` reviews.

    ``row_number() <= k`` per genre is planned as a window group limit, which
    keeps only ``k`` rows per genre on each partition before the shuffle, so a
    genre holding a large share of the books does not flood one task.
    """
    candidates = gold.distinct().where(F.col("reviewcount") >= min_reviews)
    if genres is not None:
        candidates = candidates.where(F.col("genre").isin(list(genres)))
    order = [F.col("averagerating").desc_nulls_last(), F.col("reviewcount").desc_nulls_last(),
             F.col("book_id").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in GOLD_ORDER_REST]
    ranked = candidates.withColumn("rank", F.row_number().over(
        Window.partitionBy("genre").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select(
        "genre", "rank", "book_id", "title", "author", "averagerating", "reviewcount", "bookurl")


def top_shelf_books(gold: DataFrame, genre: str | None = None) -> DataFrame:
    """Books meeting all three top-shelf thresholds, optionally in one genre."""
    rows = gold.where(top_shelf_met()).distinct()
    if genre is not None:
        rows = rows.where(F.col("genre") == genre)
    return rows.select("book_id", "title", "author", "genre", "averagerating", "ratingcount",
                       "reviewcount", "bookurl")


def _mean_rating() -> F.Column:
    return F.avg("averagerating").cast("double").alias("avg_rating")


def books_by_publication_decade(gold: DataFrame) -> DataFrame:
    """Books and top-shelf books per genre and decade of first publication."""
    decade = (F.floor(F.year("publishdate") / 10) * 10).cast("bigint")
    return (gold.distinct().withColumn("decade", decade).withColumn("flag", top_shelf())
            .groupBy("genre", "decade").agg(
                F.count(F.lit(1)).alias("books"),
                F.sum("flag").cast("bigint").alias("top_shelf"),
                _mean_rating()))


def genre_summary(gold: DataFrame) -> DataFrame:
    """Per genre: books, distinct authors, top-shelf books, total ratings, mean rating."""
    return (gold.distinct().withColumn("flag", top_shelf()).groupBy("genre").agg(
        F.count(F.lit(1)).alias("books"),
        F.count_distinct("author").alias("authors"),
        F.sum("flag").cast("bigint").alias("top_shelf"),
        F.coalesce(F.sum("ratingcount"), F.lit(0)).cast("bigint").alias("total_ratings"),
        _mean_rating()))


def author_summary(gold: DataFrame) -> DataFrame:
    """Per author (NULL as one row): books, distinct genres, top-shelf books, ratings."""
    return (gold.distinct().withColumn("flag", top_shelf()).groupBy("author").agg(
        F.count(F.lit(1)).alias("books"),
        F.count_distinct("genre").alias("genres"),
        F.sum("flag").cast("bigint").alias("top_shelf"),
        F.coalesce(F.sum("ratingcount"), F.lit(0)).cast("bigint").alias("total_ratings"),
        _mean_rating()))
