"""How listings evolve across run dates: sightings, metric series, trends,
churn, multi-genre listings, genre overlap, identity drift and data-quality rates.

Every per-book series is aggregated to one row per (book, day) before any
window runs, so a window partition holds at most one row per run date no
matter how often a popular book is listed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions import safe_cast_decimal, safe_cast_integer
from lectern.functions.casts import INTEGER_SHAPE
from lectern.functions.text import SENTINEL


def _count() -> F.Column:
    return F.count(F.lit(1))


def _valid_title() -> F.Column:
    return F.col("Title") != SENTINEL


def book_sightings(snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """Per URL: first and last run date, days listed, genres, listings and days since last seen."""
    per_url = snapshots.groupBy("URL").agg(
        F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen"),
        F.count_distinct("run_date").alias("days_listed"), F.count_distinct("Genre").alias("genres"),
        _count().alias("listings"))
    return per_url.withColumn("days_since", F.datediff(F.lit(as_of), "last_seen").cast("bigint"))


def book_metric_history(snapshots: DataFrame) -> DataFrame:
    """Per (URL, run_date): greatest counts and rating that day, and the rating-count gain
    since the URL's previous day in the series."""
    daily = snapshots.where(_valid_title()).groupBy("URL", "run_date").agg(
        F.max(safe_cast_integer("RatingCount")).alias("ratingcount"),
        F.max(safe_cast_integer("ReviewCount")).alias("reviewcount"),
        F.max(safe_cast_decimal("AverageRating")).alias("averagerating"))
    by_url = Window.partitionBy("URL").orderBy("run_date")
    return daily.select(
        "URL", "run_date", "ratingcount", "reviewcount", "averagerating",
        F.lag("run_date").over(by_url).alias("prev_run_date"),
        (F.col("ratingcount") - F.lag("ratingcount").over(by_url)).alias("rating_gain"))


def trending_books(snapshots: DataFrame, end: dt.date, window_days: int = 7, k: int = 10) -> DataFrame:
    """Per genre, the ``k`` URLs whose rating count grew most within the window ending ``end``."""
    start = end - dt.timedelta(days=window_days - 1)
    in_window = snapshots.where(F.col("run_date").between(F.lit(start), F.lit(end)))
    series = book_metric_history(in_window)
    per_url = series.groupBy("URL").agg(
        F.min("run_date").alias("first_day"), F.max("run_date").alias("last_day"),
        F.min_by("ratingcount", "run_date").alias("first_count"),
        F.max_by("ratingcount", "run_date").alias("last_count"))
    growth = per_url.where((F.col("first_day") < F.col("last_day"))
                           & F.col("first_count").isNotNull() & F.col("last_count").isNotNull()) \
        .withColumn("gain", F.col("last_count") - F.col("first_count"))
    genres = in_window.select("URL", "Genre").distinct()
    ranked = growth.join(genres, "URL").withColumn("rank", F.row_number().over(
        Window.partitionBy("Genre").orderBy(F.col("gain").desc(), F.col("URL").asc())).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select(
        F.col("Genre").alias("genre"), "rank", "URL", "gain", "first_day", "last_day")


def previous_run_dates(snapshots: DataFrame) -> DataFrame:
    """Each run date with the greatest earlier run date present (NULL for the first).

    The window runs over the distinct dates only: one row per day.
    """
    days = snapshots.select("run_date").distinct()
    return days.withColumn("prev_run_date", F.lag("run_date").over(Window.orderBy("run_date")))


# Run dates in one 64-bit mask of ``listing_churn``: one bit each, and one for the date before them.
DAYS_PER_MASK = 62


def listing_churn(snapshots: DataFrame) -> DataFrame:
    """Per (genre, run date): URLs listed, entered since the previous day and left.

    The run dates are numbered, and the days on which a genre lists a URL are kept as the bits of a
    mask. Masks combine before the shuffle, so its size follows the listed books and not the days
    they were listed. Two bits side by side tell whether a book entered, stayed or left.
    """
    days = previous_run_dates(snapshots).withColumn("n", F.row_number().over(Window.orderBy("run_date")) - 1)
    days = days.select("run_date", "prev_run_date", F.floor(F.col("n") / DAYS_PER_MASK).cast("int").alias("block"),
                       (F.col("n") % DAYS_PER_MASK + 1).alias("bit"))
    masks = snapshots.select("Genre", "URL", "run_date").join(F.broadcast(days), "run_date").groupBy("Genre", "URL", "block").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))).alias("mask"))
    # The last date of a block is also the one before the next block's first.
    last = F.call_function("shiftright", "mask", F.lit(DAYS_PER_MASK)).bitwiseAND(F.lit(1))
    carried = masks.where(last == 1).select("Genre", "URL", (F.col("block") + 1).alias("block"), F.lit(1).cast("bigint").alias("mask"))
    masks = masks.unionByName(carried).groupBy("Genre", "URL", "block").agg(F.bit_or("mask").alias("mask"))

    def held(bit: F.Column) -> F.Column:
        return F.call_function("shiftright", "mask", bit).bitwiseAND(F.lit(1))

    bits = masks.select("Genre", "block", "mask", F.explode(F.sequence(F.lit(1), F.lit(DAYS_PER_MASK))).alias("bit"))
    moves = bits.select("Genre", "block", "bit", held(F.col("bit")).alias("now"), held(F.col("bit") - 1).alias("before"))
    counts = moves.where("now + before > 0").groupBy("Genre", "block", "bit").agg(
        F.sum("now").alias("listed"), F.count_if(F.expr("before = 0")).alias("entered"), F.count_if(F.expr("now = 0")).alias("left"))
    return counts.join(days.where(F.col("prev_run_date").isNotNull()), ["block", "bit"]).select(
        "Genre", "run_date", "prev_run_date", "listed", "entered", "left")


def multi_genre_books(snapshots: DataFrame) -> DataFrame:
    """(run_date, URL) listed under more than one genre that day, with the sorted genres."""
    distinct = snapshots.select("run_date", "URL", "Genre").distinct()
    per_day = distinct.groupBy("run_date", "URL").agg(F.sort_array(F.collect_list("Genre")).alias("genres"))
    return per_day.withColumn("n_genres", F.size("genres").cast("bigint")).where(F.col("n_genres") > 1)


def _genre_pairs(genres: F.Column) -> F.Column:
    """All (a, b) with a before b in a sorted genre array."""
    return F.flatten(F.transform(genres, lambda a, i: F.transform(
        F.slice(genres, i + 2, F.greatest(F.size(genres) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))


def genre_cooccurrence(snapshots: DataFrame) -> DataFrame:
    """Per genre pair, the URLs listed under both genres on one same day.

    Pairs are never generated per URL. Each listing day gets its genre set,
    each URL the set of its day-sets, and URLs are counted per distinct
    set-of-sets; the pairs are then expanded once per distinct set-of-sets
    and weighted by its URL count.
    """
    day_sets = multi_genre_books(snapshots).select("URL", "genres")
    url_sets = day_sets.groupBy("URL").agg(F.sort_array(F.collect_set("genres")).alias("sets"))
    weighted = url_sets.groupBy("sets").agg(_count().alias("urls"))
    pairs = weighted.select("urls", F.array_distinct(F.flatten(F.transform("sets", _genre_pairs))).alias("pairs"))
    exploded = pairs.select("urls", F.explode("pairs").alias("p"))
    return exploded.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).agg(
        F.sum("urls").cast("bigint").alias("books"))


def url_identity_drift(snapshots: DataFrame) -> DataFrame:
    """URLs whose rows carry more than one raw (Title, Author) pair."""
    pairs = snapshots.where(_valid_title()).groupBy("URL", "Title", "Author").agg(
        F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen"))
    per_url = pairs.groupBy("URL").agg(
        _count().alias("keys"), F.sort_array(F.collect_set("Title")).alias("titles"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    return per_url.where(F.col("keys") > 1)


def isbn_conflicts(snapshots: DataFrame) -> DataFrame:
    """ISBNs found on more than one URL, with the sorted URLs."""
    pairs = snapshots.where(F.col("ISBN") != SENTINEL).select("ISBN", "URL").distinct()
    per_isbn = pairs.groupBy("ISBN").agg(_count().alias("n_urls"),
                                         F.sort_array(F.collect_list("URL")).alias("urls"))
    return per_isbn.where(F.col("n_urls") > 1)


def sentinel_rate_by_day(snapshots: DataFrame) -> DataFrame:
    """Per run date: rows, failed extractions, NULL titles and authors, malformed numbers."""
    failed = F.col("Title") == SENTINEL

    def malformed(c: str) -> F.Column:
        return (F.col(c) != SENTINEL) & ~F.col(c).rlike(INTEGER_SHAPE)

    bad = ~F.coalesce(failed, F.lit(False)) & F.coalesce(
        malformed("NumberOfPages") | malformed("RatingCount") | malformed("ReviewCount"), F.lit(False))
    per_day = snapshots.groupBy("run_date").agg(
        _count().alias("rows"),
        F.count(F.when(failed, True)).alias("failed"),
        F.count(F.when(F.col("Title").isNull(), True)).alias("null_title"),
        F.count(F.when(F.col("Title").isNotNull() & F.col("Author").isNull(), True)).alias("null_author"),
        F.count(F.when(bad, True)).alias("bad_numbers"))
    return per_day.withColumn("failed_rate", (F.col("failed") / F.col("rows")).cast("double"))


def days_late() -> F.Column:
    return F.datediff(F.to_date("fetched_at"), F.col("run_date"))


def late_rows_report(snapshots: DataFrame) -> DataFrame:
    """Per run date: rows, rows fetched on a later day, the greatest lateness, fetch span."""
    late = days_late() > 0
    return snapshots.groupBy("run_date").agg(
        _count().alias("rows"),
        F.count(F.when(late, True)).alias("late"),
        F.coalesce(F.max(F.when(late, days_late())), F.lit(0)).cast("bigint").alias("max_days_late"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))


def genre_rating_drift(snapshots: DataFrame) -> DataFrame:
    """Per genre and ISO week: listings, distinct books, mean listed rating and its change
    since the genre's previous week with listings.

    Failed extractions are left out and ratings that are not numbers are
    ignored. The window runs over one row per (genre, week).
    """
    rows = snapshots.where(_valid_title()).withColumn("week_start", F.trunc("run_date", "week"))
    weekly = rows.groupBy("Genre", "week_start").agg(
        _count().alias("listings"), F.count_distinct("URL").alias("books"),
        F.avg(safe_cast_decimal("AverageRating")).cast("double").alias("mean_rating"))
    by_genre = Window.partitionBy("Genre").orderBy("week_start")
    return weekly.select(
        "Genre", "week_start", "listings", "books", "mean_rating",
        F.lag("week_start").over(by_genre).alias("prev_week_start"),
        (F.col("mean_rating") - F.lag("mean_rating").over(by_genre)).alias("rating_change"))
