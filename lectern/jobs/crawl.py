"""Jobs over the stored crawl: links, pages, fields, bronze records and crawl health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions import clean_text, surrogate_key
from lectern.functions.urls import BOOK_MARKER, page_kind
from lectern.jobs.common import as_date, latest_run_date
from lectern.operators import extract
from lectern.operators.relational import first_per_group
from lectern.sources.tables import crawl_pages


def genre_listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing URLs linked from every stored genre index page."""
    return extract.extract_genre_links(crawl_pages(spark, data_dir))


def book_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book links, with their genre, on the latest fetch of each listing page."""
    return extract.extract_book_links(crawl_pages(spark, data_dir)).select(
        "page_id", "run_date", "genre", "book_url")


def latest_page_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fetch per (url, run_date) — the latest — with the number of fetches."""
    pages = crawl_pages(spark, data_dir).select("url", "run_date", "fetched_at", "page_id", "http_status")
    return extract.latest_fetch(pages).select("url", "run_date", "page_id", "http_status", "fetches")


def book_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw listing fields parsed from every stored book page."""
    return extract.book_page_fields(crawl_pages(spark, data_dir)).select(
        "page_id", "url", *extract.BOOK_FIELDS)


def pages_of_day(spark: SparkSession, data_dir: str, run_date=None):
    pages = crawl_pages(spark, data_dir)
    day = as_date(run_date) or latest_run_date(pages)
    return pages.where(F.col("run_date") == F.lit(day)), day


def extract_books(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """The ten-string bronze records of one crawl day, one per book link."""
    pages, _ = pages_of_day(spark, data_dir, run_date)
    return extract.extract_books(pages).drop("fetched_at", "run_date")


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl day and page kind: fetches, URLs, usable URLs, retried URLs, unresolved links."""
    pages = crawl_pages(spark, data_dir)
    fetches = pages.select("url", "run_date", "fetched_at", "page_id", "http_status")
    latest = extract.latest_fetch(fetches)
    per_kind = latest.withColumn("kind", page_kind("url")).groupBy("run_date", "kind").agg(
        F.sum("fetches").cast("bigint").alias("fetches"),
        F.count(F.lit(1)).alias("urls"),
        F.count(F.when(F.col("http_status") == 200, True)).alias("ok_urls"),
        F.count(F.when(F.col("fetches") > 1, True)).alias("retried_urls"))
    ok = fetches.where(F.col("http_status") == 200).select(F.col("url").alias("book_url"), "run_date").distinct()
    links = extract.extract_book_links(pages).select("run_date", "book_url").distinct()
    unresolved = (links.join(ok, ["book_url", "run_date"], "left_anti").groupBy("run_date")
                  .agg(F.count(F.lit(1)).alias("unresolved")).withColumn("kind", F.lit("book")))
    out = per_kind.join(unresolved, ["run_date", "kind"], "left")
    return out.select("run_date", "kind", "fetches", "urls", "ok_urls", "retried_urls",
                      F.coalesce("unresolved", F.lit(0)).cast("bigint").alias("unresolved_links"))


def listing_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each book stands in each genre listing per crawl day, and how it moved.

    position = 1-based place of the book's first box on the latest fetch of
    the listing; prev_position is the place on the genre's previous crawl day
    (NULL when the book was not listed there); moved = prev_position - position,
    so a climb is positive.
    """
    links = extract.extract_book_links(crawl_pages(spark, data_dir))
    placed = links.groupBy("run_date", "genre", "book_url").agg((F.min("pos") + 1).cast("bigint").alias("position"))
    days = (links.select("genre", "run_date").distinct()
            .withColumn("prev_run_date", F.lag("run_date").over(Window.partitionBy("genre").orderBy("run_date"))))
    prev = placed.select("genre", F.col("run_date").alias("prev_run_date"), "book_url",
                         F.col("position").alias("prev_position"))
    out = placed.join(days, ["genre", "run_date"]).join(prev, ["genre", "prev_run_date", "book_url"], "left")
    return out.select("run_date", "genre", "book_url", "position", "prev_run_date", "prev_position",
                      (F.col("prev_position") - F.col("position")).alias("moved"))


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crawler's work list: per crawl day, every linked page that was never fetched, returned
    an error or can't be read, and when it was last good.

    Pages are judged where they are scanned; after that each URL has one small row a day.
    """
    pages = crawl_pages(spark, data_dir)
    wanted = (extract.extract_genre_links(pages).select("run_date", F.col("listing_url").alias("url"), F.lit(True).alias("listing"))
              .unionByName(extract.extract_book_links(pages).select("run_date", F.col("book_url").alias("url"),
                                                                    F.lit(False).alias("listing")))
              .groupBy("run_date", "url").agg(F.max("listing").alias("listing"), F.count(F.lit(1)).alias("links")))
    fields = extract.book_fields(F.when(F.col("url").contains(BOOK_MARKER), F.col("html")))
    judged = pages.select("url", "run_date", "fetched_at", "page_id", "http_status",
                          ((F.col("http_status") == 200) & (F.coalesce(F.length("html"), F.lit(0)) > 0)).alias("opened"),
                          fields.alias("f"))
    lost = F.lit(True)
    for name in ("Title", "Author", "NumberOfPages", "RatingCount", "AverageRating", "ReviewCount"):
        lost = lost & F.col(f"f.{name}").eqNullSafe(extract.MISSING_PAGE_RECORD[name])
    readable = F.col("opened") & ~(F.col("url").contains(BOOK_MARKER) & lost)
    latest = extract.latest_fetch(judged.withColumn("readable", readable).drop("f"))

    earlier = Window.partitionBy("url").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    days = wanted.join(latest, ["run_date", "url"], "full").withColumns({
        f"{state}_before": F.max(F.when(F.col(state), F.col("run_date"))).over(earlier) for state in ("opened", "readable")})
    usable = F.when(F.col("listing"), F.col("opened")).otherwise(F.col("readable"))
    reason = (F.when(F.col("page_id").isNull(), "never_fetched").when(F.col("http_status") != 200, "error")
              .otherwise("unreadable"))
    return days.where(F.col("links").isNotNull() & ~F.coalesce(usable, F.lit(False))).select(
        "run_date", "url", F.when(F.col("listing"), "listing").otherwise("book").alias("kind"), reason.alias("reason"),
        "links", F.when(F.col("listing"), F.col("opened_before")).otherwise(F.col("readable_before")).alias("last_good"))


def book_author_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every author of every book page with the author dimension's key, so that books of
    co-authors and translators can be found. A later unreadable page never hides a good one."""
    pages = crawl_pages(spark, data_dir).where(F.col("url").contains(BOOK_MARKER))
    named = pages.select("url", "run_date", "fetched_at", "page_id", extract.page_authors("html").alias("names"))
    latest = first_per_group(named.where("names is not null"), ["url"], ["fetched_at", "page_id"], last=True)
    entries = latest.select("url", "run_date", F.posexplode("names").alias("place", "name")).where("name is not null")
    return entries.select("url", (F.col("place") + 1).cast("bigint").alias("position"), clean_text("name").alias("author"),
                          surrogate_key(clean_text("name")).alias("author_dim_id"), "run_date")
