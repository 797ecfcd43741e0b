"""Search for books by words: a stored word index over the book pages, and ranking by BM25."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from lectern.functions import clean_text
from lectern.functions.text import SENTINEL
from lectern.functions.urls import BOOK_MARKER
from lectern.operators.extract import book_texts
from lectern.operators.relational import first_per_group


def words_of(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def build_word_index(pages: DataFrame, path: str) -> None:
    """Write the index of the latest good fetch of each book page to the new folder ``path``.

    ``postings`` has a row per word and book with the word's count, sorted by word, so that a
    search reads only the files and row groups of its words; ``totals`` holds the number of books
    and their mean length. Pages are parsed once, here.
    """
    good = pages.where(F.col("url").contains(BOOK_MARKER) & (F.col("http_status") == 200) & F.col("html").isNotNull())
    parsed = good.select("url", "fetched_at", "page_id", book_texts("html").alias("t"))
    latest = first_per_group(parsed, ["url"], ["fetched_at", "page_id"], last=True)

    def known(name: str) -> Column:
        return F.when(F.col(f"t.{name}") != SENTINEL, clean_text(F.col(f"t.{name}")))

    text = F.concat_ws(" ", known("Title"), known("Author"), F.col("t.Description"))
    books = latest.select("url", F.when(known("Title") != "", known("Title")).alias("title"), words_of(text).alias("words"))
    books = books.withColumn("length", F.size("words"))
    postings = (books.select("url", "title", "length", F.explode("words").alias("word"))
                .groupBy("word", "url").agg(F.first("title").alias("title"), F.first("length").alias("length"),
                                            F.count(F.lit(1)).alias("count")))
    postings.repartitionByRange("word", "url").sortWithinPartitions("word", "url").write.parquet(f"{path}/postings")
    books.agg(F.count(F.lit(1)).alias("books"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/totals")


def search_words(spark: SparkSession, path: str, query: str, k: int = 20) -> DataFrame:
    """(rank, url, title, score): the ``k`` books that match the words of ``query`` best.

    Rare words count more, repeats count less each time, and long texts are held against their
    length. Case, order and repeats in the query change nothing. Ties go to the smaller url.
    """
    wanted = spark.range(1).select(F.array_distinct(words_of(F.lit(query)))).first()[0]
    found = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(wanted))
    totals = spark.read.parquet(f"{path}/totals").first()
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (totals["books"] - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weight = 2.2 * F.col("count") / (F.col("count") + 0.3 + 0.9 * F.col("length") / (totals["mean_length"] or 1.0))
    scored = found.join(holders, "word").groupBy("url").agg(
        F.first("title").alias("title"), F.round(F.sum(rarity * weight), 6).alias("score"))
    best = scored.orderBy(F.col("score").desc(), "url").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("score").desc(), "url")).cast("bigint")  # over k rows
    return best.select(rank.alias("rank"), "url", "title", "score")
