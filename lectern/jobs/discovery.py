"""Discovery jobs: approximate profiles, identity groups and reading recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.plans import discovery, search
from lectern.session import new_workspace
from lectern.sources import storage
from lectern.sources.tables import crawl_pages, gold_books, snapshots


def approx_distinct_books_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.approx_distinct_books_per_genre(snapshots(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.approx_rating_quantiles(gold_books(spark, data_dir))


def approx_top_authors(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    return discovery.approx_top_authors(snapshots(spark, data_dir), support)


def book_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.book_identity_groups(snapshots(spark, data_dir))


def author_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.author_identity_groups(snapshots(spark, data_dir))


def read_next_by_genre_overlap(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return discovery.read_next_by_genre_overlap(snapshots(spark, data_dir), k)


def read_next_recommender(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return discovery.read_next_recommender(snapshots(spark, data_dir), gold_books(spark, data_dir), k)


def book_search(spark: SparkSession, data_dir: str, query: str = "crimson lantern winter", k: int = 20,
                index: str | None = None) -> DataFrame:
    """Books by words of their title, author or description, best matches first.

    ``index`` names the folder of the word index. It is built there if absent, and further searches
    read it without parsing a page; without it the job builds one in a fresh folder.
    """
    path = index or new_workspace(spark, "word-index")
    if not storage.exists(spark, f"{path}/totals"):
        search.build_word_index(crawl_pages(spark, data_dir), path)
    return search.search_words(spark, path, query, k)
