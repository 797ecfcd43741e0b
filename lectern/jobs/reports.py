"""Dashboard jobs over the stored gold table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lectern.plans import reports
from lectern.sources.tables import gold_books


def book_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current book with metrics, names, flag, URL and publish-date attributes."""
    return reports.book_detail(gold_books(spark, data_dir))


def top_books(spark: SparkSession, data_dir: str, metric: str = "ratingcount", k: int = 10) -> DataFrame:
    """The top ``k`` books by a metric."""
    return reports.top_books(gold_books(spark, data_dir), metric, k)


def best_in_genre(spark: SparkSession, data_dir: str, min_reviews: int = 10_000, k: int = 10,
                  genres: Sequence[str] | None = None) -> DataFrame:
    """Per genre, the best-rated well-reviewed books."""
    return reports.best_in_genre(gold_books(spark, data_dir), min_reviews, k, genres)


def top_shelf_books(spark: SparkSession, data_dir: str, genre: str | None = None) -> DataFrame:
    """The top-shelf books, optionally of one genre."""
    return reports.top_shelf_books(gold_books(spark, data_dir), genre)


def books_by_publication_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.books_by_publication_decade(gold_books(spark, data_dir))


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genre_summary(gold_books(spark, data_dir))


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.author_summary(gold_books(spark, data_dir))
