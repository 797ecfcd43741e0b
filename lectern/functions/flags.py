"""The top-shelf flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lectern.functions.text import _col

# Thresholds a book must meet, each inclusive, to be on the top shelf.
TOP_SHELF_MIN_RATING = "4.5"
TOP_SHELF_MIN_RATINGS = 100_000
TOP_SHELF_MIN_REVIEWS = 10_000


def top_shelf_met(rating: Column | str = "averagerating", ratings: Column | str = "ratingcount",
                  reviews: Column | str = "reviewcount") -> Column:
    """The three inclusive thresholds as a predicate (NULL when a value is missing).

    As a filter it reaches the Parquet scan as three pushed comparisons.
    """
    return ((_col(rating) >= F.lit(TOP_SHELF_MIN_RATING).cast("decimal(38,9)"))
            & (_col(ratings) >= TOP_SHELF_MIN_RATINGS)
            & (_col(reviews) >= TOP_SHELF_MIN_REVIEWS))


def top_shelf(rating: Column | str = "averagerating", ratings: Column | str = "ratingcount",
              reviews: Column | str = "reviewcount") -> Column:
    """1 when rating >= 4.5, ratings >= 100,000 and reviews >= 10,000; else 0, NULLs included."""
    met = top_shelf_met(rating, ratings, reviews)
    return F.when(F.coalesce(met, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
