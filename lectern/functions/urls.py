"""URL pieces of the crawl: site base, listing URLs, genres and page kinds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lectern.functions.text import _col

LISTING_MARKER = "/most_read/"
BOOK_MARKER = "/book/show/"


def url_base(url: Column | str) -> Column:
    """Scheme and host followed by '/': 'https://h.example/'."""
    return F.concat(F.regexp_extract(_col(url), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)", 1), F.lit("/"))


def listing_url(href: Column | str, base: Column | str) -> Column:
    """base + part[1] + '/most_read/' + part[2] of the href split on '/'; NULL under three parts."""
    parts = F.split(_col(href), "/")
    return F.when(F.size(parts) >= 3, F.concat(
        _col(base), F.get(parts, 1), F.lit(LISTING_MARKER), F.get(parts, 2)))


def genre_from_url(url: Column | str) -> Column:
    """The piece of a listing URL after '/most_read/'."""
    return F.get(F.split(_col(url), LISTING_MARKER), 1)


def page_kind(url: Column | str) -> Column:
    """'index', 'listing', 'book' or 'other' by the shape of the URL."""
    u = _col(url)
    return (F.when(u.endswith("/genres"), F.lit("index"))
            .when(u.contains(LISTING_MARKER), F.lit("listing"))
            .when(u.contains(BOOK_MARKER), F.lit("book"))
            .otherwise(F.lit("other")))
