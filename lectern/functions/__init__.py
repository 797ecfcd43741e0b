"""Column-level functions: every one returns a JVM-side ``Column`` expression."""

from lectern.functions.casts import (
    is_integer_text, parse_publish_date, publish_date_is_valid,
    safe_cast_decimal, safe_cast_integer, strip_whitespace,
)
from lectern.functions.flags import top_shelf
from lectern.functions.text import clean_text, normalise_text, sentinel_to_null, surrogate_key
from lectern.functions.urls import genre_from_url, listing_url, page_kind, url_base

__all__ = [
    "clean_text", "genre_from_url", "is_integer_text", "listing_url", "normalise_text",
    "page_kind", "parse_publish_date", "publish_date_is_valid",
    "safe_cast_decimal", "safe_cast_integer", "sentinel_to_null", "strip_whitespace",
    "surrogate_key", "top_shelf", "url_base",
]
