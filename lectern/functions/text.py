"""Text functions: entity decoding, sentinels, normalisation and hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The extractor writes a missing value as this four-letter string.
SENTINEL = "None"
# Stand-in hashed for a NULL key part, so that (a, NULL) and (a) differ.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Decode '&apos;', then '&amp;', then '&quot;' — in that order, nothing else.

    Each step is one left-to-right pass over the previous result, so
    '&amp;quot;' decodes to a double quote while '&amp;apos;' stays '&apos;'.
    """
    text = _col(c).cast("string")
    text = F.replace(text, F.lit("&apos;"), F.lit("'"))
    text = F.replace(text, F.lit("&amp;"), F.lit("&"))
    return F.replace(text, F.lit("&quot;"), F.lit('"'))


def sentinel_to_null(c: Column | str) -> Column:
    """The sentinel string becomes NULL; everything else passes through."""
    return F.nullif(_col(c), F.lit(SENTINEL))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the parts cast to string and joined by '-'.

    A NULL part is written as a fixed token first, because ``concat_ws`` would
    otherwise skip it and make (a, NULL) hash like (a).
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def fold_text(c: Column) -> Column:
    """Fold case, collapse white-space runs and trim."""
    # Upper case first, so that 'ß' becomes 'ss'; lower case last, apart from it, because the
    # optimiser would drop an upper directly inside a lower.
    folded = F.regexp_replace(F.upper(c), r"(?U)\s+", " ")
    return F.regexp_replace(F.lower(folded), r"^ | $", "")


def normalise_text(c: Column | str) -> Column:
    """Decode entities and ``fold_text``: one book under two encodings of its title or author."""
    return fold_text(clean_text(c))
