"""Safe casts of the scraped number and date texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.schemas import RATING_TYPE
from lectern.functions.text import SENTINEL, _col

# English month names, as the site writes them in "First published" dates.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
# Full month name, one- or two-digit day, comma, one or more year digits.
PUBLISH_DATE_SHAPE = r"^(" + "|".join(MONTH_NAMES) + r") [0-9]{1,2}, [0-9]+\z"
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, like Python's ``strip``.

    Spark's ``trim`` only removes spaces.
    """
    return F.regexp_replace(_col(c), r"^(?U)\s+|(?U)\s+$", "")


def is_integer_text(c: Column | str, signs: str = "+-") -> Column:
    """True when the text is an optional sign and decimal digits that fit 64 bits."""
    shape = r"^[" + signs + r"]?[0-9]+\z" if signs else r"^[0-9]+\z"
    text = _col(c)
    return F.coalesce(text.rlike(shape) & text.try_cast(T.LongType()).isNotNull(), F.lit(False))


def safe_cast_integer(c: Column | str) -> Column:
    """Text to BIGINT: surrounding white space ignored; '12.0', 'None' or overflow give NULL."""
    text = strip_whitespace(c)
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast(T.LongType()))


def safe_cast_decimal(c: Column | str) -> Column:
    """Text to DECIMAL(38,9), rounded half up; non-numbers and overflow give NULL."""
    return strip_whitespace(c).try_cast(RATING_TYPE)


def publish_date_is_valid(c: Column | str) -> Column:
    """True for the sentinel or a real 'Month d, y' date; false otherwise (NULL stays NULL)."""
    text = _col(c)
    parsed = F.try_to_date(text, "MMMM d, y")
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        (text == SENTINEL) | (text.rlike(PUBLISH_DATE_SHAPE) & parsed.isNotNull()))


def parse_publish_date(c: Column | str, strict: bool = True) -> Column:
    """'May 2, 2023' to a DATE in the proleptic Gregorian calendar; 'None' to NULL.

    Any other text is NULL when lenient; when strict the query raises an error
    as soon as it evaluates such a value.
    """
    text = _col(c)
    shaped = F.when(text.rlike(PUBLISH_DATE_SHAPE), F.try_to_date(text, "MMMM d, y"))
    if not strict:
        return F.when(text != SENTINEL, shaped)
    return (F.when(text.isNull() | (text == SENTINEL), F.lit(None).cast("date"))
            .when(shaped.isNotNull(), shaped)
            .otherwise(F.raise_error(F.concat(F.lit("unparseable publish date: "), text)).cast("date")))
