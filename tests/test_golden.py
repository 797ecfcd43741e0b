"""The two-day golden fixture and the edge cases of the refinement models."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lectern.operators.relational import DuplicateKeyError, merge_insert_only
from lectern.plans.models import book_gold, book_silver, dim_author, dim_genre, fact_book
from lectern.plans.pipeline import transform_day
from lectern.plans.warehouse import Warehouse
from lectern.schemas import BRONZE, GOLD

# Made-up listings: eight rows on day 1 and two on day 2, in bronze order.
DAY1 = """\
Salt &amp; Stone|Ida O&apos;Hara|romance|320|May 2, 2023|100000|4.5|10000|0012345678|u1
Salt &amp; Stone|Ida O&apos;Hara|fantasy|320|May 2, 2023|100000|4.5|10000|0012345678|u1
None|None|art|-1|None|-1|-1|-1|None|u2
NULL|Bo Lin|art|10|None|1|1|1|None|u3
Old Song|Bo Lin|poetry|None|January 1, 800|99999|4.9|20000|None|u4
&amp;quot;Q&amp;apos;|Bo Lin|art|12.0|None|3000000000|4.49|10000|None|u5
Orphan|NULL|art|90|October 10, 1582|200000|None|20000|None|u6
Salt & Stone|Ida O'Hara|fantasy|320|May 2, 2023|100000|4.5|9999|None|u7"""
DAY2 = """\
Old Song|Bo Lin|classics|88|January 1, 800|100001|4.9|20001|None|u4
New Leaf|Cy Park|fantasy|210|December 13, 2024|10|3.0|1|None|u8"""
EXPECTED = """\
u1|Salt & Stone|Ida O'Hara|fantasy|2023-05-02|320|0012345678|1
u4|Old Song|Bo Lin|classics|0800-01-01|88|NULL|1
u5|"Q&apos;|Bo Lin|art|NULL|NULL|NULL|0
u6|Orphan|NULL|art|1582-10-10|90|NULL|0
u7|Salt & Stone|Ida O'Hara|fantasy|2023-05-02|320|NULL|0
u8|New Leaf|Cy Park|fantasy|2024-12-13|210|NULL|0"""
TS1 = dt.datetime(2024, 12, 13, 15)
TS2 = dt.datetime(2024, 12, 14, 15)


def rows_of(text):
    return [tuple(None if v == "NULL" else v for v in line.split("|")) for line in text.splitlines()]


def bronze(spark, text):
    return spark.createDataFrame(rows_of(text), BRONZE)


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="lectern-golden-"), namespace="golden")


def counts(wh):
    return (wh.silver.read().count(), wh.gold.read().count(), wh.dim_author.read().count(),
            wh.dim_genre.read().count(), wh.fact.read().count(),
            wh.fact.read().where("topshelf = 1").count())


def test_two_days_through_the_star_schema(spark, warehouse):
    transform_day(warehouse, bronze(spark, DAY1), TS1)
    assert counts(warehouse) == (5, 5, 3, 3, 5, 1)
    transform_day(warehouse, bronze(spark, DAY2), TS2)
    assert counts(warehouse) == (2, 6, 4, 3, 6, 2)
    fact = warehouse.fact.read()
    named = (fact.join(warehouse.dim_author.read().select("author_dim_id", "author"), "author_dim_id", "left")
             .join(warehouse.dim_genre.read().select("genre_dim_id", "genre"), "genre_dim_id", "left"))
    got = sorted(tuple(r) for r in named.select(
        "bookurl", "title", "author", "genre", F.col("publishdate").cast("string"),
        F.col("numberofpages").cast("string"), "isbn", F.col("topshelf").cast("string")).collect())
    want = sorted(rows_of(EXPECTED))
    assert got == want
    gold = {r["bookurl"]: r["insertdatetime"] for r in warehouse.gold.read().collect()}
    assert gold["u1"] == TS1 and gold["u4"] == TS2
    assert {r["insertdatetime"] for r in fact.collect()} == {TS2}
    assert "poetry" not in {r["genre"] for r in warehouse.dim_genre.read().collect()}


def test_colliding_raw_pairs_share_a_key_and_are_refused(spark):
    rows = bronze(spark, "a-b|c|x|1|None|1|1|1|None|k1\na|b-c|x|1|None|1|1|1|None|k2")
    silver = book_silver(rows)
    assert silver.select("book_id").distinct().count() == 1 and silver.count() == 2
    empty = spark.createDataFrame([], GOLD)
    with pytest.raises(DuplicateKeyError):
        book_gold(silver, empty, TS1)


def test_strict_dates_fail_and_lenient_dates_are_null(spark):
    for text in ("2020", "February 30, 2020"):
        rows = bronze(spark, f"T|A|x|1|{text}|1|1|1|None|u")
        assert book_silver(rows, strict=False).first()["publishdate"] is None
        with pytest.raises(PySparkException):
            book_silver(rows, strict=True).collect()


def test_minus_one_pages_stay(spark):
    row = book_silver(bronze(spark, "T|A|x|-1|None|5|4.0|3|None|u")).first()
    assert row["numberofpages"] == -1


def test_empty_target_passes_and_older_stamp_changes_nothing(spark):
    silver = book_silver(bronze(spark, DAY2))
    empty = spark.createDataFrame([], GOLD)
    assert book_gold(silver, empty, TS2).count() == 2
    newer = book_gold(silver, empty, TS2)
    older = book_gold(book_silver(bronze(spark, DAY1)), newer, TS1)
    assert sorted(map(tuple, older.collect())) == sorted(map(tuple, newer.collect()))


def test_same_batch_twice_gives_the_same_target(spark):
    silver = book_silver(bronze(spark, DAY1))
    empty = spark.createDataFrame([], GOLD)
    once = book_gold(silver, empty, TS1).checkpoint()
    twice = book_gold(silver, once, TS1)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_merge_insert_only_keeps_target_and_inserts_new_titles(spark):
    schema = "Title string"
    target = spark.createDataFrame([("A",)], schema)
    src = spark.createDataFrame([("A",), ("B",), ("B",), (None,)], schema)
    got = sorted((r[0] or "") for r in merge_insert_only(target, src, ["Title"]).collect())
    assert got == ["", "A", "B", "B"]


def test_dimensions_and_fact_from_gold(spark):
    silver = book_silver(bronze(spark, DAY1))
    gold = book_gold(silver, spark.createDataFrame([], GOLD), TS1)
    authors = {r["author"]: r["author_dim_id"] for r in dim_author(gold, TS1).collect()}
    assert set(authors) == {"Ida O'Hara", "Bo Lin", None}
    assert len(dim_genre(gold, TS1).collect()) == 3
    fact = {r["bookurl"]: r for r in fact_book(gold, TS1).collect()}
    assert fact["u6"]["author_dim_id"] is None
    assert fact["u1"]["author_dim_id"] == authors["Ida O'Hara"]
    assert fact["u1"]["topshelf"] == 1 and fact["u5"]["topshelf"] == 0


def test_strict_date_profile_fails_on_invalid_text(spark, odd_dir):
    from lectern.jobs.cleaning import parse_publish_dates
    assert parse_publish_dates(spark, odd_dir).where("NOT valid").count() > 0
    with pytest.raises(PySparkException):
        parse_publish_dates(spark, odd_dir, strict=True).collect()


def test_incremental_filter_on_empty_and_newer_targets(spark):
    from lectern.operators.relational import incremental_filter
    silver = book_silver(bronze(spark, DAY2))
    empty = spark.createDataFrame([], GOLD)
    assert incremental_filter(silver, empty, "insertdatetime", TS1).count() == 2
    newer = book_gold(silver, empty, TS2)
    assert incremental_filter(silver, newer, "insertdatetime", TS1).count() == 0
    assert incremental_filter(silver, newer, "insertdatetime", TS2).count() == 2
