"""Book versions, work lists and author links on small made-up tables and pages."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from lectern.jobs import crawl
from tests.test_edge_cases import DAY

NEXT, LAST = DAY + dt.timedelta(days=1), DAY + dt.timedelta(days=4)


def stored_pages(spark, folder, pages) -> str:
    rows = [(i, url, day, dt.datetime.combine(day, dt.time(9, i)), status, html)
            for i, (url, day, status, html) in enumerate(pages)]
    schema = "page_id long, url string, run_date date, fetched_at timestamp_ntz, http_status int, html string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/crawl_pages.parquet")
    return str(folder)


def book_page(authors) -> str:
    doc = {"name": "T", "author": authors, "numberOfPages": 3,
           "aggregateRating": {"ratingCount": 1, "ratingValue": 4.5, "reviewCount": 1}}
    return f'<script type="application/ld+json">{json.dumps(doc)}</script>'


SITE = "https://books.example/"


def test_work_list_names_every_unusable_page(spark, tmp_path):
    index = '<div class="rightContainer"><div class="left"><a href="/genres/art">Art</a></div></div>'
    boxes = "".join(f'<div class="leftAlignedImage bookBox"><a href="/book/show/{i}">x</a></div>' for i in (1, 2, 3, 3))
    listing_url = crawl.extract.extract_genre_links(
        spark.createDataFrame([(1, SITE + "genres", DAY, dt.datetime(2025, 1, 7), 200, index)],
                              "page_id long, url string, run_date date, fetched_at timestamp_ntz, http_status int, html string")
    ).first()["listing_url"]
    good = book_page([{"name": "Ann"}])
    pages = [(SITE + "genres", DAY, 200, index), (listing_url, DAY, 200, boxes)]
    pages += [(SITE + "genres", NEXT, 200, index), (listing_url, NEXT, 200, boxes)]
    first = crawl.extract.extract_book_links(
        spark.createDataFrame([(1, listing_url, DAY, dt.datetime(2025, 1, 7), 200, boxes)],
                              "page_id long, url string, run_date date, fetched_at timestamp_ntz, http_status int, html string"))
    one, two, three = sorted({r["book_url"] for r in first.collect()})
    pages += [(one, DAY, 200, good), (two, DAY, 200, good), (one, NEXT, 503, ""), (two, NEXT, 200, "<p>empty</p>")]
    found = crawl.pages_to_refetch(spark, stored_pages(spark, tmp_path, pages)).orderBy("run_date", "url").collect()
    assert [tuple(r) for r in found] == [
        (DAY, three, "book", "never_fetched", 2, None), (NEXT, one, "book", "error", 1, DAY),
        (NEXT, two, "book", "unreadable", 1, DAY), (NEXT, three, "book", "never_fetched", 2, None)]


def test_every_author_is_linked(spark, tmp_path):
    url = SITE + "book/show/1"
    pages = [(url, DAY, 200, book_page([{"name": "Ann"}, "x", {"name": None}, {"name": "B&amp;C"}])),
             (url, NEXT, 200, "<p>down</p>"), (url + "0", DAY, 200, book_page({"name": "Solo"}))]
    found = crawl.book_author_bridge(spark, stored_pages(spark, tmp_path, pages)).orderBy("url", "position").collect()
    assert [(r["url"], r["position"], r["author"]) for r in found] == [(url, 1, "Ann"), (url, 4, "B&C"), (url + "0", 1, "Solo")]
    assert found[0]["author_dim_id"] == hashlib.md5(b"Ann").hexdigest()
