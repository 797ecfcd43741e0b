"""Page extraction: the selector rules on small pages, and the whole crawl end to end."""

from __future__ import annotations

import datetime as dt
import gc
import json
import tracemalloc
import weakref

import pytest
from pyspark.sql import functions as F

from lectern.operators.extract import (
    book_page_record, extract_books, extract_book_links, extract_genre_links, genre_index_hrefs,
    listing_box_hrefs,
)
from lectern.operators.html_dom import parse_html
from lectern.schemas import CRAWL_PAGES
from tests.conftest import duck

BASE = "https://books.example/"
INDEX = """<div class="left"><a href="/genres/ignored">x</a></div>
<div class="rightContainer"><div class="left wide"><a href="/genres/art">Art</a></div>
<div class="right"><a href="/genres/ignored-too">x</a></div></div>"""
LISTING = """<div class="leftAlignedImage bookBox"><a href="/book/show/1">1</a><a href="/ignored">x</a></div>
<div class="leftAlignedImage bookBox">no anchor</div>"""
DOC = {"name": "Salt &amp; Stone", "author": [{"name": "Ida O&apos;Hara"}, {"name": "Ignored"}],
       "numberOfPages": 320, "isbn": "0012345678",
       "aggregateRating": {"ratingValue": 4.5, "ratingCount": 100000, "reviewCount": 10000}}
DETAILS = ('<div class="BookDetails"><div class="FeaturedDetails">\n'
           '<p>320 pages</p><p>First published <b>May 2, 2023</b> </p></div></div>')


def book_page(doc=DOC, details=DETAILS, raw=None):
    body = raw if raw is not None else json.dumps(doc)
    return f'<script type="application/ld+json">{body}</script>\n{details}'


FULL = {"Title": "Salt &amp; Stone", "Author": "Ida O&apos;Hara", "NumberOfPages": "320",
        "PublishDate": "May 2, 2023", "RatingCount": "100000", "AverageRating": "4.5",
        "ReviewCount": "10000", "ISBN": "0012345678"}
FAILED = {"Title": "None", "Author": "None", "NumberOfPages": "-1", "RatingCount": "-1",
          "AverageRating": "-1", "ReviewCount": "-1"}


def test_index_links_only_inside_the_container():
    assert genre_index_hrefs(INDEX) == ["/genres/art"]


def test_listing_takes_first_anchor_of_each_box():
    assert listing_box_hrefs(LISTING) == ["/book/show/1"]


def test_book_page_fields():
    assert book_page_record(book_page()) == FULL


def _without(key):
    return {k: v for k, v in DOC.items() if k != key}


@pytest.mark.parametrize("doc", [
    _without("numberOfPages"),
    {**DOC, "author": []},
    {**DOC, "author": {"name": "x"}},
])
def test_a_missing_path_fails_all_six_fields(doc):
    got = book_page_record(book_page(doc))
    assert got == {**FULL, **FAILED, "ISBN": doc.get("isbn", "None")}


def test_json_nulls_are_not_missing():
    assert book_page_record(book_page({**DOC, "numberOfPages": None})) == {**FULL, "NumberOfPages": "None"}
    assert book_page_record(book_page({**DOC, "name": None})) == {**FULL, "Title": None}
    assert book_page_record(book_page(_without("isbn"))) == {**FULL, "ISBN": "None"}


@pytest.mark.parametrize("raw", ["", "[1, 2]", "{not json", "null"])
def test_unreadable_script_gives_sentinels(raw):
    assert book_page_record(book_page(raw=raw)) == {**FULL, **FAILED, "ISBN": "None"}


def test_no_script_at_all():
    assert book_page_record(DETAILS) == {**FULL, **FAILED, "ISBN": "None"}


@pytest.mark.parametrize("details", [
    DETAILS.replace("First published", "Published"),
    '<div class="BookDetails"><div class="FeaturedDetails"><p>320 pages</p></div></div>',
    "",
])
def test_publish_date_falls_back_to_sentinel(details):
    assert book_page_record(book_page(details=details))["PublishDate"] == "None"


def test_unclosed_paragraphs_and_script_text():
    page = ('<script type="application/ld+json">' + json.dumps({**DOC, "description": "</p>"}) + "</script>"
            '<div class="BookDetails"><div class="FeaturedDetails"><p>320 pages<br>'
            '<p>First published <b>May 2, 2023</b>\n </div></div>')
    assert book_page_record(page) == FULL


def test_pages_to_records(spark):
    day = dt.date(2024, 12, 13)
    ts = dt.datetime(2024, 12, 13, 12)
    pages = spark.createDataFrame([
        (1, BASE + "genres", day, ts, 200, INDEX),
        (2, BASE + "genres/most_read/art", day, ts, 200, LISTING),
        (3, BASE + "/book/show/1", day, ts, 200, book_page()),
    ], CRAWL_PAGES)
    links = extract_genre_links(pages).collect()
    assert [(r["genre"], r["listing_url"]) for r in links] == [("art", BASE + "genres/most_read/art")]
    books = extract_book_links(pages).collect()
    assert [(r["book_url"], r["genre"]) for r in books] == [(BASE + "/book/show/1", "art")]
    record = extract_books(pages).drop("fetched_at", "run_date").first().asDict()
    assert record == {**FULL, "Genre": "art", "URL": BASE + "/book/show/1"}


def test_a_link_without_a_page_gets_the_sentinel_record(spark):
    day = dt.date(2024, 12, 13)
    ts = dt.datetime(2024, 12, 13, 12)
    pages = spark.createDataFrame([
        (1, BASE + "genres", day, ts, 200, INDEX),
        (2, BASE + "genres/most_read/art", day, ts, 200, LISTING),
    ], CRAWL_PAGES)
    record = extract_books(pages).drop("fetched_at", "run_date").first().asDict()
    assert record == {"Title": "None", "Author": "None", "Genre": "art", "NumberOfPages": "-1",
                      "PublishDate": "None", "RatingCount": "-1", "AverageRating": "-1",
                      "ReviewCount": "-1", "ISBN": "None", "URL": BASE + "/book/show/1"}


def test_latest_fetch_wins(spark):
    day = dt.date(2024, 12, 13)
    pages = spark.createDataFrame([
        (1, BASE + "genres", day, dt.datetime(2024, 12, 13, 9), 200, INDEX),
        (2, BASE + "genres/most_read/art", day, dt.datetime(2024, 12, 13, 9), 200, LISTING),
        (3, BASE + "/book/show/1", day, dt.datetime(2024, 12, 13, 9), 503, "<h1>busy</h1>"),
        (4, BASE + "/book/show/1", day, dt.datetime(2024, 12, 13, 10), 200, book_page()),
    ], CRAWL_PAGES)
    assert extract_books(pages).first()["Title"] == "Salt &amp; Stone"


@pytest.mark.parametrize("which", ["small", "odd"])
def test_whole_crawl_one_record_per_reached_link(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    from lectern.sources.tables import crawl_pages
    pages = crawl_pages(spark, data_dir)
    records = extract_books(pages)
    reached = extract_genre_links(pages).select("run_date", F.col("listing_url").alias("url"))
    links = extract_book_links(pages).join(reached, ["url", "run_date"])
    assert records.count() == links.count()
    con = duck(data_dir)
    book_urls = {r[0] for r in con.execute(
        "SELECT DISTINCT url FROM crawl_pages WHERE url LIKE '%/book/show/%'").fetchall()}
    for r in records.collect():
        if r["URL"] not in book_urls:
            assert r["Title"] == "None" and r["ISBN"] == "None"


def test_long_listings_are_read_without_keeping_them():
    box = '<div class="leftAlignedImage bookBox"><p><a href="/book/show/{}">x</a></p><a href="/author/1">y</a></div>'
    page = "".join(box.format(n) for n in range(5000))
    tracemalloc.start()
    try:
        links = listing_box_hrefs(page)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert links == [f"/book/show/{n}" for n in range(5000)]
    assert peak < 4 * len(page)


def test_nested_and_unclosed_boxes_take_their_first_link():
    box = '<div class="leftAlignedImage bookBox">'
    assert listing_box_hrefs(f'{box}{box}</div><a>no href</a><a href="/1">x</a></div><a href="/2">y</a>{box}<a href="/3">') == ["/1", "/3"]


def test_a_page_is_freed_with_its_root():
    gc.disable()
    try:
        root = parse_html("<div><p>one<b>two</b></p></div>")
        inner = weakref.ref(root.find("b"))
        assert inner().parent.tag == "p"
        del root
        assert inner() is None
    finally:
        gc.enable()
