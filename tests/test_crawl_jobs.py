"""Crawl jobs on the stored pages, checked against a plain-Python reading of the same pages.

The check reads the regular markup of the stored crawl with regular
expressions and the standard JSON parser, independently of the element tree
the jobs use.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

import pytest

from lectern.jobs import crawl
from tests.conftest import duck

BOX = '<div class="leftAlignedImage bookBox">'
HREF = re.compile(r'<a\b[^>]*\bhref="([^"]*)"')


def pages(data_dir):
    return duck(data_dir).execute(
        "SELECT page_id, url, run_date, fetched_at, http_status, html FROM crawl_pages").fetchall()


def base_of(url):
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)", url)
    return m.group(1) + "/"


def latest(rows):
    best = {}
    for row in rows:
        key = (row[1], row[2])
        if key not in best or (row[3], row[0]) > (best[key][3], best[key][0]):
            best[key] = row
    return best


def index_links(html):
    """Anchors inside the rightContainer's left divs (the stored index pages nest nothing deeper)."""
    out = []
    container = html.split('<div class="rightContainer">', 1)
    if len(container) < 2:
        return out
    for block in re.findall(r'<div class="left[^"]*">(.*?)</div>', container[1]):
        out += HREF.findall(block)
    return out


def box_links(html):
    out = []
    for chunk in (html or "").split(BOX)[1:]:
        m = HREF.search(chunk.split(BOX)[0])
        if m:
            out.append(m.group(1))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_genre_listing_urls(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    want = []
    for page_id, url, day, _, _, html in pages(data_dir):
        if url == base_of(url) + "genres" and html:
            for href in index_links(html):
                parts = href.split("/")
                if len(parts) >= 3:
                    want.append((page_id, day, parts[2], base_of(url) + parts[1] + "/most_read/" + parts[2]))
    got = [tuple(r) for r in crawl.genre_listing_urls(spark, data_dir).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_book_links(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    listing = [r for r in pages(data_dir) if "/most_read/" in r[1]]
    want = []
    for page_id, url, day, _, _, html in latest(listing).values():
        genre = url.split("/most_read/")[1]
        want += [(page_id, day, genre, base_of(url) + href) for href in box_links(html)]
    got = [tuple(r) for r in crawl.book_links(spark, data_dir).collect()]
    assert sorted(got) == sorted(want)


def page_fields(html):
    sentinel = {"Title": "None", "Author": "None", "NumberOfPages": "-1", "RatingCount": "-1",
                "AverageRating": "-1", "ReviewCount": "-1"}
    m = re.search(r'<script type="application/ld\+json">(.*?)</script>', html or "", re.S)
    doc = None
    if m and m.group(1):
        try:
            doc = json.loads(m.group(1))
        except ValueError:
            doc = None
    out = dict(sentinel)
    try:
        name, author = doc["name"], doc["author"][0]["name"]
        if not isinstance(doc["author"], list):
            raise TypeError
        pages_, rating = doc["numberOfPages"], doc["aggregateRating"]
        out = {"Title": name, "Author": author, "NumberOfPages": str(pages_),
               "RatingCount": str(rating["ratingCount"]), "AverageRating": str(rating["ratingValue"]),
               "ReviewCount": str(rating["reviewCount"])}
    except (TypeError, KeyError, IndexError):
        pass
    out["ISBN"] = doc["isbn"] if isinstance(doc, dict) and "isbn" in doc else "None"
    date = "None"
    d = re.search(r'<div class="BookDetails"><div class="FeaturedDetails">(.*?)</div>', html or "", re.S)
    if d:
        paragraphs = re.split(r"<p>", d.group(1))[1:]
        if len(paragraphs) >= 2:
            text = re.sub(r"<[^>]+>", "", paragraphs[1])
            parts = text.split("First published")
            date = parts[1].strip() if len(parts) > 1 else "None"
    out["PublishDate"] = date
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_book_page_fields(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    want = {}
    for page_id, url, _, _, _, html in pages(data_dir):
        if "/book/show/" in url:
            want[page_id] = page_fields(html)
    got = {r["page_id"]: {k: r[k] for k in want[r["page_id"]]} for r in crawl.book_page_fields(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_crawl_health(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    rows = pages(data_dir)

    def kind(url):
        if url.endswith("/genres"):
            return "index"
        if "/most_read/" in url:
            return "listing"
        return "book" if "/book/show/" in url else "other"

    fetches = defaultdict(list)
    for row in rows:
        fetches[(row[2], row[1])].append(row)
    last = latest(rows)
    stats = defaultdict(lambda: [0, 0, 0, 0, 0])
    for (day, url), group in fetches.items():
        s = stats[(day, kind(url))]
        s[0] += len(group)
        s[1] += 1
        s[2] += last[(url, day)][4] == 200
        s[3] += len(group) > 1
    ok = {(url, day) for (url, day), r in last.items() if r[4] == 200}
    links = defaultdict(set)
    for page_id, url, day, _, _, html in latest([r for r in rows if "/most_read/" in r[1]]).values():
        for href in box_links(html):
            links[day].add(base_of(url) + href)
    for day, urls in links.items():
        if (day, "book") in stats:
            stats[(day, "book")][4] = sum((u, day) not in ok for u in urls)
    want = sorted((day, k, *v) for (day, k), v in stats.items())
    got = sorted(tuple(r) for r in crawl.crawl_health(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_listing_positions(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    listing = [r for r in pages(data_dir) if "/most_read/" in r[1]]
    place = {}
    for page_id, url, day, _, _, html in latest(listing).values():
        genre = url.split("/most_read/")[1]
        for i, href in enumerate(box_links(html)):
            place.setdefault((day, genre, base_of(url) + href), i + 1)
    days = defaultdict(set)
    for day, genre, _ in place:
        days[genre].add(day)
    want = []
    for (day, genre, book), pos in place.items():
        earlier = sorted(d for d in days[genre] if d < day)
        prev_day = earlier[-1] if earlier else None
        prev = place.get((prev_day, genre, book))
        want.append((day, genre, book, pos, prev_day, prev, None if prev is None else prev - pos))
    got = [tuple(r) for r in crawl.listing_positions(spark, data_dir).collect()]
    assert sorted(got, key=_place_key) == sorted(want, key=_place_key)


def _place_key(row):
    return row[0], row[1], row[2]
