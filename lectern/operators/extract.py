"""Extraction of listing records from stored crawl pages.

Three page kinds are parsed, each with one Arrow-batched pandas UDF that
returns only the small pieces the pipeline needs (links or ten field strings),
so raw HTML is parsed once, where it is scanned, and never shuffled:

- the genre index yields listing links,
- a genre listing yields book links,
- a book page yields the raw listing fields.

Everything else (choosing one fetch per URL, building URLs, pairing links
with pages, filling sentinels) is DataFrame work.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from lectern.functions.text import SENTINEL
from lectern.functions.urls import BOOK_MARKER, LISTING_MARKER, genre_from_url, listing_url, url_base
from lectern.operators.html_dom import Element, parse_html, visit_elements
from lectern.operators.relational import first_per_group

# Field values of a record whose page could not be read.
FAILED_NUMBER = "-1"
BOOK_FIELDS = ["Title", "Author", "NumberOfPages", "PublishDate", "RatingCount", "AverageRating",
               "ReviewCount", "ISBN"]
BOOK_FIELDS_TYPE = T.StructType([T.StructField(c, T.StringType()) for c in BOOK_FIELDS])
BOOK_TEXTS_TYPE = T.StructType([T.StructField(c, T.StringType()) for c in ("Title", "Author", "Description")])
JSON_LD_TYPE = "application/ld+json"
PUBLISHED_MARKER = "First published"

# ---------------------------------------------------------------- page parsers


def _inside(node: Element, tag: str, class_token: str) -> Element | None:
    parent = node.parent
    while parent is not None:
        if parent.tag == tag and class_token in parent.classes():
            return parent
        parent = parent.parent
    return None


def genre_index_hrefs(html: str | None) -> list[str]:
    """Hrefs of anchors inside a ``div.left`` that is inside a ``div.rightContainer``."""
    out = []

    def visit(node: Element, around: list[Element]) -> None:
        if node.tag != "a" or (href := node.attrs.get("href")) is None:
            return
        left = _inside(node, "div", "left")
        while left is not None:
            if _inside(left, "div", "rightContainer") is not None:
                out.append(href)
                break
            left = _inside(left, "div", "left")

    visit_elements(html, visit)
    return out


def listing_box_hrefs(html: str | None) -> list[str]:
    """Per book box (class exactly 'leftAlignedImage bookBox'), its first anchor's href.

    A listing grows with the catalogue, so it is read without building its tree.
    """
    found: list[str | None] = []
    waiting: list[tuple[Element, int, int]] = []  # boxes without a link yet: depth, place in found

    def visit(node: Element, around: list[Element]) -> None:
        if node.tag == "div" and node.attrs.get("class") == "leftAlignedImage bookBox":
            waiting.append((node, len(around), len(found)))
            found.append(None)
        elif node.tag == "a" and (href := node.attrs.get("href")) is not None:
            for box, depth, place in waiting:
                if depth < len(around) and around[depth] is box:  # still open
                    found[place] = href
            waiting.clear()

    visit_elements(html, visit)
    return [href for href in found if href is not None]


def _plain(value) -> str:
    """The value as text; half a surrogate pair, which no encoding can hold, becomes '?'."""
    return str(value).encode("utf-8", "replace").decode("utf-8")


def _as_text(value) -> str | None:
    return None if value is None else _plain(value)


def extract_json_ld(root: Element) -> str | None:
    """Raw body of the first ``application/ld+json`` script (entities stay encoded), or None."""
    script = next((s for s in root.find_all("script") if s.attrs.get("type") == JSON_LD_TYPE), None)
    return script.own_text() if script is not None else None


def parse_json_ld(body: str | None):
    """The parsed document, or None when the body is absent, empty or malformed."""
    if not body:
        return None
    try:
        return json.loads(body)
    except (ValueError, RecursionError):  # malformed, or nested too deeply to read
        return None


def _listing_values(doc) -> tuple | None:
    """(name, author name, pages, ratings, rating, reviews), or None when a path is missing."""
    if not isinstance(doc, dict):
        return None
    authors, rating = doc.get("author"), doc.get("aggregateRating")
    if ("name" not in doc or "numberOfPages" not in doc or not isinstance(authors, list)
            or not authors or not isinstance(authors[0], dict) or "name" not in authors[0]
            or not isinstance(rating, dict)
            or not all(k in rating for k in ("ratingCount", "ratingValue", "reviewCount"))):
        return None
    return (doc["name"], authors[0]["name"], doc["numberOfPages"], rating["ratingCount"],
            rating["ratingValue"], rating["reviewCount"])


def extract_book_fields(doc) -> dict[str, str | None]:
    """Title, author and the four numbers of a JSON-LD document — all or nothing.

    One missing path (or no usable document) gives 'None' texts and '-1'
    numbers. A JSON null is not missing: texts become NULL and numbers the
    text 'None'. Numbers keep their shortest form (4.5, 320, 12.0).
    """
    values = _listing_values(doc)
    if values is None:
        return {"Title": SENTINEL, "Author": SENTINEL, "NumberOfPages": FAILED_NUMBER,
                "RatingCount": FAILED_NUMBER, "AverageRating": FAILED_NUMBER,
                "ReviewCount": FAILED_NUMBER}
    name, author, pages, ratings, rating, reviews = values
    return {"Title": _as_text(name), "Author": _as_text(author), "NumberOfPages": _plain(pages),
            "RatingCount": _plain(ratings), "AverageRating": _plain(rating), "ReviewCount": _plain(reviews)}


def extract_isbn(doc) -> str | None:
    """The document's ``isbn``, read on its own; 'None' when it is absent."""
    return _as_text(doc["isbn"]) if isinstance(doc, dict) and "isbn" in doc else SENTINEL


def extract_publish_text(root: Element) -> str:
    """Text after 'First published' in the second paragraph of the first
    ``div.FeaturedDetails`` of the first ``div.BookDetails``, stripped; else 'None'."""
    details = root.find("div", class_token="BookDetails")
    featured = details.find("div", class_token="FeaturedDetails") if details is not None else None
    paragraphs = list(featured.find_all("p")) if featured is not None else []
    if len(paragraphs) < 2:
        return SENTINEL
    pieces = paragraphs[1].text().split(PUBLISHED_MARKER)
    return pieces[1].strip() if len(pieces) > 1 else SENTINEL


def book_page_record(html: str | None) -> dict[str, str | None]:
    """The raw listing fields of a book page, with the extractor's sentinel rules."""
    root = parse_html(html)
    doc = parse_json_ld(extract_json_ld(root))
    record = extract_book_fields(doc)
    record["ISBN"] = extract_isbn(doc)
    record["PublishDate"] = extract_publish_text(root)
    return {k: record[k] for k in BOOK_FIELDS}


def book_page_texts(html: str | None) -> dict[str, str | None]:
    """Title, author and description of a book page; markup separates words."""
    root = parse_html(html)
    record = extract_book_fields(parse_json_ld(extract_json_ld(root)))
    about = root.find("div", class_token="DetailsLayoutRightParagraph")
    return {"Title": record["Title"], "Author": record["Author"],
            "Description": _plain(about.text(" ")) if about is not None else None}


def author_names(html: str | None) -> list[str | None] | None:
    """The name of every author of a book page, None for an entry without one; None for a page
    whose JSON-LD document lists no authors."""
    doc = parse_json_ld(extract_json_ld(parse_html(html)))
    authors = doc.get("author") if isinstance(doc, dict) else None
    if isinstance(authors, dict):
        authors = [authors]
    if not isinstance(authors, list) or not authors:
        return None
    names = [a.get("name") if isinstance(a, dict) else None for a in authors]
    return [_plain(name) if isinstance(name, str) else None for name in names]


# ---------------------------------------------------------------- UDFs


@pandas_udf(T.ArrayType(T.StringType()))
def genre_index_links(html: pd.Series) -> pd.Series:
    return html.map(genre_index_hrefs)


@pandas_udf(T.ArrayType(T.StringType()))
def listing_links(html: pd.Series) -> pd.Series:
    return html.map(listing_box_hrefs)


@pandas_udf(BOOK_FIELDS_TYPE)
def book_fields(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([book_page_record(h) for h in html], columns=BOOK_FIELDS)


@pandas_udf(BOOK_TEXTS_TYPE)
def book_texts(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([book_page_texts(h) for h in html], columns=BOOK_TEXTS_TYPE.names)


@pandas_udf(T.ArrayType(T.StringType()))
def page_authors(html: pd.Series) -> pd.Series:
    return html.map(author_names)


# ---------------------------------------------------------------- DataFrame operators


def is_index_page(url: Column) -> Column:
    return url == F.concat(url_base(url), F.lit("genres"))


def parse_index_pages(pages: DataFrame) -> DataFrame:
    """Genre index pages with their link hrefs: (page_id, url, run_date, fetched_at, hrefs)."""
    return pages.where(is_index_page(F.col("url"))).select(
        "page_id", "url", "run_date", "fetched_at", genre_index_links("html").alias("hrefs"))


def genre_links_from(parsed_index: DataFrame) -> DataFrame:
    """(page_id, run_date, genre, listing_url) per href with at least three '/' parts."""
    hrefs = parsed_index.select("page_id", "run_date", url_base("url").alias("base"),
                                F.explode("hrefs").alias("href"))
    parts = F.split("href", "/")
    return hrefs.where(F.size(parts) >= 3).select(
        "page_id", "run_date", F.get(parts, 2).alias("genre"),
        listing_url("href", "base").alias("listing_url"))


def extract_genre_links(pages: DataFrame) -> DataFrame:
    """(page_id, run_date, genre, listing_url) per kept link on genre index pages."""
    return genre_links_from(parse_index_pages(pages))


def latest_fetch(pages: DataFrame, keys=("url", "run_date")) -> DataFrame:
    """One fetch per (url, run_date): greatest fetched_at, then greatest page_id, with
    ``fetches`` = rows in the group. Works on any columns riding along."""
    return first_per_group(pages, list(keys), ["fetched_at", "page_id"], count_as="fetches", last=True)


def parse_listing_pages(pages: DataFrame) -> DataFrame:
    """Listing pages with their book-box hrefs: (page_id, url, run_date, fetched_at, hrefs)."""
    return pages.where(F.col("url").contains(LISTING_MARKER)).select(
        "page_id", "url", "run_date", "fetched_at", listing_links("html").alias("hrefs"))


def book_links_from(parsed_listings: DataFrame) -> DataFrame:
    """(page_id, run_date, url, genre, book_url, pos) from the latest fetch of each listing.

    Only the small link arrays travel to the per-URL choice of the latest fetch.
    """
    latest = latest_fetch(parsed_listings).drop("fetches")
    return latest.select("page_id", "run_date", "url", genre_from_url("url").alias("genre"),
                         url_base("url").alias("base"), F.posexplode("hrefs").alias("pos", "href")) \
        .select("page_id", "run_date", "url", "genre", F.concat("base", "href").alias("book_url"), "pos")


def extract_book_links(pages: DataFrame) -> DataFrame:
    """(page_id, run_date, url, genre, book_url, pos) per book box on the latest fetch of each listing."""
    return book_links_from(parse_listing_pages(pages))


def parse_book_pages(pages: DataFrame) -> DataFrame:
    """The raw listing fields of every stored book page (one row per fetch)."""
    books = pages.where(F.col("url").contains(BOOK_MARKER))
    parsed = books.select("page_id", "url", "run_date", "fetched_at", "http_status",
                          book_fields("html").alias("f"))
    return parsed.select("page_id", "url", "run_date", "fetched_at", "http_status",
                         *[F.col(f"f.{c}").alias(c) for c in BOOK_FIELDS])


book_page_fields = parse_book_pages


# Field values of a link whose page was never fetched.
MISSING_PAGE_RECORD = {"Title": SENTINEL, "Author": SENTINEL, "NumberOfPages": FAILED_NUMBER,
                       "PublishDate": SENTINEL, "RatingCount": FAILED_NUMBER,
                       "AverageRating": FAILED_NUMBER, "ReviewCount": FAILED_NUMBER, "ISBN": SENTINEL}


def resolve_links(links: DataFrame, fields: DataFrame) -> DataFrame:
    """Pair each (book_url, run_date) link with its page's fields; sentinels when missing.

    ``fields`` must hold one row per (url, run_date), as ``latest_fetch`` leaves it.
    """
    page = fields.select(F.col("url").alias("book_url"), "run_date", F.lit(True).alias("found"),
                         "fetched_at", *BOOK_FIELDS)
    joined = links.join(page, ["book_url", "run_date"], "left")
    return joined.select(
        "run_date", "genre", "book_url", "fetched_at",
        *[F.when(F.col("found"), F.col(c)).otherwise(F.lit(MISSING_PAGE_RECORD[c])).alias(c) for c in BOOK_FIELDS])


def assemble_records(parsed_index: DataFrame, parsed_listings: DataFrame, parsed_books: DataFrame,
                     hold_unresolved: bool = False) -> DataFrame:
    """Bronze records from parsed pages: one per book link reached from an index page.

    Listings are those linked from the day's index pages (a listing reached
    twice counts twice); links come from each listing's latest fetch; each
    link takes the fields of the latest fetch of its book URL that day, or
    sentinels when there is none — or, with ``hold_unresolved``, is left out
    until its page arrives.
    """
    reached = genre_links_from(parsed_index).select("run_date", F.col("listing_url").alias("url"))
    links = book_links_from(parsed_listings).join(reached, ["url", "run_date"])
    chosen = latest_fetch(parsed_books).drop("fetches")
    if hold_unresolved:
        chosen_keys = chosen.select(F.col("url").alias("book_url"), "run_date")
        links = links.join(chosen_keys, ["book_url", "run_date"], "left_semi")
    records = resolve_links(links.select("run_date", "genre", "book_url"), chosen)
    return records.select(*BOOK_FIELDS[:2], F.col("genre").alias("Genre"),
                          *BOOK_FIELDS[2:], F.col("book_url").alias("URL"), "fetched_at", "run_date")


def extract_books(pages: DataFrame) -> DataFrame:
    """Bronze records (ten strings, fetch time, run_date), one per book link, for the given pages."""
    return assemble_records(parse_index_pages(pages), parse_listing_pages(pages), parse_book_pages(pages))
