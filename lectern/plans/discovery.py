"""Catalogue discovery: sketches of the listings, book identity resolution and
'what should I read next' recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectern.functions import normalise_text, surrogate_key
from lectern.functions.text import SENTINEL
from lectern.operators.components import connected_components
from lectern.operators.sketches import approx_distinct_with_exact_tail, approx_quantiles
from lectern.operators.similarity import signatures, top_k_by_signature
from lectern.operators.sketched_sets import likeness, neighbours, sketches
from lectern.session import materialise


def approx_distinct_books_per_genre(snapshots: DataFrame) -> DataFrame:
    """Per genre, distinct URLs listed: estimated, exact for genres under 100 URLs."""
    out = approx_distinct_with_exact_tail(snapshots, "Genre", "URL", rsd=0.01, exact_below=100)
    return out.select("Genre", F.col("approx").alias("approx_books"))


def approx_rating_quantiles(gold: DataFrame) -> DataFrame:
    """Per genre, the number of ratings and approximate median and 90th percentile."""
    q = approx_quantiles(gold, "genre", "averagerating", [0.5, 0.9], accuracy=10_000)
    return q.select("genre", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_authors(snapshots: DataFrame, support: float = 0.01) -> DataFrame:
    """Authors with at least ``support`` of the counted listings.

    A plain count per author combines map-side and is exact, which any allowed error includes.
    """
    counted = snapshots.where((F.col("Title") != SENTINEL) & F.col("Author").isNotNull())
    per_author = counted.groupBy("Author").agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    total = counted.agg(F.count(F.lit(1)).alias("total"))
    return per_author.join(F.broadcast(total), F.col("approx_rows") >= support * F.col("total")).select(
        "Author", "approx_rows", (F.col("approx_rows") / F.col("total")).alias("share"))


# Keeps a missing author apart from any real name when building name groups.
_NO_AUTHOR = "\u0000"


def book_identity_groups(snapshots: DataFrame) -> DataFrame:
    """Group book keys that share a page URL or a normalised title and author.

    Membership rows link each key to its URL and to its normalised name;
    connected components of that graph are the groups, labelled by their
    smallest key.
    """
    rows = snapshots.where(F.col("Title") != SENTINEL).select(
        surrogate_key("Title", "Author").alias("item"), "URL",
        normalise_text("Title").alias("nt"), normalise_text("Author").alias("na"))
    by_url = rows.select("item", F.concat(F.lit("u:"), F.col("URL")).alias("group"))
    by_name = rows.select("item", F.concat_ws("\u0001", F.lit("n"), F.col("nt"),
                                              F.coalesce(F.col("na"), F.lit(_NO_AUTHOR))).alias("group"))
    membership = by_url.where(F.col("URL").isNotNull()).unionByName(by_name)
    comps = connected_components(membership)
    return comps.select(F.col("item").alias("book_id"), F.col("component").alias("group_id"),
                        F.col("size").cast("bigint").alias("group_size"))


def author_identity_groups(snapshots: DataFrame) -> DataFrame:
    """Resolve raw author spellings that denote one author.

    Two spellings are one author when they normalise to the same name (entity
    encodings, case, white space) or are listed on the same book page,
    transitively. Per raw spelling: its group (the group's smallest spelling),
    the group's canonical spelling (the most listed one, ties to the smallest),
    the number of spellings in the group and the spelling's own listings.
    Listings of unreadable pages and listings without an author are left out.
    """
    rows = snapshots.where((F.col("Title") != SENTINEL) & F.col("Author").isNotNull()
                           & (F.col("Author") != SENTINEL))
    by_name = rows.select(F.col("Author").alias("item"),
                          F.concat(F.lit("n:"), normalise_text("Author")).alias("group"))
    by_page = rows.where(F.col("URL").isNotNull()).select(
        F.col("Author").alias("item"), F.concat(F.lit("u:"), F.col("URL")).alias("group"))
    comps = connected_components(by_name.unionByName(by_page))
    listings = rows.groupBy(F.col("Author").alias("item")).agg(F.count(F.lit(1)).alias("listings"))
    spellings = comps.join(listings, "item")
    canonical = spellings.groupBy("component").agg(
        F.min(F.struct(F.negative("listings").alias("rank"), F.col("item").alias("name")))
        ["name"].alias("canonical_author"))
    return spellings.join(canonical, "component").select(
        F.col("item").alias("author"), F.col("component").alias("author_group"),
        "canonical_author", F.col("size").cast("bigint").alias("group_spellings"),
        F.col("listings").cast("bigint").alias("listings"))


def read_next_by_genre_overlap(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """Per URL, the ``k`` URLs with the most similar genre sets (Jaccard), ties by URL."""
    sigs = signatures(snapshots.where(F.col("Genre").isNotNull()), "URL", "Genre")
    top = top_k_by_signature(sigs, "URL", k)
    return top.select("URL", "rank", F.col("other").alias("other_url"), "similarity")


def shrunk_ratings(gold: DataFrame) -> DataFrame:
    """(URL, quality): a book's rating, drawn toward the catalogue's mean the fewer ratings it has.

    The Bayesian average ``(v*R + m*C) / (v + m)`` takes the mean rating ``C`` and, as the
    weight ``m``, the median rating count from gold.
    """
    rated = gold.where("averagerating is not null and ratingcount is not null and bookurl is not null")
    per_url = rated.groupBy(F.col("bookurl").alias("URL")).agg(
        F.max_by(F.col("averagerating").cast("double"), "ratingcount").alias("r"), F.max("ratingcount").alias("v"))
    mean, median = rated.agg(F.avg(F.col("averagerating").cast("double")), F.percentile_approx("ratingcount", 0.5)).first()
    weight = float(median or 1)
    return per_url.select("URL", ((F.col("v") * F.col("r") + weight * (mean or 0.0)) / (F.col("v") + weight)).alias("quality"))


def read_next_recommender(snapshots: DataFrame, gold: DataFrame, k: int = 5) -> DataFrame:
    """Per URL, the ``k`` books to read next: those that the same lists show on the same days,
    the better rated first among equally close ones.

    ``together`` estimates how many of the (genre, day) lists that show either book show both.
    The score is ``together`` times the rating drawn toward the mean (``shrunk_ratings``); a book
    without ratings counts with the lowest one. Candidates are a book's neighbours among the
    sketches of its lists and the best-rated books of the genre that lists it most, so a book
    with few list-mates still gets suggestions, ranked after them. Ties go to the smaller URL.
    """
    listed = snapshots.where("URL is not null and Genre is not null")
    sketched = materialise(sketches(listed, "URL", "Genre", "run_date"))
    rated = materialise(sketched.join(shrunk_ratings(gold), "URL", "left"))
    lowest = rated.agg(F.coalesce(F.min("quality"), F.lit(0.0))).first()[0]
    rated = rated.fillna(lowest, ["quality"])

    per_genre = listed.groupBy("URL", "Genre").agg(F.count_distinct("run_date").alias("days"))
    main = per_genre.groupBy("URL").agg(F.min_by("Genre", F.struct(F.negative("days"), "Genre")).alias("Genre"))
    best_first = Window.partitionBy("Genre").orderBy(F.col("quality").desc(), "URL")
    placed = main.join(rated, "URL")
    heads = (placed.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= k + 1)
             .select("Genre", F.col("URL").alias("other"), F.col("sketch").alias("other_sketch"), "quality"))
    best_of_genre = placed.drop("quality").join(heads, "Genre").where("URL <> other").select(
        "URL", "other", likeness("sketch", "other_sketch").alias("likeness"), "quality")

    scored = neighbours(rated, "URL", "quality").unionByName(best_of_genre).select(
        "URL", F.col("other").alias("recommended_url"), F.col("likeness").alias("together"), "quality")
    # A candidate found in several ways has one rank, so that each task can drop all but k before the shuffle.
    order = Window.partitionBy("URL").orderBy((F.col("together") * F.col("quality")).desc(), F.col("quality").desc(), "recommended_url")
    ranked = scored.withColumn("rank", F.dense_rank().over(order).cast("bigint")).where(F.col("rank") <= k)
    return ranked.groupBy("URL", "rank").agg(*[F.first(c).alias(c) for c in ("recommended_url", "together", "quality")])
