"""Discovery jobs checked against brute-force computations in plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from lectern.jobs import discovery
from lectern.operators.sketched_sets import HASHES, neighbours, sketches
from lectern.plans import discovery as plans
from tests.conftest import duck


def _snapshots(data_dir):
    return duck(data_dir).execute("SELECT * FROM book_snapshots").fetchdf()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_books_per_genre_within_error(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    snaps = _snapshots(data_dir)
    exact = snaps.groupby("Genre")["URL"].nunique().to_dict()
    got = {r["Genre"]: r["approx_books"] for r in discovery.approx_distinct_books_per_genre(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for genre, n in exact.items():
        if n < 100:
            assert got[genre] == n
        else:
            assert abs(got[genre] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rating_quantiles_within_rank_error(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    gold = duck(data_dir).execute("SELECT genre, CAST(averagerating AS DOUBLE) AS r FROM gold_books "
                                  "WHERE averagerating IS NOT NULL").fetchall()
    values = defaultdict(list)
    for genre, r in gold:
        values[genre].append(r)
    got = {row["genre"]: row for row in discovery.approx_rating_quantiles(spark, data_dir).collect()}
    assert set(got) == set(values)
    for genre, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[genre]
        assert row["n"] == n
        tol = max(1, 0.01 * n)
        for p, q in ((0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(vals) if math.isclose(v, q)]
            assert positions and min(abs(pos - target) for pos in positions) <= tol


@pytest.mark.parametrize("which", ["small", "odd"])
def test_top_authors_bounds(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    rows = duck(data_dir).execute("SELECT Author FROM book_snapshots WHERE Title <> 'None' "
                                  "AND Author IS NOT NULL").fetchall()
    n = len(rows)
    exact = defaultdict(int)
    for (a,) in rows:
        exact[a] += 1
    got = {r["Author"]: r for r in discovery.approx_top_authors(spark, data_dir).collect()}
    s = 0.01
    for author, c in exact.items():
        if c >= s * n:
            assert author in got
        if c < 0.9 * s * n:
            assert author not in got
    for author, r in got.items():
        assert abs(r["approx_rows"] - exact[author]) <= 0.001 * n
        assert math.isclose(r["share"], r["approx_rows"] / n)


def test_top_authors_with_one_dominant_author(spark):
    # Made-up listings: one author holds a third of all rows, the rest are a long tail.
    rows = [("T", "Hot Author")] * 3000 + [("T", f"Tail {i}") for i in range(6000)] + \
        [("T", "Mid Author")] * 150
    df = spark.createDataFrame(rows, "Title string, Author string").repartition(7)
    from lectern.plans.discovery import approx_top_authors
    got = {r["Author"]: r["approx_rows"] for r in approx_top_authors(df).collect()}
    n = len(rows)
    assert abs(got["Hot Author"] - 3000) <= 0.001 * n
    assert "Mid Author" in got and abs(got["Mid Author"] - 150) <= 0.001 * n
    assert not any(a.startswith("Tail") for a in got)


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def _normalise(text):
    if text is None:
        return None
    text = text.replace("&apos;", "'").replace("&amp;", "&").replace("&quot;", '"')
    return " ".join(text.upper().lower().split())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_identity_groups_match_union_find(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    rows = duck(data_dir).execute(
        "SELECT md5(Title || '-' || coalesce(Author, '_dbt_utils_surrogate_key_null_')), URL, Title, Author "
        "FROM book_snapshots WHERE Title <> 'None'").fetchall()
    edges, by_url, by_name = [], {}, {}
    for key, url, title, author in rows:
        edges.append((key, key))
        if url is not None:
            edges.append((key, by_url.setdefault(url, key)))
        name = (_normalise(title), _normalise(author))
        edges.append((key, by_name.setdefault(name, key)))
    label = _components(edges)
    sizes = defaultdict(int)
    for root in label.values():
        sizes[root] += 1
    want = sorted((k, root, sizes[root]) for k, root in label.items())
    got = sorted(tuple(r) for r in discovery.book_identity_groups(spark, data_dir).collect())
    assert got == want


def _jaccard_top(sets, k, quality=None):
    out = []
    for u, su in sets.items():
        cands = []
        for v, sv in sets.items():
            if v == u or not (su & sv):
                continue
            sim = len(su & sv) / len(su | sv)
            q = quality.get(v, 0.0) if quality is not None else 0.0
            cands.append((-sim, -q, v))
        cands.sort()
        out += [(u, i + 1, v, -s) for i, (s, _, v) in enumerate(cands[:k])]
    return sorted(out)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_genre_overlap_matches_all_pairs(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    sets = defaultdict(set)
    for url, genre in duck(data_dir).execute("SELECT URL, Genre FROM book_snapshots").fetchall():
        if genre is not None:
            sets[url].add(genre)
    want = _jaccard_top(sets, 5)
    got = sorted(tuple(r) for r in discovery.read_next_by_genre_overlap(spark, data_dir).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(math.isclose(g[3], w[3]) for g, w in zip(got, want))


def test_sketches_estimate_shared_lists(spark, small_dir):
    from lectern.sources.tables import gold_books, snapshots
    lists = defaultdict(set)
    for url, genre, day in duck(small_dir).execute("SELECT URL, Genre, run_date FROM book_snapshots").fetchall():
        lists[url].add((genre, day))
    got = plans.read_next_recommender(snapshots(spark, small_dir), gold_books(spark, small_dir)).collect()
    off = [abs(r["together"] - len(lists[r["URL"]] & lists[r["recommended_url"]]) / len(lists[r["URL"]] | lists[r["recommended_url"]]))
           for r in got]
    assert sum(off) / len(off) < 0.09 and max(off) < 0.45
    assert len({(r["URL"], r["recommended_url"]) for r in got}) == len(got)
    assert all(r["URL"] != r["recommended_url"] for r in got)


def test_list_mates_come_before_books_of_the_same_genre(spark):
    # Made-up listings: each trio shares its days, all books share the genre.
    day = dt.date(2025, 1, 1)
    rows = [(f"u{i:03d}", "fantasy", day + dt.timedelta(days=(i // 3) * 10 + d)) for i in range(90) for d in range(10)]
    rows += [("new", "poetry", day), ("none", None, day)]
    listings = spark.createDataFrame(rows, "URL string, Genre string, run_date date")
    gold = spark.createDataFrame([(f"u{i:03d}", 3.0 + (i % 20) / 10, 100 * i) for i in range(80)] + [(None, None, None)],
                                 "bookurl string, averagerating double, ratingcount long")
    found = defaultdict(list)
    for r in sorted(plans.read_next_recommender(listings, gold, k=4).collect()):
        found[r["URL"]].append(r["recommended_url"])
    for i in range(90):
        mates = {f"u{j:03d}" for j in range(i // 3 * 3, i // 3 * 3 + 3)} - {f"u{i:03d}"}
        assert len(found[f"u{i:03d}"]) == 4 and set(found[f"u{i:03d}"][:2]) == mates
    assert "new" not in found and "none" not in found
    assert plans.read_next_recommender(listings.limit(0), gold.limit(0)).count() == 0


def test_overlap_with_a_hot_genre_is_exact(spark):
    # Made-up listings: most books share one hot genre; ties must break by URL.
    rows = [(f"u{i:04d}", "hot") for i in range(400)] + [(f"u{i:04d}", "b") for i in range(0, 400, 3)] + \
        [(f"u{i:04d}", "c") for i in range(0, 400, 7)] + [("lonely", "solo")]
    df = spark.createDataFrame(rows, "URL string, Genre string")
    from lectern.plans.discovery import read_next_by_genre_overlap
    sets = defaultdict(set)
    for u, g in rows:
        sets[u].add(g)
    want = _jaccard_top(sets, 3)
    got = sorted(tuple(r) for r in read_next_by_genre_overlap(df, k=3).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert not any(r[0] == "lonely" for r in got)


def test_quality_ranked_top_k_with_a_hot_genre_is_exact(spark):
    # Made-up listings and qualities: a large one-genre group, smaller mixed groups.
    rows = [(f"u{i:04d}", "hot") for i in range(300)] + [(f"u{i:04d}", "b") for i in range(0, 300, 4)] + \
        [(f"v{i:03d}", "b") for i in range(4)] + [(f"v{i:03d}", "c") for i in range(2)]
    quality = {u: float((hash(u) % 97) / 10.0) for u, _ in rows}
    from lectern.operators.similarity import signatures, top_k_by_signature
    sigs = signatures(spark.createDataFrame(rows, "URL string, Genre string"), "URL", "Genre")
    q = spark.createDataFrame(list(quality.items()), "URL string, quality double")
    got = sorted((r["URL"], r["rank"], r["other"], r["similarity"])
                 for r in top_k_by_signature(sigs, "URL", 4, quality=q).collect())
    sets = defaultdict(set)
    for u, g in rows:
        sets[u].add(g)
    want = _jaccard_top(sets, 4, quality)
    assert [g[:3] for g in got] == [w[:3] for w in want]


@pytest.mark.parametrize("widest", [10, 2])
def test_overlap_forms_pairs_of_wide_genre_sets_only(spark, monkeypatch, widest):
    # Made-up listings: 120 books under one to four of seven genres, so that nearly every set is another.
    from lectern.operators import similarity
    rows = [(f"u{i:03d}", f"g{(i * (j + 3) + j * j) % 7}") for i in range(120) for j in range(i % 4 + 1)]
    sets = defaultdict(set)
    for u, g in rows:
        sets[u].add(g)
    form_pairs = similarity.signature_pairs

    def checked_pairs(left_sigs, right_sigs, **options):
        a, b = (min(len(r["sig"]) for r in side.collect()) for side in (left_sigs, right_sigs))
        assert max(a, b) > widest
        return form_pairs(left_sigs, right_sigs, **options)

    monkeypatch.setattr(similarity, "signature_pairs", checked_pairs)
    sigs = similarity.signatures(spark.createDataFrame(rows, "URL string, Genre string"), "URL", "Genre")
    got = sorted((r["URL"], r["rank"], r["other"], r["similarity"])
                 for r in similarity.top_k_by_signature(sigs, "URL", 5, widest=widest).collect())
    want = _jaccard_top(sets, 5)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(math.isclose(g[3], w[3]) for g, w in zip(got, want))


def test_components_settle_fast_on_a_long_chain(spark):
    from lectern.operators.components import connected_components
    # A chain of 300 keys, each sharing one group with the next, plus odd rows:
    # repeated memberships, a key alone in its group, and a second small chain.
    chain = [(f"k{i:04d}", f"g{i}") for i in range(300)] + [(f"k{i + 1:04d}", f"g{i}") for i in range(299)]
    odd = [("k0005", "g5"), ("k0005", "g5"), ("solo", "alone"), ("x2", "h"), ("x1", "h"), ("x3", "h2"), ("x2", "h2")]
    rows = chain + odd
    df = spark.createDataFrame(rows, "item string, group string")
    got = sorted(tuple(r) for r in connected_components(df, max_rounds=14).collect())
    edges = [(a, a) for a, _ in rows]
    first = {}
    for a, g in rows:
        edges.append((a, first.setdefault(g, a)))
    label = _components(edges)
    sizes = defaultdict(int)
    for root in label.values():
        sizes[root] += 1
    assert got == sorted((k, root, sizes[root]) for k, root in label.items())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_author_groups_match_union_find(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    rows = duck(data_dir).execute(
        "SELECT Author, URL FROM book_snapshots "
        "WHERE Title <> 'None' AND Author IS NOT NULL AND Author <> 'None'").fetchall()
    edges, by_url, by_name, listings = [], {}, {}, defaultdict(int)
    for author, url in rows:
        listings[author] += 1
        edges.append((author, by_name.setdefault(_normalise(author), author)))
        if url is not None:
            edges.append((author, by_url.setdefault(url, author)))
    label = _components(edges)
    members = defaultdict(list)
    for author, root in label.items():
        members[root].append(author)
    canonical = {root: min(names, key=lambda a: (-listings[a], a)) for root, names in members.items()}
    want = sorted((a, root, canonical[root], len(members[root]), listings[a]) for a, root in label.items())
    got = sorted(tuple(r) for r in discovery.author_identity_groups(spark, data_dir).collect())
    assert got == want


def test_author_groups_on_made_up_spellings(spark):
    from lectern.plans.discovery import author_identity_groups
    # Made-up listings: one author under three encodings, another whose page
    # shows two different spellings, and a lone author.
    rows = [("A", "Jane  O&apos;Hara", "u1"), ("B", "jane o'hara", "u2"), ("C", "Jane O'Hara", "u3"),
            ("C", "Jane O'Hara", "u4"), ("D", "J. Smith", "u5"), ("D", "John Smith", "u5"),
            ("E", "Solo", "u6"), ("None", "None", "u7"), ("F", None, "u8")]
    df = spark.createDataFrame(rows, "Title string, Author string, URL string")
    got = sorted(tuple(r) for r in author_identity_groups(df).collect())
    assert got == [
        ("J. Smith", "J. Smith", "J. Smith", 2, 1),
        ("Jane  O&apos;Hara", "Jane  O&apos;Hara", "Jane O'Hara", 3, 1),
        ("Jane O'Hara", "Jane  O&apos;Hara", "Jane O'Hara", 3, 2),
        ("John Smith", "J. Smith", "J. Smith", 2, 1),
        ("Solo", "Solo", "Solo", 1, 1),
        ("jane o'hara", "Jane  O&apos;Hara", "Jane O'Hara", 3, 1),
    ]


def test_neighbours_compare_sketches_and_carry_values(spark):
    members = [(f"b{b}", m, b * 1.5) for b in range(12) for m in range(b // 4 * 10, b // 4 * 10 + 5 + b % 4)]
    rows = spark.createDataFrame(members, "item string, member int, weight double")
    sketched = sketches(rows, "item", "member").join(rows.select("item", "weight").distinct(), "item")
    held = {r["item"]: r["sketch"] for r in sketched.collect()}
    found = [tuple(r) for r in neighbours(sketched, "item", "weight").collect()]
    assert {(a, b) for a, b, *_ in found} == {(b, a) for a, b, *_ in found} and ("b0", "b1") in {(a, b) for a, b, *_ in found}
    for item, other, alike, weight in found:
        assert item != other and weight == int(other[1:]) * 1.5
        assert alike == sum(x == y for x, y in zip(held[item], held[other])) / HASHES
