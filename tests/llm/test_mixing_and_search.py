"""Mix quotas, exact top-k, digests, secrets and main texts on small made-up rows."""

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lectern.llm import digests, main_text, mixing, secrets, topk
from lectern.llm.trigrams import trigram_query


def weigh(place: int) -> float:
    return (3.0, 1.0, 2.0)[place % 3]


@pytest.mark.parametrize("words, weights, total, want", [
    ([10, 100, 100], [3, 1, 2], 315, [20, 295 / 3, 590 / 3]), ([0, 10], [3, 1], 15, [0, 15]), ([4, 4], [1, 9], 16, [8, 8]), ([], [], 0, [])])
def test_shares_stop_at_their_limit(spark, words, weights, total, want):
    sources = spark.createDataFrame(list(zip(words, map(float, weights))), "words long, weight double")
    level = mixing.fill_level(sources, total, 2.0)
    assert [min(2.0 * n, level * w) for n, w in zip(words, weights)] == pytest.approx(want)


def test_many_sources_are_mixed_whole(spark):
    docs = spark.range(200_000).selectExpr("id as doc_id", "concat('s', id) as source", "1 + id % 50 as size")
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, part: total + part["words"])
    off, over, rows = mixing.mix_sources(docs, weigh, shards=8).select(
        F.max(F.abs(taken - F.col("target"))), F.max(taken - 2 * F.col("size")), F.count(F.lit(1))).first()
    assert off <= 1 and over <= 0 and rows == 200_000


def test_permutations_are_whole():
    for size in (1, 2, 3, 17, 1000):
        index = np.arange(size)
        got = mixing.permuted(index, np.full(size, size), np.full(size, 9, np.uint64))
        assert sorted(got) == index.tolist()


def test_sources_reach_their_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, ["b", "a", None, "b", "b"][i % 5], int(n)) for i, n in enumerate(rng.integers(0, 900, 300))]
    rows += [(7, "b", 500), (None, "a", 90_000), (None, "c", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix_sources(docs, weigh, shards=8, block=64).collect()
    assert len(got) == len(rows)
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        taken = sum(d["words"] for r in own for d in r["draws"])
        assert abs(taken - own[0]["target"]) <= 1
    assert all(sum(d["words"] for d in r["draws"]) <= 2 * r["size"] for r in got)
    again = mixing.mix_sources(docs.repartition(5), weigh, shards=8, block=64)
    assert sorted(map(str, again.collect())) == sorted(map(str, got))
    shards = np.bincount([d["shard"] for r in got for d in r["draws"]], weights=[d["words"] for r in got for d in r["draws"]])
    assert len(shards) == 8 and shards.max() < 1.3 * shards.mean()


def test_mixed_texts_are_documents_or_parts_of_them(spark):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(i * 5)), "en", "ab"[i % 2], 0) for i in range(40)]
    rows += [(None, None, None, None, None), (3, rows[3][1], "en", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long")
    got = mixing.mixed_documents(docs, weigh, shards=4, block=16)
    assert got.columns == docs.columns
    texts = {r[0]: r[1] for r in rows}
    words = 0
    for row in got.collect():
        words += len(row["text"].split())
        assert set(row["text"].split()) <= set(texts[row["doc_id"]].split())
    assert abs(words - 1.5 * sum(len((r[1] or "").split()) for r in rows)) <= 2
    assert mixing.mixed_documents(docs.limit(0), weigh).count() == 0


def test_best_products_equal_a_full_product(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-50, 50, (400, 6)).astype(float)
    vectors[50:80] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0] * 6)]
    got = topk.best_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    want = []
    for query in range(0, 400, 50):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:10]
        want += [(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, got.collect())) == want


def test_digests_stay_alike_under_edits():
    rng = np.random.default_rng(6)
    first, other = (" ".join(rng.choice(["alpha", "beta", "gamma", "delta", "omega", "sigma"], 400)).encode() for _ in range(2))
    other = other.replace(b"a", b"u")
    edited = first[:-300] + other[:300]
    assert digests.likeness(digests.digest(first), digests.digest(first)) == 1
    assert digests.likeness(digests.digest(first), digests.digest(edited)) > digests.likeness(digests.digest(first), digests.digest(other))
    lengths = {len(digests.digest(t)) for t in (b"", b"a", b"abcd", first)}
    assert len(lengths) == 1
    assert 0 <= digests.likeness(digests.digest(b""), digests.digest(first * 1000)) <= 1


def test_trigram_queries_keep_every_match():
    assert trigram_query("[0-9a-f]{16,}") == []
    assert trigram_query("AKIA[A-Z0-9]+") == [frozenset({b"akia"})]
    # All keys and tokens here are made up for the test.
    texts = ["", "password = 'abcdefgh12345678'", "PassWd:tooshort", "my api_key=0123456789abcdef01 and token: x=1",
             "AKIA" + "Q" * 14, "éé secret=ABCDEFGHIJKLM deadbeefdeadbeef", "KEN toKen=abcdefghijklmnop"]
    found = secrets.find_secrets(texts, secrets.ALL_RULES)
    for text, spans in zip(texts, found):
        assert spans == sorted((a, k, b) for k, r in enumerate(secrets.ALL_RULES) for a, b in r.spans(text))
    assert [len(f) for f in found] == [0, 1, 0, 2, 1, 2, 0]


def test_masked_texts(spark):
    rows = [(1, "x token=abcdefghijkl0123 y"), (2, None), (3, "clean")]  # a made-up token
    docs = spark.createDataFrame(rows, "id int, text string")
    got = dict(docs.select("id", secrets.masked_text(F.col("text"))).collect())
    assert got == {1: "x [secret] y", 2: None, 3: "clean"}


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a href=/>home</a></nav>
<div id=wrap><div class="cookie-notice">We use cookies.</div><div class=content><h2>Title &amp; more</h2>
<section><p>First   paragraph with <a href=x>a link</a> in
 it, long and telling.<p>Second<br>paragraph, long as well.</section><section><p>Third one, also long enough.</p>
<ul><li>one</li><li>two</li></ul></section></div><div id="comments"><p>Great post, I liked it very much indeed!</p></div></div>
<form><p>Sign up</p></form><script>var a = "</p>";</script></body></html>"""


def test_main_text_is_the_article():
    assert main_text.main_text(PAGE).split("\n") == [
        "Title & more", "First paragraph with a link in it, long and telling.", "Second paragraph, long as well.",
        "Third one, also long enough.", "one", "two"]
    assert main_text.main_text("") == "" and main_text.main_text("<p>") == ""
    assert main_text.main_text("plain text") == "plain text"
    assert not re.search("[<>]", main_text.main_text("<div>" * 3000 + "deep"))


def test_pages_go_on_after_unknown_sections():
    for section in ("<![foo]>", "<![ endif]>", "<![if !IE]>", "<![temp x>", "<![endif]-->"):
        assert main_text.main_text(f"<p>one</p>{section}<p>two</p>").endswith("two"), section


def test_wrappers_named_after_their_layout_keep_the_article():
    text = "A paragraph of the article that is long enough to count."
    aside = '<div class="sidebar"><p>Other things to read.</p></div>'
    for name in ("content no-sidebar", "main has-sidebar", "withSidebar", "sidebar-left"):
        assert main_text.main_text(f'<body><div class="{name}"><p>{text}</p><p>{text}</p></div>{aside}') == f"{text}\n{text}", name
        assert main_text.main_text(f'<body><div class="{name}"><article><p>{text}</p></article></div>{aside}') == text, name


def test_sections_right_under_the_body_stay_together():
    paragraphs = [f"{i} " + "word " * 59 + "end." for i in range(12)]
    sections = ["<section>" + "".join(f"<p>{p}</p>" for p in paragraphs[i:i + 4]) + "</section>" for i in (0, 4, 8)]
    links = "<div>" + "<a href=/>Another page</a> " * 5 + "</div>"
    page = f"<body>{links}<h1>Title</h1>{sections[0]}<h2>More</h2>{sections[1]}{links}{sections[2]}<div>Imprint</div></body>"
    assert main_text.main_text(page).split("\n") == ["Title", *paragraphs[:4], "More", *paragraphs[4:]]


def test_parts_of_an_article_stay_whatever_their_names():
    long = "A sentence of the article that is long enough to count as text of its own."
    kept = [f'<h2 id="related-work">{long}</h2>', f'<p id="share-prices">{long}</p>', f'<div class="alert-levels">{long}</div>',
            f'<section id="social-history"><p>{long}</p></section>']
    cut = ['<div class="comments-list">someone said</div>', '<div id="cookie-notice">we use them</div>', '<div class="ad">buy</div>',
           '<ul class="share-buttons"><li>post it</li></ul>']
    page = f"<body><article><p>{long}</p>{''.join(a + b for a, b in zip(kept, cut))}</article></body>"
    assert main_text.main_text(page).split("\n") == [long] * 5


def test_deep_and_broken_pages_are_read_to_their_end_in_time():
    began = time.perf_counter()
    assert main_text.main_text("<div>" * 100_000 + "deep") == "deep"
    assert time.perf_counter() - began < 20


def test_a_long_run_of_token_beginnings_takes_no_time():
    # Made up for the test: no real credentials.
    token = "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl"
    began = time.perf_counter()
    found = secrets.find_secrets(["eyJ" * 300_000 + " " + token], secrets.ALL_RULES)
    assert [secrets.ALL_RULES[k].kind for _, k, _ in found[0]] == ["jwt"]
    assert time.perf_counter() - began < 20


def test_queries_that_share_an_id_are_ranked_apart(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [5.0, 1.0]), (3, [2.0, 7.0]), (4, None)]
    found = topk.best_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 1, k=2)
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found.collect()) == [(1, 2, 5), (1, 3, 7), (2, 2, 1), (2, 3, 2)]
