"""Book search against a plain BM25, and the forecast of the most-read lists against plain guesses."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

from pyspark.sql import functions as F

from lectern.plans.forecast import most_read_forecast
from lectern.plans.search import build_word_index, search_words
from lectern.session import new_workspace
from lectern.sources.tables import snapshots


def test_search_equals_plain_bm25(spark):
    # Made-up pages; url number i holds the i-th text.
    texts = [("Red Winter", "A. Lane", "a <b>winter</b>walk &amp; more"), ("None", "B", "WINTER winter winter"), ("Élan 7", None, "red élan"),
             ("Tale", "C. Red", None), ("Summer", "D", "sun")]

    def page(title, author, about):
        import json
        doc = {"name": title, "author": [{"name": author}], "numberOfPages": 1,
               "aggregateRating": {"ratingCount": 1, "ratingValue": 4, "reviewCount": 1}}
        box = f'<div class="DetailsLayoutRightParagraph x">{about}</div>' if about else ""
        return f'<script type="application/ld+json">{json.dumps(doc)}</script>{box}'

    day = dt.datetime(2025, 1, 1)
    rows = [(i, f"https://x/book/show/{i}", 200, page(*t), day) for i, t in enumerate(texts)]
    rows += [(90, rows[0][1], 200, page("Old", "Old", "red red"), day - dt.timedelta(1)), (91, rows[4][1], 500, "red", day + dt.timedelta(1)),
             (92, rows[4][1], 200, None, day + dt.timedelta(1)), (93, "https://x/genres", 200, "red", day)]
    pages = spark.createDataFrame(rows, "page_id long, url string, http_status int, html string, fetched_at timestamp_ntz")
    path = new_workspace(spark, "test-index")
    build_word_index(pages, path)

    plain = [" ".join(x for x in (t, a, re.sub("<[^>]*>", " ", d or "").replace("&amp;", "&")) if x and x != "None").lower() for t, a, d in texts]
    words = [Counter(re.findall(r"[^\W_]+", p)) for p in plain]
    mean = sum(sum(w.values()) for w in words) / len(words)
    want = []
    for i, own in enumerate(words):
        score = 0.0
        for word in {"red", "winter", "élan"} & set(own):
            n = sum(word in w for w in words)
            score += math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * own[word] / (own[word] + 0.3 + 0.9 * sum(own.values()) / mean)
        if score:
            want.append((-round(score, 6), f"https://x/book/show/{i}", None if texts[i][0] == "None" else texts[i][0]))
    want = [(rank, url, title, -score) for rank, (score, url, title) in enumerate(sorted(want), 1)]
    assert [tuple(r) for r in search_words(spark, path, "winter RED, Élan red!").orderBy("rank").collect()] == want
    assert search_words(spark, path, "red winter", k=1).count() == 1
    assert search_words(spark, path, " ?! ").count() == 0
    empty = new_workspace(spark, "test-index")
    build_word_index(pages.limit(0), empty)
    assert search_words(spark, empty, "red").count() == 0


def test_forecast_beats_plain_guesses_and_never_looks_ahead(spark, small_dir):
    rows = snapshots(spark, small_dir)
    cutoff = rows.agg(F.max("run_date")).first()[0] - dt.timedelta(days=7)
    got = {(r["Genre"], r["URL"]): (r["probability"], r["listed"]) for r in most_read_forecast(rows, cutoff).collect()}
    listed = {}
    for r in rows.select("Genre", "URL", "run_date").distinct().collect():
        listed.setdefault((r["Genre"], r["URL"]), set()).add((r["run_date"] - cutoff).days)
    assert set(got) == {pair for pair, days in listed.items() if min(days) <= 0}
    assert all(hit == any(0 < d <= 7 for d in listed[pair]) and 0 <= p <= 1 for pair, (p, hit) in got.items())

    before = {pair: any(-7 < d <= 0 for d in listed[pair]) for pair in got}
    share = sum(before.values()) / len(before)

    def loss(guess):
        return sum((guess(pair) - hit) ** 2 for pair, (_, hit) in got.items()) / len(got)

    assert loss(lambda pair: got[pair][0]) < min(loss(before.get), loss(lambda pair: share))
    blind = most_read_forecast(rows.where(F.col("run_date") <= F.lit(cutoff)), cutoff).collect()
    assert {(r["Genre"], r["URL"]): r["probability"] for r in blind} == {pair: p for pair, (p, _) in got.items()}
    assert most_read_forecast(rows.limit(0), cutoff).count() == 0
