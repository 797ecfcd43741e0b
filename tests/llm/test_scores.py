"""Quality and toxicity learned from made-up examples, measured on held-out ones."""

import random

import numpy as np
from pyspark.sql import functions as F

from lectern.llm import quality, toxicity

CLEAN = "market garden letter window river morning table paper music story bridge winter".split()
# Made up for the test: words that only its toxic examples use.
SLURS = "grubbing blotnik zurkhead".split()


def texts(count: int, seed: int):
    rng = random.Random(seed)
    for i in range(count):
        words = [rng.choice(CLEAN) for _ in range(rng.randint(20, 60))]
        toxic, good = i % 5 == 0, i % 4 != 0
        if toxic:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(SLURS)
        if not good:
            words = [w + rng.choice(["###", "$$$", "%%%"]) for w in words]
        yield i, " ".join(words) + ".", int(good), int(toxic)


SCHEMA = "doc_id long, text string, quality int, toxic int"


def test_quality_separates_held_out_texts(spark):
    rows = spark.createDataFrame(list(texts(400, 1)), SCHEMA)
    model = quality.learn_quality(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    assert 0 < len(model.rules) and str(model.rules[0])
    fresh = spark.createDataFrame(list(texts(200, 2)) + [(None, None, 1, 0), (None, "", 1, 0)], SCHEMA)
    scored = quality.score_quality(fresh, model).collect()
    assert np.mean([(r["score"] >= 0.3) == bool(r["quality"]) for r in scored[:-2]]) > 0.95
    assert scored[-1]["score"] == scored[-2]["score"] and 0 <= scored[-1]["score"] <= 1


def test_quality_without_labels_is_undecided(spark):
    rows = spark.createDataFrame(list(texts(5, 1)), SCHEMA)
    model = quality.learn_quality(rows, rows.limit(0))
    assert {r["score"] for r in quality.score_quality(rows, model).collect()} == {0.5}


def test_toxicity_finds_held_out_texts_with_evidence(spark):
    rows = spark.createDataFrame(list(texts(400, 1)), SCHEMA)
    index = toxicity.learn_toxicity(rows, rows.select("doc_id", "toxic"))
    fresh = spark.createDataFrame(list(texts(200, 2)) + [(None, None, 1, 0), (None, "", 1, 0)], SCHEMA)
    judged = fresh.select("toxic", toxicity.toxicity_column(F.col("text"), index).alias("found")).collect()
    assert all((r["found"]["score"] >= 0.7) == bool(r["toxic"]) for r in judged)
    assert all(r["found"]["evidence"][0]["label"] == 1 for r in judged if r["toxic"])


def test_toxicity_counts_rare_words_in_all_labelled_texts(spark):
    # Made up for the test: a language of few texts, whose toxic word is in three examples only.
    rng = random.Random(5)
    other = "jezero hlava kniha mesto okno cesta strom zahrada".split()
    rare = [(10_000 + i, " ".join(rng.choices(other, k=30)) + " grozhnik" * (i % 2), 1, i % 2) for i in range(60)]
    rows = spark.createDataFrame(list(texts(3000, 1)) + rare, SCHEMA)
    index = toxicity.learn_toxicity(rows, rows.select("doc_id", "toxic"), max_rows=300)
    assert len(index.ids) < 400
    assert index.score("kniha okno grozhnik cesta", 15)[0] >= 0.7 > index.score("kniha okno cesta", 15)[0]


def test_block_search_equals_a_full_scan(spark):
    examples = [(i, t, toxicity.term_counts(text)) for i, text, _, t in texts(300, 3)]
    terms = sorted({w for _, _, c in examples for w in c})
    index = toxicity.ExampleIndex(terms, np.linspace(0.5, 2, len(terms)), examples)
    dense = np.zeros((len(index.ids), len(terms)))
    by_id = {i: c for i, _, c in examples}
    for row, i in enumerate(index.ids):
        own, weights = index.vector(by_id[i])
        dense[row, own] = weights
    for _, text, _, _ in texts(20, 4):
        own, weights = index.vector(toxicity.term_counts(text))
        cosines = dense[:, own] @ weights
        want = np.lexsort((np.arange(len(cosines)), -cosines.round(12)))[:10]
        assert index.nearest(text, 10)[0].tolist() == want.tolist()


def test_toxicity_without_labels_is_undecided(spark):
    rows = spark.createDataFrame(list(texts(5, 1)), SCHEMA)
    index = toxicity.learn_toxicity(rows, rows.limit(0))
    assert index.score("anything", 5) == (0.5, [])
