"""SimHash groups against brute force, and their edge cases."""

import numpy as np
from xxhash import xxh64_intdigest

from lectern.llm.simhash import distinct_documents, flip_masks, local_forest, near_duplicate_groups, simhash

WORDS = "the quick brown fox jumps over a lazy dog while seven wizards mix strong potions in old towers".split()
SCHEMA = "doc_id long, text string, fingerprint string"


def components(values: np.ndarray, radius: int) -> np.ndarray:
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    label = np.arange(len(values))
    while True:
        step = np.where(near, label[None, :], len(values)).min(1)
        if (step == label).all():
            return label
        label = step


def test_fingerprint_matches_its_definition():
    text = "A b\tC d e"
    hashes = [xxh64_intdigest(s, 42) for s in (b"a b c d", b"b c d e")]
    assert simhash(text.encode()) == hashes[0] & hashes[1]
    assert simhash(b" \n") == 0
    assert simhash("Ünder one".encode()) == xxh64_intdigest("Ünder one".encode(), 42)


def test_local_forest_finds_every_link_for_even_and_odd_radius():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = rng.choice(flip_masks(3), (40, 6))
    values = np.unique(np.concatenate([base, (base[:, None] ^ flips).ravel()]))
    for radius in (3, 4):
        root = values.copy()
        # One bucket holds everything here.
        root = local_forest(values, radius, lead=0, parity=0, bucket=0)
        want = components(values, radius)
        assert len(np.unique(want)) == len(np.unique(root))
        assert all(len(set(root[want == c])) == 1 for c in np.unique(want))


def rows():
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(WORDS, 300)) for _ in range(30)]
    near = [t + " coda" for t in texts[:10]]
    odd = [None, "", " ", "word", "word", "x " * 30_000]
    return [(i * 3 + 1, t, "clash") for i, t in enumerate(texts + near + odd)] + [(None, texts[0], None), (1, texts[0], None)]


def test_groups_equal_brute_force(spark):
    data = rows()
    got = near_duplicate_groups(spark.createDataFrame(data, SCHEMA)).collect()
    assert len(got) == len(data)
    values = np.array([r["fingerprint"] for r in got]).view(np.uint64)
    want = components(values, 4)
    for label in np.unique(want):
        members = [got[i] for i in np.flatnonzero(want == label)]
        ids = [r["doc_id"] for r in members if r["doc_id"] is not None]
        assert {r["component_id"] for r in members} == {min(ids)}


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    groups = near_duplicate_groups(docs).select("group").distinct().count()
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == groups
    assert distinct_documents(docs.limit(0)).count() == 0
