"""Near-duplicate documents by SimHash: 64-bit fingerprints of word shingles, linked when
few bits differ, grouped transitively.

Links are found by meeting in the middle. Two fingerprints at most ``r`` bits apart have a
value between them that is within ``r / 2`` flips of both, so every fingerprint stands for
all its variants within half the radius, variants are brought together by value, and
fingerprints that share one are linked. A variant's bucket is its leading bits plus a few
parity bits. One row carries a fingerprint to a bucket; its variants there are listed
inside the task. That ships tens of rows instead of thousands, and the parity bits spread
the variants of a dense cluster of near copies over many buckets.

Fingerprints sharing a variant are all linked to each other, so each task returns only a
spanning forest (one row per fingerprint), never the pairs of a group.
"""

from __future__ import annotations

import math
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lectern.llm.frames import stored, with_row_key
from lectern.operators.components import connected_components

BITS = 64
# Variants a bucket should list at once (8 bytes each, a few copies while sorting).
VARIANTS_PER_BUCKET = 1 << 21
PARITY_BITS = 3


def simhash(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """Fingerprint of one UTF-8 text; 0 when it has no words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
    shorter than a shingle counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends[:-1])]
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends[shingle - 1:])]
                      or [xxh64_intdigest(joined, seed)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.uint64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, shingle: int = 4, seed: int = 42) -> Column:
    """The fingerprint as a signed 64-bit integer; NULL text counts as empty."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = [simhash(t or b"", shingle, seed) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return fingerprint(text)


def parity_masks(bits: int) -> list[int]:
    """Fixed masks over the 64 bits; a value's parity under each gives one bucket bit."""
    return [int(m) for m in np.random.default_rng(17).integers(1, 2**64 - 1, bits, dtype=np.uint64)]


def flip_masks(radius: int) -> np.ndarray:
    """Every 64-bit mask with at most ``radius`` bits set, by number of bits."""
    return np.array([sum(1 << i for i in c) for n in range(radius + 1) for c in combinations(range(BITS), n)],
                    dtype=np.uint64)


def bucket_of(values: np.ndarray, lead: int, parity: int) -> np.ndarray:
    """Leading bits, then one parity bit per mask."""
    out = (values >> np.uint64(BITS - lead)).astype(np.int64) if lead else np.zeros(len(values), np.int64)
    for mask in parity_masks(parity):
        out = out * 2 + (np.bitwise_count(values & np.uint64(mask)) & 1)
    return out


def local_forest(values: np.ndarray, radius: int, lead: int, parity: int, bucket: int) -> np.ndarray:
    """For distinct fingerprints sent to one bucket: the smallest fingerprint each is linked
    to through variants of that bucket."""
    near, far = radius // 2, radius - radius // 2
    flips = flip_masks(far)
    # Buckets are linear over XOR: a variant falls into this bucket exactly if its flips
    # move the fingerprint's own bucket here.
    flip_bucket = bucket_of(flips, lead, parity)
    by_bucket = np.argsort(flip_bucket, kind="stable")
    own = bucket_of(values, lead, parity) ^ bucket
    lo = np.searchsorted(flip_bucket[by_bucket], own, "left")
    size = np.searchsorted(flip_bucket[by_bucket], own, "right") - lo
    source = np.repeat(np.arange(len(values)), size)
    at = np.arange(len(source)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(lo, size)
    mask = flips[by_bucket[at]]
    variant = values[source] ^ mask
    ordered = np.sort(variant)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    root = np.arange(len(values))
    if not len(shared):
        return values
    found = np.searchsorted(shared, variant)
    found[found == len(shared)] = 0
    keep = shared[found] == variant
    source, group, flipped = source[keep], found[keep], np.bitwise_count(mask[keep])
    # With an odd radius the two halves differ; a group needs a member in the nearer half,
    # and everything in the group is within the radius of that member.
    centre = np.full(len(shared), -1)
    central = flipped <= near
    centre[group[central]] = source[central]
    linked = centre[group] >= 0
    left, right = source[linked], centre[group[linked]]
    close = np.bitwise_count(values[left] ^ values[right]) <= radius
    left, right = left[close], right[close]
    while True:
        low = np.minimum(root[left], root[right])
        step = root.copy()
        np.minimum.at(step, left, low)
        np.minimum.at(step, right, low)
        np.minimum.at(step, root[left], low)
        np.minimum.at(step, root[right], low)
        step = step[step]
        if np.array_equal(step, root):
            return values[root]
        root = step


def near_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """(fingerprint, anchor) rows over distinct fingerprints, whose connected components are
    those of all pairs at most ``radius`` bits apart."""
    total = fingerprints.count() * math.comb(BITS + 1, radius - radius // 2)
    lead = min(40, max(2, math.ceil(math.log2(max(1, total) / VARIANTS_PER_BUCKET + 1)) - PARITY_BITS))
    moves = np.unique(bucket_of(flip_masks(radius - radius // 2), lead, PARITY_BITS))

    @F.arrow_udf("array<long>")
    def buckets(values: pa.Array) -> pa.Array:
        own = bucket_of(values.to_numpy(zero_copy_only=False).view(np.uint64), lead, PARITY_BITS)
        return pa.array(list(own[:, None] ^ moves[None, :]), type=pa.list_(pa.int64()))

    def link(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        values = frame["fingerprint"].to_numpy().view(np.uint64)
        anchors = local_forest(np.sort(values), radius, lead, PARITY_BITS, int(key[0]))
        out = pd.DataFrame({"fingerprint": np.sort(values).view(np.int64), "anchor": anchors.view(np.int64)})
        return out[out["fingerprint"] != out["anchor"]]

    return (fingerprints.select("fingerprint", F.explode(buckets("fingerprint")).alias("bucket"))
            .groupBy("bucket").applyInPandas(link, "fingerprint long, anchor long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                          max_bits: int = 4, seed: int = 42, carry: tuple[str, ...] = ()) -> DataFrame:
    """(``id_col``, fingerprint, group, component_id) and the ``carry`` columns: one row per input row.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits`` differing
    bits, ``group`` the smallest fingerprint. Empty and NULL texts have fingerprint 0 and are
    linked like any other. Rows with a NULL id get their group's id too (NULL if the group has
    none); repeated rows stay.
    """
    marked = stored(docs.select(id_col, *carry, simhash_column(F.col(text_col), shingle, seed).alias("fingerprint")),
                    "fingerprints")
    nodes = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    links = stored(near_links(nodes.select("fingerprint"), max_bits).distinct(), "fingerprint-links")
    members = links.union(links.select("anchor", "anchor")).distinct()
    parts = connected_components(members, "fingerprint", "anchor").select("fingerprint", "component")
    labelled = nodes.join(parts, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    lowest = labelled.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = labelled.join(lowest, "group").select("fingerprint", "group", "component_id")
    return marked.join(found, "fingerprint").select(id_col, "fingerprint", "group", "component_id", *carry)


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                       max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id,
    NULL ids last. Rows equal in id and text are one document."""
    keyed, keys = with_row_key(docs, id_col, text_col)
    groups = near_duplicate_groups(keyed, id_col, text_col, shingle, max_bits, carry=keys)
    first = groups.groupBy("group").agg(
        F.min(F.struct(F.col(id_col).isNull(), F.col(id_col), *keys)).alias("first")).select(
        *(F.col("first")[k].alias(k) for k in keys))
    return keyed.join(first, list(keys)).dropDuplicates(list(keys)).select(docs.columns)
