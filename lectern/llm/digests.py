"""Document fingerprints that stay alike when a text is edited: quartile bucket digests.

Triplets of bytes inside a sliding window are hashed into buckets and counted. The digest
says for every bucket in which quarter of all buckets its count lies, together with the
text's length on a logarithmic scale. Two digests are compared bucket by bucket; the result
is scaled to 0 (as far apart as can be) to 1 (equal).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 256
# Offsets of the other two bytes of a triplet that starts a window of five bytes.
TRIPLETS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
LENGTH_STEP = 1.1
LENGTH_WEIGHT = 4
CHUNK = 1 << 20
# Differences of two quartile codes; opposite ends count double.
CODE_DISTANCE = np.array([[0, 1, 2, 6], [1, 0, 1, 2], [2, 1, 0, 1], [6, 2, 1, 0]])
MOST = 6 * BUCKETS + LENGTH_WEIGHT * 255


def bucket_counts(text: bytes) -> np.ndarray:
    """How many triplets fall into each bucket; a text under five bytes is padded with zeros."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, max(1, len(text) - 4), CHUNK):
        part = np.frombuffer(text[at:at + CHUNK + 4].ljust(5, b"\0"), np.uint8).astype(np.uint32)
        size = len(part) - 4
        first = part[:size] * np.uint32(0x9E3779B1)
        for salt, (a, b) in enumerate(TRIPLETS):
            mixed = first + part[a:a + size] * np.uint32(0x85EBCA77) + part[b:b + size] * np.uint32(0xC2B2AE3D)
            mixed ^= mixed >> np.uint32(15)
            mixed *= np.uint32(0x27D4EB2F + 2 * salt)
            counts += np.bincount(mixed >> np.uint32(24), minlength=BUCKETS)
    return counts


def digest(text: bytes) -> str:
    """Two hex digits of length, then two bits for each bucket; zeros for an empty text."""
    if not text:
        return "0" * (2 + BUCKETS // 2)
    counts = bucket_counts(text)
    quarters = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > quarters).sum(1).reshape(-1, 4) @ np.array([64, 16, 4, 1])
    length = min(255, 1 + int(np.log(len(text)) / np.log(LENGTH_STEP)))
    return f"{length:02x}" + codes.astype(np.uint8).tobytes().hex()


def likeness(left: str, right: str) -> float:
    """1 for equal digests, towards 0 the more they differ."""
    a, b = (np.frombuffer(bytes.fromhex(d), np.uint8) for d in (left, right))
    codes = [(d[1:, None] >> np.array([6, 4, 2, 0])) & 3 for d in (a, b)]
    apart = CODE_DISTANCE[codes[0], codes[1]].sum() + LENGTH_WEIGHT * abs(int(a[0]) - int(b[0]))
    return float(1 - apart / MOST)


def digest_column(text: Column) -> Column:
    """The digest of a text; NULL counts as empty."""

    @F.arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([digest(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.string())

    return digests(text)


def likeness_column(left: Column, right: Column) -> Column:
    """How alike two digests are; NULL if either is."""

    @F.arrow_udf("double")
    def compare(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        return pa.array([None if a is None or b is None else likeness(a, b)
                         for a, b in zip(lefts.to_pylist(), rights.to_pylist())], pa.float64())

    return compare(left, right)
