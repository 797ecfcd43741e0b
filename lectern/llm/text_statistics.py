"""Statistics of a text's characters, words and lines, as an array column."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

STATISTICS = ("log_words", "word_length", "upper_share", "digit_share", "symbol_share", "stop_share", "space_share",
              "distinct_share", "top_word_share", "repeat_share", "odd_word_share", "line_words", "distinct_lines",
              "byte_entropy")
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#$%&*+/<=>@\\^_`|~{}[]!")] = True
STOPS = np.zeros(256, dtype=bool)
STOPS[list(b".,;:?")] = True
ODD_END = tuple(bytes([c]) for c in b"#$%&*+/<=>@\\^_`|~!")


def text_statistics(text: bytes) -> list[float]:
    """One value for each of STATISTICS; all zero for an empty text."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n = len(text), len(words)
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    tally = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    shares = counts[counts > 0] / size
    return [float(np.log1p(n)), (size - counts[[32, 10]].sum()) / n, upper / max(1, upper + lower),
            counts[48:58].sum() / size, counts[SYMBOLS].sum() / size, counts[STOPS].sum() / size,
            counts[[9, 10, 13, 32]].sum() / size, len(tally) / n, max(tally.values()) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n, sum(w.endswith(ODD_END) for w in words) / n,
            float(np.log1p(n / len(lines))), len(set(lines)) / len(lines), float(-(shares * np.log2(shares)).sum())]


def statistics_column(text: Column) -> Column:
    """The statistics of a text as an array of doubles, in the order of STATISTICS."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t or b"") for t in texts.cast(pa.binary()).to_pylist()],
                        type=pa.list_(pa.float64()))

    return measure(text)
