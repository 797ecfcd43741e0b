"""Repeated passages against counting every string, and suffix arrays against sorting."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from lectern.llm.jobs import unrepeated_texts
from lectern.llm.repeats import without_repeats
from lectern.llm.suffixes import common_prefixes, leading_words, suffix_array

SCHEMA = "doc_id long, text string, spans string"


def expected(texts: list[str | None], length: int) -> list[tuple[int, int, int, bytes]]:
    raw = [(t or "").encode() for t in texts]
    times = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for text in raw:
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if times[text[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((len(text), len(text) - len(kept), int((gone[1:] < gone[:-1]).sum()), kept))
    return out


def corpus() -> list[str | None]:
    """Made up: random texts that quote each other, repeat themselves, or hold one letter."""
    rng = np.random.default_rng(11)
    words = ["été", "lorem", "ipsum", "dolor", "漢字", "sit", "amet", "a", "consectetur", "\0"]

    def text(size: int) -> str:
        return " ".join(rng.choice(words, size))

    quote, own = text(70), text(400)
    edges = [f"{text(9)}{i} {quote} {i}{text(9)}" for i in range(40)]
    return [None, "", "short", own, own + "!", own[50:], text(90) + quote, quote, "z" * 5_000, "z" * 199 + "y", "xy" * 300,
            text(300), *edges, quote[:200], quote[3:190], own]


def found(df) -> list[tuple]:
    rows = df.select("doc_id", "repeats.*").orderBy("doc_id").collect()
    return [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows]


@pytest.mark.parametrize("length,most_pieces", [(200, 20_000), (64, 20_000), (200, 3)])
def test_removed_passages_equal_brute_force(spark, length, most_pieces):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    kept = without_repeats(docs, length=length, most_pieces=most_pieces)
    assert found(kept) == expected(texts, length)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(map(str, range(100)))
    rows = [(None, text, "x"), (None, text, "x"), (7, "another " * 3, None), (7, None, None)]
    kept = without_repeats(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r["doc_id"] or 0, r["repeats"]["n_removed"]) for r in kept.collect()) == [(0, len(text))] * 2 + [(7, 0)] * 2
    assert kept.columns == ["doc_id", "text", "spans", "repeats"]
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_digests_of_whole_documents(spark, tmp_path):
    texts = corpus()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = unrepeated_texts(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, *e[:3], hashlib.sha256(e[3]).hexdigest()) for i, e in enumerate(expected(texts, 200))]


def test_suffixes_and_prefixes_equal_plain_sorting():
    rng = np.random.default_rng(1)
    for size in (0, 1, 7, 30, 90):
        for letters in (1, 2, 3):
            text = b"\xff".join(bytes(rng.integers(0, letters, size).astype(np.uint8)) for _ in range(3)) + b"\xff"
            data = np.frombuffer(text, np.uint8)
            words = leading_words(data)
            order = suffix_array(data, words)
            assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
            before, shared = common_prefixes(data, words, order)
            for a, b in zip(order[:-1], order[1:]):
                n = 0
                while max(a, b) + n < len(text) and text[a + n] == text[b + n]:
                    n += 1
                assert (before[b], shared[b]) == (a, n)
