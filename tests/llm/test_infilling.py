"""Fill-in-the-middle texts against plain slicing, and back."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from lectern.llm.infilling import CharacterIndex, Infilling, middle_moved, restored
from lectern.llm.jobs import infilling_texts

# Made up for the test: characters of one to four bytes, marks, and pieces of marks.
TEXTS = [None, "", "a", "é", "😀", "plain text", "naïve 漢字 and 😀😀 mixed", "ends in <", "<S", "S>x<P", "holds <M> itself",
         "é漢😀" * 50_000, "tail é"] * 12


def expected(doc_id: int, text: str | None) -> tuple:
    text, digest = text or "", hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        form, output, cuts = "plain", text, (None, None)
    else:
        form, cuts = ("spm" if h[3] % 100 < 20 else "psm"), (a, b - a)
        output = (f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}" if form == "spm" else f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}")
    return (doc_id, n, form, *cuts, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, text)))


def test_positions_convert_both_ways():
    text = "aé漢😀b" * 3
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    at = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert index.bytes(np.arange(len(text) + 1)).tolist() == at.tolist()
    assert index.chars(at).tolist() == list(range(len(text) + 1))


def test_every_document_equals_plain_slicing(spark, tmp_path):
    rows = list(enumerate(TEXTS))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(map(tuple, infilling_texts(spark, str(tmp_path)).collect()))
    assert found == [expected(*row) for row in rows]
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_other_marks_and_odd_rows(spark):
    plan = Infilling(seed="x", moved=100, suffix_first=50, marks=("[(", ".*", "|"))
    rows = [(None, "one text"), (None, "one text"), (1, None), (2, "a|b"), *((i, f"text <P> {i}") for i in range(3, 40))]
    docs = spark.createDataFrame(rows, "form long, output string")
    moved = docs.withColumn("moved", middle_moved(F.col("output"), F.col("form"), plan))
    found = moved.select("output", "moved.form", restored(F.col("moved.output"), F.col("moved.form"), plan).alias("back")).collect()
    assert all(r["back"] == (r["output"] or "") for r in found)
    assert found[0] == found[1] and [r["form"] for r in found[2:4]] == ["plain", "plain"]
    assert {r["form"] for r in found[4:]} == {"psm", "spm"}
    assert moved.limit(0).count() == 0
