"""Filter orders against running the filters one after the other."""

from itertools import permutations

from pyspark.sql import functions as F

from lectern.llm.filter_orders import failure_counts, filter_orders
from lectern.llm.jobs import filter_audit

SYMBOLS, SPACES = set("#$%&*|"), " \t\n\x0b\x0c\r"


def split_words(text: str) -> list[str]:
    for c in SPACES:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def failed(row: tuple, rows: list[tuple]) -> set[str]:
    """Filters a (doc_id, text, source) row fails, straight from their definition."""
    text = row[1] or ""
    words = split_words(text)
    checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
              "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": bool(SYMBOLS & set(text)),
              "E": any((r[1] or "") == text and r[0] < row[0] for r in rows)}
    return {name for name, fails in checks.items() if fails}


def expected(rows: list[tuple], labels: dict[int, tuple]) -> list[tuple]:
    out = []
    for part in {r[2] or "" for r in rows}:
        own = [(failed(r, rows), *labels.get(r[0], (None, None))) for r in rows if (r[2] or "") == part]
        steps, totals = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                totals[name] += len(gone)
                steps.append((name, part, "".join(order), step, len(left), len(gone), sum(name in r[0] for r in own) - len(gone),
                              sum(r[0] == {name} for r in own), sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)))
        out += [(*s[1:], totals[s[0]]) for s in steps]
    return sorted(out)


def test_every_order_equals_running_the_filters(spark, tmp_path):
    plain = " ".join(f"w{i}" for i in range(250))
    texts = [plain, plain, None, "", "", "Ab", "A#", " \x0b ", "x " * 300, plain + " #", "é" * 99 + "AB", plain, "\xa0one\xa0"]
    rows = [(40 - i, t, ("s", "t", None, "")[i % 4]) for i, t in enumerate(texts)]
    labels = {40: (1, 0), 39: (0, 1), 38: (1, None), 37: (None, 1), 30: (1, 1), 99: (1, 1)}
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    assert sorted(tuple(r) for r in filter_audit(spark, str(tmp_path)).collect()) == expected(rows, labels)


def test_any_number_of_filters_and_odd_rows(spark):
    schema = "doc_id long, text_key string, mask int, part int, n int"
    docs = spark.createDataFrame([(None, "a", 1, None, 1), (2, "a", 1, None, 1), (2, "a", 1, None, 1), (3, None, 0, 7, 0)], schema)
    counts = failure_counts(docs, F.col("part"), {"X": F.col("mask") == 1}, {"n": F.col("n")}, repeats="Y")
    # Of the rows with the smallest id one is the text's first; the row without id comes last.
    assert sorted(map(tuple, counts.where("documents > 0").collect())) == [("", 1, 1, 1), ("", 3, 2, 2), ("7", 0, 1, 0)]
    found = filter_orders(counts, "XY").where("part = ''").collect()
    assert [(r["filter_order"], r["step"], r["kept"], r["removed"], r["redundant"], r["shapley"]) for r in found] == [
        ("XY", 1, 0, 3, 0, 4), ("XY", 2, 0, 0, 2, 2), ("YX", 1, 1, 2, 0, 2), ("YX", 2, 0, 1, 2, 4)]
    assert filter_orders(failure_counts(docs.limit(0), F.col("part"), {"X": F.col("mask") == 1}, {}), "X").count() == 0
