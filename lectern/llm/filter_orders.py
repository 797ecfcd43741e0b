"""What each filter removes in every order the filters could run in.

A document's failures make up a mask, one bit a filter. The masks of a part of the corpus are
counted, and the counts put into a decision diagram: each level asks about one filter, equal
subtrees are one node, and every node weighs what lies below it. Swapping two adjacent levels
gives the diagram of a neighbouring order, so a walk that changes two neighbours at a time
visits all orders without counting anew. In each diagram the path on which a document passes
everything tells the steps: what turns off it is removed there.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.frames import stored

Weight = tuple[int, ...]


class Diagram:
    """Weighted decision diagram over failure masks; nodes are numbers, equal ones are one."""

    def __init__(self, counts: dict[int, Weight], filters: int):
        self.branches: list[tuple[int, int] | None] = []
        self.weights: list[Weight] = []
        self.known: dict[tuple, int] = {}
        self.nothing = tuple(0 for _ in next(iter(counts.values())))
        self.order = list(range(filters))
        self.root = self.built(counts, 0, 0)

    def node(self, key: tuple, branches: tuple[int, int] | None, weight: Weight) -> int:
        if key not in self.known:
            self.known[key] = len(self.weights)
            self.branches.append(branches)
            self.weights.append(weight)
        return self.known[key]

    def joined(self, passing: int, failing: int) -> int:
        weight = tuple(a + b for a, b in zip(self.weights[passing], self.weights[failing]))
        return self.node((passing, failing), (passing, failing), weight)

    def built(self, counts: dict[int, Weight], level: int, mask: int) -> int:
        if level == len(self.order):
            weight = counts.get(mask, self.nothing)
            return self.node(("leaf", weight), None, weight)
        return self.joined(self.built(counts, level + 1, mask), self.built(counts, level + 1, mask | 1 << level))

    def swap(self, level: int) -> None:
        """Exchange the filters at ``level`` and below it."""
        done: dict[int, int] = {}

        def swapped(node: int, depth: int) -> int:
            if node not in done:
                passing, failing = self.branches[node]
                if depth < level:
                    done[node] = self.joined(swapped(passing, depth + 1), swapped(failing, depth + 1))
                else:
                    (a, b), (c, d) = self.branches[passing], self.branches[failing]
                    done[node] = self.joined(self.joined(a, c), self.joined(b, d))
            return done[node]

        self.root = swapped(self.root, 0)
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, Weight, Weight]]:
        """Filter, kept and removed weight of each step."""
        at = self.root
        for number in self.order:
            at, removed = self.branches[at]
            yield number, self.weights[at], self.weights[removed]


def neighbouring_orders(size: int) -> list[tuple[int, ...]]:
    """All orders of ``size`` things, each from the one before by exchanging two neighbours."""
    orders: list[tuple[int, ...]] = [()]
    for new in range(size):
        orders = [(*o[:at], new, *o[at:]) for i, o in enumerate(orders)
                  for at in (range(new, -1, -1) if i % 2 == 0 else range(new + 1))]
    return orders


def part_steps(counts: dict[int, Weight], filters: Sequence[str]) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique fails, flags lost..., total removed) for
    every order and step; the last is the filter's removals summed over all orders.

    A weight is the number of documents, then how many of them carry each flag.
    """
    diagram, found = Diagram(counts, len(filters)), []
    failing = [sum(w[0] for m, w in counts.items() if m >> i & 1) for i in range(len(filters))]
    alone = [counts.get(1 << i, diagram.nothing)[0] for i in range(len(filters))]
    orders = neighbouring_orders(len(filters))
    for before, order in pairwise([None, *orders]):
        if before:
            diagram.swap(next(i for i, (a, b) in enumerate(zip(before, order)) if a != b))
        name = "".join(filters[i] for i in diagram.order)
        found += [(name, step, i, kept[0], removed) for step, (i, kept, removed) in enumerate(diagram.steps(), 1)]
    totals = [0] * len(filters)
    for _, _, i, _, removed in found:
        totals[i] += removed[0]
    return [(name, step, kept, removed[0], failing[i] - removed[0], alone[i], *removed[1:], totals[i])
            for name, step, i, kept, removed in found]


def failure_counts(docs: DataFrame, part: Column, failures: dict[str, Column], flags: dict[str, Column],
                   repeats: str | None = None, text_key: str = "text_key", id_col: str = "doc_id") -> DataFrame:
    """(part, mask, documents, one count for each flag): how many documents fail which filters.

    ``failures`` gives each filter's condition; NULL is no failure, and a NULL part is empty
    text. With ``repeats`` one more filter of that name fails every document whose text, told
    by ``text_key``, an earlier one has, all parts taken together. The earliest has the smallest
    id, NULL last; of equal ids one row counts as the earliest.

    Rows of one text are counted before they meet, so a text copied very often is no burden.
    """
    names = [f"flag_{i}" for i in range(len(flags))]
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    rows = docs.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                       *(F.coalesce(flag.cast("int"), F.lit(0)).alias(name) for name, flag in zip(names, flags.values())),
                       *([F.col(text_key).alias("key"), F.struct(F.col(id_col).isNull(), F.col(id_col)).alias("place")] if repeats else []))
    kinds, n = ["part", "mask", *names], F.lit(1).cast("long").alias("n")
    if repeats:
        last = 1 << len(failures)
        texts = stored(rows.groupBy("key", *kinds).agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("place")), "counted-texts")
        first = texts.groupBy("key").agg(F.min(F.struct("place", *kinds)).alias("first")).select("first.*")
        # Every document fails, but then the first one of each text passes after all.
        repeated = texts.select(*kinds, "n").withColumn("mask", F.col("mask") + last)
        taken_back = first.withColumn("mask", F.col("mask") + last).select(*kinds, (-n).alias("n"))
        rows = repeated.unionByName(taken_back).unionByName(first.select(*kinds, n))
    else:
        rows = rows.select(*kinds, n)
    return rows.groupBy("part", "mask").agg(
        F.sum("n").alias("documents"), *(F.sum(F.col("n") * F.col(name)).alias(flag) for name, flag in zip(names, flags)))


def filter_orders(counts: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Every order of ``filters`` and its steps, for each part of ``failure_counts``.

    Names of filters are single letters. The columns between ``unique_fails`` and ``shapley``
    count the removed documents of each flag. An empty table has no parts and gives no rows.
    """
    flags = counts.columns[3:]
    fields = ["kept", "removed", "redundant", "unique_fails", *flags, "shapley"]

    def audited(frame: pd.DataFrame) -> pd.DataFrame:
        weights = {int(m): tuple(int(x) for x in w) for m, *w in frame[["mask", "documents", *flags]].itertuples(index=False)}
        rows = pd.DataFrame(part_steps(weights, filters), columns=["filter_order", "step", *fields])
        rows.insert(0, "part", frame["part"].iloc[0])
        return rows

    # One part has at most as many rows as there are masks.
    return counts.groupBy("part").applyInPandas(
        audited, "part string, filter_order string, step int, " + ", ".join(f"`{f}` long" for f in fields))
