"""Text quality by a sparse rule ensemble.

Shallow decision trees over text statistics are cut into their paths; each path is a rule
such as ``symbol_share > 0.08 AND word_length <= 6.1``. An L1-penalised logistic regression
gives most rules the weight zero. The remaining rules are compiled into one Spark column
expression over the statistics, so scoring needs no model object on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.frames import labelled_rows, stored, temporary_name
from lectern.llm.text_statistics import STATISTICS, statistics_column

@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, "<=" or ">", threshold) conditions and its weight."""

    conditions: tuple[tuple[int, str, float], ...]
    weight: float = 0.0

    def sql(self, statistics: str) -> str:
        return " AND ".join(f"{statistics}[{i}] {sign} {threshold!r}D" for i, sign, threshold in self.conditions)

    def held(self, statistics: np.ndarray) -> np.ndarray:
        return np.all([statistics[:, i] <= t if sign == "<=" else statistics[:, i] > t
                       for i, sign, t in self.conditions], axis=0)

    def __str__(self) -> str:
        text = " AND ".join(f"{STATISTICS[i]} {sign} {t:.4g}" for i, sign, t in self.conditions)
        return f"{self.weight:+.3f} if {text}"


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with non-zero weights and the intercept of their logistic model."""

    intercept: float
    rules: list[Rule] = field(default_factory=list)

    def score(self, statistics: str) -> Column:
        """Likelihood of label 1, between 0 and 1, from the named column of statistics."""
        terms = [f"{self.intercept!r}D", *(f"IF({r.sql(statistics)}, {r.weight!r}D, 0D)" for r in self.rules)]
        return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


CONDITION = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) ([-0-9.eE]+)\)")


def tree_rules(description: str) -> set[tuple[tuple[int, str, float], ...]]:
    """Every path from the root to an inner node or leaf, from a tree's printed form."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := CONDITION.match(line):
            depth = len(found[1])
            path = [c for c in path if c[0] < depth] + [(depth, int(found[3]), found[4], float(found[5]))]
            rules.add(tuple(c[1:] for c in path))
    return rules


def lasso_logistic(held: np.ndarray, label: np.ndarray, penalty: float, steps: int = 600) -> tuple[float, np.ndarray]:
    """Intercept and L1-penalised weights by accelerated proximal gradient steps."""
    spread = np.maximum(held.std(0), 1e-9)
    x = np.column_stack([np.ones(len(held)), held / spread])
    step = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    weights = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        moved = ahead - step * (x.T @ (1 / (1 + np.exp(-(x @ ahead))) - label)) / len(x)
        moved[1:] = np.sign(moved[1:]) * np.maximum(0, np.abs(moved[1:]) - step * penalty)
        weights, ahead = moved, moved + k / (k + 3) * (moved - weights)
    return float(weights[0]), weights[1:] / spread


def fit_rules(examples: DataFrame, trees: int = 24, depth: int = 3, penalty: float = 0.001,
              seed: int = 5) -> RuleEnsemble:
    """Fit on columns ``statistics`` (array) and ``label`` (0 or 1).

    The caller bounds the number of rows: the weights are fitted on the calling process.
    Without rows of both labels there is nothing to learn: the score is then close to that
    label, or one half if there are no rows at all.
    """
    rows = examples.select("statistics", F.col("label").cast("double")).toPandas()
    label = rows["label"].to_numpy()
    if label.size == 0 or label.min() == label.max():
        share = min(0.999, max(0.001, float(label.mean()))) if label.size else 0.5
        return RuleEnsemble(float(np.log(share / (1 - share))))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, subsamplingRate=0.7, seed=seed,
                                    featureSubsetStrategy="onethird", minInstancesPerNode=5).fit(
        examples.select(array_to_vector("statistics").alias("features"), F.col("label").cast("double")))
    rules = [Rule(p) for p in sorted(set().union(*(tree_rules(t.toDebugString) for t in forest.trees)))]
    values = np.stack(rows["statistics"].to_numpy())
    held = np.column_stack([r.held(values) for r in rules] or [np.zeros(len(values))]).astype(float)
    intercept, weights = lasso_logistic(held, label, penalty)
    return RuleEnsemble(intercept, [Rule(r.conditions, float(w)) for r, w in zip(rules, weights) if w])


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_rows: int = 20_000) -> RuleEnsemble:
    """Learn from labelled rows of ``docs``; beyond about ``max_rows`` of them, from a sample
    chosen by a hash of the id. Rows without an id or a label are not used."""
    chosen = labelled_rows(docs, labels, id_col, text_col, label_col, max_rows)
    examples = chosen.select(statistics_column(F.col("text")).alias("statistics"), "id", "label")
    return fit_rules(stored(examples.repartitionByRange(4, "id").sortWithinPartitions("id"), "quality-examples")
                     .select("statistics", "label"))


def score_quality(docs: DataFrame, model: RuleEnsemble, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the likelihood of good quality added (an existing column of that name is
    replaced). NULL text counts as empty; an empty text gets the score of all-zero statistics."""
    name = temporary_name("statistics")
    return (docs.withColumn(name, statistics_column(F.col(text_col)))
            .withColumn(score_col, model.score(name)).drop(name))
