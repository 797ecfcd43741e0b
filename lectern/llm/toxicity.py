"""Toxicity of texts by their nearest labelled examples.

Texts are compared by the cosine of TF-IDF vectors over terms whose texts are mostly toxic, and
more often so than chance explains: words, beginnings of words, and beginnings that a text uses more
than once, as languages with long endings hide an insult in many forms. A term weighs the
more, the more its presence tells. The examples lie in an inverted index cut into blocks, with
each term's largest weight per block. A search visits blocks by their upper bound and stops
when no block left can beat the k-th best, so its result is exact.

The nearest examples vote with their cosine as weight. A logistic curve, fitted to the votes
that the examples themselves get from the others, turns the vote into a probability. The score
comes with its evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.llm.frames import drawn, stored

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (3, 5, 7)
BLOCK = 64
# A term tells something if its label counts are e to this power times likelier by its own share
# of toxic texts than by the overall share.
LEAST_EVIDENCE = 8
# Terms and words held in a worker's memory at a time.
MOST_HELD = 200_000
LONGEST_HELD = 40
EVIDENCE = "array<struct<example:long,cosine:double,label:int>>"


def word_terms(word: str) -> list[str]:
    """The word and its beginnings, these marked with a star."""
    return [word, *(word[:size] + "*" for size in BEGINNINGS if len(word) > size)]


def with_repeats(counts: dict[str, int]) -> dict[str, int]:
    """Add a term with a second star for each beginning counted more than once."""
    return counts | {term + "*": 1 for term, n in counts.items() if n > 1 and term[-1] == "*"}


def term_counts(text: str) -> dict[str, int]:
    """Terms of the text's words in lower case, with their numbers."""
    terms = Counter()
    for word, n in Counter(WORD.findall(text.lower())).items():
        for term in word_terms(word):
            terms[term] += n
    return with_repeats(terms)


def ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each ``first`` up to before its ``last`` in one row, and how many each gives."""
    sizes = last - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


class ExampleIndex:
    """Labelled examples as unit vectors, in blocks with a bound for each term.

    A term's postings lie in one stretch, ordered by example and so by block; ``first`` has
    where each pair of term and block begins, ``lists`` where each term's pairs begin.
    """

    def __init__(self, terms: list[str], term_weights: np.ndarray, examples: Iterable[tuple[int, int, dict[str, int]]]):
        self.terms = {t: i for i, t in enumerate(terms)}
        self.counted = {t[:-1] if t.endswith("**") else t for t in terms}
        self.stems = {t.rstrip("*")[:BEGINNINGS[0]] for t in terms}
        self.curve = (0.0, 0.0)
        self.term_weights = np.asarray(term_weights, dtype=np.float64)
        self.known: dict[str, tuple[str, ...]] = {}
        vectors = [(i, label, *self.vector(counts)) for i, label, counts in examples]
        vectors.sort(key=lambda v: (v[2][np.argmax(v[3])] if len(v[2]) else -1, v[0]))
        self.ids = np.array([v[0] for v in vectors], dtype=np.int64)
        self.labels = np.array([v[1] for v in vectors], dtype=np.int64)
        # Share of toxic examples, with one example of each kind added.
        self.base = (self.labels.sum() + 1) / (len(vectors) + 2)
        rows = np.repeat(np.arange(len(vectors)), [len(v[2]) for v in vectors])
        own = np.concatenate([np.zeros(0, dtype=np.int64), *(v[2] for v in vectors)])
        order = np.lexsort((rows, own))
        self.rows, own = rows[order], own[order]
        self.held = np.concatenate([np.zeros(0), *(v[3] for v in vectors)])[order]
        begins = np.flatnonzero(np.diff(own * (len(vectors) // BLOCK + 1) + self.rows // BLOCK, prepend=-1))
        self.blocks = self.rows[begins] // BLOCK
        self.most = np.maximum.reduceat(self.held, begins) if len(begins) else np.zeros(0)
        self.first = np.append(begins, len(own))
        self.lists = np.searchsorted(own[begins], np.arange(len(terms) + 1))

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and weights of length one. A term's frequency counts in two steps only, once
        and more often, by the terms of ``with_repeats``."""
        terms = np.array([self.terms[t] for t in counts if t in self.terms], dtype=np.int64)
        weights = self.term_weights[terms]
        return terms, weights / max(1e-12, np.linalg.norm(weights))

    def text_vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """``vector`` of a text's terms; the terms of words met before are remembered."""
        counts: dict[str, int] = {}
        for word, n in Counter(WORD.findall(text.lower())).items():
            if word[:BEGINNINGS[0]] not in self.stems:
                continue
            own = self.known.get(word)
            if own is None:
                own = tuple(t for t in word_terms(word) if t in self.counted)
                if len(word) <= LONGEST_HELD:
                    if len(self.known) >= MOST_HELD:
                        self.known.clear()
                    self.known[word] = own
            for term in own:
                counts[term] = counts.get(term, 0) + n
        return self.vector(with_repeats(counts))

    def nearest(self, text: str, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` most similar examples that share a term, ties to the
        example that comes first."""
        terms, weights = self.text_vector(text)
        rows, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        pairs, sizes = ranges(self.lists[terms], self.lists[terms + 1])
        weights, blocks = np.repeat(weights, sizes), self.blocks[pairs]
        bounds = np.bincount(blocks, weights * self.most[pairs])
        order = np.argsort(-bounds, kind="stable")
        at, step = 0, 8
        # A little slack, so that rounding never hides a tie.
        while at < len(order) and bounds[order[at]] > 0 and (len(rows) < k or bounds[order[at]] >= cosines[-1] - 1e-9):
            visited = np.zeros(len(bounds), dtype=bool)
            visited[order[at:at + step]] = True
            now = np.flatnonzero(visited[blocks])
            places, sizes = ranges(self.first[pairs[now]], self.first[pairs[now] + 1])
            scores = np.bincount(self.rows[places], np.repeat(weights[now], sizes) * self.held[places])
            found = np.flatnonzero(scores)
            rows, cosines = np.concatenate([rows, found]), np.concatenate([cosines, scores[found]])
            top = np.lexsort((rows, -cosines.round(12)))[:k]
            rows, cosines = rows[top], cosines[top]
            at, step = at + step, step * 2
        return rows, cosines

    def vote(self, text: str, k: int, own_id: int | None = None) -> tuple[float, list[dict]]:
        """The share of toxic examples among the nearest by cosine, and the three nearest. An
        example with the text's own id has no vote."""
        rows, cosines = self.nearest(text, k + (own_id is not None))
        if own_id is not None:
            others = self.ids[rows] != own_id
            rows, cosines = rows[others][:k], cosines[others][:k]
        evidence = [{"example": int(self.ids[r]), "cosine": float(c), "label": int(self.labels[r])}
                    for r, c in zip(rows[:3], cosines[:3])]
        return float(((cosines * self.labels[rows]).sum() + 0.5 * self.base) / (cosines.sum() + 0.5)), evidence

    def score(self, text: str, k: int) -> tuple[float, list[dict]]:
        vote, evidence = self.vote(text, k)
        return 1 / (1 + math.exp(-self.curve[0] - self.curve[1] * vote)), evidence


def fitted_curve(votes: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of the logistic curve from votes to the probability of label 1.

    Targets stay a little off 0 and 1, as if one more example of the other kind were there, so
    votes that part the labels without fault give a finite curve too.
    """
    toxic, clean = counts[labels == 1].sum(), counts[labels == 0].sum()
    target = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (clean + 2))
    inputs, curve = np.stack([np.ones(len(votes)), votes], 1), np.zeros(2)
    for _ in range(100):
        chance = 1 / (1 + np.exp(-inputs @ curve))
        bend = (inputs * (counts * chance * (1 - chance))[:, None]).T @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, inputs.T @ (counts * (target - chance)))
        curve += step * min(1, 2 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-9:
            break
    return float(curve[0]), float(curve[1])


def telling_terms(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Terms of the examples that most texts holding them are toxic, with their weights by the
    counts of all rows.

    ``labelled`` has text, label and whether the text is an example. A term weighs its inverse
    document frequency times the information its presence gives about the label, as if one more
    text of average toxicity held it.
    """
    totals = labelled.agg(F.count(F.lit(1)), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    size, share = totals[0], min(max(totals[1], 1e-6), 1 - 1e-6)

    def count(batches):
        def counted():
            names = list(held)
            return pa.RecordBatch.from_pydict({"term": pa.array(names, pa.string()), "held": pa.array([held[t] for t in names], pa.int64()),
                                               "toxic": pa.array([toxic[t] for t in names], pa.int64()),
                                               "example": pa.array([t in shown for t in names], pa.bool_())})

        held, toxic, shown = Counter(), Counter(), set()
        for batch in batches:
            for text, label, example in zip(*(batch.column(c).to_pylist() for c in ("text", "label", "example"))):
                terms = term_counts(text).keys()
                held.update(terms)
                if label:
                    toxic.update(terms)
                if example:
                    shown |= terms
                if len(held) >= MOST_HELD:
                    yield counted()
                    held, toxic, shown = Counter(), Counter(), set()
        yield counted()

    def information(own: Column) -> Column:
        return own * F.log(own / share) + F.when(own < 1, (1 - own) * F.log((1 - own) / (1 - share))).otherwise(0.0)

    counts = (labelled.select("text", "label", "example").mapInArrow(count, "term string, held long, toxic long, example boolean")
              .groupBy("term").agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic"), F.max("example").alias("example")))
    telling = counts.where("example and 2 * toxic > held").where(
        (F.col("toxic") > share * F.col("held")) & (F.col("held") * information(F.col("toxic") / F.col("held")) >= LEAST_EVIDENCE))
    gain = information((F.col("toxic") + share) / (F.col("held") + 1))
    found = telling.select("term", (F.log((1 + size) / F.col("held")) * gain).alias("weight")).toArrow().sort_by("term")
    return found["term"].to_pylist(), found["weight"].to_numpy()


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> DataFrame:
    """(id, text, label) of documents with a label; of more than ``most`` labels, those with the
    smallest hash of their id. The chosen labels are sent to the documents, which stay in place."""
    named = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label")))
    chosen = named.orderBy(F.xxhash64("id"), "id").limit(most)
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(chosen), "id")


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_rows: int = 10_000, max_counted: int = 50_000,
                   neighbours: int = 30) -> ExampleIndex:
    """Weigh terms by the labelled rows of ``docs``, index these as examples and fit the curve.

    Of more than ``max_counted`` labels that many are used; beyond about ``max_rows`` texts, a
    sample of them becomes the examples. Both are chosen by a hash of the id. Without labelled
    rows every text scores one half.
    """
    labelled = stored(labelled_texts(docs, labels, id_col, text_col, label_col, max_counted), "toxicity-labelled")
    labelled = labelled.withColumn("example", drawn("id", min(1.0, max_rows / max(1, labelled.count()))))
    terms, weights = telling_terms(labelled)
    index = ExampleIndex(terms, weights, [])

    def held(batches):
        for batch in batches:
            counts = [{t: n for t, n in term_counts(text).items() if t in index.terms} for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"),
                                              pa.array([list(c.items()) for c in counts], pa.map_(pa.string(), pa.int64()))],
                                             ["id", "label", "counts"])

    examples = labelled.where("example").select(F.col("id").cast("long"), "label", "text")
    rows = examples.mapInArrow(held, "id long, label int, counts map<string,long>").toArrow().sort_by("id")
    index = ExampleIndex(terms, weights, ((i.as_py(), label.as_py(), dict(counts.as_py())) for i, label, counts in zip(*rows.columns)))

    @F.arrow_udf("double")
    def vote(texts: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array([index.vote(t, neighbours, i)[0] for t, i in zip(texts.to_pylist(), ids.to_pylist())], pa.float64())

    votes = examples.groupBy(F.round(vote("text", "id"), 3).alias("vote"), "label").count().toArrow()
    if votes.num_rows:
        index.curve = fitted_curve(*(votes[c].to_numpy() for c in ("vote", "label", "count")))
    return index


def toxicity_column(text: Column, index: ExampleIndex, neighbours: int = 30) -> Column:
    """score (0 to 1) and evidence: the nearest examples with cosine and label. NULL and empty
    texts score like texts without any telling term."""

    @F.arrow_udf("struct<score:double,evidence:" + EVIDENCE + ">")
    def judge(texts: pa.Array) -> pa.Array:
        scores, evidence = zip(*(index.score(t or "", neighbours) for t in texts.to_pylist()))
        kind = pa.list_(pa.struct([("example", pa.int64()), ("cosine", pa.float64()), ("label", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(evidence, kind)], ["score", "evidence"])

    return judge(text)
