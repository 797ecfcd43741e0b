"""Exact best inner products for a set of query vectors, from sorted lists alone.

Candidates come in blocks. In a block every dimension is a list sorted by value; a query
reads it from the end where its own component earns most. After each stretch of rows a
query knows, for every candidate, the least and the most it can still score: components
not read yet lie between the last value read and the list's other end. Reading stops once
nothing outside the current best k can catch up; the finalists' scores are then made exact.
Nothing is looked up at random while reading.

Queries are a stated set, so they meet the candidates block by block: no join pairs rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES, QUERIES = 2048, 1024
STRETCHES = (0.125, 0.375, 1.0)


class SortedLists:
    """One block of candidate vectors as a sorted list per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rows, axis=0)
        self.low, self.high = self.values[0], self.values[-1]
        # What is known so far when reading downwards and upwards: the exact value of rows
        # that were read, and for the rest the last value read and the list's other end.
        self.down_most, self.down_least = (np.tile(v, (len(vectors), 1)) for v in (self.high, self.low))
        self.up_most, self.up_least = (np.tile(v, (len(vectors), 1)) for v in (self.low, self.high))
        self.depth = 0

    def read(self, depth: int) -> None:
        """Read every list down to ``depth`` from both ends."""
        dims = np.arange(self.values.shape[1])
        size = len(self.values)
        for most, least, part, last in (
                (self.down_most, self.down_least, slice(size - depth, size - self.depth), self.values[size - depth]),
                (self.up_most, self.up_least, slice(self.depth, depth), self.values[depth - 1])):
            rows, values = self.rows[part], self.values[part]
            least[rows, dims] = values
            most[:] = np.maximum(least, last) if most is self.down_most else np.minimum(least, last)
        self.depth = depth


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """(query, candidate, score) indices of each query's ``k`` best, ties to the smaller id.

    Scores are sums of whole numbers below 2**53, which doubles hold exactly.
    """
    gain, loss = np.maximum(queries, 0), np.minimum(queries, 0)
    own = query_ids[:, None] == ids[None, :]
    lists, open_ = SortedLists(vectors), np.arange(len(queries))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for stretch in STRETCHES:
        if not len(open_):
            break
        lists.read(max(1, int(np.ceil(stretch * len(vectors)))))
        most = gain[open_] @ lists.down_most.T + loss[open_] @ lists.up_most.T
        least = gain[open_] @ lists.down_least.T + loss[open_] @ lists.up_least.T
        most[own[open_]] = least[own[open_]] = -np.inf
        at = max(0, len(vectors) - k)
        bar = np.partition(least, at, axis=1)[:, at]
        rivals = most >= bar[:, None]
        rivals &= np.isfinite(most)
        # Few enough finalists, or everything read: settle their scores.
        done = (rivals.sum(1) <= 4 * k) | (lists.depth == len(vectors))
        found += [(open_[i], np.flatnonzero(rivals[i])) for i in np.flatnonzero(done)]
        open_ = open_[~done]
    for query, rivals in found:
        scores = vectors[rivals] @ queries[query]
        top = np.lexsort((ids[rivals], -scores))[:k]
        yield query, rivals[top], scores[top]


def best_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, ``id_col``, score): for each query row the ``k`` highest inner products
    with all other rows, ties to the smaller id. Query rows equal in id and vector are one query;
    those that share only the id are ranked each for itself.

    Components must be whole numbers. Rows whose id or vector is NULL, or whose vector holds a
    NULL or a value that isn't finite, take no part; a shorter vector counts as padded with
    zeros. Rows that repeat a query's id are not its candidates.
    """
    sound = F.expr(f"{id_col} is not null and {vector_col} is not null and "
                   f"forall({vector_col}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.where(sound).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                                       is_query.alias("asks"))
    sizes = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = (max(1, -(-n // size)) for n, size in zip(sizes, (CANDIDATES, QUERIES)))

    def side(frame: DataFrame, own: int, own_name: str, other: int, other_name: str) -> DataFrame:
        return frame.withColumns({own_name: F.pmod(F.xxhash64("id"), F.lit(own)).cast("int"),
                                  other_name: F.explode(F.sequence(F.lit(0), F.lit(other - 1)))})

    candidates = side(rows, blocks, "block", groups, "batch").select("block", "batch", "id", "vector")
    asking = rows.where("asks").dropDuplicates(["id", "vector"]).withColumn("asker", F.xxhash64("id", "vector"))
    queries = side(asking, groups, "batch", blocks, "block").select("block", "batch", "id", "vector", "asker")

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(asking) and len(held):
            width = max(map(len, [*asking["vector"], *held["vector"]]))
            left, right = (np.array([np.pad(v, (0, width - len(v))) for v in f["vector"]]) for f in (asking, held))
            query_ids, ids, askers = asking["id"].to_numpy(), held["id"].to_numpy(), asking["asker"].to_numpy()
            parts = [pd.DataFrame({"query_id": query_ids[q], "asker": askers[q], "id": ids[c], "score": s.astype(np.int64)})
                     for q, c, s in best_in_block(left, query_ids, right, ids, k)]
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "asker": [], "id": [], "score": []}, dtype="int64")

    best = (queries.groupBy("block", "batch").cogroup(candidates.groupBy("block", "batch"))
            .applyInPandas(search, "query_id long, asker long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id", "asker").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
