"""Exact top-k neighbours by set similarity, without forming pairs of items or of sets.

Every item has a set of attributes (a book's genres), its signature. Two sets that share exactly
the attributes ``U`` are the more alike the smaller they are. So for each ``U`` only the first
``k + 1`` items whose sets hold it, smallest sets first, can be among the ``k`` best of any item
that shares just ``U`` with them (one extra for the item itself). These short lists are made once;
a signature then looks up the lists of its own subsets. The work grows with the items, not with
the pairs of signatures.

A set of ``n`` attributes has ``2**n - 1`` subsets, so sets of more than ``WIDEST`` attributes are
compared with the others directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import materialise

# Sets of up to this many attributes (1,023 subsets) are matched by their subsets.
WIDEST = 10
# Salt buckets spreading one attribute's signatures over several join tasks.
DEFAULT_SALT_BUCKETS = 16


def signatures(members: DataFrame, item: str, attribute: str) -> DataFrame:
    """(item, sig): each item's sorted distinct attribute set.

    One grouped set per item: duplicates drop map-side, so the rows are
    shuffled once, by item. An item's set is bounded by the attribute list.
    """
    return members.groupBy(item).agg(F.sort_array(F.collect_set(attribute)).alias("sig"))


def subsets(sig: str) -> Column:
    """All subsets of a sorted set but the empty one, each sorted."""
    return F.expr(f"transform(sequence(1, shiftleft(1, size({sig})) - 1), "
                  f"m -> filter({sig}, (x, i) -> (shiftright(m, i) & 1) = 1))")


def signature_pairs(left_sigs: DataFrame, right_sigs: DataFrame, salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """(sig_a, sig_b, similarity) for signatures of the two sides that share an attribute.

    Similarity is Jaccard: shared attributes over the union. Signatures meet through their
    attributes; a popular attribute would send all its signatures to one
    task, so the ``sig_a`` side is salted into ``salt_buckets`` and the
    ``sig_b`` side is copied once per bucket. Each pair is emitted once, by
    its smallest shared attribute, so no deduplication shuffle follows.
    """
    left = left_sigs.select("sig", F.explode("sig").alias("attr"),
                            F.pmod(F.xxhash64("sig"), F.lit(salt_buckets)).alias("salt"))
    right = (right_sigs.select("sig", F.explode("sig").alias("attr"))
             .select("sig", "attr", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("salt")))
    # The join multiplies rows, so its width is fixed at the shuffle setting rather
    # than left to size-based coalescing of its (much smaller) inputs.
    width = int(left_sigs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = left.repartition(width, "attr", "salt")
    met = (left.alias("a").join(right.alias("b"), ["attr", "salt"])
           .select("attr", F.col("a.sig").alias("sig_a"), F.col("b.sig").alias("sig_b")))
    shared = F.array_intersect("sig_a", "sig_b")
    pairs = met.where(F.col("attr") == F.array_min(shared)).drop("attr")
    union = F.size(F.array_union("sig_a", "sig_b"))
    return pairs.withColumn("similarity", (F.size(shared) / union).cast("double"))


def top_k_by_signature(sigs: DataFrame, item: str, k: int, quality: DataFrame | None = None,
                       widest: int = WIDEST) -> DataFrame:
    """(item, rank, other, similarity, quality) — each item's ``k`` best others.

    Others are ranked by similarity descending, then by ``quality`` (item,
    quality; higher first, 0 when missing) when given, then by ``other``
    ascending. A signature with at least ``k + 1`` members fills every
    member's list from its own members (similarity 1 beats any other
    signature), so it looks up its own set only, no smaller subset.
    """
    sigs = materialise(sigs)
    cands = sigs.select("sig", F.col(item).alias("other"))
    if quality is not None:
        cands = cands.join(quality.select(F.col(item).alias("other"), "quality"), "other", "left") \
            .withColumn("quality", F.coalesce("quality", F.lit(0.0)).cast("double"))
    else:
        cands = cands.withColumn("quality", F.lit(0.0))
    per_sig = Window.partitionBy("sig").orderBy(F.col("quality").desc(), F.col("other").asc())
    heads = materialise(cands.withColumn("r", F.row_number().over(per_sig)).where(F.col("r") <= k + 1).drop("r"))
    sizes = sigs.groupBy("sig").agg(F.count(F.lit(1)).alias("members"))
    narrow, wide = F.size("sig") <= widest, F.size("sig") > widest

    per_subset = Window.partitionBy("shared").orderBy(F.col("width").asc(), F.col("quality").desc(), F.col("other").asc())
    lists = (heads.where(narrow).select(F.explode(subsets("sig")).alias("shared"), F.size("sig").alias("width"), "other", "quality")
             .withColumn("r", F.row_number().over(per_subset)).where(F.col("r") <= k + 1).drop("r"))
    looked_up = sizes.where(narrow).select(
        F.col("sig").alias("sig_a"), F.explode(F.when(F.col("members") > k, F.array("sig")).otherwise(subsets("sig"))).alias("shared"))
    # An item found by several subsets counts with the largest: all that the two sets share.
    union = F.size("sig_a") + F.col("width") - F.size("shared")
    scored = (looked_up.join(lists, "shared")
              .select("sig_a", "other", (F.size("shared") / union).cast("double").alias("similarity"), "quality")
              .groupBy("sig_a", "other").agg(F.max("similarity").alias("similarity"), F.first("quality").alias("quality")))
    if not heads.where(wide).isEmpty():
        open_sigs = sizes.where((F.col("members") <= k) | wide).select("sig")
        pairs = signature_pairs(open_sigs.where(wide), sizes.select("sig")).unionByName(
            signature_pairs(open_sigs.where(narrow), sizes.where(wide).select("sig")))
        scored = scored.unionByName(pairs.join(heads.withColumnRenamed("sig", "sig_b"), "sig_b")
                                    .select("sig_a", "other", "similarity", "quality"))
    order = [F.col("similarity").desc(), F.col("quality").desc(), F.col("other").asc()]
    per_a = Window.partitionBy("sig_a").orderBy(*order)
    best = scored.withColumn("r", F.row_number().over(per_a)).where(F.col("r") <= k + 1).drop("r")
    mine = sigs.select(item, F.col("sig").alias("sig_a"))
    offered = mine.join(best, "sig_a").where(F.col("other") != F.col(item))
    per_item = Window.partitionBy(item).orderBy(*order)
    return (offered.withColumn("rank", F.row_number().over(per_item).cast("bigint"))
            .where(F.col("rank") <= k).select(item, "rank", "other", "similarity", "quality"))
