"""Mix document sources to target weights, as exact quotas of word blocks per output shard.

Each source's documents are laid end to end and cut into blocks of equally many words. A
source whose target is ``t`` words gives whole passes over its blocks and then a permuted
part of one more, trimmed so that exactly ``t`` words are taken. A splitting tree deals the
blocks to the output shards: every node divides its quotas between its two halves by a
multivariate hypergeometric draw, so each shard is a fair sample of the mix and all quotas
add up exactly. Shards own disjoint ranges of each source's permuted blocks, and documents
are shuffled within their shard.

The tree first deals to groups of sources, about as many as each group has members, and then
inside each group in a task of its own, so that any number of sources can be mixed. Sizes, targets
and quotas are columns of a table of sources, which the documents are joined to. Documents keep to
narrow rows until the texts are attached.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.llm.frames import stored, temporary_name, with_row_key

ROW_BITS = 33  # of the ids Spark gives rows in order; the bits above number the partition
DRAWS = "array<struct<pass:int,shard:int,place:long,first_word:long,words:long>>"


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; NULL text has none."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len((t or b"").split()) for t in texts.cast(pa.binary()).to_pylist()], type=pa.int64())

    return count(text)


def fill_level(sources: DataFrame, total: float, most: float) -> float:
    """The share per unit of weight at which sources (``words``, ``weight``) together get ``total``.

    No share exceeds ``most`` times the source's words; what is cut off goes to the others by
    weight until none is above. Infinite if all sources get their most.
    """
    full = F.lit(most) * F.col("words") <= F.col("level") * F.col("weight")
    level = 0.0
    while True:
        cut, weight = sources.withColumn("level", F.lit(level)).agg(
            F.sum(F.when(full, F.lit(most) * F.col("words"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            return math.inf
        raised = (total - (cut or 0.0)) / weight
        if raised <= level:
            return level
        level = raised


def split_quotas(quotas: np.ndarray, shards: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` (one for each column) to shards of the given sizes (one for each row), by
    recursive halving. Both add up to the same number."""
    if len(shards) == 1:
        return quotas[None, :]
    half = len(shards) // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(shards[:half].sum()), method="marginals")
    return np.vstack([split_quotas(drawn, shards[:half], rng), split_quotas(quotas - drawn, shards[half:], rng)])


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudo-random permutation of 0..size-1 for each key, evaluated at ``index``.

    A four-round Feistel network over the next even number of bits; values outside the
    range are passed through it again until they fall inside.
    """
    half = ((np.frexp(np.maximum(size - 1, 1).astype(float))[1] + 1) // 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & low[todo]
        for turn in range(4):
            mixed = (right + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def pass_key(place: np.ndarray, turn: np.ndarray, seed: int) -> np.ndarray:
    """The permutation key of a pass over the source at ``place``."""
    return (place * 1_000_003 + turn * 7919 + seed).astype(np.uint64)


def block_quota(place: np.ndarray, words: np.ndarray, take: np.ndarray, block: int, seed: int) -> np.ndarray:
    """How many blocks each source must begin to give ``take`` words."""
    blocks = -(-words // block)
    full, rest = np.divmod(take, np.maximum(words, 1))
    last = permuted(np.maximum(blocks - 1, 0), np.maximum(blocks, 1), pass_key(place, full, seed))
    # Blocks of the last pass that are begun; one more if the short block is among them.
    begun = -(-rest // block)
    early = begun > last
    begun = np.where(early, np.maximum(last + 1, -(-(rest + blocks * block - words) // block)), begun)
    return full * blocks + begun


def draw_parts(start: np.ndarray, size: np.ndarray, place: np.ndarray, words: np.ndarray, take: np.ndarray,
               shard_ends: np.ndarray, block: int, seed: int) -> tuple[np.ndarray, dict]:
    """The parts taken of documents lying at ``start`` in their source, which the other arrays
    describe: the document's index for each part, and the part's fields."""
    first, last = start // block, (start + np.maximum(size, 1) - 1) // block
    per_pass = np.where(size > 0, last - first + 1, 0)
    parts = per_pass * -(-take // np.maximum(words, 1))
    doc = np.repeat(np.arange(len(size)), parts)
    nth = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
    turn, at, total = nth // per_pass[doc], first[doc] + nth % per_pass[doc], words[doc]
    blocks, key = -(-total // block), pass_key(place[doc], turn, seed)
    order = permuted(at, blocks, key)
    # The source's last block may be short; blocks placed after it start that much earlier.
    short = blocks * block - total
    begins = turn * total + order * block - np.where(order > permuted(blocks - 1, blocks, key), short, 0)
    taken = np.clip(take[doc] - begins, 0, np.minimum(block, total - at * block))
    low = np.maximum(start[doc], at * block)
    high = np.minimum(start[doc] + size[doc], at * block + taken)
    kept = high > low
    drawn = turn * blocks + order
    shard = np.array([np.searchsorted(shard_ends[d], n, "right") for d, n in zip(doc[kept], drawn[kept])], np.int64)
    mixed = permuted(drawn[kept], np.full(kept.sum(), 1 << 62), key[kept])
    return doc[kept], {"pass": turn[kept].astype(np.int32), "shard": shard.astype(np.int32), "place": mixed,
                       "first_word": (low - start[doc])[kept], "words": (high - low)[kept]}


def ranked_sources(docs: DataFrame, weigh: Callable[[int], float], source_col: str, size_col: str) -> DataFrame:
    """(source, words, rows, place, weight) of each source; places go by code point, NULL last, and
    ``weigh`` gives the weight at each."""

    @F.arrow_udf("double")
    def weight(places: pa.Array) -> pa.Array:
        return pa.array([float(weigh(place)) for place in places.to_pylist()], pa.float64())

    totals = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.coalesce(F.sum(size_col), F.lit(0)).cast("long").alias("words"), F.count(F.lit(1)).alias("rows"))
    by_name = F.col("source").asc_nulls_last()
    listed = stored(totals.repartitionByRange(by_name).sortWithinPartitions(by_name)
                    .withColumn("row", F.monotonically_increasing_id()), "sources")
    part, earlier, offsets = F.shiftright("row", ROW_BITS), 0, {}
    for number, rows in sorted(listed.groupBy(part).count().collect()):  # one row per partition
        offsets[number] = earlier - (number << ROW_BITS)
        earlier += rows
    offset = F.create_map(*[F.lit(n).cast("long") for pair in offsets.items() for n in pair]) if offsets else None
    place = F.col("row") + offset[part] if offsets else F.col("row")
    return listed.withColumn("place", place).withColumn("weight", weight("place")).drop("row")


def plan_sources(docs: DataFrame, weigh: Callable[[int], float], share: float, most: float, source_col: str,
                 size_col: str, shards: int, block: int, seed: int) -> tuple[DataFrame, int, int]:
    """Each source's words, target, words to take and the number of its blocks up to the end of each
    shard; with the words in a block and the number of documents."""
    ranked = ranked_sources(docs, weigh, source_col, size_col)
    count, words, rows = (n or 0 for n in ranked.agg(F.count(F.lit(1)), F.sum("words"), F.sum("rows")).first())
    level = fill_level(ranked, share * words, most)
    block = max(block, int(share * words) // 500_000_000)  # the draws need fewer than 1e9 blocks
    groups = math.isqrt(count) + 1

    @F.arrow_udf("long")
    def quota(place: pa.Array, words: pa.Array, take: pa.Array) -> pa.Array:
        return pa.array(block_quota(*(a.to_numpy(zero_copy_only=False) for a in (place, words, take)), block, seed))

    target = F.least(F.lit(most) * F.col("words"), F.lit(level) * F.col("weight"))
    planned = (ranked.withColumn("target", target).withColumn("take", F.rint("target").cast("long"))
               .withColumn("quota", quota("place", "words", "take")).withColumn("group", F.col("place") % groups))
    sums = np.zeros(groups, np.int64)
    for group, total in planned.groupBy("group").agg(F.sum("quota")).collect():  # the root of the number of sources
        sums[group] = total
    even = np.diff([int(sums.sum()) * i // shards for i in range(shards + 1)])
    dealt = split_quotas(sums, even, np.random.default_rng(seed))

    def deal(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("place")
        group = int(own["group"].iloc[0])
        parts = split_quotas(own["quota"].to_numpy(), dealt[:, group], np.random.default_rng([seed, group]))
        return own[["source", "words", "target", "take", "place"]].assign(shard_ends=list(np.cumsum(parts, axis=0).T))

    source_type = docs.schema[source_col].dataType.simpleString()
    ends = planned.groupBy("group").applyInPandas(
        deal, f"source {source_type}, words long, target double, take long, place long, shard_ends array<long>")
    return stored(ends, "source-shards"), block, rows


def mix_sources(docs: DataFrame, weigh: Callable[[int], float], share: float = 1.5, most: float = 2.0,
                source_col: str = "source", size_col: str = "size", key_cols: tuple[str, ...] = ("doc_id",),
                shards: int = 64, block: int = 1024, seed: int = 11) -> DataFrame:
    """``docs`` (narrow rows with a size in words) with ``source_size``, ``target`` and ``draws``:
    which words of each document the mix takes, in which pass and shard, and at which place.

    All sources together give ``share`` times their words; a source gives at most ``most`` times
    its own. The result depends only on the rows. Repeated rows are separate documents; rows with
    no words get no draws.
    """
    sources, block, count = plan_sources(docs, weigh, share, most, source_col, size_col, shards, block, seed)
    # A document's place in its source: sums over buckets, then inside the bucket, so that
    # neither step needs a whole source in one task.
    buckets = math.isqrt(count) + 1
    rows = docs.withColumn("__bucket", F.pmod(F.xxhash64(*key_cols, size_col), F.lit(buckets)))
    sums = rows.groupBy(source_col, "__bucket").agg(F.sum(size_col).alias("__sum"))
    earlier = Window.partitionBy(source_col).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col(source_col).alias("__source"), F.col("__bucket").alias("__at"),
                       F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    within = (Window.partitionBy(source_col, "__bucket").orderBy(*key_cols, size_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("__within", F.coalesce(F.sum(size_col).over(within), F.lit(0)))
    placed = rows.join(sums, rows[source_col].eqNullSafe(sums["__source"]) & (rows["__bucket"] == sums["__at"]))
    own = sources.select(F.struct("*").alias("__own"))
    placed = placed.join(own, placed[source_col].eqNullSafe(own["__own.source"]))

    @F.arrow_udf(DRAWS)
    def draw(start: pa.Array, size: pa.Array, place: pa.Array, words: pa.Array, take: pa.Array, ends: pa.Array) -> pa.Array:
        numbers = [a.to_numpy(zero_copy_only=False) for a in (start, size, place, words, take)]
        doc, parts = draw_parts(*numbers, ends.flatten().to_numpy().reshape(-1, shards), block, seed)
        upto = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(size)))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(upto), pa.StructArray.from_arrays([pa.array(v) for v in parts.values()], list(parts)))

    draws = draw(F.col("__before") + F.col("__within"), F.col(size_col),
                 *[F.col(f"__own.{name}") for name in ("place", "words", "take", "shard_ends")])
    return placed.select(*docs.columns, F.col("__own.words").alias("source_size"), "__own.target", draws.alias("draws"))


def word_range(text: bytes, first: int, words: int) -> bytes:
    """The text from its ``first`` word on, up to the end of the last of ``words`` words."""
    found = [m.span() for m in re.finditer(rb"[^ \t-\r]+", text)][first:first + words]
    return text[found[0][0]:found[-1][1]] if found else b""


def mixed_documents(docs: DataFrame, weigh: Callable[[int], float], share: float = 1.5, most: float = 2.0,
                    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                    shards: int = 64, block: int = 1024, seed: int = 11) -> DataFrame:
    """The texts of the mix, with the columns of ``docs``, shuffled within ``shards`` partitions.

    A document appears once for each pass that takes any of it, and lies in the shard of its
    first part. A document taken only in part keeps those words. Documents without words are
    left out. NULL sources form one source; rows equal in id, source and text are interchangeable.
    """
    size, own = temporary_name("size"), temporary_name("parts")
    keyed, (key, other) = with_row_key(docs, id_col, source_col, text_col)
    sized = stored(keyed.select(key, other, source_col, count_words(F.col(text_col)).alias(size)), "document-sizes")
    drawn = mix_sources(sized, weigh, share, most, source_col, size, (key, other), shards, block, seed)
    parts = drawn.select(key, other, size, F.explode(F.expr(
        "transform(array_distinct(transform(draws, d -> d.pass)), p -> filter(draws, d -> d.pass = p))")).alias(own))
    texts = keyed.dropDuplicates([key, other])

    @F.arrow_udf("string")
    def taken(text: pa.Array, size: pa.Array, parts: pa.Array) -> pa.Array:
        out = []
        for t, n, own in zip(text.to_pylist(), size.to_pylist(), parts.to_pylist()):
            if sum(p["words"] for p in own) < n:
                ranges = sorted((p["first_word"], p["words"]) for p in own)
                t = b"\n".join(word_range(t.encode(), a, w) for a, w in ranges).decode()
            out.append(t)
        return pa.array(out, pa.string())

    mixed = texts.join(parts, [key, other]).withColumn(text_col, taken(text_col, size, own))
    return (mixed.repartition(shards, F.col(own)[0]["shard"]).sortWithinPartitions(F.col(own)[0]["place"])
            .select(docs.columns))
