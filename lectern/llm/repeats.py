"""Passages that occur more than once in a corpus, found by suffix arrays and removed.

A string of ``length`` bytes is given to the shard of its anchor: the least hash among the
stretches of ``ANCHOR`` bytes in it. Equal strings have equal anchors, so they meet, and the
strings in a row that share an anchor travel as one piece of text. Most anchors occur once and
most pieces that come back are equal as a whole; only pieces that share their anchor with a
different piece, or hold it twice, are sent to the shards, one copy each. There a suffix array tells which of
their strings repeat.

An anchor with very many different pieces, as at the edges of a passage that half the corpus
quotes, is dealt to several shards. Each lists its strings in sorted order of their digests,
and a binary search of every list in all of them finds what repeats across the shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from lectern.llm.frames import stored, temporary_name, with_row_key
from lectern.llm.suffixes import leading_words, repeated_starts

ANCHOR = 32
# No UTF-8 text holds this byte.
BORDER = b"\xff"
# Bytes looked at together; a longer stretch with one anchor is cut there, which costs nothing
# but a comparison.
STRETCH = 1 << 20
PLACE = np.uint64(2 * STRETCH - 1)
SHARD_BYTES = 1 << 21
PIECE = "start int, size int, anchor long, body long, folded boolean"
RUN = "anchor long, body long, first int, last int"


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(27))


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each string of ``length`` bytes, and where in ``data`` it first lies."""
    words = leading_words(data)
    hashes = words[:len(data) - ANCHOR + 1]
    for offset in range(8, ANCHOR, 8):
        hashes = mixed(hashes) + words[offset:offset + len(hashes)]
    hashes = mixed(hashes)
    # Leading bits of the hash, then the position, so that the least value has both.
    least = hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64)
    span, size = length - ANCHOR + 1, 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    at = (np.minimum(least[:len(least) - span + size], least[span - size:]) & PLACE).astype(np.int64)
    return hashes[at], at


def pieces(texts: Iterable[bytes], length: int) -> Iterator[tuple]:
    """Number of the text, first byte, bytes, anchor and digest of each piece, and whether it holds
    its anchor more than once, so that its strings may repeat within it."""
    texts = list(texts)
    ends = np.cumsum([len(t) + 1 for t in texts])
    whole = BORDER.join([*texts, b""])
    for at in range(0, max(0, len(whole) - length + 1), STRETCH):
        part = whole[at:at + STRETCH + length - 1]
        data = np.frombuffer(part, np.uint8)
        found, places = anchors(data, length)
        crossed = np.concatenate([[0], np.cumsum(data == BORDER[0])])
        sound = crossed[length:] == crossed[:-length]
        changes = np.concatenate([[True], (found[1:] != found[:-1]) | (sound[1:] != sound[:-1])])
        first = np.flatnonzero(changes)
        last = np.append(first[1:], len(found))
        keep = sound[first]
        first, last = first[keep], last[keep]
        moved = np.cumsum(np.diff(places, prepend=places[:1]) != 0)
        folded = moved[last - 1] > moved[first]
        rows = np.searchsorted(ends, first + at, "right")
        starts = first + at - np.where(rows > 0, ends[rows - 1], 0)
        for row, start, a, b, anchor, more in zip(rows.tolist(), starts.tolist(), first.tolist(), (last + length - 1).tolist(),
                                                  found[first].view(np.int64).tolist(), folded.tolist()):
            yield row, start, b - a, anchor, xxh64_intdigest(part[a:b]) - (1 << 63), more


def cut(texts: DataFrame, keys: tuple[str, ...], length: int) -> DataFrame:
    """The pieces of all texts, with the row keys of their text."""

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(pieces(batch.column("text").to_pylist(), length))
            rows, *columns = zip(*found) if found else [()] * 6
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([*(batch.column(k).take(pa.array(rows, pa.int32())) for k in keys),
                                              *map(pa.array, columns, types)], [*keys, "start", "size", "anchor", "body", "folded"])

    return texts.mapInArrow(listed, f"{keys[0]} long, {keys[1]} int, {PIECE}")


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Beginnings and ends (exclusive) of the stretches of true values."""
    steps = np.diff(flags.astype(np.int8), prepend=0, append=0)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def shard_repeats(shard: pa.Table, length: int) -> pa.Table:
    """Runs of repeated strings in the pieces of one shard, by the suffix array of all of them.

    Of pieces whose anchor lies in several shards, it also lists every different string once.
    """
    texts = shard["piece"].to_pylist()
    data = np.frombuffer(BORDER.join([*texts, b""]), np.uint8)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
    repeated, first_of_kind = repeated_starts(data, length)
    sound = np.zeros(len(data) + 1, np.int64)
    np.add.at(sound, starts, 1)
    np.add.at(sound, starts + [len(t) - length + 1 for t in texts], -1)
    sound = np.cumsum(sound)[:-1] > 0
    first, last = runs(repeated & sound)
    spread = np.asarray(shard["shards"]) > 1
    listed = np.flatnonzero(first_of_kind & sound) if spread.any() else np.zeros(0, np.int64)
    listed = listed[spread[np.searchsorted(starts, listed, "right") - 1]]
    digests = [xxh3_128_digest(data[i:i + length]) for i in listed]
    at = np.concatenate([first, listed])
    rows = np.searchsorted(starts, at, "right") - 1
    return pa.table({"anchor": shard["anchor"].take(pa.array(rows)), "body": shard["body"].take(pa.array(rows)),
                     "first": pa.array((at - starts[rows]).astype(np.int32)),
                     "last": pa.array((np.concatenate([last, listed + 1]) - starts[rows]).astype(np.int32)),
                     "digest": pa.array([None] * len(first) + digests, pa.binary())})


def shared_by_shards(strings: pa.Table) -> pa.Table:
    """Listed strings that several shards list: a binary search of each in the order of all."""
    digests = np.array(strings["digest"].to_pylist(), dtype="S16")
    ordered = np.sort(digests)
    times = np.searchsorted(ordered, digests, "right") - np.searchsorted(ordered, digests, "left")
    return strings.select(["anchor", "body", "first", "last"]).filter(pa.array(times > 1))


def repeated_runs(texts: DataFrame, keys: tuple[str, ...], kinds: DataFrame, length: int, most_pieces: int) -> DataFrame:
    """Runs of repeated strings in each kind of piece that shares its anchor with another kind, or
    holds it more than once."""
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("pieces"), F.max("folded").alias("folded")).where("pieces > 1 or folded")
    unsettled = stored(kinds.drop("folded").join(several, "anchor").select(
        "anchor", "body", F.ceil(F.col("pieces") / most_pieces).alias("shards"), "at.*"), "unsettled-pieces")
    size = unsettled.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    wanted = unsettled.groupBy(*keys).agg(F.collect_list(F.struct("anchor", "body", "shards", "start", "size")).alias("wanted"))
    piece = F.explode(F.transform("wanted", lambda w: F.struct(
        w["anchor"].alias("anchor"), w["body"].alias("body"), w["shards"].alias("shards"),
        F.substring(F.col("text"), w["start"] + 1, w["size"]).alias("piece"))))
    dealt = texts.join(wanted, list(keys)).select(piece.alias("p")).select(
        "p.*", F.pmod(F.xxhash64("p.anchor"), F.lit(size // SHARD_BYTES + 1)).alias("shard"), F.pmod("p.body", "p.shards").alias("share"))
    found = stored(dealt.groupBy("shard", "share").applyInArrow(lambda t: shard_repeats(t, length), RUN + ", digest binary"), "shard-repeats")
    strings = found.where("digest is not null")
    parts = strings.count() * 16 // SHARD_BYTES + 1
    across = strings.groupBy(F.pmod(F.xxhash64("digest"), F.lit(parts)).alias("part")).applyInArrow(shared_by_shards, RUN)
    return found.where("digest is null").drop("digest").unionByName(across)


def removal(text: Column, spans: Column) -> Column:
    """What stays of a text in bytes without the given spans, and what went."""

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts.to_pylist(), ranges.to_pylist()):
            kept, at, n_spans = [], 0, 0
            end = -1
            for span in sorted((s["first"], s["last"]) for s in own or ()):
                if span[0] > end:
                    kept.append(text[at:span[0]])
                    n_spans += 1
                end = at = max(end, span[1])
            left = b"".join((*kept, text[at:]))
            rows.append((len(text), len(text) - len(left), n_spans, left))
        columns = zip(*rows)
        return pa.StructArray.from_arrays(list(map(pa.array, columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))),
                                          ["n_bytes", "n_removed", "n_spans", "kept"])

    return remove(text, spans)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                    result_col: str = "repeats", most_pieces: int = 20_000) -> DataFrame:
    """``docs`` with ``result_col``: n_bytes, n_removed, n_spans and the bytes ``kept``.

    Removed is every byte covered by a string of ``length`` bytes (at least ``ANCHOR``) that
    starts at another place too, in the same text or any other, every place included. Passages
    don't cross texts. What is kept may start or end within a character. NULL texts count as
    empty and keep nothing; rows that repeat with id and text lose all strings, as do texts that
    another row has. An input column named like the result is replaced.

    An anchor with over ``most_pieces`` different pieces is dealt to several shards.
    """
    keyed, keys = with_row_key(docs.drop(result_col), id_col, text_col)
    texts = keyed.select(*keys, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    spots = cut(texts, keys, length)
    frequent = (spots.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("folded").alias("folded"))
                .where("n > 1 or folded").select("anchor"))
    shared = stored(spots.join(frequent, "anchor", "left_semi"), "shared-pieces")
    kinds = stored(shared.groupBy("anchor", "body").agg(
        F.count(F.lit(1)).alias("n"), F.max("folded").alias("folded"), F.min(F.struct(*keys, "start", "size")).alias("at")), "piece-kinds")
    equal = kinds.where("n > 1").select("anchor", "body", F.lit(0).alias("first"), (F.col("at.size") - length + 1).alias("last"))
    found = equal.unionByName(repeated_runs(texts, keys, kinds, length, most_pieces))
    own_spans = temporary_name("spans")
    spans = shared.join(found, ["anchor", "body"]).groupBy(*keys).agg(F.collect_list(F.struct(
        (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + length - 1).alias("last"))).alias(own_spans))
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return keyed.join(spans, list(keys), "left").withColumn(result_col, removal(text, F.col(own_spans))).drop(*keys, own_spans)
