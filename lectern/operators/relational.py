"""Keyed survivors, incremental loads and merges.

Survivor selection is written as a grouped ``min``/``max`` over a struct of the
ordering columns rather than as a ``row_number`` window: the aggregate combines
map-side, so a key that holds a large share of the rows is reduced on every
mapper before the shuffle instead of being sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A merge source or a keyed table holds one key more than once."""


def _nulls_last(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.struct(col.isNull(), col)


def survivor_struct(order_by: Sequence[str | Column], payload: Sequence[str],
                    nulls_last: bool = True) -> Column:
    """A struct that sorts like ``order_by`` (ascending) and carries ``payload``."""
    keys = [_nulls_last(c) if nulls_last else (F.col(c) if isinstance(c, str) else c)
            for c in order_by]
    return F.struct(
        F.struct(*keys).alias("order"),
        F.struct(*[F.col(c) for c in payload]).alias("row"),
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                    count_as: str | None = None, last: bool = False) -> DataFrame:
    """One whole row per key: the first by ``order_by``, NULLs last, or with ``last`` the last one,
    where a value beats NULL too.

    Ties between identical rows are harmless because they are interchangeable.
    ``count_as`` adds the number of rows in each group.
    """
    payload = [c for c in df.columns if c not in keys]
    if last:
        present = [F.struct(c.isNotNull(), c) for c in (F.col(c) if isinstance(c, str) else c for c in order_by)]
        pick = F.max(survivor_struct(present, payload, nulls_last=False))
    else:
        pick = F.min(survivor_struct(order_by, payload))
    aggs = [pick.alias("_survivor")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys] + [F.col(f"_survivor.row.{c}").alias(c) for c in payload]
    if count_as:
        out.append(F.col(count_as))
    return grouped.select(*out).select(*df.columns, *([count_as] if count_as else []))


def high_water_mark(df: DataFrame, col: str) -> DataFrame:
    """One row holding the greatest value of ``col`` (NULL when empty)."""
    return df.agg(F.max(col).alias("mark"))


def mark_value(df: DataFrame, col: str):
    """The high-water mark as a Python value: one scalar, read from the aggregate."""
    return high_water_mark(df, col).first()["mark"]


def load_passes(run_ts, mark) -> bool:
    """Whether a load stamped ``run_ts`` may apply rows onto a target whose mark is ``mark``.

    An empty target (NULL mark) accepts everything; otherwise the stamp must be
    at least the mark.
    """
    return mark is None or run_ts >= mark


def incremental_filter(src: DataFrame, target: DataFrame, col: str, run_ts) -> DataFrame:
    """Source rows a load stamped ``run_ts`` may apply onto ``target``.

    All of them when the target is empty or ``run_ts`` is at least the
    target's greatest ``col``; none otherwise. The mark is one aggregate read
    once, so the decision becomes a constant in the plan.
    """
    if load_passes(run_ts, mark_value(target, col)):
        return src
    return src.limit(0)


def unmatched_rows(src: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not in the target; NULL keys never match."""
    return src.join(target.select(*keys).distinct(), list(keys), "left_anti")


def merge_insert_only(target: DataFrame, src: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target plus every source row whose key matches no target row.

    Nothing is updated or deleted; repeated source rows are all inserted.
    """
    return target.unionByName(unmatched_rows(src, target, keys))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (non-NULL) that occur in more than one row."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def require_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise ``DuplicateKeyError`` when a key occurs twice in ``df``."""
    clash = duplicate_keys(df, keys).limit(1).collect()
    if clash:
        raise DuplicateKeyError(f"{what}: key {tuple(clash[0][k] for k in keys)} occurs "
                                f"{clash[0]['n_records']} times")


def upsert(target: DataFrame, src: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched target rows are replaced whole, new rows inserted, the rest kept.

    The caller checks that ``src`` holds each key once.
    """
    kept = target.join(src.select(*keys), list(keys), "left_anti")
    return kept.unionByName(src)
