"""Small helpers the text operators share."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.session import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps re-read the files instead of repeating the work, also after an executor
    is lost.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def temporary_name(stem: str) -> str:
    """A column name that no input column has."""
    return f"__{stem}_{uuid.uuid4().hex[:8]}"


def drawn(id_col: str, share: float) -> Column:
    """Whether a row belongs to a repeatable sample of about ``share`` of the ids, by a hash of the id."""
    return F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000)


def labelled_rows(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                  max_rows: int | None = None) -> DataFrame:
    """(id, text, label) of documents with a label; with ``max_rows``, about so many at most.

    When more rows are labelled, a hash of the id decides which are used, so the choice is
    repeatable and the rest of the texts are dropped while scanning.
    """
    named = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where("id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label")))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if max_rows is None:
        return texts.join(named, "id")
    chosen = drawn("id", min(1.0, max_rows / max(1, named.count())))
    return texts.where(chosen).join(named.where(chosen), "id")


def with_row_key(docs: DataFrame, *columns: str) -> tuple[DataFrame, tuple[str, str]]:
    """``docs`` with two hash columns (96 bits, never NULL) that identify rows by ``columns``."""
    names = temporary_name("key"), temporary_name("check")
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in columns]
    return docs.withColumns({names[0]: F.xxhash64(*parts), names[1]: F.hash(*reversed(parts))}), names


def with_range_bucket(df: DataFrame, column: str, name: str, buckets: int) -> DataFrame:
    """``df`` with the number of the value range each row falls into: up to ``buckets`` ranges of
    about equally many rows, in ascending order, NULL in the first.

    The borders are estimated from the column alone, so costly columns aren't computed for it.
    """
    borders = np.unique(df.approxQuantile(column, [i / buckets for i in range(1, buckets)], 0.2 / buckets))

    @F.arrow_udf("int")
    def place(values: pa.Array) -> pa.Array:
        known = values.to_numpy(zero_copy_only=False).astype(float)
        return pa.array(np.where(np.isnan(known), 0, np.searchsorted(borders, known, "right")).astype(np.int32))

    return df.withColumn(name, place(column) if len(borders) else F.lit(0))
