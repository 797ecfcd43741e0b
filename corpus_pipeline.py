"""From raw documents to training tokens, one stage after the other.

Low-quality documents go, near-duplicates are reduced to one document, credentials are
masked, sources are mixed to their target weights, and the texts are encoded. Each stage is
written as Parquet and read again before the next, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import jobs, mixing, quality, secrets, simhash
from lectern.llm.frames import stored, temporary_name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from ``labels``, rejects."""
    model = quality.learn_quality(docs, jobs.table(spark, sf_dir, "labels"))
    score = temporary_name("score")
    return quality.score_quality(docs, model, score_col=score).where(F.col(score) >= 0.3).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.distinct_documents(docs, shingle=4, max_bits=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays, with ``n_chars`` counted anew
    where its text changed."""
    masked = temporary_name("masked")
    return (docs.withColumn(masked, secrets.masked_text(F.col("text")))
            .withColumn("n_chars", F.when(F.col(masked) != F.col("text"), F.length(masked)).otherwise(F.col("n_chars")))
            .withColumn("text", F.col(masked)).select(docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights: documents of wanted sources repeat, others
    are taken in part."""
    return mixing.mixed_documents(docs, jobs.source_weight).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text, with the text they decode to."""
    return jobs.with_pieces(spark, docs).select("doc_id", "source", "ids", "n_ids", "decoded")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
