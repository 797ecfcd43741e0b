"""Where one deployment's tables live: the lake, bronze and the curated tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from lectern.schemas import DIM_AUTHOR, DIM_GENRE, FACT, GOLD, SILVER
from lectern.session import new_workspace
from lectern.sources.lake import ensure_database
from lectern.sources.versioned import ROWS_PER_BUCKET, StateLog, VersionedTable


class Warehouse:
    """Tables under one root folder.

    - ``lake``: dated snapshots, ``year=/month=/run_date=`` partitions;
    - bronze and the external snapshot table in the ``<namespace>_raw`` database;
    - silver, gold, the dimensions and the fact under ``curated/``, as tables of
      one ``StateLog``, so that a run changes all of them or none; the quality
      reports beside them.

    ``prior_gold`` seeds gold with an existing table, read in place until the
    first upsert here writes a version of its own.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "lectern",
                 prior_gold: DataFrame | None = None, rows_per_bucket: int = ROWS_PER_BUCKET):
        """``rows_per_bucket``: how many rows of a curated table are rewritten together at least."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.lake = f"{self.root}/lake"
        curated = f"{self.root}/curated"
        self.log = StateLog(spark, f"{curated}/states")

        def table(name: str, schema: StructType, key: str, **options) -> VersionedTable:
            return VersionedTable(spark, f"{curated}/{name}", schema, key, self.log, rows_per_bucket=rows_per_bucket, **options)

        self.silver = table("book_silver_stg", SILVER, "book_id")
        self.gold = table("book_gold", GOLD, "book_id", seed=prior_gold, mark="insertdatetime")
        books = (StructField("books", LongType()),)
        self.dim_author = table("dim_author", DIM_AUTHOR, "author_dim_id", stamp="insertdatetime", extra=books)
        self.dim_genre = table("dim_genre", DIM_GENRE, "genre_dim_id", stamp="insertdatetime", extra=books)
        self.fact = table("fact_book", FACT, "book_id", stamp="insertdatetime")
        self.quality = f"{curated}/quality_report"
        self.quarantine = f"{self.root}/raw/quarantine"
        self.load_log = f"{self.root}/raw/load_log"
        self.recovered_days = f"{self.root}/raw/recovered_days"
        self.raw_db = f"{namespace}_raw"
        self.bronze_table = f"{self.raw_db}.book_bronze_stg"
        self.external_table = f"{self.raw_db}.ext_book_bronze_stg"
        self.bronze_location = f"{self.root}/raw/book_bronze_stg"

    def ensure_raw_database(self) -> None:
        ensure_database(self.spark, self.raw_db, f"{self.root}/raw/_db")

    @classmethod
    def at(cls, spark: SparkSession, root: str, prior_gold: DataFrame | None = None) -> "Warehouse":
        """The warehouse in a folder the caller names; its tables last from session to session."""
        return cls(spark, root, namespace=f"lectern_{hashlib.md5(root.rstrip('/').encode()).hexdigest()[:10]}",
                   prior_gold=prior_gold)

    @classmethod
    def fresh(cls, spark: SparkSession, name: str, prior_gold: DataFrame | None = None) -> "Warehouse":
        """A new, empty warehouse in its own folder under the checkpoint root."""
        return cls(spark, new_workspace(spark, name), namespace=f"lectern_{uuid.uuid4().hex[:10]}",
                   prior_gold=prior_gold)
