"""Listing records extracted from a stream of stored pages into the snapshot lake.

Pages of one run date may arrive over many batches, and a book page may come
before or after the listing that links to it. Every batch parses its pages
once (index links, listing links, book fields) and stores the parsed pieces
under its batch id, so a replayed batch overwrites its own pieces instead of
adding them twice. The run dates the batch touched are then reassembled from
all pieces seen so far and rewritten in the lake; links whose book page has
not arrived are held back until the run date is complete: with
``complete_after_days`` set, a run date counts as complete once pages of a
run date that many days later have arrived; in any case ``finalize`` (run
when the stream has caught up) writes every run date in full, giving a
never-fetched page its sentinel record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lectern.operators.extract import (
    assemble_records, parse_book_pages, parse_index_pages, parse_listing_pages,
)
from lectern.schemas import CRAWL_PAGES
from lectern.session import materialise
from lectern.sources import lake, storage

PIECES = ("index", "listings", "books")


class PageExtractStream:
    def __init__(self, spark: SparkSession, root: str, lake_path: str,
                 complete_after_days: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lake_path = lake_path
        self.complete_after_days = complete_after_days

    def _piece_path(self, kind: str) -> str:
        return f"{self.root}/parsed/{kind}"

    def _piece_schema(self, kind: str) -> T.StructType:
        """Declared schema of a stored piece: what its parser yields, plus the batch id."""
        empty = self.spark.createDataFrame([], CRAWL_PAGES)
        parsed = {"index": parse_index_pages, "listings": parse_listing_pages, "books": parse_book_pages}[kind]
        return parsed(empty).schema.add("batch_id", T.LongType())

    def _read_piece(self, kind: str) -> DataFrame | None:
        path = self._piece_path(kind)
        if not storage.exists(self.spark, path):
            return None
        return self.spark.read.schema(self._piece_schema(kind)).parquet(path)

    def _pieces(self, days: DataFrame | None = None) -> list[DataFrame]:
        out = []
        for kind in PIECES:
            df = self._read_piece(kind)
            df = df.drop("batch_id") if df is not None else None
            if df is not None and days is not None:
                df = df.join(days, "run_date", "left_semi")
            out.append(df)
        return out

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        parsed = {"index": parse_index_pages(batch), "listings": parse_listing_pages(batch),
                  "books": parse_book_pages(batch)}
        for kind, df in parsed.items():
            (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.partitionBy("batch_id")
             .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self._piece_path(kind)))

    def _write_days(self, days: DataFrame, hold_unresolved: bool) -> None:
        index, listings, books = self._pieces(days)
        if index is None or listings is None:
            return
        if books is None:
            books = parse_book_pages(self.spark.createDataFrame([], CRAWL_PAGES))
        records = assemble_records(index, listings, books, hold_unresolved=hold_unresolved)
        lake.write_snapshot(records, self.lake_path)

    def _latest_day(self, before_batch: int | None = None) -> dt.date | None:
        """Greatest run date among the stored pieces (of batches before ``before_batch``)."""
        latest = None
        for kind in PIECES:
            df = self._read_piece(kind)
            if df is None:
                continue
            if before_batch is not None:
                df = df.where(F.col("batch_id") < before_batch)
            day = df.agg(F.max("run_date").alias("d")).first()["d"]
            latest = day if latest is None or (day is not None and day > latest) else latest
        return latest

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._store(batch, batch_id)
        touched = materialise(batch.select("run_date").distinct())
        if self.complete_after_days is None:
            self._write_days(touched, hold_unresolved=True)
            return
        lag = dt.timedelta(days=self.complete_after_days)
        now, before = self._latest_day(), self._latest_day(before_batch=batch_id)
        if now is None:
            return
        cutoff = now - lag
        self._write_days(touched.where(F.col("run_date") > F.lit(cutoff)), hold_unresolved=True)
        newly = F.col("run_date") <= F.lit(cutoff)
        if before is not None:
            newly = newly & (F.col("run_date") > F.lit(before - lag))
        complete = touched.where(F.col("run_date") <= F.lit(cutoff))
        index = self._pieces()[0]
        if index is not None:
            complete = complete.unionByName(index.select("run_date").distinct().where(newly)).distinct()
        self._write_days(complete, hold_unresolved=False)

    def finalize(self) -> None:
        """Write every run date in full; links without a page get sentinel records."""
        index, _, _ = self._pieces()
        if index is not None:
            self._write_days(index.select("run_date").distinct(), hold_unresolved=False)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.apply)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()
