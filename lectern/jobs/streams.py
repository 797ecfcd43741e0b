"""Streaming jobs: run each stream over the stored table until it has caught up,
then return its output table.

The stored table is read as a file stream in batches of up to ``BATCH_BYTES`` of files: every
batch updates the stored result, which costs about the same however few rows it brings, so the
number of batches must follow the data and not the number of files. Checkpoints and outputs live in a fresh folder under the
session's checkpoint root unless ``root`` is given, and rerunning with the same
``root`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectern.schemas import CRAWL_PAGES, SNAPSHOT
from lectern.session import limit_batches, limit_scans, new_workspace
from lectern.sources import lake, storage
from lectern.sources.tables import gold_books
from lectern.sources.versioned import VersionedTable
from lectern.streaming.gold import gold_of, start_gold_upsert
from lectern.streaming.pages import PageExtractStream
from lectern.streaming.quality import DAILY_QUALITY, start_daily_quality


# Size of the files that make up one batch; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """``<folder>/<name>.parquet`` as a file stream: a folder of parts is streamed
    batch by batch; a single file is picked out of its folder by name."""
    limit_scans(spark)
    limit_batches(spark)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def streaming_daily_quality(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-day extraction quality counts, kept by a stream over the snapshot rows."""
    root = root or new_workspace(spark, "stream-daily-quality")
    output = VersionedTable(spark, f"{root}/daily_quality", DAILY_QUALITY)
    stream = table_stream(spark, data_dir, "book_snapshots", SNAPSHOT)
    start_daily_quality(spark, stream, output, f"{root}/checkpoint").awaitTermination()
    return output.read()


def streaming_snapshot_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Gold kept current by a stream over the snapshot rows, starting from the stored gold."""
    root = root or new_workspace(spark, "stream-gold")
    stream = table_stream(spark, data_dir, "book_snapshots", SNAPSHOT)
    query, table = start_gold_upsert(spark, stream, f"{root}/gold_state", gold_books(spark, data_dir),
                                     f"{root}/checkpoint")
    query.awaitTermination()
    return gold_of(table)


def streaming_page_extract(spark: SparkSession, data_dir: str, root: str | None = None,
                           complete_after_days: int | None = None) -> DataFrame:
    """Listing records extracted by a stream over the stored pages, landed in the lake."""
    root = root or new_workspace(spark, "stream-pages")
    extractor = PageExtractStream(spark, root, f"{root}/lake", complete_after_days)
    stream = table_stream(spark, data_dir, "crawl_pages", CRAWL_PAGES)
    extractor.start(stream, f"{root}/checkpoint").awaitTermination()
    extractor.finalize()
    return lake.read_lake(spark, f"{root}/lake").select(
        "Title", "Author", "Genre", "NumberOfPages", "PublishDate", "RatingCount", "AverageRating",
        "ReviewCount", "ISBN", "URL", "run_date")
