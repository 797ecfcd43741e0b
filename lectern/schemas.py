"""Declared schemas at every table boundary.

Column order follows each model's SELECT list; every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATING_TYPE = T.DecimalType(38, 9)

# The ten raw strings the extractor emits, in bronze table order.
BRONZE_COLUMNS = [
    "Title", "Author", "Genre", "NumberOfPages", "PublishDate",
    "RatingCount", "AverageRating", "ReviewCount", "ISBN", "URL",
]

BRONZE = T.StructType([T.StructField(c, T.StringType()) for c in BRONZE_COLUMNS])

# A stored snapshot row: the bronze strings plus the load day and fetch time.
SNAPSHOT = T.StructType([
    T.StructField("URL", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    *[T.StructField(c, T.StringType()) for c in BRONZE_COLUMNS if c != "URL"],
])

# Lake layout of a snapshot: bronze strings and the page's fetch time,
# partitioned by year/month/run_date.
LAKE = T.StructType([
    *BRONZE.fields,
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("run_date", T.DateType()),
])

SILVER = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("publishdate", T.DateType()),
    T.StructField("numberofpages", T.LongType()),
    T.StructField("ratingcount", T.LongType()),
    T.StructField("averagerating", RATING_TYPE),
    T.StructField("reviewcount", T.LongType()),
    T.StructField("bookurl", T.StringType()),
])

GOLD = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("numberofpages", T.LongType()),
    T.StructField("publishdate", T.DateType()),
    T.StructField("ratingcount", T.LongType()),
    T.StructField("averagerating", RATING_TYPE),
    T.StructField("reviewcount", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("bookurl", T.StringType()),
    T.StructField("insertdatetime", T.TimestampNTZType()),
])

DIM_AUTHOR = T.StructType([
    T.StructField("author_dim_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("insertdatetime", T.TimestampNTZType()),
])

DIM_GENRE = T.StructType([
    T.StructField("genre_dim_id", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("insertdatetime", T.TimestampNTZType()),
])

FACT = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author_dim_id", T.StringType()),
    T.StructField("genre_dim_id", T.StringType()),
    T.StructField("publishdate", T.DateType()),
    T.StructField("numberofpages", T.LongType()),
    T.StructField("ratingcount", T.LongType()),
    T.StructField("averagerating", RATING_TYPE),
    T.StructField("reviewcount", T.LongType()),
    T.StructField("topshelf", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("bookurl", T.StringType()),
    T.StructField("insertdatetime", T.TimestampNTZType()),
])

CRAWL_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

LOAD_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("task", T.StringType()),
    T.StructField("try_number", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("rows_written", T.LongType()),
])

QUALITY_REPORT = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("test", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])

# Input tables by name, read with these schemas instead of inferring them.
INPUT_TABLES = {
    "book_snapshots": SNAPSHOT,
    "gold_books": GOLD,
    "crawl_pages": CRAWL_PAGES,
    "load_runs": LOAD_RUNS,
}
