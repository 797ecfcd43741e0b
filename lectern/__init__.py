"""lectern: a Spark-native book-catalogue pipeline.

Stored crawl pages are parsed into raw listing records, landed as dated Parquet
snapshots and refined through bronze, silver and gold tables into a star schema
(author, genre and calendar dimensions around a book fact), with key tests and
ranking reports. Every step is a DataFrame transformation, so Catalyst plans it
and Spark distributes it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
