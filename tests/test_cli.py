"""The command line runs a job and writes its result."""

from __future__ import annotations

import tempfile

import pytest

from lectern.__main__ import available_jobs, main


def test_every_registered_kind_of_job_is_available():
    jobs = available_jobs()
    assert {"daily_refresh", "top_books", "streaming_daily_quality", "dim_date"} <= set(jobs)
    assert "land_history" not in jobs


def test_job_writes_its_result(spark, small_dir):
    out = tempfile.mkdtemp(prefix="lectern-cli-") + "/result"
    main(["best_in_genre", small_dir, "--out", out])
    assert spark.read.parquet(out).columns == ["genre", "rank", "book_id", "title", "author",
                                               "averagerating", "reviewcount", "bookurl"]


def test_job_refuses_an_existing_output(spark, small_dir):
    from pyspark.errors import AnalysisException
    out = tempfile.mkdtemp(prefix="lectern-cli-") + "/result"
    main(["top_books", small_dir, "--out", out])
    before = spark.read.parquet(out).count()
    with pytest.raises(AnalysisException):
        main(["best_in_genre", small_dir, "--out", out])
    assert spark.read.parquet(out).count() == before
