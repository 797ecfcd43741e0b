"""Run one job from the command line (or through spark-submit).

    python -m lectern daily_refresh /data/catalogue --run-date 2025-03-09 --out /data/reports/top_shelf
    spark-submit --py-files lectern.zip lectern/__main__.py top_books /data/catalogue --show 20

The job reads ``<data_dir>/<table>.parquet``; its result is written as
Parquet to ``--out`` (which must not exist yet) or shown on the console.
"""

from __future__ import annotations

import argparse
import inspect

from lectern.jobs import cleaning, crawl, discovery, history, models, pipeline, reports, storage, streams
from lectern.plans.warehouse import Warehouse
from lectern.session import build_session
from lectern.sources.tables import gold_books

JOB_MODULES = (cleaning, crawl, discovery, history, models, pipeline, reports, storage, streams)


def available_jobs() -> dict:
    """Public functions of the job modules taking (spark, data_dir, ...) and returning a DataFrame."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and \
                    signature.return_annotation in ("DataFrame", "DataFrame | None"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="lectern", description="Run one catalogue job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--run-date", help="run date (YYYY-MM-DD) for jobs that take one")
    parser.add_argument("--warehouse", help="folder that keeps the job's tables from run to run")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    fn = jobs[args.job]
    kwargs = {}
    if args.run_date and "run_date" in inspect.signature(fn).parameters:
        kwargs["run_date"] = args.run_date
    if args.warehouse:
        if "warehouse" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} keeps no tables")
        # The series builds gold from nothing; other jobs start from the stored gold.
        prior = None if args.job == "successive_daily_loads" else gold_books(spark, args.data_dir)
        kwargs["warehouse"] = Warehouse.at(spark, args.warehouse, prior_gold=prior)
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
