"""Run one query, or one job over text files, from the command line.

    spark-submit --py-files spendtrail.zip spendtrail/__main__.py cumulative_spend /data/tables /out/running_spend
    python -m spendtrail sort_city_counts /data/tables /out/cities
    python -m spendtrail --text purchase_report_job /data/landing /out/report

The query name is a function of ``spendtrail.plans.purchases``, ``.lines`` or
``.profiles``; the data folder holds the tables as ``<name>.parquet``, and the result
is written as Parquet. With ``--text`` the name is one of ``TEXT_JOBS``, the data folder
holds text files at any depth, and the job writes its own tables below the output folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from spendtrail.plans import jobs, lines, profiles, purchases
from spendtrail.sources.lines import read_text_lines

QUERY_MODULES = (purchases, lines, profiles)
# Jobs that take the files that are new since their last run with the same output folder.
CONTINUED_JOBS = ("purchase_text_ingest", "landing_spend_job")
# Jobs over the lines of text files.
TEXT_JOBS = (
    *CONTINUED_JOBS,
    "cumulative_spend_job",
    "cumulative_spend_bitmap_job",
    "purchase_report_job",
    "customer_value_job",
    "landing_file_audit_job",
    "profile_ingest",
    "city_distribution_job",
)


def find_query(name: str):
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def run_text_job(spark: SparkSession, name: str, text_dir: str, out_dir: str) -> DataFrame:
    """Run a job over a folder of text files; returns its main result, read back."""
    if name not in TEXT_JOBS:
        raise SystemExit(f"unknown text job {name!r}; choose from {', '.join(TEXT_JOBS)}")
    if name in CONTINUED_JOBS:
        return getattr(jobs, name)(spark, text_dir, out_dir).result
    return getattr(jobs, name)(read_text_lines(spark, text_dir), out_dir).result


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spendtrail", description="Run one spendtrail query.")
    parser.add_argument("query", help="query name, e.g. cumulative_spend")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet, or text files")
    parser.add_argument("out_dir", help="where to write the result (must not exist)")
    parser.add_argument("--text", action="store_true", help="run a job over a folder of text files")
    parser.add_argument("--show", type=int, default=0, help="also print this many result rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"spendtrail-{args.query}").getOrCreate()
    if args.text:
        result = run_text_job(spark, args.query, args.data_dir, args.out_dir)
    else:
        find_query(args.query)(spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)
        result = spark.read.parquet(args.out_dir)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
