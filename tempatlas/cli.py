"""Command-line entry point for the annual report.

Submit this file with ``spark-submit``, or run it in a Python environment with
PySpark::

    python -m tempatlas.cli --input /data/tables --output /data/out/report \\
        --first-year 1975 --last-year 2015

``--layout tables`` (the default) reads the raw-line Parquet tables in the
input folder; ``--layout files`` reads ``stations.csv`` and ``<year>.csv``
files. The session comes from the launcher (``getOrCreate``), so master,
memory and ``spark.checkpoint.dir`` are set where the job is submitted. The
exit status is 0 when the report was written, 2 when validation failed and
nothing was written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tempatlas.plans.report import (
    FIRST_YEAR,
    LAST_YEAR,
    InvalidInputError,
    annual_report_from_folder,
    run_annual_report,
)


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tempatlas", description="Write the annual temperature report.")
    parser.add_argument("--input", required=True, help="folder holding the line tables or the CSV files")
    parser.add_argument("--output", required=True, help="report folder, replaced on success")
    parser.add_argument("--first-year", type=int, default=FIRST_YEAR)
    parser.add_argument("--last-year", type=int, default=LAST_YEAR)
    parser.add_argument("--layout", choices=("tables", "files"), default="tables")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("tempatlas-annual-report").getOrCreate()
    run = run_annual_report if args.layout == "tables" else annual_report_from_folder
    try:
        report = run(spark, args.input, args.output, args.first_year, args.last_year)
    except InvalidInputError as err:
        print(f"invalid input, nothing written: {err}", file=sys.stderr)
        return 2
    print(f"wrote {report.count()} rows to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
