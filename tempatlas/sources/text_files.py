"""Readers for the original file layout: a folder holding ``stations.csv`` and
one ``<year>.csv`` per year.

The files are not quoted CSV: no quoting, escaping, trimming or header skip, and
empty fields are meaningful. They are therefore read as plain text, one row per
line (blank lines included), and parsed by the same expressions as the Parquet
tables. ``line_id`` ascends in file order within each file, with gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tempatlas.sources.tables import STATION_FILE, year_file_names


def scan_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every line of the given text files: ``line_id``, ``file_name``, ``line``.

    A file may also be a folder of part files; its lines carry the folder's name.
    """
    return spark.read.text(paths).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_extract("_metadata.file_path", r"([^/]+\.csv)(?:/[^/]*)?$", 1).alias("file_name"),
        F.col("value").alias("line"),
    )


def station_lines_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of ``stations.csv`` in the original layout."""
    return scan_lines(spark, [f"{folder.rstrip('/')}/{STATION_FILE}"]).select("line_id", "line")


def reading_lines_from_folder(spark: SparkSession, folder: str,
                              first_year: int, last_year: int) -> DataFrame:
    """Lines of ``<year>.csv`` for an inclusive range, in the reading-table shape.

    A missing file raises Spark's PATH_NOT_FOUND error before anything runs.
    """
    paths = [f"{folder.rstrip('/')}/{name}" for name in year_file_names(first_year, last_year)]
    return scan_lines(spark, paths).select(
        "line_id", "file_name", F.lit(None).cast("timestamp").alias("received_at"), "line")
