"""Readers for the raw-line tables stored as Parquet.

Each input keeps its raw lines as text, one row per line:

* ``station_lines``: ``line_id``, ``line`` (the station catalogue file);
* ``reading_lines``: ``line_id``, ``file_name``, ``received_at``, ``line``
  (the yearly reading files);
* ``station_revisions``: ``revision_id``, ``received_at``, ``action``, ``line``
  (the catalogue change feed).

Readers select only the columns the jobs use, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

STATION_LINES = "station_lines"
READING_LINES = "reading_lines"
STATION_REVISIONS = "station_revisions"
STATION_FILE = "stations.csv"


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet path of a line table inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster's cores when the scan has fewer splits.

    A Parquet file is split at row-group boundaries, so a file written as one
    row group is read by one task, and the CPU-heavy line parsing after it
    would run on one core. Large inputs have far more splits than cores and
    pass through untouched (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines: ``line_id, line``."""
    return spark.read.parquet(table_path(tables_dir, STATION_LINES)).select("line_id", "line")


def read_reading_lines(spark: SparkSession, tables_dir: str,
                       file_names: Iterable[str] | None = None) -> DataFrame:
    """Reading lines, optionally only those of the given files (pushed to the scan)."""
    df = spark.read.parquet(table_path(tables_dir, READING_LINES)).select(
        "line_id", "file_name", "received_at", "line")
    if file_names is not None:
        df = df.where(F.col("file_name").isin(list(file_names)))
    return spread_over_cores(df)


def read_station_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revision feed rows: ``revision_id, received_at, action, line``."""
    return spark.read.parquet(table_path(tables_dir, STATION_REVISIONS)).select(
        "revision_id", "received_at", "action", "line")


def year_file_names(first_year: int, last_year: int) -> list[str]:
    """The reading files of an inclusive year range: ``<year>.csv``."""
    return [f"{year}.csv" for year in range(first_year, last_year + 1)]
