"""Parsed inputs shared by the jobs.

Everything here is lazy: a job composes these DataFrames and Catalyst prunes the
columns and pushes the file-name filters down to the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempatlas.operators.locate import locate_readings, locate_totals
from tempatlas.operators.readings import parse_reading_lines, valid_readings
from tempatlas.operators.stations import kept_stations, parse_station_lines
from tempatlas.sources.tables import read_reading_lines, read_station_lines


def parsed_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue line with its status (kept, positionless, short, bad_coordinate)."""
    return parse_station_lines(read_station_lines(spark, tables_dir))


def parsed_readings(spark: SparkSession, tables_dir: str, file_names=None) -> DataFrame:
    """Every reading line with its typed values and reason (null when valid)."""
    return parse_reading_lines(read_reading_lines(spark, tables_dir, file_names))


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept catalogue lines (typed), invalid and positionless lines skipped."""
    return kept_stations(parsed_stations(spark, tables_dir))


def readings(spark: SparkSession, tables_dir: str, file_names=None) -> DataFrame:
    """Valid reading lines of every file (or the given files), invalid lines skipped."""
    return valid_readings(parsed_readings(spark, tables_dir, file_names))


def located(spark: SparkSession, tables_dir: str, reading_filter=None) -> DataFrame:
    """Located readings of every file, invalid lines skipped.

    ``reading_filter`` is applied to the valid readings before the join.
    """
    rd = readings(spark, tables_dir)
    if reading_filter is not None:
        rd = rd.where(reading_filter)
    return locate_readings(rd, stations(spark, tables_dir))


def located_totals(spark: SparkSession, tables_dir: str, period: str) -> DataFrame:
    """Located sums and counts per station key and ``day``, ``month`` or ``year``, over every file."""
    return locate_totals(readings(spark, tables_dir), stations(spark, tables_dir), period)
