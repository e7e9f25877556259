"""Listing invalid input lines and auditing which input files are present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tempatlas.operators.stations import station_quarantine
from tempatlas.operators.readings import reading_quarantine
from tempatlas.sources.tables import STATION_FILE, year_file_names


def invalid_lines(parsed_stations: DataFrame, parsed_readings: DataFrame) -> DataFrame:
    """Every invalid line of both inputs: ``source, line_id, file_name, reason``."""
    st = station_quarantine(parsed_stations).select(
        F.lit("station_lines").alias("source"), "line_id",
        F.lit(None).cast("string").alias("file_name"), "reason")
    rd = reading_quarantine(parsed_readings).select(
        F.lit("reading_lines").alias("source"), "line_id", "file_name", "reason")
    return st.unionByName(rd)


def audit_inputs(spark: SparkSession, station_lines: DataFrame, reading_lines: DataFrame,
                 first_year: int, last_year: int) -> DataFrame:
    """Per expected or present file: whether it is expected, found, and its line count.

    Counting needs only the ``file_name`` column, so the scan reads one
    dictionary-encoded column and nothing else.
    """
    expected = spark.createDataFrame(
        [(name,) for name in [STATION_FILE, *year_file_names(first_year, last_year)]], "file string"
    ).withColumn("expected", F.lit(True))
    present = reading_lines.groupBy(F.col("file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("line_count")).unionByName(
        station_lines.agg(F.count(F.lit(1)).alias("line_count")).select(
            F.lit(STATION_FILE).alias("file"), "line_count").where(F.col("line_count") > 0))
    joined = expected.join(present, "file", "full_outer")
    return joined.select(
        "file",
        F.coalesce(F.col("expected"), F.lit(False)).alias("expected"),
        F.coalesce(F.col("line_count") > 0, F.lit(False)).alias("found"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"))
