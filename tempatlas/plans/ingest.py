"""Ingestion jobs: raw lines in, typed tables and quarantines out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tempatlas.operators.readings import READING_COLUMNS, ingest_layout, parse_reading_lines
from tempatlas.operators.stations import (
    POSITIONLESS,
    kept_stations,
    parse_station_lines,
    positionless_stations,
    station_quarantine,
)
from tempatlas.operators.validation import audit_inputs, invalid_lines
from tempatlas.operators.locate import located_query
from tempatlas.plans import inputs
from tempatlas.session import work_folder
from tempatlas.sources.tables import read_reading_lines, read_station_lines


def ingest_stations(spark: SparkSession, station_lines: DataFrame, output_dir: str) -> dict:
    """Write the typed station table and the quarantine; count the dropped lines.

    Returns the written table (read back) and the line counts per outcome.
    """
    parsed = parse_station_lines(station_lines)
    kept_stations(parsed).write.mode("overwrite").parquet(f"{output_dir}/stations")
    station_quarantine(parsed).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    status_counts = parsed.groupBy("status").count()
    status_counts.write.mode("overwrite").json(f"{output_dir}/line_counts")
    counts = {r["status"]: r["count"] for r in spark.read.json(f"{output_dir}/line_counts").collect()}
    return {"table": spark.read.parquet(f"{output_dir}/stations"),
            "kept": counts.get("kept", 0), "dropped": counts.get(POSITIONLESS, 0),
            "quarantined": sum(v for k, v in counts.items() if k not in ("kept", POSITIONLESS))}


def ingest_readings(spark: SparkSession, reading_lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the typed reading table partitioned by year, and the quarantine, in one pass.

    Every parsed line is written once under ``lines/``, partitioned by
    ``outcome`` and ``year`` (see :func:`ingest_layout`). Returns the typed
    table, read back with its columns in table order.
    """
    # No repartition by year: a year is far too large for one task. Each task
    # writes the years it holds; input files map to years, so few files result.
    ingest_layout(parse_reading_lines(reading_lines)).write.mode("overwrite").partitionBy(
        "outcome", "year").parquet(f"{output_dir}/lines")
    return read_typed_readings(spark, output_dir)


def read_typed_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed reading table under ``output_dir`` (``outcome=valid`` partitions only)."""
    lines = spark.read.parquet(f"{output_dir}/lines")
    return lines.where(F.col("outcome") == "valid").select(*READING_COLUMNS)


def read_reading_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The quarantined reading lines under ``output_dir``."""
    lines = spark.read.parquet(f"{output_dir}/lines")
    return lines.where(F.col("outcome") == "quarantine").select("line_id", "file_name", "line", "reason")


def ingest_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed station table and quarantine written to a new folder; returns the table."""
    return ingest_stations(spark, read_station_lines(spark, tables_dir),
                           work_folder(spark, "ingest_stations"))["table"]


def ingest_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reading table and quarantine written to a new folder; returns the table."""
    return ingest_readings(spark, read_reading_lines(spark, tables_dir),
                           work_folder(spark, "ingest_readings"))


def validate_input_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed line of the catalogue and the reading files, with its first broken rule."""
    return invalid_lines(inputs.parsed_stations(spark, tables_dir),
                         inputs.parsed_readings(spark, tables_dir))


def positionless_station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-field catalogue lines dropped for an empty latitude or longitude, and which one is
    empty.
    """
    return positionless_stations(inputs.parsed_stations(spark, tables_dir))


def audit_input_files(spark: SparkSession, tables_dir: str, first_year: int = 1975,
                      last_year: int = 2015) -> DataFrame:
    """Which expected files exist and how many lines each holds, before any processing."""
    return audit_inputs(spark, read_station_lines(spark, tables_dir),
                        read_reading_lines(spark, tables_dir).select("file_name"),
                        first_year, last_year)



# DuckDB statements of the same results, over views named after the raw tables.
INGEST_STATIONS_SQL = located_query("SELECT line_id, stn, wban, latitude, longitude FROM kept_stations")

INGEST_READINGS_SQL = located_query("""
SELECT line_id, year, stn, wban, date, temperature_f, temperature_c, received_at FROM valid_readings""")

VALIDATE_INPUT_LINES_SQL = located_query("""
SELECT 'station_lines' AS source, line_id, CAST(NULL AS VARCHAR) AS file_name, status AS reason
FROM parsed_stations WHERE status NOT IN ('kept', 'positionless')
UNION ALL
SELECT 'reading_lines', line_id, file_name, reason FROM parsed_readings WHERE reason IS NOT NULL""")

POSITIONLESS_STATIONS_SQL = located_query("""
SELECT line_id, stn, wban,
       CASE WHEN lat_text = '' AND lon_text = '' THEN 'both' WHEN lat_text = '' THEN 'latitude'
            ELSE 'longitude' END AS missing
FROM parsed_stations WHERE status = 'positionless'""")

AUDIT_INPUTS_SQL = """
WITH expected AS (
  SELECT 'stations.csv' AS file UNION ALL SELECT printf('%d.csv', y) FROM range(1975, 2016) t(y)),
present AS (
  SELECT file_name AS file, count(*) AS n FROM reading_lines GROUP BY file_name
  UNION ALL SELECT 'stations.csv', count(*) FROM station_lines HAVING count(*) > 0)
SELECT coalesce(e.file, p.file) AS file, e.file IS NOT NULL AS expected,
       coalesce(p.n, 0) > 0 AS found, coalesce(p.n, 0) AS line_count
FROM expected e FULL OUTER JOIN present p ON e.file = p.file"""
