"""Stored annual-means tables: partition refresh and incremental merge.

Both keep results in Parquet folders under a caller-chosen path, with no
external table format: a refresh replaces whole ``year=YYYY`` partitions; a
merge writes a new version of a small aggregate table and records which
arrival batches it already holds, so re-applying a batch changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tempatlas.functions.parsing import report_round, utc_date
from tempatlas.operators.locate import locate_readings, located_query, report_round_sql
from tempatlas.plans import inputs
from tempatlas.plans.report import FIRST_YEAR, LAST_YEAR, REPORT_COLUMNS, annual_report
from tempatlas.session import work_folder
from tempatlas.sources.tables import read_reading_lines, read_station_lines, year_file_names

POSITION = ["latitude", "longitude"]
TABLE_KEY = ["year", *POSITION]
ARCHIVE_BATCH = "archive"


def refresh_annual_means_table(spark: SparkSession, tables_dir: str, table_path: str,
                               first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Replace the ``year=`` partitions of ``first_year..last_year`` in the stored table.

    Inputs are validated (and the report computed) before anything is
    written. Years in range with rows are replaced by a dynamic partition
    overwrite of the table folder; years in range left without rows are
    emptied. Years outside the range are not touched. Returns the table's
    rows for the range.
    """
    names = year_file_names(first_year, last_year)
    report = annual_report(spark, read_station_lines(spark, tables_dir),
                           read_reading_lines(spark, tables_dir, names), None, first_year, last_year)
    rows = report.select("temperatura_promedio", "latitud", "longitud", "year")
    present = {r["year"] for r in report.select("year").distinct().collect()}
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").parquet(table_path))
    empty = [year for year in range(first_year, last_year + 1) if year not in present]
    if empty:
        clear_year_partitions(spark, table_path, empty)
    stored = spark.read.parquet(table_path)
    return stored.where(F.col("year").between(first_year, last_year)).select(
        F.col("year").cast("int").alias("year"), *REPORT_COLUMNS[1:])


def clear_year_partitions(spark: SparkSession, table_path: str, years: list[int]) -> None:
    """Empty the given ``year=`` partitions of the stored table.

    A writer cannot replace a partition with nothing, so the table is
    registered for the session as an external table and each partition is
    overwritten with an empty result; the registration is dropped afterwards
    (the files stay).
    """
    name = f"annual_means_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE TABLE {name} (temperatura_promedio DOUBLE, latitud DOUBLE, longitud DOUBLE, year INT) "
        f"USING parquet PARTITIONED BY (year) LOCATION '{table_path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        for year in years:
            spark.sql(
                f"INSERT OVERWRITE TABLE {name} PARTITION (year = {int(year)}) "
                "SELECT CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def annual_means_table_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh of a stored annual-means table for 1975-2015 in a new folder; returns its rows."""
    return refresh_annual_means_table(spark, tables_dir, work_folder(spark, "annual_means_table"))


def arrival_batch(received_at) -> F.Column:
    """First day of the UTC arrival month; null for lines loaded from the archive."""
    return F.trunc(utc_date(received_at), "month")


def annual_batch_deltas(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per arrival batch, year and position: sum and count of located readings.

    The readings are summed up per station key before they are located.
    """
    totals = readings.groupBy("stn", "wban", arrival_batch(F.col("received_at")).alias("batch"),
                              F.year("date").cast("int").alias("year")).agg(
        F.sum("temperature_c").alias("temperature_sum"), F.count(F.lit(1)).alias("reading_count"))
    return locate_readings(totals, stations).groupBy("batch", "year", *POSITION).agg(
        F.sum("temperature_sum").alias("temperature_sum"), F.sum("reading_count").alias("reading_count"))


def _batch_key(batch_col) -> F.Column:
    return F.coalesce(F.date_format(batch_col, "yyyy-MM-dd"), F.lit(ARCHIVE_BATCH))


def _latest_version(spark: SparkSession, table_path: str) -> int | None:
    try:
        log = spark.read.parquet(f"{table_path}/_versions")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    row = log.agg(F.max("version").alias("v")).first()
    return None if row["v"] is None else int(row["v"])


def read_merged_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest version of a merged annual table, or None when nothing was merged yet."""
    version = _latest_version(spark, table_path)
    if version is None:
        return None
    return spark.read.parquet(f"{table_path}/v{version}/rows")


def merge_annual_batches(spark: SparkSession, table_path: str, deltas: DataFrame) -> DataFrame:
    """Merge batches of readings into the stored table, keyed by year and position.

    ``deltas`` holds, for each batch it names, the sums and counts of all its
    readings so far (see ``annual_batch_deltas``). The table keeps what every
    batch has contributed in a part of its own, and merging a batch rewrites
    that part alone. Merging it unchanged therefore leaves the table as it is,
    a month merged while its lines still arrive is completed by a later merge,
    and a merge that was cut off is finished by running it again. The rows are
    then written as a new version, whose number is appended to the version log.
    Without any readings the table is empty.
    """
    version = _latest_version(spark, table_path)
    parts = deltas.select(_batch_key(F.col("batch")).alias("batch_key"), "batch", *TABLE_KEY, "temperature_sum", "reading_count")
    parts.repartition("batch_key").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch_key").parquet(f"{table_path}/parts")
    folder = f"{table_path}/v{0 if version is None else version + 1}"
    rows = spark.read.schema(parts.schema).parquet(f"{table_path}/parts").groupBy(*TABLE_KEY).agg(
        F.sum("temperature_sum").alias("temperature_sum"), F.sum("reading_count").alias("reading_count"),
        F.max("batch").alias("last_batch"))
    rows = rows.select(*TABLE_KEY, "temperature_sum", "reading_count",
                       report_round(F.col("temperature_sum") / F.col("reading_count")).alias("avg_temperature"), "last_batch")
    rows.write.parquet(f"{folder}/rows")
    spark.createDataFrame([(0 if version is None else version + 1,)], "version int").write.mode("append").parquet(
        f"{table_path}/_versions")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def incremental_annual_merge(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Merge every arrival batch of located readings into the stored annual table.

    The readings are reduced once. The archive (lines without an arrival time)
    and each month are then merged in one go, every one into its own part.
    """
    deltas = annual_batch_deltas(inputs.readings(spark, tables_dir), inputs.stations(spark, tables_dir))
    return merge_annual_batches(spark, table_path, deltas)


def incremental_annual_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly arrival batches merged into a new stored table; returns the final table."""
    return incremental_annual_merge(spark, tables_dir, work_folder(spark, "annual_merge"))


# DuckDB statement of the merged table after every batch, over views named
# after the raw tables.
INCREMENTAL_ANNUAL_MERGE_SQL = located_query(f"""
SELECT CAST(year(date) AS INTEGER) AS year, latitude, longitude, sum(temperature_c) AS temperature_sum,
       count(*) AS reading_count, {report_round_sql('avg(temperature_c)')} AS avg_temperature,
       CAST(max(date_trunc('month', received_at)) AS DATE) AS last_batch
FROM located GROUP BY ALL""")
