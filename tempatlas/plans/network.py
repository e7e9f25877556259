"""Jobs on the reporting network: sessions of regular reporting and the number of active stations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tempatlas.operators import network
from tempatlas.operators.locate import located_query
from tempatlas.plans import inputs
from tempatlas.session import work_folder


def reporting_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station key's stretches of regular reporting, to tell a closed station from one with gaps."""
    return network.reporting_sessions(inputs.readings(spark, tables_dir))


def store_station_summaries(readings: DataFrame, path: str) -> None:
    """Add the monthly summaries of some readings to the store at ``path``.

    A month's stored summaries are merged when they are read, and a key counts
    once however often it was added. New lines are therefore added alone, and
    adding the same lines again (a retried job) changes no count.
    """
    network.monthly_key_sketches(readings).write.mode("append").parquet(path)


def active_stations(spark: SparkSession, path: str, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """How many stations reported in a range of months, from the stored summaries alone."""
    return network.distinct_keys_between(spark.read.parquet(path), first_month, last_month)


def trailing_active_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size of the reporting network: stations with a reading in the twelve months up to each month.

    The lines are read once, to store a summary per month in a new folder; all
    counts come from there.
    """
    path = work_folder(spark, "station_summaries")
    store_station_summaries(inputs.readings(spark, tables_dir), path)
    return network.trailing_distinct_keys(spark.read.parquet(path))


REPORTING_SESSIONS_SQL = located_query("""
SELECT stn, wban, min(date) AS start_date, max(date) AS end_date, count(DISTINCT date) AS day_count, count(*) AS reading_count
FROM (SELECT *, sum(CASE WHEN date - before <= 30 THEN 0 ELSE 1 END) OVER (PARTITION BY stn, wban ORDER BY date) AS session
      FROM (SELECT stn, wban, date, lag(date) OVER (PARTITION BY stn, wban ORDER BY date) AS before FROM valid_readings))
GROUP BY stn, wban, session""")

# The exact counts; the job's estimates lie within a few hundredths of them.
TRAILING_ACTIVE_STATIONS_SQL = located_query("""
SELECT CAST(m.month AS DATE) AS month, CAST(count(DISTINCT (r.stn, r.wban)) FILTER (WHERE r.stn IS NOT NULL) AS DOUBLE) AS distinct_keys
FROM (SELECT unnest(generate_series(date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH)) AS month
      FROM valid_readings) m
LEFT JOIN valid_readings r ON r.date >= m.month - INTERVAL 11 MONTH AND r.date < m.month + INTERVAL 1 MONTH
GROUP BY m.month""")
