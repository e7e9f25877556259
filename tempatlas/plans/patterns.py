"""Jobs that fit models to the positions' series: extremes, daily estimates, twins and global patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tempatlas.operators import extremes, patterns, smoothing, twins
from tempatlas.operators.aggregates import anomalies_of_monthly_means, daily_location_means, without_placeholders
from tempatlas.operators.locate import locate_readings, locate_totals, located_query
from tempatlas.operators.series import cycle_coefficients
from tempatlas.operators.spatial import in_range
from tempatlas.plans import inputs
from tempatlas.plans.climate import DEPARTURES_SQL, monthly_means_without_placeholders
from tempatlas.session import materialize

FIRST_YEAR, LAST_YEAR = 1975, 2015


def hot_day_return_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How hot the hottest reading of a year gets once in 10 and once in 50 years, per position."""
    rd = without_placeholders(inputs.readings(spark, tables_dir)).where(F.year("date").between(FIRST_YEAR, LAST_YEAR))
    highest = rd.groupBy("stn", "wban", F.trunc("date", "year").alias("date")).agg(F.max("temperature_c").alias("temperature_c"))
    return extremes.hot_day_return_levels(extremes.annual_maxima(locate_readings(highest, inputs.stations(spark, tables_dir))))


def smoothed_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position's temperature on every day of its record, with an error that widens in gaps."""
    rd = without_placeholders(inputs.readings(spark, tables_dir))
    daily = materialize(daily_location_means(locate_totals(rd, inputs.stations(spark, tables_dir), "day")))
    return smoothing.smoothed_daily_series(daily, materialize(cycle_coefficients(daily)))


def climate_twins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each position the five others whose climate through the year is most like its own."""
    monthly = monthly_means_without_placeholders(spark, tables_dir).where(in_range())
    return twins.climate_twins(twins.climate_profiles(monthly))


def monthly_anomaly_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three leading patterns in which the world's monthly anomalies vary together."""
    monthly = monthly_means_without_placeholders(spark, tables_dir).where(in_range())
    return patterns.anomaly_patterns(anomalies_of_monthly_means(monthly), FIRST_YEAR, LAST_YEAR)


# All true twins by brute force; the job finds at least nine in ten of them.
CLIMATE_TWINS_SQL = located_query("""
SELECT latitude, longitude, twin_latitude, twin_longitude, difference
FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY round(difference, 9), twin_latitude, twin_longitude) AS place
      FROM (SELECT a.latitude, a.longitude, b.latitude AS twin_latitude, b.longitude AS twin_longitude,
                   sqrt(avg(pow(a.normal - b.normal, 2))) AS difference
            FROM profiles a JOIN profiles b ON a.month = b.month AND (a.latitude <> b.latitude OR a.longitude <> b.longitude)
            GROUP BY a.latitude, a.longitude, b.latitude, b.longitude))
WHERE place <= 5""", after=DEPARTURES_SQL.strip() + """,
normals AS (
  SELECT latitude, longitude, month, avg(mm) AS normal FROM monthly
  WHERE year BETWEEN 1981 AND 2010 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY ALL HAVING count(*) >= 20),
profiles AS (SELECT *, count(*) OVER (PARTITION BY latitude, longitude) AS months FROM normals QUALIFY months = 12)""")
