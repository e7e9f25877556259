"""Data-quality jobs over the catalogue and the reading files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempatlas.operators import quality
from tempatlas.operators.readings import parse_reading_lines
from tempatlas.operators.locate import located_query
from tempatlas.plans import inputs
from tempatlas.sources.tables import read_reading_lines, read_station_lines


def station_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue keys listed with two or more rounded positions."""
    return quality.station_key_conflicts(inputs.stations(spark, tables_dir))


def repeated_station_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue line texts that occur more than once, with their first and last line ids."""
    return quality.repeated_station_lines(read_station_lines(spark, tables_dir))


def pooled_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded positions shared by two or more station keys, whose readings the report pools."""
    return quality.pooled_locations(inputs.stations(spark, tables_dir))


def unmatched_reading_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading keys that match no kept catalogue line, with volume and date span."""
    return quality.unmatched_reading_keys(inputs.readings(spark, tables_dir),
                                          inputs.stations(spark, tables_dir))


def stations_without_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positioned catalogue keys that never report a valid reading."""
    return quality.stations_without_readings(inputs.stations(spark, tables_dir),
                                             inputs.readings(spark, tables_dir))


def repeated_reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading lines repeated verbatim within a file, as re-sent batches leave them."""
    return quality.repeated_reading_lines(read_reading_lines(spark, tables_dir))


def placeholder_temperature_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and key, how many readings carry the 9999.9 °F placeholder."""
    return quality.placeholder_temperature_counts(inputs.readings(spark, tables_dir))


def station_activity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reading date, line count and distinct days per reporting key."""
    return quality.station_activity_periods(inputs.readings(spark, tables_dir))


def station_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the calendar year's days on which each key reported."""
    return quality.station_year_coverage(inputs.readings(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, how many valid lines arrived, how many more than 30 days after their date, and
    the longest delay.
    """
    parsed = parse_reading_lines(read_reading_lines(spark, tables_dir))
    return quality.late_arrival_profile(parsed.where(parsed.reason.isNull()))


def multi_report_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that report several times on one day: the number of such days, the busiest day, the
    year's lines.
    """
    return quality.multi_report_days(inputs.readings(spark, tables_dir))


def longest_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's longest run of days without a reading between its first and last reading."""
    return quality.longest_reporting_gaps(inputs.readings(spark, tables_dir))


def reading_key_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue keys that unmatched reading keys probably meant (equal up to case, outer
    spaces, leading zeros).
    """
    return quality.reading_key_near_misses(inputs.readings(spark, tables_dir),
                                           inputs.stations(spark, tables_dir))


def approx_heavy_station_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys supplying at least one percent of all valid lines, with their line counts."""
    return quality.heavy_station_keys(inputs.readings(spark, tables_dir))


def approx_distinct_stations_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct keys reporting valid readings each year (HyperLogLog++)."""
    return quality.approx_distinct_keys_per_year(inputs.readings(spark, tables_dir))


# DuckDB statements of the same reports, over views named after the raw tables.
STATION_KEY_CONFLICTS_SQL = located_query("""
SELECT stn, wban, count(DISTINCT (latitude, longitude)) AS position_count, count(*) AS line_count
FROM kept_stations GROUP BY stn, wban HAVING count(DISTINCT (latitude, longitude)) >= 2""")

REPEATED_STATION_LINES_SQL = """
SELECT line, count(*) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM station_lines GROUP BY line HAVING count(*) >= 2"""

POOLED_LOCATIONS_SQL = located_query("""
SELECT latitude, longitude, count(DISTINCT (stn, wban)) AS station_count, count(*) AS line_count
FROM kept_stations GROUP BY latitude, longitude HAVING count(DISTINCT (stn, wban)) >= 2""")

UNMATCHED_READING_KEYS_SQL = located_query("""
SELECT stn, wban, count(*) AS reading_count, min(date) AS first_date, max(date) AS last_date
FROM valid_readings r
WHERE NOT EXISTS (SELECT 1 FROM kept_stations s WHERE s.stn = r.stn AND s.wban = r.wban)
GROUP BY stn, wban""")

STATIONS_WITHOUT_READINGS_SQL = located_query("""
SELECT stn, wban, count(*) AS line_count FROM kept_stations s
WHERE NOT EXISTS (SELECT 1 FROM valid_readings r WHERE s.stn = r.stn AND s.wban = r.wban)
GROUP BY stn, wban""")

REPEATED_READING_LINES_SQL = """
SELECT file_name, line, count(*) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM reading_lines GROUP BY file_name, line HAVING count(*) >= 2"""

PLACEHOLDER_TEMPERATURE_COUNTS_SQL = located_query("""
SELECT year, stn, wban, count(*) FILTER (WHERE temperature_f = 9999.9) AS placeholder_count,
       count(*) AS reading_count
FROM valid_readings GROUP BY year, stn, wban HAVING count(*) FILTER (WHERE temperature_f = 9999.9) > 0""")

STATION_ACTIVITY_PERIODS_SQL = located_query("""
SELECT stn, wban, min(date) AS first_date, max(date) AS last_date, count(*) AS reading_count,
       count(DISTINCT date) AS day_count
FROM valid_readings GROUP BY stn, wban""")

STATION_YEAR_COVERAGE_SQL = located_query("""
SELECT stn, wban, CAST(year(date) AS INTEGER) AS year, count(DISTINCT date) AS days_observed,
       CAST(dayofyear(make_date(year(date), 12, 31)) AS INTEGER) AS days_in_year,
       count(DISTINCT date) / dayofyear(make_date(year(date), 12, 31)) AS coverage
FROM valid_readings GROUP BY stn, wban, year(date)""")

LATE_ARRIVAL_PROFILE_SQL = located_query("""
SELECT file_name, count(*) AS valid_lines, count(received_at) AS timed_lines,
       count(*) FILTER (WHERE delay > 30 * 86400000000) AS late_lines,
       CAST(floor(max(delay) / 86400000000) AS BIGINT) AS max_delay_days
FROM (SELECT file_name, received_at,
             epoch_us(received_at) - (CAST(date - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000 AS delay
      FROM valid_readings)
GROUP BY file_name""")

MULTI_REPORT_DAYS_SQL = located_query("""
SELECT stn, wban, CAST(year(date) AS INTEGER) AS year, count(*) FILTER (WHERE n >= 2) AS multi_days,
       max(n) AS max_per_day, sum(n) AS reading_count
FROM (SELECT stn, wban, date, count(*) AS n FROM valid_readings GROUP BY ALL)
GROUP BY stn, wban, year(date) HAVING count(*) FILTER (WHERE n >= 2) > 0""")

LONGEST_REPORTING_GAPS_SQL = located_query("""
SELECT stn, wban, arg_min(gs, (-days, gs)) AS gap_start, arg_min(ge, (-days, gs)) AS gap_end,
       max(days) AS gap_days, count(*) AS gap_count
FROM (SELECT stn, wban, prev + 1 AS gs, date - 1 AS ge, CAST(date - prev - 1 AS BIGINT) AS days
      FROM (SELECT stn, wban, date, lag(date) OVER (PARTITION BY stn, wban ORDER BY date) AS prev
            FROM (SELECT DISTINCT stn, wban, date FROM valid_readings))
      WHERE date - prev > 1)
GROUP BY stn, wban""")



def _normal_key_sql(col: str) -> str:
    text = f"upper(trim({col}, ' '))"
    return f"CASE WHEN regexp_full_match({text}, '0+') THEN '0' ELSE regexp_replace({text}, '^0+', '') END"


READING_KEY_NEAR_MISSES_SQL = located_query(f"""
SELECT u.stn, u.wban, c.stn AS catalogue_stn, c.wban AS catalogue_wban, u.reading_count
FROM (SELECT stn, wban, count(*) AS reading_count FROM valid_readings r
      WHERE NOT EXISTS (SELECT 1 FROM kept_stations s WHERE s.stn = r.stn AND s.wban = r.wban)
      GROUP BY stn, wban) u
JOIN (SELECT DISTINCT stn, wban FROM kept_stations) c
  ON {_normal_key_sql('u.stn')} = {_normal_key_sql('c.stn')}
 AND {_normal_key_sql('u.wban')} = {_normal_key_sql('c.wban')}
WHERE u.stn <> c.stn OR u.wban <> c.wban""")
