"""Parsing and checking the yearly reading lines.

A reading line is ``stn,wban,month,day,temperature`` in °F, then optional extra
fields. Its year is the year in its file's name. A line is valid when it has at
least five fields, month and day (optional sign, ASCII digits) form a real date
in that year, and the temperature with surrounding spaces removed is a finite
decimal number. No value means "missing": the placeholder 9999.9 °F is a
reading like any other.

Invalid lines carry the first rule they break: ``short``, ``bad_date`` or
``bad_temperature``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tempatlas.functions.parsing import (
    calendar_date,
    fahrenheit_to_celsius,
    field,
    split_fields,
    temperature_value,
    year_of_file,
)

READING_COLUMNS = ["line_id", "year", "stn", "wban", "date", "temperature_f",
                   "temperature_c", "received_at"]


def parse_reading_lines(reading_lines: DataFrame) -> DataFrame:
    """Typed columns of every reading line plus ``reason`` (null for a valid line).

    Columns: ``line_id, file_name, line, received_at, year, stn, wban, date,
    temperature_f, temperature_c, reason``. For invalid lines the typed columns
    may be null.

    The split and the typed values are produced by one-row generators. A
    generator is a barrier for predicate pushdown, so a later filter on
    ``reason`` is evaluated on the computed columns instead of being rewritten
    into the scan with the whole parse inlined (and repeated) in its condition.
    """
    passthrough = ["line_id", "file_name", "line", "received_at"]
    split = reading_lines.select(
        *passthrough, F.explode(F.array(split_fields(F.col("line")))).alias("fields"))
    fields = F.col("fields")
    year = year_of_file(F.col("file_name"))
    typed = split.select(*passthrough, "fields", F.inline(F.array(F.struct(
        year.alias("year"),
        F.size(fields).alias("n_fields"),
        calendar_date(year, field(fields, 2), field(fields, 3)).alias("date"),
        temperature_value(field(fields, 4)).alias("temperature_f"),
    ))))
    reason = (
        F.when(F.col("n_fields") < 5, F.lit("short"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("temperature_f").isNull(), F.lit("bad_temperature"))
    )
    return typed.select(
        *passthrough,
        "year",
        field(fields, 0).alias("stn"),
        field(fields, 1).alias("wban"),
        "date",
        "temperature_f",
        fahrenheit_to_celsius(F.col("temperature_f")).alias("temperature_c"),
        reason.alias("reason"),
    )


def valid_readings(parsed: DataFrame) -> DataFrame:
    """The typed reading table, one row per valid line, repeated lines kept."""
    return parsed.where(F.col("reason").isNull()).select(*READING_COLUMNS)


def ingest_layout(parsed: DataFrame) -> DataFrame:
    """Every parsed line in one table, ready to be written partitioned by ``outcome`` and ``year``.

    ``outcome`` is ``valid`` or ``quarantine``; valid rows carry the typed
    columns with their raw text left empty, quarantined rows keep their line,
    file name and reason. Writing this once yields both the typed table and
    the quarantine from a single pass over the lines.
    """
    invalid = F.col("reason").isNotNull()
    return parsed.select(
        *[c for c in READING_COLUMNS if c != "year"],
        F.when(invalid, F.col("file_name")).alias("file_name"),
        F.when(invalid, F.col("line")).alias("line"),
        "reason",
        F.when(invalid, F.lit("quarantine")).otherwise(F.lit("valid")).alias("outcome"),
        "year")


def reading_quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid reading lines: ``line_id, file_name, line, reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason")


# The same reading parsing in DuckDB SQL (common table expressions over a
# ``reading_lines`` view), used by the tests as an independent statement of it.
PARSED_READINGS_SQL = r"""
reading_fields AS (
  SELECT line_id, file_name, line, received_at, string_split(line, ',') AS f,
         TRY_CAST(regexp_extract(file_name, '^([0-9]+)\.csv$', 1) AS INTEGER) AS year
  FROM reading_lines),
reading_values AS (
  SELECT *,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
              THEN CAST(try_strptime(printf('%04d-%02d-%02d', year, TRY_CAST(f[3] AS INTEGER),
                                            TRY_CAST(f[4] AS INTEGER)), '%Y-%m-%d') AS DATE) END AS d,
         CASE WHEN regexp_full_match(trim(f[5], ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(trim(f[5], ' ') AS DOUBLE))
              THEN TRY_CAST(trim(f[5], ' ') AS DOUBLE) END AS t
  FROM reading_fields),
parsed_readings AS (
  SELECT line_id, file_name, line, received_at, year, f[1] AS stn, f[2] AS wban, d AS date,
         t AS temperature_f, (t - 32.0) * 5.0 / 9.0 AS temperature_c,
         CASE WHEN len(f) < 5 THEN 'short' WHEN d IS NULL THEN 'bad_date'
              WHEN t IS NULL THEN 'bad_temperature' END AS reason
  FROM reading_values),
valid_readings AS (
  SELECT line_id, file_name, year, stn, wban, date, temperature_f, temperature_c, received_at
  FROM parsed_readings WHERE reason IS NULL)"""
