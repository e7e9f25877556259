"""Parsing and checking the station catalogue.

A catalogue line is ``stn,wban,latitude,longitude`` followed by optional extra
fields. The key is the exact text of ``stn`` and ``wban``: an empty part is a
valid key part, and case, spaces and leading zeros all count.

Every line gets one status:

* ``kept``: at least four fields, both coordinates decimal numbers;
* ``positionless``: exactly four fields with the latitude or longitude empty;
  dropped silently, neither kept nor invalid;
* ``short``: fewer than four fields (a blank line is short);
* ``bad_coordinate``: a coordinate that is not a decimal number.

Coordinates are rounded to 2 places, half away from zero, from their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tempatlas.functions.parsing import field, is_decimal, round_coordinate, split_fields

KEPT = "kept"
POSITIONLESS = "positionless"


def parse_station_lines(station_lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``line_id, line, stn, wban, latitude, longitude, status, missing``.

    ``missing`` names the empty coordinate of a positionless line
    (``latitude``, ``longitude`` or ``both``). Columns named in ``carry`` are
    passed through unchanged.
    """
    split = station_lines.select(*carry, "line_id", "line",
                                 F.explode(F.array(split_fields(F.col("line")))).alias("fields"))
    fields = F.col("fields")
    n = F.size(fields)
    lat_text, lon_text = field(fields, 2), field(fields, 3)
    lat_empty, lon_empty = lat_text == F.lit(""), lon_text == F.lit("")
    positionless = (n == 4) & (lat_empty | lon_empty)
    status = (
        F.when(positionless, F.lit(POSITIONLESS))
        .when(n < 4, F.lit("short"))
        .when(~(is_decimal(lat_text) & is_decimal(lon_text)), F.lit("bad_coordinate"))
        .otherwise(F.lit(KEPT))
    )
    # A one-row generator keeps the parse in one place (see parse_reading_lines).
    typed = split.select(*carry, "line_id", "line", "fields", F.inline(F.array(F.struct(
        status.alias("status"),
        F.when(positionless, F.when(lat_empty & lon_empty, "both")
               .when(lat_empty, "latitude").otherwise("longitude")).alias("missing"),
    ))))
    kept = F.col("status") == F.lit(KEPT)
    return typed.select(
        *carry,
        "line_id",
        "line",
        field(fields, 0).alias("stn"),
        field(fields, 1).alias("wban"),
        F.when(kept, round_coordinate(lat_text)).alias("latitude"),
        F.when(kept, round_coordinate(lon_text)).alias("longitude"),
        "status",
        "missing",
    )


def kept_stations(parsed: DataFrame) -> DataFrame:
    """The typed station table: ``line_id, stn, wban, latitude, longitude``; repeats kept."""
    return parsed.where(F.col("status") == KEPT).select(
        "line_id", "stn", "wban", "latitude", "longitude")


def station_quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid catalogue lines: ``line_id, line, reason``."""
    return parsed.where(~F.col("status").isin(KEPT, POSITIONLESS)).select(
        "line_id", "line", F.col("status").alias("reason"))


def positionless_stations(parsed: DataFrame) -> DataFrame:
    """Four-field lines dropped for an empty coordinate: ``line_id, stn, wban, missing``."""
    return parsed.where(F.col("status") == POSITIONLESS).select("line_id", "stn", "wban", "missing")



def catalogue_positions(kept: DataFrame) -> DataFrame:
    """Each key's distinct rounded positions: ``stn, wban, latitude, longitude``."""
    return kept.select("stn", "wban", "latitude", "longitude").distinct()


# The same catalogue parsing in DuckDB SQL (common table expressions over a
# ``station_lines`` view), used by the tests as an independent statement of it.
PARSED_STATIONS_SQL = r"""
parsed_stations AS (
  SELECT line_id, line, f[1] AS stn, f[2] AS wban, f[3] AS lat_text, f[4] AS lon_text,
         CASE WHEN len(f) = 4 AND (f[3] = '' OR f[4] = '') THEN 'positionless'
              WHEN len(f) < 4 THEN 'short'
              WHEN NOT (regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                        AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
                   THEN 'bad_coordinate'
              ELSE 'kept' END AS status
  FROM (SELECT line_id, line, string_split(line, ',') AS f FROM station_lines)),
kept_stations AS (
  SELECT line_id, stn, wban,
         CAST(round(CAST(lat_text AS DECIMAL(38,30)), 2) AS DOUBLE) + 0.0 AS latitude,
         CAST(round(CAST(lon_text AS DECIMAL(38,30)), 2) AS DOUBLE) + 0.0 AS longitude
  FROM parsed_stations WHERE status = 'kept')"""
