"""Attaching readings to station positions.

The join is an inner equi-join on the exact text of ``(stn, wban)``: every pair
of a kept station line and a valid reading with equal keys gives one located
reading, so a station listed twice doubles its readings and readings without a
station vanish. Stations at one rounded position pool into that position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tempatlas.operators.joins import join_dimension
from tempatlas.operators.readings import PARSED_READINGS_SQL
from tempatlas.operators.stations import PARSED_STATIONS_SQL

KEY = ["stn", "wban"]
POSITION = ["latitude", "longitude"]


def locate_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Valid readings joined to kept stations; keeps every reading column plus the position."""
    dim = stations.select(*KEY, *POSITION)
    return join_dimension(readings, dim, KEY)


def locate_totals(readings: DataFrame, stations: DataFrame, period: str) -> DataFrame:
    """Sums and counts of temperature_c per station key and period, joined to kept stations.

    ``period`` is ``day``, ``month`` or ``year``. The readings are summed up
    before the join, so it meets one row per key and period however often a
    station reports. Columns: ``stn, wban, date`` (the period's first day),
    ``temperature_sum, reading_count`` and the position.
    """
    date = F.col("date") if period == "day" else F.trunc("date", period)
    totals = readings.groupBy(*KEY, date.alias("date")).agg(
        F.sum("temperature_c").alias("temperature_sum"), F.count(F.lit(1)).alias("reading_count"))
    return locate_readings(totals, stations)


def located_view(located: DataFrame) -> DataFrame:
    """The public shape of located readings: ``date, latitude, longitude, temperature_c``."""
    return located.select("date", *POSITION, "temperature_c")


def with_location_struct(df: DataFrame) -> DataFrame:
    """Replace ``latitude, longitude`` by one nested ``location`` record."""
    cols = [c for c in df.columns if c not in POSITION]
    return df.select(*cols, F.struct(*POSITION).alias("location"))


# Located readings in DuckDB SQL, over the parsing expressions of the
# station and reading modules.
LOCATED_SQL = r"""
located AS (
  SELECT r.line_id, r.file_name, r.year, r.stn, r.wban, r.date, r.temperature_f, r.temperature_c,
         r.received_at, s.latitude, s.longitude
  FROM valid_readings r JOIN kept_stations s ON r.stn = s.stn AND r.wban = s.wban)"""


def located_query(select: str, readings_source: str = "reading_lines",
                  stations_source: str = "station_lines", prelude: str = "",
                  recursive: bool = False, after: str = "") -> str:
    """A DuckDB query over the parsed catalogue, parsed readings and located readings.

    ``readings_source`` and ``stations_source`` name the relations holding the
    raw lines; ``prelude`` may define them as common table expressions, and
    ``after`` adds expressions that use the located readings.
    """
    ctes = [PARSED_STATIONS_SQL.replace("FROM station_lines)", f"FROM {stations_source})"),
            PARSED_READINGS_SQL.replace("FROM reading_lines)", f"FROM {readings_source})"),
            LOCATED_SQL]
    if prelude:
        ctes.insert(0, prelude)
    if after:
        ctes.append(after)
    return ("WITH RECURSIVE " if recursive else "WITH ") + ",\n".join(ctes) + "\n" + select


def report_round_sql(expr: str) -> str:
    """DuckDB form of the report rounding: 9 places, then 2, half away from zero."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,9)), 2) AS DOUBLE)"
