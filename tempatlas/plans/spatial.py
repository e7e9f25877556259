"""Spatial jobs over catalogue positions: neighbours, radius pairs, groups, grid estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tempatlas.functions.parsing import report_round
from tempatlas.operators import spatial as sp
from tempatlas.operators import departures as dep
from tempatlas.operators.aggregates import annual_means, annual_sums, anomalies_of_monthly_means, monthly_means, without_placeholders
from tempatlas.operators.grids import adaptive_cells, adaptive_grid_means
from tempatlas.operators.locate import locate_totals, located_query, report_round_sql
from tempatlas.plans import inputs
from tempatlas.plans.climate import DEPARTURES_SQL, monthly_means_without_placeholders
from tempatlas.session import materialize


def _positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.valid_positions(inputs.stations(spark, tables_dir))


def nearest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every catalogue position, the nearest other position and its great-circle distance."""
    return sp.nearest_position(_positions(spark, tables_dir))


def positions_within_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of catalogue positions at most 50 km apart."""
    return sp.positions_within_radius(_positions(spark, tables_dir), 50.0)


def station_proximity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue positions grouped by chains of neighbours within 25 km."""
    return sp.proximity_groups(_positions(spark, tables_dir), 25.0)


def idw_grid_annual_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual means interpolated onto the 5-degree grid from positions within 500 km."""
    annual = annual_means(inputs.located_totals(spark, tables_dir, "year"))
    return sp.idw_grid(annual, _positions(spark, tables_dir), sp.grid_centres(spark), 500.0)


def global_monthly_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global mean temperature anomaly per month against 1981-2010, weighted by area so that dense
    station networks do not dominate.
    """
    monthly = monthly_means_without_placeholders(spark, tables_dir).where(sp.in_range())
    return dep.global_monthly_anomaly(anomalies_of_monthly_means(monthly))


def neighbour_departure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position's monthly departure against the median of its neighbours' within 1200 km, to
    expose faulty sensors and wrong catalogue positions.
    """
    monthly = monthly_means_without_placeholders(spark, tables_dir).where(sp.in_range())
    return dep.neighbour_differences(dep.monthly_departures(monthly))


def homogenised_annual_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual means corrected for jumps that a position's neighbours do not share, so that station
    moves and sensor changes do not pass for climate change.
    """
    readings = without_placeholders(inputs.readings(spark, tables_dir))
    totals = materialize(locate_totals(readings, inputs.stations(spark, tables_dir), "month").where(sp.in_range()))
    departures = dep.monthly_departures(monthly_means(totals))
    means = annual_sums(totals).join(dep.homogeneity_adjustments(departures), ["year", "latitude", "longitude"], "left")
    return means.select("year", "latitude", "longitude", report_round(F.col("annual_mean")).alias("avg_temperature"),
                        report_round(F.col("annual_mean") + F.col("adjustment")).alias("adjusted_temperature"))


def adaptive_grid_annual_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual means averaged over map cells that are small where stations are dense and large where
    they are sparse, so every cell rests on a similar number of positions.
    """
    stations = inputs.stations(spark, tables_dir)
    rd = without_placeholders(inputs.readings(spark, tables_dir))
    return adaptive_grid_means(annual_sums(locate_totals(rd, stations, "year")), adaptive_cells(sp.valid_positions(stations)))


# DuckDB statements of the same results by brute force over all pairs, over
# views named after the raw tables (fine for test-sized catalogues).
_POSITIONS_SQL = """(SELECT DISTINCT latitude, longitude FROM kept_stations
                    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"""


def _distance_sql(a: str, b: str) -> str:
    dlat = f"radians((round({b}.latitude * 100) - round({a}.latitude * 100)) / 100)"
    dlon = f"radians((round({b}.longitude * 100) - round({a}.longitude * 100)) / 100)"
    h = (f"pow(sin({dlat} / 2), 2) + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) "
         f"* pow(sin({dlon} / 2), 2)")
    return f"2 * 6371.0 * asin(sqrt(least(1.0, {h})))"


POSITIONS_WITHIN_RADIUS_SQL = located_query(f"""
SELECT a.latitude AS latitude1, a.longitude AS longitude1, b.latitude AS latitude2,
       b.longitude AS longitude2, {_distance_sql('a', 'b')} AS distance_km
FROM {_POSITIONS_SQL} a, {_POSITIONS_SQL} b
WHERE (a.latitude < b.latitude OR (a.latitude = b.latitude AND a.longitude < b.longitude))
  AND {_distance_sql('a', 'b')} <= 50""")

NEAREST_POSITION_SQL = located_query(f"""
SELECT latitude, longitude, nearest_latitude, nearest_longitude, distance_km
FROM (SELECT a.latitude, a.longitude, b.latitude AS nearest_latitude, b.longitude AS nearest_longitude,
             {_distance_sql('a', 'b')} AS distance_km,
             row_number() OVER (PARTITION BY a.latitude, a.longitude
                                ORDER BY {_distance_sql('a', 'b')}, b.latitude, b.longitude) AS rn
      FROM {_POSITIONS_SQL} a, {_POSITIONS_SQL} b
      WHERE a.latitude <> b.latitude OR a.longitude <> b.longitude)
WHERE rn = 1""")

IDW_GRID_ANNUAL_MEANS_SQL = located_query(f"""
SELECT year, cell_latitude, cell_longitude,
       CASE WHEN count(*) FILTER (WHERE d = 0) > 0 THEN avg(v) FILTER (WHERE d = 0)
            ELSE sum(v / (d * d)) FILTER (WHERE d > 0) / sum(1 / (d * d)) FILTER (WHERE d > 0) END AS estimate,
       CASE WHEN count(*) FILTER (WHERE d = 0) > 0 THEN count(*) FILTER (WHERE d = 0)
            ELSE count(*) END AS source_count
FROM (SELECT m.year, c.latitude AS cell_latitude, c.longitude AS cell_longitude, m.v,
             {_distance_sql('c', 'p')} AS d
      FROM (SELECT -87.5 + 5 * i AS latitude, -177.5 + 5 * j AS longitude
            FROM range(36) t(i), range(72) u(j)) c,
           {_POSITIONS_SQL} p,
           (SELECT CAST(year(date) AS INTEGER) AS year, latitude, longitude,
                   {report_round_sql('avg(temperature_c)')} AS v FROM located GROUP BY ALL) m
      WHERE m.latitude = p.latitude AND m.longitude = p.longitude
        AND {_distance_sql('c', 'p')} <= 500)
GROUP BY year, cell_latitude, cell_longitude""")

STATION_PROXIMITY_GROUPS_SQL = located_query("""
SELECT r.latitude, r.longitude, r.grp.lat AS group_latitude, r.grp.lon AS group_longitude, g.group_size
FROM (SELECT a_lat AS latitude, a_lon AS longitude, min({'lat': b_lat, 'lon': b_lon}) AS grp
      FROM reach GROUP BY a_lat, a_lon) r
JOIN (SELECT grp, count(*) AS group_size
      FROM (SELECT min({'lat': b_lat, 'lon': b_lon}) AS grp FROM reach GROUP BY a_lat, a_lon)
      GROUP BY grp) g ON r.grp = g.grp""", recursive=True, after=f"""
reach(a_lat, a_lon, b_lat, b_lon) AS (
  SELECT latitude, longitude, latitude, longitude FROM {_POSITIONS_SQL} p
  UNION
  SELECT r.a_lat, r.a_lon, b.latitude, b.longitude
  FROM reach r, {_POSITIONS_SQL} a, {_POSITIONS_SQL} b
  WHERE a.latitude = r.b_lat AND a.longitude = r.b_lon
    AND (a.latitude <> b.latitude OR a.longitude <> b.longitude)
    AND {_distance_sql('a', 'b')} <= 25)""".strip())

GLOBAL_MONTHLY_ANOMALY_SQL = located_query(f"""
SELECT year, month, {report_round_sql('sum(a * w) / sum(w)')} AS anomaly, count(*) AS cell_count,
       CAST(sum(n) AS BIGINT) AS position_count
FROM (SELECT year, month, south, west, avg(anomaly) AS a, count(*) AS n,
             sin(radians(south + 5)) - sin(radians(south)) AS w
      FROM (SELECT m.year, m.month, m.mm - b.normal AS anomaly,
                   CASE WHEN m.latitude = 90 THEN 85 ELSE floor(m.latitude / 5) * 5 END AS south,
                   CASE WHEN m.longitude = 180 THEN -180 ELSE floor(m.longitude / 5) * 5 END AS west
            FROM monthly m
            JOIN (SELECT latitude, longitude, month, avg(mm) AS normal FROM monthly
                  WHERE year BETWEEN 1981 AND 2010 GROUP BY ALL HAVING count(*) >= 20) b
              ON m.latitude = b.latitude AND m.longitude = b.longitude AND m.month = b.month
            WHERE m.latitude BETWEEN -90 AND 90 AND m.longitude BETWEEN -180 AND 180)
      GROUP BY year, month, south, west)
GROUP BY year, month""", after=DEPARTURES_SQL.strip())

NEIGHBOUR_DEPARTURE_CHECK_SQL = located_query(f"""
SELECT d.latitude, d.longitude, d.year, d.month, {report_round_sql('any_value(d.departure)')} AS departure,
       {report_round_sql('median(o.departure)')} AS neighbour_median,
       {report_round_sql('any_value(d.departure) - median(o.departure)')} AS difference, count(*) AS neighbour_count
FROM departures d
JOIN (SELECT a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
      FROM {_POSITIONS_SQL} a, {_POSITIONS_SQL} b
      WHERE (a.latitude <> b.latitude OR a.longitude <> b.longitude) AND {_distance_sql('a', 'b')} <= 1200) p
  ON p.lat1 = d.latitude AND p.lon1 = d.longitude
JOIN departures o ON o.latitude = p.lat2 AND o.longitude = p.lon2 AND o.year = d.year AND o.month = d.month
GROUP BY d.latitude, d.longitude, d.year, d.month""", after=DEPARTURES_SQL.strip())

ANNUAL_MEANS_WITH_OFFSETS_SQL = located_query(f"""
SELECT m.year, m.latitude, m.longitude, m.annual_mean, o.neighbour_offset
FROM (SELECT CAST(year(date) AS INTEGER) AS year, latitude, longitude, avg(temperature_c) AS annual_mean FROM located
      WHERE temperature_f <> 9999.9 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL) m
LEFT JOIN (SELECT year, latitude, longitude, avg(difference) AS neighbour_offset
           FROM (SELECT d.year, d.month, d.latitude, d.longitude, any_value(d.departure) - median(o.departure) AS difference
                 FROM departures d JOIN {_POSITIONS_SQL} p
                   ON (p.latitude <> d.latitude OR p.longitude <> d.longitude) AND {_distance_sql('d', 'p')} <= 1200
                 JOIN departures o ON o.latitude = p.latitude AND o.longitude = p.longitude AND o.year = d.year AND o.month = d.month
                 GROUP BY d.year, d.month, d.latitude, d.longitude)
           GROUP BY ALL) o USING (year, latitude, longitude)""", after=DEPARTURES_SQL.strip())

ADAPTIVE_GRID_ANNUAL_MEANS_SQL = located_query(f"""
SELECT year, row * 180 / across - 90 AS south, "column" * 360 / across - 180 AS west, depth,
       {report_round_sql('avg(annual_mean)')} AS avg_temperature, count(*) AS position_count
FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY depth) AS choice
      FROM (SELECT *, count(*) OVER (PARTITION BY depth, row, "column") AS n FROM cells) WHERE n <= 16) c
JOIN (SELECT CAST(year(date) AS INTEGER) AS year, latitude, longitude, avg(temperature_c) AS annual_mean
      FROM located WHERE temperature_f <> 9999.9 GROUP BY ALL) m USING (latitude, longitude)
WHERE choice = 1 GROUP BY year, depth, across, row, "column\"""", after=f"""
cells AS (
  SELECT latitude, longitude, CAST(depth AS INTEGER) AS depth, CAST(pow(2, depth) AS DOUBLE) AS across,
         least(floor((round(latitude * 100) + 9000) * pow(2, depth) / 18000), pow(2, depth) - 1) AS row,
         floor((CASE WHEN longitude = 180 THEN 0 ELSE round(longitude * 100) + 18000 END) * pow(2, depth) / 36000) AS "column"
  FROM {_POSITIONS_SQL}, range(14) t(depth))""".strip())
