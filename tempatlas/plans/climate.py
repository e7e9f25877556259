"""Climate analytics over located readings of every file.

Each job takes a session and the folder holding the raw-line tables, parses the
catalogue and every reading file (skipping invalid lines), locates the readings
and aggregates. Positions are the station coordinates rounded to 2 places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tempatlas.operators import aggregates as agg
from tempatlas.operators import departures, models, series
from tempatlas.operators.locate import located_query, locate_readings, locate_totals, report_round_sql
from tempatlas.operators.outliers import flag_outlier_readings as flag_outliers
from tempatlas.operators.readings import parse_reading_lines, valid_readings
from tempatlas.plans import inputs
from tempatlas.sources.tables import read_reading_lines



def annual_location_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean °C per year and rounded position over every file (invalid lines skipped), the
    position kept as a nested record; the means feed the annual report and the trend jobs.
    """
    return agg.annual_location_means(inputs.located_totals(spark, tables_dir, "year"))


def annual_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual means with their reading counts, flat position columns."""
    return agg.annual_means(inputs.located_totals(spark, tables_dir, "year"))


def decadal_location_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean °C per decade and rounded position, with the readings and years behind it."""
    return agg.decadal_means(inputs.located_totals(spark, tables_dir, "year"))


def monthly_location_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean °C and reading count per year, month and rounded position, for seasonal views."""
    return agg.monthly_location_means(inputs.located_totals(spark, tables_dir, "month"))


def daily_location_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded mean °C and reading count per date and rounded position; the daily series the
    series analytics start from.
    """
    return agg.daily_location_means(inputs.located_totals(spark, tables_dir, "day"))


def annual_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest reading per year and rounded position with the earliest date each
    occurs; placeholders included, so they show up here.
    """
    rd = agg.first_dates(inputs.readings(spark, tables_dir))
    return agg.annual_extremes(locate_readings(rd, inputs.stations(spark, tables_dir)))


def annual_means_day_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual means that weigh each day equally (mean of daily means), so stations reporting
    many times a day do not dominate.
    """
    return agg.annual_means_day_weighted(inputs.located_totals(spark, tables_dir, "day"))


def annual_means_without_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual means and counts with the 9999.9 °F placeholder readings left out before
    locating.
    """
    rd = agg.without_placeholders(inputs.readings(spark, tables_dir))
    return agg.annual_means(locate_totals(rd, inputs.stations(spark, tables_dir), "year"))


def annual_means_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual means after dropping repeated reading lines and repeated catalogue entries."""
    lines = read_reading_lines(spark, tables_dir).dropDuplicates(["file_name", "line"])
    rd = valid_readings(parse_reading_lines(lines))
    st = inputs.stations(spark, tables_dir).select("stn", "wban", "latitude", "longitude").distinct()
    return agg.annual_means(locate_totals(rd, st, "year"))


def latitude_band_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means and counts per year and 10-degree latitude band, with yearly subtotals and a grand
    total.
    """
    return agg.latitude_band_rollup(inputs.located_totals(spark, tables_dir, "year"))


def grid_cell_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means and counts over every combination of year, latitude band and longitude band (null
    meaning all).
    """
    return agg.grid_cell_cube(inputs.located_totals(spark, tables_dir, "year"))


def monthly_normals_1981_2010(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly climate normals per position: the mean of the 1981-2010 monthly means, where at
    least 20 years exist.
    """
    return agg.monthly_normals(inputs.located_totals(spark, tables_dir, "month"))


def annual_seasonal_amplitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warmest minus coldest monthly mean per year and position with all twelve months, and
    where each falls.
    """
    return agg.annual_seasonal_amplitude(inputs.located_totals(spark, tables_dir, "month"))


def pooled_position_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the annual means of the station keys pooled at one position differ (max minus
    min).
    """
    return agg.pooled_position_disagreement(inputs.located_totals(spark, tables_dir, "year"))


def hottest_locations_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten warmest positions of each year by annual mean, ties kept."""
    return agg.hottest_locations(annual_means(spark, tables_dir))


def coldest_locations_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten coldest rounded positions of each year by annual mean, ties kept."""
    return agg.coldest_locations(annual_means(spark, tables_dir))


def monthly_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position's monthly means against its 1981-2010 normal for the calendar month."""
    return agg.monthly_anomalies(inputs.located_totals(spark, tables_dir, "month"))


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each position's annual mean from its previous year with data."""
    return agg.year_over_year_change(annual_means(spark, tables_dir))


def location_warming_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of each position's annual mean over 1975-2015, per decade, for
    positions with ten or more years.
    """
    return agg.warming_trend(annual_means(spark, tables_dir))


def annual_anomaly_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each annual mean minus its position's 1981-2010 baseline, for positions with at least 20
    base years.
    """
    return agg.anomaly_vs_baseline(agg.annual_sums(inputs.located_totals(spark, tables_dir, "year")))


def approx_median_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median reading per year and position from a bounded-memory quantile sketch."""
    return agg.approx_median_by_position(inputs.located(spark, tables_dir))


def approx_temperature_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of the year's located readings."""
    return agg.approx_quantiles_by_year(inputs.located(spark, tables_dir))


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.daily_location_means(inputs.located_totals(spark, tables_dir, "day"))


def degree_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heating and cooling degree days per position and year against 65 °F, over the dates with
    data.
    """
    return series.degree_days(_daily(spark, tables_dir))


def first_autumn_frost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First date from 1 July with a daily mean below freezing, per northern position and year."""
    return series.first_autumn_frost(_daily(spark, tables_dir))


def heat_wave_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive days with a daily mean of at least 32 °C, per
    position.
    """
    return series.heat_wave_runs(_daily(spark, tables_dir))


def rolling_7day_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day mean of daily means per position and date; missing dates are skipped."""
    return series.rolling_7day_means(_daily(spark, tables_dir))


def record_high_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates whose highest reading beats every earlier date at the position."""
    rd = agg.daily_highs(inputs.readings(spark, tables_dir))
    return series.record_high_days(locate_readings(rd, inputs.stations(spark, tables_dir)))


def gap_fill_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means with gaps of up to 30 missing dates filled by linear interpolation."""
    return series.gap_fill_daily_means(_daily(spark, tables_dir))


def seasonal_cycle_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of an annual cycle plus a linear trend to each position's daily means."""
    return series.seasonal_cycle_fit(_daily(spark, tables_dir))


def flag_outlier_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than five median absolute deviations from their position's median for the
    calendar month.
    """
    return flag_outliers(inputs.located(spark, tables_dir))



def climate_zone_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions clustered into climate zones by their twelve monthly normals."""
    return models.climate_zone_clusters(inputs.located_totals(spark, tables_dir, "month"))


def forecast_next_year_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position's next annual mean, from the linear trend of its annual means."""
    return models.forecast_next_year(annual_means(spark, tables_dir))


def monthly_means_without_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded monthly mean per position, the 9999.9 °F placeholder readings left out."""
    rd = agg.without_placeholders(inputs.readings(spark, tables_dir))
    return agg.monthly_means(locate_totals(rd, inputs.stations(spark, tables_dir), "month"))


def station_series_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year in which each position's series most likely jumps, as after a station move or a
    sensor change.
    """
    return departures.series_breaks(departures.monthly_departures(
        monthly_means_without_placeholders(spark, tables_dir)))


# DuckDB statements of the same results, over views named after the raw tables;
# the tests run them as an independent check of the Spark plans.
_R = report_round_sql

ANNUAL_LOCATION_MEANS_SQL = located_query(f"""
SELECT CAST(year(date) AS INTEGER) AS year, {{'latitude': latitude, 'longitude': longitude}} AS location,
       {_R('avg(temperature_c)')} AS avg_temperature
FROM located GROUP BY 1, latitude, longitude""")

MONTHLY_LOCATION_MEANS_SQL = located_query(f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, latitude, longitude,
       {_R('avg(temperature_c)')} AS avg_temperature, count(*) AS reading_count
FROM located GROUP BY ALL""")

DAILY_LOCATION_MEANS_SQL = located_query("""
SELECT date, latitude, longitude, avg(temperature_c) AS avg_temperature, count(*) AS reading_count
FROM located GROUP BY ALL""")

ANNUAL_EXTREMES_SQL = located_query("""
SELECT g.year, g.latitude, g.longitude,
       g.lo AS min_temperature, min(CASE WHEN l.temperature_c = g.lo THEN l.date END) AS min_date,
       g.hi AS max_temperature, min(CASE WHEN l.temperature_c = g.hi THEN l.date END) AS max_date
FROM (SELECT CAST(year(date) AS INTEGER) AS year, latitude, longitude,
             min(temperature_c) AS lo, max(temperature_c) AS hi FROM located GROUP BY ALL) g
JOIN located l ON year(l.date) = g.year AND l.latitude = g.latitude AND l.longitude = g.longitude
GROUP BY g.year, g.latitude, g.longitude, g.lo, g.hi""")

ANNUAL_MEANS_DAY_WEIGHTED_SQL = located_query(f"""
SELECT CAST(year(date) AS INTEGER) AS year, latitude, longitude,
       {_R('avg(m)')} AS avg_temperature, count(*) AS day_count
FROM (SELECT date, latitude, longitude, avg(temperature_c) AS m FROM located GROUP BY ALL)
GROUP BY ALL""")

ANNUAL_MEANS_WITHOUT_PLACEHOLDERS_SQL = located_query(f"""
SELECT CAST(year(date) AS INTEGER) AS year, latitude, longitude,
       {_R('avg(temperature_c)')} AS avg_temperature, count(*) AS reading_count
FROM located WHERE temperature_f <> 9999.9 GROUP BY ALL""")

LATITUDE_BAND_ROLLUP_SQL = located_query(f"""
SELECT year, lat_band, {_R('avg(temperature_c)')} AS avg_temperature, count(*) AS reading_count
FROM (SELECT CAST(year(date) AS INTEGER) AS year, CAST(floor(latitude / 10) * 10 AS INTEGER) AS lat_band,
             temperature_c FROM located)
GROUP BY ROLLUP (year, lat_band)""")

GRID_CELL_CUBE_SQL = located_query(f"""
SELECT year, lat_band, lon_band, {_R('avg(temperature_c)')} AS avg_temperature, count(*) AS reading_count
FROM (SELECT CAST(year(date) AS INTEGER) AS year, CAST(floor(latitude / 10) * 10 AS INTEGER) AS lat_band,
             CAST(floor(longitude / 10) * 10 AS INTEGER) AS lon_band, temperature_c FROM located)
GROUP BY CUBE (year, lat_band, lon_band)""")

_MONTHLY = """(SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
                 latitude, longitude, avg(temperature_c) AS mm FROM located GROUP BY ALL)"""

MONTHLY_NORMALS_1981_2010_SQL = located_query(f"""
SELECT latitude, longitude, month, {_R('avg(mm)')} AS normal, count(*) AS year_count
FROM {_MONTHLY} WHERE year BETWEEN 1981 AND 2010
GROUP BY latitude, longitude, month HAVING count(*) >= 20""")

ANNUAL_SEASONAL_AMPLITUDE_SQL = located_query(f"""
SELECT year, latitude, longitude, {_R('max(mm) - min(mm)')} AS amplitude,
       CAST(min(month) FILTER (WHERE mm = hi) AS INTEGER) AS warmest_month,
       CAST(min(month) FILTER (WHERE mm = lo) AS INTEGER) AS coldest_month
FROM (SELECT *, max(mm) OVER p AS hi, min(mm) OVER p AS lo, count(*) OVER p AS months
      FROM {_MONTHLY} WINDOW p AS (PARTITION BY year, latitude, longitude))
WHERE months = 12 GROUP BY year, latitude, longitude""")

POOLED_POSITION_DISAGREEMENT_SQL = located_query(f"""
SELECT year, latitude, longitude, count(*) AS key_count, {_R('max(km) - min(km)')} AS spread
FROM (SELECT CAST(year(date) AS INTEGER) AS year, latitude, longitude, stn, wban, avg(temperature_c) AS km
      FROM located GROUP BY ALL)
GROUP BY year, latitude, longitude HAVING count(*) >= 2""")

_ANNUAL = f"""(SELECT CAST(year(date) AS INTEGER) AS year, latitude, longitude,
                 {_R('avg(temperature_c)')} AS avg_temperature, avg(temperature_c) AS annual_mean
               FROM located GROUP BY ALL)"""

HOTTEST_LOCATIONS_PER_YEAR_SQL = located_query(f"""
SELECT year, CAST(rank AS INTEGER) AS rank, latitude, longitude, avg_temperature
FROM (SELECT *, rank() OVER (PARTITION BY year ORDER BY avg_temperature DESC) AS rank FROM {_ANNUAL})
WHERE rank <= 10""")

YEAR_OVER_YEAR_CHANGE_SQL = located_query(f"""
SELECT year, latitude, longitude, previous_year, avg_temperature, {_R('avg_temperature - prev')} AS change
FROM (SELECT *, lag(year) OVER w AS previous_year, lag(avg_temperature) OVER w AS prev
      FROM {_ANNUAL} WINDOW w AS (PARTITION BY latitude, longitude ORDER BY year))
WHERE previous_year IS NOT NULL""")

LOCATION_WARMING_TREND_SQL = located_query(f"""
SELECT latitude, longitude, regr_slope(avg_temperature, year) * 10 AS slope_per_decade,
       count(*) AS year_count, min(year) AS first_year, max(year) AS last_year
FROM {_ANNUAL} WHERE year BETWEEN 1975 AND 2015
GROUP BY latitude, longitude HAVING count(*) >= 10""")

ANNUAL_ANOMALY_VS_BASELINE_SQL = located_query(f"""
SELECT a.year, a.latitude, a.longitude, a.annual_mean, b.baseline, a.annual_mean - b.baseline AS anomaly
FROM {_ANNUAL} a JOIN (SELECT latitude, longitude, avg(annual_mean) AS baseline FROM {_ANNUAL}
                      WHERE year BETWEEN 1981 AND 2010 GROUP BY ALL HAVING count(*) >= 20) b
  ON a.latitude = b.latitude AND a.longitude = b.longitude""")

_DAILY = """(SELECT date, latitude, longitude, avg(temperature_c) AS m FROM located GROUP BY ALL)"""

DEGREE_DAYS_SQL = located_query(f"""
SELECT CAST(year(date) AS INTEGER) AS year, latitude, longitude,
       sum(greatest(0.0, (65.0 - 32.0) * 5.0 / 9.0 - m)) AS heating_degree_days,
       sum(greatest(0.0, m - (65.0 - 32.0) * 5.0 / 9.0)) AS cooling_degree_days, count(*) AS day_count
FROM {_DAILY} GROUP BY ALL""")

FIRST_AUTUMN_FROST_SQL = located_query(f"""
SELECT CAST(year(date) AS INTEGER) AS year, latitude, longitude, min(date) AS frost_date,
       arg_min(m, date) AS frost_mean
FROM {_DAILY} WHERE latitude >= 0 AND month(date) >= 7 AND m < 0.0 GROUP BY ALL""")

HEAT_WAVE_RUNS_SQL = located_query(f"""
SELECT latitude, longitude, min(date) AS start_date, max(date) AS end_date,
       CAST(count(*) AS INTEGER) AS days, max(m) AS peak_mean
FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY latitude, longitude ORDER BY date) AS INTEGER) AS g
      FROM {_DAILY} WHERE m >= 32.0)
GROUP BY latitude, longitude, g HAVING count(*) >= 3""")

ROLLING_7DAY_MEANS_SQL = located_query(f"""
SELECT latitude, longitude, date, avg(m) OVER w AS rolling_mean, CAST(count(*) OVER w AS INTEGER) AS day_count
FROM {_DAILY}
WINDOW w AS (PARTITION BY latitude, longitude ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)""")

RECORD_HIGH_DAYS_SQL = located_query("""
SELECT latitude, longitude, date, record, previous_record
FROM (SELECT *, max(record) OVER (PARTITION BY latitude, longitude ORDER BY date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
      FROM (SELECT date, latitude, longitude, max(temperature_c) AS record FROM located GROUP BY ALL))
WHERE previous_record IS NULL OR record > previous_record""")

ANNUAL_MEANS_WITH_COUNTS_SQL = located_query(f"""
SELECT CAST(year(date) AS INTEGER) AS year, latitude, longitude,
       {_R('avg(temperature_c)')} AS avg_temperature, count(*) AS reading_count
FROM located GROUP BY ALL""")

COLDEST_LOCATIONS_PER_YEAR_SQL = located_query(f"""
SELECT year, CAST(rank AS INTEGER) AS rank, latitude, longitude, avg_temperature
FROM (SELECT *, rank() OVER (PARTITION BY year ORDER BY avg_temperature ASC) AS rank FROM {_ANNUAL})
WHERE rank <= 10""")

MONTHLY_ANOMALIES_SQL = located_query(f"""
SELECT m.year, m.month, m.latitude, m.longitude, m.mm AS monthly_mean, n.normal, m.mm - n.normal AS anomaly
FROM {_MONTHLY} m
JOIN (SELECT latitude, longitude, month, avg(mm) AS normal FROM {_MONTHLY}
      WHERE year BETWEEN 1981 AND 2010 GROUP BY ALL HAVING count(*) >= 20) n
  ON m.latitude = n.latitude AND m.longitude = n.longitude AND m.month = n.month""")

ANNUAL_MEANS_DEDUPLICATED_SQL = located_query(f"""
SELECT CAST(year(r.date) AS INTEGER) AS year, s.latitude, s.longitude,
       {_R('avg(r.temperature_c)')} AS avg_temperature, count(*) AS reading_count
FROM valid_readings r
JOIN (SELECT DISTINCT stn, wban, latitude, longitude FROM kept_stations) s
  ON r.stn = s.stn AND r.wban = s.wban
GROUP BY ALL""", readings_source="distinct_reading_lines", prelude="""
distinct_reading_lines AS (
  SELECT min(line_id) AS line_id, file_name, min(received_at) AS received_at, line
  FROM reading_lines GROUP BY file_name, line)""".strip())

GAP_FILL_DAILY_MEANS_SQL = located_query(f"""
SELECT latitude, longitude, date, m AS value, false AS filled FROM (
  SELECT *, lead(date) OVER w AS nd, lead(m) OVER w AS nm FROM {_DAILY}
  WINDOW w AS (PARTITION BY latitude, longitude ORDER BY date))
UNION ALL
SELECT latitude, longitude, CAST(date + CAST(k AS INTEGER) AS DATE), m + (nm - m) * k / span, true FROM (
  SELECT *, unnest(range(1, span)) AS k FROM (
    SELECT *, CAST(nd - date AS BIGINT) AS span FROM (
      SELECT *, lead(date) OVER w AS nd, lead(m) OVER w AS nm FROM {_DAILY}
      WINDOW w AS (PARTITION BY latitude, longitude ORDER BY date)))
  WHERE span > 1 AND span - 1 <= 30)""")

FLAG_OUTLIER_READINGS_SQL = located_query("""
SELECT DISTINCT d.line_id, d.latitude, d.longitude, d.temperature_c, d.med AS median, m.mad
FROM (SELECT l.*, s.med FROM (SELECT *, CAST(month(date) AS INTEGER) AS month FROM located) l
      JOIN (SELECT latitude, longitude, CAST(month(date) AS INTEGER) AS month, median(temperature_c) AS med
            FROM located GROUP BY ALL) s
        ON l.latitude = s.latitude AND l.longitude = s.longitude AND l.month = s.month) d
JOIN (SELECT latitude, longitude, month, median(abs(temperature_c - med)) AS mad
      FROM (SELECT l.*, s.med FROM (SELECT *, CAST(month(date) AS INTEGER) AS month FROM located) l
            JOIN (SELECT latitude, longitude, CAST(month(date) AS INTEGER) AS month,
                         median(temperature_c) AS med FROM located GROUP BY ALL) s
              ON l.latitude = s.latitude AND l.longitude = s.longitude AND l.month = s.month)
      GROUP BY ALL) m
  ON d.latitude = m.latitude AND d.longitude = m.longitude AND d.month = m.month
WHERE m.mad > 0 AND abs(d.temperature_c - d.med) > 5 * m.mad""")

DECADAL_LOCATION_MEANS_SQL = located_query(f"""
SELECT CAST(floor(year(date) / 10) * 10 AS INTEGER) AS decade, latitude, longitude,
       {_R('avg(temperature_c)')} AS avg_temperature, count(*) AS reading_count,
       count(DISTINCT year(date)) AS year_count
FROM located GROUP BY ALL""")

# Monthly departures of every position, from readings that are not placeholders.
DEPARTURES_SQL = """
monthly AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, latitude, longitude,
         avg(temperature_c) AS mm
  FROM located WHERE temperature_f <> 9999.9 GROUP BY ALL),
departures AS (
  SELECT m.year, m.month, m.latitude, m.longitude, m.mm - c.usual AS departure
  FROM monthly m JOIN (SELECT latitude, longitude, month, avg(mm) AS usual FROM monthly GROUP BY ALL) c
    ON m.latitude = c.latitude AND m.longitude = c.longitude AND m.month = c.month)"""

STATION_SERIES_BREAKS_SQL = located_query("""
SELECT latitude, longitude, arg_min(break_year, k) AS break_year, max(t) AS statistic, arg_min(shift, k) AS shift, max(n) AS year_count
FROM (SELECT *, max(round(t, 9)) OVER (PARTITION BY latitude, longitude) AS top
      FROM (SELECT a.latitude, a.longitude, a.k, a.n, min(b.year) FILTER (WHERE b.k > a.k) AS break_year,
                   avg(b.v) FILTER (WHERE b.k > a.k) - avg(b.v) FILTER (WHERE b.k <= a.k) AS shift,
                   a.k * pow(avg(b.z) FILTER (WHERE b.k <= a.k), 2)
                     + (a.n - a.k) * pow(avg(b.z) FILTER (WHERE b.k > a.k), 2) AS t
            FROM series a JOIN series b ON a.latitude = b.latitude AND a.longitude = b.longitude
            WHERE a.k < a.n GROUP BY a.latitude, a.longitude, a.k, a.n))
WHERE round(t, 9) = top GROUP BY latitude, longitude""", after=DEPARTURES_SQL.strip() + """,
annual AS (SELECT latitude, longitude, year, avg(departure) AS v FROM departures GROUP BY ALL),
series AS (
  SELECT *, (v - avg(v) OVER p) / stddev_samp(v) OVER p AS z, row_number() OVER (p ORDER BY year) AS k, count(*) OVER p AS n
  FROM annual
  WHERE (latitude, longitude) IN (SELECT (latitude, longitude) FROM annual GROUP BY latitude, longitude
                                  HAVING count(*) >= 10 AND max(v) > min(v))
  WINDOW p AS (PARTITION BY latitude, longitude))""")
