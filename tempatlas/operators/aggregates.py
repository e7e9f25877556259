"""Aggregations of located readings per year, month, date and rounded position.

Means start from ``totals``: sums and counts per station key and period, which
are made before the readings are located (see ``locate_totals``). All are hash
aggregations with map-side partial aggregation, so a position (or station)
holding a large share of the readings becomes one partial row per task before
the shuffle. Window functions only ever run over series
that were aggregated first (one row per position and year, or per position and
date), so no window partition grows with the number of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tempatlas.functions.parsing import PLACEHOLDER_FAHRENHEIT, report_round
from tempatlas.operators.locate import POSITION, with_location_struct
from tempatlas.session import materialize

BASELINE_FIRST, BASELINE_LAST = 1981, 2010
BASELINE_MIN_YEARS = 20


def _year(col: str = "date"):
    return F.year(col).cast("int")


def _mean():
    return F.sum("temperature_sum") / F.sum("reading_count")


def annual_sums(totals: DataFrame) -> DataFrame:
    """Per year and position: unrounded mean, sum and count of temperature_c."""
    return totals.groupBy(_year().alias("year"), *POSITION).agg(
        F.sum("temperature_sum").alias("temperature_sum"),
        F.sum("reading_count").alias("reading_count"),
    ).withColumn("annual_mean", F.col("temperature_sum") / F.col("reading_count"))


def annual_means(totals: DataFrame) -> DataFrame:
    """``year, latitude, longitude, avg_temperature, reading_count``, mean report-rounded."""
    return annual_sums(totals).select(
        "year", *POSITION, report_round(F.col("annual_mean")).alias("avg_temperature"),
        "reading_count")


def annual_location_means(totals: DataFrame) -> DataFrame:
    """``year, location struct<latitude, longitude>, avg_temperature``."""
    return with_location_struct(annual_means(totals).drop("reading_count")).select(
        "year", "location", "avg_temperature")


def decadal_means(totals: DataFrame) -> DataFrame:
    """Mean per decade and position over all located readings of the decade.

    Built from the annual sums, so the decade grouping runs over one row per
    year and position; ``year_count`` counts the years with data.
    """
    sums = annual_sums(totals)
    return sums.groupBy((F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"), *POSITION).agg(
        report_round(_mean()).alias("avg_temperature"),
        F.sum("reading_count").alias("reading_count"),
        F.count(F.lit(1)).alias("year_count"),
    )


def monthly_location_means(totals: DataFrame) -> DataFrame:
    """Report-rounded mean and count per year, month and position."""
    return totals.groupBy(_year().alias("year"), F.month("date").alias("month"), *POSITION).agg(
        report_round(_mean()).alias("avg_temperature"),
        F.sum("reading_count").alias("reading_count"),
    )


def monthly_means(totals: DataFrame) -> DataFrame:
    """Unrounded monthly means: ``year, month, latitude, longitude, monthly_mean``."""
    return totals.groupBy(_year().alias("year"), F.month("date").alias("month"), *POSITION).agg(
        _mean().alias("monthly_mean"))


def daily_location_means(totals: DataFrame) -> DataFrame:
    """``date, latitude, longitude, avg_temperature, reading_count``, unrounded."""
    return totals.groupBy("date", *POSITION).agg(
        _mean().alias("avg_temperature"),
        F.sum("reading_count").alias("reading_count"),
    )


def first_dates(readings: DataFrame) -> DataFrame:
    """The earliest reading of each distinct temperature per station key and year."""
    return readings.groupBy("stn", "wban", _year().alias("year"), "temperature_c").agg(F.min("date").alias("date")).drop("year")


def daily_highs(readings: DataFrame) -> DataFrame:
    """The highest temperature per station key and date."""
    return readings.groupBy("stn", "wban", "date").agg(F.max("temperature_c").alias("temperature_c"))


def annual_extremes(located: DataFrame) -> DataFrame:
    """Lowest and highest reading per year and position, each with its earliest date.

    The readings are first reduced by a hash aggregation to the earliest date
    of each distinct temperature per year and position; the (temperature,
    date) ordering, which needs a sort-based aggregation, then runs over that
    much smaller table instead of over every reading.
    """
    per_value = located.groupBy(_year().alias("year"), *POSITION, "temperature_c").agg(
        F.min("date").alias("first_date"))
    low = F.min(F.struct(F.col("temperature_c").alias("t"), F.col("first_date").alias("d")))
    high = F.min(F.struct((-F.col("temperature_c")).alias("t"), F.col("first_date").alias("d")))
    return per_value.groupBy("year", *POSITION).agg(low.alias("lo"), high.alias("hi")).select(
        "year", *POSITION,
        F.col("lo.t").alias("min_temperature"), F.col("lo.d").alias("min_date"),
        (-F.col("hi.t")).alias("max_temperature"), F.col("hi.d").alias("max_date"))


def annual_means_day_weighted(totals: DataFrame) -> DataFrame:
    """Mean of daily means per year and position, so every day weighs the same."""
    daily = daily_location_means(totals)
    return daily.groupBy(_year().alias("year"), *POSITION).agg(
        report_round(F.avg("avg_temperature")).alias("avg_temperature"),
        F.count(F.lit(1)).alias("day_count"),
    )


def without_placeholders(readings: DataFrame) -> DataFrame:
    """Valid readings whose temperature is not the 9999.9 °F placeholder."""
    return readings.where(F.col("temperature_f") != F.lit(PLACEHOLDER_FAHRENHEIT))


def latitude_band(col: str = "latitude"):
    """The 10-degree band of a coordinate: floor(value / 10) * 10."""
    return (F.floor(F.col(col) / 10) * 10).cast("int")


def _band_totals(totals: DataFrame, with_longitude: bool) -> DataFrame:
    """Sums and counts per year and band, the fine level the rollup and cube start from."""
    bands = [latitude_band().alias("lat_band")]
    if with_longitude:
        bands.append(latitude_band("longitude").alias("lon_band"))
    return totals.groupBy(_year().alias("year"), *bands).agg(
        F.sum("temperature_sum").alias("_sum"), F.sum("reading_count").alias("_n"))


def _grouped_means(grouped) -> DataFrame:
    return grouped.agg(
        report_round(F.sum("_sum") / F.sum("_n")).alias("avg_temperature"),
        F.sum("_n").alias("reading_count"),
    )


def latitude_band_rollup(totals: DataFrame) -> DataFrame:
    """Means per (year, 10-degree band), per year, and overall (ROLLUP).

    The readings are first reduced to sums and counts per year and band, so
    the rollup's row expansion works on that small table, not on readings.
    """
    return _grouped_means(_band_totals(totals, False).rollup("year", "lat_band"))


def grid_cell_cube(totals: DataFrame) -> DataFrame:
    """Counts and means over every grouping of year, latitude band and longitude band (CUBE).

    As for the rollup, the eight-way expansion runs over per-cell sums and
    counts rather than over the readings.
    """
    return _grouped_means(_band_totals(totals, True).cube("year", "lat_band", "lon_band"))


def monthly_normals(totals: DataFrame, first_year: int = BASELINE_FIRST,
                    last_year: int = BASELINE_LAST, min_years: int = BASELINE_MIN_YEARS) -> DataFrame:
    """Mean of monthly means per position and calendar month over a base period."""
    monthly = monthly_means(totals.where(F.year("date").between(first_year, last_year)))
    return monthly.groupBy(*POSITION, "month").agg(
        F.avg("monthly_mean").alias("normal"), F.count(F.lit(1)).alias("year_count"),
    ).where(F.col("year_count") >= min_years).select(
        *POSITION, "month", report_round(F.col("normal")).alias("normal"), "year_count")


def monthly_anomalies(totals: DataFrame) -> DataFrame:
    """Each monthly mean minus its position's normal for that calendar month."""
    return anomalies_of_monthly_means(monthly_means(totals))


def anomalies_of_monthly_means(monthly: DataFrame, first_year: int = BASELINE_FIRST,
                               last_year: int = BASELINE_LAST, min_years: int = BASELINE_MIN_YEARS) -> DataFrame:
    """Each monthly mean minus its position's normal for that calendar month.

    Normals are the unrounded base-period means of monthly means (positions
    and months with fewer than ``min_years`` base years have none, and no
    anomalies). Both sides are aggregates, so the join is between small tables.
    """
    monthly = materialize(monthly)
    normals = monthly.where(F.col("year").between(first_year, last_year)).groupBy(*POSITION, "month").agg(
        F.avg("monthly_mean").alias("normal"), F.count(F.lit(1)).alias("years"),
    ).where(F.col("years") >= min_years).drop("years")
    return monthly.join(normals, [*POSITION, "month"]).select(
        "year", "month", *POSITION, "monthly_mean", "normal",
        (F.col("monthly_mean") - F.col("normal")).alias("anomaly"))


def annual_seasonal_amplitude(totals: DataFrame) -> DataFrame:
    """Warmest minus coldest monthly mean per year and position with all twelve months."""
    monthly = monthly_means(totals)
    warm = F.max(F.struct(F.col("monthly_mean").alias("m"), (-F.col("month")).alias("neg_month")))
    cold = F.min(F.struct(F.col("monthly_mean").alias("m"), F.col("month").alias("month")))
    return monthly.groupBy("year", *POSITION).agg(
        F.count(F.lit(1)).alias("months"), warm.alias("w"), cold.alias("c"),
    ).where(F.col("months") == 12).select(
        "year", *POSITION,
        report_round(F.col("w.m") - F.col("c.m")).alias("amplitude"),
        (-F.col("w.neg_month")).alias("warmest_month"),
        F.col("c.month").alias("coldest_month"))


def pooled_position_disagreement(totals: DataFrame) -> DataFrame:
    """Spread of the per-key annual means at positions shared by several keys."""
    per_key = totals.groupBy(_year().alias("year"), *POSITION, "stn", "wban").agg(_mean().alias("key_mean"))
    return per_key.groupBy("year", *POSITION).agg(
        F.count(F.lit(1)).alias("key_count"),
        report_round(F.max("key_mean") - F.min("key_mean")).alias("spread"),
    ).where(F.col("key_count") >= 2)


def coldest_locations(annual: DataFrame, bottom: int = 10) -> DataFrame:
    """Positions ranked per year from the coldest mean; ranks up to ``bottom``, ties kept."""
    w = Window.partitionBy("year").orderBy(F.col("avg_temperature").asc())
    return annual.select("year", *POSITION, "avg_temperature",
                         F.rank().over(w).alias("rank")).where(F.col("rank") <= bottom).select(
        "year", "rank", *POSITION, "avg_temperature")


def hottest_locations(annual: DataFrame, top: int = 10) -> DataFrame:
    """Positions ranked per year by mean temperature; ranks up to ``top``, ties kept.

    A rank filter over a window lets Spark insert a per-task group limit before
    the shuffle, so each task ships at most ``top`` tied groups per year.
    """
    w = Window.partitionBy("year").orderBy(F.col("avg_temperature").desc())
    return annual.select("year", *POSITION, "avg_temperature",
                         F.rank().over(w).alias("rank")).where(F.col("rank") <= top).select(
        "year", "rank", *POSITION, "avg_temperature")


def year_over_year_change(annual: DataFrame) -> DataFrame:
    """Change of each position's annual mean from its previous year with data."""
    w = Window.partitionBy(*POSITION).orderBy("year")
    prev = annual.select("year", *POSITION, "avg_temperature",
                         F.lag("year").over(w).alias("previous_year"),
                         F.lag("avg_temperature").over(w).alias("previous_avg"))
    return prev.where(F.col("previous_year").isNotNull()).select(
        "year", *POSITION, "previous_year", "avg_temperature",
        report_round(F.col("avg_temperature") - F.col("previous_avg")).alias("change"))


def warming_trend(annual: DataFrame, first_year: int = 1975, last_year: int = 2015,
                  min_years: int = 10) -> DataFrame:
    """Least-squares slope of the annual mean against year, per decade, per position."""
    span = annual.where(F.col("year").between(first_year, last_year))
    return span.groupBy(*POSITION).agg(
        (F.regr_slope("avg_temperature", F.col("year").cast("double")) * 10).alias("slope_per_decade"),
        F.count(F.lit(1)).alias("year_count"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
    ).where(F.col("year_count") >= min_years)


def anomaly_vs_baseline(sums: DataFrame, first_year: int = BASELINE_FIRST,
                        last_year: int = BASELINE_LAST,
                        min_years: int = BASELINE_MIN_YEARS) -> DataFrame:
    """Each annual mean minus its position's base-period mean of annual means."""
    sums = materialize(sums)
    baseline = sums.where(F.col("year").between(first_year, last_year)).groupBy(*POSITION).agg(
        F.avg("annual_mean").alias("baseline"), F.count(F.lit(1)).alias("years"),
    ).where(F.col("years") >= min_years).drop("years")
    return sums.join(baseline, POSITION).select(
        "year", *POSITION, "annual_mean", "baseline",
        (F.col("annual_mean") - F.col("baseline")).alias("anomaly"))


def approx_median_by_position(located: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per year and position (bounded-memory quantile sketch)."""
    return located.groupBy(_year().alias("year"), *POSITION).agg(
        F.percentile_approx("temperature_c", 0.5, accuracy).alias("median_estimate"),
        F.count(F.lit(1)).alias("reading_count"),
    )


def approx_quantiles_by_year(located: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of located readings per year."""
    q = F.percentile_approx("temperature_c", [0.05, 0.5, 0.95], accuracy)
    return located.groupBy(_year().alias("year")).agg(
        q.alias("q"), F.count(F.lit(1)).alias("reading_count"),
    ).select("year", F.col("q")[0].alias("q05"), F.col("q")[1].alias("q50"),
             F.col("q")[2].alias("q95"), "reading_count")
