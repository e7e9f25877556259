"""Analytics over each position's daily mean series.

The daily series is built first (one row per position and date), so every
window here is partitioned by position over at most one row per day: the
partition size is bounded by the length of the record, never by the number of
readings, whatever share of the readings a single position holds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tempatlas.operators.locate import POSITION
from tempatlas.session import materialize

HEAT_WAVE_CELSIUS = 32.0
HEAT_WAVE_MIN_DAYS = 3
MAX_FILLED_GAP_DAYS = 30
SEASONAL_MIN_DAYS = 60
TREND_ORIGIN_YEAR = 1995
DAYS_PER_YEAR = 365.25


def degree_base_celsius():
    """The 65 °F degree-day base in °C, computed as every °F value is converted."""
    return (F.lit(65.0) - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def degree_days(daily: DataFrame) -> DataFrame:
    """Heating and cooling degree days per position and year, base 65 °F."""
    base = degree_base_celsius()
    mean = F.col("avg_temperature")
    return daily.groupBy(F.year("date").cast("int").alias("year"), *POSITION).agg(
        F.sum(F.greatest(F.lit(0.0), base - mean)).alias("heating_degree_days"),
        F.sum(F.greatest(F.lit(0.0), mean - base)).alias("cooling_degree_days"),
        F.count(F.lit(1)).alias("day_count"),
    )


def first_autumn_frost(daily: DataFrame) -> DataFrame:
    """First date from 1 July with a daily mean below 0 °C, per northern position and year."""
    frost = daily.where((F.col("latitude") >= 0) & (F.month("date") >= 7)
                        & (F.col("avg_temperature") < 0.0))
    first = F.min(F.struct(F.col("date").alias("d"), F.col("avg_temperature").alias("m")))
    return frost.groupBy(F.year("date").cast("int").alias("year"), *POSITION).agg(
        first.alias("f")).select("year", *POSITION, F.col("f.d").alias("frost_date"),
                                 F.col("f.m").alias("frost_mean"))


def heat_wave_runs(daily: DataFrame, threshold: float = HEAT_WAVE_CELSIUS,
                   min_days: int = HEAT_WAVE_MIN_DAYS) -> DataFrame:
    """Maximal runs of consecutive hot dates per position (gaps and islands)."""
    hot = daily.where(F.col("avg_temperature") >= threshold)
    w = Window.partitionBy(*POSITION).orderBy("date")
    islands = hot.select(*POSITION, "date", "avg_temperature",
                         (F.unix_date("date") - F.row_number().over(w)).alias("island"))
    return islands.groupBy(*POSITION, "island").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"), F.max("avg_temperature").alias("peak_mean"),
    ).where(F.col("days") >= min_days).drop("island")


def rolling_7day_means(daily: DataFrame) -> DataFrame:
    """Trailing seven-day mean of daily means per position; missing dates are skipped."""
    w = Window.partitionBy(*POSITION).orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return daily.select(*POSITION, "date",
                        F.avg("avg_temperature").over(w).alias("rolling_mean"),
                        F.count(F.lit(1)).over(w).cast("int").alias("day_count"))


def record_high_days(located: DataFrame) -> DataFrame:
    """Dates whose highest reading beats every earlier date's highest at that position."""
    day_max = located.groupBy("date", *POSITION).agg(F.max("temperature_c").alias("record"))
    w = Window.partitionBy(*POSITION).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = day_max.select(*POSITION, "date", "record",
                               F.max("record").over(w).alias("previous_record"))
    return with_prev.where(F.col("previous_record").isNull()
                           | (F.col("record") > F.col("previous_record")))


def gap_fill_daily_means(daily: DataFrame, max_gap: int = MAX_FILLED_GAP_DAYS) -> DataFrame:
    """Observed daily means plus linearly interpolated values inside short gaps."""
    w = Window.partitionBy(*POSITION).orderBy("date")
    framed = daily.select(*POSITION, "date", F.col("avg_temperature").alias("value"),
                          F.lead("date").over(w).alias("next_date"),
                          F.lead("avg_temperature").over(w).alias("next_value"))
    observed = framed.select(*POSITION, "date", "value", F.lit(False).alias("filled"))
    span = F.datediff("next_date", "date")
    gaps = framed.where((span > 1) & (span - 1 <= max_gap)).select(
        *POSITION, "date", "value", "next_value", span.alias("span"),
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next_date", 1))).alias("day"))
    offset = F.datediff("day", "date")
    filled = gaps.select(
        *POSITION, F.col("day").alias("date"),
        (F.col("value") + (F.col("next_value") - F.col("value")) * offset / F.col("span")).alias("value"),
        F.lit(True).alias("filled"))
    return observed.unionByName(filled)


def _design(date_col: str = "date"):
    angle = F.lit(2 * np.pi) * (F.dayofyear(date_col) - 1) / F.lit(DAYS_PER_YEAR)
    return [F.lit(1.0), F.cos(angle), F.sin(angle),
            (F.year(date_col) - F.lit(TREND_ORIGIN_YEAR)).cast("double")]


def cycle_value(date_col: str = "date"):
    """The fitted cycle on a date, from the coefficient columns ``a``, ``b``, ``c`` and ``e``."""
    x = _design(date_col)
    return F.col("a") * x[0] + F.col("b") * x[1] + F.col("c") * x[2] + F.col("e") * x[3]


def cycle_coefficients(daily: DataFrame, min_days: int = SEASONAL_MIN_DAYS) -> DataFrame:
    """The least-squares coefficients of each position's seasonal cycle and trend.

    Positions with fewer than ``min_days`` dates or without a unique solution
    have no row. The normal equations are summed by Spark per position (ten
    cross products and four right-hand sides, partially aggregated), and the
    4x4 systems are solved in Arrow batches.
    """
    x = _design()
    y = F.col("avg_temperature")
    xtx = [F.sum(x[i] * x[j]) for i in range(4) for j in range(4)]
    xty = [F.sum(x[i] * y) for i in range(4)]
    sums = daily.groupBy(*POSITION).agg(
        F.array(*xtx).alias("xtx"), F.array(*xty).alias("xty"),
        F.count(F.lit(1)).alias("day_count"),
    ).where(F.col("day_count") >= min_days)

    def solve(batches):
        # Defined inside the job so it ships to Python workers by value.
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                xtx_m = np.array(row.xtx, dtype=float).reshape(4, 4)
                if np.linalg.matrix_rank(xtx_m) < 4:
                    continue
                beta = np.linalg.solve(xtx_m, np.array(row.xty, dtype=float))
                out.append((row.latitude, row.longitude, *beta.tolist(), row.day_count))
            yield pd.DataFrame(out, columns=["latitude", "longitude", "a", "b", "c", "e", "day_count"])

    return sums.mapInPandas(
        solve,
        "latitude double, longitude double, a double, b double, c double, e double, day_count long")


def seasonal_cycle_fit(daily: DataFrame, min_days: int = SEASONAL_MIN_DAYS) -> DataFrame:
    """Least-squares fit of mean = a + b cos + c sin (annual cycle) + e (year - 1995).

    The residuals are summed by a second Spark aggregation against the fitted coefficients.
    """
    daily = materialize(daily)
    coef = cycle_coefficients(daily, min_days)
    fitted = daily.join(coef, POSITION)
    resid = F.col("avg_temperature") - cycle_value()
    sse = fitted.groupBy(*POSITION).agg(F.sum(resid * resid).alias("sse"))
    return coef.join(sse, POSITION).select(
        *POSITION, "a", "b", "c", "e", F.sqrt(F.col("sse") / F.col("day_count")).alias("rmse"),
        "day_count")
