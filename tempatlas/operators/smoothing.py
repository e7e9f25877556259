"""A position's temperature on every day, estimated from its scattered readings.

The true temperature is a known seasonal cycle plus a departure that fades from
day to day; daily means measure it with an error. A Kalman filter runs forward
through the days and a smoother back, so each day's estimate uses the readings
before and after it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tempatlas.operators.locate import POSITION
from tempatlas.operators.series import cycle_value

DEPARTURE_VARIANCE = 16.0
DAY_CORRELATION = 0.8
MEAN_VARIANCE = 1.0


def smoothed_departures(days: np.ndarray, values: np.ndarray, variance: float = DEPARTURE_VARIANCE,
                        correlation: float = DAY_CORRELATION, error: float = MEAN_VARIANCE) -> tuple[np.ndarray, np.ndarray]:
    """The expected departure and its variance on every day from the first to the last of ``days``."""
    span = int(days[-1] - days[0]) + 1
    measured: list[float | None] = [None] * span
    for day, value in zip((days - days[0]).tolist(), values.tolist()):
        measured[day] = value
    # Forward: what each day looks like before and after its own mean is known.
    added = variance * (1 - correlation * correlation)
    level, spread = 0.0, variance
    before, after = [], []
    for value in measured:
        before.append((level, spread))
        if value is not None:
            gain = spread / (spread + error)
            level += gain * (value - level)
            spread *= 1 - gain
        after.append((level, spread))
        level, spread = correlation * level, correlation * correlation * spread + added
    # Backward: correct each day by what the next one turned out to be.
    level, spread = after[-1]
    smoothed = [(level, spread)]
    for day in range(span - 2, -1, -1):
        (own, own_spread), (expected, expected_spread) = after[day], before[day + 1]
        weight = correlation * own_spread / expected_spread
        level = own + weight * (level - expected)
        spread = own_spread + weight * weight * (spread - expected_spread)
        smoothed.append((level, spread))
    levels, spreads = np.array(smoothed[::-1]).T
    return levels, spreads


def smoothed_daily_series(daily: DataFrame, cycles: DataFrame) -> DataFrame:
    """``latitude, longitude, date, estimate, standard_error`` for every date of a position's record.

    ``daily`` holds daily means and ``cycles`` the coefficients of the seasonal
    cycles (see ``cycle_coefficients``); positions without one are left out. A
    position's series, one row per day at most, is smoothed by one task.
    """
    coefficients = cycles.select(*POSITION, "a", "b", "c", "e")
    departures = daily.join(coefficients, POSITION).select(
        *POSITION, F.unix_date("date").alias("day"), (F.col("avg_temperature") - cycle_value("date")).alias("departure"))

    def smooth(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        days = series["day"].to_numpy()
        levels, spreads = smoothed_departures(days, series["departure"].to_numpy())
        return pd.DataFrame({"latitude": series["latitude"].iloc[0], "longitude": series["longitude"].iloc[0],
                             "day": np.arange(days[0], days[-1] + 1), "departure": levels, "standard_error": np.sqrt(spreads)})

    smoothed = departures.groupBy(*POSITION).applyInPandas(
        smooth, "latitude double, longitude double, day int, departure double, standard_error double")
    dated = smoothed.withColumn("date", F.date_from_unix_date("day"))
    return dated.join(coefficients, POSITION).select(
        *POSITION, "date", (cycle_value("date") + F.col("departure")).alias("estimate"), "standard_error")
