"""Return levels of annual maxima: how hot the hottest day gets once in many years.

The generalised extreme value distribution is fitted by L-moments: it is the
one whose first three L-moments equal those of a position's annual maxima.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tempatlas.operators.locate import POSITION

MIN_YEARS = 20
RETURN_YEARS = (10, 50)


def annual_maxima(located: DataFrame) -> DataFrame:
    """The highest ``temperature_c`` per year and position."""
    return located.groupBy(F.year("date").alias("year"), *POSITION).agg(F.max("temperature_c").alias("maximum"))


def fitted_shape(skewness: float) -> float:
    """The shape k whose distribution has this L-skewness (between -1 and 1), to full precision.

    L-skewness is 2 (1 - 3^-k) / (1 - 2^-k) - 3 and falls as k grows from -1.
    """
    def l_skewness(k: float) -> float:
        ratio = math.log(3) / math.log(2) if k == 0 else math.expm1(-k * math.log(3)) / math.expm1(-k * math.log(2))
        return 2 * ratio - 3

    low, high = -1.0, 100.0
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if l_skewness(middle) > skewness else (low, middle)
    return high


def gamma_minus_one(k: float) -> float:
    """(gamma(1 + k) - 1) / k, also where k is close or equal to 0."""
    if abs(k) < 1e-5:
        return -np.euler_gamma + k * (np.euler_gamma ** 2 / 2 + math.pi ** 2 / 12)
    return (math.gamma(1 + k) - 1) / k


def return_levels(maxima: Sequence[float], years: Sequence[int] = RETURN_YEARS) -> list[float | None]:
    """The levels exceeded once in so many years on average; none where no distribution fits.

    That is so when at most one maximum differs from the rest. ``maxima`` is sorted.
    """
    n = len(maxima)
    if n < 3 or maxima[0] == maxima[n - 2] or maxima[1] == maxima[n - 1]:
        return [None] * len(years)
    # Measured from the middle value, so that no digits are lost to the common part.
    base = maxima[n // 2]
    x, rank = np.asarray(maxima) - base, np.arange(n)
    b0, b1, b2 = x.mean(), (x * rank).mean() / (n - 1), (x * rank * (rank - 1)).mean() / ((n - 1) * (n - 2))
    spread, third = 2 * b1 - b0, 6 * b2 - 6 * b1 + b0
    k = fitted_shape(third / spread)
    scale = spread / (math.log(2) if k == 0 else -math.expm1(-k * math.log(2)) / k) / math.gamma(1 + k)
    levels = []
    for period in years:
        log_rate = math.log(-math.log1p(-1 / period))
        power = log_rate if k == 0 else math.expm1(k * log_rate) / k
        levels.append(float(base + b0 + scale * (gamma_minus_one(k) - power)))
    return levels


def hot_day_return_levels(maxima: DataFrame, min_years: int = MIN_YEARS) -> DataFrame:
    """Per position with at least ``min_years`` years: the 10- and 50-year levels of its annual maxima.

    A position's maxima, one per year, are fitted together in an Arrow batch of positions.
    """
    series = maxima.groupBy(*POSITION).agg(
        F.sort_array(F.collect_list("maximum")).alias("maxima"), F.count(F.lit(1)).alias("year_count")).where(F.col("year_count") >= min_years)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            levels = pd.DataFrame([return_levels(m) for m in batch["maxima"]], columns=["level_10", "level_50"], dtype=float)
            yield pd.concat([batch[POSITION], levels, batch["year_count"]], axis=1)

    return series.mapInPandas(fit, "latitude double, longitude double, level_10 double, level_50 double, year_count long")
