"""Monthly departures from a position's own climate, to find breaks and faulty positions.

Everything starts from monthly means (one row per position and month), so the
windows here hold at most one row per month of the record.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from tempatlas.functions.geo import EARTH_RADIUS_KM, cube_side, cubes_in_reach, home_cube
from tempatlas.functions.parsing import report_round
from tempatlas.operators.locate import POSITION

BREAK_MIN_YEARS = 10
# A series of about 40 years without a jump exceeds this statistic in one case of twenty.
BREAK_CRITICAL = 8.1
NEIGHBOUR_KM = 1200.0
MONTHS = [f"month_{number}" for number in range(1, 13)]
# Sides of the cubes in which neighbours are compared, as a multiple of the distance; at least 2.
REGION_SIDE = 3
# Positions whose distances to all others in reach are held at once.
POSITIONS_AT_ONCE = 256
CELL_DEG = 5


def monthly_departures(monthly: DataFrame) -> DataFrame:
    """Each monthly mean minus the average of the position's means for that calendar month."""
    same_month = Window.partitionBy(*POSITION, "month")
    # Whole positions are kept together, as what follows goes by position too.
    return monthly.repartition(*POSITION).select("year", "month", *POSITION, (
        F.col("monthly_mean") - F.avg("monthly_mean").over(same_month)).alias("departure"))


def series_breaks(departures: DataFrame, min_years: int = BREAK_MIN_YEARS) -> DataFrame:
    """The year in which each position's series most likely jumps (standard normal homogeneity test).

    A year's value is the mean of its departures. The values are standardised,
    and for each way to cut the series in two the statistic is
    ``k * mean(first k)^2 + (n - k) * mean(rest)^2``. The largest one names the
    break, at the earliest cut where it ties to 9 places. Positions with fewer
    than ``min_years`` years or with a constant series have no row.
    """
    annual = departures.groupBy(*POSITION, "year").agg(F.avg("departure").alias("value"))
    whole = Window.partitionBy(*POSITION)
    ordered = whole.orderBy("year")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    measured = annual.select(
        *POSITION, "value", F.lead("year").over(ordered).alias("next_year"),
        F.count(F.lit(1)).over(so_far).alias("k"), F.count(F.lit(1)).over(whole).alias("n"),
        F.avg("value").over(so_far).alias("before"), F.sum("value").over(so_far).alias("sum_before"),
        F.sum("value").over(whole).alias("sum_all"), F.stddev_samp("value").over(whole).alias("spread"),
        (F.max("value").over(whole) > F.min("value").over(whole)).alias("varies"))
    cuts = measured.where((F.col("n") >= min_years) & F.col("varies") & F.col("next_year").isNotNull()).withColumn(
        "after", (F.col("sum_all") - F.col("sum_before")) / (F.col("n") - F.col("k")))
    mean = F.col("sum_all") / F.col("n")
    first, rest = (F.col("before") - mean) / F.col("spread"), (F.col("after") - mean) / F.col("spread")
    scored = cuts.withColumn("statistic", F.col("k") * first * first + (F.col("n") - F.col("k")) * rest * rest)
    best = F.max_by(F.struct("next_year", "statistic", (F.col("after") - F.col("before")).alias("shift"), "n"),
                    F.struct(F.round("statistic", 9), -F.col("k")))
    return scored.groupBy(*POSITION).agg(best.alias("b")).select(
        *POSITION, F.col("b.next_year").alias("break_year"), "b.statistic", "b.shift", F.col("b.n").alias("year_count"))


def neighbour_medians(year: pd.DataFrame, km: float) -> pd.DataFrame:
    """A year's departures with their neighbours' median, for the positions of one region.

    ``year`` has a row per position, a column per month of ``MONTHS`` and
    ``inside``, which is false for positions that are neighbours only.
    """
    departures = np.ascontiguousarray(year[MONTHS].to_numpy(dtype=float).T)
    latitude, longitude = np.radians(year["latitude"].to_numpy()), np.radians(year["longitude"].to_numpy())
    points = np.column_stack([np.cos(latitude) * np.cos(longitude), np.cos(latitude) * np.sin(longitude), np.sin(latitude)])
    inside = np.flatnonzero(year["inside"])
    medians, counts = np.full((len(inside), len(MONTHS)), np.nan), np.zeros((len(inside), len(MONTHS)), dtype=np.int64)
    every_month = np.arange(len(MONTHS))
    for start in range(0, len(inside), POSITIONS_AT_ONCE):
        some = inside[start:start + POSITIONS_AT_ONCE]
        near = points[some] @ points.T >= np.cos(km / EARTH_RADIUS_KM)
        near[np.arange(len(some)), some] = False
        for row, neighbours in enumerate(near, start):
            found = np.flatnonzero(neighbours)
            if len(found):
                # Missing months are NaN, which sorts last.
                ordered = np.sort(departures.take(found, axis=1), axis=1)
                counts[row] = n = len(found) - np.isnan(ordered).sum(axis=1)
                medians[row] = (ordered[every_month, np.maximum(n - 1, 0) // 2] + ordered[every_month, np.minimum(n // 2, len(found) - 1)]) / 2
    own = departures[:, inside].T
    row, month = np.nonzero(~np.isnan(own) & (counts > 0))
    at = inside[row]
    return pd.DataFrame({
        "latitude": year["latitude"].to_numpy()[at], "longitude": year["longitude"].to_numpy()[at], "year": year["year"].to_numpy()[at],
        "month": month + 1, "departure": own[row, month], "median": medians[row, month], "neighbour_count": counts[row, month]})


def with_neighbour_medians(departures: DataFrame, km: float = NEIGHBOUR_KM) -> DataFrame:
    """Each departure with the ``median`` of the other positions' within ``km`` in the same month.

    A month without neighbours has no row. Pairs of positions outnumber the
    positions by far, so they are never stored: the globe is cut into cubes,
    and a cube's positions meet those in reach of it one year at a time. A
    position is copied to the few cubes it is in reach of, however many
    neighbours it has.
    """
    reach = cube_side(km)
    side = REGION_SIDE * reach
    years = departures.groupBy(*POSITION, "year").agg(
        *[F.max(F.when(F.col("month") == number, F.col("departure"))).alias(name) for number, name in enumerate(MONTHS, 1)])
    place = F.col("latitude"), F.col("longitude")
    regions = years.withColumn("region", F.explode(cubes_in_reach(*place, side, reach))).withColumn(
        "inside", F.col("region") == home_cube(*place, side))
    return regions.groupBy("region", "year").applyInPandas(
        lambda year: neighbour_medians(year, km),
        "latitude double, longitude double, year int, month int, departure double, median double, neighbour_count long")


def neighbour_differences(departures: DataFrame) -> DataFrame:
    """Each departure against its neighbours' median, rounded for reporting."""
    return with_neighbour_medians(departures).select(
        *POSITION, "year", "month", report_round(F.col("departure")).alias("departure"),
        report_round(F.col("median")).alias("neighbour_median"),
        report_round(F.col("departure") - F.col("median")).alias("difference"), "neighbour_count")


def run_levels(offsets: np.ndarray, min_years: int = BREAK_MIN_YEARS, critical: float = BREAK_CRITICAL) -> np.ndarray:
    """The mean offset of each year's run, once no run of a position's series splits any more.

    A run splits where the statistic of :func:`series_breaks` is largest, if that exceeds ``critical``.
    """
    n = len(offsets)
    if n >= min_years and offsets.max() > offsets.min():
        scores = (offsets - offsets.mean()) / offsets.std(ddof=1)
        first = np.arange(1, n)
        so_far = np.cumsum(scores)[:-1]
        statistic = np.round(so_far ** 2 / first + (scores.sum() - so_far) ** 2 / (n - first), 9)
        if statistic.max() > critical:
            cut = int(statistic.argmax()) + 1
            return np.concatenate([run_levels(part, min_years, critical) for part in (offsets[:cut], offsets[cut:])])
    return np.full(n, offsets.mean())


def homogeneity_adjustments(departures: DataFrame) -> DataFrame:
    """What to add to each annual mean so that jumps its neighbours do not share vanish.

    A year's offset is the mean of its monthly differences from the neighbours'
    median. The latest run of a position keeps its level; earlier ones are moved
    to it. Columns: ``year, latitude, longitude, adjustment``; a year without
    neighbours has no row. Each position's series is one short array.
    """
    @F.pandas_udf("array<double>")
    def adjustments(series: pd.Series) -> pd.Series:
        levels = (run_levels(np.asarray(offsets, dtype=float)) for offsets in series)
        return pd.Series([level[-1] - level for level in levels])

    offsets = with_neighbour_medians(departures).groupBy(*POSITION, "year").agg(
        F.avg(F.col("departure") - F.col("median")).alias("offset"))
    series = offsets.groupBy(*POSITION).agg(F.array_sort(F.collect_list(F.struct("year", "offset"))).alias("series"))
    adjusted = series.select(*POSITION, F.col("series.year").alias("years"), adjustments("series.offset").alias("adjustments"))
    return adjusted.select(*POSITION, F.inline(F.arrays_zip("years", "adjustments"))).select(
        F.col("years").alias("year"), *POSITION, F.col("adjustments").alias("adjustment"))


def cell_anomalies(anomalies: DataFrame) -> DataFrame:
    """Mean anomaly per month and 5-degree cell: ``year, month, south, west, anomaly, positions``.

    The North Pole belongs to the cell below it, and longitude 180 is -180.
    """
    south = F.least(F.floor(F.col("latitude") / CELL_DEG) * CELL_DEG, F.lit(90 - CELL_DEG))
    longitude = F.when(F.col("longitude") == 180, F.lit(-180.0)).otherwise(F.col("longitude"))
    return anomalies.groupBy("year", "month", south.alias("south"), (F.floor(longitude / CELL_DEG) * CELL_DEG).alias("west")).agg(
        F.avg("anomaly").alias("anomaly"), F.count(F.lit(1)).alias("positions"))


def cell_area():
    """A cell's share of the globe, up to a factor common to all."""
    return F.sin(F.radians(F.col("south") + CELL_DEG)) - F.sin(F.radians(F.col("south")))


def global_monthly_anomaly(anomalies: DataFrame) -> DataFrame:
    """The anomaly of each month over all positions, averaged by cell and weighted by area."""
    return cell_anomalies(anomalies).groupBy("year", "month").agg(
        report_round(F.sum(F.col("anomaly") * cell_area()) / F.sum(cell_area())).alias("anomaly"),
        F.count(F.lit(1)).alias("cell_count"), F.sum("positions").alias("position_count"))
