"""Exact medians without gathering a group into one task, and MAD outlier flags.

A median needs the sorted values of its group, and one position may hold a
large share of all readings. Instead of collecting values, each group is
reduced to a histogram of distinct values with counts (partially aggregated on
the map side); temperatures take few distinct values, so an exact percentile
weighted by those counts needs memory for the distinct values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tempatlas.operators.joins import join_dimension
from tempatlas.operators.locate import POSITION
from tempatlas.session import materialize

OUTLIER_MADS = 5.0


def weighted_median(hist: DataFrame, keys: list[str], value: str, weight: str,
                    out: str = "median") -> DataFrame:
    """Exact median per ``keys`` of a histogram of ``value`` with counts ``weight``.

    Spark's exact ``percentile`` aggregate with a frequency column keeps one
    count per distinct value and merges partial results, so the work grows
    with the distinct values of a group, never with its readings. For even
    totals the result is the mean of the two middle values.
    """
    return hist.groupBy(*keys).agg(F.percentile(F.col(value), 0.5, F.col(weight)).alias(out))


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``keys``, via a partially aggregated value histogram."""
    hist = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    return weighted_median(hist, keys, value, "_n", out)


def flag_outlier_readings(located: DataFrame, mads: float = OUTLIER_MADS) -> DataFrame:
    """Located readings more than ``mads`` median absolute deviations from their
    position's median for the calendar month (over all years).

    The readings are scanned twice: once into a histogram (checkpointed, one
    row per position, month and distinct value) from which both the median
    and the median absolute deviation are computed, and once to flag.
    """
    keys = [*POSITION, "month"]
    values = located.select("line_id", *POSITION, F.month("date").alias("month"), "temperature_c")
    hist = materialize(values.groupBy(*keys, "temperature_c").agg(F.count(F.lit(1)).alias("_n")))
    median = weighted_median(hist, keys, "temperature_c", "_n")
    deviations = hist.join(median, keys).groupBy(
        *keys, F.abs(F.col("temperature_c") - F.col("median")).alias("dev")).agg(F.sum("_n").alias("_n"))
    mad = weighted_median(deviations, keys, "dev", "_n", "mad").where(F.col("mad") > 0)
    stats = materialize(median.join(mad, keys))
    flagged = join_dimension(values, stats, keys).where(
        F.abs(F.col("temperature_c") - F.col("median")) > F.lit(mads) * F.col("mad"))
    return flagged.select("line_id", *POSITION, "temperature_c", "median", "mad").dropDuplicates(
        ["line_id", *POSITION])
