"""The reporting network: when stations reported, and how many were active."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tempatlas.operators.locate import KEY

SESSION_GAP_DAYS = 30
# 2^14 registers keep the standard error of a count near 0.8%.
SKETCH_LG_K = 14


def span_totals(readings: DataFrame, gap_days: int) -> DataFrame:
    """Readings summed up per key and span of days that is too short for a gap of more than ``gap_days``.

    Columns: the key, ``span``, ``start_date, end_date`` (first and last reading
    date), ``days`` (distinct dates) and ``readings``.
    """
    # A span's days are marked in the bits of a long.
    place = F.pmod(F.unix_date("date"), F.lit(min(gap_days + 1, 63)))
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    return readings.groupBy(*KEY, (F.unix_date("date") - place).alias("span")).agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.bit_count(F.bit_or(mark)).alias("days"), F.count(F.lit(1)).alias("readings"))


def reporting_sessions(readings: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """The stretches in which each key reported with at most ``gap_days`` between two reading dates.

    Dates of one span always belong to one session, so a session window meets
    one row per span however often a station reports. Windows reach half a day
    past the largest gap, which keeps whole days clear of their edges, and are
    measured in hours, which no change of the clock lengthens.
    """
    midnight = F.timestamp_seconds(F.unix_date("start_date").cast("long") * 86_400)
    reach = F.make_interval(hours=(F.datediff("end_date", "start_date") + gap_days) * 24 + 12)
    return span_totals(readings, gap_days).groupBy(*KEY, F.session_window(midnight, reach).alias("session")).agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
        F.sum("days").alias("day_count"), F.sum("readings").alias("reading_count")).drop("session")


def monthly_key_sketches(readings: DataFrame) -> DataFrame:
    """One small summary per month of the keys with a reading dated in it: ``month, keys``.

    Equal keys of a month are dropped before they reach the sketch, partly
    within each task, so a station that reports often costs no more.
    """
    # Keys come from comma-separated lines, so a comma cannot be part of one.
    keys = readings.select(F.trunc("date", "month").alias("month"), F.concat_ws(",", *KEY).alias("key")).distinct()
    return keys.groupBy("month").agg(F.hll_sketch_agg("key", SKETCH_LG_K).alias("keys"))


def distinct_keys_between(sketches: DataFrame, first_month, last_month) -> DataFrame:
    """The estimated number of keys that reported in a range of months, in one row."""
    months = sketches.where(F.col("month").between(F.lit(first_month), F.lit(last_month)))
    return months.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("keys")), F.lit(0)).cast("double").alias("distinct_keys"))


def trailing_distinct_keys(sketches: DataFrame, months: int = 12) -> DataFrame:
    """For each month of the record, the keys that reported in it or the ``months - 1`` before it.

    Every summary is handed to the months that look back on it and merged there.
    A key counts once however many months it reported in.
    """
    ends = sketches.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    calendar = ends.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    seen = sketches.select(F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months("month", k))).alias("month"), "keys")
    counts = seen.groupBy("month").agg(F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("n"))
    return calendar.join(counts, "month", "left").select("month", F.coalesce("n", F.lit(0)).cast("double").alias("distinct_keys"))
