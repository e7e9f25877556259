"""Data-quality reports over the catalogue and the reading lines.

Each report is a grouped aggregation. Where a report needs a per-key distinct
count or a join between readings and the catalogue, the readings are first
reduced to one row per key (or per key and date), so the join and the second
aggregation never see individual readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tempatlas.functions.parsing import PLACEHOLDER_FAHRENHEIT, end_of_day_micros
from tempatlas.operators.joins import join_dimension

KEY = ["stn", "wban"]
DAY_MICROS = 86_400_000_000
LATE_AFTER_DAYS = 30


def station_key_conflicts(kept: DataFrame) -> DataFrame:
    """Keys listed with two or more distinct rounded positions."""
    per_position = kept.groupBy(*KEY, "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    return per_position.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("position_count"), F.sum("n").alias("line_count"),
    ).where(F.col("position_count") >= 2)


def repeated_station_lines(station_lines: DataFrame) -> DataFrame:
    """Catalogue line texts occurring more than once, verbatim."""
    return station_lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    ).where(F.col("copies") >= 2)


def pooled_locations(kept: DataFrame) -> DataFrame:
    """Rounded positions reached by two or more distinct keys."""
    per_key = kept.groupBy("latitude", "longitude", *KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("station_count"), F.sum("n").alias("line_count"),
    ).where(F.col("station_count") >= 2)


def reading_key_summary(readings: DataFrame) -> DataFrame:
    """Per key: number of valid lines and first and last reading date."""
    return readings.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("reading_count"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))


def unmatched_reading_keys(readings: DataFrame, kept: DataFrame) -> DataFrame:
    """Reading keys that match no kept catalogue line, with their volume and date span."""
    catalogue_keys = kept.select(*KEY).distinct()
    return join_dimension(reading_key_summary(readings), catalogue_keys, KEY, "left_anti")


def stations_without_readings(kept: DataFrame, readings: DataFrame) -> DataFrame:
    """Kept catalogue keys without any valid reading."""
    lines = kept.groupBy(*KEY).agg(F.count(F.lit(1)).alias("line_count"))
    reporting = readings.select(*KEY).distinct()
    return lines.join(reporting, KEY, "left_anti")


def repeated_reading_lines(reading_lines: DataFrame) -> DataFrame:
    """Lines repeated verbatim within one file, with their id and arrival span."""
    return reading_lines.groupBy("file_name", "line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
    ).where(F.col("copies") >= 2)


def placeholder_temperature_counts(readings: DataFrame) -> DataFrame:
    """Per year and key: placeholder (9999.9 °F) readings and all readings."""
    is_placeholder = F.col("temperature_f") == F.lit(PLACEHOLDER_FAHRENHEIT)
    return readings.groupBy("year", *KEY).agg(
        F.count(F.when(is_placeholder, F.lit(1))).alias("placeholder_count"),
        F.count(F.lit(1)).alias("reading_count"),
    ).where(F.col("placeholder_count") > 0)


def key_days(readings: DataFrame) -> DataFrame:
    """One row per key and date with the number of valid lines that day."""
    return readings.groupBy(*KEY, "date").agg(F.count(F.lit(1)).alias("lines"))


def station_activity_periods(readings: DataFrame) -> DataFrame:
    """First and last date, line count and distinct-day count per key."""
    return key_days(readings).groupBy(*KEY).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum("lines").alias("reading_count"), F.count(F.lit(1)).alias("day_count"))


def station_year_coverage(readings: DataFrame) -> DataFrame:
    """Share of the calendar year's days on which a key reported."""
    per_year = key_days(readings).groupBy(*KEY, F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("days_observed"))
    days_in_year = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    return per_year.select(*KEY, "year", "days_observed",
                           days_in_year.cast("int").alias("days_in_year")).withColumn(
        "coverage", F.col("days_observed") / F.col("days_in_year"))


def late_arrival_profile(readings_with_file: DataFrame, late_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per file: valid lines, lines with an arrival time, late lines, largest delay in days."""
    delay = F.unix_micros("received_at") - end_of_day_micros(F.col("date"))
    return readings_with_file.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count("received_at").alias("timed_lines"),
        F.count(F.when(delay > F.lit(late_days * DAY_MICROS), F.lit(1))).alias("late_lines"),
        F.floor(F.max(delay) / F.lit(DAY_MICROS)).cast("long").alias("max_delay_days"),
    )


def multi_report_days(readings: DataFrame) -> DataFrame:
    """Per key and year: dates with two or more lines, the busiest date, all lines."""
    return key_days(readings).groupBy(*KEY, F.year("date").cast("int").alias("year")).agg(
        F.count(F.when(F.col("lines") >= 2, F.lit(1))).alias("multi_days"),
        F.max("lines").alias("max_per_day"), F.sum("lines").alias("reading_count"),
    ).where(F.col("multi_days") > 0)


def longest_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Per key: the longest run of days without a reading between two reporting days."""
    days = readings.select(*KEY, "date").distinct()
    w = Window.partitionBy(*KEY).orderBy("date")
    gaps = days.select(*KEY, F.date_add(F.lag("date").over(w), 1).alias("gap_start"),
                       F.date_sub("date", 1).alias("gap_end")).where(
        F.col("gap_start") <= F.col("gap_end")).withColumn(
        "gap_days", (F.datediff("gap_end", "gap_start") + 1).cast("long"))
    longest = F.min(F.struct((-F.col("gap_days")).alias("neg"), "gap_start", "gap_end"))
    return gaps.groupBy(*KEY).agg(longest.alias("g"), F.count(F.lit(1)).alias("gap_count")).select(
        *KEY, "g.gap_start", "g.gap_end", (-F.col("g.neg")).alias("gap_days"), "gap_count")


def simple_upper(text: Column) -> Column:
    """Upper case, character by character: one whose upper case is longer, as in ``ß``, stays as it is."""
    def upper(c: Column) -> Column:
        return F.when(F.char_length(F.upper(c)) == 1, F.upper(c)).when(F.char_length(F.initcap(c)) == 1, F.initcap(c)).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), upper), "")


def normal_key_part(col: str):
    """Trimmed, upper-cased, without leading zeros ('0' kept for an all-zero part)."""
    text = simple_upper(F.trim(F.col(col)))
    return F.when(text.rlike(r"^0+\z"), F.lit("0")).otherwise(F.regexp_replace(text, r"^0+", ""))


def reading_key_near_misses(readings: DataFrame, kept: DataFrame) -> DataFrame:
    """Unmatched reading keys paired with catalogue keys equal up to case, spaces, zeros."""
    unmatched = unmatched_reading_keys(readings, kept).select(
        *KEY, "reading_count", normal_key_part("stn").alias("ns"), normal_key_part("wban").alias("nw"))
    catalogue = kept.select(F.col("stn").alias("catalogue_stn"), F.col("wban").alias("catalogue_wban")
                            ).distinct().select(
        "catalogue_stn", "catalogue_wban", normal_key_part("catalogue_stn").alias("ns"),
        normal_key_part("catalogue_wban").alias("nw"))
    pairs = unmatched.join(catalogue, ["ns", "nw"])
    return pairs.where((F.col("stn") != F.col("catalogue_stn")) | (F.col("wban") != F.col("catalogue_wban"))
                       ).select(*KEY, "catalogue_stn", "catalogue_wban", "reading_count")


def heavy_station_keys(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys supplying at least ``share`` of all valid lines, with their line counts.

    Counts are exact (a partially aggregated group-by); the total comes from a
    scalar subquery over the same per-key counts.
    """
    counts = readings.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(share)).select(
        *KEY, F.col("n").cast("double").alias("line_count_estimate"))


def approx_distinct_keys_per_year(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct keys reporting each year."""
    return readings.groupBy("year").agg(
        F.approx_count_distinct(F.struct(*KEY), rsd).cast("double").alias("distinct_keys"))
