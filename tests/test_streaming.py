"""Streaming jobs: stopped and restarted over arriving files, they end where the batch jobs do."""

from __future__ import annotations

import pytest
from pyspark.sql import Window, functions as F

from conftest import assert_same_rows
from tempatlas.operators.readings import valid_readings
from tempatlas.plans import climate, inputs
from tempatlas.plans.ingest import read_reading_quarantine
from tempatlas.streaming import jobs

CHUNKS = 4


def arrive(spark, src_table, feed_dir, prefix, order_col, chunks, start, stop):
    """Copy slices ``start..stop`` of a table, in arrival order, as separate feed files."""
    df = spark.read.parquet(src_table)
    arrival = Window.orderBy(F.col(order_col).asc_nulls_first(), df.columns[0])
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(arrival))
    for i in range(start, stop):
        ranked.where(F.col("_chunk") == i + 1).drop("_chunk").coalesce(1).write.mode("overwrite").parquet(
            f"{feed_dir}/{prefix}-{i:03d}.parquet")


@pytest.fixture(scope="module")
def small(sf001):
    return sf001.replace("sf0.01", "sf0.001")


def run_in_two_parts(spark, tmp_path, small, table, run):
    feed = str(tmp_path / "feed")
    src = f"{small}/{table}.parquet"
    order = "received_at"
    arrive(spark, src, feed, table, order, CHUNKS, 0, CHUNKS // 2)
    run(f"{feed}/{table}*.parquet")
    arrive(spark, src, feed, table, order, CHUNKS, CHUNKS // 2, CHUNKS)
    return run(f"{feed}/{table}*.parquet")


def test_stream_ingest_equals_batch_after_restart(spark, tmp_path, small):
    out = str(tmp_path / "out")
    result = run_in_two_parts(spark, tmp_path, small, "reading_lines",
                              lambda src: jobs.ingest_readings_stream(spark, src, out, files_per_batch=1))
    expected = valid_readings(inputs.parsed_readings(spark, small)).collect()
    assert_same_rows(result.collect(), expected)
    quarantined = read_reading_quarantine(spark, out).count()
    total = spark.read.parquet(f"{small}/reading_lines.parquet").count()
    assert quarantined + len(expected) == total


def test_stream_annual_means_equals_batch_after_restart(spark, tmp_path, small):
    out = str(tmp_path / "out")
    stations = inputs.stations(spark, small)
    result = run_in_two_parts(
        spark, tmp_path, small, "reading_lines",
        lambda src: jobs.annual_means_stream(spark, stations, src, out, files_per_batch=1))
    assert_same_rows(result.collect(), climate.annual_means(spark, small).collect())


def test_stream_late_cutoff_counts_every_reading(spark, tmp_path, small):
    out = str(tmp_path / "out")
    stations = inputs.stations(spark, small)
    result = run_in_two_parts(
        spark, tmp_path, small, "reading_lines",
        lambda src: jobs.daily_means_late_cutoff_stream(spark, stations, src, out, files_per_batch=1))
    daily = climate.daily_location_means(spark, small)
    joined = result.join(daily, ["date", "latitude", "longitude"])
    assert joined.count() == daily.count() == result.count()
    assert joined.where(F.col("on_time_count") + F.col("late_count") != F.col("reading_count")).count() == 0


def test_rerun_without_new_files_changes_nothing(spark, tmp_path, small):
    out = str(tmp_path / "out")
    feed = str(tmp_path / "feed")
    arrive(spark, f"{small}/reading_lines.parquet", feed, "reading_lines", "received_at", 2, 0, 2)
    src = f"{feed}/reading_lines*.parquet"
    first = jobs.invalid_line_counts_stream(spark, src, out).collect()
    second = jobs.invalid_line_counts_stream(spark, src, out).collect()
    assert_same_rows(first, second)
    assert sum(r.line_count for r in first) == inputs.parsed_readings(spark, small).where(
        F.col("reason").isNotNull()).count()
