"""The reporting network: stored summaries, silence alarms, re-sent lines and the table of year files."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from conftest import assert_same_rows, duck
from tables import ts, write_tables
from tempatlas.operators import network
from tempatlas.plans import inputs
from tempatlas.plans.network import active_stations, store_station_summaries
from tempatlas.sources.year_files import write_year_files, year_files
from tempatlas.streaming import resent, silence
from test_streaming import run_in_two_parts

DAY = dt.timedelta(days=1)
TICK = dt.timedelta(microseconds=1)


@pytest.fixture(scope="module")
def small(sf001):
    return sf001.replace("sf0.01", "sf0.001")


def test_stored_summaries_answer_ranges_and_take_lines_twice(spark, sf001, tmp_path):
    path = str(tmp_path / "summaries")
    readings = inputs.readings(spark, sf001)
    store_station_summaries(readings.where("date < '1990-05-10'"), path)
    store_station_summaries(readings.where("date >= '1990-05-10'"), path)
    store_station_summaries(readings.where("year = 1990"), path)
    got = active_stations(spark, path, dt.date(1990, 3, 1), dt.date(1991, 2, 1)).first().distinct_keys
    assert got == readings.where("date BETWEEN '1990-03-01' AND '1991-02-28'").select("stn", "wban").distinct().count()
    assert active_stations(spark, path, dt.date(1950, 1, 1), dt.date(1951, 1, 1)).first().distinct_keys == 0


def test_sketches_of_many_keys_stay_close(spark):
    rows = spark.range(200_000).selectExpr("CAST(id % 60000 AS STRING) AS stn", "'' AS wban", "date_add(DATE'2001-01-31', CAST(id % 90 AS INT)) AS date")
    counts = network.trailing_distinct_keys(network.monthly_key_sketches(rows)).orderBy("month").collect()
    assert len(counts) == 4 and abs(counts[-1].distinct_keys - 60_000) < 0.05 * 60_000


def test_sessions_split_after_thirty_days(spark):
    days = [0, 30, 60, 91, 91, 200]
    rows = spark.createDataFrame([("a", "", dt.date(2001, 2, 1) + d * DAY) for d in days], "stn string, wban string, date date")
    got = [(r.day_count, r.reading_count, (r.end_date - r.start_date).days) for r in network.reporting_sessions(rows).orderBy("start_date").collect()]
    assert got == [(3, 3, 60), (1, 2, 0), (1, 1, 0)]


@pytest.mark.parametrize("gap", [1, 30, 100])
def test_sessions_are_made_from_few_rows_per_station(spark, gap):
    days = sorted({d for start in (0, 150, 182, 400) for d in range(start, start + 70)} | {600, 602, 703, 804})
    rows = spark.createDataFrame([("a", "", dt.date(1969, 6, 1) + d * DAY) for d in days for _ in range(2)], "stn string, wban string, date date")
    starts = [d for before, d in zip([-999, *days], days) if d - before > gap]
    want = [[d for d in days if start <= d < end] for start, end in zip(starts, [*starts[1:], 9999])]
    got = network.reporting_sessions(rows, gap).orderBy("start_date").collect()
    assert [((r.start_date - dt.date(1969, 6, 1)).days, (r.end_date - dt.date(1969, 6, 1)).days, r.day_count, r.reading_count) for r in got] == [
        (s[0], s[-1], len(s), 2 * len(s)) for s in want]
    assert network.span_totals(rows, gap).count() <= 2 + 810 / min(gap + 1, 63)


def test_silence_alarms_survive_a_restart(spark, tmp_path, small):
    out = str(tmp_path / "out")
    found = run_in_two_parts(spark, tmp_path, small, "reading_lines",
                             lambda src: silence.silent_station_alarms_stream(spark, src, out, files_per_batch=1))
    assert_same_rows(found.collect(), duck(small).sql(silence.SILENT_STATION_ALARMS_SQL).fetchall())


def test_a_silence_is_longer_than_thirty_days_to_the_microsecond(spark, tmp_path):
    start = ts(2001, 3, 1, 12)
    arrivals = {"a": [0 * DAY, 30 * DAY, 60 * DAY + TICK], "b": [0 * DAY], "c": [30 * DAY + TICK], "d": [30 * DAY + 2 * TICK]}
    lines = sorted((start + at, key) for key, times in arrivals.items() for at in times)
    feed = write_tables(spark, tmp_path / "feed", readings=[("2001.csv", at, f"{key},,1,2,50.0") for at, key in lines])
    alarms = silence.stream_silent_station_alarms(spark, feed).collect()
    assert {(r.stn, r.silent_since) for r in alarms} == {("a", start + 30 * DAY), ("b", start)}


def test_one_row_per_station_remembers_its_last_line(spark, tmp_path):
    start = ts(2001, 3, 1, 12)
    arrivals = sorted([(start + k * DAY / 4, "a") for k in range(400)] + [(start + k * DAY, "b") for k in (0, 1, 50, 51)])
    feed = write_tables(spark, tmp_path / "feed", readings=[("2001.csv", at, f"{key},,1,2,50.0") for at, key in arrivals])
    out = str(tmp_path / "out")
    alarms = silence.silent_station_alarms_stream(spark, f"{feed}/reading_lines*.parquet", out).collect()
    assert sorted(r.silent_since for r in alarms) == [start + DAY, start + 51 * DAY]
    remembered = spark.read.parquet(f"{out}/memory").where("next_arrival IS NULL").selectExpr("stn", "timestamp_micros(arrival) AS at")
    assert {tuple(r) for r in remembered.collect()} == {("a", start + 399 * DAY / 4), ("b", start + 51 * DAY)} and remembered.count() == 2


def test_resent_lines_stay_dropped_after_a_restart(spark, tmp_path, small):
    out = str(tmp_path / "out")
    found = run_in_two_parts(spark, tmp_path, small, "reading_lines",
                             lambda src: resent.drop_resent_lines_stream(spark, src, out, files_per_batch=1))
    assert_same_rows(found.collect(), duck(small).sql(resent.DROP_RESENT_LINES_SQL).fetchall())


def test_copies_of_copies_are_dropped_while_each_comes_in_time(spark, tmp_path):
    start = ts(2001, 3, 7, 5)
    # Made-up lines: x is re-sent every 29 days, y after exactly 30 days, z just later, and one has no arrival time.
    rows = [("x", start + 29 * k * DAY) for k in range(6)] + [("y", start), ("y", start + 30 * DAY), ("z", start), ("z", start + 30 * DAY + TICK), ("z", None), ("z", None)]
    rows.sort(key=lambda r: r[1] or start - DAY)
    feed = write_tables(spark, tmp_path / "feed", readings=[("2001.csv", at, line) for line, at in rows])
    kept = sorted((r.line, r.received_at or start - DAY) for r in resent.stream_drop_resent_lines(spark, feed).collect())
    assert kept == [("x", start), ("y", start), ("z", start - DAY), ("z", start - DAY), ("z", start), ("z", start + 30 * DAY + TICK)]


def test_lines_are_forgotten_after_thirty_days_even_within_one_batch(spark, tmp_path):
    start = ts(2001, 3, 7, 5)
    # Made-up lines, one a day.
    feed = write_tables(spark, tmp_path / "feed", readings=[("2001.csv", start + k * DAY, f"line {k}") for k in range(100)])
    out = str(tmp_path / "out")
    assert resent.drop_resent_lines_stream(spark, f"{feed}/reading_lines*.parquet", out).count() == 100
    remembered = spark.read.parquet(f"{out}/memory").collect()
    assert {r.line for r in remembered} == {f"line {k}" for k in range(69, 100)}


def test_a_year_filter_opens_only_the_files_of_its_years(spark, tmp_path):
    folder = str(tmp_path / "files")
    lines = [("1975.csv", "a"), ("1975.csv", ""), ("1976.csv", "x\ry"), ("1977.csv", ' é"q,'), ("notes.csv", "no year")]
    write_year_files(spark.createDataFrame(lines, "file_name string, line string"), folder)
    table = year_files(spark, folder)
    assert sorted(table.collect()) == [(1975, ""), (1975, "a"), (1976, "x"), (1976, "y"), (1977, ' é"q,')]
    table.createOrReplaceTempView("year_lines")
    shutil.rmtree(f"{folder}/1977.csv")  # opening this file would now fail
    assert table.where("year < 1977").count() == 4
    assert spark.sql("SELECT line FROM year_lines WHERE year = 1976 ORDER BY line").collect() == [("x",), ("y",)]
    with pytest.raises(Exception, match="1977.csv"):
        table.count()
