"""Stored tables: partition refresh and incremental merge."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import assert_same_rows
from tempatlas.operators.locate import located_view
from tempatlas.plans import climate, inputs, tables


def test_refresh_replaces_only_years_in_range(spark, tmp_path, sf001):
    path = str(tmp_path / "annual")
    first = tables.refresh_annual_means_table(spark, sf001, path, 1975, 1980).collect()
    second = tables.refresh_annual_means_table(spark, sf001, path, 1979, 1981).collect()
    again = tables.refresh_annual_means_table(spark, sf001, path, 1979, 1981).collect()
    assert_same_rows(second, again)
    stored = spark.read.parquet(path)
    kept = stored.where(F.col("year").between(1975, 1978)).select(
        "year", "temperatura_promedio", "latitud", "longitud").collect()
    assert_same_rows(kept, [r for r in first if r.year <= 1978])
    assert stored.count() == len(kept) + len(second)


def test_merge_by_batches_equals_merge_at_once_and_reruns_are_no_ops(spark, tmp_path, sf001):
    deltas = tables.annual_batch_deltas(inputs.readings(spark, sf001), inputs.stations(spark, sf001)).cache()
    at_once = tables.merge_annual_batches(spark, str(tmp_path / "a"), deltas).collect()
    path = str(tmp_path / "b")
    months = [r.batch for r in deltas.select("batch").distinct().orderBy("batch").collect()]
    for year in sorted({m.year for m in months if m is not None}):
        tables.merge_annual_batches(spark, path, deltas.where(
            F.col("batch").isNull() | (F.year("batch") <= year)))
    by_year = tables.read_merged_table(spark, path).collect()
    assert_same_rows(by_year, at_once)
    tables.merge_annual_batches(spark, path, deltas)
    assert_same_rows(tables.read_merged_table(spark, path).collect(), at_once)
    means = climate.annual_means(spark, sf001).collect()
    assert_same_rows([(r.year, r.latitude, r.longitude, r.avg_temperature, r.reading_count) for r in at_once],
                     [tuple(r) for r in means])
    deltas.unpersist()


def test_located_view_columns(spark, sf001):
    assert located_view(inputs.located(spark, sf001)).columns == [
        "date", "latitude", "longitude", "temperature_c"]


def test_ingest_writes_every_line_once(spark, tmp_path, sf001):
    from tempatlas.plans import ingest
    from tempatlas.sources.tables import read_reading_lines

    out = str(tmp_path / "ingest")
    typed = ingest.ingest_readings(spark, read_reading_lines(spark, sf001), out)
    quarantine = ingest.read_reading_quarantine(spark, out)
    ids = typed.select("line_id").unionByName(quarantine.select("line_id"))
    total = read_reading_lines(spark, sf001).count()
    assert ids.count() == ids.distinct().count() == total
    expected = ingest.validate_input_lines(spark, sf001).where(F.col("source") == "reading_lines")
    assert_same_rows(quarantine.select("line_id", "file_name", "reason").collect(),
                     expected.select("line_id", "file_name", "reason").collect())


def test_quarantine_report_writes_every_invalid_line_and_counts(spark, tmp_path, sf001):
    from tempatlas.plans import ingest, report

    out = str(tmp_path / "q")
    rows = report.annual_report_quarantine(spark, sf001, out).collect()
    assert rows == sorted(rows, key=lambda r: (r.year, r.longitud, r.latitud))
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert_same_rows(quarantine.collect(), ingest.validate_input_lines(spark, sf001).collect())
    counts = {(r.source, r.outcome): r["count"] for r in spark.read.json(f"{out}/line_counts").collect()}
    total = spark.read.parquet(f"{sf001}/reading_lines.parquet").count()
    assert counts[("reading_lines", "valid")] + counts[("reading_lines", "quarantined")] == total
    written = spark.read.option("header", True).csv(f"{out}/report")
    assert written.columns == ["year", "temperatura_promedio", "latitud", "longitud"]
    assert written.count() == len(rows)


def test_operators_run_on_the_ingested_typed_table(spark, tmp_path, sf001):
    from tempatlas.operators.aggregates import annual_means
    from tempatlas.operators.locate import locate_totals
    from tempatlas.plans import ingest
    from tempatlas.sources.tables import read_reading_lines

    typed = ingest.ingest_readings(spark, read_reading_lines(spark, sf001), str(tmp_path / "typed"))
    from_typed = annual_means(locate_totals(typed, inputs.stations(spark, sf001), "year"))
    assert_same_rows(from_typed.collect(), climate.annual_means(spark, sf001).collect())


def test_refresh_empties_a_year_that_lost_its_located_readings(spark, tmp_path):
    from tables import write_tables

    # Made-up catalogue and readings: 2001 first has a located reading, later only an unknown key.
    stations = ["000001,,10.0,20.0"]
    first = [("2000.csv", None, "000001,,01,01,50.0"), ("2001.csv", None, "000001,,01,01,60.0")]
    later = [("2000.csv", None, "000001,,01,01,41.0"), ("2001.csv", None, "000777,,01,01,60.0")]
    path = str(tmp_path / "annual")
    old_root = write_tables(spark, tmp_path / "a", stations, first)
    tables.refresh_annual_means_table(spark, old_root, path, 2000, 2001)
    assert sorted(r.year for r in spark.read.parquet(path).collect()) == [2000, 2001]
    new_root = write_tables(spark, tmp_path / "b", stations, later)
    got = tables.refresh_annual_means_table(spark, new_root, path, 2000, 2001).collect()
    assert [(r.year, r.temperatura_promedio) for r in got] == [(2000, 5.0)]
    assert [r.year for r in spark.read.parquet(path).collect()] == [2000]


def test_a_month_merged_again_replaces_its_readings(spark, tmp_path):
    columns = "batch date, year int, latitude double, longitude double, temperature_sum double, reading_count long"
    july = dt.date(2016, 7, 1)
    first = spark.createDataFrame([(None, 2015, 1.0, 2.0, 30.0, 3), (july, 2016, 1.0, 2.0, 10.0, 1)], columns)
    later = spark.createDataFrame([(july, 2016, 1.0, 2.0, 60.0, 3), (july, 2016, 5.0, 6.0, 7.0, 1)], columns)
    path = str(tmp_path / "merged")
    empty = tables.merge_annual_batches(spark, path, first.where("false"))
    assert empty.count() == 0 and "avg_temperature" in empty.columns
    tables.merge_annual_batches(spark, path, first)
    for _ in range(2):
        rows = tables.merge_annual_batches(spark, path, later).orderBy("year", "latitude").collect()
        assert [(r.year, r.latitude, r.reading_count, r.avg_temperature, r.last_batch) for r in rows] == [
            (2015, 1.0, 3, 10.0, None), (2016, 1.0, 3, 20.0, july), (2016, 5.0, 1, 7.0, july)]


def test_merging_a_month_rewrites_its_own_part_alone(spark, sf001, tmp_path):
    table = str(tmp_path / "annual")
    first = tables.incremental_annual_merge(spark, sf001, table).collect()

    def files():
        return {f"{folder}/{name}" for folder, _, names in os.walk(f"{table}/parts") for name in names if name.endswith(".parquet")}

    before = files()
    deltas = tables.annual_batch_deltas(inputs.readings(spark, sf001), inputs.stations(spark, sf001))
    again = tables.merge_annual_batches(spark, table, deltas.where("batch = '1999-03-01'")).collect()
    assert_same_rows(again, first)
    assert {f.split("/")[-2] for f in before ^ files()} == {"batch_key=1999-03-01"}
