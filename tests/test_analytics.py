"""Analytics without an SQL statement, checked against brute force in pandas and numpy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tempatlas.operators import aggregates, outliers, quality, series
from tempatlas.plans import climate, inputs


@pytest.fixture(scope="module")
def located_pdf(spark, sf001):
    return inputs.located(spark, sf001).select(
        "line_id", "stn", "wban", "date", "latitude", "longitude", "temperature_c").toPandas()


def test_exact_median_handles_odd_and_even_groups(spark):
    rows = [("a", v) for v in [5.0, 1.0, 3.0]] + [("b", v) for v in [4.0, 1.0, 2.0, 3.0]] + [("c", 7.0)]
    rows += [("d", 2.0), ("d", 2.0), ("d", 9.0), ("d", 9.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in outliers.exact_median(df, ["g"], "v").collect()}
    assert got == {"a": 3.0, "b": 2.5, "c": 7.0, "d": 5.5}


def test_flag_outliers_matches_pandas(spark, sf001, located_pdf):
    pdf = located_pdf.assign(month=pd.to_datetime(located_pdf.date).dt.month)
    keys = ["latitude", "longitude", "month"]
    med = pdf.groupby(keys).temperature_c.median().rename("median")
    pdf = pdf.join(med, on=keys)
    mad = pdf.assign(dev=(pdf.temperature_c - pdf["median"]).abs()).groupby(keys).dev.median().rename("mad")
    pdf = pdf.join(mad, on=keys)
    want = pdf[(pdf["mad"] > 0) & ((pdf.temperature_c - pdf["median"]).abs() > 5 * pdf["mad"])]
    want = {(r.line_id, r.latitude, r.longitude) for r in want.itertuples()}
    got = {(r.line_id, r.latitude, r.longitude) for r in climate.flag_outlier_readings(spark, sf001).collect()}
    assert got == want and len(got) > 0


def test_approximate_medians_and_quantiles_within_rank_tolerance(spark, sf001, located_pdf):
    pdf = located_pdf.assign(year=pd.to_datetime(located_pdf.date).dt.year)
    for r in climate.approx_temperature_quantiles_by_year(spark, sf001).collect():
        values = np.sort(pdf[pdf.year == r.year].temperature_c.to_numpy())
        n = len(values)
        assert n == r.reading_count
        for q, est in ((0.05, r.q05), (0.5, r.q50), (0.95, r.q95)):
            ranks = np.nonzero(values == est)[0] + 1
            assert ranks.size and np.min(np.abs(ranks - q * n)) <= max(1.0, 0.01 * n)
    medians = climate.approx_median_by_position(spark, sf001).collect()
    groups = pdf.groupby(["year", "latitude", "longitude"]).temperature_c
    for r in medians:
        values = np.sort(groups.get_group((r.year, r.latitude, r.longitude)).to_numpy())
        ranks = np.nonzero(values == r.median_estimate)[0] + 1
        assert np.min(np.abs(ranks - len(values) / 2)) <= max(1.0, 0.01 * len(values))


def test_distinct_keys_and_heavy_keys_within_tolerance(spark, sf001):
    rd = inputs.readings(spark, sf001).select("year", "stn", "wban").toPandas()
    exact = rd.drop_duplicates().groupby("year").size()
    for r in quality.approx_distinct_keys_per_year(inputs.readings(spark, sf001)).collect():
        assert abs(r.distinct_keys - exact[r.year]) <= 0.05 * exact[r.year]
    counts = rd.groupby(["stn", "wban"]).size()
    n = len(rd)
    got = {(r.stn, r.wban): r.line_count_estimate
           for r in quality.heavy_station_keys(inputs.readings(spark, sf001)).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got and abs(got[key] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert key not in got


def test_gap_fill_matches_brute_force(spark):
    # Made-up daily means: a 2-day gap, a 31-day gap (too long), a 30-day gap.
    days = ["2000-01-01", "2000-01-04", "2000-02-05", "2000-03-07"]
    vals = [1.0, 4.0, 10.0, 40.0]
    daily = spark.createDataFrame(
        [(1.0, 2.0, pd.Timestamp(d).date(), v) for d, v in zip(days, vals)],
        "latitude double, longitude double, date date, avg_temperature double")
    got = {r.date.isoformat(): (r.value, r.filled) for r in series.gap_fill_daily_means(daily).collect()}
    assert got["2000-01-02"] == (2.0, True) and got["2000-01-03"] == (3.0, True)
    assert "2000-01-05" not in got and len([d for d in got if d.startswith("2000-02")]) == 25
    assert math.isclose(got["2000-02-20"][0], 10.0 + 30.0 * 15 / 31) and got["2000-03-07"] == (40.0, False)
    assert len(got) == 4 + 2 + 30


def test_seasonal_fit_matches_numpy_least_squares(spark, sf001):
    daily = climate.daily_location_means(spark, sf001).toPandas()
    fits = {(r.latitude, r.longitude): r for r in climate.seasonal_cycle_fit(spark, sf001).collect()}
    assert fits
    for (lat, lon), g in daily.groupby(["latitude", "longitude"]):
        if len(g) < 60:
            assert (lat, lon) not in fits
            continue
        d = pd.to_datetime(g.date)
        angle = 2 * np.pi * (d.dt.dayofyear - 1) / 365.25
        x = np.column_stack([np.ones(len(g)), np.cos(angle), np.sin(angle), d.dt.year - 1995])
        beta, *_ = np.linalg.lstsq(x, g.avg_temperature.to_numpy(), rcond=None)
        rmse = math.sqrt(np.mean((g.avg_temperature.to_numpy() - x @ beta) ** 2))
        r = fits[(lat, lon)]
        assert np.allclose([r.a, r.b, r.c, r.e], beta, rtol=1e-6, atol=1e-6)
        assert math.isclose(r.rmse, rmse, rel_tol=1e-6) and r.day_count == len(g)


def test_hottest_ranks_keep_ties(spark):
    annual = spark.createDataFrame(
        [(2000, float(i), 0.0, v) for i, v in enumerate([30.0, 30.0, 29.0] + [10.0 + i for i in range(12)])],
        "year int, latitude double, longitude double, avg_temperature double")
    ranks = sorted(r["rank"] for r in aggregates.hottest_locations(annual, 3).collect())
    assert ranks == [1, 1, 3]


def test_heat_waves_are_runs_of_three_hot_days(spark):
    temperatures = [31.9, 32.0, 33.0, 34.5, 20.0, 35.0, 36.0, 20.0]
    daily = spark.createDataFrame([(dt.date(2001, 7, 1 + i), 1.0, 2.0, t) for i, t in enumerate(temperatures)],
                                  "date date, latitude double, longitude double, avg_temperature double")
    rows = series.heat_wave_runs(daily).select("start_date", "end_date", "days", "peak_mean").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2001, 7, 2), dt.date(2001, 7, 4), 3, 34.5)]


def test_stations_without_readings_are_listed(spark):
    kept = spark.createDataFrame([("1", ""), ("2", "7"), ("2", "7"), ("3", "")], "stn string, wban string")
    readings = spark.createDataFrame([("1", ""), ("1", ""), ("3", "9")], "stn string, wban string")
    rows = quality.stations_without_readings(kept, readings).collect()
    assert sorted(tuple(r) for r in rows) == [("2", "7", 2), ("3", "", 1)]


def test_key_case_is_mapped_character_by_character(spark):
    keys = spark.createDataFrame([("straße",), ("STRASSE",), ("é",), ("É",), ("ᾳ",), ("ᾼ",), (" 00ab ",)], "k string")
    found = [r[0] for r in keys.select(quality.normal_key_part("k")).collect()]
    assert found == ["STRAßE", "STRASSE", "É", "É", "ᾼ", "ᾼ", "AB"]
