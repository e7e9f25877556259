"""Models over the positions' series against direct calculations."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tempatlas.operators import grids, twins
from tempatlas.operators.aggregates import anomalies_of_monthly_means
from tempatlas.operators.extremes import return_levels
from tempatlas.operators.series import DAYS_PER_YEAR, TREND_ORIGIN_YEAR
from tempatlas.operators.smoothing import smoothed_departures
from tempatlas.operators.spatial import in_range
from tempatlas.plans import climate, patterns


def l_moments(values):
    """The mean of the first three L-statistics over all samples of that size."""
    from itertools import combinations

    pairs, triples = list(combinations(sorted(values), 2)), list(combinations(sorted(values), 3))
    return np.mean(values), np.mean([b - a for a, b in pairs]) / 2, np.mean([c - 2 * b + a for a, b, c in triples]) / 3


@pytest.mark.parametrize("spread", [1.0, 3.0, 0.3])
def test_return_levels_belong_to_the_distribution_with_the_same_l_moments(spread):
    rng = np.random.default_rng(int(spread * 10))
    maxima = np.sort(30 + rng.gumbel(size=25) ** (1 if spread == 1 else 2) * spread)
    levels = return_levels(maxima.tolist(), (10, 50, 3))
    # The three levels fix location, scale and shape; find the shape from them and integrate the quantiles.
    y = [-math.log1p(-1 / t) for t in (10, 50, 3)]
    ratio = (levels[1] - levels[0]) / (levels[0] - levels[2])
    low, high = -0.999, 20.0
    for _ in range(200):
        k = (low + high) / 2
        at = [(1 - v ** k) / k if k else -math.log(v) for v in y]
        low, high = (k, high) if (at[1] - at[0]) / (at[0] - at[2]) > ratio else (low, k)
    scale = (levels[1] - levels[0]) / (at[1] - at[0])
    nodes, weights = np.polynomial.legendre.leggauss(400)
    # p = u^3 (10 - 15 u + 6 u^2) crowds the nodes at both ends, where the quantiles are steep.
    u = (nodes + 1) / 2
    p, weight = u ** 3 * (10 - 15 * u + 6 * u ** 2), weights / 2 * 30 * u ** 2 * (1 - u) ** 2
    x = levels[0] + scale * ((1 - (-np.log(p)) ** k) / k - at[0])
    b = [np.sum(weight * x * p ** r) for r in range(3)]
    assert np.allclose([b[0], 2 * b[1] - b[0], 6 * b[2] - 6 * b[1] + b[0]], l_moments(maxima), atol=2e-4)


def test_return_levels_shift_with_the_data_and_need_two_different_maxima():
    maxima = sorted([20.5, 21.0, 22.25, 22.5, 23.0, 27.0] * 4)
    one, other = return_levels(maxima), return_levels([m + 1000 for m in maxima])
    assert np.allclose(np.array(one) + 1000, other, atol=1e-9)
    for flat in ([5.0] * 20, [5.0] * 19 + [6.0], [4.0] + [5.0] * 19):
        assert return_levels(flat) == [None, None]


def test_smoothed_days_equal_the_conditional_normal_distribution():
    days, values = np.array([3, 4, 9, 40, 41, 100]), np.array([1.0, -2.0, 4.0, 0.5, 0.0, -3.0])
    span = np.arange(3, 101)
    covariance = 16 * 0.8 ** np.abs(span[:, None] - span[None, :])
    seen = days - 3
    gain = covariance[:, seen] @ np.linalg.inv(covariance[np.ix_(seen, seen)] + np.eye(len(days)))
    level, spread = smoothed_departures(days, values)
    assert np.allclose(level, gain @ values) and np.allclose(spread, np.diag(covariance - gain @ covariance[seen]))


def test_smoothed_series_covers_every_date(spark, sf001):
    rows = patterns.smoothed_daily_series(spark, sf001).toPandas()
    fits = climate.seasonal_cycle_fit(spark, sf001).count()
    groups = rows.groupby(["latitude", "longitude"])
    assert 0 < len(groups) <= fits + 1 and rows.standard_error.between(0, 4 + 1e-9).all()
    for _, series in groups:
        assert len(series) == (series.date.max() - series.date.min()).days + 1 == series.date.nunique()
    assert (DAYS_PER_YEAR, TREND_ORIGIN_YEAR) == (365.25, 1995)


def test_return_levels_of_positions(spark, sf001):
    rows = patterns.hot_day_return_levels(spark, sf001).collect()
    assert rows and all(20 <= r.year_count <= 41 and r.level_10 < r.level_50 for r in rows)


def test_twins_are_found_in_small_cells(spark):
    rng = np.random.default_rng(4)
    month = np.arange(12)
    made = [(float(i // 60), float(i % 60), (rng.normal(12, 8) + rng.normal(0, 10) * np.cos(month * math.pi / 6)
             + rng.normal(0, 1) * np.sin(month * math.pi / 6) + rng.normal(0, 0.3, 12)).tolist()) for i in range(3000)]
    made += [(80.0, float(i), [5.0] * 12) for i in range(300)]  # equal climates, more than a cell holds
    profiles = spark.createDataFrame(made, "latitude double, longitude double, normals array<double>")
    assert twins.twin_cells(profiles, cell_positions=64).groupBy("tree", "cell").count().agg({"count": "max"}).first()[0] < 200
    found = {}
    for r in twins.climate_twins(profiles, cell_positions=64).collect():
        found.setdefault((r.latitude, r.longitude), set()).add((r.twin_latitude, r.twin_longitude))
    normals, right = np.array([m[2] for m in made]), 0
    for i in range(0, 3000, 10):
        distance = np.sqrt(np.mean((normals - normals[i]) ** 2, axis=1))
        distance[i] = np.inf
        true = {made[j][:2] for j in np.argsort(distance)[:5]}
        right += len(true & found[made[i][:2]])
    assert len(found) == len(made) and all(len(t) == 5 for t in found.values()) and right >= 0.9 * 1500


def test_patterns_match_a_local_decomposition(spark, sf001):
    monthly = climate.monthly_means_without_placeholders(spark, sf001).where(in_range())
    table = {}
    for r in anomalies_of_monthly_means(monthly).where("year BETWEEN 1975 AND 2015").collect():
        south, west = min(math.floor(r.latitude / 5) * 5, 85), -180 if r.longitude == 180 else math.floor(r.longitude / 5) * 5
        table.setdefault((south, west), {}).setdefault((r.year, r.month), []).append(r.anomaly)
    cells = sorted(table)
    months = sorted({m for values in table.values() for m in values})
    x = np.array([[np.mean(table[c][m]) if m in table[c] else 0.0 for c in cells] for m in months])
    x *= [math.sqrt(math.sin(math.radians(s + 5)) - math.sin(math.radians(s))) for s, _ in cells]
    _, sizes, vectors = np.linalg.svd(x)
    rows = patterns.monthly_anomaly_patterns(spark, sf001).collect()
    assert len(rows) == 3 * len(cells)
    for k in range(3):
        got = {(r.south, r.west): r for r in rows if r.pattern == k + 1}
        loading = np.array([got[c].loading for c in cells])
        assert np.isclose(got[cells[0]].explained_share, sizes[k] ** 2 / np.sum(sizes ** 2))
        assert np.isclose(abs(loading @ vectors[k]), 1) and np.isclose(loading @ loading, 1) and loading[np.argmax(np.abs(loading))] > 0


def test_adaptive_cells_match_splitting_by_hand(spark):
    rng = np.random.default_rng(9)
    places = {(round(float(a), 2), round(float(b), 2)) for a, b in rng.uniform((-90, -180), (90, 180), (200, 2))}
    places |= {(round(44.9 + i / 100, 2), round(-0.05 + j / 100, 2)) for i in range(20) for j in range(10)}
    places |= {(90.0, float(i)) for i in range(-180, 181, 10)} | {(45.0, 180.0), (45.0, -180.0), (-90.0, 180.0)}
    final = {}

    def split(inside, south, west, depth):
        if len(inside) > 16:
            high, wide = 90 / 2 ** depth, 180 / 2 ** depth
            for up in (0, 1):
                for right in (0, 1):
                    split([p for p in inside if (p[0] >= south + high) == bool(up) and ((-180 if p[1] == 180 else p[1]) >= west + wide) == bool(right)],
                          south + up * high, west + right * wide, depth + 1)
        else:
            final.update({p: (depth, south, west) for p in inside})

    split(sorted(places), -90.0, -180.0, 0)
    cells = grids.adaptive_cells(spark.createDataFrame(sorted(places), "latitude double, longitude double"))
    got = {(r.latitude, r.longitude): (r.depth, r.row * 180 / 2 ** r.depth - 90, r.column * 360 / 2 ** r.depth - 180) for r in cells.collect()}
    assert got == final
