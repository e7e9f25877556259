"""Means corrected for jumps, against a plain computation of the same rules."""

from __future__ import annotations

import statistics
from collections import defaultdict

import numpy as np
import pytest

from conftest import duck
from tempatlas.operators.departures import run_levels
from tempatlas.plans import spatial


def split(values: list[float]) -> list[list[float]]:
    """The runs of a series, by trying every cut."""
    n = len(values)
    if n < 10 or min(values) == max(values):
        return [values]
    mean, spread = statistics.mean(values), statistics.stdev(values)
    z = [(v - mean) / spread for v in values]
    scores = [round(k * statistics.mean(z[:k]) ** 2 + (n - k) * statistics.mean(z[k:]) ** 2, 9) for k in range(1, n)]
    if max(scores) <= 8.1:
        return [values]
    cut = scores.index(max(scores)) + 1
    return split(values[:cut]) + split(values[cut:])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_every_mean_is_moved_to_the_level_of_the_latest_run(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = duck(tables).sql(spatial.ANNUAL_MEANS_WITH_OFFSETS_SQL).fetchall()
    series = defaultdict(list)
    for year, latitude, longitude, mean, offset in sorted(rows):
        if offset is not None:
            series[latitude, longitude].append((year, offset))
    adjustment = {}
    for place, offsets in series.items():
        runs = split([offset for _, offset in offsets])
        levels = [statistics.mean(run) for run in runs for _ in run]
        for (year, _), level in zip(offsets, levels):
            adjustment[year, *place] = levels[-1] - level
    got = {(r.year, r.latitude, r.longitude): (r.avg_temperature, r.adjusted_temperature)
           for r in spatial.homogenised_annual_means(spark, tables).collect()}
    assert len(got) == len(rows) > 0
    for year, latitude, longitude, mean, _ in rows:
        plain, adjusted = got[year, latitude, longitude]
        assert plain == pytest.approx(mean, abs=0.00501)
        extra = adjustment.get((year, latitude, longitude))
        assert (adjusted is None) == (extra is None)
        assert extra is None or adjusted == pytest.approx(mean + extra, abs=0.00501)


def test_runs_of_a_series_with_two_jumps():
    noise = np.tile([0.1, -0.1], 15)
    offsets = noise + np.repeat([0.0, 3.0, 1.0], 10)
    assert run_levels(offsets) == pytest.approx(np.repeat([0.0, 3.0, 1.0], 10))
    assert run_levels(noise) == pytest.approx(np.zeros(30))
    assert list(run_levels(np.array([0.0] * 4 + [9.0] * 5))) == [5.0] * 9  # too short to split
