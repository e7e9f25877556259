"""Departures against their neighbours' median, by brute force over every pair of positions."""

from __future__ import annotations

import statistics

import pytest

from tempatlas.operators.departures import with_neighbour_medians
from test_spatial import DENSE, POSITIONS, haversine


@pytest.mark.parametrize("km", [50.0, 1200.0])
def test_neighbour_medians_need_no_table_of_pairs(spark, km):
    places = POSITIONS + DENSE
    # Some months of every position are missing.
    values = {(place, 2000 + n % 2, month): float((n * 37 + month * 11) % 101)
              for n, place in enumerate(places) for month in range(1, 13) if (n + month) % 3 and (n + month) % 5}
    rows = [(*place, year, month, value) for (place, year, month), value in values.items()]
    found = with_neighbour_medians(spark.createDataFrame(rows, "latitude double, longitude double, year int, month int, departure double"), km)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    near = {p: [q for q in places if q != p and haversine(p, q) <= km] for p in places}
    want = {}
    for (place, year, month), value in values.items():
        theirs = [values[q, year, month] for q in near[place] if (q, year, month) in values]
        if theirs:
            want[*place, year, month] = (value, statistics.median(theirs), len(theirs))
    got = {(r.latitude, r.longitude, r.year, r.month): (r.departure, r.median, r.neighbour_count) for r in found.collect()}
    assert got == want
