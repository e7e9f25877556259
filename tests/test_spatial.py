"""Distance jobs against brute force over every pair of a small position set."""

from __future__ import annotations

import math

import pytest

from tempatlas.operators import spatial

R = 6371.0


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp = math.radians((round(b[0] * 100) - round(a[0] * 100)) / 100)
    dl = math.radians((round(b[1] * 100) - round(a[1] * 100)) / 100)
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


# Made-up positions: clusters, chains, both poles, the antimeridian, an exact tie.
POSITIONS = [
    (10.0, 20.0), (10.2, 20.0), (10.4, 20.0), (10.6, 20.0), (-10.0, 20.0), (-10.0, 20.4),
    (89.99, 0.0), (89.99, 180.0), (-89.9, 45.0), (0.0, 179.95), (0.0, -179.95), (45.0, 90.0),
    (45.0, 90.3), (44.8, 90.15), (30.0, -60.0), (30.0, -59.0), (30.0, -61.0), (0.0, 0.0),
]


def positions_df(spark):
    return spark.createDataFrame(POSITIONS, "latitude double, longitude double")


# A dense network, one position per hundredth of a degree, with a lone one beside it.
DENSE = [(round(50 + i / 100, 2), round(8 + j / 100, 2)) for i in range(15) for j in range(15)] + [(50.6, 8.0)]


@pytest.mark.parametrize("rows", [POSITIONS, DENSE, POSITIONS + DENSE, [(1.0, 2.0), (-1.0, -178.0)], [(1.0, 2.0)]])
def test_nearest_position_matches_brute_force(spark, rows):
    found = spatial.nearest_position(spark.createDataFrame(rows, "latitude double, longitude double"))
    got = {(r.latitude, r.longitude): (r.nearest_latitude, r.nearest_longitude, r.distance_km) for r in found.collect()}
    assert len(got) == (len(rows) if len(rows) > 1 else 0)
    for p in got:
        lat, lon, d = got[p]
        nearest = min(haversine(p, q) for q in rows if q != p)
        assert math.isclose(d, nearest, rel_tol=1e-9) and math.isclose(haversine(p, (lat, lon)), nearest, rel_tol=1e-9)
        if rows is POSITIONS:
            assert (lat, lon) == min((haversine(p, q), q[0], q[1]) for q in rows if q != p)[1:]


def test_pairs_within_radius_match_brute_force(spark):
    got = {(r.latitude1, r.longitude1, r.latitude2, r.longitude2)
           for r in spatial.positions_within_radius(positions_df(spark), 50.0).collect()}
    want = {(*a, *b) for a in POSITIONS for b in POSITIONS if a < b and haversine(a, b) <= 50.0}
    assert got == want


def test_proximity_groups_match_union_find(spark):
    parent = {p: p for p in POSITIONS}

    def find(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in POSITIONS:
        for b in POSITIONS:
            if a < b and haversine(a, b) <= 25.0:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in POSITIONS:
        groups.setdefault(find(p), []).append(p)
    want = {p: (min(members), len(members)) for members in groups.values() for p in members}
    got = {(r.latitude, r.longitude): ((r.group_latitude, r.group_longitude), r.group_size)
           for r in spatial.proximity_groups(positions_df(spark), 25.0).collect()}
    assert got == want


def test_idw_estimate_matches_direct_formula(spark):
    annual = spark.createDataFrame([(2000, 10.0, 20.0, 5.0), (2000, 12.0, 21.0, 7.0), (2000, 12.5, 22.5, 9.0)],
                                   "year int, latitude double, longitude double, avg_temperature double")
    positions = annual.select("latitude", "longitude")
    centres = spark.createDataFrame([(12.5, 22.5), (12.5, 17.5)], "latitude double, longitude double")
    got = {(r.cell_latitude, r.cell_longitude): (r.estimate, r.source_count)
           for r in spatial.idw_grid(annual, positions, centres, 500.0).collect()}
    assert got[(12.5, 22.5)] == (9.0, 1)
    pts = [((10.0, 20.0), 5.0), ((12.0, 21.0), 7.0), ((12.5, 22.5), 9.0)]
    near = [(haversine((12.5, 17.5), p), v) for p, v in pts if haversine((12.5, 17.5), p) <= 500]
    est = sum(v / d ** 2 for d, v in near) / sum(1 / d ** 2 for d, _ in near)
    assert math.isclose(got[(12.5, 17.5)][0], est, rel_tol=1e-12) and got[(12.5, 17.5)][1] == len(near)
