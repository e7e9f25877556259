"""Line parsing against a plain-Python statement of the rules, on generated odd lines."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st

from tempatlas.operators.readings import parse_reading_lines
from tempatlas.operators.stations import parse_station_lines

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def expected_station(line: str):
    f = line.split(",")
    if len(f) == 4 and (f[2] == "" or f[3] == ""):
        return ("positionless", None, None)
    if len(f) < 4:
        return ("short", None, None)
    if not (DECIMAL.fullmatch(f[2]) and DECIMAL.fullmatch(f[3])):
        return ("bad_coordinate", None, None)

    def r(text):
        return float(Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) + 0.0

    return ("kept", r(f[2]), r(f[3]))


def expected_reading(file_name: str, line: str):
    f = line.split(",")
    if len(f) < 5:
        return ("short", None, None)
    m = re.fullmatch(r"([0-9]+)\.csv", file_name)
    date = None
    if m and INTEGER.fullmatch(f[2]) and INTEGER.fullmatch(f[3]):
        y, mo, d = int(m.group(1)), int(f[2]), int(f[3])
        if 1 <= mo <= 12 and 1 <= d <= calendar.monthrange(y, mo)[1]:
            date = dt.date(y, mo, d)
    if date is None:
        return ("bad_date", None, None)
    t = f[4].strip(" ")
    if not DECIMAL.fullmatch(t) or not math.isfinite(float(t)):
        return ("bad_temperature", None, None)
    return (None, date, (float(t) - 32.0) * 5.0 / 9.0)


coordinate = st.one_of(
    st.decimals(min_value=-999, max_value=999, places=3, allow_nan=False).map(str),
    st.sampled_from(["", "+04.500", "-0.004", "36.505", "-36.505", "1e1", "N/A", " 1.0", "1.", ".5",
                     "+00.000", "999", "0.0050", "2.675"]),
)
station_line = st.tuples(
    st.sampled_from(["000001", "", "A1", "1 ", "999001"]), st.sampled_from(["", "99999", "0"]),
    coordinate, coordinate, st.lists(st.sampled_from(["X", "", "ÅSH", "+0478.6"]), max_size=2),
    st.integers(min_value=0, max_value=5),
).map(lambda t: ",".join([t[0], t[1], t[2], t[3], *t[4]]) if t[5] else ",".join([t[0], t[1], t[2]][: t[5] % 3]))

month_day = st.one_of(st.integers(min_value=-1, max_value=32).map(str),
                      st.sampled_from(["01", "+02", "2 ", "", "MO", "02", "002", "99999999999"]))
temperature = st.one_of(
    st.floats(min_value=-200, max_value=10000, allow_nan=False).map(lambda x: f"{x:.1f}"),
    st.sampled_from(["9999.9", " 45.3", "45.3 ", "45.3*", "", "NaN", "1e400", "+12", "-0.0", "1E2", "\t5"]),
)
reading_line = st.tuples(
    st.sampled_from(["000001", "", "1"]), st.sampled_from(["", "9"]), month_day, month_day, temperature,
    st.integers(min_value=2, max_value=7),
).map(lambda t: ",".join([t[0], t[1], t[2], t[3], t[4], "F", "R"][: t[5]]))

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(station_line, min_size=150, max_size=150))
def test_station_lines_follow_the_rules(spark, lines):
    rows = [(i, line) for i, line in enumerate(lines)]
    got = {r.line_id: (r.status, r.latitude, r.longitude) for r in parse_station_lines(
        spark.createDataFrame(rows, "line_id long, line string")).collect()}
    for i, line in rows:
        assert got[i] == expected_station(line), line


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["2016.csv", "1975.csv", "2000.csv", "x.csv"]), reading_line),
                min_size=200, max_size=200))
def test_reading_lines_follow_the_rules(spark, lines):
    rows = [(i, f, None, line) for i, (f, line) in enumerate(lines)]
    parsed = parse_reading_lines(spark.createDataFrame(
        rows, "line_id long, file_name string, received_at timestamp, line string"))
    got = {r.line_id: (r.reason, r.date if r.reason is None else None,
                       r.temperature_c if r.reason is None else None) for r in parsed.collect()}
    for i, f, _, line in rows:
        want = expected_reading(f, line)
        have = got[i]
        assert have[:2] == want[:2], (f, line, have, want)
        if want[2] is not None:
            assert have[2] == want[2] or math.isclose(have[2], want[2], rel_tol=1e-15), line


@pytest.mark.parametrize("line,status", [
    ("9,,1.0,2.0,x", "kept"), ("9,,abc,", "positionless"), ("9,,,2.0,x", "bad_coordinate"),
    ("9,,1.0", "short"), ("", "short"), ("9,, 1.0,2.0", "bad_coordinate"),
    ("STN---,WBAN,LAT,LON", "bad_coordinate"),
])
def test_station_edge_lines(spark, line, status):
    (row,) = parse_station_lines(spark.createDataFrame([(1, line)], "line_id long, line string")).collect()
    assert row.status == status


@pytest.mark.parametrize("file_name,line,reason", [
    ("1975.csv", "000001,,02,29,50.0", "bad_date"), ("1976.csv", "000001,,02,29,50.0", None),
    ("1975.csv", "000099,,02,30,50.0", "bad_date"), ("1975.csv", "000001,,01,01,", "bad_temperature"),
    ("1975.csv", "000001,,01,01,NaN", "bad_temperature"), ("1975.csv", "\"000001\",,01,01,50.0", None),
    ("1975.csv", "STN---,WBAN,MO,DA,TEMP", "bad_date"), ("1975.csv", "000001,,1,2,  9999.9 ", None),
    ("2016.csv", "000001,,13,01,50.0", "bad_date"), ("2016.csv", "000001,,06,3", "short"),
])
def test_reading_edge_lines(spark, file_name, line, reason):
    (row,) = parse_reading_lines(spark.createDataFrame(
        [(1, file_name, None, line)], "line_id long, file_name string, received_at timestamp, line string")).collect()
    assert row.reason == reason
