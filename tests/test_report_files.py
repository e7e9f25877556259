"""The report from the original CSV file layout: golden rows, order, failures."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from tempatlas.plans import report
from tempatlas.plans.report import InvalidInputError, annual_report_from_folder

# Made-up catalogue and reading files exercising empty key parts, repeated
# stations, missing coordinates, pooled positions and rounding ties.
STATIONS = """000001,,+10.005,-020.005
000002,00002,10.014,-20.014
000002,00002,10.014,-20.014
,00003,-5.000,30.000
000004,,,15.000
000005,,15.000,
000006,,-0.004,0.004
000007,,50.000,-20.010
000008,,60.000,60.000
,,1.000,100.000
"""
Y1975 = """000001,,01,01,32.0
000001,,01,02,50.0
000002,00002,01,01,68.0
,00003,06,15,-40.0
000004,,01,01,70.0
000005,,01,01,70.0
000006,,12,31,33.0
000007,,07,04,212.0,extra
000099,,01,01,70.0
1,,01,01,70.0
000002,,01,01,70.0
,,03,01,41.0
"""
Y1976 = """000001,,02,29,86.0
,00003,01,01,9999.9
"""
EXPECTED = [
    (1975, 12.5, 10.01, -20.01),
    (1975, 100.0, 50.0, -20.01),
    (1975, 0.56, 0.0, 0.0),
    (1975, -40.0, -5.0, 30.0),
    (1975, 5.0, 1.0, 100.0),
    (1976, 30.0, 10.01, -20.01),
    (1976, 5537.72, -5.0, 30.0),
]


def write_folder(root, files: dict[str, str]) -> str:
    os.makedirs(root, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return str(root)


def read_written(folder: str) -> list[list[str]]:
    rows = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(part, encoding="utf-8") as fh:
            reader = list(csv.reader(fh))
            assert reader[0] == ["year", "temperatura_promedio", "latitud", "longitud"]
            rows.extend(reader[1:])
    return rows


def test_golden_report_rows_in_order(spark, tmp_path):
    src = write_folder(tmp_path / "in", {"stations.csv": STATIONS, "1975.csv": Y1975, "1976.csv": Y1976})
    out = str(tmp_path / "out")
    report = annual_report_from_folder(spark, src, out, 1975, 1976)
    got = [tuple(r) for r in report.collect()]
    assert got == EXPECTED
    written = read_written(out)
    assert [(int(y), float(t), float(a), float(o)) for y, t, a, o in written] == EXPECTED


def test_invalid_station_line_fails_before_writing(spark, tmp_path):
    src = write_folder(tmp_path / "in", {"stations.csv": STATIONS + "9,,1.0\n", "1975.csv": Y1975})
    out = tmp_path / "out"
    with pytest.raises(InvalidInputError):
        annual_report_from_folder(spark, src, str(out), 1975, 1975)
    assert not out.exists()


def test_impossible_date_of_an_unmatched_reading_fails(spark, tmp_path):
    src = write_folder(tmp_path / "in", {"stations.csv": STATIONS,
                                         "1975.csv": Y1975 + "000099,,02,30,50.0\n"})
    with pytest.raises(InvalidInputError):
        annual_report_from_folder(spark, src, str(tmp_path / "out"), 1975, 1975)


def test_empty_year_file_fails_as_a_year_without_lines(spark, tmp_path):
    src = write_folder(tmp_path / "in", {"stations.csv": STATIONS, "1975.csv": Y1975, "1976.csv": ""})
    with pytest.raises(InvalidInputError):
        annual_report_from_folder(spark, src, str(tmp_path / "out"), 1975, 1976)


def test_missing_year_file_fails(spark, tmp_path):
    src = write_folder(tmp_path / "in", {"stations.csv": STATIONS, "1975.csv": Y1975})
    with pytest.raises(Exception):
        annual_report_from_folder(spark, src, str(tmp_path / "out"), 1975, 1976)


def test_rerun_replaces_earlier_output(spark, tmp_path):
    src = write_folder(tmp_path / "in", {"stations.csv": STATIONS, "1975.csv": Y1975, "1976.csv": Y1976})
    out = str(tmp_path / "out")
    annual_report_from_folder(spark, src, out, 1975, 1976)
    annual_report_from_folder(spark, src, out, 1976, 1976)
    assert [int(r[0]) for r in read_written(out)] == [1976, 1976]


def test_mean_exactly_on_a_tie_rounds_up(spark, tmp_path):
    # Made-up readings whose exact mean is 0.125 °C; the float sum falls just short of it.
    src = write_folder(tmp_path / "in", {
        "stations.csv": "000001,,1.0,2.0\n",
        "1975.csv": "000001,,01,01,32.0\n000001,,01,02,32.0\n000001,,01,03,32.0\n000001,,01,04,32.9\n"})
    (row,) = annual_report_from_folder(spark, src, str(tmp_path / "out"), 1975, 1975).collect()
    assert row.temperatura_promedio == 0.13


def test_command_line_writes_the_report_and_reports_invalid_input(spark, tmp_path):
    from tempatlas import cli

    src = write_folder(tmp_path / "in", {"stations.csv": STATIONS, "1975.csv": Y1975, "1976.csv": Y1976})
    out = str(tmp_path / "out")
    assert cli.main(["--input", src, "--output", out, "--first-year", "1975", "--last-year", "1976",
                     "--layout", "files"]) == 0
    assert len(read_written(out)) == len(EXPECTED)
    bad = write_folder(tmp_path / "bad", {"stations.csv": STATIONS + "9,,1.0\n", "1975.csv": Y1975})
    assert cli.main(["--input", bad, "--output", str(tmp_path / "out2"), "--first-year", "1975",
                     "--last-year", "1975", "--layout", "files"]) == 2


def test_nothing_stored_on_the_way_outlives_the_report(spark, sf001, tmp_path):
    root = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")

    def stored():
        return {f"{folder}/{name}" for folder, _, names in os.walk(root) for name in names if "/tempatlas/" not in f"{folder}/"}

    before = stored()
    rows = report.run_annual_report(spark, sf001, str(tmp_path / "out"))
    assert stored() <= before
    assert rows.count() > 0 and rows.columns == report.REPORT_COLUMNS
