"""The annual report: mean Celsius temperature per year and rounded position.

The job reads the station catalogue and one reading file per year, validates
every line (joined or not), converts °F to °C, attaches each reading to the
position of every catalogue station with the same key, averages per year and
rounded position, and writes one CSV folder sorted by year, longitude and
latitude with the header ``year,temperatura_promedio,latitud,longitud``.

Plan shape, chosen for scale:

* one scan of the reading lines computes, per ``(year, stn, wban)``, the sum
  and count of valid temperatures together with the count of invalid lines
  (map-side partial aggregation, so a station reporting many times a day
  costs one partial row per task, not one shuffled row per reading);
* those key totals are checkpointed (small: keys x years), validated, and
  only then joined to the catalogue and reduced per position;
* nothing is written unless validation passed, so a failed run leaves the
  output folder as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from tempatlas.functions.parsing import report_round
from tempatlas.operators.locate import located_query, report_round_sql
from tempatlas.operators.joins import join_dimension
from tempatlas.operators.readings import parse_reading_lines
from tempatlas.operators.stations import (
    KEPT,
    POSITIONLESS,
    kept_stations,
    parse_station_lines,
    station_quarantine,
)
from tempatlas.plans.ingest import ingest_readings, read_reading_quarantine
from tempatlas.session import materialize, release, work_folder
from tempatlas.sources.tables import read_reading_lines, read_station_lines, year_file_names
from tempatlas.sources.text_files import reading_lines_from_folder, station_lines_from_folder

FIRST_YEAR = 1975
LAST_YEAR = 2015
# Column names of the written report, as the original job wrote them.
REPORT_COLUMNS = ["year", "temperatura_promedio", "latitud", "longitud"]


class InvalidInputError(ValueError):
    """Raised before any output is written when the inputs break a rule."""


@dataclass
class StrictInputs:
    """Validated inputs of a report run: key totals per year and kept stations."""

    key_totals: DataFrame
    stations: DataFrame
    # The stored totals that ``key_totals`` reads; release them once the report is computed.
    stored: DataFrame | None = None


def key_year_totals(parsed: DataFrame) -> DataFrame:
    """Per ``(year, stn, wban)``: sum and count of valid °C values, invalid and total lines.

    Invalid lines are grouped under a null key, so one pass yields both the
    totals the report needs and the counts validation needs.
    """
    valid = F.col("reason").isNull()
    return parsed.groupBy(
        "year",
        F.when(valid, F.col("stn")).alias("stn"),
        F.when(valid, F.col("wban")).alias("wban"),
    ).agg(
        F.sum(F.when(valid, F.col("temperature_c"))).alias("temperature_sum"),
        F.count(F.when(valid, F.lit(1))).alias("reading_count"),
        F.count(F.when(~valid, F.lit(1))).alias("invalid_lines"),
        F.count(F.lit(1)).alias("lines"),
    )


def check_inputs(parsed_stations: DataFrame, key_totals: DataFrame,
                 first_year: int, last_year: int) -> None:
    """Raise :class:`InvalidInputError` on an invalid line or a year without lines."""
    bad_stations = parsed_stations.where(~F.col("status").isin(KEPT, POSITIONLESS)).count()
    per_year = key_totals.groupBy("year").agg(
        F.sum("invalid_lines").alias("invalid"), F.sum("lines").alias("lines")).collect()
    present = {r["year"] for r in per_year if r["lines"]}
    missing = [y for y in range(first_year, last_year + 1) if y not in present]
    invalid = {r["year"]: r["invalid"] for r in per_year if r["invalid"]}
    problems = []
    if missing:
        problems.append(f"no lines for years {missing}")
    if bad_stations:
        problems.append(f"{bad_stations} invalid station lines")
    if invalid:
        problems.append(f"invalid reading lines per year {dict(sorted(invalid.items()))}")
    if problems:
        raise InvalidInputError("; ".join(problems))


def strict_inputs(station_lines: DataFrame, reading_lines: DataFrame,
                  first_year: int, last_year: int) -> StrictInputs:
    """Parse and validate the catalogue and the year range; raise if anything is invalid."""
    names = year_file_names(first_year, last_year)
    parsed_st = parse_station_lines(station_lines)
    parsed_rd = parse_reading_lines(reading_lines.where(F.col("file_name").isin(names)))
    totals = materialize(key_year_totals(parsed_rd))
    check_inputs(parsed_st, totals, first_year, last_year)
    valid_totals = totals.where(F.col("reading_count") > 0).drop("invalid_lines", "lines")
    return StrictInputs(valid_totals, kept_stations(parsed_st), totals)


def position_totals(inputs: StrictInputs) -> DataFrame:
    """Key totals attached to every kept station line with the same key."""
    dim = inputs.stations.select("stn", "wban", "latitude", "longitude")
    return join_dimension(inputs.key_totals, dim, ["stn", "wban"])


def report_from_totals(inputs: StrictInputs, with_support: bool = False) -> DataFrame:
    """Rows of the report, sorted by year, longitude, latitude."""
    joined = position_totals(inputs)
    aggs = [F.sum("temperature_sum").alias("s"), F.sum("reading_count").alias("n")]
    if with_support:
        aggs.append(F.count_distinct("stn", "wban").alias("station_count"))
    grouped = joined.groupBy("year", "latitude", "longitude").agg(*aggs)
    cols = [
        F.col("year").cast("int").alias("year"),
        report_round(F.col("s") / F.col("n")).alias("temperatura_promedio"),
        F.col("latitude").alias("latitud"),
        F.col("longitude").alias("longitud"),
    ]
    if with_support:
        cols += [F.col("n").alias("reading_count"), F.col("station_count")]
    return grouped.select(*cols).orderBy("year", "longitud", "latitud")


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write the sorted report as one CSV folder with a header, replacing earlier content."""
    report.write.mode("overwrite").option("header", True).csv(path)


def write_report_by_year(report: DataFrame, path: str) -> None:
    """Write one ``year=YYYY`` folder per year, each sorted by longitude then latitude.

    The input is sorted by year first, which satisfies the writer's required
    ordering on the partition column, so the rows keep their order; part files
    read in name order return them sorted.
    """
    report.write.mode("overwrite").option("header", True).partitionBy("year").csv(path)


def annual_report(spark: SparkSession, station_lines: DataFrame, reading_lines: DataFrame,
                  output_dir: str | None = None, first_year: int = FIRST_YEAR,
                  last_year: int = LAST_YEAR, with_support: bool = False) -> DataFrame:
    """Validate, compute and (when ``output_dir`` is given) write the annual report.

    Returns the report rows in their sorted order. The stored key totals are
    released once the report is computed, and the stored report once it is
    written: what is returned is then read from the written files, unless it
    has more columns than they do.
    """
    inputs = strict_inputs(station_lines, reading_lines, first_year, last_year)
    report = materialize(report_from_totals(inputs, with_support))
    release(inputs.stored)
    if output_dir is None:
        return report
    write_report_csv(report.select(*REPORT_COLUMNS), output_dir)
    if with_support:
        return report
    schema = report.select(*REPORT_COLUMNS).schema
    release(report)
    return spark.read.schema(schema).option("header", True).csv(output_dir).orderBy("year", "longitud", "latitud")


def run_annual_report(spark: SparkSession, tables_dir: str, output_dir: str,
                      first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Entry point: input location, output folder and year range."""
    names = year_file_names(first_year, last_year)
    return annual_report(spark, read_station_lines(spark, tables_dir),
                         read_reading_lines(spark, tables_dir, names),
                         output_dir, first_year, last_year)


def annual_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full 1975-2015 report, written as CSV to a new folder under the shared root."""
    return run_annual_report(spark, tables_dir, work_folder(spark, "annual_report"))


def annual_report_with_support_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report plus the number of located readings and distinct station keys per row."""
    names = year_file_names(FIRST_YEAR, LAST_YEAR)
    return annual_report(spark, read_station_lines(spark, tables_dir),
                         read_reading_lines(spark, tables_dir, names),
                         None, FIRST_YEAR, LAST_YEAR, with_support=True)


def annual_report_year(spark: SparkSession, tables_dir: str, year: int = LAST_YEAR,
                       output_dir: str | None = None) -> DataFrame:
    """The report of a single year file, replacing the output folder."""
    out = output_dir or work_folder(spark, f"annual_report_{year}")
    return run_annual_report(spark, tables_dir, out, year, year)


def annual_report_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report for the year whose output the original full run leaves behind (2015), written
    to a new folder.
    """
    return annual_report_year(spark, tables_dir)


def preview_report(spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR,
                   last_year: int = LAST_YEAR, rows: int = 10) -> DataFrame:
    """The first ``rows`` rows of the sorted report (a top-k, not a full sort)."""
    names = year_file_names(first_year, last_year)
    inputs = strict_inputs(read_station_lines(spark, tables_dir),
                           read_reading_lines(spark, tables_dir, names), first_year, last_year)
    return report_from_totals(inputs).limit(rows)


def locate_readings_checked(spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR,
                            last_year: int = LAST_YEAR) -> DataFrame:
    """Located readings of a year range, after every line in range passed validation.

    Validation is one aggregate pass over the range (it raises on any invalid
    line); the returned join is lazy.
    """
    names = year_file_names(first_year, last_year)
    lines = read_reading_lines(spark, tables_dir, names)
    parsed_st = parse_station_lines(read_station_lines(spark, tables_dir))
    parsed_rd = parse_reading_lines(lines)
    totals = parsed_rd.groupBy("year").agg(
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("invalid_lines"),
        F.count(F.lit(1)).alias("lines"))
    check_inputs(parsed_st, totals, first_year, last_year)
    valid = parsed_rd.where(F.col("reason").isNull())
    dim = kept_stations(parsed_st).select("stn", "wban", "latitude", "longitude")
    return join_dimension(valid, dim, ["stn", "wban"]).select(
        "date", "latitude", "longitude", "temperature_c")


def annual_report_by_year_folders(spark: SparkSession, tables_dir: str,
                                  output_dir: str | None = None, first_year: int = FIRST_YEAR,
                                  last_year: int = LAST_YEAR) -> DataFrame:
    """Validate, then write one CSV folder per year; returns the report rows."""
    names = year_file_names(first_year, last_year)
    report = annual_report(spark, read_station_lines(spark, tables_dir),
                           read_reading_lines(spark, tables_dir, names),
                           None, first_year, last_year)
    write_report_by_year(report.select(*REPORT_COLUMNS),
                         output_dir or work_folder(spark, "annual_report_by_year"))
    return report


def annual_report_quarantine(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """The report over every file present, with malformed lines quarantined, not fatal.

    One pass parses the reading lines and writes them, typed or quarantined,
    under ``readings/`` (as :func:`ingest_readings` does); the report is then
    computed from the typed table's few columns. Writes ``report/`` (sorted
    CSV with header), ``quarantine/`` (source, line_id, file_name, reason of
    every invalid catalogue and reading line) and ``line_counts/`` (valid,
    dropped and quarantined lines per source); returns the report rows.
    """
    parsed_st = parse_station_lines(read_station_lines(spark, tables_dir))
    typed = ingest_readings(spark, read_reading_lines(spark, tables_dir), f"{output_dir}/readings")
    totals = typed.groupBy("year", "stn", "wban").agg(
        F.sum("temperature_c").alias("temperature_sum"), F.count(F.lit(1)).alias("reading_count"))
    report = materialize(report_from_totals(StrictInputs(totals, kept_stations(parsed_st))))
    write_report_csv(report.select(*REPORT_COLUMNS), f"{output_dir}/report")
    quarantined = read_reading_quarantine(spark, f"{output_dir}/readings")
    station_invalid = station_quarantine(parsed_st).select(
        F.lit("station_lines").alias("source"), "line_id",
        F.lit(None).cast("string").alias("file_name"), "reason")
    station_invalid.unionByName(quarantined.select(
        F.lit("reading_lines").alias("source"), "line_id", "file_name", "reason"),
    ).write.mode("overwrite").parquet(f"{output_dir}/quarantine")
    station_counts = parsed_st.groupBy(
        F.lit("station_lines").alias("source"),
        F.when(F.col("status") == KEPT, "valid").when(F.col("status") == POSITIONLESS, "dropped")
        .otherwise("quarantined").alias("outcome")).count()
    reading_counts = spark.read.parquet(f"{output_dir}/readings/lines").groupBy(
        F.lit("reading_lines").alias("source"),
        F.when(F.col("outcome") == "valid", "valid").otherwise("quarantined").alias("outcome")).count()
    station_counts.unionByName(reading_counts).write.mode("overwrite").json(f"{output_dir}/line_counts")
    return report


def annual_report_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine report over every file, written to a new folder under the shared root."""
    return annual_report_quarantine(spark, tables_dir, work_folder(spark, "annual_report_quarantine"))


# DuckDB statements of the report (1975-2015) and its variants, over views named
# after the raw tables.
_REPORT_SELECT = """
SELECT CAST(year(date) AS INTEGER) AS year, {avg} AS temperatura_promedio,
       latitude AS latitud, longitude AS longitud{extra}
FROM located WHERE year(date) BETWEEN {first} AND {last}
GROUP BY year(date), latitude, longitude"""

ANNUAL_REPORT_SQL = located_query(_REPORT_SELECT.format(
    avg=report_round_sql("avg(temperature_c)"), extra="", first=FIRST_YEAR, last=LAST_YEAR))

ANNUAL_REPORT_YEAR_SQL = located_query(_REPORT_SELECT.format(
    avg=report_round_sql("avg(temperature_c)"), extra="", first=LAST_YEAR, last=LAST_YEAR))

ANNUAL_REPORT_WITH_SUPPORT_SQL = located_query(_REPORT_SELECT.format(
    avg=report_round_sql("avg(temperature_c)"),
    extra=", count(*) AS reading_count, count(DISTINCT (stn, wban)) AS station_count",
    first=FIRST_YEAR, last=LAST_YEAR))

ANNUAL_REPORT_ALL_FILES_SQL = located_query("""
SELECT CAST(year(date) AS INTEGER) AS year, {avg} AS temperatura_promedio,
       latitude AS latitud, longitude AS longitud
FROM located GROUP BY year(date), latitude, longitude""".format(avg=report_round_sql("avg(temperature_c)")))

PREVIEW_REPORT_SQL = ANNUAL_REPORT_SQL + "\nORDER BY year, longitud, latitud LIMIT 10"

LOCATE_READINGS_SQL = located_query(f"""
SELECT date, latitude, longitude, temperature_c FROM located
WHERE year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}""")


def annual_report_from_folder(spark: SparkSession, input_dir: str, output_dir: str,
                              first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """The report from the original file layout: ``stations.csv`` and ``<year>.csv`` files.

    A missing year file fails before anything is written.
    """
    return annual_report(spark, station_lines_from_folder(spark, input_dir),
                         reading_lines_from_folder(spark, input_dir, first_year, last_year),
                         output_dir, first_year, last_year)
