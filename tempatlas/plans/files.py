"""Jobs over the original file layout: ``stations.csv`` and one ``<year>.csv`` per year in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tempatlas.plans.report import FIRST_YEAR, LAST_YEAR, annual_report_from_folder
from tempatlas.session import delete_folder, work_folder
from tempatlas.sources.tables import STATION_FILE, read_reading_lines, read_station_lines, year_file_names
from tempatlas.sources.year_files import write_year_files, year_files


def write_csv_layout(spark: SparkSession, tables_dir: str, folder: str, first_year: int | None = None, last_year: int | None = None) -> None:
    """Write the tables' lines in the original layout to a new folder, of every year or of a range."""
    read_station_lines(spark, tables_dir).select("line").write.text(f"{folder}/{STATION_FILE}")
    names = None if first_year is None else year_file_names(first_year, last_year)
    write_year_files(read_reading_lines(spark, tables_dir, names), folder)


def annual_report_from_csv_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The annual report from the original files alone, which are first written from the tables."""
    folder = work_folder(spark, "csv_layout")
    write_csv_layout(spark, tables_dir, folder, FIRST_YEAR, LAST_YEAR)
    report = annual_report_from_folder(spark, folder, work_folder(spark, "report_from_files"))
    delete_folder(spark, folder)
    return report


def read_year_files(spark: SparkSession, tables_dir: str, first_year: int = 1975, last_year: int = 1976) -> DataFrame:
    """The lines of a range of years from the folder of all yearly files; no other file is opened."""
    folder = work_folder(spark, "year_files")
    write_year_files(read_reading_lines(spark, tables_dir), folder)
    return year_files(spark, folder).where(F.col("year").between(first_year, last_year))


READ_YEAR_FILES_SQL = r"""
SELECT year, line FROM (
  SELECT CAST(regexp_extract(file_name, '^([0-9]+)\.csv$', 1) AS INTEGER) AS year,
         unnest(string_split_regex(regexp_replace(line, '\r$', ''), '\r\n|\r|\n')) AS line
  FROM reading_lines WHERE regexp_full_match(file_name, '[0-9]+\.csv'))
WHERE year BETWEEN 1975 AND 1976"""
