"""The folder of yearly reading files as one table with a year column.

The table's ``year`` comes from the file's name, which Spark knows before it
opens the file. A filter on ``year`` is therefore settled on the list of files:
those of other years are never opened, whether the filter comes from the
DataFrame API or from SQL over a view of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

# A year file, or one of the parts that make it up.
YEAR_PATH = r"/([0-9]+)\.csv(?:/[^/]*)?$"


def year_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every ``<year>.csv`` in a folder: ``year, line``, unchanged and unsplit.

    Lines end at LF, CR or CRLF. Files whose names are no year are left out.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    year = F.regexp_extract("_metadata.file_path", YEAR_PATH, 1).try_cast("int")
    return lines.select(year.alias("year"), F.col("value").alias("line")).where("year IS NOT NULL")


def write_year_files(reading_lines: DataFrame, folder: str) -> None:
    """Write each line, followed by LF, to the file that its ``file_name`` names in a new folder.

    A year file is written by many tasks at once and is therefore a folder of
    part files under the file's name, which Spark and Hadoop read as one file.
    """
    spark = reading_lines.sparkSession
    lines = reading_lines.select("file_name", "line")
    lines.write.partitionBy("file_name").text(f"{folder}/_parts")
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for part in files.listStatus(path(f"{folder}/_parts")):
        name = part.getPath().getName()
        if name.startswith("file_name="):
            files.rename(part.getPath(), path(f"{folder}/{name.removeprefix('file_name=')}"))
