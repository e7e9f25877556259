"""Small raw-line tables built by the tests (all content made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession


def write_tables(spark: SparkSession, root, stations=(), readings=(), revisions=()) -> str:
    """Write ``station_lines``, ``reading_lines`` and ``station_revisions`` Parquet tables.

    ``stations``: lines; ``readings``: (file_name, received_at, line);
    ``revisions``: (revision_id, received_at, action, line).
    """
    root = str(root)
    os.makedirs(root, exist_ok=True)
    spark.createDataFrame([(i + 1, line) for i, line in enumerate(stations)],
                          "line_id long, line string").coalesce(1).write.mode("overwrite").parquet(
        f"{root}/station_lines.parquet")
    spark.createDataFrame([(i + 1, f, t, line) for i, (f, t, line) in enumerate(readings)],
                          "line_id long, file_name string, received_at timestamp, line string"
                          ).coalesce(1).write.mode("overwrite").parquet(f"{root}/reading_lines.parquet")
    spark.createDataFrame(list(revisions),
                          "revision_id long, received_at timestamp, action string, line string"
                          ).coalesce(1).write.mode("overwrite").parquet(f"{root}/station_revisions.parquet")
    return root


def ts(*parts) -> dt.datetime:
    return dt.datetime(*parts)
