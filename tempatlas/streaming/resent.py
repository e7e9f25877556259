"""Dropping re-sent copies of lines as they stream in, with a memory of bounded length.

Each micro-batch is compared with itself and with what is remembered of earlier
ones: the last arrival of every line received within the memory's length of the
newest. So the memory does not grow with the length of the feed, and a batch of
any size is an ordinary grouping that can spill to disk.

Time is cut into spans as long as the memory. Two rows of one span are close
enough for the later one to be a copy, so a span keeps at most its first row,
and it does so unless the span before it ends with a copy that is close enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tempatlas.session import delete_folder, work_folder
from tempatlas.sources.tables import READING_LINES
from tempatlas.streaming.jobs import DAY_MICROS, READING_LINES_SCHEMA, feed_glob, read_feed, run_until_caught_up
from tempatlas.streaming.updates import logged_rows, write_update_batch

MEMORY_DAYS = 30
REMEMBERED = "file_name string, line string, received_at timestamp"


def first_lines(lines: DataFrame, remembered: DataFrame, memory_days: int = MEMORY_DAYS) -> DataFrame:
    """The rows of ``lines`` that are no copy of a row received at most ``memory_days`` before them.

    Rows are copies when ``file_name`` and ``line`` are equal. ``remembered``
    holds rows that were received before all of ``lines``.
    """
    memory = memory_days * DAY_MICROS
    rows = lines.withColumn("new", F.lit(True)).unionByName(remembered.withColumn("new", F.lit(False)), allowMissingColumns=True)
    span = F.floor(F.unix_micros("received_at") / F.lit(memory))
    # A row counts in its own span and, as the one before, in the next.
    placed = rows.select("*", F.posexplode(F.array(span, span + 1)).alias("before", "span"))
    spans = placed.groupBy("file_name", "line", "span").agg(
        F.min(F.when(F.col("before") == 0, F.struct("received_at", "new", "line_id"))).alias("first"),
        F.max(F.when(F.col("before") == 1, F.col("received_at"))).alias("last_before"))
    since = F.unix_micros("first.received_at") - F.unix_micros("last_before")
    return spans.where(F.col("first.new") & (F.col("last_before").isNull() | (since > memory))).select(
        "first.line_id", "file_name", "first.received_at", "line")


def last_arrivals(lines: DataFrame, remembered: DataFrame, memory_days: int = MEMORY_DAYS) -> DataFrame:
    """When each line last arrived, for those received at most ``memory_days`` before the newest."""
    rows = lines.select("file_name", "line", "received_at").unionByName(remembered)
    newest = rows.agg(F.max(F.unix_micros("received_at"))).first()[0]
    return rows.where(F.unix_micros("received_at") >= F.lit(newest).cast("long") - memory_days * DAY_MICROS).groupBy(
        "file_name", "line").agg(F.max("received_at").alias("received_at"))


def drop_resent_lines_stream(spark: SparkSession, source: str, output_dir: str, memory_days: int = MEMORY_DAYS,
                             files_per_batch: int | None = None) -> DataFrame:
    """Every arriving line with its columns, without re-sent copies; lines without an arrival time are all kept.

    Micro-batches must arrive in order of ``received_at``. One that is replayed
    after a failure meets the same memory and replaces its own rows.
    """
    kept, memory = f"{output_dir}/lines", f"{output_dir}/memory"
    written = set()

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        remembered = logged_rows(session, memory, REMEMBERED).where(F.col("batch_id") == batch_id - 1).drop("batch_id")
        dated = batch.where("received_at IS NOT NULL")
        archived = batch.where("received_at IS NULL")
        write_update_batch(first_lines(dated, remembered, memory_days).unionByName(archived), batch_id, kept)
        write_update_batch(last_arrivals(dated, remembered, memory_days), batch_id, memory)
        written.add(batch_id)
        if batch_id - 2 in written:
            delete_folder(session, f"{memory}/batch_id={batch_id - 2}")

    lines = read_feed(spark, source, READING_LINES_SCHEMA, files_per_batch)
    run_until_caught_up(lines.writeStream.foreachBatch(keep_first).option("checkpointLocation", f"{output_dir}/_checkpoints/lines")
                        .trigger(availableNow=True).start())
    return logged_rows(spark, kept, READING_LINES_SCHEMA).drop("batch_id")


def stream_drop_resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading lines of the feed in ``tables_dir`` without copies re-sent within 30 days."""
    return drop_resent_lines_stream(spark, feed_glob(tables_dir, READING_LINES), work_folder(spark, "stream_resent"))


DROP_RESENT_LINES_SQL = """
SELECT line_id, file_name, received_at, line
FROM (SELECT *, lag(received_at) OVER (PARTITION BY file_name, line, received_at IS NULL ORDER BY received_at, line_id) AS before
      FROM reading_lines)
WHERE received_at IS NULL OR before IS NULL OR epoch_us(received_at) - epoch_us(before) > 30 * 86400000000"""
