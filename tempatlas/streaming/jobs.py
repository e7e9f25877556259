"""Structured Streaming jobs over arriving reading lines and catalogue revisions.

Sources are file streams: new Parquet files of raw lines landing under a path
(or glob). Every query keeps its progress and its aggregation state in a
checkpoint folder, so stopping and restarting the same job resumes where it
left off: files already committed are not read again, and state is restored
rather than rebuilt. Results land in

* Spark's file sink (exactly-once through its metadata log) for appended
  rows, or
* an update log (see :mod:`tempatlas.streaming.updates`) for aggregates.

``run_until_caught_up`` processes everything available and stops; a long
running deployment would use a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tempatlas.functions.parsing import end_of_day_micros, report_round, utc_date
from tempatlas.operators import catalogue as cat
from tempatlas.operators.locate import located_query, locate_readings
from tempatlas.operators.readings import ingest_layout, parse_reading_lines
from tempatlas.plans.ingest import read_typed_readings
from tempatlas.plans import inputs
from tempatlas.session import work_folder
from tempatlas.sources.tables import READING_LINES, STATION_REVISIONS
from tempatlas.streaming.updates import latest_updates, update_writer

READING_LINES_SCHEMA = "line_id long, file_name string, received_at timestamp, line string"
REVISIONS_SCHEMA = "revision_id long, received_at timestamp, action string, line string"
ON_TIME_DAYS = 7
DAY_MICROS = 86_400_000_000


def feed_glob(tables_dir: str, table: str) -> str:
    """The files of one feed inside a folder: ``<table>*.parquet``."""
    return f"{tables_dir.rstrip('/')}/{table}*.parquet"


def read_feed(spark: SparkSession, source: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``source`` (a folder or glob of Parquet files) with the given schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Wait until each query has processed everything available, then return."""
    for q in queries:
        q.awaitTermination()


def ingest_readings_stream(spark: SparkSession, source: str, output_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Append every arriving line under ``lines/``, partitioned by outcome and year.

    One query with one checkpoint and Spark's exactly-once file sink writes
    both the typed table (``outcome=valid``) and the quarantine
    (``outcome=quarantine``). Readers go through the sink's metadata log by
    reading ``lines/`` itself. Returns the typed reading table.
    """
    parsed = parse_reading_lines(read_feed(spark, source, READING_LINES_SCHEMA, files_per_batch))
    query = (ingest_layout(parsed).writeStream.format("parquet").partitionBy("outcome", "year")
             .option("checkpointLocation", f"{output_dir}/_checkpoints/lines")
             .trigger(availableNow=True).start(f"{output_dir}/lines"))
    run_until_caught_up(query)
    return read_typed_readings(spark, output_dir)


def stream_ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingestion of the reading-line feed in ``tables_dir`` into a new folder."""
    return ingest_readings_stream(spark, feed_glob(tables_dir, READING_LINES),
                                  work_folder(spark, "stream_ingest"))


def _aggregate_to_log(agg: DataFrame, output_dir: str, name: str) -> StreamingQuery:
    return (agg.writeStream.outputMode("update")
            .foreachBatch(update_writer(f"{output_dir}/{name}"))
            .option("checkpointLocation", f"{output_dir}/_checkpoints/{name}")
            .trigger(availableNow=True).start())


def annual_means_stream(spark: SparkSession, stations: DataFrame, source: str, output_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep per-year, per-position sums and counts up to date as reading lines arrive.

    A stream-static join with the catalogue feeds a stateful aggregation; the
    state (one row per year and position) lives in the checkpoint.
    """
    parsed = parse_reading_lines(read_feed(spark, source, READING_LINES_SCHEMA, files_per_batch))
    located = locate_readings(parsed.where(F.col("reason").isNull()), stations)
    sums = located.groupBy(F.year("date").cast("int").alias("year"), "latitude", "longitude").agg(
        F.sum("temperature_c").alias("temperature_sum"), F.count(F.lit(1)).alias("reading_count"))
    run_until_caught_up(_aggregate_to_log(sums, output_dir, "annual"))
    latest = latest_updates(spark, f"{output_dir}/annual", ["year", "latitude", "longitude"],
                            "year int, latitude double, longitude double, temperature_sum double, "
                            "reading_count long")
    return latest.select("year", "latitude", "longitude",
                         report_round(F.col("temperature_sum") / F.col("reading_count")).alias("avg_temperature"),
                         "reading_count")


def stream_annual_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming annual means of the reading-line feed in ``tables_dir``."""
    return annual_means_stream(spark, inputs.stations(spark, tables_dir),
                               feed_glob(tables_dir, READING_LINES), work_folder(spark, "stream_annual"))


def daily_means_late_cutoff_stream(spark: SparkSession, stations: DataFrame, source: str,
                                   output_dir: str, on_time_days: int = ON_TIME_DAYS,
                                   files_per_batch: int | None = None) -> DataFrame:
    """Daily means per position over on-time readings; late readings only counted.

    A reading is on time when it arrived at most ``on_time_days`` after the
    end of its date. Late readings cannot be dropped by a watermark, since
    they must still be counted, so the state keeps one row per date and
    position, as the result itself does.
    """
    parsed = parse_reading_lines(read_feed(spark, source, READING_LINES_SCHEMA, files_per_batch))
    located = locate_readings(parsed.where(F.col("reason").isNull()), stations)
    delay = F.unix_micros("received_at") - end_of_day_micros(F.col("date"))
    on_time = F.col("received_at").isNotNull() & (delay <= F.lit(on_time_days * DAY_MICROS))
    daily = located.withColumn("on_time", on_time).groupBy("date", "latitude", "longitude").agg(
        F.sum(F.when(F.col("on_time"), F.col("temperature_c"))).alias("on_time_sum"),
        F.count(F.when(F.col("on_time"), F.lit(1))).alias("on_time_count"),
        F.count(F.when(~F.col("on_time"), F.lit(1))).alias("late_count"))
    run_until_caught_up(_aggregate_to_log(daily, output_dir, "daily"))
    latest = latest_updates(spark, f"{output_dir}/daily", ["date", "latitude", "longitude"],
                            "date date, latitude double, longitude double, on_time_sum double, "
                            "on_time_count long, late_count long")
    return latest.select("date", "latitude", "longitude",
                         (F.col("on_time_sum") / F.col("on_time_count")).alias("avg_temperature"),
                         "on_time_count", "late_count")


def stream_daily_means_late_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming daily means with a seven-day arrival cutoff over the feed in ``tables_dir``."""
    return daily_means_late_cutoff_stream(spark, inputs.stations(spark, tables_dir),
                                          feed_glob(tables_dir, READING_LINES),
                                          work_folder(spark, "stream_daily"))


def invalid_line_counts_stream(spark: SparkSession, source: str, output_dir: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Counts of malformed lines per file, UTC arrival date and reason, kept current."""
    parsed = parse_reading_lines(read_feed(spark, source, READING_LINES_SCHEMA, files_per_batch))
    counts = parsed.where(F.col("reason").isNotNull()).groupBy(
        "file_name", utc_date(F.col("received_at")).alias("arrival_date"), "reason").agg(
        F.count(F.lit(1)).alias("line_count"))
    run_until_caught_up(_aggregate_to_log(counts, output_dir, "invalid"))
    return latest_updates(spark, f"{output_dir}/invalid", ["file_name", "arrival_date", "reason"],
                          "file_name string, arrival_date date, reason string, line_count long")


def stream_invalid_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming counts of malformed lines over the feed in ``tables_dir``."""
    return invalid_line_counts_stream(spark, feed_glob(tables_dir, READING_LINES),
                                      work_folder(spark, "stream_invalid"))


def station_revisions_stream(spark: SparkSession, kept: DataFrame, source: str, output_dir: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Apply arriving revisions to the catalogue in revision-id order.

    The state holds, per key, the applied revision with the largest id seen
    so far; a late revision with a smaller id, or a re-delivered one, leaves
    it unchanged. The current catalogue is that state's upserts plus the
    untouched keys of the start catalogue.
    """
    revisions = read_feed(spark, source, REVISIONS_SCHEMA, files_per_batch)
    flat = cat.last_applied_revisions(cat.parse_revisions_stream(revisions))
    run_until_caught_up(_aggregate_to_log(flat, output_dir, "revisions"))
    latest = latest_updates(spark, f"{output_dir}/revisions", ["stn", "wban"],
                            "stn string, wban string, revision_id long, action string, "
                            "latitude double, longitude double")
    return cat.catalogue_from_last_revisions(kept, latest)


def stream_station_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming application of the revision feed in ``tables_dir`` to the catalogue."""
    return station_revisions_stream(spark, inputs.stations(spark, tables_dir),
                                    feed_glob(tables_dir, STATION_REVISIONS),
                                    work_folder(spark, "stream_revisions"))


# DuckDB statements of the final results, over views named after the raw tables.
INVALID_LINE_COUNTS_SQL = located_query("""
SELECT file_name, CAST(received_at AS DATE) AS arrival_date, reason, count(*) AS line_count
FROM parsed_readings WHERE reason IS NOT NULL GROUP BY ALL""")

DAILY_MEANS_LATE_CUTOFF_SQL = located_query("""
SELECT date, latitude, longitude,
       avg(temperature_c) FILTER (WHERE on_time) AS avg_temperature,
       count(*) FILTER (WHERE on_time) AS on_time_count, count(*) FILTER (WHERE NOT on_time) AS late_count
FROM (SELECT *, coalesce(epoch_us(received_at) - (CAST(date - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000
                         <= 7 * 86400000000, false) AS on_time FROM located)
GROUP BY date, latitude, longitude""")
