"""Alarms for stations that have fallen silent, raised while the silence lasts.

Time runs with the arrivals of all stations. A station is silent once time has
left its last line more than the allowed silence behind. When that line arrived,
and the latest reading date among the station's lines, are remembered in a small
table beside the alarms, so a stopped job picks up every running silence and
repeats no alarm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tempatlas.operators.locate import KEY, located_query
from tempatlas.operators.readings import parse_reading_lines
from tempatlas.session import delete_folder, work_folder
from tempatlas.sources.tables import READING_LINES
from tempatlas.streaming.jobs import DAY_MICROS, READING_LINES_SCHEMA, feed_glob, read_feed, run_until_caught_up
from tempatlas.streaming.updates import logged_rows, write_update_batch

SILENCE_DAYS = 30
ALARM_SCHEMA = "stn string, wban string, silent_since timestamp, last_date date"
# ``next_arrival`` is empty for the last line of a key.
PAUSE_SCHEMA = "stn string, wban string, arrival long, day int, next_arrival long"


def pauses(arrivals: DataFrame, silence_micros: int) -> DataFrame:
    """The arrivals after which a key paused for more than ``silence_micros``, and each key's last one.

    ``arrivals`` has a key's arrivals (``arrival`` in microseconds, ``day`` of the
    reading); in the result ``day`` is the latest up to then. Time is cut into
    spans as long as the allowed silence. No pause fits into one span, so the
    first and last arrival in each are all it takes to find them.
    """
    span = F.col("arrival") - F.pmod("arrival", F.lit(silence_micros))
    spans = arrivals.groupBy(*KEY, span.alias("span")).agg(
        F.min("arrival").alias("first"), F.max("arrival").alias("arrival"), F.max("day").alias("day"))
    in_order = Window.partitionBy(*KEY).orderBy("span")
    steps = spans.select(*KEY, "arrival", F.max("day").over(in_order).alias("day"), F.lead("first").over(in_order).alias("next_arrival"))
    return steps.where(F.col("next_arrival").isNull() | (F.col("next_arrival") - F.col("arrival") > silence_micros))


def silent_station_alarms_stream(spark: SparkSession, source: str, output_dir: str, silence_days: int = SILENCE_DAYS,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Append one alarm per silence of more than ``silence_days`` to the table in ``output_dir``.

    Lines must arrive in order of ``received_at``; only valid ones with an
    arrival time count. A micro-batch that is replayed after a failure meets the
    same memory and replaces its own alarms.
    """
    silence = silence_days * DAY_MICROS
    alarms, memory = f"{output_dir}/alarms", f"{output_dir}/memory"
    written = set()

    def watch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        log = logged_rows(session, memory, PAUSE_SCHEMA)
        remembered = log.where((F.col("batch_id") == batch_id - 1) & F.col("next_arrival").isNull()).select(*KEY, "arrival", "day")
        before = remembered.agg(F.max("arrival")).first()[0]
        write_update_batch(pauses(batch.unionByName(remembered), silence), batch_id, memory)
        found = logged_rows(session, memory, PAUSE_SCHEMA).where(F.col("batch_id") == batch_id)
        now = F.lit(found.agg(F.max("arrival")).first()[0]).cast("long")
        silent = found.where(F.coalesce("next_arrival", now) - F.col("arrival") > silence)
        if before is not None:
            # Longer silences had their alarm in an earlier batch.
            silent = silent.where(F.col("arrival") >= before - silence)
        write_update_batch(silent.select(*KEY, F.timestamp_micros("arrival").alias("silent_since"),
                                         F.date_from_unix_date("day").alias("last_date")), batch_id, alarms)
        written.add(batch_id)
        if batch_id - 2 in written:
            delete_folder(session, f"{memory}/batch_id={batch_id - 2}")

    parsed = parse_reading_lines(read_feed(spark, source, READING_LINES_SCHEMA, files_per_batch))
    arrivals = parsed.where("reason IS NULL AND received_at IS NOT NULL").select(
        *KEY, F.unix_micros("received_at").alias("arrival"), F.unix_date("date").alias("day"))
    run_until_caught_up(arrivals.writeStream.foreachBatch(watch).option("checkpointLocation", f"{output_dir}/_checkpoints/alarms")
                        .trigger(availableNow=True).start())
    return logged_rows(spark, alarms, ALARM_SCHEMA).drop("batch_id")


def stream_silent_station_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alarm whenever a station of the feed in ``tables_dir`` has sent nothing for 30 days."""
    return silent_station_alarms_stream(spark, feed_glob(tables_dir, READING_LINES), work_folder(spark, "stream_silence"))


SILENT_STATION_ALARMS_SQL = located_query("""
SELECT stn, wban, received_at AS silent_since, last_date
FROM (SELECT stn, wban, received_at, max(date) OVER (PARTITION BY stn, wban ORDER BY received_at) AS last_date,
             lead(received_at) OVER (PARTITION BY stn, wban ORDER BY received_at) AS next_arrival,
             max(received_at) OVER () AS now
      FROM valid_readings WHERE received_at IS NOT NULL)
WHERE epoch_us(coalesce(next_arrival, now)) - epoch_us(received_at) > 30 * 86400000000""")
