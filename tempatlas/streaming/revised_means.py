"""Annual means kept current while reading lines and catalogue revisions both stream in.

One query reads both feeds. Its state holds, per station key, the sum and count
of each year and the applied revision with the largest id, so neither the order
of arrival nor a re-delivered revision matters. A revision concerns all
readings of its key, so readings are kept by key, not by position: after each
micro-batch the means are made anew from the yearly sums (one row per station
and year, however many lines lie behind them), and those that changed are
stored.

Both the stations' state and the means are update logs. A micro-batch that is
replayed after a failure compares with earlier batches only and replaces its
own rows, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tempatlas.functions.parsing import report_round
from tempatlas.operators import catalogue as cat
from tempatlas.operators.joins import join_dimension
from tempatlas.operators.readings import parse_reading_lines
from tempatlas.plans import inputs
from tempatlas.session import work_folder
from tempatlas.sources.tables import READING_LINES, STATION_REVISIONS
from tempatlas.streaming.jobs import READING_LINES_SCHEMA, REVISIONS_SCHEMA, feed_glob, read_feed, run_until_caught_up
from tempatlas.streaming.updates import latest_updates, write_update_batch

REVISION = "struct<revision_id: long, action: string, latitude: double, longitude: double>"
STATION_STATE = f"stn string, wban string, year int, temperature_sum double, reading_count long, revision {REVISION}"
MEANS = "year int, latitude double, longitude double, avg_temperature double, reading_count long"
POSITION_YEAR = ["year", "latitude", "longitude"]


def station_state(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per station key: a row for each year's sum and count, and one without a year for its last revision."""
    readings = parse_reading_lines(lines).where("reason is null").select(
        *cat.KEY, "year", "temperature_c", F.lit(None).cast(REVISION).alias("revision"))
    applied = cat.parse_revisions_stream(revisions).where("applied").select(
        *cat.KEY, F.lit(None).cast("int").alias("year"), F.lit(None).cast("double").alias("temperature_c"),
        F.struct("revision_id", "action", "latitude", "longitude").alias("revision"))
    return readings.unionByName(applied).groupBy(*cat.KEY, "year").agg(
        F.sum("temperature_c").alias("temperature_sum"), F.count("temperature_c").alias("reading_count"),
        F.max("revision").alias("revision"))


def means_of_state(state: DataFrame, kept: DataFrame) -> DataFrame:
    """The annual means under the catalogue as revised so far."""
    last = state.where("year is null").select(*cat.KEY, "revision.*")
    catalogue = cat.catalogue_from_last_revisions(kept, last).drop("last_revision_id")
    totals = state.where("year is not null").drop("revision")
    return join_dimension(totals, catalogue, cat.KEY).groupBy(*POSITION_YEAR).agg(
        report_round(F.sum("temperature_sum") / F.sum("reading_count")).alias("avg_temperature"),
        F.sum("reading_count").alias("reading_count"))


def changed_means(stored: DataFrame, current: DataFrame) -> DataFrame:
    """The current means that are not stored as they are; one that is gone has a count of 0."""
    old, new = stored.alias("old"), current.alias("new")
    same_row = F.lit(True)
    for name in POSITION_YEAR:
        same_row = same_row & (F.col(f"old.{name}") == F.col(f"new.{name}"))
    count = F.coalesce("new.reading_count", F.lit(0).cast("long"))
    differs = (~F.col("old.avg_temperature").eqNullSafe(F.col("new.avg_temperature"))
               | ~F.col("old.reading_count").eqNullSafe(count))
    return old.join(new, same_row, "full").where(differs).select(
        *[F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in POSITION_YEAR],
        "new.avg_temperature", count.alias("reading_count"))


def report_with_revisions_stream(spark: SparkSession, kept: DataFrame, lines_source: str, revisions_source: str,
                                 output_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in what has arrived in both feeds; returns ``year, latitude, longitude, avg_temperature, reading_count``.

    ``kept`` is the catalogue before any revision. Run again with the same
    ``output_dir``, the job goes on where it stopped.
    """
    stations, means = f"{output_dir}/stations", f"{output_dir}/means"

    def update(batch: DataFrame, batch_id: int) -> None:
        write_update_batch(batch, batch_id, stations)
        state = latest_updates(spark, stations, [*cat.KEY, "year"], STATION_STATE)
        stored = latest_updates(spark, means, POSITION_YEAR, MEANS, before=batch_id)
        write_update_batch(changed_means(stored, means_of_state(state, kept)), batch_id, means)

    state = station_state(read_feed(spark, lines_source, READING_LINES_SCHEMA, files_per_batch),
                          read_feed(spark, revisions_source, REVISIONS_SCHEMA, files_per_batch))
    run_until_caught_up(state.writeStream.outputMode("update").foreachBatch(update)
                        .option("checkpointLocation", f"{output_dir}/_checkpoints/stations")
                        .trigger(availableNow=True).start())
    return latest_updates(spark, means, POSITION_YEAR, MEANS).where("reading_count > 0")


def stream_report_with_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual means under the revised catalogue, from the feeds of lines and revisions in ``tables_dir``."""
    return report_with_revisions_stream(spark, inputs.stations(spark, tables_dir), feed_glob(tables_dir, READING_LINES),
                                        feed_glob(tables_dir, STATION_REVISIONS), work_folder(spark, "stream_report"))
