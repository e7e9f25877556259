"""A durable log of aggregate updates written by streaming queries.

A streaming aggregation in update mode emits, per micro-batch, only the groups
whose value changed. Each batch is written under ``batch_id=N`` with an
overwrite of that folder only, so a batch replayed after a failure replaces
its own earlier attempt instead of adding to it. The current table is the
latest update of every key, read with a per-key ``max`` over the batch id (a
partially aggregated group-by, not a window), so reading it scales with the
number of changed rows, not with a full rewrite per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def write_update_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch of updated rows, replacing an earlier attempt of the same batch."""
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def update_writer(path: str):
    """A ``foreachBatch`` function that appends each micro-batch to the update log at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_update_batch(batch, batch_id, path)
    return write


def logged_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row of the log at ``path`` with its ``batch_id``; none if nothing was written yet."""
    schema = f"{schema}, batch_id long"
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def latest_updates(spark: SparkSession, path: str, keys: list[str], schema: str, before: int | None = None) -> DataFrame:
    """The newest row of every key in the update log at ``path``, or in its batches below ``before``."""
    log = logged_rows(spark, path, schema)
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("u"))
    return latest.select(*keys, *[F.col(f"u.{c}").alias(c) for c in values])
