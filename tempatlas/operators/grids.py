"""An adaptive grid over the globe: cells split in four where stations are dense."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tempatlas.functions.parsing import report_round
from tempatlas.operators.locate import POSITION

MAX_POSITIONS = 16
# Positions lie 0.01 degrees apart, so a cell split so often holds 15 of them at most.
MAX_DEPTH = 13
CELL = ["depth", "row", "column"]


def _cell(depth: Column) -> list[Column]:
    """Row and column of a position's cell among the 2^depth by 2^depth cells of a depth.

    Coordinates are taken in whole hundredths of a degree, so a position on an
    edge never slips into the wrong cell.
    """
    cells = F.pow(F.lit(2), depth).cast("long")
    latitude = F.round(F.col("latitude") * 100).cast("long") + 9_000
    longitude = F.round(F.col("longitude") * 100).cast("long") + 18_000
    longitude = F.when(longitude == 36_000, F.lit(0)).otherwise(longitude)
    return [F.least(F.floor(latitude * cells / 18_000), cells - 1).alias("row"), F.floor(longitude * cells / 36_000).alias("column")]


def adaptive_cells(positions: DataFrame, limit: int = MAX_POSITIONS) -> DataFrame:
    """Each position with its final cell: ``latitude, longitude, depth, row, column``.

    A cell with more than ``limit`` positions is split. Counting the positions
    of every cell of every depth at once takes one aggregation; a position's
    final cell lies just below its deepest crowded one.
    """
    depths = F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH - 1))).alias("depth")
    every = positions.select(*POSITION, depths).select(*POSITION, "depth", *_cell(F.col("depth")))
    crowded = every.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > limit).withColumn("crowded", F.lit(True))
    final = every.join(crowded.drop("n"), CELL, "left").groupBy(*POSITION).agg(
        F.coalesce(F.max(F.when(F.col("crowded"), F.col("depth"))) + 1, F.lit(0)).alias("depth"))
    return final.select(*POSITION, "depth", *_cell(F.col("depth")))


def adaptive_grid_means(annual: DataFrame, cells: DataFrame) -> DataFrame:
    """The plain mean of the positions' annual means per year and final cell, with the cell's lower edges."""
    across = F.pow(F.lit(2), F.col("depth"))
    return annual.join(cells, POSITION).groupBy("year", *CELL).agg(
        report_round(F.avg("annual_mean")).alias("avg_temperature"), F.count(F.lit(1)).alias("position_count")).select(
        "year", (F.col("row") * 180.0 / across - 90.0).alias("south"), (F.col("column") * 360.0 / across - 180.0).alias("west"),
        "depth", "avg_temperature", "position_count")
