"""Positions with the most similar climate, found without comparing all pairs.

A position's climate is its twelve monthly normals. Locality-sensitive hashing
sorts the positions into cells: each of several trees cuts them again and again
at the quartiles of their projection on a random direction, until the cells are
small. Similar climates nearly always share a cell in at least one tree, and
only positions that share one are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tempatlas.operators.aggregates import BASELINE_FIRST, BASELINE_LAST, BASELINE_MIN_YEARS
from tempatlas.operators.locate import POSITION
from tempatlas.session import materialize

TWINS = 5
TREES = 6
CELL_POSITIONS = 256
MONTHS = 12


def climate_profiles(monthly: DataFrame, first_year: int = BASELINE_FIRST, last_year: int = BASELINE_LAST,
                     min_years: int = BASELINE_MIN_YEARS) -> DataFrame:
    """The positions with a normal for every calendar month: ``latitude, longitude, normals`` (January first)."""
    normals = monthly.where(F.col("year").between(first_year, last_year)).groupBy(*POSITION, "month").agg(
        F.avg("monthly_mean").alias("normal"), F.count(F.lit(1)).alias("years")).where(F.col("years") >= min_years)
    profiles = normals.groupBy(*POSITION).agg(F.sort_array(F.collect_list(F.struct("month", "normal"))).alias("months"))
    return profiles.where(F.size("months") == MONTHS).select(*POSITION, F.col("months.normal").alias("normals"))


def _projection(directions: np.ndarray) -> Column:
    """The normals projected on a tree's own random direction.

    A difference too small to matter, different for every position, parts those with equal normals.
    """
    of_tree = F.get(F.array(*[F.array(*map(F.lit, row)) for row in directions.tolist()]), F.col("tree"))
    dot = F.aggregate(F.zip_with("normals", of_tree, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return dot + F.xxhash64(*POSITION, "tree") / F.lit(2.0 ** 63 * 1e7)


def twin_cells(profiles: DataFrame, trees: int = TREES, cell_positions: int = CELL_POSITIONS, seed: int = 12) -> DataFrame:
    """Every position once per tree, with the ``cell`` it falls into (0 for all while one cell can hold them)."""
    rng = np.random.default_rng(seed)
    left = profiles.count()
    cells = profiles.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), F.lit(0).cast("long").alias("cell"))
    while left > cell_positions:
        placed = materialize(cells.withColumn("at", _projection(rng.standard_normal((trees, MONTHS)))))
        cuts = placed.groupBy("tree", "cell").agg(F.percentile_approx("at", [0.25, 0.5, 0.75], 1000).alias("cuts"))
        quarter = sum((F.col("at") > F.col("cuts")[k]).cast("long") for k in range(3))
        cells = placed.join(cuts, ["tree", "cell"]).withColumn("cell", F.col("cell") * 4 + quarter).drop("at", "cuts")
        left /= 4
    return cells


def climate_twins(profiles: DataFrame, twins: int = TWINS, trees: int = TREES, cell_positions: int = CELL_POSITIONS) -> DataFrame:
    """For each position the ``twins`` most similar others among those that share a cell with it.

    ``difference`` is the root mean square of the twelve differences; those equal
    to 9 places are ranked by latitude and longitude. A cell is compared by one task
    and returns its best few per position, of which the best over all trees stay.
    """
    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(POSITION, ignore_index=True)
        normals, found = np.stack(cell["normals"].to_numpy()), []
        for one in range(len(cell)):
            difference = np.sqrt(np.mean((normals - normals[one]) ** 2, axis=1))
            difference[one] = np.inf
            best = np.argsort(np.round(difference, 9), kind="stable")[:min(twins, len(cell) - 1)]
            found.append(pd.DataFrame({"one": one, "other": best, "difference": difference[best]}))
        pairs, places = pd.concat(found), cell[POSITION].to_numpy()
        return pd.DataFrame(np.column_stack([places[pairs["one"]], places[pairs["other"]], pairs["difference"]]))

    pairs = twin_cells(materialize(profiles), trees, cell_positions).groupBy("tree", "cell").applyInPandas(
        compare, "latitude double, longitude double, twin_latitude double, twin_longitude double, difference double").dropDuplicates(
        [*POSITION, "twin_latitude", "twin_longitude"])
    nearest = F.sort_array(F.collect_list(F.struct(
        F.round("difference", 9).alias("rank"), "twin_latitude", "twin_longitude", "difference")))
    best = pairs.groupBy(*POSITION).agg(F.slice(nearest, 1, twins).alias("twins"))
    return best.select(*POSITION, F.inline("twins")).select(*POSITION, "twin_latitude", "twin_longitude", "difference")
