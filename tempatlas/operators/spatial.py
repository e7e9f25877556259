"""Distance queries between catalogue positions, and grid interpolation.

Every pairwise question is answered with a cube-key equi-join (see
:mod:`tempatlas.functions.geo`), so the work grows with the number of close
pairs, never with the square of the number of positions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from tempatlas.functions.geo import cube_side, haversine_km, home_cube, neighbour_cubes
from tempatlas.operators.components import smallest_reachable
from tempatlas.operators.joins import join_dimension
from tempatlas.session import materialize

POSITION = ["latitude", "longitude"]
# Cube sides on the unit sphere, halved from level to level.
LARGEST_CUBE, CUBE_LEVELS = 2.0, 14
# No two points of a cube are farther apart than this many sides (widened against rounding).
DIAGONAL = math.sqrt(3) * (1 + 1e-6)
GRID_STEP_DEG = 5.0


def in_range() -> Column:
    """True for a position that exists on the globe."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def valid_positions(kept: DataFrame) -> DataFrame:
    """Distinct rounded positions of kept lines, with latitude and longitude in range."""
    return kept.select(*POSITION).where(in_range()).distinct()


def close_pairs(left: DataFrame, right: DataFrame, km: float) -> DataFrame:
    """All (left, right) position pairs at most ``km`` apart, with ``distance_km``.

    ``left`` and ``right`` carry ``latitude, longitude``; the result has
    ``latitude1, longitude1, latitude2, longitude2, distance_km`` (a position
    also pairs with itself when it is on both sides).
    """
    side = cube_side(km)
    lft = left.select(F.col("latitude").alias("latitude1"), F.col("longitude").alias("longitude1"),
                      F.explode(neighbour_cubes(F.col("latitude"), F.col("longitude"), side)).alias("cube"))
    rgt = right.select(F.col("latitude").alias("latitude2"), F.col("longitude").alias("longitude2"),
                       home_cube(F.col("latitude"), F.col("longitude"), side).alias("cube"))
    dist = haversine_km(F.col("latitude1"), F.col("longitude1"), F.col("latitude2"), F.col("longitude2"))
    return lft.join(rgt, "cube").select(
        "latitude1", "longitude1", "latitude2", "longitude2", dist.alias("distance_km")).where(
        F.col("distance_km") <= km)


def positions_within_radius(positions: DataFrame, km: float = 50.0) -> DataFrame:
    """Unordered pairs of distinct positions at most ``km`` apart, smaller position first."""
    pairs = close_pairs(positions, positions, km)
    first = F.struct("latitude1", "longitude1") < F.struct("latitude2", "longitude2")
    return pairs.where(first)


def cube_sides() -> Column:
    """One row for each cube side."""
    return F.explode(F.array(*(F.lit(LARGEST_CUBE / 2 ** level) for level in range(CUBE_LEVELS))))


def search_sides(positions: DataFrame) -> DataFrame:
    """Each position with ``side``, the side of the smallest cube around it that holds another position.

    Cubes are halved from one that spans an octant of the globe down to about
    1.5 km. A position that is alone in its octant gets the largest side.
    """
    cubes = positions.select(*POSITION, cube_sides().alias("side")).withColumn(
        "cube", home_cube(F.col("latitude"), F.col("longitude"), F.col("side")))
    shared = cubes.groupBy("side", "cube").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    smallest = join_dimension(cubes, shared, ["side", "cube"]).groupBy(*POSITION).agg(F.min("side").alias("side"))
    return positions.join(smallest, POSITION, "left").select(*POSITION, F.coalesce("side", F.lit(LARGEST_CUBE)).alias("side"))


def nearest_position(positions: DataFrame) -> DataFrame:
    """For each position, the nearest other position (ties: smaller latitude, then longitude).

    How far to search follows from how dense the surroundings are: the smallest
    cube that holds another position bounds the distance to the nearest one by
    its diagonal. One join over cubes of that size then finds it, with few
    candidates in a dense network and in an empty ocean alike. A position
    without any other has no row.
    """
    positions = materialize(positions)
    searches = materialize(search_sides(positions))
    reach = F.col("side") * DIAGONAL
    left = searches.select(
        F.col("latitude").alias("latitude1"), F.col("longitude").alias("longitude1"), "side",
        F.explode(neighbour_cubes(F.col("latitude"), F.col("longitude"), reach)).alias("cube"))
    right = positions.withColumn("side", cube_sides()).select(
        F.col("latitude").alias("latitude2"), F.col("longitude").alias("longitude2"), "side",
        home_cube(F.col("latitude"), F.col("longitude"), reach).alias("cube"))
    other = (F.col("latitude1") != F.col("latitude2")) | (F.col("longitude1") != F.col("longitude2"))
    distance = haversine_km(F.col("latitude1"), F.col("longitude1"), F.col("latitude2"), F.col("longitude2"))
    return join_dimension(right, left, ["side", "cube"]).where(other).groupBy("latitude1", "longitude1").agg(
        F.min(F.struct(distance.alias("distance_km"), "latitude2", "longitude2")).alias("b")).select(
        F.col("latitude1").alias("latitude"), F.col("longitude1").alias("longitude"),
        F.col("b.latitude2").alias("nearest_latitude"), F.col("b.longitude2").alias("nearest_longitude"),
        F.col("b.distance_km").alias("distance_km"))


def proximity_groups(positions: DataFrame, km: float = 25.0) -> DataFrame:
    """Positions grouped by chains of neighbours within ``km``; group named by its smallest position."""
    position = F.struct(*POSITION)
    links = positions_within_radius(positions, km).select(
        F.struct(F.col("latitude1").alias("latitude"), F.col("longitude1").alias("longitude")).alias("a"),
        F.struct(F.col("latitude2").alias("latitude"), F.col("longitude2").alias("longitude")).alias("b"))
    labels = materialize(positions.select(position.alias("node")).join(smallest_reachable(links), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return join_dimension(labels, sizes, ["label"]).select(
        F.col("node.latitude").alias("latitude"), F.col("node.longitude").alias("longitude"),
        F.col("label.latitude").alias("group_latitude"), F.col("label.longitude").alias("group_longitude"),
        "group_size")


def grid_centres(spark, step: float = GRID_STEP_DEG) -> DataFrame:
    """Centres of a regular latitude-longitude grid: (-90 + step/2, ...) in steps of ``step``."""
    n_lat, n_lon = int(180 / step), int(360 / step)
    ids = spark.range(n_lat * n_lon)
    return ids.select(
        (F.lit(-90 + step / 2) + (F.col("id") / n_lon).cast("int") * step).alias("latitude"),
        (F.lit(-180 + step / 2) + (F.col("id") % n_lon) * step).alias("longitude"))


def idw_grid(annual: DataFrame, positions: DataFrame, centres: DataFrame, km: float = 500.0) -> DataFrame:
    """Inverse-squared-distance estimate of each year's means at each grid centre.

    Centre-position pairs within ``km`` come from the cube join; a position
    exactly at a centre makes the estimate the mean of such positions.
    """
    pairs = close_pairs(centres, positions, km).select(
        F.col("latitude1").alias("cell_latitude"), F.col("longitude1").alias("cell_longitude"),
        F.col("latitude2").alias("latitude"), F.col("longitude2").alias("longitude"), "distance_km")
    values = join_dimension(annual.select("year", *POSITION, "avg_temperature"), pairs, POSITION)
    at_centre = F.col("distance_km") == 0
    w = F.lit(1.0) / (F.col("distance_km") * F.col("distance_km"))
    grouped = values.groupBy("year", "cell_latitude", "cell_longitude").agg(
        F.count(F.when(at_centre, F.lit(1))).alias("exact_n"),
        F.avg(F.when(at_centre, F.col("avg_temperature"))).alias("exact_mean"),
        F.sum(F.when(~at_centre, w * F.col("avg_temperature"))).alias("wv"),
        F.sum(F.when(~at_centre, w)).alias("w"),
        F.count(F.lit(1)).alias("n"))
    return grouped.select(
        "year", "cell_latitude", "cell_longitude",
        F.when(F.col("exact_n") > 0, F.col("exact_mean")).otherwise(F.col("wv") / F.col("w"))
        .alias("estimate"),
        F.when(F.col("exact_n") > 0, F.col("exact_n")).otherwise(F.col("n")).alias("source_count"))
