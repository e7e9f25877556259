"""Leading patterns of the monthly anomalies: a principal component analysis over the 5-degree cells.

The table of months by cells is bounded by the calendar and the globe. Its cells
are spread over the tasks, each of which multiplies out the months of its own
cells; only the sums, one number per pair of months, are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tempatlas.operators.departures import cell_anomalies, cell_area
from tempatlas.session import materialize

PATTERNS = 3
# Below this share of the sum of squares a pattern is rounding error.
LEAST_SHARE = 1e-12


def weighted_cells(anomalies: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """One row per cell with an anomaly: ``south, west, months``, its values by month, 0 where it has none.

    A value is the cell's mean anomaly times the square root of its area.
    """
    number = (F.col("year") - first_year) * 12 + F.col("month")
    cells = cell_anomalies(anomalies.where(F.col("year").between(first_year, last_year)))
    known = cells.groupBy("south", "west").agg(F.map_from_entries(F.collect_list(F.struct(
        number, F.col("anomaly") * F.sqrt(cell_area())))).alias("known"))
    months = F.sequence(F.lit(1), F.lit((last_year - first_year + 1) * 12))
    return known.select(F.col("south").cast("int").alias("south"), F.col("west").cast("int").alias("west"), F.transform(
        months, lambda m: F.coalesce(F.try_element_at("known", m), F.lit(0.0))).alias("months"))


def month_products(cells: DataFrame, months: int) -> np.ndarray:
    """For each pair of months, the sum over all cells of their values' products."""
    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((months, months))
        for batch in batches:
            if len(batch):
                values = np.stack(batch["months"].to_numpy())
                total += values.T @ values
        yield pd.DataFrame({"month": np.arange(months), "products": list(total)})

    sums = cells.select("months").mapInPandas(multiply, "month int, products array<double>")
    rows = sums.select("month", F.posexplode("products")).groupBy("month", "pos").agg(F.sum("col").alias("total"))
    products = np.zeros((months, months))
    for row in rows.groupBy("month").agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).alias("r")).select("month", "r.total").collect():
        products[row.month] = row.total
    return products


def anomaly_patterns(anomalies: DataFrame, first_year: int, last_year: int, patterns: int = PATTERNS) -> DataFrame:
    """``pattern, south, west, loading, explained_share``, one row per pattern and cell.

    A pattern over the cells follows from one over the months: a cell's loading
    is its values weighted by the months' entries. Its largest loading is
    positive; of equal ones (to 9 places) the southernmost, then the westernmost, decides.
    """
    cells = materialize(weighted_cells(anomalies, first_year, last_year))
    products = month_products(cells, (last_year - first_year + 1) * 12)
    powers, vectors = np.linalg.eigh(products)
    total = float(np.trace(products))
    found = [(k + 1, float(powers[-1 - k]) / total, (vectors[:, -1 - k] / np.sqrt(powers[-1 - k])).tolist())
             for k in range(patterns) if total > 0 and powers[-1 - k] > LEAST_SHARE * total]
    if not found:
        return cells.sparkSession.createDataFrame([], "pattern int, south int, west int, loading double, explained_share double")
    weights = F.explode(F.array(*[F.struct(
        F.lit(k).alias("pattern"), F.lit(share).alias("explained_share"), F.lit(entries).alias("weights")) for k, share, entries in found]))
    loading = F.aggregate(F.zip_with("months", "p.weights", lambda x, w: x * w), F.lit(0.0), lambda s, x: s + x)
    loadings = materialize(cells.select("*", weights.alias("p")).select(
        "p.pattern", "south", "west", loading.alias("loading"), "p.explained_share"))
    largest = loadings.groupBy("pattern").agg(F.max_by(F.signum("loading"), F.struct(
        F.round(F.abs("loading"), 9), -F.col("south"), -F.col("west"))).alias("sign"))
    return loadings.join(F.broadcast(largest), "pattern").select(
        "pattern", "south", "west", (F.col("loading") * F.col("sign")).alias("loading"), "explained_share")
