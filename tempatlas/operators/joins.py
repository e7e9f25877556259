"""Joins against dimension tables whose size is measured before broadcasting.

The station catalogue grows with the data, so it is broadcast only after a
cheap aggregate over its (already projected) rows proves it small. Beyond the
limit the join shuffles, and a key holding a large share of the fact rows (a
station that reports many times a day) must not land in one task. Each key's
share is measured: a key with the rows of ``n`` average partitions is spread
over ``n`` buckets by a hash of the rows' content (deterministic, so a retried
task sees the same buckets), and only such a key's dimension rows are copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tempatlas.session import materialize

# Largest dimension broadcast to every executor: rows and estimated bytes.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> tuple[int, int]:
    """Row count and a byte estimate of ``df``: 16 bytes per field plus string lengths."""
    lengths = [F.coalesce(F.length(c), F.lit(0)) for c, t in df.dtypes if t == "string"]
    total = sum(lengths, F.lit(0)) if lengths else F.lit(0)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(total).alias("chars")).first()
    n = int(row["n"] or 0)
    return n, n * 16 * len(df.columns) + int(row["chars"] or 0)


def is_broadcastable(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT,
                     byte_limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether ``df`` is measured within the broadcast limits."""
    n, size = estimated_bytes(df)
    return n <= row_limit and size <= byte_limit


def join_dimension(fact: DataFrame, dim: DataFrame, on: list[str],
                   how: str = "inner", row_limit: int = BROADCAST_ROW_LIMIT,
                   byte_limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Join ``fact`` to ``dim``, broadcasting ``dim`` only when it is measured small.

    Otherwise the join is salted (see the module notes).
    """
    if is_broadcastable(dim, row_limit, byte_limit):
        return fact.join(F.broadcast(dim), on, how)
    return salted_join(fact, dim, on, how)


def hot_keys(fact: DataFrame, on: list[str]) -> DataFrame:
    """Keys with more rows than an average shuffle partition, and the ``_buckets`` each is spread over.

    At most as many keys as there are shuffle partitions can be that frequent.
    """
    counts = materialize(fact.groupBy(*on).agg(F.count(F.lit(1)).alias("_n")))
    rows = counts.agg(F.sum("_n")).first()[0] or 0
    share = F.col("_n") * int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counts.where(share > rows).select(*on, F.ceil(share / F.lit(max(rows, 1))).alias("_buckets"))


def salted_join(fact: DataFrame, dim: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Equi-join with the rows of each hot fact key spread over several buckets.

    Each fact row goes to the bucket given by a hash of its content; a hot
    key's dimension rows are copied to each of its buckets, so every fact row
    still meets all dimension rows of its key, exactly once.
    """
    hot = F.broadcast(hot_keys(fact, on))
    buckets = F.coalesce("_buckets", F.lit(1))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), buckets)
    salted_fact = fact.join(hot, on, "left").withColumn("_salt", salt).drop("_buckets")
    salted_dim = dim.join(hot, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), buckets - 1))).drop("_buckets")
    return salted_fact.join(salted_dim, [*on, "_salt"], how).drop("_salt")
