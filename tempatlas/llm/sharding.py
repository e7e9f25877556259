"""Even shards by a minimax contiguous partition.

Documents with equal texts are one atomic group and stay together. The groups
are ordered by a hash of their text and gathered, in that order, into a fixed
number of atoms per shard, so the search works on a table whose size depends on
the number of shards and never on the number of documents. A binary search finds the
smallest shard capacity for which filling the shards greedily succeeds; the
atoms are then cut there, each cut as near to an even share as that capacity allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from tempatlas.llm.words import let, whole_text
from tempatlas.session import materialize

ROW_OVERHEAD = 16
ATOMS_PER_SHARD = 1024
ROWS_PER_CHUNK = 200_000


def long(value: int) -> Column:
    return F.lit(value).cast("long")


def total(sizes: Column) -> Column:
    return F.aggregate(sizes, long(0), lambda done, x: done + x)


def shards_needed(sizes: Column, capacity: Column) -> Column:
    """How many shards a greedy fill in the given order takes."""
    return F.aggregate(
        sizes, F.struct(long(1).alias("shards"), long(0).alias("load")),
        lambda s, x: F.when(s["load"] + x > capacity, F.struct((s["shards"] + 1).alias("shards"), x.alias("load")))
        .otherwise(F.struct(s["shards"].alias("shards"), (s["load"] + x).alias("load"))),
        lambda s: s["shards"])


def smallest_capacity(sizes: Column, shards: Column) -> Column:
    """Binary search for the smallest capacity with which ``shards`` shards hold all sizes in order."""
    largest = F.coalesce(F.array_max(sizes), long(0))
    even = F.ceil(total(sizes) / F.greatest(shards, long(1))).cast("long")
    bounds = F.struct(F.greatest(even, largest).alias("low"), (even + largest).alias("high"))

    def halve(b: Column, _: Column) -> Column:
        middle = F.floor((b["low"] + b["high"]) / 2).cast("long")
        return F.when(b["low"] >= b["high"], b).otherwise(let(middle, lambda m: F.when(
            shards_needed(sizes, m) <= shards, F.struct(b["low"].alias("low"), m.alias("high")))
            .otherwise(F.struct((m + 1).alias("low"), b["high"].alias("high")))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(62)), bounds, halve, lambda b: b["high"])


def room_from_the_end(sizes: Column, capacity: Column) -> Column:
    """Element ``k``: the most that the last ``k + 1`` shards can hold of the order's end."""
    start = F.struct(long(0).alias("load"), long(0).alias("done"), F.array().cast("array<bigint>").alias("room"))
    return F.aggregate(
        F.reverse(sizes), start,
        lambda s, x: F.when(s["load"] + x > capacity, F.struct(
            x.alias("load"), (s["done"] + x).alias("done"), F.array_append(s["room"], s["done"]).alias("room")))
        .otherwise(F.struct((s["load"] + x).alias("load"), (s["done"] + x).alias("done"), s["room"].alias("room"))),
        lambda s: F.array_append(s["room"], s["done"]))


def cut_positions(sizes: Column, shards: Column) -> Column:
    """Positions at which a new shard begins, without the first.

    A shard ends when the next atom would exceed the smallest feasible
    capacity, or when it has its even share of what is left and the rest still
    fits into the shards after it.
    """
    def walk(capacity: Column, room: Column, everything: Column) -> Column:
        start = F.struct(long(0).alias("load"), long(0).alias("done"), F.lit(0).alias("at"),
                         F.array().cast("array<int>").alias("cuts"))

        def step(s: Column, x: Column) -> Column:
            rest = everything - s["done"]
            after = shards - F.size(s["cuts"]) - 1
            fits = F.coalesce(rest <= F.get(room, (after - 1).cast("int")), F.lit(True)) & (after > 0)
            full = (s["load"] + x / 2) * (after + 1) > s["load"] + rest
            close = (s["load"] + x > capacity) | (fits & full & (s["load"] > 0))
            return F.struct(
                F.when(close, x).otherwise(s["load"] + x).alias("load"), (s["done"] + x).alias("done"),
                (s["at"] + 1).alias("at"),
                F.when(close, F.array_append(s["cuts"], s["at"])).otherwise(s["cuts"]).alias("cuts"))

        return F.aggregate(sizes, start, step, lambda s: s["cuts"])

    return let(smallest_capacity(sizes, shards), lambda capacity: let(
        room_from_the_end(sizes, capacity), lambda room: let(
            total(sizes), lambda everything: walk(capacity, room, everything))))


def cut_atoms(atoms: DataFrame, n_shards: int) -> DataFrame:
    """``atom, shard`` for a bounded table ``atom, size``.

    An atom larger than an even share of what is left fills a shard of its own,
    at the end of the shard numbers; the others are cut in the order of ``atom``.
    """
    listed = atoms.agg(F.collect_list(F.struct(F.col("size").alias("size"), F.col("atom").alias("atom"))).alias("a"))
    by_size = F.reverse(F.array_sort("a"))
    heavy = F.aggregate(
        by_size, F.struct(total(F.transform("a", lambda x: x["size"])).alias("rest"), long(0).alias("heavy")),
        lambda s, x: F.when((x["size"] * (F.lit(n_shards) - s["heavy"]) > s["rest"]) & (s["heavy"] < n_shards - 1),
                            F.struct((s["rest"] - x["size"]).alias("rest"), (s["heavy"] + 1).alias("heavy"))).otherwise(s),
        lambda s: s["heavy"])
    parted = listed.select(F.inline(F.transform(F.array(F.struct(by_size.alias("s"), heavy.alias("n"))), lambda x: F.struct(
        x["n"].alias("n_heavy"),
        F.slice(x["s"], F.lit(1), x["n"].cast("int")).alias("heavy"),
        F.array_sort(F.transform(
            F.slice(x["s"], x["n"].cast("int") + 1, F.greatest(F.size(x["s"]), F.lit(1))),
            lambda y: F.struct(y["atom"].alias("atom"), y["size"].alias("size")))).alias("light")))))
    shards = F.lit(n_shards).cast("long") - F.col("n_heavy")
    cuts = let(F.transform("light", lambda x: x["size"]), lambda sizes: cut_positions(sizes, shards))
    placed = parted.select("n_heavy", "heavy", "light", F.explode(F.array(cuts)).alias("cuts"))
    light = F.transform("light", lambda x, i: F.struct(
        x["atom"].alias("atom"), F.size(F.filter("cuts", lambda c: c <= i)).alias("shard")))
    alone = F.transform("heavy", lambda x, i: F.struct(
        x["atom"].alias("atom"), (F.lit(n_shards - 1) - i).cast("int").alias("shard")))
    return placed.select(F.inline(F.concat(light, alone)))


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Every row's ``shard`` (0 to ``n_shards - 1``) and ``slot`` in it, counted from 0 without gaps.

    Columns: ``doc_id, size, text_crc32, shard, slot``. A size is the text's
    UTF-8 bytes (none for a null text) plus 16. Repeated rows each get a slot.
    Slots are numbered in chunks that hold a bounded share of a shard, with the
    chunks' counts summed up before, so no task sees a whole shard.
    """
    text = whole_text("text")
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(n_shards * ATOMS_PER_SHARD)).cast("int").alias("atom")))
    shards = cut_atoms(rows.groupBy("atom").agg(F.sum("size").alias("size")), n_shards)
    chunks = rows.count() // ROWS_PER_CHUNK + 1
    placed = rows.join(F.broadcast(shards), "atom").withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(chunks)).cast("int"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("chunk", "shard").agg(F.count(F.lit(1)).alias("n")).select(
        "chunk", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("chunk", "shard").orderBy("doc_id", "text_crc32", "size")
    return placed.withColumn("rank", F.row_number().over(inside)).join(offsets, ["chunk", "shard"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("rank") - 1).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return shard_documents(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
