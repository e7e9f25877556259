"""Find benchmark passages in documents with a prefix-filtered set join.

An item is cut into windows of consecutive words (a shorter item is one
window). A window can only occur in a document that holds all of its word
shingles, so it is enough to join on its rarest one: shingles are counted over
all documents, each window keeps the rarest as its necessary prefix token, and
a window with a shingle that no document holds is dropped. Every match is then
checked by position, length and, word for word, the whole window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tempatlas.llm.words import bare_words, run_hash, whole_text, word_positions
from tempatlas.session import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# Rows of a table that one join may broadcast; a larger one is joined in blocks of this size.
BLOCK_ROWS = 200_000
MARKER = -1


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows: ``window`` (words), ``n`` (their number) and ``items`` (ids of the items that hold it).

    Items without words, also null ones, have no window.
    """
    words = benchmark.select("item_id", F.explode(F.array(bare_words(whole_text("text")))).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.where(F.size("words") > 0).select(
        "item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")).withColumn(
        "n", F.size("window"))


def window_shingles(windows: DataFrame, shingle: int) -> DataFrame:
    """Every shingle of every window: ``run_hash``, its ``length`` and its ``offset`` in the window."""
    length = F.least(F.lit(shingle), F.col("n"))
    offsets = F.sequence(F.lit(0), F.col("n") - length)
    rows = windows.select("window", "n", "items", length.alias("length"), F.explode(offsets).alias("offset"))
    return rows.withColumn("run_hash", reduce(
        lambda rest, size: F.when(F.col("length") == size, run_hash(F.col("window"), F.col("offset"), size)).otherwise(rest),
        range(1, shingle + 1), F.lit(None).cast("long")))


def blocks(table: DataFrame, key: str) -> list[DataFrame]:
    """The table in parts small enough to broadcast, split by ``key``."""
    parts = table.count() // BLOCK_ROWS + 1
    return [table.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part) for part in range(parts)]


def shingle_counts(docs: DataFrame, shingles: DataFrame, lengths: list[int]) -> DataFrame:
    """How often each benchmark shingle occurs in all documents: ``run_hash, n_found``."""
    positions = word_positions(docs, lengths, MARKER).select("run_hash")
    found = [positions.join(F.broadcast(part), "run_hash") for part in blocks(shingles.select("run_hash").distinct(), "run_hash")]
    return reduce(DataFrame.unionAll, found).groupBy("run_hash").agg(F.count(F.lit(1)).alias("n_found"))


def prefix_tokens(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Each possible window with its rarest shingle: ``run_hash, offset, window, n, items``."""
    ranked = shingles.join(counts, "run_hash", "left").groupBy("window").agg(
        F.min(F.coalesce("n_found", F.lit(0))).alias("fewest"),
        F.min_by(F.struct("run_hash", "offset", "n", "items"), F.struct(F.coalesce("n_found", F.lit(0)), "run_hash", "offset"))
        .alias("token"))
    return ranked.where("fewest > 0").select("window", "token.*")


def covered_words(spans: Column) -> Column:
    """Words inside the union of half-open spans ``(start, stop)``."""
    first = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(F.array_sort(spans), first, lambda s, x: F.struct(
        (s["n"] + F.greatest(x["stop"] - F.greatest(x["start"], s["reach"]), F.lit(0))).alias("n"),
        F.greatest(s["reach"], x["stop"]).alias("reach")), lambda s: s["n"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                   shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: ``doc_id, text_hash, n_words, n_hit, items``.

    ``n_hit`` counts the document's words inside any occurrence of a window,
    ``items`` lists the ids of the items with an occurring window, sorted as
    strings (an item without an id is not listed). A null text has no words.
    Rows equal in id and text are one document. A benchmark with many windows
    is joined in blocks, each small enough to broadcast.
    """
    shingles = materialize(window_shingles(benchmark_windows(benchmark, window), shingle))
    lengths = sorted(row.length for row in shingles.select("length").distinct().collect())
    tokens = materialize(prefix_tokens(shingles, shingle_counts(docs, shingles, lengths)))
    positions = word_positions(docs, lengths, MARKER)
    marker = docs.sparkSession.range(1).select(
        F.lit(MARKER).cast("long").alias("run_hash"), F.lit(0).alias("offset"),
        F.array().cast("array<string>").alias("window"), F.lit(0).alias("n"), F.array().cast("array<string>").alias("items"))
    start = F.col("at") - F.col("offset")
    matches = []
    for number, part in enumerate(blocks(tokens, "run_hash")):
        part = part.select(*marker.columns)
        joined = positions.join(F.broadcast(part.unionAll(marker) if number == 0 else part), "run_hash")
        inside = (start > 0) & (start + F.col("n") <= F.size("words"))
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("n")) == F.col("window")
        matches.append(joined.where((F.col("at") == 0) | (inside & same)).select(
            "doc_id", "text_hash", (F.size("words") - 1).cast("long").alias("n_words"),
            F.when(F.col("at") > 0, F.struct(start.alias("start"), (start + F.col("n")).alias("stop"))).alias("span"),
            "items"))
    return reduce(DataFrame.unionAll, matches).groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), covered_words(F.collect_set("span")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with their own columns, in which no benchmark window occurs."""
    hit = benchmark_hits(docs, benchmark).where("n_hit > 0").select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_text"))
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.xxhash64("text") == F.col("hit_text")), "left_anti")


def document_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's benchmark overlap by windows of ten words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "items")
