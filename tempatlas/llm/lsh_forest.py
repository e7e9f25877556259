"""Near-duplicate removal with an LSH forest over MinHash signatures.

Every tree of the forest sorts the documents by a signature of its own: eight
levels of one byte, each byte from one MinHash of the document's word shingles.
The more two documents have in common, the longer the prefix their signatures
are likely to share, and the closer they come to stand. Only close neighbours
with a common prefix are candidates. How long that prefix must be follows from
the region: where few documents lie, three levels are enough, and where many
do, only those with the longest common prefixes stand next to each other.

Candidates are links only if their whole shingle sets say so. Each document is
first compared with its most promising neighbour. That joins a group of
thousands of near copies with about as many comparisons, and afterwards only
neighbours that are still in different groups have to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tempatlas.llm.hashing import BLANK, mix, shingle_set, word_hashes
from tempatlas.llm.near_duplicates import similar_pairs
from tempatlas.operators.components import smallest_reachable
from tempatlas.session import materialize

TREES, LEVELS = 20, 8
FIRST_TREES = 6
# Two documents as similar as required share three levels of a tree with a probability
# of 0.61, and of at least one of the trees with one of 1 - 5e-9.
LEAST_LEVELS = 3
# How many places apart candidates may stand in a tree, in the first and in the second round.
FIRST_REACH, REACH = 1, 8
# Signatures estimate the similarity with a standard error of 0.028; pairs this far below the limit are dropped.
ESTIMATE_SLACK = 0.12
# So many shingles are hashed together.
SLICE_SHINGLES = 1 << 18

FUNCTIONS = TREES * LEVELS
TURN, STRETCH = np.random.default_rng(11).integers(0, 1 << 31, (2, FUNCTIONS), dtype=np.uint32)
STRETCH = STRETCH * np.uint32(2) + np.uint32(1)
SET_KEY = ["n_shingles", "key1", "key2"]
PLACE = "tree int, label long, tie long, doc_id long, n_shingles long, group_id long"
ORDER = ["tree", "label", "tie"]


def forest_labels(sets: list[np.ndarray]) -> np.ndarray:
    """The signature of each non-empty shingle set in every tree, the first level in the highest byte."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    levels = np.empty((len(sets), FUNCTIONS), np.uint8)
    for k in range(FUNCTIONS):
        least = np.minimum.reduceat((shingles ^ TURN[k]) * STRETCH[k], starts)
        levels[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return levels.view(">i8").astype(np.int64)


def forest_profiles(docs: DataFrame, shingle: int) -> DataFrame:
    """One pass over the texts: each document's set size, the identity of its set and its ``labels``."""
    def batch_of(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
        filled = [s for s in sets if len(s)]
        labels = forest_labels(filled).ravel() if filled else np.zeros(0, np.int64)
        offsets = np.cumsum([0, *(TREES * bool(len(s)) for s in sets)]).astype(np.int32)
        sums = np.array([(int(np.add.reduce(mix(s + np.uint64(1)))), int(np.bitwise_xor.reduce(s))) if len(s) else (0, 0) for s in sets],
                        dtype=np.uint64).reshape(-1, 2).T.copy().view(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(list(map(len, sets)), pa.int64()), pa.array(sums[0]), pa.array(sums[1]),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(labels))], names=["doc_id", *SET_KEY, "labels"])

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, waiting = [], [], 0
            for doc_id, words in zip(batch.column(0).to_pylist(), word_hashes(batch.column(1), BLANK)):
                ids.append(doc_id)
                sets.append(shingle_set(words, shingle))
                waiting += len(sets[-1])
                if waiting > SLICE_SHINGLES:
                    yield batch_of(ids, sets)
                    ids, sets, waiting = [], [], 0
            yield batch_of(ids, sets)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        profile, "doc_id long, n_shingles long, key1 long, key2 long, labels array<long>")


def prefix_neighbours(places: DataFrame, reach: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of documents that stand at most ``reach`` places apart in a tree and share enough levels.

    Pairs of one group, or of sets too different in size, are left out. Where
    the places come with the documents' whole signatures, the share of equal
    bytes (``alike``) estimates the similarity, and pairs far below the
    required one are left out too. Without signatures only the documents that
    have such a neighbour are returned, each as ``a`` and ``b``. The trees are sorted over many tasks, which
    may cut a region in two; the first and last places of every task are
    compared once more across the cuts.
    """
    limit = np.uint64(1 << 8 * (LEVELS - LEAST_LEVELS))
    signed = "labels" in places.columns

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            if last is None:
                yield border(rows.slice(0, reach))
            else:
                rows = pa.concat_tables([last, rows])
            tree, label, _, doc, size, group = (c.to_numpy() for c in rows.columns[:6])
            signatures = rows["labels"].combine_chunks().flatten().to_numpy().reshape(-1, TREES) if signed else None
            met = []
            for apart in range(1, min(reach, len(rows) - 1) + 1):
                one, two = slice(None, -apart), slice(apart, None)
                fits = np.flatnonzero(
                    (tree[one] == tree[two]) & ((label[one] ^ label[two]).view(np.uint64) < limit) & (group[one] != group[two])
                    & (100 * np.minimum(size[one], size[two]) >= percent * np.maximum(size[one], size[two])))
                if signed:
                    equal = (signatures[fits] ^ signatures[fits + apart]).view(np.uint8).reshape(-1, FUNCTIONS) == 0
                    alike = np.count_nonzero(equal, axis=1) / FUNCTIONS
                    fits, alike = fits[alike >= percent / 100 - ESTIMATE_SLACK], alike[alike >= percent / 100 - ESTIMATE_SLACK]
                    yield found_pairs(np.stack([doc[fits], doc[fits + apart]]), alike, rows.schema)
                else:
                    met += doc[fits], doc[fits + apart]
            if met:
                docs = np.unique(np.concatenate(met))
                yield found_pairs(np.stack([docs, docs]), np.ones(len(docs)), rows.schema)
            last = rows.slice(max(0, len(rows) - reach))
        if last is not None:
            yield border(last)

    def found_pairs(ends: np.ndarray, alike: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(ends.min(axis=0)), pa.array(ends.max(axis=0)), pa.array(alike), *(pa.nulls(len(alike), f.type) for f in schema)],
            names=["a", "b", "alike", *schema.names])

    def border(rows: pa.Table) -> pa.RecordBatch:
        nothing = [pa.nulls(len(rows), kind) for kind in (pa.int64(), pa.int64(), pa.float64())]
        return pa.RecordBatch.from_arrays([*nothing, *(c.combine_chunks() for c in rows.columns)], names=["a", "b", "alike", *rows.schema.names])

    schema = f"a long, b long, alike double, {PLACE}" + signed * ", labels array<long>"
    sorted_places = places.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    found = materialize(sorted_places.mapInArrow(compare, schema))
    borders = found.where("a IS NULL").drop("a", "b", "alike").repartition("tree").sortWithinPartitions(*ORDER)
    pairs = found.select("a", "b", "alike").unionAll(borders.mapInArrow(compare, schema).select("a", "b", "alike"))
    return pairs.where("a IS NOT NULL").distinct()


def tree_places(classes: DataFrame, trees: int, signed: bool = False) -> DataFrame:
    """One row per document and tree; equal labels are ordered differently in every tree."""
    whole = ["labels"] if signed else []
    placed = classes.select("doc_id", "n_shingles", "group_id", *whole, F.posexplode(F.slice("labels", 1, trees)).alias("tree", "label"))
    return placed.select("tree", "label", F.xxhash64("doc_id", "tree").alias("tie"), "doc_id", "n_shingles", "group_id", *whole)


def promising_pairs(classes: DataFrame, trees: int, reach: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of neighbours in different groups whose signatures are ``alike`` enough.

    Most documents have no neighbour with a common prefix. The others are
    sorted once more, now with their whole signatures.
    """
    near = prefix_neighbours(tree_places(classes, trees), reach, percent)
    some = near.select(F.col("a").alias("doc_id"))
    pairs = prefix_neighbours(tree_places(classes.join(some, "doc_id", "left_semi"), trees, signed=True), reach, percent)
    return materialize(pairs.where("a < b"))


def with_groups(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs with the groups of both documents, ``group_a`` and ``group_b``."""
    for end in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("doc_id").alias(end), F.col("group_id").alias(f"group_{end}")), end)
    return pairs


def joined_groups(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The documents with groups that are linked made one, under the smallest id among them."""
    between = with_groups(links, classes).select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).where("a <> b").distinct()
    groups = smallest_reachable(between).withColumnRenamed("node", "group_id")
    return materialize(classes.join(groups, "group_id", "left").withColumn("group_id", F.coalesce("label", "group_id")).drop("label"))


def near_copies(docs: DataFrame, shingle: int = 5, percent: int = 85) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Words are the lower-cased (A-Z) runs between white space. Documents link
    when the Jaccard similarity of their sets of ``shingle``-word runs is at
    least ``percent`` hundredths; a text with fewer words is one run.
    ``component_id`` is the smallest id reachable by links, and that document
    is ``kept``. Empty and null texts link with nothing. Rows that share an id
    share its component; a row without an id has none and is kept.
    """
    profiles = materialize(forest_profiles(docs, shingle))
    # Documents with the same set are one from the start.
    classes = materialize(profiles.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*SET_KEY).agg(
        F.min("doc_id").alias("doc_id"), F.first("labels").alias("labels")))
    classes = classes.withColumn("group_id", F.col("doc_id"))
    for trees, reach in ((FIRST_TREES, FIRST_REACH), (TREES, REACH)):
        pairs = promising_pairs(classes, trees, reach, percent)
        best = materialize(pairs.groupBy("b").agg(F.max_by("a", F.struct("alike", "a")).alias("a")).select("a", "b"))
        classes = joined_groups(classes, similar_pairs(docs, best, shingle, percent, "blank"))
    apart = with_groups(pairs.join(best, ["a", "b"], "left_anti"), classes).where("group_a <> group_b").select("a", "b")
    classes = joined_groups(classes, similar_pairs(docs, materialize(apart), shingle, percent, "blank"))

    found = classes.select(*SET_KEY, F.col("group_id").alias("class_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return profiles.drop("labels").join(found, SET_KEY, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents, with their own columns, that stand for themselves or for their group."""
    dropped = near_copies(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, and the one of each group to keep."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
