"""Exact Jaccard join of documents on word n-grams, as a prefix-filter join.

Two texts whose shingle sets reach the required similarity share at least T
shingles. A document's T - 1 most frequent shingles are set aside, so a partner
must share at least one of the rarer ones that remain. Only the inverted lists
of these are built, by a shuffle on the shingle; the pairs they give are then
checked by comparing the whole shingle sets of both texts.

Before that check, a parity sketch of each set (one bit per hash
bucket) gives a lower bound on how many shingles two sets do not share, which
rules out nearly every false pair. Texts with the same shingle set are one node
from the start, and a list of thousands of near copies is first linked to
single members, so that only pairs between groups that are still apart are
compared one by one. No link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, Window

from tempatlas.llm.hashing import BARE_GAP, BLANK, mix, shingle_set, word_hashes
from tempatlas.operators.components import smallest_reachable
from tempatlas.session import materialize

GAPS = {"blank": BLANK, "bare": BARE_GAP}
# Shingle frequencies are kept in so many counters, whatever the input; some shingles share one.
COUNTERS = 1 << 21
COUNTERS_PER_ROW = 1 << 12
# Sketches are compared in two lengths: short ones travel with the lists, long ones only with the pairs that pass.
SKETCH_BITS = 2048
BRIEF_BITS = 512
# Lists longer than this are compared in chunks, each pair of chunks by a task of its own.
LIST_CHUNK = 4096
# So many document ids, of eight bytes each, are broadcast at most.
BROADCAST_IDS = 1_000_000


def counter_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def needed_overlap(size: int, percent: int) -> int:
    """The least number of shared shingles of a set of ``size`` with any set similar enough."""
    return -(-percent * size // 100)


def set_profiles(docs: DataFrame, shingle: int, gap: str) -> DataFrame:
    """One pass over the texts: each document's set size and identity, and the shingle counters.

    Rows with ``part`` hold counters of one task: ``part`` names their range.
    """
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            sets = []
            for words in word_hashes(batch.column(1), GAPS[gap]):
                found = shingle_set(words, shingle)
                np.add.at(counts, counter_of(found), 1)
                sets.append((len(found), int(np.add.reduce(mix(found + np.uint64(1)))), int(np.bitwise_xor.reduce(found)))
                            if len(found) else (0, 0, 0))
            sizes, sums, xors = np.array(sets, dtype=np.uint64).reshape(-1, 3).T.copy().view(np.int64)
            nothing = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(sums), pa.array(xors), nothing.cast(pa.int32()), nothing.cast(pa.binary())],
                names=["doc_id", "n_shingles", "key1", "key2", "part", "counts"])
        rows = counts.reshape(-1, COUNTERS_PER_ROW)
        used = np.flatnonzero(rows.any(axis=1))
        nothing = pa.nulls(len(used)).cast(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [nothing, nothing, nothing, nothing, pa.array(used.astype(np.int32)), pa.array([rows[r].tobytes() for r in used], pa.binary())],
            names=["doc_id", "n_shingles", "key1", "key2", "part", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        profile, "doc_id long, n_shingles long, key1 long, key2 long, part int, counts binary")


def shingle_counters(profiles: DataFrame) -> np.ndarray:
    """The sum of all tasks' counters: a table of fixed size."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["part", "counts"])

    total = np.zeros((COUNTERS // COUNTERS_PER_ROW, COUNTERS_PER_ROW), np.int64)
    rows = profiles.where(F.col("part").isNotNull()).select("part", "counts").repartition("part").mapInArrow(
        add_up, "part int, counts binary")
    for row in rows.collect():
        total[row.part] = np.frombuffer(row.counts, np.int64)
    return np.minimum(total, np.iinfo(np.int32).max).astype(np.int32).ravel()


def short_lists(docs: DataFrame, counters: np.ndarray, shingle: int, percent: int, gap: str) -> DataFrame:
    """Each document's shingles whose lists are merged, its set size and its parity sketch, long and brief."""
    shared = docs.sparkSession.sparkContext.broadcast(counters)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            keep, sizes, lists, sketches, briefs = [], [], [], [], []
            for row, words in enumerate(word_hashes(batch.column(1), GAPS[gap])):
                found = shingle_set(words, shingle)
                if not len(found):
                    continue
                order = np.lexsort((found, counts[counter_of(found)]))
                rare = found[order[:len(found) - needed_overlap(len(found), percent) + 1]]
                bits = np.bincount((found & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
                keep.append(row)
                sizes.append(len(found))
                lists.append(rare.view(np.int64))
                sketches.append(np.packbits(bits.astype(np.uint8)).tobytes())
                # Buckets put together hold the parity of their sum.
                briefs.append(np.packbits(np.bitwise_xor.reduce(bits.reshape(-1, BRIEF_BITS)).astype(np.uint8)).tobytes())
            offsets = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            values = np.concatenate(lists) if lists else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(keep, pa.int64())), pa.array(sizes, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)), pa.array(sketches, pa.binary()), pa.array(briefs, pa.binary())],
                names=["doc_id", "size", "shingles", "sketch", "brief"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rarest, "doc_id long, size int, shingles array<long>, sketch binary, brief binary")


def merged_lists(sets: DataFrame) -> DataFrame:
    """The members of every short list that at least two sets share, cut into pairs of chunks.

    Near copies share many rare shingles, whose lists have the same members;
    one list of each such kind is enough to find every pair.

    Columns: ``shingle, left, right`` (the chunks compared) and the member's
    ``doc_id, side, size, sketch``; ``side`` is the member's own chunk.
    """
    postings = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    whole = Window.partitionBy("shingle")
    members = [F.bit_xor(F.xxhash64("doc_id", F.lit(k))).over(whole).alias(f"members{k}") for k in (1, 2)]
    lists = materialize(postings.select("doc_id", "shingle", F.count(F.lit(1)).over(whole).alias("n"), *members).where("n > 1"))
    distinct = lists.groupBy("n", "members1", "members2").agg(F.min("shingle").alias("shingle")).select("shingle")
    shared = lists.join(distinct, "shingle", "left_semi")
    chunks = F.ceil(F.col("n") / LIST_CHUNK).cast("int")
    side = F.pmod(F.xxhash64("doc_id"), chunks).cast("int")
    other = F.explode(F.sequence(F.lit(0), chunks - 1))
    members = shared.select("doc_id", "shingle", side.alias("side"), other.alias("other"))
    return members.select("doc_id", "shingle", "side", F.least("side", "other").alias("left"), F.greatest("side", "other").alias("right")).join(
        sets.select("doc_id", "size", F.col("brief").alias("sketch")), "doc_id")


def list_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """The lists of a partition sorted by ``shingle, left, right``, one after the other."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        keys = np.stack([table[c].to_numpy() for c in ("shingle", "left", "right")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        last = int(cuts[-1]) if len(cuts) else 0
        yield from split_lists(table.slice(0, last), cuts[:-1])
        rest = table.slice(last)
    if rest is not None:
        yield from split_lists(rest, np.zeros(0, np.int64))


def split_lists(table: pa.Table, cuts: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    if not len(table):
        return
    columns = {c: table[c].to_numpy() for c in table.column_names if c != "sketch"}
    columns["sketch"] = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(table), -1)
    bounds = [0, *cuts.tolist(), len(table)]
    for begin, end in zip(bounds, bounds[1:]):
        yield {c: v[begin:end] for c, v in columns.items()}


def may_link(group: dict[str, np.ndarray], one: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Those of ``others`` whose size and sketch allow the required similarity with member ``one``."""
    size, sizes = int(group["size"][one]), group["size"][others].astype(np.int64)
    apart = np.bitwise_count(group["sketch"][others] ^ group["sketch"][one]).sum(axis=1, dtype=np.int64)
    # Sets a and b with x unshared shingles: similarity = (a + b - x) / (a + b + x).
    return others[(100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes))
                  & (apart * (100 + percent) <= (size + sizes) * (100 - percent))]


def list_pairs(lists: DataFrame, percent: int, apart: bool) -> DataFrame:
    """Pairs ``a, b`` of list members that may be similar enough.

    Without ``apart``, members are linked to the first one that fits, which
    makes fewer pairs than there are members. With it, the members' ``label``
    is given, and every pair with different labels that may link is returned.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: list[np.ndarray] = []
        waiting = 0
        for group in list_groups(batches):
            ids, members = group["doc_id"], np.arange(len(group["doc_id"]))
            if apart:
                names, counts = np.unique(group["label"], return_counts=True)
                if len(names) == 1:
                    continue
                common = names[counts.argmax()]
                # Every pair with different labels has a member outside the most common one.
                for one in members[group["label"] != common]:
                    others = members[(group["label"] != group["label"][one]) & ((group["label"] == common) | (members > one))]
                    fits = may_link(group, one, others, percent)
                    pairs.append(np.stack([np.minimum(ids[fits], ids[one]), np.maximum(ids[fits], ids[one])]))
                    waiting += len(fits)
            else:
                while len(members) > 1:
                    one, members = members[0], members[1:]
                    fits = may_link(group, one, members, percent)
                    pairs.append(np.stack([np.minimum(ids[fits], ids[one]), np.maximum(ids[fits], ids[one])]))
                    waiting += len(fits)
                    members = np.setdiff1d(members, fits, assume_unique=True)
            if waiting > 100_000:
                yield pair_batch(pairs)
                pairs, waiting = [], 0
        yield pair_batch(pairs)

    def pair_batch(pairs: list[np.ndarray]) -> pa.RecordBatch:
        both = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.zeros((2, 0), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["a", "b"])

    placed = lists.repartition("shingle", "left", "right").sortWithinPartitions("shingle", "left", "right", "doc_id")
    return placed.mapInArrow(compare, "a long, b long").where("a <> b").distinct()


def close_sketches(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose long sketches allow the required similarity, too."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(len(batch), -1) for c in (3, 4))
            apart = np.bitwise_count(one ^ two).sum(axis=1, dtype=np.int64)
            keep = apart * (100 + percent) <= batch.column(2).to_numpy() * (100 - percent)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))

    one, two = (sets.select(F.col("doc_id").alias(end), F.col("size").alias(f"size_{end}"), F.col("sketch").alias(f"sketch_{end}")) for end in "ab")
    both = pairs.join(one, "a").join(two, "b").select("a", "b", (F.col("size_a") + F.col("size_b")).cast("long").alias("sizes"), "sketch_a", "sketch_b")
    return both.mapInArrow(compare, "a long, b long").distinct()


def similar_pairs(docs: DataFrame, pairs: DataFrame, shingle: int, percent: int, gap: str) -> DataFrame:
    """The pairs that reach the similarity, by probing one set's sorted shingles for the other's."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for first, second in zip(word_hashes(batch.column(2), GAPS[gap]), word_hashes(batch.column(3), GAPS[gap])):
                one, two = shingle_set(first, shingle), shingle_set(second, shingle)
                at = np.minimum(np.searchsorted(one, two), len(one) - 1)
                both = int(np.count_nonzero(one[at] == two))
                keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    members = materialize(pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select("b")).distinct())
    if members.count() <= BROADCAST_IDS:  # else both sides are shuffled, all texts included
        members = F.broadcast(members)
    texts = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(members, "doc_id"))
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(probe, "a long, b long")


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, gap: str = "blank") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Words are the lower-cased (A-Z) runs between white space (``blank``) or of
    letters and digits (``bare``). Documents link when the Jaccard similarity
    of their sets of ``shingle``-word runs is at least ``percent`` hundredths;
    a text with fewer words is one run. ``component_id`` is the smallest id
    reachable by links. Empty and null texts have no shingles and no links. Ids
    must be whole numbers and identify a document; a row without one has a
    null component, and rows that share an id share its component.
    """
    profiles = materialize(set_profiles(docs, shingle, gap))
    counters = shingle_counters(profiles)
    sets = profiles.where("part is null").select("doc_id", "n_shingles", "key1", "key2")
    same = ["n_shingles", "key1", "key2"]
    classes = materialize(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")))

    nodes = classes.select(F.col("first_id").alias("doc_id")).distinct()
    lists = materialize(short_lists(docs, counters, shingle, percent, gap).join(nodes, "doc_id", "left_semi"))
    merged = materialize(merged_lists(lists))
    tried = materialize(close_sketches(list_pairs(merged, percent, apart=False), lists, percent))
    links = materialize(similar_pairs(docs, tried, shingle, percent, gap))
    labels = smallest_reachable(links)

    labelled = merged.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id"))
    others = close_sketches(list_pairs(labelled, percent, apart=True).join(tried, ["a", "b"], "left_anti"), lists, percent)
    others = materialize(others)
    more = materialize(similar_pairs(docs, others, shingle, percent, gap))
    if not more.isEmpty():
        labels = smallest_reachable(links.unionAll(more))

    classes = classes.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        *same, F.coalesce("label", "first_id").alias("class_id"))
    return sets.join(classes, same, "left").select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("component_id"))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents, with their own columns, without those similar to one with a smaller id."""
    later = similar_documents(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def document_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similar_documents(docs, shingle=3, percent=90)
