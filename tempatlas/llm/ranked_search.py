"""Ranked search: the documents that match each item's words best, with exact integer scores.

The work is split by terms and by documents. Every term has an owner; the
rarest terms belong to the first. For each block of documents, a bundle per
item travels from owner to owner. It carries the item's terms and the scores so
far, and an owner adds what its own terms contribute. A document that could not
catch up with the block's best, even if it won the most that all later terms
can give, leaves the bundle on the way. Rare terms come first because they
decide most; so few documents are carried on to the long lists of common terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tempatlas.llm.hashing import BARE_GAP, word_hashes
from tempatlas.llm.words import whole_text
from tempatlas.session import materialize

TOP = 20
# An owner's terms are in at most this share of the documents; the last one has the rest.
OWNER_SHARES = (0.01, 0.05, 0.15)
OWNERS = len(OWNER_SHARES) + 1
BLOCK_DOCUMENTS = 8192
# Items are searched together while they have at most so many different terms, of eight bytes each.
TERM_LIMIT = 500_000
LENGTH_PERCENT = 25


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct term hashes of all items, with the item's id."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(words).view(np.int64) for words in word_hashes(batch.column(1), BARE_GAP)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(terms, f"item_id {kind}, terms array<long>").select("item_id", F.explode("terms").alias("term"))


def term_counts(texts: DataFrame, dictionary: Broadcast) -> DataFrame:
    """Each text's number ``n`` of terms, and the dictionary numbers of those it holds with their counts.

    ``texts`` has an id and a text; the dictionary is a sorted array of term hashes.
    """
    name, kind = texts.columns[0], texts.schema[0].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = dictionary.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for words in word_hashes(batch.column(1), BARE_GAP):
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                found, times = np.unique(at[known[at] == words], return_counts=True)
                sizes.append(len(words))
                terms.append(found)
                counts.append(times)
            offsets = pa.array(np.cumsum([0, *map(len, terms)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.zeros(0, np.int64), *c]), pa.int32())) for c in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=[name, "n", "terms", "counts"])

    return texts.mapInArrow(count, f"{name} {kind}, n long, terms array<int>, counts array<int>")


def saturation(times, size, documents: int, terms: int):
    """How much a term counts that stands ``times`` in a document of ``size`` terms, in millionths at most."""
    length = F.lit(100 - LENGTH_PERCENT) + F.expr(f"({LENGTH_PERCENT} * CAST({size} AS LONG) * {documents}L) div {terms}L")
    return F.call_function("div", F.lit(1_000_000_000) * times.cast("long"), F.lit(1000) * times.cast("long") + F.lit(12) * length)


def block_search(owner: int, terms: Broadcast, top: int):
    """What an owner does for one block of documents: add its terms' contributions to every item's bundle."""
    def search(postings: pa.Table, bundles: pa.Table) -> pa.Table:
        weights, bounds, owners = terms.value
        posted, carried = postings["doc_id"].to_numpy(), bundles["docs"].combine_chunks().flatten().to_numpy()
        docs = np.unique(np.concatenate([posted, carried]))
        lists = postings["terms"].combine_chunks()
        order = np.argsort(listed := lists.flatten().to_numpy(), kind="stable")
        listed = listed[order]
        places = np.repeat(np.searchsorted(docs, posted), lists.value_lengths().to_numpy())[order]
        gains = postings["gains"].combine_chunks().flatten().to_numpy()[order].astype(np.int64)
        columns = [bundles[c].to_pylist() for c in ("terms", "counts")]
        held = [np.split(bundles[c].combine_chunks().flatten().to_numpy(), np.cumsum(bundles["docs"].combine_chunks().value_lengths().to_numpy())[:-1])
                for c in ("docs", "scores")] if len(bundles) else [[], []]
        kept_docs, kept_scores = [], []
        for own, times, found, scores in zip(*map(lambda c: [np.array(x, np.int64) for x in c], columns), *held):
            total = np.zeros(len(docs), np.int64)
            total[np.searchsorted(docs, found)] = scores
            mine = owners[own] == owner
            for term, factor in zip(own[mine].tolist(), (weights[own] * times)[mine].tolist()):
                some = slice(*np.searchsorted(listed, [term, term + 1]))
                total[places[some]] += factor * gains[some]
            ahead = int((bounds[own] * times)[owners[own] > owner].sum())
            least = np.partition(total, -top)[-top] if len(total) > top else 0
            good = np.flatnonzero((total > 0) & (total + ahead >= least))
            if owner == OWNERS - 1:
                good = good[np.lexsort((good, -total[good]))][:top]
            kept_docs.append(docs[good])
            kept_scores.append(total[good])
        lists = [pa.array(column, pa.list_(pa.int64())) for column in (kept_docs, kept_scores)]
        return pa.table([bundles["block"], bundles["item_id"], bundles["terms"], bundles["counts"], *lists], names=bundles.schema.names)

    return search


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_documents: int = BLOCK_DOCUMENTS, term_limit: int = TERM_LIMIT) -> DataFrame:
    """The ``top`` documents of each item by score, where it is above 0: ``item_id, rank, doc_id, score``.

    Terms are lower-cased (A-Z) runs of letters and digits. A term weighs more
    the fewer documents hold it, counts more the more often it stands in one,
    and less the longer that document is. Equal scores are ranked by id. Rows
    that share an ``item_id`` are one item (equal texts count once). Documents
    need an id; of rows that share one, one is searched. Null and empty texts
    have no terms.
    """
    items = materialize(items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text")))
    terms = materialize(item_terms(items))
    parts = -(-terms.select("term").distinct().count() // term_limit)
    part = F.pmod(F.xxhash64("item_id"), F.lit(max(parts, 1)))
    found = [search_part(docs, items.where(part == k), terms.where(part == k), top, block_documents) for k in range(parts)]
    result = items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    for some in found:
        result = result.unionAll(some)
    return result


def search_part(docs: DataFrame, items: DataFrame, item_terms: DataFrame, top: int, block_documents: int) -> DataFrame:
    """The best documents of some items, whose distinct terms fit into every worker's memory."""
    context = docs.sparkSession.sparkContext
    hashes = np.array([r.term for r in item_terms.select("term").distinct().collect()], np.int64).view(np.uint64)
    dictionary = context.broadcast(np.sort(hashes))
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), whole_text("text").alias("text"))
    index = materialize(term_counts(texts, dictionary).where("n > 0").dropDuplicates(["doc_id"]))
    documents, words = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()

    gain = lambda times: saturation(times, "n", documents, max(words, 1))
    index = index.select("doc_id", "terms", F.transform("counts", gain).cast("array<int>").alias("gains"))
    known = index.select(F.inline(F.arrays_zip("terms", "gains"))).groupBy("terms").agg(F.count(F.lit(1)).alias("df"), F.max("gains").alias("most")).collect()
    df, most = np.zeros((2, len(hashes)), np.int64)
    for row in known:
        df[row.terms], most[row.terms] = row.df, row.most
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
    owners = np.searchsorted(np.array(OWNER_SHARES) * documents, df)
    shared = context.broadcast((weights, weights * most, owners))

    blocks = -(-documents // block_documents) or 1
    postings = materialize(owner_lists(index, shared).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")))
    nothing = F.array().cast("array<long>")
    bundles = term_counts(items, dictionary).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "item_id", "terms", "counts", nothing.alias("docs"), nothing.alias("scores"))
    for owner in range(OWNERS):
        bundles = postings.where(F.col("owner") == owner).select("block", "doc_id", "terms", "gains").groupBy("block").cogroup(
            bundles.groupBy("block")).applyInArrow(block_search(owner, shared, top), bundles.schema)

    best = bundles.select("item_id", F.inline(F.arrays_zip("docs", "scores")))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("scores"), "docs"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", F.col("docs").alias("doc_id"), F.col("scores").alias("score"))


def owner_lists(index: DataFrame, shared: Broadcast) -> DataFrame:
    """One row per document and owner with the document's terms of that owner; terms without weight are left out."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, _, owners = shared.value
        for batch in batches:
            terms, gains = (batch.column(c).flatten().to_numpy() for c in (1, 2))
            row = np.repeat(np.arange(len(batch)), batch.column(1).value_lengths().to_numpy())
            for owner in range(OWNERS):
                mine = (owners[terms] == owner) & (weights[terms] > 0)
                rows, sizes = np.unique(row[mine], return_counts=True)
                offsets = pa.array(np.cumsum([0, *sizes]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), owner), pa.int32()), batch.column(0).take(pa.array(rows)),
                     *(pa.ListArray.from_arrays(offsets, pa.array(values[mine])) for values in (terms, gains))], names=["owner", "doc_id", "terms", "gains"])

    return index.mapInArrow(split, "owner int, doc_id long, terms array<int>, gains array<int>")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
