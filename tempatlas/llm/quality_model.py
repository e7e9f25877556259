"""Score the quality of texts with a factorisation machine.

Features are the hashed words of the whole text and its structure (length,
repetition, symbols, capitals, word length), each measure in steps. The model
gives every feature a weight and a short vector, and the vectors' products
weigh each pair of features that occur together. By the sum-of-squares identity, the sum over all
pairs is ((sum of vectors)^2 - sum of squared vectors) / 2, which takes time
linear in the number of features.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tempatlas.llm.hashing import BLANK, text_bytes, word_hashes

WORD_FEATURES = 1 << 14
STEPS = 16
MEASURES = 7
FEATURES = WORD_FEATURES + MEASURES * STEPS
FACTORS = 6
EPOCHS = 8
BATCH = 256
# The model is fitted on at most so many labelled documents, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 8000

# Byte classes whose share of the text is measured.
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), range(0x41, 0x5B))
MARKS = np.isin(np.arange(256), list(b"!?.,;:"))


def step(share: float) -> int:
    """A share from 0 to 1 as one of the steps, finer near 0."""
    return int(min(STEPS - 1, STEPS * np.sqrt(max(share, 0.0))))


def features(words: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text, from its word hashes and bytes."""
    n, size = len(words), max(len(data), 1)
    buckets, counts = np.unique(words >> np.uint64(50), return_counts=True)
    values = np.sqrt(counts / max(n, 1))
    if n > 2:
        windows = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7)
        repeated = 1 - len(np.unique(windows)) / len(windows)
    else:
        repeated = 0.0
    kinds = np.bincount(data, minlength=256)
    measures = [min(np.log2(n + 1), 15.9) ** 2 / 256, len(buckets) / max(n, 1), repeated, kinds[SYMBOLS].sum() / size,
                kinds[CAPITALS].sum() / size, kinds[MARKS].sum() / size, min(n / size * 2, 1)]
    structure = [WORD_FEATURES + k * STEPS + step(m) for k, m in enumerate(measures)]
    return np.concatenate([buckets.astype(np.int32), np.array(structure, np.int32)]), np.concatenate([values, np.ones(MEASURES)])


def text_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(column)
    for words, begin, end in zip(word_hashes(column, BLANK), offsets, offsets[1:]):
        yield features(words, data[begin:end])


class FactorisationMachine:
    def __init__(self) -> None:
        self.bias = 0.0
        self.weights = np.zeros(FEATURES)
        self.vectors = np.random.default_rng(7).normal(0, 0.05, (FEATURES, FACTORS))

    def forward(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
        """Scores of some texts, and the parts that the gradient needs. Every text has features."""
        at = np.concatenate([r[0] for r in rows])
        x = np.concatenate([r[1] for r in rows])
        starts = np.cumsum([0, *(len(r[0]) for r in rows)])[:-1]
        scaled = self.vectors[at] * x[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = (sums ** 2 - np.add.reduceat(scaled ** 2, starts)).sum(axis=1) / 2
        raw = self.bias + np.add.reduceat(self.weights[at] * x, starts) + pairs
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30))), at, x, scaled, sums

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> None:
        """Logistic loss, by gradient steps that shrink with each feature's past gradients."""
        order = np.random.default_rng(11)
        past_w, past_v = np.full(FEATURES, 1e-6), np.full((FEATURES, FACTORS), 1e-6)
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = float(np.log(share / (1 - share)))
        for _ in range(EPOCHS):
            shuffled = order.permutation(len(rows))
            for begin in range(0, len(rows), BATCH):
                chosen = shuffled[begin:begin + BATCH]
                scores, at, x, scaled, sums = self.forward([rows[i] for i in chosen])
                lengths = [len(rows[i][0]) for i in chosen]
                error = np.repeat((scores - labels[chosen]) / len(chosen), lengths) * x
                grads = [np.bincount(at, error, FEATURES)] + [
                    np.bincount(at, error * (np.repeat(sums[:, f], lengths) - scaled[:, f]), FEATURES) for f in range(FACTORS)]
                past_w += grads[0] ** 2
                self.weights -= 0.1 * grads[0] / np.sqrt(past_w)
                slope = np.stack(grads[1:], axis=1)
                past_v += slope ** 2
                self.vectors -= 0.02 * slope / np.sqrt(past_v)


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids whose labels are kept for judging the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Fit the model to ``labels`` (``doc_id, quality``) outside the held-out third.

    A bounded sample of labelled documents is used; a document labelled more
    than once counts with its lowest label. Without labels every score is 0.5.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = known.groupBy("doc_id").agg(F.min("quality").cast("double").alias("label")).orderBy(
        F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pickle.dumps(row) for row in text_features(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            rows += map(pickle.loads, batch.column(1).to_pylist())
            labels += batch.column(0).to_pylist()
        model = FactorisationMachine()
        if rows:
            order = np.lexsort(([len(r[0]) for r in rows], [float(r[1].sum()) for r in rows]))  # the same for any order of arrival
            model.fit([rows[i] for i in order], np.array(labels)[order])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    measured = texts.mapInArrow(measure, "label double, features binary")
    return pickle.loads(measured.repartition(1).mapInArrow(fit, "model binary").first().model)


def quality_scores(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Every row's ``doc_id`` and ``score``: how likely label 1 is. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, waiting = [], []
            for row in text_features(batch.column(1)):
                waiting.append(row)
                if len(waiting) == BATCH:
                    scores.append(shared.value.forward(waiting)[0])
                    waiting = []
            if waiting:
                scores.append(shared.value.forward(waiting)[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores) if scores else np.zeros(0))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, by a model fitted to the labels outside the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
