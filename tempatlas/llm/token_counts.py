"""Token counts of the sections of a document.

A document is encoded once, as a whole, so its counts add up to its real
length. The tokens' spans are then matched with the sections' spans. A token
that crosses a boundary counts for the section that holds its first byte.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tempatlas.llm.bpe import TOKENIZER, ByteBpe, ship, ship_lexicon, task_codec, text_slices

COLUMNS = ["doc_id", "section", "first_char", "n_chars", "n_tokens", "n_crossing"]


def section_counts(codec: ByteBpe, text: str, ids: np.ndarray) -> np.ndarray:
    """A row per line of the text (with its line end): the columns after ``doc_id``."""
    data = np.frombuffer(text.encode(), np.uint8)
    ends = np.cumsum(codec.sizes[ids])
    begins = np.concatenate([np.zeros(min(1, len(ends)), np.int64), ends[:-1]])
    starts = np.concatenate([[0], np.flatnonzero(data == 0x0A) + 1])
    starts = starts[starts < len(data)]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    first = np.searchsorted(starts, begins, side="right") - 1
    last = np.searchsorted(starts, ends - 1, side="right") - 1
    n = len(starts)
    return np.stack([np.arange(n), chars[starts], np.diff(chars[np.append(starts, len(data))]),
                     np.bincount(first, minlength=n), np.bincount(first[last > first], minlength=n)], axis=1)


def section_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document and line: ``doc_id, section, first_char, n_chars, n_tokens, n_crossing``.

    Sections count from 0; ``n_crossing`` are those of its tokens that reach
    into the next one. Empty and null texts have no section, repeated rows repeat theirs.
    """
    tokenizer, lexicon = ship(docs.sparkSession, tokenizer_path), ship_lexicon(docs, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = task_codec(tokenizer, lexicon)
        for batch in batches:
            for part in text_slices(batch, 1):
                texts = [text or "" for text in part.column(1).to_pylist()]
                rows = [section_counts(codec, text, ids) for text, ids in zip(texts, codec.encode_all(texts))]
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(rows)), [len(r) for r in rows])))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, np.concatenate(rows).T.astype(np.int64))], names=COLUMNS)
        codec.begin(None)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, ", ".join(f"{c} long" for c in COLUMNS))


def document_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every line of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return section_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
