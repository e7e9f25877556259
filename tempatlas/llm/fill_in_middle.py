"""Fill-in-the-middle: move the middle of documents to their end, behind markers.

A model trained on such texts learns to fill a gap from what stands on both
sides. A document is cut at two places between words, drawn from its id. Its
parts are then written in one of two orders: prefix, suffix, middle (``psm``)
or suffix, prefix, middle (``spm``). Other documents stay ``plain``.

Whole batches of texts are rearranged at once. Each part moves by one distance,
so a difference array over the batch's bytes holds a change of distance where a
part begins; its running sum is the distance of every byte, and one scatter
writes all outputs. The way back gathers the bytes by the same kind of sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tempatlas.llm.hashing import BLANK, text_bytes
from tempatlas.llm.words import whole_text

# The markers before each part. Two texts joined by one can't spell another: "<" and ">" only stand at its ends.
MARKERS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
MARKER = 3
PLAIN, PSM, SPM = "plain", "psm", "spm"
FORMS = np.array([PLAIN, PSM, SPM], dtype=object)
SEED = 42
MOVED_PERCENT, SPM_PERCENT = 50, 80
SLICE_BYTES = 1 << 21
TRANSFORMED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def slices(batch: pa.RecordBatch, column: int, slice_bytes: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """The batch in slices of about ``slice_bytes`` of text, each with its texts' bytes and their offsets in them."""
    data, offsets = text_bytes(batch.column(column))
    row = 0
    while row < len(batch):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1)
        own = offsets[row:stop + 1]
        yield batch.slice(row, stop - row), data[own[0]:own[-1]], own - own[0]
        row = stop


def distances(size: int, parts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """For each of ``size`` bytes, the move of the part that holds it; ``parts`` are the parts' first bytes in order."""
    changes = np.zeros(size + 1, np.int64)
    np.add.at(changes, parts, np.diff(moves, prepend=0))
    return np.cumsum(changes[:-1])


def text_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def token_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens end, and how many ends come before each text.

    A token is a word with the white space before it; white space after the last word is one more.
    """
    blank = BLANK[data]
    last = np.zeros(len(data), bool)
    last[:-1] = ~blank[:-1] & blank[1:]
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    return ends, np.searchsorted(ends, offsets, side="right")


def laid_out(first: np.ndarray, sizes: np.ndarray, form: np.ndarray) -> np.ndarray:
    """Where prefix, middle and suffix (one row each) begin in the outputs that begin at ``first``."""
    prefix, _, suffix = sizes
    moved, turned = form > 0, form == 2
    begin_prefix = first + np.where(moved, MARKER, 0) + np.where(turned, suffix + MARKER, 0)
    begin_suffix = first + MARKER + np.where(turned, 0, prefix + MARKER)
    begin_middle = first + 3 * MARKER + prefix + suffix
    # A plain text is one piece.
    return np.stack([begin_prefix, np.where(moved, begin_middle, first + prefix), np.where(moved, begin_suffix, first + prefix + sizes[1])])


def fill_in_middle(docs: DataFrame, seed: int = SEED, moved_percent: int = MOVED_PERCENT,
                   spm_percent: int = SPM_PERCENT, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Every document's ``output`` with its ``form``, its number ``n`` of tokens and the characters of prefix and middle.

    A document is plain when its draw says so, when its text is empty or null,
    when it holds a marker, or when it has no id to draw from. The same id and
    seed always give the same cuts, wherever and however often a task runs.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("long").cast("string")), 256)
    text = whole_text("text")
    marked = text.contains("<P>") | text.contains("<S>") | text.contains("<M>")
    draws = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), digest.alias("digest"), marked.alias("marked"))
    draw = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    form = F.when(F.col("digest").isNull() | F.col("marked") | (F.col("text") == "") | (draw[2] % 100 >= moved_percent), 0).when(
        draw[3] % 100 < spm_percent, 2).otherwise(1)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, 1, slice_bytes):
                form, *cuts = (rows.column(c).fill_null(0).to_numpy(zero_copy_only=False) for c in (2, 3, 4))
                begin, end, moved = offsets[:-1], offsets[1:], form > 0
                ends, before = token_ends(data, offsets)
                n = np.diff(before)
                ends = np.append(ends, 0)
                low, high = np.sort([cut % (n + 1) for cut in cuts], axis=0)
                low, high = (np.where(moved & (cut > 0), ends[before[:-1] + cut - 1], begin) for cut in (low, high))
                parts = np.stack([begin, low, high])
                sizes = np.stack([low, high, end]) - parts
                written = np.concatenate([[0], np.cumsum(end - begin + 3 * MARKER * moved)])
                places = laid_out(written[:-1], sizes, form)
                output = np.empty(written[-1], np.uint8)
                output[np.arange(len(data)) + distances(len(data), parts.T.ravel(), (places - parts).T.ravel())] = data
                for marker, place in zip((MARKERS["prefix"], MARKERS["middle"], MARKERS["suffix"]), places):
                    output[place[moved, None] + np.arange(-MARKER, 0)] = np.frombuffer(marker, np.uint8)
                characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                lengths = [pa.array(characters[b] - characters[a], mask=~moved) for a, b in ((begin, low), (low, high))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(n), pa.array(FORMS[form], pa.string()), *lengths, text_column(output, written)],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return draws.select("doc_id", "text", form.alias("form"), draw[0].alias("cut1"), draw[1].alias("cut2")).mapInArrow(rearrange, TRANSFORMED)


def marker_places(data: np.ndarray, offsets: np.ndarray, marker: bytes, moved: np.ndarray) -> np.ndarray:
    """Where the marker stands in each text that has been rearranged, and the text's begin for others."""
    places = offsets[:-1].copy()
    found = np.flatnonzero((data[:-2] == marker[0]) & (data[1:-1] == marker[1]) & (data[2:] == marker[2]))
    owner = np.searchsorted(offsets, found, side="right") - 1
    inside = moved[owner] & (found + MARKER <= offsets[owner + 1])
    places[owner[inside]] = found[inside]
    return places


def restore(transformed: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """The rows of ``fill_in_middle`` with the original ``text``, rebuilt from ``output`` and ``form`` alone."""
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, 5, slice_bytes):
                form = pa.compute.index_in(rows.column(2), pa.array(FORMS, pa.string())).to_numpy()
                moved, turned = form > 0, form == 2
                prefix, middle, suffix = (marker_places(data, offsets, MARKERS[p], moved) for p in ("prefix", "middle", "suffix"))
                # A part ends where the next marker stands; the middle comes last. A plain text is all prefix.
                stops = np.stack([np.where(moved, np.where(turned, middle, suffix), offsets[1:]), offsets[1:], np.where(turned, prefix, middle)])
                places = np.stack([prefix, middle, suffix]) + MARKER * moved
                sizes = (stops - places) * np.stack([np.ones_like(moved), moved, moved])
                written = np.concatenate([[0], np.cumsum(sizes.sum(axis=0))])
                parts = written[:-1] + np.cumsum(sizes, axis=0) - sizes
                size = int(written[-1])
                text = data[np.arange(size) + distances(size, parts.T.ravel(), (places - parts).T.ravel())]
                yield pa.RecordBatch.from_arrays([*rows.columns, text_column(text, written)], names=[*rows.schema.names, "text"])

    columns = [c.split()[0] for c in TRANSFORMED.split(", ")]
    return transformed.select(*columns).mapInArrow(rebuild, f"{TRANSFORMED}, text string")


def document_fill_in_middle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's form and cuts, with digests of its rearranged text and of the text restored from it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return restore(fill_in_middle(docs)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
