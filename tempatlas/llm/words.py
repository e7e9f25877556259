"""Column expressions that split whole texts into words and hash runs of them.

Two word rules are in use. ``blank_words`` are the runs between ASCII white
space. ``bare_words`` are lower-cased (A-Z only) runs of letters and digits,
where every character outside ASCII counts as a letter. A null text has no
words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

BLANKS = r"[\x20\x09-\x0D]+"
BARE_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def whole_text(text: Column | str) -> Column:
    """The text, or an empty one where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character stays as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def blank_words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANKS), "")


def bare_words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), BARE_GAPS), "")


def run_hash(words: Column, at: Column, length: int) -> Column:
    """A 64-bit hash of the ``length`` words from position ``at`` on (fewer at the end)."""
    return F.xxhash64(*(F.get(words, at + k) for k in range(length)))


def word_positions(docs: DataFrame, lengths: list[int], marker: int) -> DataFrame:
    """One row per document, word position and run length, and one marker row per document.

    Columns: ``doc_id``, ``text_hash``, ``words`` (the document's bare words
    after one empty string), ``at`` (a word's index in it, 0 for the marker
    row) and ``run_hash`` (``marker`` there). A join on ``run_hash`` with a
    table that lists the marker keeps every document, so one pass over the
    texts serves documents with and without matches. ``words`` is only copied
    for rows that survive the join.
    """
    words = F.concat(F.array(F.lit("")), bare_words(whole_text("text")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.array(words)).alias("words"))
    rows = rows.select("*", F.posexplode("words").alias("at", "word"))
    hashes = [F.when(F.col("at") == 0, F.lit(marker).cast("long")).otherwise(run_hash(F.col("words"), F.col("at"), n))
              for n in lengths] or [F.when(F.col("at") == 0, F.lit(marker).cast("long"))]
    hashed = hashes[0] if len(hashes) == 1 else F.explode(F.array_distinct(F.array(*hashes)))
    return rows.select("doc_id", "text_hash", "words", "at", hashed.alias("run_hash"))
