"""Find licence notices by diagonal voting.

All rolling 3-word hashes of the documents are joined with the positions at
which licence templates hold them. Matches with the same offset between
document and template lie on one diagonal and vote for it; neighbouring
diagonals (a word added or left out) are merged, and a span counts when enough
of the template is found close together and its words include those that tell
the licence from others of similar wording. Short phrases must be found whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from tempatlas.llm.words import bare_words, run_hash, word_positions

GRAM_WORDS = 3
MARKER = -1

# Phrases that state a licence when their words stand side by side, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# The wording of licence notices, with the label of the licence.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "licensed under the GNU General Public License, version 3": "gpl-3",
    "it under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
    "licensed under a Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "licensed under a Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
}
# What the words of a span must match, each followed by a blank, where licences share most of a notice.
CC_PARTS = "(?:(?:by|and|no|derivatives|derivs|noderivatives|noderivs|non|commercial|noncommercial|share|alike|sharealike) )*"
TELLING = {
    "mit": "^(?!.* deal with )",
    "apache-2": " apache org licenses license 2 ",
    "gpl-3": r" gnu general (?:(?!\S*\d|versions? )\S+ )*(?:versions? (?:2 (?:or|and) )?3|(?:gpl ?)?v ?3|3 0) ",
    "gpl": " gnu general ",
    "cc-by-nc": f" attribution {CC_PARTS}non ?commercial ",
    "cc-by-sa": f" attribution {CC_PARTS}share ?alike ",
    "mpl": " mozilla public ",
}
# How many words after a notice's length may still hold them.
TAIL_WORDS = 16
# The share of a notice's word triples that a span must hold.
NOTICE_SHARE = 0.6
# How many words may be added or missing between neighbouring diagonals of one span.
DRIFT = 3


def template_positions(spark: SparkSession) -> DataFrame:
    """Each word triple of each template: ``run_hash, gram, template, label, is_phrase, n_grams, place``."""
    templates = spark.createDataFrame(
        [(text, label, True) for text, label in PHRASES.items()] + [(text, label, False) for text, label in NOTICES.items()],
        "template string, label string, is_phrase boolean")
    words = templates.withColumn("words", bare_words(F.col("template")))
    n_grams = F.size("words") - GRAM_WORDS + 1
    grams = words.select("template", "label", "is_phrase", n_grams.alias("n_grams"), "words",
                         F.explode(F.sequence(F.lit(0), n_grams - 1)).alias("place"))
    gram = F.slice("words", F.col("place") + 1, GRAM_WORDS)
    return grams.select(run_hash(F.col("words"), F.col("place"), GRAM_WORDS).alias("run_hash"), gram.alias("gram"), "template", "label", "is_phrase", "n_grams", "place")


def license_spans(matches: DataFrame) -> DataFrame:
    """Spans from word-triple matches: one row per document, template and place where it stands.

    Adds ``start`` (the word at which the template begins) and ``share`` (how
    much of it is there). Phrases must be whole and keep one row per place.
    The row without a template, which every document has, stays.
    """
    document = ["doc_id", "text_hash", "n_words"]
    template = ["template", "label", "is_phrase", "n_grams"]
    # Placed by document once, so that none of the steps below moves the rows again.
    matches = matches.repartition("doc_id", "text_hash")
    diagonals = matches.groupBy(*document, *template, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"), F.max("told").alias("told"))
    order = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    apart = F.col("is_phrase") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True))
    spans = diagonals.withColumn("new", apart.cast("int")).withColumn("span", F.sum("new").over(order)).groupBy(
        *document, *template, "span").agg(F.min("diagonal").alias("start"), F.sum("votes").alias("votes"), F.max("told").alias("told"))
    share = F.least(F.col("votes") / F.col("n_grams"), F.lit(1.0))
    needed = F.when(F.col("is_phrase"), F.lit(1.0)).otherwise(F.lit(NOTICE_SHARE))
    return spans.withColumn("share", share).where(
        F.col("template").isNull() | ((F.col("share") >= needed) & F.col("told"))).drop("told")


def tells_licence() -> Column:
    """Whether the words where a matched template stands include those that tell its licence from others."""
    start = F.greatest(F.col("at") - F.col("place"), F.lit(1)) + 1
    words = F.concat(F.lit(" "), F.array_join(F.slice("words", start, F.col("n_grams") + GRAM_WORDS - 1 + TAIL_WORDS), " "), F.lit(" "))
    told = F.lit(True)
    for label, pattern in TELLING.items():
        told = F.when(~F.col("is_phrase") & (F.col("label") == label), words.rlike(pattern)).otherwise(told)
    return told


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document with its licence phrases and notices.

    Columns: ``doc_id, text_hash, n_words``; ``n_base`` places where a phrase
    stands, ``first_word`` and ``last_word`` (the smallest and largest start of
    one, else null), ``base_labels`` (of phrases) and ``labels`` (of notices
    too), both distinct and sorted; ``score``, the largest share of a template
    found, 0 without any. A null text has no words. Rows equal in id and text
    are one document.
    """
    templates = template_positions(docs.sparkSession)
    marker = docs.sparkSession.range(1).select(*(
        F.lit(MARKER if c == "run_hash" else None).cast(templates.schema[c].dataType).alias(c) for c in templates.columns))
    same = (F.col("at") == 0) | (F.slice("words", F.col("at") + 1, GRAM_WORDS) == F.col("gram"))
    # The templates are constants of this module, so their table is always small enough to broadcast.
    matches = word_positions(docs, [GRAM_WORDS], MARKER).join(
        F.broadcast(templates.unionAll(marker)), "run_hash").where(same).select(
        "doc_id", "text_hash", (F.size("words") - 1).cast("long").alias("n_words"),
        "template", "label", "is_phrase", "n_grams", (F.col("at") - 1).alias("at"), "place", tells_licence().alias("told"))
    phrase = F.col("is_phrase")
    return license_spans(matches).groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.count(F.when(phrase, F.lit(1))).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(phrase, F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("template").isNotNull(), F.col("share"))), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence phrases and notices of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return license_scan(docs).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
