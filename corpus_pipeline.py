"""Prepare a corpus for training: filter, deduplicate, decontaminate, pseudonymise, encode.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before it kept, and the folder of the tables; all but the last return
documents with the same columns. ``run`` writes each step's result to the shared
work folder and goes on from there, so a lost executor never repeats a finished step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tempatlas.llm import bpe, decontamination, near_duplicates, pseudonyms, quality_rules
from tempatlas.session import work_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the current quality policy rejects."""
    return quality_rules.passing_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with four fifths of their five-word shingles in common."""
    return near_duplicates.first_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms of the same format in place of personal data."""
    return pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document and their count, with digests of them and of the text decoded from them."""
    return bpe.encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
