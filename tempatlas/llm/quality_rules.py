"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy (a named set of rules that reject) can
change, and the effect of each rule can be studied, without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tempatlas.llm.words import blank_words, let, whole_text

SYMBOLS = "#*$%&|<>"

# Rule name and the measurements with which a document fails it. The position is the rule's bit.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "capital_letters": "100 * n_capitals > 50 * word_chars",
    "word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
}

# The rules that reject a document, by version.
POLICIES: dict[str, tuple[str, ...]] = {
    "length-and-repeats-1": ("few_words", "repeated_words"),
    "prose-2": tuple(RULES),
}
CURRENT_POLICY = "prose-2"
BASE_POLICY = "length-and-repeats-1"


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the given rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def repeated_word_count(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs at least twice in the text.

    Windows are compared by a 64-bit hash. Sorting the hashes with their
    positions puts equal windows side by side, which takes n log n steps for a
    text of n words, however often it repeats itself.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, words[i + 1], words[i + 2]).alias("window"), i.alias("at")))
    repeated = let(F.sort_array(windows), lambda s: F.filter(s, lambda x, k: (
        F.coalesce(x["window"] == F.get(s, k - 1)["window"], F.lit(False))
        | F.coalesce(x["window"] == F.get(s, k + 1)["window"], F.lit(False)))))
    starts = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    return let(starts, lambda p: F.aggregate(
        F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, n: total + n))


def measure(docs: DataFrame) -> DataFrame:
    """The documents' columns and a struct column ``measured`` with what the rules compare.

    ``n_words`` and ``word_chars`` count words between ASCII white space and
    their characters; ``n_symbols`` the characters of ``#*$%&|<>``;
    ``n_lines`` lines that hold a word and ``n_dup_lines`` those equal to an
    earlier one; ``n_repeat_words`` words in repeated 3-word windows;
    ``n_capitals`` the letters A-Z. A null text counts as empty.
    """
    text = whole_text("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = let(blank_words(text), lambda words: let(lines, lambda held: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.size(held).cast("long").alias("n_lines"),
        (F.size(held) - F.size(F.array_distinct(held))).cast("long").alias("n_dup_lines"),
        repeated_word_count(words).cast("long").alias("n_repeat_words"),
        F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long").alias("n_capitals"))))
    return docs.select("*", F.explode(F.array(measured)).alias("measured"))


def failure_bits(measured: str = "measured") -> Column:
    """Bit ``i`` is set when the document fails rule ``i``."""
    fails = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        for name in ("n_repeat_words", "n_dup_lines", "n_symbols", "n_capitals", "word_chars", "n_words", "n_lines"):
            condition = condition.replace(name, f"{measured}.{name}")
        fails = fails.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return fails


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``fail_bits``.

    Repeated rows stay repeated; an empty or null text fails ``few_words``.
    """
    return measure(docs.select("doc_id", "text")).select("doc_id", "measured.*", failure_bits().alias("fail_bits"))


def rejected_by(policy: str, fail_bits: str = "fail_bits") -> Column:
    """True when the document fails a rule that the policy rejects for."""
    return F.col(fail_bits).bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) != 0


def rule_ablations(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy does: documents failing it, and those that only it rejects.

    The ledger is first counted per failure pattern (at most 2^rules rows), so
    the ablation never touches single documents again.
    """
    patterns = ledger.groupBy("fail_bits").agg(F.count(F.lit(1)).alias("n_docs"))
    mask = policy_mask(POLICIES[policy])
    names = list(RULES)
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << names.index(name)).cast("long").alias("bit"))
                      for name in POLICIES[policy]))
    hits = F.col("fail_bits").bitwiseAND(F.col("bit")) != 0
    alone = F.col("fail_bits").bitwiseAND(F.lit(mask)) == F.col("bit")
    return (patterns.select("fail_bits", "n_docs", F.inline(rules)).groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hits, F.col("n_docs"))), F.lit(0)).alias("n_failing"),
        F.coalesce(F.sum(F.when(alone, F.col("n_docs"))), F.lit(0)).alias("n_rejected_by_it_alone")))


def passing_documents(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents, with their own columns, that the policy keeps."""
    columns = docs.columns
    judged = measure(docs).withColumn("fail_bits_", failure_bits())
    return judged.where(~rejected_by(policy, "fail_bits_")).select(*columns)


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of every document with the verdicts of the base and the current policy."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return rule_ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rejected_by(BASE_POLICY).alias("base_failed"), (~rejected_by(CURRENT_POLICY)).alias("kept"),
        "n_lines", "n_capitals", "fail_bits", F.lit(CURRENT_POLICY).alias("policy"))
