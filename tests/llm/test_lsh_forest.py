"""The LSH forest against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from tempatlas.llm import lsh_forest

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = [w for w in (text or "").translate(LOWER).replace("\n", " ").split(" ") if w]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    """The smallest id reachable over all pairs that are similar enough."""
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                one, two = sorted((root(a), root(b)))
                label[two] = one
    return {i: (len(sets[i]), root(i)) for i in texts}


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(3000)]
    texts = {}
    for group in range(40):  # made-up texts with copies of falling similarity
        base = rng.choice(words, int(rng.integers(30, 300))).tolist()
        for copy in range(int(rng.integers(1, 8))):
            changed = list(base)
            for at in rng.integers(0, len(base), copy * len(base) // 120):
                changed[at] = "changed"
            texts[len(texts) * 3 + 1] = " ".join(changed)
    crowd = rng.choice(words, 400).tolist()
    for k in range(300):  # many near copies of one text, each with its own change
        texts[10_000 + k] = " ".join([*crowd[:k], f"own{k}", *crowd[k + 1:]])
    texts |= {20_000: None, 20_001: "", 20_002: " \n", 20_003: "One two", 20_004: "one  two", 20_005: "two one", 20_006: "É " * 9, 20_007: "x y\n" * 90_000}
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], "doc_id int, text string, label string, n_shingles int").repartition(5)
    rows = lsh_forest.near_copies(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    kept = lsh_forest.without_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in rows)


def test_missing_and_repeated_ids_and_empty_tables(spark):
    text = "these are more than five words of one text"
    docs = spark.createDataFrame([(7, text), (7, text), (None, text), (9, text), (None, None)], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.component_id, r.kept) for r in lsh_forest.near_copies(docs).collect())
    assert rows == [(0, None, True), (0, None, True), (7, 7, True), (7, 7, True), (9, 7, False)]
    assert lsh_forest.near_copies(docs.where("false")).count() == 0
