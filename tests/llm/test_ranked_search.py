"""Ranked search against scores computed document by document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from tempatlas.llm import ranked_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def expected(docs, items):
    counts = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n, words = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 75 + 25 * c.total() * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:20])]
    return sorted(rows)


def test_best_documents_match_a_plain_calculation(spark):
    rng = np.random.default_rng(8)
    words = np.array([f"W{i}" if i % 5 else f"É{i}" for i in range(400)])
    chances = 1 / np.arange(1, 401)
    draw = lambda size: " ".join(rng.choice(words, size, p=chances / chances.sum()))
    docs = [(i * 7, draw(int(rng.integers(1, 120)))) for i in range(900)]
    docs += [(20_000 + k, text) for k, text in enumerate([None, "", "-- _ ]", docs[3][1], docs[3][1], "w1 w1 W1-w2", "word " * 200_000])]
    items = [(i, draw(int(rng.integers(1, 40)))) for i in range(30)] + [(90, None), (91, ""), (92, "unseen words"), (93, docs[3][1]), (94, "w7")]
    one = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id int, text string, n int, terms string").repartition(4)
    two = spark.createDataFrame([(i, t, 2) for i, t in items], "item_id long, text string, doc_id int")
    for blocks, limit in ((1 << 13, 1 << 20), (100, 60)):
        rows = ranked_search.ranked_documents(one, two, block_documents=blocks, term_limit=limit).collect()
        assert sorted(map(tuple, rows)) == expected(docs, items)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one"), (2, "three")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one"), ("a", "one"), (None, "three")], "item_id string, text string")
    rows = ranked_search.ranked_documents(docs, items).collect()
    assert {(r.item_id, r.rank, r.doc_id) for r in rows} == {("a", 1, 1), (None, 1, 2)} and len(rows) == 2
    assert ranked_search.ranked_documents(docs.where("false"), items).count() == 0
    assert ranked_search.ranked_documents(docs, items.where("false")).count() == 0
