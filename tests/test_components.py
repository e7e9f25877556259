"""Connected components against a plain search."""

from __future__ import annotations

import random

from tempatlas.operators import components
from tempatlas.operators.components import smallest_reachable


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    label = {n: n for link in links for n in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.label for r in found} == label and len(found) == len(label)


def test_a_chain_takes_few_rounds_in_whatever_order_its_nodes_are_named(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(components, "materialize", lambda df, store=components.materialize: rounds.append(1) or store(df))
    # Every other name falls along the chain while those between rise, so a small label is held up at each step.
    chain = [60 - i if i % 2 else i for i in range(60)]
    found = smallest_reachable(spark.createDataFrame(list(zip(chain, chain[1:])), "a long, b long")).collect()
    assert {r.label for r in found} == {0} and len(found) == 60
    assert len(rounds) <= 12
