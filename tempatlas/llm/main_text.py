"""Extract the main text of web pages with gradient-boosted trees over their elements.

The trees judge each block element by its tag, attribute words, depth, text
density, links and siblings. They are trained on the corpus' own pages: the
text of a bounded sample is laid out anew, in many page structures, with parts
that are known to be content or furniture. Decoding goes from the leaves up and drops
whole subtrees, so nothing inside a dropped element can be kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import escape

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F

from tempatlas.llm.page_nodes import FEATURES, FURNITURE_TAGS, MAIN_TAGS, Node, node_features, parse_page

# Training pages are made from at most so many pages, chosen by a hash of their id.
SAMPLE_PAGES = 300
LAYOUTS_PER_PAGE = 3

MAIN_BOXES = ["article", "main", "div class='content'", "div id='post-body'", "section class='story'", "div class='entry-content'", "div"]
# Each furniture part: opening tags to choose from, and how its lines are written.
FURNITURE = {
    "menu": (["nav", "div class='menu'", "ul class='navbar'", "div id='navigation'"], "links"),
    "header": (["header", "div class='masthead'", "div id='header'"], "heading"),
    "footer": (["footer", "div class='footer'", "div id='site-footer'"], "text"),
    "sidebar": (["aside", "div class='sidebar'", "div id='sidebar' role='complementary'", "div class='widget'"], "mixed"),
    "notice": (["div class='cookie-notice'", "div id='consent-banner'", "div class='notice'", "div role='dialog'"], "text"),
    "advert": (["div class='ad'", "div class='sponsored'", "aside class='promo'", "div id='ads-top'"], "text"),
    "form": (["form", "form class='newsletter'", "div class='subscribe-form'"], "text"),
    "comments": (["section id='comments'", "div class='comments'", "ol class='commentlist'", "div class='discussion'"], "paragraphs"),
    "related": (["div class='related'", "ul class='share-links'", "div class='recommended'"], "links"),
}


def write_part(kind: str, lines: list[str], rng: np.random.Generator) -> str:
    opening, style = FURNITURE[kind]
    opening = opening[rng.integers(len(opening))]
    links = "<ul>" + "".join(f"<li><a href='#'>{line[:30]}</a></li>" for line in lines) + "</ul>"
    body = {"links": links, "heading": f"<h1>{lines[0][:40]}</h1>", "text": f"<p>{lines[0][:160]}</p>" if rng.random() < 0.5 else lines[0][:160],
            "mixed": f"<h3>{lines[0][:30]}</h3><p>{lines[-1]}</p>{links}",
            "paragraphs": "".join(f"<div class='comment'><p>{line}</p></div>" if rng.random() < 0.5 else f"<p>{line}</p>" for line in lines)}[style]
    return f"<{opening} data-main='0'>{body}</{opening.split()[0]}>"


def lay_out(lines: list[str], rng: np.random.Generator) -> str:
    """A page with the lines as its article, amid furniture made from some of them."""
    lines = [escape(line) for line in lines]
    some = lambda: [lines[i] for i in rng.integers(len(lines), size=rng.integers(1, 7))]
    parts = [write_part(kind, some(), rng) for kind in FURNITURE if rng.random() < 0.6]
    rng.shuffle(parts)
    body = [f"<h1>{lines[0][:80]}</h1>"]
    for line in lines[:12]:
        form = rng.random()
        body.append(f"<ul><li>{line}</li><li>{line[:60]}</li></ul>" if form < 0.06 else f"<blockquote>{line}</blockquote>" if form < 0.1 else
                    f"<h2>{line[:40]}</h2>" if form < 0.16 else f"<div>{line}</div>" if form < 0.22 else f"<p>{line}</p>")
    if rng.random() < 0.5:
        body.insert(int(rng.integers(1, len(body) + 1)), write_part(["advert", "comments", "related", "form"][rng.integers(4)], some(), rng))
    cut, box = rng.integers(len(parts) + 1), MAIN_BOXES[rng.integers(len(MAIN_BOXES))]
    article = f"<{box} data-main='1'>{''.join(body)}</{box.split()[0]}>"
    wrap = rng.random() < 0.4
    return f"<html><body>{'<div class=wrapper>' * wrap}{''.join(parts[:cut])}{article}{''.join(parts[cut:])}{'</div>' * wrap}</body></html>"


def known_parts(nodes: list[Node]) -> np.ndarray:
    """1 for elements in content, 0 in furniture, -1 where neither a mark nor a tag says so."""
    found = np.full(len(nodes), -1)
    for i, node in enumerate(nodes):
        above = found[node.parent] if i else -1
        found[i] = int(node.mark) if node.mark else 0 if node.tag in FURNITURE_TAGS else 1 if node.tag in MAIN_TAGS and above != 0 else above
    return found


def training_rows(page_id: int | None, page: str) -> Iterator[tuple[list[float], float]]:
    """Features and labels of the page's elements and of those in new layouts of its text."""
    rng = np.random.default_rng(abs(page_id or 0))
    nodes, runs = parse_page(page)
    inside = known_parts(nodes)
    lines = [text for at, text in runs if inside[at] == 1] or [text for _, text in runs]
    layouts = [parse_page(lay_out(lines, rng), marked=True)[0] for _ in range(LAYOUTS_PER_PAGE)] if lines else []
    for tree in (nodes, *layouts):
        labels = known_parts(tree)
        for row, label in zip(node_features(tree), labels):
            if label >= 0 and row[FEATURES.index("chars")] > 0:
                yield row.tolist(), float(label)


class Trees:
    """The boosted trees as arrays, to judge many elements at once."""

    def __init__(self, description: str):
        """Read the trees from Spark's text form of a fitted model."""
        self.trees = []
        nodes: list[list[float]] = []
        waiting: list[int] = []
        weight = 1.0
        for line in description.splitlines():
            if found := re.search(r"Tree \d+ \(weight ([-\d.eE]+)\)", line):
                weight, nodes, waiting = float(found[1]), [], []
                self.trees.append(nodes)
            elif found := re.search(r"If \(feature (\d+) <= ([-\d.eE]+)\)", line):
                self.attach(nodes, waiting)
                waiting.append(len(nodes))
                nodes.append([int(found[1]), float(found[2]), -1, -1, 0.0])
            elif found := re.search(r"Predict: ([-\d.eE]+)", line):
                self.attach(nodes, waiting)
                nodes.append([0, 0.0, len(nodes), len(nodes), weight * float(found[1])])
        self.trees = [np.array(tree) for tree in self.trees]

    @staticmethod
    def attach(nodes: list[list[float]], waiting: list[int]) -> None:
        """Make the next node the first free branch of the latest split that has one."""
        if waiting:
            side = 2 if nodes[waiting[-1]][2] < 0 else 3
            nodes[waiting[-1]][side] = len(nodes)
            if side == 3:
                waiting.pop()

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Above 0 for content."""
        total = np.zeros(len(rows))
        for tree in self.trees:
            feature, threshold, left, right = tree[:, 0].astype(int), tree[:, 1], tree[:, 2].astype(int), tree[:, 3].astype(int)
            at = np.zeros(len(rows), int)
            while True:
                below = np.where(rows[np.arange(len(rows)), feature[at]] <= threshold[at], left[at], right[at])
                if (below == at).all():
                    break
                at = below
            total += tree[at, 4]
        return total


def fit_trees(pages: DataFrame) -> Trees:
    """Fit the trees to a bounded sample of the pages and to new layouts of their text."""
    sample = pages.where("html is not null").select("page_id", "html").orderBy(F.xxhash64("page_id")).limit(SAMPLE_PAGES)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([row for page_id, page in zip(batch.page_id, batch.html)
                                for row in training_rows(None if pd.isna(page_id) else int(page_id), page)], columns=["features", "label"])

    data = sample.mapInPandas(rows, "features array<double>, label double").select(array_to_vector("features").alias("features"), "label").cache()
    try:
        if data.select("label").distinct().count() < 2:
            return Trees("")
        return Trees(GBTClassifier(maxIter=15, maxDepth=5, stepSize=0.3, seed=5).fit(data).toDebugString)
    finally:
        data.unpersist()


def kept_text(nodes: list[Node], runs: list[tuple[int, str]], margins: np.ndarray) -> str:
    """Join the text runs of content elements, one line each.

    A subtree is worth the sum of its elements' margins and of its subtrees
    worth keeping; one that is worth nothing is dropped as a whole.
    """
    worth = margins.copy()
    for i in range(len(nodes) - 1, 0, -1):
        worth[nodes[i].parent] += max(worth[i], 0.0)
    kept = np.ones(len(nodes), bool)
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and worth[i] > 0
    return "\n".join(text for at, text in runs if kept[at] and margins[at] > 0)


def main_texts(pages: DataFrame, trees: Trees) -> DataFrame:
    """Every page's ``page_id``, ``url`` and ``text``; a null or empty page, and one without content, has an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            parsed = [parse_page(page or "") for page in pages]
            rows = [node_features(nodes) for nodes, _ in parsed]
            margins = np.split(shared.value.margins(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
            yield pd.Series([kept_text(*page, margin) for page, margin in zip(parsed, margins)], dtype=object)

    return pages.select("page_id", "url", extract("html").alias("text"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, by trees fitted to the same pages."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return main_texts(pages, fit_trees(pages)).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
