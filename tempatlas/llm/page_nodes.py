"""Read a web page as a tree of block elements, with the features that tell content from furniture."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])(?:\"[^\"]*\"|'[^']*'|[^'\">])*/>"  # of the raw elements, only svg can close itself
    r"|<(?P<raw>script|style|noscript|template|title|textarea|svg|iframe|select|button)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attrs>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"([\w:-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")

TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption", "address", "summary"}
LIST_TAGS = {"ul", "ol", "li", "dl", "dt", "dd"}
TABLE_TAGS = {"table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"}
MAIN_TAGS = {"article", "main"}
FURNITURE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"}
GENERIC_TAGS = {"div", "section", "body", "html", "head", "center", "figure", "details", "hr"}
KINDS = [GENERIC_TAGS, TEXT_TAGS, LIST_TAGS, TABLE_TAGS, MAIN_TAGS, FURNITURE_TAGS]
KIND = {tag: number for number, tags in enumerate(KINDS) for tag in tags}
VOID_TAGS = {"hr"}
# An element of the first kind ends when one of the second opens before it is closed.
ENDED_BY = {"p": KIND.keys(), "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "tr": {"tr"}, "head": {"body"}}

# Words in class, id and role attributes that name page furniture or content.
FURNITURE_WORDS = set("""ad ads advert advertisement advertising aside author banner breadcrumb breadcrumbs byline comment
comments commentlist consent cookie cookies copyright dialog disclaimer discussion disqus feedback foot footer form gdpr head
header login masthead menu modal nav navbar navigation newsletter notice notification pagination pager popup promo promoted
recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription
tags teaser toc toolbar topbar widget""".split())
CONTENT_WORDS = set("article body content entry main page post story text".split())
SPLIT_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

FEATURES = ["kind", "heading", "furniture_words", "content_words", "above_furniture", "above_content", "depth", "own_chars",
            "chars", "link_share", "density", "children", "place", "alike_siblings", "page_share", "marks"]


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    furniture: int = 0
    content: int = 0
    mark: str | None = None
    children: list[int] = field(default_factory=list)
    own: int = 0
    links: int = 0
    marks: int = 0


def parse_page(page: str, marked: bool = False) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's block elements, parents first, and its text runs as (element, text) in page order.

    ``marked`` is for layouts written for training, whose elements say in ``data-main`` what they hold.
    Comments, scripts, styles and form controls have no text. Character
    references are decoded and white space inside a run becomes one space.
    """
    nodes, runs = [Node("html", -1, 0)], []
    at, pieces, link_chars, in_link, last = 0, [], 0, False, 0

    def end_run() -> None:
        nonlocal link_chars
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            runs.append((at, text))
            node = nodes[at]
            node.own += len(text)
            node.links += min(link_chars, len(text))
            node.marks += text.count(".") + text.count(",")
        link_chars = 0

    def add(raw: str) -> None:
        nonlocal link_chars
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            pieces.append(text)
            link_chars += len(text) if in_link else 0

    for token in TOKEN.finditer(page):
        add(page[last:token.start()])
        last = token.end()
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not token["end"]
        elif tag == "br":
            pieces.append(" ")
        elif tag in KIND:
            end_run()
            if token["end"]:
                open_at = at
                while open_at > 0 and nodes[open_at].tag != tag:
                    open_at = nodes[open_at].parent
                at = nodes[open_at].parent if open_at > 0 else at
                continue
            if tag == "html":
                continue
            while at > 0 and tag in ENDED_BY.get(nodes[at].tag, ()):
                at = nodes[at].parent
            node = Node(tag, at, nodes[at].depth + 1)
            for name, *values in ATTRIBUTE.findall(token["attrs"]) if token["attrs"] else ():
                name, value = name.lower(), "".join(values)
                if name in ("class", "id", "role"):
                    words = {w.lower() for w in SPLIT_NAME.findall(value)}
                    node.furniture += len(words & FURNITURE_WORDS)
                    node.content += len(words & CONTENT_WORDS)
                elif marked and name == "data-main":
                    node.mark = value
            nodes[at].children.append(len(nodes))
            nodes.append(node)
            at = len(nodes) - 1 if tag not in VOID_TAGS else at
    add(page[last:])
    end_run()
    return nodes, runs


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row per element, in the order of ``FEATURES``."""
    chars, links, tags, marks = ([getattr(n, name) if name else 1 for n in nodes] for name in ("own", "links", "", "marks"))
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent
        chars[up] += chars[i]
        links[up] += links[i]
        tags[up] += tags[i]
        marks[up] += marks[i]
    everything = max(chars[0], 1)
    rows, above = [], [(0, 0)] * len(nodes)
    places = {child: (k / len(n.children), sum(nodes[c].tag == nodes[child].tag for c in n.children) if len(n.children) < 50 else 50)
              for n in nodes for k, child in enumerate(n.children)}
    for i, n in enumerate(nodes):
        bad, good = above[n.parent] if i else (0, 0)
        place, alike = places.get(i, (0.0, 1))
        rows.append((KIND.get(n.tag, 0), n.tag[0] == "h" and n.tag[1:].isdigit(), n.furniture, n.content, bad, good, n.depth, n.own,
                     chars[i], links[i] / max(chars[i], 1), chars[i] / tags[i], len(n.children), place, alike,
                     chars[i] / everything, marks[i] / max(chars[i], 1)))
        above[i] = (bad + (n.furniture > 0) + (n.tag in FURNITURE_TAGS), good + (n.content > 0) + (n.tag in MAIN_TAGS))
    return np.array(rows, dtype=np.float64)
