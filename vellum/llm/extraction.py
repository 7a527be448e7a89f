"""Main text of web pages by a tree-structured graphical model.

The elements of a page and its blocks of text are the nodes of a tree. Each node is main content or
not. A node's own features (its tag, the words in its class and id, how long a text is and how much
of it are links) speak for one or the other, and parent-child potentials carry this along the tree.
Messages passed from the leaves to the root and back give each node's exact marginal probability.
The weights maximise the likelihood of pages with marked content.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vellum.llm.labelled_pages import labelled_pages

#: Elements that begin a new block of text. All others belong to the text around them.
BLOCKS = (
    "article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tbody thead tfoot tr td th blockquote pre figure figcaption "
    "nav header footer aside form fieldset button select option label dialog menu details summary address hr body center caption"
).split()
#: Elements that close an open one of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Parts of class names, ids and roles, by what they hint at.
HINTS = {
    "article": "article post entry story content main text body",
    "comment": "comment comments reply replies discussion disqus",
    "advert": "ad ads advert advertisement banner sponsor sponsored promo promotion",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs toolbar pagination",
    "frame": "header footer masthead sidebar side widget copyright legal",
    "notice": "cookie cookies consent notice alert popup modal newsletter subscribe signup login",
    "more": "share social related recommended popular trending tags",
}
_HINT = {word: kind for kind, listed in HINTS.items() for word in listed.split()}
FEATURES = ["any", *BLOCKS, *HINTS, "text", "length", "links", "only_links", "sentence"]
_AT = {name: i for i, name in enumerate(FEATURES)}

#: What stands in a tag behind its name. Only a quotation mark right after `=` begins a quoted value;
#: any other one is an ordinary character.
_INSIDE = r"""(?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?)*+"""
#: Comments and elements without readable text are skipped whole, but a self-closed svg ends at once.
_TOKENS = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<(?!svg[\s/]{_INSIDE}(?<=/)>)(script|style|title|textarea|template|noscript|iframe|svg)(?=[\s/>]){_INSIDE}>"""
    rf""".*?(?:</\1\s*+>|\Z)|<(/?)([a-z][a-z0-9:-]*+)({_INSIDE})>|<[!?/][^>]*+>""",
    re.S | re.I,
)
_ATTRIBUTES = re.compile(r"""([^\s=>"'/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?+""")
_MARKED = re.compile(r'data-main="([01])"')
_SPACE = re.compile(r"[ \t\n\v\f\r]+")


@dataclass
class Tree:
    """Nodes in page order; a node's parent stands before it."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    features: list[tuple] = field(default_factory=list)
    texts: dict[int, str] = field(default_factory=dict)
    labels: list[int] = field(default_factory=list)


#: Words that say nothing as a part of a longer class name, such as `side-by-side`.
_ALONE = {"side"}


@lru_cache(maxsize=50_000)
def element_features(tag: str, names: str) -> tuple:
    whole = names.lower().split()
    parts = {part for name in whole for part in re.split(r"[^a-z]+", name)} - _ALONE
    hints = {_HINT[word] for word in parts.union(whole) if word in _HINT}
    return tuple((_AT[name], 1.0) for name in ("any", tag, *sorted(hints)))


def element_names(attributes: str) -> str:
    """The values of class, id and role."""
    return " ".join(value for name, value in _ATTRIBUTES.findall(attributes) if name.lower() in ("class", "id", "role"))


def text_features(text: str, linked: int) -> tuple:
    share = min(1.0, linked / len(text))
    found = [(_AT["any"], 1.0), (_AT["text"], 1.0), (_AT["length"], np.log1p(len(text)) / 8), (_AT["links"], share)]
    if share > 0.9:
        found.append((_AT["only_links"], 1.0))
    if text[-1] in ".!?:;\"'”»":
        found.append((_AT["sentence"], 1.0))
    return tuple(found)


def parse(page: str) -> Tree:
    """The page's tree of block elements, with each block of text as a leaf."""
    tree = Tree([-1], [0], [((_AT["any"], 1.0),)], {}, [0])
    stack, parts, linked, in_link, end = [("", 0)], [], 0, False, 0

    def add(parent: int, features: tuple, label: int) -> int:
        tree.parents.append(parent)
        tree.depths.append(tree.depths[parent] + 1)
        tree.features.append(features)
        tree.labels.append(label)
        return len(tree.parents) - 1

    def close_text() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip(" ") if parts else ""
        if text:
            parent = stack[-1][1]
            tree.texts[add(parent, text_features(text, linked), tree.labels[parent])] = text
        parts.clear()
        linked = 0

    for token in _TOKENS.finditer(page):
        if token.start() > end:
            part = page[end : token.start()]
            parts.append(part)
            linked += len(part) if in_link else 0
        end = token.end()
        closing, tag, attributes = token[2], token[3], token[4]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closing
        elif tag in ("br", "img", "wbr"):
            parts.append(" " if tag == "br" else "")
        elif tag in _AT and tag in BLOCKS:
            close_text()
            if closing:
                open_tags = [name for name, _ in stack]
                if tag in open_tags:
                    del stack[len(stack) - 1 - open_tags[::-1].index(tag) :]
                continue
            if stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(tag, ()):
                stack.pop()
            marked = _MARKED.search(attributes)
            label = int(marked[1]) if marked else tree.labels[stack[-1][1]]
            node = add(stack[-1][1], element_features(tag, element_names(attributes)), label)
            if tag != "hr":
                stack.append((tag, node))
    if end < len(page):
        parts.append(page[end:])
    close_text()
    return tree


@dataclass
class Forest:
    """The trees of several pages as arrays, with their nodes grouped by depth."""

    parents: np.ndarray
    features: np.ndarray
    levels: list[np.ndarray]
    firsts: np.ndarray


def join_trees(trees: list[Tree]) -> Forest:
    firsts = np.cumsum([0, *[len(t.parents) for t in trees]])
    parents = np.concatenate([np.array(t.parents) + first for t, first in zip(trees, firsts)])
    parents[firsts[:-1]] = -1
    depths = np.concatenate([np.array(t.depths) for t in trees])
    entries = [(i, at, value) for i, found in enumerate(f for t in trees for f in t.features) for at, value in found]
    rows, columns, values = map(np.array, zip(*entries))
    features = np.zeros((len(parents), len(FEATURES)))
    features[rows, columns] = values
    order = np.argsort(depths, kind="stable")
    return Forest(parents, features, np.split(order, np.cumsum(np.bincount(depths))[:-1]), firsts)


def sum_product(forest: Forest, weights: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of all nodes, and of each node together with its parent.

    `edge[a, b]` is the log potential of a parent in state a with a child in state b.
    """
    count = len(forest.parents)
    own = np.zeros((count, 2))
    own[:, 1] = forest.features @ weights
    up, sent = own.copy(), np.zeros((count, 2))
    for level in reversed(forest.levels[1:]):
        sent[level] = np.logaddexp(edge[:, 0] + up[level, :1], edge[:, 1] + up[level, 1:])
        np.add.at(up, forest.parents[level], sent[level])
    belief, pairs = up.copy(), np.zeros((count, 2, 2))
    for level in forest.levels[1:]:
        outside = belief[forest.parents[level]] - sent[level]
        pairs[level] = outside[:, :, None] + edge + up[level][:, None, :]
        belief[level] = np.logaddexp(pairs[level, 0], pairs[level, 1])
    belief = np.exp(belief - np.logaddexp(belief[:, :1], belief[:, 1:]))
    pairs = np.exp(pairs - pairs.max(axis=(1, 2), keepdims=True))
    return belief, pairs / pairs.sum(axis=(1, 2), keepdims=True)


@dataclass
class Extractor:
    weights: np.ndarray
    edge: np.ndarray

    def texts(self, pages: list[str | None]) -> list[str]:
        """The main text of each page: its content blocks in order, one to a line."""
        trees = [parse(page or "") for page in pages]
        if not trees:
            return []
        forest = join_trees(trees)
        content = sum_product(forest, self.weights, self.edge)[0][:, 1] >= 0.5
        return ["\n".join(text for node, text in tree.texts.items() if content[first + node]) for tree, first in zip(trees, forest.firsts)]


def train_extractor(pages: list[str], rounds: int = 500, rate: float = 0.1, penalty: float = 0.0005) -> Extractor:
    """Gradient ascent on the likelihood of the marked states: what is seen less what is expected."""
    trees = [parse(page) for page in pages]
    forest = join_trees(trees)
    labels = np.concatenate([np.array(t.labels) for t in trees])
    children = np.flatnonzero(forest.parents >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[forest.parents[children]], labels[children]), 1)
    weights, edge = np.zeros(len(FEATURES)), np.zeros((2, 2))
    moves = [np.zeros_like(weights), np.zeros_like(edge)]
    sizes = [np.zeros_like(weights), np.zeros_like(edge)]
    for step in range(1, rounds + 1):
        belief, pairs = sum_product(forest, weights, edge)
        slopes = [forest.features.T @ (labels - belief[:, 1]) / len(pages) - penalty * weights, (seen - pairs[children].sum(axis=0)) / len(pages) - penalty * edge]
        for value, slope, move, size in zip((weights, edge), slopes, moves, sizes):
            move += 0.1 * (slope - move)
            size += 0.01 * (slope**2 - size)
            value += rate * (move / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return Extractor(weights, edge)


def extract_text(pages: DataFrame, extractor: Extractor | None = None, *, html: str = "html", text: str = "text") -> DataFrame:
    """All columns of every page but its html, and its main `text`.

    White space inside a block becomes one space, and blocks are joined by line breaks. A page
    without main content, or with a NULL html, has an empty text. A column that is already called
    like `text` is replaced. Without an extractor, one is trained on the built-in marked pages.
    """
    model = extractor or train_extractor(labelled_pages())
    others = [name for name in pages.columns if name not in (html, text)]
    rows = pages.select(*others, html)
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(model.texts(part.column(len(others)).to_pylist()), pa.string())], names=schema.names)

    return rows.mapInArrow(run, schema)
