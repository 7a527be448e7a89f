"""Rule statistics of documents, judged by an isolation forest.

Fixed rules reject very short and very repetitive texts. Beyond them, an isolation forest learns
what the statistics of good documents look like. Each tree splits a random sample at random places
of random statistics; a document that is alone after few splits is unusual. How short a mean path
may be is calibrated on labelled documents, so that few good ones are lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from vellum.llm.ranking import _features
from vellum.llm.statistics import FORM_FEATURES, form_features, labelled_texts, text_statistics
from vellum.llm.text import groups

LABELLED = 20_000
TREES, SAMPLE = 200, 256
#: Share of good labelled documents that the calibrated threshold may reject.
LOST = 0.01
#: The fixed rules: fewest words, and largest percentage of repeated words.
MIN_WORDS, MAX_REPEATED = 20, 30

RULES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_path(size: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search among `size` rows."""
    size = np.asarray(size, np.float64)
    many = np.maximum(size, 3)
    return np.where(size > 2, 2 * (np.log(many - 1) + np.euler_gamma) - 2 * (many - 1) / many, np.where(size == 2, 1.0, 0.0))


@dataclass
class Forest:
    """Trees as arrays: node i of a tree has the children 2i+1 and 2i+2; a leaf has feature -1."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    threshold: float = 0.0

    def mean_path(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), np.int64)
            while True:
                at = feature[node]
                inner = np.flatnonzero(at >= 0)
                if not len(inner):
                    break
                node[inner] = 2 * node[inner] + 1 + (rows[inner, at[inner]] >= split[node[inner]])
            total += path[node]
        return total / max(1, len(self.feature))

    def usual(self, rows: np.ndarray) -> np.ndarray:
        return self.mean_path(rows) >= self.threshold


def grow_forest(rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = TREES, sample: int = SAMPLE) -> Forest:
    """Split the box from `low` to `high` at random places around samples of the rows.

    Splits fall anywhere in a node's part of the box, not only between its rows. A document whose
    statistics no row comes near therefore reaches an empty node after few splits.
    """
    depth = int(np.ceil(np.log2(sample)))
    shape, draw = (trees, 2 ** (depth + 1) - 1), np.random.default_rng(11)
    forest = Forest(np.full(shape, -1), np.zeros(shape), np.zeros(shape))
    usable = np.flatnonzero(high > low)
    for tree in range(trees):
        waiting = [(0, 0, rows[draw.permutation(len(rows))[:sample]], low, high)]
        while waiting:
            node, level, part, bottom, top = waiting.pop()
            if level == depth or not len(part) or not len(usable):
                forest.path[tree, node] = level + expected_path(len(part))
                continue
            at = int(draw.choice(usable))
            split = draw.uniform(bottom[at], top[at])
            forest.feature[tree, node], forest.split[tree, node] = at, split
            right = part[:, at] >= split
            below, above = top.copy(), bottom.copy()
            below[at] = above[at] = split
            waiting += [(2 * node + 1, level + 1, part[~right], bottom, below), (2 * node + 2, level + 1, part[right], above, top)]
    return forest


def fit_forest(rows: np.ndarray, good: np.ndarray, lost: float = LOST) -> Forest:
    """Grow trees on half of the good rows and calibrate the threshold on the others."""
    fine = rows[good]
    if len(fine) < 20:
        return Forest(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 1)))
    forest = grow_forest(fine[::2], rows.min(axis=0), rows.max(axis=0))
    forest.threshold = float(np.quantile(forest.mean_path(fine[1::2]), lost))
    return forest


def learn_forest(docs: DataFrame, labels: DataFrame, *, label: str = "quality", limit: int = LABELLED, key: str = "doc_id", text: str = "text") -> Forest:
    """Fit to at most `limit` labelled documents, without those that the fixed rules reject.

    With under 20 good ones, nothing is unusual.
    """
    rows = labelled_texts(docs, labels, label, limit, key=key, text=text).mapInArrow(_features, "label int, features array<double>").collect()
    rows.sort()
    features = np.array([r["features"] for r in rows], np.float64).reshape(len(rows), FORM_FEATURES)
    judged = (features[:, 0] >= np.log1p(MIN_WORDS)) & (100 * features[:, 4] <= MAX_REPEATED)
    return fit_forest(features[judged], np.array([r["label"] == 1 for r in rows], bool)[judged])


def apply_rules(docs: DataFrame, forest: Forest, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rule statistics and the verdict for every document.

    Returns the key, `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words` (see
    `text_statistics`), `base_failed` (under 20 words, or over 30 percent of them repeated),
    `mean_path` in the forest, and `kept`. A NULL text has no words. Other columns are ignored.
    """
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType),
        *[T.StructField(name, T.LongType()) for name in RULES],
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
        T.StructField("mean_path", T.DoubleType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in groups(batch.column(1)):
                counts = text_statistics(texts)
                failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"])
                path = forest.mean_path(form_features(counts))
                columns = [batch.column(0).slice(texts.first, len(texts)), *(pa.array(counts[name].astype(np.int64)) for name in RULES)]
                columns += [pa.array(failed), pa.array(~failed & (path >= forest.threshold)), pa.array(path)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(key, text).mapInArrow(run, schema)
