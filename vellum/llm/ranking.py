"""Document quality by Bradley-Terry ranking.

A good document should beat a bad one. The chance that document a beats b is the logistic function
of the difference of their scores, and a score is a weighted sum of features of the text's form.
The weights are fitted to pairs of labelled documents by logistic loss on feature differences.
Scores are then centred on a quantile: the share of bad documents among the labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.llm.memory import releasing
from vellum.llm.statistics import FORM_FEATURES, form_features, text_statistics
from vellum.llm.text import groups
from vellum.session import materialize

KNOTS = 8
#: Labelled documents are paired in groups of about `GROUP`, with about `FEWEST` of the rarer kind or more.
GROUP, FEWEST = 20_000, 500
#: So many documents of the other kind each one meets, at least.
MEETINGS = 8
#: Weight of the squared weights beside the mean loss of a pair.
PENALTY = 1 / 60_000


@dataclass
class Ranking:
    """Piecewise linear functions of each feature, their weights, and the score that divides."""

    knots: np.ndarray
    weights: np.ndarray
    middle: float

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return curves(features, self.knots) @ self.weights

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.strengths(features) - self.middle, -30, 30)))


def curves(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """How far each feature has passed through each interval between its knots, from 0 to 1."""
    low, high = knots[:-1].T, knots[1:].T
    passed = (features[:, :, None] - low) / np.maximum(high - low, 1e-9)
    return np.clip(passed, 0, 1).reshape(len(features), -1)


def _meet(rows: pa.Table) -> pa.Table:
    """Pairs of a good and a bad document's features. Every row of the group is in `MEETINGS` pairs at least."""
    features = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, FORM_FEATURES)
    good = rows["good"].to_numpy()
    order = np.lexsort([*features.T, good, rows["place"].to_numpy()])
    sides = [features[order[good[order] == side]] for side in (True, False)]
    if not min(map(len, sides)):
        return pa.table({"pair": pa.array([], pa.list_(pa.float64()))})
    most, turn = max(map(len, sides)), np.arange(MEETINGS)[:, None]
    shifts = (0, max(1, len(sides[1]) // MEETINGS)) if len(sides[0]) == most else (max(1, len(sides[0]) // MEETINGS), 0)
    drawn = [side[((np.arange(most) + turn * shift) % len(side)).ravel()] for side, shift in zip(sides, shifts)]
    pairs = np.concatenate(drawn, axis=1)
    ends = pa.array(np.arange(len(pairs) + 1) * pairs.shape[1], pa.int32())
    return pa.table({"pair": pa.ListArray.from_arrays(ends, pa.array(pairs.ravel()))})


def pair_documents(rows: DataFrame, good: int, bad: int) -> DataFrame:
    """Pairs in which every labelled document meets some of the other kind.

    `rows` has `place` (a hash), `good` and `features`. Documents are dealt to groups of bounded size.
    Where one kind is rare, its rows go to several groups, so that each group has some of them.
    """
    groups = -(-(good + bad) // GROUP)
    copies = min(groups, -(-FEWEST * groups // min(good, bad)))
    first = F.pmod("place", F.lit(groups))
    several = F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda i: F.pmod(first + i, F.lit(groups)))
    dealt = rows.withColumn("group", F.explode(F.when(F.col("good") == F.lit(good < bad), several).otherwise(F.array(first))))
    return dealt.groupBy("group").applyInArrow(_meet, "pair array<double>")


def _slopes(knots: np.ndarray, weights: np.ndarray):
    """A `mapInArrow` function that sums the loss's first and second derivatives over a task's pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, slope, bend = 0, np.zeros(len(weights)), np.zeros((len(weights), len(weights)))
        for batch in batches:
            pairs = batch.column(0).flatten().to_numpy().reshape(-1, 2 * FORM_FEATURES)
            difference = curves(pairs[:, :FORM_FEATURES], knots) - curves(pairs[:, FORM_FEATURES:], knots)
            wins = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
            count += len(pairs)
            slope += difference.T @ (1 - wins)
            bend += (difference * (wins * (1 - wins))[:, None]).T @ difference
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([[count], slope, bend.ravel()])])], names=["sums"])

    return run


def fit_ranking(pairs: DataFrame, knots: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Weights by Newton's method. Each step sums over all pairs in tasks; the driver gets the sums."""
    size = (len(knots) - 1) * knots.shape[1]
    weights = np.zeros(size)
    for _ in range(25):
        sums = sum(np.array(r["sums"]) for r in pairs.mapInArrow(releasing(_slopes(knots, weights)), "sums array<double>").toLocalIterator())
        slope = sums[1 : size + 1] / sums[0] - penalty * weights
        bend = sums[size + 1 :].reshape(size, size) / sums[0] + penalty * np.eye(size)
        step = np.linalg.solve(bend, slope)
        weights = weights + step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in groups(batch.column(1)):
            rows = form_features(text_statistics(texts))
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(2).slice(texts.first, len(texts)), values], names=[batch.schema.names[2], "features"])


def _strengths(ranking: Ranking):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column(0).flatten().to_numpy().reshape(-1, FORM_FEATURES)
            yield pa.RecordBatch.from_arrays([pa.array(ranking.strengths(features))], names=["strength"])

    return run


def learn_ranking(docs: DataFrame, labels: DataFrame, *, label: str = "quality", key: str = "doc_id", text: str = "text") -> Ranking:
    """Fit a ranking to all labelled documents. Without both kinds of them all scores are 0.5.

    Features are computed before the labels are joined, so that no text is shuffled.
    """
    judged = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).select(F.col(key).alias("key"), (F.col(label) == 1).alias("good"))
    texts = docs.where(F.col(key).isNotNull()).select(F.lit(0).alias("none"), F.col(text).alias("text"), F.col(key).alias("key"))
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("features", T.ArrayType(T.DoubleType()))])
    forms = texts.mapInArrow(releasing(_features), schema).join(judged, "key")
    rows = materialize(forms.select(F.xxhash64("key", "features").alias("place"), "good", "features"), "labelled-features")
    shares = [i / KNOTS for i in range(KNOTS + 1)]
    found = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *[F.percentile_approx(F.col("features")[i], shares) for i in range(FORM_FEATURES)]).first()
    good, bad = found[:2]
    if not (good and bad):
        return Ranking(np.zeros((2, FORM_FEATURES)), np.zeros(FORM_FEATURES), 0.0)
    knots = np.array(found[2:], np.float64).T
    ranking = Ranking(knots, fit_ranking(materialize(pair_documents(rows, good, bad), "document-pairs"), knots), 0.0)
    strengths = rows.select("features").mapInArrow(releasing(_strengths(ranking)), "strength double")
    ranking.middle = strengths.agg(F.percentile_approx("strength", bad / (good + bad))).first()[0]
    return ranking


def rank_documents(docs: DataFrame, ranking: Ranking, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All columns of every document and its `quality_score`, from 0 to 1, by its whole text.

    A NULL text counts as empty and gets the score of an empty text. A column that is already
    called `quality_score` is replaced.
    """
    docs = docs.drop("quality_score")
    place = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [ranking.scores(form_features(text_statistics(texts))) for texts in groups(batch.column(place))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], names=schema.names)

    return docs.mapInArrow(releasing(run), schema)


def held_out(key: str, parts: int, part: int):
    """Whether the checksum of a key, written as text, leaves the remainder `part`."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts == part
