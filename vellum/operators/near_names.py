"""Pairs of names that differ by one or two typing errors, found without comparing all pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_ERRORS = 2


def deletions(names: np.ndarray) -> np.ndarray:
    """Fingerprints of names of one length, given as rows of code points, and of what is left of each
    after one or two characters are taken out: a row for each name.

    A fingerprint is the sum of each character's number times a power for its place.  Sums over the
    characters before each place, with powers for no, one or two places less, give all of them at once.
    """
    size = names.shape[1]
    codes = (names.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    powers = np.cumprod(np.r_[1, np.full(size + 1, 0xD6E8FEB86659FD93)].astype(np.uint64))
    sums = np.zeros((3, len(names), size + 1), np.uint64)
    for less in range(3):
        sums[less, :, less + 1 :] = np.cumsum(codes[:, less:] * powers[: max(0, size - less)], axis=1)
    none, one, two = sums
    i, (j, k) = np.arange(size), np.triu_indices(size, 1)
    shorter = none[:, i] + one[:, -1:] - one[:, i + 1]
    shortest = none[:, j] + one[:, k] - one[:, j + 1] + two[:, -1:] - two[:, k + 1]
    return np.hstack([none[:, -1:], shorter, shortest]).view(np.int64)


def _deleted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            names = batch.column(0).slice(start, 1000)
            sizes = pc.utf8_length(names).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                same = names.filter(pa.array(sizes == size))
                points = np.frombuffer("".join(same.to_pylist()).encode("utf-32-le"), np.uint32).reshape(len(same), size)
                found = deletions(points)
                repeated = same.take(pa.array(np.repeat(np.arange(len(same)), found.shape[1])))
                yield pa.RecordBatch.from_arrays([repeated, pa.array(found.ravel())], names=["name", "rest"])


def _with_deletions(df: DataFrame, name: str) -> DataFrame:
    """A row for each different name and deletion.  Names are dealt to a given number of tasks, as they are few bytes for much work."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = df.select(name).filter(F.col(name).isNotNull()).distinct().repartition(tasks)
    return names.mapInArrow(_deleted, "name string, rest long").withColumnRenamed("name", name)


def near_names(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Pairs of names at an edit distance of 1 or 2, with ``distance``.

    Two such names have a deletion in common, wherever they differ, so they meet in a join on
    their deletions.  The distance of each pair that meets is then measured.  Equal names and
    NULL are left out.

    A name has hundreds of deletions, which Spark's size estimate may not see.  Both sides are
    therefore always shuffled: a side that looks small would else pass through the driver.
    """
    a, b = _with_deletions(left, left_name), _with_deletions(right, right_name)
    pairs = a.join(b.hint("merge"), "rest").filter(F.col(left_name) != F.col(right_name)).select(left_name, right_name).distinct()
    return pairs.withColumn("distance", F.levenshtein(left_name, right_name, MOST_ERRORS)).filter(F.col("distance") > 0)
