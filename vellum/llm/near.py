"""Groups of near-duplicate documents by MinHash.

A document is the set of its word shingles. Documents with equal sets are one class at once. For
each class, many universal hash functions give the minima of its shingles, and the minima are
cut into bands. Classes that agree in a whole band are linked to the smallest class of that band,
and connected components of these links gather everything that could be similar. Inside such a
cluster all signatures are compared, and pairs that look similar are confirmed on the full sets.
Connected components of the confirmed links are the result.

With 32 bands of 5 minima, a pair of similarity 0.8 is missed with a chance of 3 in a million, and
only if no chain of other links joins its cluster. A cluster with more than `BLOCK` different texts
is cut into blocks, and each pair of blocks is compared in its own task, so that no task holds it
all and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.llm.components import connected_components
from vellum.llm.memory import release, releasing
from vellum.llm.text import Texts, distinct_pairs, groups, mix, shingles, span_hashes, words
from vellum.session import materialize

BANDS, MINIMA = 32, 5
BLOCK = 2_000
#: Signatures that agree in fewer places than this share belong to pairs below 0.8 (six sigma).
LOOKS_SIMILAR = 0.61

_SCALE = mix(np.arange(1, BANDS * MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFT = mix(np.arange(1001, BANDS * MINIMA + 1001, dtype=np.uint64))


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle fingerprints of all texts end to end, and each text's offset."""
    lowered = texts.lowered()
    found = words(lowered)
    hashes = span_hashes(lowered.data, found.starts, found.ends)
    values, owner = shingles(hashes, found.bounds, size)
    owner, values = distinct_pairs(owner, values)
    return values, np.searchsorted(owner, np.arange(len(texts) + 1))


def minima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over each (not empty) set, a row per set."""
    found = np.empty((len(offsets) - 1, len(_SCALE)), np.uint64)
    for k in range(len(_SCALE)) if len(offsets) > 1 else ():
        found[:, k] = np.minimum.reduceat(values * _SCALE[k] + _SHIFT[k], offsets[:-1])
    return found


def band_keys(signatures: np.ndarray) -> np.ndarray:
    keys = np.empty((len(signatures), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(signatures), band, np.uint64)
        for k in range(MINIMA):
            key = mix(key + signatures[:, band * MINIMA + k])
        keys[:, band] = key
    return keys


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in groups(batch.column(1)):
                values, offsets = shingle_sets(texts, size)
                count = np.diff(offsets)
                some = np.flatnonzero(count)
                prints = np.zeros((2, len(texts)), np.uint64)
                if len(some):
                    prints[0, some] = np.add.reduceat(values, offsets[some])
                    prints[1, some] = np.add.reduceat(mix(values), offsets[some])
                keys = band_keys(minima(values, np.append(offsets[some], len(values)))).view(np.int64)
                bands = pa.ListArray.from_arrays(pa.array(BANDS * np.searchsorted(some, np.arange(len(texts) + 1)), pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(count), *map(pa.array, prints.view(np.int64)), bands],
                    names=["key", "n_shingles", "print", "other", "bands"],
                )

    return run


def _forest(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Enough links to join all sets whose similarity graph is connected."""
    bounds = np.cumsum([0, *map(len, sets)])
    values = np.concatenate(sets)
    signatures = (minima(values, bounds) >> np.uint64(32)).astype(np.uint32)
    vocabulary, codes = np.unique(values, return_inverse=True)
    marked = np.zeros(len(vocabulary), bool)
    sizes, part = np.diff(bounds), np.arange(len(sets))
    for i in range(len(sets) - 1):
        rest = np.flatnonzero(part[i + 1 :] != part[i]) + i + 1
        rest = rest[100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])]
        alike = (signatures[rest] == signatures[i]).mean(axis=1)
        order = np.argsort(-alike, kind="stable")[: np.count_nonzero(alike >= LOOKS_SIMILAR)]
        own = codes[bounds[i] : bounds[i + 1]]
        marked[own] = True
        for j in rest[order].tolist():
            if part[i] == part[j]:
                continue
            shared = np.count_nonzero(marked[codes[bounds[j] : bounds[j + 1]]])
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                part[part == part[j]] = part[i]
                yield int(keys[i]), int(keys[j])
        marked[own] = False


def _confirm(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        cluster = table.column("cluster").to_numpy()
        sets: list[np.ndarray] = []
        for chunk in table.column("text").chunks:
            for texts in groups(chunk):
                values, offsets = shingle_sets(texts, size)
                sets += [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        links = []
        order = np.lexsort((keys, cluster))
        order = order[[len(sets[i]) > 0 for i in order]]
        cuts = np.flatnonzero(np.r_[True, cluster[order][1:] != cluster[order][:-1], True]) if len(order) else []
        for a, b in zip(cuts[:-1], cuts[1:]):
            links += _forest(keys[order[a:b]], [sets[i] for i in order[a:b]], percent)
        del sets, table
        release()
        return pa.table({"u": pa.array([u for u, _ in links], pa.int64()), "v": pa.array([v for _, v in links], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """The near-duplicate group of every row: `key`, `n_shingles`, `component_id` and `kept`.

    Two documents are linked if their sets of `size`-word shingles have a Jaccard similarity of
    at least `percent` (80 or more). `component_id` is the smallest key that links reach, and
    `kept` marks the row with that key. Letters A to Z count as lower case. A text with fewer
    words is one shingle; a NULL or empty text has none and is linked with nothing.

    Keys are integers. Rows that share a key count as one document. A row with a NULL key has a
    NULL component and is kept. Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("bands are made for a similarity of 80 percent or more")
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sketch = "key long, n_shingles long, print long, other long, bands array<long>"
    sketches = materialize(docs.mapInArrow(releasing(_sketch(size)), sketch), "sketches")
    same = ["n_shingles", "print", "other"]
    classes = sketches.where("n_shingles > 0 AND key IS NOT NULL").groupBy(*same).agg(F.min(F.struct("key", "bands")).alias("first"))
    classes = classes.select(*same, F.col("first.key").alias("class"), F.col("first.bands").alias("bands"))

    members = classes.select("class", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("class").alias("hub"), F.max("class").alias("last")).where("hub < last")
    candidates = connected_components(members.join(shared.select("band", "hub"), "band").select(F.col("class").alias("u"), F.col("hub").alias("v")))

    spread = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.hash("key"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    bins = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = candidates.groupBy("component").agg(F.count("*").alias("size")).withColumn("blocks", spread)
    placed = (
        candidates.join(sizes, "component")
        .select(F.col("node").alias("key"), F.col("component").alias("cluster"), "blocks")
        .select("key", "cluster", "blocks", own.alias("own"), other.alias("other"))
        .select(
            "key",
            "cluster",
            F.when(F.col("blocks") == 1, F.struct(F.lit(-1).cast("long").alias("cluster"), F.pmod(F.hash("cluster"), F.lit(bins)).alias("a"), F.lit(0).alias("b")))
            .otherwise(F.struct("cluster", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")))
            .alias("task"),
        )
    )
    links = docs.join(placed.hint("shuffle_hash"), "key").groupBy("task").applyInArrow(_confirm(size, percent), "u long, v long")
    found = connected_components(materialize(links, "links"))

    labels = sketches.select("key", *same).join(classes.select(*same, "class"), same, "left")
    labels = labels.join(found.withColumnRenamed("node", "class"), "class", "left")
    component = F.coalesce("component", "class", "key")
    return labels.select(
        F.col("key").alias(key),
        "n_shingles",
        F.when(F.col("key").isNotNull(), component).alias("component_id"),
        (F.col("key").isNull() | (F.col("key") == component)).alias("kept"),
    )
