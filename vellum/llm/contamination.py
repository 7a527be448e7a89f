"""Find benchmark items inside documents by size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity, so the search asks how much of
the item the document contains. Items are partitioned by their number of shingles. The sketch of an
item is its smallest hash values, and the partition's size says how many are needed: if at least
the wanted share of an item's n shingles is in a document, at most the rest can be missing, so one
of the (rest + 1) smallest must be there. Documents that hold a sketched value are verified by
counting the item's shingles that they contain, so no item is missed and none is reported wrongly.

Items are sent to all executors in blocks of bounded size, and every block is searched in all
documents. Documents are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.llm.memory import releasing
from vellum.llm.near import shingle_sets
from vellum.llm.text import groups, mix

#: Shingles of the items that are sent to the executors at once (16 bytes each).
BLOCK_SHINGLES = 2_000_000


def sketch_size(count: int, percent: int) -> int:
    """Smallest hash values needed for an item whose partition has up to `count` shingles."""
    return count - -(-percent * count // 100) + 1


def size_partition(count: np.ndarray) -> np.ndarray:
    """Largest number of shingles in an item's partition; partitions grow by a quarter."""
    bounds = [1]
    while bounds[-1] < count.max(initial=1):
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 5 // 4))
    return np.array(bounds)[np.searchsorted(bounds, count)]


class Items:
    """A block of items, ready to be searched for."""

    def __init__(self, keys: list[int], sets: list[np.ndarray], percent: int):
        self.keys, self.sets, self.percent = np.array(keys, np.int64), sets, percent
        limits = size_partition(np.array([len(s) for s in sets], np.int64))
        sketches = [s[np.argsort(mix(s))[: sketch_size(int(limit), percent)]] for s, limit in zip(sets, limits)]
        values, owner = np.concatenate([np.zeros(0, np.uint64), *sketches]), np.repeat(np.arange(len(sets)), [len(s) for s in sketches])
        order = np.argsort(values, kind="stable")
        self.values, self.owner = values[order], owner[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(values & np.uint64((1 << 22) - 1)).astype(np.int64)] = True

    def search(self, values: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int]]:
        """(text, item, shared shingles) for sorted sets end to end."""
        hits = np.flatnonzero(self.maybe[(values & np.uint64((1 << 22) - 1)).astype(np.int64)])
        first = np.searchsorted(self.values, values[hits])
        count = np.searchsorted(self.values, values[hits], side="right") - first
        text = np.repeat(np.searchsorted(offsets, hits, side="right") - 1, count)
        item = self.owner[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        found = []
        for pair in np.unique(text * len(self.sets) + item).tolist():
            text, item = divmod(pair, len(self.sets))
            own, wanted = values[offsets[text] : offsets[text + 1]], self.sets[item]
            shared = int((own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted).sum())
            if 100 * shared >= self.percent * len(wanted):
                found.append((text, item, shared))
        return found


def _blocks(items: DataFrame, key: str, text: str, size: int, percent: int, limit: int) -> Iterator[Items]:
    """Items in blocks of at most `limit` shingles (a longer item is alone in its block)."""
    keys, sets, held = [], [], 0
    for row in items.select(F.col(key).cast("long"), text).where(F.col(key).isNotNull()).toLocalIterator():
        values, _ = shingle_sets(next(groups(pa.array([row[1]], pa.string()))), size)
        if not len(values):
            continue
        if keys and held + len(values) > limit:
            yield Items(keys, sets, percent)
            keys, sets, held = [], [], 0
        keys.append(row[0])
        sets.append(values)
        held += len(values)
    if keys:
        yield Items(keys, sets, percent)


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    size: int = 5,
    percent: int = 80,
    block: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Which items each document contains: the document's key, `item_id`, `n_shared`, `n_item`
    and `containment`.

    An item is contained if at least `percent` of its distinct `size`-word shingles are in the
    whole document; letters A to Z count as lower case. An item with fewer words is one shingle,
    which matches only a document of just these words. Items without words or key match nothing,
    and so do documents without words. Rows may repeat; other columns are ignored.
    """
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType),
        T.StructField("item_id", T.LongType()),
        T.StructField("n_shared", T.LongType()),
        T.StructField("n_item", T.LongType()),
        T.StructField("containment", T.DoubleType()),
    ])
    spark = docs.sparkSession

    def search(found: Items) -> DataFrame:
        sent = spark.sparkContext.broadcast(found)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = sent.value
            for batch in batches:
                for texts in groups(batch.column(1)):
                    hits = wanted.search(*shingle_sets(texts, size))
                    if hits:
                        text_at, item, shared = map(np.array, zip(*hits))
                        total = np.array([len(wanted.sets[i]) for i in item])
                        columns = [batch.column(0).take(pa.array(text_at + texts.first)), pa.array(wanted.keys[item]), pa.array(shared), pa.array(total), pa.array(shared / total)]
                        yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return docs.select(key, text).mapInArrow(releasing(run), schema)

    return reduce(DataFrame.union, map(search, _blocks(items, item_key, item_text, size, percent, block)), spark.createDataFrame([], schema))


def without_items(docs: DataFrame, items: DataFrame, *, text: str = "text", item_key: str = "item_id", item_text: str = "text", size: int = 5, percent: int = 80, block: int = BLOCK_SHINGLES) -> DataFrame:
    """The rows whose text contains no item (see `contained_items`), with all their columns."""
    place = docs.columns.index(text)

    def clean(docs: DataFrame, found: Items) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(found)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for texts in groups(batch.column(place)):
                    for hit, _, _ in sent.value.search(*shingle_sets(texts, size)):
                        keep[texts.first + hit] = False
                yield batch.filter(pa.array(keep))

        return docs.mapInArrow(releasing(run), docs.schema)

    return reduce(clean, _blocks(items, item_key, item_text, size, percent, block), docs)
