"""The trie of all conversations: which ones begin alike, and how much text that would save.

A node stands for a sequence of turns with which at least one conversation begins. It is known by a
fingerprint of that sequence: each turn, with its place, gives two numbers, and the sums over all
turns identify the sequence. Sums are built in blocks, so a conversation of any length is spread.

Totals of subtrees come from time-forward processing. The nodes are sorted by depth, the deepest
first. Every node adds what its children have sent, and sends its own totals to its parent through a
priority queue, from which the parent takes them when its turn comes. This runs in shards: subtrees
with at most `SHARD` conversations at their root. What the shards' roots send goes to the few nodes
above them, which are processed in the same way.

Most nodes belong to one conversation only. They form its end, a chain that saves nothing and has one
leaf, so they need no messages. How many of them hang on a node follows from its own counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.message_queue import FIELDS, MESSAGE, MessageQueue
from vellum.llm.ordering import numbered
from vellum.session import materialize

#: Subtrees with more conversations are divided into shards. The bound grows with the input, so that
#: at most `TOP` nodes have more.
SHARD, TOP = 1_000, 1_000_000
#: Turns whose fingerprints are added up in one group.
BLOCK = 1_000
#: Conversation ids that are joined to one text before they are hashed.
LISTED = 10_000


def _node(depth: Column, first: Column, second: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", depth, first, second)))


def _prefixes(turns: DataFrame) -> DataFrame:
    """For each turn the node that it leads to: `conv_id`, `depth`, `node`, `parent`, `chars`."""
    exact = "decimal(38,0)"
    depth = F.col("rank") + 1
    terms = turns.select(
        "conv_id", depth.alias("depth"), F.floor(F.col("rank") / BLOCK).alias("block"), "chars",
        F.xxhash64(depth, "digest").cast("decimal(20,0)").alias("a"), F.xxhash64("digest", depth).cast("decimal(20,0)").alias("b"),
    )
    blocks = terms.groupBy("conv_id", "block").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", F.sum("a").over(earlier).alias("a0"), F.sum("b").over(earlier).alias("b0")).where("block > 0")
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    terms = terms.withColumn("a1", F.sum("a").over(within)).withColumn("b1", F.sum("b").over(within))
    sums = [(F.coalesce(f"{x}0", F.lit(0)) + F.col(f"{x}1")).cast(exact).alias(x + "2") for x in "ab"]
    terms = terms.join(blocks, ["conv_id", "block"], "left").select("conv_id", "depth", "chars", "a", "b", *sums)
    before = [(F.col(f"{x}2") - F.col(x)).cast(exact) for x in "ab"]
    return terms.select("conv_id", "depth", _node(F.col("depth"), F.col("a2"), F.col("b2")).alias("node"), _node(F.col("depth") - 1, *before).alias("parent"), "chars")


def _hashed_lists(ends: DataFrame) -> DataFrame:
    """For each node the number of conversations that end there and SHA-256 of their ids, ascending.

    Ids are joined in pieces of bounded size. One task hashes a node's pieces one after another.
    """
    rows = numbered(ends.select("node", "conv_id"), "node", ["conv_id"])
    pieces = rows.groupBy("node", F.floor(F.col("rank") / LISTED).alias("piece")).agg(
        F.count(F.lit(1)).alias("n_ends"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, count, digest = None, 0, None
        for batch in batches:
            done = []
            for own, number, ids in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                if own != node:
                    if node is not None:
                        done.append((node, count, digest.hexdigest()))
                    node, count, digest = own, 0, hashlib.sha256()
                digest.update(("," if count else "").encode() + ids.encode())
                count += number
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["node", "n_ends", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (node, count, digest.hexdigest())], names=["node", "n_ends", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(run, "node binary, n_ends long, ends_sha256 string")


def _keys(depth: np.ndarray, node: pa.Array) -> np.ndarray:
    """Sort keys: deeper nodes first, then by fingerprint."""
    key = np.empty((len(depth), 24), np.uint8)
    key[:, :8] = ((1 << 62) - depth).astype(">u8").view(np.uint8).reshape(-1, 8)
    key[:, 8:] = np.frombuffer(b"".join(node.fill_null(bytes(16)).to_pylist()), np.uint8).reshape(-1, 16)
    return key.reshape(-1).view("S24")


def _rows(keys: np.ndarray, values: np.ndarray, sent: bool) -> pa.RecordBatch:
    parts = np.frombuffer(keys.tobytes(), np.uint8).reshape(-1, 24)
    node = pa.Array.from_buffers(pa.binary(16), len(keys), [None, pa.py_buffer(np.ascontiguousarray(parts[:, 8:]).tobytes())]).cast(pa.binary())
    return pa.RecordBatch.from_arrays([node, *[pa.array(column) for column in values.T], pa.array(np.full(len(keys), sent))], names=["node", *FIELDS, "sent"])


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of all nodes of sorted shards, and what is sent to nodes outside (`sent`).

    Columns: depth, node, parent, n_convs, n_ends, chars, then what came from other shards.
    """
    queue = MessageQueue()
    for batch in batches:
        depth, convs, ends, chars = (batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 3, 4, 5))
        given = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(6, 10)], axis=1)
        keys, parents = _keys(depth, batch.column(1)), _keys(depth - 1, batch.column(2))
        edges = np.flatnonzero(np.r_[True, depth[1:] != depth[:-1], True])
        for a, b in zip(edges[:-1], edges[1:]):
            came, total = queue.pop(keys[b - 1]), given[a:b]
            place = np.minimum(np.searchsorted(keys[a:b], came["key"]), b - a - 1)
            own = keys[a:b][place] == came["key"]
            total[place[own]] += came["values"][own]
            if not own.all():
                yield _rows(came["key"][~own], came["values"][~own], True)
            alone = convs[a:b] - ends[a:b] - total[:, 1]
            total[:, 0] += alone
            total[:, 2] += alone
            total[:, 2] = np.maximum(total[:, 2], 1)
            total[:, 3] += (convs[a:b] - 1) * chars[a:b]
            yield _rows(keys[a:b], total, False)
            if depth[a]:
                message = np.empty(b - a, MESSAGE)
                message["key"], message["values"] = parents[a:b], total
                message["values"][:, 0], message["values"][:, 1] = 1, convs[a:b]
                queue.push(message)
    rest = queue.pop()
    if len(rest):
        yield _rows(rest["key"], rest["values"], True)


TOTALS = "node binary, " + ", ".join(f"{name} long" for name in FIELDS) + ", sent boolean"


def _totals(nodes: DataFrame, prefixes: DataFrame, shard: int) -> DataFrame:
    """`n_children`, `n_leaves` and `saved` of every node with more than one conversation."""
    shared = nodes.where("n_convs > 1").select("depth", "node", "parent", "n_convs", "n_ends", "chars", "conv_id")
    top = shared.where(F.col("n_convs") > shard)
    # Each conversation's first node below the top leads its shard. The top has a bounded number of nodes.
    leads = prefixes.join(F.broadcast(top.select("node")), "node", "left_anti").groupBy("conv_id").agg(F.min_by("node", "depth").alias("lead"))
    order = [F.desc("depth"), F.asc("node")]
    nothing = [F.lit(0).cast("long").alias(name) for name in FIELDS]
    columns = ["depth", "node", "parent", "n_convs", "n_ends", "chars"]
    below = shared.where(F.col("n_convs") <= shard).join(leads, "conv_id").select("lead", *columns, *nothing)
    below = below.repartition("lead").sortWithinPartitions(*order).drop("lead").mapInArrow(_forward, TOTALS)
    below = materialize(below, "shard-totals")
    sent = below.where("sent").groupBy("node").agg(*[F.sum(name).alias(name) for name in FIELDS])
    above = top.join(sent, "node", "left").select(*columns, *[F.coalesce(name, F.lit(0)).alias(name) for name in FIELDS])
    above = above.repartition(1).sortWithinPartitions(*order).mapInArrow(_forward, TOTALS)
    return below.where("not sent").unionByName(above.where("not sent")).select(
        "node", F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_chars")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, shard: int = SHARD) -> DataFrame:
    """A row for each distinct sequence of turns with which a conversation begins.

    `turns` has `conv_id` (a number), `turn`, `role` and `text`. Turns stand in order of `turn`, NULL
    first; equal ones in order of role and then of a digest of both texts. A NULL role or text is
    empty. `conversations` may list more ids in `conv_id`, so that conversations without turns count;
    a NULL id is not a conversation. Other columns are ignored, and repeated rows are turns of their own.

    Returns for each node: `conv_id`, the smallest conversation that begins so; `depth`, its number of
    turns; `parent_conv_id`, the same of the sequence without the last turn (NULL for the empty one,
    the root); `n_convs`; `n_children`; `n_leaves`, the nodes without children at or below it;
    `saved_chars`, what storing each shared turn once saves at and below it, in code points; and
    `ends_sha256`, SHA-256 of the ids of conversations that end there, ascending and joined by commas.
    `conv_id` and `depth` together identify a node. Without conversations there are no nodes.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256))
    turns = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), "turn", role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    turns = numbered(materialize(turns, "turn-digests"), "conv_id", ["turn", "role", "digest"])
    prefixes = _prefixes(turns)
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")))
    nowhere, zero = F.lit(None).cast("binary"), F.lit(0).cast("long")
    root = _node(F.lit(0), F.lit(0), F.lit(0))
    starts = ids.distinct().select("conv_id", zero.alias("depth"), root.alias("node"), nowhere.alias("parent"), zero.alias("chars"))
    prefixes = materialize(prefixes.unionByName(starts), "prefixes")

    ends = _hashed_lists(prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))
    nodes = prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.first(name).alias(name) for name in ("depth", "parent", "chars")]
    )
    nodes = nodes.join(ends, "node", "left").withColumn("n_ends", F.coalesce("n_ends", F.lit(0)))
    nodes = materialize(nodes, "trie-nodes")
    totals = _totals(nodes, prefixes, max(shard, prefixes.count() // TOP))
    parents = nodes.where("n_convs > 1").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth",
        F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", F.col("n_convs") - F.col("n_ends")).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_chars", F.lit(0)).alias("saved_chars"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
