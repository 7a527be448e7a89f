"""Connected components of a graph given as a table of edges, by alternating stars.

Each round applies two steps to every node at once. The large star links a node's larger
neighbours to its smallest neighbour; the small star does so with the smaller neighbours. The
number of edges never grows, and after few rounds every component is a star around its smallest
node. A node with very many edges is no burden: its minimum is combined per task, and adaptive
execution splits the join that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.session import materialize

ROUNDS = 100


def _linked(edges: DataFrame, keep) -> DataFrame:
    """Link the neighbours `v` of each node `u` that `keep` selects to the smallest of them all."""
    least = edges.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    return edges.join(least, "u").where(keep).select(F.col("v").alias("u"), F.col("least").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node: columns `node` and `component`, its smallest node.

    `edges` has two integer columns `u` and `v`; order, repetition and loops do not matter. Nodes
    with no edge to another node do not appear. Every round is stored in the checkpoint folder.
    """
    edges = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    for _ in range(ROUNDS):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _linked(both, F.col("v") > F.col("u")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = (
            large.join(least, "u")
            .select(F.explode(F.array(F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u <> v")
            .distinct()
        )
        edges = materialize(small, "components")
        now = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == before:
            nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            return nodes.union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now
    raise RuntimeError(f"components did not settle within {ROUNDS} rounds")
