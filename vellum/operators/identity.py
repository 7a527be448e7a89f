"""Customer identity clusters: connected components of shared email or phone.

Customers and contact keys form a bipartite graph; every customer starts labelled with
its own id and each round moves the smallest label one hop (customer -> key -> customer)
with two partially combined ``min`` aggregates, then lets every node take its label's
label (pointer jumping), which halves distances along long chains, so the number of rounds
grows with the logarithm of a cluster's diameter.  Rounds repeat until no label changes.
Each round's labels are checkpointed to the shared checkpoint folder, which cuts the
lineage and lets a lost executor be recovered from the last round instead of the start.
A key shared by a huge number of customers is reduced map-side to one label per task, and
the join back is split by adaptive skew handling, so no group is ever collected.
Both sides of every join are shuffled: a broadcast would pass all labels through the
driver in each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.operators.reports import email_key
from vellum.session import checkpoint_root

MIN_PHONE_DIGITS = 7


def phone_key(phone) -> F.Column:
    """The phone's ASCII digits, when there are at least seven of them."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def contact_edges(customers: DataFrame) -> DataFrame:
    """(customer_id, key) pairs for non-empty email keys and usable phone keys."""
    keyed = customers.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.concat(F.lit("e:"), email_key(F.col("email"))).alias("email"),
        F.concat(F.lit("p:"), phone_key(F.col("phone"))).alias("phone"),
    )
    return keyed.select("customer_id", F.explode(F.array("email", "phone")).alias("key")).filter(
        F.col("key").isNotNull()
    ).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``node`` and ``key`` (nodes sharing a
    key are linked).  Raises if labels still change after ``max_rounds`` rounds rather
    than return a partial answer.
    """
    checkpoint_root(nodes.sparkSession)
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint(eager=True)
    for _ in range(max_rounds):
        key_labels = edges.join(labels.hint("merge"), on="node").groupBy("key").agg(F.min("label").alias("key_label"))
        reached = edges.join(key_labels.hint("merge"), on="key").groupBy("node").agg(F.min("key_label").alias("reached"))
        hopped = labels.join(reached.hint("merge"), on="node", how="left").select(
            "node",
            F.least(F.col("label"), F.coalesce(F.col("reached"), F.col("label"))).alias("label"),
            F.col("label").alias("__before"),
        )
        parents = hopped.select(F.col("node").alias("label"), F.col("label").alias("__grand"))
        updated = hopped.join(parents.hint("merge"), on="label", how="left").select(
            "node",
            F.least(F.col("label"), F.coalesce(F.col("__grand"), F.col("label"))).alias("label"),
            F.col("__before"),
        ).select("node", "label", (F.col("label") < F.col("__before")).alias("__moved")).checkpoint(eager=True)
        moved = updated.filter(F.col("__moved")).limit(1).count()
        labels = updated.drop("__moved")
        if moved == 0:
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Per customer: the cluster id (smallest member id) and the cluster size."""
    nodes = customers.filter(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("node"))
    edges = contact_edges(customers).select(F.col("customer_id").alias("node"), "key")
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.hint("merge"), on="label").select(
        F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )
