"""A manifest of a dataset as a hash tree, with a proof for every row.

Every row is a leaf. The leaves of a group stand in order, and each run of neighbouring nodes is
hashed to a node of the next level until one is left: the group's root. The roots of all groups form
the leaves of a second tree of the same kind, whose root stands for the whole dataset.

A node is labelled with the interval of leaf ranks that it covers, so a node's ancestors are those
whose intervals contain its own. A level's intervals all have one width, which gives the join of a
level with the next one an equal bucket on both sides. The siblings of a node are what its parent's
interval holds beside its own. A row's proof is the list of its ancestors' siblings; with it, anyone
can compute the dataset's root from the row alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.llm.ordering import numbered
from vellum.session import materialize

FANOUT = 8
STEPS = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as text behind its length in bytes, `-` for NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _siblings(node: Column, run: Column) -> Column:
    """What the run's interval holds before and after the node's, as joined digests."""
    before = F.filter(run, lambda other: other["hi"] <= node["lo"])
    after = F.filter(run, lambda other: other["lo"] >= node["hi"])
    return F.struct(*[F.array_join(F.transform(part, lambda x: x["digest"]), "").alias(name) for part, name in ((before, "before"), (after, "after"))])


def folded(digest: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_text(steps: Column) -> Column:
    """All digests of a proof, from the leaf's siblings to those below the root."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")


def _runs(leaves: DataFrame) -> list[DataFrame]:
    """For each level, a row for every run of its nodes: the parent's interval, digest and the run itself.

    `leaves` has `group`, `rank`, `size` (leaves in the group) and `digest`.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes = leaves.select("group", "size", F.col("rank").alias("lo"), (F.col("rank") + 1).alias("hi"), "digest")
    levels, width = [], 1
    while width < largest:
        width *= FANOUT
        found = nodes.where(F.col("size") > width // FANOUT).groupBy("group", F.floor(F.col("lo") / F.lit(width)).alias("bucket"))
        run = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest")))
        found = found.agg(F.first("size").alias("size"), run.alias("run"))
        digests = F.array_join(F.transform("run", lambda node: node["digest"]), "")
        levels.append(
            materialize(found.select(
                "group", "bucket", "size", F.col("run")[0]["lo"].alias("lo"), F.element_at("run", -1)["hi"].alias("hi"), F.sha2(digests, 256).alias("digest"), "run"
            ), "tree-level")
        )
        nodes = levels[-1]
    return levels


def _proved(leaves: DataFrame) -> DataFrame:
    """The leaves with `root`, their group's root, and `steps`, the proof up to it."""
    levels = _runs(leaves)
    above = None
    for number in range(len(levels) - 1, -1, -1):
        here = levels[number].withColumn("top", F.col("size") <= FANOUT ** (number + 1))
        if above is None:
            above = here.select("group", "bucket", "lo", "hi", "run", F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps"))
            continue
        parent = above.select(
            F.col("group").alias("p_group"), F.col("bucket").alias("p_bucket"), F.col("lo").alias("p_lo"), F.col("hi").alias("p_hi"),
            F.col("run").alias("p_run"), F.col("root").alias("p_root"), F.col("steps").alias("p_steps"),
        )
        inside = (
            F.col("group").eqNullSafe(F.col("p_group")) & (F.floor(F.col("bucket") / FANOUT) == F.col("p_bucket"))
            & (F.col("p_lo") <= F.col("lo")) & (F.col("hi") <= F.col("p_hi"))
        )
        node = F.struct("lo", "hi")
        steps = F.when(F.col("top"), F.array().cast(STEPS)).otherwise(F.concat(F.array(_siblings(node, F.col("p_run"))), "p_steps"))
        root = F.when(F.col("top"), F.col("digest")).otherwise(F.col("p_root"))
        above = here.join(parent, inside, "left").select("group", "bucket", "lo", "hi", "run", root.alias("root"), steps.alias("steps"))
    if above is None:
        return leaves.withColumn("root", F.col("digest")).withColumn("steps", F.array().cast(STEPS))
    above = above.select(F.col("group").alias("p_group"), "bucket", "lo", "hi", "run", "root", "steps")
    inside = (
        F.col("group").eqNullSafe(F.col("p_group")) & (F.floor(F.col("rank") / FANOUT) == F.col("bucket"))
        & (F.col("lo") <= F.col("rank")) & (F.col("rank") < F.col("hi"))
    )
    node = F.struct(F.col("rank").alias("lo"), (F.col("rank") + 1).alias("hi"))
    steps = F.when(F.col("run").isNull(), F.array().cast(STEPS)).otherwise(F.concat(F.array(_siblings(node, F.col("run"))), "steps"))
    return leaves.join(above, inside, "left").select(*leaves.columns, F.coalesce("root", "digest").alias("root"), steps.alias("steps"))


def prove_rows(
    docs: DataFrame, *, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), group: str = "lang", order: str = "doc_id",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """A row for each input row: the `keep` columns and its place in the dataset's hash tree.

    `leaf` is the digest of the row's `columns`, `group_root` that of its group and `root` that of
    the dataset. `steps` is the proof, from the leaf upwards: the digests that stand `before` and
    `after` the node at each level. `folded(leaf, steps)` gives the root.

    Leaves stand in order of `order`, groups in order of their names as bytes, NULL first in both.
    Rows with equal values there are ordered by their digests, so repeated rows are leaves of their
    own and the result does not depend on how the input is stored. Without rows there is no root.
    """
    rows = docs.select(F.col(group).alias("group"), F.col(order).alias("order"), row_digest([F.col(c) for c in columns]).alias("digest"), F.struct(*keep).alias("kept"))
    rows = numbered(materialize(rows, "leaves"), "group", ["order", "digest"])
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("size")).select(F.col("group").alias("of"), "size")
    rows = materialize(rows.join(sizes, F.col("group").eqNullSafe(F.col("of"))).drop("of", "order"), "ranked-leaves")
    rows = _proved(rows)

    roots = rows.where("rank = 0").select(F.lit(None).cast("string").alias("group"), F.col("group").alias("name"), F.col("root").alias("digest"))
    roots = materialize(roots, "group-roots")
    roots = _proved(numbered(roots, "group", ["name"]).withColumn("size", F.lit(roots.count())))
    roots = roots.select("name", F.col("root").alias("all"), F.col("steps").alias("more"))
    joined = rows.join(roots, F.col("group").eqNullSafe(F.col("name")))
    kept = [F.col("kept").getField(name).alias(name) for name in keep]
    return joined.select(*kept, F.col("digest").alias("leaf"), F.col("root").alias("group_root"), F.col("all").alias("root"), F.concat("steps", "more").alias("steps"))
