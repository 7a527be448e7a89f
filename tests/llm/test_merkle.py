"""Proofs of the dataset's hash tree equal those of a tree built in plain Python."""

import hashlib
import random

from pyspark.sql import functions as F

from vellum.llm import merkle


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root of the nodes, and for each node the siblings on its way up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, owners = [], []
        for a in range(0, len(nodes), 8):
            run = nodes[a : a + 8]
            for k in range(len(run)):
                for i in members[a + k]:
                    proofs[i] += run[:k] + run[k + 1 :]
            above.append(H(*run))
            owners.append(sum(members[a : a + 8], []))
        nodes, members = above, owners
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    found, roots = [], []
    for name in names:
        own = sorted(groups[name], key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        root, proofs = tree([leaf(row) for row in own])
        roots.append(root)
        found += [(row[0], leaf(row), root, len(roots) - 1, proof) for row, proof in zip(own, proofs)]
    root, above = tree(roots)
    return sorted(((i if i is not None else -1, own, group, root, H(*proof, *above[k])) for i, own, group, k, proof in found))


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def proved(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    proofs = merkle.prove_rows(docs)
    assert proofs.where(merkle.folded(F.col("leaf"), F.col("steps")) != F.col("root")).isEmpty()
    found = proofs.select(F.coalesce("doc_id", F.lit(-1)), "leaf", "group_root", "root", F.sha2(merkle.proof_text(F.col("steps")), 256))
    return sorted(map(tuple, found.collect()))


def test_proofs_equal_a_plain_tree(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", None]), "en", i % 7, "é" * (i % 5)) for i in range(530)]  # one group with most rows
    rows += [(1000 + i, "b", rng.choice(["de", None, "é", "z", "", "fr", "nl", "it", "sv"]), None, None) for i in range(60)]
    rows += [(7, "a", "alone", 1, "x"), rows[3], rows[3], (None, None, "en", None, "no id")]
    assert proved(spark, rows) == expected(rows)


def test_one_row_is_its_own_root(spark):
    ((_, own, group, root, proof),) = proved(spark, [(1, None, None, None, None)])
    assert own == group == root and proof == H("")


def test_no_rows_have_no_proofs(spark):
    assert proved(spark, []) == []


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    docs = spark.createDataFrame([(i, "a", "en", 1, f"text {i}") for i in range(20)], SCHEMA)
    changed = merkle.row_digest([F.col("doc_id"), F.lit("a"), F.lit("en"), F.lit(1), F.lit("other")])
    proofs = merkle.prove_rows(docs.withColumn("changed", changed), keep=("doc_id", "changed"))
    assert proofs.where(merkle.folded(F.col("changed"), F.col("steps")) == F.col("root")).isEmpty()
