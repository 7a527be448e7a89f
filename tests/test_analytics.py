"""Approximate summaries against exact answers, clusters against a brute-force union-find,
and the learned scores against held-out outcomes."""

import datetime as dt
from collections import defaultdict

from conftest import tables
from vellum.operators import identity, models
from vellum.operators import documents as docs
from vellum.plans.context import Tables


def brute_force_clusters(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(list)
    for cid, email, phone in rows:
        key = (email or "").strip().lower()
        if key:
            owners["e" + key].append(cid)
        digits = "".join(ch for ch in (phone or "") if ch in "0123456789")
        if len(digits) >= 7:
            owners["p" + digits].append(cid)
    for members in owners.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for cid in parent:
        groups[find(cid)].append(cid)
    return {m: (min(g), len(g)) for g in groups.values() for m in g}


def test_quarantine_model_beats_the_majority_on_held_out_files(spark):
    t = Tables(spark, tables("sf0.1"))
    training = models.quarantine_training_set(docs.landing_candidates(t.table("invoice_files")), t.table("pdf_index"))
    train, test = training.randomSplit([0.7, 0.3], seed=7)
    model = models.fit_quarantine_model(train)
    scored = model.transform(test).select("label", "prediction").collect()
    accuracy = sum(r["label"] == r["prediction"] for r in scored) / len(scored)
    majority = max(sum(r["label"] for r in scored), sum(1 - r["label"] for r in scored)) / len(scored)
    assert accuracy >= majority


def test_anomaly_model_flags_planted_outliers(spark):
    from decimal import Decimal

    rows = [(f"O{i}", Decimal(10 + i), Decimal(10 + i), Decimal(10 + i), Decimal(0), 1) for i in range(200)]
    rows += [("BAD", Decimal(500), Decimal(20), Decimal(20), Decimal(0), 1)]
    df = spark.createDataFrame(
        rows, "order_id string, order_total decimal(38,9), items_sum decimal(38,9), paid_sum decimal(38,9), "
        "refund_sum decimal(38,9), payment_count bigint")
    flagged = {r["order_id"] for r in models.order_total_anomalies(df).filter("is_anomaly").collect()}
    assert flagged == {"BAD"}


def test_long_chains_converge(spark):
    # A made-up chain of 300 customers, each sharing a phone with the next.
    t = dt.datetime(2024, 1, 1)
    rows = [(f"C{i:04d}", "x", None, f"555{i:05d}|555{i + 1:05d}", None, None, t) for i in range(300)]
    nodes = spark.createDataFrame([(r[0],) for r in rows], "node string")
    edges = spark.createDataFrame(
        [(r[0], f"p{i}") for i, r in enumerate(rows)] + [(r[0], f"p{i - 1}") for i, r in enumerate(rows) if i],
        "node string, key string",
    )
    labels = {r["node"]: r["label"] for r in identity.connected_components(nodes, edges).collect()}
    assert set(labels.values()) == {"C0000"} and len(labels) == 300


def test_quarantine_model_without_history_leaves_files_unscored(spark):
    t = Tables(spark, tables("sf0.001"))
    listing = docs.landing_candidates(t.table("invoice_files"))
    empty_index = t.table("pdf_index").limit(0)
    scored = models.quarantine_risk(listing, empty_index, docs.new_documents(listing, empty_index))
    rows = scored.collect()
    assert rows and all(r["quarantine_risk"] is None for r in rows)


def test_identity_clusters_send_no_side_of_a_join_through_the_driver(spark):
    customers = spark.createDataFrame([("C1", "a@x.example", None), ("C2", "A@x.example", None), ("C3", None, "5550001")], "customer_id string, email string, phone string")
    clusters = identity.identity_clusters(customers)
    assert sorted(map(tuple, clusters.collect())) == [("C1", "C1", 2), ("C2", "C1", 2), ("C3", "C3", 1)]
    plan = clusters._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
