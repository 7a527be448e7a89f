"""Near names, incidents, rules that fail together and totals by period, on made-up rows."""

import datetime as dt
import itertools
import random
from collections import Counter

from pyspark.sql import functions as F
from vellum.operators.incidents import failure_incidents
from vellum.operators.near_names import _with_deletions, near_names
from vellum.operators.rule_sets import rules_failing_together


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_comparing_all_pairs(spark):
    rng = random.Random(6)
    names = ["", "a", "ab", "é", "é𝒳", "ba", None, "invoice_O1_20240105.pdf"]
    for _ in range(120):
        name = list("invoice_O1_20240105.pdf" if rng.random() < 0.5 else "abc")
        for _ in range(rng.randrange(4)):
            i = rng.randrange(len(name) + 1)
            name[i : i + rng.randrange(2)] = rng.choice(["", "0", "é", "x"])
        names.append("".join(name))
    left, right = names[::2] + names[:2], names[1::2] + names[:4]
    found = near_names(spark.createDataFrame([(n,) for n in left], "l string"), spark.createDataFrame([(n,) for n in right], "r string"), "l", "r")
    want = {(a, b, edits(a, b)) for a in left for b in right if a is not None and b is not None and 1 <= edits(a, b) <= 2}
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_deletions_are_neither_broadcast_nor_made_in_one_task(spark):
    names = spark.range(200).selectExpr("concat('invoice_', id) AS l", "concat('invoice-', id) AS r")
    found = near_names(names.select("l"), names.select("r"), "l", "r")
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
    tasks = _with_deletions(names, "l").select(F.spark_partition_id()).distinct().count()
    assert tasks == 8 and found.filter("distance = 1").count() >= 200


def test_incidents_end_after_a_gap(spark):
    start = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    at = lambda minutes: start + dt.timedelta(minutes=minutes)
    rows = [("a", "FAILED", at(0)), ("a", "FAILED", at(0)), ("b", "FAILED", at(59)), ("c", "FAILED", at(118)), ("a", "VALID", at(90)),
            ("a", "FAILED", at(178)), ("d", "FAILED", at(400)), ("d", "INVALID", at(401))]
    found = failure_incidents(spark.createDataFrame(rows, "file_name string, status string, processed_at timestamp")).orderBy("started_at").collect()
    minutes = lambda t: round((t.astimezone(dt.timezone.utc) - start).total_seconds() / 60)
    assert [(minutes(r["started_at"]), minutes(r["ended_at"]), r["files"], r["open_files"]) for r in found] == [(0, 118, 3, 2), (178, 178, 1, 0), (400, 400, 1, 1)]


def test_rule_sets_equal_counting_them(spark):
    rng = random.Random(9)
    failures, failed = [], {}
    for i in range(60):
        for table, key in (("orders", f"O{i}"), ("payments", f"P{i}"), ("order_items", f"I{i}")):
            for rule in rng.sample(["a", "b"], rng.randrange(3)):
                failures += [(table, rule, key)] * 2
                if i % 10 or table == "orders":
                    failed.setdefault(f"O{i}", set()).add(f"{table}.{rule}")
    failures += [("customers", "a", "O1"), ("orders", "a", None), ("pdf_manifest", "b", "O2")]
    owner = lambda prefix, key: spark.createDataFrame([(f"{prefix}{i}", f"O{i}" if i % 10 else None) for i in range(60)], f"{key} string, order_id string")
    orders = spark.createDataFrame([(f"O{i}",) for i in range(60)], "order_id string")
    found = rules_failing_together(spark.createDataFrame(failures, "table_name string, rule_name string, record_id string"), orders, owner("I", "order_item_id"), owner("P", "payment_id"))
    counts = Counter(s for rules in failed.values() for n in range(1, 7) for s in itertools.combinations(sorted(rules), n))
    want = {(",".join(x for x in s if x != one), one): (n, n / counts[tuple(x for x in s if x != one)]) for s, n in counts.items() if len(s) > 1 for one in s}
    got = {(r["given_rules"], r["then_rule"]): (r["orders"], r["confidence"]) for r in found.collect()}
    assert got.keys() == want.keys() and all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9 for k in want)
