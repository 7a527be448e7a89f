"""Payments against order totals, on made-up orders."""

import datetime as dt
import itertools
import random
from decimal import Decimal as D

from vellum.operators.history import order_versions
from vellum.operators.payments import at_order_version, settling_orders
from vellum.schemas import ENTITIES, raw_table_schema

PAID = "payment_id string, order_id string, amount decimal(38,9), _curated_at timestamp"


def day(n):
    return dt.date(2024, 1, n)


def test_a_payment_meets_the_version_of_its_day(spark):
    lines = [("O1", "C1", None, "new", total, None, day(n)) for n, total in ((7, "10"), (14, "10"), (21, "30"))] + [("O2", "C1", None, "new", "x", None, day(7))]
    versions = order_versions(spark.createDataFrame(lines, raw_table_schema(ENTITIES["orders"])))
    paid = [("early", "O1", "10", 1), ("first", "O1", "10", 7), ("same", "O1", "12", 20), ("last", "O1", "29.000000001", 21), ("none", "O2", "1", 9), ("lost", "O9", "1", 9), ("null", None, "1", 9)]
    payments = spark.createDataFrame([(i, o, D(a), dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)) for i, o, a, n in paid], PAID)
    rows = {r["payment_id"]: (r["valid_from"], r["total_then"], r["total_now"], r["matched_then"], r["matches_now"]) for r in at_order_version(payments, versions).collect()}
    assert rows == {
        "early": (None, None, D(30), None, False), "first": (day(7), D(10), D(30), True, False), "same": (day(7), D(10), D(30), False, False),
        "last": (day(21), D(30), D(30), True, True), "none": (day(7), None, None, None, None),
    }


def test_settled_orders_equal_trying_every_set(spark):
    rng = random.Random(8)
    orders, payments = [("none", D(5)), ("null", None)], [("p", "null", D(1), None), ("q", "none", None, None)]
    for i in range(150):
        total = rng.choice([0, 3, 10, 20, 55])
        orders.append((f"O{i}", D(total) + rng.choice([D(0), D("0.000000001"), D("-0.5")])))
        for k in range(rng.randrange(1, 8)):
            payments.append((f"P{i}-{k}", f"O{i}", rng.choice([D(-4), D(0), D("1.5"), D(3), D("7.000000001"), D(7), D(25), D(25)]), None))
    orders.append(("many", D(1002)))
    payments += [(f"M{k}", "many", D("3.9"), None) for k in range(3000)]
    found = {r["order_id"]: r for r in settling_orders(spark.createDataFrame(orders, "order_id string, order_total decimal(38,9)"), spark.createDataFrame(payments, PAID)).collect()}
    amounts = {p: a for p, _, a, _ in payments}
    for name, total in orders[2:-1]:
        own = [p for p, o, _, _ in payments if o == name]
        sets = (s for n in range(1, len(own) + 1) for s in itertools.combinations(own, n))
        row = found.pop(name)
        assert row["payment_count"] == len(own)
        assert row["settled"] == any(abs(sum(amounts[p] for p in s) - total) <= 1 for s in sets), name
        if row["settled"]:
            assert row["payment_ids"] == sorted(set(row["payment_ids"])) and abs(sum(amounts[p] for p in row["payment_ids"]) - total) <= 1
        else:
            assert row["payment_ids"] is None
    assert found.pop("many")["settled"] and not found
