"""Newest-line selection, cleansing and upsert semantics on small made-up batches."""

import datetime as dt
import itertools
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vellum.operators.dedupe import latest_lines
from vellum.operators.history import late_arrivals, order_versions, stale_overwrites
from vellum.operators.merge import curated_view, merge_entity, upsert
from vellum.schemas import CUSTOMERS, ORDERS, raw_table_schema

D1, D2 = dt.date(2024, 1, 7), dt.date(2024, 1, 14)


def orders(spark, rows):
    return spark.createDataFrame(rows, raw_table_schema(ORDERS))


LINES = [
    ("O1", "C1", "01/02/2024", "pending", "10.00", "2024-01-02T10:00:00", D1),
    ("O1", "C1", "01/02/2024", "shipped", "10.00", "2024-01-03T10:00:00", D1),
    ("O1", "C1", "01/02/2024", "Shipped", "10.00", "2024-01-03T10:00:00", D1),
    ("O2", "C2", "1/3/2024", " paid ", "x", None, D1),
    ("O2", "C2", "1/3/2024", " paid ", "x", None, D1),
    ("O3", " C3", "2024-01-04", "new", "1,000.00", "2024-01-04 10:00:00", D1),
]


def test_winner_does_not_depend_on_input_order(spark):
    winners = set()
    for perm in itertools.permutations(LINES[:3]):
        row = latest_lines(orders(spark, list(perm)).repartition(3), ORDERS).first()
        winners.add(tuple(row))
    assert len(winners) == 1
    # Same batch: the later source timestamp wins, then the greater raw text ('s' > 'S').
    assert winners.pop()[3] == "shipped"


def test_newer_batch_wins_even_with_older_timestamp(spark):
    lines = [
        ("O1", "C1", "01/02/2024", "shipped", "10", "2024-01-05T00:00:00", D1),
        ("O1", "C1", "01/02/2024", "pending", "10", "2024-01-01T00:00:00", D2),
    ]
    row = curated_view(ORDERS, orders(spark, lines)).first()
    assert row["order_status"] == "PENDING"
    assert row["_curated_at"] == dt.datetime(2024, 1, 14)


def test_cleansing_rules(spark):
    got = {r["order_id"]: r for r in curated_view(ORDERS, orders(spark, LINES)).collect()}
    assert set(got) == {"O1", "O2", "O3"}
    assert got["O2"]["order_status"] == "PAID" and got["O2"]["order_total"] is None
    assert got["O2"]["order_date"] == dt.date(2024, 1, 3)
    assert got["O3"]["customer_id"] == " C3"  # keys and ids stay raw text
    assert got["O3"]["order_date"] is None and got["O3"]["order_total"] is None
    assert got["O3"]["source_updated_at"] is None
    assert got["O1"]["order_total"] == Decimal("10")


def test_null_key_fails_the_merge(spark):
    lines = LINES + [(None, "C9", "01/02/2024", "new", "1", None, D1)]
    with pytest.raises(Exception, match="NULL order_id"):
        merge_entity(ORDERS, None, orders(spark, lines)).collect()


def test_upsert_overwrites_with_nulls_and_keeps_untouched_keys(spark):
    target = curated_view(ORDERS, orders(spark, [LINES[0], ("O9", "C9", "01/01/2024", "old", "5", None, D1)]))
    source = curated_view(ORDERS, orders(spark, [("O1", None, None, None, None, None, D2)]))
    got = {r["order_id"]: r for r in upsert(target, source, "order_id").collect()}
    assert got["O1"]["customer_id"] is None and got["O1"]["order_status"] is None
    assert got["O9"]["order_status"] == "OLD" and got["O9"]["_curated_at"] == dt.datetime(2024, 1, 7)


def test_upsert_is_idempotent_and_keys_stay_unique(spark):
    target = curated_view(ORDERS, orders(spark, LINES[:3]))
    source = curated_view(ORDERS, orders(spark, LINES))
    once = upsert(target, source, "order_id")
    twice = upsert(once, source, "order_id")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == once.select("order_id").distinct().count()


def test_batches_in_order_equal_one_pass(spark):
    lines = LINES + [("O1", "C1", "01/02/2024", "closed", "12", "2024-01-09T00:00:00", D2)]
    first = merge_entity(ORDERS, None, orders(spark, [r for r in lines if r[-1] == D1]))
    second = merge_entity(ORDERS, first, orders(spark, [r for r in lines if r[-1] == D2]))
    one_pass = merge_entity(ORDERS, None, orders(spark, lines))
    assert sorted(second.collect()) == sorted(one_pass.collect())


def test_customers_email_and_country(spark):
    rows = [("C1", "Ann", " A@X.com\t", "555", "1/2/2024", " france\r\n", D1)]
    row = curated_view(CUSTOMERS, spark.createDataFrame(rows, raw_table_schema(CUSTOMERS))).first()
    assert row["email"] == "A@X.com" and row["country"] == "FRANCE"
    assert row["created_date"] == dt.date(2024, 1, 2)


def test_history_current_rows_equal_the_merge(spark):
    lines = LINES + [
        ("O1", "C1", "01/02/2024", "shipped", "10.00", "2024-01-03T10:00:00", D2),  # unchanged: no version
        ("O2", "C2", "1/3/2024", "refunded", "9", None, D2),
    ]
    raw = orders(spark, lines)
    versions = order_versions(raw)
    o1 = versions.filter("order_id = 'O1'").collect()
    assert len(o1) == 1 and o1[0]["valid_from"] == D1 and o1[0]["is_current"]
    o2 = sorted(versions.filter("order_id = 'O2'").collect(), key=lambda r: r["valid_from"])
    assert [r["valid_to"] for r in o2] == [D2, None]
    current = versions.filter("is_current").drop("valid_from", "valid_to", "is_current")
    merged = merge_entity(ORDERS, None, raw).drop("_curated_at")
    assert sorted(current.collect()) == sorted(merged.select(*current.columns).collect())


def test_stale_overwrites_and_late_arrivals(spark):
    lines = [
        ("O1", "C1", "01/02/2024", "shipped", "10", "2024-01-05T00:00:00", D1),
        ("O1", "C1", "01/02/2024", "pending", "10", "2024-01-01T00:00:00", D2),
        ("O2", "C1", "12/01/2023", "new", "10", "2023-12-01T00:00:00", D1),
    ]
    stale = stale_overwrites(orders(spark, lines)).collect()
    assert [(r["order_id"], r["winner_ingest_date"]) for r in stale] == [("O1", D2)]
    late = {r["order_id"]: r["lag_days"] for r in late_arrivals(orders(spark, lines)).collect()}
    assert late == {"O2": (D1 - dt.date(2023, 12, 1)).days}


def test_applying_new_batches_equals_one_pass_even_when_a_batch_arrives_late(spark):
    from vellum.operators.merge import apply_batches

    D3 = dt.date(2024, 1, 21)
    b1 = [("O1", "C1", "01/02/2024", "new", "10", None, D1), ("O2", "C2", "01/02/2024", "new", "5", None, D1)]
    b3 = [("O1", "C1", "01/02/2024", "shipped", "10", None, D3)]
    b2 = [("O1", "C1", "01/02/2024", "pending", "10", None, D2), ("O3", "C3", "01/03/2024", "new", "1", None, D2)]
    state = apply_batches(ORDERS, None, orders(spark, b1))
    state = apply_batches(ORDERS, state, orders(spark, b3))
    state = apply_batches(ORDERS, state, orders(spark, b2))  # older batch applied last
    one_pass = merge_entity(ORDERS, None, orders(spark, b1 + b2 + b3))
    assert sorted(state.collect()) == sorted(one_pass.collect())
    assert {r["order_id"]: r["order_status"] for r in state.collect()}["O1"] == "SHIPPED"
