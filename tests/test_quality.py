"""The ten checks on small made-up curated tables, including their boundary cases."""

import datetime as dt


from vellum.operators import quality
from vellum.schemas import ENTITIES

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def curated(spark, name, rows):
    return spark.createDataFrame(rows, ENTITIES[name].curated_ddl)


def dec(s):
    from decimal import Decimal

    return None if s is None else Decimal(s)


T = dt.datetime(2024, 1, 1)


def test_order_total_boundaries(spark):
    orders = curated(
        spark,
        "orders",
        [
            ("O1", "C1", None, None, dec("11"), None, T),  # gap exactly 1: passes
            ("O2", "C1", None, None, dec("11.000000001"), None, T),  # gap 1.000000001: fails
            ("O3", "C1", None, None, dec("10"), None, T),  # no items: items_sum 0, fails
            ("O4", "C1", None, None, None, None, T),  # NULL total: passes
        ],
    )
    items = curated(
        spark,
        "order_items",
        [
            ("I1", "O1", "P1", "x", 2, dec("5"), T),
            ("I2", "O2", "P1", "x", 2, dec("5"), T),
            ("I3", "O2", "P2", "x", None, dec("5"), T),  # counts nothing
        ],
    )
    rows = {r["record_id"]: r["reason"] for r in quality.order_total_mismatch(orders, items, "r1", AS_OF).collect()}
    assert rows == {
        "O2": "order_total=11.000000001 vs items_sum=10",
        "O3": "order_total=10 vs items_sum=0",
    }


def test_each_split_payment_is_judged_alone(spark):
    orders = curated(spark, "orders", [("O1", "C1", None, None, dec("100"), None, T)])
    payments = curated(
        spark,
        "payments",
        [("P1", "O1", None, "CARD", dec("50"), "PAID", T), ("P2", "O1", None, "CARD", dec("50"), "PAID", T),
         ("P3", "O9", None, "CARD", dec("1"), "PAID", T)],
    )
    rows = quality.amount_mismatch(payments, orders, "r1", AS_OF).collect()
    assert sorted(r["record_id"] for r in rows) == ["P1", "P2"]
    assert rows[0]["reason"] == "amount=50 vs order_total=100"


def test_null_customer_fails_fk_and_mandatory(spark):
    orders = curated(spark, "orders", [("O1", None, dt.date(2024, 1, 1), "NEW", dec("1"), None, T),
                                        ("O2", " C1", dt.date(2024, 1, 1), "NEW", dec("1"), None, T)])
    customers = curated(spark, "customers", [("C1", "Ann", None, None, None, None, T)])
    fk = {r["record_id"]: r["reason"] for r in quality.invalid_customer_fk(orders, customers, "r1", AS_OF).collect()}
    assert fk == {"O1": "customer_id NULL not found in customers", "O2": "customer_id  C1 not found in customers"}
    mandatory = quality.null_mandatory(ENTITIES["orders"], orders, "r1", AS_OF).collect()
    assert [r["record_id"] for r in mandatory] == ["O1"]
    assert mandatory[0]["reason"] == "one or more mandatory fields (order_id, customer_id, order_date, order_status) is NULL"


def test_orphan_manifest_lines_repeat_their_order(spark):
    manifest = curated(spark, "pdf_manifest", [("a.pdf", "O9", "INVOICE", None, T), ("b.pdf", "O9", "INVOICE", None, T),
                                               ("c.pdf", None, "INVOICE", None, T)])
    orders = curated(spark, "orders", [("O1", "C1", None, None, None, None, T)])
    rows = quality.orphan_pdf(manifest, orders, "r1", AS_OF).collect()
    assert sorted((r["record_id"] or "") for r in rows) == ["", "O9", "O9"]


def test_unknown_record_id_and_empty_text(spark):
    customers = curated(spark, "customers", [(None, "Ann", None, None, None, None, T), ("C2", "", None, None, None, None, T)])
    rows = quality.null_mandatory(ENTITIES["customers"], customers, "r1", AS_OF).collect()
    assert [r["record_id"] for r in rows] == ["UNKNOWN"]


def test_run_checks_stamps_run_and_time(spark):
    empty = {name: curated(spark, name, []) for name in ENTITIES}
    empty["orders"] = curated(spark, "orders", [("O1", None, None, None, None, None, T)])
    rows = quality.run_checks(empty, "run-7", AS_OF).collect()
    assert {r["rule_name"] for r in rows} == {"invalid_customer_fk", "null_mandatory_field"}
    assert {r["run_id"] for r in rows} == {"run-7"}
    assert {r["checked_at"] for r in rows} == {dt.datetime(2025, 1, 1)}
