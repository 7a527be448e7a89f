"""Data-quality checks over curated tables.

Each check returns one failure row per offending record in the failure-log schema
``(table_name, rule_name, record_id, reason, run_id, checked_at)``.  Checks only report:
no curated row is removed and a failure never stops the load.  Keys are compared as
exact text, so a padded id does not match its trimmed form.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions import differs_by_more, line_amount, plain_decimal_text
from vellum.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, PDF_MANIFEST, RETURNS, Entity

MONEY_TOLERANCE = 1


def failure_rows(
    df: DataFrame, table: str, rule: str, record_id: Column, reason: Column, run_id: str, as_of: datetime
) -> DataFrame:
    """Project offending rows onto the failure-log schema."""
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule_name"),
        record_id.cast("string").alias("record_id"),
        reason.cast("string").alias("reason"),
        F.lit(run_id).alias("run_id"),
        F.lit(as_of).cast("timestamp").alias("checked_at"),
    )


def any_null(cols) -> Column:
    """True when any listed column is NULL; empty text is not NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def differs(a: Column, b: Column, tolerance=MONEY_TOLERANCE) -> Column:
    """|a - b| > tolerance, exactly; NULL (not flagged) when either side is NULL."""
    return differs_by_more(a, b, tolerance)


def item_totals(items: DataFrame) -> DataFrame:
    """Per order id: the item count and the exact sum of quantity * unit price.

    Items with a NULL quantity or price count but add nothing; ``items_sum`` is NULL when
    no item of the order has both.
    """
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum(line_amount("quantity", "unit_price")).alias("items_sum"),
    )


def invalid_customer_fk(orders: DataFrame, customers: DataFrame, run_id: str, as_of: datetime) -> DataFrame:
    """Orders whose customer id is NULL or names no curated customer."""
    missing = orders.join(customers.select("customer_id"), on="customer_id", how="left_anti")
    reason = F.concat(F.lit("customer_id "), F.coalesce(F.col("customer_id"), F.lit("NULL")), F.lit(" not found in customers"))
    return failure_rows(missing, "orders", "invalid_customer_fk", F.col("order_id"), reason, run_id, as_of)


def order_total_mismatch(orders: DataFrame, items: DataFrame, run_id: str, as_of: datetime) -> DataFrame:
    """Orders whose total differs by more than 1 from their items' sum (0 when no items)."""
    totals = item_totals(items).select("order_id", "items_sum")
    joined = orders.filter(F.col("order_total").isNotNull()).join(totals, on="order_id", how="left")
    items_sum = F.coalesce(F.col("items_sum"), F.lit(0).cast("decimal(38,9)"))
    bad = joined.filter(differs(F.col("order_total"), items_sum))
    reason = F.concat(
        F.lit("order_total="), plain_decimal_text("order_total"), F.lit(" vs items_sum="), plain_decimal_text(items_sum)
    )
    return failure_rows(bad, "orders", "order_total_mismatch", F.col("order_id"), reason, run_id, as_of)


def amount_mismatch(payments: DataFrame, orders: DataFrame, run_id: str, as_of: datetime) -> DataFrame:
    """Payments whose amount differs by more than 1 from their order's total, each alone."""
    joined = payments.filter(F.col("amount").isNotNull()).join(
        orders.filter(F.col("order_total").isNotNull()).select("order_id", "order_total"), on="order_id", how="inner"
    )
    bad = joined.filter(differs(F.col("amount"), F.col("order_total")))
    reason = F.concat(
        F.lit("amount="), plain_decimal_text("amount"), F.lit(" vs order_total="), plain_decimal_text("order_total")
    )
    return failure_rows(bad, "payments", "amount_mismatch", F.col("payment_id"), reason, run_id, as_of)


def orphan_pdf(manifest: DataFrame, orders: DataFrame, run_id: str, as_of: datetime) -> DataFrame:
    """Manifest lines whose order id is NULL or names no curated order; repeats are kept."""
    missing = manifest.join(orders.select("order_id"), on="order_id", how="left_anti")
    reason = F.lit("PDF references an order_id not present in curated.orders")
    return failure_rows(missing, "pdf_manifest", "orphan_pdf", F.col("order_id"), reason, run_id, as_of)


def null_mandatory(entity: Entity, curated: DataFrame, run_id: str, as_of: datetime) -> DataFrame:
    """Rows with a NULL in any mandatory field; the record id is the key or 'UNKNOWN'."""
    bad = curated.filter(any_null(entity.mandatory))
    reason = F.lit(f"one or more mandatory fields ({', '.join(entity.mandatory)}) is NULL")
    record_id = F.coalesce(F.col(entity.key), F.lit("UNKNOWN"))
    return failure_rows(bad, entity.name, "null_mandatory_field", record_id, reason, run_id, as_of)


def future_dated(entity: Entity, curated: DataFrame, date_col: str, as_of_date: date, run_id: str, as_of: datetime) -> DataFrame:
    """Rows dated after the logical date; NULL dates pass."""
    bad = curated.filter(F.col(date_col) > F.lit(as_of_date))
    reason = F.lit(f"{date_col} is in the future")
    return failure_rows(bad, entity.name, "future_dated", F.col(entity.key), reason, run_id, as_of)


FUTURE_DATED_COLUMNS = {"orders": "order_date", "payments": "payment_date", "returns": "return_date"}


def run_checks(curated: dict[str, DataFrame], run_id: str, as_of: datetime) -> DataFrame:
    """The ten checks over the six curated tables, concatenated with duplicates kept."""
    c = curated
    parts = [
        invalid_customer_fk(c["orders"], c["customers"], run_id, as_of),
        order_total_mismatch(c["orders"], c["order_items"], run_id, as_of),
        amount_mismatch(c["payments"], c["orders"], run_id, as_of),
        orphan_pdf(c["pdf_manifest"], c["orders"], run_id, as_of),
    ]
    for entity in (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, RETURNS, PDF_MANIFEST):
        parts.append(null_mandatory(entity, c[entity.name], run_id, as_of))
    return reduce(DataFrame.unionByName, parts)

