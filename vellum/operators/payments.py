"""Payments against order totals: as the order stood then, and which payments settle it."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions import utc_date
from vellum.operators.quality import MONEY_TOLERANCE, differs
from vellum.schemas import CURATED_AT


def at_order_version(payments: DataFrame, versions: DataFrame) -> DataFrame:
    """Each payment of a known order beside the order total that stood when it landed.

    ``versions`` is the orders' type-2 history.  An order's versions, at most one for each
    extract, travel as one row, so a single join finds both the version of the day and the
    current one, and an order with very many payments can be split over tasks.
    """
    version = F.struct("valid_from", "valid_to", F.col("order_total").alias("total"))
    history = versions.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.collect_list(version).alias("versions"), F.max(F.struct("valid_from", F.col("order_total").alias("total")))["total"].alias("total_now")
    )
    joined = payments.withColumn("landed_on", utc_date(CURATED_AT)).join(history, "order_id")

    def stood(v: Column) -> Column:
        return (v["valid_from"] <= F.col("landed_on")) & (v["valid_to"].isNull() | (v["valid_to"] > F.col("landed_on")))

    joined = joined.withColumn("then", F.get(F.filter("versions", stood), 0))
    joined = joined.select("payment_id", "order_id", "amount", "landed_on", F.col("then.valid_from").alias("valid_from"), F.col("then.total").alias("total_then"), "total_now")
    return joined.select("*", *[(~differs(F.col("amount"), F.col(f"total_{when}"))).alias(name) for when, name in (("then", "matched_then"), ("now", "matches_now"))])


def settling_set(total: int, payments: list[tuple[int, str]], tolerance: int) -> list[str] | None:
    """Ids of a non-empty set of (amount, id) that adds up to the total within the tolerance.

    All sums that can still lead there are kept with the payment that first reached them.  The
    work grows with the number of different sums, which amounts in cents keep small.
    """
    low, high = total - tolerance, total + tolerance
    payments = sorted(payments, key=lambda p: (-abs(p[0]), p[1]))
    more, less = sum(a for a, _ in payments if a > 0), sum(a for a, _ in payments if a < 0)
    reached: dict[int, tuple[int, str] | None] = {0: None}
    alive = [0]
    for amount, name in payments:
        new = []
        for before in alive:
            after = before + amount
            if low <= after <= high:
                found = [name]
                while reached[before]:
                    before, other = reached[before]
                    found.append(other)
                return sorted(found)
            if after not in reached:
                reached[after] = (before, name)
                new.append(after)
        more, less = more - max(amount, 0), less - min(amount, 0)
        alive = [s for s in alive + new if s + more >= low and s + less <= high]
    return None


def _units(amount: Decimal) -> int:
    return int(amount.scaleb(9))


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [
            settling_set(_units(total), [(_units(p["amount"]), p["payment_id"]) for p in parts], _units(Decimal(MONEY_TOLERANCE)))
            for total, parts in zip(batch["order_total"], batch["payments"])
        ]
        yield pd.DataFrame({"order_id": batch["order_id"], "payment_ids": found})


def settling_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """For each order with a total and payments: whether some of them settle it, and which.

    One payment that matches alone decides an order at once.  For the others, sets of payments are
    tried exactly.  Of equal amounts only as many are tried as could fit into the total, so an
    order with a large share of all payments stays small.  Where several sets settle an order, one
    that is found first is named.
    """
    totals = orders.filter(F.col("order_total").isNotNull()).select("order_id", "order_total")
    paid = payments.filter(F.col("amount").isNotNull()).select("order_id", "payment_id", "amount").join(totals, "order_id")
    fits = F.when(~differs(F.col("amount"), F.col("order_total")), F.col("payment_id"))
    amount = F.col("amount").cast("double")
    summary = paid.groupBy("order_id").agg(
        F.first("order_total").alias("order_total"), F.count(F.lit(1)).alias("payment_count"), F.min(fits).alias("alone"),
        F.sum(F.greatest(amount, F.lit(0.0))).alias("more"), F.sum(F.least(amount, F.lit(0.0))).alias("less"),
    )
    open_orders = summary.filter("alone IS NULL AND payment_count > 1").select("order_id", "more", "less")
    total = F.col("order_total").cast("double")
    room = F.when(amount > 0, (total + MONEY_TOLERANCE - F.col("less")) / amount).when(amount < 0, (F.col("more") - total + MONEY_TOLERANCE) / -amount)
    equal = Window.partitionBy("order_id", "amount", F.pmod(F.hash("payment_id"), F.lit(64))).orderBy("payment_id")
    tried = paid.join(open_orders, "order_id").withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= F.coalesce(room, F.lit(0.0)) + 1)
    tried = tried.groupBy("order_id").agg(F.first("order_total").alias("order_total"), F.collect_list(F.struct("amount", "payment_id")).alias("payments"))
    sets = tried.mapInPandas(_settle, "order_id string, payment_ids array<string>")
    ids = F.when(F.col("alone").isNotNull(), F.array("alone")).otherwise(F.col("payment_ids"))
    return summary.join(sets, "order_id", "left").select("order_id", "order_total", "payment_count", ids.isNotNull().alias("settled"), ids.alias("payment_ids"))
