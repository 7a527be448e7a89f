"""Point-in-time views of the order extracts: versions, stale overwrites, late arrivals.

Every operator first reduces the landing lines to one row per key and batch with a
partially aggregated ``groupBy``; the per-key windows that follow then see at most one
row per weekly batch, however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions import parse_mdy_date, parse_utc_timestamp
from vellum.operators.cleanse import cleanse
from vellum.operators.dedupe import latest_lines
from vellum.schemas import INGEST_DATE, ORDERS

VERSIONED = ("customer_id", "order_date", "order_status", "order_total", "source_updated_at")


def order_versions(raw_orders: DataFrame) -> DataFrame:
    """Type-2 history of curated orders: a row per order and batch whose values changed.

    Each batch's winning line is cleansed like the curated table; a version is kept when it
    is the key's first or differs (NULL-safely) from the previous batch's version, which is
    always equal to the previous kept one.
    """
    per_batch = cleanse(ORDERS, latest_lines(raw_orders, ORDERS, per_batch=True), keep_ingest_date=True)
    by_key = Window.partitionBy("order_id").orderBy(INGEST_DATE)
    changed = F.lit(False)
    for c in VERSIONED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_key))
    first = F.lag(INGEST_DATE).over(by_key).isNull()
    kept = per_batch.withColumn("__keep", first | changed).filter("__keep").drop("__keep")
    valid_to = F.lead(INGEST_DATE).over(by_key)
    return kept.select(
        "order_id",
        F.col(INGEST_DATE).alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        *VERSIONED,
    )


def stale_overwrites(raw_orders: DataFrame) -> DataFrame:
    """Orders whose winning line has an older source timestamp than a line of an earlier batch."""
    ts = parse_utc_timestamp(F.col("source_updated_at"))
    others = [c for c in ORDERS.columns if c != "order_id"]
    ranked = F.struct(ts.alias("__ts"), *[F.col(c) for c in others])
    per_batch = raw_orders.groupBy("order_id", INGEST_DATE).agg(
        F.max(ranked)["__ts"].alias("winner_ts"), F.max(ts).alias("batch_max_ts")
    )
    by_key = Window.partitionBy("order_id").orderBy(INGEST_DATE)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    flagged = per_batch.select(
        "order_id",
        F.col(INGEST_DATE).alias("winner_ingest_date"),
        F.col("winner_ts").alias("winner_updated_at"),
        F.max("batch_max_ts").over(earlier).alias("newest_replaced_at"),
        F.lead(INGEST_DATE).over(by_key).isNull().alias("__last"),
    )
    return flagged.filter(
        F.col("__last")
        & F.col("winner_updated_at").isNotNull()
        & (F.col("newest_replaced_at") > F.col("winner_updated_at"))
    ).drop("__last")


def late_arrivals(raw_orders: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Orders first landing more than ``max_lag_days`` after their (current) order date.

    One aggregate per key yields both the first ingestion day and the curated winner.
    """
    others = [c for c in ORDERS.columns if c != "order_id"]
    ranked = F.struct(
        F.col(INGEST_DATE), parse_utc_timestamp(F.col("source_updated_at")).alias("__ts"), *[F.col(c) for c in others]
    )
    per_key = raw_orders.groupBy("order_id").agg(
        F.max(ranked)["order_date"].alias("__raw_date"), F.min(INGEST_DATE).alias("first_ingest_date")
    )
    dated = per_key.select("order_id", parse_mdy_date(F.col("__raw_date")).alias("order_date"), "first_ingest_date")
    lag = F.datediff("first_ingest_date", "order_date")
    return dated.filter(F.col("order_date").isNotNull() & (lag > max_lag_days)).select(
        "order_id", "order_date", "first_ingest_date", lag.cast("int").alias("lag_days")
    )
