"""Curated tables and their history, computed from the landing extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import history
from vellum.operators.merge import merge_entity
from vellum.plans.context import DEFAULT_AS_OF_DATE, Tables
from vellum.schemas import ENTITIES


def _merged(spark: SparkSession, tables: str, name: str) -> DataFrame:
    t = Tables(spark, tables)
    return merge_entity(ENTITIES[name], None, t.landing(name))


def merge_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Curated customers after every weekly batch; raises on a NULL customer_id."""
    return _merged(spark, tables, "customers")


def merge_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Curated orders after every weekly batch; raises on a NULL order_id."""
    return _merged(spark, tables, "orders")


def merge_order_items(spark: SparkSession, tables: str) -> DataFrame:
    """Curated order items after every weekly batch; raises on a NULL order_item_id."""
    return _merged(spark, tables, "order_items")


def merge_payments(spark: SparkSession, tables: str) -> DataFrame:
    """Curated payments after every weekly batch; raises on a NULL payment_id."""
    return _merged(spark, tables, "payments")


def merge_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Curated returns after every weekly batch; raises on a NULL return_id."""
    return _merged(spark, tables, "returns")


def merge_pdf_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Curated invoice manifest after every weekly batch; raises on a NULL file_name."""
    return _merged(spark, tables, "pdf_manifest")


def orders_as_of(spark: SparkSession, tables: str, as_of_date: date = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Curated orders as they stood after the last batch ingested on or before ``as_of_date``."""
    raw = Tables(spark, tables).landing("orders").filter(F.col("_ingest_date") <= F.lit(as_of_date))
    return merge_entity(ENTITIES["orders"], None, raw)


def order_change_history(spark: SparkSession, tables: str) -> DataFrame:
    """One row per order and batch in which its curated values changed (type-2 history)."""
    return history.order_versions(Tables(spark, tables).landing("orders"))


def stale_overwrites(spark: SparkSession, tables: str) -> DataFrame:
    """Orders whose current row carries an older source timestamp than a line it replaced."""
    return history.stale_overwrites(Tables(spark, tables).landing("orders"))


def late_arriving_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Orders whose first line landed more than seven days after the order date."""
    return history.late_arrivals(Tables(spark, tables).landing("orders"))
