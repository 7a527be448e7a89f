"""Declared schemas and per-entity specs.

One :class:`Entity` per landing extract drives reading, deduplication, cleansing, the
mandatory-field check and the table layout, so the six flows stay uniform.  Schemas are
fixed: raw tables hold every business column as nullable text, curated tables are typed,
and typing happens in the cleanse step where an unparseable value becomes NULL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from vellum.functions import (
    parse_bigint,
    parse_decimal,
    parse_mdy_date,
    parse_utc_timestamp,
    trim_ws,
    upper_trim,
)

INGEST_DATE = "_ingest_date"
CURATED_AT = "_curated_at"

Cleanser = Callable[[Column], Column]


@dataclass(frozen=True)
class Entity:
    """A landing entity: its raw columns (key first), cleansing rules and layout.

    ``cleansers`` maps a column to the rule that turns its raw text into the curated value;
    columns not listed pass through as raw text, untrimmed.  ``curated_types`` gives the
    DDL type of each curated column.  ``order_hints`` are extra expressions ranked right
    after the ingestion date when choosing the newest line of a key.
    """

    name: str
    columns: tuple[str, ...]
    curated_types: dict[str, str]
    cleansers: dict[str, Cleanser] = field(default_factory=dict)
    mandatory: tuple[str, ...] = ()
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    order_hints: tuple[tuple[str, Cleanser], ...] = ()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def landing_table(self) -> str:
        return f"landing_{self.name}"

    @property
    def raw_schema(self) -> StructType:
        return StructType([StructField(c, StringType(), True) for c in self.columns])

    @property
    def curated_ddl(self) -> str:
        cols = [f"{c} {self.curated_types.get(c, 'string')}" for c in self.columns]
        return ", ".join(cols + [f"{CURATED_AT} timestamp"])

    @property
    def typed_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c in self.cleansers and self.curated_types.get(c, "string") != "string")


DEC = "decimal(38,9)"

CUSTOMERS = Entity(
    name="customers",
    columns=("customer_id", "customer_name", "email", "phone", "created_date", "country"),
    curated_types={"created_date": "date"},
    cleansers={"email": trim_ws, "created_date": parse_mdy_date, "country": upper_trim},
    mandatory=("customer_id", "customer_name"),
    cluster_by=("customer_id",),
)

ORDERS = Entity(
    name="orders",
    columns=("order_id", "customer_id", "order_date", "order_status", "order_total", "source_updated_at"),
    curated_types={"order_date": "date", "order_total": DEC, "source_updated_at": "timestamp"},
    cleansers={
        "order_date": parse_mdy_date,
        "order_status": upper_trim,
        "order_total": parse_decimal,
        "source_updated_at": parse_utc_timestamp,
    },
    mandatory=("order_id", "customer_id", "order_date", "order_status"),
    partition_by="order_date",
    cluster_by=("customer_id", "order_status"),
    order_hints=(("source_updated_at", parse_utc_timestamp),),
)

ORDER_ITEMS = Entity(
    name="order_items",
    columns=("order_item_id", "order_id", "product_id", "product_name", "quantity", "unit_price"),
    curated_types={"quantity": "bigint", "unit_price": DEC},
    cleansers={"quantity": parse_bigint, "unit_price": parse_decimal},
    mandatory=("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
    cluster_by=("order_id", "product_id"),
)

PAYMENTS = Entity(
    name="payments",
    columns=("payment_id", "order_id", "payment_date", "payment_method", "amount", "payment_status"),
    curated_types={"payment_date": "date", "amount": DEC},
    cleansers={
        "payment_date": parse_mdy_date,
        "payment_method": upper_trim,
        "amount": parse_decimal,
        "payment_status": upper_trim,
    },
    mandatory=("payment_id", "order_id", "amount"),
    partition_by="payment_date",
    cluster_by=("order_id",),
)

RETURNS = Entity(
    name="returns",
    columns=("return_id", "order_id", "return_date", "reason", "refund_amount"),
    curated_types={"return_date": "date", "refund_amount": DEC},
    cleansers={"return_date": parse_mdy_date, "refund_amount": parse_decimal},
    mandatory=("return_id", "order_id"),
    partition_by="return_date",
    cluster_by=("order_id",),
)

PDF_MANIFEST = Entity(
    name="pdf_manifest",
    columns=("file_name", "order_id", "document_type", "created_date"),
    curated_types={"created_date": "date"},
    cleansers={"document_type": upper_trim, "created_date": parse_mdy_date},
    mandatory=("file_name", "order_id"),
    cluster_by=("order_id",),
)

ENTITIES: dict[str, Entity] = {
    e.name: e for e in (CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS, RETURNS, PDF_MANIFEST)
}


def raw_table_schema(entity: Entity) -> StructType:
    """Raw table: every declared column as nullable text, plus the ingestion day."""
    return StructType(list(entity.raw_schema.fields) + [StructField(INGEST_DATE, DateType(), False)])


# Operational tables (all columns nullable).
AUDIT_LOG = StructType([
    StructField("run_id", StringType()),
    StructField("dag_id", StringType()),
    StructField("task_id", StringType()),
    StructField("status", StringType()),
    StructField("started_at", TimestampType()),
    StructField("ended_at", TimestampType()),
    StructField("execution_date", DateType()),
])

DQ_FAILURES = StructType([
    StructField("table_name", StringType()),
    StructField("rule_name", StringType()),
    StructField("record_id", StringType()),
    StructField("reason", StringType()),
    StructField("run_id", StringType()),
    StructField("checked_at", TimestampType()),
])

PDF_INDEX = StructType([
    StructField("file_name", StringType()),
    StructField("order_id", StringType()),
    StructField("archive_path", StringType()),
    StructField("document_type", StringType()),
    StructField("filename_order_date", StringType()),
    StructField("content_order_date", StringType()),
    StructField("status", StringType()),
    StructField("run_id", StringType()),
    StructField("processed_at", TimestampType()),
])

DQ_SUMMARY_WEEKLY = StructType([
    StructField("week_ending", DateType()),
    StructField("table_name", StringType()),
    StructField("rule_name", StringType()),
    StructField("failure_count", LongType()),
])

STEP_OUTCOMES = StructType([
    StructField("run_id", StringType()),
    StructField("dag_id", StringType()),
    StructField("task_id", StringType()),
    StructField("state", StringType()),
    StructField("no_new_files", BooleanType()),
    StructField("started_at", TimestampType()),
    StructField("ended_at", TimestampType()),
])

INVOICE_FILES = StructType([
    StructField("path", StringType(), False),
    StructField("file_name", StringType(), False),
    StructField("size_bytes", LongType(), False),
    StructField("modified_at", TimestampType(), False),
    StructField("page1_text", StringType()),
    StructField("fetch_error", StringType()),
])

OPS_TABLES: dict[str, StructType] = {
    "audit_log": AUDIT_LOG,
    "dq_failures": DQ_FAILURES,
    "pdf_index": PDF_INDEX,
    "dq_summary_weekly": DQ_SUMMARY_WEEKLY,
}
