"""The data-quality checks as reports over the curated tables of a folder."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import quality, rule_sets
from vellum.operators.landing import duplicate_keys, parse_rejects
from vellum.operators.merge import curated_view
from vellum.operators.quality_history import extended_history, quality_history
from vellum.plans.context import DEFAULT_AS_OF, DEFAULT_AS_OF_DATE, DEFAULT_RUN_ID, Tables
from vellum.schemas import ENTITIES, INGEST_DATE
from vellum.session import scratch_location
from vellum.sources.warehouse import Warehouse


def check_invalid_customer_fk(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables)
    return quality.invalid_customer_fk(t.curated("orders"), t.curated("customers"), run_id, as_of)


def check_order_total_mismatch(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables)
    return quality.order_total_mismatch(t.curated("orders"), t.curated("order_items"), run_id, as_of)


def check_amount_mismatch(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables)
    return quality.amount_mismatch(t.curated("payments"), t.curated("orders"), run_id, as_of)


def check_orphan_pdf(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables)
    return quality.orphan_pdf(t.curated("pdf_manifest"), t.curated("orders"), run_id, as_of)


def _mandatory(spark, tables, name, run_id, as_of) -> DataFrame:
    return quality.null_mandatory(ENTITIES[name], Tables(spark, tables).curated(name), run_id, as_of)


def check_mandatory_customers(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _mandatory(spark, tables, "customers", run_id, as_of)


def check_mandatory_orders(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _mandatory(spark, tables, "orders", run_id, as_of)


def check_mandatory_order_items(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _mandatory(spark, tables, "order_items", run_id, as_of)


def check_mandatory_payments(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _mandatory(spark, tables, "payments", run_id, as_of)


def check_mandatory_returns(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _mandatory(spark, tables, "returns", run_id, as_of)


def check_mandatory_pdf_manifest(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return _mandatory(spark, tables, "pdf_manifest", run_id, as_of)


def run_quality_checks(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """All ten checks over the curated tables, concatenated with duplicates kept.

    Branches that read the same curated table share its deduplication shuffle: the
    ranking struct cannot be pruned, so the subplans are identical and Spark reuses the
    exchange.  The weekly load runs the same checks over the written curated tables.
    """
    return quality.run_checks(Tables(spark, tables).curated_all(), run_id, as_of)


def future_dated_records(
    spark: SparkSession,
    tables: str,
    run_id: str = DEFAULT_RUN_ID,
    as_of: datetime = DEFAULT_AS_OF,
    as_of_date: date = DEFAULT_AS_OF_DATE,
) -> DataFrame:
    """Curated orders, payments and returns dated after ``as_of_date``."""
    t = Tables(spark, tables)
    parts = [
        quality.future_dated(ENTITIES[name], t.curated(name), col, as_of_date, run_id, as_of)
        for name, col in quality.FUTURE_DATED_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def landing_parse_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Present landing values that fail to parse into their curated type."""
    t = Tables(spark, tables)
    return parse_rejects({name: t.landing(name) for name in ENTITIES})


def duplicate_landing_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Keys sent on more than one line within one weekly extract."""
    t = Tables(spark, tables)
    return duplicate_keys({name: t.landing(name) for name in ENTITIES})


def quality_check_history(spark: SparkSession, tables: str) -> DataFrame:
    """Since when each failure has stood and which weekly extract mended it.

    The history up to the last extract but one is stored, then the last one is taken into it, as a
    weekly job does.
    """
    t = Tables(spark, tables, shared=("customers", "orders", "order_items", "payments", "pdf_manifest"))
    raw = {name: t.landing(name) for name in ENTITIES}
    last = reduce(DataFrame.unionByName, [df.agg(F.max(INGEST_DATE).alias("day")) for df in raw.values()]).agg(F.max("day")).first()[0]
    earlier = {name: df.filter(F.col(INGEST_DATE) < F.lit(last)) for name, df in raw.items()}
    wh = Warehouse(spark, scratch_location(spark, "quality-history"))
    wh.replace("quality_history", quality_history(earlier))
    if last is not None:
        extract = {name: df.filter(F.col(INGEST_DATE) == F.lit(last)) for name, df in raw.items()}
        before = {name: curated_view(entity, earlier[name]) for name, entity in ENTITIES.items()}
        wh.replace("quality_history", extended_history(wh.read("quality_history"), extract, before, t.curated_all(), last))
    return wh.read("quality_history")


def rules_failing_together(spark: SparkSession, tables: str) -> DataFrame:
    """Quality rules that fail on the same orders, with support and confidence."""
    c = Tables(spark, tables).curated_all()
    return rule_sets.rules_failing_together(quality.run_checks(c, DEFAULT_RUN_ID, DEFAULT_AS_OF), c["orders"], c["order_items"], c["payments"])
