"""The streaming jobs run over the table files of a folder until the input is consumed.

The source of each stream is the table's Parquet path; a restart with the same
checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum.plans.context import Tables
from vellum.operators import index as idx
from vellum.session import materialize, scratch_location
from vellum.sources.tables import table_path
from vellum.streaming import jobs

AVAILABLE_NOW = {"availableNow": True}


def _source(tables: str, name: str) -> str:
    # A glob, so the file source treats a single-file table like a folder of arrivals.
    return table_path(tables, name) + "*"


def stream_order_upserts(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Curated orders maintained continuously from streamed landing lines."""
    location = location or scratch_location(spark, "order-upserts")
    jobs.run_to_end(
        jobs.start_order_upserts(spark, _source(tables, "landing_orders"), f"{location}/table", f"{location}/checkpoint", AVAILABLE_NOW)
    )
    return jobs.order_upserts_view(spark, f"{location}/table")


def stream_invoice_classification(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Landing invoices classified as they appear, each file once."""
    location = location or scratch_location(spark, "invoice-classification")
    t = Tables(spark, tables)
    # The index, manifest and orders are fixed as they stand at start: each is written once
    # and every micro-batch joins against that copy.
    jobs.run_to_end(
        jobs.start_invoice_classification(
            spark,
            _source(tables, "invoice_files"),
            materialize(idx.archived_names(t.table("pdf_index")), "archived-names"),
            materialize(t.curated("pdf_manifest"), "manifest-at-start"),
            materialize(t.curated("orders").select("order_id"), "orders-at-start"),
            f"{location}/table",
            f"{location}/checkpoint",
            AVAILABLE_NOW,
        )
    )
    return jobs.invoice_classification_view(spark, f"{location}/table")


def stream_failure_counts(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Running failure counts per week, table and rule."""
    location = location or scratch_location(spark, "failure-counts")
    jobs.run_to_end(
        jobs.start_failure_counts(spark, _source(tables, "dq_failures"), f"{location}/table", f"{location}/checkpoint", AVAILABLE_NOW)
    )
    return jobs.failure_counts_view(spark, f"{location}/table")


def stream_run_status(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Live status of each workflow run."""
    location = location or scratch_location(spark, "run-status")
    jobs.run_to_end(
        jobs.start_run_status(spark, _source(tables, "step_outcomes"), f"{location}/table", f"{location}/checkpoint", AVAILABLE_NOW)
    )
    return jobs.run_status_view(spark, f"{location}/table")


def stream_orphan_promotion(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """The document index with orphans promoted as their orders arrive."""
    location = location or scratch_location(spark, "orphan-promotion")
    jobs.run_to_end(
        jobs.start_orphan_promotion(
            spark, _source(tables, "pdf_index"), _source(tables, "landing_orders"), f"{location}/table", f"{location}/checkpoint", AVAILABLE_NOW
        )
    )
    return jobs.orphan_promotion_view(spark, f"{location}/table")
