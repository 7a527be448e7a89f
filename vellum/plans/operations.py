"""Reports over the operational logs: failure log, audit log and task outcomes."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import housekeeping as hk
from vellum.operators import runs
from vellum.plans.context import DEFAULT_AS_OF, DEFAULT_REPORT_DAY, DEFAULT_RETENTION_DAYS, Tables
from vellum.plans.quality import run_quality_checks

INPUT_TABLES = (
    "landing_customers",
    "landing_orders",
    "landing_order_items",
    "landing_payments",
    "landing_returns",
    "landing_pdf_manifest",
    "invoice_files",
    "pdf_index",
    "audit_log",
    "dq_failures",
    "step_outcomes",
)


def weekly_dq_summary(spark: SparkSession, tables: str, ds: date = DEFAULT_REPORT_DAY) -> DataFrame:
    """Failure counts per table and rule from ``ds`` minus seven days onward."""
    return hk.weekly_dq_summary(Tables(spark, tables).table("dq_failures"), ds)


def purge_audit_log(
    spark: SparkSession, tables: str, as_of: datetime = DEFAULT_AS_OF, retention_days: int = DEFAULT_RETENTION_DAYS
) -> DataFrame:
    """The audit log without rows that started before the retention cutoff."""
    return hk.purge_audit(Tables(spark, tables).table("audit_log"), as_of, retention_days)


def dq_failure_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Failures per week, table and rule, with distinct records and runs."""
    return hk.failure_trend(Tables(spark, tables).table("dq_failures"))


def persistent_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Records failing the same rule in three or more runs."""
    return hk.persistent_failures(Tables(spark, tables).table("dq_failures"))


def audit_run_durations(spark: SparkSession, tables: str) -> DataFrame:
    """Per workflow: logged runs, mean and longest duration."""
    return hk.audit_durations(Tables(spark, tables).table("audit_log"))


def run_status(spark: SparkSession, tables: str) -> DataFrame:
    """One overall status per workflow run from its task outcomes."""
    return runs.run_status(Tables(spark, tables).table("step_outcomes"))


def audit_rows_from_steps(spark: SparkSession, tables: str) -> DataFrame:
    """Audit rows for every workflow run, in the audit-log schema."""
    return runs.audit_rows(run_status(spark, tables))


def input_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-table row counts of every input table."""
    t = Tables(spark, tables)
    parts = [
        t.spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in INPUT_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def dq_failure_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Which logged failures are still open, which are resolved, and which are new."""
    return hk.failure_resolution(Tables(spark, tables).table("dq_failures"), run_quality_checks(spark, tables))


def weekly_run_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of weeks in which a weekly workflow has no good run."""
    return hk.weekly_run_gaps(Tables(spark, tables).table("audit_log"))
