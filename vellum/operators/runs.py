"""Workflow run status and audit rows, derived from per-task outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions import utc_date

AUDIT_TASK = "log_dag_run"


def status_expr(no_new_files, failed, upstream_failed):
    """First match wins: NO_OP, FAILED, UPSTREAM_FAILED, else SUCCESS."""
    return (
        F.when(no_new_files, F.lit("NO_OP"))
        .when(failed, F.lit("FAILED"))
        .when(upstream_failed, F.lit("UPSTREAM_FAILED"))
        .otherwise(F.lit("SUCCESS"))
    )


def run_status(outcomes: DataFrame) -> DataFrame:
    """One row per (run_id, dag_id) with its overall status and time span."""
    grouped = outcomes.groupBy("run_id", "dag_id").agg(
        F.coalesce(F.bool_or(F.col("no_new_files")), F.lit(False)).alias("__no_op"),
        F.bool_or(F.col("state") == "failed").alias("__failed"),
        F.bool_or(F.col("state") == "upstream_failed").alias("__upstream"),
        F.min(F.least("started_at", "ended_at")).alias("started_at"),
        F.max(F.greatest("started_at", "ended_at")).alias("ended_at"),
    )
    return grouped.select(
        "run_id",
        "dag_id",
        status_expr(F.col("__no_op"), F.col("__failed"), F.col("__upstream")).alias("status"),
        "started_at",
        "ended_at",
    )


def audit_rows(statuses: DataFrame) -> DataFrame:
    """Audit-log rows for run statuses; the execution date is the UTC date of the start."""
    return statuses.select(
        "run_id",
        "dag_id",
        F.lit(AUDIT_TASK).alias("task_id"),
        "status",
        "started_at",
        "ended_at",
        utc_date("started_at").alias("execution_date"),
    )
