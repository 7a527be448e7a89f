"""Retention and reporting over the operational logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions import week_monday

SUMMARY_LOOKBACK_DAYS = 7
WEEKLY_WORKFLOWS = ("structured_load", "housekeeping")


def retention_cutoff(as_of: datetime, retention_days: int) -> datetime:
    return as_of - timedelta(days=retention_days)


def purge_audit(audit: DataFrame, as_of: datetime, retention_days: int = 90) -> DataFrame:
    """Rows that survive retention: ``started_at`` NULL or at/after ``as_of - retention_days``."""
    cutoff = F.lit(retention_cutoff(as_of, retention_days)).cast("timestamp")
    return audit.filter(F.col("started_at").isNull() | (F.col("started_at") >= cutoff))


def summary_cutoff(ds: date, lookback_days: int = SUMMARY_LOOKBACK_DAYS) -> datetime:
    """00:00 UTC of ``ds`` minus the look-back."""
    return datetime.combine(ds - timedelta(days=lookback_days), time(0), tzinfo=timezone.utc)


def weekly_dq_summary(
    failures: DataFrame, ds: date, lookback_days: int = SUMMARY_LOOKBACK_DAYS, partition_date: str | None = None
) -> DataFrame:
    """Failure counts per table and rule from ``ds`` minus the look-back onward, no upper bound.

    When the log is laid out by a date column, pass it as ``partition_date`` so the scan
    only opens the partitions of the window.
    """
    cutoff = summary_cutoff(ds, lookback_days)
    recent = failures.filter(F.col("checked_at") >= F.lit(cutoff).cast("timestamp"))
    if partition_date:
        recent = recent.filter(F.col(partition_date) >= F.lit(cutoff.date()))
    return recent.groupBy("table_name", "rule_name").agg(F.count(F.lit(1)).alias("failure_count")).select(
        F.lit(ds).cast("date").alias("week_ending"), "table_name", "rule_name", "failure_count"
    )


def failure_trend(failures: DataFrame) -> DataFrame:
    """Per UTC week (Monday), table and rule: failures, distinct failing records and runs."""
    return failures.groupBy(week_monday("checked_at").alias("week"), "table_name", "rule_name").agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("record_id").alias("distinct_records"),
        F.countDistinct("run_id").alias("runs"),
    )


def persistent_failures(failures: DataFrame, min_runs: int = 3) -> DataFrame:
    """Records failing the same rule in at least ``min_runs`` distinct runs."""
    named = failures.filter(F.col("record_id").isNotNull() & (F.col("record_id") != "UNKNOWN"))
    grouped = named.groupBy("table_name", "rule_name", "record_id").agg(
        F.countDistinct("run_id").alias("runs"),
        F.min("checked_at").alias("first_seen"),
        F.max("checked_at").alias("last_seen"),
    )
    return grouped.filter(F.col("runs") >= min_runs)


def audit_durations(audit: DataFrame) -> DataFrame:
    """Per workflow: distinct logged runs with a sane span, mean and longest duration (s)."""
    spans = audit.filter(
        F.col("started_at").isNotNull() & F.col("ended_at").isNotNull() & (F.col("ended_at") >= F.col("started_at"))
    ).distinct()
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")).cast("double") / F.lit(1_000_000.0)
    return spans.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"), F.avg(seconds).alias("mean_seconds"), F.max(seconds).alias("max_seconds")
    )


def failure_resolution(logged: DataFrame, current: DataFrame) -> DataFrame:
    """Every failure of the log or of a fresh check run as OPEN (both), RESOLVED or NEW.

    A failure is a table, a rule and a record; rows that name no record are left out.  Both
    sides meet in one aggregate, so a failure logged by every run is combined before the shuffle.
    """
    keys = ("table_name", "rule_name", "record_id")
    sides = logged.select(*keys, "checked_at", F.lit(True).alias("in_log")).unionByName(
        current.select(*keys, F.lit(None).cast("timestamp").alias("checked_at"), F.lit(False).alias("in_log"))
    )
    found = sides.filter(F.col("record_id") != "UNKNOWN").groupBy(*keys).agg(
        F.bool_or("in_log").alias("was_logged"),
        F.bool_or(~F.col("in_log")).alias("is_current"),
        F.min("checked_at").alias("first_logged_at"),
        F.max("checked_at").alias("last_logged_at"),
    )
    state = F.when(~F.col("was_logged"), "NEW").when(F.col("is_current"), "OPEN").otherwise("RESOLVED")
    return found.select(*keys, state.alias("state"), "first_logged_at", "last_logged_at")


def weekly_run_gaps(audit: DataFrame, workflows: Sequence[str] = WEEKLY_WORKFLOWS) -> DataFrame:
    """Unbroken stretches of weeks (Monday to Sunday) in which a workflow has no good run.

    A week is good when one of its rows says SUCCESS or NO_OP.  The window numbers the calendar
    weeks of one workflow, not its log rows.
    """
    logged = audit.filter(F.col("dag_id").isin(*workflows) & F.col("execution_date").isNotNull()).select(
        "dag_id", "run_id", F.trunc("execution_date", "week").alias("week"), F.col("status").isin("SUCCESS", "NO_OP").alias("good")
    )
    span = logged.groupBy("dag_id").agg(F.min("week").alias("first"), F.max("week").alias("last"))
    calendar = span.select("dag_id", F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week"))
    good = logged.filter("good").select("dag_id", "week").distinct()
    bad = calendar.join(good, on=["dag_id", "week"], how="left_anti")
    number = F.row_number().over(Window.partitionBy("dag_id").orderBy("week"))
    stretches = bad.withColumn("stretch", F.date_sub("week", 7 * number))
    runs = logged.select("dag_id", "week", "run_id").distinct()
    return (
        stretches.join(runs, on=["dag_id", "week"], how="left")
        .groupBy("dag_id", "stretch")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.countDistinct("week").alias("weeks"),
            F.countDistinct("run_id").alias("failed_runs"),
        )
        .drop("stretch")
    )
