"""Retention, weekly summary, reconciliation and run status on made-up logs."""

import datetime as dt

from vellum.operators import housekeeping as hk
from vellum.operators import index as idx
from vellum.operators import runs
from vellum.schemas import AUDIT_LOG, DQ_FAILURES, ENTITIES, PDF_INDEX, STEP_OUTCOMES

UTC = dt.timezone.utc


def test_purge_keeps_cutoff_and_null_starts(spark):
    as_of = dt.datetime(2025, 1, 1, tzinfo=UTC)
    cutoff = as_of - dt.timedelta(days=90)
    rows = [
        ("r1", "d", "t", "SUCCESS", cutoff, None, dt.date(2024, 1, 1)),
        ("r2", "d", "t", "SUCCESS", cutoff - dt.timedelta(microseconds=1), None, dt.date(2024, 1, 1)),
        ("r3", "d", "t", "SUCCESS", None, None, dt.date(2024, 1, 1)),
        ("r3", "d", "t", "SUCCESS", None, None, dt.date(2024, 1, 1)),
    ]
    kept = hk.purge_audit(spark.createDataFrame(rows, AUDIT_LOG), as_of, 90).collect()
    assert sorted(r["run_id"] for r in kept) == ["r1", "r3", "r3"]


def test_summary_window_has_no_upper_bound(spark):
    ds = dt.date(2025, 1, 5)
    start = dt.datetime(2024, 12, 29, tzinfo=UTC)
    rows = [
        ("orders", "a", "1", "x", "r", start),
        ("orders", "a", "1", "x", "r", start),
        ("orders", "a", "2", "x", "r", dt.datetime(2025, 2, 1, tzinfo=UTC)),
        ("orders", "b", "3", "x", "r", start - dt.timedelta(seconds=1)),
    ]
    got = hk.weekly_dq_summary(spark.createDataFrame(rows, DQ_FAILURES), ds).collect()
    assert [(r["week_ending"], r["rule_name"], r["failure_count"]) for r in got] == [(ds, "a", 3)]


def test_reconcile_promotes_only_orphans_and_is_idempotent(spark):
    t = dt.datetime(2024, 1, 1)
    index = spark.createDataFrame(
        [("a.pdf", "O1", "quarantine/pdfs/a.pdf", "INVOICE", None, None, "ORPHAN", "r", t),
         ("a.pdf", "O1", "quarantine/pdfs/a.pdf", "INVOICE", None, None, "ORPHAN", "r", t),
         ("b.pdf", "O1", "quarantine/pdfs/b.pdf", "INVOICE", None, None, "INVALID", "r", t),
         ("c.pdf", "O9", "quarantine/pdfs/c.pdf", "INVOICE", None, None, "ORPHAN", "r", t)], PDF_INDEX)
    orders = spark.createDataFrame([("O1", "C1", None, None, None, None, t)], ENTITIES["orders"].curated_ddl)
    once = idx.reconcile_orphans(index, orders)
    got = sorted((r["file_name"], r["status"], r["archive_path"]) for r in once.collect())
    assert got == [("a.pdf", "VALID", "quarantine/pdfs/a.pdf"), ("a.pdf", "VALID", "quarantine/pdfs/a.pdf"),
                   ("b.pdf", "INVALID", "quarantine/pdfs/b.pdf"), ("c.pdf", "ORPHAN", "quarantine/pdfs/c.pdf")]
    assert sorted(idx.reconcile_orphans(once, orders).collect()) == sorted(once.collect())


def test_run_status_precedence(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    t1 = t0 + dt.timedelta(minutes=5)
    rows = [
        ("r1", "doc", "list", "success", True, t0, t1), ("r1", "doc", "move", "failed", None, t0, t1),
        ("r2", "doc", "a", "failed", None, t0, t1), ("r2", "doc", "b", "upstream_failed", None, None, None),
        ("r3", "doc", "a", "success", None, t0, t1), ("r3", "doc", "b", "upstream_failed", None, None, None),
        ("r4", "doc", "a", "success", False, t0, t1), ("r4", "doc", "b", "skipped", None, None, None),
        ("r5", "doc", "a", "skipped", None, None, None),
    ]
    got = {r["run_id"]: (r["status"], r["started_at"], r["ended_at"])
           for r in runs.run_status(spark.createDataFrame(rows, STEP_OUTCOMES)).collect()}
    naive0, naive1 = t0.replace(tzinfo=None), t1.replace(tzinfo=None)
    assert got == {
        "r1": ("NO_OP", naive0, naive1), "r2": ("FAILED", naive0, naive1), "r3": ("UPSTREAM_FAILED", naive0, naive1),
        "r4": ("SUCCESS", naive0, naive1), "r5": ("SUCCESS", None, None),
    }
    audit = runs.audit_rows(runs.run_status(spark.createDataFrame(rows, STEP_OUTCOMES))).filter("run_id = 'r1'").first()
    assert audit["task_id"] == "log_dag_run" and audit["execution_date"] == dt.date(2024, 1, 1)


def test_failure_trend_and_persistence(spark):
    base = dt.datetime(2024, 1, 3, tzinfo=UTC)  # a Wednesday
    rows = [("orders", "a", "O1", "x", f"r{i}", base + dt.timedelta(days=7 * i)) for i in range(3)]
    rows += [("orders", "a", None, "x", "r0", base), ("orders", "a", "UNKNOWN", "x", "r1", base)]
    df = spark.createDataFrame(rows, DQ_FAILURES)
    weeks = {r["week"]: (r["failures"], r["distinct_records"]) for r in hk.failure_trend(df).collect()}
    assert weeks[dt.date(2024, 1, 1)] == (3, 2)
    persistent = hk.persistent_failures(df).collect()
    assert [(r["record_id"], r["runs"]) for r in persistent] == [("O1", 3)]
