"""Versioned tables on made-up failure-log rows: a failed write leaves the last good version
readable; appends replace their partitions; reads see in-place appends."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vellum.schemas import DQ_FAILURES
from vellum.sources.warehouse import Warehouse, table_schema

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def failures(spark, run, n):
    return spark.createDataFrame([("orders", "r", f"O{i}", "x", run, T) for i in range(n)], DQ_FAILURES)


def test_failed_write_keeps_the_last_good_version(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace("dq_failures", failures(spark, "run-1", 3))
    broken = failures(spark, "run-2", 2).withColumn(
        "reason", F.when(F.col("record_id") == "O1", F.raise_error(F.lit("lost input"))).otherwise(F.col("reason"))
    )
    with pytest.raises(Exception, match="lost input"):
        wh.replace("dq_failures", broken)
    assert wh.versions("dq_failures") == [1]
    assert wh.read("dq_failures").count() == 3
    wh.replace("dq_failures", failures(spark, "run-2", 2))
    assert len(wh.versions("dq_failures")) == 2
    assert wh.read("dq_failures").count() == 2


def test_appends_replace_their_run_and_are_seen_by_readers(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("dq_failures", failures(spark, "run-1", 3))
    seen = wh.read("dq_failures")
    assert seen.count() == 3
    wh.append("dq_failures", failures(spark, "run-2", 2))
    wh.append("dq_failures", failures(spark, "run-1", 1))  # a rerun of run-1 replaces its rows
    other = Warehouse(spark, scratch)
    other.append("dq_failures", failures(spark, "run-3", 4))  # written by another handle
    counts = {r["run_id"]: r["count"] for r in wh.read("dq_failures").groupBy("run_id").count().collect()}
    assert counts == {"run-1": 1, "run-2": 2, "run-3": 4}


def test_runs_of_one_day_share_its_folder(spark, scratch):
    wh = Warehouse(spark, scratch)
    days = [T + dt.timedelta(days=n % 2) for n in range(40)]
    index = [(f"{n}.pdf", None, None, None, None, None, "VALID", f"run-{n}" if n else None, day) for n, day in enumerate(days)]
    wh.replace("pdf_index", spark.createDataFrame(index, table_schema("pdf_index")).coalesce(1))
    assert len(wh.read("pdf_index").inputFiles()) == 2
    again = [(name, *rest[:-3], "FAILED", *rest[-2:]) for name, *rest in index[:3]]
    again.append(("2.pdf", None, None, None, None, None, "FAILED", "run-2", T + dt.timedelta(days=5)))  # another day: an addition
    wh.append("pdf_index", spark.createDataFrame(again, table_schema("pdf_index")))
    expected = [(r[0], r[6], r[7]) for r in again + index[3:]]
    assert sorted(map(str, expected)) == sorted(str((r["file_name"], r["status"], r["run_id"])) for r in wh.read("pdf_index").collect())


def test_an_uncommitted_version_is_ignored_and_never_reused(spark, scratch):
    import os

    wh = Warehouse(spark, scratch)
    wh.replace("dq_failures", failures(spark, "run-1", 3))
    # What a writer killed mid-job leaves behind: a version folder without _SUCCESS.
    os.makedirs(os.path.join(scratch, "dq_failures", "v=000002", "part"), exist_ok=True)
    assert wh.versions("dq_failures") == [1]
    assert wh.read("dq_failures").count() == 3
    wh.replace("dq_failures", failures(spark, "run-2", 2))
    assert wh.versions("dq_failures") == [1, 3]
    assert wh.read("dq_failures").count() == 2


def test_logs_are_pruned_by_their_dates(spark, scratch):
    wh = Warehouse(spark, scratch)
    days = [dt.datetime(2024, 1, n, 12, tzinfo=dt.timezone.utc) for n in (1, 2, 3)]
    index = [(f"{n}.pdf", None, None, None, None, None, "VALID", "run", day) for n, day in enumerate(days)]
    audit = [("run", "load", None, "SUCCESS", day, day, day.date()) for day in days]
    wh.replace("pdf_index", spark.createDataFrame(index, table_schema("pdf_index")))
    wh.replace("audit_log", spark.createDataFrame(audit, table_schema("audit_log")))
    for table, column in (("pdf_index", "processed_date"), ("audit_log", "execution_date")):
        recent = wh.read(table, with_partitions=True).filter(F.col(column) > F.lit(dt.date(2024, 1, 2)))
        plan = recent._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(" + column in plan and len(recent.inputFiles()) == 3 and recent.count() == 1
