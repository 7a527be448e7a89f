"""End-to-end jobs: weekly structured load, document archival run, weekly housekeeping.

Each job reads and writes a :class:`~vellum.sources.warehouse.Warehouse` and records one
audit row per run, whose status comes from the outcomes of its steps.  Jobs are safe to
rerun with the same ``run_id``: curated tables are rebuilt as new versions, and the
failure log, document index, weekly summary and audit log replace that run's rows.
"""

from __future__ import annotations

import time as _time
from collections.abc import Callable
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.functions import month_start
from vellum.operators import documents as docs
from vellum.operators import housekeeping as hk
from vellum.operators import index as idx
from vellum.operators import quality, runs
from vellum.operators.landing import line_counts, line_fingerprints
from vellum.operators.merge import apply_changed_days, changed_records
from vellum.schemas import ENTITIES, STEP_OUTCOMES
from vellum.session import materialize
from vellum.sources.files import fetch_documents, list_objects, move_files
from vellum.sources.landing import read_landing_csv
from vellum.sources.warehouse import APPLIED_BATCHES, Warehouse

STRUCTURED_LOAD = "structured_load"
DOCUMENT_ARCHIVAL = "document_archival"
HOUSEKEEPING = "housekeeping"


class RunFailed(RuntimeError):
    """A job stopped on a failed guard or step; its audit row says FAILED."""


class StepLog:
    """Outcomes of one run's steps, kept on the driver (one row per step) for the audit row.

    Step times start at the run's logical ``as_of`` and advance by each step's measured
    duration, so a run's audit row is dated by its logical time.
    """

    def __init__(self, run_id: str, dag_id: str, as_of: datetime):
        self.run_id, self.dag_id = run_id, dag_id
        self.clock = as_of
        self.rows: list[tuple] = []
        self.no_new_files: bool | None = None

    @contextmanager
    def step(self, task_id: str):
        started = self.clock
        t0 = _time.monotonic()
        state = "success"
        try:
            yield
        except Exception:
            state = "failed"
            raise
        finally:
            self.clock = started + timedelta(seconds=round(_time.monotonic() - t0, 3))
            self.rows.append((self.run_id, self.dag_id, task_id, state, self.no_new_files, started, self.clock))

    def outcomes(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, STEP_OUTCOMES)


def record_run(wh: Warehouse, log: StepLog) -> DataFrame:
    """Append the run's audit row, replacing an earlier row of the same run.

    A run that ran no step (for example one found already indexed) logs nothing.
    """
    rows = runs.audit_rows(runs.run_status(log.outcomes(wh.spark)))
    if log.rows:
        wh.replace_rows("audit_log", rows, ["dag_id", "run_id"])
    return rows


def _with_audit(wh: Warehouse, log: StepLog, body: Callable[[], DataFrame]) -> DataFrame:
    try:
        return body()
    finally:
        record_run(wh, log)


# -- weekly structured load ------------------------------------------------------------


def land_raw(spark: SparkSession, landing_root: str, wh: Warehouse) -> DataFrame:
    """Replace each entity's raw table by its landing CSVs; returns lines per entity and ingestion day.

    Days that are no longer in the landing folder are withdrawn.  Every declared column is
    selected when writing, so the strict CSV parser checks the field count of every line.
    """
    for name, entity in ENTITIES.items():
        wh.replace(f"raw_{name}", read_landing_csv(spark, f"{landing_root.rstrip('/')}/{name}", entity))
    return line_counts({name: wh.read(f"raw_{name}") for name in ENTITIES})


class AppliedDays:
    """Which content of each ingestion day the curated tables reflect.

    The list has one entry for each entity and day, so it is compared on the driver.
    """

    def __init__(self, wh: Warehouse, raw: dict[str, DataFrame]):
        self.wh = wh
        applied = wh.read("applied_batches")
        self.old = {} if applied is None else self._days(applied)
        self.new = self._days(line_fingerprints(raw))

    @staticmethod
    def _days(df: DataFrame) -> dict[tuple, tuple]:
        return {(r["entity"], r["_ingest_date"]): (r["line_count"], r["fingerprint"]) for r in df.collect()}

    def changed(self, entity: str) -> list[date]:
        """Days whose lines are new, altered or withdrawn since the last load."""
        keys = self.old.keys() | self.new.keys()
        return sorted(k[1] for k in keys if k[0] == entity and self.old.get(k) != self.new.get(k))

    def _store(self, days: dict[tuple, tuple], run_id: str) -> None:
        rows = [(entity, day, run_id, *content) for (entity, day), content in days.items()]
        self.wh.replace("applied_batches", self.wh.spark.createDataFrame(rows, APPLIED_BATCHES))

    def begin(self, run_id: str) -> None:
        """Mark the changed days as unsettled, so that a load that stops half-way applies them again."""
        keys = self.old.keys() | self.new.keys()
        self._store({k: self.old[k] if self.old.get(k) == self.new.get(k) else (None, None) for k in keys}, run_id)

    def finish(self, run_id: str) -> None:
        self._store(self.new, run_id)


def null_key_entities(raw: dict[str, DataFrame]) -> list[str]:
    """Entities with a NULL key line, found in one pass that stops at the first hit."""
    probes = [
        df.filter(F.col(ENTITIES[name].key).isNull()).select(F.lit(name).alias("entity")).limit(1)
        for name, df in raw.items()
    ]
    if not probes:
        return []
    return sorted({r["entity"] for r in reduce(DataFrame.unionByName, probes).collect()})


def structured_load(
    spark: SparkSession, landing_root: str, warehouse_root: str, run_id: str, as_of: datetime
) -> DataFrame:
    """Land six extracts, upsert them into curated tables, run the checks, log the run.

    The landing folder holds everything that the source stands by.  Days whose lines differ from the
    last load's are applied again, and records whose lines were withdrawn disappear, so the
    curated tables always equal a pass over the whole delivery.

    Returns the failure-log rows of ``run_id``.  A NULL key in any entity fails the run
    before any curated table changes.
    """
    wh = Warehouse(spark, warehouse_root)
    log = StepLog(run_id, STRUCTURED_LOAD, as_of)

    def body() -> DataFrame:
        with log.step("load_raw_tables"):
            land_raw(spark, landing_root, wh)
        raw = {name: wh.read(f"raw_{name}") for name in ENTITIES}
        days = AppliedDays(wh, raw)
        changed = {name: days.changed(name) for name in ENTITIES}
        with log.step("check_keys"):
            bad = null_key_entities({name: df.filter(F.col("_ingest_date").isin(*changed[name])) for name, df in raw.items() if changed[name]})
            if bad:
                raise RunFailed(f"NULL keys in landing {', '.join(bad)}; no curated table was changed")
        days.begin(run_id)
        for name, entity in ENTITIES.items():
            with log.step(f"merge_{name}"):
                if changed[name] or not wh.exists(name):
                    wh.replace(name, apply_changed_days(entity, wh.read(name), raw[name], changed[name]))
        days.finish(run_id)
        with log.step("run_dq_checks"):
            curated = {name: wh.read(name) for name in ENTITIES}
            wh.append("dq_failures", quality.run_checks(curated, run_id, as_of))
        return wh.read("dq_failures").filter(F.col("run_id") == run_id)

    return _with_audit(wh, log, body)


def reload_extracts(
    spark: SparkSession, landing_root: str, warehouse_root: str, run_id: str, as_of: datetime
) -> DataFrame:
    """Load extracts that the source has corrected, and report which curated records changed."""
    wh = Warehouse(spark, warehouse_root)
    versions = {name: wh.versions(name) for name in ENTITIES}
    before = {name: wh.read(name) for name in ENTITIES}
    structured_load(spark, landing_root, warehouse_root, run_id, as_of)
    touched = {name: wh.read(name) for name in ENTITIES if wh.versions(name) != versions[name]}
    if not touched:
        return spark.createDataFrame([], "entity string, record_id string, change string")
    return changed_records(before, touched)


ORDER_TABLES = ("orders", "order_items", "payments", "returns")


def archive_old_orders(spark: SparkSession, warehouse_root: str, before: date) -> DataFrame:
    """Move orders dated before a day, with all that belongs to them, into long-term tables.

    The rows are written to ``archive_<table>`` unchanged and looked up there before anything is
    removed.  A run that stopped in between can be repeated: a record that the archive already
    holds is replaced, not doubled.  Orders without a date stay, as do records of no curated order.
    If a corrected extract brings an archived record back, the next run moves it again.

    Returns the moved records: ``entity, record_id, order_id, order_month``.
    """
    wh = Warehouse(spark, warehouse_root)
    curated = {name: wh.read(name) for name in ORDER_TABLES}
    old = materialize(
        curated["orders"].filter(F.col("order_date") < F.lit(before)).select("order_id", month_start("order_date").alias("order_month")), "old-orders"
    )
    moved, records = {}, []
    for name, df in curated.items():
        moved[name] = df.join(old.select("order_id"), "order_id", "left_semi").select(*df.columns)
        keys = df.select(F.col(ENTITIES[name].key).alias("record_id"), "order_id") if name != "orders" else df.select(F.col("order_id").alias("record_id"), "order_id")
        records.append(keys.join(old, "order_id").select(F.lit(name).alias("entity"), "record_id", "order_id", "order_month"))
    records = materialize(reduce(DataFrame.unionByName, records), "moved-records")
    if old.isEmpty():
        return records
    for name, rows in moved.items():
        wh.replace_rows(f"archive_{name}", rows, [ENTITIES[name].key])
    lost = [name for name, rows in moved.items() if not rows.exceptAll(wh.read(f"archive_{name}")).isEmpty()]
    if lost:
        raise RunFailed(f"the archive lacks rows of {', '.join(lost)}; nothing was removed")
    for name in reversed(ORDER_TABLES):  # orders last: they tell which records belong to them
        wh.replace(name, curated[name].join(old.select("order_id"), "order_id", "left_anti").select(*curated[name].columns))
    return records


# -- document archival -----------------------------------------------------------------


def document_run(
    spark: SparkSession,
    warehouse_root: str,
    listing: DataFrame,
    store_root: str,
    run_id: str,
    as_of: datetime,
) -> DataFrame:
    """Validate new landing invoices, archive or quarantine them and index every attempt.

    ``listing`` has one row per landing object: ``path, file_name, size_bytes`` plus
    ``page1_text`` and ``fetch_error`` from fetching the bytes.  The routing plan is stored
    before any file moves; a run that stopped after moving resumes from it (see
    :func:`resume_document_run`).  Returns the index rows of the run.
    """
    wh = Warehouse(spark, warehouse_root)
    log = StepLog(run_id, DOCUMENT_ARCHIVAL, as_of)

    def body() -> DataFrame:
        if _indexed(wh, run_id):
            return _run_index(wh, run_id)
        if _planned(wh, run_id):
            return _finish(wh, store_root, run_id, as_of, log)
        with log.step("preflight_check"):
            guard = docs.preflight(wh.read_or_empty("orders"), wh.read_or_empty("pdf_manifest"), listing).first()
            if guard["failed_check"]:
                raise RunFailed(f"preflight failed: {guard['failed_check']} is empty")
        index = wh.read_or_empty("pdf_index")
        with log.step("list_new_pdfs"):
            new = docs.new_documents(docs.landing_candidates(listing), index)
            plan = docs.route(docs.classify(new, wh.read("pdf_manifest"), wh.read("orders")))
            wh.append("routing_plans", plan.withColumn("run_id", F.lit(run_id)))
            log.no_new_files = wh.read("routing_plans").filter(F.col("run_id") == run_id).isEmpty()
        if log.no_new_files:
            return wh.read_or_empty("pdf_index").limit(0)
        return _finish(wh, store_root, run_id, as_of, log)

    return _with_audit(wh, log, body)


def _indexed(wh: Warehouse, run_id: str) -> bool:
    index = wh.read("pdf_index")
    return index is not None and not index.filter(F.col("run_id") == run_id).isEmpty()


def _planned(wh: Warehouse, run_id: str) -> bool:
    plans = wh.read("routing_plans")
    return plans is not None and not plans.filter(F.col("run_id") == run_id).isEmpty()


def _run_index(wh: Warehouse, run_id: str) -> DataFrame:
    return wh.read("pdf_index").filter(F.col("run_id") == run_id)


def _finish(wh: Warehouse, store_root: str, run_id: str, as_of: datetime, log: StepLog) -> DataFrame:
    """Move the planned files, store the outcomes once, then index them."""
    plan = wh.read("routing_plans").filter(F.col("run_id") == run_id).drop("run_id")
    with log.step("move_files"):
        wh.append("move_outcomes", move_files(plan, store_root).withColumn("run_id", F.lit(run_id)))
    outcomes = wh.read("move_outcomes").filter(F.col("run_id") == run_id)
    with log.step("update_pdf_index"):
        wh.append("pdf_index", docs.index_rows(outcomes, run_id, as_of))
    return _run_index(wh, run_id)


def document_run_from_store(
    spark: SparkSession,
    warehouse_root: str,
    store_root: str,
    run_id: str,
    as_of: datetime,
    prefix: str = "landing/pdfs",
    extract=None,
) -> DataFrame:
    """A document run over what the store holds under ``prefix``.

    Objects are listed and fetched on executors; only files not yet archived are read, and
    page-1 text comes from ``extract`` (default: :func:`~vellum.sources.files.pdf_first_page_text`).
    """
    listing = list_objects(spark, store_root, prefix)
    unseen = docs.landing_candidates(listing).join(
        idx.archived_names(Warehouse(spark, warehouse_root).read_or_empty("pdf_index")), on="file_name", how="left_anti"
    )
    fetched = fetch_documents(unseen, store_root, extract) if extract else fetch_documents(unseen, store_root)
    full = listing.join(fetched.select("path", "page1_text", "fetch_error"), on="path", how="left")
    return document_run(spark, warehouse_root, full, store_root, run_id, as_of)


def resume_document_run(
    spark: SparkSession, warehouse_root: str, store_root: str, run_id: str, as_of: datetime
) -> DataFrame:
    """Finish a run from its stored routing plan; an already indexed run is left as it is."""
    wh = Warehouse(spark, warehouse_root)
    if _indexed(wh, run_id):
        return _run_index(wh, run_id)
    if not _planned(wh, run_id):
        raise RunFailed(f"no routing plan stored for run {run_id}")
    log = StepLog(run_id, DOCUMENT_ARCHIVAL, as_of)
    return _with_audit(wh, log, lambda: _finish(wh, store_root, run_id, as_of, log))


def archive_reconciled_orphans(
    spark: SparkSession, warehouse_root: str, store_root: str, run_id: str, as_of: datetime
) -> DataFrame:
    """Move invoices whose order has arrived from quarantine into the archive.

    Promotes orphans in the index, moves the files, and writes the new paths to the index.
    Returns the files moved by ``run_id``.  A run that stopped after its moves can be repeated:
    the index still holds the old paths, and a file found at its destination counts as moved.
    A file that cannot be moved keeps its quarantine path and is tried again by the next run.
    """
    wh = Warehouse(spark, warehouse_root)
    log = StepLog(run_id, DOCUMENT_ARCHIVAL, as_of)

    def body() -> DataFrame:
        index = idx.reconcile_orphans(wh.read_or_empty("pdf_index"), wh.read_or_empty("orders"))
        with log.step("move_files"):
            plan = docs.late_archivals(index).withColumn("fetch_error", F.lit(None).cast("string"))
            wh.append("move_outcomes", move_files(plan, store_root).withColumn("run_id", F.lit(run_id)))
        moved = wh.read("move_outcomes").filter((F.col("run_id") == run_id) & F.col("moved"))
        with log.step("update_pdf_index"):
            wh.replace("pdf_index", docs.with_new_paths(index, moved))
        return moved.select("file_name", "order_id", "source", "destination")

    return _with_audit(wh, log, body)


def verify_archive(spark: SparkSession, warehouse_root: str, store_root: str) -> DataFrame:
    """Lost files, leftover copies and files nobody indexed, in archive and quarantine."""
    files = reduce(DataFrame.unionByName, [list_objects(spark, store_root, prefix) for prefix in idx.STORED_UNDER])
    return idx.misplaced_files(Warehouse(spark, warehouse_root).read_or_empty("pdf_index"), files)


# -- weekly housekeeping ---------------------------------------------------------------


def housekeeping(
    spark: SparkSession,
    warehouse_root: str,
    ds: date,
    as_of: datetime,
    run_id: str,
    retention_days: int = 90,
) -> DataFrame:
    """Reconcile orphans, replace the week's failure summary, purge old audit rows.

    Returns the summary rows for ``ds``.  Running it twice for one ``ds`` leaves one summary.
    """
    wh = Warehouse(spark, warehouse_root)
    log = StepLog(run_id, HOUSEKEEPING, as_of)

    def body() -> DataFrame:
        with log.step("reconcile_orphan_pdfs"):
            index = wh.read("pdf_index")
            if index is not None:
                wh.replace("pdf_index", idx.reconcile_orphans(index, wh.read_or_empty("orders")))
        with log.step("dq_summary_report"):
            failures = wh.read("dq_failures", with_partitions=True)
            if failures is None:
                summary = hk.weekly_dq_summary(wh.read_or_empty("dq_failures"), ds)
            else:
                summary = hk.weekly_dq_summary(failures, ds, partition_date="checked_date")
            wh.append("dq_summary_weekly", summary)
        with log.step("purge_old_audit_logs"):
            audit = wh.read("audit_log")
            if audit is not None:
                wh.replace("audit_log", hk.purge_audit(audit, as_of, retention_days))
        return wh.read("dq_summary_weekly").filter(F.col("week_ending") == F.lit(ds))

    return _with_audit(wh, log, body)
