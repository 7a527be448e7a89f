"""Document-archival reports over the landing listing, the manifest, the orders and the index."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.operators import documents as docs
from vellum.operators import index as idx
from vellum.operators.incidents import failure_incidents
from vellum.operators.near_names import near_names
from vellum.plans.context import DEFAULT_AS_OF, DEFAULT_RUN_ID, Tables


def list_landing_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Landing objects that are invoice candidates (base name ends in '.pdf')."""
    listing = Tables(spark, tables).table("invoice_files")
    return docs.landing_candidates(listing).select("path", "file_name", "size_bytes")


def _candidates(t: Tables) -> DataFrame:
    return docs.landing_candidates(t.table("invoice_files"))


def _new(t: Tables) -> DataFrame:
    return docs.new_documents(_candidates(t), t.table("pdf_index"))


def new_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Candidates with no VALID index row, one path per base name."""
    return _new(Tables(spark, tables)).select("path", "file_name")


def parse_invoice_names(spark: SparkSession, tables: str) -> DataFrame:
    """Order id and date from each candidate's file name."""
    t = Tables(spark, tables)
    return docs.parse_invoice_names(_candidates(t)).select("path", "file_name", "name_order_id", "filename_order_date")


def extract_content_order_id(spark: SparkSession, tables: str) -> DataFrame:
    """Order id printed on page 1 of each candidate."""
    t = Tables(spark, tables)
    return docs.extract_content_order_id(_candidates(t)).select("path", "file_name", "content_order_id")


def invoice_content_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Candidates whose page-1 order id disagrees with the id in their file name."""
    t = Tables(spark, tables)
    both = docs.extract_content_order_id(docs.parse_invoice_names(_candidates(t)))
    return both.filter(
        F.col("name_order_id").isNotNull()
        & F.col("content_order_id").isNotNull()
        & (F.col("name_order_id") != F.col("content_order_id"))
    ).select("path", "file_name", "name_order_id", "content_order_id")


def _classified(t: Tables) -> DataFrame:
    return docs.classify(_new(t), t.curated("pdf_manifest"), t.curated("orders"))


def classify_documents(spark: SparkSession, tables: str) -> DataFrame:
    """VALID, INVALID or ORPHAN for each new landing PDF."""
    return _classified(Tables(spark, tables)).select(
        "path", "file_name", "order_id", "filename_order_date", "content_order_id", "status"
    )


def route_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Archive or quarantine destination of each classified PDF."""
    return docs.route(_classified(Tables(spark, tables))).drop("fetch_error")


def append_pdf_index(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Index rows of a run in which a move fails exactly when the file could not be fetched."""
    routed = docs.route(_classified(Tables(spark, tables)))
    return docs.index_rows(docs.expected_moves(routed), run_id, as_of)


def document_run_counts(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Counts a document run reports: listed, already valid, to process, valid, failed."""
    t = Tables(spark, tables)
    classified = _classified(t)
    indexed = docs.index_rows(docs.expected_moves(docs.route(classified)), run_id, as_of)
    return docs.run_counts(_candidates(t), t.table("pdf_index"), _new(t), classified, indexed)


def preflight_check(spark: SparkSession, tables: str) -> DataFrame:
    """Guard counts before a document run and the first failing check."""
    t = Tables(spark, tables)
    return docs.preflight(t.curated("orders"), t.curated("pdf_manifest"), t.table("invoice_files"))


def archived_file_names(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct file names with at least one VALID index row."""
    return idx.archived_names(Tables(spark, tables).table("pdf_index"))


def find_archived_documents(spark: SparkSession, tables: str, order_ids: DataFrame | None = None) -> DataFrame:
    """Archived invoices of the given orders (default: every curated order)."""
    t = Tables(spark, tables)
    if order_ids is None:
        order_ids = t.curated("orders").select("order_id")
    return idx.find_archived(t.table("pdf_index"), order_ids)


def orphan_report(spark: SparkSession, tables: str) -> DataFrame:
    """Files whose latest attempt is ORPHAN."""
    return idx.orphan_report(Tables(spark, tables).table("pdf_index"))


def quarantine_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Files whose latest attempt is INVALID or FAILED."""
    return idx.quarantine_backlog(Tables(spark, tables).table("pdf_index"))


def reconcile_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """The document index with ORPHAN attempts promoted when their order has arrived."""
    t = Tables(spark, tables)
    return idx.reconcile_orphans(t.table("pdf_index"), t.curated("orders"))


def order_archive_status(spark: SparkSession, tables: str) -> DataFrame:
    """Per curated order: manifest lines, archive flag, latest attempt and follow-up state."""
    t = Tables(spark, tables)
    return idx.order_archive_status(t.curated("orders"), t.curated("pdf_manifest"), t.table("pdf_index"))


def manifest_without_file(spark: SparkSession, tables: str, as_of_date=DEFAULT_AS_OF.date()) -> DataFrame:
    """Invoices the manifest announces that never reached the landing zone or the index."""
    t = Tables(spark, tables)
    return idx.manifest_without_file(t.curated("pdf_manifest"), t.table("invoice_files"), t.table("pdf_index"), as_of_date)


def invoice_order_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Landing invoices whose printed date or total disagrees with their curated order."""
    t = Tables(spark, tables)
    return docs.invoice_order_mismatch(_candidates(t), t.curated("orders"))


def skipped_landing_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Landing invoices whose name is already archived, flagging those changed since."""
    t = Tables(spark, tables)
    return docs.skipped_documents(_candidates(t), t.table("pdf_index"))


def archive_volume_by_month(spark: SparkSession, tables: str, run_id: str = DEFAULT_RUN_ID, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Files and bytes a document run archives, quarantines or fails to move, per order month."""
    return docs.archive_volume(append_pdf_index(spark, tables, run_id, as_of), _new(Tables(spark, tables)))


def index_repeated_attempts(spark: SparkSession, tables: str) -> DataFrame:
    """Attempts that stand in the index more than once for the same file and run."""
    return idx.repeated_attempts(Tables(spark, tables).table("pdf_index"))


def near_manifest_names(spark: SparkSession, tables: str) -> DataFrame:
    """Manifest names within two typing errors of new landing files that have no manifest line."""
    t = Tables(spark, tables)
    manifest = t.curated("pdf_manifest").select(F.col("file_name").alias("manifest_name"), "order_id")
    unnamed = new_documents(spark, tables).join(manifest, F.col("file_name") == F.col("manifest_name"), "left_anti")
    pairs = near_names(unnamed, manifest, "file_name", "manifest_name")
    return pairs.join(manifest, "manifest_name").select("file_name", "manifest_name", "distance", "order_id")


def archive_failure_incidents(spark: SparkSession, tables: str, gap_minutes: int = 60) -> DataFrame:
    """Failed attempts to move invoices, grouped into incidents by time."""
    return failure_incidents(Tables(spark, tables).table("pdf_index"), gap_minutes)
