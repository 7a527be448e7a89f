"""Invoice validation: find new landing PDFs, check them, route them and index the attempt.

The whole flow is a Spark plan over a *listing* DataFrame with one row per landing object
(``path, file_name, size_bytes`` and, once fetched, ``page1_text`` and ``fetch_error``).
Lookups against the manifest and the orders are joins, not driver-side dictionaries, so
millions of files are validated in parallel.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.functions import capture, exact_difference, parse_decimal
from vellum.functions.text import WHITESPACE_CLASS
from vellum.operators.index import archived_names, latest_attempts

# Invoice naming rule: invoice_O<digits>_<yyyymmdd>.pdf, anchored at both ends.
INVOICE_NAME = r"^invoice_(O\d+)_(\d{8})\.pdf\z"
# Page-1 label: the first "Order ID:", any white space, then the id up to the next white space.
_VALUE = rf"{WHITESPACE_CLASS}*([^\s\p{{Z}}\x{{1C}}-\x{{1F}}\x{{85}}]+)"
ORDER_ID_LABEL = f"Order ID:{_VALUE}"
DATE_LABEL = f"Date:{_VALUE}"
TOTAL_LABEL = f"Total due:{_VALUE}"

VALID, INVALID, ORPHAN, FAILED = "VALID", "INVALID", "ORPHAN", "FAILED"
ARCHIVE_PREFIX = "archive/pdfs/"
QUARANTINE_PREFIX = "quarantine/pdfs/"
QUARANTINE_ROOT = "quarantine/"
DOCUMENT_TYPE = "INVOICE"


def landing_candidates(listing: DataFrame) -> DataFrame:
    """Objects whose base name ends in '.pdf' (case-sensitive), sub-folders included."""
    return listing.filter(F.col("file_name").endswith(".pdf"))


def new_documents(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Candidates with no VALID index row, one per base name (the smallest path).

    The smallest path is chosen with ``min(struct(path, ...))`` so the rest of the row
    travels with it in a single partially combined aggregate.
    """
    unseen = candidates.join(archived_names(index), on="file_name", how="left_anti")
    carried = [c for c in unseen.columns if c not in ("file_name", "path")]
    first = F.min(F.struct(F.col("path"), *[F.col(c) for c in carried])).alias("__first")
    return unseen.groupBy("file_name").agg(first).select(
        F.col("__first.path").alias("path"), "file_name", *[F.col(f"__first.{c}").alias(c) for c in carried]
    )


def name_parts(file_name: Column) -> tuple[Column, Column]:
    """(order id, eight-digit date) from an invoice file name, both NULL on a miss."""
    return capture(file_name, INVOICE_NAME, 1), capture(file_name, INVOICE_NAME, 2)


def parse_invoice_names(docs: DataFrame) -> DataFrame:
    """Add ``name_order_id`` and ``filename_order_date`` from the file name."""
    order_id, order_date = name_parts(F.col("file_name"))
    return docs.withColumn("name_order_id", order_id).withColumn("filename_order_date", order_date)


def content_order_id(page1_text: Column) -> Column:
    """The id printed after the first 'Order ID:' label of page 1; punctuation is kept."""
    return capture(page1_text, ORDER_ID_LABEL, 1)


def extract_content_order_id(docs: DataFrame) -> DataFrame:
    return docs.withColumn("content_order_id", content_order_id(F.col("page1_text")))


def classify(docs: DataFrame, manifest: DataFrame, orders: DataFrame) -> DataFrame:
    """Decide VALID, INVALID or ORPHAN per document; the first matching rule wins.

    1. the file could not be fetched -> INVALID, with no order id or date;
    2. no manifest line, or it names no order -> INVALID;
    3. the manifest's order is not a curated order -> ORPHAN;
    4. the file-name id differs from the manifest's, an unparsed name included -> INVALID;
    5. page 1 shows an id that differs from the manifest's -> INVALID;
    6. otherwise VALID, also when page 1 could not be read.
    """
    named = extract_content_order_id(parse_invoice_names(docs))
    lines = manifest.select("file_name", F.col("order_id").alias("manifest_order_id"))
    known = (
        orders.filter(F.col("order_id").isNotNull())
        .select(F.col("order_id").alias("manifest_order_id"))
        .distinct()
        .withColumn("__known", F.lit(True))
    )
    joined = named.join(lines, on="file_name", how="left").join(known, on="manifest_order_id", how="left")
    manifest_id = F.col("manifest_order_id")
    fetch_failed = F.col("fetch_error").isNotNull()
    status = (
        F.when(fetch_failed, F.lit(INVALID))
        .when(manifest_id.isNull(), F.lit(INVALID))
        .when(F.col("__known").isNull(), F.lit(ORPHAN))
        .when(~F.col("name_order_id").eqNullSafe(manifest_id), F.lit(INVALID))
        .when(F.col("content_order_id").isNotNull() & (F.col("content_order_id") != manifest_id), F.lit(INVALID))
        .otherwise(F.lit(VALID))
    )
    return joined.select(
        "path",
        "file_name",
        F.when(~fetch_failed, F.coalesce(manifest_id, F.col("name_order_id"))).alias("order_id"),
        F.when(~fetch_failed, F.col("filename_order_date")).alias("filename_order_date"),
        "content_order_id",
        status.alias("status"),
        *[c for c in ("fetch_error",) if c in named.columns],
    )


def archive_destination() -> Column:
    """archive/pdfs/<yyyy>/<mm>/<order>/<name>; NULL without an order id or a date in the name."""
    date = F.col("filename_order_date")
    return F.concat(
        F.lit(ARCHIVE_PREFIX), F.substring(date, 1, 4), F.lit("/"), F.substring(date, 5, 2), F.lit("/"),
        F.col("order_id"), F.lit("/"), F.col("file_name"),
    )


def route(classified: DataFrame) -> DataFrame:
    """Destination per document: its archive path when VALID, else quarantine/pdfs/<name>."""
    destination = F.when(F.col("status") == VALID, archive_destination()).otherwise(F.concat(F.lit(QUARANTINE_PREFIX), F.col("file_name")))
    return classified.select(
        "file_name",
        F.col("path").alias("source"),
        destination.alias("destination"),
        "order_id",
        "filename_order_date",
        "status",
        *[c for c in ("fetch_error",) if c in classified.columns],
    )


def expected_moves(routed: DataFrame) -> DataFrame:
    """Move outcomes known without touching storage: a file that could not be fetched fails."""
    return routed.withColumn("moved", F.col("fetch_error").isNull())


def index_rows(moved: DataFrame, run_id: str, as_of: datetime) -> DataFrame:
    """One document-index row per attempted file.

    ``moved`` is the outcome of the copy-then-delete; a failed move marks the file FAILED
    with no archive path, otherwise the routed status and destination are kept.
    """
    ok = F.col("moved")
    return moved.select(
        "file_name",
        "order_id",
        F.when(ok, F.col("destination")).alias("archive_path"),
        F.lit(DOCUMENT_TYPE).alias("document_type"),
        "filename_order_date",
        F.lit(None).cast("string").alias("content_order_date"),
        F.when(ok, F.col("status")).otherwise(F.lit(FAILED)).alias("status"),
        F.lit(run_id).alias("run_id"),
        F.lit(as_of).cast("timestamp").alias("processed_at"),
    )


def preflight(orders: DataFrame, manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """One row of guard counts and the first failing check ('orders', 'manifest', 'landing')."""
    def count_as(df: DataFrame, name: str) -> DataFrame:
        out = df.agg(F.count(F.lit(1)).alias(name))
        for other in ("orders_count", "manifest_count", "landing_count"):
            if other != name:
                out = out.withColumn(other, F.lit(None).cast("bigint"))
        return out.select("orders_count", "manifest_count", "landing_count")

    counts = (
        count_as(orders, "orders_count")
        .unionByName(count_as(manifest, "manifest_count"))
        .unionByName(count_as(listing, "landing_count"))
        .agg(*[F.max(c).alias(c) for c in ("orders_count", "manifest_count", "landing_count")])
    )
    failed = (
        F.when(F.col("orders_count") == 0, F.lit("orders"))
        .when(F.col("manifest_count") == 0, F.lit("manifest"))
        .when(F.col("landing_count") == 0, F.lit("landing"))
    )
    return counts.withColumn("failed_check", failed)


def run_counts(
    candidates: DataFrame, index: DataFrame, new: DataFrame, classified: DataFrame, indexed: DataFrame
) -> DataFrame:
    """One row: files listed, already archived, to process, classified VALID, index FAILED.

    The five counts come from one global aggregate over tagged rows, so every input is
    scanned once and only one row reaches the driver.
    """
    archived = archived_names(index).withColumn("__valid", F.lit(True))
    listed = candidates.select("file_name").join(archived, on="file_name", how="left").select(
        F.lit("listed").alias("tag"), F.col("__valid").isNotNull().alias("flag")
    )
    tagged = (
        listed.unionByName(new.select(F.lit("new").alias("tag"), F.lit(True).alias("flag")))
        .unionByName(classified.select(F.lit("classified").alias("tag"), (F.col("status") == VALID).alias("flag")))
        .unionByName(indexed.select(F.lit("indexed").alias("tag"), (F.col("status") == FAILED).alias("flag")))
    )
    tag = F.col("tag")
    return tagged.agg(
        F.count_if(tag == "listed").alias("listed"),
        F.count_if((tag == "listed") & F.col("flag")).alias("already_valid"),
        F.count_if(tag == "new").alias("to_process"),
        F.count_if((tag == "classified") & F.col("flag")).alias("valid"),
        F.count_if((tag == "indexed") & F.col("flag")).alias("failed"),
    )


def invoice_order_mismatch(candidates: DataFrame, orders: DataFrame) -> DataFrame:
    """Invoices whose printed date or total disagrees with the order their name points to.

    Totals may differ by up to 1.  A date or total that is missing or unreadable on either
    side is no disagreement.
    """
    printed_date = capture("page1_text", DATE_LABEL)
    printed = parse_invoice_names(candidates).select(
        "path",
        "file_name",
        F.col("name_order_id").alias("order_id"),
        F.when(printed_date.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(printed_date, "yyyy-MM-dd")).alias("content_order_date"),
        parse_decimal(capture("page1_text", TOTAL_LABEL)).alias("content_total"),
    )
    joined = printed.join(orders.select("order_id", "order_date", "order_total"), on="order_id", how="inner")
    other_date = F.col("content_order_date") != F.col("order_date")
    other_total = F.abs(exact_difference("content_total", "order_total")) > 1
    return joined.filter(F.coalesce(other_date, F.lit(False)) | F.coalesce(other_total, F.lit(False))).select(
        "path", "file_name", "order_id", "content_order_date", "order_date", "content_total", "order_total"
    )


def skipped_documents(candidates: DataFrame, index: DataFrame) -> DataFrame:
    """Candidates that runs skip because their name is archived, and whether they changed since."""
    archived = index.filter(F.col("status") == VALID).groupBy("file_name").agg(F.max("processed_at").alias("archived_at"))
    changed = F.coalesce(F.col("modified_at") > F.col("archived_at"), F.lit(False))
    return candidates.join(archived, on="file_name", how="inner").select(
        "path", "file_name", "size_bytes", "modified_at", "archived_at", changed.alias("changed_since")
    )


def archive_volume(indexed: DataFrame, new: DataFrame) -> DataFrame:
    """Files and bytes of a run's index rows per order month and status.

    ``new`` holds the one landing object per file name that the run took, with its size.
    """
    date = F.col("filename_order_date")
    month = F.concat(F.substring(date, 1, 4), F.lit("-"), F.substring(date, 5, 2))
    sized = indexed.join(new.select("file_name", "size_bytes"), on="file_name", how="inner")
    return sized.groupBy(month.alias("month"), "status").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes")
    )


def late_archivals(reconciled: DataFrame) -> DataFrame:
    """Moves out of quarantine for files whose latest attempt became VALID after the fact.

    ``reconciled`` is the document index after orphans were promoted.  Files without a date in
    their name have no archive path and stay where they are.
    """
    latest = latest_attempts(reconciled, ["run_id", "status"]).filter(
        (F.col("status") == VALID) & F.col("archive_path").startswith(QUARANTINE_ROOT)
    )
    return latest.select(
        "file_name", "order_id", F.col("archive_path").alias("source"), archive_destination().alias("destination"),
        "filename_order_date", "status",
    ).filter(F.col("destination").isNotNull())


def with_new_paths(index: DataFrame, moved: DataFrame) -> DataFrame:
    """The index with ``destination`` in place of the quarantine path of every moved file."""
    paths = moved.select("file_name", "destination")
    path = F.when(
        F.col("archive_path").startswith(QUARANTINE_ROOT), F.coalesce("destination", "archive_path")
    ).otherwise(F.col("archive_path"))
    joined = index.join(paths, on="file_name", how="left")
    return joined.select(*[path.alias(c) if c == "archive_path" else F.col(c) for c in index.columns])
