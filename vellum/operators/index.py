"""Queries over the document index: one row per attempt to process a file.

"Latest attempt" per file is chosen with ``max(struct(processed_at, ...))``, a partially
combined aggregate, so a file retried very often is never sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INDEX_COLUMNS = (
    "file_name",
    "order_id",
    "archive_path",
    "document_type",
    "filename_order_date",
    "content_order_date",
    "status",
    "run_id",
    "processed_at",
)


def latest_attempts(
    index: DataFrame, tiebreak: Sequence[str], totals: dict[str, Column] | None = None
) -> DataFrame:
    """Per file name, the index row with the latest ``processed_at``.

    Ties are broken by the greatest values of ``tiebreak`` (NULL lowest), then by the
    remaining columns, so the choice is deterministic.  ``totals`` maps output names to
    aggregates computed over all of the file's rows in the same pass.
    """
    totals = totals or {}
    rest = [c for c in INDEX_COLUMNS if c not in ("file_name", "processed_at", *tiebreak)]
    cols = ["processed_at", *tiebreak, *rest]
    ranked = F.struct(*[F.col(c) for c in cols])
    aggs = [F.max(ranked).alias("__latest"), *[agg.alias(name) for name, agg in totals.items()]]
    return index.groupBy("file_name").agg(*aggs).select(
        "file_name", *[F.col(f"__latest.{c}").alias(c) for c in cols], *totals
    )


def archived_names(index: DataFrame) -> DataFrame:
    """Distinct file names with at least one VALID attempt (status compared exactly)."""
    return index.filter((F.col("status") == "VALID") & F.col("file_name").isNotNull()).select("file_name").distinct()


def find_archived(index: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Archived invoices of the given orders: per file, the latest attempt if it is VALID.

    ``order_ids`` is a one-column DataFrame, so the lookup is a semi join however many
    orders are asked for.
    """
    wanted = index.join(order_ids.select(F.col(order_ids.columns[0]).alias("order_id")).distinct(), "order_id", "left_semi")
    latest = latest_attempts(wanted, ["run_id", "archive_path"])
    return latest.filter(F.col("status") == "VALID").select("order_id", "file_name", "archive_path", "processed_at")


def orphan_report(index: DataFrame) -> DataFrame:
    """Files whose latest attempt is ORPHAN, with the order they wait for and attempt count."""
    latest = latest_attempts(index, ["run_id", "status"], {"attempts": F.count(F.lit(1))})
    return latest.filter(F.col("status") == "ORPHAN").select("file_name", "order_id", "processed_at", "attempts")


def quarantine_backlog(index: DataFrame) -> DataFrame:
    """Files whose latest attempt is INVALID or FAILED, with attempt count and span."""
    latest = latest_attempts(
        index,
        ["run_id", "status"],
        {
            "attempts": F.count(F.lit(1)),
            "first_attempt_at": F.min("processed_at"),
            "last_attempt_at": F.max("processed_at"),
        },
    )
    return latest.filter(F.col("status").isin("INVALID", "FAILED")).select(
        "file_name", "status", "order_id", "attempts", "first_attempt_at", "last_attempt_at"
    )


def reconcile_orphans(index: DataFrame, orders: DataFrame) -> DataFrame:
    """Promote ORPHAN attempts to VALID when their order now exists; nothing else changes.

    Orders are reduced to distinct ids carrying a flag and left-joined, so every index row
    (repeats included) survives exactly once.  Applying it twice gives the same rows.
    """
    known = orders.filter(F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("__known", F.lit(True))
    joined = index.join(known, on="order_id", how="left")
    status = F.when((F.col("status") == "ORPHAN") & F.col("__known").isNotNull(), F.lit("VALID")).otherwise(
        F.col("status")
    )
    return joined.select(*[status.alias(c) if c == "status" else F.col(c) for c in INDEX_COLUMNS])


def order_archive_status(orders: DataFrame, manifest: DataFrame, index: DataFrame) -> DataFrame:
    """Per curated order: how many manifest lines name it, whether an invoice is archived,
    the status of its latest index attempt, and one state for follow-up lists.

    state: ARCHIVED (a VALID attempt exists), QUARANTINED (latest attempt INVALID or
    FAILED), ORPHAN (latest attempt ORPHAN), EXPECTED (manifest lines but no attempt yet),
    NO_INVOICE (neither).  Manifest lines and attempts are reduced per order before the
    joins, so every join sees one row per order id.
    """
    expected = manifest.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("manifest_lines")
    )
    ranked = F.struct("processed_at", "run_id", "status")
    attempts = index.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.bool_or(F.col("status") == "VALID").alias("archived"),
        F.max(ranked)["status"].alias("latest_status"),
        F.count(F.lit(1)).alias("attempts"),
    )
    joined = (
        orders.select("order_id")
        .join(expected, on="order_id", how="left")
        .join(attempts, on="order_id", how="left")
    )
    lines = F.coalesce(F.col("manifest_lines"), F.lit(0).cast("bigint"))
    archived = F.coalesce(F.col("archived"), F.lit(False))
    state = (
        F.when(archived, F.lit("ARCHIVED"))
        .when(F.col("latest_status").isin("INVALID", "FAILED"), F.lit("QUARANTINED"))
        .when(F.col("latest_status") == "ORPHAN", F.lit("ORPHAN"))
        .when(lines > 0, F.lit("EXPECTED"))
        .otherwise(F.lit("NO_INVOICE"))
    )
    return joined.select(
        "order_id",
        lines.alias("manifest_lines"),
        archived.alias("archived"),
        "latest_status",
        F.coalesce(F.col("attempts"), F.lit(0).cast("bigint")).alias("attempts"),
        state.alias("state"),
    )


def manifest_without_file(manifest: DataFrame, listing: DataFrame, index: DataFrame, as_of_date) -> DataFrame:
    """Manifest lines whose file is neither in the landing listing nor in the index:
    invoices announced but never received, with their age in days at ``as_of_date``."""
    seen = listing.select("file_name").unionByName(index.select("file_name")).filter(F.col("file_name").isNotNull())
    named = manifest.filter(F.col("file_name").isNotNull())
    missing = named.join(seen.distinct(), on="file_name", how="left_anti")
    return missing.select(
        "file_name",
        "order_id",
        "created_date",
        F.datediff(F.lit(as_of_date), F.col("created_date")).alias("age_days"),
    )


def repeated_attempts(index: DataFrame) -> DataFrame:
    """Attempts indexed more than once for the same file and run.

    ``distinct_versions`` is 1 for pure repeats and more when the copies contradict each other.
    Equal rows are counted first, so a row repeated very often is combined before the shuffle.
    """
    versions = index.groupBy(*INDEX_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    return (
        versions.groupBy("file_name", "run_id")
        .agg(F.sum("rows").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
        .filter(F.col("copies") >= 2)
    )


STORED_UNDER = ("archive/pdfs/", "quarantine/pdfs/")


def misplaced_files(index: DataFrame, files: DataFrame) -> DataFrame:
    """Where the document index and the stored files disagree: ``path`` and ``state``.

    MISSING: the current path of a document has no file.  LEFTOVER: a file lies at a path that the
    index names, but no longer as the current one.  UNINDEXED: the index does not name the path.
    A document's current path is that of its latest attempt that was stored.
    """
    stored = index.filter(F.col("archive_path").startswith(STORED_UNDER[0]) | F.col("archive_path").startswith(STORED_UNDER[1]))
    latest = stored.groupBy("file_name").agg(F.max(F.struct("processed_at", "run_id", "archive_path"))["archive_path"].alias("path"))
    named = stored.select(F.col("archive_path").alias("path"), F.lit(False).alias("current")).unionByName(latest.select("path", F.lit(True).alias("current")))
    named = named.groupBy("path").agg(F.max("current").alias("current"))
    both = named.join(files.select("path").distinct().withColumn("found", F.lit(True)), "path", "full_outer")
    state = (
        F.when(F.col("current").isNull(), "UNINDEXED").when(F.col("found").isNull() & F.col("current"), "MISSING").when(F.col("found") & ~F.col("current"), "LEFTOVER")
    )
    return both.select("path", state.alias("state")).filter(F.col("state").isNotNull())
