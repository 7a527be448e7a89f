"""The streaming jobs.  Sources are folders (or globs) of Parquet files that keep growing.

Each ``start_*`` function returns a running :class:`StreamingQuery`; pass a trigger such as
``{"availableNow": True}`` to consume what is there and stop.  Each ``*_view`` function
reads the current result back as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vellum import schemas
from vellum.functions import week_monday
from vellum.operators import documents as docs
from vellum.operators import runs
from vellum.operators.cleanse import cleanse
from vellum.operators.index import reconcile_orphans
from vellum.operators.merge import fail_on_null_key
from vellum.sources.files import arrow_uri
from vellum.sources.listing import StoredFiles
from vellum.streaming.sink import batch_writer, current_rows

ORDERS = schemas.ORDERS


def _start(df: DataFrame, output_mode: str, location: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(batch_writer(location))
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# -- order upserts -----------------------------------------------------------------------


def start_order_upserts(
    spark: SparkSession, source: str, location: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the winning landing line per order id as lines arrive, in any order.

    The state holds ``max(struct(ingest date, parsed timestamp, raw values))`` per key, the
    same ranking as the batch merge, so arrival order never matters.  A micro-batch with
    a NULL key fails before anything is written.
    """
    lines = spark.readStream.schema(schemas.raw_table_schema(ORDERS)).parquet(source)
    guarded = fail_on_null_key(lines, ORDERS.key, "streamed landing orders")
    others = [c for c in ORDERS.columns if c != ORDERS.key]
    ranked = F.struct(
        F.col(schemas.INGEST_DATE).alias("__d"),
        ORDERS.order_hints[0][1](F.col("source_updated_at")).alias("__ts"),
        *[F.col(c) for c in others],
        F.col(schemas.INGEST_DATE),
    )
    winners = guarded.groupBy(ORDERS.key).agg(F.max(ranked).alias("__w")).select(
        ORDERS.key, *[F.col(f"__w.{c}").alias(c) for c in [*others, schemas.INGEST_DATE]]
    )
    return _start(winners, "update", location, checkpoint, trigger)


def order_upserts_view(spark: SparkSession, location: str) -> DataFrame:
    """The curated orders maintained by :func:`start_order_upserts`."""
    lines = current_rows(spark, location, [ORDERS.key], [*ORDERS.columns[1:], schemas.INGEST_DATE])
    return cleanse(ORDERS, lines)


# -- invoice classification --------------------------------------------------------------


def start_invoice_classification(
    spark: SparkSession,
    source: str,
    index: DataFrame,
    manifest: DataFrame,
    orders: DataFrame,
    location: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Classify landing files as they appear against the index, manifest and orders at start.

    ``index`` may be the document index or just its archived names (a ``file_name``
    column); ``orders`` needs only ``order_id``.  New candidates keep the smallest path per
    base name across all batches (state of a streaming ``min``); each batch's changed files
    are classified with static joins.
    """
    listing = spark.readStream.schema(schemas.INVOICE_FILES).parquet(source)
    archived = docs.archived_names(index) if "status" in index.columns else index.select("file_name")
    candidates = docs.landing_candidates(listing).join(archived, on="file_name", how="left_anti")
    carried = ["size_bytes", "modified_at", "page1_text", "fetch_error"]
    first = candidates.groupBy("file_name").agg(
        F.min(F.struct("path", *carried)).alias("__f")
    ).select(F.col("__f.path").alias("path"), "file_name", *[F.col(f"__f.{c}").alias(c) for c in carried])

    write = batch_writer(location)

    def classify_batch(df: DataFrame, batch_id: int) -> None:
        classified = docs.classify(df, manifest, orders).select(
            "path", "file_name", "order_id", "filename_order_date", "content_order_id", "status"
        )
        write(classified, batch_id)

    writer = first.writeStream.outputMode("update").foreachBatch(classify_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def invoice_classification_view(spark: SparkSession, location: str) -> DataFrame:
    return current_rows(
        spark, location, ["file_name"], ["path", "order_id", "filename_order_date", "content_order_id", "status"]
    ).select("path", "file_name", "order_id", "filename_order_date", "content_order_id", "status")


# -- failure counts ----------------------------------------------------------------------


def start_failure_counts(
    spark: SparkSession, source: str, location: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Running failure counts per UTC week, table and rule.

    No watermark: a row may arrive arbitrarily late and must still count, and the key
    space (weeks x rules) stays small, so the state is kept whole.
    """
    failures = spark.readStream.schema(schemas.DQ_FAILURES).parquet(source)
    counts = failures.groupBy(week_monday("checked_at").alias("week"), "table_name", "rule_name").agg(
        F.count(F.lit(1)).alias("failures")
    )
    return _start(counts, "update", location, checkpoint, trigger)


def failure_counts_view(spark: SparkSession, location: str) -> DataFrame:
    return current_rows(spark, location, ["week", "table_name", "rule_name"], ["failures"])


# -- run status ---------------------------------------------------------------------------


def start_run_status(
    spark: SparkSession, source: str, location: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Live status per workflow run, from task outcomes arriving in any order."""
    outcomes = spark.readStream.schema(schemas.STEP_OUTCOMES).parquet(source)
    return _start(runs.run_status(outcomes), "update", location, checkpoint, trigger)


def run_status_view(spark: SparkSession, location: str) -> DataFrame:
    return current_rows(spark, location, ["run_id", "dag_id"], ["status", "started_at", "ended_at"])


# -- orphan promotion ---------------------------------------------------------------------


def start_orphan_promotion(
    spark: SparkSession, index_source: str, orders_source: str, location: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Promote orphaned documents as soon as their order arrives, while index and orders both grow.

    The state holds two sets of order ids, those that orphans wait for and those that have
    arrived, and joins them without a time limit.  It keeps ids instead of rows, so an order that
    many documents wait for takes one entry.  A micro-batch stores its index rows as they came,
    and the ids whose orphans are promoted by it.
    """
    index = spark.readStream.schema(schemas.PDF_INDEX).parquet(index_source)
    lines = spark.readStream.schema(schemas.raw_table_schema(ORDERS)).parquet(orders_source)
    arrived = fail_on_null_key(lines.select("order_id"), "order_id", "streamed landing orders").dropDuplicates(["order_id"])
    awaited = index.filter("status = 'ORPHAN' AND order_id IS NOT NULL").select("order_id").dropDuplicates(["order_id"])
    promoted = awaited.join(arrived, "order_id").select(F.lit(True).alias("promoted"), "order_id")
    rows = index.select(F.lit(False).alias("promoted"), *index.columns).unionByName(promoted, allowMissingColumns=True)
    return _start(rows, "append", location, checkpoint, trigger)


def orphan_promotion_view(spark: SparkSession, location: str) -> DataFrame:
    """The document index with the promotions made so far."""
    stored = spark.read.parquet(location)
    return reconcile_orphans(stored.filter("NOT promoted"), stored.filter("promoted"))


# -- landing files ------------------------------------------------------------------------


def start_landing_files(
    spark: SparkSession, store_root: str, prefix: str, location: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Pick up each invoice file below a folder of the store once, however often the job restarts."""
    spark.dataSource.register(StoredFiles)
    seen = spark.readStream.format("stored_files").option("root", arrow_uri(store_root)).option("prefix", prefix).load()
    new = seen.filter(F.col("file_name").endswith(".pdf")).select("path", "file_name").dropDuplicates(["path"])
    return _start(new, "append", location, checkpoint, trigger)


def landing_files_view(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location).select("path", "file_name")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


