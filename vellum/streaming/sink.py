"""Idempotent micro-batch sink: changed rows per batch, read back as newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.operators.dedupe import latest_per_key

BATCH_ID = "batch_id"


def write_batch(df: DataFrame, batch_id: int, location: str) -> None:
    """Store one micro-batch's rows under ``batch_id=<n>``, replacing an earlier attempt."""
    (
        df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(location)
    )


def batch_writer(location: str):
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, batch_id, location)

    return write


def current_rows(spark, location: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the row written by the newest micro-batch."""
    stored = spark.read.parquet(location)
    return latest_per_key(stored, list(keys), [F.col(BATCH_ID)], list(columns)).select(*keys, *columns)
