"""Failed attempts that lie close together in time, as incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def failure_incidents(index: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """FAILED attempts less than ``gap_minutes`` apart form one incident.

    Attempts are first gathered in slots as long as the gap, whose members always belong
    together.  Only the slots, whose number depends on the time span and not on the number of
    attempts, are put in order to find where an incident ends.  ``files`` counts distinct names,
    ``open_files`` those without any VALID attempt.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("processed_at")
    failed = index.filter(F.col("status") == "FAILED").select("file_name", "processed_at", F.floor(at / F.lit(gap)).alias("slot"))
    slots = failed.groupBy("slot").agg(F.min("processed_at").alias("first"), F.max("processed_at").alias("last"))
    in_order = Window.orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = slots.withColumn("new", F.coalesce(pause >= gap, F.lit(True)).cast("int")).withColumn("incident", F.sum("new").over(in_order))
    incidents = slots.groupBy("incident").agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"))
    archived = index.filter(F.col("status") == "VALID").select("file_name").distinct().withColumn("archived", F.lit(True))
    files = failed.join(slots.select("slot", "incident"), "slot").select("incident", "file_name").distinct().join(archived, "file_name", "left")
    counts = files.groupBy("incident").agg(F.count(F.lit(1)).alias("files"), F.count_if(F.col("archived").isNull()).alias("open_files"))
    return incidents.join(counts, "incident").select("started_at", "ended_at", "files", "open_files")
