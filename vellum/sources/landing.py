"""Landing extracts: one CSV folder per entity, one sub-folder per weekly batch.

Layout ``<landing>/<entity>/_ingest_date=<yyyy-mm-dd>/*.csv``; every file has one header
line and the entity's declared columns in order.  Values are read as text exactly as
sent: no trimming, no type inference, an unquoted empty field is NULL and a quoted empty
field is the empty string.  A line with a wrong field count fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vellum.schemas import INGEST_DATE, Entity, raw_table_schema

# Stand-in for a quoted empty field while parsing; Spark would otherwise read it as NULL,
# since its default NULL marker is also the empty string.
_EMPTY_MARK = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "mode": "FAILFAST",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "encoding": "UTF-8",
    "emptyValue": _EMPTY_MARK,
}


def read_landing_csv(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """All batches of one entity's landing CSVs as raw text columns plus ``_ingest_date``.

    ``multiLine`` keeps values that contain line breaks intact; it also means a file is
    read by one task, so batches should arrive as several files of bounded size.
    """
    raw = spark.read.options(**CSV_OPTIONS).schema(raw_table_schema(entity)).csv(path)
    restored = [
        F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)).alias(c) for c in entity.columns
    ]
    return raw.select(*restored, INGEST_DATE)
