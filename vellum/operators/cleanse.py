"""Type and normalise winning landing lines into curated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions import midnight_utc
from vellum.schemas import CURATED_AT, INGEST_DATE, Entity


def cleanse(entity: Entity, lines: DataFrame, keep_ingest_date: bool = False) -> DataFrame:
    """Apply ``entity``'s cleansing rules; untouched columns stay raw text, untrimmed.

    ``_curated_at`` is the line's ingestion day at 00:00 UTC, so re-running a load yields
    identical rows.
    """
    cols = []
    for c in entity.columns:
        rule = entity.cleansers.get(c)
        expr = rule(F.col(c)) if rule else F.col(c)
        cols.append(expr.cast(entity.curated_types.get(c, "string")).alias(c))
    cols.append(midnight_utc(F.col(INGEST_DATE)).alias(CURATED_AT))
    if keep_ingest_date:
        cols.append(F.col(INGEST_DATE))
    return lines.select(cols)
