"""Keep the newest line per key.

The winner of a key is the line with the greatest ingestion date, then the greatest
values of the entity's order hints (NULL lowest), then the greatest remaining raw values
in declared order, compared as text by code point (Spark's binary UTF-8 order), NULL
lowest.  The ranking is total over distinct lines, so the winner never depends on input
order, and exact repeats collapse.

It is written as ``max(struct(...))`` per key rather than a ranked window: the aggregate
is combined partially before the shuffle, so a key that holds a third of all lines is
reduced to one candidate per input task instead of being sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vellum.schemas import INGEST_DATE, Entity

_RANK = "__rank"


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], payload: Sequence[str]
) -> DataFrame:
    """One row per ``keys`` (NULL is a key value) with the ``payload`` of the greatest line.

    Lines rank by ``order`` first, then by ``payload`` in the given order; NULL ranks lowest.
    """
    ranked = F.struct(
        *[o.alias(f"__order{i}") for i, o in enumerate(order)], *[F.col(c) for c in payload]
    )
    return (
        df.groupBy(*keys)
        .agg(F.max(ranked).alias(_RANK))
        .select(*keys, *[F.col(f"{_RANK}.{c}").alias(c) for c in payload])
    )


def latest_lines(raw: DataFrame, entity: Entity, per_batch: bool = False) -> DataFrame:
    """The winning raw line per key of ``entity``; per key and batch when ``per_batch``.

    The result has the entity's raw columns and ``_ingest_date``.
    """
    hints = [rule(F.col(name)) for name, rule in entity.order_hints]
    others = [c for c in entity.columns if c != entity.key]
    if per_batch:
        out = latest_per_key(raw, [entity.key, INGEST_DATE], hints, others)
    else:
        out = latest_per_key(raw, [entity.key], [F.col(INGEST_DATE), *hints], [*others, INGEST_DATE])
    return out.select(*entity.columns, INGEST_DATE)
