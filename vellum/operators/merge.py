"""Upsert landing batches into curated tables.

Parquet has no MERGE, so an upsert is a pure function of the current table and the new
rows: target rows whose key is not in the source survive unchanged, and every source row
replaces or adds its key.  Applying weekly batches one after another gives the same table
as one pass in which the newest batch wins, which is what :func:`curated_view` computes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions import utc_date
from vellum.operators.cleanse import cleanse
from vellum.operators.dedupe import latest_lines
from vellum.schemas import CURATED_AT, ENTITIES, INGEST_DATE, Entity


def curated_view(entity: Entity, raw: DataFrame) -> DataFrame:
    """Newest line per key, cleansed and typed.  A NULL key is kept as its own row."""
    return cleanse(entity, latest_lines(raw, entity))


def fail_on_null_key(df: DataFrame, key: str, what: str) -> DataFrame:
    """Make any evaluation of ``df`` raise when ``key`` is NULL, so nothing gets written."""
    guarded = F.when(F.col(key).isNull(), F.raise_error(F.lit(f"NULL {key} in {what}"))).otherwise(F.col(key))
    return df.withColumn(key, guarded.cast("string"))


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Matched keys take the source row whole (NULLs included); new keys are inserted.

    Keys are compared exactly.  The source must hold one row per key.
    """
    kept = target.join(source.select(key), on=key, how="left_anti")
    return kept.unionByName(source)


def merge_entity(entity: Entity, target: DataFrame | None, raw: DataFrame) -> DataFrame:
    """Dedupe, cleanse and upsert one or more landing batches into ``target``.

    Raises when evaluated if a landing line has a NULL key.
    """
    source = fail_on_null_key(curated_view(entity, raw), entity.key, f"landing {entity.name}")
    if target is None:
        return source
    return upsert(target, source, entity.key)


def apply_batches(entity: Entity, target: DataFrame | None, raw_new: DataFrame) -> DataFrame:
    """Apply only batches not yet applied, with the same result as a pass over all batches.

    The newest line per key among the new batches meets the current row in one full outer
    join on the key; the row from the later ingestion day wins (``_curated_at`` is that
    day), so a batch that arrives late never overwrites newer data.  The cost grows with the
    new batches and one shuffle of the target, not with the whole landing history.
    Raises when evaluated if a new line has a NULL key.
    """
    source = fail_on_null_key(curated_view(entity, raw_new), entity.key, f"landing {entity.name}")
    if target is None:
        return source
    cols = [*entity.columns, CURATED_AT]
    t = target.select([F.col(c).alias(f"__t_{c}") for c in cols])
    s = source.select([F.col(c).alias(f"__s_{c}") for c in cols])
    key = entity.key
    joined = t.join(s, F.col(f"__t_{key}") == F.col(f"__s_{key}"), "full_outer")
    take_new = F.col(f"__s_{key}").isNotNull() & (
        F.col(f"__t_{key}").isNull() | (F.col(f"__s_{CURATED_AT}") >= F.col(f"__t_{CURATED_AT}"))
    )
    return joined.select(
        [F.when(take_new, F.col(f"__s_{c}")).otherwise(F.col(f"__t_{c}")).alias(c) for c in cols]
    )


def apply_changed_days(entity: Entity, target: DataFrame | None, raw: DataFrame, days: Sequence[date]) -> DataFrame:
    """Bring ``target`` up to date after lines of some ingestion days were added, altered or withdrawn.

    ``raw`` holds all lines as they are now, and ``days`` the days on which they differ from what
    ``target`` reflects.  A curated row whose winning line came from such a day is taken back: its
    key competes again with all of its lines, and is gone if none is left.  Every other row
    only meets the lines of the changed days.  The result equals a pass over all of ``raw``.
    """
    if target is None:
        return apply_batches(entity, None, raw)
    changed = F.col(INGEST_DATE).isin(*days)
    from_changed = utc_date(CURATED_AT).isin(*days)
    lines, taken_back = raw.filter(changed), target.filter(from_changed).select(entity.key)
    if not taken_back.isEmpty():  # a plain new batch needs no look at older lines
        lines = lines.unionByName(raw.filter(~changed).join(taken_back, entity.key, "left_semi"))
    return apply_batches(entity, target.filter(~from_changed), lines)


def changed_records(before: dict[str, DataFrame | None], after: dict[str, DataFrame]) -> DataFrame:
    """Keys whose curated row differs between two states: ``entity``, ``record_id`` and ``change``.

    ``change`` is ADDED, REMOVED or CHANGED (any column differs, NULL equal to NULL).
    """
    parts = []
    for name, new in after.items():
        entity, old = ENTITIES[name], before[name]
        columns = [*entity.columns, CURATED_AT]
        if old is None:
            old = new.limit(0)
        left = old.select(F.col(entity.key).alias("old_id"), F.struct(*columns).alias("old"))
        right = new.select(F.col(entity.key).alias("new_id"), F.struct(*columns).alias("new"))
        change = (
            F.when(F.col("old_id").isNull(), "ADDED").when(F.col("new_id").isNull(), "REMOVED").when(~F.col("old").eqNullSafe(F.col("new")), "CHANGED")
        )
        found = left.join(right, F.col("old_id") == F.col("new_id"), "full_outer")
        parts.append(found.select(F.lit(name).alias("entity"), F.coalesce("old_id", "new_id").alias("record_id"), change.alias("change")))
    return reduce(DataFrame.unionByName, parts).filter(F.col("change").isNotNull())
