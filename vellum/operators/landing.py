"""Profiles of the raw landing lines: counts per batch, repeated keys and parse rejects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.functions import trim_ws
from vellum.schemas import ENTITIES, INGEST_DATE


def line_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Lines per entity and ingestion day, repeats and NULL keys included."""
    parts = [
        df.groupBy(INGEST_DATE).agg(F.count(F.lit(1)).alias("line_count")).select(
            F.lit(name).alias("entity"), INGEST_DATE, "line_count"
        )
        for name, df in raw.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def line_fingerprints(raw: dict[str, DataFrame]) -> DataFrame:
    """Per entity and ingestion day, the number of lines and a fingerprint of their content.

    The fingerprint adds up two hashes of every line, so it depends neither on the order of the
    lines nor on how they are spread over files, but changes with any line that is added,
    removed or altered.
    """
    parts = []
    for name, df in raw.items():
        cells = [F.coalesce(F.concat(F.octet_length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in ENTITIES[name].columns]
        line = F.concat(*cells)
        sums = [F.sum(h.cast("decimal(20,0)")).cast("string") for h in (F.xxhash64(line), F.xxhash64(F.lit(1), line))]
        found = df.groupBy(INGEST_DATE).agg(F.count(F.lit(1)).alias("line_count"), F.concat_ws(":", *sums).alias("fingerprint"))
        parts.append(found.select(F.lit(name).alias("entity"), INGEST_DATE, "line_count", "fingerprint"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Keys on more than one line of one batch, with line and distinct-version counts.

    Whole lines compare NULL-equal-NULL (a struct of all columns is never NULL itself).
    """
    parts = []
    for name, df in raw.items():
        entity = ENTITIES[name]
        whole_line = F.struct(*[F.col(c) for c in entity.columns])
        counted = df.groupBy(entity.key, INGEST_DATE).agg(
            F.count(F.lit(1)).alias("line_count"), F.countDistinct(whole_line).alias("distinct_versions")
        )
        parts.append(
            counted.filter(F.col("line_count") > 1).select(
                F.lit(name).alias("entity"),
                F.col(entity.key).alias("record_id"),
                INGEST_DATE,
                "line_count",
                "distinct_versions",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def parse_rejects(raw: dict[str, DataFrame]) -> DataFrame:
    """Present values of typed columns that the cleansing rule turns into NULL.

    A value counts as present when it is not NULL and not blank after trimming; it is
    reported untrimmed, once per entity, key, batch, column and value.
    """
    parts = []
    for name, df in raw.items():
        entity = ENTITIES[name]
        cells = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw_value"),
                (
                    F.col(c).isNotNull()
                    & (trim_ws(F.col(c)) != F.lit(""))
                    & entity.cleansers[c](F.col(c)).isNull()
                ).alias("rejected"),
            )
            for c in entity.typed_columns
        ]
        exploded = df.select(
            F.lit(name).alias("entity"),
            F.col(entity.key).alias("record_id"),
            INGEST_DATE,
            F.inline(F.array(*cells)),
        )
        parts.append(exploded.filter("rejected").drop("rejected"))
    return reduce(DataFrame.unionByName, parts).distinct()
