"""Read the input tables of a folder: one Parquet dataset per table, ``<root>/<name>.parquet``.

Readers pass the declared schema so types are stable and Parquet only decodes the
columns a plan needs (Catalyst prunes the read schema and pushes filters to the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vellum import schemas
from vellum.schemas import Entity


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """A landing extract as all-string columns plus ``_ingest_date``."""
    return spark.read.schema(schemas.raw_table_schema(entity)).parquet(table_path(root, entity.landing_table))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any input table by name, with its declared schema when one is known."""
    known = {
        **schemas.OPS_TABLES,
        "step_outcomes": schemas.STEP_OUTCOMES,
        "invoice_files": schemas.INVOICE_FILES,
    }
    reader = spark.read
    if name in known:
        reader = reader.schema(known[name])
    return reader.parquet(table_path(root, name))
