"""Shared inputs of the named plans: the tables of one folder and run parameters."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from vellum.operators.merge import curated_view
from vellum.schemas import ENTITIES
from vellum.session import materialize
from vellum.sources.tables import read_landing, read_table

# Run parameters used when a caller gives none: a fixed logical time keeps reports
# reproducible from run to run.
DEFAULT_RUN_ID = "manual__20250101T0000"
DEFAULT_AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
DEFAULT_AS_OF_DATE = date(2024, 6, 30)
DEFAULT_REPORT_DAY = date(2025, 1, 5)
DEFAULT_RETENTION_DAYS = 90


class Tables:
    """Lazy access to the landing, curated and operational tables of one folder.

    Curated tables named in ``shared`` are computed once, written under the checkpoint
    folder and read back, for plans in which several branches use them.
    """

    def __init__(self, spark: SparkSession, root: str, shared: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root
        self.shared = shared
        self._curated: dict[str, DataFrame] = {}

    def landing(self, entity: str) -> DataFrame:
        return read_landing(self.spark, self.root, ENTITIES[entity])

    def curated(self, entity: str) -> DataFrame:
        """The entity's newest landing line per key, cleansed (see :func:`curated_view`)."""
        if entity not in self._curated:
            view = curated_view(ENTITIES[entity], self.landing(entity))
            self._curated[entity] = materialize(view, f"curated-{entity}") if entity in self.shared else view
        return self._curated[entity]

    def curated_all(self) -> dict[str, DataFrame]:
        return {name: self.curated(name) for name in ENTITIES}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
