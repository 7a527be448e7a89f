"""A folder of tables with snapshot versions, for Parquet without a table format.

Layout: ``<root>/<table>/v=<n>/``.  A version is committed when Spark's ``_SUCCESS``
marker exists, and readers always take the newest committed one, so a job that dies
half-way leaves the previous state readable and a rerun simply writes again.

* :meth:`Warehouse.replace` writes a whole new version.  Mutations (upsert, reconcile,
  purge) read version *n* and write *n + 1*, never overwriting a path the same plan reads.
* :meth:`Warehouse.append` adds rows and replaces those stored under the same keys, so
  appending a run's rows again does not duplicate them.  Tables with a folder for each key
  get them in place, by dynamic partition overwrite.  Logs hold many small runs, which share
  the folder of their day; they get a new version.

File-system calls go through Hadoop's ``FileSystem`` so the same code works on local
disks, HDFS and object stores.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from vellum import schemas
from vellum.functions import utc_date
from vellum.session import materialize


@dataclass(frozen=True)
class Layout:
    """How a table is laid out: partition folders, derived partition columns, clustering.

    ``replace_by`` names the keys by which appended rows replace stored ones, where these are
    finer than the folders.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    replace_by: tuple[str, ...] = ()
    derived: dict[str, Callable[[], Column]] = field(default_factory=dict)


def _layouts() -> dict[str, Layout]:
    out = {
        e.name: Layout(
            partition_by=(e.partition_by,) if e.partition_by else (),
            cluster_by=e.cluster_by,
        )
        for e in schemas.ENTITIES.values()
    }
    out.update({f"archive_{e.name}": Layout(cluster_by=e.cluster_by) for e in schemas.ENTITIES.values()})
    out.update({f"raw_{e.name}": Layout(partition_by=(schemas.INGEST_DATE,)) for e in schemas.ENTITIES.values()})
    out.update(
        {
            "dq_failures": Layout(
                partition_by=("checked_date",),
                replace_by=("checked_date", "run_id"),
                derived={"checked_date": lambda: utc_date("checked_at")},
            ),
            "pdf_index": Layout(
                partition_by=("processed_date",),
                replace_by=("processed_date", "run_id"),
                cluster_by=("order_id", "status"),
                derived={"processed_date": lambda: utc_date("processed_at")},
            ),
            "audit_log": Layout(partition_by=("execution_date",), cluster_by=("dag_id", "run_id")),
            "dq_summary_weekly": Layout(partition_by=("week_ending",)),
            "routing_plans": Layout(partition_by=("run_id",)),
            "applied_batches": Layout(partition_by=("entity",)),
            "move_outcomes": Layout(partition_by=("run_id",)),
        }
    )
    return out


LAYOUTS = _layouts()


ROUTING_PLAN = StructType(
    [
        StructField(name, StringType())
        for name in (
            "file_name", "source", "destination", "order_id", "filename_order_date", "status", "fetch_error", "run_id"
        )
    ]
)
MOVE_OUTCOMES = StructType(
    list(ROUTING_PLAN.fields) + [StructField("moved", BooleanType()), StructField("move_error", StringType())]
)


APPLIED_BATCHES = StructType(
    [
        StructField("entity", StringType()),
        StructField("_ingest_date", DateType()),
        StructField("run_id", StringType()),
        StructField("line_count", LongType()),
        StructField("fingerprint", StringType()),
    ]
)


def table_schema(name: str) -> StructType | None:
    if name == "applied_batches":
        return APPLIED_BATCHES
    if name == "routing_plans":
        return ROUTING_PLAN
    if name == "move_outcomes":
        return MOVE_OUTCOMES
    if name in schemas.OPS_TABLES:
        return schemas.OPS_TABLES[name]
    if name.startswith("raw_") and name[4:] in schemas.ENTITIES:
        return schemas.raw_table_schema(schemas.ENTITIES[name[4:]])
    if name.removeprefix("archive_") in schemas.ENTITIES:
        return StructType.fromDDL(schemas.ENTITIES[name.removeprefix("archive_")].curated_ddl)
    return None


def laid_out(df: DataFrame, layout: Layout) -> DataFrame:
    """Arrange rows for writing: one task per partition value, rows sorted by cluster keys.

    ``rebalance`` lets adaptive execution split a partition value holding a large share
    of the rows and merge small ones, so files stay evenly sized under skew.
    """
    for name, expr in layout.derived.items():
        df = df.withColumn(name, expr())
    if layout.partition_by:
        df = df.hint("rebalance", *layout.partition_by)
        return df.sortWithinPartitions(*layout.partition_by, *layout.cluster_by)
    if layout.cluster_by:
        return df.repartitionByRange(*layout.cluster_by).sortWithinPartitions(*layout.cluster_by)
    return df


class Warehouse:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Read DataFrames per (table, version, options): reusing one keeps Spark's file
        # listing of a table with many partition folders instead of listing it again.
        self._reads: dict[tuple, DataFrame] = {}

    def _forget(self, table: str) -> None:
        for key in [k for k in self._reads if k[0] == table]:
            del self._reads[key]

    # -- file-system helpers -------------------------------------------------------
    def _path(self, p: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(p)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _exists(self, p: str) -> bool:
        fs, path = self._path(p)
        return bool(fs.exists(path))

    def versions(self, table: str) -> list[int]:
        """Committed versions of ``table``, oldest first."""
        fs, path = self._path(f"{self.root}/{table}")
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
                if fs.exists(status.getPath().suffix("/_SUCCESS")):
                    found.append(int(name[2:]))
        return sorted(found)

    def _next_version(self, table: str) -> int:
        fs, path = self._path(f"{self.root}/{table}")
        highest = 0
        if fs.exists(path):
            for status in fs.listStatus(path):
                name = status.getPath().getName()
                if name.startswith("v=") and name[2:].isdigit():
                    highest = max(highest, int(name[2:]))
        return highest + 1

    def location(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version:06d}"

    # -- reading ---------------------------------------------------------------------
    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    def read(
        self, table: str, schema: StructType | None = None, with_partitions: bool = False
    ) -> DataFrame | None:
        """The newest committed version of ``table`` in its declared column order, or None.

        ``with_partitions`` keeps derived partition columns (such as ``checked_date``) so
        filters on them prune folders.
        """
        versions = self.versions(table)
        if not versions:
            return None
        schema = schema or table_schema(table)
        # Every committed write (in-place appends included) rewrites the version's _SUCCESS.
        fs, marker = self._path(f"{self.location(table, versions[-1])}/_SUCCESS")
        stamp = fs.getFileStatus(marker).getModificationTime()
        key = (table, versions[-1], stamp, with_partitions, schema.simpleString() if schema is not None else None)
        if key not in self._reads:
            self._reads[key] = self._load(table, versions[-1], schema, with_partitions)
        return self._reads[key]

    def _load(self, table: str, version: int, schema: StructType | None, with_partitions: bool) -> DataFrame:
        layout = LAYOUTS.get(table, Layout())
        location = self.location(table, version)
        reader = self.spark.read.option("basePath", location)
        if schema is not None:
            extra = [f for f in layout.partition_by if f not in schema.fieldNames()]
            full = StructType(list(schema.fields))
            for name in extra:
                full = full.add(name, "date" if name.endswith("date") else "string")
            df = reader.schema(full).parquet(location)
            return df.select(*schema.fieldNames(), *(extra if with_partitions else []))
        return reader.parquet(location)

    def read_or_empty(self, table: str, schema: StructType | None = None) -> DataFrame:
        schema = schema or table_schema(table)
        df = self.read(table, schema)
        return df if df is not None else self.spark.createDataFrame([], schema)

    # -- writing ---------------------------------------------------------------------
    def replace(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as a new committed version of ``table``; returns its location."""
        layout = LAYOUTS.get(table, Layout())
        target = self.location(table, self._next_version(table))
        self._forget(table)
        writer = laid_out(df, layout).write.mode("errorifexists")
        if layout.partition_by:
            writer = writer.partitionBy(*layout.partition_by)
        writer.parquet(target)
        return target

    def append(self, table: str, df: DataFrame) -> str:
        """Add rows, replacing any rows already stored under the same partition values or replace keys."""
        layout = LAYOUTS.get(table, Layout())
        if not layout.partition_by:
            raise ValueError(f"{table} has no partition keys to append by; use replace_rows")
        versions = self.versions(table)
        if not versions:
            return self.replace(table, df)
        if layout.replace_by:
            rows, stored = materialize(df, table), self.read(table)
            keys = F.struct(*[layout.derived[k]() if k in layout.derived else F.col(k) for k in layout.replace_by])
            kept = stored.join(rows.select(keys.alias("__replaced")).distinct(), keys.eqNullSafe(F.col("__replaced")), "left_anti")
            return self.replace(table, kept.unionByName(rows.select(*stored.columns)))
        target = self.location(table, versions[-1])
        self._forget(table)
        (
            laid_out(df, layout)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*layout.partition_by)
            .parquet(target)
        )
        return target

    def ensure_tables(self) -> list[str]:
        """Create the curated and operational tables as empty typed versions when absent."""
        created = []
        for name in [*schemas.ENTITIES, *schemas.OPS_TABLES]:
            if not self.exists(name):
                self.replace(name, self.spark.createDataFrame([], table_schema(name)))
                created.append(name)
        return created

    def replace_rows(self, table: str, df: DataFrame, keys: Sequence[str]) -> str:
        """New version in which ``df`` replaces every stored row sharing its ``keys``.

        For small logs (the audit log) whose natural key does not map onto folders.
        """
        current = self.read(table)
        if current is None:
            return self.replace(table, df)
        kept = current.join(df.select(*keys).distinct(), on=list(keys), how="left_anti")
        return self.replace(table, kept.unionByName(df.select(*current.columns)))
