"""Session-level helpers: where to put intermediate data that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the directory the cluster names in ``spark.checkpoint.dir`` (or one already set on
    the context).  Only a local-mode session with neither gets a fresh folder of its own;
    on a cluster a missing setting is an error, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="vellum-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's intermediate tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet under the checkpoint root and return it read back.

    Used when several branches of one plan need the same derived table: it is computed
    once instead of once per branch, and the lineage is cut, so a lost executor only
    costs the work after this point.
    """
    spark = df.sparkSession
    location = scratch_location(spark, purpose)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
