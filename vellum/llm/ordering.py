"""Number rows in a global order without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vellum.session import materialize


def numbered(df: DataFrame, group: str, order: Sequence[str], name: str = "rank") -> DataFrame:
    """Add column `name`: how many rows of the same group stand before each row, NULLs first.

    Rows are range-partitioned by group and order, so a group of any size spreads over many tasks.
    Each task numbers its own part; what stands in earlier parts is added from a table with one row
    for each group and part. The sorted rows are stored, which fixes the order of equal ones.
    """
    keys = [group, *order]
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    stored = materialize(placed, "numbered").withColumn("_part", F.shiftright("_place", 33))
    parts = stored.groupBy("_part", F.col(group).alias("_group")).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_earlier", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).withColumnRenamed("_part", "_in")
    joined = stored.join(parts, (F.col("_part") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_group")))
    return joined.select(*df.columns, (F.col("_place") - F.col("_first") + F.col("_earlier")).alias(name))
