"""Which quality rules fail together on the same order."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.session import materialize


def rules_failing_together(failures: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """For each set of rules and one more: how many orders fail them all, and the confidence.

    Failures of items and payments count for their order.  Frequent sets come from FP-growth, with
    no least support, as there are only a few rules.
    """
    owners = [
        orders.select(F.lit("orders").alias("table_name"), F.col("order_id").alias("record_id"), "order_id"),
        items.select(F.lit("order_items").alias("table_name"), F.col("order_item_id").alias("record_id"), "order_id"),
        payments.select(F.lit("payments").alias("table_name"), F.col("payment_id").alias("record_id"), "order_id"),
    ]
    owned = failures.select("table_name", "rule_name", "record_id").distinct().join(reduce(DataFrame.unionByName, owners), ["table_name", "record_id"])
    failed = owned.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.collect_set(F.concat_ws(".", "table_name", "rule_name")).alias("rules"))
    failed = materialize(failed, "failed-rules")
    count = failed.count()
    if not count:
        return failures.sparkSession.createDataFrame([], "given_rules string, then_rule string, orders long, confidence double")
    found = FPGrowth(itemsCol="rules", minSupport=0.5 / count, minConfidence=0.0).fit(failed).associationRules
    return found.select(
        F.array_join(F.sort_array("antecedent"), ",").alias("given_rules"), F.col("consequent")[0].alias("then_rule"),
        F.round(F.col("support") * count).cast("long").alias("orders"), "confidence",
    )
