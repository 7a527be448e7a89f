"""Since when each quality failure has stood, and which extract mended it.

A failure is named by table, rule and record.  The whole history comes from one pass: every
curated row is valid from its extract until the next one that replaces it, and a check turns
these spans into spans of failure.  A further extract only touches the records that its lines can
have changed, on either side of a check's join.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.functions import line_amount
from vellum.operators import quality
from vellum.operators.cleanse import cleanse
from vellum.operators.dedupe import latest_lines
from vellum.schemas import ENTITIES, INGEST_DATE, Entity
from vellum.session import materialize

FAILURE = ("table_name", "rule_name", "record_id")
ALWAYS, NEVER = date(1000, 1, 1), date(9999, 12, 31)


def record_versions(entity: Entity, raw: DataFrame) -> DataFrame:
    """Each curated row with the days ``starts`` (included) and ``ends`` between which it stands."""
    rows = cleanse(entity, latest_lines(raw, entity, per_batch=True), keep_ingest_date=True)
    following = F.lead(INGEST_DATE).over(Window.partitionBy(entity.key).orderBy(INGEST_DATE))
    return rows.withColumn("ends", F.coalesce(following, F.lit(NEVER))).withColumnRenamed(INGEST_DATE, "starts")


def _spans(df: DataFrame, table: str, rule: str, record: str, starts: str | Column = "starts", ends: str | Column = "ends") -> DataFrame:
    starts, ends = (F.col(c) if isinstance(c, str) else c for c in (starts, ends))
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule_name"), F.col(record).alias("record_id"), starts.alias("starts"), ends.alias("ends"))


def _without_parent(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """The spans of child rows before the first extract that holds their parent."""
    known = parents.groupBy(key).agg(F.min(INGEST_DATE).alias("known"))
    return children.join(known, key, "left").withColumn("ends", F.least("ends", F.coalesce("known", F.lit(NEVER))))


def _item_sums(items: DataFrame) -> DataFrame:
    """Per order, the sum of its items and the span in which it holds, beginning with 0."""
    valued = items.filter("order_id IS NOT NULL").select("order_id", "starts", "ends", line_amount("quantity", "unit_price").alias("amount"))
    amount = F.col("amount")
    steps = [(F.lit(ALWAYS), F.when(amount.isNotNull(), F.lit(0).cast("decimal(38,9)"))), (F.col("starts"), amount), (F.col("ends"), -amount)]
    # One row makes all of its changes, so that its amount is computed once.
    changes = valued.select("order_id", F.inline(F.array(*[F.struct(day.alias("day"), change.cast("decimal(38,9)").alias("amount")) for day, change in steps])))
    changes = changes.filter(F.col("amount").isNotNull() & (F.col("day") < F.lit(NEVER)))
    by_day = Window.partitionBy("order_id").orderBy("day")
    daily = changes.groupBy("order_id", "day").agg(F.sum("amount").alias("amount"))
    return daily.select(
        "order_id", F.col("day").alias("from"), F.coalesce(F.lead("day").over(by_day), F.lit(NEVER)).alias("to"), F.sum("amount").over(by_day).alias("items_sum")
    )


def quality_history(raw: dict[str, DataFrame]) -> DataFrame:
    """A row per failure and unbroken run of extracts in which it stands.

    ``failing_since`` is the first of these days and ``mended_on`` the day of the extract that ended
    it, NULL while it stands.  Failures that name no record are left out.  The versions of each table
    are stored once, as several checks read them.
    """
    rows = {name: materialize(record_versions(entity, raw[name]), f"{name}-versions") for name, entity in ENTITIES.items()}
    orders = rows["orders"]
    totals = orders.filter(F.col("order_total").isNotNull()).select("order_id", "order_total", F.col("starts").alias("from"), F.col("ends").alias("to"))
    overlap = (F.greatest("starts", "from"), F.least("ends", "to"))

    sums = _item_sums(rows["order_items"]).withColumnRenamed("order_id", "of")
    together = (F.col("order_id") == F.col("of")) & (F.col("from") < F.col("ends")) & (F.col("starts") < F.col("to"))
    summed = orders.filter(F.col("order_total").isNotNull()).join(sums, together, "left")
    summed = summed.withColumn("from", F.coalesce("from", "starts")).withColumn("to", F.coalesce("to", "ends"))
    wrong_total = summed.filter(quality.differs(F.col("order_total"), F.coalesce("items_sum", F.lit(0).cast("decimal(38,9)"))))

    paid = rows["payments"].filter(F.col("amount").isNotNull()).join(totals, "order_id").filter((F.col("from") < F.col("ends")) & (F.col("starts") < F.col("to")))
    wrong_amount = paid.filter(quality.differs(F.col("amount"), F.col("order_total")))

    parts = [
        _spans(_without_parent(orders, raw["customers"], "customer_id"), "orders", "invalid_customer_fk", "order_id"),
        _spans(wrong_total, "orders", "order_total_mismatch", "order_id", *overlap),
        _spans(wrong_amount, "payments", "amount_mismatch", "payment_id", *overlap),
        _spans(_without_parent(rows["pdf_manifest"], raw["orders"], "order_id"), "pdf_manifest", "orphan_pdf", "order_id"),
    ]
    for name, entity in ENTITIES.items():
        parts.append(_spans(rows[name].filter(quality.any_null(entity.mandatory)), name, "null_mandatory_field", entity.key))
    return _unbroken(_named(reduce(DataFrame.unionByName, parts)).filter("starts < ends"))


def _named(failures: DataFrame) -> DataFrame:
    return failures.filter(F.col("record_id").isNotNull() & (F.col("record_id") != "UNKNOWN"))


def _unbroken(spans: DataFrame) -> DataFrame:
    """Join spans of one failure that touch or overlap."""
    spans = spans.groupBy(*FAILURE, "starts").agg(F.max("ends").alias("ends"))  # at most one row for each extract
    in_order = Window.partitionBy(*FAILURE).orderBy("starts")
    reached = F.max("ends").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("first", F.coalesce(F.col("starts") > reached, F.lit(True)).cast("int")).withColumn("run", F.sum("first").over(in_order))
    found = runs.groupBy(*FAILURE, "run").agg(F.min("starts").alias("failing_since"), F.max("ends").alias("ends"))
    return found.select(*FAILURE, "failing_since", F.when(F.col("ends") < F.lit(NEVER), F.col("ends")).alias("mended_on"))


def _having(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose column is among the keys, which stand in a column of that name too; NULL is a key."""
    found = keys.select(F.col(keys.columns[0]).alias("__key")).distinct()
    return df.join(found, F.col(column).eqNullSafe(F.col("__key")), "left_semi")


def extended_history(history: DataFrame, extract: dict[str, DataFrame], before: dict[str, DataFrame], after: dict[str, DataFrame], day: date) -> DataFrame:
    """Take a further extract into a history that reaches up to the one before.

    ``extract`` holds the raw lines of ``day``; ``before`` and ``after`` are the curated tables without
    and with them.  Rows are added, and ``mended_on`` is filled where it was NULL; nothing else changes.
    """
    keys = {name: extract[name].select(entity.key).distinct() for name, entity in ENTITIES.items()}

    def orders_named(name: str) -> DataFrame:
        """Orders that the extract's records of a table belong to now or belonged to before."""
        return _having(before[name], ENTITIES[name].key, keys[name]).select("order_id").unionByName(_having(after[name], ENTITIES[name].key, keys[name]).select("order_id"))

    orders = keys["orders"].unionByName(orders_named("order_items")).unionByName(_having(after["orders"], "customer_id", keys["customers"]).select("order_id")).distinct()
    payments = keys["payments"].unionByName(_having(after["payments"], "order_id", keys["orders"]).select("payment_id")).distinct()
    documents = keys["orders"].unionByName(orders_named("pdf_manifest")).distinct()

    stamp = ("", datetime(1970, 1, 1, tzinfo=timezone.utc))
    some = _having(after["orders"], "order_id", orders)
    failing = [
        quality.invalid_customer_fk(some, after["customers"], *stamp),
        quality.order_total_mismatch(some, _having(after["order_items"], "order_id", orders), *stamp),
        quality.amount_mismatch(_having(after["payments"], "payment_id", payments), after["orders"], *stamp),
        quality.orphan_pdf(_having(after["pdf_manifest"], "order_id", documents), after["orders"], *stamp),
    ]
    touched = [
        _spans(orders, "orders", "invalid_customer_fk", "order_id", F.lit(day), F.lit(day)),
        _spans(orders, "orders", "order_total_mismatch", "order_id", F.lit(day), F.lit(day)),
        _spans(payments, "payments", "amount_mismatch", "payment_id", F.lit(day), F.lit(day)),
        _spans(documents, "pdf_manifest", "orphan_pdf", "order_id", F.lit(day), F.lit(day)),
    ]
    for name, entity in ENTITIES.items():
        failing.append(quality.null_mandatory(entity, _having(after[name], entity.key, keys[name]), *stamp))
        touched.append(_spans(keys[name], name, "null_mandatory_field", entity.key, F.lit(day), F.lit(day)))
    now = _named(reduce(DataFrame.unionByName, failing)).select(*FAILURE).distinct().withColumn("fails", F.lit(True))
    state = _named(reduce(DataFrame.unionByName, touched)).select(*FAILURE).join(now, list(FAILURE), "left")
    state = state.select(*FAILURE, F.coalesce("fails", F.lit(False)).alias("fails"))

    standing = history.filter(F.col("mended_on").isNull())
    joined = standing.join(state, list(FAILURE), "full_outer")
    ended = F.when(F.col("failing_since").isNotNull() & ~F.col("fails"), F.lit(day))
    joined = joined.filter(F.col("failing_since").isNotNull() | F.col("fails"))
    joined = joined.select(*FAILURE, F.coalesce("failing_since", F.lit(day)).alias("failing_since"), ended.alias("mended_on"))
    return history.filter(F.col("mended_on").isNotNull()).unionByName(joined)
