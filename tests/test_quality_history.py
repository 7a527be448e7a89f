"""The failure history equals running all checks after every extract, on made-up landing lines."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from vellum.operators.merge import curated_view
from vellum.operators.quality import run_checks
from vellum.operators.quality_history import _item_sums, extended_history, quality_history
from vellum.schemas import ENTITIES, raw_table_schema

DAYS = [dt.date(2024, 1, 7) + dt.timedelta(days=7 * i) for i in range(5)]
AS_OF = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def raw(spark):
    draw = random.Random(11)
    order, customer = (lambda: draw.choice(["O1", "O2", "O3", "O4", "O5", None])), (lambda: draw.choice(["C1", "C2", "C3", None]))
    money = lambda: draw.choice(["10", "20", "30", "x", None])
    make = {
        "customers": lambda: (f"C{draw.randrange(1, 4)}", draw.choice(["Ann", None]), None, None, None, None),
        "orders": lambda: (f"O{draw.randrange(1, 6)}", customer(), draw.choice(["01/05/2024", "n/a"]), "new", money(), None),
        "order_items": lambda: (f"I{draw.randrange(1, 9)}", order(), "P1", "Lamp", draw.choice(["1", "2", "?"]), money()),
        "payments": lambda: (f"Y{draw.randrange(1, 8)}", order(), None, None, money(), None),
        "returns": lambda: (f"R{draw.randrange(1, 4)}", order(), None, None, None),
        "pdf_manifest": lambda: (f"f{draw.randrange(1, 6)}.pdf", order(), None, None),
    }
    lines = {name: [(*make[name](), day) for day in DAYS for _ in range(draw.randrange(0, 5))] for name in ENTITIES}
    return {name: spark.createDataFrame(rows, raw_table_schema(ENTITIES[name])).cache() for name, rows in lines.items()}


def curated(raw, day):
    return {name: curated_view(entity, raw[name].filter(F.col("_ingest_date") <= F.lit(day))) for name, entity in ENTITIES.items()}


@pytest.fixture(scope="module")
def expected(raw):
    """All checks after every extract, joined to runs in plain Python."""
    standing, runs = {}, []
    for day in DAYS:
        rows = run_checks(curated(raw, day), "", AS_OF).select("table_name", "rule_name", "record_id").distinct().collect()
        failing = {tuple(r) for r in rows if r["record_id"] not in (None, "UNKNOWN")}
        runs += [(*f, standing.pop(f), day) for f in set(standing) - failing]
        standing.update({f: day for f in failing - set(standing)})
    return sorted(runs + [(*f, since, None) for f, since in standing.items()], key=str)


def test_one_pass_equals_checks_after_every_extract(raw, expected):
    assert len(expected) > 20 and any(r[4] for r in expected)
    assert sorted(map(tuple, quality_history(raw).collect()), key=str) == expected


def test_extracts_taken_in_one_by_one_give_the_same(spark, raw, expected):
    history = quality_history({name: df.filter(F.col("_ingest_date") < F.lit(DAYS[2])) for name, df in raw.items()})
    for before, day in zip(DAYS[1:], DAYS[2:]):
        extract = {name: df.filter(F.col("_ingest_date") == F.lit(day)) for name, df in raw.items()}
        rows = extended_history(history, extract, curated(raw, before), curated(raw, day), day).collect()
        history = spark.createDataFrame(rows, history.schema)
    assert sorted(map(tuple, history.collect()), key=str) == expected


def test_item_amounts_are_read_and_computed_once(spark):
    never = dt.date(9999, 12, 31)
    rows = [("O1", DAYS[0], DAYS[1], 2, "5"), ("O1", DAYS[1], never, 1, "5"), ("O2", DAYS[0], never, None, "5"), (None, DAYS[0], never, 1, "5")]
    items = spark.createDataFrame(rows, "order_id string, starts date, ends date, quantity bigint, price string")
    sums = _item_sums(items.withColumn("unit_price", F.col("price").cast("decimal(38,9)")))
    always = dt.date(1000, 1, 1)
    assert sorted((r[0], r[1], r[2], int(r[3])) for r in sums.collect()) == [("O1", always, DAYS[0], 0), ("O1", DAYS[0], DAYS[1], 10), ("O1", DAYS[1], never, 5)]
    assert sums._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
