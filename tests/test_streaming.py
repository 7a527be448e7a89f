"""Streams over inputs split into several arriving files equal the batch results,
across restarts and replays."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import compare
from conftest import tables
from vellum.operators.index import reconcile_orphans
from vellum.operators.merge import merge_entity
from vellum.plans import documents, operations
from vellum.plans.context import Tables
from vellum.schemas import ORDERS
from vellum.sources.files import list_objects
from vellum.streaming import jobs


def split(name, scale, folder, parts):
    """Write the table as ``parts`` files, shuffled, into ``folder``; returns their paths."""
    table = pq.read_table(f"{tables(scale)}/{name}.parquet")
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    table = table.take(order)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def hide(paths):
    """Move files aside so a first run sees only the rest; returns a function restoring them."""
    for p in paths:
        os.rename(p, p + ".later")

    def restore():
        for p in paths:
            os.rename(p + ".later", p)

    return restore


def same(a, b):
    assert compare.rows_of_spark(a) == compare.rows_of_spark(b)


def test_order_upserts_restart_and_any_arrival_order(spark, scratch):
    src = os.path.join(scratch, "in")
    files = split("landing_orders", "sf0.01", src, 6)
    restore = hide(files[3:])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    jobs.run_to_end(jobs.start_order_upserts(spark, src, out, ck, {"availableNow": True}))
    restore()
    jobs.run_to_end(jobs.start_order_upserts(spark, src, out, ck, {"availableNow": True}))
    jobs.run_to_end(jobs.start_order_upserts(spark, src, out, ck, {"availableNow": True}))  # nothing new
    expected = merge_entity(ORDERS, None, Tables(spark, tables("sf0.01")).landing("orders"))
    same(jobs.order_upserts_view(spark, out), expected)


def test_failure_counts_and_run_status(spark, scratch):
    src = os.path.join(scratch, "failures")
    split("dq_failures", "sf0.01", src, 4)
    out, ck = os.path.join(scratch, "fc"), os.path.join(scratch, "fc_ck")
    jobs.run_to_end(jobs.start_failure_counts(spark, src, out, ck, {"availableNow": True}))
    trend = operations.dq_failure_trend(spark, tables("sf0.01")).drop("distinct_records", "runs")
    same(jobs.failure_counts_view(spark, out), trend)

    src = os.path.join(scratch, "steps")
    split("step_outcomes", "sf0.01", src, 5)
    out, ck = os.path.join(scratch, "rs"), os.path.join(scratch, "rs_ck")
    jobs.run_to_end(jobs.start_run_status(spark, src, out, ck, {"availableNow": True}))
    same(jobs.run_status_view(spark, out), operations.run_status(spark, tables("sf0.01")))


def test_invoice_classification_classifies_each_file_once(spark, scratch):
    src = os.path.join(scratch, "files")
    files = split("invoice_files", "sf0.01", src, 4)
    restore = hide(files[2:])
    t = Tables(spark, tables("sf0.01"))
    out, ck = os.path.join(scratch, "cls"), os.path.join(scratch, "cls_ck")
    args = (t.table("pdf_index"), t.curated("pdf_manifest"), t.curated("orders"), out, ck, {"availableNow": True})
    jobs.run_to_end(jobs.start_invoice_classification(spark, src, *args))
    restore()
    jobs.run_to_end(jobs.start_invoice_classification(spark, src, *args))
    same(jobs.invoice_classification_view(spark, out), documents.classify_documents(spark, tables("sf0.01")))


def test_order_stream_fails_a_batch_with_a_null_key_and_keeps_earlier_batches(spark, scratch):
    import datetime as dt

    import pyarrow as pa
    import pytest

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    cols = ["order_id", "customer_id", "order_date", "order_status", "order_total", "source_updated_at"]

    schema = pa.schema([(c, pa.string()) for c in cols] + [("_ingest_date", pa.date32())])

    def write(name, rows):
        data = {c: [r[i] for r in rows] for i, c in enumerate(cols)}
        data["_ingest_date"] = [dt.date(2024, 1, 7)] * len(rows)
        pq.write_table(pa.table(data, schema=schema), os.path.join(src, name))

    # Made-up order lines; the second file carries a NULL key.
    write("a.parquet", [("O1", "C1", "01/02/2024", "new", "5", None)])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    jobs.run_to_end(jobs.start_order_upserts(spark, src, out, ck, {"availableNow": True}))
    write("b.parquet", [(None, "C2", "01/03/2024", "new", "7", None), ("O2", "C2", "01/03/2024", "new", "7", None)])
    with pytest.raises(Exception, match="NULL order_id"):
        jobs.run_to_end(jobs.start_order_upserts(spark, src, out, ck, {"availableNow": True}))
    assert [r["order_id"] for r in jobs.order_upserts_view(spark, out).collect()] == ["O1"]


def test_orphans_wait_for_their_order_in_any_order_of_arrival(spark, scratch):
    index, orders = os.path.join(scratch, "index"), os.path.join(scratch, "orders")
    later = hide(split("pdf_index", "sf0.01", index, 4)[2:]), hide(split("landing_orders", "sf0.01", orders, 4)[:2])
    index, orders = f"{index}/*.parquet", f"{orders}/*.parquet"
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    t = Tables(spark, tables("sf0.01"))
    for restore in (None, *later):
        if restore:
            restore()
        jobs.run_to_end(jobs.start_orphan_promotion(spark, index, orders, out, ck, {"availableNow": True}))
        so_far = reconcile_orphans(spark.read.parquet(index), spark.read.parquet(orders))
        same(jobs.orphan_promotion_view(spark, out), so_far)
    same(so_far, reconcile_orphans(t.table("pdf_index"), t.landing("orders")))


def test_landing_files_are_picked_up_once_across_restarts(spark, scratch):
    store, out, ck = (os.path.join(scratch, name) for name in ("store", "out", "ck"))
    portions = [["a/x.pdf", "a/b/x.pdf", "_hidden.pdf", "note.txt"], [".dot.pdf", "a/old.pdf", "X.PDF"], [], ["a/b/c/é x.pdf"]]
    want = []
    for portion in portions:
        for path in portion:
            full = os.path.join(store, "in", path)
            os.makedirs(os.path.dirname(full), exist_ok=True)
            open(full, "w").close()
            os.utime(full, (1, 1))  # an old file that is moved here keeps its time
            want += [(f"in/{path}", path.rsplit("/")[-1])] if path.endswith(".pdf") else []
        jobs.run_to_end(jobs.start_landing_files(spark, store, "in", out, ck, {"availableNow": True}))
        assert sorted(map(tuple, jobs.landing_files_view(spark, out).collect())) == sorted(want)


def test_one_flat_folder_is_listed_by_several_tasks(spark, scratch):
    for i in range(40):
        open(os.path.join(scratch, f"{i}.pdf"), "w").close()
    rows = list_objects(spark, scratch, "").select("path", F.spark_partition_id().alias("task")).collect()
    assert sorted(r["path"] for r in rows) == sorted(f"{i}.pdf" for i in range(40))
    assert len({r["task"] for r in rows}) > 4
