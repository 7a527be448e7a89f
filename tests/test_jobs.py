"""End-to-end jobs on made-up landing CSVs and a temporary document store."""

import datetime as dt
import os

import compare
import pytest
from pyspark.sql import functions as F

from vellum.operators.merge import curated_view
from vellum.plans import jobs
from vellum.schemas import ENTITIES, raw_table_schema
from vellum.sources.landing import read_landing_csv
from vellum.sources.warehouse import Warehouse, table_schema

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 2, 1, tzinfo=UTC)


def csv_line(values):
    out = []
    for v in values:
        if v is None:
            out.append("")  # unquoted empty field: NULL
        else:
            out.append('"' + v.replace('"', '""') + '"')
    return ",".join(out) + "\n"


def write_batch(root, entity, day, rows):
    folder = os.path.join(root, entity, f"_ingest_date={day}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write(",".join(ENTITIES[entity].columns) + "\n")
        for r in rows:
            f.write(csv_line(r))


# Made-up records for the tests.
BATCH1 = {
    "customers": [("C1", "Ann", " ann@x.com", "555-1000", "1/2/2024", " france"), ("C2", "", None, None, "n/a", "")],
    "orders": [("O1", "C1", "01/05/2024", " new", "20.00", "2024-01-05T10:00:00"),
               ("O2", "C9", "01/06/2024", "new", "5", "2024-01-06T10:00:00")],
    "order_items": [("I1-1", "O1", "P1", "Lamp, \"blue\"", "2", "10.00"), ("I2-1", "O2", "P1", "Lamp", "abc", "5")],
    "payments": [("PAY1", "O1", "01/06/2024", "card", "20", "paid")],
    "returns": [("R1", "O1", "01/20/2024", "broken\r\nglass", "20")],
    "pdf_manifest": [("invoice_O1_20240105.pdf", "O1", "invoice", "01/05/2024"),
                     ("invoice_O3_20240107.pdf", "O3", "invoice", "01/07/2024")],
}
BATCH2 = {
    "orders": [("O1", "C1", "01/05/2024", "shipped", "20.00", "2024-01-04T10:00:00"),
               ("O3", "C1", "01/07/2024", "new", "7", "2024-01-07T10:00:00")],
}


def landing(root, batches):
    for day, batch in batches:
        for entity, rows in batch.items():
            write_batch(root, entity, day, rows)


def test_csv_reader_keeps_values_exactly(spark, scratch):
    landing(scratch, [("2024-01-07", BATCH1)])
    rows = {r["order_item_id"]: r for r in read_landing_csv(spark, f"{scratch}/order_items", ENTITIES["order_items"]).collect()}
    assert rows["I1-1"]["product_name"] == 'Lamp, "blue"'
    customers = {r["customer_id"]: r for r in read_landing_csv(spark, f"{scratch}/customers", ENTITIES["customers"]).collect()}
    assert customers["C2"]["customer_name"] == "" and customers["C2"]["email"] is None
    assert customers["C1"]["email"] == " ann@x.com"
    returns = read_landing_csv(spark, f"{scratch}/returns", ENTITIES["returns"]).first()
    assert returns["reason"] == "broken\r\nglass" and returns["_ingest_date"] == dt.date(2024, 1, 7)


def test_ragged_line_fails_the_load(spark, scratch):
    folder = os.path.join(scratch, "orders", "_ingest_date=2024-01-07")
    os.makedirs(folder)
    with open(os.path.join(folder, "x.csv"), "w") as f:
        f.write(",".join(ENTITIES["orders"].columns) + '\n"O1","C1"\n')
    with pytest.raises(Exception):
        read_landing_csv(spark, f"{scratch}/orders", ENTITIES["orders"]).collect()


def test_two_batches_then_replay(spark, scratch):
    land, wh_root = f"{scratch}/landing", f"{scratch}/wh"
    landing(land, [("2024-01-07", BATCH1)])
    first = jobs.structured_load(spark, land, wh_root, "load-1", AS_OF)
    assert {r["rule_name"] for r in first.collect()} >= {"invalid_customer_fk", "null_mandatory_field"}
    landing(land, [("2024-01-14", BATCH2)])
    second = jobs.structured_load(spark, land, wh_root, "load-2", AS_OF).collect()
    wh = Warehouse(spark, wh_root)
    orders = {r["order_id"]: r for r in wh.read("orders").collect()}
    assert orders["O1"]["order_status"] == "SHIPPED"  # newer batch wins despite the older timestamp
    assert set(orders) == {"O1", "O2", "O3"}
    again = jobs.structured_load(spark, land, wh_root, "load-2", AS_OF).collect()
    assert sorted(again) == sorted(second)
    log = wh.read("dq_failures")
    assert log.filter(F.col("run_id") == "load-2").count() == len(second)
    assert log.filter(F.col("run_id") == "load-1").count() == len(first.collect())
    audit = wh.read("audit_log").filter("run_id = 'load-2'").collect()
    assert len(audit) == 1 and audit[0]["status"] == "SUCCESS"


def curated_equal_merges(spark, land, wh):
    """Every curated table equals one pass over all lines in the landing folder."""
    for name, entity in ENTITIES.items():
        want = curated_view(entity, read_landing_csv(spark, f"{land}/{name}", entity))
        assert compare.rows_of_spark(wh.read(name)) == compare.rows_of_spark(want), name


def test_corrected_extended_and_withdrawn_lines(spark, scratch):
    wh_root = f"{scratch}/wh"
    day1, day2, day3 = "2024-01-07", "2024-01-14", "2024-01-21"
    old_o1, old_o2 = BATCH1["orders"]
    new_o1, o3 = BATCH2["orders"]
    corrected = (*new_o1[:4], "21.00", new_o1[5])
    deliveries = [
        ([(day1, BATCH1), (day2, BATCH2)], None),
        # A line of a day that was loaded before is corrected, and one is added.
        ([(day1, BATCH1), (day2, {"orders": [corrected, o3, ("O4", "C1", "01/08/2024", "new", "9", None)]})], {("O1", "CHANGED"), ("O4", "ADDED")}),
        # The second day is withdrawn: O1 falls back to its first line, O3 and O4 are gone.
        ([(day1, BATCH1)], {("O1", "CHANGED"), ("O3", "REMOVED"), ("O4", "REMOVED")}),
        # A line moves to another day, and one is repeated.
        ([(day1, {**BATCH1, "orders": [old_o1, old_o1]}), (day3, {"orders": [old_o2]})], {("O2", "CHANGED")}),
        ([(day1, {**BATCH1, "orders": [old_o1, old_o1]}), (day3, {"orders": [old_o2]})], set()),
    ]
    for number, (batches, changes) in enumerate(deliveries):
        land = f"{scratch}/landing-{number}"
        landing(land, batches)
        found = jobs.reload_extracts(spark, land, wh_root, f"load-{number}", AS_OF)
        if changes is not None:
            assert {(r["record_id"], r["change"]) for r in found.collect()} == changes
        curated_equal_merges(spark, land, Warehouse(spark, wh_root))


def test_a_load_that_stopped_half_way_is_made_good(spark, scratch, monkeypatch):
    wh_root = f"{scratch}/wh"
    first, other = f"{scratch}/first", f"{scratch}/other"
    landing(first, [("2024-01-07", BATCH1)])
    landing(other, [("2024-01-07", {**BATCH1, "customers": [("C1", "Anna", None, None, None, None)]})])
    jobs.structured_load(spark, first, wh_root, "load-1", AS_OF)
    merge = jobs.apply_changed_days
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "apply_changed_days", lambda entity, *rest: merge(entity, *rest) if entity.name == "customers" else 1 / 0)
        landing(other, [("2024-01-07", {"orders": BATCH2["orders"]})])
        with pytest.raises(ZeroDivisionError):
            jobs.structured_load(spark, other, wh_root, "load-2", AS_OF)
    jobs.structured_load(spark, first, wh_root, "load-3", AS_OF)  # the source went back to its first delivery
    curated_equal_merges(spark, first, Warehouse(spark, wh_root))


def test_null_key_fails_before_curated_tables_change(spark, scratch):
    land, wh_root = f"{scratch}/landing", f"{scratch}/wh"
    landing(land, [("2024-01-07", BATCH1)])
    jobs.structured_load(spark, land, wh_root, "load-1", AS_OF)
    wh = Warehouse(spark, wh_root)
    before = {name: wh.versions(name) for name in ENTITIES}
    write_batch(land, "payments", "2024-01-21", [(None, "O1", "01/06/2024", "card", "1", "paid")])
    with pytest.raises(jobs.RunFailed):
        jobs.structured_load(spark, land, wh_root, "load-3", AS_OF)
    assert {name: wh.versions(name) for name in ENTITIES} == before
    assert wh.read("audit_log").filter("run_id = 'load-3'").first()["status"] == "FAILED"


def test_document_run_moves_indexes_and_never_repeats(spark, scratch):
    land, wh_root, store = f"{scratch}/landing", f"{scratch}/wh", f"{scratch}/store"
    landing(land, [("2024-01-07", BATCH1), ("2024-01-14", BATCH2)])
    jobs.structured_load(spark, land, wh_root, "load-1", AS_OF)
    names = ["invoice_O1_20240105.pdf", "invoice_O3_20240107.pdf", "scan_1.pdf", "broken.pdf"]
    for n in names[:3]:
        os.makedirs(f"{store}/landing/pdfs", exist_ok=True)
        with open(f"{store}/landing/pdfs/{n}", "w") as f:
            f.write("%PDF")
    rows = [(f"landing/pdfs/{n}", n, 4, f"Order ID: {n.split('_')[1] if n.startswith('invoice') else 'X'}",
             "unreadable" if n == "broken.pdf" else None) for n in names]
    listing = spark.createDataFrame(rows, "path string, file_name string, size_bytes bigint, page1_text string, fetch_error string")
    got = {r["file_name"]: (r["status"], r["archive_path"])
           for r in jobs.document_run(spark, wh_root, listing, f"file://{store}", "doc-1", AS_OF).collect()}
    assert got == {
        "invoice_O1_20240105.pdf": ("VALID", "archive/pdfs/2024/01/O1/invoice_O1_20240105.pdf"),
        "invoice_O3_20240107.pdf": ("VALID", "archive/pdfs/2024/01/O3/invoice_O3_20240107.pdf"),
        "scan_1.pdf": ("INVALID", "quarantine/pdfs/scan_1.pdf"),
        "broken.pdf": ("FAILED", None),
    }
    assert os.path.exists(f"{store}/archive/pdfs/2024/01/O1/invoice_O1_20240105.pdf")
    assert not os.path.exists(f"{store}/landing/pdfs/invoice_O1_20240105.pdf")
    # A second run finds the archived files already VALID and only retries the rest.
    again = jobs.document_run(spark, wh_root, listing, f"file://{store}", "doc-2", AS_OF).collect()
    assert sorted(r["file_name"] for r in again) == ["broken.pdf", "scan_1.pdf"]
    # Re-running an indexed run changes nothing.
    repeat = jobs.document_run(spark, wh_root, listing, f"file://{store}", "doc-1", AS_OF).collect()
    assert sorted(r["file_name"] for r in repeat) == sorted(got)
    wh = Warehouse(spark, wh_root)
    assert wh.read("pdf_index").filter("run_id = 'doc-1'").count() == 4


def test_housekeeping_twice_leaves_one_summary(spark, scratch):
    land, wh_root = f"{scratch}/landing", f"{scratch}/wh"
    landing(land, [("2024-01-07", BATCH1)])
    jobs.structured_load(spark, land, wh_root, "load-1", AS_OF)
    ds = dt.date(2024, 2, 1)
    one = jobs.housekeeping(spark, wh_root, ds, AS_OF, "hk-1").collect()
    two = jobs.housekeeping(spark, wh_root, ds, AS_OF, "hk-2").collect()
    assert sorted(one) == sorted(two) and one
    wh = Warehouse(spark, wh_root)
    assert wh.read("dq_summary_weekly").count() == len(one)


def test_ensure_tables_creates_empty_typed_tables_once(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    created = wh.ensure_tables()
    assert set(created) == set(ENTITIES) | {"audit_log", "dq_failures", "pdf_index", "dq_summary_weekly"}
    assert wh.ensure_tables() == []
    assert wh.read("orders").schema["order_total"].dataType.simpleString() == "decimal(38,9)"
    assert wh.read("pdf_index").count() == 0


def test_document_run_from_the_store_lists_fetches_and_moves(spark, scratch):
    def first_line(content: bytes):
        # Stand-in extractor for made-up text files; defined here so it ships by value.
        text = content.decode("utf-8", "replace")
        return text.splitlines()[0] if text else None

    land, wh_root, store = f"{scratch}/landing", f"{scratch}/wh", f"{scratch}/store"
    landing(land, [("2024-01-07", BATCH1), ("2024-01-14", BATCH2)])
    jobs.structured_load(spark, land, wh_root, "load-1", AS_OF)
    os.makedirs(f"{store}/landing/pdfs/sub", exist_ok=True)
    files = {"invoice_O1_20240105.pdf": "Order ID: O1", "sub/invoice_O3_20240107.pdf": "Order ID: O4", "notes.txt": "x"}
    for rel, text in files.items():
        with open(f"{store}/landing/pdfs/{rel}", "w") as f:
            f.write(text + "\n")
    got = {r["file_name"]: r["status"]
           for r in jobs.document_run_from_store(spark, wh_root, f"file://{store}", "doc-1", AS_OF, extract=first_line).collect()}
    assert got == {"invoice_O1_20240105.pdf": "VALID", "invoice_O3_20240107.pdf": "INVALID"}
    assert os.path.exists(f"{store}/quarantine/pdfs/invoice_O3_20240107.pdf")
    assert os.path.exists(f"{store}/landing/pdfs/notes.txt")


def test_document_run_noop_and_preflight_failure_are_audited(spark, scratch):
    land, wh_root, store = f"{scratch}/landing", f"{scratch}/wh", f"{scratch}/store"
    landing(land, [("2024-01-07", BATCH1)])
    jobs.structured_load(spark, land, wh_root, "load-1", AS_OF)
    schema = "path string, file_name string, size_bytes bigint, page1_text string, fetch_error string"
    # Only a non-PDF object: the landing zone is not empty, but there is nothing to process.
    listing = spark.createDataFrame([("landing/pdfs/readme.txt", "readme.txt", 3, None, None)], schema)
    assert jobs.document_run(spark, wh_root, listing, f"file://{store}", "doc-noop", AS_OF).count() == 0
    with pytest.raises(jobs.RunFailed, match="landing"):
        jobs.document_run(spark, wh_root, spark.createDataFrame([], schema), f"file://{store}", "doc-empty", AS_OF)
    audit = {r["run_id"]: r["status"] for r in Warehouse(spark, wh_root).read("audit_log").collect()}
    assert audit["doc-noop"] == "NO_OP" and audit["doc-empty"] == "FAILED"


def test_resume_finishes_a_run_that_stopped_before_indexing(spark, scratch):
    from vellum.operators import documents as docs
    from vellum.sources.files import move_files

    land, wh_root, store = f"{scratch}/landing", f"{scratch}/wh", f"{scratch}/store"
    landing(land, [("2024-01-07", BATCH1), ("2024-01-14", BATCH2)])
    jobs.structured_load(spark, land, wh_root, "load-1", AS_OF)
    os.makedirs(f"{store}/landing/pdfs", exist_ok=True)
    for n in ("invoice_O1_20240105.pdf", "scan_1.pdf"):
        with open(f"{store}/landing/pdfs/{n}", "w") as f:
            f.write("%PDF")
    listing = spark.createDataFrame(
        [(f"landing/pdfs/{n}", n, 4, "Order ID: O1", None) for n in ("invoice_O1_20240105.pdf", "scan_1.pdf")],
        "path string, file_name string, size_bytes bigint, page1_text string, fetch_error string")
    wh = Warehouse(spark, wh_root)
    # The stopped run: its plan is stored and its files are moved, but nothing is indexed.
    plan = docs.route(docs.classify(docs.new_documents(listing, wh.read_or_empty("pdf_index")),
                                    wh.read("pdf_manifest"), wh.read("orders")))
    wh.append("routing_plans", plan.withColumn("run_id", F.lit("doc-1")))
    move_files(wh.read("routing_plans").filter("run_id = 'doc-1'").drop("run_id"), f"file://{store}").collect()
    assert not os.path.exists(f"{store}/landing/pdfs/scan_1.pdf")
    got = {r["file_name"]: (r["status"], r["archive_path"])
           for r in jobs.resume_document_run(spark, wh_root, f"file://{store}", "doc-1", AS_OF).collect()}
    assert got == {"invoice_O1_20240105.pdf": ("VALID", "archive/pdfs/2024/01/O1/invoice_O1_20240105.pdf"),
                   "scan_1.pdf": ("INVALID", "quarantine/pdfs/scan_1.pdf")}
    # Resuming again changes nothing.
    again = jobs.resume_document_run(spark, wh_root, f"file://{store}", "doc-1", AS_OF).collect()
    assert len(again) == 2 and Warehouse(spark, wh_root).read("pdf_index").filter("run_id = 'doc-1'").count() == 2


def test_invoices_leave_quarantine_once_their_order_arrived(spark, tmp_path):
    store = tmp_path / "store"
    late, waiting = "invoice_O7_20240305.pdf", "invoice_O9_20240305.pdf"
    (store / "quarantine/pdfs").mkdir(parents=True)
    for name in (late, waiting):
        (store / "quarantine/pdfs" / name).write_text("made up for the test")
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    wh.ensure_tables()
    rows = [
        (name, order, f"quarantine/pdfs/{name}", "INVOICE", "20240305", None, "ORPHAN", "r1", AS_OF)
        for name, order in ((late, "O7"), (late, "O7"), (waiting, "O9"))
    ]
    wh.append("pdf_index", spark.createDataFrame(rows, table_schema("pdf_index")))
    order = spark.range(1).select(*[F.lit("O7" if f.name == "order_id" else None).cast(f.dataType).alias(f.name) for f in table_schema("orders")])
    wh.replace("orders", order)

    moved = jobs.archive_reconciled_orphans(spark, wh.root, str(store), "late-1", AS_OF).collect()
    destination = f"archive/pdfs/2024/03/O7/{late}"
    assert [tuple(r) for r in moved] == [(late, "O7", f"quarantine/pdfs/{late}", destination)]
    assert (store / destination).exists() and (store / "quarantine/pdfs" / waiting).exists()
    index = Warehouse(spark, wh.root).read("pdf_index").select("archive_path", "status").collect()
    assert sorted(map(tuple, index)) == [(destination, "VALID"), (destination, "VALID"), (f"quarantine/pdfs/{waiting}", "ORPHAN")]
    assert jobs.archive_reconciled_orphans(spark, wh.root, str(store), "late-2", AS_OF).count() == 0


def test_old_orders_move_to_the_archive_once(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    lines = {  # made-up orders of two years, and records of no order
        "orders": [("O1", None, "12/31/2023", None, "1", None), ("O2", None, "01/01/2024", None, "1", None), ("O3", None, None, None, "1", None)],
        "order_items": [("I1", "O1", None, None, "1", "1"), ("I2", "O2", None, None, "1", "1"), ("I3", None, None, None, "1", "1")],
        "payments": [("P1", "O1", "02/02/2024", None, "1", None), ("P9", "O9", "01/01/2020", None, "1", None)],
        "returns": [("R1", "O1", None, None, None)],
    }
    whole = {}
    for name, rows in lines.items():
        raw = spark.createDataFrame([(*r, dt.date(2024, 3, 1)) for r in rows], raw_table_schema(ENTITIES[name]))
        wh.replace(name, curated_view(ENTITIES[name], raw))
        whole[name] = compare.rows_of_spark(wh.read(name))
    moved = jobs.archive_old_orders(spark, f"{scratch}/wh", dt.date(2024, 1, 1))
    want = [("order_items", "I1"), ("orders", "O1"), ("payments", "P1"), ("returns", "R1")]
    assert sorted(map(tuple, moved.collect())) == [(e, r, "O1", dt.date(2023, 12, 1)) for e, r in want]
    for name in lines:
        archived, left = compare.rows_of_spark(wh.read(f"archive_{name}")), compare.rows_of_spark(wh.read(name))
        assert sum(archived.values()) == 1 and archived + left == whole[name]
    versions = wh.versions("archive_orders")
    assert jobs.archive_old_orders(spark, f"{scratch}/wh", dt.date(2024, 1, 1)).isEmpty()
    assert wh.versions("archive_orders") == versions


def test_index_and_store_are_compared(spark, scratch):
    at = lambda n: dt.datetime(2024, 1, n, tzinfo=UTC)
    rows = [("a.pdf", "quarantine/pdfs/a.pdf", 1), ("a.pdf", "archive/pdfs/a.pdf", 2), ("b.pdf", "archive/pdfs/b.pdf", 1), ("c.pdf", None, 1), ("d.pdf", "else/d.pdf", 1)]
    index = spark.createDataFrame([(f, None, p, None, None, None, "VALID", "r", at(n)) for f, p, n in rows], table_schema("pdf_index"))
    Warehouse(spark, f"{scratch}/wh").replace("pdf_index", index)
    for path in ("quarantine/pdfs/a.pdf", "archive/pdfs/a.pdf", "archive/pdfs/x/new.pdf"):
        os.makedirs(os.path.dirname(f"{scratch}/store/{path}"), exist_ok=True)
        open(f"{scratch}/store/{path}", "w").close()
    found = {tuple(r) for r in jobs.verify_archive(spark, f"{scratch}/wh", f"{scratch}/store").collect()}
    assert found == {("archive/pdfs/b.pdf", "MISSING"), ("quarantine/pdfs/a.pdf", "LEFTOVER"), ("archive/pdfs/x/new.pdf", "UNINDEXED")}
