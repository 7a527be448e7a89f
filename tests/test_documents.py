"""Invoice validation rules and file moves, on made-up listings and a temporary store."""

import datetime as dt
import os

from pyarrow import fs
from pyspark.sql import functions as F

from vellum.operators import documents as docs
from vellum.schemas import ENTITIES
from vellum.sources.files import list_objects, move_files
from vellum.sources.listing import StoredFiles

T = dt.datetime(2024, 1, 1)
LISTING = "path string, file_name string, size_bytes bigint, page1_text string, fetch_error string"
INDEX = (
    "file_name string, order_id string, archive_path string, document_type string, filename_order_date string, "
    "content_order_date string, status string, run_id string, processed_at timestamp"
)


def listing(spark, rows):
    return spark.createDataFrame(rows, LISTING)


def test_name_rule_is_anchored_and_keeps_odd_dates(spark):
    df = listing(spark, [
        ("l/invoice_O1_20240101.pdf", "invoice_O1_20240101.pdf", 1, None, None),
        ("l/x_invoice_O1_20240101.pdf", "x_invoice_O1_20240101.pdf", 1, None, None),
        ("l/invoice_O1_20241399.pdf", "invoice_O1_20241399.pdf", 1, None, None),
        ("l/scan_7.pdf", "scan_7.pdf", 1, None, None),
    ])
    got = {r["file_name"]: (r["name_order_id"], r["filename_order_date"]) for r in docs.parse_invoice_names(df).collect()}
    assert got == {
        "invoice_O1_20240101.pdf": ("O1", "20240101"),
        "x_invoice_O1_20240101.pdf": (None, None),
        "invoice_O1_20241399.pdf": ("O1", "20241399"),
        "scan_7.pdf": (None, None),
    }


def test_content_id_keeps_punctuation(spark):
    df = listing(spark, [
        ("a", "a", 1, "INVOICE\nOrder ID:\tO1,\nOrder ID: O2", None),
        ("b", "b", 1, "no label here", None),
        ("c", "c", 1, "Order ID:   ", None),
        ("d", "d", 1, None, None),
    ])
    got = {r["path"]: r["content_order_id"] for r in docs.extract_content_order_id(df).collect()}
    assert got == {"a": "O1,", "b": None, "c": None, "d": None}


def test_candidates_are_case_sensitive_pdfs(spark):
    df = listing(spark, [("a/x.pdf", "x.pdf", 0, None, None), ("a/y.PDF", "y.PDF", 1, None, None),
                         ("a/_z.pdf", "_z.pdf", 1, None, None), ("a/t.txt", "t.txt", 1, None, None)])
    assert sorted(r["file_name"] for r in docs.landing_candidates(df).collect()) == ["_z.pdf", "x.pdf"]


def test_new_documents_skip_valid_names_and_keep_smallest_path(spark):
    df = listing(spark, [
        ("l/sub/a.pdf", "a.pdf", 1, None, None),
        ("l/a.pdf", "a.pdf", 1, None, None),
        ("l/b.pdf", "b.pdf", 1, None, None),
        ("l/c.pdf", "c.pdf", 1, None, None),
    ])
    index = spark.createDataFrame(
        [("b.pdf", "O1", "p", "INVOICE", None, None, "VALID", "r0", T),
         ("c.pdf", "O1", None, "INVOICE", None, None, "FAILED", "r0", T)], INDEX)
    got = {r["file_name"]: r["path"] for r in docs.new_documents(df, index).collect()}
    assert got == {"a.pdf": "l/a.pdf", "c.pdf": "l/c.pdf"}


def test_decision_table(spark):
    rows = [
        # file name, page text, fetch error -> expected status, order id
        ("invoice_O1_20240101.pdf", "Order ID: O1", "timeout"),   # 0 fetch error
        ("invoice_O2_20240101.pdf", "Order ID: O2", None),        # 1 no manifest line
        ("invoice_O3_20240101.pdf", "Order ID: O3", None),        # 1 manifest names no order
        ("scan_4.pdf", None, None),                              # 2 unknown order, bad name
        ("scan_5.pdf", None, None),                              # 3 known order, bad name
        ("invoice_O6_20240101.pdf", "Order ID: O6,", None),       # 4 trailing comma differs
        ("invoice_O7_20241399.pdf", None, None),                  # 6 unreadable page, else fine
        ("invoice_O8_20240101.pdf", "Order ID: O8", None),        # 6 valid
    ]
    df = listing(spark, [(f"landing/{n}", n, 1, t, e) for n, t, e in rows])
    manifest = spark.createDataFrame(
        [("invoice_O1_20240101.pdf", "O1", "INVOICE", None, T), ("invoice_O3_20240101.pdf", None, "INVOICE", None, T),
         ("scan_4.pdf", "O404", "INVOICE", None, T), ("scan_5.pdf", "O5", "INVOICE", None, T),
         ("invoice_O6_20240101.pdf", "O6", "INVOICE", None, T), ("invoice_O7_20241399.pdf", "O7", "INVOICE", None, T),
         ("invoice_O8_20240101.pdf", "O8", "INVOICE", None, T)],
        ENTITIES["pdf_manifest"].curated_ddl,
    )
    orders = spark.createDataFrame([(f"O{i}", "C1", None, None, None, None, T) for i in (1, 2, 3, 5, 6, 7, 8)],
                                   ENTITIES["orders"].curated_ddl)
    got = {r["file_name"]: (r["status"], r["order_id"], r["filename_order_date"])
           for r in docs.classify(df, manifest, orders).collect()}
    assert got == {
        "invoice_O1_20240101.pdf": ("INVALID", None, None),
        "invoice_O2_20240101.pdf": ("INVALID", "O2", "20240101"),
        "invoice_O3_20240101.pdf": ("INVALID", "O3", "20240101"),
        "scan_4.pdf": ("ORPHAN", "O404", None),
        "scan_5.pdf": ("INVALID", "O5", None),
        "invoice_O6_20240101.pdf": ("INVALID", "O6", "20240101"),
        "invoice_O7_20241399.pdf": ("VALID", "O7", "20241399"),
        "invoice_O8_20240101.pdf": ("VALID", "O8", "20240101"),
    }
    routed = {r["file_name"]: r["destination"] for r in docs.route(docs.classify(df, manifest, orders)).collect()}
    assert routed["invoice_O7_20241399.pdf"] == "archive/pdfs/2024/13/O7/invoice_O7_20241399.pdf"
    assert routed["scan_4.pdf"] == "quarantine/pdfs/scan_4.pdf"


def test_index_rows_mark_failed_moves(spark):
    moved = spark.createDataFrame(
        [("a.pdf", "O1", "archive/x/a.pdf", "20240101", "VALID", True), ("b.pdf", "O2", "quarantine/pdfs/b.pdf", None, "INVALID", False)],
        "file_name string, order_id string, destination string, filename_order_date string, status string, moved boolean",
    )
    got = {r["file_name"]: (r["status"], r["archive_path"], r["document_type"], r["content_order_date"])
           for r in docs.index_rows(moved, "r1", dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)).collect()}
    assert got == {"a.pdf": ("VALID", "archive/x/a.pdf", "INVOICE", None), "b.pdf": ("FAILED", None, "INVOICE", None)}


def _touch(root, rel, text="x"):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_moves_are_real_retry_safe_and_report_failures(spark, scratch):
    store = os.path.join(scratch, "store")
    _touch(store, "landing/pdfs/a.pdf", "aaa")
    _touch(store, "landing/pdfs/sub/b.pdf", "bbb")
    plan = spark.createDataFrame(
        [("a.pdf", "landing/pdfs/a.pdf", "archive/pdfs/2024/01/O1/a.pdf"),
         ("b.pdf", "landing/pdfs/sub/b.pdf", "quarantine/pdfs/b.pdf"),
         ("c.pdf", "landing/pdfs/c.pdf", "quarantine/pdfs/c.pdf")],
        "file_name string, source string, destination string",
    )
    first = {r["file_name"]: r["moved"] for r in move_files(plan, f"file://{store}").collect()}
    assert first == {"a.pdf": True, "b.pdf": True, "c.pdf": False}
    assert open(os.path.join(store, "archive/pdfs/2024/01/O1/a.pdf")).read() == "aaa"
    assert not os.path.exists(os.path.join(store, "landing/pdfs/a.pdf"))
    again = {r["file_name"]: r["moved"] for r in move_files(plan, f"file://{store}").collect()}
    assert again == first


def test_moves_run_in_many_tasks(spark, scratch):
    names = [f"{n}.txt" for n in range(200)]
    for name in names:
        _touch(scratch, f"in/{name}")
    plan = spark.createDataFrame([(f"in/{name}", f"out/{name}") for name in names], "source string, destination string")
    tasks = move_files(plan, f"file://{scratch}").groupBy(F.spark_partition_id().alias("task"), "moved").count().collect()
    assert sum(r["count"] for r in tasks if r["moved"]) == 200 and len({r["task"] for r in tasks}) == 8


def test_listing_keeps_empty_and_underscore_files(spark, scratch):
    store = os.path.join(scratch, "store")
    _touch(store, "landing/pdfs/_a.pdf", "")
    _touch(store, "landing/pdfs/sub/b.pdf", "b")
    _touch(store, "landing/pdfs/c.txt", "c")
    got = sorted((r["path"], r["size_bytes"]) for r in list_objects(spark, f"file://{store}", "landing/pdfs").collect())
    assert got == [("landing/pdfs/_a.pdf", 0), ("landing/pdfs/c.txt", 1), ("landing/pdfs/sub/b.pdf", 1)]


def test_each_deep_folder_is_looked_into_once(scratch, monkeypatch):
    paths = [f"in/{year}/{month}/O{n}/{n}.pdf" for year in (1, 2) for month in (1, 2) for n in range(20)] + ["in/a.pdf", "in/1/b.pdf", "in/1/1/c.pdf"]
    for path in paths:
        _touch(scratch, path)
    looks, select = [], fs.FileSelector
    monkeypatch.setattr(fs, "FileSelector", lambda folder, **options: looks.append(folder) or select(folder, **options))
    reader = StoredFiles({"root": f"file://{scratch}", "prefix": "in", "shares": "4"}).reader(None)
    found = [row[0] for share in reader.partitions() for row in reader.read(share)]
    assert sorted(found) == sorted(paths)
    deep = [folder for folder in looks if "/O" in folder.removeprefix(scratch)]
    assert len(deep) == len(set(deep)) == 80


def test_preflight_names_the_first_empty_input(spark):
    one = spark.range(1)
    none = spark.range(0)
    assert docs.preflight(one, one, one).first()["failed_check"] is None
    assert docs.preflight(none, none, none).first()["failed_check"] == "orders"
    assert docs.preflight(one, none, none).first()["failed_check"] == "manifest"
    assert docs.preflight(one, one, none).first()["failed_check"] == "landing"


def test_fetch_reads_bytes_on_executors_and_reports_missing_files(spark, scratch):
    store = os.path.join(scratch, "store")
    _touch(store, "landing/pdfs/a.pdf", "Order ID: O1")
    df = spark.createDataFrame([("landing/pdfs/a.pdf", "a.pdf"), ("landing/pdfs/gone.pdf", "gone.pdf")],
                               "path string, file_name string")

    def first_line(content: bytes):
        return content.decode("utf-8").splitlines()[0]

    from vellum.sources.files import fetch_documents

    got = {r["file_name"]: (r["page1_text"], r["fetch_error"] is not None)
           for r in fetch_documents(df, f"file://{store}", first_line).collect()}
    assert got == {"a.pdf": ("Order ID: O1", False), "gone.pdf": (None, True)}


def test_missing_pdf_library_is_an_error_not_a_pass():
    import importlib.util

    import pytest

    from vellum.sources.files import pdf_first_page_text

    if importlib.util.find_spec("pypdf") is None:
        with pytest.raises(ImportError):
            pdf_first_page_text(b"%PDF-1.4")


def test_order_archive_status_and_missing_files_against_brute_force(spark):
    from collections import defaultdict

    from conftest import tables
    from vellum.plans import documents as plans
    from vellum.plans.context import DEFAULT_AS_OF, Tables

    t = Tables(spark, tables("sf0.01"))
    orders = [r["order_id"] for r in t.curated("orders").collect()]
    manifest = t.curated("pdf_manifest").collect()
    index = t.table("pdf_index").collect()
    lines = defaultdict(int)
    for m in manifest:
        if m["order_id"] is not None:
            lines[m["order_id"]] += 1
    attempts = defaultdict(list)
    for r in index:
        if r["order_id"] is not None:
            attempts[r["order_id"]].append(r)
    expected = {}
    for o in orders:
        rows = attempts.get(o, [])
        latest = max(rows, key=lambda r: (r["processed_at"], r["run_id"], r["status"]))["status"] if rows else None
        archived = any(r["status"] == "VALID" for r in rows)
        state = ("ARCHIVED" if archived else "QUARANTINED" if latest in ("INVALID", "FAILED") else "ORPHAN"
                 if latest == "ORPHAN" else "EXPECTED" if lines.get(o, 0) > 0 else "NO_INVOICE")
        expected[o] = (lines.get(o, 0), archived, latest, len(rows), state)
    got = {r["order_id"]: (r["manifest_lines"], r["archived"], r["latest_status"], r["attempts"], r["state"])
           for r in plans.order_archive_status(spark, tables("sf0.01")).collect()}
    assert got == expected

    seen = {r["file_name"] for r in t.table("invoice_files").collect()} | {r["file_name"] for r in index}
    want = sorted((m["file_name"], m["order_id"]) for m in manifest if m["file_name"] not in seen)
    got = plans.manifest_without_file(spark, tables("sf0.01")).collect()
    assert sorted((r["file_name"], r["order_id"]) for r in got) == want
    day = DEFAULT_AS_OF.date()
    assert all(r["age_days"] == ((day - r["created_date"]).days if r["created_date"] else None) for r in got)


def test_locations_in_spark_forms_become_arrow_uris():
    from vellum.sources.files import arrow_uri

    assert arrow_uri("/tmp/x") == "file:///tmp/x"
    assert arrow_uri("file:/tmp/x") == "file:///tmp/x"
    assert arrow_uri("file:///tmp/x") == "file:///tmp/x"
    assert arrow_uri("s3a://bucket/p") == "s3://bucket/p"
    assert arrow_uri("gs://bucket/p") == "gs://bucket/p"
