"""Reference SQL (DuckDB dialect) stating what the named plans return.

Each constant is one self-contained query over the input tables, registered as views
under their own names (``landing_orders``, ``pdf_index``, ...).  They restate the rules
independently of the Spark code, with window functions and plain joins, and the test
suite compares both.  The SQL is assembled here from a few fragments (strict parsing,
newest-line selection) so every query applies the same cleansing rules.
"""

from __future__ import annotations

from vellum.plans.context import DEFAULT_AS_OF, DEFAULT_AS_OF_DATE, DEFAULT_REPORT_DAY, DEFAULT_RUN_ID

# -- fragments -------------------------------------------------------------------------

_WS = r"[\t\n\x0B\f\r \p{Z}\x{1C}-\x{1F}\x{85}]"
_NOT_WS = r"[^\t\n\x0B\f\r \p{Z}\x{1C}-\x{1F}\x{85}]"
_RUN = f"'{DEFAULT_RUN_ID}'"
_AS_OF = f"TIMESTAMPTZ '{DEFAULT_AS_OF.strftime('%Y-%m-%d %H:%M:%S')}+00'"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _mdy(x: str) -> str:
    t = _trim(x)
    return rf"(CASE WHEN regexp_full_match({t}, '\d{{1,2}}/\d{{1,2}}/\d{{4}}') THEN try_strptime({t}, '%m/%d/%Y')::DATE END)"


def _utc_ts(x: str) -> str:
    return (
        rf"(CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:[0-5]\d') "
        rf"THEN timezone('UTC', try_strptime({x}, '%Y-%m-%dT%H:%M:%S')) END)"
    )


def _bigint(x: str) -> str:
    t = _trim(x)
    return rf"(CASE WHEN regexp_full_match({t}, '[+-]?\d+') THEN TRY_CAST({t} AS BIGINT) END)"


def _decimal(x: str) -> str:
    t = _trim(x)
    return rf"(CASE WHEN regexp_full_match({t}, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST({t} AS DECIMAL(38,9)) END)"


def _upper(x: str) -> str:
    return f"upper({_trim(x)})"


def _text(x: str) -> str:
    """Decimal as plain text without trailing fraction zeros."""
    s = f"CAST({x} AS VARCHAR)"
    return f"(CASE WHEN contains({s}, '.') THEN rtrim(rtrim({s}, '0'), '.') ELSE {s} END)"


def _amount(q: str, p: str) -> str:
    return f"(CAST({q} AS DECIMAL(18,0)) * CAST({p} AS DECIMAL(19,9)))"


_ENTITIES = {
    "customers": (
        ["customer_id", "customer_name", "email", "phone", "created_date", "country"],
        {"email": _trim, "created_date": _mdy, "country": _upper},
        [],
    ),
    "orders": (
        ["order_id", "customer_id", "order_date", "order_status", "order_total", "source_updated_at"],
        {"order_date": _mdy, "order_status": _upper, "order_total": _decimal, "source_updated_at": _utc_ts},
        [_utc_ts("source_updated_at")],
    ),
    "order_items": (
        ["order_item_id", "order_id", "product_id", "product_name", "quantity", "unit_price"],
        {"quantity": _bigint, "unit_price": _decimal},
        [],
    ),
    "payments": (
        ["payment_id", "order_id", "payment_date", "payment_method", "amount", "payment_status"],
        {"payment_date": _mdy, "payment_method": _upper, "amount": _decimal, "payment_status": _upper},
        [],
    ),
    "returns": (
        ["return_id", "order_id", "return_date", "reason", "refund_amount"],
        {"return_date": _mdy, "refund_amount": _decimal},
        [],
    ),
    "pdf_manifest": (
        ["file_name", "order_id", "document_type", "created_date"],
        {"document_type": _upper, "created_date": _mdy},
        [],
    ),
}


def _cleansed(name: str, source: str) -> str:
    cols, rules, _ = _ENTITIES[name]
    select = ", ".join(f"{rules[c](c)} AS {c}" if c in rules else c for c in cols)
    return f"SELECT {select}, timezone('UTC', _ingest_date::TIMESTAMP) AS _curated_at FROM {source}"


def _winners(name: str, where: str = "TRUE", per_batch: bool = False) -> str:
    cols, _, hints = _ENTITIES[name]
    key = cols[0]
    order = ([] if per_batch else ["_ingest_date DESC"]) + [f"{h} DESC NULLS LAST" for h in hints]
    order += [f"{c} DESC NULLS LAST" for c in cols[1:]]
    part = f"{key}, _ingest_date" if per_batch else key
    return (
        f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {', '.join(order)}) AS __rn "
        f"FROM landing_{name} WHERE {where}) WHERE __rn = 1"
    )


def curated(name: str, where: str = "TRUE") -> str:
    """The curated table of an entity: newest line per key, cleansed."""
    return _cleansed(name, f"({_winners(name, where)})")


def _with(*names: str) -> str:
    return "WITH " + ", ".join(f"cur_{n} AS ({curated(n)})" for n in names) + " "


def _fail(table: str, rule: str, record: str, reason: str, source: str, where: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{rule}' AS rule_name, CAST({record} AS VARCHAR) AS record_id, "
        f"{reason} AS reason, {_RUN} AS run_id, {_AS_OF} AS checked_at FROM {source} WHERE {where}"
    )


# -- curated tables --------------------------------------------------------------------

MERGE_CUSTOMERS = curated("customers")
MERGE_ORDERS = curated("orders")
MERGE_ORDER_ITEMS = curated("order_items")
MERGE_PAYMENTS = curated("payments")
MERGE_RETURNS = curated("returns")
MERGE_PDF_MANIFEST = curated("pdf_manifest")
ORDERS_AS_OF = curated("orders", f"_ingest_date <= DATE '{DEFAULT_AS_OF_DATE.isoformat()}'")

# -- quality checks --------------------------------------------------------------------

CHECK_INVALID_CUSTOMER_FK = _with("orders", "customers") + _fail(
    "orders", "invalid_customer_fk", "o.order_id",
    "'customer_id ' || coalesce(o.customer_id, 'NULL') || ' not found in customers'",
    "cur_orders o", "NOT EXISTS (SELECT 1 FROM cur_customers c WHERE c.customer_id = o.customer_id)",
)

_ITEM_SUMS = (
    f"SELECT order_id, count(*) AS item_count, sum({_amount('quantity', 'unit_price')}) AS items_sum "
    "FROM cur_order_items GROUP BY order_id"
)

CHECK_ORDER_TOTAL_MISMATCH = (
    _with("orders", "order_items")
    + f", sums AS ({_ITEM_SUMS}), j AS (SELECT o.order_id, o.order_total, "
    "coalesce(s.items_sum, CAST(0 AS DECIMAL(38,9))) AS items_sum FROM cur_orders o "
    "LEFT JOIN sums s ON s.order_id = o.order_id WHERE o.order_total IS NOT NULL) "
    + _fail(
        "orders", "order_total_mismatch", "order_id",
        f"'order_total=' || {_text('order_total')} || ' vs items_sum=' || {_text('items_sum')}",
        "j", "abs(order_total - items_sum) > 1",
    )
)

CHECK_AMOUNT_MISMATCH = (
    _with("payments", "orders")
    + ", j AS (SELECT p.payment_id, p.amount, o.order_total FROM cur_payments p JOIN cur_orders o "
    "ON p.order_id = o.order_id WHERE p.amount IS NOT NULL AND o.order_total IS NOT NULL) "
    + _fail(
        "payments", "amount_mismatch", "payment_id",
        f"'amount=' || {_text('amount')} || ' vs order_total=' || {_text('order_total')}",
        "j", "abs(amount - order_total) > 1",
    )
)

CHECK_ORPHAN_PDF = _with("pdf_manifest", "orders") + _fail(
    "pdf_manifest", "orphan_pdf", "m.order_id", "'PDF references an order_id not present in curated.orders'",
    "cur_pdf_manifest m", "NOT EXISTS (SELECT 1 FROM cur_orders o WHERE o.order_id = m.order_id)",
)

_MANDATORY = {
    "customers": ["customer_id", "customer_name"],
    "orders": ["order_id", "customer_id", "order_date", "order_status"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "unit_price"],
    "payments": ["payment_id", "order_id", "amount"],
    "returns": ["return_id", "order_id"],
    "pdf_manifest": ["file_name", "order_id"],
}


def _mandatory(name: str) -> str:
    cols = _MANDATORY[name]
    return _with(name) + _fail(
        name, "null_mandatory_field", f"coalesce({cols[0]}, 'UNKNOWN')",
        f"'one or more mandatory fields ({', '.join(cols)}) is NULL'",
        f"cur_{name}", " OR ".join(f"{c} IS NULL" for c in cols),
    )


CHECK_MANDATORY_CUSTOMERS = _mandatory("customers")
CHECK_MANDATORY_ORDERS = _mandatory("orders")
CHECK_MANDATORY_ORDER_ITEMS = _mandatory("order_items")
CHECK_MANDATORY_PAYMENTS = _mandatory("payments")
CHECK_MANDATORY_RETURNS = _mandatory("returns")
CHECK_MANDATORY_PDF_MANIFEST = _mandatory("pdf_manifest")

RUN_QUALITY_CHECKS = " UNION ALL ".join(
    f"SELECT * FROM ({q})"
    for q in (
        CHECK_INVALID_CUSTOMER_FK,
        CHECK_ORDER_TOTAL_MISMATCH,
        CHECK_AMOUNT_MISMATCH,
        CHECK_ORPHAN_PDF,
        CHECK_MANDATORY_CUSTOMERS,
        CHECK_MANDATORY_ORDERS,
        CHECK_MANDATORY_ORDER_ITEMS,
        CHECK_MANDATORY_PAYMENTS,
        CHECK_MANDATORY_RETURNS,
        CHECK_MANDATORY_PDF_MANIFEST,
    )
)

FUTURE_DATED_RECORDS = " UNION ALL ".join(
    f"SELECT * FROM ({_with(name)}{_fail(name, 'future_dated', key, repr(col + ' is in the future'), 'cur_' + name, col + ' > DATE ' + repr(DEFAULT_AS_OF_DATE.isoformat()))})"
    for name, key, col in (
        ("orders", "order_id", "order_date"),
        ("payments", "payment_id", "payment_date"),
        ("returns", "return_id", "return_date"),
    )
)

# -- reports over curated tables --------------------------------------------------------

ITEM_TOTALS = _with("order_items") + _ITEM_SUMS.replace("FROM cur_order_items", "FROM cur_order_items")

_RECONCILIATION = (
    f", sums AS ({_ITEM_SUMS}), "
    "paid AS (SELECT order_id, sum(amount) AS paid_sum, count(*) AS payment_count FROM cur_payments GROUP BY order_id), "
    "refunds AS (SELECT order_id, sum(refund_amount) AS refund_sum FROM cur_returns GROUP BY order_id), "
    "rec AS (SELECT o.order_id, o.order_total, "
    "coalesce(s.items_sum, CAST(0 AS DECIMAL(38,9))) AS items_sum, "
    "coalesce(p.paid_sum, CAST(0 AS DECIMAL(38,9))) AS paid_sum, "
    "coalesce(r.refund_sum, CAST(0 AS DECIMAL(38,9))) AS refund_sum, "
    "coalesce(p.payment_count, 0) AS payment_count FROM cur_orders o "
    "LEFT JOIN sums s ON s.order_id = o.order_id LEFT JOIN paid p ON p.order_id = o.order_id "
    "LEFT JOIN refunds r ON r.order_id = o.order_id) "
)

ORDER_RECONCILIATION = _with("orders", "order_items", "payments", "returns") + _RECONCILIATION + "SELECT * FROM rec"
REFUND_EXCEEDS_PAYMENT = (
    _with("orders", "order_items", "payments", "returns")
    + _RECONCILIATION
    + "SELECT order_id, paid_sum, refund_sum FROM rec WHERE refund_sum > paid_sum"
)

CUSTOMER_ORDER_SUMMARY = _with("orders") + (
    "SELECT customer_id, count(*) AS order_count, sum(order_total) AS total_value, "
    "min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM cur_orders GROUP BY customer_id"
)

PRODUCT_SALES_BY_MONTH = _with("order_items", "orders") + (
    "SELECT i.product_id, date_trunc('month', o.order_date)::DATE AS month, sum(i.quantity) AS quantity, "
    f"coalesce(sum({_amount('i.quantity', 'i.unit_price')}), CAST(0 AS DECIMAL(38,9))) AS revenue, count(*) AS item_count "
    "FROM cur_order_items i JOIN cur_orders o ON i.order_id = o.order_id WHERE o.order_date IS NOT NULL "
    "GROUP BY i.product_id, date_trunc('month', o.order_date)::DATE"
)

RETURNS_RATE_BY_PRODUCT = _with("order_items", "returns") + (
    ", pairs AS (SELECT DISTINCT product_id, order_id FROM cur_order_items WHERE product_id IS NOT NULL AND order_id IS NOT NULL) "
    "SELECT product_id, count(*) AS orders_with_product, "
    "count(*) FILTER (WHERE order_id IN (SELECT order_id FROM cur_returns WHERE order_id IS NOT NULL)) AS returned_orders, "
    "CAST(count(*) FILTER (WHERE order_id IN (SELECT order_id FROM cur_returns WHERE order_id IS NOT NULL)) AS DOUBLE) / count(*) AS return_rate "
    "FROM pairs GROUP BY product_id"
)

ARCHIVE_COVERAGE_BY_MONTH = _with("orders") + (
    "SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders, "
    "count(*) FILTER (WHERE order_id IN (SELECT order_id FROM pdf_index WHERE status = 'VALID')) AS archived, "
    "CAST(count(*) FILTER (WHERE order_id IN (SELECT order_id FROM pdf_index WHERE status = 'VALID')) AS DOUBLE) / count(*) AS coverage "
    "FROM cur_orders WHERE order_date IS NOT NULL GROUP BY 1"
)

CUSTOMER_DUPLICATES_BY_EMAIL = _with("customers") + (
    f", keyed AS (SELECT customer_id, nullif(lower({_trim('email')}), '') AS email_key FROM cur_customers "
    "WHERE customer_id IS NOT NULL) "
    "SELECT customer_id, email_key, count(DISTINCT customer_id) OVER (PARTITION BY email_key) AS group_size "
    "FROM keyed WHERE email_key IS NOT NULL QUALIFY group_size >= 2"
)

_LATEST_FILE = (
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY processed_at DESC, "
    "run_id DESC NULLS LAST, archive_path DESC NULLS LAST, status DESC NULLS LAST, order_id DESC NULLS LAST) AS __rn "
    "FROM pdf_index WHERE order_id IN (SELECT order_id FROM {ids})) WHERE __rn = 1 AND status = 'VALID'"
)

FIND_ARCHIVED_DOCUMENTS = _with("orders") + (
    "SELECT order_id, file_name, archive_path, processed_at FROM ("
    + _LATEST_FILE.format(ids="cur_orders")
    + ")"
)

DOCUMENTS_BY_CUSTOMER = _with("orders") + (
    ", wanted AS (SELECT order_id FROM cur_orders WHERE customer_id = 'C0000000001') "
    "SELECT order_id, file_name, archive_path, processed_at FROM (" + _LATEST_FILE.format(ids="wanted") + ")"
)

# -- history ---------------------------------------------------------------------------

LATE_ARRIVING_ORDERS = _with("orders") + (
    ", firsts AS (SELECT order_id, min(_ingest_date) AS first_ingest_date FROM landing_orders GROUP BY order_id) "
    "SELECT o.order_id, o.order_date, f.first_ingest_date, CAST(f.first_ingest_date - o.order_date AS INTEGER) AS lag_days "
    "FROM cur_orders o JOIN firsts f ON f.order_id IS NOT DISTINCT FROM o.order_id "
    "WHERE o.order_date IS NOT NULL AND f.first_ingest_date - o.order_date > 7"
)

STALE_OVERWRITES = (
    f"WITH w AS ({_winners('orders')}), "
    f"parsed AS (SELECT order_id, _ingest_date, {_utc_ts('source_updated_at')} AS ts FROM landing_orders) "
    f"SELECT w.order_id, w._ingest_date AS winner_ingest_date, {_utc_ts('w.source_updated_at')} AS winner_updated_at, "
    "max(p.ts) AS newest_replaced_at FROM w JOIN parsed p ON p.order_id IS NOT DISTINCT FROM w.order_id AND p._ingest_date < w._ingest_date "
    f"WHERE {_utc_ts('w.source_updated_at')} IS NOT NULL GROUP BY 1, 2, 3 HAVING max(p.ts) > winner_updated_at"
)

ORDER_CHANGE_HISTORY = (
    f"WITH b AS ({_cleansed('orders', '(' + _winners('orders', per_batch=True) + ')').replace(' FROM ', ', _ingest_date AS valid_from FROM ', 1)}), "
    "l AS (SELECT *, lag(valid_from) OVER w AS prev_from, "
    "lag(customer_id) OVER w AS p1, lag(order_date) OVER w AS p2, lag(order_status) OVER w AS p3, "
    "lag(order_total) OVER w AS p4, lag(source_updated_at) OVER w AS p5 FROM b "
    "WINDOW w AS (PARTITION BY order_id ORDER BY valid_from)), "
    "k AS (SELECT * FROM l WHERE prev_from IS NULL OR customer_id IS DISTINCT FROM p1 OR order_date IS DISTINCT FROM p2 "
    "OR order_status IS DISTINCT FROM p3 OR order_total IS DISTINCT FROM p4 OR source_updated_at IS DISTINCT FROM p5) "
    "SELECT order_id, valid_from, lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) AS valid_to, "
    "lead(valid_from) OVER (PARTITION BY order_id ORDER BY valid_from) IS NULL AS is_current, "
    "customer_id, order_date, order_status, order_total, source_updated_at FROM k"
)

# -- landing profiles --------------------------------------------------------------------

DUPLICATE_LANDING_KEYS = " UNION ALL ".join(
    f"SELECT '{name}' AS entity, {cols[0]} AS record_id, _ingest_date, count(*) AS line_count, "
    f"count(DISTINCT ({', '.join(cols)})) AS distinct_versions FROM landing_{name} "
    f"GROUP BY {cols[0]}, _ingest_date HAVING count(*) > 1"
    for name, (cols, _, _) in _ENTITIES.items()
)

LANDING_PARSE_REJECTS = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT '{name}' AS entity, {cols[0]} AS record_id, _ingest_date, '{c}' AS column_name, {c} AS raw_value "
    f"FROM landing_{name} WHERE {c} IS NOT NULL AND {_trim(c)} <> '' AND {rules[c](c)} IS NULL"
    for name, (cols, rules, _) in _ENTITIES.items()
    for c in cols
    if c in rules and rules[c] not in (_trim, _upper)
) + ")"

# -- documents -------------------------------------------------------------------------

_NAME_RE = r"invoice_(O\d+)_(\d{8})\.pdf"
_CANDIDATES = "SELECT * FROM invoice_files WHERE suffix(file_name, '.pdf')"
_CONTENT = f"regexp_extract(page1_text, 'Order ID:{_WS}*({_NOT_WS}+)', 1)"

LIST_LANDING_DOCUMENTS = f"SELECT path, file_name, size_bytes FROM ({_CANDIDATES})"

PARSE_INVOICE_NAMES = (
    f"SELECT path, file_name, CASE WHEN regexp_full_match(file_name, '{_NAME_RE}') THEN regexp_extract(file_name, '{_NAME_RE}', 1) END AS name_order_id, "
    f"CASE WHEN regexp_full_match(file_name, '{_NAME_RE}') THEN regexp_extract(file_name, '{_NAME_RE}', 2) END AS filename_order_date "
    f"FROM ({_CANDIDATES})"
)

EXTRACT_CONTENT_ORDER_ID = f"SELECT path, file_name, nullif({_CONTENT}, '') AS content_order_id FROM ({_CANDIDATES})"

INVOICE_CONTENT_MISMATCH = (
    f"SELECT n.path, n.file_name, n.name_order_id, c.content_order_id FROM ({PARSE_INVOICE_NAMES}) n "
    f"JOIN ({EXTRACT_CONTENT_ORDER_ID}) c ON c.path = n.path "
    "WHERE n.name_order_id IS NOT NULL AND c.content_order_id IS NOT NULL AND n.name_order_id <> c.content_order_id"
)

ARCHIVED_FILE_NAMES = "SELECT DISTINCT file_name FROM pdf_index WHERE status = 'VALID' AND file_name IS NOT NULL"

_NEW = (
    f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY path) AS __n FROM ({_CANDIDATES}) "
    "WHERE file_name NOT IN (SELECT file_name FROM pdf_index WHERE status = 'VALID' AND file_name IS NOT NULL)) WHERE __n = 1"
)

NEW_DOCUMENTS = f"SELECT path, file_name FROM ({_NEW})"

_CLASSIFIED = (
    _with("pdf_manifest", "orders")
    + f", d AS (SELECT n.*, p.name_order_id, p.filename_order_date, c.content_order_id FROM ({_NEW}) n "
    f"JOIN ({PARSE_INVOICE_NAMES}) p ON p.path = n.path JOIN ({EXTRACT_CONTENT_ORDER_ID}) c ON c.path = n.path), "
    "m AS (SELECT d.*, cm.order_id AS manifest_order_id, "
    "cm.order_id IN (SELECT order_id FROM cur_orders WHERE order_id IS NOT NULL) AS known "
    "FROM d LEFT JOIN cur_pdf_manifest cm ON cm.file_name = d.file_name), "
    "cls AS (SELECT path, file_name, "
    "CASE WHEN fetch_error IS NULL THEN coalesce(manifest_order_id, name_order_id) END AS order_id, "
    "CASE WHEN fetch_error IS NULL THEN filename_order_date END AS filename_order_date, content_order_id, "
    "CASE WHEN fetch_error IS NOT NULL THEN 'INVALID' WHEN manifest_order_id IS NULL THEN 'INVALID' "
    "WHEN NOT known THEN 'ORPHAN' WHEN name_order_id IS DISTINCT FROM manifest_order_id THEN 'INVALID' "
    "WHEN content_order_id IS NOT NULL AND content_order_id <> manifest_order_id THEN 'INVALID' "
    "ELSE 'VALID' END AS status, fetch_error FROM m), "
    "routed AS (SELECT file_name, path AS source, CASE WHEN status = 'VALID' THEN 'archive/pdfs/' || "
    "substr(filename_order_date, 1, 4) || '/' || substr(filename_order_date, 5, 2) || '/' || order_id || '/' || file_name "
    "ELSE 'quarantine/pdfs/' || file_name END AS destination, order_id, filename_order_date, status, fetch_error FROM cls) "
)

CLASSIFY_DOCUMENTS = _CLASSIFIED + "SELECT path, file_name, order_id, filename_order_date, content_order_id, status FROM cls"
ROUTE_DOCUMENTS = _CLASSIFIED + "SELECT file_name, source, destination, order_id, filename_order_date, status FROM routed"
APPEND_PDF_INDEX = _CLASSIFIED + (
    "SELECT file_name, order_id, CASE WHEN fetch_error IS NULL THEN destination END AS archive_path, "
    "'INVOICE' AS document_type, filename_order_date, CAST(NULL AS VARCHAR) AS content_order_date, "
    f"CASE WHEN fetch_error IS NULL THEN status ELSE 'FAILED' END AS status, {_RUN} AS run_id, {_AS_OF} AS processed_at "
    "FROM routed"
)
DOCUMENT_RUN_COUNTS = _CLASSIFIED + (
    f"SELECT (SELECT count(*) FROM ({_CANDIDATES})) AS listed, "
    f"(SELECT count(*) FROM ({_CANDIDATES}) WHERE file_name IN (SELECT file_name FROM pdf_index WHERE status = 'VALID')) AS already_valid, "
    f"(SELECT count(*) FROM ({_NEW})) AS to_process, "
    "(SELECT count(*) FROM cls WHERE status = 'VALID') AS valid, "
    "(SELECT count(*) FROM routed WHERE fetch_error IS NOT NULL) AS failed"
)

PREFLIGHT_CHECK = _with("orders", "pdf_manifest") + (
    ", c AS (SELECT (SELECT count(*) FROM cur_orders) AS orders_count, (SELECT count(*) FROM cur_pdf_manifest) AS manifest_count, "
    "(SELECT count(*) FROM invoice_files) AS landing_count) "
    "SELECT *, CASE WHEN orders_count = 0 THEN 'orders' WHEN manifest_count = 0 THEN 'manifest' "
    "WHEN landing_count = 0 THEN 'landing' END AS failed_check FROM c"
)

# -- index and logs -------------------------------------------------------------------

_LATEST_ATTEMPT = (
    "SELECT *, count(*) OVER (PARTITION BY file_name) AS attempts, min(processed_at) OVER (PARTITION BY file_name) AS first_attempt_at, "
    "max(processed_at) OVER (PARTITION BY file_name) AS last_attempt_at, row_number() OVER (PARTITION BY file_name ORDER BY "
    "processed_at DESC, run_id DESC NULLS LAST, status DESC NULLS LAST, order_id DESC NULLS LAST, archive_path DESC NULLS LAST) AS __rn FROM pdf_index"
)

ORPHAN_REPORT = (
    f"SELECT file_name, order_id, processed_at, attempts FROM ({_LATEST_ATTEMPT}) WHERE __rn = 1 AND status = 'ORPHAN'"
)
QUARANTINE_BACKLOG = (
    f"SELECT file_name, status, order_id, attempts, first_attempt_at, last_attempt_at FROM ({_LATEST_ATTEMPT}) "
    "WHERE __rn = 1 AND status IN ('INVALID', 'FAILED')"
)

RECONCILE_ORPHANS = _with("orders") + (
    "SELECT file_name, order_id, archive_path, document_type, filename_order_date, content_order_date, "
    "CASE WHEN status = 'ORPHAN' AND order_id IN (SELECT order_id FROM cur_orders WHERE order_id IS NOT NULL) "
    "THEN 'VALID' ELSE status END AS status, run_id, processed_at FROM pdf_index"
)

WEEKLY_DQ_SUMMARY = (
    f"SELECT DATE '{DEFAULT_REPORT_DAY.isoformat()}' AS week_ending, table_name, rule_name, count(*) AS failure_count "
    f"FROM dq_failures WHERE checked_at >= TIMESTAMPTZ '{DEFAULT_REPORT_DAY.isoformat()} 00:00:00+00' - INTERVAL 7 DAY "
    "GROUP BY table_name, rule_name"
)

PURGE_AUDIT_LOG = (
    "SELECT * FROM audit_log WHERE started_at IS NULL OR "
    f"started_at >= {_AS_OF} - INTERVAL 90 DAY"
)

DQ_FAILURE_TREND = (
    "SELECT date_trunc('week', timezone('UTC', checked_at))::DATE AS week, table_name, rule_name, count(*) AS failures, "
    "count(DISTINCT record_id) AS distinct_records, count(DISTINCT run_id) AS runs FROM dq_failures GROUP BY 1, 2, 3"
)

PERSISTENT_FAILURES = (
    "SELECT table_name, rule_name, record_id, count(DISTINCT run_id) AS runs, min(checked_at) AS first_seen, "
    "max(checked_at) AS last_seen FROM dq_failures WHERE record_id IS NOT NULL AND record_id <> 'UNKNOWN' "
    "GROUP BY 1, 2, 3 HAVING count(DISTINCT run_id) >= 3"
)

AUDIT_RUN_DURATIONS = (
    "WITH s AS (SELECT DISTINCT * FROM audit_log WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at >= started_at) "
    "SELECT dag_id, count(*) AS runs, avg(epoch(ended_at) - epoch(started_at)) AS mean_seconds, "
    "max(epoch(ended_at) - epoch(started_at)) AS max_seconds FROM s GROUP BY dag_id"
)

RUN_STATUS = (
    "SELECT run_id, dag_id, CASE WHEN bool_or(coalesce(no_new_files, false)) THEN 'NO_OP' "
    "WHEN bool_or(state = 'failed') THEN 'FAILED' WHEN bool_or(state = 'upstream_failed') THEN 'UPSTREAM_FAILED' "
    "ELSE 'SUCCESS' END AS status, min(least(started_at, ended_at)) AS started_at, "
    "max(greatest(started_at, ended_at)) AS ended_at FROM step_outcomes GROUP BY run_id, dag_id"
)

AUDIT_ROWS_FROM_STEPS = (
    f"SELECT run_id, dag_id, 'log_dag_run' AS task_id, status, started_at, ended_at, "
    f"CAST(timezone('UTC', started_at) AS DATE) AS execution_date FROM ({RUN_STATUS})"
)

INPUT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in (
        "landing_customers", "landing_orders", "landing_order_items", "landing_payments", "landing_returns",
        "landing_pdf_manifest", "invoice_files", "pdf_index", "audit_log", "dq_failures", "step_outcomes",
    )
)

# -- streams: the final result of each stream equals its batch form -----------------------

STREAM_ORDER_UPSERTS = MERGE_ORDERS
STREAM_INVOICE_CLASSIFICATION = CLASSIFY_DOCUMENTS
STREAM_FAILURE_COUNTS = f"SELECT week, table_name, rule_name, failures FROM ({DQ_FAILURE_TREND})"
STREAM_RUN_STATUS = RUN_STATUS

# -- summaries whose answer is exact ------------------------------------------------------

APPROX_TOP_PRODUCTS = _with("order_items") + (
    "SELECT product_id, sum(quantity) AS approx_quantity FROM cur_order_items "
    "WHERE product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY product_id "
    "ORDER BY approx_quantity DESC, product_id LIMIT 20"
)

# -- archive follow-up ------------------------------------------------------------------

ORDER_ARCHIVE_STATUS = _with("orders", "pdf_manifest") + (
    ", lines AS (SELECT order_id, count(*) AS n FROM cur_pdf_manifest WHERE order_id IS NOT NULL GROUP BY order_id), "
    "att AS (SELECT order_id, bool_or(status = 'VALID') AS archived, count(*) AS attempts, "
    "arg_max(status, (processed_at, run_id, status)) AS latest_status FROM pdf_index WHERE order_id IS NOT NULL GROUP BY order_id) "
    "SELECT o.order_id, coalesce(l.n, 0) AS manifest_lines, coalesce(a.archived, false) AS archived, a.latest_status, "
    "coalesce(a.attempts, 0) AS attempts, CASE WHEN coalesce(a.archived, false) THEN 'ARCHIVED' "
    "WHEN a.latest_status IN ('INVALID', 'FAILED') THEN 'QUARANTINED' WHEN a.latest_status = 'ORPHAN' THEN 'ORPHAN' "
    "WHEN coalesce(l.n, 0) > 0 THEN 'EXPECTED' ELSE 'NO_INVOICE' END AS state "
    "FROM cur_orders o LEFT JOIN lines l ON l.order_id = o.order_id LEFT JOIN att a ON a.order_id = o.order_id"
)

MANIFEST_WITHOUT_FILE = _with("pdf_manifest") + (
    "SELECT file_name, order_id, created_date, "
    f"CAST(DATE '{DEFAULT_AS_OF.date().isoformat()}' - created_date AS INTEGER) AS age_days FROM cur_pdf_manifest "
    "WHERE file_name NOT IN (SELECT file_name FROM invoice_files UNION SELECT file_name FROM pdf_index WHERE file_name IS NOT NULL)"
)

PAYMENT_STATUS_SUMMARY = _with("payments") + (
    "SELECT date_trunc('month', payment_date)::DATE AS month, payment_method, payment_status, count(*) AS payments, "
    "coalesce(sum(amount), CAST(0 AS DECIMAL(38,9))) AS total_amount, count(*) FILTER (WHERE amount IS NULL) AS without_amount "
    "FROM cur_payments GROUP BY 1, 2, 3"
)

_CONTENT_DATE = f"regexp_extract(page1_text, 'Date:{_WS}*({_NOT_WS}+)', 1)"
_CONTENT_TOTAL = f"regexp_extract(page1_text, 'Total due:{_WS}*({_NOT_WS}+)', 1)"
INVOICE_ORDER_MISMATCH = _with("orders") + (
    f", printed AS (SELECT f.path, f.file_name, p.name_order_id AS order_id, CASE WHEN regexp_full_match({_CONTENT_DATE}, "
    rf"'\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST({_CONTENT_DATE} AS DATE) END AS content_order_date, "
    f"{_decimal(_CONTENT_TOTAL)} AS content_total FROM invoice_files f JOIN ({PARSE_INVOICE_NAMES}) p ON p.path = f.path) "
    "SELECT path, file_name, order_id, content_order_date, order_date, content_total, order_total "
    "FROM printed JOIN cur_orders USING (order_id) "
    "WHERE content_order_date <> order_date OR abs(content_total - order_total) > 1"
)

SKIPPED_LANDING_DOCUMENTS = (
    "SELECT path, file_name, size_bytes, modified_at, archived_at, modified_at > archived_at AS changed_since "
    f"FROM ({_CANDIDATES}) JOIN (SELECT file_name, max(processed_at) AS archived_at FROM pdf_index "
    "WHERE status = 'VALID' GROUP BY file_name) USING (file_name)"
)

ARCHIVE_VOLUME_BY_MONTH = (
    "SELECT substr(filename_order_date, 1, 4) || '-' || substr(filename_order_date, 5, 2) AS month, status, "
    f"count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes FROM ({APPEND_PDF_INDEX}) "
    f"JOIN (SELECT file_name, size_bytes FROM ({_NEW})) USING (file_name) GROUP BY 1, 2"
)

INDEX_REPEATED_ATTEMPTS = (
    "SELECT file_name, run_id, count(*) AS copies, count(DISTINCT i) AS distinct_versions "
    "FROM pdf_index i GROUP BY file_name, run_id HAVING count(*) > 1"
)

DQ_FAILURE_RESOLUTION = (
    "WITH logged AS (SELECT table_name, rule_name, record_id, min(checked_at) AS first_logged_at, max(checked_at) AS last_logged_at "
    "FROM dq_failures WHERE record_id <> 'UNKNOWN' GROUP BY ALL), "
    f"fresh AS (SELECT DISTINCT table_name, rule_name, record_id, true AS found FROM ({RUN_QUALITY_CHECKS}) WHERE record_id <> 'UNKNOWN') "
    "SELECT table_name, rule_name, record_id, CASE WHEN first_logged_at IS NULL THEN 'NEW' WHEN found THEN 'OPEN' "
    "ELSE 'RESOLVED' END AS state, first_logged_at, last_logged_at "
    "FROM logged FULL JOIN fresh USING (table_name, rule_name, record_id)"
)

# Every stretch is found by its first week: the week before is good or outside the span.
WEEKLY_RUN_GAPS = (
    "WITH logged AS (SELECT dag_id, run_id, date_trunc('week', execution_date)::DATE AS week, status FROM audit_log "
    "WHERE dag_id IN ('structured_load', 'housekeeping')), "
    "calendar AS (SELECT dag_id, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM logged GROUP BY dag_id), "
    "bad AS (SELECT * FROM calendar c WHERE NOT EXISTS (SELECT 1 FROM logged l WHERE l.dag_id = c.dag_id AND l.week = c.week "
    "AND l.status IN ('SUCCESS', 'NO_OP'))), "
    "firsts AS (SELECT * FROM bad b WHERE NOT EXISTS (SELECT 1 FROM bad p WHERE p.dag_id = b.dag_id AND p.week = b.week - 7)), "
    "placed AS (SELECT b.dag_id, b.week, max(f.week) AS first_week FROM bad b JOIN firsts f ON f.dag_id = b.dag_id AND f.week <= b.week GROUP BY ALL) "
    "SELECT dag_id, first_week, max(week) AS last_week, count(DISTINCT week) AS weeks, count(DISTINCT run_id) AS failed_runs "
    "FROM placed LEFT JOIN logged USING (dag_id, week) GROUP BY dag_id, first_week"
)

RECORDS_WITHOUT_ORDER = _with("orders", "order_items", "payments", "returns") + (
    ", records AS (SELECT 'order_items' AS entity, order_item_id AS record_id, order_id, "
    f"{_amount('quantity', 'unit_price')} AS amount FROM cur_order_items "
    "UNION ALL SELECT 'payments', payment_id, order_id, amount FROM cur_payments "
    "UNION ALL SELECT 'returns', return_id, order_id, refund_amount FROM cur_returns) "
    "SELECT * FROM records r WHERE NOT EXISTS (SELECT 1 FROM cur_orders o WHERE o.order_id = r.order_id)"
)


def _list(fields: str, source: str) -> str:
    key, packed = fields.split(",")[0], ", ".join(f"{f.strip()} := {f.strip()}" for f in fields.split(","))
    return f"coalesce((SELECT list(struct_pack({packed}) ORDER BY {key}) FROM {source} x WHERE x.order_id = o.order_id), [])"


EXPORT_ORDER_RECORDS = _with("orders", "customers", "order_items", "payments", "returns") + (
    f", archived AS ({FIND_ARCHIVED_DOCUMENTS}) "
    "SELECT o.order_id, o.customer_id, c.customer_name, c.email, o.order_date, o.order_status, o.order_total, "
    f"{_list('order_item_id, product_id, product_name, quantity, unit_price', 'cur_order_items')} AS items, "
    f"{_list('payment_id, payment_date, payment_method, amount, payment_status', 'cur_payments')} AS payments, "
    f"{_list('return_id, return_date, reason, refund_amount', 'cur_returns')} AS returns, "
    f"{_list('file_name, archive_path', 'archived')} AS documents "
    "FROM cur_orders o LEFT JOIN cur_customers c ON c.customer_id = o.customer_id"
)

# Query name -> reference SQL, for every plan that has one.
PAYMENTS_AT_ORDER_VERSION = (
    _with("payments", "orders")
    + f", h AS ({ORDER_CHANGE_HISTORY}), p AS (SELECT *, CAST(timezone('UTC', _curated_at) AS DATE) AS landed_on FROM cur_payments) "
    "SELECT p.payment_id, p.order_id, p.amount, p.landed_on, h.valid_from, h.order_total AS total_then, o.order_total AS total_now, "
    "abs(p.amount - h.order_total) <= 1 AS matched_then, abs(p.amount - o.order_total) <= 1 AS matches_now "
    "FROM p JOIN cur_orders o ON o.order_id = p.order_id LEFT JOIN h ON h.order_id = p.order_id AND h.valid_from <= p.landed_on "
    "AND (h.valid_to IS NULL OR h.valid_to > p.landed_on)"
)

NEAR_MANIFEST_NAMES = (
    _with("pdf_manifest")
    + f"SELECT n.file_name, m.file_name AS manifest_name, CAST(levenshtein(n.file_name, m.file_name) AS INT) AS distance, m.order_id "
    f"FROM (SELECT * FROM ({NEW_DOCUMENTS}) WHERE file_name NOT IN (SELECT file_name FROM cur_pdf_manifest WHERE file_name IS NOT NULL)) n "
    "JOIN cur_pdf_manifest m ON abs(length(n.file_name) - length(m.file_name)) <= 2 AND levenshtein(n.file_name, m.file_name) <= 2"
)

ARCHIVE_FAILURE_INCIDENTS = (
    "WITH f AS (SELECT *, coalesce(processed_at - lag(processed_at) OVER (ORDER BY processed_at) >= INTERVAL 60 MINUTE, true) AS new "
    "FROM pdf_index WHERE status = 'FAILED'), "
    "g AS (SELECT *, sum(CAST(new AS INT)) OVER (ORDER BY processed_at ROWS UNBOUNDED PRECEDING) AS incident FROM f) "
    "SELECT min(processed_at) AS started_at, max(processed_at) AS ended_at, count(DISTINCT file_name) AS files, "
    "count(DISTINCT file_name) FILTER (file_name NOT IN (SELECT file_name FROM pdf_index WHERE status = 'VALID')) AS open_files "
    "FROM g GROUP BY incident"
)

BY_QUERY = {
    "merge_customers": MERGE_CUSTOMERS,
    "merge_orders": MERGE_ORDERS,
    "merge_order_items": MERGE_ORDER_ITEMS,
    "merge_payments": MERGE_PAYMENTS,
    "merge_returns": MERGE_RETURNS,
    "merge_pdf_manifest": MERGE_PDF_MANIFEST,
    "orders_as_of": ORDERS_AS_OF,
    "check_invalid_customer_fk": CHECK_INVALID_CUSTOMER_FK,
    "check_order_total_mismatch": CHECK_ORDER_TOTAL_MISMATCH,
    "check_amount_mismatch": CHECK_AMOUNT_MISMATCH,
    "check_orphan_pdf": CHECK_ORPHAN_PDF,
    "check_mandatory_customers": CHECK_MANDATORY_CUSTOMERS,
    "check_mandatory_orders": CHECK_MANDATORY_ORDERS,
    "check_mandatory_order_items": CHECK_MANDATORY_ORDER_ITEMS,
    "check_mandatory_payments": CHECK_MANDATORY_PAYMENTS,
    "check_mandatory_returns": CHECK_MANDATORY_RETURNS,
    "check_mandatory_pdf_manifest": CHECK_MANDATORY_PDF_MANIFEST,
    "run_quality_checks": RUN_QUALITY_CHECKS,
    "future_dated_records": FUTURE_DATED_RECORDS,
    "find_archived_documents": FIND_ARCHIVED_DOCUMENTS,
    "late_arriving_orders": LATE_ARRIVING_ORDERS,
    "stale_overwrites": STALE_OVERWRITES,
    "order_change_history": ORDER_CHANGE_HISTORY,
    "duplicate_landing_keys": DUPLICATE_LANDING_KEYS,
    "landing_parse_rejects": LANDING_PARSE_REJECTS,
    "list_landing_documents": LIST_LANDING_DOCUMENTS,
    "parse_invoice_names": PARSE_INVOICE_NAMES,
    "extract_content_order_id": EXTRACT_CONTENT_ORDER_ID,
    "invoice_content_mismatch": INVOICE_CONTENT_MISMATCH,
    "archived_file_names": ARCHIVED_FILE_NAMES,
    "new_documents": NEW_DOCUMENTS,
    "classify_documents": CLASSIFY_DOCUMENTS,
    "route_documents": ROUTE_DOCUMENTS,
    "append_pdf_index": APPEND_PDF_INDEX,
    "document_run_counts": DOCUMENT_RUN_COUNTS,
    "preflight_check": PREFLIGHT_CHECK,
    "orphan_report": ORPHAN_REPORT,
    "quarantine_backlog": QUARANTINE_BACKLOG,
    "near_manifest_names": NEAR_MANIFEST_NAMES,
    "archive_failure_incidents": ARCHIVE_FAILURE_INCIDENTS,
    "reconcile_orphans": RECONCILE_ORPHANS,
    "stream_orphan_promotion": RECONCILE_ORPHANS,
    "weekly_dq_summary": WEEKLY_DQ_SUMMARY,
    "purge_audit_log": PURGE_AUDIT_LOG,
    "dq_failure_trend": DQ_FAILURE_TREND,
    "persistent_failures": PERSISTENT_FAILURES,
    "audit_run_durations": AUDIT_RUN_DURATIONS,
    "run_status": RUN_STATUS,
    "audit_rows_from_steps": AUDIT_ROWS_FROM_STEPS,
    "input_row_counts": INPUT_ROW_COUNTS,
    "stream_order_upserts": STREAM_ORDER_UPSERTS,
    "stream_invoice_classification": STREAM_INVOICE_CLASSIFICATION,
    "stream_failure_counts": STREAM_FAILURE_COUNTS,
    "stream_run_status": STREAM_RUN_STATUS,
    "order_archive_status": ORDER_ARCHIVE_STATUS,
    "manifest_without_file": MANIFEST_WITHOUT_FILE,
    "invoice_order_mismatch": INVOICE_ORDER_MISMATCH,
    "skipped_landing_documents": SKIPPED_LANDING_DOCUMENTS,
    "archive_volume_by_month": ARCHIVE_VOLUME_BY_MONTH,
    "index_repeated_attempts": INDEX_REPEATED_ATTEMPTS,
    "dq_failure_resolution": DQ_FAILURE_RESOLUTION,
    "weekly_run_gaps": WEEKLY_RUN_GAPS,
}
