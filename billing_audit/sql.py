"""Plain SQL statements of what the batch queries compute (DuckDB dialect).

They state each result independently of the DataFrame code, over the raw
tables registered as views ``positions``, ``invoices``, ``customers`` and
``issue_log``, and the test suite compares both.  The typed tables are
spelled out once, as a ``WITH`` prefix shared by every statement.
"""

from __future__ import annotations

from billing_audit.config import MISSING_TOKENS, PLACEHOLDER_MEDIA_ID

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
P = PLACEHOLDER_MEDIA_ID


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_TOKENS}))"


def _num(x: str) -> str:
    return f"(CASE WHEN NOT {_missing(x)} THEN TRY_CAST(trim({x}) AS DECIMAL(38,10)) END)"


def _whole(x: str, t: str = "BIGINT") -> str:
    d = _num(x)
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS {t}) END)"


def _trunc(x: str) -> str:
    return f"TRY_CAST(trunc({_num(x)}) AS BIGINT)"


def _money(x: str) -> str:
    return f"TRY_CAST({_num(x)} AS DECIMAL(19,4))"


def _ts(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END)"
    )


def _text(x: str) -> str:
    return f"(CASE WHEN NOT {_missing(x)} THEN {x} END)"


TYPED_TABLES = f"""
WITH tp AS (
  SELECT CAST(position_id AS BIGINT) AS position_id,
         {_whole('invoice_ref')} AS invoice_id,
         {_whole('customer_ref')} AS customer_id,
         {_money('net_amount')} AS net_amount,
         {_whole('media_ref')} AS media_id,
         {_ts('published_at')} AS publication_date,
         source_file, row_index, exported_at
  FROM positions
), ti AS (
  SELECT {_whole('invoice_no')} AS invoice_id,
         {_money('net_total')} AS net_total,
         {_whole('vat_rate', 'INTEGER')} AS vat_rate,
         {_money('paid_gross')} AS paid_gross,
         {_whole('customer_ref')} AS customer_id,
         {_money('extra_costs')} AS extra_costs,
         {_ts('invoice_date')} AS invoice_date,
         {_ts('payment_date')} AS payment_date,
         source_file, row_index, exported_at
  FROM invoices
), tc AS (
  SELECT CAST(row_id AS BIGINT) AS customer_row_id,
         {_whole('customer_no')} AS customer_id,
         {_text('publisher_name')} AS customer_name,
         {_text('region')} AS region,
         source_file, row_index
  FROM customers
), cust_keys AS (
  SELECT DISTINCT {_trunc('customer_no')} AS customer_id FROM customers
  WHERE {_trunc('customer_no')} IS NOT NULL
), inv_keys AS (
  SELECT DISTINCT {_trunc('invoice_no')} AS invoice_id FROM invoices
  WHERE {_trunc('invoice_no')} IS NOT NULL
), view AS (
  SELECT p.position_id, p.invoice_id, p.customer_id, p.net_amount, p.media_id,
         p.publication_date, i.invoice_date, i.payment_date,
         CASE WHEN i.payment_date IS NULL THEN 'Pending' ELSE 'Paid' END AS payment_status,
         CASE WHEN p.media_id = {P} THEN 'Placeholder' ELSE 'Actual' END AS media_type,
         c.customer_name, c.region AS customer_region
  FROM tp p JOIN ti i ON p.invoice_id = i.invoice_id
  LEFT JOIN tc c ON p.customer_id = c.customer_id
)
"""

TYPED_POSITIONS = TYPED_TABLES + """
SELECT position_id, invoice_id, customer_id, net_amount, media_id, publication_date, source_file, row_index
FROM tp"""

TYPED_INVOICES = TYPED_TABLES + """
SELECT invoice_id, net_total, vat_rate, paid_gross, customer_id, extra_costs, invoice_date, payment_date,
       source_file, row_index
FROM ti"""

TYPED_CUSTOMERS = TYPED_TABLES + """
SELECT customer_row_id, customer_id, customer_name, region, source_file, row_index FROM tc"""

MISSING_PAYMENT_COUNT = TYPED_TABLES + """
SELECT COUNT(*)::BIGINT AS missing_positions
FROM tp p JOIN ti i ON p.invoice_id = i.invoice_id
WHERE i.payment_date IS NULL OR i.paid_gross IS NULL"""

PLACEHOLDER_REVENUE = TYPED_TABLES + f"""
SELECT CAST(SUM(net_amount) AS DECIMAL(29,4)) AS placeholder_revenue FROM tp WHERE media_id = {P}"""

EMPTY_INVOICE_COUNT = TYPED_TABLES + """
SELECT COUNT(*)::BIGINT AS empty_invoices FROM ti i
WHERE i.invoice_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM tp p WHERE p.invoice_id = i.invoice_id)"""

AUDIT_SUMMARY = TYPED_TABLES + f"""
SELECT
  (SELECT COUNT(*) FROM tp p JOIN ti i ON p.invoice_id = i.invoice_id
    WHERE i.payment_date IS NULL OR i.paid_gross IS NULL)::BIGINT AS missing_positions,
  (SELECT CAST(SUM(net_amount) AS DECIMAL(29,4)) FROM tp WHERE media_id = {P}) AS placeholder_revenue,
  (SELECT COUNT(*) FROM ti i WHERE i.invoice_id IS NULL
     OR NOT EXISTS (SELECT 1 FROM tp p WHERE p.invoice_id = i.invoice_id))::BIGINT AS empty_invoices"""

REVENUE_VIEW = TYPED_TABLES + "SELECT * FROM view"

MISSING_PAYMENT_ISSUES = TYPED_TABLES + """
SELECT 'positions' AS table_name, p.position_id AS record_id, 'missing_payment' AS issue_type
FROM tp p JOIN ti i ON p.invoice_id = i.invoice_id
WHERE i.payment_date IS NULL OR i.paid_gross IS NULL"""

PLACEHOLDER_MEDIA_ISSUES = TYPED_TABLES + f"""
SELECT 'positions' AS table_name, position_id AS record_id, 'placeholder_media' AS issue_type
FROM tp WHERE media_id = {P}"""

EMPTY_INVOICE_ISSUES = TYPED_TABLES + """
SELECT 'invoices' AS table_name, i.invoice_id AS record_id, 'empty_invoice' AS issue_type
FROM ti i WHERE i.invoice_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tp p WHERE p.invoice_id = i.invoice_id)"""

VALID_CUSTOMER_KEYS = TYPED_TABLES + "SELECT customer_id FROM cust_keys"

VALID_INVOICE_KEYS = TYPED_TABLES + "SELECT invoice_id FROM inv_keys"

INVOICE_MISSING_KEYS = TYPED_TABLES + f"""
SELECT source_file, row_index, {_whole('invoice_no')} AS invoice_id,
       CASE WHEN {_missing('invoice_no')} AND {_missing('customer_ref')} THEN 'both'
            WHEN {_missing('invoice_no')} THEN 'invoice_no' ELSE 'customer_ref' END AS missing
FROM invoices WHERE {_missing('invoice_no')} OR {_missing('customer_ref')}"""

INVOICE_UNKNOWN_CUSTOMER = TYPED_TABLES + f"""
SELECT source_file, row_index, {_whole('invoice_no')} AS invoice_id, customer_ref AS bad_value
FROM invoices
WHERE NOT {_missing('customer_ref')}
  AND ({_whole('customer_ref')} IS NULL
       OR {_whole('customer_ref')} NOT IN (SELECT customer_id FROM cust_keys))"""

POSITION_MISSING_INVOICE = TYPED_TABLES + f"""
SELECT position_id, source_file, row_index FROM positions WHERE {_missing('invoice_ref')}"""

POSITION_UNKNOWN_INVOICE = TYPED_TABLES + f"""
SELECT position_id, source_file, row_index, invoice_ref AS bad_value FROM positions
WHERE NOT {_missing('invoice_ref')}
  AND ({_whole('invoice_ref')} IS NULL
       OR {_whole('invoice_ref')} NOT IN (SELECT invoice_id FROM inv_keys))"""

POSITION_UNKNOWN_CUSTOMER = TYPED_TABLES + f"""
SELECT position_id, source_file, row_index, customer_ref AS bad_value FROM positions
WHERE NOT {_missing('customer_ref')}
  AND ({_whole('customer_ref')} IS NULL
       OR {_whole('customer_ref')} NOT IN (SELECT customer_id FROM cust_keys))"""

POSITION_PLACEHOLDER_MEDIA = TYPED_TABLES + f"""
SELECT position_id, source_file, row_index, media_ref AS bad_value FROM positions
WHERE {_num('media_ref')} = {P}"""

REVENUE_BREAKDOWN = TYPED_TABLES + """
SELECT payment_status, media_type, COUNT(*)::BIGINT AS lines,
       CAST(SUM(net_amount) AS DECIMAL(29,4)) AS net_revenue,
       COUNT(DISTINCT position_id)::BIGINT AS distinct_positions
FROM view GROUP BY payment_status, media_type"""

REVENUE_BY_REGION = TYPED_TABLES + """
SELECT customer_region, COUNT(*)::BIGINT AS lines,
       CAST(SUM(net_amount) AS DECIMAL(29,4)) AS net_revenue,
       CAST(SUM(CASE WHEN media_type = 'Placeholder' THEN net_amount END) AS DECIMAL(29,4))
         AS placeholder_revenue
FROM view GROUP BY customer_region"""

REVENUE_BY_MONTH = TYPED_TABLES + """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, payment_status,
       COUNT(*)::BIGINT AS lines, CAST(SUM(net_amount) AS DECIMAL(29,4)) AS net_revenue,
       CAST(SUM(CASE WHEN payment_status = 'Pending' THEN COUNT(*) ELSE 0 END)
              OVER (PARTITION BY CAST(date_trunc('month', invoice_date) AS DATE)) AS DOUBLE)
         / SUM(COUNT(*)) OVER (PARTITION BY CAST(date_trunc('month', invoice_date) AS DATE))
         AS pending_share
FROM view GROUP BY 1, 2"""

AUDIT_BY_MONTH = TYPED_TABLES + f"""
, lines AS (
  SELECT invoice_id, COUNT(*) AS n,
         SUM(CASE WHEN media_id = {P} THEN net_amount END) AS ph
  FROM tp WHERE invoice_id IS NOT NULL GROUP BY invoice_id
)
SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS month,
       COALESCE(SUM(CASE WHEN i.payment_date IS NULL OR i.paid_gross IS NULL THEN l.n END), 0)::BIGINT
         AS missing_positions,
       COUNT(*) FILTER (WHERE l.invoice_id IS NULL)::BIGINT AS empty_invoices,
       CAST(SUM(l.ph) AS DECIMAL(29,4)) AS placeholder_revenue
FROM ti i LEFT JOIN lines l ON i.invoice_id = l.invoice_id
GROUP BY 1"""

ISSUE_COUNTS = TYPED_TABLES + f"""
, c AS (
  SELECT
    (SELECT COUNT(*) FROM tp p JOIN ti i ON p.invoice_id = i.invoice_id
      WHERE i.payment_date IS NULL OR i.paid_gross IS NULL) AS mp,
    (SELECT COUNT(*) FROM tp WHERE media_id = {P}) AS pm,
    (SELECT COUNT(*) FROM ti i WHERE i.invoice_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM tp p WHERE p.invoice_id = i.invoice_id)) AS ei
)
SELECT 'missing_payment' AS issue_type, 1 AS check_order, mp::BIGINT AS issues FROM c
UNION ALL SELECT 'placeholder_media', 2, pm::BIGINT FROM c
UNION ALL SELECT 'empty_invoice', 3, ei::BIGINT FROM c
UNION ALL SELECT 'total', 0, (mp + pm + ei)::BIGINT FROM c"""

OPEN_ISSUE_BACKLOG = """
SELECT table_name, record_id, issue_type, MIN(issue_date) AS first_detected,
       MAX(issue_date) AS last_detected, COUNT(*)::BIGINT AS detections,
       MIN(issue_id) AS first_issue_id,
       CAST(date_diff('day', CAST(MIN(issue_date) AS DATE), DATE '2025-01-15') AS INTEGER) AS age_days
FROM issue_log WHERE resolved_date IS NULL
GROUP BY table_name, record_id, issue_type"""

ISSUE_SUMMARY_BY_DAY = """
SELECT table_name, issue_type, CAST(issue_date AS DATE) AS day, COUNT(*)::BIGINT AS opened,
       COUNT(*) FILTER (WHERE resolved_date IS NULL)::BIGINT AS still_open,
       COUNT(resolved_date)::BIGINT AS resolved,
       COUNT(DISTINCT record_id)::BIGINT AS distinct_records
FROM issue_log GROUP BY 1, 2, 3"""

ISSUE_RESOLUTION_TIMES = """
WITH d AS (
  SELECT issue_type, resolved_date,
         epoch_us(resolved_date) - epoch_us(issue_date) AS us
  FROM issue_log
)
SELECT issue_type, COUNT(*)::BIGINT AS logged, COUNT(resolved_date)::BIGINT AS resolved,
       COUNT(*) FILTER (WHERE resolved_date IS NULL)::BIGINT AS open,
       AVG(us / 86400e6) AS mean_days, MAX(us / 86400e6) AS max_days,
       CAST(quantile_disc(us / 86400e6, 0.5) AS DOUBLE) AS median_days
FROM d GROUP BY issue_type"""

TOP_PUBLISHERS_BY_REVENUE = TYPED_TABLES + f"""
, per AS (
  SELECT customer_id, CAST(SUM(net_amount) AS DECIMAL(29,4)) AS revenue, COUNT(*)::BIGINT AS lines,
         CAST(SUM(CASE WHEN media_id = {P} THEN net_amount END) AS DECIMAL(29,4)) AS placeholder_revenue
  FROM tp WHERE customer_id IS NOT NULL AND net_amount IS NOT NULL GROUP BY customer_id
), r AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM per)
SELECT rank, customer_id, revenue, lines, placeholder_revenue FROM r WHERE rank <= 10"""

TOP_MEDIA_ITEMS = TYPED_TABLES + f"""
, per AS (
  SELECT media_id, COUNT(*)::BIGINT AS lines, CAST(SUM(net_amount) AS DECIMAL(29,4)) AS revenue,
         COUNT(DISTINCT customer_id)::BIGINT AS publishers
  FROM tp WHERE media_id IS NOT NULL AND media_id <> {P} GROUP BY media_id
), r AS (SELECT *, CAST(rank() OVER (ORDER BY lines DESC) AS INTEGER) AS rank FROM per)
SELECT rank, media_id, lines, revenue, publishers FROM r WHERE rank <= 20"""

APPROX_FREQUENT_MEDIA = TYPED_TABLES + """
SELECT media_id, COUNT(*)::BIGINT AS est_lines FROM tp WHERE media_id IS NOT NULL GROUP BY media_id
HAVING COUNT(*) >= 0.001 * (SELECT COUNT(*) FROM tp WHERE media_id IS NOT NULL)"""

PAYMENT_FIELD_CONFLICTS = TYPED_TABLES + """
SELECT i.invoice_id, i.source_file, i.row_index,
       CASE WHEN i.paid_gross IS NULL THEN 'date_without_amount' ELSE 'amount_without_date' END AS conflict,
       CASE WHEN i.payment_date IS NULL THEN 'Pending' ELSE 'Paid' END AS view_status,
       (SELECT COUNT(*) FROM tp p WHERE p.invoice_id = i.invoice_id)::BIGINT AS lines
FROM ti i WHERE (i.payment_date IS NULL) <> (i.paid_gross IS NULL)"""

LINE_INVOICE_CUSTOMER_MISMATCH = TYPED_TABLES + """
SELECT p.position_id, p.invoice_id, p.customer_id AS line_customer_id,
       i.customer_id AS invoice_customer_id, p.net_amount, i.source_file AS invoice_file
FROM tp p JOIN ti i ON p.invoice_id = i.invoice_id
WHERE p.customer_id IS NOT NULL AND i.customer_id IS NOT NULL AND p.customer_id <> i.customer_id"""

PUBLISHER_MONTHLY_STATEMENT = TYPED_TABLES + """
SELECT i.customer_id, CAST(date_trunc('month', i.invoice_date) AS DATE) AS month,
       COUNT(DISTINCT i.invoice_id)::BIGINT AS invoices, COUNT(p.position_id)::BIGINT AS lines,
       CAST(SUM(p.net_amount) AS DECIMAL(29,4)) AS net_revenue,
       COUNT(p.position_id) FILTER (WHERE i.payment_date IS NULL OR i.paid_gross IS NULL)::BIGINT
         AS unpaid_lines
FROM ti i LEFT JOIN tp p ON p.invoice_id = i.invoice_id
GROUP BY 1, 2"""

PUBLISHER_RUNNING_REVENUE = PUBLISHER_MONTHLY_STATEMENT.replace(
    "SELECT i.customer_id, CAST(date_trunc", ", st AS (SELECT i.customer_id, CAST(date_trunc", 1
).replace("GROUP BY 1, 2", "GROUP BY 1, 2)") + """
SELECT customer_id, month, net_revenue,
       CAST(SUM(net_revenue) OVER w AS DECIMAL(38,4)) AS cumulative_revenue,
       (SELECT s2.net_revenue FROM st s2 WHERE s2.customer_id = st.customer_id
          AND s2.month = CAST(st.month - INTERVAL 1 MONTH AS DATE)) AS prev_month_revenue,
       COUNT(*) OVER w AS months_active
FROM st WHERE customer_id IS NOT NULL AND month IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def _profile(table: str, col: str, typed_expr: str | None) -> str:
    unreadable = "0" if typed_expr is None else (
        f"COUNT(*) FILTER (WHERE NOT {_missing(col)} AND {typed_expr} IS NULL)"
    )
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, COUNT(*)::BIGINT AS rows, "
        f"COUNT(*) FILTER (WHERE {col} IS NULL)::BIGINT AS nulls, "
        f"COUNT(*) FILTER (WHERE {col} IS NOT NULL AND {_missing(col)})::BIGINT AS tokens, "
        f"({unreadable})::BIGINT AS unreadable, COUNT(DISTINCT {col})::BIGINT AS distinct_texts "
        f"FROM {table}"
    )


RAW_COLUMN_PROFILE = "\nUNION ALL\n".join(
    [
        _profile("positions", "invoice_ref", _whole("invoice_ref")),
        _profile("positions", "customer_ref", _whole("customer_ref")),
        _profile("positions", "net_amount", _money("net_amount")),
        _profile("positions", "media_ref", _whole("media_ref")),
        _profile("positions", "published_at", _ts("published_at")),
        _profile("invoices", "invoice_no", _whole("invoice_no")),
        _profile("invoices", "net_total", _money("net_total")),
        _profile("invoices", "vat_rate", _whole("vat_rate", "INTEGER")),
        _profile("invoices", "paid_gross", _money("paid_gross")),
        _profile("invoices", "customer_ref", _whole("customer_ref")),
        _profile("invoices", "extra_costs", _money("extra_costs")),
        _profile("invoices", "invoice_date", _ts("invoice_date")),
        _profile("invoices", "payment_date", _ts("payment_date")),
        _profile("customers", "customer_no", _whole("customer_no")),
        _profile("customers", "publisher_name", None),
        _profile("customers", "region", None),
    ]
)

PLACEHOLDER_REVENUE_BY_PUBLISHER = TYPED_TABLES + f"""
, per AS (
  SELECT customer_id, COUNT(*) FILTER (WHERE media_id = {P})::BIGINT AS placeholder_lines,
         CAST(SUM(CASE WHEN media_id = {P} THEN net_amount END) AS DECIMAL(29,4)) AS placeholder_revenue,
         CAST(SUM(net_amount) AS DECIMAL(29,4)) AS total_revenue
  FROM tp GROUP BY customer_id
)
SELECT customer_id, placeholder_lines, placeholder_revenue, total_revenue,
       CASE WHEN total_revenue <> 0 THEN CAST(placeholder_revenue AS DOUBLE) / CAST(total_revenue AS DOUBLE)
       END AS share
FROM per WHERE placeholder_lines > 0"""

UNPAID_EXPOSURE_BY_PUBLISHER = TYPED_TABLES + """
SELECT i.customer_id, COUNT(*)::BIGINT AS lines, CAST(SUM(p.net_amount) AS DECIMAL(29,4)) AS exposure,
       COUNT(DISTINCT i.invoice_id)::BIGINT AS invoices
FROM tp p JOIN ti i ON p.invoice_id = i.invoice_id
WHERE i.payment_date IS NULL OR i.paid_gross IS NULL
GROUP BY i.customer_id"""

DUPLICATE_CUSTOMER_NUMBERS = TYPED_TABLES + """
, shared AS (
  SELECT customer_id, COUNT(*)::BIGINT AS holders,
         array_to_string(list_sort(list(customer_name) FILTER (WHERE customer_name IS NOT NULL)), ' | ')
           AS names
  FROM tc WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
)
SELECT s.customer_id, s.holders, COALESCE(s.names, '') AS names,
       (SELECT COUNT(*) FROM tp p WHERE p.customer_id = s.customer_id)::BIGINT AS affected_lines
FROM shared s"""

INVOICE_TOTAL_MISMATCH = TYPED_TABLES + """
, lt AS (SELECT invoice_id, CAST(SUM(net_amount) AS DECIMAL(29,4)) AS lines_total
         FROM tp WHERE invoice_id IS NOT NULL GROUP BY invoice_id)
SELECT i.invoice_id, i.source_file, i.row_index, i.net_total, lt.lines_total,
       CAST(i.net_total - lt.lines_total AS DECIMAL(30,4)) AS difference
FROM ti i JOIN lt ON i.invoice_id = lt.invoice_id
WHERE i.net_total IS DISTINCT FROM lt.lines_total"""

ORPHAN_POSITION_REVENUE = TYPED_TABLES + f"""
, r AS (
  SELECT CASE WHEN invoice_id IS NULL THEN 'missing'
              WHEN invoice_id NOT IN (SELECT invoice_id FROM ti WHERE invoice_id IS NOT NULL)
              THEN 'unknown' END AS reason, net_amount, media_id
  FROM tp
), reasons AS (SELECT 'missing' AS reason UNION ALL SELECT 'unknown')
SELECT reasons.reason, COUNT(r.reason)::BIGINT AS lines,
       CAST(SUM(r.net_amount) AS DECIMAL(29,4)) AS net_revenue,
       COUNT(*) FILTER (WHERE r.media_id = {P})::BIGINT AS placeholder_lines
FROM reasons LEFT JOIN r ON r.reason = reasons.reason GROUP BY reasons.reason"""

LINES_FOR_MEDIA = TYPED_TABLES + f"""
SELECT position_id, invoice_id, customer_id, net_amount, publication_date, source_file, row_index
FROM tp WHERE media_id = {P}"""

LATEST_POSITIONS = TYPED_TABLES + """
SELECT position_id, invoice_id, customer_id, net_amount, media_id, publication_date, source_file,
       row_index, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY position_id
                                   ORDER BY exported_at DESC, source_file DESC, row_index DESC) AS rn
      FROM tp) WHERE rn = 1"""

LATEST_INVOICES = TYPED_TABLES + """
SELECT invoice_id, net_total, vat_rate, paid_gross, customer_id, extra_costs, invoice_date, payment_date,
       source_file, row_index, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id
                                   ORDER BY exported_at DESC, source_file DESC, row_index DESC) AS rn
      FROM ti WHERE invoice_id IS NOT NULL) WHERE rn = 1"""

INVOICE_STATE_AS_OF = TYPED_TABLES + """
SELECT invoice_id, customer_id, invoice_date, payment_date, paid_gross,
       CASE WHEN payment_date IS NULL THEN 'Pending' ELSE 'Paid' END AS payment_status,
       source_file, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id
                                   ORDER BY exported_at DESC, source_file DESC, row_index DESC) AS rn
      FROM ti WHERE invoice_id IS NOT NULL AND exported_at <= TIMESTAMP '2024-06-30 23:59:59')
WHERE rn = 1"""

INVOICE_CORRECTIONS = TYPED_TABLES + """
, d AS (SELECT DISTINCT ON (source_file, row_index) * FROM ti WHERE invoice_id IS NOT NULL),
c AS (SELECT invoice_id FROM d GROUP BY invoice_id HAVING COUNT(*) > 1),
v AS (
  SELECT d.*, CAST(row_number() OVER (PARTITION BY d.invoice_id
                                      ORDER BY exported_at, source_file, row_index) AS INTEGER) AS version,
         COUNT(*) OVER (PARTITION BY d.invoice_id) AS n
  FROM d JOIN c USING (invoice_id)
)
SELECT invoice_id, version, source_file, row_index, exported_at, payment_date, paid_gross,
       version = n AS is_latest,
       COALESCE(version > 1 AND payment_date IS NOT NULL AND paid_gross IS NOT NULL
         AND NOT (lag(payment_date IS NOT NULL AND paid_gross IS NOT NULL)
                  OVER (PARTITION BY invoice_id ORDER BY version)), FALSE) AS payment_added
FROM v"""

POSITION_CORRECTIONS = TYPED_TABLES + """
, d AS (SELECT DISTINCT ON (source_file, row_index) * FROM tp),
c AS (SELECT position_id FROM d GROUP BY position_id HAVING COUNT(*) > 1),
v AS (
  SELECT d.*, CAST(row_number() OVER (PARTITION BY d.position_id
                                      ORDER BY exported_at, source_file, row_index) AS INTEGER) AS version,
         COUNT(*) OVER (PARTITION BY d.position_id) AS n
  FROM d JOIN c USING (position_id)
)
SELECT position_id, version, source_file, row_index, exported_at, net_amount, version = n AS is_latest
FROM v"""

REPEATED_EXPORT_LINES = """
SELECT 'positions' AS table_name, source_file, row_index, COUNT(*)::BIGINT AS copies FROM positions
GROUP BY position_id, invoice_ref, customer_ref, net_amount, media_ref, published_at, source_file, row_index,
         exported_at
HAVING COUNT(*) > 1
UNION ALL
SELECT 'invoices', source_file, row_index, COUNT(*)::BIGINT FROM invoices
GROUP BY invoice_no, net_total, vat_rate, paid_gross, customer_ref, extra_costs, invoice_date, payment_date,
         source_file, row_index, exported_at
HAVING COUNT(*) > 1"""

FILE_COMPLETENESS = """
WITH f AS (
  SELECT 'positions' AS table_name, source_file, row_index, exported_at FROM positions
  UNION ALL SELECT 'invoices', source_file, row_index, exported_at FROM invoices
)
SELECT table_name, source_file, COUNT(*)::BIGINT AS rows, COUNT(DISTINCT row_index)::BIGINT AS records,
       MIN(row_index) AS first_index, MAX(row_index) AS last_index,
       (MAX(row_index) + 1 - COUNT(DISTINCT row_index))::BIGINT AS gaps,
       (COUNT(*) - COUNT(DISTINCT row_index))::BIGINT AS repeated_rows,
       MIN(exported_at) AS exported_at_min, MAX(exported_at) AS exported_at_max
FROM f GROUP BY table_name, source_file"""

_FINDINGS = TYPED_TABLES + f"""
, findings AS (
  SELECT 1 AS rule_order, 'I1' AS rule_id, 'error' AS severity, 'invoices' AS table_name,
         {_whole('invoice_no')} AS record_id, source_file, row_index, NULL::VARCHAR AS bad_value
  FROM invoices WHERE {_missing('invoice_no')} OR {_missing('customer_ref')}
  UNION ALL
  SELECT 2, 'I2', 'error', 'invoices', {_whole('invoice_no')}, source_file, row_index, customer_ref
  FROM invoices WHERE NOT {_missing('customer_ref')}
    AND ({_whole('customer_ref')} IS NULL OR {_whole('customer_ref')} NOT IN (SELECT customer_id FROM cust_keys))
  UNION ALL
  SELECT 3, 'P1', 'error', 'positions', position_id, source_file, row_index, NULL
  FROM positions WHERE {_missing('invoice_ref')}
  UNION ALL
  SELECT 4, 'P2', 'error', 'positions', position_id, source_file, row_index, invoice_ref
  FROM positions WHERE NOT {_missing('invoice_ref')}
    AND ({_whole('invoice_ref')} IS NULL OR {_whole('invoice_ref')} NOT IN (SELECT invoice_id FROM inv_keys))
  UNION ALL
  SELECT 5, 'P3', 'error', 'positions', position_id, source_file, row_index, customer_ref
  FROM positions WHERE NOT {_missing('customer_ref')}
    AND ({_whole('customer_ref')} IS NULL OR {_whole('customer_ref')} NOT IN (SELECT customer_id FROM cust_keys))
  UNION ALL
  SELECT 6, 'P4', 'warning', 'positions', position_id, source_file, row_index, media_ref
  FROM positions WHERE {_num('media_ref')} = {P}
), raw_rows AS (
  SELECT 'invoices' AS table_name, source_file, row_index FROM invoices
  UNION ALL SELECT 'positions', source_file, row_index FROM positions
), flags AS (
  SELECT table_name, source_file, row_index,
         array_to_string(list_sort(list(DISTINCT rule_id) FILTER (WHERE severity = 'error')), ',') AS errors,
         array_to_string(list_sort(list(DISTINCT rule_id)), ',') AS flags,
         bool_or(severity = 'error') AS has_error, bool_or(severity = 'warning') AS has_warning
  FROM findings GROUP BY ALL
)
"""

# Findings without their free-text message.
VALIDATION_FINDING_FIELDS = _FINDINGS + "SELECT * FROM findings"

VALIDATION_COUNTS = _FINDINGS + """
, rules AS (SELECT * FROM (VALUES (1, 'I1', 'error'), (2, 'I2', 'error'), (3, 'P1', 'error'),
                                  (4, 'P2', 'error'), (5, 'P3', 'error'), (6, 'P4', 'warning'))
            t(rule_order, rule_id, severity))
SELECT r.rule_order, r.rule_id, r.severity,
       (SELECT COUNT(*) FROM findings f WHERE f.rule_id = r.rule_id)::BIGINT AS findings
FROM rules r
UNION ALL SELECT 0, 'total', NULL, (SELECT COUNT(*) FROM findings)::BIGINT"""

VALIDATION_REPORT_TOP = _FINDINGS + """
SELECT CAST(row_number() OVER (ORDER BY rule_order, source_file, row_index, record_id NULLS FIRST) AS INTEGER)
         AS rank, rule_id, severity, source_file, row_index, record_id, bad_value,
       (SELECT COUNT(*) FROM findings)::BIGINT AS total_findings
FROM findings ORDER BY rule_order, source_file, row_index, record_id NULLS FIRST LIMIT 10"""

GATE_STRICT = _FINDINGS + """
SELECT r.table_name, r.source_file, r.row_index, f.errors IS NULL AS accepted,
       NULLIF(f.errors, '') AS reasons
FROM raw_rows r LEFT JOIN flags f USING (table_name, source_file, row_index)"""

GATE_ADVISORY = _FINDINGS + """
SELECT r.table_name, r.source_file, r.row_index, TRUE AS accepted, f.flags
FROM raw_rows r LEFT JOIN flags f USING (table_name, source_file, row_index)"""

FINDINGS_BY_FILE = _FINDINGS + """
, per AS (
  SELECT r.table_name, r.source_file, COUNT(*)::BIGINT AS rows,
         COUNT(*) FILTER (WHERE f.has_error)::BIGINT AS error_rows,
         COUNT(*) FILTER (WHERE f.has_warning)::BIGINT AS warning_rows
  FROM raw_rows r LEFT JOIN flags f USING (table_name, source_file, row_index)
  GROUP BY r.table_name, r.source_file
)
SELECT per.*, (SELECT COUNT(*) FROM findings x WHERE x.table_name = per.table_name
                 AND x.source_file = per.source_file)::BIGINT AS findings,
       CAST(error_rows AS DOUBLE) / rows AS error_share
FROM per"""


def _violations(table: str, cols: list[tuple[str, str, str | None, bool]], key: tuple[str, str]) -> str:
    """UNION ALL of per-column violations; cols are (typed name, raw column, typed expr, required)."""
    key_name, key_expr = key
    parts = []
    for name, raw, expr, required in cols:
        raw_text = f"CAST({raw} AS VARCHAR)"
        miss = _missing(raw_text)
        typed_expr = expr or f"CAST({raw} AS BIGINT)"
        checks = []
        if required:
            checks.append(f"WHEN {miss} THEN 'required'")
        else:
            checks.append(f"WHEN {miss} THEN NULL")
        checks.append(f"WHEN {typed_expr} IS NULL THEN 'type'")
        if name == key_name:
            checks.append(f"WHEN {key_expr} IN (SELECT k FROM dup_{table}) THEN 'duplicate_key'")
        if name == "customer_id":
            checks.append(f"WHEN abs({typed_expr}) > 99999 THEN 'precision'")
        if name == "customer_name":
            checks.append(f"WHEN length({typed_expr}) > 100 THEN 'length'")
        if name == "region":
            checks.append(f"WHEN length({typed_expr}) > 50 THEN 'length'")
        parts.append(
            f"SELECT '{table}' AS table_name, source_file, row_index, '{name}' AS column_name, "
            f"CASE {' '.join(checks)} END AS violation, {raw_text} AS raw_value FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS = TYPED_TABLES + f"""
, dup_positions AS (SELECT position_id AS k FROM positions GROUP BY 1 HAVING COUNT(*) > 1),
dup_invoices AS (SELECT {_whole('invoice_no')} AS k FROM invoices WHERE {_whole('invoice_no')} IS NOT NULL
                 GROUP BY 1 HAVING COUNT(*) > 1),
dup_customers AS (SELECT row_id AS k FROM customers GROUP BY 1 HAVING COUNT(*) > 1),
v AS (
{_violations('positions', [
    ('position_id', 'position_id', None, True),
    ('invoice_id', 'invoice_ref', _whole('invoice_ref'), False),
    ('customer_id', 'customer_ref', _whole('customer_ref'), False),
    ('net_amount', 'net_amount', _money('net_amount'), False),
    ('media_id', 'media_ref', _whole('media_ref'), False),
    ('publication_date', 'published_at', _ts('published_at'), False),
], ('position_id', 'position_id'))}
UNION ALL
{_violations('invoices', [
    ('invoice_id', 'invoice_no', _whole('invoice_no'), True),
    ('net_total', 'net_total', _money('net_total'), False),
    ('vat_rate', 'vat_rate', _whole('vat_rate', 'INTEGER'), True),
    ('paid_gross', 'paid_gross', _money('paid_gross'), False),
    ('customer_id', 'customer_ref', _whole('customer_ref'), False),
    ('extra_costs', 'extra_costs', _money('extra_costs'), False),
    ('invoice_date', 'invoice_date', _ts('invoice_date'), True),
    ('payment_date', 'payment_date', _ts('payment_date'), False),
], ('invoice_id', _whole('invoice_no')))}
UNION ALL
{_violations('customers', [
    ('customer_row_id', 'row_id', None, True),
    ('customer_id', 'customer_no', _whole('customer_no'), False),
    ('customer_name', 'publisher_name', _text('publisher_name'), False),
    ('region', 'region', _text('region'), False),
], ('customer_row_id', 'row_id'))}
)
SELECT * FROM v WHERE violation IS NOT NULL"""

REVENUE_WITH_OPEN_ISSUES = TYPED_TABLES + """
, oi AS (
  SELECT record_id, COUNT(*)::BIGINT AS n, array_to_string(list_sort(list(DISTINCT issue_type)), ',') AS types
  FROM issue_log WHERE table_name = 'positions' AND resolved_date IS NULL GROUP BY record_id
)
SELECT v.*, COALESCE(oi.n, 0)::BIGINT AS open_issues, oi.types AS open_issue_types
FROM view v LEFT JOIN oi ON oi.record_id = v.position_id"""

LATE_LINE_MONITOR = TYPED_TABLES + """
SELECT CAST(date_trunc('month', publication_date) AS DATE) AS month,
       COUNT(*) FILTER (WHERE exported_at <= publication_date + INTERVAL 30 DAY)::BIGINT AS on_time_lines,
       CAST(SUM(CASE WHEN exported_at <= publication_date + INTERVAL 30 DAY THEN net_amount END)
            AS DECIMAL(29,4)) AS on_time_revenue,
       COUNT(*) FILTER (WHERE exported_at > publication_date + INTERVAL 30 DAY)::BIGINT AS late_lines,
       CAST(SUM(CASE WHEN exported_at > publication_date + INTERVAL 30 DAY THEN net_amount END)
            AS DECIMAL(29,4)) AS late_revenue
FROM tp WHERE publication_date IS NOT NULL GROUP BY 1"""

EXPORT_DAY_VOLUME = TYPED_TABLES + """
, v AS (
  SELECT 'positions' AS table_name, source_file, exported_at, net_amount AS amount FROM tp
  UNION ALL SELECT 'invoices', source_file, exported_at, net_total FROM ti
)
SELECT table_name, CAST(exported_at AS DATE) AS day, COUNT(DISTINCT source_file)::BIGINT AS files,
       COUNT(*)::BIGINT AS rows, COUNT(*) FILTER (WHERE source_file LIKE '%\\_resend.csv' ESCAPE '\\')::BIGINT
         AS resent_rows,
       CAST(SUM(amount) AS DECIMAL(29,4)) AS amount
FROM v GROUP BY 1, 2"""

STREAM_POSITION_INGEST = TYPED_TABLES + """
SELECT DISTINCT ON (source_file, row_index) position_id, invoice_id, customer_id, net_amount, media_id,
       publication_date, source_file, row_index, exported_at
FROM tp"""

DETECTED_ISSUE_TRIPLES = TYPED_TABLES + f"""
SELECT 'positions' AS table_name, p.position_id AS record_id, 'missing_payment' AS issue_type
FROM tp p JOIN ti i ON p.invoice_id = i.invoice_id WHERE i.payment_date IS NULL OR i.paid_gross IS NULL
UNION SELECT 'positions', position_id, 'placeholder_media' FROM tp WHERE media_id = {P}
UNION SELECT 'invoices', i.invoice_id, 'empty_invoice' FROM ti i WHERE i.invoice_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tp p WHERE p.invoice_id = i.invoice_id)"""

INVOICE_VAT_CHECK = TYPED_TABLES + """
, e AS (
  SELECT *, CAST(net_total * (100 + vat_rate) AS DECIMAL(38,6)) / 100 AS expected,
         CAST((net_total + COALESCE(extra_costs, 0)) * (100 + vat_rate) AS DECIMAL(38,6)) / 100 AS with_costs
  FROM ti)
SELECT invoice_id, source_file, row_index, net_total, vat_rate, extra_costs, paid_gross,
       CAST(expected AS DECIMAL(38,6)) AS expected_gross,
       CAST(paid_gross - expected AS DECIMAL(38,6)) AS difference,
       ABS(CAST(paid_gross - with_costs AS DECIMAL(38,6))) <= 0.005 AS extra_costs_explain
FROM e WHERE ABS(CAST(paid_gross - expected AS DECIMAL(38,6))) > 0.005"""

DUPLICATE_POSITION_IDS = """
WITH r AS (
  SELECT 'positions' AS table_name, * FROM positions
  UNION ALL BY NAME SELECT 'manual_positions' AS table_name, * FROM manual_positions),
d AS (
  SELECT table_name, source_file, position_id, COUNT(DISTINCT row_index) AS records, CONCAT_WS(',',
    CASE WHEN COUNT(DISTINCT COALESCE('=' || invoice_ref, '')) > 1 THEN 'invoice_ref' END,
    CASE WHEN COUNT(DISTINCT COALESCE('=' || customer_ref, '')) > 1 THEN 'customer_ref' END,
    CASE WHEN COUNT(DISTINCT COALESCE('=' || net_amount, '')) > 1 THEN 'net_amount' END,
    CASE WHEN COUNT(DISTINCT COALESCE('=' || media_ref, '')) > 1 THEN 'media_ref' END,
    CASE WHEN COUNT(DISTINCT COALESCE('=' || published_at, '')) > 1 THEN 'published_at' END) AS differs_in
  FROM r GROUP BY ALL)
SELECT DISTINCT table_name, source_file, row_index, position_id, records, differs_in
FROM r JOIN d USING (table_name, source_file, position_id) WHERE differs_in <> ''"""


_LATEST = f"""
, lp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY position_id
                   ORDER BY exported_at DESC, source_file DESC, row_index DESC) AS rn FROM tp) WHERE rn = 1
), li AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id
                   ORDER BY exported_at DESC, source_file DESC, row_index DESC) AS rn
                 FROM ti WHERE invoice_id IS NOT NULL) WHERE rn = 1
)"""

REVENUE_BRIDGE = TYPED_TABLES + _LATEST + f"""
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, row_index) AS copy FROM tp
), o AS (
  SELECT n.net_amount, CASE
    WHEN n.copy > 1 THEN 1
    WHEN (n.source_file, n.row_index) <> (lp.source_file, lp.row_index) THEN 2
    WHEN n.net_amount IS NULL THEN 3
    WHEN n.invoice_id IS NULL THEN 4
    WHEN li.invoice_id IS NULL THEN 5
    WHEN li.payment_date IS NULL OR li.paid_gross IS NULL THEN 6
    WHEN n.media_id = {P} THEN 7
    ELSE 8 END AS step
  FROM numbered n JOIN lp USING (position_id) LEFT JOIN li ON li.invoice_id = n.invoice_id
), steps AS (
  SELECT * FROM (VALUES (1, 'repeated'), (2, 'superseded'), (3, 'no_amount'), (4, 'no_invoice_number'),
    (5, 'unknown_invoice'), (6, 'missing_payment'), (7, 'placeholder'), (8, 'attributed')) v(step, outcome))
SELECT step, outcome, COUNT(o.step)::BIGINT AS lines, CAST(COALESCE(SUM(net_amount), 0) AS DECIMAL(29,4)) AS net_amount
FROM steps LEFT JOIN o USING (step) GROUP BY ALL"""

# Every month's state is worked out on its own, from all rows exported by its end.
REVENUE_RESTATEMENTS = TYPED_TABLES + """
, months AS (
  SELECT CAST(UNNEST(generate_series(date_trunc('month', MIN(e)), date_trunc('month', MAX(e)), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM (SELECT exported_at AS e FROM tp UNION ALL SELECT exported_at FROM ti)
), ps AS (
  SELECT m, position_id, arg_max((invoice_id, net_amount), (exported_at, source_file, row_index)) AS v
  FROM tp JOIN months ON exported_at < m + INTERVAL 1 MONTH GROUP BY ALL
), ins AS (
  SELECT m, invoice_id, arg_max({'d': invoice_date}, (exported_at, source_file, row_index)).d AS invoice_date
  FROM ti JOIN months ON exported_at < m + INTERVAL 1 MONTH WHERE invoice_id IS NOT NULL GROUP BY ALL
), state AS (
  SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month, ps.m, COUNT(*) AS lines,
         COALESCE(SUM(v[2]), 0) AS revenue
  FROM ps JOIN ins ON ps.m = ins.m AND v[1] = ins.invoice_id WHERE invoice_date IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT i.invoice_month, months.m, COALESCE(lines, 0) AS lines, COALESCE(revenue, 0) AS revenue
  FROM (SELECT DISTINCT invoice_month FROM state) i CROSS JOIN months
  LEFT JOIN state s ON s.invoice_month = i.invoice_month AND s.m = months.m
), moved AS (
  SELECT *, lag(lines, 1, 0) OVER w AS lines_before, lag(revenue, 1, 0) OVER w AS revenue_before
  FROM grid WINDOW w AS (PARTITION BY invoice_month ORDER BY m))
SELECT invoice_month, m AS known_month, lines::BIGINT AS lines, CAST(revenue AS DECIMAL(29,4)) AS revenue,
       CAST(revenue - revenue_before AS DECIMAL(30,4)) AS change
FROM moved WHERE lines <> lines_before OR revenue <> revenue_before"""

LEDGER_SNAPSHOT_DIFF = """
WITH d AS (
  SELECT COALESCE(o.issue_id, n.issue_id) AS issue_id, o.issue_id AS oid, n.issue_id AS nid,
         o.table_name AS old_table_name, n.table_name AS new_table_name, o.record_id AS old_record_id,
         n.record_id AS new_record_id, o.issue_type AS old_issue_type, n.issue_type AS new_issue_type,
         o.issue_date AS old_issue_date, n.issue_date AS new_issue_date, o.resolved_date AS old_resolved_date,
         n.resolved_date AS new_resolved_date, o.notes AS old_notes, n.notes AS new_notes,
         CONCAT_WS(',',
           CASE WHEN o.table_name IS DISTINCT FROM n.table_name THEN 'table_name' END,
           CASE WHEN o.record_id IS DISTINCT FROM n.record_id THEN 'record_id' END,
           CASE WHEN o.issue_type IS DISTINCT FROM n.issue_type THEN 'issue_type' END,
           CASE WHEN o.issue_date IS DISTINCT FROM n.issue_date THEN 'issue_date' END,
           CASE WHEN o.resolved_date IS DISTINCT FROM n.resolved_date THEN 'resolved_date' END,
           CASE WHEN o.notes IS DISTINCT FROM n.notes THEN 'notes' END) AS diff
  FROM issue_log o FULL JOIN issue_log_later n ON o.issue_id = n.issue_id)
SELECT * EXCLUDE (oid, nid, diff),
       CASE WHEN oid IS NULL THEN 'added' WHEN nid IS NULL THEN 'removed'
            WHEN diff = 'resolved_date' AND old_resolved_date IS NULL THEN 'closed' ELSE 'altered' END AS change,
       CASE WHEN oid IS NOT NULL AND nid IS NOT NULL THEN diff END AS changed_columns
FROM d WHERE oid IS NULL OR nid IS NULL OR diff <> ''"""


RECOVER_PUBLISHER_REVENUE = f"""
WITH lines AS ({LATEST_POSITIONS}), bills AS ({LATEST_INVOICES}),
known AS (SELECT DISTINCT customer_id AS k FROM ({TYPED_CUSTOMERS}) WHERE customer_id IS NOT NULL),
found AS (
  SELECT COALESCE(l.net_amount, 0) AS amount, own.k AS own, billed.k AS billed
  FROM lines l LEFT JOIN known own ON l.customer_id = own.k
  LEFT JOIN bills b ON l.invoice_id = b.invoice_id LEFT JOIN known billed ON b.customer_id = billed.k
)
SELECT COALESCE(own, billed) AS customer_id, count(*) AS lines, sum(amount) AS revenue,
       count(*) FILTER (own IS NULL AND billed IS NOT NULL) AS recovered_lines,
       COALESCE(sum(amount) FILTER (own IS NULL AND billed IS NOT NULL), 0) AS recovered_revenue
FROM found GROUP BY 1
"""

MONTH_END_RECEIVABLES = f"""
WITH bills AS ({LATEST_INVOICES}),
ends AS (SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
         FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) t(m)),
owed AS (
  SELECT month_end, customer_id, COALESCE(net_total, 0) AS total, month_end - CAST(invoice_date AS DATE) AS age
  FROM ends JOIN bills ON CAST(invoice_date AS DATE) <= month_end
  WHERE payment_date IS NULL OR paid_gross IS NULL OR CAST(payment_date AS DATE) > month_end
)
SELECT month_end, customer_id, count(*) AS open_invoices,
       sum(CASE WHEN age <= 30 THEN total ELSE 0 END) AS up_to_30,
       sum(CASE WHEN age BETWEEN 31 AND 60 THEN total ELSE 0 END) AS up_to_60,
       sum(CASE WHEN age BETWEEN 61 AND 90 THEN total ELSE 0 END) AS up_to_90,
       sum(CASE WHEN age > 90 THEN total ELSE 0 END) AS over_90
FROM owed GROUP BY month_end, customer_id
"""

# Each issue's record is looked up among all rows exported by each of its three moments.
VERIFY_ISSUE_LEDGER = TYPED_TABLES + f"""
, q AS (
  SELECT issue_id, table_name, record_id, issue_type, 'logged' AS w, issue_date AS t FROM issue_log
  UNION ALL SELECT issue_id, table_name, record_id, issue_type, 'closed', resolved_date FROM issue_log
  UNION ALL SELECT issue_id, table_name, record_id, issue_type, 'now', TIMESTAMP '9999-01-01' FROM issue_log
), line AS (
  SELECT issue_id, w, t, issue_type,
         arg_max({{'i': invoice_id, 'm': media_id}}, (exported_at, source_file, row_index)) AS v
  FROM q JOIN tp ON record_id = position_id AND exported_at <= t WHERE table_name = 'positions' GROUP BY ALL
), bill AS (
  SELECT line.issue_id, w, arg_max(payment_date IS NULL OR paid_gross IS NULL, (exported_at, source_file, row_index)) AS unpaid
  FROM line JOIN ti ON v.i = invoice_id AND exported_at <= t GROUP BY ALL
), lineless AS (
  SELECT issue_id, w, issue_type = 'empty_invoice' AND NOT EXISTS (
           SELECT 1 FROM tp p WHERE p.invoice_id = q.record_id AND p.exported_at <= q.t
             AND NOT EXISTS (SELECT 1 FROM tp n WHERE n.position_id = p.position_id AND n.exported_at <= q.t
               AND (n.exported_at, n.source_file, n.row_index) > (p.exported_at, p.source_file, p.row_index))) AS holds
  FROM q WHERE table_name = 'invoices' AND EXISTS (SELECT 1 FROM ti WHERE invoice_id = record_id AND exported_at <= t)
), a AS (
  SELECT issue_id, w, CASE issue_type WHEN 'placeholder_media' THEN COALESCE(v.m = {P}, false)
                                      WHEN 'missing_payment' THEN COALESCE(unpaid, false) ELSE false END AS holds
  FROM line LEFT JOIN bill USING (issue_id, w)
  UNION ALL SELECT * FROM lineless)
SELECT issue_id, bool_or(holds) FILTER (w = 'logged') AS true_when_logged,
       bool_or(holds) FILTER (w = 'closed') AS true_when_closed, bool_or(holds) FILTER (w = 'now') AS true_now
FROM issue_log LEFT JOIN a USING (issue_id) GROUP BY issue_id"""

REPAIR_BILLING_EXPORTS = f"""
WITH bad AS (SELECT DISTINCT * FROM ({CONSTRAINT_VIOLATIONS}) WHERE violation <> 'duplicate_key'),
fixed AS (
  SELECT *, CASE
    WHEN column_name IN ('net_amount', 'net_total', 'paid_gross', 'extra_costs') AND regexp_full_match(raw_value, '-?[0-9]+,[0-9]+')
         AND TRY_CAST(replace(raw_value, ',', '.') AS DECIMAL(19,4)) IS NOT NULL THEN replace(raw_value, ',', '.')
    WHEN column_name IN ('publication_date', 'invoice_date', 'payment_date')
         AND regexp_full_match(raw_value, '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}}')
    THEN strftime(try_strptime(raw_value, '%d.%m.%Y'), '%Y-%m-%d 00:00:00') END AS repaired_value
  FROM bad
), held AS (SELECT DISTINCT table_name, source_file, row_index FROM fixed WHERE repaired_value IS NULL
), r AS (
  SELECT 'positions' AS table_name, position_id AS k, source_file, row_index, exported_at FROM positions
  UNION ALL SELECT 'invoices', {_whole('invoice_no')}, source_file, row_index, exported_at FROM invoices
  UNION ALL SELECT 'customers', row_id, source_file, row_index, TIMESTAMP '2000-01-01' FROM customers
), kept AS (
  SELECT table_name, arg_max({{'f': source_file, 'i': row_index}}, (exported_at, source_file, row_index)) AS v
  FROM r ANTI JOIN held USING (table_name, source_file, row_index) GROUP BY table_name, k)
SELECT table_name, source_file, row_index, column_name, violation, raw_value, repaired_value,
       EXISTS (SELECT 1 FROM kept k WHERE k.table_name = f.table_name AND k.v.f = f.source_file AND k.v.i = f.row_index) AS exported
FROM fixed f"""

# Every month's published lines are worked out on their own and compared with those of the month before.
REVENUE_CHANGE_FEED = TYPED_TABLES + f"""
, months AS (
  SELECT CAST(UNNEST(generate_series(date_trunc('month', MIN(e)), date_trunc('month', MAX(e)), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM (SELECT exported_at AS e FROM tp UNION ALL SELECT exported_at FROM ti)
), ps AS (
  SELECT m, position_id, arg_max({{'i': invoice_id, 'c': customer_id, 'a': net_amount, 'd': media_id, 'p': publication_date}},
                                 (exported_at, source_file, row_index)) AS v
  FROM tp JOIN months ON exported_at < m + INTERVAL 1 MONTH GROUP BY ALL
), ins AS (
  SELECT m, invoice_id, arg_max({{'d': invoice_date, 'p': payment_date}}, (exported_at, source_file, row_index)) AS b
  FROM ti JOIN months ON exported_at < m + INTERVAL 1 MONTH WHERE invoice_id IS NOT NULL GROUP BY ALL
), state AS (
  SELECT ps.m, position_id, {{
    'invoice_id': v.i, 'customer_id': v.c, 'net_amount': v.a, 'media_id': v.d, 'publication_date': v.p, 'invoice_date': b.d,
    'payment_date': b.p, 'payment_status': CASE WHEN b.p IS NULL THEN 'Pending' ELSE 'Paid' END,
    'media_type': CASE WHEN v.d = {P} THEN 'Placeholder' ELSE 'Actual' END}} AS s
  FROM ps JOIN ins ON ps.m = ins.m AND v.i = ins.invoice_id
), moves AS (
  SELECT CAST(COALESCE(n.m, o.m + INTERVAL 1 MONTH) AS DATE) AS month, COALESCE(n.position_id, o.position_id) AS position_id, n.s AS s,
         CASE WHEN o.m IS NULL THEN 'added' WHEN n.m IS NULL THEN 'removed' ELSE 'changed' END AS change
  FROM state n FULL JOIN state o ON n.position_id = o.position_id AND n.m = o.m + INTERVAL 1 MONTH
  WHERE n.m IS NULL OR o.m IS NULL OR n.s IS DISTINCT FROM o.s)
SELECT month, position_id, change, s.invoice_id, s.customer_id, s.net_amount, s.media_id, s.publication_date,
       s.invoice_date, s.payment_date, s.payment_status, s.media_type
FROM moves WHERE month <= (SELECT MAX(m) FROM months)"""
