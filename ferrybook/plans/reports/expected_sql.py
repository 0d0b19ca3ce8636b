"""DuckDB reference SQL for the stored queries, extracts, and file imports and exports."""

from ferrybook.plans.expected_sql import integer, iso_date

SQL_FILE_QUERY = """
SELECT account_id, subscriptions, count(invoice_id) AS invoices,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS billed
FROM (
    SELECT account_id, count(*) AS subscriptions FROM subscriptions
    WHERE plan_name = 'Broker''s Choice' AND status = 'Active' GROUP BY ALL)
LEFT JOIN (FROM invoices WHERE invoice_date >= '2024-04-01') USING (account_id) GROUP BY ALL"""

SQL_SCRIPT = """
SELECT if(grouping(customer_type) = 1, 'all', 'type') AS level, invoice_month, customer_type, count(*) AS invoices,
    CAST(sum(balance) AS DECIMAL(28, 2)) AS balance
FROM (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month FROM invoices)
LEFT JOIN billing_accounts USING (account_id)
WHERE status = 'Posted' AND balance <> 0 GROUP BY invoice_month, ROLLUP (customer_type)"""

UNLOAD = """
SELECT invoice_id, invoice_number, account_name, balance, due_date, memo, updated_at
FROM invoices LEFT JOIN billing_accounts USING (account_id)"""

UNLOAD_WITH_HEADER = """
SELECT 'query' AS part, row_number() OVER (ORDER BY account_id) AS line_no,
    concat_ws('|', account_id, count(*), sum(balance)) AS line
FROM invoices WHERE status = 'Posted' AND balance <> 0 GROUP BY account_id
UNION ALL SELECT 'header', 1, 'Account|Open invoices|Open balance'"""

ASSEMBLE_REPORT = r"""
WITH parts AS (
    SELECT *, unnest(regexp_extract(object_key, '^reports/(.*)_(header|query)_\d+$', ['report', 'kind']))
    FROM landed_files
), used AS (
    SELECT * FROM parts WHERE kind <> ''
    QUALIFY kind = 'query' OR object_key = max(object_key) OVER (PARTITION BY report, kind)
), attachments AS (
    SELECT report, string_agg(file_text, '' ORDER BY kind, object_key) AS content FROM used GROUP BY report
)
SELECT report, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
FROM (SELECT report, split(regexp_replace(content, '\n\z', ''), chr(10)) AS lines FROM attachments WHERE content <> '')
"""

RECIPIENT_LIST = """
SELECT account_id,
    CAST(row_number() OVER (PARTITION BY account_id ORDER BY kind DESC, place) AS INT) AS recipient_no,
    kind, address, kind <> 'bcc' AS shown
FROM (
    SELECT account_id, kind, trim(unnest(entries), ' ') AS address, generate_subscripts(entries, 1) AS place
    FROM (
        SELECT account_id, unnest(['to', 'cc', 'bcc']) AS kind,
            regexp_split_to_array(unnest([email_to, email_cc, email_bcc]), '[,;]') AS entries
        FROM billing_accounts))
WHERE address <> ''"""

MAIL_REPORTS = f"""
WITH attachments AS (
    SELECT account_id, 'Invoice|Due|Balance' || chr(10)
        || string_agg(concat(invoice_id, '|', due_date, '|', balance, chr(10)), '' ORDER BY invoice_id) AS content
    FROM invoices WHERE status = 'Posted' AND balance <> 0 GROUP BY account_id
), addressed AS (
    SELECT account_id, count(*) AS addresses,
        string_agg(address, ', ' ORDER BY recipient_no) FILTER (kind = 'to') AS shown_to,
        string_agg(address, ', ' ORDER BY recipient_no) FILTER (kind = 'cc') AS shown_cc
    FROM ({RECIPIENT_LIST}) GROUP BY account_id
)
SELECT account_id, account_number || '.csv' AS filename, strlen(content) AS attachment_bytes,
    sha256(content) AS attachment_sha256, coalesce(addresses, 0) AS recipients, shown_to, shown_cc,
    CASE WHEN addresses IS NULL THEN 'skipped' WHEN addresses > 5 THEN 'failed' ELSE 'ok' END AS status
FROM attachments JOIN billing_accounts USING (account_id) LEFT JOIN addressed USING (account_id)"""

COPY_LOAD = rf"""
SELECT {integer("f[1]")} AS account_id, {iso_date("f[2]")} AS usage_date, nullif(f[3], '') AS metric,
    {integer("f[4]")} AS quantity
FROM (
    SELECT split(unnest(split(file_text, chr(10))), '|') AS f
    FROM landed_files WHERE regexp_full_match(object_key, 'reports/.*_query_\d+'))
WHERE len(f) = 4 AND (f[1] = '') = (account_id IS NULL) AND (f[2] = '') = (usage_date IS NULL)
    AND (f[4] = '') = (quantity IS NULL)"""

DATABASE_WRITE = "SELECT * EXCLUDE (landed_at) FROM notifications"

FILTER_FIELD = """
SELECT 'large' AS filter_name, invoice_id FROM invoices WHERE balance >= 150
UNION ALL SELECT 'unposted', invoice_id FROM invoices WHERE status <> 'Posted'
UNION ALL SELECT 'march', invoice_id FROM invoices WHERE invoice_date BETWEEN '2024-03-01' AND '2024-03-31'
UNION ALL SELECT 'void', invoice_id FROM invoices WHERE status IN ('Canceled', 'Error')
UNION ALL SELECT 'undated', invoice_id FROM invoices WHERE due_date IS NULL
UNION ALL SELECT 'annotated', invoice_id FROM invoices WHERE memo <> ''
UNION ALL SELECT 'stale', invoice_id FROM invoices WHERE updated_at < '2024-02-01'"""

FILTER_TIME_RANGE = "SELECT * FROM invoices WHERE updated_at >= '2024-07-01' AND updated_at < '2025-01-01'"

SORT_BY_SPEC = """
SELECT row_number() OVER (ORDER BY balance DESC NULLS LAST, due_date NULLS LAST, invoice_id) AS row_no,
    invoice_id, balance, due_date
FROM invoices"""

PAGE_SLICE = """
SELECT row_number() OVER (ORDER BY updated_at DESC, invoice_id) AS row_no, invoice_id, invoice_number, updated_at
FROM invoices QUALIFY row_no BETWEEN 1001 AND 1100"""

MIDDLE_PAGE = """
SELECT row_number() OVER (ORDER BY balance DESC NULLS LAST, due_date NULLS LAST, invoice_id) AS row_no,
    invoice_id, invoice_number, balance, due_date
FROM invoices QUALIFY row_no - count(*) OVER () // 2 BETWEEN 1 AND 100"""

ASSIGN_BATCHES = """
SELECT notification_id, earlier // 100 + 1 AS batch_no, CAST(earlier % 100 + 1 AS INT) AS slot
FROM (
    SELECT *, row_number() OVER (ORDER BY account_id NULLS LAST, sent_at NULLS LAST, notification_id) - 1 AS earlier
    FROM (SELECT DISTINCT * FROM notifications))"""
