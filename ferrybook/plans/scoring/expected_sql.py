"""Reference DuckDB SQL for the rule-based scoring queries."""

from ferrybook.plans.marketing.expected_sql import CONTACT_ENGAGEMENT

SCORE_TO_FILE = """
SELECT * FROM (
    SELECT contact_id, unnest(['activity', 'reply']) AS model,
        unnest([logins + messages_sent / 2, 100 * if(isinf(reply_ratio), 0, reply_ratio)]) AS score
    FROM contacts)
WHERE NOT isnan(score)"""

_UNPAID_SHARE = "count(*) AS invoices, count(*) FILTER (balance > 0) AS unpaid, unpaid / count(*) AS score"

SCORE_AND_UPSERT = f"""
SELECT account_id, if(invoice_date < '2024-10-01', 1, 2) AS run_no, {_UNPAID_SHARE}
FROM invoices WHERE status = 'Posted' GROUP BY 1, 2
QUALIFY run_no = max(run_no) OVER (PARTITION BY account_id)"""

BATCH_APPLY = f"SELECT account_id, 1 AS run_no, {_UNPAID_SHARE} FROM invoices WHERE status = 'Posted' GROUP BY 1"

WRITE_RESULTS = BATCH_APPLY

SCORE_AND_PUBLISH_ENGAGEMENT = f"""
SELECT *,
    if(external_id__c <> '' AND count(*) OVER (PARTITION BY batch_no, external_id__c) = 1, 'ok', 'failed') AS status
FROM (
    SELECT contact_id, external_id__c, webinars_registered + 3 * webinars_attended + lists AS score,
        (row_number() OVER (ORDER BY contact_id) - 1) // 5000 + 1 AS batch_no
    FROM ({CONTACT_ENGAGEMENT}) JOIN contacts USING (contact_id))"""

SCORE_IN_QUERY = """
SELECT invoice_id, account_id, customer_type, first_invoice_id, slot, share
FROM (
    SELECT *, CAST(earlier % 100 + 1 AS INT) AS slot, arg_min(invoice_id, earlier) OVER batch AS first_invoice_id,
        CAST(balance AS DOUBLE) / CAST(sum(greatest(balance, 0)) OVER batch AS DOUBLE) AS share
    FROM (
        SELECT *, row_number() OVER (ORDER BY account_id, invoice_date, invoice_id) - 1 AS earlier
        FROM invoices WHERE status = 'Posted' AND balance IS NOT NULL)
    WINDOW batch AS (PARTITION BY earlier // 100))
LEFT JOIN billing_accounts USING (account_id)
WHERE balance > 0"""
