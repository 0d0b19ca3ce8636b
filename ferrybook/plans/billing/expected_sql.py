"""Reference billing queries in DuckDB SQL. Credit is allocated recursively per invoice, not in closed form."""

from ferrybook.plans.expected_sql import (
    XML_IS_COMPLETE,
    cleaned,
    delimited_lines,
    integer,
    iso_date,
    qualify_latest_batch,
    names,
    records,
    text,
    typed_field,
    utc,
)

_ACCOUNTS = """(
    SELECT a.*, m.payment_method_id, m.status AS method_status, m.consecutive_failures, m.last_transaction_at
    FROM billing_accounts a LEFT JOIN payment_methods m ON m.payment_method_id = a.default_payment_method_id)"""

_DELINQUENT_ACCOUNTS = f"""(
    SELECT * FROM {_ACCOUNTS}
    WHERE customer_type = 'SMB' AND consecutive_failures >= 4
        AND account_id IN (SELECT account_id FROM subscriptions WHERE status = 'Active'))"""

_EFFECTIVE_DATE = (
    f"greatest(contract_effective_date, {iso_date('left(last_transaction_at, 10)')})"
)

CREDIT_WATERFALL = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT invoice_id, account_id, balance, coalesce(credit_balance, 0) AS opening,
        row_number() OVER (PARTITION BY account_id ORDER BY invoice_number, invoice_id) AS n
    FROM invoices LEFT JOIN billing_accounts USING (account_id)
    WHERE status = 'Posted' AND balance <> 0
), credit(account_id, n, credit_before) AS (
    SELECT account_id, n, CAST(opening AS DECIMAL(28, 2)) FROM numbered WHERE n = 1
    UNION ALL
    SELECT account_id, n + 1, CAST(credit_before - least(balance, greatest(credit_before, 0)) AS DECIMAL(28, 2))
    FROM credit JOIN numbered USING (account_id, n)
)
SELECT invoice_id, account_id, balance, credit_before,
    greatest(-balance, 0) AS increase,
    CAST(greatest(least(balance, credit_before), 0) AS DECIMAL(18, 2)) AS decrease,
    CAST(greatest(balance, 0) - decrease AS DECIMAL(18, 2)) AS write_off,
    CAST(credit_before + increase - decrease AS DECIMAL(28, 2)) AS credit_after
FROM numbered JOIN credit USING (account_id, n)"""

DELINQUENT_SUBSCRIPTIONS = f"""
SELECT account_id, subscription_id, payment_method_id, last_transaction_at, contract_effective_date
FROM subscriptions JOIN {_DELINQUENT_ACCOUNTS} USING (account_id) WHERE status = 'Active'"""

CANCELLATION_DATE = f"""
SELECT subscription_id, {_EFFECTIVE_DATE} AS effective_date
FROM subscriptions LEFT JOIN {_ACCOUNTS} USING (account_id)"""

OPEN_INVOICES = f"""
SELECT account_id, invoice_id, invoice_number, balance, credit_balance
FROM invoices JOIN {_DELINQUENT_ACCOUNTS} USING (account_id) WHERE status = 'Posted' AND balance <> 0"""

_SETTLED_INVOICES = f"(SELECT * FROM ({CREDIT_WATERFALL}) SEMI JOIN {_DELINQUENT_ACCOUNTS} USING (account_id))"

WRITE_OFFS = f"SELECT account_id, invoice_id, write_off AS amount FROM {_SETTLED_INVOICES} WHERE write_off > 0"

DELINQUENCY_ACTIONS = f"""
WITH actions AS (
    SELECT account_id, 1 AS phase, 'cancel' AS action, subscription_id AS object_id,
        {_EFFECTIVE_DATE} AS effective_date
    FROM ({DELINQUENT_SUBSCRIPTIONS})
    UNION ALL BY NAME
    SELECT s.account_id, 2 AS phase, invoice_number, invoice_id AS object_id,
        unnest(['credit_increase', 'credit_decrease', 'write_off']) AS action,
        unnest([increase, decrease, write_off]) AS amount
    FROM {_SETTLED_INVOICES} s JOIN invoices USING (invoice_id)
    UNION ALL BY NAME
    SELECT account_id, 3 AS phase, 'close_payment_method' AS action, payment_method_id AS object_id
    FROM {_DELINQUENT_ACCOUNTS}
)
SELECT account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY phase, invoice_number, object_id, action) AS step,
    action, object_id, amount, effective_date
FROM actions WHERE amount IS DISTINCT FROM 0"""

PUSH_ACTIONS = f"""
SELECT account_id, step, action, object_id,
    CASE WHEN step = refused_step THEN 'failed' WHEN step > refused_step THEN 'skipped' ELSE 'ok' END AS status,
    md5(to_json([account_id::TEXT, action, object_id::TEXT, amount::TEXT, effective_date::TEXT])) AS idempotency_key
FROM (
    SELECT *, min(step) FILTER (amount > 500 OR action = 'cancel' AND effective_date IS NULL)
        OVER (PARTITION BY account_id) AS refused_step
    FROM ({DELINQUENCY_ACTIONS}))"""

APPLY_SETTLEMENT = f"""
WITH settled AS (
    SELECT account_id, sum(increase - decrease) AS moved, sum(write_off) AS lost FROM {_SETTLED_INVOICES} GROUP BY ALL
), active AS (
    SELECT account_id, count(*) AS active FROM subscriptions WHERE status = 'Active' GROUP BY ALL
), owed AS (
    SELECT account_id, sum(balance) AS owed FROM invoices WHERE status = 'Posted' GROUP BY ALL
)
SELECT account_id,
    if(delinquent, 0, coalesce(active, 0)) AS active_subscriptions,
    CAST(if(delinquent, 0, coalesce(owed, 0)) AS DECIMAL(28, 2)) AS open_balance,
    CAST(if(delinquent, coalesce(credit_balance, 0) + coalesce(moved, 0), credit_balance) AS DECIMAL(28, 2))
        AS credit_balance,
    if(payment_method_id IN (SELECT payment_method_id FROM {_DELINQUENT_ACCOUNTS}), 'Closed', method_status) AS method_status,
    CAST(coalesce(lost, 0) AS DECIMAL(28, 2)) AS written_off
FROM {_ACCOUNTS}
LEFT JOIN (SELECT account_id, true AS delinquent FROM {_DELINQUENT_ACCOUNTS}) USING (account_id)
LEFT JOIN settled USING (account_id) LEFT JOIN active USING (account_id) LEFT JOIN owed USING (account_id)"""

RUN_DAY_MATCHES = """
SELECT bill_run_id, CAST(timezone(z.name, timezone('UTC', triggered_at)) AS DATE) AS local_date,
    local_date IS NOT NULL AND coalesce(
        run_day = day(local_date),
        run_keyword = '*' OR run_keyword = 'Last Day of Month' AND local_date = last_day(local_date),
        false) AS due,
    CASE WHEN local_date IS NULL THEN 'unknown_zone'
        WHEN NOT coalesce(run_day BETWEEN 1 AND 31, run_keyword IN ('*', 'Last Day of Month'), false)
        THEN 'invalid_rule' END AS problem
FROM bill_runs LEFT JOIN pg_timezone_names() z ON z.name = coalesce(time_zone, 'America/New_York')"""

_DUE_BILL_RUNS = (
    f"(SELECT * FROM bill_runs JOIN ({RUN_DAY_MATCHES}) USING (bill_run_id) WHERE due)"
)

NEGATIVE_INVOICE_CREDITS = """
SELECT bill_run_id, invoice_id, -balance AS amount FROM invoices JOIN bill_runs r USING (bill_run_id)
WHERE balance < 0 AND r.status NOT IN ('Pending', 'PostInProgress')"""

BILL_RUN = f"""
SELECT bill_run_id, 'credit_increase' AS action, invoice_id, amount
FROM ({NEGATIVE_INVOICE_CREDITS}) SEMI JOIN {_DUE_BILL_RUNS} USING (bill_run_id)
UNION ALL SELECT bill_run_id, 'create_bill_run', NULL, NULL FROM {_DUE_BILL_RUNS}"""

BILL_RUN_REQUESTS = f"""
UNPIVOT (
    SELECT bill_run_id, invoice_date::TEXT AS InvoiceDate, target_date::TEXT AS TargetDate,
        coalesce(auto_email, false)::TEXT AS AutoEmail, coalesce(auto_post, false)::TEXT AS AutoPost,
        coalesce(auto_renewal, false)::TEXT AS AutoRenewal,
        coalesce(no_email_for_zero_amount_invoice, false)::TEXT AS NoEmailForZeroAmountInvoice,
        account_id::TEXT AS AccountId,
        if(account_id IS NULL, coalesce(batch, 'AllBatches'), NULL) AS Batch,
        if(account_id IS NULL, coalesce(bill_cycle_day, 'AllBillCycleDays'), NULL) AS BillCycleDay,
        nullif(charge_type_to_exclude, '') AS ChargeTypeToExclude
    FROM {_DUE_BILL_RUNS})
ON COLUMNS(* EXCLUDE (bill_run_id)) INTO NAME field VALUE value"""


def _accepted_invoices(fields: str) -> str:
    return f"""(
        SELECT * FROM {records("api_pages", "invoice_query", "$.records")}
        WINDOW run AS (PARTITION BY run_id)
        QUALIFY (count(*) OVER run > 1 OR {text("Id")} <> '')
            AND bool_and(list_has_all(json_keys(rec), [{names(*fields.split())}])) OVER run)"""


SYNC_BILLING_OBJECT = f"""
SELECT invoice_id, memo, nullif(status, '') AS status FROM (
    SELECT invoice_id, memo, status, NULL AS run_id FROM invoices
    UNION ALL
    SELECT {typed_field("Id")}, nullif({text("Memo")}, ''), {text("Status")}, run_id
    FROM {_accepted_invoices("Id Memo Status")})
{qualify_latest_batch("invoice_id")}"""

SYNC_BILLING_REST = f"""
WITH accepted AS {_accepted_invoices("Id AccountId InvoiceNumber Status Amount Balance InvoiceDate Memo UpdatedDate")}
SELECT * FROM (
    SELECT * EXCLUDE (due_date, bill_run_id), CAST(NULL AS BIGINT) AS run_id FROM invoices
    UNION ALL
    SELECT {typed_field("Id")}, {typed_field("AccountId")}, {cleaned(text("InvoiceNumber"), "'")},
        {cleaned(text("Status"), "'")}, {typed_field("Amount", "DECIMAL(18, 2)")}, {typed_field("Balance", "DECIMAL(18, 2)")},
        {typed_field("InvoiceDate", "DATE")}, {cleaned(text("Memo"), "'")},
        date_trunc('second', {utc(text("UpdatedDate"))}), run_id
    FROM accepted)
{qualify_latest_batch("invoice_id")}"""


def _xml_element(name: str) -> str:
    value = f"regexp_extract_all(rec, '<{name}(?:/>|>([^<]*))', 1)"
    value = f"if(len({value}) > 0, coalesce({value}[1], ''), NULL)"
    for entity, character in {
        "lt": "<",
        "gt": ">",
        "quot": '"',
        "apos": "''",
        "#39": "''",
        "amp": "&",
    }.items():
        value = f"replace({value}, '&{entity};', '{character}')"
    return f"{value} AS {name.lower()}"


READ_XML_RECORDS = f"""
SELECT run_id, page_id, CAST(record_no AS INT) AS record_no,
    {_xml_element("Id")}, {_xml_element("AccountId")}, {_xml_element("Status")}, {_xml_element("PlanName")},
    {_xml_element("ContractEffectiveDate")}, {_xml_element("UpdatedDate")}
FROM (
    SELECT run_id, page_id, unnest(listed) AS rec, generate_subscripts(listed, 1) AS record_no
    FROM (
        SELECT DISTINCT run_id, page_id, regexp_extract_all(body, '(?s)<records/>|<records>.*?</records>') AS listed
        FROM api_pages WHERE endpoint = 'subscription_soap' AND http_status = 200 AND {XML_IS_COMPLETE}))"""

SYNC_BILLING_SOAP = f"""
SELECT * FROM (
    SELECT * EXCLUDE (monthly_amount), CAST(NULL AS BIGINT) AS run_id FROM subscriptions
    UNION ALL
    SELECT {integer("id")}, {integer("accountid")}, {cleaned("status", "'")}, {cleaned("planname", "'")},
        {iso_date("contracteffectivedate")}, date_trunc('second', {utc("updateddate")}), run_id
    FROM ({READ_XML_RECORDS}) QUALIFY count(*) OVER (PARTITION BY run_id) > 1 OR id <> '')
{qualify_latest_batch("subscription_id")}"""


def _field_by_header(label: str) -> str:
    return f"nullif(line.fields[list_position(header.fields, '{label}')], '')"


READ_EXPORT = f"""
WITH lines AS {delimited_lines("exports/", ",")}
SELECT object_key, {integer(_field_by_header("account"))} AS account_id, {integer(_field_by_header("id"))} AS subscription_id,
    {integer(_field_by_header("payment_method"))} AS payment_method_id, {utc(_field_by_header("last_failed"))} AS last_failed,
    {iso_date(_field_by_header("contract_effective_date"))} AS contract_effective_date, {_field_by_header("status")} AS status
FROM lines line JOIN lines header USING (object_key) WHERE header.line_no = 1 AND line.line_no > 1"""

RECONCILE_EXPORT = f"""
SELECT subscription_id,
    CASE WHEN export_lines = 0 THEN 'missing_in_export' WHEN NOT stored THEN 'missing_in_table'
        WHEN differing <> '' THEN 'different' END AS finding,
    export_lines, if(finding = 'different', differing, NULL) AS fields
FROM (
    SELECT subscription_id, count(e.object_key) AS export_lines, count(s.status) > 0 AS stored,
        concat_ws(',',
            max(if(e.account_id IS DISTINCT FROM s.account_id, 'account_id', NULL)),
            max(if(e.contract_effective_date IS DISTINCT FROM s.contract_effective_date,
                'contract_effective_date', NULL)),
            max(if(e.status IS DISTINCT FROM s.status, 'status', NULL))) AS differing
    FROM ({READ_EXPORT}) e FULL JOIN subscriptions s USING (subscription_id) GROUP BY 1)
WHERE subscription_id IS NOT NULL AND finding IS NOT NULL"""

NOTIFICATION_HISTORY = """
SELECT DISTINCT notification_id, account_id, event_name, to_email, sent_at, error_text
FROM notifications WHERE failed AND sent_at >= '2024-03-01' AND sent_at < '2024-09-01'"""

DELINQUENT_NOTICE_CHECK = f"""
WITH sent AS (
    SELECT *, bool_and(failed) OVER (PARTITION BY account_id ORDER BY sent_at DESC, notification_id DESC) AS in_tail
    FROM (SELECT DISTINCT * FROM notifications)
    WHERE event_name IN ('Payment Declined', 'Invoice Past Due') AND sent_at IS NOT NULL AND failed IS NOT NULL
)
SELECT account_id, count(sent_at) AS warnings, max(sent_at) FILTER (NOT failed) AS last_delivered_at,
    count(*) FILTER (in_tail) AS failed_since,
    CASE WHEN warnings = 0 THEN 'never_sent' WHEN failed_since = warnings THEN 'never_reached'
        WHEN failed_since > 0 THEN 'lost_contact' ELSE 'reached' END AS verdict
FROM {_DELINQUENT_ACCOUNTS} LEFT JOIN sent USING (account_id) GROUP BY account_id"""

RECEIVABLES_AGING = f"""
SELECT customer_type, coalesce(consecutive_failures >= 4, false) AS failing,
    CASE WHEN overdue <= 0 THEN 'current' WHEN overdue <= 30 THEN '1-30' WHEN overdue <= 60 THEN '31-60'
        WHEN overdue <= 90 THEN '61-90' ELSE 'over 90' END AS bucket,
    count(*) AS invoices, count(DISTINCT account_id) AS accounts, CAST(sum(balance) AS DECIMAL(28, 2)) AS balance
FROM (SELECT *, DATE '2024-12-31' - coalesce(due_date, invoice_date) AS overdue FROM invoices)
LEFT JOIN {_ACCOUNTS} USING (account_id)
WHERE status = 'Posted' AND balance > 0 GROUP BY ALL"""

SETTLE_AFTER_CANCELLATION = f"""
WITH cancelled AS (
    FROM ({DELINQUENT_SUBSCRIPTIONS})
    QUALIFY bool_and({_EFFECTIVE_DATE} IS NOT NULL) OVER (PARTITION BY account_id ORDER BY subscription_id)
), booked AS (
    SELECT c.*, account_id FROM cancellation_invoices c JOIN cancelled USING (subscription_id)
), invoices AS (
    SELECT * FROM main.invoices UNION ALL BY NAME SELECT * EXCLUDE (subscription_id, credit_change) FROM booked
), billing_accounts AS (
    SELECT * EXCLUDE (moved) REPLACE (coalesce(credit_balance, 0) + coalesce(moved, 0) AS credit_balance)
    FROM main.billing_accounts
    LEFT JOIN (SELECT account_id, sum(credit_change) AS moved FROM booked GROUP BY 1) USING (account_id)
), judged AS (
    SELECT *,
        min(step) FILTER (amount > 500 OR action = 'cancel' AND effective_date IS NULL) OVER account AS refused_step
    FROM ({DELINQUENCY_ACTIONS}) WINDOW account AS (PARTITION BY account_id)
)
SELECT account_id, step, action, object_id, amount, effective_date,
    CASE WHEN step = refused_step THEN 'failed' WHEN step > refused_step THEN 'skipped' ELSE 'ok' END AS status
FROM judged"""

SYNC_BILLING_GATHERED = SYNC_BILLING_REST

UNNOTIFIED_INVOICES = (
    "FROM invoices ANTI JOIN (FROM notifications WHERE NOT failed) USING (account_id)"
)
