"""The CRM queries in DuckDB SQL."""

from ferrybook.plans.contacts.expected_sql import LATEST_VERSIONS
from ferrybook.plans.expected_sql import (
    latest_pages,
    records,
    text,
    typed_field,
    unnest_records,
    utc,
)

PUBLISH_OBJECTS = """
SELECT * FROM (
    SELECT contact_id,
        unnest(['email', 'full_name', 'phone', if(account__r IS NULL, 'account__c', 'account__r.account_number__c'),
            'signup_date', 'last_seen', 'logins']) AS field,
        unnest([email, full_name, phone, account__r, signup_date::TEXT,
            strftime(last_seen, '%Y-%m-%dT%H:%M:%S.000Z'), logins::TEXT]) AS value,
        external_id__c,
        if(external_id__c <> '' AND length(coalesce(full_name, '')) <= 80, 'ok', 'failed') AS status
    FROM contacts)
WHERE field <> 'phone' OR value IS NOT NULL"""

PUBLISH_OBJECTS_BULK = """
SELECT invoice_id, batch_no, if(resent, 'single', 'batch') AS route, if(length(memo) > 1000, 'failed', 'ok') AS status,
    concat_ws(',', if(account_number IS NULL, 'account__c', 'account__r'), 'balance', 'due_date',
        if(resent, NULL, 'invoice_number'), if(memo IS NULL, NULL, 'memo')) AS fields
FROM (
    SELECT *, max(length(memo)) OVER (PARTITION BY batch_no) > 1000 AS resent
    FROM (SELECT *, (row_number() OVER (ORDER BY invoice_id) - 1) // 5000 + 1 AS batch_no FROM invoices)
    LEFT JOIN billing_accounts USING (account_id))"""

PUSH_RECORDS = """
SELECT account_id, 'sobjects/Account/account_number__c/' || url_encode(account_number) AS path, 'single' AS route,
    if(account_number = '', 'failed', 'ok') AS status
FROM billing_accounts"""

PUSH_BATCHES = """
SELECT contact_id, batch_no, if(max(length(full_name)) OVER (PARTITION BY batch_no) > 80, 'single', 'batch') AS route,
    if(length(full_name) > 80 OR route = 'single' AND coalesce(external_id__c, '') = '', 'failed', 'ok') AS status
FROM (SELECT *, (row_number() OVER (ORDER BY contact_id) - 1) // 200 + 1 AS batch_no FROM contacts)"""

OMIT_PROTECTED_NULLS = """
SELECT contact_id, 'full_name' AS field, full_name AS value FROM contacts
UNION ALL SELECT contact_id, 'phone', phone FROM contacts WHERE phone IS NOT NULL"""

LOOKUP_REFERENCES = """
SELECT contact_id, if(account__r IS NULL, 'account__c', 'account__r.account_number__c') AS field, account__r AS value
FROM contacts"""

PUBLISH_CHANGES_ONLY = f"""
SELECT * FROM (
    SELECT contact_id,
        unnest(['email', 'full_name', 'phone', if(u.account__r IS NULL, 'account__c', 'account__r')]) AS field,
        unnest([c.email, c.full_name, c.phone, c.account__r]) AS old_value,
        unnest([u.email, u.full_name, u.phone, u.account__r]) AS new_value,
        c.contact_id IS NULL AS is_new
    FROM ({LATEST_VERSIONS}) u LEFT JOIN contacts c USING (contact_id)
    WHERE NOT coalesce(c.updated_at > u.updated_at, false))
WHERE old_value IS DISTINCT FROM new_value AND (field <> 'phone' OR new_value IS NOT NULL)"""

DESCRIBE_FIELDS = f"""
SELECT request_key AS object_name, CAST(record_no AS INT) AS field_no, {text("name")} AS field_name,
    {text("type")} AS field_type, lower(field_name) AS column_name,
    coalesce(field_type IN ('date', 'datetime'), false) AS is_time
FROM {unnest_records(latest_pages("api_pages", "crm_describe", "request_key"), "$.fields")}"""

OBJECT_SCAN = f"""
SELECT {text("Id")} AS Id, {text("Name")} AS Name, {typed_field("Amount", "DECIMAL(18, 2)")} AS Amount,
    {typed_field("Seats__c")} AS Seats__c, {typed_field("IsWon", "BOOLEAN")} AS IsWon, {text("CloseDate")} AS CloseDate,
    {text("CreatedDate")} AS CreatedDate, {text("LegacyDate__c")} AS LegacyDate__c,
    {text("Description")} AS Description
FROM {records("api_pages", "crm_query", "$.records")}"""

NORMALIZE_COLUMNS = f"""
SELECT * FROM ({OBJECT_SCAN})
    AS lowered(id, name, amount, seats__c, iswon, closedate, createddate, legacydate__c, description)"""

EXPORT_JSON_ARRAY = NORMALIZE_COLUMNS

STAMP_FETCH_TIME = f"SELECT *, CAST(1735689600 AS BIGINT) AS time_fetched_from_salesforce FROM ({NORMALIZE_COLUMNS})"

_TIMES = ("closedate", "createddate", "legacydate__c")
_ON_ONE_LINE = ", ".join(
    rf"nullif(regexp_replace({name}, '\r?\n', '', 'g'), '') AS {name}"
    for name in ("id", "name", *_TIMES, "description")
)

EXPORT_CSV = f"SELECT * REPLACE ({_ON_ONE_LINE}) FROM ({NORMALIZE_COLUMNS})"


def _seconds(name: str, wanted: str = "true") -> str:
    all_parseable = (
        f"bool_and(coalesce({name}, '') = '' OR {utc(name)} IS NOT NULL) OVER ()"
    )
    return f"if({wanted} AND {all_parseable}, printf('%.3f', epoch_ms({utc(name)}) / 1000), {name}) AS {name}"


EPOCH_SECONDS = (
    f"SELECT id, {', '.join(map(_seconds, _TIMES))} FROM ({NORMALIZE_COLUMNS})"
)

EXPORT_NDJSON = f"""
WITH times AS (SELECT column_name FROM ({DESCRIBE_FIELDS}) WHERE object_name = 'Opportunity' AND is_time)
SELECT * REPLACE ({", ".join(_seconds(name, f"'{name}' IN (FROM times)") for name in _TIMES)})
FROM ({STAMP_FETCH_TIME})"""

EXPORT_DESCRIBED_OBJECTS = f"""
WITH described AS (
    SELECT * FROM ({DESCRIBE_FIELDS}) WHERE field_name <> ''
    QUALIFY field_no = min(field_no) OVER (PARTITION BY object_name, column_name)
), cells AS (
    SELECT *, json_extract_string(rec, '/' || field_name) AS value,
        field_type IN ('int', 'double', 'currency', 'percent') AS is_number
    FROM {records("api_pages", "crm_query", "$.records")} JOIN described ON request_key = object_name
)
SELECT object_name, max(value) FILTER (column_name = 'id') OVER (PARTITION BY page_id, record_no) AS record_id,
    field_no, column_name, field_type, if(is_number OR field_type = 'boolean', NULL, value) AS text_value,
    if(is_number, TRY_CAST(value AS DOUBLE), NULL) AS number_value,
    if(field_type = 'boolean' AND lower(value) IN ('true', 'false'), lower(value) = 'true', NULL) AS boolean_value
FROM cells"""
