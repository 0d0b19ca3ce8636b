"""DuckDB reference SQL for the marketing queries."""

from ferrybook.plans.contacts.expected_sql import LATEST_VERSIONS
from ferrybook.plans.expected_sql import (
    VALID_EMAIL,
    email_key,
    valid_pages,
    records,
    text,
    typed_field,
)

_MEMBERS = f"""(
    SELECT endpoint, run_id, request_key, {typed_field("vid")} AS vid, {email_key(text("properties.email.value"))} AS email
    FROM {records("api_pages", "list_contacts", "$.contacts")})"""


def _contact_routes_sql(contacts: str, extra_columns: str = "") -> str:
    return f"""
    SELECT contact_id, batch_no,
        CASE WHEN NOT valid THEN 'rejected' WHEN bool_or(valid AND length(full_name) > 80) OVER batch THEN 'single'
            WHEN bool_and(valid) OVER batch THEN 'batch' ELSE 'retry' END AS route,
        if(NOT valid OR length(full_name) > 80, 'failed', 'ok') AS status, {extra_columns}
    FROM (
        SELECT *, {VALID_EMAIL} AS valid, (row_number() OVER (ORDER BY contact_id) - 1) // 100 + 1 AS batch_no
        FROM {contacts})
    WINDOW batch AS (PARTITION BY batch_no)"""


PUBLISH_CONTACTS = _contact_routes_sql(
    "contacts",
    "epoch_us(signup_date) // 1000 AS signup_date_ms, epoch_us(last_seen) // 1000 AS last_seen_ms",
)

PUSH_WITH_REJECTS = _contact_routes_sql(f"({LATEST_VERSIONS})")

CONTACT_PROPERTIES = """
SELECT contact_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS property_no, email,
    unnest(['full_name', 'phone', 'notes', 'signup_date', 'last_seen', 'logins', 'converted']) AS property,
    unnest([full_name, phone, notes, (epoch_us(signup_date) // 1000)::TEXT, (epoch_us(last_seen) // 1000)::TEXT,
        logins::TEXT, converted::TEXT]) AS value
FROM contacts"""

PUSH_DELETES = f"""
WITH members AS {_MEMBERS}
SELECT vid, count(DISTINCT request_key) AS lists,
    CASE WHEN count(email) = 0 THEN 'error' WHEN lists > 1 THEN 'refused' ELSE 'deleted' END AS status
FROM members
ANTI JOIN (SELECT vid FROM members WHERE email IN (SELECT {email_key("email")} FROM contacts)) USING (vid)
WHERE vid IS NOT NULL GROUP BY vid"""

LIST_MEMBERSHIP_CHANGES = f"""
WITH asked AS (
    SELECT * FROM api_pages WHERE endpoint = 'list_contacts' AND request_key IS NOT NULL
), usable AS (
    SELECT request_key, run_id FROM asked
    EXCEPT SELECT request_key, run_id
    FROM asked ANTI JOIN {valid_pages("api_pages", "list_contacts")} USING (request_key, run_id, page_token)
), pulls AS (
    SELECT *, lag(run_id) OVER (PARTITION BY request_key ORDER BY run_id) AS former_run FROM usable
), members AS (
    SELECT * FROM {_MEMBERS} WHERE vid IS NOT NULL
), present AS (
    SELECT request_key AS list_key, run_id, vid FROM pulls JOIN members USING (request_key, run_id)
), former AS (
    SELECT p.request_key AS list_key, p.run_id, vid
    FROM pulls p JOIN members m ON m.request_key = p.request_key AND m.run_id = p.former_run
)
SELECT *, 'joined' AS change FROM (FROM present EXCEPT FROM former)
UNION ALL SELECT *, 'left' FROM (FROM former EXCEPT FROM present)"""


def _webinar_emails_sql(endpoint: str, path: str, email_field: str) -> str:
    return f"SELECT endpoint, request_key, {email_key(text(email_field))} FROM {records('webinar_pages', endpoint, path)}"


CONTACT_ENGAGEMENT = f"""
WITH seen AS (
    SELECT endpoint, request_key, email FROM {_MEMBERS}
    UNION {_webinar_emails_sql("registrants", "$", "email")}
    UNION {_webinar_emails_sql("host_registrants", "$.registrants", "email")}
    UNION {_webinar_emails_sql("attendees", "$", "email")}
    UNION {_webinar_emails_sql("host_participants", "$.participants", "user_email")}
)
SELECT contact_id,
    count(request_key) FILTER (endpoint IN ('registrants', 'host_registrants')) AS webinars_registered,
    count(request_key) FILTER (endpoint IN ('attendees', 'host_participants')) AS webinars_attended,
    count(request_key) FILTER (endpoint = 'list_contacts') AS lists
FROM contacts c LEFT JOIN seen ON seen.email = {email_key("c.email")} GROUP BY contact_id"""
