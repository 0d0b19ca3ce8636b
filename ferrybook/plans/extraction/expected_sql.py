"""DuckDB reference SQL for the extraction queries, using recursive CTEs to follow pagination over the landed pages."""

from ferrybook.plans.billing.expected_sql import SYNC_BILLING_REST
from ferrybook.plans.expected_sql import (
    XML_IS_COMPLETE,
    valid_pages,
    latest_pages,
    names,
    text,
    typed_field,
    unnest_records,
    utc,
)
from ferrybook.plans.prospects.expected_sql import SYNC_RESOURCE
from ferrybook.plans.webinars.expected_sql import (
    REFRESH_REGISTRANT_TABLE,
    SYNC_WEBINARS,
)
from ferrybook.sources.endpoints import ENDPOINTS_BY_LANDING_TABLE

FETCH_NUMBERED_PAGES = f"""
WITH scans AS (
    SELECT run_id, endpoint, request_key,
        bool_or(endpoint = 'host_participants' AND page_number = 1
            AND {typed_field("code", source="TRY_CAST(body AS JSON)")} IN (403, 3001)) AS no_report
    FROM webinar_pages
    WHERE endpoint IN ('host_webinars', 'host_registrants', 'host_participants') AND request_key IS NOT NULL
    GROUP BY ALL
), answers AS (
    SELECT run_id, endpoint, request_key, page_number, {typed_field("page_count", source="doc")} AS page_count,
        json_array_length(doc, '$.' || endpoint[6:]) AS listed
    FROM {valid_pages("webinar_pages", "host_webinars", "host_registrants", "host_participants")}
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, endpoint, request_key, page_number)
), reading AS (
    SELECT run_id, endpoint, request_key, opening.page_count, count(*) AS pages, sum(page.listed) AS listed
    FROM answers opening JOIN answers page USING (run_id, endpoint, request_key)
    WHERE opening.page_number = 1 AND page.page_number BETWEEN 1 AND greatest(opening.page_count, 1) GROUP BY ALL
)
SELECT run_id, endpoint, request_key, coalesce(pages, 0) AS pages_read, CAST(coalesce(listed, 0) AS BIGINT) AS records,
    CASE WHEN pages IS NULL THEN if(no_report, 'no_report', 'broken') WHEN page_count IS NULL THEN 'malformed'
        WHEN pages < page_count THEN 'broken' ELSE 'complete' END AS outcome
FROM scans LEFT JOIN reading USING (run_id, endpoint, request_key)"""


def _reached(pages_sql: str, scan_keys: str) -> str:
    """Return SQL for the pages reachable from token 0 via ``next_token``, with their ``page_no``."""
    return f"""(
        WITH RECURSIVE answers AS MATERIALIZED ({pages_sql}), chain AS (
            SELECT {scan_keys}, page_id, next_token AS page_token, [answers.page_token] AS asked
            FROM answers WHERE answers.page_token = '0'
            UNION ALL
            SELECT {scan_keys}, answers.page_id, next_token, list_append(asked, page_token)
            FROM chain JOIN answers USING ({scan_keys}, page_token) WHERE NOT list_contains(asked, page_token)
        )
        SELECT answers.*, len(asked) AS page_no FROM chain JOIN answers USING (page_id))"""


_NEXT_OFFSET = rf"regexp_extract({text('links.next', 'doc')}, '(?i)[?&]page(?:\[|%5B)offset(?:\]|%5D)=([^&#]+)', 1)"
_OFFSET_PAGES = f"""
    SELECT *, if(json_array_length(doc, '$.data') > 0, nullif({_NEXT_OFFSET}, ''), NULL) AS next_token
    FROM {latest_pages("api_pages", "prospects", "run_id, page_token")}"""

FETCH_OFFSET_PAGES = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY page_no, r.record_no) AS record_no, page_token,
    {typed_field("id")} AS id
FROM {unnest_records(_reached(_OFFSET_PAGES, "run_id"), "$.data")} r"""

FETCH_AND_SYNC_RESOURCE = f"""
WITH landed AS (SELECT * FROM api_pages), reached AS MATERIALIZED {_reached(_OFFSET_PAGES, "run_id")}, broken AS (
    SELECT run_id FROM reached page
    WHERE next_token IS NOT NULL
        AND NOT EXISTS (FROM reached WHERE reached.run_id = page.run_id AND reached.page_token = page.next_token)
)
SELECT *, if(
    run_id <= (SELECT max(run_id) FROM landed WHERE endpoint = 'prospects' AND fetched_at < '2024-10-01'), 1, 2
) AS call_no
FROM (
    WITH api_pages AS (FROM landed SEMI JOIN reached USING (page_id) ANTI JOIN broken USING (run_id))
    {SYNC_RESOURCE})"""

_CURSOR_PAGES = f"""
    SELECT *, if(page_token <> '0' OR json_array_length(doc, '$.contacts') > 0, {text("vid-offset", "doc")}, NULL)
        AS next_token
    FROM {latest_pages("api_pages", "list_contacts", "run_id, request_key, page_token")}"""

FETCH_CURSOR_PAGES = f"""
SELECT run_id, request_key AS list_key,
    row_number() OVER (PARTITION BY run_id, request_key ORDER BY page_no, r.record_no) AS record_no,
    {typed_field("vid")} AS vid, {text("properties.email.value")} AS email
FROM {unnest_records(_reached(_CURSOR_PAGES, "run_id, request_key"), "$.contacts")} r"""

_XML_RECORDS = "len(regexp_extract_all(body, '<records/?>'))"
_LOCATOR_PAGES = f"""
    SELECT * FROM (
        SELECT run_id, endpoint, page_id, page_token, {typed_field("done", "BOOLEAN", "doc")} AS done,
            if(done, NULL, nullif({text("queryLocator", "doc")}, '')) AS next_token,
            json_array_length(doc, '$.records') AS listed,
            coalesce({typed_field("size", source="doc")}, {typed_field("totalSize", source="doc")}) AS size
        FROM {valid_pages("api_pages", "invoice_query", "crm_query")}
        UNION
        SELECT run_id, endpoint, page_id, page_token, contains(body, '<done>true</done>') AS done,
            if(done, NULL, nullif(regexp_extract(body, '<queryLocator>([^<]*)', 1), '')), {_XML_RECORDS},
            TRY_CAST(regexp_extract(body, '<size>([^<]*)', 1) AS BIGINT)
        FROM api_pages WHERE endpoint = 'subscription_soap' AND http_status = 200 AND {XML_IS_COMPLETE})
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, endpoint, page_token)"""

REACHED_LOCATOR_PAGES = _reached(_LOCATOR_PAGES, "run_id, endpoint")

FETCH_LOCATOR_PAGES = f"""
SELECT run_id, endpoint, count(page_no) AS pages_read, CAST(coalesce(sum(listed), 0) AS BIGINT) AS records,
    max(size) FILTER (page_no = 1) AS announced, coalesce(bool_or(done) AND records = announced, false) AS complete
FROM (
    SELECT DISTINCT run_id, endpoint FROM api_pages
    WHERE endpoint IN ('invoice_query', 'subscription_soap', 'crm_query'))
LEFT JOIN {REACHED_LOCATOR_PAGES} USING (run_id, endpoint)
GROUP BY run_id, endpoint"""

FETCH_AND_SYNC_INVOICES = f"""
WITH landed AS (SELECT * FROM api_pages), whole AS (
    SELECT page_id FROM {REACHED_LOCATOR_PAGES} QUALIFY bool_or(done) OVER (PARTITION BY run_id, endpoint)
)
SELECT * FROM (WITH api_pages AS (FROM landed SEMI JOIN whole USING (page_id)) FROM ({SYNC_BILLING_REST}))"""

FETCH_BY_KEY = f"""
SELECT contact_id, booking_key, page_id IS NOT NULL AS found, {text("profileId", "doc")} AS profile_key,
    {text("title", "doc")} AS title, {utc(text("startsAt", "doc"))} AS starts_at,
    {typed_field("cancelled", "BOOLEAN", "doc")} AS cancelled
FROM contacts LEFT JOIN {latest_pages("api_pages", "booking", "request_key")} ON request_key = booking_key
WHERE booking_key IS NOT NULL"""


def _answers(endpoint: str, path: str) -> str:
    return unnest_records(latest_pages("whole", endpoint, "run_id, request_key"), path)


FETCH_WEBINAR_TREE = f"""
WITH whole AS (
    SELECT * FROM webinar_pages WHERE session_key IS NULL
), webinars AS (
    SELECT run_id, {text("webinarKey")} AS request_key FROM {_answers("webinars", "$._embedded.webinars")}
), requests AS (
    SELECT run_id, endpoint, request_key, NULL AS session_key FROM webinar_pages WHERE endpoint = 'webinars'
    UNION SELECT run_id, unnest(['sessions', 'registrants']), request_key, NULL FROM webinars
    UNION SELECT run_id, 'attendees', request_key, {text("sessionKey")} AS listed
    FROM {_answers("sessions", "$._embedded.sessionInfoResources")} SEMI JOIN webinars USING (run_id, request_key)
    WHERE listed IS NOT NULL
)
SELECT *, EXISTS (
    FROM {valid_pages("webinar_pages", "webinars", "sessions", "registrants", "attendees")} p
    WHERE p.run_id = r.run_id AND p.endpoint = r.endpoint AND p.request_key = r.request_key
        AND p.session_key IS NOT DISTINCT FROM r.session_key) AS answered
FROM requests r WHERE request_key IS NOT NULL"""

FETCH_AND_SYNC_WEBINARS = f"""
WITH fetched AS MATERIALIZED (
    SELECT p.* EXCLUDE (doc) FROM {valid_pages("webinar_pages", "webinars", "sessions", "registrants", "attendees")} p
    SEMI JOIN ({FETCH_WEBINAR_TREE}) r ON p.run_id = r.run_id AND p.endpoint = r.endpoint
        AND p.request_key = r.request_key AND p.session_key IS NOT DISTINCT FROM r.session_key
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, endpoint, request_key, session_key)
)
SELECT * FROM (WITH webinar_pages AS (FROM fetched) SELECT * FROM ({SYNC_WEBINARS}))"""

FETCH_AND_REFRESH_REGISTRANTS = f"""
WITH fetched AS MATERIALIZED (
    FROM (
        FROM {valid_pages("webinar_pages", "host_webinars", "host_registrants")}
        QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, endpoint, request_key, page_number))
    QUALIFY page_number BETWEEN 1 AND max(greatest({typed_field("page_count", source="doc")}, 1)) FILTER (page_number = 1)
        OVER (PARTITION BY run_id, endpoint, request_key)
), scans AS (
    SELECT run_id, endpoint, request_key FROM webinar_pages WHERE endpoint = 'host_webinars'
    UNION SELECT run_id, 'host_registrants', {text("id")}
    FROM {unnest_records("(FROM fetched WHERE request_key IS NOT NULL)", "$.webinars")}
), gaps AS MATERIALIZED (
    FROM scans
    ANTI JOIN (FROM ({FETCH_NUMBERED_PAGES}) WHERE outcome = 'complete') USING (run_id, endpoint, request_key)
    WHERE request_key IS NOT NULL
)
SELECT * FROM (
    WITH webinar_pages AS (SELECT * EXCLUDE (doc) FROM fetched ANTI JOIN gaps USING (run_id))
    SELECT * FROM ({REFRESH_REGISTRANT_TABLE}))"""

FETCH_SURVEY_PAGES = f"""
WITH requests AS (
    SELECT run_id, unnest(['survey', 'questions', 'responses']) AS endpoint, survey_id,
        unnest([NULL, NULL, 1]) AS page_number
    FROM survey_pages
    UNION SELECT run_id, endpoint, survey_id, unnest(generate_series(2, {typed_field("total_pages", "INT", "doc")}))::INT
    FROM {latest_pages("survey_pages", "responses", "run_id, survey_id, page_number")} WHERE page_number = 1
)
SELECT *, EXISTS (
    FROM {valid_pages("survey_pages", "survey", "questions", "responses")} p
    WHERE p.run_id = r.run_id AND p.endpoint = r.endpoint AND p.survey_id = r.survey_id
        AND p.page_number IS NOT DISTINCT FROM r.page_number) AS answered
FROM requests r"""

LOAD_COUNTS = f"""
WITH pages AS (
    SELECT source_table, endpoint, fetched_at, run_id, page_id, http_status, body, count(*) - 1 AS repeats
    FROM (
        SELECT 'api_pages' AS source_table, * FROM api_pages
        UNION ALL BY NAME SELECT 'webinar_pages' AS source_table, * FROM webinar_pages
        UNION ALL BY NAME SELECT 'survey_pages' AS source_table, * FROM survey_pages)
    GROUP BY ALL
), judged AS (
    SELECT *, coalesce(if(endpoint = 'subscription_soap', {XML_IS_COMPLETE}, json_valid(body)), false) AS whole,
        CASE WHEN endpoint = 'subscription_soap' THEN {_XML_RECORDS} WHEN endpoint IN ('survey', 'booking') THEN 1
            WHEN endpoint IN ({names(*[endpoint.name for table_endpoints in ENDPOINTS_BY_LANDING_TABLE.values() for endpoint in table_endpoints])})
            THEN list_sum(json_array_length(TRY_CAST(body AS JSON), ['$', '$.data', '$.contacts', '$.records',
                '$.fields', '$.webinars', '$._embedded.webinars', '$._embedded.sessionInfoResources',
                '$.registrants', '$.participants'])) END AS listed
    FROM pages
)
SELECT source_table, endpoint, CAST(date_trunc('month', fetched_at) AS DATE) AS fetch_month,
    count(DISTINCT run_id) AS runs, count(*) AS pages, CAST(sum(repeats) AS BIGINT) AS copies,
    count(*) FILTER (http_status <> 200) AS failed_pages,
    count(*) FILTER (http_status = 200 AND NOT whole) AS malformed_pages,
    CAST(coalesce(sum(listed) FILTER (http_status = 200 AND whole), 0) AS BIGINT) AS records
FROM judged GROUP BY ALL"""
