"""The contact queries in DuckDB SQL."""

from ferrybook.plans.expected_sql import (
    cleaned,
    delimited_lines,
    email_key,
    integer,
    iso_date,
    qualify_latest_batch,
)

FEED_COLUMNS = (
    "contact_id, email, external_id__c, full_name, phone, account__r, updated_at"
)

LATEST_VERSIONS = """
SELECT *, count(DISTINCT update_id) OVER (PARTITION BY contact_id) AS versions
FROM contact_updates WHERE contact_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1"""

LAST_ROW_PER_KEY = (
    f"SELECT {FEED_COLUMNS}, update_id, versions FROM ({LATEST_VERSIONS})"
)

REPLACE_TABLE = f"SELECT {FEED_COLUMNS} FROM ({LATEST_VERSIONS})"

EXCLUDE_KEYS = (
    f"SELECT {FEED_COLUMNS} FROM contacts ANTI JOIN contact_updates USING (contact_id)"
)

UPSERT_BY_KEY = f"SELECT {FEED_COLUMNS}, update_id FROM contact_updates UNION ALL BY NAME {EXCLUDE_KEYS}"

UPSERT_LARGE_BATCH = UPSERT_BY_KEY

GATHERED_CONTACTS_VIEW = f"""
SELECT {FEED_COLUMNS}, update_id FROM (
    SELECT *, CASE WHEN landed_at < '2024-12-01' THEN 1 WHEN landed_at < '2025-01-01' THEN 2 ELSE 3 END AS load_no
    FROM contact_updates
    UNION ALL BY NAME SELECT {FEED_COLUMNS}, 0 AS load_no FROM contacts)
{qualify_latest_batch("contact_id", "load_no DESC")}"""

JDBC_WRITE = f"SELECT {FEED_COLUMNS} FROM ({UPSERT_BY_KEY})"

UPDATE_BY_KEY = f"""
SELECT contact_id, c.email, if(update_id IS NULL, c.phone, u.phone) AS phone,
    if(update_id IS NULL, c.updated_at, TIMESTAMP '2025-01-01 06:30:00') AS updated_at,
    if(expires_in BETWEEN -63871286400 AND 251666611199, TIMESTAMP '2025-01-01' + to_seconds(expires_in), NULL)
        AS expires_at
FROM contacts c LEFT JOIN ({LATEST_VERSIONS}) u USING (contact_id)"""

REPLAY_DAILY_UPSERTS = f"""
SELECT * FROM (
    SELECT DISTINCT {FEED_COLUMNS}, update_id, CAST(landed_at AS DATE) AS load_date FROM contact_updates
    UNION ALL BY NAME SELECT {FEED_COLUMNS} FROM contacts)
{qualify_latest_batch("contact_id", "load_date DESC")}"""

LOAD_LEDGER = """
WITH sent AS (
    SELECT contact_id, CAST(landed_at AS DATE) AS load_date, count(*) AS n FROM (SELECT DISTINCT * FROM contact_updates)
    GROUP BY ALL
), states AS (
    FROM sent UNION ALL SELECT contact_id, DATE '-infinity', count(*) FROM contacts GROUP BY contact_id
)
SELECT *, CAST((SELECT count(*) FROM contacts) + sum(rows_sent - rows_deleted) OVER (ORDER BY load_date) AS BIGINT)
    AS rows_after
FROM (
    SELECT sent.load_date, CAST(sum(sent.n) AS BIGINT) AS rows_sent,
        CAST(sum(if(sent.contact_id IS NULL, sent.n, 0)) AS BIGINT) AS keyless_rows,
        count(sent.contact_id) - count(former.n) AS new_keys, count(former.n) AS replaced_keys,
        CAST(coalesce(sum(former.n), 0) AS BIGINT) AS rows_deleted
    FROM sent ASOF LEFT JOIN states former ON sent.contact_id = former.contact_id AND sent.load_date > former.load_date
    GROUP BY sent.load_date)"""

SNAPSHOT_TABLE = f"""
SELECT snapshot_id, 'contacts' AS source, 'manual' AS snapshot_type, created_at, 'load' AS tag_reason,
    contact_id, email, full_name, phone
FROM (
    SELECT 'before_load' AS snapshot_id, TIMESTAMP '2025-01-01 00:00:00' AS created_at, * FROM contacts
    UNION ALL BY NAME
    SELECT 'after_load' AS snapshot_id, TIMESTAMP '2025-01-01 01:00:00' AS created_at, * FROM ({UPSERT_BY_KEY}))"""

READ_DELIMITED = f"""
SELECT object_key, f[1] AS contact_id, f[2] AS email, f[3] AS full_name, f[4] AS phone, f[5] AS notes,
    f[6] AS signup_date
FROM (SELECT *, list_transform(fields, lambda field: nullif(field, '')) AS f FROM {delimited_lines("contacts/", "|")})
WHERE line_no > 1"""

SYNC_FILE = f"""
WITH lines AS (
    SELECT *, list_transform(fields, lambda field: {cleaned("field", "'", 300)}) AS f
    FROM {delimited_lines("contacts/", "|")} WHERE line_no > 1
)
SELECT * EXCLUDE (modified_at) FROM (
    SELECT {integer("f[1]")} AS contact_id, f[2] AS email, f[3] AS full_name, f[4] AS phone, f[5] AS notes,
        {iso_date("f[6]")} AS signup_date, object_key, modified_at
    FROM lines
    QUALIFY bool_and((f[1] IS NULL) = (contact_id IS NULL) AND (f[6] IS NULL) = (signup_date IS NULL))
        OVER (PARTITION BY object_key)
    UNION ALL BY NAME SELECT contact_id, email, full_name, phone, notes, signup_date FROM contacts)
{qualify_latest_batch("contact_id", "modified_at DESC, object_key DESC")}"""

CONFORM_FIELDS = f"SELECT * FROM contacts WHERE false UNION ALL BY NAME SELECT {FEED_COLUMNS} FROM contact_updates"

CAST_LIKE = """
SELECT contact_id::TEXT AS holder, updated_at::DATE AS granted_on, expires_in::DOUBLE AS lifetime
FROM contact_updates"""

CONTACT_HISTORY = """
WITH versions AS (
    SELECT *, [email, full_name, phone, account__r] AS state FROM contact_updates
    WHERE contact_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contact_id, updated_at ORDER BY update_id DESC) = 1
), starts AS (
    SELECT * FROM versions QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY contact_id ORDER BY updated_at)
)
SELECT contact_id, row_number() OVER life AS version, updated_at AS valid_from, lead(updated_at) OVER life AS valid_to,
    email, full_name, phone, account__r
FROM starts WINDOW life AS (PARTITION BY contact_id ORDER BY updated_at)"""

CONTACT_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE marks AS (
    SELECT contact_id, unnest(['e' || {email_key("email")}, 'x' || nullif(external_id__c, '')]) AS mark FROM contacts
), stars AS (
    SELECT contact_id AS a, min(contact_id) OVER (PARTITION BY mark) AS b FROM marks WHERE mark IS NOT NULL
), links AS MATERIALIZED (
    SELECT a, b FROM stars UNION ALL SELECT b, a FROM stars
), reached(contact_id, origin) AS (
    SELECT contact_id, contact_id FROM contacts
    UNION SELECT b, origin FROM reached JOIN links ON a = contact_id WHERE b > origin
)
SELECT contact_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    row_number() OVER (PARTITION BY cluster_id ORDER BY updated_at DESC NULLS LAST, contact_id DESC) = 1 AS survivor
FROM contacts JOIN (SELECT contact_id, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (contact_id)"""

CLEAN_TEXT = f"""
SELECT contact_id, profile, cleaned, CAST(coalesce(length(notes) - length(cleaned), 0) AS INT) AS lost
FROM (
    SELECT contact_id, notes, unnest(['strict', 'strict_300', 'quote', 'quote_300']) AS profile,
        unnest([{cleaned("notes", "'%:")}, {cleaned("notes", "'%:", 300)},
            {cleaned("notes", "'")}, {cleaned("notes", "'", 300)}]) AS cleaned
    FROM contacts)"""
