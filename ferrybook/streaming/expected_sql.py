"""DuckDB SQL for the expected final results of the streaming queries, computed in batch over the full tables."""

from ferrybook.plans.contacts.expected_sql import FEED_COLUMNS
from ferrybook.plans.expected_sql import VALID_EMAIL, text, typed_field, utc
from ferrybook.plans.prospects.expected_sql import PROSPECT_VERSIONS
from ferrybook.plans.reports.expected_sql import COPY_LOAD
from ferrybook.plans.surveys.expected_sql import LATEST_ENTRIES

STREAM_UPSERT = f"""
SELECT * FROM (
    SELECT {FEED_COLUMNS}, update_id FROM contact_updates WHERE contact_id IS NOT NULL
    UNION ALL BY NAME SELECT {FEED_COLUMNS} FROM contacts)
QUALIFY row_number() OVER (
    PARTITION BY contact_id ORDER BY updated_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1"""

# Routes depend on micro-batch boundaries, so only the statuses can be asserted.
PUBLISHED_UPDATE_STATUSES = f"""
SELECT DISTINCT update_id, contact_id,
    CASE WHEN NOT {VALID_EMAIL} THEN 'rejected' WHEN length(full_name) > 80 THEN 'failed' ELSE 'ok' END AS status
FROM contact_updates"""

STREAM_RESOURCE_SYNC = f"""
SELECT {typed_field("id")} AS id, {text("attributes.name")} AS name, {text("attributes.title")} AS title,
    {typed_field("attributes.score", "DOUBLE")} AS score, {typed_field("attributes.optedOut", "BOOLEAN")} AS optedout,
    {utc(text("attributes.updatedAt"))} AS updatedat, page_id
FROM {PROSPECT_VERSIONS} WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updatedat DESC NULLS LAST, page_id DESC, record_no DESC) = 1"""

STREAM_FILE_LOAD = f"""
SELECT account_id, CAST(date_trunc('month', usage_date) AS DATE) AS usage_month, metric, count(*) AS lines,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM ({COPY_LOAD}) GROUP BY ALL"""

STREAM_SURVEY_TALLIES = f"""
SELECT survey_id, question_id, count(DISTINCT response_id) AS responses,
    count(DISTINCT response_id) FILTER (answer_text <> '' OR len(options) > 0) AS answered,
    CAST(sum(len(options)) AS BIGINT) AS choices
FROM {LATEST_ENTRIES} WHERE question_id IS NOT NULL GROUP BY ALL"""

STREAM_FAILURE_WINDOWS = """
SELECT CAST(CAST(sent_at AS DATE) AS TIMESTAMP) AS window_start, event_name, count(*) AS sent,
    count(*) FILTER (failed) AS failures, count(*) FILTER (failed IS NULL) AS unreported,
    failures / nullif(count(failed), 0) AS failure_rate
FROM (SELECT DISTINCT * FROM notifications) WHERE sent_at IS NOT NULL GROUP BY 1, 2"""

STREAM_FAILURE_EPISODES = """
WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY account_id ORDER BY sent_at) + INTERVAL 24 HOURS AS opens
    FROM (SELECT DISTINCT * FROM notifications) WHERE failed AND account_id IS NOT NULL AND sent_at IS NOT NULL
)
SELECT account_id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS failures
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY sent_at) AS episode FROM marked)
GROUP BY account_id, episode"""
