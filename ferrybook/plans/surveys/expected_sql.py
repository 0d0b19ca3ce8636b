"""Reference DuckDB SQL for the survey queries."""

from ferrybook.plans.expected_sql import (
    qualify_latest_record,
    latest_pages,
    records,
    text,
    typed_field,
    unnest_records,
)

_QUESTIONS = f"""(
    SELECT survey_id, {typed_field("id")} AS question_id, rec
    FROM {unnest_records(latest_pages("survey_pages", "questions", "survey_id"), "$.data")}
    WHERE {text("base_type")} = 'Question')"""

SURVEY_SUMMARY = f"""
SELECT survey_id, {text("data.title", "doc")} AS title,
    coalesce({typed_field("data.statistics.Partial", source="doc")}, 0) AS partial,
    coalesce({typed_field("data.statistics.Deleted", source="doc")}, 0) AS deleted,
    coalesce({typed_field("data.statistics.Complete", source="doc")}, 0) AS complete
FROM {latest_pages("survey_pages", "survey", "survey_id")}"""

SURVEY_QUESTIONS = f"""
SELECT survey_id, question_id, {text("title.English")} AS title, lower({text("type")}) AS type FROM {_QUESTIONS}"""

SURVEY_OPTIONS = f"""
SELECT survey_id, question_id, {typed_field("id", source="offered")} AS option_id, {text("value", "offered")} AS value
FROM (SELECT *, unnest(json_extract(rec, '$.options[*]')) AS offered FROM {_QUESTIONS})"""

SYNC_SURVEY_CATALOG = f"""
SELECT table_name, survey_id, question_id, option_id, title, type, value, partial, deleted, complete FROM (
    SELECT 'survey' AS table_name, * FROM ({SURVEY_SUMMARY})
    UNION ALL BY NAME SELECT 'question' AS table_name, * FROM ({SURVEY_QUESTIONS})
    UNION ALL BY NAME SELECT 'option' AS table_name, * FROM ({SURVEY_OPTIONS}))"""

_RESPONSE_VERSIONS = f"""(
    SELECT *, {text("id")} AS response_id, TRY_CAST(left({text("date_submitted")}, 19) AS TIMESTAMP) AS submitted_at
    FROM {records("survey_pages", "responses", "$.data")})"""

_LATEST_RESPONSES = f"(SELECT * FROM {_RESPONSE_VERSIONS} WHERE response_id IS NOT NULL {qualify_latest_record('survey_id, response_id')})"


def _entries_sql(responses: str) -> str:
    return f"""(
        SELECT response_id, survey_id, {typed_field("id", source="entry")} AS question_id,
            json_extract(entry, '$.options.*') AS options, {text("answer", "entry")} AS answer_text, submitted_at
        FROM (SELECT *, unnest(json_extract(rec, '$.survey_data.*')) AS entry FROM {responses})
        WHERE {text("type", "entry")} IS DISTINCT FROM 'GDATASPREADSHEET')"""


def _answers(responses: str) -> str:
    return f"""
    SELECT response_id || survey_id || question_id || coalesce(option_id, 0) AS id, * FROM (
        SELECT response_id, survey_id, question_id,
            {typed_field("id", source="unnest(if(len(options) > 0, options, [NULL]))")} AS option_id,
            answer_text, submitted_at
        FROM {_entries_sql(responses)})"""


LATEST_ENTRIES = _entries_sql(_LATEST_RESPONSES)

SURVEY_ANSWERS = _answers(_RESPONSE_VERSIONS)

SYNC_SURVEY_ANSWERS = _answers(_LATEST_RESPONSES)

PARSE_WALL_TIME = (
    f"SELECT survey_id, response_id, submitted_at FROM {_LATEST_RESPONSES}"
)

_SAFE_KEY = "response_id || '-' || survey_id || '-' || question_id || '-' || coalesce(option_id, 0)"

ANSWER_KEY = f"SELECT id, {_SAFE_KEY} AS safe_key FROM ({SYNC_SURVEY_ANSWERS})"

ANSWER_KEY_COLLISIONS = f"""
SELECT response_id || survey_id || question_id || option_id AS id, count(DISTINCT {_SAFE_KEY}) AS answers,
    min({_SAFE_KEY}) AS first_key, max({_SAFE_KEY}) AS last_key
FROM (
    SELECT *, {typed_field("id", source="unnest(if(len(options) > 0, options, [json_object('id', 0)]))")} AS option_id
    FROM {_entries_sql(_RESPONSE_VERSIONS)})
GROUP BY 1 HAVING answers > 1 AND id IS NOT NULL"""

_CHOICES = f"""(
    SELECT DISTINCT * FROM (
        SELECT survey_id, response_id, question_id, {typed_field("id", source="unnest(options)")} AS option_id
        FROM {LATEST_ENTRIES})
    WHERE question_id IS NOT NULL AND option_id IS NOT NULL)"""

SURVEY_OPTION_SHARES = f"""
WITH choices AS {_CHOICES}, known AS (
    SELECT survey_id, question_id, option_id, count(offered) > 0 AS in_catalog, count(response_id) AS chosen
    FROM (FROM choices UNION ALL BY NAME SELECT *, true AS offered FROM ({SURVEY_OPTIONS}))
    WHERE question_id IS NOT NULL AND option_id IS NOT NULL GROUP BY ALL
)
SELECT known.*, coalesce(people, 0) AS respondents, chosen / people AS share
FROM known LEFT JOIN (SELECT survey_id, question_id, count(DISTINCT response_id) AS people FROM choices GROUP BY ALL)
USING (survey_id, question_id)"""

SURVEY_CROSSTAB = f"""
WITH choices AS {_CHOICES}, pairs AS (
    SELECT survey_id, response_id, a.question_id AS question_a, a.option_id AS option_a,
        b.question_id AS question_b, b.option_id AS option_b
    FROM choices a JOIN choices b USING (survey_id, response_id) WHERE a.question_id < b.question_id
)
SELECT survey_id, question_a, option_a, question_b, option_b, count(*) AS responses, count(*) / max(base) AS share
FROM (
    SELECT *, count(DISTINCT response_id) OVER (PARTITION BY survey_id, question_a, option_a, question_b) AS base
    FROM pairs)
GROUP BY ALL"""
