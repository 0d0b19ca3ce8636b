"""DuckDB reference SQL for the prospect queries."""

from ferrybook.plans.expected_sql import (
    qualify_latest_batch,
    qualify_latest_record,
    records,
    text,
    typed_field,
    utc,
    without,
)

PROSPECT_VERSIONS = records("api_pages", "prospects", "$.data")


def _joined(name: str) -> str:
    array_sql = text(f"attributes.{name}[*]")
    return (
        f"if(len({array_sql}) > 0, array_to_string({array_sql}, ','), NULL) AS {name}"
    )


def _related(related_type: str) -> str:
    link = f"list_filter(links, lambda link: {text('type', 'link')} = '{related_type}')[-1]"
    return f"if({link} IS NULL, {typed_field(f'attributes.{related_type}')}, {typed_field('id', source=link)}) AS {related_type}_id"


JOIN_LIST = f"""
SELECT page_id, CAST(record_no AS INT) AS record_no, {_joined("emails")}, {_joined("tags")} FROM {PROSPECT_VERSIONS}"""

FLATTEN_ATTRIBUTES = f"""
SELECT if(json_exists(rec, '$.attributes.id'), {typed_field("attributes.id")}, {typed_field("id")}) AS id,
    nullif({text("attributes.name")}, '') AS name, nullif({text("attributes.title")}, '') AS title,
    {_joined("emails")}, {_joined("tags")}, {typed_field("attributes.score", "DOUBLE")} AS score,
    {typed_field("attributes.optedOut", "BOOLEAN")} AS optedout, {utc(text("attributes.updatedAt"))} AS updatedat,
    {_related("account")}, {_related("user")}, {_related("task")}, {_related("stage")}, run_id
FROM (
    SELECT *, list_transform(
        json_extract(rec, '$.relationships.*.data'), lambda data: coalesce(json_extract(data, '$[0]'), data)) AS links
    FROM {PROSPECT_VERSIONS})"""

_STRICT_TEXTS = ", ".join(
    without(name, "'%:", 300) + f" AS {name}"
    for name in ("name", "title", "emails", "tags")
)

SYNC_RESOURCE = f"SELECT * REPLACE ({_STRICT_TEXTS}) FROM ({FLATTEN_ATTRIBUTES}) {qualify_latest_batch('id')}"

FLATTEN_RELATIONSHIPS = f"""
WITH latest AS (
    SELECT {typed_field("id")} AS prospect_id, rec FROM {PROSPECT_VERSIONS}
    WHERE prospect_id IS NOT NULL {qualify_latest_record("prospect_id")}
), named AS (
    SELECT prospect_id, unnest(json_keys(rec, '$.relationships')) AS relationship,
        json_extract(unnest(json_extract(rec, '$.relationships.*')), '$.data') AS data
    FROM latest
), links AS (
    SELECT prospect_id, relationship, unnest(listed) AS link, generate_subscripts(listed, 1) AS place
    FROM (SELECT *, if(json_type(data) = 'ARRAY', json_extract(data, '$[*]'), [data]) AS listed FROM named)
)
SELECT prospect_id, relationship, CAST(place AS INT) AS item_no, {text("type", "link")} AS related_type,
    {typed_field("id", source="link")} AS related_id
FROM links WHERE related_type <> ''"""

SCHEMA_DRIFT = f"""
SELECT attribute,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS records, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
    attribute IN ('name', 'title', 'emails', 'tags', 'score', 'optedOut', 'updatedAt') AS declared
FROM (
    SELECT fetched_at, unnest(json_keys(rec, '$.attributes')) AS attribute,
        unnest(json_type(rec, '$.attributes.*')) AS kind
    FROM {PROSPECT_VERSIONS})
GROUP BY 1, 2"""
