"""Helpers for building the DuckDB reference SQL that tests compare query results against."""


def names(*values: str) -> str:
    return ", ".join(f"'{value}'" for value in values)


def valid_pages(table: str, *endpoints: str) -> str:
    """Select the endpoints' deduplicated pages with HTTP 200 and valid JSON, parsing the body as ``doc``."""
    return f"""(
        SELECT DISTINCT *, TRY_CAST(body AS JSON) AS doc FROM {table}
        WHERE endpoint IN ({names(*endpoints)}) AND http_status = 200 AND json_valid(body))"""


def latest_pages(table: str, endpoint: str, keys: str) -> str:
    """Select the latest valid page for each non-null key."""
    return f"""(
        SELECT * FROM {valid_pages(table, endpoint)} WHERE COLUMNS([{names(*keys.split(", "))}]) IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY run_id DESC, page_id DESC) = 1)"""


def unnest_records(pages: str, path: str) -> str:
    """Unnest each page's array at a JSON path into one row per ``rec``, with its position as ``record_no``."""
    array_expr = f"json_extract(doc, '{path}[*]')"
    return f"""(
        SELECT * EXCLUDE (body, doc), unnest({array_expr}) AS rec, generate_subscripts({array_expr}, 1) AS record_no
        FROM {pages})"""


def records(table: str, endpoint: str, path: str) -> str:
    return unnest_records(valid_pages(table, endpoint), path)


def qualify_latest_record(keys: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY run_id DESC, page_id DESC, record_no DESC) = 1"


def qualify_latest_batch(key: str, order: str = "run_id DESC") -> str:
    return f"QUALIFY {key} IS NULL OR rank() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


def text(path: str, source: str = "rec") -> str:
    return f"json_extract_string({source}, '$.{path}')"


def typed_field(path: str, type_name: str = "BIGINT", source: str = "rec") -> str:
    return f"TRY_CAST({text(path, source)} AS {type_name})"


def utc(value: str) -> str:
    return f"timezone('UTC', TRY_CAST({value} AS TIMESTAMPTZ))"


def iso_date(value: str) -> str:
    return rf"TRY_CAST(regexp_extract({value}, '^\d{{4}}-\d\d-\d\d$') AS DATE)"


def integer(value: str) -> str:
    return rf"TRY_CAST(regexp_extract({value}, '^[+-]?\d+$') AS BIGINT)"


def without(value: str, characters: str, max_length: int | None = None) -> str:
    escaped_chars = characters.replace("'", "''")
    stripped_expr = f"translate({value}, '{escaped_chars}', '')"
    return (
        stripped_expr if max_length is None else f"left({stripped_expr}, {max_length})"
    )


def cleaned(value: str, characters: str, max_length: int | None = None) -> str:
    return without(f"nullif({value}, '')", characters, max_length)


def email_key(value: str) -> str:
    return f"nullif(lower(trim({value}, ' ')), '')"


def delimited_lines(prefix: str, delimiter: str) -> str:
    """Parse the landed files under a prefix into one ``fields`` array per record, numbered by ``line_no``."""
    return f"""(
        SELECT object_key, modified_at, line_no,
            list_transform(
                regexp_extract_all('{delimiter}' || line, '[{delimiter}]((?:"[^"]*")+|[^{delimiter}]*)', 1),
                lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
        FROM (
            SELECT object_key, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (
                SELECT *, regexp_extract_all(file_text, '(?:"[^"]*"|[^"\\r\\n])+') AS lines
                FROM landed_files WHERE starts_with(object_key, '{prefix}'))))"""


XML_IS_COMPLETE = (
    r"regexp_full_match(body, '(?s)<queryResult>.*</queryResult>\s*|<html>.*</html>')"
)
VALID_EMAIL = "coalesce(regexp_full_match(email, '[^ @]+@[^ @]+'), false)"
