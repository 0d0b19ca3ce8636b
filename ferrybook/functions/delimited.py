"""Parse delimited text stored in a column, where Spark's CSV file reader cannot be used."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear-time and avoid recursion on fields of any length.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_PREFIX_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}(?:"|\z))?+'


def _escape_delimiter(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(f"{delimiter!r} cannot delimit fields")
    return re.escape(delimiter)


def split_records(text: Column, delimiter: str) -> Column:
    """Split file contents into non-empty records. LF and CRLF end a record except inside a quoted field."""
    escaped_delimiter = _escape_delimiter(delimiter)
    field_pattern = (
        rf"{_QUOTED_PREFIX_PATTERN}(?:[^{escaped_delimiter}\r\n]++|\r(?!\n))*+"
    )
    record_pattern = rf"(?:\A\uFEFF)?+({field_pattern}(?:{escaped_delimiter}{field_pattern})*+)(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(text, F.lit(record_pattern)), "")


def split_unquoted(line: Column, delimiter: str) -> Column:
    """Split a line into fields, treating quotes as literal characters."""
    return F.split(line, _escape_delimiter(delimiter))


def split_fields(record: Column, delimiter: str) -> Column:
    """Split a record into fields and unquote them."""
    escaped_delimiter = _escape_delimiter(delimiter)
    field_pattern = (
        rf"{escaped_delimiter}({_QUOTED_PREFIX_PATTERN}[^{escaped_delimiter}]*+)"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(delimiter), record), F.lit(field_pattern)
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        split_unquoted(record, delimiter)
    )


def _unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Any text after the closing quote is left unchanged."""
    quoted, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)
