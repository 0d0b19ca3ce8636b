"""Parse strings from files and API responses into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferrybook.functions.times import parse_date, parse_time

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def parse_as(text: Column, type_name: str) -> Column:
    """Parse a string as a Spark SQL type, returning null for invalid input.

    This is stricter than a cast, which would accept ``' 7 '`` as a number, ``'2024'`` as a date and
    ``'y'`` as a boolean.
    """
    if type_name == "string":
        return text
    if type_name == "date":
        return parse_date(text)
    if type_name == "timestamp_ntz":
        return parse_time(text)
    if type_name == "boolean":
        text = F.regexp_substr(text, F.lit(r"(?i)^(?:true|false)\z"))
    elif type_name in _INTEGER_TYPES:
        text = F.regexp_substr(text, F.lit(r"^[+-]?\d+\z"))
    return text.try_cast(type_name)
