"""Parse JSON and XML documents into variants and extract values from them.

Each document is parsed once, regardless of its structure. After that, type mismatches yield
null and non-array values have no items, so one malformed field never invalidates a whole page.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrybook.functions.evaluation import bind
from ferrybook.functions.parsing import parse_as
from ferrybook.functions.text import TextProfile, clean_text

Variant = Column | str

# Read an array as this type when only its length is needed.
EMPTY_STRUCT_ARRAY_TYPE = "array<struct<>>"

_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}
_END_SENTINEL = "end of document 5f0c9a"

_XML_MISC = r"(?:\s++|<\?.*?\?>|<!--.*?-->)*+"
_XML_SINGLE_ROOT = rf"(?s)^{_XML_MISC}<([^\s/>]++)(?>[^>]*/>|.*?</\1\s*>){_XML_MISC}\z"
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "ignoreNamespace": "true",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": "_unreadable",
}

# Paths to the query result in a SOAP envelope, for the first and subsequent pages.
_SOAP_RESPONSES = ("queryResponse", "queryMoreResponse")
_SOAP_RESULTS = ("result", "queryResult")
SOAP_RESULT_PATHS = [
    ("Body", response, result)
    for response in _SOAP_RESPONSES
    for result in _SOAP_RESULTS
]


@dataclass(frozen=True)
class JsonFormat:
    """Parser for JSON documents."""

    def read(self, text: Column, path: str = "", type_name: str = "variant") -> Column:
        """Return the value at ``path``, or null if any part of the document is malformed.

        Spark ignores trailing content after the first value, so the text is wrapped in an array
        with a sentinel as its second element. The sentinel is only reached if there is no trailing content.
        """

        def extract_if_valid(wrapped: Column) -> Column:
            is_complete = F.try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
            return F.when(
                is_complete,
                F.try_variant_get(wrapped, json_path(path, "$[0]"), type_name),
            )

        return bind(
            F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))),
            extract_if_valid,
        )


@dataclass(frozen=True)
class XmlFormat:
    """Parser for an XML result containing ``scalars`` and one ``list_name`` element per record.

    The result is either the root element or wrapped in a SOAP envelope. Namespaces and attributes are ignored.
    """

    scalars: Sequence[str]
    list_name: str
    record_fields: Sequence[str]

    def read(self, text: Column, path: str = "", type_name: str = "variant") -> Column:
        """Return the value at ``path`` within the result, or null if the document is malformed or has no result."""

        def extract_if_valid(root: Column) -> Column:
            soap_results = [
                root[body][response][result]
                for body, response, result in SOAP_RESULT_PATHS
            ]
            result = F.coalesce(
                F.when(root["Body"].isNull(), root.dropFields("Body", "_unreadable")),
                *soap_results,
            )
            value = F.try_variant_get(
                F.to_variant_object(result), json_path(path), type_name
            )
            return F.when(root["_unreadable"].isNull(), value)

        record_ddl = ", ".join(f"`{name}` string" for name in self.record_fields)
        scalars_ddl = ", ".join(f"`{name}` string" for name in self.scalars)
        content_ddl = f"{scalars_ddl}, `{self.list_name}` array<struct<{record_ddl}>>"
        results_ddl = ", ".join(
            f"{name} struct<{content_ddl}>" for name in _SOAP_RESULTS
        )
        responses_ddl = ", ".join(
            f"{name} struct<{results_ddl}>" for name in _SOAP_RESPONSES
        )
        schema = f"{content_ddl}, Body struct<{responses_ddl}>, _unreadable string"
        return F.when(
            text.rlike(_XML_SINGLE_ROOT),
            bind(F.from_xml(text, schema, _XML_OPTIONS), extract_if_valid),
        )


def soap_fault(text: Column) -> Column:
    """Return the fault message from a SOAP envelope, or null for any other text."""
    return F.from_xml(
        text, "Body struct<Fault struct<faultstring string>>", _XML_OPTIONS
    )["Body"]["Fault"].faultstring


def json_path(path: str, root: str = "$") -> str:
    """Convert a dotted path such as ``times[0].startTime`` to a JSON path. An empty path selects the root."""
    return root + path if path[:1] in ("", "[") else f"{root}.{path}"


def part(value: Variant, path: str, type_name: str = "variant") -> Column:
    """Extract the value at ``path`` as a variant or nested type. A variant is SQL null only if the value is missing."""
    return F.try_variant_get(value, json_path(path), type_name)


def field(value: Variant, path: str = "", type_name: str = "string") -> Column:
    """Return the scalar at ``path`` as a Spark SQL type, or null if it is missing, null or invalid for that type."""
    text = part(value, path, "string")
    if type_name != "string":
        return parse_as(text, type_name)
    looks_nested = text.startswith("{") | text.startswith("[")
    return F.when(
        looks_nested & (F.schema_of_variant(part(value, path)) != "STRING"), None
    ).otherwise(text)


def extract_fields(value: Variant, fields: str, prefix: str = "") -> dict[str, Column]:
    """Extract each column of a DDL schema with ``field``. ``prefix`` is prepended to each column's path."""
    schema = StructType.fromDDL(fields)
    return {
        column.name: field(value, prefix + column.name, column.dataType.simpleString())
        for column in schema
    }


def extract_cleaned_field(
    value: Variant, path: str, type_name: str, profile: TextProfile
) -> Column:
    """Extract a ``field`` for loading. Empty strings become null and other strings are cleaned with ``profile``."""
    scalar = field(value, path, type_name)
    return clean_text(scalar, profile) if type_name == "string" else scalar


def items(value: Variant, path: str = "") -> Column:
    """Return the elements of the array at ``path``, or null if the value is not an array."""
    return part(value, path, "array<variant>")


def item_count(value: Variant, path: str = "") -> Column:
    """Return the length of the array at ``path``, or 0 if the value is not an array."""
    return F.greatest(
        F.array_size(part(value, path, EMPTY_STRUCT_ARRAY_TYPE)), F.lit(0)
    )


def members(value: Variant, path: str = "") -> Column:
    """Return the object at ``path`` as an unordered map, or null if the value is not an object."""
    return part(value, path, "map<string,variant>")


def json_type(value: Variant) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_map = F.create_map(
        *[F.lit(name) for pair in _JSON_TYPES.items() for name in pair]
    )
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))
