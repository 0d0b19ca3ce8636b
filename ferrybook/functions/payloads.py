"""Build JSON payloads for outbound rows.

The receiving API clears a field that is null and leaves an omitted field unchanged. Payload
fields are therefore variants: a variant null is serialized as ``null``, and a SQL null is omitted.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, TimestampNTZType, TimestampType

from ferrybook.functions.times import epoch_millis, iso_text, to_utc

# In the CRM, a relationship `x__r` is backed by the field `x__c`.
RELATIONSHIP_SUFFIX = "__r"
FIELD_SUFFIX = "__c"


def json_object(fields: Mapping[str, Column]) -> Column:
    """Serialize fields to a JSON object in the given order, omitting SQL nulls."""
    aliased_columns = [value.alias(name) for name, value in fields.items()]
    return F.to_json(F.struct(*aliased_columns), {"ignoreNullFields": "true"})


def json_null() -> Column:
    return F.expr("parse_json('null')")


def keep_null(value: Column) -> Column:
    """Cast a scalar to a variant that ``json_object`` serializes even when the value is null."""
    return F.coalesce(value.cast("variant"), json_null())


def contact_property_values(columns: Iterable[StructField]) -> dict[str, Column]:
    """Convert columns to marketing API property values. Dates and timestamps become epoch milliseconds."""
    return {
        column.name: (
            epoch_millis(_value(column))
            if _is_date(column) or _is_time(column)
            else _value(column)
        )
        for column in columns
    }


def contact_body(email: Column, properties: Iterable[StructField]) -> Column:
    """Build ``{"email": ..., "properties": [{"property": ..., "value": ...}, ...]}``, preserving nulls."""
    property_structs = [
        F.struct(F.lit(name).alias("property"), keep_null(value).alias("value"))
        for name, value in contact_property_values(properties).items()
    ]
    return json_object(
        {"email": keep_null(email), "properties": F.array(*property_structs)}
    )


def crm_fields(
    columns: Iterable[StructField],
    protected: Collection[str] = (),
    lookups: Mapping[str, str] | None = None,
) -> dict[str, Column]:
    """Build CRM payload fields for ``json_object``. Names in the arguments are matched case-insensitively.

    A null in a ``protected`` column is omitted, so it never clears the CRM's value. Dates and timestamps
    become ISO strings. A null relationship ``x__r`` is sent as a null ``x__c``. A column in ``lookups`` is
    sent as ``{external id field: value}``, which the CRM resolves to a record.
    """
    protected = {name.lower() for name in protected}
    lookups = {
        name.lower(): external_id_field.lower()
        for name, external_id_field in (lookups or {}).items()
    }
    candidates: dict[str, list[Column]] = {}
    for column in columns:
        name, value = column.name, _value(column)
        payload_value = _crm_value(column, lookups.get(name.lower()))
        candidates.setdefault(name, []).insert(
            0, F.when(value.isNotNull(), payload_value)
        )
        if name.lower() not in protected:
            candidates.setdefault(get_field_to_null(name), []).append(
                F.when(value.isNull(), json_null())
            )
    return {name: F.coalesce(*values) for name, values in candidates.items()}


def get_field_to_null(name: str) -> str:
    """Return the CRM field to send as null in order to clear the column ``name``."""
    if name.endswith(RELATIONSHIP_SUFFIX):
        return name.removesuffix(RELATIONSHIP_SUFFIX) + FIELD_SUFFIX
    return name


def _crm_value(column: StructField, external_id_field: str | None) -> Column:
    value = _value(column)
    if _is_time(column):
        return iso_text(value).cast("variant")
    if _is_date(column):
        return value.cast("string").cast("variant")
    if external_id_field:
        return F.to_variant_object(F.struct(value.alias(external_id_field)))
    return value.cast("variant")


def _value(column: StructField) -> Column:
    value = F.col(f"`{column.name}`")
    return to_utc(value) if isinstance(column.dataType, TimestampType) else value


def _is_date(column: StructField) -> bool:
    return isinstance(column.dataType, DateType)


def _is_time(column: StructField) -> bool:
    return isinstance(column.dataType, (TimestampType, TimestampNTZType))
