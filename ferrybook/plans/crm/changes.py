"""Build partial-update payloads containing only the fields changed since the last publish."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.payloads import crm_fields, json_object
from ferrybook.plans.crm.publish import CrmObject


def build_changed_payloads(
    latest: DataFrame,
    published: DataFrame,
    key: str,
    compare_columns: Sequence[str],
    target: CrmObject,
) -> DataFrame:
    """Return one row per key whose latest version differs from the published one and is not older by ``updated_at``.

    Both inputs must have one row per key. ``body`` contains only the changed fields, encoded for ``target``,
    and ``changes`` lists their old and new values. ``is_new`` is true for keys that were never published.
    """
    previous = published.select(
        key, F.struct(*compare_columns, "updated_at").alias("old")
    )
    joined = latest.join(previous, key, "left").where(
        "(old.updated_at > updated_at) IS NOT TRUE"
    )
    payload, changes = {}, []
    for name in compare_columns:
        before, after = F.col(f"old.{name}"), F.col(name)
        values = (
            before.cast("string").alias("old_value"),
            after.cast("string").alias("new_value"),
        )
        for field_name, value in crm_fields(
            [latest.schema[name]], target.protected, target.lookups
        ).items():
            payload[field_name] = F.when(~before.eqNullSafe(after), value)
            changes.append(
                F.when(
                    payload[field_name].isNotNull(),
                    F.struct(F.lit(field_name).alias("field"), *values),
                )
            )
    return joined.where(F.coalesce(*changes).isNotNull()).select(
        key,
        F.isnull("old").alias("is_new"),
        json_object(payload).alias("body"),
        F.array_compact(F.array(*changes)).alias("changes"),
    )
