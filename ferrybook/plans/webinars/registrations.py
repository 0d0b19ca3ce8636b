"""Registrations across both webinar services."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrybook.functions.documents import field
from ferrybook.functions.text import normalize_email
from ferrybook.functions.times import month_start
from ferrybook.operators.sketches import distinct_estimate, distinct_sketch
from ferrybook.sources.endpoints import HOST_REGISTRANTS, REGISTRANTS
from ferrybook.sources.pages import lookup_by_endpoint, extract_endpoint_records

_REGISTRANT_ENDPOINTS = (REGISTRANTS, HOST_REGISTRANTS)

# Maps each output column to its type and its source field in each of the two services.
_COLUMN_MAPPINGS = {
    "registrant_key": ("string", "registrantKey", "id"),
    "email": ("string", "email", "email"),
    "first_name": ("string", "firstName", "first_name"),
    "last_name": ("string", "lastName", "last_name"),
    "status": ("string", "status", "status"),
    "registered_at": ("timestamp_ntz", "registrationDate", "create_time"),
    "time_zone": ("string", "timeZone", None),
    "comments": ("string", None, "comments"),
}


def union_registrations(pages: DataFrame) -> DataFrame:
    """Map registrants from both services to a common schema in a single scan. Duplicates are kept."""
    columns = []
    for name, (type_name, *paths) in _COLUMN_MAPPINGS.items():
        values = {
            endpoint: field("record", path, type_name)
            for endpoint, path in zip(_REGISTRANT_ENDPOINTS, paths)
            if path
        }
        columns.append(lookup_by_endpoint(values).alias(name))
    return extract_endpoint_records(pages, _REGISTRANT_ENDPOINTS).select(
        "endpoint", "run_id", F.col("request_key").alias("webinar_key"), *columns
    )


def estimate_audience_reach(pages: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct registrant counts by normalized email.

    Each task shuffles only one HyperLogLog sketch per month, and the cumulative union runs over one row per month.
    """
    normalized_email = normalize_email(F.col("email"))
    monthly_sketches = (
        union_registrations(pages)
        .select(
            month_start(F.col("registered_at")).alias("registration_month"),
            normalized_email.alias("person"),
        )
        .groupBy("registration_month")
        .agg(
            distinct_sketch(F.col("person")).alias("sketch"),
            F.count("person").alias("registrations"),
        )
        .where("registration_month IS NOT NULL AND registrations > 0")
    )
    cumulative_sketches = monthly_sketches.withColumn(
        "so_far", F.hll_union_agg("sketch").over(Window.orderBy("registration_month"))
    )
    return cumulative_sketches.select(
        "registration_month",
        distinct_estimate(F.col("sketch")).alias("people"),
        distinct_estimate(F.col("so_far")).alias("people_to_date"),
    )
