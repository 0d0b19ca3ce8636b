"""Per-contact engagement metrics across both webinar services and the marketing lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.documents import field
from ferrybook.functions.text import normalize_email
from ferrybook.operators.joins import attach
from ferrybook.plans.marketing.lists import EMAIL_PATH
from ferrybook.sources.endpoints import (
    ATTENDEES,
    HOST_PARTICIPANTS,
    HOST_REGISTRANTS,
    LIST_CONTACTS,
    REGISTRANTS,
)
from ferrybook.sources.pages import (
    Endpoint,
    lookup_by_endpoint,
    extract_endpoint_records,
)

MEASURES = {
    "webinars_registered": (REGISTRANTS, HOST_REGISTRANTS),
    "webinars_attended": (ATTENDEES, HOST_PARTICIPANTS),
    "lists": (LIST_CONTACTS,),
}
_WEBINAR_EMAIL_PATHS = {
    REGISTRANTS: "email",
    HOST_REGISTRANTS: "email",
    ATTENDEES: "email",
    HOST_PARTICIPANTS: "user_email",
}


def count_engagement(
    contacts: DataFrame, webinar_pages: DataFrame, api_pages: DataFrame
) -> DataFrame:
    """Count the distinct webinars and lists that each contact's email appears in."""
    occurrences = _extract_email_occurrences(webinar_pages, _WEBINAR_EMAIL_PATHS).union(
        _extract_email_occurrences(api_pages, {LIST_CONTACTS: EMAIL_PATH})
    )
    count_exprs = [
        F.count_if(
            F.col("endpoint").isin([endpoint.name for endpoint in endpoints])
        ).alias(measure)
        for measure, endpoints in MEASURES.items()
    ]
    counts_by_email = occurrences.distinct().groupBy("email").agg(*count_exprs)
    contact_emails = contacts.select(
        "contact_id", normalize_email(F.col("email")).alias("email")
    )
    return (
        attach(contact_emails, counts_by_email, ["email"])
        .drop("email")
        .fillna(0, list(MEASURES))
    )


def _extract_email_occurrences(
    pages: DataFrame, email_paths: dict[Endpoint, str]
) -> DataFrame:
    email = lookup_by_endpoint(
        {endpoint: field("record", path) for endpoint, path in email_paths.items()}
    )
    records = extract_endpoint_records(
        pages.dropna(subset="request_key"), list(email_paths)
    )
    return records.select(
        normalize_email(email).alias("email"), "endpoint", "request_key"
    )
