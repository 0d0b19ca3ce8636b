"""API endpoint definitions, including the path to the records in each response."""

from ferrybook.functions.documents import XmlFormat
from ferrybook.sources.pages import Endpoint

SUBSCRIPTION_FIELDS = (
    "Id",
    "AccountId",
    "Status",
    "PlanName",
    "ContractEffectiveDate",
    "UpdatedDate",
)


def soap_query(name: str, fields: tuple[str, ...]) -> Endpoint:
    """Build an endpoint for the XML response of a SOAP billing query that selects ``fields``."""
    return Endpoint(
        name, "records", XmlFormat(("done", "queryLocator", "size"), "records", fields)
    )


# Sales, marketing, billing, CRM and booking APIs.
PROSPECTS = Endpoint("prospects", "data")
LIST_CONTACTS = Endpoint("list_contacts", "contacts")
INVOICE_QUERY = Endpoint("invoice_query", "records")
SUBSCRIPTION_SOAP = soap_query("subscription_soap", SUBSCRIPTION_FIELDS)
CRM_QUERY = Endpoint("crm_query", "records")
CRM_DESCRIBE = Endpoint("crm_describe", "fields")
BOOKING = Endpoint("booking")

# Webinar API with unpaginated responses.
WEBINARS = Endpoint("webinars", "_embedded.webinars")
SESSIONS = Endpoint("sessions", "_embedded.sessionInfoResources")
REGISTRANTS = Endpoint("registrants")
ATTENDEES = Endpoint("attendees")

# Webinar API with page-number pagination.
HOST_WEBINARS = Endpoint("host_webinars", "webinars")
HOST_REGISTRANTS = Endpoint("host_registrants", "registrants")
HOST_PARTICIPANTS = Endpoint("host_participants", "participants")

# Survey API.
SURVEY = Endpoint("survey")
QUESTIONS = Endpoint("questions", "data")
RESPONSES = Endpoint("responses", "data")

# Endpoints that return a single record rather than a list.
SINGLE_RECORD_ENDPOINTS = (BOOKING, SURVEY)

ENDPOINTS_BY_LANDING_TABLE = {
    "api_pages": (
        PROSPECTS,
        LIST_CONTACTS,
        INVOICE_QUERY,
        SUBSCRIPTION_SOAP,
        CRM_QUERY,
        CRM_DESCRIBE,
        BOOKING,
    ),
    "webinar_pages": (
        WEBINARS,
        SESSIONS,
        REGISTRANTS,
        ATTENDEES,
        HOST_WEBINARS,
        HOST_REGISTRANTS,
        HOST_PARTICIPANTS,
    ),
    "survey_pages": (SURVEY, QUESTIONS, RESPONSES),
}
