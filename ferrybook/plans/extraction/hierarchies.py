"""Hierarchical extractions, where parent responses supply the keys for child requests.

Each level is fetched in parallel once its parent level has landed. The landing tables use the schema
that the sync jobs expect, and a rerun skips requests that already succeeded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.documents import field
from ferrybook.functions.times import Instant, as_utc
from ferrybook.operators.filters import FieldFilter
from ferrybook.operators.joins import keep_keys
from ferrybook.service import Transport
from ferrybook.sinks.table import Table
from ferrybook.sources import endpoints
from ferrybook.sources.fetching import fetch_each, fetch_numbered_pages
from ferrybook.sources.pages import Endpoint

HOST_PAGE_SIZE = 300
HOST_CHILDREN = (endpoints.HOST_REGISTRANTS, endpoints.HOST_PARTICIPANTS)


def extract_webinars(
    organizers: DataFrame,
    start: Instant,
    end: Instant,
    transport: Transport,
    landing: Table,
) -> DataFrame:
    """Land the webinars in a time range, their sessions and registrants, and the attendees of each session.

    ``organizers`` has a ``run_id`` and the organizer key in ``request_key``. Returns the pages for those runs.
    """

    def fetch_level(
        requests: DataFrame, *level_endpoints: Endpoint, **params: str
    ) -> DataFrame:
        return keep_keys(
            fetch_each(
                _explode_endpoints(requests, *level_endpoints),
                transport,
                landing,
                params,
            ),
            organizers,
            ["run_id"],
        )

    def build_requests(
        df: DataFrame, request_key: Column, session_key: Column | None = None
    ) -> DataFrame:
        requests = df.select(
            "run_id",
            request_key.alias("request_key"),
            F.lit(session_key).cast("string").alias("session_key"),
        )
        return requests.dropna(subset="request_key")

    time_range = {
        "fromTime": f"{as_utc(start).isoformat()}Z",
        "toTime": f"{as_utc(end).isoformat()}Z",
    }
    pages = fetch_level(
        build_requests(organizers, F.col("request_key")),
        endpoints.WEBINARS,
        **time_range,
    )
    webinars = build_requests(
        endpoints.WEBINARS.records(pages), field("record", "webinarKey")
    )
    pages = fetch_level(webinars, endpoints.SESSIONS, endpoints.REGISTRANTS)
    sessions = build_requests(
        endpoints.SESSIONS.records(pages),
        F.col("request_key"),
        field("record", "sessionKey"),
    )
    return fetch_level(sessions.dropna(), endpoints.ATTENDEES)


def extract_hosts(
    hosts: DataFrame,
    transport: Transport,
    landing: Table,
    child_endpoints: Sequence[Endpoint] = HOST_CHILDREN,
) -> DataFrame:
    """Land all pages of each host's webinars, and of the ``child_endpoints`` for each webinar.

    ``hosts`` has a ``run_id`` and the host key in ``request_key``. Returns the pages for those runs.
    """

    def fetch_level(scans: DataFrame, *level_endpoints: Endpoint) -> DataFrame:
        pages = fetch_numbered_pages(
            _explode_endpoints(scans.dropna(), *level_endpoints),
            transport,
            landing,
            params={"page_size": HOST_PAGE_SIZE},
        )
        return keep_keys(pages.drop("page_count"), hosts, ["run_id"])

    webinar_pages = fetch_level(
        hosts.select("run_id", "request_key"), endpoints.HOST_WEBINARS
    )
    webinars = endpoints.HOST_WEBINARS.records(webinar_pages).select(
        "run_id", field("record", "id").alias("request_key")
    )
    return fetch_level(webinars, *child_endpoints) if child_endpoints else webinar_pages


def extract_surveys(
    surveys: DataFrame,
    transport: Transport,
    landing: Table,
    response_filter: FieldFilter | None = None,
) -> DataFrame:
    """Land the survey definition, questions and all response pages for each ``run_id`` and ``survey_id``.

    ``response_filter`` is applied server-side. Returns the pages for those runs.
    """
    surveys = surveys.select("run_id", "survey_id").dropna()
    params = (
        {f"filter[{name}][]": value for name, value in vars(response_filter).items()}
        if response_filter
        else {}
    )
    fetch_numbered_pages(
        _explode_endpoints(surveys, endpoints.RESPONSES),
        transport,
        landing,
        "total_pages",
        params,
    )
    definition_requests = _explode_endpoints(
        surveys, endpoints.SURVEY, endpoints.QUESTIONS
    )
    pages = fetch_each(
        definition_requests.withColumn("page_number", F.lit(None).cast("int")),
        transport,
        landing,
    )
    return keep_keys(pages, surveys, ["run_id"])


def _explode_endpoints(df: DataFrame, *source_endpoints: Endpoint) -> DataFrame:
    return df.withColumn(
        "endpoint", F.explode(F.lit([endpoint.name for endpoint in source_endpoints]))
    )
