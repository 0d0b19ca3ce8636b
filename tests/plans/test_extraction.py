import json
from datetime import timedelta

import pytest

from ferrybook import Response
from ferrybook.operators.filters import FieldFilter
from ferrybook.plans.extraction.changing import (
    IncompleteExtractError,
    extract_mutable_resource,
)
from ferrybook.plans.extraction.hierarchies import (
    extract_hosts,
    extract_surveys,
    extract_webinars,
)
from ferrybook.plans.extraction.scans import enrich_with_documents, scan_offsets
from ferrybook.plans.extraction.webinar_loads import fetch_and_refresh_host_table
from ferrybook.plans.webinars.refresh import refresh_hosts
from ferrybook.sources.endpoints import (
    BOOKING,
    HOST_PARTICIPANTS,
    HOST_REGISTRANTS,
    PROSPECTS,
)
from tests.support import (
    RecordingTransport,
    at,
    row_multiset,
    collect_rows,
    collect_values,
)


def test_every_request_includes_page_size_filter_and_sort(frame, warehouse, tmp_path):
    page = json.dumps(
        {"data": [{}, {}], "links": {"next": "/prospects?page[offset]=7"}}
    )
    transport = RecordingTransport(lambda request: Response(200, page), tmp_path)
    options = {
        "page_size": 2,
        "first_offset": 5,
        "field_filter": ("score", "1..9"),
        "sort": "-id",
    }
    records_df = scan_offsets(
        frame("team int", (1,)), PROSPECTS, transport, warehouse.table("t"), **options
    )
    assert collect_rows(records_df, "record_no", "page_token") == row_multiset(
        (1, "5"), (2, "5"), (3, "7"), (4, "7")
    )
    common_params = {
        "team": 1,
        "page[limit]": 2,
        "filter[score]": "1..9",
        "sort": "-id",
    }
    assert [request.params for request in transport.requests()] == [
        {**common_params, "page[offset]": offset} for offset in "57"
    ]


def test_each_distinct_key_is_requested_once_with_selected_fields(
    frame, warehouse, tmp_path
):
    def service(request):
        return (
            Response(200, '{"title": "Demo"}')
            if request.params["key"] == "known"
            else Response(404, "{}")
        )

    transport = RecordingTransport(service, tmp_path)
    keys_df = frame("key string", ("known",), ("known",), ("gone",), (None,))
    enriched_df = enrich_with_documents(
        keys_df,
        "key",
        BOOKING,
        "title string, cancelled boolean",
        transport,
        warehouse.table("t"),
    )
    assert collect_rows(enriched_df) == row_multiset(
        *[("known", True, "Demo", None)] * 2, ("gone", False, None, None)
    )
    assert [request.params["fields"] for request in transport.requests()] == [
        "title,cancelled"
    ] * 2


def test_extracted_host_pages_refresh_target_across_runs(frame, warehouse):
    def service(request):
        page_number = request.params["page_number"]
        key = request.params["request_key"]
        if request.path == "host_participants":
            return Response(404, '{"code": 3001}')
        payload = {
            "webinars": [{"id": page_number}],
            "registrants": [{"id": f"{key}.{page_number}"}],
        }
        return Response(
            200, json.dumps({"page_count": 3 - request.params["run_id"], **payload})
        )

    for run_id, expected_ids in [(1, ["1.1", "1.2", "2.1", "2.2"]), (2, ["1.1"])]:
        hosts_df = frame("run_id bigint, request_key string", (run_id, "h"))
        pages_df = extract_hosts(hosts_df, service, warehouse.table("pages"))
        registrants_df = refresh_hosts(
            pages_df, HOST_REGISTRANTS, warehouse.table("t"), "id string"
        )
        assert sorted(collect_values(registrants_df, "id")) == expected_ids
    page_ids = collect_values(
        warehouse.table("pages").read().orderBy("run_id", "page_id"), "page_id"
    )
    assert page_ids == sorted(set(page_ids))


def test_refresh_is_skipped_until_missing_page_is_fetched(frame, warehouse):
    def make_service(is_down):
        def handle_request(request):
            run_id, key, page_number = (
                request.params[name]
                for name in ("run_id", "request_key", "page_number")
            )
            if key == "2" or is_down and (key, page_number) == ("1", 2):
                return Response(404, '{"code": 3001}') if key == "2" else Response(500)
            payload = {
                "webinars": [{"id": page_number}],
                "participants": [{"id": f"{run_id}.{page_number}"}],
            }
            return Response(200, json.dumps({"page_count": 2, **payload}))

        return handle_request

    target = warehouse.table("t").replace(
        frame("host string, run_id bigint, id string", ("h", 1, "old"))
    )
    hosts_df = frame("run_id bigint, request_key string", (2, "h"))
    for is_down, expected_ids, expected_gaps in [
        (True, ["old"], [("1", 2)]),
        (False, ["2.1", "2.2"], []),
    ]:
        stored_df = fetch_and_refresh_host_table(
            hosts_df, HOST_PARTICIPANTS, make_service(is_down), target, "id string"
        )
        assert sorted(collect_values(stored_df, "id")) == expected_ids
        assert collect_rows(
            target.sibling("gaps").read(), "request_key", "page_number"
        ) == row_multiset(*expected_gaps)


def test_attendees_are_requested_only_for_their_parent_webinar(frame, warehouse):
    def service(request):
        key = request.params["request_key"]
        webinars = [
            {"webinarKey": webinar_key} for webinar_key in ("a", "b", "b", None)
        ]
        payload = {
            "_embedded": {
                "webinars": webinars,
                "sessionInfoResources": [{"sessionKey": f"{key}1"}, {}],
            }
        }
        return Response(
            500 if (request.path, key) == ("sessions", "b") else 200,
            json.dumps(payload),
        )

    organizers_df = frame("run_id bigint, request_key string", (1, "o"))
    pages_df = extract_webinars(
        organizers_df, "2024-01-01", "2025-01-01", service, warehouse.table("pages")
    )
    assert collect_rows(
        pages_df, "endpoint", "request_key", "session_key", "answered"
    ) == row_multiset(
        ("webinars", "o", None, True),
        *[("registrants", key, None, True) for key in "ab"],
        *[("sessions", key, None, key == "a") for key in "ab"],
        ("attendees", "a", "a1", True),
    )


def test_response_filter_applies_only_to_responses_endpoint(frame, warehouse, tmp_path):
    transport = RecordingTransport(
        lambda request: Response(200, '{"total_pages": 2}'), tmp_path
    )
    surveys_df = frame("run_id bigint, survey_id bigint", (1, 7))
    date_filter = FieldFilter("date_submitted", ">=", "2024-01-01")
    extract_surveys(surveys_df, transport, warehouse.table("pages"), date_filter)
    assert row_multiset(
        *[
            (request.path, request.params.get("filter[operator][]"))
            for request in transport.requests()
        ]
    ) == row_multiset(
        ("responses", ">="), ("responses", ">="), ("survey", None), ("questions", None)
    )


def test_extract_loses_no_records_after_source_updates_token_expiry_and_restart(
    warehouse, tmp_path
):
    original_timestamps = {
        key: f"2024-01-{key:02}T00:00:00.000Z" for key in range(1, 21)
    } | {21: "2020-01-01T00:00:00.000Z"}
    # Record 1 is updated after it is read, which would shift offset-based pages. Record 9 is updated before it is read.
    updated_timestamps = {1: "2024-02-01T00:00:01.000Z", 9: "2024-02-01T00:00:02.000Z"}

    def make_transport(timestamps, outage):
        def handle_request(request):
            cursor = request.params["page[after]"]
            params = request.params
            if request.access_token != "fresh":
                return Response(401)
            if outage and cursor != "0":
                return Response(503)
            bounds = (params["updated_from"], params["updated_before"] or "9999")
            records_in_window = sorted(
                (ts, key)
                for key, ts in timestamps.items()
                if bounds[0] <= ts < bounds[1]
            )
            page = [
                {"id": key, "attributes": {"updatedAt": ts}}
                for ts, key in records_in_window
                if f"{ts},{key}" > cursor
            ]
            return Response(200, json.dumps({"data": page[:3]}))

        return RecordingTransport(handle_request, tmp_path / str(outage))

    def run_extract(transport):
        # These are dummy tokens; the first one each task receives has already expired.
        tokens = ["fresh", "expired"]
        return extract_mutable_resource(
            PROSPECTS,
            "2024-01-01",
            "2024-02-01",
            timedelta(days=10),
            transport,
            tokens.pop,
            warehouse.table("t"),
        )

    with pytest.raises(IncompleteExtractError):
        run_extract(make_transport(original_timestamps, outage=True))
    resumed_transport = make_transport(
        original_timestamps | updated_timestamps, outage=False
    )
    records_df = run_extract(resumed_transport)
    latest_records = [
        (key, at(ts.removesuffix("Z")))
        for key, ts in (original_timestamps | updated_timestamps).items()
    ]
    assert collect_rows(records_df, "id", "updated_at") == row_multiset(*latest_records)
    assert collect_rows(records_df.where("versions_read > 1"), "id") == row_multiset(
        (1,)
    )
    restarted_windows = {
        request.params["updated_from"]
        for request in resumed_transport.requests()
        if request.params["page[after]"] == "0"
    }
    assert restarted_windows == {"2024-02-01T00:00:00.000Z"}
