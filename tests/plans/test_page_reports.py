"""Tests for reports built from landed API pages, checked against hand-computed results."""

import pytest

from ferrybook.plans.crm.export import build_field_catalog
from ferrybook.plans.marketing.engagement import count_engagement
from ferrybook.plans.marketing.lists import find_unmatched_members
from ferrybook.plans.prospects.structure import (
    profile_attribute_types,
    build_relationship_bridge,
)
from ferrybook.plans.surveys.tallies import compute_option_shares
from ferrybook.plans.webinars.attendance import (
    build_attendance_table,
    compute_funnel,
    compute_peak_attendance,
    compute_attendance_time,
)
from ferrybook.plans.webinars.refresh import select_allowed_fields
from ferrybook.plans.webinars.registrations import union_registrations
from tests.support import at, row_multiset, landed, response, collect_rows


def at_minute(minute):
    return at(f"2024-06-01T12:{minute:02}:00")


def members(list_key, *vid_email_pairs):
    contacts = [
        {"vid": vid, "properties": {"email": {"value": email}}}
        for vid, email in vid_email_pairs
    ]
    return "list_contacts", {"contacts": contacts}, {"request_key": list_key}


def test_engagement_counts_each_webinar_and_list_once_per_email(frame):
    webinar_pages_df = landed(
        frame,
        "webinar_pages",
        (
            "registrants",
            [{"email": " A@x"}, {"email": "a@x"}, {"email": ""}],
            {"request_key": "1"},
        ),
        ("registrants", [{"email": "a@x"}], {"request_key": None}),
        ("host_registrants", {"registrants": [{"email": "a@x"}]}, {"request_key": "1"}),
        ("attendees", [{"email": "a@x"}], {"request_key": "2", "http_status": 500}),
        (
            "host_participants",
            {"participants": [{"user_email": "a@x"}, {"email": "b@x"}]},
            {"request_key": "1"},
        ),
    )
    api_pages_df = landed(
        frame, "api_pages", members("l", (1, "b@x")), members("l", (2, "B@x"))
    )
    contacts_df = frame(
        "contact_id int, email string",
        (1, "a@x"),
        (2, "A@X "),
        (3, "b@x"),
        (4, ""),
        (5, None),
    )
    assert collect_rows(
        count_engagement(contacts_df, webinar_pages_df, api_pages_df)
    ) == row_multiset(
        (1, 2, 1, 0), (2, 2, 1, 0), (3, 0, 0, 1), (4, 0, 0, 0), (5, 0, 0, 0)
    )


def test_member_is_unmatched_only_if_no_email_matches_a_contact(frame):
    list_pages = [
        members("l", (1, "old@x"), (2, "b@x"), (3, ""), (None, "c@x")),
        members("m", (1, "A@x"), (2, None)),
    ]
    pages_df = landed(frame, "api_pages", *list_pages, members(None, (2, "b@x")))
    contacts_df = frame("email string", ("a@x ",), ("a@x",), ("",), (None,))
    assert collect_rows(find_unmatched_members(pages_df, contacts_df)) == row_multiset(
        (2, 2, True), (3, 1, False)
    )


@pytest.fixture(scope="module")
def hierarchy(frame):
    def make_page(endpoint, body, run_id=2, webinar="w", session="s"):
        return (
            endpoint,
            body,
            {"run_id": run_id, "request_key": webinar, "session_key": session},
        )

    def make_registrants(*keys):
        return [
            {"registrantKey": key, "email": f"{key}@x", "attendanceTimeInSeconds": n}
            for n, key in enumerate(keys)
        ]

    sessions = {
        "_embedded": {
            "sessionInfoResources": [
                {"sessionKey": "s", "startTime": "2024-06-01T14:00:00+02:00"}
            ]
        }
    }
    webinars = [
        {"webinarKey": "w", "subject": "draft"},
        {"webinarKey": "w", "subject": "final"},
    ]
    return landed(
        frame,
        "webinar_pages",
        make_page(
            "webinars",
            {"_embedded": {"webinars": [*webinars, {"webinarKey": "idle"}, {}]}},
        ),
        make_page("sessions", sessions),
        make_page("registrants", make_registrants("came", "came", "absent", None)),
        make_page("attendees", make_registrants("came", "guest", "came", None)),
        make_page("attendees", make_registrants("absent"), session="unlisted"),
        make_page("attendees", make_registrants("misfiled"), webinar="idle"),
        make_page("webinars", {"_embedded": {"webinars": webinars[:1]}}, run_id=1),
        make_page("sessions", sessions, run_id=1),
        make_page("attendees", make_registrants("earlier"), run_id=1),
    )


def test_attendance_uses_latest_record_from_latest_run(hierarchy):
    assert collect_rows(build_attendance_table(hierarchy)) == row_multiset(
        ("w", "s", "came", "final", at_minute(0), "came@x", 2),
        ("w", "s", "guest", "final", at_minute(0), "guest@x", 1),
    )


def test_funnel_distinguishes_no_shows_from_walk_ins(hierarchy):
    assert collect_rows(compute_funnel(hierarchy)) == row_multiset(
        ("w", 2, 1, 1, 1, 0.5), ("idle", 0, 0, 0, 0, None)
    )


@pytest.fixture(scope="module")
def visits(frame):
    def make_attendee(key, *intervals):
        entries = [
            {
                "joinTime": f"{at_minute(start)}Z",
                "leaveTime": end and f"{at_minute(end)}Z",
            }
            for start, end in intervals
        ]
        return {"sessionKey": "s", "registrantKey": key, "attendance": entries}

    valid = [
        make_attendee("a", (30, 40), (0, 10), (2, 4), (10, 15)),
        make_attendee("b", (15, 20), (35, 36), (38, 50)),
    ]
    invalid = [
        make_attendee("c", (9, 3), (5, 5), (5, None)),
        make_attendee(None, (0, 50)),
    ]
    return landed(
        frame, "webinar_pages", ("attendees", valid + invalid), ("attendees", valid)
    )


@pytest.mark.usefixtures("any_key_size")
def test_overlapping_and_adjacent_intervals_are_merged(visits):
    assert collect_rows(compute_attendance_time(visits)) == row_multiset(
        ("s", "a", 2, 25 * 60, at_minute(0), at_minute(40)),
        ("s", "b", 3, 18 * 60, at_minute(15), at_minute(50)),
    )


@pytest.mark.usefixtures("any_key_size")
def test_peak_attendance_reports_earliest_strict_overlap(visits):
    assert collect_rows(compute_peak_attendance(visits)) == row_multiset(
        ("s", 2, 2, at_minute(35))
    )


def test_registration_union_aligns_schemas_and_keeps_duplicates(frame):
    registrant = {
        "registrantKey": "r",
        "firstName": "",
        "timeZone": "UTC",
        "comments": "not theirs",
    }
    host_registrant = {
        "id": "h",
        "last_name": "Li",
        "create_time": "2024-06-01T17:30:00+05:30",
        "comments": "hi",
    }
    pages = [
        ("registrants", [registrant, registrant], {"request_key": "w"}),
        ("host_registrants", {"registrants": [host_registrant]}),
    ]
    assert collect_rows(
        union_registrations(
            landed(frame, "webinar_pages", *pages, ("attendees", [registrant]))
        )
    ) == row_multiset(
        *[("registrants", 1, "w", "r", None, "", None, None, None, "UTC", None)] * 2,
        (
            "host_registrants",
            1,
            None,
            "h",
            None,
            None,
            "Li",
            None,
            at_minute(0),
            None,
            "hi",
        ),
    )


def test_allowed_fields_come_from_latest_record_in_source_order(frame):
    latest_record = {
        "topic": None,
        "agenda": "x",
        "id": 7,
        "Uuid": "other case",
        "duration": 60,
    }
    pages_df = landed(
        frame,
        "webinar_pages",
        (
            "host_webinars",
            {"webinars": [{"id": 7, "uuid": "u"}, latest_record, {"topic": "no id"}]},
            {"run_id": 2},
        ),
        ("host_webinars", {"webinars": [{"id": 7, "topic": "older"}]}),
    )
    assert collect_rows(
        select_allowed_fields(pages_df, ["uuid", "id", "duration", "topic"])
    ) == row_multiset(
        (7, 1, "topic", None), (7, 2, "id", "7"), (7, 3, "duration", "60")
    )


def test_option_shares_include_unselected_and_uncatalogued_options(frame):
    question_specs = [
        (1, "Question", [10, 11]),
        (2, "Question", [20]),
        (3, "Action", [30]),
    ]
    questions = [
        {
            "id": n,
            "base_type": base_type,
            "options": [{"id": option_id} for option_id in ids],
        }
        for n, base_type, ids in question_specs
    ]
    responses = [
        response("a", (1, 11)),
        response("a", (1, 10, 10, 12)),
        response("b", (1, 10)),
    ]
    responses += [response("c", (1,), (2,))]
    pages_df = landed(
        frame,
        "survey_pages",
        ("questions", {"data": questions}),
        ("responses", {"data": responses}),
    )
    assert collect_rows(
        compute_option_shares(pages_df).drop("survey_id")
    ) == row_multiset(
        (1, 10, True, 2, 2, 1),
        (1, 11, True, 0, 2, 0),
        (1, 12, False, 1, 2, 0.5),
        (2, 20, True, 0, 0, None),
    )


def test_type_profile_distinguishes_null_from_missing_and_numeric_strings_from_numbers(
    frame,
):
    early_ts = at("2024-01-01")
    late_ts = at("2024-02-01")
    first_body = {
        "data": [
            {"attributes": {"score": 1, "Score": None}},
            {"attributes": {"score": "1"}},
            {},
        ]
    }
    second_body = {"data": [{"attributes": {"score": 2.5}}]}
    pages_df = landed(
        frame,
        "api_pages",
        ("prospects", first_body),
        ("prospects", second_body, {"fetched_at": late_ts}),
    )
    assert collect_rows(
        profile_attribute_types(pages_df.union(pages_df), ["score"])
    ) == row_multiset(
        ("score", "number", 2, early_ts, late_ts, True),
        ("score", "string", 1, early_ts, early_ts, True),
        ("Score", "null", 1, early_ts, early_ts, False),
    )


def test_relationship_bridge_preserves_positions_when_items_are_skipped(frame):
    tasks = [
        {"id": 1},
        {"type": "", "id": 2},
        {"type": "task", "id": 3},
        {"type": "task"},
    ]
    latest_record = {
        "id": 5,
        "relationships": {
            "tasks": {"data": tasks},
            "owner": {"data": tasks[2]},
            "none": {"data": None},
        },
    }
    stale_record = {"id": 5, "relationships": {"gone": {"data": tasks[2]}}}
    assert collect_rows(
        build_relationship_bridge(
            landed(
                frame,
                "api_pages",
                ("prospects", {"data": [stale_record, latest_record]}),
            )
        )
    ) == row_multiset(
        (5, "tasks", 3, "task", 3),
        (5, "tasks", 4, "task", None),
        (5, "owner", 1, "task", 3),
    )


def test_field_catalog_uses_latest_successful_describe_and_keeps_duplicates(frame):
    fields = [{"name": "At", "type": "datetime"}, {"name": "AT", "type": "Date"}, {}]
    pages_df = landed(
        frame,
        "api_pages",
        ("crm_describe", {"fields": fields}, {"request_key": "Deal", "run_id": 2}),
        ("crm_describe", {"fields": fields[:1]}, {"request_key": "Deal", "run_id": 1}),
        (
            "crm_describe",
            {"fields": []},
            {"request_key": "Deal", "run_id": 3, "http_status": 500},
        ),
        ("crm_describe", {"fields": fields}),
    )
    assert collect_rows(build_field_catalog(pages_df)) == row_multiset(
        ("Deal", 1, "At", "datetime", "at", True),
        ("Deal", 2, "AT", "Date", "at", False),
        ("Deal", 3, None, None, None, False),
    )
