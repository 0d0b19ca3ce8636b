"""Tests for jobs that load landed API pages, covering edge cases missing from the standard tables."""

import json
import re

import pytest

from ferrybook import Table
from ferrybook.functions.text import STRICT_300
from ferrybook.operators.filters import FieldFilter
from ferrybook.plans.crm.described import export_described
from ferrybook.plans.crm.export import export_object
from ferrybook.plans.extraction.audit import audit_loads
from ferrybook.plans.marketing.lists import compute_membership_changes
from ferrybook.plans.prospects.sync import sync_resource_table
from ferrybook.plans.surveys.answers import find_key_collisions, sync_answers
from ferrybook.plans.surveys.catalog import sync_catalog
from ferrybook.plans.surveys.tallies import compute_crosstab
from ferrybook.plans.webinars.refresh import refresh_hosts
from ferrybook.plans.webinars.sync import (
    ENTITIES,
    quarantine_invalid_records,
    sync_webinar_tables,
)
from ferrybook.session import temporarily
from ferrybook.sources.endpoints import HOST_WEBINARS
from ferrybook.sources.pages import deduplicate_pages
from tests.support import (
    row_multiset,
    get_executed_plan,
    landed,
    response,
    collect_rows,
    stopped_at,
    collect_values,
)

NOON = "2024-06-01T12:00:00Z"


def test_declared_relationships_override_attributes_and_attributes_override_resource_id(
    frame, warehouse
):
    def make_link(resource_type, resource_id):
        return {"type": resource_type, "id": resource_id}

    resources = [
        {
            "id": 1,
            "attributes": {"TAGS": ["a:", "b,c"], "score": 0, "task": 8, "user": 8},
            "relationships": {
                "owner": {"data": make_link("user", 7)},
                "creator": {"data": make_link("user", 9)},
                "tasks": {"data": [make_link("task", 3), make_link("task", 4)]},
                "other case": {"data": make_link("User", 5)},
                "no link": {"data": make_link("tags", 6)},
            },
        },
        {
            "id": 2,
            "attributes": {"id": 20, "tags": [], "score": "high", "task": 8},
            "relationships": {
                "a": {"data": []},
                "b": {"data": [{"id": 1}, make_link("task", 2)]},
                "c": None,
                "d": "odd",
            },
        },
        {"id": 3, "attributes": None, "relationships": []},
        "not a resource",
    ]
    link_types = ["user", "task"]
    target = warehouse.table("t").create(
        "id bigint, tags string, score double, user_id int, task_id int, run_id int"
    )
    pages_df = landed(
        frame,
        "api_pages",
        ("things", {"data": resources}),
        ("things", {"data": {"id": 4}}),
    )
    for _ in range(2):
        synced_df = sync_resource_table(
            pages_df,
            "things",
            target,
            "id",
            ["id", "tags", "score", *link_types],
            STRICT_300,
            link_types,
        )
    assert collect_rows(synced_df.drop("run_id")) == row_multiset(
        (1, "a,b,c", 0, 9, 3),
        (20, None, None, None, 8),
        (3, None, None, None, None),
        (None,) * 5,
    )


@pytest.fixture
def webinar_pages(frame):
    def make_listing(name, *records):
        return {"_embedded": {name: records}}

    webinar = {"webinarKey": "w", "times": [{"startTime": NOON}]}
    attendance = {"attendance": [{"joinTime": NOON}]}
    webinar_metadata = {"request_key": "w"}
    session_metadata = {"request_key": "w", "session_key": "s"}
    return landed(
        frame,
        "webinar_pages",
        (
            "webinars",
            make_listing(
                "webinars", webinar, webinar, {"webinarKey": "timeless", "times": {}}
            ),
        ),
        (
            "sessions",
            make_listing(
                "sessionInfoResources", {"sessionKey": "s", "webinarKey": "w"}
            ),
            webinar_metadata,
        ),
        (
            "registrants",
            [{"registrantKey": "r"}, {"registrantKey": ""}],
            webinar_metadata,
        ),
        (
            "attendees",
            [{"registrantKey": "r", **attendance}, {"z": 1, "attendance": None}],
            session_metadata,
        ),
        (
            "attendees",
            [{"registrantKey": "misfiled", **attendance}],
            {**session_metadata, "request_key": "timeless"},
        ),
        ("attendees", {"errorCode": "NoSuchSession"}, session_metadata),
    )


def test_webinar_sync_recovers_from_interruption_between_tables(
    webinar_pages, warehouse
):
    with stopped_at(Table, "merge", lambda table, *_: table.name.endswith("session")):
        sync_webinar_tables(webinar_pages, "2024-06-01 12:00", "2024-06-02", warehouse)
    row_counts = sync_webinar_tables(
        webinar_pages, "2024-06-01 12:00", "2024-06-02", warehouse
    )
    assert row_counts == {"webinar": 2, "session": 1, "registrant": 2, "attendee": 1}
    assert row_counts == {
        name: warehouse.table(name).read().count() for name in ENTITIES
    }
    assert warehouse.table("webinar_rejects").read().count() == 3


@pytest.mark.parametrize(
    ("keys", "sessions"),
    [(None, ["t"]), ({"attendee": ["registrantkey", "sessionkey"]}, ["s", "t"])],
)
def test_upsert_keeps_earlier_sessions_only_if_merge_key_includes_session(
    frame, warehouse, keys, sessions
):
    pages = []
    for run_id, session in enumerate("st"):
        record = {"webinarKey": "w", "sessionKey": session, "registrantKey": "r"}
        record |= {"times": [{"startTime": NOON}], "attendance": [{}]}
        metadata = {"run_id": run_id, "request_key": "w", "session_key": session}
        listing = {
            "_embedded": {"webinars": [record], "sessionInfoResources": [record]}
        }
        pages += [
            ("webinars", listing, metadata),
            ("sessions", listing, metadata),
            ("attendees", [record], metadata),
        ]
    sync_webinar_tables(
        landed(frame, "webinar_pages", *pages),
        "2024-01-01",
        "2025-01-01",
        warehouse,
        keys=keys,
    )
    assert (
        sorted(collect_values(warehouse.table("attendee").read(), "sessionkey"))
        == sessions
    )


def test_every_record_is_loaded_or_quarantined_with_raw_text(webinar_pages, warehouse):
    rejects_df = quarantine_invalid_records(
        webinar_pages, warehouse.table("kept"), warehouse.table("rejects")
    )
    assert collect_rows(
        rejects_df, "page_id", "record_no", "reason", "raw_text"
    ) == row_multiset(
        (1, 3, "no_times", '{"webinarKey":"timeless","times":{}}'),
        (4, 2, "no_attendance", '{"z":1,"attendance":null}'),
        (6, 0, "not_a_list", '{"errorCode": "NoSuchSession"}'),
    )
    assert warehouse.table("kept").read().dropna(subset="raw_text").count() == 7


def test_refresh_overwrites_only_hosts_with_rows_and_preserves_data_on_failure(
    frame, warehouse
):
    def refresh(run_id, hosts=None, **ids_by_host):
        pages = [
            (
                "host_webinars",
                {"webinars": [{"id": n} for n in ids]},
                {"run_id": run_id, "request_key": host},
            )
            for host, ids in ids_by_host.items()
        ]
        refresh_hosts(
            landed(frame, "webinar_pages", *pages),
            HOST_WEBINARS,
            warehouse.table("t"),
            "id int",
            hosts,
        )

    refresh(1, a=[1, 2], b=[3], c=[4])
    refresh(2, hosts=["a", "b"], a=[2, 2], b=[], c=[5])
    with stopped_at(Table, "_publish"):
        refresh(3, a=[9])
    assert collect_rows(warehouse.table("t").read()) == row_multiset(
        ("a", 2, 2), ("a", 2, 2), ("b", 1, 3), ("c", 1, 4)
    )


def test_updated_response_replaces_all_previous_answers(frame, warehouse):
    def sync(*responses, **options):
        pages_df = landed(
            frame, "survey_pages", ("responses", {"data": responses}, {"survey_id": 12})
        )
        return sorted(
            collect_values(
                sync_answers(pages_df, warehouse.table("t"), **options), "id"
            )
        )

    assert sync(response("5", (3, 10, 11), (4,)), response("6", (3,))) == [
        "512310",
        "512311",
        "51240",
        "61230",
    ]
    assert sync(response("5", (3, 11)), response("6")) == ["512311"]
    assert sync(response("7", (3,)), surveys=[13]) == ["512311"]
    id_filter = FieldFilter("response_id", "=", "8")
    assert sync(
        response("7", (3,)), response("8", (3,)), response_filter=id_filter
    ) == ["512311", "81230"]


def test_detects_answer_id_collisions_across_surveys(frame):
    id_pairs = [("1", 23), ("12", 3), ("1", 23)]
    pages = [
        ("responses", {"data": [response(response_id, (4,))]}, {"survey_id": survey_id})
        for response_id, survey_id in id_pairs
    ]
    assert collect_rows(
        find_key_collisions(landed(frame, "survey_pages", *pages))
    ) == row_multiset(("12340", 2, "1-23-4-0", "12-3-4-0"))


def test_crosstab_counts_response_once_despite_duplicate_answers(frame):
    response_with_duplicates = response("1", (2, 20, 20), (1, 10), (2, 21, None))
    responses = [
        response_with_duplicates,
        response("2", (1, 10), (2, 20)),
        response("3", (1, 10)),
    ]
    assert collect_rows(
        compute_crosstab(
            landed(frame, "survey_pages", ("responses", {"data": responses}))
        )
    ) == row_multiset((1, 1, 10, 2, 20, 2, 1.0), (1, 1, 10, 2, 21, 1, 0.5))


def test_catalog_sync_deletes_removed_questions(frame, warehouse):
    question = {"id": 1, "base_type": "Question", "options": [{"id": 2}]}
    initial_pages = [
        ("questions", {"data": [question]}, {"survey_id": survey_id})
        for survey_id in (1, 2)
    ]
    sync_catalog(landed(frame, "survey_pages", *initial_pages), warehouse)
    tables = sync_catalog(
        landed(frame, "survey_pages", ("questions", {"data": []})), warehouse
    )
    remaining_ids = {
        name: collect_values(df, "survey_id") for name, df in tables.items()
    }
    assert remaining_ids == {"survey": [], "question": [2], "option": [2]}


def test_empty_snapshot_ends_membership_but_failed_extract_does_not(frame):
    # The malformed body is synthetic test data.
    bodies = [
        {"contacts": [{"vid": 7}, {"vid": 7}, {}]},
        "cut off",
        {"contacts": []},
        {"contacts": [{"vid": 7}]},
    ]
    pages = [
        ("list_contacts", body, {"run_id": run_id, "request_key": "l"})
        for run_id, body in enumerate(bodies, 1)
    ]
    changes_df = compute_membership_changes(landed(frame, "api_pages", *pages))
    assert collect_rows(changes_df, "run_id", "change") == row_multiset(
        (1, "joined"), (3, "left"), (4, "joined")
    )


def test_export_converts_whole_columns_or_reports_them_as_unconverted(frame, tmp_path):
    records = [
        {"At": "1970-01-01T01:00:01.5+0100", "Day": "1970-01-02", "Old": "1970-01-02"},
        {"At": "", "Old": "soon"},
    ]
    fields = [
        {"name": "At", "type": "datetime"},
        {"name": "Day", "type": "string"},
        {"name": "Old", "type": "date"},
    ]
    pages_df = landed(
        frame,
        "api_pages",
        ("crm_query", {"records": records}, {"request_key": "Deal"}),
        (
            "crm_describe",
            {"fields": [{"name": "Day", "type": "date"}]},
            {"request_key": "Other"},
        ),
        ("crm_describe", {"fields": fields}, {"request_key": "Deal"}),
    )
    schema = "At string, Day string, Old string"
    fetched_at = "1970-01-01 00:00:09"
    export = export_object(
        pages_df, "Deal", schema, f"{tmp_path}/out", "NDJSON", True, fetched_at
    )
    files = tmp_path.glob("out/part-*")
    exported_rows = [
        json.loads(line).values()
        for path in files
        for line in path.read_text().splitlines()
    ]
    assert row_multiset(*exported_rows) == row_multiset(
        (1.5, "1970-01-02", "1970-01-02", 9), (None, None, "soon", 9)
    )
    assert export.unconverted == ["old"]


def test_export_contains_only_records_of_requested_object(spark, frame, tmp_path):
    query_pages = [
        ("crm_query", {"records": [{"Id": name}]}, {"request_key": name})
        for name in ("Deal", "Lead")
    ]
    export = export_object(
        landed(frame, "api_pages", *query_pages), "Deal", "Id string", f"{tmp_path}/out"
    )
    assert collect_rows(export.read(spark)) == row_multiset(("Deal",))


def test_export_schema_matches_described_fields(frame, tmp_path):
    field_types = {
        "Id": "id",
        "ID": "int",
        "": "int",
        "A.b": "currency",
        "N": "int",
        "Won": "boolean",
        "Day": "date",
    }
    fields = [
        {"name": name, "type": field_type} for name, field_type in field_types.items()
    ]
    deals = [
        {"Id": "", "ID": 5, "A.b": 1.5, "N": 2, "Won": True, "Day": "a\nb", "X": 1},
        {"id": "no", "N": "many"},
    ]
    pages_df = landed(
        frame,
        "api_pages",
        *[
            ("crm_describe", {"fields": fields}, {"request_key": name})
            for name in ("Deal", "Idle")
        ],
        ("crm_describe", {"fields": fields[:1]}, {"request_key": "../up"}),
        ("crm_query", {"records": deals}, {"request_key": "Deal"}),
        *[
            ("crm_query", {"records": [{"Id": name}]}, {"request_key": name})
            for name in ("../up", "deal")
        ],
    )
    result = export_described(pages_df.union(pages_df), f"{tmp_path}/out")
    assert list(result.exports) == ["../up", "Deal"] and result.undescribed == {
        "deal": 1
    }
    assert sorted(
        line
        for path in tmp_path.glob("out/*/part-*")
        for line in path.read_text().splitlines()
    ) == [
        '{"id":"","a.b":1.5,"n":2,"won":true,"day":"a\\nb"}',
        '{"id":"../up"}',
        '{"id":null,"a.b":null,"n":null,"won":null,"day":null}',
    ]
    assert not export_described(pages_df, f"{tmp_path}/none", objects=["Idle"]).exports


def test_audit_counts_zero_records_for_unknown_endpoints(frame):
    pages_df = landed(
        frame,
        "api_pages",
        ("novel", [1, 2]),
        ("novel", None),
        ("novel", [], {"http_status": 500}),
    )
    assert [
        row[3:]
        for row in audit_loads({"api_pages": pages_df.union(pages_df)}).collect()
    ] == [(1, 3, 3, 1, 1, 0)]


def test_deduplication_shuffles_only_duplicate_page_bodies(spark):
    session = spark.newSession()
    pages_df = session.range(400).selectExpr(
        "least(id, 395) AS page_id", "'e' AS endpoint", "string(id < 395) AS body"
    )
    session.conf.set("spark.ferrybook.broadcastBytes", "1000")
    deduplicated_df = deduplicate_pages(pages_df)
    assert sorted(collect_values(deduplicated_df, "page_id")) == list(range(396))
    assert re.search("BroadcastHashJoin .*LeftAnti", get_executed_plan(deduplicated_df))


@pytest.mark.parametrize("limit", ["0", "1000000"], ids=["many pages", "few pages"])
def test_pages_with_null_id_are_deduplicated_only_if_identical(spark, frame, limit):
    ids_and_bodies = zip([1, 1, None, None, None], "aabcc")
    pages_df = landed(
        frame,
        "api_pages",
        *[("e", body, {"page_id": page_id}) for page_id, body in ids_and_bodies],
    )
    with temporarily(spark, {"spark.ferrybook.broadcastBytes": limit}):
        assert collect_rows(deduplicate_pages(pages_df), "body") == row_multiset(*"abc")
