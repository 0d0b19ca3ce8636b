import json

import pytest

from ferrybook import OutcomeLog, Response
from ferrybook.plans import dry_run
from ferrybook.plans.crm.changes import build_changed_payloads
from ferrybook.plans.crm.publish import CrmObject, publish_bulk
from ferrybook.plans.marketing.publish import delete_contacts, upsert_contacts
from ferrybook.plans.scoring.rules import LEAD_RESULT_SCHEMA, lead_points
from ferrybook.plans.scoring.service import score_and_publish
from ferrybook.sinks.outcomes import Attempt, idempotency_key
from ferrybook.sources.stored_sql import StoredQuery
from tests.support import (
    RecordingTransport,
    row_multiset,
    get_executed_plan,
    collect_rows,
    collect_values,
)

NOTE = CrmObject(
    "Note", "Code", protected=["memo"], lookups={"account__r": "number__c"}
)


@pytest.fixture
def log(warehouse):
    return OutcomeLog(warehouse.table("outcomes"))


@pytest.fixture
def notes(tmp_path):
    values_sql = "(1, 'a', NULL), (2, 'b', 'short'), (3, 'c/d', 'short'), (4, 'e', repeat('x', :length))"
    (tmp_path / "notes.sql").write_text(
        f"SELECT * FROM VALUES {values_sql} AS notes(id, code, memo)"
    )
    return StoredQuery(tmp_path / "notes.sql", {"length": 1001})


def test_failed_bulk_batch_is_retried_per_record_with_id_in_url(notes, log, tmp_path):
    transport = RecordingTransport(dry_run.crm, tmp_path)
    outcomes_df = publish_bulk(notes, NOTE, ["id"], transport, log, batch_size=2)
    assert collect_rows(
        outcomes_df, "id", "batch_no", "route", "status"
    ) == row_multiset(
        (1, 1, "batch", "ok"),
        (2, 1, "batch", "ok"),
        (3, 2, "single", "ok"),
        (4, 2, "single", "failed"),
    )
    sent_requests = [
        (request.path, json.loads(request.body)) for request in transport.requests()
    ]
    assert (
        "sobjects/Note/Code",
        [{"code": "a"}, {"code": "b", "memo": "short"}],
    ) in sent_requests
    assert ("sobjects/Note/Code/c%2Fd", {"memo": "short"}) in sent_requests and len(
        sent_requests
    ) == 4

    corrected_query = StoredQuery(notes.location, {"length": 1})
    retry_transport = RecordingTransport(dry_run.crm, tmp_path / "again")
    resumed_df = publish_bulk(
        corrected_query, NOTE, ["id"], retry_transport, log, batch_size=2
    )
    assert collect_rows(resumed_df, "batch_no", "status") == row_multiset(
        *[(1, "ok"), (2, "ok")] * 2
    )
    assert [json.loads(request.body) for request in retry_transport.requests()] == [
        [{"code": "e", "memo": "x"}]
    ]


def test_accepted_bulk_batch_reports_per_record_errors(notes, log):
    response_body = json.dumps(
        [{"success": True}] * 3 + [{"success": False, "errors": ["locked"]}]
    )
    outcomes_df = publish_bulk(
        notes, NOTE, ["id"], lambda request: Response(200, response_body), log
    )
    assert collect_values(outcomes_df.orderBy("id"), "error") == [
        None,
        None,
        None,
        "['locked']",
    ]


@pytest.mark.parametrize("answer", ['{"success": false}', '[{"success": false}]', "[]"])
def test_failed_or_incomplete_batch_response_is_not_recorded_as_success(
    frame, log, answer
):
    def send(request):
        return Response(
            200,
            (
                answer
                if request.method == "POST"
                else json.dumps({"success": request.path[-1] == "a"})
            ),
        )

    notes_df = frame("id int, code string, memo string", (1, "a", ""), (2, "b", ""))
    outcomes_df = publish_bulk(notes_df, NOTE, ["id"], send, log)
    assert collect_rows(outcomes_df, "id", "route", "status") == row_multiset(
        (1, "single", "ok"), (2, "single", "failed")
    )


def test_score_and_publish_is_idempotent(frame, log, tmp_path):
    counts_df = frame(
        "contact_id bigint, a int, b int, c int", *[(n, n, 1, 0) for n in range(4)]
    )
    external_ids_df = frame(
        "contact_id bigint, external_id__c string", (0, "x"), (1, "y"), (2, "y")
    )
    transport = RecordingTransport(dry_run.crm_unique_contacts, tmp_path)
    log = OutcomeLog(log.table, resend_failures=False)
    target = CrmObject("Contact", "external_id__c")
    for _ in range(2):
        outcomes_df = score_and_publish(
            counts_df,
            lead_points,
            LEAD_RESULT_SCHEMA,
            external_ids_df,
            target,
            ["contact_id"],
            transport,
            log,
        )
    errors = collect_values(outcomes_df.orderBy("contact_id"), "error")
    assert errors == [None, "['DUPLICATE_ID']", "['DUPLICATE_ID']", "['MISSING_ID']"]
    assert [
        [record["score"] for record in json.loads(request.body)]
        for request in transport.requests()
    ] == [[3, 4, 5, 6]]


def test_contact_upsert_uses_each_fallback_route(frame, log, tmp_path):
    batches = [
        [("a@x.example", "A", "batch", "ok"), ("b@x.example", None, "batch", "ok")],
        [("c@x.example", "C", "retry", "ok"), (None, "L" * 81, "rejected", "failed")],
        [
            ("d@x.example", "D", "single", "ok"),
            ("e@x.example", "L" * 81, "single", "failed"),
        ],
        [
            ("f f@x.example", "F", "rejected", "failed"),
            ("g@@x.example", "G", "rejected", "failed"),
        ],
    ]
    contacts = [(n, *contact) for n, contact in enumerate(sum(batches, []))]
    contacts_df = frame(
        "id int, email string, full_name string", *[contact[:3] for contact in contacts]
    )
    transport = RecordingTransport(dry_run.marketing_service, tmp_path)
    outcomes_df = upsert_contacts(contacts_df, ["id"], transport, log, batch_size=2)
    assert collect_rows(outcomes_df, "id", "route", "status") == row_multiset(
        *[(contact[0], *contact[3:]) for contact in contacts]
    )
    assert len(transport.requests()) == 1 + 2 + 3 + 1


def test_contact_idempotency_keys_are_computed_after_shuffle(frame, log, monkeypatch):
    plans, original_record = [], Attempt.record

    def capture_plan_and_record(attempt, df):
        plans.append(get_executed_plan(df))
        original_record(attempt, df)

    monkeypatch.setattr(Attempt, "record", capture_plan_and_record)
    # The contacts are synthetic test data.
    contacts_df = frame(
        "id int, email string, full_name string",
        (1, "a@x.example", "A"),
        (1, "", ""),
        (None, None, None),
    )
    outcomes_df = upsert_contacts(
        contacts_df, ["id"], dry_run.marketing_service, log, consecutive=False
    )
    [plan] = plans
    assert "idempotency_key" not in plan[plan.index("Exchange") :]
    assert (
        collect_values(
            outcomes_df,
            outcomes_df.idempotency_key == idempotency_key("run_id", "id", "body"),
        )
        == [True] * 3
    )


def test_deletion_is_retried_unless_deleted_flag_is_true(frame, log, tmp_path):
    members_df = frame(
        "vid int, lists int, has_email boolean",
        (1, 1, True),
        (2, 2, True),
        (3, 1, False),
    )
    transport = RecordingTransport(dry_run.marketing_deletions, tmp_path)
    for _ in range(2):
        outcomes_df = delete_contacts(members_df, transport, log)
        assert collect_rows(outcomes_df, "vid", "status") == row_multiset(
            (1, "deleted"), (2, "refused"), (3, "error")
        )
    assert sorted(request.path[-1] for request in transport.requests()) == [
        "1",
        "2",
        "2",
        "3",
        "3",
    ]


def test_sparse_payloads_contain_only_changed_fields(frame):
    schema = "id int, name string, memo string, account__r string, updated_at int"
    published_df = frame(schema, *[(n, "old", "old", "A1", 5) for n in (1, 2, 3)])
    latest_df = frame(
        schema,
        (1, None, None, None, 5),
        (2, "stale", "x", "A2", 4),
        (3, "old", None, "A1", 6),
        (4, None, "", "A4", None),
    )
    payloads_df = build_changed_payloads(
        latest_df, published_df, "id", ["name", "memo", "account__r"], NOTE
    )
    assert {
        row.id: (row.is_new, json.loads(row.body)) for row in payloads_df.collect()
    } == {
        1: (False, {"name": None, "account__c": None}),
        4: (True, {"memo": "", "account__r": {"number__c": "A4"}}),
    }
