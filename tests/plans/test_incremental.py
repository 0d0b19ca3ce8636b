import json

import pytest

from ferrybook import Response, Table
from ferrybook.plans.extraction.incremental import (
    fetch_and_sync_billing,
    fetch_and_sync_resource,
    get_finished_runs,
)
from tests.support import RecordingTransport, row_multiset, collect_rows, stopped_at

# Record IDs per page, keyed by run ID. Requests for the second page of run 3 always fail.
RUNS = {1: [[1, None], [2]], 2: [[]], 3: [[1], None], 4: [[2, 2, None]]}


def prospect_service(request):
    pages = RUNS[request.params["run_id"]]
    offset = int(request.params["page[offset]"])
    if pages[offset] is None:
        return Response(503)
    links = (
        {"next": f"/things?page[offset]={offset + 1}"}
        if offset + 1 < len(pages)
        else {}
    )
    return Response(
        200,
        json.dumps({"data": [{"id": key} for key in pages[offset]], "links": links}),
    )


@pytest.fixture
def sync(frame, warehouse):
    warehouse.table("t").lay_out(frame("id int, run_id int, call_no int"), "id")

    def run_sync(run_ids, transport=prospect_service):
        runs_df = frame("run_id bigint", *[(run_id,) for run_id in run_ids])
        return collect_rows(
            fetch_and_sync_resource(
                "things", runs_df, transport, warehouse.table("t"), "id", ["id"]
            )
        )

    return run_sync


def test_sync_fetches_only_new_runs_and_loads_only_complete_runs(
    sync, warehouse, tmp_path
):
    assert sync([1, 2]) == row_multiset((1, 1, 1), (None, 1, 1), (2, 1, 1))
    transport = RecordingTransport(prospect_service, tmp_path)
    for _ in range(2):
        assert sync(RUNS, transport) == row_multiset(
            (1, 1, 1), (None, 1, 1), (2, 4, 2), (2, 4, 2), (None, 4, 2)
        )
    assert sorted(request.params["run_id"] for request in transport.requests()) == [
        3,
        3,
        4,
    ]
    assert collect_rows(get_finished_runs(warehouse.table("t"))) == row_multiset(
        (1, "loaded", None, 3, 1),
        (2, "empty", None, 0, 1),
        (3, "broken", "no_answer: HTTP 503", 1, 2),
        (4, "loaded", None, 3, 2),
    )


@pytest.mark.parametrize("step", ["put_partition", "_publish"])
def test_interrupted_sync_resumes_to_same_result_without_refetching(
    sync, tmp_path, step
):
    with stopped_at(Table, step):
        sync([1, 4])
    transport = RecordingTransport(prospect_service, tmp_path)
    assert sync([1, 4], transport) == row_multiset(
        (1, 1, 1), (None, 1, 1), (2, 4, 1), (2, 4, 1), (None, 4, 1)
    )
    assert not transport.requests()


def test_runs_with_soap_fault_or_incomplete_result_are_not_loaded(frame, warehouse):
    def make_query_response(done, locator, *ids):
        records = "".join(
            f'<records xmlns:o="urn:o"><o:Id>{key}</o:Id></records>' for key in ids
        )
        content = f"<done>{done}</done><queryLocator>{locator}</queryLocator>{records}"
        return (
            f'<queryResponse xmlns="urn:api"><result>{content}</result></queryResponse>'
        )

    response_bodies = {
        (1, "0"): make_query_response("false", "more", 1),
        (1, "more"): make_query_response("true", "", 2).replace(
            "queryResponse", "queryMoreResponse"
        ),
        (2, "0"): make_query_response("false", "more", 1),
        (2, "more"): "<e:Fault><faultstring>Session expired</faultstring></e:Fault>",
        (3, "0"): make_query_response("false", "", 2),
        (4, "0"): make_query_response("true", "", ""),
    }

    def service(request):
        assert request.params["queryString"] == "select Id from Thing"
        body = response_bodies[request.params["run_id"], request.params["queryLocator"]]
        return Response(
            200, f'<e:Envelope xmlns:e="urn:soap"><e:Body>{body}</e:Body></e:Envelope>'
        )

    target = warehouse.table("t").create("id int, run_id int")
    runs_df = frame("run_id bigint", (1,), (2,), (3,), (4,))
    assert collect_rows(
        fetch_and_sync_billing(
            "select Id from Thing", runs_df, service, target, "id", ["Id"]
        )
    ) == row_multiset((1, 1), (2, 1))
    assert collect_rows(
        get_finished_runs(target), "run_id", "status", "reason"
    ) == row_multiset(
        (1, "loaded", None),
        (2, "broken", "soap_fault: Session expired"),
        (3, "broken", "not_done"),
        (4, "empty", None),
    )
