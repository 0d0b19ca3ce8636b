import json
from collections import Counter

import pyarrow.parquet as parquet
import pytest

from ferrybook import Request, Response
from ferrybook.service import FatalTransportError, send_request
from ferrybook.sources import paging
from ferrybook.sources import replay as replay_module
from ferrybook.sources.fetching import (
    fetch_each,
    fetch_numbered_pages,
    fetch_cursor_pages,
)
from ferrybook.sources.replay import build_replay_transport
from tests.support import RecordingTransport, row_multiset, collect_rows

# Maps each cursor to the next one, per scan. The "loop" scan cycles back to its second page.
CURSOR_CHAINS = {
    "long": {"0": "a", "a": "b", "b": "c", "c": "d", "d": None},
    "loop": {"0": "a", "a": "b", "b": "a"},
    "one": {"0": ""},
}


def make_paginated_service(down=()):
    def handle_request(request):
        scan = request.params["scan"]
        cursor = request.params["queryLocator"]
        body = json.dumps({"queryLocator": CURSOR_CHAINS[scan][cursor]})
        # Simulate a failed page by truncating the response body.
        return Response(200, body[:-1] if (scan, cursor) in down else body)

    return handle_request


@pytest.mark.parametrize("pages_per_pass", [100, 2])
def test_restart_resumes_each_cursor_chain_without_duplicate_pages(
    frame, warehouse, tmp_path, pages_per_pass
):
    scans_df = frame(
        "endpoint string, scan string",
        *[("query", scan) for scan in (*CURSOR_CHAINS, "one", None)],
    )

    def fetch_pages(transport):
        landed_df = fetch_cursor_pages(
            scans_df,
            paging.JSON_LOCATOR_PAGINATION,
            transport,
            warehouse.table("t"),
            pages_per_pass=pages_per_pass,
        )
        return collect_rows(
            landed_df.where("answered"), "scan", "page_no", "page_token"
        )

    all_pages = [
        (scan, page_no, token)
        for scan, chain in CURSOR_CHAINS.items()
        for page_no, token in enumerate(chain, 1)
    ]
    assert fetch_pages(make_paginated_service(down=[("long", "c")])) == row_multiset(
        *all_pages
    ) - row_multiset(("long", 4, "c"), ("long", 5, "d"))
    recovered_transport = RecordingTransport(make_paginated_service(), tmp_path)
    assert fetch_pages(recovered_transport) == row_multiset(*all_pages)
    assert [
        request.params["queryLocator"] for request in recovered_transport.requests()
    ] == ["c", "d"]


def test_numbered_pagination_uses_first_page_count_and_retries_only_failed_pages(
    frame, warehouse, tmp_path
):
    page_counts = {"many": 1003, "single": 1, "none": 0, "uncounted": None}
    scans_df = frame(
        "endpoint string, scan string", *[("list", scan) for scan in page_counts]
    )

    def make_transport(failing_page):
        def handle_request(request):
            body = {
                "page_count": (
                    page_counts[request.params["scan"]]
                    if request.params["page_number"] == 1
                    else 9999
                )
            }
            return Response(
                503 if request.params["page_number"] == failing_page else 200,
                json.dumps(body),
            )

        return RecordingTransport(handle_request, tmp_path)

    fetch_numbered_pages(scans_df, make_transport(failing_page=7), warehouse.table("t"))
    landed_df = fetch_numbered_pages(
        scans_df, make_transport(failing_page=None), warehouse.table("t")
    )
    expected_pages = row_multiset(
        *[
            (scan, page_no)
            for scan, count in page_counts.items()
            for page_no in range(1, (count or 1) + 1)
        ]
    )
    requested_pages = Counter(
        (request.params["scan"], request.params["page_number"])
        for request in make_transport(None).requests()
    )
    assert (
        collect_rows(landed_df.where("answered"), "scan", "page_number")
        == expected_pages
    )
    assert requested_pages == expected_pages + row_multiset(("many", 7))


def test_transport_exception_does_not_abort_other_requests(frame, warehouse):
    requests_df = frame("endpoint string, n int", ("e", 0), ("e", 1))
    landed_df = fetch_each(
        requests_df,
        lambda request: Response(200, str(1 // request.params["n"])),
        warehouse.table("t"),
    )
    assert collect_rows(landed_df, "n", "answered") == row_multiset(
        (0, False), (1, True)
    )


@pytest.mark.parametrize(
    ("style", "page_no", "body", "token"),
    [
        (
            paging.OFFSET_PAGINATION,
            1,
            {
                "data": [1],
                "links": {"next": "https://x.example/?a=1&page%5Boffset%5D=20"},
            },
            "20",
        ),
        (
            paging.OFFSET_PAGINATION,
            1,
            {"data": [], "links": {"next": "https://x.example/?page[offset]=20"}},
            None,
        ),
        (paging.OFFSET_PAGINATION, 1, {"data": [1], "links": None}, None),
        (paging.CURSOR_PAGINATION, 1, {"contacts": [], "vid-offset": 5}, None),
        (paging.CURSOR_PAGINATION, 2, {"contacts": [], "vid-offset": 5}, "5"),
        (paging.CURSOR_PAGINATION, 2, {"contacts": [1], "vid-offset": 0}, None),
        (
            paging.JSON_LOCATOR_PAGINATION,
            1,
            {"done": True, "queryLocator": "next"},
            None,
        ),
        (paging.JSON_LOCATOR_PAGINATION, 1, ["no envelope"], None),
        (
            paging.XML_LOCATOR_PAGINATION,
            1,
            "<r><done>false</done><queryLocator>a&amp;b</queryLocator></r>",
            "a&b",
        ),
    ],
)
def test_pagination_style_returns_next_token_or_none_on_last_page(
    style, page_no, body, token
):
    assert (
        style.token_after(body if isinstance(body, str) else json.dumps(body), page_no)
        == token
    )


def test_replay_reads_each_row_group_about_once_despite_skewed_scan(
    spark, warehouse, monkeypatch, tmp_path
):
    class ReadCountingBucket(replay_module._Bucket):
        def _read_group(self, file, group):
            with open(tmp_path / "reads", "a") as read_log:
                print(file=read_log)
            return file.read_row_group(group)

    monkeypatch.setattr(replay_module, "_Bucket", ReadCountingBucket)
    # Mimic a large store at small scale: more buckets than lanes, and many row groups per bucket.
    monkeypatch.setattr(replay_module, "_LANES_PER_CORE", 1)
    monkeypatch.setattr(replay_module, "BUCKET_BYTES", 200_000)
    monkeypatch.setattr(replay_module, "_GROUP_BYTES", 20_000)
    pages_df = spark.range(30_000).selectExpr(
        "IF(id < 10000, 0, id DIV 4) AS scan", "IF(id < 10000, id, id % 4) AS n"
    )
    body_fields = "string(n + 1) AS queryLocator, n = IF(scan = 0, 9999, 3) AS done, repeat(uuid(), 10) AS data"
    body_expr = f"to_json(struct({body_fields})) AS body"
    responses_df = pages_df.selectExpr(
        "'e' AS endpoint", "scan", "n AS queryLocator", "200 AS http_status", body_expr
    )
    transport = build_replay_transport(
        responses_df, ["scan", "queryLocator"], f"{tmp_path}/replay"
    )
    scans_df = responses_df.select("endpoint", "scan")
    landing_table = warehouse.table("t")
    assert (
        fetch_cursor_pages(
            scans_df, paging.JSON_LOCATOR_PAGINATION, transport, landing_table
        )
        .where("answered")
        .count()
        == 30_000
    )

    row_group_count = sum(
        parquet.ParquetFile(path).num_row_groups
        for path in tmp_path.glob("replay/*/*.parquet")
    )
    assert (
        200 < row_group_count
        and len((tmp_path / "reads").read_text()) <= 1.1 * row_group_count
    )


def test_replay_looks_up_each_response_in_its_partition(spark, warehouse, monkeypatch):
    monkeypatch.setattr(replay_module, "BUCKET_BYTES", 2**20)
    responses_df = spark.range(1, 6000, 2).selectExpr(
        "'e' AS endpoint",
        "id",
        "200 AS http_status",
        "concat(id, repeat(uuid(), 150)) AS body",
    )
    transport = build_replay_transport(responses_df, ["id"], warehouse.path("replay"))
    for record_id in [*range(0, 6100, 61), 999, 9999]:
        response = transport(Request("GET", "e", params={"id": record_id}))
        assert (
            response.body.startswith(str(record_id))
            if record_id % 2 and record_id < 6000
            else response.status == 404
        )
    empty_transport = build_replay_transport(
        responses_df.limit(0), ["id"], warehouse.path("none")
    )
    assert empty_transport(Request("GET", "e", params={"id": 1})).status == 404


def test_replay_handles_mixed_length_keys_and_fails_job_on_corrupt_files(
    frame, warehouse, tmp_path
):
    keys = ["a", "é" * 5_000, "", None, "-", "z"]
    responses_df = frame(
        "endpoint string, key string, http_status int, body string",
        *[("e", k, 200, "1") for k in keys],
    )
    transport = build_replay_transport(responses_df, ["key"], f"{tmp_path}/replay")
    requests_df = frame(
        "endpoint string, key string", *[("e", key) for key in (*keys, "unknown")]
    )
    assert collect_rows(
        fetch_each(requests_df, transport, warehouse.table("t")).where("answered"),
        "key",
    ) == row_multiset(*zip(keys))

    for path in tmp_path.glob("replay/*/part-*"):
        path.write_text("corrupted for the test")
    with pytest.raises(FatalTransportError):
        send_request(transport, Request("GET", "e", params={"key": "a"}))
    with pytest.raises(Exception, match="cannot be replayed"):
        fetch_each(requests_df, transport, warehouse.table("other"))
