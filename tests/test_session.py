from types import SimpleNamespace

import pytest

from ferrybook.service import (
    NO_RESPONSE,
    Request,
    Response,
    send_request,
    with_access_token,
    with_retries,
)
from ferrybook.session import run_concurrently, get_shared_dir

PING = Request("GET", "ping")


def test_scratch_warehouse_is_created_in_shared_dir(spark, warehouse):
    assert warehouse.folder.startswith(get_shared_dir(spark))


def test_cluster_requires_configured_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_transport_exception_is_converted_to_response():
    response = send_request(lambda request: {}["missing"], PING)
    assert (response.status, response.ok, response.describe()) == (
        NO_RESPONSE,
        False,
        "KeyError: 'missing'",
    )


@pytest.mark.parametrize(
    ("statuses", "final", "unused"),
    [([429, 503, 200, 200], 200, 1), ([404, 200], 404, 1), ([502] * 4, 502, 1)],
)
def test_only_transient_failures_are_retried(statuses, final, unused):
    remaining_statuses = list(statuses)
    transport = with_retries(
        lambda request: Response(remaining_statuses.pop(0)), attempts=3, first_pause=0
    )
    assert (transport(PING).status, len(remaining_statuses)) == (final, unused)


def test_expired_token_is_refreshed_once_and_then_reused():
    # The tokens are synthetic test data.
    tokens, sent_tokens = iter(["stale", "fresh"]), []

    def fake_service(request):
        sent_tokens.append(request.access_token)
        return Response(200 if request.access_token == "fresh" else 401)

    transport = with_access_token(fake_service, lambda: next(tokens))
    assert [transport(PING).status, transport(PING).status] == [200, 200]
    assert sent_tokens == ["stale", "fresh", "fresh"]
