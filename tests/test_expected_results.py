"""Compare each query with its expected SQL, where defined, on the standard tables."""

import inspect
import pkgutil
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from ferrybook import plans
from tests.support import assert_matches_sql, get_plans_by_description

PLAN_PACKAGES = [
    f"ferrybook.plans.{module_info.name}"
    for module_info in pkgutil.iter_modules(plans.__path__)
    if module_info.ispkg
]

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)

# Matches helpers, and queries that are tested elsewhere because their results cannot be expressed in SQL.
NO_EXPECTED_SQL_PATTERN = re.compile(
    "_|read_(books|pages|stacked|updates)$|.*_copy$|approx_|learn_|stream_push"
)

CONFIG_BY_SCALE_FACTOR = {
    "sf0.01": {},
    # Force the smallest dataset through the large-table code paths, with a non-UTC session time zone.
    "sf0.001": {
        "spark.ferrybook.hotKeyRows": "5",
        "spark.ferrybook.broadcastBytes": "0",
        "spark.ferrybook.rowsPerKeyRange": "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
}


def _generate_test_cases() -> Iterator:
    for package in [*PLAN_PACKAGES, "ferrybook.streaming"]:
        queries = import_module(f"{package}.queries")
        expected_sql = import_module(f"{package}.expected_sql")
        for name, query in inspect.getmembers(queries, inspect.isfunction):
            if (
                query.__module__ == queries.__name__
                and not NO_EXPECTED_SQL_PATTERN.match(name)
            ):
                yield pytest.param(query, getattr(expected_sql, name.upper()), id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def compare(query, sql, scale):
        session = spark.newSession()
        for name, value in CONFIG_BY_SCALE_FACTOR[scale].items():
            session.conf.set(name, value)
        job_description = f"{query.__name__} on {scale}"
        session.sparkContext.setJobDescription(job_description)
        assert_matches_sql(
            query(session, str(data_root / scale)), sql, data_root / scale
        )
        executed_plans = get_plans_by_description(session, job_description)
        assert executed_plans and not UNSCALABLE_OPERATOR_PATTERN.findall(
            "".join(executed_plans)
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.nodeid: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("scale", CONFIG_BY_SCALE_FACTOR)
@pytest.mark.parametrize(("query", "sql"), list(_generate_test_cases()))
def test_query_matches_expected_sql(request, comparisons, query, sql, scale):
    comparisons[request.node.nodeid].result()
