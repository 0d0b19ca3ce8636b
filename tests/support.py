"""Shared test helpers. All people, addresses and responses in the tests are synthetic."""

import json
import math
import os
import time
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ferrybook.service import Request, Response, Transport
from ferrybook.sources.dataset import SCHEMAS

DataFrameFactory = Callable[..., DataFrame]

at = datetime.fromisoformat


def make_frame(
    spark: SparkSession, schema: str, *rows: tuple | Mapping[str, Any]
) -> DataFrame:
    """Create a DataFrame from a DDL schema or standard table name. Columns missing from a mapping row are null."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def landed(
    make_df: DataFrameFactory,
    table: str,
    *pages: tuple[str, Any] | tuple[str, Any, Mapping[str, Any]],
) -> DataFrame:
    """Build landed API pages from ``(endpoint, body, column overrides)``. Non-null, non-string bodies are JSON-encoded."""
    rows = []
    for page_id, (endpoint, body, *overrides) in enumerate(pages, start=1):
        defaults = {
            "page_id": page_id,
            "run_id": 1,
            "http_status": 200,
            "fetched_at": at("2024-01-01"),
        }
        text = body if body is None or isinstance(body, str) else json.dumps(body)
        rows.append(
            {
                **defaults,
                "page_token": "0",
                "survey_id": 1,
                "endpoint": endpoint,
                "body": text,
                **dict(*overrides),
            }
        )
    return make_df(table, *rows)


def response(response_id: str, *answers: tuple) -> dict[str, Any]:
    """Build a survey response. Each answer is a question ID followed by the selected option IDs."""
    entries = [
        {
            "id": question_id,
            "options": {
                str(index): {"id": option_id}
                for index, option_id in enumerate(option_ids)
            },
        }
        for question_id, *option_ids in answers
    ]
    return {"id": response_id, "survey_data": dict(enumerate(entries))}


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame, or selected columns, as a multiset of tuples."""
    return row_multiset(*(df.select(*columns) if columns else df).collect())


def collect_values(df: DataFrame, column: Any) -> list:
    """Collect the values of one column or expression in row order."""
    return [row[0] for row in df.select(column).collect()]


def row_multiset(*rows: Iterable) -> Counter:
    return Counter(tuple(map(_normalize_nan, row)) for row in rows)


def run_duckdb_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result, ignoring row order."""
    actual = df.toArrow()
    expected = run_duckdb_sql(sql, folder)
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        row_multiset(*zip(*(column.to_pylist() for column in table.columns)))
        for table in (actual, expected)
    )
    surplus = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus: {surplus[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_balanced_slices(extracted_df: DataFrame, size: int, least_mean: int) -> None:
    """Assert that slice 0 holds the null-timestamp rows and the other slices are chronological and balanced.

    Those slices must average at least ``least_mean`` rows, and one may exceed ``size`` only if all its rows share a timestamp.
    """
    slices = defaultdict(list)
    for slice_no, reported_count, updated_at in extracted_df.select(
        "slice_no", "announced", "updated_at"
    ).collect():
        slices[slice_no, reported_count].append(updated_at)
        assert (slice_no == 0) == (updated_at is None)
    assert all(
        reported_count == len(timestamps)
        for (_, reported_count), timestamps in slices.items()
    )
    time_slices = {
        slice_no: timestamps
        for (slice_no, _), timestamps in sorted(slices.items())
        if slice_no
    }
    assert list(time_slices) == list(
        range(1, len(time_slices) + 1)
    ) and least_mean * len(time_slices) <= sum(map(len, time_slices.values()))
    assert all(
        len(timestamps) <= size or len(set(timestamps)) == 1
        for timestamps in time_slices.values()
    )
    assert all(
        max(earlier) < min(later) for earlier, later in pairwise(time_slices.values())
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan from adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return total


def run_and_count_jobs(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, int]:
    """Run an action and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return result, len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def mount_in_new_session(spark: SparkSession, folder: Path) -> tuple[SparkSession, str]:
    """Return a new session and a ViewFS path to the directory that only resolves with that session's Hadoop config."""
    session = spark.newSession()
    mount_table = uuid.uuid4().hex
    session.conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", folder.as_uri())
    return session, f"viewfs://{mount_table}/data"


def get_plans_by_description(spark: SparkSession, description: str) -> list[str]:
    """Return the physical plans of recent actions, writes and checkpoints with the given job description.

    Polls for up to 30 seconds until Spark has recorded at least one.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    deadline = time.monotonic() + 30
    while True:
        recent = status_store.executionsList(
            max(status_store.executionsCount() - 400, 0), 500
        )
        executions = (recent.apply(index) for index in range(recent.size()))
        plans = [
            execution.physicalPlanDescription()
            for execution in executions
            if execution.description() == description
        ]
        if plans or time.monotonic() > deadline:
            return plans


class RecordingTransport:
    """Transport wrapper that logs requests to a directory so tests can inspect what the executors sent."""

    def __init__(self, transport: Transport, folder: Path) -> None:
        folder.mkdir(exist_ok=True)
        self._transport = transport
        self._folder = folder

    def __call__(self, request: Request) -> Response:
        with open(self._folder / f"{os.getpid()}.jsonl", "a") as log:
            print(json.dumps(vars(request)), file=log)
        return self._transport(request)

    def requests(self) -> list[Request]:
        lines = [
            line
            for path in self._folder.glob("*.jsonl")
            for line in path.read_text().splitlines()
        ]
        return [Request(**json.loads(line)) for line in lines]


@dataclass
class FakeListing:
    """Fake paginated API that serves records in the format described in ``sources.listing``."""

    records: list[dict[str, Any]]
    now: str | None = None
    longest_page: int = 1_000
    refuses: Callable[[Request], bool] = lambda _: False

    def __call__(self, request: Request) -> Response:
        if self.refuses(request):
            return Response(503, "Try again later")
        matching = self.records
        for name, filter_expr in request.params.items():
            if name.startswith("filter["):
                matching = [
                    record
                    for record in matching
                    if self._passes(record.get(name[7:-1]), filter_expr)
                ]
        page = matching[request.params["page[offset]"] :][
            : min(request.params["page[limit]"], self.longest_page)
        ]
        return Response(
            200,
            json.dumps(
                {"data": page, "meta": {"count": len(matching), "now": self.now}}
            ),
        )

    @staticmethod
    def _passes(value: Any, filter_expr: str) -> bool:
        if value is None or filter_expr == "null":
            return value is None and filter_expr == "null"
        if filter_expr.startswith("["):
            return value in json.loads(filter_expr)
        parse, (start, end) = int if isinstance(value, int) else at, filter_expr.split(
            ".."
        )
        return (not start or parse(start) <= parse(value)) and (
            not end or parse(value) < parse(end)
        )


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopped_at(
    owner: Any, method: str, when: Callable[..., bool] = lambda *_, **__: True
) -> Iterator[None]:
    """Patch ``owner.method`` to crash on calls matching ``when``, and assert that the block fails with that crash."""
    original = getattr(owner, method)

    def maybe_crash(*args: Any, **kwargs: Any) -> Any:
        if when(*args, **kwargs):
            raise SimulatedCrash("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, maybe_crash)
        yield


def _normalize_nan(value: Any) -> Any:
    if isinstance(value, list):
        return tuple(value)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
