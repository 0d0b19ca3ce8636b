"""Fetch data from remote services on the executors.

Requests are supplied as rows: ``endpoint`` is the request path and the other columns become request
parameters. Each task commits its responses to a landing table, and a rerun against the same table only
sends requests that have no successful response there. A response is *successful* (``answered``) if it has
status 200 and a well-formed body. Each response gets a ``page_id``, which increases in read order, and a
``fetched_at`` timestamp. If the input includes a ``run_id`` column, the sync jobs can read the landing
table as a pages table.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ferrybook.functions.documents import JsonFormat
from ferrybook.functions.evaluation import prevent_pushdown
from ferrybook.functions.parsing import parse_as
from ferrybook.operators.batch_apply import chunks
from ferrybook.operators.fields import union_by_name
from ferrybook.operators.joins import attach, exclude_keys, keep_keys
from ferrybook.operators.latest import last_row_per_key
from ferrybook.operators.waves import Wave, split_into_waves
from ferrybook.service import Request, Response, Transport, send_request
from ferrybook.session import configure, materialize
from ferrybook.sinks.table import Table
from ferrybook.sources.paging import PaginationStrategy, json_envelope

PAGES_PER_PASS = 5_000

_PAGES_PER_TRANSFER = 200
_PAGE_NUMBERS_PER_BLOCK = 1_000
_RESPONSE_FIELDS = [
    StructField("page_id", LongType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
    StructField("answered", BooleanType()),
]
_PAGINATION_FIELDS = [
    StructField("next_token", StringType()),
    StructField("paused", BooleanType()),
]

Row = dict[str, Any]


def fetch_each(
    requests: DataFrame,
    transport: Transport,
    landing_table: Table,
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Fetch one JSON document per distinct row, adding ``params`` to each request, and return all landed responses."""

    def fetch_one(row: Row) -> Iterator[Row]:
        response = _send_get_request(transport, row, params)
        is_success, _ = _parse_response(response, json_envelope)
        yield {
            **row,
            "http_status": response.status,
            "body": response.body,
            "answered": is_success,
        }

    pending = requests.distinct()
    if landing_table.exists():
        pending = exclude_keys(
            pending,
            landing_table.read().where("answered"),
            pending.columns,
            match_null=True,
        )
    writer = _LandingWriter(landing_table)
    for wave in _partition_into_waves(materialize(pending), pending.columns, transport):
        writer.add(_fetch_wave(wave, fetch_one, writer.last_id()))
    return landing_table.read()


def fetch_numbered_pages(
    scans: DataFrame,
    transport: Transport,
    landing_table: Table,
    count_field: str = "page_count",
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Fetch ``page_number`` 1 of each scan to get its page count, then fetch the remaining pages in parallel.

    Returns all landed responses, with the reported ``page_count`` set on successful first pages.
    """
    is_valid_first_page = F.col("answered") & (F.col("page_number") == 1)
    page_count = F.when(
        is_valid_first_page,
        parse_as(JsonFormat().read(F.col("body"), count_field, "string"), "int"),
    )
    first_requests = scans.withColumn("page_number", F.lit(1))
    first_pages = keep_keys(
        fetch_each(first_requests, transport, landing_table, params),
        first_requests,
        first_requests.columns,
    )
    multi_page_scans = first_pages.select(
        *scans.columns, prevent_pushdown(page_count).alias("last")
    ).where("last > 1")
    # Generate page numbers in blocks so that a listing with millions of pages doesn't build one huge array.
    blocks = multi_page_scans.withColumn(
        "block", F.expr(f"explode(sequence(2, last, {_PAGE_NUMBERS_PER_BLOCK}))")
    )
    page_numbers = F.expr(
        f"explode(sequence(block, block + least(last - block, {_PAGE_NUMBERS_PER_BLOCK - 1})))"
    )
    landed = fetch_each(
        blocks.select(*scans.columns, page_numbers.alias("page_number")),
        transport,
        landing_table,
        params,
    )
    return landed.withColumn("page_count", page_count)


def fetch_cursor_pages(
    scans: DataFrame,
    pagination: PaginationStrategy | Mapping[str, PaginationStrategy],
    transport: Transport,
    landing_table: Table,
    params: Mapping[str, Any] | None = None,
    first_token: str = "0",
    pages_per_pass: int = PAGES_PER_PASS,
) -> DataFrame:
    """Paginate each scan by cursor and return all landed responses with ``page_no`` and ``page_token``.

    ``pagination`` is a single strategy or a mapping of endpoint to strategy. A scan stops when there is no next
    token, a token repeats, or a request fails; a rerun retries failed requests. Scans run in parallel. Long scans
    are fetched in multiple passes, so an interruption loses at most ``pages_per_pass`` pages per scan.
    """
    keys = scans.columns
    paginate = _make_paginator(pagination, transport, params, pages_per_pass)
    writer = _LandingWriter(landing_table)
    landed = landing_table.read().where("answered") if landing_table.exists() else None
    cursors = materialize(
        _build_pending_requests(scans.dropna().distinct(), landed, first_token)
    )
    while True:
        paused_dfs = []
        for wave in _partition_into_waves(cursors, keys, transport):
            fetched = _fetch_wave(wave, paginate, writer.last_id(), _PAGINATION_FIELDS)
            if landed is not None and not cursors.where("page_no > 1").isEmpty():
                fetched = _truncate_pagination_cycles(
                    materialize(fetched), landed, keys
                ).repartition(*keys)
            paused_dfs.append(writer.add(fetched).where("paused"))
        if all(df.isEmpty() for df in paused_dfs):
            return landing_table.read()
        cursors = materialize(
            _build_next_page_requests(union_by_name(paused_dfs), keys)
        )
        landed = landing_table.read().where("answered")


class _LandingWriter:
    """Appends to a landing table and tracks its maximum page id, reading each file only once."""

    def __init__(self, table: Table) -> None:
        self._table = table
        self._last_id = 0
        self._unread = table.read() if table.exists() else None

    def last_id(self) -> int:
        if self._unread is not None:
            self._last_id = (
                self._unread.agg(F.max("page_id")).first()[0] or self._last_id
            )
            self._unread = None
        return self._last_id

    def add(self, pages: DataFrame) -> DataFrame:
        """Append the pages, which triggers the fetch, and return the newly written rows."""
        existing_files = self._table.files()
        self._table.append(pages, commit_each_task=True)
        self._unread = self._table.read_since(existing_files)
        return self._unread


def _partition_into_waves(
    work: DataFrame, keys: Sequence[str], transport: Transport
) -> Iterator[Wave]:
    """Split requests into waves of sorted partitions, colocating rows by the transport's ``locality`` if it has one."""
    locality = transport.locality(work) if hasattr(transport, "locality") else None
    partition_key, sort_key = locality or (F.xxhash64(*keys), F.lit(False))
    for wave_df, num_tasks in split_into_waves(
        work.withColumn("_lane", partition_key), ["_lane"]
    ):
        yield Wave(
            wave_df.drop("_lane").sortWithinPartitions(sort_key, *work.columns),
            num_tasks,
        )


def _build_next_page_requests(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the next-page request for each page."""
    return pages.select(
        *keys,
        (F.col("page_no") + 1).alias("page_no"),
        F.col("next_token").alias("page_token"),
    )


def _build_pending_requests(
    scans: DataFrame, landed: DataFrame | None, first_token: str
) -> DataFrame:
    """Build the next request for each unfinished scan: its first page, or the one after its last landed page."""
    keys = scans.columns
    initial_cursor = {
        "page_no": F.lit(1).cast("bigint"),
        "page_token": F.lit(first_token),
    }
    if landed is None:
        return scans.withColumns(initial_cursor)
    last_pages = last_row_per_key(
        landed.select(*keys, "page_no", "next_token"), keys, ["page_no"]
    )
    resumed = _build_next_page_requests(
        keep_keys(last_pages.dropna(subset="next_token"), scans, keys), keys
    )
    unstarted = exclude_keys(scans, landed, keys).withColumns(initial_cursor)
    return unstarted.unionByName(exclude_keys(resumed, landed, [*keys, "page_token"]))


def _truncate_pagination_cycles(
    pages: DataFrame, landed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Truncate scans that cycle back to a page from an earlier pass, which a task cannot detect on its own."""
    cycle_starts = (
        keep_keys(pages, landed, [*keys, "page_token"])
        .groupBy(*keys)
        .agg(F.min("page_no").alias("repeat"))
    )
    return (
        attach(pages, cycle_starts, keys)
        .where("repeat IS NULL OR page_no < repeat")
        .drop("repeat")
    )


def _make_paginator(
    pagination: PaginationStrategy | Mapping[str, PaginationStrategy],
    transport: Transport,
    params: Mapping[str, Any] | None,
    pages_per_pass: int,
) -> Callable[[Row], Iterator[Row]]:
    def paginate(scan: Row) -> Iterator[Row]:
        strategy = (
            pagination[scan["endpoint"]]
            if isinstance(pagination, Mapping)
            else pagination
        )
        page_no = scan.pop("page_no")
        token = scan.pop("page_token")
        seen_tokens = set()
        while token is not None and len(seen_tokens) < pages_per_pass:
            seen_tokens.add(token)
            response = _send_get_request(
                transport, {**scan, strategy.token_parameter: token}, params
            )
            is_success, next_token = _parse_response(
                response, strategy.token_after, page_no
            )
            next_token = None if next_token in seen_tokens else next_token
            yield {
                **scan,
                "page_no": page_no,
                "page_token": token,
                "http_status": response.status,
                "body": response.body,
                "answered": is_success,
                "next_token": next_token,
                "paused": next_token is not None and len(seen_tokens) == pages_per_pass,
            }
            page_no, token = page_no + 1, next_token

    return paginate


def _send_get_request(
    transport: Transport, row: Row, params: Mapping[str, Any] | None
) -> Response:
    query = {**(params or {}), **row}
    return send_request(transport, Request("GET", query.pop("endpoint"), params=query))


def _parse_response(
    response: Response, parse_body: Callable[..., Any], *args: Any
) -> tuple[bool, Any]:
    """Return whether the response is successful, and the result of ``parse_body`` (None on failure)."""
    if response.status != 200:
        return False, None
    try:
        return True, parse_body(response.body or "", *args)
    except ValueError:
        return False, None


def _fetch_wave(
    wave: Wave,
    fetch_pages: Callable[[Row], Iterator[Row]],
    last_id: int,
    extra_fields: Sequence[StructField] = (),
) -> DataFrame:
    """Stream the pages from ``fetch_pages`` for each row. Page ids are interleaved across tasks to stay unique."""
    requests, num_tasks = wave
    schema = StructType(
        [*requests.schema, *_RESPONSE_FIELDS, *extra_fields]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    configure(requests.sparkSession)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_ids = count(last_id + 1 + TaskContext.get().partitionId(), num_tasks)
        pages = (
            page
            for batch in batches
            for row in batch.to_pylist()
            for page in fetch_pages(row)
        )
        pages_with_metadata = (
            {**page, "page_id": next(page_ids), "fetched_at": datetime.now(UTC)}
            for page in pages
        )
        for chunk in chunks(pages_with_metadata, _PAGES_PER_TRANSFER):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return requests.mapInArrow(fetch_partition, schema)
