"""Client for a paginated listing that accepts one filter per request and reports the number of matching records.

A request has ``page[offset]``, ``page[limit]`` and at most one ``filter[<field>]``. The filter is a range
``<start>..<end>`` (end exclusive, unbounded sides left empty), a JSON list of strings, or ``null`` to match records
with no value. A response is ``{"data": [<record>, ...], "meta": {"count": <total matches>, "now": <server time>}}``.
If a service uses a different format, the caller's transport translates the requests and responses.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from typing import Any, NamedTuple

import pyarrow as pa

from ferrybook.functions.times import as_utc
from ferrybook.service import Request, Transport, send_request

OFFSET = "page[offset]"
LIMIT = "page[limit]"
WITHOUT_VALUE = "null"

Bound = datetime | date | int | None


class ListingError(RuntimeError):
    """Raised when a request gets no usable response. Failed pages are never skipped, so results are never partial."""


@dataclass(frozen=True)
class Span:
    """A range filter from ``start`` (inclusive) to ``end`` (exclusive). Bounds are optional; nulls never match."""

    field: str
    start: Bound = None
    end: Bound = None

    def statement(self) -> str:
        bounds = (
            (
                ""
                if bound is None
                else bound.isoformat() if isinstance(bound, date) else bound
            )
            for bound in self.sides()
        )
        return "{}..{}".format(*bounds)

    def sides(self) -> tuple[Bound, Bound]:
        return self.start, self.end

    def is_empty(self) -> bool:
        return None not in self.sides() and self.start >= self.end

    def narrowed(self, other: "Span") -> "Span":
        """Return the intersection of the two spans."""
        starts, ends = (
            [bound for bound in bounds if bound is not None]
            for bounds in zip(self.sides(), other.sides())
        )
        return Span(self.field, max(starts, default=None), min(ends, default=None))

    def widened(self, other: "Span") -> "Span":
        """Return the smallest span that contains both spans."""
        starts, ends = zip(self.sides(), other.sides())
        return Span(
            self.field,
            None if None in starts else min(starts),
            None if None in ends else max(ends),
        )


@dataclass(frozen=True)
class Choice:
    """An IN filter on a string field."""

    field: str
    values: Sequence[str]

    def statement(self) -> str:
        return json.dumps(sorted(set(self.values)), ensure_ascii=False)

    def is_empty(self) -> bool:
        return not self.values

    def narrowed(self, other: "Choice") -> "Choice":
        return Choice(
            self.field, [value for value in self.values if value in other.values]
        )

    def widened(self, other: "Choice") -> "Choice":
        return Choice(self.field, [*self.values, *other.values])


# The filter applied to a request; None matches every record.
FieldFilter = Span | Choice | None


class Page(NamedTuple):
    """The records in one response, the reported total count, and the server time if provided."""

    records: list[Any]
    announced: int
    now: datetime | None


@dataclass(frozen=True)
class PageRange:
    """Consecutive pages of a query, assigned to one task. The last range has no ``end`` and reads all that remain."""

    wanted: FieldFilter
    offset: int
    end: int | None


@dataclass(frozen=True)
class ListingClient:
    """Fetches pages of the listing at ``path`` using the given transport."""

    path: str
    fetch: Transport
    page_size: int = 100

    def page(
        self, field_filter: FieldFilter, offset: int = 0, limit: int | None = None
    ) -> Page:
        params = {OFFSET: offset, LIMIT: limit or self.page_size}
        if field_filter:
            params[filter_parameter(field_filter.field)] = field_filter.statement()
        response = send_request(self.fetch, Request("GET", self.path, params=params))
        try:
            payload = json.loads(
                response.body if response.status == 200 else "", parse_float=Decimal
            )
            server_time = payload["meta"].get("now")
            return Page(
                [] + payload["data"],
                int(payload["meta"]["count"]),
                server_time and as_utc(server_time),
            )
        except (ValueError, TypeError, KeyError, AttributeError) as error:
            raise ListingError(
                f"{self.path} answered {params} with {response.describe()[:200]}"
            ) from error

    def count(self, field_filter: FieldFilter) -> int:
        """Return the record count reported by the service, fetching only a single-record page."""
        return (
            0
            if field_filter and field_filter.is_empty()
            else self.page(field_filter, limit=1).announced
        )

    def stretches(
        self, field_filter: FieldFilter, get_num_tasks: Callable[[int], int]
    ) -> list[PageRange]:
        """Split a query's pages evenly across tasks. ``get_num_tasks`` maps the record count to a task count."""
        num_pages = math.ceil(
            (record_count := self.count(field_filter)) / self.page_size
        )
        num_tasks = min(get_num_tasks(record_count), num_pages)
        offsets = [
            num_pages * task_index // num_tasks * self.page_size
            for task_index in range(num_tasks)
        ]
        return [
            PageRange(field_filter, offset, end)
            for offset, end in zip(offsets, [*offsets[1:], None])
        ]

    def pages(self, page_range: PageRange) -> Iterator[Page]:
        """Yield the pages in a range. The offset advances by the records received, so short pages are supported."""
        offset = page_range.offset
        end = page_range.end or math.inf
        while offset < end:
            page = self.page(
                page_range.wanted, offset, min(self.page_size, end - offset)
            )
            if not page.records and offset < page.announced:
                raise ListingError(
                    f"{self.path} ended after {offset} of {page.announced} announced records"
                )
            yield page._replace(
                records=page.records[: min(len(page.records), end - offset)]
            )
            offset += len(page.records)
            if offset >= page.announced:
                return


def filter_parameter(field: str) -> str:
    return f"filter[{field}]"


def records_to_arrow_batch(records: list[Any], schema: pa.Schema) -> pa.RecordBatch:
    """Convert JSON records to an Arrow batch with the given schema. Missing or unconvertible values become null."""
    records = [record if isinstance(record, dict) else {} for record in records]
    columns = [
        _to_arrow_array([record.get(field.name) for record in records], field.type)
        for field in schema
    ]
    return pa.record_batch(columns, schema)


def _to_arrow_array(values: list[Any], dtype: pa.DataType) -> pa.Array:
    convert = _get_converter(dtype)
    try:
        return pa.array(
            [None if value is None else convert(value) for value in values], dtype
        )
    except (ValueError, TypeError, ArithmeticError):
        return (
            pa.concat_arrays([_to_arrow_array([value], dtype) for value in values])
            if len(values) > 1
            else pa.nulls(1, dtype)
        )


def _get_converter(dtype: pa.DataType) -> Callable[[Any], Any]:
    if pa.types.is_timestamp(dtype):
        return lambda text: as_utc(datetime.fromisoformat(text))
    if pa.types.is_date(dtype):
        return date.fromisoformat
    if pa.types.is_integer(dtype):
        return lambda value: int(str(value))
    if pa.types.is_floating(dtype):
        return lambda value: float(str(value))
    if pa.types.is_decimal(dtype):
        return lambda value: Decimal(str(value))
    if pa.types.is_string(dtype):
        return lambda value: (
            str(value).lower() if isinstance(value, int | Decimal) else value
        )
    return lambda value: value
