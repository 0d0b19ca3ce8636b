"""Spark data source for a paginated API, supporting batch reads with filter pushdown and streaming reads.

The source translates a query's predicates on one filterable field into a request filter. It fetches the matching
record count once, then executors read evenly sized page ranges in parallel. Spark still evaluates every predicate,
so results are correct even if the service returns extra records.

Responses are not persisted: each action fetches its pages again. Offsets shift if a listing changes during a read;
use ``plans.extraction.ranges`` in that case.
"""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as parquet
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from ferrybook.operators.batch_apply import chunks
from ferrybook.paths import resolve_arrow_path, new_file, qualify_path
from ferrybook.session import configure, make_temp_path, get_tuning_setting
from ferrybook.sources.listing import (
    Bound,
    Choice,
    ListingClient,
    ListingError,
    Span,
    PageRange,
    FieldFilter,
    records_to_arrow_batch,
)

REPORTED_COUNT_COLUMN = "announced"

_RECORDS_PER_BATCH = 5_000


class ServiceTable:
    """An API listing as a table, with the DDL schema ``columns`` plus the API-reported record count in ``announced``.

    ``filterable`` lists the columns that support pushdown: range filters for integers, dates and ``timestamp_ntz``,
    and IN filters for strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        client: ListingClient,
        columns: str,
        filterable: Sequence[str] = (),
    ) -> None:
        self._spark = configure(spark)
        self._columns = f"{columns}, {REPORTED_COUNT_COLUMN} bigint"
        self._types = {
            column.name: column.dataType for column in StructType.fromDDL(columns)
        }
        for name in filterable:
            if not isinstance(
                self._types.get(name),
                IntegralType | DateType | TimestampNTZType | StringType,
            ):
                raise ValueError(
                    f"{name!r} is no integer, date, timestamp_ntz or text column of {client.path}"
                )
        task_limits = get_tuning_setting(
            spark, "rowsPerServiceTask"
        ), get_tuning_setting(spark, "serviceTasks")
        arrow_schema = to_arrow_schema(StructType.fromDDL(columns))
        self._service = _ServiceConfig(
            client,
            arrow_schema,
            tuple(filterable),
            spark.sparkContext.defaultParallelism,
            *task_limits,
        )
        self._format = f"service_{uuid.uuid4().hex}"
        spark.dataSource.register(_make_data_source(self._format, self._service))

    def read(self) -> DataFrame:
        """Return a DataFrame for a single query, pushing predicates on a filterable column down to the service.

        If several columns qualify, the most selective filter is used. Call ``read`` once per query: a reused DataFrame
        still returns correct rows, but pushes down the narrowest filter that covers all of its queries.
        """
        notes = qualify_path(self._spark, make_temp_path(self._spark, "filters"))
        df = self._spark.read.schema(self._columns).load(
            format=self._format, notes=notes
        )
        # A predicate on every scan forces Spark to call pushFilters, so it never reuses an earlier query's filter.
        return df.where(F.col(REPORTED_COUNT_COLUMN) >= 0)

    def expose(self, view_name: str) -> None:
        """Register a new ``read`` as a temporary view for use in stored SQL."""
        self.read().createOrReplaceTempView(view_name)

    def stream(self, arrival: str, lag: timedelta = timedelta()) -> DataFrame:
        """Stream the full history in contiguous ranges of the filterable timestamp column ``arrival``.

        Each micro-batch ends at the service's current time minus ``lag``, to allow for late records. That offset is
        checkpointed, so a restart fetches only unread records. Records with a null timestamp are never returned.
        """
        if (
            arrival not in self._service.filterable
            or self._types[arrival] != TimestampNTZType()
        ):
            raise ValueError(f"{arrival!r} is no filterable time")
        options = {"arrival": arrival, "lag": lag.total_seconds()}
        return (
            self._spark.readStream.schema(self._columns)
            .load(format=self._format, **options)
            .drop(REPORTED_COUNT_COLUMN)
        )


@dataclass(frozen=True)
class _ServiceConfig:
    """Configuration for planning and reading partitions in processes without a SparkSession."""

    listing: ListingClient
    schema: pa.Schema
    filterable: tuple[str, ...]
    cores: int
    rows_per_task: int
    most_tasks: int

    def partitions(self, field_filter: FieldFilter) -> list[source.InputPartition]:
        return [
            source.InputPartition(page_range)
            for page_range in self.listing.stretches(field_filter, self._tasks)
            or [None]
        ]

    def read(self, page_range: PageRange | None) -> Iterator[pa.RecordBatch]:
        pages = self.listing.pages(page_range) if page_range else ()
        records_with_counts = (
            (page.announced, record) for page in pages for record in page.records
        )
        for chunk in chunks(records_with_counts, _RECORDS_PER_BATCH):
            counts, records = zip(*chunk)
            yield records_to_arrow_batch(list(records), self.schema).append_column(
                REPORTED_COUNT_COLUMN, pa.array(counts, pa.int64())
            )

    def _tasks(self, num_records: int) -> int:
        num_tasks = max(math.ceil(num_records / self.rows_per_task), self.cores)
        return min(num_tasks, self.most_tasks or num_tasks)


def _make_data_source(
    format_name: str, config: _ServiceConfig
) -> type[source.DataSource]:
    class ServiceSource(source.DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def reader(self, schema: StructType) -> source.DataSourceReader:
            return _TableReader(config, self.options["notes"])

        def streamReader(self, schema: StructType) -> source.DataSourceStreamReader:
            return _HistoryStreamReader(
                config,
                self.options["arrival"],
                timedelta(seconds=float(self.options["lag"])),
            )

    return ServiceSource


class _TableReader(source.DataSourceReader):
    """Batch reader that saves each planned filter to a directory and pushes down the union of all saved filters.

    This is needed because Spark shares the most recently planned reader across all scans of a loaded table.
    """

    def __init__(self, config: _ServiceConfig, notes: str) -> None:
        self._service, self._notes = config, notes
        self._wanted: FieldFilter = None

    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        candidates = [
            field_filter
            for field in self._service.filterable
            if (field_filter := _build_pushdown_filter(field, filters))
        ]
        best_filter = (
            min(candidates, key=self._service.listing.count)
            if len(candidates) > 1
            else next(iter(candidates), None)
        )
        self._wanted = reduce(
            _union_filters, _register_filter(best_filter, self._notes)
        )
        return filters

    def partitions(self) -> Sequence[source.InputPartition]:
        return self._service.partitions(self._wanted)

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        return self._service.read(partition.value)


class _HistoryStreamReader(source.DataSourceStreamReader):
    """Stream reader whose offset, ``before``, is the exclusive upper bound of the timestamps read (initially None)."""

    def __init__(self, config: _ServiceConfig, arrival: str, lag: timedelta) -> None:
        self._service = config
        self._arrival = arrival
        self._lag = lag

    def initialOffset(self) -> dict:
        return {"before": None}

    def latestOffset(self) -> dict:
        server_time = self._service.listing.page(
            Span(self._arrival, start=datetime.max), limit=1
        ).now
        if server_time is None:
            raise ListingError(
                f"{self._service.listing.path} doesn't tell its time, so it cannot be read as a stream"
            )
        return {"before": (server_time - self._lag).isoformat()}

    def partitions(self, start: dict, end: dict) -> Sequence[source.InputPartition]:
        bounds = (
            offset["before"] and datetime.fromisoformat(offset["before"])
            for offset in (start, end)
        )
        return self._service.partitions(Span(self._arrival, *bounds))

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        return self._service.read(partition.value)


def _build_pushdown_filter(field: str, filters: Sequence[source.Filter]) -> FieldFilter:
    """Build the narrowest filter covering the values that match all predicates on ``field``; None if none translate."""
    field_predicates = (
        predicate
        for predicate in filters
        if getattr(predicate, "attribute", None) == (field,)
    )
    translated = [
        field_filter
        for predicate in field_predicates
        if (field_filter := _translate_filter(field, predicate))
    ]
    return (
        reduce(lambda one, other: one.narrowed(other), translated)
        if translated
        else None
    )


def _translate_filter(field: str, predicate: source.Filter) -> FieldFilter:
    match predicate:
        case source.EqualTo(value=value):
            return _translate_filter(field, source.In((field,), (value,)))
        case source.In(value=raw_values) if values := [
            value for value in raw_values if value is not None
        ]:
            is_string = isinstance(values[0], str)
            return (
                Choice(field, values)
                if is_string
                else Span(field, min(values), _successor(max(values)))
            )
        case source.GreaterThanOrEqual(value=int() | date() as value):
            return Span(field, start=value)
        case source.GreaterThan(value=int() | date() as value):
            return Span(field, start=_successor(value))
        case source.LessThan(value=int() | date() as value):
            return Span(field, end=value)
        case source.LessThanOrEqual(value=int() | date() as value):
            return Span(field, end=_successor(value))
    return None


def _successor(value: Bound) -> Bound:
    """Return the next representable value, or None (unbounded) for the maximum date or datetime."""
    if not isinstance(value, date):
        return value + 1
    return None if value == value.max else value + value.resolution


def _union_filters(one: FieldFilter, other: FieldFilter) -> FieldFilter:
    return one.widened(other) if one and other and one.field == other.field else None


def _register_filter(field_filter: FieldFilter, folder: str) -> list[FieldFilter]:
    """Save a filter to ``folder`` and return all filters saved there."""
    with new_file(f"{folder}/{uuid.uuid4().hex}.parquet") as stream:
        parquet.write_table(
            pa.Table.from_pylist(
                [vars(field_filter) if field_filter else {"field": None}]
            ),
            stream,
        )
    fs, path = resolve_arrow_path(folder)
    files = [
        info.path
        for info in fs.get_file_info(FileSelector(path))
        if info.extension == "parquet"
    ]
    filter_specs = [
        parquet.ParquetFile(file, filesystem=fs).read(use_threads=False).to_pylist()[0]
        for file in files
    ]
    return [
        spec["field"] and (Choice if "values" in spec else Span)(**spec)
        for spec in filter_specs
    ]
