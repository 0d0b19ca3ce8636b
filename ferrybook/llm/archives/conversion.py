"""Convert ARC files to WARC files with payload deduplication.

Files are streamed in parallel, in two passes. The first pass indexes the payload digest of every record so that Spark
can find duplicates. The second pass writes the WARC files. Payloads are never shuffled.
"""

import hashlib
import posixpath
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ferrybook.llm.archives.formats import (
    ArcReader,
    ArcRecord,
    parse_headers,
    split_response,
    build_warc_member,
    warc_records,
)
from ferrybook.llm.batches import BATCH_BYTES
from ferrybook.operators.joins import attach
from ferrybook.paths import new_file, qualify_path
from ferrybook.session import configure, materialize, get_shuffle_partitions

_INDEX_SCHEMA = """path string, offset bigint, url string, date string, http_headers map<string,string>, digest string"""
_CONVERSION_RESULT_SCHEMA = "path string, source string, records bigint, revisits bigint, truncated bigint, skipped_bytes bigint"
_WARC_RECORD_SCHEMA = """
    path string, record_id string, record_type string, url string, date string, payload_digest string,
    refers_to string, http_headers map<string,string>, payload binary"""

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_BYTES_PER_ROW = 1_000


def list_archives(
    spark: SparkSession, input_dir: str, pattern: str = "*.{arc,arc.gz}"
) -> DataFrame:
    """Return the qualified ``path`` of each file under ``input_dir`` matching the glob, without opening any files."""
    files_df = spark.read.load(
        qualify_path(spark, input_dir),
        "binaryFile",
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )
    return files_df.select("path")


def convert_archives(
    archives_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
) -> DataFrame:
    """Write one WARC file to the shared ``output_dir`` for each distinct, qualified ARC file ``path``.

    HTTP responses become ``response`` records and other captures become ``resource`` records. The ARC file header
    becomes a ``warcinfo`` and a ``metadata`` record. Record IDs are derived from the path and offset, so reruns and
    task retries write identical bytes. See ``ArcReader`` for how corrupt input is handled. Null paths are skipped.

    Untruncated responses with payloads of at least ``min_revisit_bytes`` are deduplicated: the first keeps the payload
    and the rest become ``revisit`` records. Duplicates are ordered by ``precedence`` (ascending, nulls last), then by
    path and offset. ``precedence`` is an expression over ``url``, ``date`` and ``http_headers``, and defaults to
    ``date``.

    Returns one row per output file with its ``path``, its ``source`` and counts of ``records``, ``revisits``,
    ``truncated`` records and ``skipped_bytes``.
    """
    output_dir = qualify_path(archives_df.sparkSession, output_dir)
    paths_df = _repartition_paths(archives_df)
    revisits_df = _find_revisits(
        _build_response_index(paths_df, min_revisit_bytes),
        F.col("date") if precedence is None else precedence,
    )
    schema = _arrow_schema(_CONVERSION_RESULT_SCHEMA)

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("path")
        ):
            result = _convert_file(
                source, output_dir, (row for row in rows if row["original"])
            )
            yield pa.RecordBatch.from_pylist([result], schema)

    num_partitions = get_shuffle_partitions(archives_df.sparkSession)
    work_items_df = revisits_df.unionByName(
        paths_df, allowMissingColumns=True
    ).repartition(num_partitions, "path")
    return materialize(
        work_items_df.sortWithinPartitions("path", "offset").mapInArrow(
            convert_partition, _CONVERSION_RESULT_SCHEMA
        )
    )


def read_warc(archives_df: DataFrame) -> DataFrame:
    """Read the plain or compressed WARC file at each qualified ``path``, returning one row per record.

    The block of an HTTP record is split into ``http_headers`` and ``payload``. A revisit has an empty payload, and
    its ``refers_to`` is the ``record_id`` of the record that stores the payload.
    """
    schema = _arrow_schema(_WARC_RECORD_SCHEMA)

    def iter_records(path: str) -> Iterator[dict]:
        for fields, block in warc_records(path):
            is_http = fields.get("content-type", "").startswith("application/http")
            raw_headers, payload = split_response(block) if is_http else (b"", block)
            yield {
                "path": path,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "date": fields.get("warc-date"),
                "payload_digest": fields.get("warc-payload-digest"),
                "refers_to": fields.get("warc-refers-to"),
                "http_headers": parse_headers(raw_headers),
                "payload": payload,
            }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _bounded_batches(
            (row for path in _iter_paths(batches) for row in iter_records(path)), schema
        )

    return _repartition_paths(archives_df).mapInArrow(
        read_partition, _WARC_RECORD_SCHEMA
    )


def summarize_captures(records_df: DataFrame, label: Column) -> DataFrame:
    """Return the payload size and digest of each response and revisit from ``read_warc``, identified by ``label``.

    The output columns are ``label``, ``payload_bytes``, the hex ``payload_digest``, ``record_type`` and ``refers_to``
    (the label of a revisit's original response). A revisit's size and digest are computed from the original's stored
    payload, and are null if the original is not in ``records_df``. Payloads are never shuffled.
    """
    metric_exprs = [
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    ]
    captures_df = records_df.where(
        F.col("record_type").isin("response", "revisit")
    ).withColumn("label", label)
    metrics_df = materialize(
        captures_df.selectExpr(
            "label", *metric_exprs, "record_type", "record_id", "refers_to AS wanted"
        )
    )
    responses_df = metrics_df.where("record_type = 'response'")
    revisits_df = metrics_df.where("record_type = 'revisit'")
    originals_df = responses_df.selectExpr(
        "record_id AS wanted", "label AS refers_to", "payload_bytes", "payload_digest"
    )
    resolved_df = attach(
        revisits_df.select("label", "record_type", "wanted"), originals_df, ["wanted"]
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "record_id", "wanted"
    )


def _repartition_paths(archives_df: DataFrame) -> DataFrame:
    return (
        archives_df.select("path")
        .dropna()
        .distinct()
        .repartition(get_shuffle_partitions(configure(archives_df.sparkSession)))
    )


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def _bounded_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, estimated_bytes = [], 0
    for row in rows:
        batch.append(row)
        estimated_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
        if estimated_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, estimated_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _build_response_index(paths_df: DataFrame, min_bytes: int) -> DataFrame:
    """Index the responses that are eligible for deduplication."""
    schema = _arrow_schema(_INDEX_SCHEMA)

    def iter_responses(path: str) -> Iterator[dict]:
        for record in ArcReader(path):
            raw_headers, payload = split_response(record.content)
            if raw_headers and len(payload) >= min_bytes and not record.truncated:
                metadata = {
                    "path": path,
                    "offset": record.offset,
                    "url": record.url,
                    "date": record.date,
                }
                yield {
                    **metadata,
                    "http_headers": parse_headers(raw_headers),
                    "digest": _digest(payload),
                }

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _bounded_batches(
            (row for path in _iter_paths(batches) for row in iter_responses(path)),
            schema,
        )

    return paths_df.mapInArrow(index_partition, _INDEX_SCHEMA)


def _find_revisits(index_df: DataFrame, precedence: Column) -> DataFrame:
    """Return the ``path`` and ``offset`` of each record with a duplicate payload, along with its ``original``."""
    record_struct = F.struct(
        precedence.isNull().alias("is_last"),
        precedence.alias("turn"),
        "path",
        "offset",
        "url",
        "date",
    )
    records_df = materialize(index_df.select("digest", record_struct.alias("record")))
    digests_df = records_df.groupBy("digest").agg(
        F.min("record").alias("original"), F.count("*").alias("copies")
    )
    duplicates_df = attach(
        records_df, digests_df.where("copies > 1"), ["digest"], "inner"
    )
    return duplicates_df.where(F.col("record") != F.col("original")).select(
        "record.path", "record.offset", "original"
    )


def _convert_file(source: str, output_dir: str, revisits: Iterator[dict]) -> dict:
    stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".arc")
    filename = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    reader = ArcReader(source)
    counts = Counter(records=0, revisits=0, truncated=0)
    revisit = next(revisits, None)
    with new_file(f"{output_dir}/{filename}") as stream:
        for record in reader:
            if record.offset == 0:
                stream.write(_build_metadata_records(source, filename, record))
                continue
            original = None
            if revisit and revisit["offset"] == record.offset:
                original, revisit = revisit["original"], next(revisits, None)
            stream.write(_build_capture_record(source, record, original))
            counts.update(
                records=1, revisits=original is not None, truncated=record.truncated
            )
    return {
        "path": f"{output_dir}/{filename}",
        "source": source,
        **counts,
        "skipped_bytes": reader.skipped_bytes,
    }


def _build_metadata_records(source: str, filename: str, record: ArcRecord) -> bytes:
    info_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(source, -1),
        "WARC-Date": record.date,
    }
    info_block = f"software: ferrybook\r\nformat: WARC File Format 1.1\r\nsource: {_encode_target_uri(source)}\r\n"
    metadata_fields = {
        **info_fields,
        "WARC-Type": "metadata",
        "WARC-Record-ID": _record_id(source, 0),
        "Content-Type": "text/plain",
    }
    info_member = build_warc_member(
        {
            **info_fields,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        },
        info_block.encode(),
    )
    return info_member + build_warc_member(
        {**metadata_fields, "WARC-Concurrent-To": info_fields["WARC-Record-ID"]},
        record.content,
    )


def _build_capture_record(
    source: str, record: ArcRecord, original: dict | None
) -> bytes:
    raw_headers, payload = split_response(record.content)
    block = raw_headers if original else record.content
    fields = {
        "WARC-Type": (
            "revisit" if original else "response" if raw_headers else "resource"
        ),
        "WARC-Record-ID": _record_id(source, record.offset),
        "WARC-Date": record.date,
        "WARC-Target-URI": _encode_target_uri(record.url),
        "WARC-IP-Address": None if record.ip in ("0", "0.0.0.0", "-") else record.ip,
        "WARC-Block-Digest": _digest(block),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "Content-Type": (
            "application/http; msgtype=response" if raw_headers else record.content_type
        ),
    }
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(original["path"], original["offset"])
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = original["date"]
    return build_warc_member(fields, block)


def _record_id(path: str, offset: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{offset}').urn}>"


def _encode_target_uri(url: str) -> str:
    return quote(url, safe=_URL_SAFE_CHARS)


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"
