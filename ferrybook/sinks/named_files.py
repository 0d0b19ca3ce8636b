"""Write individual files with exact names and byte content, which Spark's built-in writers don't support.

Rows are sorted and formatted in parallel, then staged as segments in the shared directory. Only the final
concatenation of each file runs in a single task, which streams the segments regardless of their size.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ferrybook.operators.batch_apply import iter_arrow_rows, chunks
from ferrybook.paths import resolve_arrow_path, new_file, qualify_path
from ferrybook.session import configure, materialize, make_temp_path

SEGMENT_SCHEMA = (
    "file_name string, place bigint, uri string, start bigint, length bigint"
)

_FILES_PER_TRANSFER = 1_000
_BYTES_PER_COPY = 8 * 2**20


def write_named_files(fragments_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one file per ``file_name`` to a shared directory, concatenating ``text`` in ``place`` order.

    ``fragments_df`` is read twice. Each file appears only when complete. Returns the manifest from ``concat_segments``.
    """
    spark = configure(fragments_df.sparkSession)
    staging_dir = qualify_path(spark, make_temp_path(spark, "segments"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in iter_arrow_rows(batch))
        segments = _write_segments(
            rows, f"{staging_dir}/{uuid.uuid4().hex}", TaskContext.get().partitionId()
        )
        return map(pa.RecordBatch.from_pylist, chunks(segments, _FILES_PER_TRANSFER))

    sorted_df = fragments_df.orderBy("file_name", "place").select("file_name", "text")
    return concat_segments(
        materialize(sorted_df.mapInArrow(write_partition, SEGMENT_SCHEMA)), output_dir
    )


def concat_segments(segments_df: DataFrame, output_dir: str) -> DataFrame:
    """Concatenate the byte ranges described by ``SEGMENT_SCHEMA`` rows into their files, in ``place`` order.

    A null ``length`` reads to the end of the source. Returns a manifest of each ``file_name`` with its size
    in ``bytes`` and its ``sha256`` checksum.
    """
    output_dir = qualify_path(configure(segments_df.sparkSession), output_dir)

    def concat_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in iter_arrow_rows(batch))
        manifest = (
            _copy_segments(output_dir, file_name, segments)
            for file_name, segments in groupby(rows, itemgetter(0))
        )
        return map(pa.RecordBatch.from_pylist, chunks(manifest, _FILES_PER_TRANSFER))

    sorted_df = segments_df.repartition("file_name").sortWithinPartitions(
        "file_name", "place"
    )
    return materialize(
        sorted_df.drop("place").mapInArrow(
            concat_partition, "file_name string, bytes bigint, sha256 string"
        )
    )


def _write_segments(
    rows: Iterable[tuple[str, str]], uri: str, place: int
) -> Iterator[dict]:
    with new_file(uri) as stream:
        for file_name, file_rows in groupby(rows, itemgetter(0)):
            start = stream.tell()
            length = sum(stream.write(text.encode()) for _, text in file_rows)
            yield {
                "file_name": file_name,
                "place": place,
                "uri": uri,
                "start": start,
                "length": length,
            }


def _copy_segments(
    output_dir: str,
    file_name: str,
    segments: Iterable[tuple[str, str, int, int | None]],
) -> dict:
    if "/" in file_name or file_name in ("", ".", ".."):
        raise ValueError(f"{file_name!r} is not the name of a file in {output_dir}")
    digest = hashlib.sha256()
    with new_file(posixpath.join(output_dir, file_name)) as stream:
        for _, uri, start, length in segments:
            filesystem, path = resolve_arrow_path(uri)
            with filesystem.open_input_file(path) as source:
                end = source.size() if length is None else start + length
                for offset in range(start, end, _BYTES_PER_COPY):
                    chunk = source.read_at(min(_BYTES_PER_COPY, end - offset), offset)
                    digest.update(chunk)
                    stream.write(chunk)
        return {
            "file_name": file_name,
            "bytes": stream.tell(),
            "sha256": digest.hexdigest(),
        }
