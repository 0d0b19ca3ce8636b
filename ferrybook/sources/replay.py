"""Replay previously landed responses to rerun an extraction without calling the service.

Responses are bucketed by a hash of their scan key and sorted by request key within each bucket. Fetch jobs
partition and sort their requests by the same hash, so a task reads a bucket once, sequentially.
"""

import math
import zlib
from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as parquet
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.paths import resolve_arrow_path, qualify_path
from ferrybook.service import Request, Response, FatalTransportError
from ferrybook.session import materialize_with_metrics
from ferrybook.sources.paging import TOKEN_PARAMETERS

BUCKET_BYTES = 16 * 2**20

_GROUP_BYTES = 2**19
_CACHED_GROUPS = 8
# Target number of partition key values per core. When there are few buckets, each is split to reach this target.
_LANES_PER_CORE = 16


def build_replay_transport(
    responses_df: DataFrame, param_names: Sequence[str], folder: str
) -> "Replay":
    """Build a replay transport from the ``endpoint``, ``http_status``, ``body`` and ``param_names`` columns.

    The input must have one row per request; unknown requests get a 404. Rows are written to ``folder``, which must
    be a new directory on shared storage. An unreadable bucket fails the job.
    """
    scan_params = [name for name in param_names if name not in TOKEN_PARAMETERS]
    tokens = [name for name in param_names if name in TOKEN_PARAMETERS]
    keyed_df = responses_df.select(
        _request_key_column(scan_params),
        _request_key_column(scan_params + tokens),
        "http_status",
        "body",
    )
    total_bytes = F.sum(F.octet_length(F.concat_ws("", "address", "body")))
    df, metrics = materialize_with_metrics(
        keyed_df.toDF("scan", "address", "http_status", "body"), size=total_bytes
    )
    num_buckets = math.ceil((metrics["size"] or 1) / BUCKET_BYTES)

    # Add a placeholder row with a null request key to every bucket, so a missing bucket always indicates an error.
    placeholders_df = df.sparkSession.range(0, num_buckets, 1, 1).toDF("bucket")
    bucketed_df = (
        df.withColumn("bucket", F.crc32("scan") % num_buckets)
        .drop("scan")
        .unionByName(placeholders_df, True)
    )
    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions(
        "bucket", "address"
    )
    sorted_df.write.option("parquet.block.size", _GROUP_BYTES).partitionBy(
        "bucket"
    ).parquet(folder)
    return Replay(
        qualify_path(df.sparkSession, folder), scan_params, tokens, num_buckets
    )


class Replay:
    """Transport that serves stored responses. Each task caches one bucket's key index and a few of its row groups."""

    def __init__(
        self,
        folder: str,
        scan_params: Sequence[str],
        tokens: Sequence[str],
        num_buckets: int,
    ) -> None:
        self._folder = folder
        self._scan = scan_params
        self._tokens = tokens
        self._buckets = num_buckets
        self._open: dict[int, _Bucket] = {}

    def locality(self, work: DataFrame) -> tuple[Column, Column] | None:
        """Return the partition key and sort key for ``work``, or None if it lacks a scan parameter column."""
        if not set(self._scan) <= set(work.columns):
            return None
        num_cores = work.sparkSession.sparkContext.defaultParallelism
        scan_key = _request_key_column(self._scan)
        num_shards = self._buckets * math.ceil(
            _LANES_PER_CORE * num_cores / self._buckets
        )
        return F.crc32(scan_key) % num_shards, F.struct(
            F.crc32(scan_key) % self._buckets, scan_key
        )

    def __call__(self, request: Request) -> Response:
        try:
            scan_key = _spelled(
                [request.path, *[request.params[name] for name in self._scan]]
            )
            bucket_id = zlib.crc32(scan_key.encode()) % self._buckets
            if bucket_id not in self._open:
                self._open = {bucket_id: _Bucket(f"{self._folder}/bucket={bucket_id}")}
            return self._open[bucket_id].answer(
                scan_key + _spelled([request.params[name] for name in self._tokens])
            )
        except Exception as error:
            raise FatalTransportError(
                f"The responses in {self._folder} cannot be replayed"
            ) from error


class _Bucket:
    def __init__(self, folder: str) -> None:
        fs, path = resolve_arrow_path(folder)
        file_paths = [
            info.path
            for info in fs.get_file_info(FileSelector(path))
            if info.extension == "parquet"
        ]
        if not file_paths:
            raise FileNotFoundError(folder)
        self._places = {
            request_key: (file, group, row_index)
            for file in (
                parquet.ParquetFile(file_path, filesystem=fs)
                for file_path in file_paths
            )
            for group in range(file.num_row_groups)
            for row_index, request_key in enumerate(
                file.read_row_group(group, ["address"], use_threads=False)[
                    0
                ].to_pylist()
            )
        }
        self._group = lru_cache(_CACHED_GROUPS)(self._read_group)

    def answer(self, request_key: str) -> Response:
        if request_key not in self._places:
            return Response(404)
        file, group, row_index = self._places[request_key]
        responses = self._group(file, group)
        return Response(
            responses["http_status"][row_index].as_py(),
            responses["body"][row_index].as_py(),
        )

    @staticmethod
    def _read_group(file: parquet.ParquetFile, group: int) -> pa.Table:
        return file.read_row_group(group, ["http_status", "body"], use_threads=False)


def _request_key_column(param_names: Sequence[str]) -> Column:
    """Build a key from the endpoint and the given parameters, using the same encoding as ``_spelled``."""
    values = [F.col(name).cast("string") for name in ("endpoint", *param_names)]
    return F.concat(
        *[
            F.coalesce(F.concat(F.length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        ]
    )


def _spelled(values: Sequence[object]) -> str:
    return "".join(
        "-" if value is None else f"{len(str(value))}:{value}" for value in values
    )
