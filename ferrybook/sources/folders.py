"""Read the text files under a folder with Spark's native reader, from any file system configured for the session.

The reader splits large files, decompresses compressed ones, and reports each line's file and split. This module works
around three of its limitations: it skips names that start with an underscore or a dot, it returns no rows for an
empty file, and it strips the byte order mark (BOM) and doesn't report whether the file has a trailing newline.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrybook.functions.times import to_utc
from ferrybook.operators.batch_apply import iter_arrow_runs
from ferrybook.operators.joins import attach, broadcast_if_small, exclude_keys
from ferrybook.paths import resolve_hadoop_path
from ferrybook.session import materialize, materialize_with_metrics, get_tuning_setting

# Files that Spark and this library write alongside their output: markers, logs, checksums and partial files.
_METADATA_FILE_PATTERN = re.compile(
    r"(?:^|/)(?:_SUCCESS\Z|\.[^/]+\.(?:crc|part)\Z|_(?:temporary|spark_metadata)(?:/|\Z))"
)
_HIDDEN_PATH_PATTERN = re.compile(r"(?:^|/)(?:\.[^/]*|_[^/=]*)\Z")
_COMPRESSED_FILE_PATTERN = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class _ScanSpec:
    """Paths and options for Spark's reader, plus the expression that derives ``object_key`` from a file ``path``."""

    spark: SparkSession
    paths: list[str]
    options: dict[str, str]
    object_key: Column

    def read(self, separator: str = "\n") -> DataFrame:
        return self.spark.read.options(**self.options, recursiveFileLookup=True).text(
            self.paths, lineSep=separator
        )

    def keyed(self, df: DataFrame) -> DataFrame:
        """Replace the ``uri`` column with the file's ``object_key``."""
        encoded_path = F.replace(
            F.regexp_replace("uri", "^[^/]*(?://[^/]*)?", ""), F.lit("+"), F.lit("%2B")
        )
        with_path = df.withColumn("path", F.url_decode(encoded_path))
        return with_path.withColumn("object_key", self.object_key).drop("uri", "path")


class Folder:
    """Files under a location whose ``object_key`` starts with ``prefix`` and satisfies the ``wanted`` predicate."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        prefix: str = "",
        wanted: Column | None = None,
    ) -> None:
        fs, root = resolve_hadoop_path(spark, location)
        _, scan_root = resolve_hadoop_path(
            spark, posixpath.join(location, posixpath.dirname(prefix))
        )
        root_length = len(root.toUri().getPath().rstrip("/")) + 1
        pattern = _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", scan_root.toString())
        self._spark = spark
        self._wanted = F.col("object_key").startswith(prefix) & (
            F.lit(True) if wanted is None else wanted
        )
        self._scans = [
            _ScanSpec(
                spark,
                [pattern] * fs.exists(scan_root),
                {},
                F.substr("path", F.lit(root_length + 1)),
            )
        ]
        if hidden_entries := dict(_list_hidden_entries(spark, pattern, root_length)):
            self._scans.append(_mount_hidden_entries(spark, hidden_entries))

    def keys(self) -> DataFrame:
        """Return the ``object_key`` of every file, including empty ones. Spark's file listing stays in the JVM."""
        jvm, key_dfs = self._spark._jvm, []
        for scan in self._scans:
            uris = jvm.scala.Predef.genericWrapArray(
                scan.read()._jdf.inputFiles()
            ).toSeq()
            dataset = self._spark._jsparkSession.createDataset(
                uris, jvm.org.apache.spark.sql.Encoders.STRING()
            )
            key_dfs.append(
                scan.keyed(DataFrame(dataset.toDF(), self._spark).toDF("uri"))
            )
        return reduce(DataFrame.union, key_dfs).where(self._wanted)

    def lines(self, separator: str = "\n") -> DataFrame:
        """Return each ``line`` in read order with its file's key, modification time, ``size`` and split ``start``.

        Excluded files are never opened, because Spark pushes path filters down to its file listing.
        """
        columns = [
            "_metadata.file_path",
            to_utc(F.col("_metadata.file_modification_time")),
            "_metadata.file_size",
            "_metadata.file_block_start",
            "value",
        ]
        column_names = ("uri", "modified_at", "size", "start", "line")
        line_dfs = (
            scan.keyed(scan.read(separator).select(*columns).toDF(*column_names))
            for scan in self._scans
        )
        return reduce(DataFrame.union, line_dfs).where(self._wanted)

    def pieces(self) -> DataFrame:
        """Return ``text`` chunks that reconstruct each non-empty file when concatenated in ``piece_no`` order.

        Each file starts with chunk 0, and every chunk but the last ends in LF. The text is not shuffled. Chunks are
        materialized because splits depend on cluster size and could differ between reads. Only the BOM of a
        compressed file is lost.
        """
        is_compressed = F.col("object_key").rlike(_COMPRESSED_FILE_PATTERN)
        concatenated = _concat_lines_into_chunks(
            self.lines(), get_tuning_setting(self._spark, "pieceBytes")
        )
        chunks, metrics = materialize_with_metrics(
            concatenated, compressed=F.count_if(is_compressed)
        )
        file_stats = chunks.groupBy("object_key").agg(
            F.max("piece_no").alias("last_no"),
            F.sum(F.length("content")).alias("bytes"),
            F.max(F.when(~is_compressed, F.col("size"))).alias("size"),
        )
        if metrics["compressed"]:
            file_stats = self._with_unpacked_sizes(
                file_stats, chunks.where(is_compressed)
            )
        file_stats, _ = broadcast_if_small(
            materialize(
                file_stats.selectExpr("object_key", "last_no", "size - bytes AS unread")
            )
        )

        # `unread` is the file size minus the chunk bytes: a stripped BOM adds 3 and an appended LF subtracts 1.
        # If the text still starts with a BOM, the file had two.
        text = F.make_valid_utf8(F.col("content").cast("string"))
        had_bom = (F.col("piece_no") == 0) & (
            F.col("unread").isin(2, 3) | text.startswith(_BYTE_ORDER_MARK)
        )
        has_extra_newline = F.expr("piece_no = last_no AND unread IN (-1, 2)")
        trimmed = F.substr(
            "content", F.lit(1), F.length("content") - has_extra_newline.cast("int")
        )
        restored = attach(chunks, file_stats, ["object_key"]).withColumn(
            "content", trimmed
        )
        original_text = F.concat_ws("", F.when(had_bom, _BYTE_ORDER_MARK), text).alias(
            "text"
        )
        return restored.select("object_key", "modified_at", "piece_no", original_text)

    def pieces_of_all(self) -> DataFrame:
        """Return the chunks from ``pieces`` without ``modified_at``, plus an empty chunk for each empty file."""
        chunks = self.pieces().drop("modified_at")
        empty_files = exclude_keys(
            self.keys().distinct(), chunks.where("piece_no = 0"), ["object_key"]
        )
        return chunks.union(empty_files.selectExpr("object_key", "0", "''"))

    def _with_unpacked_sizes(
        self, file_stats: DataFrame, compressed_chunks: DataFrame
    ) -> DataFrame:
        """Fill in the uncompressed ``size`` of compressed files, excluding any BOM, using a second scan.

        The reader doesn't report whether a file ends with the line separator. When split on a common character
        instead of LF, a file's byte count exceeds that of the first scan if and only if it ends in LF.
        """
        sample_chars = F.regexp_extract_all(
            F.expr("string(substr(content, 1, 100))"), F.lit("[ -~]"), 0
        )
        common_char = (
            compressed_chunks.select(F.explode(sample_chars))
            .agg(F.mode("col", deterministic=True))
            .first()[0]
        )
        rescanned = self.lines(common_char or " ").where(
            F.col("object_key").rlike(_COMPRESSED_FILE_PATTERN)
        )
        byte_counts = rescanned.groupBy("object_key").agg(
            F.sum(F.octet_length("line") + 1).alias("recut_bytes")
        )
        size = F.expr("coalesce(size, IF(recut_bytes > bytes, bytes, bytes - 1))")
        return file_stats.join(byte_counts, "object_key", "left").withColumn(
            "size", size
        )


def _list_hidden_entries(
    spark: SparkSession, pattern: str, root_length: int
) -> Iterator[tuple[str, str]]:
    """Yield the key and URI of each non-metadata file or folder that Spark would skip, globbing one level at a time."""
    for depth in count():
        fs, level_glob = resolve_hadoop_path(spark, pattern + "/*" * (depth + 1))
        if not fs.globStatus(level_glob):
            return
        for status in fs.globStatus(
            resolve_hadoop_path(spark, f"{pattern}{'/*' * depth}/[._]*")[1]
        ):
            uri = status.getPath().toUri()
            key = uri.getPath()[root_length:]
            if _HIDDEN_PATH_PATTERN.search(key) and not _METADATA_FILE_PATTERN.search(
                key
            ):
                yield key, uri.toString()


def _mount_hidden_entries(
    spark: SparkSession, uris_by_key: dict[str, str]
) -> _ScanSpec:
    """Mount hidden files and folders under numeric names in a ViewFs mount table scoped to this scan."""
    mount_table = uuid.uuid4().hex
    names = [
        f"{index}{''.join(re.findall(_COMPRESSED_FILE_PATTERN, key))}"
        for index, key in enumerate(uris_by_key)
    ]
    links = {
        f"fs.viewfs.mounttable.{mount_table}.link./{name}": uri
        for name, uri in zip(names, uris_by_key.values())
    }
    mount_index, subpath = (
        F.regexp_extract("path", r"(?s)^/(\d+)[^/]*(.*)", group) for group in (1, 2)
    )
    object_key = F.concat(F.lit(list(uris_by_key))[mount_index.cast("int")], subpath)
    paths = [f"viewfs://{mount_table}/{name}" for name in names]
    return _ScanSpec(
        spark, paths, {**links, "fs.viewfs.impl.disable.cache": "true"}, object_key
    )


def _concat_lines_into_chunks(lines: DataFrame, chunk_bytes: int) -> DataFrame:
    """Concatenate consecutive lines of each split into chunks of binary ``content``, with an LF after every line.

    ``piece_no`` is the split's start offset plus the bytes read from it so far. Every split after the first skips at
    least one byte before its first line, so ``piece_no`` increases monotonically within a file.
    """

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            run
            for batch in batches
            for run in iter_arrow_runs(batch, "object_key", "start")
        )
        for (_, start), split_runs in groupby(
            runs, lambda run: (run["object_key"][0], run["start"][0].as_py())
        ):
            offset = start + (start > 0)
            for run in split_runs:
                line_sizes = (
                    pc.binary_length(run["line"]).to_numpy().astype(np.int64) + 1
                )
                numbered = run.append_column(
                    "piece",
                    pa.array((np.cumsum(line_sizes) - line_sizes) // chunk_bytes),
                )
                for chunk in iter_arrow_runs(numbered, "piece"):
                    content = pc.binary_join(
                        pa.ListArray.from_arrays([0, len(chunk)], chunk["line"]), b"\n"
                    )
                    content = pc.binary_join_element_wise(content, b"", b"\n")
                    file_metadata = chunk.select(["object_key", "modified_at", "size"])[
                        :1
                    ]
                    yield file_metadata.append_column(
                        "piece_no", pa.array([offset])
                    ).append_column("content", content)
                    offset += pc.binary_length(content)[0].as_py()

    schema = "object_key string, modified_at timestamp_ntz, size bigint, piece_no bigint, content binary"
    return lines.withColumn("line", F.col("line").cast("binary")).mapInArrow(
        build_chunks, schema
    )
