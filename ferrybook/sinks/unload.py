"""Unload query results as delimited text that round-trips losslessly."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ferrybook.functions.delimited import split_unquoted
from ferrybook.paths import qualify_path
from ferrybook.session import make_temp_path
from ferrybook.sinks.named_files import concat_segments
from ferrybook.sources.folders import Folder

BODY_SUFFIX = "_query_"
HEADER_SUFFIX = "_header_"


@dataclass(frozen=True)
class TextFormat:
    """PostgreSQL's ``COPY`` text format: no quoting, with backslash escapes for special characters.

    Each row is a single line, so unlike quoted CSV the files are splittable on read.
    """

    delimiter: str = "|"
    null_marker: str = r"\N"
    compression: str = "none"

    def __post_init__(self) -> None:
        if (
            len(self.delimiter) != 1
            or self.delimiter.isalnum()
            or self.delimiter in '\\"\r\n +-.:'
        ):
            raise ValueError(f"{self.delimiter!r} cannot delimit unloaded fields")
        if set(self.null_marker) & {self.delimiter, "\r", "\n"}:
            raise ValueError(f"{self.null_marker!r} cannot mark nulls")

    def line(self, schema: StructType) -> Column:
        """Serialize a row as one line. An empty ``null_marker`` makes nulls and empty strings indistinguishable."""
        columns = []
        for field in schema:
            text = F.col(f"`{field.name}`").cast("string")
            escaped = (
                self._escape(text) if isinstance(field.dataType, StringType) else text
            )
            columns.append(F.coalesce(escaped, F.lit(self.null_marker)))
        return F.concat_ws(self.delimiter, *columns)

    def parse(self, lines_df: DataFrame, schema: StructType) -> DataFrame:
        """Parse the lines in the ``value`` column into rows matching ``schema``."""
        columns = []
        for index, field in enumerate(schema):
            text = F.nullif(F.col("fields")[index], F.lit(self.null_marker))
            value = (
                self._unescape(text) if isinstance(field.dataType, StringType) else text
            )
            columns.append(value.cast(field.dataType).alias(field.name))
        return lines_df.select(
            split_unquoted(F.col("value"), self.delimiter).alias("fields")
        ).select(*columns)

    def _escapes(self) -> dict[str, str]:
        """Map special characters to their escape sequences.

        The backslash comes first and no sequence contains another, so plain replacements can reverse the escaping.
        """
        octal = {
            character: _octal_escape(character)
            for character in ("\\", self.delimiter, "\ufeff")
        }
        return {**octal, "\n": r"\n", "\r": r"\r"}

    def _marker_is_plain_text(self) -> bool:
        return bool(self.null_marker) and "\\" not in self.null_marker

    def _escape(self, text: Column) -> Column:
        escaped = text
        for character, escape in self._escapes().items():
            escaped = F.replace(escaped, F.lit(character), F.lit(escape))
        if self._marker_is_plain_text():
            return F.when(
                text == self.null_marker, _octal_escape(self.null_marker)
            ).otherwise(escaped)
        return escaped

    def _unescape(self, text: Column) -> Column:
        if self._marker_is_plain_text():
            text = F.replace(
                text, F.lit(_octal_escape(self.null_marker)), F.lit(self.null_marker)
            )
        for character, escape in reversed(self._escapes().items()):
            text = F.replace(text, F.lit(escape), F.lit(character))
        return text


def _octal_escape(text: str) -> str:
    return "".join(f"\\{byte:03o}" for byte in text.encode())


PIPE_DELIMITED = TextFormat()


def unload(
    df: DataFrame,
    prefix: str,
    text_format: TextFormat = PIPE_DELIMITED,
    overwrite: bool = False,
) -> None:
    """Write ``df`` in parallel as part files under ``<prefix>_query_``.

    Existing output raises an error, or is fully replaced if ``overwrite`` is set. Files from different runs never mix.
    """
    _write_lines(
        df.select(text_format.line(df.schema)),
        prefix + BODY_SUFFIX,
        text_format,
        overwrite,
    )


def unload_with_header(
    df: DataFrame,
    prefix: str,
    labels: Sequence[str],
    text_format: TextFormat = PIPE_DELIMITED,
    overwrite: bool = False,
) -> None:
    """Write ``df`` under ``<prefix>_query_``, preserving row order, and the header under ``<prefix>_header_``.

    The body is a single file regardless of size. Part files are formatted and compressed in parallel, without a
    shuffle, and then concatenated byte for byte.
    """
    if len(labels) != len(df.columns):
        raise ValueError(
            f"The labels {list(labels)} don't match the columns {df.columns}"
        )
    _write_single_file(
        df.select(text_format.line(df.schema)),
        prefix + BODY_SUFFIX,
        text_format,
        overwrite,
    )
    header_df = (
        df.sparkSession.range(0, 1, 1, 1).select(*map(F.lit, labels)).toDF(*df.columns)
    )
    _write_lines(
        header_df.select(text_format.line(header_df.schema)),
        prefix + HEADER_SUFFIX,
        text_format,
        overwrite,
    )


def read_unloaded(
    spark: SparkSession,
    prefix: str,
    schema: StructType,
    text_format: TextFormat = PIPE_DELIMITED,
) -> DataFrame:
    """Read back the rows that were unloaded under ``prefix``."""
    return text_format.parse(
        spark.read.text(prefix + BODY_SUFFIX, lineSep="\n"), schema
    )


def _write_lines(
    lines_df: DataFrame, path: str, text_format: TextFormat, overwrite: bool
) -> None:
    lines_df.write.mode(_save_mode(overwrite)).text(
        path, compression=text_format.compression
    )


def _write_single_file(
    lines_df: DataFrame, path: str, text_format: TextFormat, overwrite: bool
) -> None:
    spark = lines_df.sparkSession
    parts_dir = qualify_path(spark, make_temp_path(spark, "parts"))
    lines_df.write.option("maxRecordsPerFile", 0).text(
        parts_dir, compression=text_format.compression
    )
    segments_df = (
        Folder(spark, parts_dir)
        .keys()
        .select(
            F.concat(
                F.lit("part-00000"), F.regexp_extract("object_key", r"\..*", 0)
            ).alias("file_name"),
            F.regexp_extract("object_key", r"\d+", 0).cast("bigint").alias("place"),
            F.concat(F.lit(f"{parts_dir}/"), "object_key").alias("uri"),
            F.lit(0).alias("start"),
            F.lit(None).cast("bigint").alias("length"),
        )
    )
    # An empty partitioned write applies Spark's save mode and creates the output directory without any files.
    writer = (
        spark.range(0, 0, 1, 1).withColumn("line", F.lit("")).write.partitionBy("id")
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).mode(
        _save_mode(overwrite)
    ).text(path)
    concat_segments(segments_df, path)


def _save_mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "error"
