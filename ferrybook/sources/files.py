"""Read UTF-8 text files from a folder, or from a table that stores one file per row.

Files are identified by ``object_key``, their path relative to the location. Delimited files follow RFC 4180:
double-quoted fields may contain the delimiter, doubled quotes and line breaks; lines end in LF or CRLF.
A quote opens a quoted field only at the start of the field, and an unterminated field extends to the end of the file.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrybook.functions.delimited import split_fields, split_records
from ferrybook.functions.parsing import parse_as
from ferrybook.functions.text import empty_to_null
from ferrybook.operators.joins import attach, broadcast_if_small
from ferrybook.session import configure, materialize
from ferrybook.sources.dataset import SCHEMAS
from ferrybook.sources.folders import Folder

FILE_COLUMNS = ("object_key", "modified_at")

# A record must fit in a single column value. A longer record indicates an unterminated quote and raises an error.
MAX_RECORD_BYTES = 2**30


@dataclass(frozen=True)
class FileTable:
    """Files stored as rows of ``object_key``, ``modified_at`` and ``file_text``."""

    files: DataFrame

    def is_empty(self) -> bool:
        return self.files.isEmpty()

    def pieces(self) -> DataFrame:
        """Return ``text`` chunks that reconstruct each file when concatenated in ``piece_no`` order."""
        return self.files.selectExpr("object_key", "0 AS piece_no", "file_text AS text")

    def lines(self) -> DataFrame:
        """Return one row per non-empty ``line``, splitting on LF and stripping a leading byte order mark."""
        text = F.col("file_text")
        without_bom = F.when(
            text.startswith("\ufeff"), F.substr(text, F.lit(2))
        ).otherwise(text)
        return self.files.select(
            *FILE_COLUMNS, F.explode(F.split(without_bom, "\n")).alias("line")
        ).where("line <> ''")

    def records(self, delimiter: str) -> DataFrame:
        """Return one row per non-blank data record, with its ``fields`` and its file's header ``labels``."""
        split_df = self.files.select(
            *FILE_COLUMNS, split_records(F.col("file_text"), delimiter).alias("records")
        )
        with_header = split_df.withColumn(
            "labels", split_fields(F.get("records", 0), delimiter)
        )
        data_rows = with_header.withColumn(
            "record", F.explode(F.slice("records", 2, F.array_size("records")))
        )
        return data_rows.select(
            *FILE_COLUMNS,
            "labels",
            split_fields(F.col("record"), delimiter).alias("fields"),
        )


@dataclass(frozen=True)
class FileFolder:
    """Files in a folder, with the same interface as ``FileTable``. Files of any size are read in chunks."""

    folder: Folder

    def is_empty(self) -> bool:
        return self.folder.keys().isEmpty()

    def pieces(self) -> DataFrame:
        return self.folder.pieces_of_all()

    def lines(self) -> DataFrame:
        return (
            self.folder.lines()
            .select(*FILE_COLUMNS, F.make_valid_utf8("line").alias("line"))
            .where("line <> ''")
        )

    def records(self, delimiter: str) -> DataFrame:
        blocks = _parse_record_blocks(self.folder.pieces(), delimiter)
        header = F.min(
            F.struct(
                "place", split_fields(F.get("records", 0), delimiter).alias("labels")
            )
        ).alias("header")
        headers_df, _ = broadcast_if_small(
            materialize(blocks.groupBy("object_key").agg(header))
        )
        data_start = F.when(F.col("place") == F.col("header.place"), 2).otherwise(1)
        record = F.explode(F.slice("records", data_start, F.array_size("records")))
        data_rows = attach(blocks, headers_df, ["object_key"]).withColumn(
            "record", record
        )
        return data_rows.select(
            *FILE_COLUMNS,
            "header.labels",
            split_fields(F.col("record"), delimiter).alias("fields"),
        )


Files = FileTable | FileFolder


def open_files(
    spark: SparkSession, location: str, prefix: str = "", pattern: str = ""
) -> Files:
    """Open the files at ``location`` whose key starts with ``prefix`` and contains a match for ``pattern``.

    A location ending in ``.parquet`` is read as a table of files, and any other as a folder. It is not
    an error if no files match.
    """
    configure(spark)
    key_filter = F.col("object_key").startswith(prefix) & F.col("object_key").rlike(
        pattern
    )
    location = location.rstrip("/")
    if location.endswith(".parquet"):
        return FileTable(
            spark.read.schema(SCHEMAS["landed_files"])
            .parquet(location)
            .where(key_filter)
        )
    return FileFolder(Folder(spark, location, prefix, key_filter))


def read_csv_by_position(
    files: Files, delimiter: str, column_names: Sequence[str]
) -> DataFrame:
    """Read the leading fields of each record as string columns. Empty and missing fields are null."""
    columns = [
        empty_to_null(F.get("fields", index)).alias(name)
        for index, name in enumerate(column_names)
    ]
    return files.records(delimiter).select(*FILE_COLUMNS, *columns)


def read_csv_by_header(
    files: Files, delimiter: str, column_mapping: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Read typed columns using each file's own header. ``column_mapping`` maps a label to a column name and type.

    Missing labels, empty fields and values that cannot be parsed as their type all produce null.
    """
    columns = []
    for label, (name, type_name) in column_mapping.items():
        raw_value = F.get("fields", F.array_position("labels", label).cast("int") - 1)
        columns.append(parse_as(empty_to_null(raw_value), type_name).alias(name))
    return files.records(delimiter).select("object_key", *columns)


def parse_columns(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse string columns into the schema's types and add a ``fault`` column describing the first parse error."""
    parsed_columns = {}
    errors = [F.lit(None).cast("string")]
    for field in schema:
        raw_value = F.col(field.name)
        type_name = field.dataType.simpleString()
        if type_name != "string":
            parsed_columns[field.name] = parse_as(raw_value, type_name)
            parse_failed = raw_value.isNotNull() & parsed_columns[field.name].isNull()
            errors.append(
                F.when(
                    parse_failed,
                    F.concat(F.lit(f"{field.name} is no {type_name}: "), raw_value),
                )
            )
    return raw_df.withColumns({**parsed_columns, "fault": F.coalesce(*errors)})


def _parse_record_blocks(chunks: DataFrame, delimiter: str) -> DataFrame:
    """Parse chunks into non-empty arrays of complete ``records``, with ``place`` giving their order within a file.

    A chunk that starts inside a quoted field is prefixed with an opening quote, so the same grammar parses every
    chunk. Only fragments of records that cross a chunk boundary are shuffled.
    """
    quote_states, _ = broadcast_if_small(
        materialize(_resolve_quote_states(chunks, delimiter))
    )
    with_state = attach(chunks, quote_states, ["object_key", "piece_no"]).fillna(
        0, ["continues", "begins"]
    )
    prefix = (
        F.when(F.col("continues") == 1, '"')
        .when(F.col("piece_no") > 0, "\n")
        .otherwise("")
    )
    split_df = materialize(
        with_state.withColumn(
            "records", split_records(F.concat(prefix, "text"), delimiter)
        ).drop("text")
    )

    complete_records = split_df.selectExpr(
        *FILE_COLUMNS,
        "2 * piece_no AS place",
        "slice(records, 1 + continues, size(records) - continues - begins) AS records",
    )
    first_fragments = split_df.where("begins = 1").selectExpr(
        *FILE_COLUMNS,
        "piece_no AS begun_in",
        "piece_no",
        "element_at(records, -1) AS text",
    )
    continuations = split_df.where("continues = 1").selectExpr(
        *FILE_COLUMNS, "begun_in", "piece_no", "substring(records[0], 2)"
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("piece_no", "text")))["text"], ""
    )
    reassembled = (
        first_fragments.union(continuations)
        .groupBy(*FILE_COLUMNS, 2 * F.col("begun_in") + 1)
        .agg(F.array(record_text))
    )
    return complete_records.where("size(records) > 0").union(reassembled)


def _resolve_quote_states(chunks: DataFrame, delimiter: str) -> DataFrame:
    """Find the chunks that contain part of a record spanning multiple chunks.

    ``continues`` is set if a chunk's first record started in the earlier chunk ``begun_in``, and ``begins`` is set if
    its last record starts in this chunk and extends past its end.

    Each chunk is parsed twice, starting outside and inside quotes. It either preserves the quote state, toggles it, or
    sets it unconditionally, so a running count over one summary row per chunk gives every chunk's starting state.
    """
    prefixes = {
        "outside": F.when(F.col("piece_no") > 0, "\n").otherwise(""),
        "inside": F.lit('"'),
    }
    trial_parses = {
        name: split_records(F.concat(prefix, "text", F.lit("\nend")), delimiter)
        for name, prefix in prefixes.items()
    }
    transitions = chunks.withColumns(trial_parses).selectExpr(
        "object_key",
        "piece_no",
        "octet_length(text) AS bytes",
        "int(element_at(outside, -1) <> 'end') AS opens",
        "int(element_at(inside, -1) <> 'end') AS stays_open",
        "size(inside) = 1 AS is_one_record",
    )
    file_window = Window.partitionBy("object_key").orderBy("piece_no")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    last_reset = F.last(
        F.expr("IF(opens = stays_open, opens + flips, NULL)"), ignorenulls=True
    ).over(preceding_window)
    states = (
        transitions.withColumn(
            "flips", F.count_if(F.expr("opens > stays_open")).over(preceding_window)
        )
        .withColumn(
            "continues", ((F.zeroifnull(last_reset) + F.col("flips")) % 2).cast("int")
        )
        .withColumn(
            "begins",
            F.expr("IF(continues = 0, opens, IF(is_one_record, 0, stays_open))"),
        )
        .withColumn(
            "begun_in",
            F.max(F.expr("IF(begins = 1, piece_no, NULL)")).over(preceding_window),
        )
    )
    spanned_bytes = F.expr(
        "sum(IF(continues = 1 AND is_one_record, bytes, 0)) OVER (PARTITION BY object_key, begun_in)"
    )
    size_error = F.raise_error(
        F.concat("object_key", F.lit(f" has a record of over {MAX_RECORD_BYTES} bytes"))
    )
    validated = states.withColumn(
        "begun_in",
        F.when(spanned_bytes > MAX_RECORD_BYTES, size_error).otherwise(
            F.col("begun_in")
        ),
    )
    return validated.where("continues + begins > 0").select(
        "object_key", "piece_no", "continues", "begins", "begun_in"
    )
