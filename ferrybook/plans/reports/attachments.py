"""Assemble unloaded reports into email attachments and list their recipients. This module sends no email."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrybook.functions.text import encode_path_segment, split_addresses
from ferrybook.operators.latest import get_latest_batch_per_key
from ferrybook.operators.running import OrderedGroups, preceding_sum
from ferrybook.session import materialize
from ferrybook.sinks.named_files import write_named_files
from ferrybook.sinks.unload import BODY_SUFFIX, HEADER_SUFFIX
from ferrybook.sources.files import open_files

_NUMBERED_PART = r"\d+\z"
_ANY_PART = r"(?:\d+|/part-[^/]+)\z"
BODY_PATTERN = BODY_SUFFIX + _NUMBERED_PART


def assemble_reports(
    spark: SparkSession,
    location: str,
    destination: str,
    extension: str = "csv",
    prefix: str = "",
    part_folders: bool = False,
) -> DataFrame:
    """Write each report to ``<destination>/<report>.<extension>`` and return the numbered lines of all reports.

    An attachment is the report's last header file followed by its body files in object key order. Files are classified
    by key suffix only, so a report name may contain ``_header_``. The suffix ends in a number or, with
    ``part_folders``, may also end in a part file as written by ``unload``. Each report is one file regardless of size.
    """
    part_pattern = _ANY_PART if part_folders else _NUMBERED_PART
    key_pattern = (
        rf"(?s)^{re.escape(prefix)}(.*)(?:{HEADER_SUFFIX}|{BODY_SUFFIX}){part_pattern}"
    )
    chunks = open_files(spark, location, prefix, key_pattern).pieces()
    is_body = F.col("object_key").rlike(BODY_SUFFIX + part_pattern)
    chunks = chunks.withColumns(
        {"report": F.regexp_extract("object_key", key_pattern, 1), "is_body": is_body}
    )
    latest_headers = get_latest_batch_per_key(
        chunks.where("NOT is_body"), ["report"], ["object_key"]
    )
    report_chunks = chunks.where("is_body").unionByName(latest_headers)
    with_sort_key = report_chunks.select(
        "report", F.struct("is_body", "object_key", "piece_no").alias("place"), "text"
    )
    contents = materialize(
        OrderedGroups.of(with_sort_key, ["report"], ["place"])
        .with_columns(
            breaks=F.octet_length("text")
            - F.octet_length(F.replace("text", F.lit("\n")))
        )
        .with_running(earlier_breaks=preceding_sum(F.col("breaks")))
        .rows
    )
    file_name = F.concat(
        encode_path_segment(F.col("report")), F.lit(f".{extension.removeprefix('.')}")
    )
    write_named_files(contents.withColumn("file_name", file_name), destination)
    return _split_into_numbered_lines(contents)


def recipients(reports: DataFrame, key: str, to: str, cc: str, bcc: str) -> DataFrame:
    """Explode each row's address lists, numbering recipients in to, cc, bcc order. ``shown`` is false only for bcc."""
    address_lists = reports.select(
        key, *[split_addresses(F.col(name)) for name in (to, cc, bcc)]
    ).toDF(key, "to", "cc", "bcc")
    with_offsets = address_lists.selectExpr(
        key,
        "size(to) AS to_end",
        "size(to) + size(cc) AS cc_end",
        "concat(to, cc, bcc) AS all",
    )
    return with_offsets.select(
        "*", F.posexplode("all").alias("place", "address")
    ).selectExpr(
        key,
        "place + 1 AS recipient_no",
        "CASE WHEN place < to_end THEN 'to' WHEN place < cc_end THEN 'cc' ELSE 'bcc' END AS kind",
        "address",
        "place < cc_end AS shown",
    )


def _split_into_numbered_lines(chunks: DataFrame) -> DataFrame:
    """Split each chunk into numbered lines. Only its first and last fragments may need merging across chunks."""
    fragments = (
        chunks.select(
            "*", F.posexplode(F.split("text", "\n")).alias("fragment_no", "line")
        )
        .withColumn("line_no", F.expr("earlier_breaks + fragment_no + 1"))
        .withColumn("ends_line", F.expr("fragment_no < breaks"))
    )
    is_whole_line = F.expr("fragment_no > 0 AND ends_line")
    non_empty = F.collect_list(F.when(F.col("line") != "", F.struct("place", "line")))
    boundary_lines = (
        fragments.where(~is_whole_line)
        .groupBy("report", "line_no")
        .agg(
            F.array_join(F.sort_array(non_empty)["line"], "").alias("line"),
            F.bool_or("ends_line").alias("ended"),
        )
        .where("ended OR line <> ''")
    )
    columns = ("report", "line_no", "line")
    return (
        fragments.where(is_whole_line)
        .select(*columns)
        .union(boundary_lines.select(*columns))
    )
