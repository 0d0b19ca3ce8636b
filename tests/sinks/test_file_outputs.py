import csv
import gzip
import hashlib
import json
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import AnalysisException

from ferrybook.sinks import exports
from ferrybook.sinks.named_files import write_named_files
from ferrybook.sinks.unload import TextFormat, read_unloaded, unload, unload_with_header
from tests.support import at, row_multiset, run_and_count_jobs, collect_rows

# Synthetic test strings built from characters that have special meaning in file formats.
EDGE_CASE_FRAGMENTS = [
    "",
    "\ufeff",
    "|",
    ",",
    '"',
    "\\",
    "N",
    "n",
    "134",
    "NULL",
    "\r",
    "\n",
    " ",
    "\t",
    "#",
    "\0",
    "🌿",
    "\u2028",
]
TEXTS = [
    None,
    *dict.fromkeys("".join(parts) for parts in product(EDGE_CASE_FRAGMENTS, repeat=3)),
]


def list_part_files(directory):
    return sorted(directory.glob("part-*"))


@pytest.mark.parametrize(
    "text_format",
    [TextFormat(), TextFormat("\t", "NULL", "gzip")],
    ids=["pipes", "tabs"],
)
def test_unload_round_trip_is_lossless(spark, frame, tmp_path, text_format):
    df = frame("text string", ("\ufefffirst",), *[(text,) for text in TEXTS])
    unload(df, f"{tmp_path}/k", text_format)
    assert collect_rows(
        read_unloaded(spark, f"{tmp_path}/k", df.schema, text_format)
    ) == collect_rows(df)


def test_unload_to_existing_path_requires_overwrite_and_removes_stale_part_files(
    spark, frame, tmp_path
):
    unload(spark.range(0, 50, 1, 5), f"{tmp_path}/k")
    values = (
        Decimal("-0.75"),
        date(1, 1, 1),
        at("1969-12-31 23:59:59.000001"),
        False,
        0.1,
    )
    df = frame(
        "m decimal(18,2), d date, t timestamp_ntz, b boolean, x double", values, {}
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        unload(df, f"{tmp_path}/k")
    unload(df, f"{tmp_path}/k", overwrite=True)
    assert collect_rows(
        read_unloaded(spark, f"{tmp_path}/k", df.schema)
    ) == collect_rows(df)


@pytest.mark.parametrize(
    ("compression", "unpack"), [("none", bytes), ("gzip", gzip.decompress)]
)
def test_unload_with_header_writes_header_and_single_ordered_data_file(
    spark, tmp_path, compression, unpack
):
    df = (
        spark.range(0, 500, 1, 7)
        .selectExpr("id", "-id AS minus")
        .repartitionByRange(5, "minus")
    )
    sorted_df = df.sortWithinPartitions("minus")
    unload(df, f"{tmp_path}/k")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        unload_with_header(sorted_df, f"{tmp_path}/k", ["Plus", "Minus sign"])
    unload_with_header(
        sorted_df,
        f"{tmp_path}/k",
        ["Plus", "Minus sign"],
        TextFormat(compression=compression),
        True,
    )
    [header_file], [data_file] = list_part_files(
        tmp_path / "k_header_"
    ), list_part_files(tmp_path / "k_query_")
    assert unpack(header_file.read_bytes()) == b"Plus|Minus sign\n"
    assert unpack(data_file.read_bytes()).decode() == "".join(
        f"{n}|{-n}\n" for n in reversed(range(500))
    )
    with pytest.raises(ValueError, match="labels"):
        unload_with_header(df, f"{tmp_path}/k", ["Only one"])


def test_csv_export_preserves_text_except_newlines(spark, frame, tmp_path):
    df = frame(
        "text string, n bigint", *[(text, n or None) for n, text in enumerate(TEXTS)]
    ).repartition(2)
    exports.write_export(df, f"{tmp_path}/out", "CSV")
    expected = [
        ((text or "").replace("\r\n", "").replace("\n", ""), n)
        for n, text in enumerate(TEXTS)
    ]
    actual_df = exports.read_export(spark, f"{tmp_path}/out", "csv", df.schema)
    assert collect_rows(actual_df) == row_multiset(
        *[(text or None, n or None) for text, n in expected]
    )

    stdlib_rows = []
    for path in list_part_files(tmp_path / "out"):
        with path.open(newline="") as file:
            stdlib_rows += [
                (row["text"], int(row["n"] or 0)) for row in csv.DictReader(file)
            ]
    assert row_multiset(*stdlib_rows) == row_multiset(*expected)


@pytest.mark.parametrize("format_name", ["json", "NdJson"])
def test_json_export_preserves_all_values_and_null_fields(
    spark, frame, tmp_path, format_name
):
    df = frame("text string", *[(text,) for text in TEXTS]).repartition(3)
    exports.write_export(df, f"{tmp_path}/out", format_name)
    assert collect_rows(
        exports.read_export(spark, f"{tmp_path}/out", format_name, df.schema)
    ) == collect_rows(df)

    contents = [path.read_bytes() for path in list_part_files(tmp_path / "out")]
    if format_name == "json":
        records = [record for content in contents for record in json.loads(content)]
    else:
        records = [
            json.loads(line) for content in contents for line in content.splitlines()
        ]
    assert row_multiset(*[(record["text"],) for record in records]) == collect_rows(df)


def test_unsupported_format_raises_value_error(spark, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        exports.write_export(spark.range(1), f"{tmp_path}/out", "xlsx")


def test_empty_results_write_nothing(spark, tmp_path, caplog):
    assert (
        exports.write_results(
            spark.range(0, 2, 1, 1).selectExpr("id", "'a|b' AS text"), f"{tmp_path}/out"
        )
        == 2
    )
    assert exports.write_results(spark.range(0), f"{tmp_path}/out", overwrite=True) == 0
    assert [path.read_text() for path in list_part_files(tmp_path / "out")] == [
        'id|text\n0|"a|b"\n1|"a|b"\n'
    ]
    assert "No results" in caplog.text


def test_write_results_counts_rows_without_extra_spark_job(spark, tmp_path):
    assert run_and_count_jobs(
        spark, lambda: exports.write_results(spark.range(500), f"{tmp_path}/out")
    ) == (500, 2)


def test_write_named_files_concatenates_chunks_in_order(frame, tmp_path):
    chunks_df = frame(
        "file_name string, place int, text string",
        ("a.gz", 2, "é"),
        ("b.txt", 1, ""),
        ("a.gz", 1, "x\r"),
    )
    expected_manifest = [
        ("a.gz", 4, hashlib.sha256("x\ré".encode()).hexdigest()),
        ("b.txt", 0, hashlib.sha256().hexdigest()),
    ]
    assert collect_rows(
        write_named_files(chunks_df, str(tmp_path / "out"))
    ) == row_multiset(*expected_manifest)
    file_contents = {
        path.name: path.read_bytes() for path in (tmp_path / "out").iterdir()
    }
    assert file_contents == {"a.gz": "x\ré".encode(), "b.txt": b""}
