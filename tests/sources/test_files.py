import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ferrybook.sources.files import open_files, read_csv_by_header, read_csv_by_position
from tests.support import (
    at,
    row_multiset,
    get_executed_plan,
    mount_in_new_session,
    collect_rows,
)


@pytest.fixture(
    params=[
        "table",
        "folder",
        "small pieces",
        "small pieces of gzip",
        "small splits of a mount",
    ]
)
def store(request, spark, frame, tmp_path):
    """Return a helper that writes text files to the parametrized storage type and opens them."""

    def write_and_open(contents, prefix=""):
        if request.param == "table":
            rows = [(key, at("2024-01-01"), text) for key, text in contents.items()]
            frame("landed_files", *rows).write.parquet(f"{tmp_path}/files.parquet")
            return open_files(spark, f"{tmp_path}/files.parquet", prefix)
        suffix, compress = (
            (".gz", gzip.compress) if "gzip" in request.param else ("", bytes)
        )
        for key, text in contents.items():
            (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / f"{key}{suffix}").write_bytes(compress(text.encode()))
        if request.param == "folder":
            return open_files(spark, str(tmp_path), prefix)
        if "mount" in request.param:
            session, location = mount_in_new_session(spark, tmp_path)
            session.conf.set("spark.sql.files.maxPartitionBytes", "23")
            session.conf.set("spark.sql.files.maxPartitionNum", "8")
            return open_files(session, location, prefix)
        return open_files(make_small_chunk_session(spark), f"file:{tmp_path}", prefix)

    return write_and_open


def make_small_chunk_session(spark):
    session = spark.newSession()
    session.conf.set("spark.ferrybook.pieceBytes", "5")
    return session


def strip_gz_suffix(df):
    return df.withColumn("object_key", F.regexp_replace("object_key", r"\.gz$", ""))


def test_malformed_csv_parsing_matches_csv_reader(store):
    # Synthetic input with stray and unclosed quotes, blank lines, CRLF and byte order marks at random positions.
    rng = random.Random(7)
    tokens = ["a", "é", "|", '"', '"', '""', "\n", "\n", "\r\n", "\ufeff"]
    contents = {
        str(n): "".join(rng.choices(tokens, k=rng.randint(0, 60))) for n in range(150)
    }
    contents["disk"] = '\ufeffid|size\n1|a\n2|5" disk\n3|b\n4|"never closed\n5|c\n'
    expected = []
    for key, text in contents.items():
        records = list(
            filter(
                None,
                csv.reader(
                    io.StringIO(text.removeprefix("\ufeff"), newline=""), delimiter="|"
                ),
            )
        )
        expected += [(key, records[0], fields) for fields in records[1:]]
    assert collect_rows(
        strip_gz_suffix(store(contents).records("|")), "object_key", "labels", "fields"
    ) == row_multiset(*expected)


def test_oversized_record_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ferrybook.sources.files.MAX_RECORD_BYTES", 50)
    (tmp_path / "open.csv").write_text('id\n"1\n' + "line\n" * 20)
    with pytest.raises(Exception, match="open.csv has a record of over 50 bytes"):
        open_files(make_small_chunk_session(spark), str(tmp_path)).records(",")


def test_quoted_csv_records_round_trip(store):
    rng = random.Random(4)
    rows = [
        (str(n), "".join(rng.choices('ab|"\r\né ', k=rng.randint(1, 12))))
        for n in range(100)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|").writerows([("id", "notes"), *rows])
    files = store(
        {
            "in/a b+c%.csv": buffer.getvalue(),
            "in/header only.csv": "id|notes\n",
            "out/x.csv": "a\nb\n",
        },
        "in/",
    )
    result_df = strip_gz_suffix(read_csv_by_position(files, "|", ["id", "notes"]))
    assert collect_rows(result_df, "object_key", "id", "notes") == row_multiset(
        *[("in/a b+c%.csv", *row) for row in rows]
    )


def test_columns_are_mapped_by_each_file_header(store):
    files = store(
        {
            "1.csv": "\ufeffid,name\n1,a\n\nx,b,surplus\n3\n",
            "2.csv": 'name,other,id\r\n"",z,4',
            "3.csv": "name\nc\n",
        }
    )
    result_df = read_csv_by_header(
        files, ",", {"id": ("key", "int"), "name": ("name", "string")}
    )
    assert collect_rows(result_df, "key", "name") == row_multiset(
        (1, "a"), (None, "b"), (3, None), (4, None), (None, "c")
    )


def test_chunks_reassemble_into_original_files(store):
    contents = {
        "ended": "first line\r\n\n" * 60,
        "open": "first line\n" * 60 + "é",
        "_hidden": "x",
        ".dot/empty": "",
    }
    reassembled = {}
    for key, _, text in (
        strip_gz_suffix(store(contents).pieces()).orderBy("piece_no").collect()
    ):
        reassembled[key] = reassembled.get(key, "") + text
    assert reassembled == contents


def test_unmatched_prefix_returns_empty_results(store):
    files = store({"present": "text"}, prefix="absent/")
    assert files.is_empty() and files.lines().isEmpty() and files.records(",").isEmpty()


def test_lines_are_consistent_across_storage_types(store):
    files = store(
        {
            "a[1]{x}/b*": "\ufeffone\r\n\ntwo",
            "a[1]{x}/_c=d": "three\n",
            "a1x/b": "unwanted\n",
        },
        "a[1]{x}/",
    )
    expected = row_multiset(
        ("a[1]{x}/b*", "one\r"), ("a[1]{x}/b*", "two"), ("a[1]{x}/_c=d", "three")
    )
    assert (
        collect_rows(strip_gz_suffix(files.lines()), "object_key", "line") == expected
    )
    assert "Arrow" not in get_executed_plan(files.lines())


def test_preserves_boms_reads_compressed_and_hidden_files_and_skips_commit_artifacts(
    spark, tmp_path
):
    contents = {
        "marked": "\ufeffa\n",
        "twice": "\ufeff\ufeffa",
        "_a/.b/_c d%+": "deep\n",
        "_a/e": "\n",
        "f.zst": "1\n2",
    }
    contents["g.bz2"] = "1\n2\n"
    for key, text in {
        **contents,
        "_SUCCESS": "",
        "_temporary/0/part": "unfinished",
    }.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        with pa.output_stream(tmp_path / key, compression="detect") as stream:
            stream.write(text.encode())
    (tmp_path / "latin").write_bytes(b"caf\xe9\n")
    chunks_df = open_files(*mount_in_new_session(spark, tmp_path)).pieces()
    assert collect_rows(chunks_df, "object_key", "text") == row_multiset(
        *contents.items(), ("latin", "caf\ufffd\n")
    )


def test_files_outside_prefix_are_not_opened(spark, tmp_path):
    (tmp_path / "wanted.csv").write_text("id\n1\n")
    (tmp_path / "other.csv.gz").write_text(
        "corrupted for the test, so that reading it would fail"
    )
    assert collect_rows(
        open_files(spark, str(tmp_path), "wanted").records(","), "fields"
    ) == row_multiset((["1"],))
