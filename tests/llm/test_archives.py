import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ferrybook.llm.archives.conversion import (
    convert_archives,
    list_archives,
    read_warc,
    summarize_captures,
)
from ferrybook.llm.archives.formats import ArcReader, warc_records
from tests.support import row_multiset, mount_in_new_session, collect_rows

# Synthetic archives. The page body embeds fake ARC and WARC headers, so readers must rely on declared content lengths.
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: made-up\r\n\r\n"
PAGE_BODY = b"\xff\0\r\n\r\nWARC/1.1\r\n\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 3\n".ljust(
    100, b"."
)


def _make_arc_record(header: str, content: bytes) -> bytes:
    return f"{header} {len(content)}\n".encode() + content + b"\n"


ARC_V1_RECORDS = [
    _make_arc_record(
        "filedesc://one.arc 0 19960923142103 text/plain",
        b"1 0 Example\nURL IP-address Archive-date\n",
    ),
    _make_arc_record(
        "http://a.example/a b 192.0.2.1 19971104142103 text/html; charset=x",
        HTTP_HEADER + PAGE_BODY,
    ),
    _make_arc_record("news:1@a.example 0.0.0.0 199611041421 text/plain", PAGE_BODY),
    _make_arc_record(
        "http://a.example/short 192.0.2.1 19961104142103 text/html",
        HTTP_HEADER + PAGE_BODY[:99],
    ),
]
ARC_V2_RECORDS = [
    _make_arc_record(
        "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
        b"2 0 Example\nURL\n",
    ),
    _make_arc_record(
        "http://b.example/ 192.0.2.2 19961104142103 text/html 200 fac0 - 209 two.arc",
        HTTP_HEADER + PAGE_BODY,
    ),
    _make_arc_record(
        "http://b.example/short 192.0.2.2 19961104142103 text/html 200 - - 9 two.arc",
        HTTP_HEADER + PAGE_BODY[:99],
    ),
    _make_arc_record(
        "http://b.example/empty 192.0.2.2 19961104142103 no-type 302 - /x 9 two.arc",
        b"HTTP/1.0 302 Found\n\n",
    ),
    _make_arc_record(
        "http://b.example/long 192.0.2.2 19961104142103 text/html 200 - - 9 two.arc",
        HTTP_HEADER + PAGE_BODY * 40_000,
    ),
]


@pytest.fixture
def legacy(spark, tmp_path):
    source_dir = tmp_path / "old crawl"
    source_dir.mkdir()
    (source_dir / "one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (source_dir / "two.arc.gz").write_bytes(
        b"".join(map(gzip.compress, ARC_V2_RECORDS))
    )
    (source_dir / "notes.txt").write_text("not an archive")
    return list_archives(spark, str(source_dir))


def _read_captures_by_url(warc_files_df):
    return {row.url: row for row in read_warc(warc_files_df).collect() if row.url}


def test_converts_arc_v1_and_v2_with_record_types_dates_and_payloads(legacy, tmp_path):
    warc_files_df = convert_archives(legacy, str(tmp_path / "new"))
    assert collect_rows(
        warc_files_df, "records", "revisits", "truncated", "skipped_bytes"
    ) == row_multiset((3, 1, 0, 0), (4, 0, 0, 0))
    captures = _read_captures_by_url(warc_files_df)
    assert {
        url: (row.record_type, row.date, bytes(row.payload))
        for url, row in captures.items()
    } == {
        "http://a.example/a%20b": ("revisit", "1997-11-04T14:21:03Z", b""),
        "news:1@a.example": ("resource", "1996-11-04T14:21:00Z", PAGE_BODY),
        "http://a.example/short": ("response", "1996-11-04T14:21:03Z", PAGE_BODY[:99]),
        "http://b.example/": ("response", "1996-11-04T14:21:03Z", PAGE_BODY),
        "http://b.example/short": ("response", "1996-11-04T14:21:03Z", PAGE_BODY[:99]),
        "http://b.example/empty": ("response", "1996-11-04T14:21:03Z", b""),
        "http://b.example/long": (
            "response",
            "1996-11-04T14:21:03Z",
            PAGE_BODY * 40_000,
        ),
    }
    revisit = captures["http://a.example/a%20b"]
    original = captures["http://b.example/"]
    assert revisit.refers_to == original.record_id and revisit.http_headers == {
        "server": "made-up"
    }
    assert (
        revisit.payload_digest
        == original.payload_digest
        == f"sha256:{hashlib.sha256(PAGE_BODY).hexdigest()}"
    )
    assert len({row.record_id for row in captures.values()}) == 7


def test_conversion_is_idempotent_and_writes_seekable_files(legacy, tmp_path):
    def convert_and_read(archives_df):
        paths = [
            Path(row.path.removeprefix("file:"))
            for row in convert_archives(archives_df, str(tmp_path)).collect()
        ]
        return {path: path.read_bytes() for path in paths}

    contents_by_path = convert_and_read(legacy)
    duplicated_df = (
        legacy.union(legacy)
        .union(legacy.selectExpr("NULL"))
        .selectExpr("*", "1 AS offset")
    )
    assert convert_and_read(duplicated_df) == contents_by_path
    for remaining in contents_by_path.values():
        while remaining:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\nWARC-Type: ") and header.endswith(
                b"Content-Length: %d" % len(block)
            )


def test_precedence_selects_original_capture_with_nulls_last(legacy, tmp_path):
    prefer_later_capture = F.when(F.col("url").contains("a.example"), 5)
    captures = _read_captures_by_url(
        convert_archives(legacy, str(tmp_path / "new"), precedence=prefer_later_capture)
    )
    assert (
        captures["http://b.example/"].refers_to
        == captures["http://a.example/a%20b"].record_id
    )


def test_skips_corrupt_bytes_and_flags_truncated_records(tmp_path):
    # Deliberately corrupted: a non-header line, an invalid date, and a length beyond the end of the file.
    corrupt_bytes = (
        b"stray line\nhttp://a.example/ 192.0.2.1 19961399000000 text/html 0\n"
    )
    truncated_record = b"http://a.example/cut 192.0.2.1 19961104142103 text/html 99999999999999\nHTTP/1.0 2"
    (tmp_path / "damaged.arc").write_bytes(
        ARC_V1_RECORDS[0] + corrupt_bytes + ARC_V1_RECORDS[3] + truncated_record
    )
    reader = ArcReader(f"file:{tmp_path}/damaged.arc")
    _, *captures = [(record.content, record.truncated) for record in reader]
    assert captures == [(HTTP_HEADER + PAGE_BODY[:99], False), (b"HTTP/1.0 2", True)]
    assert reader.skipped_bytes == len(corrupt_bytes)


def test_gzip_truncated_at_any_offset_yields_preceding_records(tmp_path):
    compressed = b"".join(map(gzip.compress, ARC_V2_RECORDS[:4]))
    contents = [record.partition(b"\n")[2][:-1] for record in ARC_V2_RECORDS[:4]]
    for length in range(len(compressed) + 1):
        (tmp_path / "cut.arc.gz").write_bytes(compressed[:length])
        records = list(ArcReader(f"file:{tmp_path}/cut.arc.gz"))
        assert len(records) >= compressed[:length].count(compressed[:4]) - 1
        for record, content in zip(records, contents):
            assert content.startswith(record.content) and record.truncated == (
                record.content != content
            )
    assert len(records) == 4


def test_converts_mounted_archives_and_resolves_revisits_to_original_digests(
    spark, legacy, tmp_path
):
    session, root = mount_in_new_session(spark, tmp_path)
    warc_files_df = convert_archives(
        list_archives(session, f"{root}/old crawl"), f"{root}/new/crawl"
    )
    payloads = {
        "a.example/a%20b": PAGE_BODY,
        "a.example/short": PAGE_BODY[:99],
        "b.example/": PAGE_BODY,
        "b.example/short": PAGE_BODY[:99],
    }
    payloads |= {"b.example/empty": b"", "b.example/long": PAGE_BODY * 40_000}
    expected = [
        (f"http://{url}", len(payload), hashlib.sha256(payload).hexdigest())
        + (("revisit", "http://b.example/") if "%20" in url else ("response", None))
        for url, payload in payloads.items()
    ]
    assert collect_rows(
        summarize_captures(read_warc(warc_files_df), F.col("url"))
    ) == row_multiset(*expected)


@pytest.mark.parametrize(
    "content", [b"plain text\n", ARC_V1_RECORDS[0].replace(b"1 0 Ex", b"3 0 Ex")]
)
def test_rejects_unsupported_file_formats(tmp_path, content):
    (tmp_path / "other").write_bytes(content)
    for reader in (ArcReader, warc_records):
        with pytest.raises(ValueError, match="other"):
            list(reader(f"file:{tmp_path}/other"))


def test_handles_empty_input_and_empty_archives(frame, tmp_path):
    assert convert_archives(frame("path string"), str(tmp_path / "new")).isEmpty()
    (tmp_path / "empty.arc").touch()
    warc_files_df = convert_archives(
        frame("path string", (f"file:{tmp_path}/empty.arc",)), str(tmp_path / "new")
    )
    assert warc_files_df.first().records == 0 and read_warc(warc_files_df).isEmpty()
