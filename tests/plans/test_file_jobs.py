import os
from datetime import date

import pytest

from ferrybook import Table, Warehouse
from ferrybook.plans.billing.exports import read_subscription_export
from ferrybook.plans.contacts.feed import get_applied_days, replay_days
from ferrybook.plans.contacts.files import sync_files
from ferrybook.plans.reports.attachments import assemble_reports
from ferrybook.plans.reports.bulk_load import (
    USAGE_COLUMNS,
    LineFormat,
    copy_into_with_format,
    copy_into,
)
from ferrybook.plans.scoring.service import score_into_table
from ferrybook.sinks.gathered import BufferedTable
from ferrybook.sinks.unload import TextFormat, unload_with_header
from ferrybook.sources.stored_sql import StoredQuery
from tests.support import (
    at,
    row_multiset,
    mount_in_new_session,
    collect_rows,
    stopped_at,
)


def test_sync_applies_files_in_mtime_order_and_rejects_files_with_invalid_values(
    frame, warehouse, tmp_path
):
    files_oldest_first = {
        "z.csv": "1;2024-01-01\n;2024-01-01\n",
        "a.csv": "1;2024-02-02\n1\n",
        "bad.csv": "2;\n1;2024-02-30\n",
    }
    for mtime, (name, text) in enumerate(files_oldest_first.items(), 1):
        (tmp_path / name).write_text(f"id;day\n{text}")
        os.utime(tmp_path / name, (mtime, mtime))
    target = warehouse.table("t").replace(
        frame("id int, day date, object_key string", {"id": 1}, {"id": 2})
    )
    for _ in range(2):
        assert collect_rows(
            sync_files(str(tmp_path), ";", target, "id")
        ) == row_multiset(
            (1, date(2024, 2, 2), "a.csv"),
            (1, None, "a.csv"),
            (None, date(2024, 1, 1), "z.csv"),
            (2, None, None),
        )
    rejected_df = target.sibling("rejected_files").read()
    assert collect_rows(rejected_df, "object_key", "reason") == row_multiset(
        ("bad.csv", "day is no date: 2024-02-30")
    )


def test_bulk_load_appends_atomically_and_quarantines_malformed_rows(
    warehouse, tmp_path
):
    (tmp_path / "usage_1").write_text(
        '1|2024-01-01|"a|2\n\n|||\n1|2024-01-01|a\n1|2024-01-01|a|many\n'
    )
    table = warehouse.table("t").create(f"{USAGE_COLUMNS}, load_no int", ["load_no"])
    assert copy_into(table, str(tmp_path), "usage_")
    with stopped_at(Table, "put_partition", lambda target, *_: target is table):
        copy_into(table, str(tmp_path), "usage_")
    assert not copy_into(table, str(tmp_path), "missing_")
    assert table.read().count() == 2

    assert copy_into(table, str(tmp_path), "usage_")
    assert collect_rows(table.read().drop("load_no")) == row_multiset(
        *[(1, date(2024, 1, 1), '"a', 2), (None,) * 4] * 2
    )
    assert collect_rows(
        table.sibling("set_aside").read(), "object_key", "reason"
    ) == row_multiset(
        *[
            ("usage_1", "3 fields instead of 4"),
            ("usage_1", "quantity is no bigint: many"),
        ]
        * 2
    )


def test_copy_into_with_format_is_atomic(warehouse, tmp_path):
    (tmp_path / "good.json").write_text('[{"n": 1},\n {"other": 2}]')
    (tmp_path / "misfit.json").write_text('{"n": "many"}')
    table = warehouse.table("t").create("n int")
    assert copy_into_with_format(
        table, f"{tmp_path}/good.json", "json", multiLine="true"
    )
    assert not copy_into_with_format(table, f"{tmp_path}/absent*", "json")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        copy_into_with_format(table, str(tmp_path), "json", multiLine="true")
    assert collect_rows(table.read()) == row_multiset((1,), (None,))


@pytest.mark.usefixtures("any_key_size")
def test_reassembles_lines_split_across_report_parts(spark, frame, tmp_path):
    file_contents = {
        "a_header_1": "old header\n",
        "a_header_2": "head",
        "a_query_10": "er\none\n\nt",
        "a_query_11": "",
        "a_query_12": "w",
        "a_query_9": "o\r\nopen",
        "b/x_header_1_query_1": "\n",
        "empty_query_1": "",
        "a_query_notes": "ignored",
    }
    input_path = f"{tmp_path}/files.parquet"
    frame(
        "landed_files",
        *[(key, at("2024-01-01"), text) for key, text in file_contents.items()],
    ).write.parquet(input_path)
    lines_df = assemble_reports(spark, input_path, str(tmp_path / "mail"), ".txt")
    expected = [
        ("a", line_number, line)
        for line_number, line in enumerate(["header", "one", "", "two\r", "open"], 1)
    ]
    assert collect_rows(lines_df) == row_multiset(*expected, ("b/x_header_1", 1, ""))
    output_files = {
        path.name: path.read_bytes() for path in (tmp_path / "mail").iterdir()
    }
    assert output_files == {
        "a.txt": b"header\none\n\ntwo\r\nopen",
        "b%2Fx_header_1.txt": b"\n",
        "empty.txt": b"",
    }


def test_report_is_a_single_file_regardless_of_sort_parallelism(spark, tmp_path):
    session = spark.newSession()
    lines = [f"line {number}\n" for number in range(900)]
    session.conf.set("spark.ferrybook.pieceBytes", "64")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for part in range(3):
        (tmp_path / f"r_query_{part}").write_text(
            "".join(lines[300 * part : 300 * part + 300])
        )
    assert assemble_reports(session, str(tmp_path), f"{tmp_path}/mail").count() == 900
    assert {path.name: path.read_text() for path in (tmp_path / "mail").iterdir()} == {
        "r.csv": "".join(lines)
    }


def test_includes_empty_and_hidden_parts_and_ignores_unnumbered_parts(spark, tmp_path):
    (tmp_path / "a_query_").mkdir()
    file_contents = {
        "a_header_1": "old\n",
        "a_header_2": "",
        "a_query_1": "one\n",
        "_s_query_1": "s",
    }
    for key, text in {**file_contents, "a_query_/part-x.bak": "x"}.items():
        (tmp_path / key).write_text(text)
    assert collect_rows(
        assemble_reports(spark, str(tmp_path), f"{tmp_path}/mail")
    ) == row_multiset(("a", 1, "one"), ("_s", 1, "s"))


def test_file_jobs_support_filesystem_accessible_only_through_spark(spark, tmp_path):
    session, root = mount_in_new_session(spark, tmp_path)
    warehouse = Warehouse.scratch(session)
    source_df = session.range(1, 4).selectExpr("id", "'Active' AS status")
    unload_with_header(
        source_df,
        f"{root}/parts/plans",
        ["id", "status"],
        TextFormat(",", compression="gzip"),
    )
    assert (
        assemble_reports(
            session, f"{root}/parts", f"{root}/mail", part_folders=True
        ).count()
        == 4
    )
    assert (
        tmp_path / "mail" / "plans.csv"
    ).read_text() == "id,status\n1,Active\n2,Active\n3,Active\n"

    assert collect_rows(
        read_subscription_export(session, f"{root}/mail"), "subscription_id", "status"
    ) == collect_rows(source_df)
    copy_target, sync_target = (
        warehouse.table(name).create(source_df.schema) for name in ("copied", "synced")
    )
    assert copy_into(copy_target, root, "mail/", line_format=LineFormat(",", csv=True))
    synced_df = sync_files(
        f"{root}/mail", ",", BufferedTable(sync_target, ["id"]), "id"
    )
    assert (
        collect_rows(copy_target.read())
        == collect_rows(synced_df)
        == collect_rows(source_df)
    )


def test_backfill_resumes_without_skipping_or_reapplying_days(frame, warehouse):
    timestamps = [at(f"2024-01-0{day} 23:00") for day in (1, 2, 3)]
    versions = [
        (1, "a", timestamps[0]),
        (1, "b", timestamps[1]),
        (None, "c", timestamps[1]),
        (2, "d", timestamps[2]),
        (2, "d", timestamps[2]),
    ]
    updates_df = frame(
        "contact_id int, name string, landed_at timestamp_ntz", *versions
    )
    target = warehouse.table("t").create("contact_id int, name string")
    replay_days(target, updates_df, last_day=date(2024, 1, 2))
    with stopped_at(Table, "merge"):
        replay_days(target, updates_df)
    assert get_applied_days(target).count() == 2
    for _ in range(2):
        assert collect_rows(replay_days(target, updates_df)) == row_multiset(
            (1, "b"), (None, "c"), (2, "d")
        )
    assert collect_rows(
        get_applied_days(target), "load_date", "updates"
    ) == row_multiset(*zip([ts.date() for ts in timestamps], [1, 2, 1]))


def test_scores_from_previous_run_are_not_upserted_again(frame, warehouse, tmp_path):
    (tmp_path / "q.sql").write_text("SELECT id FROM range(2)")
    query = StoredQuery(tmp_path / "q.sql")
    target = warehouse.table("t")
    schema = "id bigint, score double"

    def score_batch(payload):
        return [{"id": key, "score": key / 3} for (key,) in payload["input"]]

    with stopped_at(Table, "merge"):
        score_into_table(query, score_batch, schema, f"{tmp_path}/out", target, ["id"])
    assert (
        score_into_table(
            query,
            score_batch,
            schema,
            f"{tmp_path}/out",
            target,
            ["id"],
            overwrite=True,
        )
        == 2
    )
    assert collect_rows(target.read()) == row_multiset((0, 0.0), (1, 1 / 3))
    target.replace(frame(schema, (1, 9.0)))
    assert (
        score_into_table(
            query, lambda payload: [], schema, f"{tmp_path}/out", target, ["id"]
        )
        == 0
    )
    assert collect_rows(target.read()) == row_multiset((1, 9.0))
