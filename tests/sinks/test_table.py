import itertools
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ferrybook import Table
from ferrybook.sinks import loads
from tests.support import row_multiset, run_and_count_jobs, collect_rows, stopped_at

KEY_VALUE_SCHEMA = "k int, v string"
PARTITIONED_SCHEMA = "k int, v string, part string"


def failing(df):
    return df.withColumn(
        "v", F.when(F.col("k") > 1, F.raise_error("bad row")).otherwise(F.col("v"))
    )


@pytest.mark.parametrize(
    ("stored", "batch", "expected"),
    [
        ([(1, "a"), (2, "b")], [(2, None), (3, "c")], [(1, "a"), (2, None), (3, "c")]),
        ([(1, "a"), (1, "b")], [(1, "c"), (1, "c")], [(1, "c"), (1, "c")]),
        ([(None, "a")], [(None, "b")], [(None, "a"), (None, "b")]),
        ([(1, "a")], [], [(1, "a")]),
    ],
)
def test_upsert_deletes_matching_keys_and_inserts_entire_batch(
    warehouse, frame, stored, batch, expected
):
    table = warehouse.table("t").replace(frame(KEY_VALUE_SCHEMA, *stored))
    assert loads.upsert(table, frame(KEY_VALUE_SCHEMA, *batch), ["k"]) == len(batch)
    assert collect_rows(table.read()) == row_multiset(*expected)


def test_upsert_batches_matches_sequential_upserts_and_is_idempotent(warehouse, frame):
    df = frame(
        "k int, j int, run int",
        (1, 1, 1),
        (1, 1, 2),
        (1, 2, 1),
        (1, None, 1),
        (1, None, 2),
        (None, None, 2),
    )
    sequential_table = warehouse.table("in_turn")
    batched_table = warehouse.table("together")
    for run in (1, 2):
        loads.upsert(sequential_table, df.where(F.col("run") == run), ["k", "j"])
    for batch_df in (df.where("run = 1"), df, df):
        loads.upsert_batches(batched_table, batch_df, ["k", "j"], "run")
    assert collect_rows(batched_table.read()) == collect_rows(sequential_table.read())


def test_update_sets_nulls_and_never_inserts(warehouse, frame):
    table = warehouse.table("t").replace(
        frame(KEY_VALUE_SCHEMA, (1, "a"), (2, "b"), (None, "c"))
    )
    loads.update(
        table,
        frame(KEY_VALUE_SCHEMA, (1, None), (3, "new"), (None, "x")),
        ["k"],
        {"v": F.col("change.v")},
    )
    assert collect_rows(table.read()) == row_multiset((1, None), (2, "b"), (None, "c"))


def test_refresh_empties_table_only_with_allow_empty(warehouse, frame):
    table = warehouse.table("t").replace(frame(KEY_VALUE_SCHEMA, (1, "a")))
    loads.refresh(table, frame(KEY_VALUE_SCHEMA))
    assert table.read().count() == 1
    loads.refresh(table, frame(KEY_VALUE_SCHEMA), allow_empty=True)
    assert table.read().isEmpty()


@pytest.mark.parametrize(
    "write", [Table.replace, Table.append, lambda table, df: table.merge(df, ["k"])]
)
def test_failed_write_leaves_table_unchanged_and_usable(spark, warehouse, frame, write):
    table = warehouse.table("t").replace(frame(KEY_VALUE_SCHEMA, (1, "a")))
    with pytest.raises(Exception, match="bad row"):
        write(
            table,
            failing(spark.range(0, 3, 1, 3).selectExpr("int(id) AS k", "'new' AS v")),
        )
    assert collect_rows(warehouse.table("t").read()) == row_multiset((1, "a"))
    assert collect_rows(
        table.replace(frame(KEY_VALUE_SCHEMA, (2, "b"))).read()
    ) == row_multiset((2, "b"))


@pytest.mark.parametrize("layout", [[], ["part"]], ids=["plain", "partitioned"])
@pytest.mark.parametrize("statement_no", range(4))
def test_publish_is_atomic_when_interrupted(warehouse, frame, layout, statement_no):
    old_rows = [(1, "a", "x"), (2, "b", "y")]
    new_rows = [(1, "a", "x"), (2, "c", "z")]
    table = (
        warehouse.table("t")
        .create(PARTITIONED_SCHEMA, layout)
        .replace(frame(PARTITIONED_SCHEMA, *old_rows), progress=1)
    )
    ddl_counter = itertools.count()

    def should_interrupt(session, sql, *_, **__):
        return sql.startswith(("ALTER", "DROP")) and next(ddl_counter) == statement_no

    with stopped_at(SparkSession, "sql", should_interrupt):
        table.merge(frame(PARTITIONED_SCHEMA, new_rows[1]), ["k"], progress=2)
    reopened = warehouse.table("t")
    assert (collect_rows(reopened.read()), reopened.progress()) == (
        (row_multiset(*new_rows), 2) if statement_no else (row_multiset(*old_rows), 1)
    )


def test_merge_rewrites_only_affected_partitions(warehouse, frame):
    initial_rows = [
        (1, "same", "calm"),
        (2, "old", "a/b 'c'"),
        (3, "old", None),
        (4, "same", "busy"),
        (5, "old", "busy"),
    ]
    table = (
        warehouse.table("t")
        .create(PARTITIONED_SCHEMA, ["part"])
        .replace(frame(PARTITIONED_SCHEMA, *initial_rows))
    )
    unaffected_files = {
        path for path in table.read().inputFiles() if "part=calm" in path
    }
    batch = [(2, "moved", "fresh"), (3, "moved", "busy"), (5, "new", "busy")]
    loads.upsert(table, frame(PARTITIONED_SCHEMA, *batch), ["k"])
    assert collect_rows(table.read()) == row_multiset(
        initial_rows[0], initial_rows[3], *batch
    )
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())
    assert sorted(partition["part"] for partition in table.partitions()) == [
        "busy",
        "calm",
        "fresh",
    ]
    superseded = sorted(
        folder.rpartition("=")[2] for folder in table.superseded_folders()
    )
    assert superseded == ["__HIVE_DEFAULT_PARTITION__", "a%2Fb %27c%27", "busy"]


@pytest.mark.parametrize(
    "key", ["id * id * id", "concat('k', id)"], ids=["uneven numbers", "text"]
)
@pytest.mark.parametrize(
    "load", [loads.upsert, lambda *args: loads.update(*args, {"v": F.col("change.v")})]
)
def test_single_key_batch_reads_and_rewrites_one_range_partition(
    spark, warehouse, key, load
):
    df = spark.range(100).selectExpr(f"{key} AS k", "'old' AS v")
    table = warehouse.table("t").lay_out(df, "k")
    changed_key = df.first().k
    affected_file = (
        table.read()
        .where(F.col("k") == changed_key)
        .select("_metadata.file_path")
        .first()[0]
    )
    unaffected_files = {
        Path(urlparse(uri).path) for uri in table.read().inputFiles()
    } - {Path(urlparse(affected_file).path)}
    original_contents = {path: path.read_bytes() for path in unaffected_files}
    assert len(table.partitions()) == 4 and len(unaffected_files) == 3

    for path in unaffected_files:
        path.write_text("corrupted for the test, so that reading it would fail")
    load(
        table, df.where(F.col("k") == changed_key).withColumn("v", F.lit("new")), ["k"]
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert len(table.superseded_folders()) == 1
    assert collect_rows(table.read()) == row_multiset(
        *[(k, "new" if k == changed_key else v) for k, v in df.collect()]
    )


def test_range_partitioned_table_accepts_null_and_out_of_range_keys_and_can_be_rebalanced(
    warehouse, frame
):
    initial_rows = [(n, "old") for n in range(8)] + [(None, "old")]
    new_rows = [(-5, "new"), (99, "new"), (None, "new")]
    table = warehouse.table("t").lay_out(frame(KEY_VALUE_SCHEMA, *initial_rows), "k")
    loads.upsert(table, frame(KEY_VALUE_SCHEMA, *new_rows), ["k"])
    table.append(frame(KEY_VALUE_SCHEMA, (100, "more")))
    table.merge(
        frame(KEY_VALUE_SCHEMA),
        ["k"],
        deleting=frame(KEY_VALUE_SCHEMA, *initial_rows[:5]),
    )
    expected = row_multiset(*initial_rows[5:], *new_rows, (100, "more"))
    assert collect_rows(table.read()) == expected and len(table.partitions()) == 2
    assert (
        collect_rows(table.lay_out(table.read(), "k").read()) == expected
        and len(table.partitions()) == 4
    )
    with pytest.raises(ValueError, match="not laid out"):
        table.lay_out(table.read(), "v")


@pytest.fixture
def ranges_of_twenty(spark):
    settings = {
        "spark.ferrybook.rowsPerKeyRange": "20",
        "spark.ferrybook.broadcastBytes": "0",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.usefixtures("ranges_of_twenty")
@pytest.mark.parametrize(("key_type", "declared"), [("int", False), ("string", True)])
def test_new_table_splits_range_partitions_as_it_grows(
    spark, warehouse, key_type, declared
):
    def make_batch(start, end, value):
        return spark.range(start, end).selectExpr(
            f"{key_type}(id) AS k", f"'{value}' AS v"
        )

    table = (
        warehouse.table("t").create_keyed(f"k {key_type}, v string", "k")
        if declared
        else warehouse.table("t")
    )
    for batch_df in (make_batch(0, 50, "first"), make_batch(40, 150, "second")):
        loads.upsert(table, batch_df, ["k"])
        assert (
            spark.table(table.name)
            .groupBy("k__from")
            .count()
            .where("count > 20")
            .isEmpty()
        )

    superseded_count = len(table.superseded_folders())
    loads.upsert(table, make_batch(0, 1, "third"), ["k"])
    assert len(table.superseded_folders()) == superseded_count + 1
    expected_df = (
        make_batch(0, 1, "third")
        .union(make_batch(1, 40, "first"))
        .union(make_batch(40, 150, "second"))
    )
    assert collect_rows(table.read()) == collect_rows(expected_df)


@pytest.mark.usefixtures("ranges_of_twenty")
def test_range_split_keeps_hot_key_and_null_key_rows_intact(warehouse, frame):
    table = warehouse.table("t")
    unchanged_rows = [(None, "old")] * 30 + [(n, "old") for n in range(10)]
    loads.upsert(table, frame(KEY_VALUE_SCHEMA, *unchanged_rows[:30]), ["k"])
    loads.upsert(
        table, frame(KEY_VALUE_SCHEMA, *unchanged_rows[30:], *[(10, "old")] * 50), ["k"]
    )
    loads.upsert(table, frame(KEY_VALUE_SCHEMA, *[(10, "new")] * 40), ["k"])
    assert collect_rows(table.read()) == row_multiset(
        *unchanged_rows, *[(10, "new")] * 40
    )


@pytest.mark.parametrize("step", ["CREATE", "RECOVER", "RENAME"])
def test_interrupted_initial_load_does_not_create_table(warehouse, frame, step):
    with stopped_at(SparkSession, "sql", lambda session, sql, *_, **__: step in sql):
        warehouse.table("t").merge(
            frame(KEY_VALUE_SCHEMA, (1, "lost")), ["k"], progress=1
        )
    table = warehouse.table("t")
    assert not table.exists()
    table.merge(frame(KEY_VALUE_SCHEMA, (2, "b")), ["k"], progress=1)
    assert (collect_rows(table.read()), table.progress()) == (row_multiset((2, "b")), 1)


def test_read_since_returns_only_newly_appended_rows(warehouse, frame):
    table = warehouse.table("t").replace(frame(KEY_VALUE_SCHEMA, (1, "a")))
    previous_files = table.files()
    table.append(frame(KEY_VALUE_SCHEMA, (2, "b")))
    assert collect_rows(table.read_since(previous_files)) == row_multiset((2, "b"))


def test_empty_string_maps_to_null_partition_without_overwriting_it(warehouse, frame):
    table = (
        warehouse.table("t")
        .create(PARTITIONED_SCHEMA, ["part"])
        .replace(frame(PARTITIONED_SCHEMA, (1, "a", None)))
    )
    table.merge(frame(PARTITIONED_SCHEMA, (2, "b", "")), ["k"])
    assert collect_rows(table.read()) == row_multiset((1, "a", None), (2, "b", None))


def test_replace_preserves_table_properties(spark, warehouse, frame):
    table = warehouse.table("t").replace(frame(KEY_VALUE_SCHEMA), progress=7)
    spark.sql(f"ALTER TABLE {table.name} SET TBLPROPERTIES ('team' = 'billing')")
    table.replace(frame(KEY_VALUE_SCHEMA, (1, "a")))
    assert table.progress() == 7 and ("team", "billing") in collect_rows(
        spark.sql(f"SHOW TBLPROPERTIES {table.name}")
    )


def test_rewrite_keeps_old_files_readable_and_lists_them_as_superseded(
    spark, warehouse, frame, tmp_path
):
    table = warehouse.table("t")
    location = str(tmp_path / "some where%20else")
    frame(KEY_VALUE_SCHEMA, (1, "a"), (2, "b")).write.option(
        "path", location
    ).saveAsTable(table.name)
    previous_df = table.read()
    assert table.superseded_folders() == []
    loads.upsert(table, frame(KEY_VALUE_SCHEMA, (2, "c")), ["k"])
    table.append(frame(KEY_VALUE_SCHEMA, (3, "d")))
    assert collect_rows(table.read()) == row_multiset((1, "a"), (2, "c"), (3, "d"))
    assert collect_rows(previous_df) == row_multiset(
        (1, "a"), (2, "b")
    ) and table.superseded_folders() == [location]


def test_replace_drops_stale_partitions(warehouse, frame):
    table = (
        warehouse.table("t")
        .create("v string, k int", ["k"])
        .replace(frame(KEY_VALUE_SCHEMA, (1, "a"), (None, "b")))
    )
    assert collect_rows(
        table.replace(frame(KEY_VALUE_SCHEMA, (2, "c"))).read()
    ) == row_multiset(("c", 2))
    assert table.partitions() == [{"k": "2"}]


def test_append_new_skips_existing_keys(warehouse, frame):
    table = warehouse.table("t")
    for rows in ([(1, "a"), (None, "b")], [(1, "changed"), (None, "b"), (2, "c")]):
        loads.append_new(table, frame(KEY_VALUE_SCHEMA, *rows), ["k"])
    assert collect_rows(table.read()) == row_multiset((1, "a"), (None, "b"), (2, "c"))


@pytest.mark.parametrize("is_new", [True, False])
def test_refresh_writes_and_counts_rows_in_single_job(spark, warehouse, frame, is_new):
    table = (
        warehouse.table("t")
        if is_new
        else warehouse.table("t").replace(frame("id bigint", (1,)))
    )
    assert run_and_count_jobs(
        spark, lambda: loads.refresh(table, spark.range(1000).where("id % 4 > 0"))
    ) == (750, 1)
    assert table.read().count() == 750


def test_refresh_drops_stale_range_partitions(spark, warehouse):
    table = warehouse.table("t").lay_out(spark.range(100), "id")
    assert (
        loads.refresh(table, spark.range(100).where("id < 0")) == 0
        and len(table.partitions()) == 4
    )
    assert loads.refresh(table, spark.range(5)) == 5 and len(table.partitions()) == 1
    assert collect_rows(table.read()) == collect_rows(spark.range(5))
