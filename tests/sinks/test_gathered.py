import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ferrybook import Table
from ferrybook.sinks import loads
from ferrybook.sinks.gathered import COMPACTED, BufferedTable
from ferrybook.sinks.ledger import LEDGER_COUNTS, upsert_with_ledger
from tests.support import row_multiset, collect_rows, stopped_at

ROW_SCHEMA = "k int, v string, run int"


def stored_bytes(warehouse) -> int:
    return sum(
        path.stat().st_size
        for path in Path(warehouse.folder.removeprefix("file:")).rglob("*.parquet")
    )


@pytest.mark.parametrize("settle_share", [0.5, 100])
def test_buffered_upserts_match_direct_upserts(warehouse, frame, settle_share):
    rng, expected = random.Random(1), [(n % 18, "stored", 0) for n in range(20)] + [
        (None, "stored", 0)
    ]
    table = warehouse.table("t").lay_out(frame(ROW_SCHEMA, *expected), "k")
    for run in range(1, 5):
        batch = [(rng.choice([None, *range(15, 22)]), str(n), run) for n in range(6)]
        keys = {key for key, _, _ in batch} - {None}
        expected = [row for row in expected if row[0] not in keys] + batch
        target = BufferedTable(table, ["k"], settle_share, loads_per_fold=2)
        assert loads.upsert(target, frame(ROW_SCHEMA, *batch), ["k"]) == 6
        assert (
            collect_rows(target.read())
            == collect_rows(table.spark.table(target.view))
            == row_multiset(*expected)
        )
    assert (table.progress(COMPACTED) >= 0) == (settle_share < 1)
    target.settle()
    assert (
        collect_rows(table.read())
        == collect_rows(target.read())
        == row_multiset(*expected)
    )


def test_buffering_reduces_write_amplification_for_scattered_keys(spark, warehouse):
    df = spark.range(100_000).selectExpr("id AS k", "md5(string(id)) AS v")
    table = warehouse.table("t").lay_out(df, "k")
    initial_bytes = stored_bytes(warehouse)
    batch_df = df.where("k % 200 = 0").withColumn("v", F.md5("v"))
    loads.upsert(BufferedTable(table, ["k"]), batch_df, ["k"])
    assert stored_bytes(warehouse) < 1.02 * initial_bytes
    loads.upsert(table, batch_df, ["k"])
    assert stored_bytes(warehouse) > 1.9 * initial_bytes


def test_updates_see_pending_rows_and_replayed_batch_does_not_duplicate_null_keys(
    warehouse, frame
):
    target = BufferedTable(
        warehouse.table("t").lay_out(frame(ROW_SCHEMA, (1, "a", 0), (2, "b", 0)), "k"),
        ["k"],
        100,
    )
    batch = [(2, "c", 1), (None, "d", 1)]
    for _ in range(2):
        loads.upsert_batches(target, frame(ROW_SCHEMA, *batch), ["k"], "run")
        assert collect_rows(target.read()) == row_multiset((1, "a", 0), *batch)
    for _ in range(2):
        loads.update(
            target, frame("k int", (2,), (3,)), ["k"], {"v": F.concat("v", "v")}
        )
    assert collect_rows(target.read(), "k", "v") == row_multiset(
        (1, "a"), (2, "cccc"), (None, "d")
    )
    with pytest.raises(ValueError, match="gathers loads on"):
        loads.upsert(target, frame(ROW_SCHEMA, *batch), ["v"])


@pytest.mark.parametrize("step", ["_publish", "replace"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(warehouse, frame, step):
    table = warehouse.table("t").lay_out(frame(ROW_SCHEMA, (1, "a", 0)), "k")
    batch = [(1, "b", 1), (None, "c", 1)]
    with stopped_at(Table, step):
        loads.upsert(BufferedTable(table, ["k"]), frame(ROW_SCHEMA, *batch), ["k"])
    reopened = BufferedTable(warehouse.table("t"), ["k"])
    assert collect_rows(reopened.read()) == row_multiset(*batch)
    loads.upsert(reopened, frame(ROW_SCHEMA, (2, "d", 2)), ["k"])
    assert collect_rows(warehouse.table("t").read()) == row_multiset(
        *batch, (2, "d", 2)
    )


@pytest.fixture
def table(warehouse, frame) -> Table:
    return warehouse.table("t").lay_out(
        frame(ROW_SCHEMA, (1, "stored", 0), (2, "stored", 0)), "k"
    )


@pytest.mark.parametrize(
    ("load", "expected"),
    [
        (lambda table, df: loads.upsert(table, df, ["k"]), ["direct", "gathered"]),
        (
            lambda table, df: loads.upsert_batches(table, df, ["k"], "run"),
            ["direct", "gathered"],
        ),
        (
            lambda table, df: loads.update(table, df, ["k"], {"v": F.upper("v")}),
            ["GATHERED", "gathered"],
        ),
        (loads.refresh, ["direct"]),
    ],
    ids=["upsert", "batches", "update", "refresh"],
)
def test_direct_load_is_not_shadowed_by_earlier_buffered_loads(
    table, frame, load, expected
):
    target = BufferedTable(table, ["k"], 100)
    loads.upsert(
        target, frame(ROW_SCHEMA, (1, "gathered", 1), (2, "gathered", 1)), ["k"]
    )
    load(table, frame(ROW_SCHEMA, (1, "direct", 2)))
    assert (
        collect_rows(table.read(), "k", "v")
        == collect_rows(target.read(), "k", "v")
        == row_multiset(*enumerate(expected, start=1))
    )


def test_buffered_loads_are_merged_in_tiers(table, frame):
    target = BufferedTable(table, ["k"], 100, loads_per_fold=2)
    buffer_table = table.sibling("gathered")
    files_by_run = {}
    for run in range(1, 7):
        loads.upsert(
            target, frame(ROW_SCHEMA, (1, "again", run), (None, "keyless", run)), ["k"]
        )
        files_by_run[run] = buffer_table.files()
        assert len(buffer_table.partitions()) == run.bit_count()
    assert files_by_run[4] < files_by_run[6]
    null_key_rows = [(None, "keyless", run) for run in range(1, 7)]
    assert collect_rows(target.read()) == row_multiset(
        (1, "again", 6), (2, "stored", 0), *null_key_rows
    )


def test_interrupted_buffer_merge_does_not_lose_or_duplicate_rows(
    warehouse, table, frame
):
    target = BufferedTable(table, ["k"], 100, loads_per_fold=2)
    loads.upsert_batches(
        target,
        frame(ROW_SCHEMA, (1, "a", 1), (None, "b", 1)),
        ["k"],
        "run",
        progress=2**40,
    )
    with stopped_at(
        Table, "_point", lambda _, partition, folder: partition["pending_no"] == "1"
    ):
        loads.upsert(target, frame(ROW_SCHEMA, (2, "c", 2)), ["k"])
    reopened = BufferedTable(warehouse.table("t"), ["k"])
    assert (
        collect_rows(reopened.read())
        == row_multiset((1, "a", 1), (None, "b", 1), (2, "c", 2))
        and reopened.progress() == 2**40
    )


def test_load_progress_is_preserved_and_not_advanced_by_compaction(table, frame):
    target = BufferedTable(table, ["k"], 100)
    loads.upsert_batches(
        target, frame(ROW_SCHEMA, (1, "a", 17)), ["k"], "run", progress=17
    )
    loads.upsert(target, frame(ROW_SCHEMA, (2, "b", 0)), ["k"])
    assert (target.progress(), table.progress()) == (17, -1)
    target.settle()
    assert (target.progress(), table.progress()) == (17, 17)


def test_ledger_reconciles_across_buffered_and_direct_loads(table, frame):
    batches = [(1, "a", 1), (1, "b", 1), (3, "c", 1), (1, "d", 2)]
    upsert_with_ledger(
        BufferedTable(table, ["k"], 100), frame(ROW_SCHEMA, *batches[:3]), ["k"], "run"
    )
    assert table.read().count() == 2
    ledger_df = upsert_with_ledger(table, frame(ROW_SCHEMA, *batches), ["k"], "run")
    assert collect_rows(ledger_df, "run", *LEDGER_COUNTS) == row_multiset(
        (1, 3, 0, 1, 1, 1, 4), (2, 1, 0, 0, 1, 2, 3)
    )


def test_rejects_mismatched_keys_and_conflicting_view(spark, warehouse, table, frame):
    loads.upsert(
        BufferedTable(table, ["k"], 100), frame(ROW_SCHEMA, (1, "a", 1)), ["k"]
    )
    with pytest.raises(ValueError, match="settle them first"):
        BufferedTable(table, ["v"])
    other_table = warehouse.table("other").create(ROW_SCHEMA)
    spark.sql(f"CREATE VIEW {other_table.name}_current AS SELECT 1 AS k")
    with pytest.raises(ValueError, match="is not the view"):
        BufferedTable(other_table, ["k"])
