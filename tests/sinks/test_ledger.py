import random

import pytest

from ferrybook import Table
from ferrybook.sinks.ledger import LEDGER_COUNTS, read_ledger, upsert_with_ledger
from tests.support import row_multiset, collect_rows, stopped_at

ROW_SCHEMA = "k int, j int, day int"


def in_turn(
    target_rows: list[tuple], source_rows: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    """Return the expected table rows and ledger entries after upserting each daily batch in order."""
    ledger = []
    for day in sorted({row[2] for row in source_rows}):
        batch = [row for row in source_rows if row[2] == day]
        batch_keys, existing_keys = {row[:2] for row in batch if None not in row[:2]}, {
            row[:2] for row in target_rows
        }
        retained_rows = [row for row in target_rows if row[:2] not in batch_keys]
        null_key_count = sum(None in row[:2] for row in batch)
        deleted_count = len(target_rows) - len(retained_rows)
        target_rows = retained_rows + batch
        ledger.append(
            (
                day,
                len(batch),
                null_key_count,
                len(batch_keys - existing_keys),
                len(batch_keys & existing_keys),
                deleted_count,
                len(target_rows),
            )
        )
    return target_rows, ledger


@pytest.fixture(scope="module")
def history():
    rng = random.Random(3)

    def generate_rows(rows_per_day, days):
        return [
            (rng.choice([None, *range(12)]), rng.choice([None, 1, 1, 2]), day)
            for day in days * rows_per_day
        ]

    initial_rows = generate_rows(15, [0])
    source_rows = generate_rows(7, [1, 2, 4, 7, 8])
    return initial_rows, source_rows, *in_turn(initial_rows, source_rows)


def test_ledger_across_multiple_loads_matches_sequential_upserts(
    warehouse, frame, history
):
    initial_rows, source_rows, expected_rows, expected_entries = history
    target = warehouse.table("t").lay_out(frame(ROW_SCHEMA, *initial_rows), "k")
    for last_day in (0, 2, 8, 8):
        ledger_df = upsert_with_ledger(
            target,
            frame(ROW_SCHEMA, *source_rows).where(f"day <= {last_day}"),
            ["k", "j"],
            "day",
        )
        assert collect_rows(ledger_df, "day", *LEDGER_COUNTS) == row_multiset(
            *[entry for entry in expected_entries if entry[0] <= last_day]
        )
    assert collect_rows(target.read()) == row_multiset(*expected_rows)


@pytest.mark.parametrize(
    ("step", "is_applied"),
    [("put_partition", False), ("_publish", False), ("_switch_to", True)],
)
def test_restart_does_not_duplicate_ledger_entries(
    warehouse, frame, history, step, is_applied
):
    initial_rows, source_rows, expected_rows, expected_entries = history
    target = warehouse.table("t").replace(frame(ROW_SCHEMA, *initial_rows))
    with stopped_at(Table, step):
        upsert_with_ledger(target, frame(ROW_SCHEMA, *source_rows), ["k", "j"], "day")
    reopened = warehouse.table("t")
    assert (
        reopened.sibling("ledger").exists() and not read_ledger(reopened).isEmpty()
    ) == is_applied
    ledger_df = upsert_with_ledger(
        reopened, frame(ROW_SCHEMA, *source_rows), ["k", "j"], "day"
    )
    assert collect_rows(ledger_df, "day", *LEDGER_COUNTS) == row_multiset(
        *expected_entries
    ) and collect_rows(reopened.read()) == row_multiset(*expected_rows)
