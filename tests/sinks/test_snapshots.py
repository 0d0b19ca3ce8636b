from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import SparkSession

from ferrybook.sinks.snapshots import AUTOMATED, MANUAL, SnapshotHistory
from tests.support import at, row_multiset, collect_rows, stopped_at


@pytest.fixture
def history(warehouse):
    return SnapshotHistory(warehouse.table("history"))


def test_snapshot_write_is_atomic_and_idempotent(spark, history):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        history.take(
            spark.range(0, 4, 1, 4).selectExpr("6 DIV (3 - id) AS id"),
            "s",
            "first",
            "2024-01-01",
        )
    assert history.snapshots() == [] and history.read().isEmpty()

    history.take(spark.range(1), "s", "first", "2024-01-01", {"reason": "load"})
    history.take(spark.range(5), "s", "first", "2024-06-01")
    assert collect_rows(
        history.read(), "id", "tags.reason", "created_at"
    ) == row_multiset((0, "load", at("2024-01-01")))


def test_expire_deletes_by_source_type_and_date_range_after_interruption(
    spark, history
):
    snapshots = {
        "at start": ("s", "2024-02-01", AUTOMATED),
        "inside": ("s", "2024-05-01", AUTOMATED),
        "at end": ("s", "2024-10-01", AUTOMATED),
        "by hand": ("s", "2024-05-01", MANUAL),
        "other source": ("t", "2024-05-01", AUTOMATED),
    }
    for snapshot_id, (source, created_at, snapshot_type) in snapshots.items():
        history.take(
            spark.range(0, 1, 1, 1),
            source,
            snapshot_id,
            created_at,
            snapshot_type=snapshot_type,
        )
    files = [Path(unquote(urlparse(uri).path)) for uri in history.read().inputFiles()]

    with stopped_at(SparkSession, "sql", lambda session, sql, **_: " DROP " in sql):
        history.expire("s", AUTOMATED, "2024-02-01", "2024-10-01")
    assert len(history.expire("s", AUTOMATED, "2024-02-01", "2024-10-01")) == 2
    assert history.expire("s", AUTOMATED, "2024-02-01", "2024-10-01") == []
    assert collect_rows(history.read(), "snapshot_id") == row_multiset(
        ("at end",), ("by hand",), ("other source",)
    )
    assert sum(path.exists() for path in files) == 3
