import pytest
from pyspark.sql import functions as F

from ferrybook import configure
from ferrybook.operators import joins
from ferrybook.operators.latest import get_latest_batch_per_key, last_row_per_key
from tests.support import row_multiset, get_executed_plan, collect_rows


@pytest.fixture
def like_a_cluster(spark):
    """Return a session with auto-broadcast off and low skew thresholds, so small tables are planned like large ones."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return session


def test_null_safe_matching_is_opt_in_and_duplicate_keys_do_not_fan_out(frame):
    left_df = frame("k int", (1,), (2,), (None,))
    right_df = frame("k int", (1,), (1,), (None,))
    assert collect_rows(joins.keep_keys(left_df, right_df, ["k"])) == row_multiset((1,))
    assert collect_rows(joins.exclude_keys(left_df, right_df, ["k"])) == row_multiset(
        (2,), (None,)
    )
    assert collect_rows(
        joins.exclude_keys(left_df, right_df, ["k"], match_null=True)
    ) == row_multiset((2,))
    assert collect_rows(
        joins.attach(left_df, right_df.groupBy("k").count(), ["k"])
    ) == row_multiset((1, 2), (2, None), (None, None))


@pytest.mark.parametrize("join", [joins.attach, joins.keep_keys, joins.exclude_keys])
def test_skew_join_applies_when_joining_to_an_aggregate(like_a_cluster, join):
    df = like_a_cluster.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    counts_df = df.where("key % 2 = 0").groupBy("key").count()
    assert "skew=true" in get_executed_plan(join(df, counts_df, ["key"]))


@pytest.mark.parametrize(("width", "broadcast"), [(1, True), (1000, False)])
def test_broadcasts_only_when_measured_size_is_within_limit(
    like_a_cluster, width, broadcast
):
    like_a_cluster.conf.set("spark.ferrybook.broadcastBytes", "5000")
    df = like_a_cluster.range(10).select(
        F.repeat(F.col("id").cast("string"), width).alias("key")
    )
    lookup_df, row_count = joins.broadcast_if_small(df)
    assert row_count == 10
    assert (
        "BroadcastHashJoin"
        in get_executed_plan(joins.keep_keys(df, lookup_df, ["key"]))
    ) == broadcast


def test_last_row_per_key_returns_entire_row_and_sorts_nulls_first(frame):
    df = frame(
        "k int, at int, id int, v string",
        (1, None, 9, "undated"),
        (1, 5, 1, "tied"),
        (1, 5, 2, None),
    )
    assert collect_rows(last_row_per_key(df, ["k"], ["at", "id"])) == row_multiset(
        (1, 5, 2, None)
    )


def test_keeps_entire_latest_batch_per_key_and_all_null_key_rows(frame):
    df = frame("k int, batch int", (1, 1), (1, 2), (1, 2), (2, 1), (None, 1), (None, 2))
    assert collect_rows(get_latest_batch_per_key(df, ["k"], ["batch"])) == row_multiset(
        (1, 2), (1, 2), (2, 1), (None, 1), (None, 2)
    )
