import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ferrybook.operators import running
from ferrybook.operators.intervals import merge_intervals, peak_overlap
from ferrybook.operators.running import OrderedGroups
from tests.support import at, row_multiset, collect_rows

INTERVALS_SCHEMA = "key int, start timestamp_ntz, end timestamp_ntz"


def at_minute(minute):
    return at("2024-01-01") + timedelta(minutes=minute)


@pytest.mark.usefixtures("any_key_size")
def test_running_functions_match_reference_implementation(frame):
    rng = random.Random(1)
    keys = [
        rng.choice(["hot", "hot", None, f"rare {position}"]) for position in range(300)
    ]
    rows = [(key, position, rng.randint(-9, 9)) for position, key in enumerate(keys)]
    value_col = F.col("value")
    groups = OrderedGroups.of(
        frame("key string, place int, value int", *rows), ["key"], ["place"]
    )
    result = groups.where(value_col != 0).with_running(
        count=running.preceding_count(),
        total=running.preceding_sum(value_col),
        highest=running.preceding_max(value_col),
        previous=running.lag_value(value_col),
        following=running.lead_value(value_col),
    )

    expected = []
    for key, position, value in rows:
        preceding = [v for k, p, v in rows if k == key and p < position and v]
        following = [v for k, p, v in rows if k == key and p > position and v]
        lag_and_lead = (
            preceding[-1] if preceding else None,
            following[0] if following else None,
        )
        expected += [
            (
                key,
                position,
                value,
                len(preceding),
                sum(preceding),
                max(preceding, default=None),
                *lag_and_lead,
            )
        ] * bool(value)
    assert collect_rows(result.rows) == row_multiset(*expected)


def test_hot_key_is_split_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.ferrybook.hotKeyRows", "1000")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(30_000).withColumn("key", F.expr("IF(id % 3 = 0, -1, id)"))
    numbered_df = (
        OrderedGroups.of(df, ["key"], ["id"])
        .with_running(before=running.preceding_count())
        .rows
    )
    hot_key_df = numbered_df.withColumn("task", F.spark_partition_id()).where(
        "key = -1 AND before = id / 3"
    )
    rows_per_task = [
        row["count"] for row in hot_key_df.groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == 10_000 and max(rows_per_task) < 5_000


@pytest.mark.usefixtures("any_key_size")
def test_merged_intervals_and_peak_overlap_match_per_minute_counts(frame):
    rng = random.Random(2)
    starts = [(key, rng.randrange(200)) for key in (1, 2) for _ in range(50)]
    intervals = [(key, start, start + rng.randint(1, 9)) for key, start in starts]
    intervals += [(2, 20, 120), (3, 0, 5), (3, 5, 9)]
    intervals_df = frame(
        INTERVALS_SCHEMA,
        *[(key, at_minute(start), at_minute(end)) for key, start, end in intervals],
    )
    overlap_counts = defaultdict(lambda: [0] * 220)
    for key, start, end in intervals:
        for minute in range(start, end):
            overlap_counts[key][minute] += 1

    expected_merged = [
        (key, at_minute(start), at_minute(counts.index(0, start)))
        for key, counts in overlap_counts.items()
        for start in range(210)
        if counts[start] and not counts[start - 1]
    ]
    expected_peaks = [
        (key, max(counts), at_minute(counts.index(max(counts))))
        for key, counts in overlap_counts.items()
    ]
    assert collect_rows(
        merge_intervals(intervals_df, ["key"], "start", "end")
    ) == row_multiset(*expected_merged)
    assert collect_rows(
        peak_overlap(intervals_df, ["key"], "start", "end")
    ) == row_multiset(*expected_peaks)


def test_intervals_exactly_max_gap_apart_are_merged(frame):
    points_df = frame(
        f"{INTERVALS_SCHEMA}, n int",
        *[(1, at_minute(m), at_minute(m), 1) for m in (0, 0, 10, 21)],
    )
    merged_df = merge_intervals(
        points_df, ["key"], "start", "end", timedelta(minutes=10), ["n"]
    )
    assert collect_rows(merged_df) == row_multiset(
        (1, at_minute(0), at_minute(10), 3), (1, at_minute(21), at_minute(21), 1)
    )
