import pytest

from ferrybook.operators import ordering
from tests.support import row_multiset, collect_rows, collect_values


def test_sort_order_puts_nulls_last_in_both_directions(frame):
    df = frame(
        "id int, a int, b int",
        (1, None, 1),
        (2, 5, None),
        (3, 5, 2),
        (4, 9, 9),
        (5, 5, 2),
    )
    numbered_df = ordering.number_rows(
        df, ordering.parse_sort_order(df, "-a, b", ["id"])
    )
    assert collect_values(numbered_df.orderBy("row_no"), "id") == [4, 3, 5, 2, 1]
    with pytest.raises(ValueError, match="Unknown fields"):
        ordering.parse_sort_order(df, "-c")


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = ordering.number_rows(
        session.range(1009).selectExpr("id * 17 % 1009 AS value"), ["value"]
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_rows(numbered_df) == row_multiset(
        *[(value, value + 1) for value in range(1009)]
    )


@pytest.mark.parametrize(
    ("count", "sizes"), [(0, []), (100, [100]), (201, [100, 100, 1])]
)
def test_every_batch_but_the_last_is_full(spark, count, sizes):
    batched_df = ordering.assign_batches(spark.range(count), ["id"], 100)
    expected = [
        (100 * batch + offset, batch + 1, offset + 1)
        for batch, size in enumerate(sizes)
        for offset in range(size)
    ]
    assert collect_rows(batched_df) == row_multiset(*expected)


@pytest.mark.parametrize(
    ("offset", "ids"), [(0, [0, 1, 2]), (3, [3, 4, 5]), (9, [9]), (12, [])]
)
def test_pagination_is_consistent_across_top_k_threshold(
    spark, monkeypatch, offset, ids
):
    monkeypatch.setattr(ordering, "TOP_K_ROWS", 6)
    assert collect_rows(
        ordering.get_page(spark.range(10), ["id"], offset, 3)
    ) == row_multiset(*[(i, i + 1) for i in ids])
