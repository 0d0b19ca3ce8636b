import json
import random

import pytest

from ferrybook.operators.batch_apply import chunks
from ferrybook.operators.table_function import register_batch_function, with_batches
from ferrybook.plans.scoring.service import query_with_scorer
from ferrybook.sources.stored_sql import StoredQuery
from tests.support import row_multiset, get_executed_plan, make_frame, collect_rows


def echo(payload):
    """Return one record per call, containing the input batch as JSON."""
    return [{"held": json.dumps(payload["input"])}]


def calls(*batches):
    return row_multiset(*[(json.dumps(batch),) for batch in batches])


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    isolated_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return isolated_session


@pytest.mark.parametrize(("count", "size"), [(0, 3), (2, 3), (1_000, 7)])
def test_batches_follow_sort_order_regardless_of_partitioning(session, count, size):
    rng = random.Random(count)
    rows = [
        (rng.choice([None, 0, 0, 0, *range(5)]), row_id)
        for row_id in rng.sample(range(count), count)
    ]
    make_frame(session, "k int, id int", *rows).repartition(3).createOrReplaceTempView(
        "items"
    )
    register_batch_function(session, "echo", echo, "held string", size)
    sql = with_batches(
        session,
        "SELECT held FROM echo(in_batches(SELECT id FROM items ORDER BY k, id))",
        size,
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row))
    assert collect_rows(session.sql(sql)) == calls(
        *chunks(([row_id] for _, row_id in sorted_rows), size)
    )


def test_ordered_batches_are_scored_across_tasks_by_arrow_udtf(session):
    session.range(5_000).createOrReplaceTempView("items")
    register_batch_function(session, "echo", echo, "held string", 10)
    query = "SELECT spark_partition_id() AS task FROM echo(IN_BATCHES(SELECT id FROM items ORDER BY id))"
    tasks_df = session.sql(with_batches(session, query, 10))
    assert max(
        collect_rows(tasks_df).values()
    ) < 200 and "ArrowEvalPythonUDTF" in get_executed_plan(tasks_df)


def test_table_argument_is_batched_per_partition_and_infinities_become_zero(session):
    rows = [
        ("a", 3, 0.5),
        ("a", 1, float("inf")),
        ("a", 2, None),
        ("b", 1, float("-inf")),
    ]
    make_frame(session, "k string, n int, ratio double", *rows).createOrReplaceTempView(
        "items"
    )
    register_batch_function(session, "echo", echo, "held string", 2)
    result_df = session.sql(
        "SELECT held FROM echo(TABLE(items) PARTITION BY k ORDER BY n)"
    )
    assert collect_rows(result_df) == calls(
        [["a", 1, 0.0], ["a", 2, None]], [["a", 3, 0.5]], [["b", 1, 0.0]]
    )


def test_parameterised_stored_query_is_scored_once_across_multiple_actions(
    session, tmp_path
):
    def sum_batch(payload):
        with open(tmp_path / "calls", "a") as call_log:
            print(file=call_log)
        return [{"total": sum(value for (value,) in payload["input"])}] * 2

    (tmp_path / "query.sql").write_text(
        """WITH items AS (SELECT id, -id AS backwards FROM range(9) WHERE id < :below)
        SELECT total, count(*) FROM score(IN_BATCHES(SELECT id FROM items ORDER BY backwards)) GROUP BY total"""
    )
    result_df = query_with_scorer(
        session,
        StoredQuery(tmp_path / "query.sql", {"below": 5}),
        sum_batch,
        "total int",
        2,
    )
    assert (
        collect_rows(result_df)
        == collect_rows(result_df.select("*"))
        == row_multiset((7, 2), (3, 2), (0, 2))
    )
    assert (tmp_path / "calls").read_text() == "\n" * 3
