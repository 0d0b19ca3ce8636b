import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ferrybook import Warehouse, configure
from ferrybook.operators.bloom import BloomFilter
from ferrybook.operators.joins import exclude_keys, keep_keys
from ferrybook.operators.key_set import KeySet
from ferrybook.sinks.loads import upsert
from tests.support import (
    row_multiset,
    get_executed_plan,
    run_and_count_jobs,
    make_frame,
    get_plans_by_description,
    collect_rows,
    count_shuffled_rows,
)

STRATEGY_CONFIGS = {
    "broadcast": {},
    "filter": {"broadcastBytes": 0},
    "crowded filter": {"broadcastBytes": 0, "bloomFilterBytes": 112},
    "shuffle": {"broadcastBytes": 0, "bloomFilterBytes": 0},
}


def make_session_without_auto_broadcast(spark, **limits):
    """Create a session with automatic broadcast joins disabled and the given `spark.ferrybook.*` limits."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for name, value in limits.items():
        session.conf.set(f"spark.ferrybook.{name}", str(value))
    return session


@pytest.mark.parametrize("match_null", [False, True])
@pytest.mark.parametrize("route", STRATEGY_CONFIGS)
def test_every_strategy_matches_semi_and_anti_joins(spark, route, match_null):
    session = make_session_without_auto_broadcast(spark, **STRATEGY_CONFIGS[route])
    rng = random.Random(1)

    def make_random_df(row_count):
        keys = [
            (rng.choice([None, *range(90)]), rng.choice([None, "", "a", "é"]))
            for _ in range(row_count)
        ]
        return make_frame(
            session, "k int, j string, `odd``name` int", *[(*key, 1) for key in keys]
        )

    df = make_random_df(900)
    batch_df = make_random_df(130)
    keys = ["k", F.upper("j")]
    key_set = KeySet.of(batch_df, keys, match_null)
    assert collect_rows(key_set.keep(df)) == collect_rows(
        keep_keys(df, batch_df, keys, match_null)
    )
    assert collect_rows(key_set.exclude(df)) == collect_rows(
        exclude_keys(df, batch_df, keys, match_null)
    )
    in_place_df = key_set.exclude_in_place(df)
    assert (
        collect_rows(in_place_df) == collect_rows(key_set.exclude(df))
        and in_place_df.columns == df.columns
    )
    assert (
        collect_rows(key_set.keep(df))
        <= collect_rows(key_set.narrow(df))
        <= collect_rows(df)
    )
    assert key_set.exclude(df).columns == df.columns
    assert ("_bloom_word" in get_executed_plan(key_set.exclude(df))) == (
        "filter" in route
    )


@pytest.mark.parametrize(
    ("stored_type", "stored", "batch_type", "sent"),
    [
        ("int", 7, "bigint", 7),
        ("bigint", 7, "string", "07"),
        ("decimal(9,2)", Decimal("7.50"), "decimal(20,1)", Decimal("7.5")),
        ("double", -0.0, "float", 0.0),
        ("string collate UTF8_LCASE", "Ab", "string collate UTF8_LCASE", "aB"),
    ],
)
def test_keys_match_under_type_coercion_and_collation(
    spark, stored_type, stored, batch_type, sent
):
    single_row_df = make_session_without_auto_broadcast(
        spark, **STRATEGY_CONFIGS["filter"]
    ).range(1)
    df = single_row_df.select(F.lit(stored).cast(stored_type))
    batch_df = single_row_df.select(F.lit(sent).cast(batch_type))
    key_set = KeySet.of(batch_df.toDF("k"), ["k"])
    assert (
        key_set.exclude(df.toDF("k")).isEmpty()
        and key_set.exclude_in_place(df.toDF("k")).isEmpty()
    )


def test_only_matches_and_false_positives_are_shuffled(spark):
    session = make_session_without_auto_broadcast(spark, **STRATEGY_CONFIGS["filter"])
    df = session.range(200_000).selectExpr("id AS k", "'x' AS v")
    batch_df = session.range(0, 400_000, 100).toDF("k")
    key_set = KeySet.of(batch_df, ["k"])
    for result_df in (key_set.exclude(df), key_set.keep(df)):
        assert (
            4_000 + 2_000
            <= count_shuffled_rows(result_df.groupBy().count())
            < 4_000 + 2_000 + 0.003 * 200_000
        )
    assert (
        count_shuffled_rows(key_set.narrow(df)) == 0
        and key_set.narrow(df).count() < 2_000 + 0.003 * 200_000
    )
    assert (
        count_shuffled_rows(exclude_keys(df, batch_df, ["k"]).groupBy().count())
        > 200_000
    )


@pytest.mark.parametrize(("limit", "filters"), [(100_000, 1), (5_000, 2), (0, 3)])
def test_bloom_cascade_is_exact_and_shuffle_free_at_every_depth(spark, limit, filters):
    session = make_session_without_auto_broadcast(spark, broadcastBytes=limit)
    df = session.range(900_000).selectExpr("IF(id % 3 = 0, 20, id) AS k", "id AS v")
    unmatched_df = KeySet.of(
        session.range(0, 1_000_000, 20).toDF("k"), ["k"]
    ).exclude_in_place(df)
    agg_exprs = ["count(*)", "sum(v)", "count_if(k % 20 = 0)"]
    assert (
        unmatched_df.selectExpr(*agg_exprs).first()
        == df.where("k % 20 <> 0").selectExpr(*agg_exprs).first()
    )
    subset_df = unmatched_df.where("v < 9")
    assert (
        count_shuffled_rows(subset_df) == 0
        and get_executed_plan(subset_df).count("Range (") == 1
    )
    assert (
        get_executed_plan(subset_df).count("BroadcastHashJoin [_bloom_block") == filters
    )


def test_bloom_cascade_distinguishes_composite_keys_by_null_position(spark):
    ids_df = make_session_without_auto_broadcast(
        spark, **STRATEGY_CONFIGS["filter"]
    ).range(50)
    batch_df = ids_df.selectExpr("id AS a", "bigint(NULL) AS b")
    swapped_df = ids_df.selectExpr("NULL", "id")
    unmatched_df = KeySet.of(batch_df, ["a", "b"], match_null=True).exclude_in_place(
        batch_df.union(swapped_df)
    )
    assert (
        collect_rows(unmatched_df) == collect_rows(swapped_df)
        and count_shuffled_rows(unmatched_df) == 0
    )


def test_candidate_matches_are_shuffled_when_second_bloom_filter_exceeds_limit(spark):
    session = make_session_without_auto_broadcast(
        spark, broadcastBytes=0, bloomFilterBytes=2_000
    )
    unmatched_df = KeySet.of(session.range(0, 20_000, 20), ["id"]).exclude_in_place(
        session.range(20_000)
    )
    assert 0 < count_shuffled_rows(unmatched_df) < 3_000
    assert collect_rows(unmatched_df) == row_multiset(
        *[(n,) for n in range(20_000) if n % 20]
    )


def test_bloom_cascade_handles_empty_input(spark):
    session = make_session_without_auto_broadcast(spark, **STRATEGY_CONFIGS["filter"])
    assert (
        KeySet.of(session.range(9), ["id"])
        .exclude_in_place(session.range(9).limit(0))
        .isEmpty()
    )


def test_skew_join_still_applies_with_bloom_filter(spark):
    session = make_session_without_auto_broadcast(spark, **STRATEGY_CONFIGS["filter"])
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "8k")
    df = session.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS v"
    )
    assert "skew=true" in get_executed_plan(
        KeySet.of(session.range(500).toDF("k"), ["k"]).exclude(df)
    )


def test_large_batch_with_few_distinct_keys_is_broadcast(spark):
    session = make_session_without_auto_broadcast(spark, broadcastBytes=1_000)
    key_set, job_count = run_and_count_jobs(
        session,
        lambda: KeySet.storing(session.range(5_000).selectExpr("id % 3 AS id"), ["id"]),
    )
    assert (key_set.count, job_count) == (5_000, 1)
    assert count_shuffled_rows(key_set.exclude(session.range(5))) == 0
    assert collect_rows(key_set.exclude(session.range(5))) == row_multiset((3,), (4,))


@pytest.mark.parametrize(
    ("limit", "most_passed"),
    [(2**20, 0.003), (20_000, 0.04), (9_000, 0.4), (8_000, None)],
)
def test_bloom_filter_respects_size_limit_and_has_no_false_negatives(
    spark, limit, most_passed
):
    session = make_session_without_auto_broadcast(spark, bloomFilterBytes=limit)
    bloom = BloomFilter.of(session.range(10_000), ["id"], 10_000)
    assert (bloom is None) == (most_passed is None)
    if bloom:
        assert bloom.impossible(session.range(10_000), ["id"]).isEmpty()
        assert (
            bloom.possible(session.range(10_000, 110_000), ["id"]).count()
            <= most_passed * 100_000
        )


def test_upsert_above_broadcast_limit_uses_bloom_filter(spark):
    session = make_session_without_auto_broadcast(spark, **STRATEGY_CONFIGS["filter"])
    table = (
        Warehouse.scratch(session)
        .table("t")
        .lay_out(session.range(1_000).selectExpr("id", "'old' AS v"), "id")
    )
    session.sparkContext.setJobDescription("large upsert")
    upsert(
        table,
        session.range(0, 1_200, 7).selectExpr("int(id) AS id", "'new' AS v"),
        ["id"],
    )
    session.sparkContext.setJobDescription(None)
    expected = [
        (n, "old" if n % 7 else "new") for n in range(1_200) if n < 1_000 or not n % 7
    ]
    assert collect_rows(table.read()) == row_multiset(*expected)
    assert any(
        "_bloom_word" in plan and "InsertInto" in plan
        for plan in get_plans_by_description(session, "large upsert")
    )
