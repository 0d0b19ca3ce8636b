from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrybook.operators import fields
from ferrybook.operators.batch_apply import batch_apply
from ferrybook.operators.filters import FieldFilter
from ferrybook.operators.sketches import profile_columns
from ferrybook.sources.dataset import Dataset
from tests.support import row_multiset, get_executed_plan, collect_rows, collect_values


def test_conforms_to_schema_by_name_or_position(frame):
    df = frame("Extra string, ID string", ("1", "2"))
    schema = StructType.fromDDL("id int, name string")
    assert collect_rows(fields.conform(df, schema)) == row_multiset((2, None))
    assert collect_rows(fields.cast_like(df, schema)) == row_multiset((1, "2"))
    assert fields.select_allowed_columns(df, ["missing", "ID", "Extra"]).columns == [
        "Extra",
        "ID",
    ]
    with pytest.raises(ValueError, match="name"):
        fields.conform(df, schema, strict=True)


def test_rejects_column_names_that_collide_when_lowercased(spark):
    with pytest.raises(ValueError, match="clash"):
        fields.lower_case_names(spark.range(1).selectExpr("id", "id AS Id"))


def test_only_infinities_become_zero(frame):
    df = frame(
        "x double",
        *[(x,) for x in (float("inf"), float("-inf"), float("nan"), None, 1.5)],
    )
    assert collect_rows(fields.infinities_to_zero(df)) == row_multiset(
        (0.0,), (0.0,), ("NaN",), (None,), (1.5,)
    )


def test_filter_values_are_cast_to_column_type(frame):
    df = frame("balance decimal(18,2)", (Decimal(9),), (Decimal(150),), (None,))
    assert collect_values(FieldFilter("balance", ">=", "100").apply(df), "balance") == [
        150
    ]
    assert collect_values(
        FieldFilter("balance", "<>", "150.00").apply(df), "balance"
    ) == [9]
    assert collect_values(FieldFilter("balance", "IS NULL").apply(df), "balance") == [
        None
    ]


@pytest.mark.parametrize(
    "arguments", [("nope", "=", "1"), ("id", "like", "1"), ("id", "between", "1")]
)
def test_rejects_invalid_filter(spark, arguments):
    with pytest.raises(ValueError):
        FieldFilter(*arguments).apply(spark.range(1))


def test_filters_are_pushed_down_to_scan(spark, data_root):
    invoices_df = Dataset(spark, str(data_root / "sf0.001"))["invoices"]
    plan = get_executed_plan(
        FieldFilter("balance", ">=", "150").apply(invoices_df).select("invoice_id")
    )
    assert "GreaterThanOrEqual(balance,150.00)" in plan and "memo" not in plan


def test_batch_apply_processes_each_row_once_in_bounded_batches(spark):
    def echo(payload):
        return [
            {"id": row[0], "size": len(payload["input"])} for row in payload["input"]
        ]

    results = batch_apply(
        spark.range(0, 25, 1, 2), echo, "id bigint, size int", batch_size=10
    ).collect()
    assert sorted(row.id for row in results) == list(range(25))
    assert max(row.size for row in results) == 10


def test_profiles_are_exact_except_distinct_estimate_which_ignores_duplicates(spark):
    df = spark.range(100_000).select(
        "id", F.lit("").alias("empty"), F.lit(None).cast("string").alias("nothing")
    )
    id_profile, empty_profile, null_profile = profile_columns(df, df.columns).collect()
    assert id_profile[:5] == (
        "id",
        100_000,
        0,
        0,
        5,
    ) and id_profile.distinct_values == pytest.approx(100_000, rel=0.05)
    assert (empty_profile, null_profile) == (
        ("empty", 100_000, 0, 100_000, 0, 1),
        ("nothing", 100_000, 100_000, 0, None, 0),
    )
    assert (
        profile_columns(df.union(df).repartition(1), ["id"]).first().distinct_values
        == id_profile.distinct_values
    )


def test_empty_strings_arrays_and_maps_become_null_but_zero_and_false_are_preserved(
    frame,
):
    rows = [("", [], [], 0, False), (" ", [0], [], 1, True)]
    df = frame("t string, l array<int>, m map<int,int>, n int, b boolean", *rows)
    assert collect_rows(fields.empty_values_to_null(df)) == row_multiset(
        (None, None, None, 0, False), (" ", [0], None, 1, True)
    )
