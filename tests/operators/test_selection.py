import pytest

from ferrybook.operators import ordering, selection
from ferrybook.operators.ordering import number_rows, get_page, parse_sort_order
from ferrybook.operators.selection import narrow_to_row_range
from tests.support import (
    row_multiset,
    get_executed_plan,
    collect_rows,
    count_shuffled_rows,
)

COLUMN_EXPRESSIONS = {
    "money": "CAST(nullif(id * 7919 % 13, 4) / 3 AS DECIMAL(18,2))",
    "text": "nullif(element_at(array('', ' a', 'é', '😀', 'B', 'x'), int(id * 31 % 6) + 1), 'x')",
    "real": "element_at(array(double('NaN'), 0.1D, -0.0D, 0.0D, double('-inf'), NULL, 1e-300D), int(id % 7) + 1)",
    "time": "TIMESTAMP_NTZ '2024-03-10 02:00:00' + INTERVAL 1 MICROSECOND * (id * 613 % 500)",
    "bytes": "unhex(hex(id * 37 % 256))",
    "nested": "array(id % 5)",
}


@pytest.fixture(scope="module")
def mixed(spark):
    return spark.range(3_000).selectExpr(
        "id", *[f"{expr} AS {name}" for name, expr in COLUMN_EXPRESSIONS.items()]
    )


@pytest.mark.parametrize(
    ("statement", "offset", "size"),
    [
        ("-money,text", 1_500, 10),
        ("text,-real", 2_995, 10),
        ("real,-time", 700, 1),
        ("-bytes", 2_000, 300),
        ("nested", 1_000, 5),
        ("time", 3_000, 5),
    ],
)
def test_deep_pagination_matches_full_sort(mixed, monkeypatch, statement, offset, size):
    monkeypatch.setattr(ordering, "TOP_K_ROWS", 40)
    monkeypatch.setattr(selection, "SAMPLE_ROWS", 300)
    sort_order = parse_sort_order(mixed, statement, ["id"])
    expected_df = number_rows(mixed, sort_order).where(
        f"row_no > {offset} AND row_no <= {offset + size}"
    )
    assert collect_rows(
        get_page(mixed, sort_order, offset, size), "row_no", "id"
    ) == collect_rows(expected_df, "row_no", "id")


def test_deep_pagination_pushes_range_filter_down_to_scan(spark, tmp_path):
    spark.range(1_000_003).selectExpr(
        "id * 7919 % 1000003 AS value", "id"
    ).write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t")
    sort_order = parse_sort_order(df, "-value")
    candidates_df, skipped_count = narrow_to_row_range(
        df, sort_order, 700_000, 700_100, enough=20_000
    )
    assert (
        skipped_count <= 700_000
        and 700_100 <= skipped_count + candidates_df.count() <= skipped_count + 20_100
    )
    assert "GreaterThan(value," in candidates_df._jdf.queryExecution().explainString(
        _get_formatted_explain_mode(spark)
    )
    page_df = get_page(df, sort_order, 700_000, 100)
    assert collect_rows(page_df, "row_no", "value") == row_multiset(
        *[(n + 1, 1_000_002 - n) for n in range(700_000, 700_100)]
    )
    assert count_shuffled_rows(
        page_df
    ) == 0 and "TakeOrderedAndProject" in get_executed_plan(page_df)


def test_returns_full_page_when_all_sort_keys_are_equal(spark, monkeypatch):
    monkeypatch.setattr(ordering, "TOP_K_ROWS", 10)
    page_df = get_page(spark.range(500).selectExpr("1 AS same"), ["same"], 300, 3)
    assert sorted(page_df.collect()) == [(1, 301), (1, 302), (1, 303)]


def _get_formatted_explain_mode(spark):
    return spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
