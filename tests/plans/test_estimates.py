"""Test approximate queries against exact counts and ML queries against held-out labels."""

import math
from collections import defaultdict
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ferrybook.plans.billing.queries import approx_balance_percentiles
from ferrybook.plans.contacts.queries import approx_column_profile
from ferrybook.plans.expected_sql import email_key
from ferrybook.plans.scoring.models import (
    train_conversion_model,
    train_payment_risk_model,
)
from ferrybook.plans.scoring.queries import learn_delinquency_risk, learn_lead_score
from ferrybook.plans.webinars.expected_sql import UNION_BATCHES
from ferrybook.plans.webinars.queries import approx_audience_reach
from ferrybook.sources.dataset import Dataset
from tests.support import collect_rows, run_duckdb_sql


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.1")


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def area_under_curve(labels, scores):
    ranks = pd.Series(scores).rank()
    num_positives = sum(labels)
    return (ranks[list(labels)].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def test_approx_percentiles_are_actual_balances_within_rank_tolerance(spark, tables):
    sql = """
        SELECT customer_type, CAST(date_trunc('month', invoice_date) AS DATE), list(balance ORDER BY balance)
        FROM invoices LEFT JOIN billing_accounts USING (account_id)
        WHERE status = 'Posted' AND balance > 0 GROUP BY ALL"""
    balances_by_group = {
        (customer_type, month): balances
        for customer_type, month, balances in map(
            dict.values, run_duckdb_sql(sql, tables).to_pylist()
        )
    }
    for customer_type, month, count, *estimates in approx_balance_percentiles(
        spark, tables
    ).collect():
        balances = balances_by_group.pop((customer_type, month))
        assert count == len(balances) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in balances[max(min_rank - 1, 0) : max_rank]
    assert not balances_by_group


def test_approx_audience_reach_is_within_five_percent(spark, tables):
    emails_by_month = defaultdict(set)
    cumulative_emails = set()
    registrations = run_duckdb_sql(
        f"SELECT registered_at, {email_key('email')} AS person FROM ({UNION_BATCHES})",
        tables,
    )
    for row in registrations.to_pylist():
        if all(row.values()):
            emails_by_month[row["registered_at"].date().replace(day=1)].add(
                row["person"]
            )
    for month, monthly_reach, cumulative_reach in sorted(
        approx_audience_reach(spark, tables).collect()
    ):
        cumulative_emails |= emails_by_month[month]
        assert (monthly_reach, cumulative_reach) == (
            approx_count(len(emails_by_month.pop(month))),
            approx_count(len(cumulative_emails)),
        )
    assert not emails_by_month


def test_column_profile_has_exact_stats_and_distinct_counts_within_five_percent(
    spark, tables
):
    updates = run_duckdb_sql("FROM contact_updates", tables)
    profiles = approx_column_profile(spark, tables).collect()
    assert len(profiles) == 5
    for column_name, *stats in profiles:
        values = updates[column_name].to_pylist()
        distinct_values = set(values) - {None}
        assert stats == [
            len(values),
            values.count(None),
            values.count(""),
            max(map(len, distinct_values)),
            approx_count(len(distinct_values)),
        ]


def test_lead_scores_rank_held_out_contacts_without_label_leakage(
    spark, tables, warehouse
):
    contacts_df = Dataset(spark, tables)["contacts"]
    scores_df = learn_lead_score(spark, tables)
    held_out_rows = (
        scores_df.where("fold = 'test'")
        .join(contacts_df, "contact_id")
        .select("converted", "score")
        .collect()
    )
    auc = area_under_curve(*zip(*held_out_rows))
    assert (
        auc >= 0.72
        and scores_df.where("score BETWEEN 0 AND 1").count() == contacts_df.count()
    )

    flipped_df = contacts_df.withColumn(
        "converted", F.expr("IF(signup_date >= '2024-09-01', NOT converted, converted)")
    )
    retrained = train_conversion_model(
        flipped_df, "2024-09-01", warehouse.path("model"), warehouse.path("scores")
    )
    assert collect_rows(retrained.scores) == collect_rows(scores_df)
    assert retrained.test_auc == pytest.approx(1 - auc, abs=0.001)


def test_risk_scores_rank_held_out_accounts_without_label_leakage(
    spark, frame, tables, warehouse
):
    scores_df = learn_delinquency_risk(spark, tables)
    assert (
        area_under_curve(
            *zip(*scores_df.where("fold = 'test'").select("failing", "score").collect())
        )
        >= 0.70
    )
    assert (
        scores_df.where("score BETWEEN 0 AND 1").count()
        == Dataset(spark, tables)["billing_accounts"].count()
    )

    dataset = Dataset(spark, tables)
    flipped_methods_df = scores_df.where("fold = 'test'").selectExpr(
        "account_id", "IF(failing, -1, -9) AS opposite"
    )
    payment_method_id = F.coalesce("opposite", "default_payment_method_id")
    accounts_df = dataset["billing_accounts"].join(
        flipped_methods_df, "account_id", "left"
    )
    synthetic_methods_df = frame(
        "payment_methods",
        *[{"payment_method_id": -n, "consecutive_failures": n} for n in (1, 9)],
    )
    retrained = train_payment_risk_model(
        accounts_df.withColumn("default_payment_method_id", payment_method_id),
        dataset["payment_methods"].union(synthetic_methods_df),
        dataset["invoices"],
        dataset["notifications"],
        "2023-01-01",
        warehouse.path("model"),
        warehouse.table("scores"),
    )
    assert collect_rows(retrained.scores, "account_id", "score") == collect_rows(
        scores_df, "account_id", "score"
    )
    assert retrained.test_auc <= 0.30


@pytest.mark.parametrize("label", [None, True])
def test_scores_rows_with_invalid_features_when_labels_are_null_or_single_class(
    frame, warehouse, label
):
    base_contact = {
        "contact_id": 1,
        "signup_date": date(2024, 1, 1),
        "converted": label,
        "logins": -5,
    }
    contacts_df = frame(
        "contacts",
        *[
            {**base_contact, "reply_ratio": ratio}
            for ratio in (math.inf, math.nan, None, 1e308)
        ],
    )
    result = train_conversion_model(
        contacts_df, "2024-09-01", warehouse.path("model"), warehouse.path("scores")
    )
    assert (
        result.scores.where("score BETWEEN 0 AND 1").count() == 4
        and result.test_auc is None
    )
