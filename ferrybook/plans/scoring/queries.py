"""Scoring jobs that run on a directory of the standard tables."""

from datetime import date
from itertools import pairwise
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ferrybook.operators import batch_apply as batching
from ferrybook.plans import dry_run
from ferrybook.plans.crm.publish import CrmObject
from ferrybook.plans.marketing.engagement import count_engagement
from ferrybook.plans.scoring import rules
from ferrybook.plans.scoring.models import (
    train_conversion_model,
    train_payment_risk_model,
)
from ferrybook.plans.scoring.service import (
    query_with_scorer,
    score_and_publish,
    score_into_table,
    score_query,
)
from ferrybook.sinks import exports
from ferrybook.sinks.outcomes import OutcomeLog
from ferrybook.sources.dataset import Dataset
from ferrybook.sources.stored_sql import StoredQuery
from ferrybook.warehouse import Warehouse

STORED_SQL_DIR = Path(__file__).parent / "stored"


def score_to_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write engagement scores for all contacts to files and read them back."""
    Dataset(spark, sf_dir).expose("contacts")
    query = StoredQuery(STORED_SQL_DIR / "contact_activity.sql")
    output_path = Warehouse.scratch(spark).path("scores")
    if not score_query(
        spark,
        query,
        rules.engagement,
        rules.ENGAGEMENT_RESULT_SCHEMA,
        output_path,
        overwrite=True,
    ):
        return spark.createDataFrame([], rules.ENGAGEMENT_RESULT_SCHEMA)
    return exports.read_results(spark, output_path, rules.ENGAGEMENT_RESULT_SCHEMA)


def score_in_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each unpaid invoice's balance share within its batch of 100, calling the scorer from a stored query."""
    Dataset(spark, sf_dir).expose("invoices", "billing_accounts")
    query = StoredQuery(STORED_SQL_DIR / "balance_shares.sql")
    return query_with_scorer(
        spark,
        query,
        rules.balance_shares,
        rules.BALANCE_SHARE_RESULT_SCHEMA,
        batch_size=100,
    )


def score_and_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each account's unpaid share in two runs: invoices before October 2024, then the later ones."""
    Dataset(spark, sf_dir).expose("invoices")
    warehouse = Warehouse.scratch(spark)
    schema = rules.UNPAID_SHARE_RESULT_SCHEMA
    scores_table = warehouse.table("account_scores").create_keyed(schema, "account_id")
    for run_no, (start_date, end_date) in enumerate(
        pairwise([None, date(2024, 10, 1), None]), start=1
    ):
        parameters = {"run_no": run_no, "from_day": start_date, "before_day": end_date}
        query = StoredQuery(STORED_SQL_DIR / "unpaid_invoices.sql", parameters)
        output_path = warehouse.path(f"run_{run_no}")
        score_into_table(
            query,
            rules.unpaid_share,
            schema,
            output_path,
            scores_table,
            ["account_id"],
            overwrite=True,
        )
    return scores_table.read()


def score_and_publish_engagement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score contacts on webinars and lists, publish to the CRM in a dry run, and return each score and its status."""
    dataset = Dataset(spark, sf_dir)
    log = OutcomeLog(Warehouse.scratch(spark).table("outcomes"), resend_failures=False)
    contacts = dataset["contacts"]
    target = CrmObject("Contact", "external_id__c")
    counts = count_engagement(contacts, dataset["webinar_pages"], dataset["api_pages"])
    transport = dry_run.crm_unique_contacts
    outcomes = score_and_publish(
        counts,
        rules.lead_points,
        rules.LEAD_RESULT_SCHEMA,
        contacts,
        target,
        ["contact_id"],
        transport,
        log,
    )
    return outcomes.selectExpr(
        "contact_id",
        "from_json(id_body, 'external_id__c string').external_id__c AS external_id__c",
        "from_json(body, 'score bigint').score AS score",
        "batch_no",
        "status",
    )


def learn_lead_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each contact's conversion probability, training on signups before September 2024."""
    warehouse = Warehouse.scratch(spark)
    contacts = Dataset(spark, sf_dir)["contacts"]
    return train_conversion_model(
        contacts, "2024-09-01", warehouse.path("model"), warehouse.path("scores")
    ).scores


def learn_delinquency_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each account's probability of a failing payment method, training on accounts opened before 2023."""
    dataset = Dataset(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    inputs = [
        dataset[name]
        for name in ("billing_accounts", "payment_methods", "invoices", "notifications")
    ]
    return train_payment_risk_model(
        *inputs, "2023-01-01", warehouse.path("model"), warehouse.table("risk_scores")
    ).scores


def batch_apply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each account's all-time unpaid share by applying the scorer directly."""
    Dataset(spark, sf_dir).expose("invoices")
    query = StoredQuery(
        STORED_SQL_DIR / "unpaid_invoices.sql",
        {"run_no": 1, "from_day": None, "before_day": None},
    )
    return batching.batch_apply(
        query.run(spark), rules.unpaid_share, rules.UNPAID_SHARE_RESULT_SCHEMA
    )


def write_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the accounts' unpaid shares to pipe-delimited files with a header and read them back."""
    shares = batch_apply(spark, sf_dir)
    output_path = Warehouse.scratch(spark).path("shares")
    if not exports.write_results(shares, output_path):
        return shares.limit(0)
    return exports.read_results(spark, output_path, shares.schema)
