"""Models that predict contact conversion and payment failure."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.fields import infinities_to_zero
from ferrybook.plans.billing.delinquency import (
    DEFAULT_RULE,
    DelinquencyRule,
    with_default_method,
)
from ferrybook.plans.billing.waterfall import filter_posted
from ferrybook.plans.scoring import classifier
from ferrybook.session import materialize
from ferrybook.sinks.exports import write_results
from ferrybook.sinks.table import Table

# Predicates for the billing email categories whose per-account rates are used as payment risk features.
_SIGNALS = {
    "declined": "event_name = 'Payment Declined'",
    "past_due": "event_name = 'Invoice Past Due'",
    "processed": "event_name = 'Payment Processed'",
    "expiring": "event_name = 'Card Expiring'",
    "bounced": "failed",
}


class ScoringResult(NamedTuple):
    """All rows with their fold and score, plus the ROC AUC of the test fold."""

    scores: DataFrame
    test_auc: float | None


def train_conversion_model(
    contacts: DataFrame, test_start_date: str, model_path: str, output_path: str
) -> ScoringResult:
    """Train a conversion model on earlier signups' activity and write every contact's score to ``output_path``."""
    fold = classifier.split_by_time(
        F.col("converted"), F.col("signup_date"), test_start_date
    )
    examples = infinities_to_zero(contacts).withColumn("fold", fold)
    reply_ratio = F.nanvl(F.zeroifnull("reply_ratio"), F.lit(0.0))
    features = [
        _log_scale(F.col("logins")),
        _log_scale(F.col("messages_sent")),
        _log_scale(reply_ratio),
    ]
    classifier.train(examples, "converted", features, model_path)
    scored_df = classifier.score(examples, features, model_path)
    scored_df = materialize(
        scored_df.select("contact_id", "converted", "fold", "score")
    )
    scores = scored_df.drop("converted")
    write_results(scores, output_path)
    return ScoringResult(scores, classifier.evaluate_roc_auc(scored_df, "converted"))


def train_payment_risk_model(
    accounts: DataFrame,
    payment_methods: DataFrame,
    invoices: DataFrame,
    notifications: DataFrame,
    test_start_date: str,
    model_path: str,
    target: Table,
    rule: DelinquencyRule = DEFAULT_RULE,
) -> ScoringResult:
    """Train a model on older accounts to predict failing payment methods, and store every account's score.

    Payment methods are used only for the label; the features come from invoices and billing emails.
    """
    labels = with_default_method(accounts, payment_methods).select(
        "account_id",
        rule.is_failing().alias("failing"),
        classifier.split_by_time(
            rule.is_failing(), F.col("created_date"), test_start_date
        ).alias("fold"),
    )
    invoice_counts = (
        filter_posted(invoices)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("invoices"),
            F.count_if(F.col("balance") > 0).alias("unpaid"),
        )
    )
    emails = notifications.select(
        "notification_id", "account_id", "event_name", "failed"
    ).distinct()
    email_counts = emails.groupBy("account_id").agg(
        F.count("*").alias("emails"),
        *[
            F.count_if(F.expr(predicate)).alias(name)
            for name, predicate in _SIGNALS.items()
        ]
    )
    examples = materialize(
        labels.join(invoice_counts, "account_id", "left").join(
            email_counts, "account_id", "left"
        )
    )

    features = [
        _smoothed_ratio("unpaid", "invoices"),
        *[_smoothed_ratio(name, "emails") for name in _SIGNALS],
    ]
    classifier.train(examples, "failing", features, model_path)
    scored_df = classifier.score(examples, features, model_path).select(
        "account_id", "failing", "fold", "score"
    )
    scores = target.replace(scored_df).read()
    return ScoringResult(scores, classifier.evaluate_roc_auc(scores, "failing"))


def _log_scale(value: Column) -> Column:
    """Clip negative values to 0 and apply ``log1p`` so that outliers don't dominate the fit."""
    return F.log1p(F.greatest(value, F.lit(0)))


def _smoothed_ratio(count_col: str, total_col: str) -> Column:
    """Compute a smoothed ratio that shrinks toward 0 for small samples."""
    return F.col(count_col) / (F.col(total_col) + 2)
