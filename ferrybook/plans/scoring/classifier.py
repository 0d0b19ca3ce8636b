"""Train, save, apply and evaluate a binary classifier."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

TRAIN, TEST, UNUSED = "train", "test", "unused"

# Floating-point sums across partitions vary slightly between runs; scores are stable at this precision.
_SCORE_DECIMALS = 6
_ROC_BINS = 10_000


def split_by_time(label: Column, event_date: Column, test_start_date: str) -> Column:
    """Assign ``train`` before ``test_start_date``, ``test`` from then on, and ``unused`` for a null label or date."""
    return (
        F.when(label.isNull() | event_date.isNull(), UNUSED)
        .when(event_date < test_start_date, TRAIN)
        .otherwise(TEST)
    )


def build_feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the features into a vector, imputing 0 for null and NaN."""
    imputed_features = [
        F.zeroifnull(F.nanvl(feature.cast("double"), F.lit(0.0)))
        for feature in features
    ]
    return array_to_vector(F.array(*imputed_features))


def train(
    df: DataFrame, label_col: str, features: Sequence[Column], model_path: str
) -> None:
    """Fit a logistic regression on the ``train`` fold and save it to ``model_path``, which must not exist yet.

    One all-zero example per class acts as a prior, so training succeeds even on small or single-class datasets.
    """
    train_df = df.where(F.col("fold") == TRAIN).select(
        F.col(label_col).cast("double").alias("label"),
        build_feature_vector(features).alias("features"),
    )
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(features)))
    prior_df = df.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("double"), zero_vector
    )
    LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df.union(prior_df)).save(
        model_path
    )


def score(df: DataFrame, features: Sequence[Column], model_path: str) -> DataFrame:
    """Add a ``score`` column with the positive-class probability predicted by the saved model."""
    model = LogisticRegressionModel.load(model_path)
    predictions = model.transform(
        df.withColumn("features", build_feature_vector(features))
    )
    probability = F.round(vector_to_array(F.col("probability"))[1], _SCORE_DECIMALS)
    return predictions.select(*df.columns, probability.alias("score"))


def evaluate_roc_auc(scored_df: DataFrame, label_col: str) -> float | None:
    """Log and return the ROC AUC of the ``test`` fold, or None if either class is missing.

    Scores are aggregated into a fixed number of bins, which avoids a global sort and bounds the data collected
    to the driver.
    """
    bin_counts = (
        scored_df.where(F.col("fold") == TEST)
        .groupBy(F.floor(F.col("score") * _ROC_BINS))
        .agg(F.count_if(label_col), F.count_if(~F.col(label_col)))
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_negatives in sorted(bin_counts.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    logger.info(
        "Area under the ROC curve for %s: %s (%d yes, %d no)",
        label_col,
        auc,
        positives,
        negatives,
    )
    return auc
