"""Sparse logistic regression with non-negative weights, trained on examples that stay on the executors.

Training alternates two steps. Executors aggregate the gradient of every feature to find those that could still
reduce the loss. Coordinate descent then solves the problem on a working set of those and the active features, using
only their distinct combinations and counts. It stops when no feature can reduce the loss, so the optimum is global.
See Johnson and Guestrin, "Blitz: A Principled Meta-Algorithm for Scaling Sparse Optimization" (2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.llm.arrays import get_parent_indices, unnest

# Limit on the top candidates added to the working set per pass. Raised to the active feature count if that is larger.
FEATURES_PER_PASS = 200

# Minimum loss reduction for a feature to enter the working set. Coordinate descent stops at a much smaller gain.
_LEAST_GAIN = 1e-3
_SETTLED_GAIN = 1e-6
_LEAST_CURVATURE = 1e-3
_LONGEST_STEP = 1.0
# Two pseudo-examples with no features and a soft label of 0.25 keep the intercept finite.
_PRIOR_EXAMPLES, _PRIOR_LABEL = 2, 0.25


@dataclass(frozen=True)
class Penalty:
    """``linear · w + (ridge · w² + wᵀ coupling w) / 2``, where coupling applies only to the leading weights."""

    linear: np.ndarray
    ridge: np.ndarray
    coupling: np.ndarray


def fit_logistic_regression(
    examples: DataFrame, penalty: Penalty
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimise the log loss plus the penalty.

    ``examples`` is a materialized DataFrame with a ``label`` (0 or 1) and ``features``, an array of feature indices
    with one entry per occurrence.
    """
    weights = np.zeros(len(penalty.linear))
    intercept = 0.0
    working_set = coupled = np.arange(len(penalty.coupling))
    while True:
        intercept = _run_coordinate_descent(
            _count_feature_combinations(examples, working_set),
            working_set,
            weights,
            intercept,
            penalty,
        )
        gradients, hessians = _compute_derivatives(examples, weights, intercept)
        gains = np.minimum(gradients + penalty.linear, 0) ** 2 / (
            2 * (hessians + penalty.ridge)
        )
        gains[working_set] = 0
        active = np.union1d(coupled, np.flatnonzero(weights))
        candidates = np.argsort(-gains.round(6), kind="stable")[
            : max(FEATURES_PER_PASS, len(active))
        ]
        candidates = candidates[gains[candidates] > _LEAST_GAIN]
        if not len(candidates):
            return weights, intercept
        working_set = np.append(active, candidates)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _count_feature_combinations(
    examples: DataFrame, working_set: np.ndarray
) -> pa.Table:
    """Count examples by label and feature list, keeping only features in the working set."""
    working_features = F.filter(
        "features", lambda feature: feature.isin(working_set.tolist())
    ).alias("features")
    counts = (
        examples.groupBy("label", working_features)
        .count()
        .withColumn("order", F.xxhash64("features"))
    )
    return counts.toArrow().sort_by([("label", "ascending"), ("order", "ascending")])


def _compute_derivatives(
    examples: DataFrame, weights: np.ndarray, intercept: float
) -> np.ndarray:
    """Compute the gradient and Hessian diagonal of the log loss with respect to the weights."""
    size = len(weights)
    active = np.flatnonzero(weights)
    active_weights = weights[active]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense_weights = np.bincount(active, active_weights, size)
        gradients = np.zeros(size)
        hessians = np.zeros(size)
        for batch in batches:
            rows, features, counts = _to_sparse_entries(batch["features"])
            scores = sigmoid(
                intercept
                + np.bincount(rows, dense_weights[features] * counts, len(batch))
            )
            gradients += np.bincount(
                features, (scores - batch["label"].to_numpy())[rows] * counts, size
            )
            hessians += np.bincount(
                features, (scores * (1 - scores))[rows] * counts**2, size
            )
        nonzero = np.flatnonzero(gradients)
        yield pa.record_batch(
            {
                "feature": nonzero,
                "slope": gradients[nonzero],
                "curvature": hessians[nonzero],
            }
        )

    partial_sums = examples.mapInArrow(
        sum_partition, "feature bigint, slope double, curvature double"
    )
    features, *totals = (
        partial_sums.groupBy("feature")
        .agg(F.sum("slope"), F.sum("curvature"))
        .toArrow()
        .columns
    )
    return np.array(
        [np.bincount(features.to_numpy(), total.to_numpy(), size) for total in totals]
    )


def _to_sparse_entries(features: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert feature lists to COO arrays of row index, feature index and count, sorted by feature."""
    flat, offsets = unnest(features)
    pairs, counts = np.unique(
        flat.to_numpy().astype(np.int64) << 32 | get_parent_indices(offsets),
        return_counts=True,
    )
    return pairs & 0xFFFFFFFF, pairs >> 32, counts


def _run_coordinate_descent(
    table: pa.Table,
    working_set: np.ndarray,
    weights: np.ndarray,
    intercept: float,
    penalty: Penalty,
) -> float:
    """Update the working set's weights in place with clipped Newton steps until convergence. Return the intercept."""
    labels = np.append(table["label"].to_numpy(), _PRIOR_LABEL)
    sample_weights = np.append(table["count"].to_numpy(), _PRIOR_EXAMPLES)
    all_rows, features, all_counts = _to_sparse_entries(
        table["features"].combine_chunks()
    )
    spans = map(
        slice,
        np.searchsorted(features, working_set),
        np.searchsorted(features, working_set, "right"),
    )
    columns = [
        (feature, all_rows[span], all_counts[span])
        for feature, span in zip(working_set.tolist(), spans)
    ]
    logits = intercept + np.bincount(
        all_rows, weights[features] * all_counts, len(labels)
    )
    num_coupled, intercept_rows = len(penalty.coupling), np.arange(len(labels))

    def take_step(
        rows: np.ndarray,
        counts: np.ndarray,
        gradient: float,
        hessian: float,
        min_step: float,
    ) -> float:
        nonlocal gain
        scores, weighted_counts = sigmoid(logits[rows]), sample_weights[rows] * counts
        gradient += (scores - labels[rows]) @ weighted_counts
        hessian = max(
            hessian + (scores * (1 - scores)) @ (weighted_counts * counts),
            _LEAST_CURVATURE,
        )
        max_step = _LONGEST_STEP / counts.max(initial=1)
        step = min(max(-gradient / hessian, -max_step, min_step), max_step)
        logits[rows] += step * counts
        gain = max(gain, -gradient * step)
        return step

    gain = np.inf
    while gain > _SETTLED_GAIN:
        gain = 0.0
        intercept += take_step(intercept_rows, np.ones(len(labels)), 0, 0, -np.inf)
        for feature, rows, counts in columns:
            hessian = penalty.ridge[feature]
            gradient = penalty.linear[feature] + hessian * weights[feature]
            if feature < num_coupled:
                gradient += penalty.coupling[feature] @ weights[:num_coupled]
                hessian += penalty.coupling[feature, feature]
            weights[feature] += take_step(
                rows, counts, gradient, hessian, -weights[feature]
            )
    return float(intercept)
