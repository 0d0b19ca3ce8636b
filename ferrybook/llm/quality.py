"""A k-nearest-neighbours (k-NN) classifier for document quality.

Each text is converted to a feature vector of word frequencies, word shapes, word and n-gram repetition, and
length. Latent semantic analysis (Deerwester et al., 1990) reduces these to low-dimensional unit vectors. The labelled
vectors are broadcast, and every text is compared with all of them, one block of texts at a time.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.llm.arrays import (
    binaries,
    get_bytes_and_offsets,
    lists,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from ferrybook.llm.batches import make_batched_udf, broadcast_model, sanitize_text
from ferrybook.llm.samples import labelled_sample
from ferrybook.llm.words import hash_strings, tokenize_whitespace, window_hashes
from ferrybook.session import materialize

_WORD_BUCKETS = 512
_SHAPE_BUCKETS = 256
_NGRAM_SIZES = (1, 3)
_REPEAT_BUCKETS = 8
_LENGTH_BUCKETS = 16
_LENGTH_WEIGHT = 0.4
_NUM_FEATURES = (
    _WORD_BUCKETS
    + _SHAPE_BUCKETS
    + len(_NGRAM_SIZES) * _REPEAT_BUCKETS
    + _LENGTH_BUCKETS
)

_EXAMPLES_PER_PRODUCT = 1_000
_TEXTS_PER_BLOCK = 128
# Similarities within this tolerance count as ties, regardless of rounding error in the matrix product.
_TIE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class KnnClassifier:
    """The labelled documents as unit vectors, and the parameters for weighted k-NN voting."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as a unit vector in the latent space."""
        return _l2_normalize(_profiles(texts) @ self.basis)

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return the weighted fraction of each text's nearest neighbours that have label 1."""
        if not len(self.labels):
            return pa.array(np.ones(len(texts)))
        blocks = (
            texts[start : start + _TEXTS_PER_BLOCK]
            for start in range(0, len(texts), _TEXTS_PER_BLOCK)
        )
        return pa.array(
            np.concatenate([self._vote_block(self.embed(block)) for block in blocks])
        )

    def _vote_block(self, block: np.ndarray) -> np.ndarray:
        similarities = block @ self.vectors.T
        kth = -min(self.neighbours, len(self.labels))
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        rows, cols = np.nonzero(similarities >= thresholds[:, None])
        weights = (
            similarities[rows, cols] / similarities.max(axis=1)[rows]
        ) ** self.sharpness
        positive_votes, total_votes = (
            np.bincount(rows, w, len(block))
            for w in (weights * self.labels[cols], weights)
        )
        return np.round(positive_votes / np.maximum(total_votes, 1), 9)


@dataclass(frozen=True)
class QualityModel:
    """A quality model backed by a broadcast k-NN classifier."""

    electorate: Callable[[], KnnClassifier]

    def score(self, text: Column | str) -> Column:
        """Estimate the probability, from 0 to 1, that the full text is high quality.

        All documents tied with the k-th neighbour vote. A text with no similar document, such as a null or
        empty one, scores 0. If the model has no labelled documents, every text scores 1 so that nothing is rejected.
        """
        return make_batched_udf(lambda: self.electorate().vote, "double")(
            sanitize_text(text)
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    sharpness: float = 32,
    dimensions: int = 64,
    max_examples: int = 8_000,
) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is high quality).

    At most ``max_examples`` labelled documents are sampled, which bounds the broadcast at 8 bytes per example and
    dimension. Votes are weighted by cosine similarity to the power of ``sharpness``. Other columns are ignored.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        return _to_list_array(_profiles(texts))

    def project(features: pa.Array) -> pa.Array:
        return _to_list_array(
            _l2_normalize(_to_matrix(features, _NUM_FEATURES) @ basis)
        )

    features_col = make_batched_udf(lambda: featurize, "array<float>")("text").alias(
        "profile"
    )
    examples = materialize(
        labelled_sample(docs, labels, max_examples).select(
            "doc_id", "label", features_col
        )
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        _gram_matrix(examples, math.ceil(max_examples / _EXAMPLES_PER_PRODUCT))
    )
    basis = eigenvectors[:, eigenvalues > 1e-6 * eigenvalues[-1]][
        :, -dimensions:
    ].copy()

    vector_col = make_batched_udf(lambda: project, "array<double>")("profile").alias(
        "vector"
    )
    train_table = (
        examples.select("doc_id", "label", vector_col).toArrow().sort_by("doc_id")
    )
    vectors = _to_matrix(train_table["vector"], basis.shape[1])
    classifier = KnnClassifier(
        basis, vectors, train_table["label"].to_numpy(), neighbours, sharpness
    )
    return QualityModel(broadcast_model(docs.sparkSession, classifier))


def _gram_matrix(examples: DataFrame, num_buckets: int) -> np.ndarray:
    """Sum the outer products of all feature vectors on the executors, in a deterministic order based on the ids."""

    def compute_partial_gram(bucket: pa.Table) -> pa.Table:
        features = _to_matrix(bucket.sort_by("doc_id")["profile"], _NUM_FEATURES)
        return pa.table(
            {
                "row": np.arange(_NUM_FEATURES),
                "sums": _to_list_array(features.T @ features),
            }
        )

    bucketed = examples.withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.lit(num_buckets))
    )
    partial_sums = bucketed.groupBy("part").applyInArrow(
        compute_partial_gram, "row bigint, sums array<float>"
    )
    zeros = F.array_repeat(F.lit(0.0), _NUM_FEATURES)
    terms = F.sort_array(F.collect_list("sums"))
    total = F.aggregate(
        terms, zeros, lambda acc, term: F.zip_with(acc, term, lambda x, y: x + y)
    )
    rows = partial_sums.groupBy("row").agg(total.alias("sums")).toArrow().sort_by("row")
    return (
        _to_matrix(rows["sums"], _NUM_FEATURES)
        if len(rows)
        else np.zeros((_NUM_FEATURES, _NUM_FEATURES))
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), width)


def _profiles(texts: pa.Array) -> np.ndarray:
    """Return one L2-normalized feature vector per text, or all zeros for a text without words."""
    words = tokenize_whitespace(texts)
    text_indices = words.owners
    hashes = words.hashes()
    lengths = words.lengths

    def sqrt_freqs(
        rows: np.ndarray,
        buckets: np.ndarray,
        size: int,
        weights: np.ndarray | None = None,
    ):
        counts = np.bincount(
            rows * size + buckets.astype(np.int64), weights, len(texts) * size
        ).reshape(-1, size)
        return np.sqrt(
            counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), dtype=np.float32
        )

    feature_groups = [
        sqrt_freqs(text_indices, hashes % _WORD_BUCKETS, _WORD_BUCKETS),
        sqrt_freqs(
            text_indices,
            (_shape_hashes(words.vocabulary) % _SHAPE_BUCKETS)[words.ids],
            _SHAPE_BUCKETS,
        ),
    ]
    for ngram_size in _NGRAM_SIZES:
        starts = concat_ranges(
            words.offsets[:-1], np.maximum(lengths - ngram_size + 1, 0)
        )
        rows, repeats = _count_hashes_per_text(
            text_indices[starts], window_hashes(hashes, starts, ngram_size)
        )
        feature_groups.append(
            sqrt_freqs(
                rows, _log2_bucket(repeats, _REPEAT_BUCKETS), _REPEAT_BUCKETS, repeats
            )
        )
    length = sqrt_freqs(
        np.arange(len(texts)),
        _log2_bucket(lengths + 1, _LENGTH_BUCKETS),
        _LENGTH_BUCKETS,
        lengths > 0,
    )
    return _l2_normalize(np.hstack([*feature_groups, _LENGTH_WEIGHT * length]))


def _shape_hashes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word's shape, collapsing runs of the same character class: ``Hello!!`` becomes ``Aa!``."""
    byte_to_class = np.arange(256, dtype=np.uint8)
    byte_to_class[128:] = ord("a")
    for characters in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        byte_to_class[list(characters.encode())] = ord(characters[0])
    data, offsets = get_bytes_and_offsets(vocabulary)
    char_classes = byte_to_class[data]
    is_run_start = run_starts(char_classes)
    is_run_start[offsets[:-1]] = True
    shapes = binaries(
        char_classes[is_run_start], lengths_to_offsets(is_run_start)[offsets]
    ).dictionary_encode()
    return hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]


def _count_hashes_per_text(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    pairs = np.sort(text_indices << 40 | (hashes >> 24).astype(np.int64))
    starts = np.flatnonzero(run_starts(pairs))
    return pairs[starts] >> 40, np.diff(starts, append=len(pairs))


def _log2_bucket(counts: np.ndarray, num_buckets: int) -> np.ndarray:
    return np.minimum(np.log2(counts).astype(np.int64), num_buckets - 1)


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
