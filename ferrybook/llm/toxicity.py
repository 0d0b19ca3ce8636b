"""Toxicity classifier regularized against bias from identity terms.

The model is a sparse logistic regression on word and stem frequencies. Training uses counterfactual logit pairing:
it swaps identity terms in labelled sentences and penalizes the logit difference. See Garg et al., "Counterfactual
Fairness in Text Classification through Robustness" (2019). Weights are non-negative, so padding a toxic text with
benign words cannot lower its score.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ferrybook.llm.arrays import lists, lengths_to_offsets
from ferrybook.llm.batches import (
    BatchFunction,
    make_batched_udf,
    bounded_slices,
    broadcast_model,
    sanitize_text,
)
from ferrybook.llm.regression import Penalty, fit_logistic_regression, sigmoid
from ferrybook.llm.samples import labelled_sample
from ferrybook.llm.words import Words, tokenize_alphanumeric
from ferrybook.operators.batch_apply import chunks
from ferrybook.session import configure, materialize

# Lowercase identity terms for religion, sexual orientation, gender, origin and disability. Terms in the same
# group are grammatically interchangeable.
IDENTITY_GROUPS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("female", "male", "nonbinary", "transgender"),
    ("man", "woman"),
    ("men", "women"),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "mexican",
        "white",
    ),
    ("autistic", "blind", "deaf", "disabled"),
)

# Stems are generated by stripping trailing characters from a word.
_MAX_SUFFIX_LENGTH = 4
_MIN_STEM_LENGTH = 3
# Repetition distinguishes abuse from incidental use, but counts above this cap would only reflect text length.
_MAX_TERM_FREQUENCY = 3
_SENTENCE_END = r"[.!?\n]+"
# Log-likelihood ratio (LLR) threshold for selecting a term as a feature.
_MIN_EVIDENCE = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose logit is the intercept plus the weighted term counts, each count capped at three."""

    terms: Sequence[str]
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic. Null and empty texts get the intercept-only score.

        Each text is scored in full and independently of other rows, so duplicates get the same score.
        """
        return make_batched_udf(lambda: self._scores, "double")(sanitize_text(text))

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _extract_terms(texts, among=pa.array(self.terms, pa.string()))
        return pa.array(
            sigmoid(
                self.intercept
                + np.bincount(features.owners, self.weights[features.ids], len(texts))
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    fairness: float = 1.0,
    sparsity: float = 3.0,
    max_examples: int = 60_000,
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is toxic).

    Samples at most ``max_examples`` labelled documents, deduplicated by id; other columns are ignored. Terms that are
    significantly more frequent in toxic documents are selected as features. Training data stays on the executors.
    ``fairness`` scales the penalty on the squared logit difference per identity mention, and ``sparsity`` scales the
    L1 penalty. Terms with a lower log-likelihood ratio are regularized more strongly, so a stem shared by many insults
    is preferred to a rare word that co-occurs with them by chance. Indistinguishable terms share their weight.
    With no training examples, every text scores 0.25.
    """
    spark = configure(docs.sparkSession)
    examples = materialize(labelled_sample(docs, labels, max_examples))
    swaps = (
        _generate_counterfactuals(examples, identity_groups)
        if fairness and identity_groups
        else []
    )
    swapped_terms = sorted({term for swap in swaps for term in swap.lost + swap.gained})
    llr_by_term = dict.fromkeys(swapped_terms, _MIN_EVIDENCE) | _select_toxic_terms(
        examples
    )
    terms = pa.array(list(llr_by_term), pa.string())
    load_terms = broadcast_model(spark, terms)

    def make_featurizer() -> BatchFunction:
        vocabulary = load_terms()
        return lambda texts: lists(
            (features := _extract_terms(texts, vocabulary)).ids, features.offsets
        )

    train_df = materialize(
        examples.select(
            "label",
            make_batched_udf(make_featurizer, "array<int>")("text").alias("features"),
        )
    )
    inverse_llr = 1 / np.fromiter(llr_by_term.values(), float)
    weights, intercept = fit_logistic_regression(
        train_df,
        Penalty(
            sparsity * inverse_llr,
            inverse_llr,
            _swap_penalty_hessian(swaps, swapped_terms, fairness),
        ),
    )
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        terms.take(nonzero_indices).to_pylist(), weights[nonzero_indices], intercept
    )


def _extract_terms(
    texts: pa.Array, among: pa.Array | None = None, repeats: int = _MAX_TERM_FREQUENCY
) -> Words:
    """Extract words and stems per text, capping counts at ``repeats``. ``among`` is an optional fixed vocabulary."""
    words = tokenize_alphanumeric(texts)
    word_forms = _expand_with_stems(words.vocabulary.cast(pa.string()))
    vocabulary = word_forms.unique().drop_null() if among is None else among
    term_ids = (
        pc.index_in(word_forms, vocabulary)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + _MAX_SUFFIX_LENGTH, -1)
        .T
    )
    terms = words.expand(
        Words(
            vocabulary,
            term_ids[term_ids >= 0],
            lengths_to_offsets((term_ids >= 0).sum(axis=1)),
        )
    )
    pairs = np.sort(terms.owners << 32 | terms.ids)
    pairs = np.delete(pairs, np.flatnonzero(pairs[:-repeats] == pairs[repeats:]))
    return Words(
        vocabulary,
        pairs.astype(np.int32),
        lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(texts))),
    )


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems per suffix length. Stems end in a hyphen, or are null if too short."""
    word_forms = [words]
    lengths = pc.utf8_length(words)
    for suffix_length in range(1, _MAX_SUFFIX_LENGTH + 1):
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, -suffix_length), "-", ""
        )
        word_forms.append(
            pc.if_else(
                pc.greater_equal(lengths, _MIN_STEM_LENGTH + suffix_length), stems, None
            )
        )
    return pa.concat_arrays(word_forms)


def _select_toxic_terms(examples: DataFrame) -> dict[str, float]:
    """Return the log-likelihood ratio of each term that is significantly more frequent in toxic documents."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[span]
            for full_batch in batches
            for span in bounded_slices(full_batch["text"])
        ):
            terms = _extract_terms(batch["text"], repeats=1)
            is_toxic = batch["label"].to_numpy()[terms.owners] == 1
            counts = [
                np.bincount(terms.ids[mask], minlength=len(terms.vocabulary))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [terms.vocabulary, *counts], ["term", "toxic", "clean"]
            )

    base_rate = examples.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return {}
    partial_counts = examples.mapInArrow(
        count_doc_frequencies, "term string, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean)
    llr = toxic * F.ln(toxic_rate / base_rate) + F.zeroifnull(
        clean * F.ln((1 - toxic_rate) / (1 - base_rate))
    )
    significant_df = counts.where(
        (toxic >= 2) & (toxic_rate > base_rate) & (llr > _MIN_EVIDENCE)
    )
    selected = (
        significant_df.select("term", llr.alias("evidence")).toArrow().sort_by("term")
    )
    return dict(zip(selected["term"].to_pylist(), selected["evidence"].to_pylist()))


def _generate_counterfactuals(
    examples: DataFrame, groups: Sequence[Sequence[str]]
) -> list[Row]:
    """Swap identity terms and return each distinct term diff (``lost``, ``gained``) with its total ``weight``.

    Each mention has weight 1, split evenly across its substitutes. The identity vocabulary bounds the number of diffs.
    """
    substitutes = {
        word: [other for other in group if other != word]
        for group in groups
        for word in group
    }
    pattern = rf"\b(?:{'|'.join(map(re.escape, substitutes))})\b"

    def iter_sentence_pairs(texts: pa.Array) -> Iterator[tuple[str, str, float]]:
        sentences = pc.split_pattern_regex(
            pc.utf8_lower(texts), _SENTENCE_END
        ).flatten()
        for sentence in sentences.filter(
            pc.match_substring_regex(sentences, pattern.replace(r"\b", ""))
        ).to_pylist():
            for word in set(re.findall(pattern, sentence)):
                for substitute in substitutes[word]:
                    yield sentence, re.sub(
                        rf"\b{re.escape(word)}\b", substitute, sentence
                    ), 1 / len(substitutes[word])

    def compute_term_diffs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        diff_weights = Counter()
        for pairs in chunks(
            (pair for batch in batches for pair in iter_sentence_pairs(batch["text"])),
            200,
        ):
            originals, counterfactuals, weights = zip(*pairs)
            for before, after, weight in zip(
                _count_terms(originals), _count_terms(counterfactuals), weights
            ):
                removed, added = (
                    tuple(sorted(delta.elements()))
                    for delta in (before - after, after - before)
                )
                diff_weights[removed, added] += weight
        columns = [
            pa.array([diff[i] for diff in diff_weights], pa.list_(pa.string()))
            for i in (0, 1)
        ]
        yield pa.record_batch(
            [*columns, pa.array(diff_weights.values(), pa.float64())],
            ["lost", "gained", "weight"],
        )

    diffs_df = examples.select("text").mapInArrow(
        compute_term_diffs, "lost array<string>, gained array<string>, weight double"
    )
    return sorted(
        diffs_df.groupBy("lost", "gained")
        .agg(F.round(F.sum("weight"), 6).alias("weight"))
        .collect()
    )


def _count_terms(sentences: Sequence[str]) -> list[Counter[str]]:
    terms = _extract_terms(pa.array(sentences))
    return [
        Counter(term_list)
        for term_list in lists(
            terms.vocabulary.take(terms.ids), terms.offsets
        ).to_pylist()
    ]


def _swap_penalty_hessian(
    swaps: Sequence[Row], terms: Sequence[str], fairness: float
) -> np.ndarray:
    """Compute the Hessian of the weighted sum of squared logit differences, scaled by ``fairness``."""
    term_to_index = {term: index for index, term in enumerate(terms)}
    hessian = np.zeros((len(terms), len(terms)))
    for swap in swaps:
        indices = [term_to_index[term] for term in swap.lost + swap.gained]
        signs = np.array([-1] * len(swap.lost) + [1] * len(swap.gained))
        np.add.at(
            hessian,
            np.ix_(indices, indices),
            2 * fairness * swap.weight * np.outer(signs, signs),
        )
    return hessian
