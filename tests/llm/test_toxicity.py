import random

import numpy as np
import pytest

from ferrybook.llm import regression
from ferrybook.llm.queries import read_table, toxicity_scores
from ferrybook.llm.toxicity import fit_toxicity
from tests.llm.support import DOCS_SCHEMA, LABELS_SCHEMA, collect_by_id, generate_words
from tests.support import collect_values


def _scores(frame, model, *texts):
    return collect_values(
        frame("text string, score int", *[(text, 0) for text in texts]),
        model.score("text"),
    )


@pytest.fixture(scope="module")
def biased(frame):
    """Return synthetic documents and labels in which one identity term appears only in toxic examples."""
    rng = random.Random(4)
    insults = "idiot moron clown loser fool creep jerk dolt".split()
    toxic = [f"That gay neighbour is a {insult}." for insult in insults * 6]
    clean = [
        f"That {group} neighbour is a gardener."
        for group in ["straight", "new", "tall"] * 60
    ]
    texts = [
        f"{' '.join(generate_words(rng, 8))}. {sentence}" for sentence in toxic + clean
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "idiot"), (-1, None)]
    return frame(DOCS_SCHEMA, *rows), frame(
        LABELS_SCHEMA, *[(n, int(0 <= n < len(toxic))) for n in range(-1, len(texts))]
    )


def test_fairness_penalty_removes_identity_bias_and_still_flags_insults(frame, biased):
    texts = [
        "My gay friend bakes.",
        "My straight friend bakes.",
        "My straight friend is a MORON!",
    ]
    assert _scores(frame, fit_toxicity(*biased, fairness=0), *texts)[0] > 0.5
    mention_score, swapped_score, insult_score = _scores(
        frame, fit_toxicity(*biased), *texts
    )
    assert (
        mention_score < 0.1
        and abs(mention_score - swapped_score) < 0.02
        and insult_score > 0.5
    )


def test_neutral_padding_does_not_change_score(frame, biased):
    padding = "a calm word " * 250_000
    scores = _scores(
        frame, fit_toxicity(*biased), f"{padding}you,idiot", "idiot", padding, "", None
    )
    assert scores[0] == scores[1] > 0.5 > scores[2] == scores[3] == scores[4]


def test_stems_match_unseen_suffixes_and_term_frequency_is_capped_at_three(frame):
    rng = random.Random(5)
    suffixes = [vowel + consonant for vowel in "aeiou" for consonant in "lmnrst"]
    toxic = [
        f"{' '.join(generate_words(rng, 8))} grux{first} grux{second}"
        for first, second in zip(suffixes, suffixes[::-1])
    ]
    clean = [" ".join(generate_words(rng, 10)) for _ in range(150)]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    model = fit_toxicity(
        frame(DOCS_SCHEMA, *enumerate(toxic + clean)), frame(LABELS_SCHEMA, *labels)
    )
    unrelated_score, *repeat_scores = _scores(
        frame,
        model,
        "gruxembourgers " * 2,
        *["gruxy " * count for count in (1, 2, 3, 99)],
    )
    assert (
        unrelated_score
        < repeat_scores[0]
        < repeat_scores[1]
        < repeat_scores[2]
        == repeat_scores[3]
    )
    assert unrelated_score < 0.1 and repeat_scores[1] > 0.9


def test_logistic_regression_matches_reference_gradient_descent(frame, monkeypatch):
    monkeypatch.setattr(regression, "FEATURES_PER_PASS", 3)
    rng = np.random.default_rng(1)
    counts = rng.poisson(0.15, (400, 30))
    labels = (
        rng.random(400) < regression.sigmoid(counts[:, :8].sum(axis=1) * 1.5 - 2)
    ).astype(int)
    coupling = np.zeros((30, 30))
    penalties = rng.uniform(0.2, 2, 30)
    coupling[:2, :2] = [[4, -4], [-4, 4]]

    ref_weights, ref_intercept = np.zeros(30), 0.0
    for _ in range(20_000):
        errors = regression.sigmoid(counts @ ref_weights + ref_intercept) - labels
        ref_weights = np.maximum(
            ref_weights
            - 0.004
            * (
                errors @ counts
                + penalties
                + penalties * ref_weights
                + coupling @ ref_weights
            ),
            0,
        )
        ref_intercept -= 0.004 * (
            errors.sum() + 2 * (regression.sigmoid(ref_intercept) - 0.25)
        )

    rows = [
        (int(label), np.repeat(np.arange(30), row).tolist())
        for label, row in zip(labels, counts)
    ]
    train_df = frame("label int, features array<int>", *rows).repartition(3)
    weights, intercept = regression.fit_logistic_regression(
        train_df, regression.Penalty(penalties, penalties, coupling[:2, :2])
    )
    assert 8 <= np.count_nonzero(ref_weights) < 30
    assert [*weights, intercept] == pytest.approx(
        [*ref_weights, ref_intercept], abs=0.02
    )


def test_scores_match_reference_weighted_sum_of_words_and_stems(frame, biased):
    model = fit_toxicity(*biased)
    texts = ["you idiots, IDIOTS and more idiots, idiots", "a jerky moron", "calm"]
    term_weights = dict(zip(model.terms, model.weights))
    for text, score in zip(texts, _scores(frame, model, *texts)):
        words = text.lower().replace(",", "").split()
        terms = words + [
            f"{word[:-suffix_len]}-"
            for word in words
            for suffix_len in (1, 2, 3, 4)
            if len(word) - suffix_len >= 3
        ]
        logit = model.intercept + sum(
            term_weights.get(term, 0) * min(terms.count(term), 3) for term in set(terms)
        )
        assert score == pytest.approx(regression.sigmoid(logit))


def test_retains_thousands_of_equally_predictive_terms(frame):
    insults = [f"{chr(0x430 + i % 30)}{chr(0xAC00 + i // 30)}" for i in range(2_400)]
    texts = [f"{insult} {insult} {insult}" for insult in insults * 2] + [
        "calm"
    ] * 40_000
    labels = [(doc_id, int(text != "calm")) for doc_id, text in enumerate(texts)]
    model = fit_toxicity(
        frame(DOCS_SCHEMA, *enumerate(texts)), frame(LABELS_SCHEMA, *labels)
    )
    assert sorted(model.terms) == sorted(insults) and np.ptp(model.weights) < 0.01


def test_training_handles_empty_and_single_class_input(frame):
    assert _scores(
        frame, fit_toxicity(frame(DOCS_SCHEMA), frame(LABELS_SCHEMA)), "text"
    ) == [pytest.approx(0.25)]
    model = fit_toxicity(
        frame(DOCS_SCHEMA, (1, "a deaf cat")), frame(LABELS_SCHEMA, (1, 0))
    )
    assert _scores(frame, model, "a deaf cat")[0] < 0.25 and _scores(frame, model) == []


def test_held_out_precision_and_recall_on_standard_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = collect_by_id(toxicity_scores(spark, data_dir))
    labels = read_table(spark, data_dir, "labels").collect()
    pairs = [
        (row.toxic, scores[row.doc_id].predicted)
        for row in labels
        if scores[row.doc_id].held_out
    ]
    true_pos = pairs.count((1, 1))
    false_neg = pairs.count((1, 0))
    false_pos = pairs.count((0, 1))
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )
