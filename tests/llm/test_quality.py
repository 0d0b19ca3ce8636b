import random

import numpy as np
import pyarrow as pa
import pytest

from ferrybook.llm.quality import fit_quality
from ferrybook.llm.queries import quality_scores, read_table
from tests.llm.support import DOCS_SCHEMA, LABELS_SCHEMA, collect_by_id, generate_words
from tests.support import collect_values

STYLES = (
    " ".join,
    lambda words: " | ".join(words).upper(),
    lambda words: " ".join(words[:1] * len(words)),
)


def _generate_text(seed: int, style: int, length: int = 60) -> str:
    return STYLES[style](generate_words(random.Random(seed), length))


def _scores(frame, model, *texts):
    return collect_values(
        frame("text string, score int", *[(text, 0) for text in texts]),
        model.score("text"),
    )


def test_scores_match_brute_force_knn_and_training_sample_is_capped(frame):
    docs_df = frame(DOCS_SCHEMA, *[(n, _generate_text(n, n % 3)) for n in range(200)])
    labels_df = frame(LABELS_SCHEMA, *[(n, n % 2) for n in range(-300, 200)])
    model = fit_quality(docs_df, labels_df, neighbours=5, sharpness=3, max_examples=70)
    examples = model.electorate()
    assert len(examples.labels) == 70

    texts = [_generate_text(n, n % 2) for n in range(1000, 1300)]
    expected = []
    for vector in examples.embed(pa.array(texts)):
        nearest = sorted(
            zip(
                (np.dot(vector, example_vector) for example_vector in examples.vectors),
                examples.labels,
            )
        )[-5:]
        expected.append(
            sum(cosine**3 * label for cosine, label in nearest)
            / sum(cosine**3 for cosine, _ in nearest)
        )
    assert _scores(frame, model, *texts) == pytest.approx(expected, abs=1e-6)


def test_separates_low_quality_documents_from_prose_using_full_text(frame):
    docs_df = frame(
        f"{DOCS_SCHEMA}, label int",
        *[(n, _generate_text(n, n % 3), 1) for n in range(90)],
    )
    model = fit_quality(
        docs_df, frame(LABELS_SCHEMA, *[(n, int(n % 3 == 0)) for n in range(90)])
    )
    prose_prefixed_text = (
        f"{_generate_text(101, 0, 2_000)} {_generate_text(102, 1, 300_000)}"
    )
    prose_score, *low_quality_scores = _scores(
        frame,
        model,
        _generate_text(103, 0),
        _generate_text(104, 1),
        _generate_text(105, 2),
        prose_prefixed_text,
        "",
        " ",
        None,
    )
    assert prose_score > 0.9 and max(low_quality_scores) < 0.1


def test_includes_all_tied_neighbours_and_ignores_invalid_labels(frame):
    docs_df = frame(
        DOCS_SCHEMA,
        *[(n, "the same text") for n in (1, 1, 2, 3, 4, 5, 6, 7, None)],
        (8, None),
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
        (5, 0),
        (5, 1),
        (6, None),
        (7, 2),
        (None, 1),
        (8, 1),
    ]
    assert _scores(
        frame,
        fit_quality(docs_df, frame(LABELS_SCHEMA, *labels), neighbours=1),
        "the same text",
    ) == [0.25]


def test_model_without_labels_accepts_all_texts(frame):
    model = fit_quality(frame(DOCS_SCHEMA), frame(LABELS_SCHEMA))
    assert _scores(frame, model, "text", None) == [1, 1] and _scores(frame, model) == []


def test_held_out_accuracy_on_standard_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores = collect_by_id(quality_scores(spark, data_dir))
    labels = read_table(spark, data_dir, "labels").collect()
    is_correct = [
        scores[row.doc_id].predicted == row.quality
        for row in labels
        if scores[row.doc_id].held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.95
