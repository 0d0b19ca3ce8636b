import random

import pytest
import zstandard

from ferrybook.llm.language import fit_languages
from ferrybook.llm.queries import document_languages, read_table
from tests.llm.support import DOCS_SCHEMA, collect_by_id, generate_words
from tests.support import collect_values

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"
SYLLABLES = {
    "aa": "ba ko mi ru te lo",
    "bb": "sch ung ä ver keit ein",
    "cc": "жи ло ва ну ст ре",
}


def _generate_text(seed: int, language: str, length: int) -> str:
    return " ".join(generate_words(random.Random(seed), length, SYLLABLES[language]))


def _identify_languages(frame, model, *texts):
    return collect_values(
        frame("text string, score int", *[(text, 0) for text in texts]),
        model.identify("text"),
    )


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (n, _generate_text(n, language, 80), language)
        for n, language in enumerate([*SYLLABLES] * 40 + ["bb"] * 2000)
    ]
    return fit_languages(
        frame(
            LABELLED_DOCS_SCHEMA,
            *rows,
            rows[0],
            (None, None, "aa"),
            (-1, "123", "dd"),
            (-2, "ba ko", None),
        )
    )


def test_identifies_language_of_unseen_texts_ignoring_case(frame, model):
    predictions = _identify_languages(
        frame,
        model,
        *[_generate_text(-5, language, 30).upper() + " 42!" for language in SYLLABLES],
    )
    assert [prediction.language for prediction in predictions] == list(SYLLABLES)
    assert all(prediction.score > 0.99 for prediction in predictions)


def test_long_text_is_classified_without_truncation(frame, model):
    assert (
        _identify_languages(
            frame,
            model,
            _generate_text(1, "aa", 20_000) + _generate_text(2, "bb", 300_000),
        )[0].language
        == "bb"
    )


def test_texts_without_letters_or_in_unknown_languages_are_undetermined(frame, model):
    *no_letters, unknown_language = _identify_languages(
        frame, model, None, "", "12 ?! 😀", "これは別の言語で書かれた文です"
    )
    assert no_letters == [("und", "und", 0, 0)] * 3
    assert unknown_language == ("und", "bb", 0, pytest.approx(1 / 3))


def test_fit_with_zero_one_or_too_many_languages(frame):
    assert _identify_languages(
        frame, fit_languages(frame(LABELLED_DOCS_SCHEMA)), "word"
    ) == [("und", "und", 0, 0)]
    assert _identify_languages(
        frame, fit_languages(frame(LABELLED_DOCS_SCHEMA, (1, "a", "aa"))), "word"
    ) == [("aa", "aa", 1, 1)]
    with pytest.raises(ValueError, match="more than 1"):
        fit_languages(
            frame(LABELLED_DOCS_SCHEMA, (1, "a", "aa"), (2, "b", "bb")), max_languages=1
        )


def test_held_out_accuracy_on_standard_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = collect_by_id(read_table(spark, data_dir, "documents"))
    predictions = document_languages(spark, data_dir).collect()
    is_correct = [
        row.lang_pred == docs[row.doc_id].lang for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) >= 0.95


def test_learns_language_when_most_training_texts_are_numeric(spark, frame):
    numeric_df = spark.range(100, 30_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "'xx' AS lang"
    )
    alphabetic_rows = [
        (doc_id, " ".join(generate_words(random.Random(doc_id), 60, "zu qi xa")), "xx")
        for doc_id in range(10)
    ]
    other_language_row = (10, " ".join(generate_words(random.Random(0), 600)), "yy")
    model = fit_languages(
        numeric_df.union(
            frame(
                "doc_id bigint, text string, lang string",
                *alphabetic_rows,
                other_language_row,
            )
        )
    )
    assert collect_values(
        frame("text string", ("zuqi xaxa qizuxa zuzu",)),
        model.identify("text")["closest"],
    ) == ["xx"]
    assert collect_values(frame("text string"), model.identify("text")) == []


def test_closest_language_and_margin_match_reference_compressed_sizes(frame):
    rng = random.Random(3)
    syllables = {"aa": "ba ko mi", "bb": "zu qi xa", "cc": "ba qi lo"}
    docs = [
        (n, " ".join(generate_words(rng, 50, syllables[lang])), lang)
        for n, lang in enumerate([*syllables] * 9)
    ]
    model = fit_languages(frame("doc_id bigint, text string, lang string", *docs))
    texts = [
        " ".join(generate_words(rng, length, lang_syllables))
        for lang_syllables in syllables.values()
        for length in (5, 60)
    ]
    params = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=4096, dict_size=2**16
    )

    def get_compressed_size(text: str, dict_bytes: bytes) -> int:
        dictionary = zstandard.ZstdCompressionDict(
            dict_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return len(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            ).compress(text.encode())
        )

    predictions = collect_values(
        frame("text string", *zip(texts)), model.identify("text")
    )
    for text, prediction in zip(texts, predictions):
        sizes = {
            lang: get_compressed_size(text, dict_bytes)
            for lang, dict_bytes in model.dictionaries().items()
        }
        best, second_best = sorted(sizes, key=sizes.get)[:2]
        assert (prediction.closest, prediction.margin) == (
            best,
            pytest.approx(1 - sizes[best] / sizes[second_best]),
        )
