import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ferrybook.llm.decontamination import (
    MatchConfig,
    find_best_match_end,
    drop_contaminated,
    find_contamination,
)
from ferrybook.llm.queries import benchmark_matches, read_table
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_id,
    apply_random_edits,
    generate_words,
)
from tests.support import row_multiset, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of the seven rivers flows past the old mill?"


def _reference_closest_match(pattern: list, text: list) -> tuple[int, int]:
    column = list(range(len(pattern) + 1))
    best = column[-1], 0
    for end, text_token in enumerate(text, start=1):
        prev_column, column = column, [0]
        for row, pattern_token in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_token != text_token),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match_end(pattern, text) == _reference_closest_match(pattern, text)


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(0.0), MatchConfig(0.4, bytes_per_pass=250)]
)
def test_find_contamination_matches_brute_force(frame, matching):
    rng = random.Random(2)
    items = [
        generate_words(rng, length, "a b") for length in (1, 3, 4, 5, 8, 13, 20, 31, 70)
    ]
    texts = [
        generate_words(rng, rng.choice([0, 15]), "a b")
        + apply_random_edits(rng, item, rng.randint(0, len(item) // 2))
        for item in rng.choices(items, k=120)
    ]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := _reference_closest_match(item, text)[0])
        <= int(len(item) * matching.error_rate)
    ]
    docs_df = frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts)))
    benchmark_df = frame(ITEMS_SCHEMA, *enumerate(map(" ".join, items)))
    matches_df = find_contamination(docs_df, benchmark_df, matching).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert collect_rows(matches_df, "doc_id", "item_id", "distance") == row_multiset(
        *expected
    )


def test_finds_item_at_end_of_long_text_ignoring_case_and_punctuation(frame):
    long_text = (
        "filler " * 400_000
        + "WHICH of,the\nseven (wide) rivers flows past the old mill"
    )
    partial_docs = [(2, "Which of the seven rivers"), (3, "flows past the old mill?")]
    docs_df = frame(
        DOCS_SCHEMA, (1, long_text), *partial_docs, (4, f"{QUESTION} {QUESTION}")
    )
    results = collect_by_id(
        find_contamination(
            docs_df,
            frame(ITEMS_SCHEMA, (9, QUESTION), (9, QUESTION), (8, None), (7, "?")),
        )
    )
    assert results[1] == (1, True, 1, [(9, 1, 400_000, 400_011, 10)])
    assert results[2] == (2, False, 0, []) and not results[3].contaminated
    assert results[4].matches == [(9, 0, 0, 10, 10)]


def test_min_words_controls_whether_short_matches_count_as_contamination(frame):
    docs_df = frame(DOCS_SCHEMA, (1, "Name the capital city"), (2, "other"))
    benchmark_df = frame(ITEMS_SCHEMA, (7, "name the capital city"))
    assert collect_by_id(find_contamination(docs_df, benchmark_df))[1] == (
        1,
        True,
        1,
        [(7, 0, 0, 4, 4)],
    )
    assert collect_by_id(
        find_contamination(docs_df, benchmark_df, MatchConfig(min_words=5))
    )[1] == (1, False, 1, [(7, 0, 0, 4, 4)])
    assert [
        drop_contaminated(
            docs_df, benchmark_df, MatchConfig(min_words=min_words)
        ).count()
        for min_words in (4, 5)
    ] == [1, 2]


def test_drop_contaminated_filters_by_row_text_and_preserves_columns(frame):
    clean_rows = [
        (1, "clean", "m", "d"),
        (None, None, None, None),
        (2, "", "m", "d"),
        (2, "", "m", "d"),
    ]
    docs_df = frame(
        f"{DOCS_SCHEMA}, matches string, doc string",
        *clean_rows,
        (1, QUESTION, "m", "d"),
        (None, QUESTION, "m", "d"),
    )
    assert collect_rows(
        drop_contaminated(docs_df, frame(ITEMS_SCHEMA, (None, QUESTION)))
    ) == row_multiset(*clean_rows)
    assert drop_contaminated(docs_df, frame(ITEMS_SCHEMA)).count() == 6
    assert find_contamination(
        frame(DOCS_SCHEMA), frame(ITEMS_SCHEMA, (1, QUESTION))
    ).isEmpty()


def test_flags_documents_containing_benchmark_items_in_standard_dataset(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    items = [row.text for row in read_table(spark, data_dir, "benchmark").collect()]
    docs = read_table(spark, data_dir, "documents").collect()
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    flagged_ids = {
        doc_id
        for doc_id, row in collect_by_id(benchmark_matches(spark, data_dir)).items()
        if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
