import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferrybook.llm.spelling.reduced import ReducedWords
from ferrybook.llm.spelling.variants import (
    SpellingConfig,
    group_variants,
    extract_words,
    one_edit_apart,
)
from tests.llm.support import DOCS_SCHEMA, collect_by_id, session_with
from tests.support import row_multiset, collect_rows, collect_values


def _is_one_edit_apart(left: str, right: str) -> bool:
    longer, shorter = sorted((left, right), key=len, reverse=True)
    if len(longer) == len(shorter):
        return (
            sum(left_char != right_char for left_char, right_char in zip(left, right))
            == 1
        )
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def _brute_force(counts: Counter, config: SpellingConfig) -> Counter:
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= config.min_length and n >= config.min_count
    }
    neighbours = {
        word: [other for other in vocab if _is_one_edit_apart(word, other)]
        for word in vocab
    }
    most_frequent = {
        word: min(candidates, key=lambda other: (-vocab[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: form
        for word, form in most_frequent.items()
        if vocab[form] >= config.dominance * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return row_multiset(
        *[
            (
                w,
                corrections.get(w),
                find_root(w),
                n,
                len(neighbours[w]),
                vocab.get(corrections.get(w)),
            )
            for w, n in vocab.items()
        ]
    )


def _make_occurrences_df(frame, counts):
    counts_df = frame("word string, n int", *counts.items())
    return counts_df.withColumn("form", F.explode(F.sequence(F.lit(1), "n")))


@given(
    st.lists(
        st.text("abcé😀", min_size=1, max_size=5), min_size=1, max_size=25, unique=True
    ),
    st.integers(1, 6),
)
def test_neighbour_buckets_cover_all_words_one_edit_apart(words, alphabet_size):
    reduced = ReducedWords(pa.array(words), alphabet_size)
    index_keys, probe_keys = [[set() for _ in words] for _ in range(2)]
    for key_sets, batches in (
        (index_keys, reduced.buckets()),
        (probe_keys, reduced.neighbours()),
    ):
        for row, key in (pair for batch in batches for pair in zip(*batch)):
            key_sets[row].add(key)
    for i, j in product(range(len(words)), repeat=2):
        assert probe_keys[i] & index_keys[j] or not _is_one_edit_apart(
            words[i], words[j]
        )


@pytest.mark.parametrize(
    ("spelling", "filter_bytes"),
    [
        (SpellingConfig(3, 2, 3), "1000000"),
        (SpellingConfig(1, 1, 2, symbols=1), "1000000"),
        (SpellingConfig(4, 1, 2, symbols=3), "0"),
    ],
)
def test_groups_match_brute_force(spark, frame, spelling, filter_bytes):
    rng = random.Random(spelling.symbols)
    words = ("".join(rng.choices("aabß😀", k=rng.randint(1, 7))) for _ in range(900))
    counts = Counter(
        {word: rng.choice([1, 2, 2, 3, 6, 6, 18, 40, 130]) for word in words}
    )
    with session_with(spark, {"spark.ferrybook.bloomFilterBytes": filter_bytes}):
        assert collect_rows(
            group_variants(_make_occurrences_df(frame, counts), spelling)
        ) == _brute_force(counts, spelling)


def test_long_variant_chain_resolves_to_single_root(frame):
    counts = Counter({"x" * (7 + step): 2 << step for step in range(12)})
    groups_df = group_variants(
        _make_occurrences_df(frame, counts), SpellingConfig(dominance=2)
    )
    assert set(collect_values(groups_df, "root")) == {"x" * 18}


def test_ties_break_by_lowest_code_point_and_dominance_threshold_is_inclusive(frame):
    counts = {
        "spellinx": 2,
        "spellin\uffff": 20,
        "spellin😀": 20,
        "writtenx": 2,
        "writteny": 19,
        "writtenz": 1,
    }
    groups = collect_by_id(
        group_variants(
            _make_occurrences_df(frame, {**counts, "short": 5, "": 5, None: 5})
        )
    )
    assert groups["spellinx"] == (
        "spellinx",
        "spellin\uffff",
        "spellin\uffff",
        2,
        2,
        20,
    )
    assert (
        groups["writtenx"] == ("writtenx", None, "writtenx", 2, 1, None)
        and len(groups) == 5
    )


def test_long_words_are_compared_without_truncation(frame):
    word = "".join(random.Random(1).choices("abcé", k=150_000))
    one_edit_variant = word[:140_000] + word[140_001:]
    two_edit_variant = f"{word[:100_000]}xy{word[100_002:]}"
    counts = {
        word: 20,
        one_edit_variant: 2,
        two_edit_variant: 2,
        "a" * 50_000: 2,
        "a" * 50_001: 2,
    }
    groups = collect_by_id(group_variants(_make_occurrences_df(frame, counts)))
    assert [groups[w].n_near for w in counts] == [1, 1, 0, 1, 1] and groups[
        one_edit_variant
    ].root == word


@pytest.mark.parametrize("padding", ["", "é" * 300])
def test_one_edit_apart_matches_reference_for_short_and_long_strings(frame, padding):
    words = [
        padding + "".join(letters)
        for length in range(4)
        for letters in product("a😀", repeat=length)
    ]
    pairs = list(product([*words, *[word[::-1] for word in words]], repeat=2))
    actual = collect_values(
        frame("one string, other string", *pairs),
        one_edit_apart(F.col("one"), F.col("other")),
    )
    assert actual == [_is_one_edit_apart(*pair) for pair in pairs]


def test_extract_words_returns_maximal_letter_runs_and_lowercases_only_ascii(frame):
    rows = [
        (1, "ÉCOLE-Naïve×Ab x1yz ŒUF", "w"),
        (None, "abc", None),
        (None, "abc", None),
        (2, None, "w"),
        (3, "", "w"),
    ]
    words_df = extract_words(frame(f"{DOCS_SCHEMA}, word string", *rows), min_length=3)
    assert collect_rows(words_df) == row_multiset(
        (1, "École"), (1, "naïve×ab"), (None, "abc"), (None, "abc")
    )


def test_empty_input_returns_no_groups(frame):
    groups_df = group_variants(extract_words(frame(DOCS_SCHEMA)))
    assert groups_df.isEmpty() and groups_df.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]
