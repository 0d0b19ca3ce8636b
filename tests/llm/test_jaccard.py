import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ferrybook.llm.arrays import get_bytes_and_offsets, lengths_to_offsets
from ferrybook.llm.jaccard import candidates
from ferrybook.llm.jaccard.join import JaccardJoin, drop_near_duplicates
from ferrybook.llm.jaccard.partenum import signatures
from ferrybook.llm.jaccard.sets import JaccardSimilarity
from ferrybook.llm.queries import jaccard_components, read_table
from tests.llm.support import (
    DOCS_SCHEMA,
    brute_force_components,
    collect_by_id,
    apply_random_edits,
    generate_words,
    session_with,
    shingle_set,
)
from tests.support import row_multiset, collect_rows


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 1200),
    st.sampled_from([30, 50, 80, 85, 99, 100]),
    st.floats(0, 1),
    st.booleans(),
    st.integers(0),
)
def test_sets_at_similarity_threshold_share_enough_signatures(
    num_shared, percent, split_ratio, evenly_spaced, seed
):
    rng = np.random.default_rng(seed)
    num_unshared = num_shared * 100 // percent - num_shared
    shared, unshared = np.split(
        rng.integers(2**64, size=num_shared + num_unshared, dtype=np.uint64),
        [num_shared],
    )
    if evenly_spaced:
        unshared = np.arange(num_unshared, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // max(num_unshared, 1)
        )
    splits = np.split(rng.permutation(unshared), [round(split_ratio * num_unshared)])
    sets = [np.sort(np.append(shared, split)) for split in splits]

    signature_values, set_ids = signatures(
        np.concatenate(sets),
        lengths_to_offsets([len(elements) for elements in sets]),
        percent,
    )
    num_extra_signatures = (
        max(map(len, sets)) * percent // 100 * (100 - percent) // (4 * percent)
    )
    assert (
        len(
            np.intersect1d(
                signature_values[set_ids == 0], signature_values[set_ids == 1]
            )
        )
        > num_extra_signatures
    )


def test_hot_signature_is_salted_across_lanes_with_at_least_two_entries_each():
    lane_counts = Counter()
    for batch in range(40):
        packed = candidates._pack_by_bucket(
            np.full(50, 7, np.uint64), np.arange(50) + 50 * batch, lanes=16
        )
        sizes = np.diff(get_bytes_and_offsets(packed["signatures"])[1]) // 8
        assert sizes.min() >= 2 and sizes.sum() == 50
        lane_counts.update(dict(zip(packed["lane"].to_pylist(), sizes)))
    assert max(lane_counts.values()) < 500


def _make_near_duplicate_corpus() -> dict[int, str | None]:
    """Build a corpus of edit chains, near-threshold clusters, duplicates, and texts dominated by a shared passage."""
    rng = random.Random(5)
    base, passage, chain_words = (
        generate_words(rng, 150),
        generate_words(rng, 90),
        generate_words(rng, 120),
    )
    texts = [apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(130)]
    texts += [passage + generate_words(rng, rng.randint(3, 30)) for _ in range(60)]
    texts += [chain_words := apply_random_edits(rng, chain_words, 1) for _ in range(40)]
    for length in (1, 2, 4, 5, 6, 9, 15, 33, 64, 66, 128, 131, 260):
        words = generate_words(rng, length)
        texts += [words, [word.upper() for word in words]]
        texts += [
            words + generate_words(rng, num_extra) for num_extra in (1, length // 5)
        ]
    texts = [rng.choice([" ", "\n", " \t\x0b"]).join(words) for words in texts]
    texts += [
        None,
        None,
        "",
        " \n",
        "É a b c d",
        "é a b c d",
        "a\xa0b",
        "a b",
        "a a a a a a",
        "a a a a a a a a",
    ]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(4, 85, 500), (5, 80, 12), (2, 50, 12)]
)
def test_groups_match_brute_force(spark, frame, monkeypatch, width, percent, block):
    monkeypatch.setattr("ferrybook.llm.jaccard.tiles.DOCUMENTS_PER_BLOCK", block)
    docs = _make_near_duplicate_corpus()
    with session_with(
        spark, {"spark.ferrybook.broadcastBytes": "0"} if percent == 80 else {}
    ):
        groups_df = JaccardJoin(
            frame(DOCS_SCHEMA, *docs.items()).repartition(5),
            JaccardSimilarity(width, percent),
        ).groups()
        assert collect_by_id(groups_df) == brute_force_components(docs, width, percent)


def test_pairs_and_copies_cover_all_similarity_edges(frame, monkeypatch):
    monkeypatch.setattr("ferrybook.llm.jaccard.tiles.DOCUMENTS_PER_BLOCK", 25)
    docs = _make_near_duplicate_corpus()
    canonical_ids = {}
    duplicates = []
    for doc_id, text in sorted(docs.items()):
        if (shingles := shingle_set(text, 5)) and canonical_ids.setdefault(
            shingles, doc_id
        ) != doc_id:
            duplicates.append((doc_id, canonical_ids[shingles]))
    pairs = [
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
    ]

    join = JaccardJoin(frame(DOCS_SCHEMA, *docs.items()))
    assert collect_rows(join.copies()) == row_multiset(*duplicates)
    assert collect_rows(join.pairs()) == row_multiset(
        *[pair for pair in pairs if pair[2] >= 0.8]
    )


@pytest.mark.parametrize(
    "added", [1, 40], ids=["like each other", "only like their original"]
)
def test_groups_large_cluster_in_linear_work_when_pivot_is_outside_cluster(
    frame, monkeypatch, added
):
    rng = random.Random(8)
    base = generate_words(rng, 200)
    texts = [
        base + generate_words(rng, 52),
        *[base + generate_words(rng, added) for _ in range(599)],
        base,
    ]
    monkeypatch.setattr("ferrybook.llm.jaccard.tiles.DOCUMENTS_PER_BLOCK", 30)
    monkeypatch.setattr(
        "ferrybook.llm.jaccard.tiles._mixed_arenas", lambda df: df.limit(0)
    )
    groups_df = JaccardJoin(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts)))
    ).groups()
    assert collect_rows(groups_df.groupBy("component_id").count()) == row_multiset(
        (0, 1), (1, 600)
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(frame):
    words = [f"w{i}" for i in range(200_000)]
    other_words = [f"v{i}" for i in range(200_000)]
    texts = [words, words[:160_000], other_words, other_words[:159_999]]
    groups_df = JaccardJoin(
        frame(DOCS_SCHEMA, *enumerate(map(" ".join, texts))), JaccardSimilarity(1, 80)
    ).groups()
    assert collect_rows(groups_df) == row_multiset(
        (0, 200_000, 0), (1, 160_000, 0), (2, 200_000, 2), (3, 159_999, 3)
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(frame):
    text = "one two three four five six"
    rows = [
        ("a", 3, text),
        ("a", 3, text),
        ("b", 4, text.upper()),
        ("c", None, text),
        ("d", 5, ""),
        ("e", 6, None),
    ]
    docs_df = frame("component_id string, doc_id bigint, text string", *rows)
    assert collect_rows(drop_near_duplicates(docs_df)) == row_multiset(
        rows[0], *rows[3:]
    )


def test_duplicate_id_with_different_texts_merges_their_groups(frame):
    text_a, text_b = "a b c d e f g", "p q r s t u"
    groups_df = JaccardJoin(
        frame(
            DOCS_SCHEMA,
            (1, text_a),
            (5, text_a),
            (5, text_b),
            (7, text_b),
            (9, "alone"),
        )
    ).groups()
    assert collect_rows(groups_df) == row_multiset(
        (1, 3, 1), (5, 3, 1), (5, 2, 1), (7, 2, 1), (9, 1, 9)
    )


def test_drop_near_duplicates_handles_empty_input(frame):
    assert drop_near_duplicates(frame(DOCS_SCHEMA)).isEmpty()


def test_components_match_brute_force_on_standard_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_by_id(jaccard_components(spark, data_dir)) == brute_force_components(
        docs, 4, 85
    )
