import math
from itertools import islice

import numpy as np
import pytest

from ferrybook.llm import neighbours
from ferrybook.llm.neighbours import (
    HashTables,
    SearchConfig,
    nearest_neighbours,
    perturbation_sets,
)
from ferrybook.llm.queries import multiprobe_neighbours, read_table
from tests.support import row_multiset, collect_rows, count_shuffled_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def _compute_recall_at_10(neighbours_df, vectors_df, query_ids) -> float:
    """Return recall@10 against an exact search. Also assert that the scores and their order are correct."""
    vectors_by_id = dict(vectors_df.select("vec_id", "embedding").collect())
    results, hits = sorted(neighbours_df.collect()), 0
    for query_id in query_ids:
        distances = {
            vec_id: math.dist(vector, vectors_by_id[query_id])
            for vec_id, vector in vectors_by_id.items()
        }
        query_results = [row for row in results if row.query_id == query_id]
        assert [row.rank for row in query_results] == list(range(1, 11))
        assert [row.score for row in query_results] == pytest.approx(
            [distances[row.vec_id] for row in query_results], rel=1e-12
        )
        assert query_results == sorted(
            query_results, key=lambda row: (row.score, row.vec_id)
        )
        true_neighbours = sorted(
            (distance, vec_id)
            for vec_id, distance in distances.items()
            if vec_id != query_id
        )[:10]
        hits += len(
            {vec_id for _, vec_id in true_neighbours}
            & {row.vec_id for row in query_results}
        )
    assert len(results) == 10 * len(query_ids)
    return hits / len(results)


def test_perturbation_sets_are_unique_and_sorted_by_cost():
    sets = list(perturbation_sets(4))
    costs = [
        sum((boundary + 1) ** 2 for boundary in perturbation) for perturbation in sets
    ]
    assert len(set(sets)) == len(sets) == 3**4 and costs == sorted(costs)
    assert list(islice(perturbation_sets(12), 4)) == [(), (0,), (1,), (0, 1)]


def test_probing_starts_with_query_buckets():
    tables = HashTables.draw(5, SearchConfig(tables=3, max_probes=40))
    query = np.arange(5.0)
    probes = tables.probe_keys(query)
    assert len(set(probes)) == 40 and list(probes[:3]) == list(
        tables.keys(query[None])[0]
    )


@pytest.mark.parametrize("block_bytes", [2**26, 8_000])
def test_recall_on_clustered_vectors_with_one_third_duplicates(frame, block_bytes):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 24))[rng.integers(12, size=900)] * 50 + rng.normal(
        size=(900, 24)
    )
    vectors[::3] = vectors[0]
    vectors_df = frame(VECTORS_SCHEMA, *enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        search=SearchConfig(block_bytes=block_bytes),
    )
    assert _compute_recall_at_10(neighbours_df, vectors_df, range(0, 900, 20)) >= 0.9


def test_shuffles_vectors_once_per_table_and_queries_only_to_probed_buckets(
    spark, monkeypatch
):
    candidate_dfs = []
    original_best = neighbours._best
    monkeypatch.setattr(
        neighbours,
        "_best",
        lambda df, k: candidate_dfs.append(df) or original_best(df, k),
    )
    embedding_expr = "array(float(id DIV 20 * 100), float(id % 20 + 1)) AS embedding"
    vectors_df = spark.range(4_000).selectExpr("id AS vec_id", embedding_expr)
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 4 = 0"),
        search=SearchConfig(max_probes=12, block_bytes=12_000),
    )
    assert (
        _compute_recall_at_10(
            neighbours_df.where("query_id % 200 = 0"), vectors_df, range(0, 4_000, 200)
        )
        >= 0.9
    )
    assert 4_000 < count_shuffled_rows(candidate_dfs[1]) <= 3 * 4_000 + 12 * 1_000


def test_recall_on_standard_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors_df = read_table(spark, data_dir, "embeddings")
    assert (
        _compute_recall_at_10(
            multiprobe_neighbours(spark, data_dir),
            vectors_df,
            range(0, vectors_df.count(), 100),
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_finds_all_neighbours_in_small_input(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 3.0]),
        (2, [4.0, 0.0]),
        (2, [4.0, 0.0]),
        (4, [1.0, 2.0**100]),
        (3, [1.0, 8.0]),
    ]
    vectors_df = frame(
        VECTORS_SCHEMA,
        *valid_rows,
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 1.0]),
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS vector", "2 AS id")
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id = 1 OR vec_id >= 10")
    )
    assert collect_rows(neighbours_df) == row_multiset(
        (1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, 2.0**100)
    )


def test_mixed_dimension_vectors_match_within_their_dimension(frame):
    vectors_df = frame(
        VECTORS_SCHEMA,
        (1, [1.0]),
        (2, [2.0]),
        (3, [4.0]),
        (4, [1.0, 1.0]),
        (5, [4.0, 5.0]),
    )
    neighbours_df = nearest_neighbours(vectors_df, vectors_df.where("vec_id IN (1, 4)"))
    assert collect_rows(neighbours_df) == row_multiset(
        (1, 1, 2, 1.0), (1, 2, 3, 3.0), (4, 1, 5, 5.0)
    )


def test_empty_or_single_row_input_returns_no_neighbours(frame):
    for vectors_df in (frame(VECTORS_SCHEMA), frame(VECTORS_SCHEMA, (1, [1.0]))):
        neighbours_df = nearest_neighbours(vectors_df, vectors_df)
        assert neighbours_df.isEmpty() and neighbours_df.columns == [
            "query_id",
            "rank",
            "vec_id",
            "score",
        ]
