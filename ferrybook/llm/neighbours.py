"""Approximate nearest neighbour search using multi-probe LSH with Gaussian (2-stable) projections.

See Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004), and Lv et al.,
"Multi-Probe LSH" (2007). Each row is hashed once and routed to the partitions (cells) that hold its buckets. A query
is routed only to the cells of the buckets it probes. The shuffle therefore contains at most one copy of a row per hash
table, and there are few tables. Skewed buckets are salted into slices across several cells.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferrybook.llm.arrays import (
    distinct,
    lists,
    get_parent_indices,
    concat_ranges,
    run_starts,
    unnest,
)
from ferrybook.llm.batches import make_batched_udf, broadcast_model
from ferrybook.llm.samples import bounded_sample
from ferrybook.operators.batch_apply import iter_arrow_runs
from ferrybook.operators.fields import union_by_name
from ferrybook.operators.joins import exclude_keys, keep_keys
from ferrybook.session import configure, materialize

Trial = tuple[np.ndarray, np.ndarray]

_FOUND = "query_id bigint, vec_id bigint, score double"
_WIDENING = 1.15
# A bucket is treated as skewed and split into slices if it would fill more than this fraction of a cell.
_CROWDED = 0.25


@dataclass(frozen=True)
class SearchConfig:
    """LSH tuning parameters and resource limits."""

    tables: int = 3
    functions: int = 12
    # Target recall on a sample of rows, used to tune the slot width and the number of probes.
    recall: float = 0.98
    sample_rows: int = 100
    max_probes: int = 2_000
    # Approximate bytes of vectors and keys held per cell. Queries are streamed against them.
    block_bytes: int = 64 * 2**20
    seed: int = 0


@dataclass(frozen=True)
class HashTables:
    """LSH tables. Each table's bucket key combines the slots ``floor(dot(direction, vector) / width + shift)``."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    salts: np.ndarray
    perturbations: np.ndarray
    width: float
    probes: int

    @classmethod
    def draw(cls, dimension: int, search: SearchConfig) -> "HashTables":
        rng = np.random.default_rng(search.seed)
        shape = (search.tables, search.functions)
        probe_sets = list(
            islice(
                perturbation_sets(search.functions),
                math.ceil(2 * search.max_probes / search.tables),
            )
        )
        return cls(
            directions=rng.standard_normal((dimension, math.prod(shape))),
            shifts=rng.random(shape),
            multipliers=rng.integers(2**64, size=shape, dtype=np.uint64),
            salts=rng.integers(2**64, size=search.tables, dtype=np.uint64),
            perturbations=np.array(
                [
                    np.isin(np.arange(2 * search.functions), crossed)
                    for crossed in probe_sets
                ]
            ).T,
            width=1.0,
            probes=search.max_probes,
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        slots = np.floor(self._positions(vectors)).astype(np.int64).view(np.uint64)
        return (slots * self.multipliers).sum(axis=2) + self.salts

    def probe_keys(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe across all tables, by descending likelihood of containing a neighbour.

        The likelihood decreases with the sum of squared distances to the slot boundaries that a probe crosses.
        """
        slot_offsets = self._positions(query[None])[0] % 1
        gaps = np.hstack([slot_offsets, 1 - slot_offsets])
        deltas = np.hstack([-self.multipliers, self.multipliers])
        nearest_first = np.argsort(gaps, axis=1, kind="stable")
        costs = np.take_along_axis(gaps, nearest_first, 1) ** 2 @ self.perturbations
        keys = (
            self.keys(query[None]).T
            + np.take_along_axis(deltas, nearest_first, 1) @ self.perturbations
        )
        return keys.ravel()[np.argsort(costs.ravel(), kind="stable")[: self.probes]]

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        projections = (vectors @ self.directions).reshape(-1, *self.shifts.shape)
        return np.clip(
            np.nan_to_num(projections / self.width) + self.shifts, -(2.0**62), 2.0**62
        )


def perturbation_sets(num_functions: int) -> Iterator[tuple[int, ...]]:
    """Yield sets of slot boundaries to cross, by increasing expected cost. Boundaries are indexed nearest first."""
    num_boundaries = 2 * num_functions
    costs = (np.arange(1, num_boundaries + 1) / (num_boundaries + 1)) ** 2
    yield ()
    heap = [(costs[0], (0,))]
    while heap:
        cost, crossed = heapq.heappop(heap)
        if not any(num_boundaries - 1 - boundary in crossed for boundary in crossed):
            yield crossed
        if (next_idx := crossed[-1] + 1) < num_boundaries:
            heapq.heappush(
                heap,
                (
                    cost + costs[next_idx] - costs[next_idx - 1],
                    (*crossed[:-1], next_idx),
                ),
            )
            heapq.heappush(heap, (cost + costs[next_idx], (*crossed, next_idx)))


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance in double
    precision. Ties go to the smaller id, and a query never matches its own id. A query with fewer than ``k`` candidates
    in its buckets falls back to brute-force search, so it returns fewer results only if no more rows are eligible.

    Null ids are skipped, as are vectors that are null, all zero, or contain null or non-finite values. Distance is
    only defined between vectors of equal dimension, so each dimension is searched separately. An id with several
    vectors counts once, at its minimum distance. Other columns are ignored, and the result is empty if either input is.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for")
    spark = configure(rows.sparkSession)
    rows, queries = _filter_valid_vectors(rows), _filter_valid_vectors(queries)
    dimension_counts = keep_keys(
        _lengths(rows).groupBy("length").count(), _lengths(queries), ["length"]
    ).collect()
    found = [
        _find_nearest_for_dimension(rows, queries, *entry, k, search).drop("rank")
        for entry in dimension_counts
    ]
    return _best(union_by_name(found or [spark.createDataFrame([], _FOUND)]), k)


def _lengths(rows: DataFrame) -> DataFrame:
    return rows.select(F.size("vector").alias("length"))


def _find_nearest_for_dimension(
    rows: DataFrame,
    queries: DataFrame,
    dimension: int,
    row_count: int,
    k: int,
    search: SearchConfig,
) -> DataFrame:
    rows = materialize(rows.where(F.size("vector") == dimension).distinct())
    queries = materialize(queries.where(F.size("vector") == dimension).distinct())
    rows_per_cell = max(search.block_bytes // (8 * dimension + 16 * search.tables), 1)

    def run_search(query_df: DataFrame, index: HashTables | None) -> DataFrame:
        """Return the top ``k`` matches per query. Without an index there is one bucket, so the search is exact."""
        if query_df.isEmpty():
            return _best(rows.sparkSession.createDataFrame([], _FOUND), k)
        keyed = (
            materialize(_add_bucket_keys(rows, index))
            if index
            else rows.withColumn("keys", F.expr("array(0L)"))
        )
        cells = _Cells.of(
            keyed, row_count * (search.tables if index else 1), rows_per_cell
        )
        probe_keys = index.probe_keys if index else lambda _: np.zeros(1, np.uint64)
        return _best(_search_cells(cells, keyed, query_df, probe_keys, k), k)

    sample = materialize(bounded_sample(rows, search.sample_rows, "id"))
    tables = _tune_hash_tables(
        HashTables.draw(dimension, search),
        _build_trials(sample, run_search(sample, None), rows),
        search.recall,
    )
    matches = materialize(run_search(queries, tables))
    fallback_queries = materialize(
        exclude_keys(
            queries,
            matches.where(F.col("rank") == k).selectExpr("query_id AS id"),
            ["id"],
        )
    )
    complete_matches = exclude_keys(
        matches, fallback_queries.selectExpr("id AS query_id"), ["query_id"]
    )
    return complete_matches.unionByName(run_search(fallback_queries, None))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector")
    )
    min_value = F.array_min("vector")
    max_value = F.array_max("vector")
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    is_finite = (min_value > -math.inf) & (max_value < math.inf)
    return vectors.where(
        F.col("id").isNotNull()
        & has_no_nulls
        & is_finite
        & ((min_value != 0) | (max_value != 0))
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _add_bucket_keys(rows: DataFrame, tables: HashTables) -> DataFrame:
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        keys = tables.keys(_to_matrix(vectors)).view(np.int64)
        return lists(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    return rows.withColumn(
        "keys", make_batched_udf(lambda: hash_vectors, "array<bigint>")("vector")
    )


def _euclidean_distances(
    vectors: np.ndarray, rows: Sequence[int], query: np.ndarray
) -> np.ndarray:
    differences = vectors.take(rows, axis=0)
    differences -= query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _build_trials(
    sample: DataFrame, ground_truth: DataFrame, rows: DataFrame
) -> list[Trial]:
    """Pair each sampled vector with the vectors of its exact nearest neighbours."""
    pairs = ground_truth.join(sample.toDF("query_id", "query"), "query_id").selectExpr(
        "query_id", "query", "vec_id AS id"
    )
    neighbours = rows.join(F.broadcast(pairs), "id").dropDuplicates(["query_id", "id"])
    by_query = groupby(
        sorted(neighbours.select("query_id", "query", "vector").collect()),
        itemgetter(0, 1),
    )
    return [
        (np.array(query), np.array([row.vector for row in group]))
        for (_, query), group in by_query
    ]


def _tune_hash_tables(
    tables: HashTables, trials: Sequence[Trial], recall: float
) -> HashTables:
    """Choose the smallest slot width, then the fewest probes, that reach the target recall on the trials.

    Neighbours lie closer together in larger datasets, so the fraction of rows scanned per query shrinks as data grows.
    """
    radii = [
        _euclidean_distances(nearest, range(len(nearest)), query).max()
        for query, nearest in trials
    ]
    width = np.median(list(filter(None, radii)) or [0])
    while 0 < width < math.inf:
        tables = replace(tables, width=float(width))
        probe_counts = np.concatenate(
            [_probes_needed(tables, *trial) for trial in trials]
        )
        if (
            probes := np.quantile(probe_counts, recall, method="higher")
        ) <= tables.probes:
            return replace(tables, probes=max(int(probes), len(tables.salts)))
        width *= _WIDENING
    return tables


def _probes_needed(
    tables: HashTables, query: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Return the number of probes needed to find each neighbour, or the probe limit plus one if it is never found."""
    probes = tables.probe_keys(query)
    keys = tables.keys(neighbours)
    order = np.argsort(probes)
    probe_idx = order.take(np.searchsorted(probes[order], keys), mode="clip")
    return np.where(probes[probe_idx] == keys, probe_idx, tables.probes).min(axis=1) + 1


@dataclass(frozen=True)
class _Cells:
    """Partitions buckets into cells by key. Slices of a skewed (``crowded``) bucket go to consecutive cells."""

    count: int
    crowded: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, keyed: DataFrame, num_entries: int, rows_per_cell: int) -> "_Cells":
        """Build the partition layout. Only skewed buckets are collected, and there are at most a few per cell."""
        num_cells = max(
            math.ceil(num_entries / rows_per_cell),
            2 * keyed.sparkSession.sparkContext.defaultParallelism,
        )
        slices = F.ceil(
            F.count("*") / max(_CROWDED * num_entries / num_cells, 1)
        ).alias("slices")
        buckets = (
            keyed.select(F.explode("keys").alias("key")).groupBy("key").agg(slices)
        )
        skewed = buckets.where("slices > 1").toArrow().sort_by("key")
        return cls(
            num_cells,
            skewed["key"].to_numpy(),
            np.minimum(skewed["slices"].to_numpy(), num_cells),
        )

    def slices_of(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.crowded, keys)
        return np.where(
            np.append(self.crowded, 0)[indices] == keys,
            np.append(self.slices, 1)[indices],
            1,
        )

    def addressed(
        self,
        vectors: pa.RecordBatch,
        row_indices: np.ndarray | int,
        keys: np.ndarray,
        slices: np.ndarray,
    ) -> pa.RecordBatch:
        """Replicate each vector once per ``cell`` holding any of its bucket slices, with its bucket ``keys`` there."""
        row_cell_ids = (
            row_indices * self.count + (keys % self.count + slices) % self.count
        )
        order = np.argsort(row_cell_ids)
        starts = np.flatnonzero(run_starts(row_cell_ids[order]))
        rows, cells = np.divmod(row_cell_ids[order[starts]], self.count)
        replicas = (
            vectors.select(["id", "vector"])
            .take(rows)
            .append_column("cell", pa.array(cells))
        )
        return replicas.append_column(
            "keys", lists(keys[order], np.append(starts, len(order)))
        )


def _search_cells(
    layout: _Cells,
    keyed: DataFrame,
    queries: DataFrame,
    probe_keys: Callable[[np.ndarray], np.ndarray],
    k: int,
) -> DataFrame:
    """Return each query's nearest candidates from every cell that it probes."""
    get_layout = broadcast_model(keyed.sparkSession, layout)

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = get_layout()
        for batch in batches:
            flat_keys, offsets = unnest(batch["keys"])
            keys = flat_keys.to_numpy()
            row_idx = get_parent_indices(offsets)
            yield cells.addressed(
                batch,
                row_idx,
                keys,
                batch["salt"].to_numpy()[row_idx] % cells.slices_of(keys),
            )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = get_layout()
        for batch in batches:
            for row, vector in enumerate(_to_matrix(batch["vector"])):
                slices = cells.slices_of(keys := probe_keys(vector).view(np.int64))
                yield cells.addressed(
                    batch,
                    row,
                    np.repeat(keys, slices),
                    concat_ranges(np.zeros_like(slices), slices),
                )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            run for batch in batches for run in iter_arrow_runs(batch, "cell", "asks")
        )
        for _, cell_runs in groupby(runs, lambda run: run["cell"][0]):
            cell_index = None
            for is_query, group in groupby(
                cell_runs, lambda run: run["asks"][0].as_py()
            ):
                if not is_query:
                    cell_index = _CellIndex(pa.concat_batches(list(group)))
                elif cell_index:
                    yield from (
                        cell_index.nearest(query_batch, k) for query_batch in group
                    )

    schema = keyed.select(
        "id", "vector", F.expr("0L AS cell"), "keys"
    ).schema.toNullable()
    routed_rows = keyed.withColumn("salt", F.xxhash64("id", "vector")).mapInArrow(
        route_rows, schema
    )
    routed_queries = queries.mapInArrow(
        route_queries, StructType([*queries.schema.toNullable(), *schema[2:]])
    )
    combined = routed_rows.withColumn("asks", F.lit(False)).union(
        routed_queries.withColumn("asks", F.lit(True))
    )
    partitioned = combined.repartitionById(layout.count, F.col("cell").cast("int"))
    return partitioned.sortWithinPartitions("cell", "asks").mapInArrow(
        search_partition, _FOUND
    )


class _CellIndex:
    """In-memory index of one cell's rows by bucket key."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self._ids = rows["id"].to_numpy()
        self._vectors = _to_matrix(rows["vector"])
        self._repeated_ids = len(self._ids) - len(np.unique(self._ids))
        keys, offsets = unnest(rows["keys"])
        order = np.argsort(keys.to_numpy())
        self._keys = keys.to_numpy()[order]
        self._rows = get_parent_indices(offsets)[order]

    def nearest(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Rerank the distinct rows in each query's buckets by exact distance."""
        results, limit = [], k + self._repeated_ids
        keys, offsets = unnest(queries["keys"])
        query_probes = np.split(keys.to_numpy(), offsets[1:-1])
        for query_id, vector, probes in zip(
            queries["id"].to_numpy(), _to_matrix(queries["vector"]), query_probes
        ):
            starts = np.searchsorted(self._keys, probes)
            ends = np.searchsorted(self._keys, probes, "right")
            rows = distinct(self._rows[concat_ranges(starts, ends - starts)])
            rows = rows[self._ids[rows] != query_id]
            scores = _euclidean_distances(self._vectors, rows, vector)
            if len(rows) > limit:
                within_cutoff = scores <= np.partition(scores, limit - 1)[limit - 1]
                rows = rows[within_cutoff]
                scores = scores[within_cutoff]
            top_idx = np.lexsort((self._ids[rows], scores))[:limit]
            results.append(
                (
                    np.full(len(top_idx), query_id),
                    self._ids[rows[top_idx]],
                    scores[top_idx],
                )
            )
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )


def _best(found: DataFrame, k: int) -> DataFrame:
    deduplicated = found.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
