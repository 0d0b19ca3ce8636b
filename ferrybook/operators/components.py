"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the number of iterations is logarithmic in the longest path length. Between iterations, each task
also applies path compression to bounded chunks of its own edges, a local step that needs no shuffle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.batch_apply import chunks
from ferrybook.operators.joins import attach
from ferrybook.session import configure, materialize, get_shuffle_partitions

EDGES_PER_CHUNK = 500_000

_EDGES_PER_BATCH = 10_000


def connected_components(links: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` and its ``component``, the minimum id reachable from it.

    The minimum node of each component is omitted from the result.
    """
    oriented_edges = links.dropna().select(
        F.greatest(*links.columns).alias("high"), F.least(*links.columns).alias("low")
    )
    edges = materialize(oriented_edges.where("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = _flattened(_small_star(_large_star(edges)))
    return edges.distinct().toDF("node", "component")


def _flattened(edges: DataFrame) -> DataFrame:
    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, math.ceil(EDGES_PER_CHUNK / _EDGES_PER_BATCH)):
            table = pa.Table.from_batches(chunk)
            yield pa.record_batch(
                list(star_edges(table["high"].to_numpy(), table["low"].to_numpy())),
                table.schema,
            )

    num_partitions = get_shuffle_partitions(configure(edges.sparkSession))
    return materialize(
        edges.repartition(num_partitions).mapInArrow(compress_paths, edges.schema)
    )


def star_edges(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rewrite the edges so that each node points directly to the minimum node in its component."""
    nodes, endpoints = np.unique(np.concatenate([high, low]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _with_min_neighbour(edges: DataFrame, end: str) -> DataFrame:
    """Add a ``least`` column with the minimum of the node in column ``end`` and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF(end, "least")
    return attach(edges, min_neighbours, [end]).withColumn(
        "least", F.coalesce("least", end)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(edges, "low").selectExpr("high", "least AS low").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    edges_with_min = _with_min_neighbour(edges, "high")
    return edges_with_min.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbours."""
    adjacency_df = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    nodes = adjacency_df.groupBy("node").agg(
        F.min("neighbour").alias("least"), F.max("neighbour").alias("greatest")
    )
    return nodes.where("least < node AND least < greatest").isEmpty()
