"""Partition each neighbourhood's shingle sets into tiles of bounded size for exact comparison.

``members`` has columns ``pivot`` and ``doc_id``. ``sets`` has ``doc_id``, ``shingles`` and ``weight``, the fraction of
a block that the set occupies. Tiles have ``tile``, ``node`` and ``shingles``, where the node is the document or
connected component that the set represents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.llm.arrays import unnest
from ferrybook.llm.jaccard.sets import JaccardSimilarity
from ferrybook.operators.components import star_edges
from ferrybook.operators.joins import attach, keep_keys
from ferrybook.session import materialize

# Approximate limits on the shingles and documents in a block. A tile consists of one or two blocks.
SHINGLES_PER_BLOCK = 500_000
DOCUMENTS_PER_BLOCK = 500


def block_weight(shingles_col: str) -> Column:
    return F.greatest(
        F.size(shingles_col) / SHINGLES_PER_BLOCK, F.lit(1 / DOCUMENTS_PER_BLOCK)
    )


def build_min_pivot_tiles(
    members: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Build tiles of linear total size that compare each document only within its minimum pivot's neighbourhood.

    Large neighbourhoods are hashed into slices twice, so that the slices overlap and stay connected. The pivot and the
    highest-degree document are replicated to every slice, which connects near-duplicates that are more similar to
    their original than to each other.
    """
    min_pivots = (
        members.where("pivot < doc_id")
        .groupBy("doc_id")
        .agg(F.min("pivot").alias("pivot"))
    )
    weighted = min_pivots.join(sets.select("doc_id", "weight"), "doc_id")
    slice_counts = materialize(
        weighted.groupBy("pivot").agg(F.ceil(F.sum("weight")).alias("slices"))
    )
    docs = attach(min_pivots, slice_counts, ["pivot"])
    hubs = slice_counts.withColumn("doc_id", F.col("pivot"))
    if not slice_counts.where("slices > 1").isEmpty():
        hubs = hubs.unionByName(
            _find_highest_degree_docs(
                docs.where("slices > 1").join(sets, "doc_id"), similarity
            )
        )

    offset = F.when(F.col("slices") > 1, F.col("slices")).otherwise(0)
    doc_slices = F.explode(
        F.array_distinct(
            F.array(_assign_block("slices"), offset + _assign_block("slices", deal=1))
        )
    )
    all_slices = F.explode(F.sequence(F.lit(0), offset + F.col("slices") - 1))
    tiled = docs.withColumn("slice", doc_slices).unionByName(
        hubs.withColumn("slice", all_slices)
    )
    return tiled.join(sets, "doc_id").selectExpr(
        "array(pivot, slice) AS tile", "doc_id AS node", "shingles"
    )


def build_covering_tiles(
    candidates: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Build tiles that cover every pair of similar documents with the same ``arena`` and a different ``node``.

    Documents in an arena's highest-weight node need not be compared with each other, so their blocks are only paired
    with blocks of the remaining nodes.
    """
    multi_node = _mixed_arenas(candidates)
    if multi_node.isEmpty():
        return sets.limit(0).selectExpr("0 AS tile", "doc_id AS node", "shingles")
    eligible = _prune_candidates(
        sets.join(multi_node.select("doc_id", "node").distinct(), "doc_id"),
        threshold_pct,
    )
    candidates = multi_node.join(eligible, "doc_id")
    min_sizes = candidates.groupBy("arena").agg(F.min("size").alias("smallest"))
    candidates = _mixed_arenas(
        attach(candidates, min_sizes, ["arena"]).where("smallest <= largest_partner")
    )

    weights = candidates.groupBy("arena", "node").agg(F.sum("weight").alias("weight"))
    layouts = weights.groupBy("arena").agg(
        F.max(F.struct("weight", "node"))["node"].alias("heaviest"),
        F.ceil(F.max("weight")).alias("inner"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("outer"),
    )
    is_inner = F.col("node") == F.col("heaviest")
    inner = F.col("inner")
    outer = F.col("outer")
    block_pairs = attach(candidates, materialize(layouts), ["arena"]).select(
        "arena",
        "doc_id",
        "node",
        F.when(is_inner, outer + _assign_block("inner"))
        .otherwise(_assign_block("outer"))
        .alias("block"),
        F.explode(
            F.sequence(F.lit(0), F.when(is_inner, outer).otherwise(outer + inner) - 1)
        ).alias("other"),
    )
    tiled = block_pairs.where("block <> other").join(sets, "doc_id")
    return tiled.selectExpr(
        "array(arena, least(block, other), greatest(block, other)) AS tile",
        "node",
        "shingles",
    )


def find_spanning_edges(tiles: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return edges that span each tile's connected components. A tile yields fewer edges than it has rows."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        pairs = _find_pairs_in_tile(tile, similarity)
        return pa.table(
            list(star_edges(pairs["one"].to_numpy(), pairs["other"].to_numpy())),
            ["one", "other"],
        )

    return tiles.groupBy("tile").applyInArrow(
        find_tile_edges, "one bigint, other bigint"
    )


def find_similar_pairs(tiles: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return similar node pairs from all tiles as ``left_id`` < ``right_id``, with their ``jaccard`` similarity."""
    pairs = tiles.groupBy("tile").applyInArrow(
        lambda tile: _find_pairs_in_tile(tile, similarity),
        "one bigint, other bigint, jaccard double",
    )
    pair_keys = [
        F.least("one", "other").alias("left_id"),
        F.greatest("one", "other").alias("right_id"),
    ]
    return (
        pairs.where("one <> other")
        .groupBy(*pair_keys)
        .agg(F.max("jaccard").alias("jaccard"))
    )


def _find_pairs_in_tile(tile: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    shingles, offsets = unnest(tile["shingles"].combine_chunks())
    left_idx, right_idx, jaccard = similarity.linked_pairs(shingles.to_numpy(), offsets)
    return pa.table(
        {
            "one": tile["node"].take(left_idx),
            "other": tile["node"].take(right_idx),
            "jaccard": jaccard,
        }
    )


def _find_highest_degree_docs(
    sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """For each ``pivot`` and its ``slices`` count, return the ``doc_id`` with the highest degree within its slice."""

    def find_top_doc(tile: pa.Table) -> pa.Table:
        shingles, offsets = unnest(tile["shingles"].combine_chunks())
        degrees = np.bincount(
            np.concatenate(similarity.linked_pairs(shingles.to_numpy(), offsets)[:2]),
            minlength=1,
        )
        return (
            tile.select(["pivot", "slices", "doc_id"])
            .take([degrees.argmax()])
            .append_column("links", [[degrees.max()]])
        )

    by_slice = sets.withColumn("slice", _assign_block("slices")).groupBy(
        "pivot", "slice"
    )
    top_docs = by_slice.applyInArrow(
        find_top_doc, "pivot bigint, slices bigint, doc_id bigint, links bigint"
    )
    return top_docs.groupBy("pivot", "slices").agg(
        F.max(F.struct("links", "doc_id"))["doc_id"].alias("doc_id")
    )


def _assign_block(num_blocks_col: str, deal: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(deal), "doc_id"), num_blocks_col)


def _mixed_arenas(df: DataFrame) -> DataFrame:
    """Keep rows whose ``arena`` contains more than one distinct node."""
    df = materialize(df)
    multi_node = (
        df.groupBy("arena")
        .agg((F.min("node") < F.max("node")).alias("is_mixed"))
        .where("is_mixed")
    )
    return materialize(keep_keys(df, multi_node, ["arena"]))


def _prune_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Keep documents that share enough shingles with other nodes to possibly reach the similarity threshold.

    The shared shingle count also gives ``largest_partner``, an upper bound on the size of a matching document.
    """
    exploded = sets.select("doc_id", "node", F.explode("shingles").alias("shingle"))
    shared = (
        exploded.groupBy("shingle")
        .agg((F.min("node") < F.max("node")).alias("is_common"))
        .where("is_common")
    )
    shared_counts = (
        keep_keys(exploded, shared, ["shingle"])
        .groupBy("doc_id")
        .agg(F.count("*").alias("common"))
    )
    sizes = sets.groupBy("doc_id").agg(
        F.min(F.size("shingles")).alias("size"), F.sum("weight").alias("weight")
    )
    eligible = sizes.join(shared_counts, "doc_id").where(
        f"100 * common >= {percent}L * size"
    )
    return materialize(
        eligible.withColumn(
            "largest_partner", F.expr(f"common * {100 + percent} DIV {percent} - size")
        )
    )
