"""Exact Jaccard self-join and near-duplicate clustering.

Identical shingle sets are represented by their minimum ID, and signatures assign the representatives to candidate
groups. Clustering runs in two passes so that the work stays linear even with thousands of near duplicates. The first
pass compares each document within slices of one candidate group, which connects most similar documents. The second
compares only documents that share a candidate group but are still in different connected components, which finds
every remaining edge that could merge components.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ferrybook.llm.arrays import lists
from ferrybook.llm.batches import make_batched_udf, sanitize_text
from ferrybook.llm.jaccard.candidates import find_candidate_groups
from ferrybook.llm.jaccard.sets import JaccardSimilarity
from ferrybook.llm.jaccard.tiles import (
    find_similar_pairs,
    block_weight,
    build_covering_tiles,
    build_min_pivot_tiles,
    find_spanning_edges,
)
from ferrybook.operators.components import connected_components
from ferrybook.operators.fields import quoted
from ferrybook.operators.joins import attach, broadcast_if_small
from ferrybook.session import configure, materialize


class JaccardJoin:
    """Similarity self-join of ``docs`` (``doc_id``, ``text``). The constructor finds and materializes candidates.

    Null texts, texts with no words and rows with a null ID never match. An ID with multiple rows can match on any of
    its texts. Text length is unlimited, other columns are ignored, and empty input produces empty results.
    ``docs`` is read three times and should be a persisted table so that retried tasks see the same rows.
    """

    def __init__(
        self, docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
    ) -> None:
        configure(docs.sparkSession)
        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
        )
        fingerprinted = texts.select(
            "doc_id", _fingerprint_shingles(similarity).alias("set")
        )
        self._similarity = similarity
        self._profiles = materialize(fingerprinted.select("doc_id", "set.*"))
        by_set = self._profiles.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy(
            "fingerprint", "n_shingles"
        )
        self._originals = materialize(
            by_set.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        self._members = find_candidate_groups(
            texts.dropna(subset="doc_id"), self._originals, similarity
        )
        self._sets = _build_shingle_sets(self._members, texts, similarity)
        initial_edges = find_spanning_edges(
            build_min_pivot_tiles(self._members, self._sets, similarity), similarity
        )
        self._first_components = materialize(
            connected_components(self.copies().union(initial_edges))
        )

    def copies(self) -> DataFrame:
        """Map each ``doc_id`` that duplicates a lower ID's shingle set to the minimum such ID (``representative``)."""
        duplicated_sets = self._originals.where("copies > 1").selectExpr(
            "fingerprint", "doc_id AS representative"
        )
        matched = attach(self._profiles, duplicated_sets, ["fingerprint"], "inner")
        return matched.where("representative < doc_id").select(
            "doc_id", "representative"
        )

    def pairs(self) -> DataFrame:
        """Return each similar pair of distinct sets once, as ``left_id`` < ``right_id`` with its ``jaccard`` score.

        A group of n near duplicates can produce n^2 / 2 pairs. ``groups`` avoids enumerating them.
        """
        candidates = self._arenas().withColumn("node", F.col("doc_id"))
        return find_similar_pairs(
            build_covering_tiles(candidates, self._sets, self._similarity.percent),
            self._similarity,
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum ID) for every row."""
        candidates = _with_component(
            self._arenas(), self._first_components, "doc_id", "node"
        )
        tiles = build_covering_tiles(candidates, self._sets, self._similarity.percent)
        merged_components = connected_components(
            find_spanning_edges(tiles, self._similarity)
        )
        initial_labels = _with_component(
            self._profiles.drop("fingerprint"), self._first_components, "doc_id", "node"
        )
        return _with_component(
            initial_labels, merged_components, "node", "component_id"
        ).drop("node")

    def _arenas(self) -> DataFrame:
        """Merge candidate groups with connected pivots under one ``arena`` key, since they mostly overlap."""
        merged = _with_component(
            self._members, self._first_components, "pivot", "arena"
        )
        return merged.select("arena", "doc_id").distinct()


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the document with the minimum ID in each near-duplicate group, preserving all columns.

    Rows with the same ID and text are deduplicated. All rows with a null ID are kept.
    """
    groups = JaccardJoin(docs, similarity).groups().dropna(subset="doc_id")
    doc_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), F.min("component_id").alias("component_id")
    )
    duplicate_ids = doc_stats.where("n_rows > 1 OR component_id < doc_id").selectExpr(
        "doc_id", "component_id = doc_id AS stays"
    )
    duplicate_ids, _ = broadcast_if_small(materialize(duplicate_ids))
    deduplicated = docs.join(duplicate_ids, "doc_id", "left_anti")
    if not duplicate_ids.where("stays").isEmpty():
        deduplicated = deduplicated.union(
            docs.join(
                duplicate_ids.where("stays"), "doc_id", "left_semi"
            ).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.select(*map(quoted, docs.columns))


def _fingerprint_shingles(similarity: JaccardSimilarity) -> Column:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = similarity.sets(texts)
        fingerprints = [
            xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return pa.StructArray.from_arrays(
            [np.diff(offsets), fingerprints], ["n_shingles", "fingerprint"]
        )

    return make_batched_udf(
        lambda: fingerprint_batch, "n_shingles bigint, fingerprint binary"
    )("text")


def _build_shingle_sets(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``doc_id``, ``shingles`` and ``weight`` for the documents in any candidate group."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        shingles, offsets = similarity.sets(batch)
        return lists(shingles.view(np.int64), offsets)

    candidate_ids, _ = broadcast_if_small(
        materialize(members.select("doc_id").distinct())
    )
    candidate_texts = (
        texts.where(F.col("text").rlike(r"\S"))
        .join(candidate_ids, "doc_id", "left_semi")
        .distinct()
    )
    shingle_sets = candidate_texts.select(
        "doc_id",
        make_batched_udf(lambda: shingle_batch, "array<bigint>")("text").alias(
            "shingles"
        ),
    )
    return materialize(shingle_sets.withColumn("weight", block_weight("shingles")))


def _with_component(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    return attach(df, components.toDF(node_col, output_col), [node_col]).withColumn(
        output_col, F.coalesce(output_col, node_col)
    )
