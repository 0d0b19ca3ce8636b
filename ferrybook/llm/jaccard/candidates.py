"""Group candidate documents by shared signatures without enumerating pairs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.llm.arrays import binaries, get_bytes_and_offsets, run_starts, mix64
from ferrybook.llm.batches import bounded_slices
from ferrybook.llm.jaccard.partenum import (
    min_shared_signatures,
    signatures,
    signatures_per_shingle,
)
from ferrybook.llm.jaccard.sets import JaccardSimilarity
from ferrybook.operators.joins import attach
from ferrybook.session import materialize

SIGNATURES_PER_BUCKET = 500_000


def find_candidate_groups(
    texts: DataFrame, representatives: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return (``pivot``, ``doc_id``) rows such that any two similar representatives share a pivot.

    ``representatives`` has a ``doc_id``, ``n_shingles`` and ``copies`` count for each distinct shingle set. A
    signature's pivot is the minimum document ID with that signature, and is also a member of its own group.
    """
    estimated_signatures = F.sum(
        F.col("copies")
        * (F.col("n_shingles") * signatures_per_shingle(similarity.percent) + 1)
    )
    num_buckets = math.ceil(
        (representatives.agg(estimated_signatures).first()[0] or 0)
        / SIGNATURES_PER_BUCKET
    )
    shared = _find_shared_signatures(
        texts,
        similarity,
        max(num_buckets, texts.sparkSession.sparkContext.defaultParallelism),
    )

    thresholds = representatives.groupBy("doc_id").agg(
        F.min(min_shared_signatures("n_shingles", similarity.percent)).alias("wanted")
    )
    doc_signatures = (
        shared.groupBy("doc_id")
        .agg(F.collect_set("signature").alias("signatures"))
        .join(thresholds, "doc_id")
    )
    candidates = materialize(
        doc_signatures.where(F.size("signatures") >= F.col("wanted"))
    )
    entries = candidates.select("doc_id", F.explode("signatures").alias("signature"))
    id_ranges = entries.groupBy("signature").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    pivots = id_ranges.where(F.col("pivot") < F.col("last")).drop("last")
    return materialize(
        attach(entries, pivots, ["signature"], "inner")
        .select("pivot", "doc_id")
        .distinct()
    )


def _find_shared_signatures(
    texts: DataFrame, similarity: JaccardSimilarity, lanes: int
) -> DataFrame:
    """Return ``signature`` and ``doc_id`` for every signature that occurs more than once.

    Most signatures are unique, so they are shuffled as packed arrays, hash-partitioned into ``lanes`` buckets.
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[row_slice]
            for full_batch in batches
            for row_slice in bounded_slices(full_batch["text"])
        ):
            hashes, row_indices = signatures(
                *similarity.sets(batch["text"]), similarity.percent
            )
            yield _pack_by_bucket(
                hashes, batch["doc_id"].to_numpy()[row_indices], lanes
            )

    def filter_shared(bucket: pa.Table) -> pa.Table:
        hashes, doc_ids = (
            get_bytes_and_offsets(bucket[name].combine_chunks())[0].view(np.int64)
            for name in ("signatures", "doc_ids")
        )
        order = np.argsort(hashes)
        is_first = run_starts(hashes[order])
        shared_indices = order[~(is_first & np.append(is_first[1:], True))]
        return pa.table(
            {"signature": hashes[shared_indices], "doc_id": doc_ids[shared_indices]}
        )

    bucketed = texts.mapInArrow(
        compute_signatures, "lane bigint, signatures binary, doc_ids binary"
    )
    return bucketed.groupBy("lane").applyInArrow(
        filter_shared, "signature bigint, doc_id bigint"
    )


def _pack_by_bucket(
    hashes: np.ndarray, doc_ids: np.ndarray, lanes: int
) -> pa.RecordBatch:
    """Pack a batch's signatures and document IDs into one row per bucket, salting hot keys to limit skew.

    If a signature occurs at least four times in the batch, two entries go to its hash bucket and the rest to a salted
    bucket. Both buckets still detect it as shared, and no bucket has to hold all entries of a very common signature.
    """
    order = np.argsort(hashes)
    hashes, doc_ids = hashes[order], doc_ids[order]
    starts = np.flatnonzero(run_starts(hashes))
    lengths = np.diff(starts, append=len(hashes))
    needs_salt = (np.repeat(lengths, lengths) >= 4) & (
        np.arange(len(hashes)) - np.repeat(starts, lengths) >= 2
    )
    salt = mix64(doc_ids.view(np.uint64)).sum()
    bucket_ids = ((hashes + needs_salt * salt) % np.uint64(lanes)).astype(np.int64)

    # Sort by document ID within each bucket to improve compression.
    order = np.lexsort((doc_ids, bucket_ids))
    starts = np.flatnonzero(run_starts(bucket_ids[order]))
    packed = [
        binaries(column[order], np.append(starts, len(order)))
        for column in (hashes, doc_ids)
    ]
    return pa.record_batch(
        [bucket_ids[order[starts]], *packed], ["lane", "signatures", "doc_ids"]
    )
