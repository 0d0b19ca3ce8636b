"""Bounded, deterministic sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.llm.batches import sanitize_text
from ferrybook.operators.joins import keep_keys
from ferrybook.session import materialize

_SAMPLING_RANGE = 2**53


def draw(key: Column | str) -> Column:
    """Hash the key to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(key), F.lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE


def bounded_sample(df: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by key hash. A pre-filter passes only about twice that many to the sort."""
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.where(draw(key) < fraction).orderBy(draw(key), key).limit(max_rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` documents labelled 0 or 1, returning ``doc_id``, ``label`` and ``text``.

    Ids with conflicting labels are treated as unlabelled. Rows are deduplicated by id, keeping the minimum text.
    """
    label_means = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("mean"))
    )
    valid_labels = label_means.where(F.col("mean").isin(0, 1)).select(
        "doc_id", F.col("mean").cast("int").alias("label")
    )
    sampled_labels = bounded_sample(
        materialize(keep_keys(valid_labels, docs, ["doc_id"])), max_rows, "doc_id"
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(
        F.min(sanitize_text("text")).alias("text")
    )
