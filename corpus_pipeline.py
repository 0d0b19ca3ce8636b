"""Filter out toxic, low-quality, duplicate and contaminated documents, and tokenize the rest for training.

Each stage takes a Spark session, the previous stage's output, and the directory of the standard tables, from which it
loads its labelled examples or benchmark. Filter stages preserve the input schema, including any extra columns.
Every stage processes texts of any length without truncation, and returns an empty output for an empty input.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ferrybook.llm.decontamination import drop_contaminated
from ferrybook.llm.jaccard.join import drop_near_duplicates
from ferrybook.llm.jaccard.sets import JaccardSimilarity
from ferrybook.llm.queries import (
    QUALITY_THRESHOLD,
    TOXICITY_THRESHOLD,
    quality_model,
    read_table,
    round_trip,
    toxicity_model,
)
from ferrybook.memory import release_memory
from ferrybook.session import build_session, make_temp_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def starts_lean(stage: Stage) -> Stage:
    """Release the previous stage's models and intermediate results first, so memory usage doesn't accumulate."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_memory(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@starts_lean
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose toxicity score is strictly below the threshold.

    Scores depend only on the text, so duplicate rows get the same result. Null text is treated as empty.
    """
    return docs.where(toxicity_model(spark, sf_dir).score("text") < TOXICITY_THRESHOLD)


@starts_lean
def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose nearest-neighbour quality score is at or above the threshold.

    Scores depend only on the text, so duplicate rows get the same result. Rows with no words are dropped.
    """
    return docs.where(quality_model(spark, sf_dir).score("text") >= QUALITY_THRESHOLD)


@starts_lean
def remove_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Rows with no id or no words are not clustered."""
    return drop_near_duplicates(docs, JaccardSimilarity(words=5, percent=80))


@starts_lean
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item.

    Matching depends only on the text; null and empty texts are kept. The error tolerance is inclusive.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@starts_lean
def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, packed token ids, token count and digests; other columns are dropped.

    Null and empty texts produce no tokens. Rows are not deduplicated.
    """
    return round_trip(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_duplicates", remove_duplicates),
    ("decontamination", remove_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in a new shared temporary directory."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = make_temp_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="the folder of the standard tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the encoded documents"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
