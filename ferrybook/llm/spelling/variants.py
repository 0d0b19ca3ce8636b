"""Find words that are one edit apart and map each rare variant to its likely canonical form.

Occurrences are pre-aggregated before the shuffle, so a frequent word becomes one row. The remaining work depends only
on the vocabulary: it is joined with its reduced-alphabet neighbours, and matches are verified on the original strings.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.llm.batches import bounded_slices, sanitize_text
from ferrybook.llm.spelling.reduced import Keys, ReducedWords
from ferrybook.operators.bloom import BloomFilter
from ferrybook.operators.joins import attach
from ferrybook.session import configure, materialize, materialize_with_metrics

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"

# Spark's Levenshtein distance takes quadratic time even with a threshold, so it is only used up to this length.
_SHORT_WORD_LENGTH = 200


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds for including a word and for treating it as a variant of another."""

    min_length: int = 7
    min_count: int = 2
    # Minimum ratio of a canonical form's count to its variant's count.
    dominance: int = 10
    # Reduced alphabet size. More symbols give more neighbours and fewer false positives, but the same result.
    symbols: int = 6

    def __post_init__(self) -> None:
        if min(self.min_length, self.min_count, self.symbols) < 1 or self.dominance < 2:
            raise ValueError(
                "The length, count and alphabet must be at least 1, and the dominance at least 2"
            )


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters in the full ``text``.

    Only A to Z are lowercased. Null and empty texts produce no rows, and duplicate rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        sanitize_text("text"), F.lit(f"{letter_pattern}{{{min_length},}}+"), 0
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    word = F.when(
        F.octet_length("word") == F.length("word"), F.lower("word")
    ).otherwise(lowercased)
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", word
    )


def group_variants(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Return one row per distinct ``word`` that meets the minimum length and count. Each input row is one occurrence.

    ``n`` is the word's occurrence count, and ``n_near`` the number of words that differ by one inserted, deleted or
    substituted code point. ``form`` is the most frequent of those (ties go to the first in code point order) if it
    meets the dominance ratio; otherwise ``form`` and its count ``form_n`` are null. ``root`` is the end of the chain
    of ``form`` links, or the word itself if it has no form.

    Null and empty words are dropped, there is no maximum word length, other columns are ignored, and empty input
    produces an empty result.
    """
    configure(occurrences.sparkSession)
    words = occurrences.select(sanitize_text("word").alias("word")).where(
        F.length("word") >= config.min_length
    )
    word_counts = (
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= config.min_count)
    )
    vocabulary, metrics = materialize_with_metrics(
        word_counts.withColumn("word_no", F.monotonically_increasing_id()),
        size=F.count("*"),
        most=F.max("n"),
    )

    neighbours = _find_one_edit_neighbours(
        vocabulary, metrics["size"], config.symbols
    ).groupBy("word_no")
    top_neighbour = F.min(
        F.struct((-F.col("other_n")).alias("rank"), "other", "other_n")
    ).alias("best")
    dominant = F.when(
        F.col("best.other_n") >= config.dominance * F.col("n"), F.col("best")
    )
    word_forms = materialize(
        vocabulary.join(
            neighbours.agg(F.count("*").alias("n_near"), top_neighbour),
            "word_no",
            "left",
        ).select(
            "word",
            dominant["other"].alias("form"),
            "n",
            F.zeroifnull("n_near").alias("n_near"),
            dominant["other_n"].alias("form_n"),
        )
    )
    roots = _resolve_roots(
        word_forms, (metrics["most"] or 0) // config.min_count, config.dominance
    )
    with_roots = word_forms.join(roots, "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def one_edit_apart(left: Column, right: Column) -> Column:
    """Check whether two strings differ by exactly one inserted, deleted or substituted code point."""
    lengths = F.length(left), F.length(right)

    def extend_prefix(prefix_len: Column, step: Column) -> Column:
        return F.when(
            F.left(left, prefix_len + step) == F.left(right, prefix_len + step),
            prefix_len + step,
        ).otherwise(prefix_len)

    def suffixes_match(prefix_len: Column) -> Column:
        skipped = (lengths[0] >= lengths[1]).cast("int"), (
            lengths[1] >= lengths[0]
        ).cast("int")
        return F.substr(left, prefix_len + skipped[0] + 1) == F.substr(
            right, prefix_len + skipped[1] + 1
        )

    by_bisection = F.aggregate(
        F.lit([1 << bit for bit in reversed(range(30))]),
        F.lit(0),
        extend_prefix,
        suffixes_match,
    )
    is_short = F.octet_length(left) <= _SHORT_WORD_LENGTH
    return (left != right) & F.when(
        is_short, F.levenshtein(left, right, 1) == 1
    ).otherwise(by_bisection)


def _find_one_edit_neighbours(
    vocabulary: DataFrame, vocab_size: int, num_symbols: int
) -> DataFrame:
    """Return distinct pairs of ``word_no`` and an ``other`` word one edit away, with that word's count ``other_n``.

    Most neighbour keys match no bucket, so a Bloom filter drops them before the shuffle.
    """
    buckets = _explode_keys(
        vocabulary, ["word", "n"], ReducedWords.buckets, num_symbols
    ).toDF("other", "other_n", "key")
    buckets = materialize(buckets)
    neighbours = _explode_keys(
        vocabulary, ["word_no"], ReducedWords.neighbours, num_symbols
    )
    if bloom_filter := BloomFilter.of(buckets, ["key"], 2 * vocab_size):
        neighbours = bloom_filter.possible(neighbours, ["key"])
    candidates = neighbours.join(buckets, "key").join(
        vocabulary.select("word_no", "word"), "word_no"
    )
    matches = candidates.where(one_edit_apart(F.col("word"), F.col("other")))
    return matches.select("word_no", "other", "other_n").distinct()


def _explode_keys(
    vocabulary: DataFrame,
    columns: list[str],
    key_fn: Callable[[ReducedWords], Iterator[Keys]],
    num_symbols: int,
) -> DataFrame:
    """Explode each word into one row per join ``key``, keeping the given ``columns``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[span]
            for full_batch in batches
            for span in bounded_slices(full_batch["word"])
        ):
            for rows, keys in key_fn(ReducedWords(batch["word"], num_symbols)):
                yield batch.select(columns).take(rows).append_column(
                    "key", pa.array(keys.view(np.int64))
                )

    return vocabulary.mapInArrow(
        explode_batches,
        vocabulary.select(*columns).schema.toNullable().add("key", "long"),
    )


def _resolve_roots(
    word_forms: DataFrame, max_count_ratio: int, dominance: int
) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Each pass doubles the hops covered. Each hop multiplies the count by at least ``dominance``, bounding chain length.
    """
    roots = word_forms.dropna(subset="form").selectExpr("word", "form AS root")
    hops = 1
    while dominance ** (hops + 1) <= max_count_ratio:
        joined = attach(roots, roots.toDF("root", "further"), ["root"])
        roots = materialize(
            joined.select("word", F.coalesce("further", "root").alias("root"))
        )
        hops = 2 * hops
    return roots
