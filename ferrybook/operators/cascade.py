"""Exact membership testing for key sets too large to broadcast, given candidates known in advance.

Probing a Bloom filter of the keys with the candidates yields a few false positives. If there are too many to broadcast,
they go into another Bloom filter, whose false positives are computed in turn. Each set is about 0.1% of the size of the
one two levels up. See Larisch et al., "CRLite: A Scalable System for Pushing All TLS Revocations to All Browsers"
(2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.bloom import BloomFilter
from ferrybook.operators.joins import broadcast_size
from ferrybook.session import materialize_with_metrics, get_tuning_setting

MAX_FILTERS = 5

_IS_MEMBER_COLUMN = "_cascade_listed"


@dataclass(frozen=True)
class FilterCascade:
    """Bloom filters that each hold the previous level's false positives. ``mistakes`` holds the last level's."""

    filters: Sequence[BloomFilter]
    mistakes: DataFrame

    @classmethod
    def of(
        cls, base_filter: BloomFilter, members: DataFrame, candidates: DataFrame
    ) -> "FilterCascade | None":
        """Extend ``base_filter``, built from ``members``, into a cascade that is exact for ``candidates``.

        Both DataFrames must contain only the key columns, with matching types. Candidates are scanned once, and each
        task shuffles only the distinct keys that pass. Returns None if the filters together exceed the size limit
        for a single filter.
        """
        key_cols = members.columns
        broadcast_limit = get_tuning_setting(members.sparkSession, "broadcastBytes")
        positives = base_filter.possible(candidates, key_cols).withColumn(
            _IS_MEMBER_COLUMN, F.lit(False)
        )
        grouped = positives.union(
            members.withColumn(_IS_MEMBER_COLUMN, F.lit(True))
        ).groupBy(*key_cols)
        pending_df = (
            grouped.agg(F.bool_or(_IS_MEMBER_COLUMN).alias(_IS_MEMBER_COLUMN))
            .where(~F.col(_IS_MEMBER_COLUMN))
            .drop(_IS_MEMBER_COLUMN)
        )
        filters, level_members = [base_filter], members
        while True:
            false_positives, metrics = materialize_with_metrics(
                pending_df,
                count=F.count("*"),
                size=broadcast_size(pending_df, key_cols),
            )
            if metrics["size"] <= broadcast_limit:
                return cls(filters, false_positives)
            salted_keys = _salt_keys(list(map(F.col, key_cols)), len(filters))
            used_bytes = sum(f.bytes for f in filters)
            if len(filters) == MAX_FILTERS or not (
                bloom := BloomFilter.of(
                    false_positives, salted_keys, metrics["count"], used_bytes
                )
            ):
                return None
            filters.append(bloom)
            pending_df = bloom.possible(level_members, salted_keys)
            level_members = false_positives

    def exclude(self, df: DataFrame, keys: Sequence[Column]) -> DataFrame:
        """Anti-join ``df`` against the members without a shuffle. Every key must have been among the candidates."""
        flag_cols = [f"_cascade_passes_{level}" for level in range(len(self.filters))]
        for level, (bloom, flag_col) in enumerate(zip(self.filters, flag_cols)):
            df = bloom.marked(df, _salt_keys(keys, level), flag_col)
        join_condition = [
            key.eqNullSafe(F.col(name))
            for key, name in zip(keys, self.mistakes.columns)
        ]
        df = df.join(
            F.broadcast(self.mistakes.withColumn(_IS_MEMBER_COLUMN, F.lit(True))),
            join_condition,
            "left",
        )
        is_member = F.col(_IS_MEMBER_COLUMN).isNotNull()
        for flag_col in reversed(flag_cols):
            is_member = F.col(flag_col) & ~is_member
        return df.where(~is_member).drop(
            _IS_MEMBER_COLUMN, *flag_cols, *self.mistakes.columns
        )


def _salt_keys(keys: Sequence[Column], level: int) -> Sequence[Column]:
    """Salt keys by level so hash collisions don't repeat. Add null indicators, since Spark's hash skips nulls."""
    return [F.lit(level), *keys, *map(F.isnull, keys)] if level else keys
