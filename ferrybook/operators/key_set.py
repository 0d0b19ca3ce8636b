"""Filter a large table by the keys of a batch, using the cheapest safe join strategy.

The strategy depends only on the measured size of the keys; every strategy returns the same rows.

- Small key sets are broadcast, so the table is not shuffled.
- Larger key sets are broadcast as a Bloom filter. Only table rows that pass it are shuffled for the exact join; the
  rest bypass the join. This scans the table twice, but shuffles little more than the batch.
- A merge also eliminates the filter's false positives using only the table's key columns. It then scans the full rows
  once, without shuffling them.
- Key sets too large for an effective filter fall back to a shuffle join.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.bloom import BloomFilter
from ferrybook.operators.cascade import FilterCascade
from ferrybook.operators.joins import Key, broadcast_size
from ferrybook.session import materialize_with_metrics, get_tuning_setting

_FOUND_COLUMN = "_key_found"


class KeySet:
    """The values of ``keys`` in ``batch``, given its row ``count`` and the keys' broadcast ``size`` in bytes.

    Keys containing a null never match unless ``match_null`` is set. The batch and any DataFrame filtered against it
    are read more than once, so both should be materialized.
    """

    def __init__(
        self,
        batch: DataFrame,
        keys: Sequence[Key],
        match_null: bool,
        count: int,
        size: int,
    ) -> None:
        self.batch = batch
        self.match_null = match_null
        self.count = count
        self._keys, self._size = _alias_keys(keys), size
        self._filters: dict[str, BloomFilter | None] = {}

    @classmethod
    def of(
        cls, batch: DataFrame, keys: Sequence[Key], match_null: bool = False
    ) -> "KeySet":
        """Build a key set from an already materialized batch, measuring its row count and key size."""
        return cls(
            batch,
            keys,
            match_null,
            *batch.agg(F.count("*"), broadcast_size(batch, keys)).first(),
        )

    @classmethod
    def storing(
        cls, batch: DataFrame, keys: Sequence[Key], match_null: bool = False
    ) -> "KeySet":
        """Materialize a batch and measure its keys in the same job."""
        materialized_df, metrics = materialize_with_metrics(
            batch, count=F.count("*"), size=broadcast_size(batch, keys)
        )
        return cls(materialized_df, keys, match_null, **metrics)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set. Duplicate keys in the batch do not duplicate rows."""
        if not (prefilter := self._screen(df)):
            return self._joined(df, "left_semi")
        bloom, keys = prefilter
        return self._looked_up(bloom.possible(df, keys), found=True)

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        if not (prefilter := self._screen(df)):
            return self._joined(df, "left_anti")
        bloom, keys = prefilter
        return bloom.impossible(df, keys).union(
            self._looked_up(bloom.possible(df, keys), found=False)
        )

    def exclude_in_place(self, df: DataFrame) -> DataFrame:
        """Like ``exclude``, but use a single scan that preserves partitioning if the filters fit their size limit.

        The keys may be read eagerly, so ``df`` must not change until the result has been consumed.
        """
        if prefilter := self._screen(df):
            bloom, keys = prefilter
            candidates_df = df.select(*keys).toDF(*self._keys)
            members_df = self._listed[0].select(
                *[F.col(key.name).cast(key.dataType) for key in candidates_df.schema]
            )
            if cascade := FilterCascade.of(bloom, members_df, candidates_df):
                return cascade.exclude(df, keys)
        return self.exclude(df)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter to a superset of the rows ``keep`` returns, without a shuffle. Use before joining to the batch."""
        if self._listed[1] is None:
            return self._joined(df, "left_semi")
        prefilter = self._screen(df)
        return prefilter[0].possible(df, prefilter[1]) if prefilter else df

    @cached_property
    def _listed(self) -> tuple[DataFrame, int | None]:
        """The keys with a broadcast hint and None or, if too large to broadcast, the distinct keys and their count.

        A large batch may have few distinct keys, so its size is measured again after deduplication.
        """
        threshold = get_tuning_setting(self.batch.sparkSession, "broadcastBytes")
        keys_df = self._keys_of(self.batch)
        keys_df = keys_df if self.match_null else keys_df.dropna()
        if self._size <= threshold:
            return F.broadcast(keys_df), None
        size = broadcast_size(keys_df, keys_df.columns)
        distinct_df, metrics = materialize_with_metrics(
            keys_df.distinct(), count=F.count("*"), size=size
        )
        return (
            (F.broadcast(distinct_df), None)
            if metrics["size"] <= threshold
            else (distinct_df, metrics["count"])
        )

    def _screen(self, df: DataFrame) -> tuple[BloomFilter, list[Column]] | None:
        """Return a Bloom filter and its probe columns, if applicable. Both sides are hashed in their common type."""
        keys_df, count = self._listed
        if count is None:
            return None
        common_schema = self._keys_of(df).union(keys_df).schema
        types = common_schema.simpleString()
        # Strings that are equal under a collation may hash differently.
        if " collate " in types:
            return None
        if types not in self._filters:
            self._filters[types] = BloomFilter.of(
                keys_df,
                [F.col(key.name).cast(key.dataType) for key in common_schema],
                count,
            )
        bloom = self._filters[types]
        return bloom and (
            bloom,
            [self._keys[key.name].cast(key.dataType) for key in common_schema],
        )

    def _looked_up(self, candidates_df: DataFrame, found: bool) -> DataFrame:
        """Filter with a left join, as Spark would push a semi/anti join below the Bloom filter and shuffle all rows."""
        joined_df = self._joined(candidates_df, "left")
        return joined_df.where(F.col(_FOUND_COLUMN).eqNullSafe(True) == found).drop(
            _FOUND_COLUMN, *self._keys
        )

    def _joined(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = [
            key.eqNullSafe(F.col(name)) for name, key in self._keys.items()
        ]
        return df.join(
            self._listed[0].withColumn(_FOUND_COLUMN, F.lit(True)), join_condition, how
        )

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return df.select(*[key.alias(name) for name, key in self._keys.items()])


def _alias_keys(keys: Sequence[Key]) -> dict[str, Column]:
    return {
        f"_key_{index}": F.col(key) if isinstance(key, str) else key
        for index, key in enumerate(keys)
    }
