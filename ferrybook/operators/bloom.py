"""Blocked Bloom filter stored as a DataFrame, built and probed with only built-in Spark functions.

Each key sets one bit in each of the eight words of one block; see Putze et al., "Cache-, Hash- and Space-Efficient
Bloom Filters" (2007). Each block is one row. Building takes one aggregation, and probing takes one broadcast join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.session import materialize, get_tuning_setting

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
# Gives a false positive rate of about one third. Below this, the filter is not worth the broadcast cost.
MIN_BITS_PER_KEY = 4

_MIGHT_CONTAIN_COLUMN = "_bloom_passes"
_WORD_COLUMNS = [f"_bloom_word_{i}" for i in range(8)]
_BIT_MASK_EXPRS = [
    f"shiftleft(1L, int(shiftright(_bloom_hash, {6 * i}) & 63))"
    for i in range(len(_WORD_COLUMNS))
]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
# Broadcast size per block: its words, its index and Spark's hash table overhead.
_BLOCK_BYTES = 112


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter holding the materialized non-empty ``blocks`` and the total block count, ``size``.

    Keys are hashed without casting, so probe keys must have exactly the same types as the inserted keys.
    """

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[Column | str],
        num_keys: int,
        used_bytes: int = 0,
    ) -> "BloomFilter | None":
        """Build a filter for about ``num_keys`` distinct keys, or return None if ``bloomFilterBytes`` is too small.

        ``used_bytes`` is the part of that budget already taken by other filters used alongside this one.
        """
        max_blocks = (
            get_tuning_setting(df.sparkSession, "bloomFilterBytes") - used_bytes
        ) // _BLOCK_BYTES
        num_blocks = min(
            math.ceil(max(num_keys, 1) * BITS_PER_KEY / _BLOCK_BITS), max_blocks
        )
        if num_blocks * _BLOCK_BITS < max(num_keys, 1) * MIN_BITS_PER_KEY:
            return None
        word_aggs = [
            F.expr(f"bit_or({mask}) AS {word}")
            for word, mask in zip(_WORD_COLUMNS, _BIT_MASK_EXPRS)
        ]
        return cls(
            materialize(
                _add_bloom_hashes(df, keys, num_blocks)
                .groupBy("_bloom_block")
                .agg(*word_aggs)
            ),
            num_blocks,
        )

    @property
    def bytes(self) -> int:
        """Upper bound on the broadcast size in bytes."""
        return self.size * _BLOCK_BYTES

    def possible(self, df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Return rows whose key might be in the filter, including false positives. Does not shuffle."""
        return (
            self.marked(df, keys, _MIGHT_CONTAIN_COLUMN)
            .where(_MIGHT_CONTAIN_COLUMN)
            .drop(_MIGHT_CONTAIN_COLUMN)
        )

    def impossible(self, df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Return rows whose key is definitely not in the filter (the complement of ``possible``)."""
        return (
            self.marked(df, keys, _MIGHT_CONTAIN_COLUMN)
            .where(~F.col(_MIGHT_CONTAIN_COLUMN))
            .drop(_MIGHT_CONTAIN_COLUMN)
        )

    def marked(
        self, df: DataFrame, keys: Sequence[Column | str], output_col: str
    ) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether each row's key might be in the filter."""
        blocks = F.broadcast(
            self.blocks.withColumnRenamed("_bloom_block", "_bloom_found")
        )
        joined_df = _add_bloom_hashes(df, keys, self.size).join(
            blocks, F.expr("_bloom_block = _bloom_found"), "left"
        )
        all_bits_set = " AND ".join(
            f"({word} & {mask}) <> 0"
            for word, mask in zip(_WORD_COLUMNS, _BIT_MASK_EXPRS)
        )
        flagged_df = joined_df.withColumn(
            output_col, F.expr(f"({all_bits_set}) IS TRUE")
        )
        return flagged_df.drop(
            "_bloom_block", "_bloom_hash", "_bloom_found", *_WORD_COLUMNS
        )


def _add_bloom_hashes(
    df: DataFrame, keys: Sequence[Column | str], num_blocks: int
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    return df.withColumns(
        {
            "_bloom_block": F.pmod(key_hash, F.lit(num_blocks)),
            "_bloom_hash": F.xxhash64(key_hash),
        }
    )
