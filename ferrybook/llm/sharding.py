"""Build shards with the same source distribution using proportional stratified interleaving."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.joins import attach, broadcast_if_small
from ferrybook.operators.ordering import number_rows
from ferrybook.session import materialize


def assign_shards(
    df: DataFrame,
    num_shards: int,
    stratum: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (consecutive within a shard) columns, replacing any with those names.

    The rows of each stratum are shuffled by a seeded hash of ``key``. Row i of n gets the fractional rank
    (i + 0.5) / n, and all rows are sorted by it and split into shards whose sizes differ by at most one. Every
    shard, and every contiguous range of its slots, therefore has the stratum distribution of the full table.

    Null strata and keys are treated like any other value. Duplicate rows are kept, each in its own slot. With fewer
    rows than shards, some shards are empty. Both sorts are range-partitioned, so a large stratum spans partitions.
    All columns go through both shuffles, so pass only those needed in the output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    hashed = materialize(
        df.select(
            F.struct("*").alias("row"),
            F.struct(stratum).alias("stratum"),
            F.xxhash64(F.lit(seed), key).alias("draw"),
            F.xxhash64(F.struct("*").cast("string")).alias("content"),
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    shuffled = number_rows(hashed, ["stratum", "draw", "content", "copy"], "place")
    stratum_stats = shuffled.groupBy("stratum").agg(
        F.min("place").alias("first"), F.count("*").alias("size")
    )
    strata, _ = broadcast_if_small(materialize(stratum_stats))
    ranked = attach(shuffled, strata, ["stratum"]).selectExpr(
        "row", "place", "(place - first + 0.5D) / size AS rank"
    )

    total_rows = strata.agg(F.sum("size")).first()[0] or 1
    shard = F.expr(f"(position - 1) * {num_shards} DIV {total_rows}")
    slot = F.expr(
        f"position - 1 - (shard * {total_rows} + {num_shards - 1}) DIV {num_shards}"
    )
    data_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    sharded = number_rows(ranked, ["rank", "place"], "position").withColumn(
        "shard", shard
    )
    return sharded.select(*data_cols, F.col("shard").cast("int"), slot.alias("slot"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in name order yields its rows in slot order. Large shards are written in parallel.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
