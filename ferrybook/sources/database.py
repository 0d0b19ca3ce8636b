"""Parallel JDBC reads from a relational database."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from numbers import Number

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrybook.session import is_local

URL_SETTING = "spark.ferrybook.jdbcUrl"


@dataclass(frozen=True)
class JdbcConfig:
    """A JDBC URL, options such as ``user`` and ``password``, and the maximum number of concurrent connections."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def spark_options(self) -> dict[str, str]:
        defaults = {"url": self.url, "preferTimestampNTZ": "true", "fetchsize": "10000"}
        return {**defaults, "numPartitions": str(self.connections), **self.options}


def get_scratch_database(spark: SparkSession) -> tuple[JdbcConfig, str]:
    """Return the JDBC config for a scratch database and a unique table name.

    The URL comes from ``spark.ferrybook.jdbcUrl``. If that is unset, a local session falls back to Spark's
    embedded Derby, which needs no server but is visible only within its own process.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url is None and not is_local(spark):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    return (
        JdbcConfig(url or "jdbc:derby:memory:ferrybook;create=true"),
        f"ferrybook_{uuid.uuid4().hex[:12]}",
    )


def read_query(
    spark: SparkSession, config: JdbcConfig, query: str, split_column: str | None = None
) -> DataFrame:
    """Run a query in the database's SQL dialect and return each row exactly once.

    ``split_column`` is a numeric, date or timestamp column, quoted as the database requires. If given, the read is
    partitioned into ranges with similar row counts, using quantiles from an initial scan of only that column.
    The first and last ranges are unbounded, and nulls are read separately. Rows with the same value are never
    split across partitions, so prefer a unique column.
    """
    subquery = f"({query}) source_rows"

    def load(table: str, **partition_options: object) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**config.spark_options(), dbtable=table, **partition_options)
            .load()
        )

    if split_column is None:
        return load(subquery)
    bounds_query = f"(SELECT MIN({split_column}) low_end, MAX({split_column}) high_end FROM {subquery}) bounds"
    lower_bound, upper_bound = load(bounds_query).first()
    if lower_bound is None:
        return load(subquery)
    source_df = load(
        subquery,
        partitionColumn=split_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
    )
    probabilities = [
        index / config.connections for index in range(1, config.connections)
    ] or [0.0]
    quantiles = source_df.agg(
        F.percentile_approx(source_df[split_column.strip('"`[]')], probabilities)
    ).first()[0]
    splits = [
        value if isinstance(value, Number) else f"'{value}'"
        for value in sorted(set(quantiles or [lower_bound]))
    ]
    predicates = [
        f"{split_column} > {start} AND {split_column} <= {end}"
        for start, end in pairwise(splits)
    ]
    predicates += [
        f"{split_column} <= {splits[0]}",
        f"{split_column} > {splits[-1]}",
        f"{split_column} IS NULL",
    ]
    df = spark.read.jdbc(
        config.url, subquery, predicates=predicates, properties=config.spark_options()
    )
    return df.coalesce(config.connections)
