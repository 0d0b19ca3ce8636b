"""Helpers for conforming DataFrame columns to the schema of a target table, file or service."""

from collections.abc import Callable, Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
)

from ferrybook.functions.text import empty_to_null


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of ``names`` is not a column of ``rows``."""
    available = rows.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(f"Unknown fields {missing}; the rows have {available}")


def conform(rows: DataFrame, schema: StructType, strict: bool = False) -> DataFrame:
    """Select and cast columns to ``schema``, matching names case-insensitively. Extra columns are dropped.

    Missing columns are filled with null, or raise ``ValueError`` if ``strict`` is set.
    """
    cols_by_name = {name.lower(): F.col(quoted(name)) for name in rows.columns}
    missing = [name for name in schema.names if name.lower() not in cols_by_name]
    if missing and strict:
        raise ValueError(f"The rows lack the fields {missing}")
    return rows.select(
        *[
            cols_by_name.get(f.name.lower(), F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        ]
    )


def cast_like(rows: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to ``schema``, matching by position."""
    if len(rows.columns) != len(schema):
        raise ValueError(f"Cannot fill the columns {schema.names} from {rows.columns}")
    return conform(rows.toDF(*schema.names), schema)


def select_allowed_columns(rows: DataFrame, allowed: Collection[str]) -> DataFrame:
    """Keep only the ``allowed`` columns that exist in ``rows``, preserving the input column order."""
    return rows.drop(*[name for name in rows.columns if name not in allowed])


def lower_case_names(rows: DataFrame) -> DataFrame:
    """Lowercase all column names. Raise ``ValueError`` if the resulting names collide."""
    names = [name.lower() for name in rows.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"The names {rows.columns} clash in lower case")
    return rows.toDF(*names)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def map_columns(
    rows: DataFrame,
    types: type[DataType] | tuple[type[DataType], ...],
    func: Callable[[Column], Column],
) -> DataFrame:
    """Apply ``func`` to every column of the given types."""
    names = [field.name for field in rows.schema if isinstance(field.dataType, types)]
    return rows.withColumns({name: func(F.col(quoted(name))) for name in names})


def empty_values_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings, arrays and maps with null. Zero and false are unchanged."""
    rows = map_columns(
        rows, (ArrayType, MapType), lambda value: F.when(F.size(value) > 0, value)
    )
    return map_columns(rows, StringType, empty_to_null)


def infinities_to_zero(rows: DataFrame) -> DataFrame:
    """Replace infinities with 0, since JSON cannot represent them. NaN and null are unchanged."""
    return map_columns(
        rows,
        (FloatType, DoubleType),
        lambda value: F.when(F.abs(value) == float("inf"), 0).otherwise(value),
    )
