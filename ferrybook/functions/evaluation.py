"""Prevent expensive expressions, such as parsers, from being evaluated more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_pushdown(value: Column) -> Column:
    """Block predicate pushdown on a column. Spark would otherwise inline its expression into each downstream filter."""
    return F.explode(F.array(value))


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once regardless of how often ``fn`` references it."""
    return F.transform(F.array(value), lambda x: fn(x))[0]
