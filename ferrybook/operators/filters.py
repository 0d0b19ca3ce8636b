"""Declarative row filters defined by a field, an operator and values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import eq, ge, gt, le, lt, ne, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.fields import require_columns

# Maps each operator to (number of values, predicate). None means any number of values.
_OPERATORS = {
    "=": (1, eq),
    "<>": (1, ne),
    "!=": (1, ne),
    "<": (1, lt),
    "<=": (1, le),
    ">": (1, gt),
    ">=": (1, ge),
    "between": (2, lambda column, low, high: column.between(low, high)),
    "in": (None, lambda column, *values: column.isin(*values)),
    "is null": (0, F.isnull),
    "is not null": (0, F.isnotnull),
}


@dataclass(frozen=True)
class FieldFilter:
    """Predicate on a single field. Values are strings cast to the field's type; nulls match only ``is null``."""

    field: str
    operator: str
    value: str | Sequence[str] = ()

    def condition(self, df: DataFrame) -> Column:
        """Build the filter condition as a comparison with literals, which allows predicate pushdown."""
        require_columns(df, [self.field])
        if self.operator.lower() not in _OPERATORS:
            raise ValueError(
                f"Unknown operator {self.operator!r}; use one of {list(_OPERATORS)}"
            )
        arity, predicate = _OPERATORS[self.operator.lower()]
        values = [self.value] if isinstance(self.value, str) else self.value
        if arity not in (None, len(values)):
            raise ValueError(
                f"Operator {self.operator!r} takes {arity} values, not {len(values)}"
            )
        field_type = df.schema[self.field].dataType
        return predicate(
            F.col(self.field), *[F.lit(value).cast(field_type) for value in values]
        )

    def apply(self, df: DataFrame) -> DataFrame:
        return df.where(self.condition(df))


def match_filters(df: DataFrame, filters: Mapping[str, FieldFilter]) -> DataFrame:
    """Return each row once per matching filter, tagged with ``filter_name``, in a single scan."""
    conditions = {
        name: field_filter.condition(df) for name, field_filter in filters.items()
    }
    matched_names = F.array(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return (
        df.where(reduce(or_, conditions.values()))
        .select(F.explode(matched_names).alias("filter_name"), "*")
        .dropna(subset="filter_name")
    )
