"""Small general-purpose column helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Return a Column given either a Column or a column name, as Spark's built-ins accept."""
    return F.col(col) if isinstance(col, str) else col


def first_non_empty(*cols: ColumnOrName, default: str = "") -> Column:
    """Return the first value that is neither null nor an empty string, else ``default``."""
    empty = F.lit("")
    return F.coalesce(*(F.nullif(col, empty) for col in cols), F.lit(default))


def first_matching_label(
    conditions: Mapping[str, Column | str], default: str | None = None
) -> Column:
    """Return the label of the first true condition. Conditions may be SQL strings."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(_as_condition(condition), label)
    for label, condition in remaining:
        case_expr = case_expr.when(_as_condition(condition), label)
    return case_expr.otherwise(default)


def all_matching_labels(conditions: Mapping[str, Column | str]) -> Column:
    """Return an array of the labels of all true conditions. Conditions may be SQL strings."""
    labels = (
        F.when(_as_condition(condition), label)
        for label, condition in conditions.items()
    )
    return F.array_compact(F.array(*labels))


def prevent_inlining(col: Column) -> Column:
    """Wrap an expensive expression so the optimizer cannot inline it into downstream filters."""
    return F.explode(F.array(col))


def order_string_keys_last(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the join or grouping keys with string columns last, to speed up sorting.

    Spark sorts on an eight-byte prefix of the first key and compares full rows only on ties. An id
    prefix resolves nearly every comparison, while a low-cardinality tenant or kind rarely does.
    """
    dtypes = dict(df.dtypes)
    return sorted(keys, key=lambda name: dtypes[name] == "string")


def _as_condition(condition: Column | str) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition
