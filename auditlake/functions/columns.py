"""Shared helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition, or ``otherwise``."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none match."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in conditions.items()]
    )


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over a group, optionally filtered by ``where``, returning 0 instead of null."""
    value = as_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))
