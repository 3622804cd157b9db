"""Helpers for converting arguments to Spark columns."""

import operator
from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, when

ColumnOrName = Column | str


def quote(name: str) -> str:
    """Quote `name` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def as_expression(expression: Column | str) -> Column:
    """Convert a SQL expression string to a Column, or return a Column unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def as_literal(value: Any) -> Column:
    """Convert a constant to a literal, or pass a Column through. Naive datetimes become `timestamp_ntz`."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return lit(value.isoformat()).cast("timestamp_ntz")
    return lit(value)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(
    cases: Iterable[tuple[Column, str]], otherwise: str | None = None
) -> Column:
    """Return the label of the first case whose condition is true, or `otherwise` if none matches."""
    labels = [when(condition, label) for condition, label in cases]
    return coalesce(*labels, lit(otherwise).cast("string"))
