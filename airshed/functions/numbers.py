"""Numeric functions that tolerate null and malformed measurements, even in ANSI mode."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from airshed.functions.columns import ColumnOrName, as_column


def is_finite(number: ColumnOrName) -> Column:
    """Check that `number` is neither NaN nor infinite. Spark orders NaN above every other number."""
    return F.abs(number) < math.inf


def is_valid_reading(value: ColumnOrName) -> Column:
    """Check that a concentration is finite and non-negative."""
    value = as_column(value)
    return (value >= 0) & (value < math.inf)


def parse_number(text: ColumnOrName) -> Column:
    """Parse `text` as a finite number in decimal notation, returning null if it is invalid."""
    text = as_column(text)
    number = text.try_cast("double")
    # The cast alone also accepts Java literals such as "7d", "7f" and "0x7p0".
    return when(is_finite(number) & ~text.rlike("[dDfFxX]"), number)


def varies(number: ColumnOrName) -> Column:
    """Aggregate function: check whether a column has at least two distinct values.

    Variance is unreliable for this: when merged across tasks, it is often not exactly 0 for a constant column.
    """
    return F.min(number) < F.max(number)


def safe_add(terms: Sequence[ColumnOrName]) -> Column:
    """Sum `terms`, treating null as 0."""
    return reduce(operator.add, _fill_nulls_with_zero(terms))


def safe_subtract(terms: Sequence[ColumnOrName]) -> Column:
    """Subtract the remaining `terms` from the first, treating null as 0."""
    return reduce(operator.sub, _fill_nulls_with_zero(terms))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Perform true division, returning null instead of raising on division by zero."""
    return try_divide(numerator, denominator)


def _fill_nulls_with_zero(terms: Sequence[ColumnOrName]) -> list[Column]:
    if isinstance(terms, ColumnOrName):
        raise TypeError("Pass a list of columns, not a single one")
    if not terms:
        raise ValueError("Pass at least one column")
    return [coalesce(term, lit(0)) for term in terms]
