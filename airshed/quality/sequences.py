"""Rules that compare adjacent rows. They scale to skewed groups and to ungrouped tables."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_add, try_add

from airshed.functions.columns import as_expression
from airshed.functions.text import to_identifier
from airshed.operators.neighbours import NEXT, PREVIOUS, filter_by_neighbour
from airshed.quality.rule import Rule

# How a range's upper bound must compare with the next lower bound, for each setting of `gaps`.
_GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


@dataclass(frozen=True)
class SequentialValues(Rule):
    """Check that the sorted values in each group increase by `step`, in time units of `period` if it is set.

    Gaps and duplicates fail; nulls and a group's first value pass. Violations contain the grouping
    columns, the value and `previous_<column>`.
    """

    column: str
    step: int | float = 1
    period: str | None = None
    group_by: Sequence[str] = ()

    def violations(self, df: DataFrame) -> DataFrame:
        values_df = df.select(*self.group_by, self.column).filter(
            col(self.column).isNotNull()
        )
        invalid_df = filter_by_neighbour(
            values_df,
            self.group_by,
            [self.column],
            self.column,
            PREVIOUS,
            self._off_step,
        )
        previous_value = col("neighbour.value").alias(
            f"previous_{to_identifier(self.column)}"
        )
        return invalid_df.select(*self.group_by, self.column, previous_value)

    def _off_step(self, previous_row: Column) -> Column:
        if self.period is None:
            expected = try_add(previous_row["value"], lit(self.step))
        else:
            expected = timestamp_add(self.period, lit(self.step), previous_row["value"])
        return previous_row.isNotNull() & ~col(self.column).eqNullSafe(expected)


@dataclass(frozen=True)
class MutuallyExclusiveRanges(Rule):
    """Check that the ranges in each group have valid bounds and that none overlaps the next.

    The bounds are columns or SQL expressions; a null bound fails. `gaps` sets whether gaps between
    adjacent ranges are "allowed", "not_allowed" or "required". `identify_by` lists tie-breaker columns
    for equal ranges. Violations contain those columns, the grouping columns, `lower_bound`,
    `upper_bound`, `next_lower_bound` and the boolean flags `bounds_ok` and `next_ok`.
    """

    lower: Column | str
    upper: Column | str
    group_by: Sequence[str] = ()
    gaps: str = "allowed"
    allow_zero_length: bool = False
    identify_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.gaps not in _GAP_RULES:
            raise ValueError(
                f"gaps must be one of {list(_GAP_RULES)}, not {self.gaps!r}"
            )

    def violations(self, df: DataFrame) -> DataFrame:
        ranges_df = df.select(
            *self.identify_by,
            *self.group_by,
            as_expression(self.lower).alias("lower_bound"),
            as_expression(self.upper).alias("upper_bound"),
        )
        invalid_df = filter_by_neighbour(
            ranges_df,
            self.group_by,
            ["lower_bound", "upper_bound", *self.identify_by],
            "lower_bound",
            NEXT,
            lambda next_row: ~(self._bounds_ok() & self._next_ok(next_row)),
        )
        return invalid_df.select(
            *ranges_df.columns,
            col("neighbour.value").alias("next_lower_bound"),
            self._bounds_ok().alias("bounds_ok"),
            self._next_ok(col("neighbour")).alias("next_ok"),
        )

    def _bounds_ok(self) -> Column:
        compare = operator.le if self.allow_zero_length else operator.lt
        return compare(col("lower_bound"), col("upper_bound")).eqNullSafe(True)

    def _next_ok(self, next_row: Column) -> Column:
        is_gap_valid = _GAP_RULES[self.gaps](col("upper_bound"), next_row["value"])
        return next_row.isNull() | is_gap_valid.eqNullSafe(True)
