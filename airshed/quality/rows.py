"""Row-level rules. Nulls pass every rule except `NotNull`."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnan, when
from pyspark.sql.types import DoubleType, FloatType

from airshed.functions.columns import any_of, as_expression, as_literal
from airshed.quality.rule import RowRule


@dataclass(frozen=True)
class NotNull(RowRule):
    """Check that the column contains no nulls."""

    column: str

    def broken(self, df: DataFrame) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange(RowRule):
    """Check that the column is within a range. Each bound may be a literal, a column, or omitted."""

    column: str
    minimum: Any = None
    maximum: Any = None
    inclusive: bool = True

    def broken(self, df: DataFrame) -> Column:
        value, out_of_range = col(self.column), []
        if self.minimum is not None:
            bound = as_literal(self.minimum)
            out_of_range.append(value < bound if self.inclusive else value <= bound)
        if self.maximum is not None:
            bound = as_literal(self.maximum)
            out_of_range.append(value > bound if self.inclusive else value >= bound)
            # NaN compares greater than any bound, but many writers omit it from Parquet statistics, so
            # predicate pushdown on the comparison alone could skip a row group that contains NaN.
            if isinstance(df.select(value).schema[0].dataType, DoubleType | FloatType):
                out_of_range.append(isnan(value) & bound.isNotNull())
        return any_of(out_of_range)


@dataclass(frozen=True)
class ExpressionIsTrue(RowRule):
    """Check that a condition is never false.

    If `column` is set, the condition is a SQL fragment appended to the column name, such as "> 0".
    """

    condition: Column | str
    column: str | None = None

    def broken(self, df: DataFrame) -> Column:
        return ~as_expression(
            f"{self.column} {self.condition}" if self.column else self.condition
        )


@dataclass(frozen=True)
class NotEmptyString(RowRule):
    """Check that the column has no empty strings. With `trim`, values are checked and reported trimmed."""

    column: str
    trim: bool = True

    def broken(self, df: DataFrame) -> Column:
        return self._text() == ""

    def violations(self, df: DataFrame) -> DataFrame:
        return super().violations(df).withColumn(self.column, self._text())

    def _text(self) -> Column:
        return F.trim(self.column) if self.trim else col(self.column)


@dataclass(frozen=True)
class _ValueListRule(RowRule):
    """Base class for rules on a list of values. Each distinct invalid value counts as one failure."""

    column: str
    values: Sequence[Any]

    def tally(self, is_violation: Column) -> Column:
        return count_distinct(when(is_violation, col(self.column)))

    def _listed(self) -> Column:
        return col(self.column).isin([as_literal(value) for value in self.values])

    def _offenders(self, df: DataFrame) -> DataFrame:
        return df.filter(self.broken(df)).select(col(self.column).alias("value_field"))


class AcceptedValues(_ValueListRule):
    """Check that the column contains only listed values. Violations contain `value_field` and its `n_records`."""

    def broken(self, df: DataFrame) -> Column:
        return col(self.column).isNotNull() & ~self._listed()

    def violations(self, df: DataFrame) -> DataFrame:
        return (
            self._offenders(df)
            .groupBy("value_field")
            .agg(count("*").alias("n_records"))
        )


class NotAcceptedValues(_ValueListRule):
    """Check that the column contains no listed value. Violations are the distinct matches, as `value_field`."""

    def broken(self, df: DataFrame) -> Column:
        return self._listed()

    def violations(self, df: DataFrame) -> DataFrame:
        return self._offenders(df).distinct()
