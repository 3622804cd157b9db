"""Aggregate rules on groups of rows. Without `group_by`, the whole table is one group.

Each rule is a single aggregation with fixed-size state per group, so partial aggregation reduces
skewed groups before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_add, try_divide, when

from airshed.functions.columns import ColumnOrName, as_literal
from airshed.functions.times import day_of, utc_now
from airshed.quality.rule import Rule


@dataclass(frozen=True)
class Unique(Rule):
    """Check that non-null values are unique. Violations contain `unique_field` and its `n_records`."""

    column: str

    def violations(self, df: DataFrame) -> DataFrame:
        value = col(self.column)
        return _find_duplicate_keys(
            df.filter(value.isNotNull()), [value.alias("unique_field")], "n_records"
        )


@dataclass(frozen=True)
class UniqueCombination(Rule):
    """Check that the columns form a unique key, treating nulls as equal. Violations are the duplicate keys."""

    columns: Sequence[ColumnOrName]

    def violations(self, df: DataFrame) -> DataFrame:
        return _find_duplicate_keys(df, self.columns, "_rows").drop("_rows")


@dataclass(frozen=True)
class AtLeastOne(Rule):
    """Check that every group has a non-null value in the column. An empty table fails unless `group_by` is set."""

    column: str
    group_by: Sequence[ColumnOrName] = ()

    def violations(self, df: DataFrame) -> DataFrame:
        counts_df = df.groupBy(*self.group_by).agg(count(self.column).alias("n_values"))
        return counts_df.filter(col("n_values") == 0)


@dataclass(frozen=True)
class NotConstant(Rule):
    """Check that no group has exactly one distinct value in the column. Nulls are ignored."""

    column: str
    group_by: Sequence[ColumnOrName] = ()

    def violations(self, df: DataFrame) -> DataFrame:
        # min == max implies a single distinct value and avoids the extra shuffle of a distinct count.
        n_distinct = when(
            F.min(self.column) == F.max(self.column), lit(1).cast("bigint")
        )
        return (
            df.groupBy(*self.group_by)
            .agg(n_distinct.alias("n_distinct"))
            .filter(col("n_distinct") == 1)
        )


@dataclass(frozen=True)
class NotNullProportion(Rule):
    """Check that the column's non-null proportion is within the inclusive bounds in every group."""

    column: str
    at_least: float
    at_most: float = 1.0
    group_by: Sequence[ColumnOrName] = ()

    def violations(self, df: DataFrame) -> DataFrame:
        proportion = try_divide(count(self.column), count("*"))
        proportions_df = df.groupBy(*self.group_by).agg(
            proportion.alias("not_null_proportion")
        )
        return proportions_df.filter(
            ~col("not_null_proportion").between(self.at_least, self.at_most)
        )


@dataclass(frozen=True)
class Recency(Rule):
    """Check that each group's latest timestamp is at most `age` periods before `as_of` (default: now in UTC).

    With `by_date`, both sides are truncated to dates. Violations contain `most_recent` and `threshold`.
    """

    column: str
    period: str
    age: int
    as_of: datetime | None = None
    by_date: bool = False
    group_by: Sequence[ColumnOrName] = ()

    def violations(self, df: DataFrame) -> DataFrame:
        latest = F.max(self.column)
        threshold = timestamp_add(
            self.period, lit(-self.age), as_literal(self.as_of or utc_now())
        )
        if self.by_date:
            latest = day_of(latest)
            threshold = day_of(threshold)
        return (
            df.groupBy(*self.group_by)
            .agg(latest.alias("most_recent"), threshold.alias("threshold"))
            .filter(col("most_recent") < col("threshold"))
        )


def _find_duplicate_keys(
    df: DataFrame, key: Sequence[ColumnOrName], count_alias: str
) -> DataFrame:
    return (
        df.groupBy(*key).agg(count("*").alias(count_alias)).filter(col(count_alias) > 1)
    )
