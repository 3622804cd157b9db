"""Rules that compare two tables.

The symmetric rules union both tables and count each side in one aggregation. This scans each table
once and shuffles once, whereas two set differences or an outer join would do both twice. It also
makes the key comparison null-safe.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from airshed.functions.columns import quote
from airshed.operators.joins import anti_join
from airshed.quality.rule import Rule


@dataclass(frozen=True)
class Relationship(Rule):
    """Check referential integrity: every non-null value of the column must exist in `parent_column`.

    `child_where` and `parent_where` filter the two sides first. Violations are the orphan rows.
    """

    column: str
    parent: DataFrame
    parent_column: str
    child_where: Column | str = "true"
    parent_where: Column | str = "true"

    def violations(self, df: DataFrame) -> DataFrame:
        child_df = df.filter(self.child_where).filter(col(self.column).isNotNull())
        parent_df = self.parent.filter(self.parent_where).select(
            col(self.parent_column).alias(self.column)
        )
        return anti_join(child_df, parent_df, [self.column])


@dataclass(frozen=True)
class EqualRowCount(Rule):
    """Check that both tables have the same row count in every group. A missing group counts as 0 rows.

    The output lists every group with `count_a`, `count_b` and `diff_count`. The failure count is the
    sum of the differences.
    """

    other: DataFrame
    group_by: Sequence[str] = ()

    def violations(self, df: DataFrame) -> DataFrame:
        counts_df = _count_by_key_and_side(
            df, self.other, self.group_by, "count_a", "count_b"
        )
        return counts_df.withColumn(
            "diff_count", F.abs(col("count_a") - col("count_b"))
        )

    def failures(self) -> Column:
        return coalesce(F.sum("diff_count"), lit(0))


@dataclass(frozen=True)
class FewerRowsThan(Rule):
    """Check that the table has strictly fewer rows than `other` in every group.

    The output lists every group with both counts and `row_count_delta`: the number of excess rows,
    1 for equal counts, or 0 otherwise. The failure count is the sum of the deltas.
    """

    other: DataFrame
    group_by: Sequence[str] = ()

    def violations(self, df: DataFrame) -> DataFrame:
        counts_df = _count_by_key_and_side(
            df, self.other, self.group_by, "count_our_model", "count_comparison_model"
        )
        excess = col("count_our_model") - col("count_comparison_model")
        return counts_df.withColumn(
            "row_count_delta", when(excess < 0, 0).otherwise(greatest(excess, lit(1)))
        )

    def failures(self) -> Column:
        return coalesce(F.sum("row_count_delta"), lit(0))


@dataclass(frozen=True)
class Equality(Rule):
    """Check that both tables have the same distinct rows in `columns` (default: all of the checked table's).

    Violations are the rows found on only one side, with `which_diff` set to "a_minus_b" or "b_minus_a".
    The failure count is twice the larger of the two sides' violation counts.
    """

    other: DataFrame
    columns: Sequence[str] | None = None

    def violations(self, df: DataFrame) -> DataFrame:
        columns = self.columns or df.columns
        diff_side = when(col("_in_b") == 0, "a_minus_b").when(
            col("_in_a") == 0, "b_minus_a"
        )
        counts_df = _count_by_key_and_side(df, self.other, columns, "_in_a", "_in_b")
        return counts_df.filter(diff_side.isNotNull()).select(
            diff_side.alias("which_diff"), *map(quote, columns)
        )

    def failures(self) -> Column:
        only_in_a = col("which_diff") == "a_minus_b"
        return 2 * greatest(count_if(only_in_a), count_if(~only_in_a))


@dataclass(frozen=True)
class CardinalityEquality(Rule):
    """Check that every value has the same frequency in the column as in `other_column`.

    Violations are the (`value`, `num_rows`) pairs found on only one side.
    """

    column: str
    other: DataFrame
    other_column: str

    def violations(self, df: DataFrame) -> DataFrame:
        left_df = df.select(col(self.column).alias("value"))
        right_df = self.other.select(col(self.other_column).alias("value"))
        return (
            _count_by_key_and_side(left_df, right_df, ["value"], "ours", "theirs")
            .filter(col("ours") != col("theirs"))
            .select("value", explode(array("ours", "theirs")).alias("num_rows"))
            .filter(col("num_rows") > 0)
        )


def _count_by_key_and_side(
    a: DataFrame, b: DataFrame, key: Sequence[str], a_alias: str, b_alias: str
) -> DataFrame:
    key = [quote(name) for name in key]
    combined_df = a.select(*key, lit(True).alias("_from_a")).union(
        b.select(*key, lit(False))
    )
    from_a = col("_from_a")
    return combined_df.groupBy(*key).agg(
        count_if(from_a).alias(a_alias), count_if(~from_a).alias(b_alias)
    )
