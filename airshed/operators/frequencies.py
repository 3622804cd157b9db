"""Exact value counts and histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc,
    lit,
    row_number,
    width_bucket,
)

from airshed.functions.columns import ColumnOrName, as_column


def value_counts(
    df: DataFrame,
    column: ColumnOrName,
    where: Column | str | None = None,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Count rows (`n_records`) per distinct `value` of a column, including null, most frequent first.

    `order_by` overrides the sort order and may use `value`, `n_records` or any aggregate of `df`.
    Ties are broken by ascending value.
    """
    filtered_df = df if where is None else df.filter(where)
    counts_df = filtered_df.groupBy(as_column(column).alias("value")).agg(
        count("*").alias("n_records")
    )
    return counts_df.orderBy(
        *(order_by or [desc("n_records")]), asc_nulls_last("value")
    )


def top_values(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most frequent values in `counts_df`, ranked by `position`.

    The limit is applied first, so only those rows reach the single-partition window.
    """
    sort_exprs = [desc("n_records"), asc_nulls_last("value")]
    position = row_number().over(Window.orderBy(*sort_exprs))
    return (
        counts_df.orderBy(*sort_exprs)
        .limit(limit)
        .select(position.alias("position"), "*")
    )


def histogram(
    df: DataFrame,
    column: ColumnOrName,
    minimum: float,
    maximum: float,
    num_buckets: int,
    group_by: Sequence[ColumnOrName] = (),
    name: str = "row_count",
) -> DataFrame:
    """Count rows per group and equal-width `bucket`.

    Buckets are numbered from 1 and include their lower bound. Values below `minimum` go to bucket 0,
    values at or above `maximum` to bucket `num_buckets + 1`, and null and NaN to a null bucket.
    """
    if num_buckets <= 0 or minimum >= maximum:
        raise ValueError(
            "A histogram needs at least one bucket and a minimum below its maximum"
        )
    bucket = width_bucket(column, lit(minimum), lit(maximum), num_buckets)
    return df.groupBy(*group_by, bucket.alias("bucket")).agg(count("*").alias(name))
