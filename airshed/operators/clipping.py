"""Iterative outlier removal (sigma clipping) across many groups at once."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, greatest, least, lit, sqrt, try_divide

from airshed.operators.joins import lookup_join
from airshed.operators.union import union_all
from airshed.scratch import Workspace, materialize

# Floating-point tolerances for the clipping threshold: summation error, relative to the threshold,
# and the error of representing decimals as doubles, relative to the values.
_SUM_ERROR, _VALUE_ERROR = 1e-11, 1e-15


def sigma_clip(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    sigmas: float = 3.0,
    max_passes: int = 10,
) -> DataFrame:
    """Compute summary statistics per group after iteratively removing outliers. Values must be finite.

    Each pass removes values more than `sigmas` sample standard deviations from the mean of the
    remaining values. Values at the threshold, within rounding error, are retained. A group finishes
    when a pass removes nothing, or after `max_passes`. The result has the initial count (`readings`), the
    final `kept`, `min_value`, `max_value` and `mean_value`, and the number of `passes` that removed values.

    The input is scanned once to count rows per group and value. The retained values always form an
    interval, so each pass aggregates those counts once and writes only one row per active group.
    """
    if sigmas < 1:
        raise ValueError("Below one standard deviation a pass could remove every value")
    # Centre the sums on the previous mean to avoid catastrophic cancellation in the variance of large values.
    value, weight = col("value"), col("count")
    offset = value - col("centre")
    n = F.sum(weight)
    offset_sum = F.sum(weight * offset)
    sum_squares = F.sum(weight * offset * offset)
    stddev = sqrt(
        greatest(try_divide(sum_squares - offset_sum * offset_sum / n, n - 1), lit(0.0))
    )
    agg_exprs = [
        first("readings").alias("readings"),
        n.alias("kept"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        (first("centre") + offset_sum / n).alias("mean_value"),
        first("passes").alias("passes"),
        (sigmas * stddev * (1 + _SUM_ERROR) + F.max(F.abs(value)) * _VALUE_ERROR).alias(
            "limit"
        ),
    ]
    low, mean, high, threshold, passes = map(
        col, ("min_value", "mean_value", "max_value", "limit", "passes")
    )
    needs_clipping = (
        (low < high)
        & ((low < mean - threshold) | (high > mean + threshold))
        & (passes < max_passes)
    )
    next_bounds = {
        "centre": mean,
        "low": greatest(low, mean - threshold),
        "high": least(high, mean + threshold),
    }

    finished_dfs = []
    with Workspace(df.sparkSession) as workspace:
        counts_df = workspace.keep(
            df.groupBy(*group_by, col(column).cast("double").alias("value")).count()
        )
        initial_df = counts_df.groupBy(*group_by).agg(
            n.alias("readings"), (F.sum(weight * value) / n).alias("centre")
        )
        bounds_df = initial_df.withColumns(
            {"low": lit(-math.inf), "high": lit(math.inf), "passes": lit(0)}
        )
        while True:
            inliers_df = lookup_join(counts_df, bounds_df, group_by, "inner").filter(
                value.between(col("low"), col("high"))
            )
            stats_df, active_count = workspace.keep_counted(
                inliers_df.groupBy(*group_by).agg(*agg_exprs), needs_clipping
            )
            finished_dfs.append(stats_df.filter(~needs_clipping).drop("limit"))
            if not active_count:
                return materialize(union_all(finished_dfs))
            bounds_df = stats_df.filter(needs_clipping).withColumns(
                {**next_bounds, "passes": passes + 1}
            )
