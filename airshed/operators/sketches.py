"""Single-scan approximate aggregations that use fixed-size sketches to avoid shuffling raw values.

Sketches are merged in two stages. Otherwise, a table or skewed group spanning a million splits would
send a million sketches to a single task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from airshed.functions.columns import ColumnOrName, as_column, quote

_MERGE_GROUPS = 256


def approx_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    sketch_size: int = 2_000,
) -> DataFrame:
    """Return the exact `row_count` and one column per named quantile for each group, ignoring nulls and NaNs.

    Groups with no values are omitted. Every estimate is an actual value from its group. It is exact for
    up to `sketch_size` values; beyond that, the default KLL sketch has a rank error of about 0.15%.
    `percentile_approx` is unsuitable because it merges each group in one task, which takes minutes
    with a few thousand splits or more.
    """
    value = col(column).cast("double")
    sketches_df = _group_for_merge(
        df.filter(value.isNotNull() & ~isnan(value)), *group_by
    ).agg(kll_sketch_agg_double(value, sketch_size).alias("sketch"))
    merged_df = sketches_df.groupBy(*group_by).agg(
        kll_merge_agg_double("sketch", sketch_size).alias("sketch")
    )
    estimates = (
        kll_sketch_get_quantile_double("sketch", lit(q)).alias(name)
        for name, q in quantiles.items()
    )
    return merged_df.select(
        *group_by, kll_sketch_get_n_double("sketch").alias("row_count"), *estimates
    )


def profile_columns(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return the exact `row_count` and `null_count` and a HyperLogLog `approx_distinct` for each column.

    Each sketch has `2 ** precision` registers; the default has a standard error of 0.8%.
    """
    partial_aggs = [count("*").alias("rows")]
    final_aggs = []
    for index, name in enumerate(df.columns):
        column = col(quote(name))
        sketch = hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), precision)
        partial_aggs += [
            count_if(column.isNull()).alias(f"nulls_{index}"),
            sketch.alias(f"sketch_{index}"),
        ]
        profile = struct(
            lit(name).alias("column_name"),
            F.sum("rows").alias("row_count"),
            F.sum(f"nulls_{index}").alias("null_count"),
            hll_sketch_estimate(hll_union_agg(f"sketch_{index}")).alias(
                "approx_distinct"
            ),
        )
        final_aggs.append(profile)
    profiles_df = (
        _group_for_merge(df)
        .agg(*partial_aggs)
        .agg(array(*final_aggs).alias("profiles"))
    )
    return profiles_df.select(inline("profiles")).fillna(0)


def frequent_values(
    df: DataFrame, column: ColumnOrName, min_share: float, error: float
) -> DataFrame:
    """Return each `value` that occurs in at least `min_share` of the rows, with its count as `approx_rows`.

    Estimates are off by at most `error` times the total row count. No value with a relative frequency
    below `min_share - 2 * error` is returned.
    """
    if not 0 < 2 * error < min_share <= 1:
        raise ValueError("error must be positive and less than half of min_share")
    # A frequent-items sketch tracking n values has an error bound of 3.5 / n times the row count.
    max_tracked = lit(math.ceil(3.5 / error))
    top_k = lit(math.ceil(1 / (min_share - 2 * error)))
    sketches_df = _group_for_merge(df).agg(
        count("*").alias("rows"),
        call_function("approx_top_k_accumulate", as_column(column), max_tracked).alias(
            "sketch"
        ),
    )
    merged_df = sketches_df.groupBy(lit("all")).agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    return (
        merged_df.select(
            "rows", inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
        )
        .filter(col("count") >= col("rows") * (min_share - error))
        .select(col("item").alias("value"), col("count").alias("approx_rows"))
    )


def _group_for_merge(df: DataFrame, *group_by: str) -> GroupedData:
    return df.withColumn("_merge_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        *group_by, "_merge_group"
    )
