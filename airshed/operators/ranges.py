"""Compute range partition indexes as a column, so a window over sort key ranges needs no extra shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    from_json,
    get,
    lit,
    size,
    sort_array,
    to_json,
    when,
)

_SAMPLES_PER_RANGE = 20


def sample_range_bounds(
    df: DataFrame, key_col: str, num_ranges: int
) -> tuple[Column, int]:
    """Sample bounds that split `key_col` into roughly equal ranges. Return a sorted array literal and its size."""
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(1, df.count()))
    sample_df = (
        df.select(key_col)
        .sample(fraction, seed=0)
        .agg(sort_array(collect_list(key_col)).alias("keys"))
    )
    stride = ceil(size("keys") / num_ranges)
    bounds = F.filter("keys", lambda _, index: index % stride == stride - 1)
    bounds_json, num_bounds = sample_df.select(to_json(bounds), size(bounds)).first()
    # JSON serialization may round a value, which only shifts a bound slightly. Re-sort so binary search still works.
    return (
        sort_array(from_json(lit(bounds_json), sample_df.schema["keys"].dataType)),
        num_bounds,
    )


def with_range_index(
    df: DataFrame, output_col: str, key_col: str, bounds: Column, num_bounds: int
) -> DataFrame:
    """Add each row's range index, the number of sorted `bounds` less than `key_col`, using binary search."""
    df = df.withColumn(output_col, lit(0))
    index = col(output_col)
    for step in (1 << bit for bit in reversed(range(num_bounds.bit_length()))):
        df = df.withColumn(
            output_col,
            when(get(bounds, index + step - 1) < col(key_col), index + step).otherwise(
                index
            ),
        )
    return df
