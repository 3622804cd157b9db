"""Lag/lead comparisons between adjacent rows that avoid processing a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from airshed.operators.ranges import sample_range_bounds, with_range_index

PREVIOUS, NEXT = -1, 1

# Slices are hash partitioned, which only balances the load if each partition gets several.
_SLICES_PER_PARTITION = 8


def filter_by_neighbour(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    column: str,
    direction: int,
    condition: Callable[[Column], Column],
) -> DataFrame:
    """Return the rows where `condition(neighbour)` is true, adding the `neighbour` struct as a column.

    A row's neighbour is the `PREVIOUS` or `NEXT` row in its group, sorted ascending by `order_by` with
    nulls last. `neighbour.value` holds that row's `column`; the struct is null if there is no such row.

    A window partitioned by group would send a skewed group, or an ungrouped table, to a single task.
    Instead, the table is range partitioned into slices of roughly equal size, regardless of groups, and
    shuffled once. Most neighbours are in the same slice. The rest are resolved in one small window over
    the boundary rows, the first and last of each slice.
    """
    sort_exprs = [asc_nulls_last(name) for name in (*group_by, *order_by)]
    current = struct(
        struct(lit(0), *group_by).alias("group"), col(column).alias("value")
    )
    adjacent = col("_adjacent")
    neighbour = when(
        adjacent["group"] == current["group"], adjacent.dropFields("group")
    )

    # Use the input partition ID as a tiebreaker so that large runs of identical rows can still be split.
    nulls_last_exprs = (
        expr
        for name in (*group_by, *order_by)
        for expr in (col(name).isNull(), col(name))
    )
    key_fields = (
        expr.alias(f"part_{index}")
        for index, expr in enumerate((*nulls_last_exprs, spark_partition_id()))
    )
    keyed_df = df.withColumn("_key", struct(*key_fields))
    num_slices = _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sliced_df = with_range_index(
        keyed_df, "_slice", "_key", *sample_range_bounds(keyed_df, "_key", num_slices)
    ).drop("_key")
    slice_window = Window.partitionBy("_slice").orderBy(*sort_exprs)
    candidates_df = sliced_df.withColumns(
        {
            "_adjacent": lead(current, direction).over(slice_window),
            "_first": lag("_slice").over(slice_window).isNull(),
            "_last": lead("_slice").over(slice_window).isNull(),
        }
    ).filter(col("_first") | col("_last") | condition(neighbour))

    interior_slice_id = when(~col("_first") & ~col("_last"), col("_slice"))
    boundary_window = Window.partitionBy(interior_slice_id).orderBy("_slice", "_last")
    return (
        candidates_df.withColumn(
            "_adjacent",
            coalesce(adjacent, lead(current, direction).over(boundary_window)),
        )
        .filter(condition(neighbour))
        .select(*df.columns, neighbour.alias("neighbour"))
    )
