"""Operators for deduplicating rows by key and upserting them into a stored table."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from airshed.functions.columns import ColumnOrName
from airshed.operators.joins import lookup_join
from airshed.operators.key_filter import split_by_keys_sql
from airshed.scratch import Workspace

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def deduplicate(
    df: DataFrame,
    partition_by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the first row for each key, with all its columns. Null keys are grouped like any other value.

    Column names in `order_by` sort ascending with nulls last; pass a sort expression for any other order.
    Spark plans this as a window group limit: each task emits only its top row per key, so even a
    heavily skewed key shuffles just one row per task.
    """
    sort_exprs = [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*sort_exprs))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[ColumnOrName], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Nulls rank below all other values."""
    return deduplicate(df, key_cols, [desc_nulls_last(name) for name in version_cols])


def find_changes(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the rows to upsert into `stored_df`. `incoming_df` must have one row per key.

    The result contains rows with a new key, flagged by `is_new`, and rows with a higher version than
    the stored one. Only the key and version columns of `stored_df` are read.
    """
    matched_df = lookup_join(
        stored_df, incoming_df.select(*key_cols), key_cols, "left_semi"
    )
    versions_df = matched_df.groupBy(*key_cols).agg(
        F.max(struct(*version_cols)).alias("_stored_version")
    )
    is_new = col("_stored_version").isNull()
    return (
        lookup_join(incoming_df, versions_df, key_cols)
        .filter(is_new | (struct(*version_cols) > col("_stored_version")))
        .select(*incoming_df.columns, is_new.alias("is_new"))
    )


def apply_revisions_sql(
    stored_table: str,
    revisions_table: str,
    columns: Sequence[str],
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    version_cols: Sequence[str],
    narrowed: bool = False,
) -> str:
    """Build merge-on-read view SQL that selects `columns` with each key's latest revision applied.

    A revision with a higher version overwrites `value_cols` and `version_cols`, even with nulls. Every
    stored row is preserved, including duplicate keys. The first key column must be a day or have similarly
    low cardinality, and must be non-null in the revisions. Filters on it are pushed down to both tables.

    Stored rows that cannot have a revision bypass the join, unless `narrowed` indicates that the caller has
    already filtered them out. A small set of revisions is broadcast; otherwise skewed partitions are split.
    """
    candidates_sql, unmatched_sql = (
        (stored_table, None)
        if narrowed
        else split_by_keys_sql(stored_table, revisions_table, key_cols, key_cols[0])
    )
    partition_by = ", ".join(key_cols)
    order_by = ", ".join(f"{name} DESC" for name in version_cols)
    rank_sql = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    latest_sql = f"SELECT * FROM (SELECT *, {rank_sql} AS rank FROM {revisions_table}) WHERE rank = 1"
    # Null-safe equality forces a separate shuffle of the revisions, which AQE needs to split skewed partitions.
    join_condition = " AND ".join(
        [
            f"s.{key_cols[0]} = r.{key_cols[0]}",
            *(f"s.{name} <=> r.{name}" for name in key_cols[1:]),
        ]
    )
    revision_version, stored_version = (
        f"struct({', '.join(f'{alias}.{name}' for name in version_cols)})"
        for alias in "rs"
    )
    select_exprs = (
        (
            f"if(r.rank = 1, r.{name}, s.{name}) AS {name}"
            if name in (*value_cols, *version_cols)
            else f"s.{name}"
        )
        for name in columns
    )
    join_sql = f"SELECT {', '.join(select_exprs)} FROM {candidates_sql} s LEFT JOIN ({latest_sql}) r ON {join_condition} AND {revision_version} > {stored_version}"
    return (
        join_sql
        if narrowed
        else f"{join_sql} UNION ALL SELECT {', '.join(columns)} FROM {unmatched_sql}"
    )


def add_row_numbers(
    df: DataFrame, output_col: str, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers starting at 1, and return the DataFrame and its row count.

    Rows are not sorted or shuffled: each partition is offset by the total size of the preceding ones.
    The rows are first materialized in `workspace`, so executor loss cannot change the numbering.
    """
    indexed_df = workspace.keep(
        df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
            initial=1,
        )
    )
    partition_offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[
        partition_id
    ]
    row_index = col(output_col).bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed_df.withColumn(output_col, partition_offset + row_index), sum(
        partition_sizes.values()
    )
