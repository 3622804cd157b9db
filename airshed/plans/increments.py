"""Idempotent incremental writes to selected days of a table. Their cost does not grow with its history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from airshed.functions.times import day_of
from airshed.operators.joins import anti_join
from airshed.sources.parquet import ByDay
from airshed.sources.warehouse import Days, Warehouse


def collect_distinct_days(df: DataFrame, time_column: str) -> list[date]:
    """Collect the sorted distinct dates in `time_column`. The list is bounded by the date range, not the row count."""
    return sorted(
        day
        for (day,) in df.select(day_of(time_column)).distinct().collect()
        if day is not None
    )


def insert_missing(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    key_columns: Sequence[str],
    layout: ByDay,
    days: Days,
) -> None:
    """Append the rows of `df` whose key is not yet in the table. All rows must fall within `days`."""
    if warehouse.resume(table_name):
        df = anti_join(df, warehouse.read(table_name, days), key_columns)
    warehouse.append(table_name, df, layout)


def upsert_rows(
    warehouse: Warehouse,
    table_name: str,
    df: DataFrame,
    key_columns: Sequence[str],
    layout: ByDay,
    days: Days,
) -> None:
    """Upsert `df` into the table on `key_columns`. All rows must fall within `days`."""
    if warehouse.resume(table_name):
        df = df.unionByName(
            anti_join(warehouse.read(table_name, days), df, key_columns)
        )
    warehouse.replace_days(table_name, df, layout, days)
