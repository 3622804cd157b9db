"""Shared query helpers: fixed reference timestamps, scratch warehouses and daily marts."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from airshed.models import marts
from airshed.models.raw import RawTable
from airshed.plans.loading import adopt
from airshed.runtime import run_concurrently
from airshed.sources.tables import SCHEMAS, read_table, table_path
from airshed.sources.warehouse import Warehouse

# Queries use fixed timestamps instead of the system clock so results are reproducible. Freshness is
# checked the morning after the stored readings end, and pending data is loaded a week later.
CHECK_TIME = datetime(2024, 3, 15, 8)
RUN_TIME = datetime(2024, 3, 22, 8)


def create_linked_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a scratch warehouse whose raw layer links to the input tables without copying them."""
    warehouse = Warehouse.scratch(spark)
    for table in tables:
        warehouse.link(f"raw.{table}", table_path(data_dir, table), SCHEMAS[table])
    return warehouse


def create_writable_warehouse(
    spark: SparkSession, data_dir: str, *tables: RawTable
) -> Warehouse:
    """Create a scratch warehouse with writable copies of the given tables."""
    warehouse = Warehouse.scratch(spark)
    copy_tasks = (
        partial(adopt, warehouse, table, read_table(spark, data_dir, table.name))
        for table in tables
    )
    run_concurrently(spark, *copy_tasks)
    return warehouse


def run_job_on_table_copy(
    spark: SparkSession,
    data_dir: str,
    table: RawTable,
    job: Callable[[Warehouse], object],
) -> DataFrame:
    """Run `job` on a copy of `table` and return the updated copy. `stored_id` is null for inserted rows."""
    warehouse = create_writable_warehouse(spark, data_dir, table)
    last_stored_id = warehouse.reserve_ids(table.stored, 0)
    job(warehouse)
    stored_id = when(col("id") <= last_stored_id, col("id")).alias("stored_id")
    return warehouse.read(table.relation).select(
        *table.key, *table.values, stored_id, "created_at"
    )


def weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily weather mart without materializing it."""
    return marts.daily_weather(read_table(spark, data_dir, "weather_hourly"))


def aqi_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily air-quality mart without materializing it."""
    return marts.daily_aqi(read_table(spark, data_dir, "air_quality"))


def compute_combined_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the combined daily dashboard table without materializing it."""
    return marts.combined_daily(
        weather_days(spark, data_dir), aqi_days(spark, data_dir)
    )
