"""End-to-end pipeline runs, from landed data to published marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airshed.functions.text import tidy_name
from airshed.functions.times import truncate_to_day
from airshed.models.marts import CITY_DAY_KEY, COMBINED_DAILY, DAILY_WEATHER
from airshed.models.raw import AIR_QUALITY, WEATHER_HOURLY
from airshed.plans import layers, runs
from airshed.plans.ingest import ingest_weather_rows
from airshed.queries.common import RUN_TIME, create_writable_warehouse
from airshed.queries.loading import (
    AQI_INGEST_SQL,
    WEATHER_INGEST_SQL,
    WEATHER_UPSERT_SQL,
)
from airshed.queries.models import MART_COMBINED_DAILY_SQL, MART_DAILY_WEATHER_SQL
from airshed.queries.reports import QUALITY_REPORT_SQL, ROW_COUNTS_SQL
from airshed.queries.sql_fragments import with_loaded_tables, with_initial_load
from airshed.sources.tables import read_table
from airshed.sources.warehouse import Warehouse


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline (ingest both feeds, check row counts, publish, audit) and return the dashboard table."""
    warehouse = create_writable_warehouse(spark, data_dir, WEATHER_HOURLY, AIR_QUALITY)
    runs.daily_run(warehouse, *_read_landed_payloads(spark, data_dir), RUN_TIME)
    return warehouse.read(COMBINED_DAILY)


DAILY_RUN_SQL = with_loaded_tables(
    MART_COMBINED_DAILY_SQL,
    weather_hourly=WEATHER_INGEST_SQL,
    air_quality=AQI_INGEST_SQL,
)


def bootstrap_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap an empty warehouse and return row counts and check results for each relation created."""
    warehouse = Warehouse.scratch(spark)
    run_result = runs.bootstrap_run(
        warehouse, *_read_landed_payloads(spark, data_dir), RUN_TIME
    )
    return runs.describe_run(warehouse, run_result)


_RUN_SUMMARY = f"""
SELECT relation, row_count, count(check_name) AS checks, count(*) FILTER (failures > 0) AS failed_checks
FROM ({ROW_COUNTS_SQL}) LEFT JOIN ({QUALITY_REPORT_SQL}) USING (relation) GROUP BY ALL
"""
BOOTSTRAP_RUN_SQL = with_initial_load(
    _RUN_SUMMARY, weather_hourly=WEATHER_INGEST_SQL, air_quality=AQI_INGEST_SQL
)


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the weather mart, load revisions, and rebuild only the affected days.

    `refreshed` flags the city-days with at least one accepted input row.
    """
    warehouse = create_writable_warehouse(spark, data_dir, WEATHER_HOURLY)
    layers.build_daily_weather(warehouse)
    batch_df = read_table(spark, data_dir, "weather_batches")
    load_result = ingest_weather_rows(warehouse, batch_df, RUN_TIME)
    layers.build_daily_weather(warehouse, load_result.days)

    accepted_df = WEATHER_HOURLY.judge(batch_df).filter(col("reject_reason").isNull())
    affected_df = accepted_df.select(
        truncate_to_day("timestamp"), tidy_name("city"), lit(True)
    ).toDF(*CITY_DAY_KEY, "refreshed")
    return (
        warehouse.read(DAILY_WEATHER)
        .join(affected_df.distinct(), CITY_DAY_KEY, "left")
        .fillna({"refreshed": False})
    )


MART_INCREMENTAL_REFRESH_SQL = f"""
SELECT m.*, EXISTS (
    SELECT 1 FROM weather_batches b
    WHERE length(b.city) <= 100 AND b.timestamp::DATE = m.date::DATE AND upper(trim(b.city, ' ')) = m.city_name
) AS refreshed
FROM ({with_loaded_tables(MART_DAILY_WEATHER_SQL, weather_hourly=WEATHER_UPSERT_SQL)}) m
"""


def _read_landed_payloads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "weather_payloads"), read_table(
        spark, data_dir, "aqi_payloads"
    )
