"""Streaming jobs that incrementally update the marts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from airshed.models.marts import CITY_DAY_KEY, DAILY_AQI, MART_LAYOUT, daily_aqi
from airshed.plans.increments import collect_distinct_days, upsert_rows
from airshed.plans.ingest import ingest_aqi_records, ingest_weather_rows
from airshed.plans.layers import (
    build_combined_daily,
    build_daily_aqi,
    build_daily_weather,
)
from airshed.plans.loading import LoadResult
from airshed.runtime import run_concurrently
from airshed.scratch import Workspace
from airshed.sources.warehouse import Warehouse
from airshed.streaming.runner import start_job


def start_daily_aqi(
    warehouse: Warehouse, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the air-quality mart as the aggregate of all raw `readings` streamed so far.

    Readings are append-only, so the batch model runs unchanged as a streaming aggregation. Its
    state is a sum, count, minimum and maximum per mart row. Spark versions the state with each
    micro-batch, which prevents double counting on replay. Only updated groups are written.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        with Workspace(warehouse.spark) as workspace:
            updates_df = workspace.keep(batch_df)
            key = [*CITY_DAY_KEY, "pollutant_type"]
            upsert_rows(
                warehouse,
                DAILY_AQI,
                updates_df,
                key,
                MART_LAYOUT,
                collect_distinct_days(updates_df, "date"),
            )

    return start_job(
        warehouse, "daily_aqi", daily_aqi(readings), upsert_batch, "update", every
    )


def start_combined_daily(
    warehouse: Warehouse,
    weather_rows: DataFrame,
    aqi_records: DataFrame,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Update both raw tables and all three marts from two streams of flat rows.

    Later rows update earlier ones, and a running maximum cannot retract a value, so each micro-batch
    is upserted and the affected days are re-aggregated. Both streams run as one query, so they share
    a checkpoint and the dashboard table has a single writer. Each micro-batch is read once and
    partitioned by feed.
    """

    def tag_with_feed(df: DataFrame, feed: str) -> DataFrame:
        return df.select(struct("*").alias(feed), lit(feed).alias("feed"))

    combined_df = tag_with_feed(weather_rows, "weather").unionByName(
        tag_with_feed(aqi_records, "aqi"), allowMissingColumns=True
    )

    def handle_batch(batch_df: DataFrame) -> None:
        def update_weather() -> LoadResult:
            result = ingest_weather_rows(
                warehouse,
                staged_df.filter("feed = 'weather'").select("weather.*"),
                run_time,
            )
            build_daily_weather(warehouse, result.days)
            return result

        def update_aqi() -> LoadResult:
            result = ingest_aqi_records(
                warehouse, staged_df.filter("feed = 'aqi'").select("aqi.*"), run_time
            )
            build_daily_aqi(warehouse, result.days)
            return result

        with Workspace(warehouse.spark) as workspace:
            staged_df = workspace.keep(batch_df, partition_by="feed")
            weather_result, aqi_result = run_concurrently(
                warehouse.spark, update_weather, update_aqi
            )
        build_combined_daily(warehouse, {*weather_result.days, *aqi_result.days})

    return start_job(
        warehouse, "combined_daily", combined_df, handle_batch, every=every
    )
