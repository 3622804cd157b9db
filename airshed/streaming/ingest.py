"""Streaming ingestion of landed responses into the raw tables.

These jobs are stateless apart from the list of processed files. Each stored row records its source
fetch, so late, duplicate and replayed payloads need neither a watermark nor deduplication.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airshed.models.raw import AIR_QUALITY, WEATHER_HOURLY
from airshed.plans.ingest import ingest_aqi, ingest_weather
from airshed.plans.loading import prepare_raw_table
from airshed.sources.warehouse import Warehouse
from airshed.streaming.runner import start_job


def start_weather_ingest(
    warehouse: Warehouse,
    payloads: DataFrame,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load each micro-batch of weather responses into the hourly table, quarantining rejected rows."""
    prepare_raw_table(warehouse, WEATHER_HOURLY)
    handle_batch = partial(ingest_weather, warehouse, run_time=run_time)
    return start_job(warehouse, "weather_ingest", payloads, handle_batch, every=every)


def start_aqi_ingest(
    warehouse: Warehouse,
    payloads: DataFrame,
    run_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load each micro-batch of air-quality snapshots into the readings table, quarantining rejected readings."""
    prepare_raw_table(warehouse, AIR_QUALITY)
    handle_batch = partial(ingest_aqi, warehouse, run_time=run_time)
    return start_job(warehouse, "aqi_ingest", payloads, handle_batch, every=every)
