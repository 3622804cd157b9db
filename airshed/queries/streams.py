"""Queries that run the streaming jobs to completion on input tables replayed as micro-batches."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from airshed.models.marts import COMBINED_DAILY, DAILY_AQI
from airshed.models.raw import AIR_QUALITY, WEATHER_HOURLY
from airshed.queries.common import CHECK_TIME, RUN_TIME, run_job_on_table_copy
from airshed.queries.loading import (
    AQI_INGEST_SQL,
    AQI_UPSERT_SQL,
    WEATHER_INGEST_SQL,
    WEATHER_UPSERT_SQL,
)
from airshed.queries.models import MART_COMBINED_DAILY_SQL, MART_DAILY_AQI_SQL
from airshed.queries.sql_fragments import (
    NORMALISED_READINGS,
    with_initial_load,
    parse_timestamp,
)
from airshed.scratch import Workspace
from airshed.sources.tables import read_table
from airshed.sources.warehouse import Warehouse
from airshed.streaming import ingest, marts, monitoring
from airshed.streaming.replay import replay_as_stream

BATCHES = 3


def weather_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert hourly weather from a stream of landed responses."""

    def run_ingest(warehouse: Warehouse) -> None:
        with _stream_table(spark, data_dir, "weather_payloads") as payloads_df:
            ingest.start_weather_ingest(
                warehouse, payloads_df, RUN_TIME
            ).awaitTermination()

    return run_job_on_table_copy(spark, data_dir, WEATHER_HOURLY, run_ingest)


WEATHER_INCREMENTAL_INGEST_SQL = WEATHER_INGEST_SQL


def aqi_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert air-quality readings from a stream of landed snapshots."""

    def run_ingest(warehouse: Warehouse) -> None:
        with _stream_table(spark, data_dir, "aqi_payloads") as payloads_df:
            ingest.start_aqi_ingest(warehouse, payloads_df, RUN_TIME).awaitTermination()

    return run_job_on_table_copy(spark, data_dir, AIR_QUALITY, run_ingest)


AQI_INCREMENTAL_INGEST_SQL = AQI_INGEST_SQL


def stream_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily air-quality aggregates from a stream of readings, including late-arriving data."""
    warehouse = Warehouse.scratch(spark)
    with _stream_table(spark, data_dir, "air_quality") as readings_df:
        marts.start_daily_aqi(warehouse, readings_df).awaitTermination()
    return warehouse.read(DAILY_AQI)


STREAM_DAILY_AQI_SQL = MART_DAILY_AQI_SQL


def stream_combined_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard table from the weather and air-quality streams, using the latest revision per key."""
    warehouse = Warehouse.scratch(spark)
    with _stream_table(spark, data_dir, "weather_batches") as weather_df, _stream_table(
        spark, data_dir, "aqi_records"
    ) as aqi_df:
        marts.start_combined_daily(
            warehouse, weather_df, aqi_df, RUN_TIME
        ).awaitTermination()
    return warehouse.read(COMBINED_DAILY)


STREAM_COMBINED_DAILY_SQL = with_initial_load(
    MART_COMBINED_DAILY_SQL,
    weather_hourly=WEATHER_UPSERT_SQL,
    air_quality=AQI_UPSERT_SQL,
)


def stream_record_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed records by fetch hour and validation outcome, deduplicating redeliveries."""
    warehouse = Warehouse.scratch(spark)
    with _stream_table(spark, data_dir, "aqi_records") as records_df:
        monitoring.start_record_quality(warehouse, records_df).awaitTermination()
    return warehouse.read(monitoring.RECORD_QUALITY)


STREAM_RECORD_QUALITY_SQL = f"""
SELECT date_trunc('hour', fetched_at) AS fetch_hour,
       CASE WHEN (timestamp || value || pollutant_type || city_name || station_name || unit) IS NULL
                THEN 'missing_field'
            WHEN {parse_timestamp("timestamp")} IS NULL THEN 'bad_time'
            WHEN value < 0 OR NOT isfinite(value) THEN 'bad_value' ELSE 'ok' END AS outcome,
       count(DISTINCT record_id) AS records
FROM aqi_records GROUP BY 1, 2
"""


def stream_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station outages: gaps of more than 24 hours in a station's streamed readings."""
    warehouse = Warehouse.scratch(spark)
    with _stream_table(spark, data_dir, "air_quality") as readings_df:
        monitoring.start_station_outages(
            warehouse, readings_df, as_of=CHECK_TIME
        ).awaitTermination()
    return warehouse.read(monitoring.STATION_OUTAGES)


STREAM_STATION_OUTAGES_SQL = f"""
SELECT city_name, station_name, timestamp AS last_seen,
       lead(timestamp) OVER (PARTITION BY city_name, station_name ORDER BY timestamp) AS resumed_at
FROM (SELECT DISTINCT city_name, station_name, timestamp FROM ({NORMALISED_READINGS})
      WHERE location IS NOT NULL AND value IS NOT NULL)
QUALIFY coalesce(resumed_at, TIMESTAMP '2024-03-15 08:00') > last_seen + INTERVAL 24 HOUR
"""


@contextmanager
def _stream_table(
    spark: SparkSession, data_dir: str, table: str
) -> Iterator[DataFrame]:
    """Yield the table as a file-based streaming DataFrame, deleting the temporary files on exit."""
    with Workspace(spark) as workspace:
        yield replay_as_stream(
            read_table(spark, data_dir, table), workspace.new_folder(), BATCHES
        )
