"""Ingest JSON responses, flat rows and historical exports into the raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airshed.functions.columns import as_literal
from airshed.functions.numbers import is_finite, parse_number
from airshed.functions.text import tidy_name
from airshed.functions.times import utc_now
from airshed.models.raw import AIR_QUALITY, WEATHER_HOURLY
from airshed.operators.joins import anti_join
from airshed.operators.merge import latest_per_key
from airshed.plans.increments import collect_distinct_days
from airshed.plans.loading import LoadResult, insert_rows, load, prepare_raw_table
from airshed.sources import aqi_feed, weather_feed
from airshed.sources.responses import ensure_min_partitions
from airshed.sources.warehouse import Warehouse


def ingest_weather(
    warehouse: Warehouse, payloads: DataFrame, run_time: datetime | None = None
) -> LoadResult:
    """Parse, clean and load landed weather responses. If a response repeats an hour, keep the last entry."""
    hours = weather_feed.unnest_hours(ensure_min_partitions(payloads), copies=True)
    return load(warehouse, WEATHER_HOURLY, weather_batch(hours), run_time)


def ingest_aqi(
    warehouse: Warehouse, payloads: DataFrame, run_time: datetime | None = None
) -> LoadResult:
    """Parse, flatten, clean and load landed air-quality snapshots."""
    records = aqi_feed.unnest_records(ensure_min_partitions(payloads), copies=True)
    return load(warehouse, AIR_QUALITY, aqi_batch(records), run_time)


def ingest_weather_rows(
    warehouse: Warehouse, rows: DataFrame, run_time: datetime | None = None
) -> LoadResult:
    """Load weather rows that are already flat. Measures are loaded as is, including nulls."""
    return load(
        warehouse, WEATHER_HOURLY, _with_version_columns(rows, "row_id"), run_time
    )


def ingest_aqi_records(
    warehouse: Warehouse, records: DataFrame, run_time: datetime | None = None
) -> LoadResult:
    """Clean and load air-quality records that are already flat."""
    return load(
        warehouse,
        AIR_QUALITY,
        _with_version_columns(aqi_feed.clean_records(records), "record_id"),
        run_time,
    )


def backfill_weather(
    warehouse: Warehouse, archive_df: DataFrame, run_time: datetime | None = None
) -> int:
    """Backfill hourly observations missing from the raw table from an export, and return the inserted count.

    Existing rows are matched on the normalised city name. Duplicate hours are resolved by keeping the
    latest export. The write is append-only, so no existing file is rewritten.
    """
    table = WEATHER_HOURLY
    prepare_raw_table(warehouse, table)
    observed_df = archive_df.filter(
        is_finite("temperature") & ~col("is_forecast").eqNullSafe(True)
    )
    cleaned_df = observed_df.withColumns(
        {"city": tidy_name("city"), "humidity": parse_number("humidity")}
    )
    measures = ["temperature", "windspeed", "humidity"]
    valid_df = table.judge(cleaned_df).filter(col("reject_reason").isNull())
    latest_df = latest_per_key(valid_df, table.key, ["exported_at", *measures]).select(
        *table.key, *measures
    )

    existing_df = warehouse.read(
        table.stored, collect_distinct_days(archive_df, "timestamp")
    )
    missing_df = anti_join(
        latest_df, existing_df.withColumn("city", tidy_name("city")), table.key
    )
    return insert_rows(
        warehouse,
        table,
        missing_df.withColumn("created_at", as_literal(run_time or utc_now())),
    )


def weather_batch(hours: DataFrame) -> DataFrame:
    """Clean unnested hourly weather rows and add the version columns used to deduplicate by key."""
    return _with_version_columns(
        weather_feed.clean_hours(hours), "payload_id", "position"
    )


def aqi_batch(records: DataFrame) -> DataFrame:
    """Clean unnested air-quality records and add the version columns used to deduplicate by key."""
    return _with_version_columns(aqi_feed.clean_records(records), "payload_id")


def _with_version_columns(
    rows: DataFrame, id_column: str, position_column: str | None = None
) -> DataFrame:
    position = col(position_column) if position_column else lit(0)
    return rows.withColumns({"source_id": col(id_column), "source_position": position})
