"""Publish the staging views and marts, resuming any interrupted load first."""

from collections.abc import Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from airshed.models import marts
from airshed.models.marts import (
    COMBINED_DAILY,
    DAILY_AQI,
    DAILY_WEATHER,
    MART_LAYOUT,
    MARTS,
)
from airshed.models.raw import AIR_QUALITY, RAW_TABLES, WEATHER_HOURLY
from airshed.models.staging import STAGING_MODELS, StagingModel
from airshed.operators.union import union_all
from airshed.plans.loading import resume_interrupted_load
from airshed.runtime import run_concurrently
from airshed.sources.warehouse import Warehouse, split_relation_name

MODEL_RELATIONS = (*(model.relation for model in STAGING_MODELS), *MARTS)
ALL_RELATIONS = (*(table.relation for table in RAW_TABLES), *MODEL_RELATIONS)

Days = Collection[date] | None


def publish_staging(
    warehouse: Warehouse,
    models: Collection[StagingModel] = STAGING_MODELS,
    loaded_at: datetime | None = None,
) -> None:
    """Create the staging views. They store no data and always reflect the current raw tables."""
    for model in models:
        resume_interrupted_load(warehouse, model.source)
        warehouse.publish_view(model.relation, model.view_sql(loaded_at))


def build_marts(warehouse: Warehouse, days: Days = None) -> None:
    """Rebuild the three marts from the raw tables, either in full or incrementally for `days`.

    Each day's aggregates depend only on that day's readings, so rebuilding the days affected by a
    load is equivalent to a full refresh.
    """
    base_mart_jobs = (
        partial(build, warehouse, days)
        for build in (build_daily_weather, build_daily_aqi)
    )
    run_concurrently(warehouse.spark, *base_mart_jobs)
    build_combined_daily(warehouse, days)


def build_daily_weather(warehouse: Warehouse, days: Days = None) -> None:
    """Rebuild the weather mart, either in full or incrementally for `days`."""
    resume_interrupted_load(warehouse, WEATHER_HOURLY)
    days = _resolve_refresh_days(warehouse, DAILY_WEATHER, days)
    _write_mart(
        warehouse,
        DAILY_WEATHER,
        marts.daily_weather(warehouse.read(WEATHER_HOURLY.relation, days)),
        days,
    )


def build_daily_aqi(warehouse: Warehouse, days: Days = None) -> None:
    """Rebuild the air-quality mart, either in full or incrementally for `days`."""
    resume_interrupted_load(warehouse, AIR_QUALITY)
    days = _resolve_refresh_days(warehouse, DAILY_AQI, days)
    _write_mart(
        warehouse,
        DAILY_AQI,
        marts.daily_aqi(warehouse.read(AIR_QUALITY.relation, days)),
        days,
    )


def build_combined_daily(warehouse: Warehouse, days: Days = None) -> None:
    """Rebuild the dashboard table from the two published base marts, either in full or incrementally for `days`."""
    days = _resolve_refresh_days(warehouse, COMBINED_DAILY, days)
    combined_df = marts.combined_daily(
        warehouse.read(DAILY_WEATHER, days), warehouse.read(DAILY_AQI, days)
    )
    _write_mart(warehouse, COMBINED_DAILY, combined_df, days)


def describe_models(warehouse: Warehouse) -> DataFrame:
    """Return the layer, kind, row count and distinct city count of each published model."""
    summaries = []
    for name in MODEL_RELATIONS:
        layer, relation = split_relation_name(name)
        summary = warehouse.read(name).agg(
            lit(relation).alias("relation"),
            lit(layer).alias("layer"),
            lit(warehouse.kind(name)).alias("kind"),
            count("*").alias("row_count"),
            count_distinct("city_name").alias("cities"),
        )
        summaries.append(summary)
    return union_all(summaries)


def _resolve_refresh_days(warehouse: Warehouse, mart: str, days: Days) -> Days:
    """Fall back to a full refresh (None) for a new mart, which would otherwise permanently miss all other days."""
    return days if days is not None and warehouse.exists(mart) else None


def _write_mart(warehouse: Warehouse, mart: str, df: DataFrame, days: Days) -> None:
    if days is None:
        warehouse.replace(mart, df, MART_LAYOUT)
    elif days:
        warehouse.replace_days(mart, df, MART_LAYOUT, days)
