"""Queries that publish the staging views and marts and read them back by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from airshed.models.marts import (
    COMBINED_DAILY,
    DAILY_AQI,
    DAILY_WEATHER,
    MART_LAYOUT,
    combined_all_pollutants,
)
from airshed.models.observations import unpivot_observations
from airshed.models.staging import STG_AIR_QUALITY, STG_WEATHER, StagingModel
from airshed.plans import layers
from airshed.queries.common import (
    RUN_TIME,
    aqi_days,
    compute_combined_daily,
    create_linked_warehouse,
    weather_days,
)
from airshed.queries.sql_fragments import (
    POLLUTANT_LIST,
    VALID_READINGS,
    exact_mean,
    round_two_decimals,
)
from airshed.sources.tables import read_table
from airshed.sources.warehouse import Warehouse


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage hourly weather: normalize city names, round measures to two decimals, and drop null temperatures."""
    return _read_staging_view(spark, data_dir, STG_WEATHER)


STG_WEATHER_SQL = f"""
SELECT id, timestamp AS measured_at, upper(trim(city, ' ')) AS city_name,
       {round_two_decimals("temperature")} AS temperature_celsius, {round_two_decimals("humidity")} AS humidity_pct,
       {round_two_decimals("windspeed")} AS windspeed_kmh, {round_two_decimals("precipitation")} AS precipitation_mm,
       TIMESTAMPTZ '2024-03-22 08:00:00+00' AS loaded_at
FROM weather_hourly WHERE temperature_celsius IS NOT NULL
"""


def stg_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage air-quality readings: normalize names, round to two decimals, and drop null or negative values."""
    return _read_staging_view(spark, data_dir, STG_AIR_QUALITY)


STG_AIR_QUALITY_SQL = f"""
SELECT id, timestamp AS measured_at, city_name, pollutant_type, {round_two_decimals("value")} AS measurement_value,
       unit, station_name, TIMESTAMPTZ '2024-03-22 08:00:00+00' AS loaded_at
FROM ({VALID_READINGS}) WHERE measurement_value IS NOT NULL
"""


def mart_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather aggregates per city, sorted by date descending."""
    warehouse = create_linked_warehouse(spark, data_dir, "weather_hourly")
    layers.build_daily_weather(warehouse)
    return warehouse.read(DAILY_WEATHER).orderBy(desc("date"), "city_name")


MART_DAILY_WEATHER_SQL = f"""
SELECT measured_at::DATE::TIMESTAMP AS date, city_name, {exact_mean("temperature_celsius")} AS avg_temperature,
       max(temperature_celsius) AS max_temperature, min(temperature_celsius) AS min_temperature,
       {exact_mean("humidity_pct")} AS avg_humidity, {exact_mean("windspeed_kmh")} AS avg_windspeed,
       sum(precipitation_mm)::DECIMAL(28, 2) AS total_precipitation, count(*) AS hourly_readings
FROM ({STG_WEATHER_SQL}) GROUP BY 1, 2
"""


def mart_daily_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily air-quality aggregates per city and pollutant, sorted by date descending, then pollutant."""
    warehouse = create_linked_warehouse(spark, data_dir, "air_quality")
    layers.build_daily_aqi(warehouse)
    return warehouse.read(DAILY_AQI).orderBy(
        desc("date"), asc_nulls_last("pollutant_type"), "city_name"
    )


MART_DAILY_AQI_SQL = f"""
SELECT measured_at::DATE::TIMESTAMP AS date, city_name, pollutant_type,
       {exact_mean("measurement_value")} AS avg_value, max(measurement_value) AS max_value,
       min(measurement_value) AS min_value, count(*) AS reading_count
FROM ({STG_AIR_QUALITY_SQL}) GROUP BY 1, 2, 3
"""


def mart_combined_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard table of daily weather and PM2.5 per city, sorted by date descending."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        COMBINED_DAILY, compute_combined_daily(spark, data_dir), MART_LAYOUT
    )
    return warehouse.read(COMBINED_DAILY).orderBy(desc("date"), "city_name")


MART_COMBINED_DAILY_SQL = f"""
SELECT w.date, w.city_name, avg_temperature, max_temperature, min_temperature, total_precipitation,
       avg_humidity, avg_windspeed, a.avg_value AS avg_pm25, a.max_value AS max_pm25
FROM ({MART_DAILY_WEATHER_SQL}) w
LEFT JOIN (SELECT * FROM ({MART_DAILY_AQI_SQL}) WHERE pollutant_type = 'PM25') a USING (date, city_name)
"""

MODELS_SQL = {
    "stg_weather": STG_WEATHER_SQL,
    "stg_air_quality": STG_AIR_QUALITY_SQL,
    "mart_daily_weather": MART_DAILY_WEATHER_SQL,
    "mart_daily_aqi": MART_DAILY_AQI_SQL,
    "mart_combined_daily": MART_COMBINED_DAILY_SQL,
}


def materialize_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both staging views and all three marts, and return a summary of each relation."""
    warehouse = create_linked_warehouse(
        spark, data_dir, "weather_hourly", "air_quality"
    )
    layers.publish_staging(warehouse, loaded_at=RUN_TIME)
    layers.build_marts(warehouse)
    return layers.describe_models(warehouse)


MATERIALIZE_LAYERS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS relation, if(relation LIKE 'stg%', 'staging', 'marts') AS layer,
               if(relation LIKE 'stg%', 'view', 'table') AS kind, row_count, cities
        FROM (SELECT count(*) AS row_count, count(DISTINCT city_name) AS cities FROM ({model}))"""
    for name, model in MODELS_SQL.items()
)


def combined_daily_all_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a wide dashboard table: a full outer join of daily weather and each pollutant's daily average."""
    warehouse = Warehouse.scratch(spark)
    relation = "marts.combined_daily_all_pollutants"
    wide_df = combined_all_pollutants(
        weather_days(spark, data_dir), aqi_days(spark, data_dir)
    )
    warehouse.replace(relation, wide_df, MART_LAYOUT)
    return warehouse.read(relation)


COMBINED_DAILY_ALL_POLLUTANTS_SQL = f"""
WITH air AS (
    SELECT date, city_name,
           max(avg_value) FILTER (pollutant_type = 'PM25') AS avg_pm25,
           max(avg_value) FILTER (pollutant_type = 'PM10') AS avg_pm10,
           max(avg_value) FILTER (pollutant_type = 'O3') AS avg_o3,
           max(avg_value) FILTER (pollutant_type = 'NO2') AS avg_no2,
           max(avg_value) FILTER (pollutant_type = 'CO') AS avg_co,
           max(avg_value) FILTER (pollutant_type = 'SO2') AS avg_so2
    FROM ({MART_DAILY_AQI_SQL}) WHERE pollutant_type IN {POLLUTANT_LIST} GROUP BY ALL)
SELECT * EXCLUDE (max_temperature, min_temperature, hourly_readings)
FROM ({MART_DAILY_WEATHER_SQL}) FULL JOIN air USING (date, city_name)
"""


def observations_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot weather and air-quality observations into one long-format table with a surrogate key."""
    warehouse = Warehouse.scratch(spark)
    relation = "marts.observations_long"
    weather_df = read_table(spark, data_dir, "weather_hourly")
    aqi_df = read_table(spark, data_dir, "air_quality")
    warehouse.replace(relation, unpivot_observations(weather_df, aqi_df))
    return warehouse.read(relation)


OBSERVATIONS_LONG_SQL = f"""
SELECT md5(source || '-' || id || '-' || measure) AS observation_key, * EXCLUDE (id) FROM (
    SELECT id, 'weather' AS source, timestamp AS measured_at, upper(trim(city, ' ')) AS city_name,
           NULL AS station_name, unnest(['temperature', 'humidity', 'windspeed', 'precipitation']) AS measure,
           unnest([temperature, humidity, windspeed, precipitation]) AS value,
           unnest(['°C', '%', 'km/h', 'mm']) AS unit
    FROM weather_hourly
    UNION ALL
    SELECT id, 'air', timestamp, city_name, station_name, pollutant_type, value, unit
    FROM ({VALID_READINGS}) WHERE parameter IS NOT NULL)
WHERE isfinite(value)
"""


def _read_staging_view(
    spark: SparkSession, data_dir: str, model: StagingModel
) -> DataFrame:
    warehouse = create_linked_warehouse(spark, data_dir, model.source.name)
    layers.publish_staging(warehouse, [model], loaded_at=RUN_TIME)
    return warehouse.read(model.relation)
