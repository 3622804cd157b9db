"""Marts: daily metrics per city.

Each of the two base marts is a single hash aggregation. Partial aggregation runs before the
shuffle, so a city with a third of all readings shuffles no more data than any other. Downstream
marts join on one row per city and day, so those joins cannot be skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from airshed.functions.hundredths import exact_mean, exact_sum, from_hundredths
from airshed.functions.times import truncate_to_day
from airshed.models.staging import STG_AIR_QUALITY, STG_WEATHER
from airshed.operators.reshape import pivot
from airshed.sources.parquet import ByDay

POLLUTANTS = ("PM25", "PM10", "O3", "NO2", "CO", "SO2")
CITY_DAY_KEY = ["date", "city_name"]
DAILY_WEATHER_MEASURES = (
    "avg_temperature",
    "avg_humidity",
    "avg_windspeed",
    "total_precipitation",
)

DAILY_WEATHER = "marts.mart_daily_weather"
DAILY_AQI = "marts.mart_daily_aqi"
COMBINED_DAILY = "marts.mart_combined_daily"
MARTS = (DAILY_WEATHER, DAILY_AQI, COMBINED_DAILY)
MART_LAYOUT = ByDay("date")


def daily_weather(weather_hourly: DataFrame) -> DataFrame:
    """Aggregate staged hourly temperature, humidity, wind and precipitation by day and city."""
    staged_df = STG_WEATHER.in_hundredths(weather_hourly)
    return staged_df.groupBy(
        truncate_to_day("measured_at").alias("date"), "city_name"
    ).agg(
        exact_mean("temperature_celsius").alias("avg_temperature"),
        from_hundredths(F.max("temperature_celsius")).alias("max_temperature"),
        from_hundredths(F.min("temperature_celsius")).alias("min_temperature"),
        exact_mean("humidity_pct").alias("avg_humidity"),
        exact_mean("windspeed_kmh").alias("avg_windspeed"),
        exact_sum("precipitation_mm").alias("total_precipitation"),
        count("*").alias("hourly_readings"),
    )


def daily_aqi(air_quality: DataFrame) -> DataFrame:
    """Compute the mean, max, min and count of staged readings by day, city and pollutant, across all stations."""
    staged_df = STG_AIR_QUALITY.in_hundredths(air_quality)
    return staged_df.groupBy(
        truncate_to_day("measured_at").alias("date"), "city_name", "pollutant_type"
    ).agg(
        exact_mean("measurement_value").alias("avg_value"),
        from_hundredths(F.max("measurement_value")).alias("max_value"),
        from_hundredths(F.min("measurement_value")).alias("min_value"),
        count("*").alias("reading_count"),
    )


def combined_daily(weather: DataFrame, aqi: DataFrame) -> DataFrame:
    """Build the dashboard table by left joining daily weather to PM2.5 levels, which are null if unmeasured."""
    pm25_df = aqi.filter(col("pollutant_type") == "PM25").select(
        *CITY_DAY_KEY,
        col("avg_value").alias("avg_pm25"),
        col("max_value").alias("max_pm25"),
    )
    return weather.select(
        *CITY_DAY_KEY,
        "avg_temperature",
        "max_temperature",
        "min_temperature",
        "total_precipitation",
        "avg_humidity",
        "avg_windspeed",
    ).join(pm25_df, CITY_DAY_KEY, "left")


def combined_all_pollutants(
    weather: DataFrame, aqi: DataFrame, pollutants: Sequence[str] = POLLUTANTS
) -> DataFrame:
    """Pivot the daily means to one column per pollutant and full outer join them to daily weather."""
    pollutant_means_df = pivot(
        aqi.filter(col("pollutant_type").isin(*pollutants)),
        CITY_DAY_KEY,
        "pollutant_type",
        pollutants,
        aggregate=F.max,
        then_value=col("avg_value"),
        else_value=None,
        prefix="avg_",
        plain_names=True,
    )
    return weather.select(*CITY_DAY_KEY, *DAILY_WEATHER_MEASURES).join(
        pollutant_means_df, CITY_DAY_KEY, "full"
    )
