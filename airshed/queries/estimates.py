"""Sketches, iterative statistics and ML models, tested by measuring error rather than against reference SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import forecast, pollution, weather
from airshed.functions.text import tidy_name
from airshed.models.observations import filter_valid_readings
from airshed.operators import sketches
from airshed.operators.clipping import sigma_clip
from airshed.queries.common import compute_combined_daily
from airshed.sources.tables import read_table

CITY_POLLUTANT = ["city_name", "pollutant_type"]


def approx_pollutant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 98th percentiles per city and pollutant."""
    readings_df = filter_valid_readings(read_table(spark, data_dir, "air_quality"))
    quantiles_df = sketches.approx_quantiles(
        readings_df, CITY_POLLUTANT, "value", {"p50": 0.5, "p90": 0.9, "p98": 0.98}
    )
    return quantiles_df.withColumnRenamed("row_count", "readings")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and approximate distinct counts for every column of the readings table."""
    return sketches.profile_columns(read_table(spark, data_dir, "air_quality"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities that account for at least 1% of all readings, with approximate counts."""
    readings_df = read_table(spark, data_dir, "air_quality")
    frequent_cities_df = sketches.frequent_values(
        readings_df, tidy_name("city"), min_share=0.01, error=0.001
    )
    return frequent_cities_df.withColumnRenamed("value", "city_name")


def clipped_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the plausible value range per city and pollutant using iterative sigma clipping."""
    readings_df = filter_valid_readings(read_table(spark, data_dir, "air_quality"))
    return sigma_clip(readings_df, CITY_POLLUTANT, "value").withColumnRenamed(
        "passes", "rounds"
    )


def pm25_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress daily PM2.5 on temperature, humidity, wind speed and precipitation across all cities."""
    return pollution.weather_regression(compute_combined_daily(spark, data_dir))


def pm25_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily PM2.5 for the last week of stored data using a model trained on all earlier days."""
    return forecast.forecast_next_day(
        compute_combined_daily(spark, data_dir), first_scored_day=date(2024, 3, 8)
    )


def weather_day_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each city-day to one of five weather clusters and include its PM2.5 level."""
    return weather.cluster_days_by_weather(compute_combined_daily(spark, data_dir))
