"""Transformations of the raw readings: name normalization, station snapshots and long-format observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, trim, upper, when

from airshed.functions.keys import surrogate_key
from airshed.functions.numbers import is_finite, is_valid_reading
from airshed.functions.text import tidy_name
from airshed.operators.reshape import pivot, unpivot

WEATHER_UNITS = {
    "temperature": "°C",
    "humidity": "%",
    "windspeed": "km/h",
    "precipitation": "mm",
}


def with_normalized_names(air_quality: DataFrame) -> DataFrame:
    """Add `city_name`, `station_name` and `pollutant_type`, normalized as in staging, without filtering rows."""
    return air_quality.withColumns(
        {
            "city_name": tidy_name("city"),
            "station_name": trim("location"),
            "pollutant_type": upper("parameter"),
        }
    )


def filter_valid_readings(air_quality: DataFrame) -> DataFrame:
    """Return the valid readings with normalized names and unrounded values."""
    return with_normalized_names(air_quality.filter(is_valid_reading("value")))


def station_snapshots(air_quality: DataFrame, pollutants: Sequence[str]) -> DataFrame:
    """Pivot to one row per timestamp, city and station, with each pollutant's maximum valid value or null."""
    return pivot(
        air_quality,
        ["timestamp", "city", "location"],
        upper("parameter"),
        pollutants,
        aggregate=F.max,
        then_value=when(is_valid_reading("value"), col("value")),
        else_value=None,
        plain_names=True,
    )


def unpivot_observations(
    weather_hourly: DataFrame, air_quality: DataFrame
) -> DataFrame:
    """Union both raw tables in long format, with one row and surrogate key per measured value."""
    unit_map = create_map(
        *(lit(text) for pair in WEATHER_UNITS.items() for text in pair)
    )
    hourly_df = weather_hourly.select(
        "id", "timestamp", tidy_name("city").alias("city_name"), *WEATHER_UNITS
    )
    weather_df = (
        unpivot(
            hourly_df,
            keep=["id", "timestamp", "city_name"],
            cast_to="double",
            field_name="measure",
        )
        .filter(is_finite("value"))
        .withColumns({"source": lit("weather"), "unit": unit_map[col("measure")]})
    )
    air_df = filter_valid_readings(
        air_quality.filter(col("parameter").isNotNull())
    ).withColumns({"source": lit("air"), "measure": col("pollutant_type")})
    return weather_df.unionByName(air_df, allowMissingColumns=True).select(
        surrogate_key(["source", "id", "measure"]).alias("observation_key"),
        "source",
        col("timestamp").alias("measured_at"),
        "city_name",
        "station_name",
        "measure",
        "value",
        "unit",
    )
