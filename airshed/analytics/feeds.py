"""Feed reliability metrics: availability, revisions and completeness."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    hour,
    lit,
    sequence,
    struct,
    when,
)

from airshed.functions.text import tidy_name
from airshed.functions.times import day_of
from airshed.functions.urls import url_host
from airshed.models.observations import filter_valid_readings
from airshed.operators.joins import lookup_join
from airshed.operators.union import union_relations
from airshed.sources.responses import HTTP_OK

_HOURS_PER_DAY = 24


def feed_health(responses: Mapping[str, DataFrame]) -> DataFrame:
    """Count requests and their outcomes per feed, host and fetch date, without reading response bodies."""
    status = col("http_status")
    requests = (
        union_relations(responses, source_column="feed")
        .select(
            "feed",
            "payload_id",
            url_host("request_url").alias("host"),
            "fetched_at",
            status,
        )
        .distinct()
    )
    return requests.groupBy(
        "feed", "host", day_of("fetched_at").alias("fetch_date")
    ).agg(
        count("*").alias("requests"),
        count_if(status == HTTP_OK).alias("succeeded"),
        count_if(status != HTTP_OK).alias("failed"),
        count_if(status.isNull()).alias("unanswered"),
        (count_if(status == HTTP_OK) / count("*")).alias("success_share"),
    )


def audit_temperature_revisions(cleaned_weather: DataFrame) -> DataFrame:
    """Report per city how often and by how much an hour's temperature changed from first to last fetch.

    `cleaned_weather` holds cleaned hourly records. Each task keeps only the first and last version of
    an hour, so the aggregation state stays bounded however many times it was fetched.
    """
    version = struct("fetched_at", "payload_id", "position", "temperature")
    first, last = F.min(version), F.max(version)
    hourly_changes = (
        cleaned_weather.filter(col("timestamp").isNotNull())
        .groupBy("city", "timestamp")
        .agg(
            when(
                first != last, F.abs(last["temperature"] - first["temperature"])
            ).alias("change")
        )
    )
    return hourly_changes.groupBy("city").agg(
        count("*").alias("hours"),
        count("change").alias("refetched_hours"),
        count_if(col("change") != 0).alias("revised_hours"),
        avg("change").alias("mean_change"),
        F.max("change").alias("max_change"),
    )


def city_day_completeness(
    cities: DataFrame,
    weather_hourly: DataFrame,
    air_quality: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Count weather hours and reporting stations per active city and day in [start, end), filling gaps with 0."""
    if start >= end:
        raise ValueError(f"The range from {start} to {end} is empty")
    day = day_of("timestamp").alias("date")
    in_range = (col("timestamp") >= lit(start)) & (col("timestamp") < lit(end))
    # Count distinct hours with a bitmask (one bit per hour) to avoid the extra shuffle of count_distinct.
    hour_bit = call_function("shiftleft", lit(1), hour("timestamp"))
    hour_counts = (
        weather_hourly.filter(in_range & col("temperature").isNotNull())
        .groupBy(tidy_name("city").alias("city_name"), day)
        .agg(bit_count(bit_or(hour_bit)).cast("bigint").alias("weather_hours"))
    )
    station_counts = (
        filter_valid_readings(air_quality.filter(in_range))
        .groupBy("city_name", day)
        .agg(count_distinct("station_name").alias("air_stations"))
    )
    date_spine = cities.filter("is_active").select(
        "city_id",
        tidy_name("city").alias("city_name"),
        explode(sequence(lit(start), date_sub(lit(end), 1))).alias("date"),
    )
    join_keys = ["city_name", "date"]
    return (
        lookup_join(
            date_spine, hour_counts.join(station_counts, join_keys, "full"), join_keys
        )
        .select("city_id", "date", "weather_hours", "air_stations")
        .fillna(0, ["weather_hours", "air_stations"])
        .withColumn(
            "complete",
            (col("weather_hours") == _HOURS_PER_DAY) & (col("air_stations") > 0),
        )
    )
