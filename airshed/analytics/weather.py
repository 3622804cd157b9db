"""Temperature anomaly detection and weather clustering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lit,
    stddev_samp,
    transform,
    unix_date,
)

from airshed.functions.hundredths import rounded_mean
from airshed.functions.times import day_of
from airshed.models.marts import CITY_DAY_KEY, DAILY_WEATHER_MEASURES
from airshed.operators.kmeans import assign_clusters

_MIN_BASELINE_DAYS = 3


def detect_temperature_anomalies(
    daily_weather: DataFrame, baseline_days: int = 7, sigmas: float = 2.0
) -> DataFrame:
    """Compare each day's mean temperature with a rolling baseline of the city's preceding calendar days.

    A day is `unusual` if it is more than `sigmas` standard deviations from the mean of a baseline of at
    least three days. Each window partition has one row per day, so the date range bounds its size.
    """
    temperature = col("avg_temperature")
    window = (
        Window.partitionBy("city_name")
        .orderBy(unix_date(day_of("date")))
        .rangeBetween(-baseline_days, -1)
    )
    # Deltas from the current day in integer hundredths sum exactly, so a day right at the threshold is not flagged.
    deltas = transform(
        collect_list(temperature).over(window),
        lambda x: ((x - temperature) * 100).cast("double"),
    )
    baselines = daily_weather.select(
        *CITY_DAY_KEY,
        temperature,
        count(temperature).over(window).alias("baseline_days"),
        F.sum(temperature).over(window).alias("baseline_total"),
        aggregate(deltas, lit(0.0), lambda acc, delta: acc + delta).alias("total"),
        aggregate(deltas, lit(0.0), lambda acc, delta: acc + delta * delta).alias(
            "squares"
        ),
        stddev_samp(temperature).over(window).alias("baseline_stddev"),
    )
    n = col("baseline_days")
    delta_sum = col("total")
    is_outlier = delta_sum * delta_sum * (n - 1) > sigmas**2 * n * (
        n * col("squares") - delta_sum * delta_sum
    )
    return baselines.select(
        *CITY_DAY_KEY,
        temperature,
        n,
        rounded_mean(col("baseline_total") * 100, n).alias("baseline_mean"),
        "baseline_stddev",
        ((n >= _MIN_BASELINE_DAYS) & is_outlier).alias("unusual"),
    )


def cluster_days_by_weather(
    combined_daily: DataFrame, num_clusters: int = 5
) -> DataFrame:
    """Cluster the city-days that have complete weather data, so that PM2.5 can be compared across clusters."""
    clustered_df = assign_clusters(
        combined_daily.select(*CITY_DAY_KEY, "avg_pm25", *DAILY_WEATHER_MEASURES),
        DAILY_WEATHER_MEASURES,
        num_clusters,
        name="day_type",
    )
    return clustered_df.drop(*DAILY_WEATHER_MEASURES)
