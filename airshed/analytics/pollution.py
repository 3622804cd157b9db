"""Pollution trends and their relationship to weather."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    greatest,
    least,
    lit,
    min_by,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    row_number,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from airshed.functions.columns import all_of
from airshed.functions.numbers import varies
from airshed.functions.text import tidy_name
from airshed.functions.times import day_of
from airshed.models.marts import DAILY_WEATHER_MEASURES
from airshed.models.observations import filter_valid_readings
from airshed.models.raw import WEATHER_HOURLY
from airshed.operators.joins import as_of_join, lookup_join
from airshed.operators.merge import latest_per_key
from airshed.operators.regression import fit_least_squares
from airshed.operators.reshape import unpivot
from airshed.runtime import create_small_df

_MIN_CORRELATION_DAYS = 3


def join_readings_with_weather(
    air_quality: DataFrame,
    weather_hourly: DataFrame,
    max_age: timedelta = timedelta(hours=3),
) -> DataFrame:
    """As-of join each valid reading to its city's latest weather within `max_age`, with nulls if unmatched."""
    readings = filter_valid_readings(air_quality).select(
        "id",
        col("timestamp").alias("measured_at"),
        "city_name",
        "pollutant_type",
        "value",
    )
    weather = weather_hourly.filter(col("temperature").isNotNull()).select(
        "id",
        tidy_name("city").alias("city_name"),
        col("timestamp").alias("weather_at"),
        *WEATHER_HOURLY.values
    )
    deduplicated_weather = latest_per_key(
        weather, ["city_name", "weather_at"], ["id"]
    ).drop("id")
    return as_of_join(
        readings,
        deduplicated_weather,
        ["city_name"],
        "measured_at",
        "weather_at",
        max_age,
    )


def find_pollution_episodes(
    daily_aqi: DataFrame, pollutant: str, threshold: float
) -> DataFrame:
    """Find each city's runs of consecutive days with a pollutant's mean above `threshold`, and their peaks.

    Each window partition has one row per day, so the date range bounds its size even under data skew.
    """
    exceedance_days = daily_aqi.filter(
        (col("pollutant_type") == pollutant) & (col("avg_value") > threshold)
    )
    day = day_of("date")
    # Gaps and islands: date minus row number is constant over consecutive days, so it identifies the run.
    run_key = date_sub(
        day, row_number().over(Window.partitionBy("city_name").orderBy("date"))
    )
    return (
        exceedance_days.withColumn("run", run_key)
        .groupBy("city_name", "run")
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            count("*").alias("days"),
            F.max("avg_value").alias("peak_value"),
            min_by(day, struct(-col("avg_value"), day)).alias("peak_date"),
        )
        .drop("run")
    )


def count_days_by_severity_band(daily_aqi: DataFrame, bands: DataFrame) -> DataFrame:
    """Count the days per city and month whose mean falls in each severity band. A null bound means unbounded."""
    daily_mean = col("avg_value").cast("double")
    is_outside_band = (daily_mean < col("lower_bound")) | (
        daily_mean >= col("upper_bound")
    )
    month = trunc(day_of("date"), "month").alias("month")
    return (
        lookup_join(
            daily_aqi,
            bands.dropna(subset="pollutant_type"),
            ["pollutant_type"],
            "inner",
        )
        .filter(~is_outside_band.eqNullSafe(True))
        .groupBy("city_name", month, "band_id", "pollutant_type", "band")
        .agg(count("*").alias("days"), F.max("avg_value").alias("peak_value"))
    )


def weather_correlation(combined_daily: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between daily PM2.5 and each weather measure, per city.

    The correlation is null if there are fewer than three days or either variable is constant.
    """
    daily_df = combined_daily.select(
        "city_name", col("avg_pm25").cast("double"), *DAILY_WEATHER_MEASURES
    )
    unpivoted_df = unpivot(
        daily_df, keep=["city_name", "avg_pm25"], cast_to="double", field_name="measure"
    )
    columns = ("avg_pm25", "value")
    # In ANSI mode corr() raises on a constant column, so derive the coefficient from the regression sums.
    denominator = sqrt(regr_sxx(*columns) * regr_syy(*columns))
    coefficient = greatest(
        lit(-1.0), least(lit(1.0), try_divide(regr_sxy(*columns), denominator))
    )
    both_not_null = col("avg_pm25").isNotNull() & col("value").isNotNull()
    both_vary = all_of(varies(when(both_not_null, col(column))) for column in columns)
    is_defined = (regr_count(*columns) >= _MIN_CORRELATION_DAYS) & both_vary
    return unpivoted_df.groupBy("city_name", "measure").agg(
        regr_count(*columns).alias("days"),
        when(is_defined, coefficient).alias("correlation"),
    )


def weather_regression(combined_daily: DataFrame) -> DataFrame:
    """Regress daily PM2.5 on weather by least squares. Coefficients are null unless the solution is unique."""
    model = fit_least_squares(combined_daily, DAILY_WEATHER_MEASURES, "avg_pm25")
    coefficients = {"intercept": model.intercept, **model.weights}
    rows = [
        (term, value if model.unique else None, model.training_rows)
        for term, value in coefficients.items()
    ]
    return create_small_df(
        combined_daily.sparkSession,
        rows,
        "term string, coefficient double, training_rows bigint",
    )
