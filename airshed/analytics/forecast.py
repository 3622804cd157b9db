"""Next-day PM2.5 forecast model, trained across all cities.

Pollution persists from one day to the next, reverts to a city's baseline, and rises or falls with
changes in the weather. These effects are multiplicative, so the model is linear in log space,
which also limits the influence of sensor outliers on the fit.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    unix_date,
)

from airshed.functions.times import day_of
from airshed.models.marts import CITY_DAY_KEY, DAILY_WEATHER_MEASURES
from airshed.operators.regression import fit_least_squares
from airshed.scratch import materialize

FEATURES = (
    "log_previous",
    "log_usual",
    *(f"{measure}_change" for measure in DAILY_WEATHER_MEASURES),
)
_BASELINE_DAYS = 28
# Cap log predictions so that extreme inputs cannot overflow. All mart values are below exp(_MAX_LOG).
_MAX_LOG = 37.0


def build_forecast_features(combined_daily: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each city-day that has PM2.5 for both that day and the previous day.

    Features use weather up to and including that day, but only earlier PM2.5. Missing weather counts as unchanged.
    """
    city_window = Window.partitionBy("city_name").orderBy(unix_date(day_of("date")))

    def lag_one_day(column_name: str) -> Column:
        return F.max(column_name).over(city_window.rangeBetween(-1, -1))

    weather_changes = (
        coalesce(asinh(measure) - asinh(lag_one_day(measure)), lit(0.0)).alias(
            f"{measure}_change"
        )
        for measure in DAILY_WEATHER_MEASURES
    )
    return combined_daily.select(
        *CITY_DAY_KEY,
        lag_one_day("avg_pm25").alias("previous_pm25"),
        col("avg_pm25").alias("actual_pm25"),
        log1p(lag_one_day("avg_pm25")).alias("log_previous"),
        avg(log1p("avg_pm25"))
        .over(city_window.rangeBetween(-_BASELINE_DAYS, -1))
        .alias("log_usual"),
        *weather_changes,
    ).dropna(subset=["previous_pm25", "actual_pm25"])


def forecast_next_day(combined_daily: DataFrame, first_scored_day: date) -> DataFrame:
    """Train on the days before `first_scored_day` and predict PM2.5 from that day onward.

    Falls back to the previous day's value if there is no training data.
    """
    features_df = materialize(build_forecast_features(combined_daily))
    in_scoring_period = day_of("date") >= lit(first_scored_day)
    training_df = features_df.filter(~in_scoring_period).withColumn(
        "log_actual", log1p("actual_pm25")
    )
    model = fit_least_squares(training_df, FEATURES, "log_actual").rounded(8)
    if model.training_rows:
        prediction = expm1(least(greatest(model.prediction(), lit(0.0)), lit(_MAX_LOG)))
    else:
        prediction = col("previous_pm25").cast("double")
    return features_df.filter(in_scoring_period).select(
        *CITY_DAY_KEY,
        "previous_pm25",
        "actual_pm25",
        prediction.alias("predicted_pm25"),
    )
