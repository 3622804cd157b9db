"""Analytical queries for feed health, pollution and weather."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import feeds, pollution, weather
from airshed.queries.common import aqi_days, compute_combined_daily, weather_days
from airshed.queries.models import (
    MART_COMBINED_DAILY_SQL,
    MART_DAILY_AQI_SQL,
    MART_DAILY_WEATHER_SQL,
)
from airshed.queries.payloads import WEATHER_CLEAN_SQL
from airshed.queries.sql_fragments import VALID_READINGS, exact_mean, extract_host
from airshed.sources import weather_feed
from airshed.sources.tables import read_table


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily availability per host for the weather and AQI feeds."""
    return feeds.feed_health(
        {
            feed: read_table(spark, data_dir, f"{feed}_payloads")
            for feed in ("weather", "aqi")
        }
    )


FEED_HEALTH_SQL = f"""
SELECT feed, {extract_host("request_url")} AS host, fetched_at::DATE AS fetch_date, count(*) AS requests,
       count(*) FILTER (http_status = 200) AS succeeded, count(*) FILTER (http_status <> 200) AS failed,
       count(*) FILTER (http_status IS NULL) AS unanswered, succeeded / requests AS success_share
FROM (SELECT 'weather' AS feed, * FROM weather_payloads UNION SELECT 'aqi', * FROM aqi_payloads)
GROUP BY 1, 2, 3
"""


def weather_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each city's hourly temperatures change between overlapping fetches."""
    hourly_df = weather_feed.unnest_hours(
        read_table(spark, data_dir, "weather_payloads"), copies=True
    )
    return feeds.audit_temperature_revisions(weather_feed.clean_hours(hourly_df))


WEATHER_REVISION_AUDIT_SQL = f"""
WITH hours AS (
    SELECT city, list(temperature ORDER BY fetched_at, payload_id, position) AS versions,
           if(len(versions) > 1, abs(versions[-1] - versions[1]), NULL) AS change
    FROM ({WEATHER_CLEAN_SQL}) WHERE timestamp IS NOT NULL GROUP BY city, timestamp)
SELECT city, count(*) AS hours, count(change) AS refetched_hours, count(*) FILTER (change > 0) AS revised_hours,
       avg(change) AS mean_change, max(change) AS max_change
FROM hours GROUP BY city
"""


def city_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily data completeness per active city over the stored period, including days with no data."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("cities", "weather_hourly", "air_quality")
    )
    return feeds.city_day_completeness(
        *tables, start=date(2024, 1, 1), end=date(2024, 3, 15)
    )


CITY_DAY_COMPLETENESS_SQL = f"""
WITH calendar AS (
    SELECT city_id, upper(trim(city, ' ')) AS city_name,
           unnest(range(DATE '2024-01-01', DATE '2024-03-15', INTERVAL 1 DAY))::DATE AS date
    FROM cities WHERE is_active),
weather AS (
    SELECT upper(trim(city, ' ')) AS city_name, timestamp::DATE AS date, count(DISTINCT hour(timestamp)) AS n
    FROM weather_hourly WHERE temperature IS NOT NULL GROUP BY ALL),
air AS (
    SELECT city_name, timestamp::DATE AS date, count(DISTINCT station_name) AS n
    FROM ({VALID_READINGS}) GROUP BY ALL)
SELECT city_id, date, coalesce(weather.n, 0) AS weather_hours, coalesce(air.n, 0) AS air_stations,
       weather_hours = 24 AND air_stations >= 1 AS complete
FROM calendar LEFT JOIN weather USING (city_name, date) LEFT JOIN air USING (city_name, date)
"""


def readings_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each air-quality reading to its city's latest weather, with a three-hour lookback."""
    readings_df = read_table(spark, data_dir, "air_quality")
    weather_df = read_table(spark, data_dir, "weather_hourly")
    return pollution.join_readings_with_weather(readings_df, weather_df)


READINGS_WITH_WEATHER_SQL = f"""
SELECT r.id, r.timestamp AS measured_at, r.city_name, pollutant_type, value, w.timestamp AS weather_at,
       temperature, humidity, windspeed, precipitation
FROM ({VALID_READINGS}) r
LEFT JOIN (SELECT * FROM weather_hourly WHERE temperature IS NOT NULL) w
       ON upper(trim(w.city, ' ')) = r.city_name
      AND w.timestamp BETWEEN r.timestamp - INTERVAL 3 HOUR AND r.timestamp
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY w.timestamp DESC, w.id DESC) = 1
"""


def pm25_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily PM2.5 with temperature, humidity, wind speed and precipitation per city."""
    return pollution.weather_correlation(compute_combined_daily(spark, data_dir))


PM25_WEATHER_CORRELATION_SQL = f"""
WITH pairs AS (
    SELECT city_name, avg_pm25,
           unnest(['avg_temperature', 'avg_humidity', 'avg_windspeed', 'total_precipitation']) AS measure,
           unnest([avg_temperature, avg_humidity, avg_windspeed, total_precipitation]) AS value
    FROM ({MART_COMBINED_DAILY_SQL}))
SELECT city_name, measure, count(avg_pm25 + value) AS days,
       if(days >= 3 AND isfinite(corr(avg_pm25, value)), corr(avg_pm25, value), NULL) AS correlation
FROM pairs GROUP BY 1, 2
"""


def pollutant_band_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days in each severity band by city, month and pollutant."""
    return pollution.count_days_by_severity_band(
        aqi_days(spark, data_dir), read_table(spark, data_dir, "pollutant_bands")
    )


POLLUTANT_BAND_DAYS_SQL = f"""
SELECT city_name, date_trunc('month', date)::DATE AS month, band_id, pollutant_type, band, count(*) AS days,
       max(avg_value) AS peak_value
FROM ({MART_DAILY_AQI_SQL}) JOIN pollutant_bands USING (pollutant_type)
WHERE (lower_bound IS NULL OR lower_bound <= avg_value) AND (upper_bound IS NULL OR avg_value < upper_bound)
GROUP BY ALL
"""


def temperature_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous daily mean temperatures using the city's mean and stddev over the previous seven days."""
    return weather.detect_temperature_anomalies(weather_days(spark, data_dir))


TEMPERATURE_DEVIATIONS_SQL = f"""
WITH days AS ({MART_DAILY_WEATHER_SQL})
SELECT d.date, d.city_name, d.avg_temperature, count(b.date) AS baseline_days,
       {exact_mean("b.avg_temperature")} AS baseline_mean, stddev_samp(b.avg_temperature) AS baseline_stddev,
       baseline_days >= 3
           AND round(abs(d.avg_temperature - avg(b.avg_temperature)) - 2 * baseline_stddev, 10) > 0 AS unusual
FROM days d LEFT JOIN days b
  ON b.city_name = d.city_name AND b.date BETWEEN d.date - INTERVAL 7 DAY AND d.date - INTERVAL 1 DAY
GROUP BY 1, 2, 3
"""


def pm25_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of consecutive days with mean PM2.5 above 35 in each city."""
    episodes_df = pollution.find_pollution_episodes(
        aqi_days(spark, data_dir), "PM25", threshold=35
    )
    return episodes_df.withColumnRenamed("peak_value", "peak_pm25")


PM25_EPISODES_SQL = f"""
WITH bad_days AS (
    SELECT city_name, date::DATE AS day, avg_value,
           lag(day) OVER (PARTITION BY city_name ORDER BY day) IS DISTINCT FROM day - 1 AS starts
    FROM ({MART_DAILY_AQI_SQL}) WHERE pollutant_type = 'PM25' AND avg_value > 35)
SELECT city_name, min(day) AS start_date, max(day) AS end_date, count(*) AS days, max(avg_value) AS peak_pm25,
       first(day ORDER BY avg_value DESC, day) AS peak_date
FROM (SELECT *, count_if(starts) OVER (PARTITION BY city_name ORDER BY day) AS episode FROM bad_days)
GROUP BY city_name, episode
"""
