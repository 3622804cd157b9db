"""Queries that parse and clean landed weather and air-quality payloads."""

from pyspark.sql import DataFrame, SparkSession

from airshed.queries.sql_fragments import (
    parse_finite_number,
    parse_timestamp,
    strip_whitespace,
)
from airshed.sources import aqi_feed, weather_feed
from airshed.sources.tables import read_table

_JSON_BODY = "CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END"


def weather_payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation outcome and hourly record count of each weather response."""
    return weather_feed.scan_payloads(read_table(spark, data_dir, "weather_payloads"))


WEATHER_PAYLOAD_SCAN_SQL = f"""
WITH parsed AS (SELECT DISTINCT *, {_JSON_BODY} AS body FROM weather_payloads),
measured AS (
    SELECT *, [coalesce(json_array_length(body, '$.hourly.' || name), 0) FOR name IN
               ['time', 'temperature_2m', 'relative_humidity_2m', 'windspeed_10m', 'precipitation']] AS lengths
    FROM parsed)
SELECT payload_id, city, fetched_at,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error' WHEN body IS NULL THEN 'malformed'
            WHEN list_min(lengths) = 0 THEN 'no_hours' ELSE 'ok' END AS outcome,
       if(outcome = 'ok', list_min(lengths), 0)::INTEGER AS hours,
       outcome = 'ok' AND list_min(lengths) <> list_max(lengths) AS ragged
FROM measured
"""


def aqi_payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation outcome, observation time and station of each air-quality snapshot."""
    return aqi_feed.scan_payloads(read_table(spark, data_dir, "aqi_payloads"))


AQI_PAYLOAD_SCAN_SQL = f"""
SELECT payload_id, city, fetched_at,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error' WHEN body IS NULL THEN 'malformed'
            WHEN (body ->> '$.status') IS DISTINCT FROM 'ok' THEN 'bad_status'
            WHEN (body ->> '$.data.time.s') IS NULL THEN 'no_time' ELSE 'ok' END AS outcome,
       if(outcome = 'ok', body ->> '$.data.time.s', NULL) AS time_text,
       if(outcome = 'ok', body ->> '$.data.city.name', NULL) AS station_name
FROM (SELECT DISTINCT *, {_JSON_BODY} AS body FROM aqi_payloads)
"""


def weather_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the parallel arrays in weather responses into one row per hour, before any cleaning."""
    return weather_feed.unnest_hours(read_table(spark, data_dir, "weather_payloads"))


WEATHER_UNNEST_SQL = f"""
WITH arrays AS (
    SELECT payload_id, fetched_at, city, body ->> '$.hourly.time[*]' AS times,
           body ->> '$.hourly.temperature_2m[*]' AS t, body ->> '$.hourly.relative_humidity_2m[*]' AS h,
           body ->> '$.hourly.windspeed_10m[*]' AS w, body ->> '$.hourly.precipitation[*]' AS p
    FROM (SELECT DISTINCT *, {_JSON_BODY} AS body FROM weather_payloads WHERE http_status = 200)),
elements AS (
    SELECT payload_id, fetched_at, city,
           unnest(range(least(len(times), len(t), len(h), len(w), len(p))))::INTEGER AS position,
           unnest(times) AS time, unnest(t) AS t, unnest(h) AS h, unnest(w) AS w, unnest(p) AS p
    FROM arrays)
SELECT payload_id, position, fetched_at, time, {parse_finite_number("t")} AS temperature,
       {parse_finite_number("h")} AS humidity, {parse_finite_number("w")} AS windspeed,
       {parse_finite_number("p")} AS precipitation, city
FROM elements WHERE position IS NOT NULL
"""


def weather_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse weather responses into typed hourly rows with rounded measures."""
    return weather_feed.clean_hours(weather_unnest(spark, data_dir)).drop(
        "unreadable_time"
    )


_ROUNDED_MEASURES = ", ".join(
    f"coalesce(try_cast({name}::VARCHAR AS DECIMAL(38, 2))::VARCHAR::DOUBLE, {name}) AS {name}"
    for name in weather_feed.WEATHER_MEASURES
)
WEATHER_CLEAN_SQL = f"""
SELECT payload_id, position, fetched_at, if(time[11] = 'T', {parse_timestamp("spaced")}, NULL) AS timestamp,
       {_ROUNDED_MEASURES}, coalesce(city, 'NEW YORK') AS city
FROM (SELECT *, replace(time, 'T', ' ') || if(length(time) = 16, ':00', '') AS spaced
      FROM ({WEATHER_UNNEST_SQL}) WHERE temperature IS NOT NULL)
"""


def aqi_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten air-quality snapshots into one record per pollutant."""
    return aqi_feed.unnest_records(read_table(spark, data_dir, "aqi_payloads")).drop(
        "fetched_at"
    )


FETCHED_RECORDS_SQL = f"""
SELECT * FROM (
    SELECT payload_id, fetched_at, body ->> '$.data.time.s' AS timestamp,
           {parse_finite_number("(body ->> ('$.data.iaqi.' || key || '.v'))")} AS value,
           upper(key) AS pollutant_type, upper(replace(city, '-', ' ')) AS city_name,
           coalesce(body ->> '$.data.city.name', city_name) AS station_name, 'µg/m³' AS unit
    FROM (SELECT *, {_JSON_BODY} AS body, unnest(['pm25', 'pm10', 'o3', 'no2']) AS key
          FROM (SELECT DISTINCT * FROM aqi_payloads WHERE http_status = 200))
    WHERE (body ->> '$.status') = 'ok')
WHERE timestamp IS NOT NULL AND value IS NOT NULL
"""
AQI_UNNEST_SQL = f"SELECT * EXCLUDE (fetched_at) FROM ({FETCHED_RECORDS_SQL})"


def aqi_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and normalize flat air-quality records, dropping invalid ones."""
    return aqi_feed.clean_records(read_table(spark, data_dir, "aqi_records")).drop(
        "fetched_at"
    )


CLEAN_RECORDS_SQL = f"""
SELECT record_id, fetched_at, {parse_timestamp("r.timestamp")} AS timestamp, value,
       upper(trim(pollutant_type, ' ')) AS parameter, upper({strip_whitespace("city_name")}) AS city,
       {strip_whitespace("station_name")} AS location, unit
FROM aqi_records r
WHERE {parse_timestamp("r.timestamp")} IS NOT NULL AND isfinite(value) AND value >= 0
  AND pollutant_type IS NOT NULL AND city_name IS NOT NULL AND station_name IS NOT NULL AND unit IS NOT NULL
"""
AQI_CLEAN_SQL = f"SELECT * EXCLUDE (fetched_at) FROM ({CLEAN_RECORDS_SQL})"
