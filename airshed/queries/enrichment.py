"""Queries that add derived columns: surrogate keys, null-safe arithmetic and URL components."""

from pyspark.sql import DataFrame, SparkSession

from airshed.functions.keys import NULL_MARKER, surrogate_key
from airshed.functions.numbers import safe_add, safe_divide, safe_subtract
from airshed.functions.times import format_timestamp
from airshed.functions.urls import url_host, url_parameter, url_path
from airshed.models.observations import station_snapshots
from airshed.queries.sql_fragments import extract_host
from airshed.sources.tables import read_table


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each reading's natural key into a deterministic surrogate key, in current and legacy formats."""
    key_columns = [format_timestamp("timestamp"), "city", "parameter", "location"]
    return read_table(spark, data_dir, "air_quality").select(
        "id",
        surrogate_key(key_columns).alias("surrogate_key"),
        surrogate_key(key_columns, null_as="").alias("legacy_key"),
    )


SURROGATE_KEYS_SQL = f"""
SELECT id,
       md5(head || coalesce(parameter, marker) || '-' || coalesce(location, marker)) AS surrogate_key,
       md5(concat(head, parameter, '-', location)) AS legacy_key
FROM (SELECT *, strftime(timestamp, '%Y-%m-%d %H:%M:%S-') || city || '-' AS head, '{NULL_MARKER}' AS marker
      FROM air_quality)
"""

_SNAPSHOTS = """(
SELECT timestamp, city, location,
       max(valid) FILTER (upper(parameter) = 'PM25') AS pm25, max(valid) FILTER (upper(parameter) = 'PM10') AS pm10,
       max(valid) FILTER (upper(parameter) = 'O3') AS o3, max(valid) FILTER (upper(parameter) = 'NO2') AS no2
FROM (SELECT *, if(isfinite(value) AND value >= 0, value, NULL) AS valid FROM air_quality) GROUP BY ALL)
"""


def safe_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the four pollutants in each station snapshot, treating nulls as 0."""
    snapshots_df = station_snapshots(
        read_table(spark, data_dir, "air_quality"), ["PM25", "PM10", "O3", "NO2"]
    )
    return snapshots_df.withColumn("total", safe_add(["pm25", "pm10", "o3", "no2"]))


SAFE_TOTALS_SQL = (
    f"SELECT *, coalesce(list_sum([pm25, pm10, o3, no2]), 0) AS total FROM {_SNAPSHOTS}"
)


def safe_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coarse particulate matter (PM10 minus PM2.5) per station snapshot, treating nulls as 0."""
    snapshots_df = station_snapshots(
        read_table(spark, data_dir, "air_quality"), ["PM10", "PM25"]
    )
    return snapshots_df.withColumn("coarse", safe_subtract(["pm10", "pm25"]))


SAFE_DIFFERENCES_SQL = f"""
SELECT timestamp, city, location, pm10, pm25, ifnull(pm10, 0) - ifnull(pm25, 0) AS coarse FROM {_SNAPSHOTS}
"""


def safe_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PM2.5/PM10 ratio per station snapshot, or null if either value is null or PM10 is 0."""
    snapshots_df = station_snapshots(
        read_table(spark, data_dir, "air_quality"), ["PM25", "PM10"]
    )
    return snapshots_df.withColumn("fine_share", safe_divide("pm25", "pm10"))


SAFE_RATIOS_SQL = f"""
SELECT timestamp, city, location, pm25, pm10, if(pm10 <> 0, pm25 / pm10, NULL) AS fine_share FROM {_SNAPSHOTS}
"""


def url_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host from each station's URL."""
    return read_table(spark, data_dir, "stations").select(
        "station_id", "url", url_host("url").alias("host")
    )


URL_HOSTS_SQL = f"SELECT station_id, url, {extract_host('url')} AS host FROM stations"


def url_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the path from each station's URL."""
    return read_table(spark, data_dir, "stations").select(
        "station_id", "url", url_path("url").alias("path")
    )


URL_PATHS_SQL = """
SELECT station_id, url, if(regexp_matches(bare, '[/?]'), regexp_extract(bare, '/([^?]*)', 1), bare) AS path
FROM (SELECT *, replace(replace(url, 'http://', ''), 'https://', '') AS bare FROM stations)
"""


def url_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the `utm_source`, `utm_medium` and `id` query parameters from each station's URL."""
    return read_table(spark, data_dir, "stations").select(
        "station_id",
        "url",
        url_parameter("url", "utm_source").alias("utm_source"),
        url_parameter("url", "utm_medium").alias("utm_medium"),
        url_parameter("url", "id").alias("id_value"),
    )


URL_PARAMETERS_SQL = """
SELECT station_id, url,
       nullif(regexp_extract(url, '(?s)utm_source=(.*?)(&|utm_source=|$)', 1), '') AS utm_source,
       nullif(regexp_extract(url, '(?s)utm_medium=(.*?)(&|utm_medium=|$)', 1), '') AS utm_medium,
       nullif(regexp_extract(url, '(?s)id=(.*?)(&|id=|$)', 1), '') AS id_value
FROM stations
"""
