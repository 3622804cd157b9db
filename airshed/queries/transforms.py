"""Whole-table transforms: series, projections, reshaping, deduplication and unions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, upper

from airshed.operators import frequencies, merge, reshape, series, union
from airshed.queries.common import create_linked_warehouse
from airshed.sources import discovery
from airshed.sources.aqi_feed import FEED_POLLUTANTS
from airshed.sources.tables import read_table


def generate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the integers from 1 to the row count of `weather_hourly`."""
    return series.generate_series(
        spark, read_table(spark, data_dir, "weather_hourly").count()
    )


GENERATE_SERIES_SQL = (
    "SELECT row_number() OVER () AS generated_number FROM weather_hourly"
)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per hour of the reporting period, including hours with no readings."""
    start = datetime(2024, 1, 1)
    end = datetime(2024, 3, 22)
    readings = read_table(spark, data_dir, "air_quality")
    return series.count_per_period(
        readings, "timestamp", "hour", start, end, name="readings"
    )


DATE_SPINE_SQL = """
SELECT date_hour, count(id) AS readings
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-22', INTERVAL 1 HOUR) hours(date_hour)
LEFT JOIN air_quality ON date_trunc('hour', timestamp) = date_hour GROUP BY 1
"""


def select_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the metadata columns from the readings and prefix the remaining columns for joins."""
    readings = read_table(spark, data_dir, "air_quality")
    return reshape.select_except(
        readings, ["ID", "Created_At", "no_such_column"], prefix="aq_"
    )


SELECT_EXCEPT_SQL = """
SELECT timestamp AS aq_timestamp, city AS aq_city, location AS aq_location, parameter AS aq_parameter,
       value AS aq_value, unit AS aq_unit
FROM air_quality
"""


def nullcheck_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings with null in every string column of the readings."""
    return reshape.empty_text_to_null(read_table(spark, data_dir, "air_quality"))


NULLCHECK_TABLE_SQL = """
SELECT * REPLACE (nullif(city, '') AS city, nullif(location, '') AS location,
                  nullif(parameter, '') AS parameter, nullif(unit, '') AS unit)
FROM air_quality
"""


def unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the hourly weather to one row per source row and measure."""
    weather = read_table(spark, data_dir, "weather_hourly")
    return reshape.unpivot(
        weather,
        keep=["id", "timestamp", "city"],
        remove=["created_at"],
        cast_to="double",
    )


UNPIVOT_SQL = """
SELECT id, timestamp, city, field_name, value FROM weather_hourly
UNPIVOT INCLUDE NULLS (value FOR field_name IN (temperature, humidity, windspeed, precipitation))
"""


def pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and reporting stations per city, pivoted by pollutant."""
    # Pre-aggregate to one row per sensor so station counts avoid distinct aggregates, which expand the rows.
    sensor_counts = (
        read_table(spark, data_dir, "air_quality")
        .groupBy("city", "parameter", "location")
        .count()
    )
    pivot_args = ("parameter", FEED_POLLUTANTS)
    reading_aggs = reshape.pivot_columns(
        *pivot_args, then_value=col("count"), prefix="n_", plain_names=True
    )
    station_aggs = reshape.pivot_columns(
        *pivot_args,
        aggregate=count,
        then_value=col("location"),
        else_value=None,
        prefix="stations_",
        plain_names=True,
    )
    return sensor_counts.groupBy("city").agg(*reading_aggs, *station_aggs)


PIVOT_SQL = """
SELECT city, count(*) FILTER (parameter = 'PM25') AS n_pm25, count(*) FILTER (parameter = 'PM10') AS n_pm10,
       count(*) FILTER (parameter = 'O3') AS n_o3, count(*) FILTER (parameter = 'NO2') AS n_no2,
       count(DISTINCT location) FILTER (parameter = 'PM25') AS stations_pm25,
       count(DISTINCT location) FILTER (parameter = 'PM10') AS stations_pm10,
       count(DISTINCT location) FILTER (parameter = 'O3') AS stations_o3,
       count(DISTINCT location) FILTER (parameter = 'NO2') AS stations_no2
FROM air_quality GROUP BY city
"""


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged weather record for each hour and city."""
    weather_batches = read_table(spark, data_dir, "weather_batches")
    return merge.deduplicate(
        weather_batches, ["timestamp", "city"], [desc("fetched_at"), desc("row_id")]
    )


DEDUPLICATE_SQL = """
SELECT * FROM weather_batches
QUALIFY row_number() OVER (PARTITION BY timestamp, city ORDER BY fetched_at DESC, row_id DESC) = 1
"""


def column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 station names by number of PM2.5 readings."""
    warehouse = create_linked_warehouse(spark, data_dir, "air_quality")
    counts = discovery.column_values(
        warehouse, "raw.air_quality", "location", where="parameter = 'PM25'"
    )
    return frequencies.top_values(counts, 100)


COLUMN_VALUES_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, location NULLS LAST))::INTEGER AS position,
       location AS value, count(*) AS n_records
FROM air_quality WHERE parameter = 'PM25' GROUP BY location QUALIFY position <= 100
"""


def bucket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per pollutant in 20 equal-width buckets from 0 to 200."""
    pollutant = upper("parameter").alias("pollutant_type")
    readings = read_table(spark, data_dir, "air_quality")
    return frequencies.histogram(
        readings, "value", 0, 200, 20, group_by=[pollutant], name="readings"
    )


BUCKET_HISTOGRAM_SQL = """
SELECT upper(parameter) AS pollutant_type,
       CASE WHEN isnan(value) THEN NULL WHEN value < 0 THEN 0 WHEN value >= 200 THEN 21
            ELSE floor(value / 10)::BIGINT + 1 END AS bucket,
       count(*) AS readings
FROM air_quality GROUP BY 1, 2
"""


def union_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the hourly weather table with its archive, which has a different schema."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("weather_hourly", "weather_archive")
    }
    return union.union_relations(tables, exclude=["created_at", "exported_at"])


UNION_RELATIONS_SQL = """
SELECT 'weather_hourly' AS source_relation, * EXCLUDE (created_at) FROM weather_hourly
UNION ALL BY NAME
SELECT 'weather_archive' AS source_relation, * EXCLUDE (exported_at, humidity),
       if(isfinite(try_cast(humidity AS DOUBLE)), try_cast(humidity AS DOUBLE), NULL) AS humidity
FROM weather_archive
"""


def union_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all flat weather tables, discovered by table name pattern."""
    tables = (
        "weather_hourly",
        "weather_batches",
        "weather_archive",
        "weather_payloads",
        "air_quality",
    )
    return discovery.read_matching(
        create_linked_warehouse(spark, data_dir, *tables),
        "WEATHER%",
        exclude="%payloads",
        columns=["timestamp", "city", "temperature", "windspeed"],
    )


UNION_BY_PATTERN_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS source_relation, timestamp, city, temperature, windspeed FROM {table}"
    for table in ("weather_hourly", "weather_batches", "weather_archive")
)
