"""Explicit schemas for the input tables, and readers that apply them. Schemas are never inferred."""

from pyspark.sql import DataFrame, SparkSession

_RESPONSE_SCHEMA = (
    "payload_id bigint, city string, fetched_at timestamp_ntz, request_url string, http_status int, "
    "payload string"
)

SCHEMAS = {
    # Stored readings
    "weather_hourly": (
        "id bigint, timestamp timestamp_ntz, city string, temperature double, humidity double, "
        "windspeed double, precipitation double, created_at timestamp_ntz"
    ),
    "air_quality": (
        "id bigint, timestamp timestamp_ntz, city string, location string, parameter string, "
        "value double, unit string, created_at timestamp_ntz"
    ),
    # Landing data awaiting ingestion
    "weather_payloads": _RESPONSE_SCHEMA,
    "aqi_payloads": _RESPONSE_SCHEMA,
    "weather_batches": (
        "row_id bigint, fetched_at timestamp_ntz, timestamp timestamp_ntz, city string, "
        "temperature double, humidity double, windspeed double, precipitation double"
    ),
    "aqi_records": (
        "record_id bigint, fetched_at timestamp_ntz, timestamp string, value double, "
        "pollutant_type string, city_name string, station_name string, unit string"
    ),
    "weather_archive": (
        "city string, timestamp timestamp_ntz, temperature double, windspeed double, humidity string, "
        "is_forecast boolean, exported_at timestamp_ntz"
    ),
    # Reference tables
    "cities": (
        "city_id bigint, city string, slug string, latitude double, longitude double, is_active boolean"
    ),
    "stations": (
        "station_id bigint, city_id bigint, station_name string, latitude double, longitude double, "
        "url string"
    ),
    "sensor_periods": (
        "period_id bigint, station_id bigint, parameter string, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz"
    ),
    "pollutant_bands": (
        "band_id bigint, pollutant_type string, band string, lower_bound double, upper_bound double"
    ),
}


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of `table` under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_files(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at `path` using the schema of `table`."""
    return spark.read.format(file_format).schema(SCHEMAS[table]).load(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from `data_dir`."""
    return read_files(spark, table_path(data_dir, table), table)


def stream_files(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files landing in the directory `path` using the schema of `table`."""
    reader = spark.readStream.format(file_format).schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)
