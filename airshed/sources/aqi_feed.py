"""Parse the air-quality feed. Each response is one station's snapshot of several pollutants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    translate,
    upper,
    when,
)

from airshed.functions.columns import any_of, first_matching_label
from airshed.functions.numbers import is_valid_reading, parse_number
from airshed.functions.text import strip_white_space, tidy_name
from airshed.functions.times import SPACED_SECONDS, parse_timestamp
from airshed.sources.responses import filter_successful_responses, parse_responses

# Pollutant keys to load from the feed, and the unit recorded for their readings.
POLLUTANT_KEYS = ("pm25", "pm10", "o3", "no2")
UNIT = "µg/m³"

FEED_POLLUTANTS = tuple(key.upper() for key in POLLUTANT_KEYS)
RECORD_FIELDS = (
    "timestamp",
    "value",
    "pollutant_type",
    "city_name",
    "station_name",
    "unit",
)
_IAQI = ", ".join(f"{key} struct<v string>" for key in POLLUTANT_KEYS)
_BODY_SCHEMA = f"status string, data struct<time struct<s string>, city struct<name string>, iaqi struct<{_IAQI}>>"


def scan_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per payload with its `outcome` and, if "ok", its raw timestamp and station name."""
    is_valid = col("outcome") == "ok"
    outcomes = _parse_snapshots(payloads).select(
        "payload_id",
        "city",
        "fetched_at",
        "outcome",
        when(is_valid, col("body.data.time.s")).alias("time_text"),
        when(is_valid, col("body.data.city.name")).alias("station_name"),
    )
    return outcomes.distinct()


def unnest_records(payloads: DataFrame, copies: bool = False) -> DataFrame:
    """Flatten each valid payload into one record per pollutant with a numeric value.

    The city name is derived from the request slug and is the fallback for a missing station name.
    Payloads are deduplicated unless `copies` is True.
    """
    city_name = upper(translate("city", "-", " "))
    readings = [
        struct(
            parse_number(f"body.data.iaqi.{key}.v").alias("value"),
            lit(key.upper()).alias("pollutant_type"),
        )
        for key in POLLUTANT_KEYS
    ]
    return (
        _parse_snapshots(filter_successful_responses(payloads, copies))
        .filter(col("outcome") == "ok")
        .select(
            "payload_id",
            "fetched_at",
            col("body.data.time.s").alias("timestamp"),
            inline(array(*readings)),
            city_name.alias("city_name"),
            coalesce("body.data.city.name", city_name).alias("station_name"),
            lit(UNIT).alias("unit"),
        )
        .filter(col("value").isNotNull())
    )


def record_outcome() -> Column:
    """Return the rejection reason for a flattened record, or "ok" if it is valid."""
    return first_matching_label(_record_error_conditions(), otherwise="ok")


def clean_records(records: DataFrame) -> DataFrame:
    """Drop invalid records, then cast, normalize and rename columns to match the raw table.

    Columns other than the six record fields, such as IDs and fetch times, pass through unchanged.
    """
    return records.filter(
        ~any_of(condition for condition, _ in _record_error_conditions())
    ).select(
        *(name for name in records.columns if name not in RECORD_FIELDS),
        col("timestamp").try_cast("timestamp_ntz").alias("timestamp"),
        "value",
        tidy_name("pollutant_type").alias("parameter"),
        upper(strip_white_space("city_name")).alias("city"),
        strip_white_space("station_name").alias("location"),
        "unit",
    )


def _record_error_conditions() -> list[tuple[Column, str]]:
    return [
        (any_of(col(name).isNull() for name in RECORD_FIELDS), "missing_field"),
        (parse_timestamp("timestamp", SPACED_SECONDS).isNull(), "bad_time"),
        (~is_valid_reading("value"), "bad_value"),
    ]


def _parse_snapshots(payloads: DataFrame) -> DataFrame:
    body_outcome = first_matching_label(
        [
            (~col("body.status").eqNullSafe("ok"), "bad_status"),
            (col("body.data.time.s").isNull(), "no_time"),
        ],
        otherwise="ok",
    )
    return parse_responses(payloads, _BODY_SCHEMA).withColumn(
        "outcome", coalesce("fault", body_outcome)
    )
