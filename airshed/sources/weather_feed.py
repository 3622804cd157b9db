"""Parsing for the weather feed. Each response holds one city's hourly data as five parallel arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from airshed.functions.hundredths import round_to_hundredths
from airshed.functions.numbers import parse_number
from airshed.functions.times import ISO_MINUTES, parse_timestamp
from airshed.sources.responses import filter_successful_responses, parse_responses

# The source array for each measure, and the default city for requests that do not specify one.
MEASURE_ARRAYS = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "windspeed": "windspeed_10m",
    "precipitation": "precipitation",
}
DEFAULT_CITY = "NEW YORK"

WEATHER_MEASURES = tuple(MEASURE_ARRAYS)
_ARRAYS = ("time", *MEASURE_ARRAYS.values())
# Read elements as strings: with a numeric type, a single "-" would null the whole array.
_BODY_SCHEMA = (
    "hourly struct<" + ", ".join(f"{name} array<string>" for name in _ARRAYS) + ">"
)


def scan_payloads(payloads: DataFrame) -> DataFrame:
    """Return one row per payload with its `outcome`, complete `hours` and a `ragged` flag for uneven arrays."""
    hour_count = least(*_array_lengths())
    summary_df = parse_responses(payloads, _BODY_SCHEMA).select(
        "payload_id",
        "city",
        "fetched_at",
        coalesce("fault", when(hour_count == 0, "no_hours").otherwise("ok")).alias(
            "outcome"
        ),
        hour_count.alias("hours"),
        ((hour_count > 0) & (hour_count < greatest(*_array_lengths()))).alias("ragged"),
    )
    return summary_df.distinct()


def unnest_hours(payloads: DataFrame, copies: bool = False) -> DataFrame:
    """Explode each payload into one row per array `position`, truncated to the shortest array.

    `time` remains a string, and measures that are not finite numbers become null. Invalid payloads
    produce no rows. Payloads are deduplicated unless `copies` is true.
    """
    zipped = arrays_zip(*(col(f"body.hourly.{name}").alias(name) for name in _ARRAYS))
    complete_hours = F.slice(zipped, 1, least(*_array_lengths()))
    return (
        parse_responses(filter_successful_responses(payloads, copies), _BODY_SCHEMA)
        .select(
            "payload_id",
            "fetched_at",
            "city",
            posexplode(complete_hours).alias("position", "hour"),
        )
        .select(
            "payload_id",
            "position",
            "fetched_at",
            "hour.time",
            *(
                parse_number(f"hour.{array}").alias(measure)
                for measure, array in MEASURE_ARRAYS.items()
            ),
            "city",
        )
    )


def clean_hours(hourly_df: DataFrame, default_city: str = DEFAULT_CITY) -> DataFrame:
    """Parse timestamps and round measures in exploded hourly rows, dropping those without a temperature.

    Rows with an unparseable time are kept with a null timestamp and the raw text in `unreadable_time`,
    so the load can quarantine them with the original value.
    """
    timestamp = parse_timestamp("time", ISO_MINUTES)
    return hourly_df.filter(col("temperature").isNotNull()).select(
        "payload_id",
        "position",
        "fetched_at",
        timestamp.alias("timestamp"),
        *(round_to_hundredths(measure).alias(measure) for measure in WEATHER_MEASURES),
        coalesce("city", lit(default_city)).alias("city"),
        when(timestamp.isNull(), col("time")).alias("unreadable_time"),
    )


def _array_lengths() -> list[Column]:
    return [coalesce(array_size(f"body.hourly.{name}"), lit(0)) for name in _ARRAYS]
