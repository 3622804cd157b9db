"""Functions for timestamps without a time zone (`timestamp_ntz`).

Readings use naive local timestamps. `date_trunc`, `date_format` and `to_timestamp` all apply the
session time zone and shift timestamps that fall in a daylight saving gap; these functions do not.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import hour, substring_index, timestamp_add, when

from airshed.functions.columns import ColumnOrName, as_column, as_literal

# Feed timestamp formats: "2024-03-10T02:00" with optional seconds, and "2024-03-10 02:00:00".
ISO_MINUTES = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?"
SPACED_SECONDS = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the default for load and check timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def parse_timestamp(text: ColumnOrName, pattern: str) -> Column:
    """Parse `text`, returning null unless it fully matches the regex `pattern` and is a valid timestamp."""
    text = as_column(text)
    return when(text.rlike(rf"\A(?!0000){pattern}\z"), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format `timestamp` as yyyy-MM-dd HH:mm:ss."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of `timestamp`."""
    return as_column(timestamp).cast("date")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Truncate `timestamp` to the start of the day."""
    return day_of(timestamp).cast("timestamp_ntz")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate `timestamp` to the start of the hour."""
    return timestamp_add("hour", hour(timestamp), truncate_to_day(timestamp))


def wall_clock_seconds(timestamp: ColumnOrName) -> Column:
    """Return the number of whole wall-clock seconds since 0001-01-01 00:00:00."""
    return (as_column(timestamp) - as_literal(datetime.min)).cast("long")
