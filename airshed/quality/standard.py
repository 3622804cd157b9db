"""The 22 standard data-quality checks applied to the staging views and marts on every run."""

from airshed.models.marts import (
    CITY_DAY_KEY,
    COMBINED_DAILY,
    DAILY_AQI,
    DAILY_WEATHER,
    POLLUTANTS,
)
from airshed.models.staging import STG_AIR_QUALITY, STG_WEATHER
from airshed.quality.groups import UniqueCombination
from airshed.quality.rows import AcceptedRange, AcceptedValues, NotNull
from airshed.quality.suite import Check

_REQUIRED_COLUMNS = {
    STG_WEATHER.relation: (
        "measured_at",
        "city_name",
        "temperature_celsius",
        "humidity_pct",
    ),
    STG_AIR_QUALITY.relation: (
        "measured_at",
        "city_name",
        "pollutant_type",
        "measurement_value",
    ),
    DAILY_WEATHER: ("date", "city_name", "avg_temperature", "avg_humidity"),
    DAILY_AQI: ("date", "pollutant_type", "avg_value"),
    COMBINED_DAILY: ("date", "city_name"),
}
_KNOWN_POLLUTANT = AcceptedValues("pollutant_type", POLLUTANTS)

STANDARD_CHECKS = (
    *(
        Check("not_null", relation, NotNull(column), column)
        for relation, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ),
    Check(
        "accepted_values", STG_AIR_QUALITY.relation, _KNOWN_POLLUTANT, "pollutant_type"
    ),
    Check("accepted_values", DAILY_AQI, _KNOWN_POLLUTANT, "pollutant_type"),
    Check(
        "accepted_range",
        DAILY_WEATHER,
        AcceptedRange("avg_humidity", 0, 100),
        "avg_humidity",
    ),
    Check(
        "accepted_range", DAILY_AQI, AcceptedRange("avg_value", minimum=0), "avg_value"
    ),
    Check("unique", DAILY_WEATHER, UniqueCombination(CITY_DAY_KEY), "date"),
)
