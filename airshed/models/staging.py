"""Staging models: normalize names, round measures to two decimal places and drop invalid raw rows.

Catalog views must be defined as SQL text, so each model consists of SQL expressions. The same
expressions define the view and transform batch or streaming DataFrames.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airshed.functions.hundredths import MEASURE_TYPE, to_hundredths
from airshed.models.raw import AIR_QUALITY, WEATHER_HOURLY, RawTable

# The smallest magnitude that overflows MEASURE_TYPE. Comparing the stored double against it also excludes
# nulls, NaN and infinities and, unlike a predicate on the cast, is pushed down to the Parquet scan.
_MEASURE_OVERFLOW_LIMIT = "1e16"


@dataclass(frozen=True)
class StagingModel:
    """A filter and projection over one raw table. Columns listed in `measures` are rounded."""

    name: str
    source: RawTable
    condition: str
    columns: Mapping[str, str]
    measures: tuple[str, ...]

    @property
    def relation(self) -> str:
        """The view's name in the warehouse."""
        return f"staging.{self.name}"

    def expressions(self, loaded_at: datetime | None = None) -> list[str]:
        """Return the select expressions for the model's columns, followed by `loaded_at`.

        `loaded_at` defaults to the query time. A naive datetime is treated as UTC.
        """
        measure_casts = {
            name: f"try_cast({self.columns[name]} AS {MEASURE_TYPE})"
            for name in self.measures
        }
        columns = {
            **self.columns,
            **measure_casts,
            "loaded_at": _timestamp_literal(loaded_at),
        }
        return [f"{expression} AS {name}" for name, expression in columns.items()]

    def view_sql(self, loaded_at: datetime | None = None) -> str:
        """Return the query that defines the warehouse view."""
        return f"SELECT {', '.join(self.expressions(loaded_at))} FROM {{{self.source.relation}}} WHERE {self.condition}"

    def apply(self, raw_df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
        """Apply the view's filter and projection to a DataFrame with the raw table's columns."""
        return raw_df.filter(self.condition).selectExpr(*self.expressions(loaded_at))

    def in_hundredths(self, raw_df: DataFrame) -> DataFrame:
        """Return the staged rows with measures scaled to integer hundredths for aggregation in the marts."""
        staged_df = raw_df.filter(self.condition).select(
            *(expr(sql).alias(name) for name, sql in self.columns.items())
        )
        return staged_df.withColumns(
            {name: to_hundredths(name) for name in self.measures}
        )


def _timestamp_literal(timestamp: datetime | None) -> str:
    if timestamp is None:
        return "current_timestamp()"
    return f"TIMESTAMP_LTZ '{timestamp.replace(tzinfo=timestamp.tzinfo or UTC).isoformat()}'"


STG_WEATHER = StagingModel(
    name="stg_weather",
    source=WEATHER_HOURLY,
    condition=f"timestamp IS NOT NULL AND temperature > -{_MEASURE_OVERFLOW_LIMIT} AND temperature < {_MEASURE_OVERFLOW_LIMIT}",
    columns={
        "id": "id",
        "measured_at": "timestamp",
        "city_name": "upper(trim(city))",
        "temperature_celsius": "temperature",
        "humidity_pct": "humidity",
        "windspeed_kmh": "windspeed",
        "precipitation_mm": "precipitation",
    },
    measures=(
        "temperature_celsius",
        "humidity_pct",
        "windspeed_kmh",
        "precipitation_mm",
    ),
)

STG_AIR_QUALITY = StagingModel(
    name="stg_air_quality",
    source=AIR_QUALITY,
    condition=f"timestamp IS NOT NULL AND value >= 0 AND value < {_MEASURE_OVERFLOW_LIMIT}",
    columns={
        "id": "id",
        "measured_at": "timestamp",
        "city_name": "upper(trim(city))",
        "pollutant_type": "upper(parameter)",
        "measurement_value": "value",
        "unit": "unit",
        "station_name": "trim(location)",
    },
    measures=("measurement_value",),
)

STAGING_MODELS = (STG_WEATHER, STG_AIR_QUALITY)
