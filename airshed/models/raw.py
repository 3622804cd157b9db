"""Definitions of the two raw tables, including their natural keys and ingestion constraints."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from airshed.functions.columns import first_matching_label
from airshed.operators.merge import apply_revisions_sql
from airshed.sources.parquet import PARTITION, ByDay, with_partition_column
from airshed.sources.tables import SCHEMAS

# Version columns, in order of precedence, identify the fetch that produced a row's values. Storing
# them with the row prevents a late-arriving older fetch from overwriting a newer one.
VERSION_TYPES = {
    "fetched_at": "timestamp_ntz",
    "source_id": "bigint",
    "source_position": "int",
}
VERSION_COLUMNS = tuple(VERSION_TYPES)

RAW_LAYOUT = ByDay("timestamp", cluster_by=("city", "id"), numbered=True)
REVISIONS_LAYOUT = ByDay("timestamp")
QUARANTINE_LAYOUT = ByDay("fetched_at")


@dataclass(frozen=True)
class RawTable:
    """A time series table with one row per `key`. Later fetches can update its `values` columns."""

    name: str
    key: tuple[str, ...]
    values: tuple[str, ...]
    required: tuple[str, ...]
    max_lengths: Mapping[str, int]

    @property
    def relation(self) -> str:
        """The name of the view that exposes the table's current rows."""
        return f"raw.{self.name}"

    @property
    def stored(self) -> str:
        """The name of the base table, which holds each row as it was inserted or last compacted."""
        return f"stored.{self.name}"

    @property
    def revisions(self) -> str:
        """The name of the table that holds later versions of stored rows."""
        return f"revisions.{self.name}"

    @property
    def quarantine(self) -> str:
        """The name of the table that holds rejected rows."""
        return f"quarantine.{self.name}"

    @property
    def stored_schema(self) -> str:
        """The DDL schema of the base table: data columns followed by version columns."""
        return ", ".join(
            [
                SCHEMAS[self.name],
                *(f"{name} {dtype}" for name, dtype in VERSION_TYPES.items()),
            ]
        )

    @property
    def revision_columns(self) -> tuple[str, ...]:
        """The key, value and version columns of a revision."""
        return (*self.key, *self.values, *VERSION_COLUMNS)

    @property
    def current_rows_sql(self) -> str:
        """The query that defines `relation`. Joining on the day enables partition pruning on both tables."""
        return self._revised_sql(
            *(f"{{{name}}}" for name in (self.stored, self.revisions))
        )

    def revise(self, stored_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
        """Apply `revisions_df` to a subset of stored rows, returning them as they appear in `relation`.

        Every row of `stored_df` is joined, so filter out rows that cannot have a revision first.
        """
        tables = {
            "stored": with_partition_column(stored_df, RAW_LAYOUT),
            "revisions": with_partition_column(revisions_df, RAW_LAYOUT),
        }
        query = self._revised_sql("{stored}", "{revisions}", narrowed=True)
        return stored_df.sparkSession.sql(query, **tables).drop(PARTITION)

    def judge(self, batch_df: DataFrame) -> DataFrame:
        """Validate rows and add `reject_reason`: the first violated constraint, or null for a valid row."""
        null_checks = [(col(name).isNull(), f"null_{name}") for name in self.required]
        length_checks = [
            (length(name) > limit, f"{name}_too_long")
            for name, limit in self.max_lengths.items()
        ]
        return batch_df.withColumn(
            "reject_reason", first_matching_label(null_checks + length_checks)
        )

    def _revised_sql(
        self, stored_table: str, revisions_table: str, narrowed: bool = False
    ) -> str:
        columns = [
            *(column.split()[0] for column in self.stored_schema.split(", ")),
            PARTITION,
        ]
        dated_revisions = f"{revisions_table} WHERE {PARTITION} IS NOT NULL"
        join_keys = (PARTITION, *self.key)
        return apply_revisions_sql(
            stored_table,
            dated_revisions,
            columns,
            join_keys,
            self.values,
            VERSION_COLUMNS,
            narrowed,
        )


WEATHER_HOURLY = RawTable(
    name="weather_hourly",
    key=("timestamp", "city"),
    values=("temperature", "humidity", "windspeed", "precipitation"),
    required=("timestamp", "city"),
    max_lengths={"city": 100},
)

AIR_QUALITY = RawTable(
    name="air_quality",
    key=("timestamp", "city", "location", "parameter"),
    values=("value", "unit"),
    required=("timestamp", "city"),
    max_lengths={"city": 100, "location": 200, "parameter": 50, "unit": 20},
)

RAW_TABLES = (WEATHER_HOURLY, AIR_QUALITY)
