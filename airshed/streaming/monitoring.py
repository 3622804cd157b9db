"""Streaming jobs that monitor the air-quality feed for data quality issues and station outages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    inline,
    lit,
    size,
    sort_array,
    struct,
    timestamp_add,
    zip_with,
)
from pyspark.sql.streaming import StreamingQuery

from airshed.functions.times import day_of, truncate_to_hour, wall_clock_seconds
from airshed.models.observations import with_normalized_names
from airshed.operators.joins import lookup_join, anti_join
from airshed.plans.increments import collect_distinct_days, insert_missing
from airshed.runtime import create_small_df
from airshed.scratch import Workspace
from airshed.sources.aqi_feed import record_outcome
from airshed.sources.parquet import ByDay
from airshed.sources.warehouse import Warehouse
from airshed.streaming.runner import start_job

RECORD_OUTCOMES = "monitoring.record_outcomes"
RECORD_QUALITY = "monitoring.record_quality"
STATION_SILENCES = "monitoring.station_silences"
STATION_OUTAGES = "monitoring.station_outages"

_BY_FETCH_DAY = ByDay("fetch_hour")
_BY_END_DAY = ByDay("resumed_at")
_STATION_KEY = ("city_name", "station_name")
_SILENCE_SCHEMA = "city_name string, station_name string, last_seen timestamp_ntz, resumed_at timestamp_ntz"


def start_record_quality(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of flat records per fetch hour and cleaning outcome, deduplicated by record id.

    A record may be redelivered at any time, so every id must be retained. Ids are stored in a table
    partitioned by fetch day rather than in streaming state: a duplicate has the same fetch time as its
    original, so each micro-batch reads only its own partitions and old ids cost only storage.
    """
    outcomes_df = records.select(
        "record_id",
        truncate_to_hour("fetched_at").alias("fetch_hour"),
        record_outcome().alias("outcome"),
    )

    def handle_batch(batch_df: DataFrame) -> None:
        days = collect_distinct_days(batch_df, "fetch_hour")
        insert_missing(
            warehouse,
            RECORD_OUTCOMES,
            batch_df.distinct(),
            ["record_id"],
            _BY_FETCH_DAY,
            days,
        )
        stored_df = warehouse.read(RECORD_OUTCOMES, days)
        counts_df = stored_df.groupBy("fetch_hour", "outcome").agg(
            count("*").alias("records")
        )
        warehouse.replace_days(RECORD_QUALITY, counts_df, _BY_FETCH_DAY, days)

    return start_job(
        warehouse, "record_quality", outcomes_df, handle_batch, every=every
    )


def start_station_outages(
    warehouse: Warehouse,
    readings: DataFrame,
    as_of: datetime | None = None,
    silent_hours: int = 24,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `STATION_OUTAGES`: the gaps in a station's readings that are longer than `silent_hours`.

    A station that has not reported for that long at `as_of` (by default, the query time in UTC) has an
    ongoing outage with a null `resumed_at`.

    The outages are a view over `STATION_SILENCES`, which also holds the open-ended gaps before each
    station's first reading and after its last. That table is the only state: a reading matters only if it
    falls within a gap, which it then shortens, splits or removes. Processing is therefore idempotent, and
    each micro-batch rewrites only the end-date partitions of the gaps it changed.
    """
    if not warehouse.resume(STATION_SILENCES):
        warehouse.replace(
            STATION_SILENCES,
            create_small_df(warehouse.spark, [], _SILENCE_SCHEMA),
            _BY_END_DAY,
        )
    as_of_sql = (
        f"TIMESTAMP_NTZ '{as_of.isoformat()}'"
        if as_of
        else "convert_timezone('UTC', localtimestamp())"
    )
    warehouse.publish_view(
        STATION_OUTAGES,
        f"SELECT {', '.join(_STATION_KEY)}, last_seen, resumed_at FROM {{{STATION_SILENCES}}} "
        f"WHERE timestampadd(HOUR, {silent_hours:d}, last_seen) < coalesce(resumed_at, {as_of_sql})",
    )

    def handle_batch(batch_df: DataFrame) -> None:
        with Workspace(warehouse.spark) as workspace:
            activity_df = workspace.keep(
                _summarise_station_activity(batch_df, silent_hours)
            )
            if (
                earliest_day := activity_df.agg(
                    day_of(F.min(array_min("times")))
                ).first()[0]
            ) is None:
                return
            candidate_days = [
                day
                for day in warehouse.days(STATION_SILENCES)
                if day is None or day >= earliest_day
            ]
            gaps_df = warehouse.read(STATION_SILENCES, candidate_days)
            split_df = workspace.keep(
                _split_silences(activity_df, gaps_df, silent_hours)
            )
            new_gaps_df = split_df.select(*_STATION_KEY, inline("parts"))
            end_times_df = new_gaps_df.select("resumed_at").union(
                split_df.select("resumed_at")
            )
            if days := [
                day
                for (day,) in end_times_df.select(day_of("resumed_at"))
                .distinct()
                .collect()
            ]:
                unchanged_df = anti_join(
                    warehouse.read(STATION_SILENCES, days),
                    split_df,
                    [*_STATION_KEY, "last_seen"],
                )
                warehouse.replace_days(
                    STATION_SILENCES, unchanged_df.union(new_gaps_df), _BY_END_DAY, days
                )

    valid_df = with_normalized_names(
        readings.filter(col("location").isNotNull() & col("value").isNotNull())
    )
    return start_job(
        warehouse,
        "station_outages",
        valid_df.select(*_STATION_KEY, "timestamp"),
        handle_batch,
        every=every,
    )


def _summarise_station_activity(readings: DataFrame, silent_hours: int) -> DataFrame:
    """Return the sorted `times` of each station's first and last reading per tumbling window of `silent_hours`.

    An outage cannot fit within one window, so the readings in between can be ignored. The array size
    is bounded by the time range rather than the number of readings.
    """
    time_bucket = floor(wall_clock_seconds("timestamp") / (3600 * silent_hours))
    return (
        readings.filter(col("timestamp").isNotNull())
        .groupBy(*_STATION_KEY, time_bucket)
        .agg(array(F.min("timestamp"), F.max("timestamp")).alias("ends"))
        .groupBy(*_STATION_KEY)
        .agg(sort_array(flatten(collect_list("ends"))).alias("times"))
    )


def _split_silences(
    activity_df: DataFrame, gaps_df: DataFrame, silent_hours: int
) -> DataFrame:
    """Return the gaps that contain new readings, each with its sub-intervals (`parts`) over `silent_hours`.

    A null bound is open-ended. A new station is treated as having one gap that is unbounded on both sides.
    """

    def is_within_gap(timestamp: Column) -> Column:
        return ~(
            (timestamp <= col("last_seen")) | (timestamp >= col("resumed_at"))
        ).eqNullSafe(True)

    def exceeds_threshold(gap: Column) -> Column:
        return ~(
            gap.resumed_at <= timestamp_add("hour", lit(silent_hours), gap.last_seen)
        ).eqNullSafe(True)

    def make_gap(start: Column, end: Column) -> Column:
        return struct(start.alias("last_seen"), end.alias("resumed_at"))

    sub_gaps = zip_with(
        concat(array("last_seen"), "times"),
        concat("times", array("resumed_at")),
        make_gap,
    )
    return (
        lookup_join(activity_df, gaps_df, _STATION_KEY)
        .withColumn("times", F.filter("times", is_within_gap))
        .filter(size("times") > 0)
        .select(*gaps_df.columns, F.filter(sub_gaps, exceeds_threshold).alias("parts"))
    )
