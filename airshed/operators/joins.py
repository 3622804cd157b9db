"""Joins that handle skewed join keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, expr, floor, last, sequence, struct

from airshed.functions.columns import ColumnOrName, all_of, quote
from airshed.functions.times import wall_clock_seconds

_DAY_SECONDS = 86_400


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, using null-safe equality.

    Spark broadcasts the lookup if its measured size is small. Otherwise it is shuffled, and adaptive
    query execution (AQE) splits skewed partitions. AQE only does so if each side has its own shuffle,
    which a lookup just grouped by `join_keys` would lack in a plain equi-join. A null-safe join
    hashes different expressions, so it always adds that shuffle.
    """
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(join_keys)}
    join_condition = all_of(
        col(quote(key)).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def anti_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` with no matching key in `other_df`. Both sides may contain duplicate keys."""
    return lookup_join(
        df, other_df.select(*map(quote, join_keys)).distinct(), join_keys, "left_anti"
    )


def as_of_join(
    events_df: DataFrame,
    states_df: DataFrame,
    join_keys: Sequence[str],
    event_time: str,
    state_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Left join each event to its key's latest state as of the event time, if at most `tolerance` old.

    `states_df` must be unique by key and time, and share no column names with `events_df` other than
    the join keys. Both time columns are wall-clock timestamps.

    Each event matches at most one state. Distinct event times and states are sorted together in a
    window partitioned by key and time bucket, which spreads a hot key across its buckets. The full
    event rows are only used in the final lookup by key and time.
    """
    bucket_seconds = max(_DAY_SECONDS, 8 * int(tolerance.total_seconds()))
    max_age = expr(f"INTERVAL {tolerance // timedelta(microseconds=1)} MICROSECONDS")
    state_cols = [name for name in states_df.columns if name not in join_keys]

    def to_bucket(timestamp: ColumnOrName) -> Column:
        return floor(wall_clock_seconds(timestamp) / bucket_seconds)

    # Replicate a state near the end of a bucket into the next one, where it can still match events.
    state_buckets = sequence(
        to_bucket(state_time), to_bucket(col(state_time) + max_age)
    )
    bucketed_states_df = states_df.select(
        *join_keys,
        col(state_time).alias(event_time),
        explode(state_buckets).alias("_stretch"),
        struct(*state_cols).alias("_state"),
    )
    event_times_df = (
        events_df.select(*join_keys, event_time)
        .distinct()
        .withColumn("_stretch", to_bucket(event_time))
    )
    is_event = col("_state").isNull()
    running_window = (
        Window.partitionBy(*join_keys, "_stretch")
        .orderBy(event_time, is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_df = (
        bucketed_states_df.unionByName(event_times_df, allowMissingColumns=True)
        .withColumn("_latest", last("_state", ignorenulls=True).over(running_window))
        .filter(is_event & (col("_latest")[state_time] + max_age >= col(event_time)))
        .select(*join_keys, event_time, "_latest.*")
    )
    return lookup_join(events_df, matched_df, [*join_keys, event_time])
