"""Load reconciliation: dry-run outcomes for delivered items, and control totals for stored data."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from airshed.functions.hundredths import exact_sum, to_hundredths
from airshed.functions.times import day_of
from airshed.models.raw import AIR_QUALITY, VERSION_COLUMNS, WEATHER_HOURLY, RawTable
from airshed.models.staging import StagingModel
from airshed.operators.joins import lookup_join
from airshed.operators.key_filter import split_by_keys
from airshed.operators.merge import latest_per_key
from airshed.operators.union import union_all
from airshed.plans.ingest import aqi_batch, weather_batch
from airshed.runtime import run_concurrently
from airshed.scratch import Workspace, materialize
from airshed.sources import aqi_feed, weather_feed


def reconcile_load(
    weather_payloads: DataFrame,
    aqi_payloads: DataFrame,
    weather_hourly: DataFrame,
    air_quality: DataFrame,
) -> DataFrame:
    """Count `items` by `table_name`, `fetch_date` and `outcome`, without modifying the raw tables.

    Each item has one outcome: "dropped" by cleaning, "rejected" by a constraint, "superseded" by a later
    fetch of its key, or else "inserted", "unchanged" or "revised". Duplicate payloads are counted once.
    """
    spark = weather_payloads.sparkSession
    weather_df = weather_feed.unnest_hours(weather_payloads)
    aqi_df = aqi_feed.unnest_records(aqi_payloads)
    with Workspace(spark) as workspace:
        weather_df, aqi_df = run_concurrently(
            spark, partial(workspace.keep, weather_df), partial(workspace.keep, aqi_df)
        )
        weather_counts_df, aqi_counts_df = run_concurrently(
            spark,
            partial(
                _count_outcomes,
                WEATHER_HOURLY,
                weather_df,
                weather_batch,
                weather_hourly,
                workspace,
            ),
            partial(
                _count_outcomes, AIR_QUALITY, aqi_df, aqi_batch, air_quality, workspace
            ),
        )
        return materialize(weather_counts_df.union(aqi_counts_df))


def compute_control_totals(
    model: StagingModel, raw_df: DataFrame, id_watermark: int
) -> DataFrame:
    """Compute a raw table's daily row count, count of ids above `id_watermark`, and `control_total`.

    The control total is the exact sum of the staging `model`'s first measure, or null if no row is staged.
    """
    staged_measure = when(expr(model.condition), expr(model.columns[model.measures[0]]))
    return (
        raw_df.withColumn("measure", staged_measure)
        .withColumn("measure", to_hundredths("measure"))
        .groupBy(
            lit(model.source.name).alias("table_name"),
            day_of("timestamp").alias("date"),
        )
        .agg(
            count("*").alias("row_count"),
            count_if(col("id") > id_watermark).alias("inserted_rows"),
            exact_sum("measure").alias("control_total"),
        )
    )


def _count_outcomes(
    table: RawTable,
    items: DataFrame,
    clean: Callable[[DataFrame], DataFrame],
    stored: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Count the items that reach each step, and derive the number removed at each step by subtraction."""
    validated_df = table.judge(clean(items))
    is_accepted = col("reject_reason").isNull()
    latest_df = latest_per_key(
        validated_df.filter(is_accepted), table.key, VERSION_COLUMNS
    )
    latest_df = workspace.keep(
        latest_df.select(*table.key, *table.values, "fetched_at")
    )
    step_dfs = [
        items.withColumn("step", lit("delivered")),
        validated_df.withColumn(
            "step", when(is_accepted, "accepted").otherwise("rejected")
        ),
        latest_df.withColumn("step", lit("won")),
        _compare_with_stored(table, latest_df, stored),
    ]
    step_names = ("delivered", "accepted", "rejected", "won", "unchanged", "revised")
    return (
        union_all(
            [
                df.select(day_of("fetched_at").alias("fetch_date"), "step")
                for df in step_dfs
            ]
        )
        .groupBy(lit(table.name).alias("table_name"), "fetch_date")
        .agg(*(count_if(col("step") == step).alias(step) for step in step_names))
        .withColumn("dropped", expr("delivered - accepted - rejected"))
        .withColumn("superseded", expr("accepted - won"))
        .withColumn("inserted", expr("won - unchanged - revised"))
        .drop("delivered", "accepted", "won")
        .unpivot(["table_name", "fetch_date"], None, "outcome", "items")
        .filter(col("items") > 0)
    )


def _compare_with_stored(
    table: RawTable, latest_df: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the incoming keys that already exist, with `step` set to "unchanged" or "revised".

    Stored rows that cannot match an incoming key are not shuffled.
    """
    values = struct(*table.values)
    candidates_df, _ = split_by_keys(
        stored.select(*table.key, *table.values), latest_df, table.key, "timestamp"
    )
    incoming_df = latest_df.select(*table.key, "fetched_at", values.alias("incoming"))
    step = when(bool_and(values == col("incoming")), "unchanged").otherwise("revised")
    matched_df = lookup_join(candidates_df, incoming_df, table.key, "inner")
    return matched_df.groupBy(*table.key, "fetched_at").agg(step.alias("step"))
