"""Tests for the query plan properties that let jobs scale to large and skewed data."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit

from airshed.models.raw import AIR_QUALITY
from airshed.operators import joins, merge
from airshed.plans.ingest import ingest_aqi_records
from airshed.queries.catalog import QUERIES
from airshed.queries.common import (
    create_writable_warehouse,
    aqi_days,
    compute_combined_daily,
)
from airshed.runtime import run_concurrently
from airshed.scratch import Workspace, materialize, get_scratch_folder
from airshed.sources.aqi_feed import unnest_records
from airshed.sources.parquet import ByDay
from airshed.sources.responses import ensure_min_partitions
from airshed.sources.tables import read_table
from airshed.sources.weather_feed import unnest_hours
from tests.support import plan_of, resolve_revisions

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
SMALL_DATA_SKEW_SETTINGS = {
    **NO_BROADCAST,
    "spark.sql.shuffle.partitions": 40,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def plan(spark, small_data):
    return lambda name: plan_of(QUERIES[name].run(spark, small_data))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key holds a third of the rows."""
    return spark.range(0, 120_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS v", "0 AS n"
    )


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


@pytest.mark.parametrize(
    ("expected", "names"),
    [
        (
            0,
            "aqi_clean stg_weather unpivot union_relations surrogate_keys url_paths check_accepted_range",
        ),
        (
            1,
            "weather_clean aqi_unnest deduplicate safe_totals check_not_constant check_equality check_equal_rowcount",
        ),
        (
            2,
            "pivot feed_health pm25_episodes temperature_deviations approx_column_profile",
        ),
    ],
)
def test_queries_have_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan, expected, names
):
    plans = {name: plan(name) for name in names.split()}
    assert {
        name: count_shuffles(plan_text) for name, plan_text in plans.items()
    } == dict.fromkeys(plans, expected)
    assert not any(
        re.search("Python|Cartesian|NestedLoop", plan_text)
        for plan_text in plans.values()
    )


@pytest.mark.parametrize(
    "name",
    ["weather_payload_scan", "weather_clean", "aqi_unnest", "weather_revision_audit"],
)
def test_payload_is_parsed_once_unless_suspect_and_never_sorted(plan, name):
    plan_text = plan(name)
    assert (
        plan_text.count("from_json")
        - len(re.findall(r"isnull\(suspect#\d+\) OR isnotnull\(from_json", plan_text))
        == 1
    )
    assert (
        not re.search(r"Sort[^\n]*payload#", plan_text)
        and "Sort" not in plan_text[plan_text.rindex("from_json") :]
    )


@pytest.mark.parametrize(
    ("unnest", "table"),
    [(unnest_hours, "weather_payloads"), (unnest_records, "aqi_payloads")],
)
def test_ingest_pushes_down_status_filter_and_does_not_sort_payloads(
    spark, configure, small_data, unnest, table
):
    def get_ingest_plan():
        return plan_of(
            unnest(
                ensure_min_partitions(read_table(spark, small_data, table)), copies=True
            )
        )

    assert (
        "EqualTo(http_status,200)" in get_ingest_plan()
        and "Sort" not in get_ingest_plan()
    )
    configure({"spark.sql.files.maxPartitionBytes": "64"})
    assert count_shuffles(get_ingest_plan()) == 0


@pytest.mark.parametrize(
    "name",
    [
        "check_sequential_values",
        "check_sequential_ids",
        "check_mutually_exclusive_ranges",
    ],
)
def test_sequence_check_shuffles_full_input_once(plan, name):
    downstream_plan, upstream_plan = plan(name).rsplit("Window ", 1)
    assert (count_shuffles(downstream_plan), count_shuffles(upstream_plan)) == (1, 1)


def test_reading_raw_table_with_few_revisions_uses_broadcast_join(spark, small_data):
    warehouse = create_writable_warehouse(spark, small_data, AIR_QUALITY)
    assert (
        ingest_aqi_records(
            warehouse, read_table(spark, small_data, "aqi_records")
        ).revised
        > 0
    )
    plan_text = plan_of(warehouse.read(AIR_QUALITY.relation))
    assert re.search(r"BroadcastHashJoin[^\n]*\n[^\n]*FileScan[^\n]*stored", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "station_sites",
        "clipped_value_ranges",
        "quality_report",
        "stream_record_quality",
    ],
)
def test_query_cleans_up_intermediate_files(spark, small_data, name):
    paths_before = set(get_scratch_folder(spark).children())
    QUERIES[name].run(spark, small_data)
    assert len(set(get_scratch_folder(spark).children()) - paths_before) == 1


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_data, configure, plan
):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    mart_plan = plan_of(aqi_days(spark, small_data))
    assert "GreaterThanOrEqual(value,0.0)" in mart_plan
    assert (
        "ReadSchema: struct<timestamp:timestamp_ntz,city:string,parameter:string,value:double>"
        in mart_plan
    )
    assert "payload:string" not in plan("feed_health")
    assert "GreaterThanOrEqual(timestamp,2024-02-01" in plan("check_equality")


def test_combined_daily_shuffles_only_aggregated_rows(spark, small_data, configure):
    configure(NO_BROADCAST)
    lines = plan_of(compute_combined_daily(spark, small_data)).splitlines()
    shuffle_inputs = [
        next_line for line, next_line in zip(lines, lines[1:]) if "Exchange " in line
    ]
    assert shuffle_inputs and all("HashAggregate" in line for line in shuffle_inputs)


def test_partial_deduplication_runs_before_shuffle(plan):
    assert re.search(
        r"Exchange [^\n]*\n[^\n]*WindowGroupLimit [^\n]*Partial", plan("deduplicate")
    )


def test_top_values_query_avoids_global_sort(plan):
    plan_text = plan("column_values")
    assert (
        "TakeOrderedAndProject(limit=100" in plan_text
        and count_shuffles(plan_text) == 1
    )


def test_reading_selected_days_prunes_partitions(spark, small_data):
    df = create_writable_warehouse(spark, small_data, AIR_QUALITY).read(
        AIR_QUALITY.relation, [date(2024, 3, 10)]
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2024-03-10", plan_of(df))
    assert {path.split("/")[-2] for path in df.inputFiles()} == {
        "partition_day=2024-03-10"
    }


@pytest.mark.parametrize("operation", ["lookup", "missing", "find", "apply"])
def test_joins_split_skewed_partitions(configure, skewed, operation):
    configure(SMALL_DATA_SKEW_SETTINGS)
    per_key_df = (
        skewed.filter("key % 2 = 0")
        .groupBy("key")
        .agg(lit("new").alias("v"), lit(1).alias("n"))
    )
    dfs_with_day = (df.withColumn("day", df.key % 3) for df in (skewed, per_key_df))
    joined_df = {
        "lookup": joins.lookup_join(skewed, per_key_df.toDF("key", "a", "b"), ["key"]),
        "missing": joins.anti_join(skewed, per_key_df, ["key"]),
        "find": merge.find_changes(
            skewed.withColumn("n", F.hash("v")), per_key_df, ["key"], ["n"]
        ),
        "apply": resolve_revisions(*dfs_with_day, ["day", "key"], ["v"], ["n"]),
    }[operation]
    joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("cluster_by", [(), ("key", "v")])
def test_large_partition_with_hot_key_is_written_by_many_tasks(
    configure, skewed, warehouse, cluster_by
):
    configure(SMALL_DATA_SKEW_SETTINGS)
    warehouse.replace(
        "raw.t",
        skewed.withColumn("time", lit(date(2024, 3, 10))),
        ByDay("time", cluster_by),
    )
    rows_per_file_df = (
        warehouse.read("raw.t")
        .withColumn("file", input_file_name())
        .groupBy("file")
        .count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] <= skewed.count() / 10


def test_intermediate_results_are_stored_in_checkpoint_dir(spark):
    paths_before = get_scratch_folder(spark).children()
    with Workspace(spark) as workspace:
        files = workspace.keep(spark.range(3)).inputFiles()
    assert get_scratch_folder(spark).children() == paths_before
    files += materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_steps_inherit_caller_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: context.getLocalProperty("spark.jobGroup.id"), lambda: 2
        ) == ["nightly", 2]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
