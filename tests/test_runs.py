"""Tests for models, layers and end-to-end pipeline runs."""

from decimal import Decimal

import pytest

from airshed.models.marts import COMBINED_DAILY, DAILY_WEATHER, MARTS
from airshed.models.raw import AIR_QUALITY, RAW_TABLES, WEATHER_HOURLY
from airshed.models.staging import STG_WEATHER
from airshed.plans import layers, runs
from airshed.plans.audit import QUALITY_REPORT, audit
from airshed.plans.ingest import ingest_weather_rows
from airshed.plans.loading import adopt
from airshed.sources.warehouse import Warehouse
from tests.samples import (
    aqi_body,
    air_quality_row,
    make_responses,
    weather_hourly_row,
    weather_batch_row,
    weather_body,
)
from tests.support import (
    at,
    list_data_files,
    make_df,
    plan_of,
    reopen_warehouse,
    collect_rows,
    collect_values,
)


def seed_warehouse(warehouse):
    weather_rows = [
        weather_hourly_row(1, "03-08", 1.0),
        weather_hourly_row(2, "03-09", 2.0),
        weather_hourly_row(3, "03-10", 15.5),
    ]
    adopt(
        warehouse,
        WEATHER_HOURLY,
        make_df(warehouse.spark, "weather_hourly", *weather_rows),
    )
    aqi_rows = [
        air_quality_row(1, "03-09", 4.0, parameter="O3"),
        air_quality_row(2, "03-10", 1.005, city="åby "),
    ]
    adopt(
        warehouse,
        AIR_QUALITY,
        make_df(
            warehouse.spark,
            "air_quality",
            *aqi_rows,
            air_quality_row(3, "03-10", 9.0, city="X"),
        ),
    )
    return warehouse


def make_feed_payloads(spark, humidity=62.1):
    weather = weather_body(
        ["2024-03-10T02:00", "never"], [16, 0], relative_humidity_2m=[humidity, 0]
    )
    return make_responses(spark, weather), make_responses(
        spark, aqi_body(pm25=2), city="åby"
    )


def snapshot_tables(warehouse):
    names = [
        *(table.relation for table in RAW_TABLES),
        WEATHER_HOURLY.quarantine,
        *MARTS,
        QUALITY_REPORT,
    ]
    return {name: collect_rows(warehouse.read(name)) for name in names}


@pytest.fixture(scope="module")
def undisturbed(spark):
    warehouse = seed_warehouse(Warehouse.scratch(spark))
    assert (
        runs.daily_run(
            warehouse, *make_feed_payloads(spark), at("03-22")
        ).report.verdict
        == "pass"
    )
    return snapshot_tables(warehouse)


def test_combined_daily_has_expected_metrics(undisturbed):
    no_aqi_row, ozone_only_row, complete_row = undisturbed[COMBINED_DAILY]
    assert no_aqi_row[-2:] == ozone_only_row[-2:] == (None, None)
    expected_metrics = map(
        Decimal, ["15.75", "16.00", "15.50", "0.50", "56.05", "10.00", "1.51", "2.00"]
    )
    assert complete_row == (at("03-10"), "ÅBY", *expected_metrics)
    assert len(undisturbed[QUALITY_REPORT]) == 22


@pytest.mark.parametrize(
    ("step", "stage"),
    [("ingest_aqi", "ingest_aqi"), ("build_marts", "marts"), ("audit", "checks")],
)
def test_failed_run_reports_stage_and_recovers_on_restart(
    spark, warehouse, monkeypatch, undisturbed, step, stage
):
    def fail(*_, **__):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(
        runs.StageFailed, match="disk full"
    ) as exc_info:
        patch.setattr(runs, step, fail)
        runs.daily_run(
            seed_warehouse(warehouse), *make_feed_payloads(spark), at("03-22")
        )
    assert exc_info.value.stage == stage
    restarted = reopen_warehouse(warehouse)
    runs.daily_run(restarted, *make_feed_payloads(spark), at("03-22"))
    assert snapshot_tables(restarted) == undisturbed
    assert collect_rows(restarted.read(runs.RUN_LOG), "verdict", "failed_stage") == [
        (None, stage),
        ("pass", None),
    ]


def test_incremental_run_matches_full_refresh(spark, warehouse, undisturbed):
    layers.build_marts(seed_warehouse(warehouse))
    files_before = list_data_files(warehouse.root / "marts")
    runs.daily_run(warehouse, *make_feed_payloads(spark), at("03-22"), incremental=True)
    assert snapshot_tables(warehouse) == undisturbed
    assert {
        path.parent.name for path in files_before - list_data_files(warehouse.root)
    } == {"partition_day=2024-03-10"}


def test_incremental_run_audits_all_partitions(spark, warehouse):
    invalid_backfill_df = make_df(
        spark,
        "weather_batches",
        weather_batch_row(1, "03-15", "01-05", 3.0, humidity=None),
    )
    ingest_weather_rows(seed_warehouse(warehouse), invalid_backfill_df)
    assert (
        runs.daily_run(
            warehouse, *make_feed_payloads(spark), incremental=True
        ).report.verdict
        == "error"
    )
    assert at("01-05") in collect_values(warehouse.read(COMBINED_DAILY), "date")
    report = collect_rows(warehouse.read(QUALITY_REPORT))
    assert audit(warehouse).verdict == "error"
    assert collect_rows(warehouse.read(QUALITY_REPORT)) == report and len(report) == 22


def test_mart_is_not_built_from_partial_load(spark, warehouse, monkeypatch):
    def fail_on_revisions_append(self, name, *args):
        if name == WEATHER_HOURLY.revisions:
            raise OSError("disk full")
        original_append(self, name, *args)

    original_append = Warehouse.append
    batch = [
        weather_batch_row(1, "03-15", "03-08", 10.0),
        weather_batch_row(2, "03-15", "03-11", 20.0),
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "append", fail_on_revisions_append)
        ingest_weather_rows(
            seed_warehouse(warehouse), make_df(spark, "weather_batches", *batch)
        )
    layers.build_daily_weather(restarted := reopen_warehouse(warehouse))
    assert collect_values(restarted.read(DAILY_WEATHER), "avg_temperature") == [
        2,
        10,
        15.5,
        20,
    ]


def test_row_count_check_fails_run_before_models_are_built(spark, warehouse):
    with pytest.raises(
        runs.StageFailed, match="air_quality has 0 rows, the minimum is 1"
    ):
        runs.daily_run(warehouse, make_feed_payloads(spark)[0], make_responses(spark))
    assert not any(map(warehouse.exists, layers.MODEL_RELATIONS))


def test_row_count_check_counts_all_current_rows_in_one_scan_per_table(
    spark, warehouse, monkeypatch
):
    def enforce_spy(tables, min_rows):
        plans.extend(map(plan_of, tables.values()))
        original_enforce(tables, min_rows)

    plans = []
    original_enforce = runs.enforce_row_counts
    monkeypatch.setattr(runs, "enforce_row_counts", enforce_spy)
    revised_row = weather_hourly_row(1, "03-10 02:00", 1.0)
    null_timestamp_row = (3, None, "ÅBY", 1.0, None, None, None, None)
    weather_rows = [
        revised_row,
        revised_row,
        weather_hourly_row(2, "03-10 02:00", None, city=None),
        null_timestamp_row,
    ]
    adopt(warehouse, WEATHER_HOURLY, make_df(spark, "weather_hourly", *weather_rows))
    with pytest.raises(
        runs.StageFailed,
        match="weather_hourly has 4 rows, the minimum is 5; air_quality has 1 rows",
    ):
        runs.daily_run(warehouse, *make_feed_payloads(spark), min_rows=5)
    assert collect_values(warehouse.read(WEATHER_HOURLY.relation), "temperature") == [
        None,
        1,
        16,
        16,
    ]
    assert [(plan.count("FileScan"), "Join" in plan) for plan in plans] == [
        (1, False)
    ] * 2


def test_failed_check_does_not_block_data_and_rerun_is_idempotent(spark, warehouse):
    run = runs.bootstrap_run(warehouse, *make_feed_payloads(spark, humidity=140))
    assert run.report.verdict == "error"
    assert collect_values(warehouse.read(COMBINED_DAILY), "avg_humidity") == [140]
    assert ("mart_daily_weather", 1, 6, 1) in collect_rows(
        runs.describe_run(warehouse, run)
    )
    first_snapshot = snapshot_tables(warehouse)
    runs.bootstrap_run(warehouse, *make_feed_payloads(spark, humidity=140))
    assert snapshot_tables(warehouse) == first_snapshot


def test_raw_changes_reach_views_immediately_and_marts_after_rebuild(spark, warehouse):
    layers.build_marts(seed_warehouse(warehouse))
    assert not warehouse.exists(STG_WEATHER.relation)
    layers.publish_staging(warehouse)
    assert collect_values(warehouse.read(STG_WEATHER.relation), "id") == [1, 2, 3]
    assert not list_data_files(warehouse.root / "staging")

    retraction_df = make_df(
        spark, "weather_batches", weather_batch_row(1, "03-15", "03-09", None)
    )
    load_result = ingest_weather_rows(warehouse, retraction_df)
    assert collect_values(warehouse.read(STG_WEATHER.relation), "id") == [1, 3]
    assert warehouse.read(DAILY_WEATHER).count() == 3
    layers.build_marts(warehouse, load_result.days)
    assert collect_values(warehouse.read(COMBINED_DAILY), "date") == [
        at("03-08"),
        at("03-10"),
    ]
