"""Tests for raw table upserts, quarantine and backfill."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from airshed.models.raw import AIR_QUALITY, WEATHER_HOURLY
from airshed.plans import ingest, loading
from airshed.plans.folder_ingest import UNREADABLE_BODIES, ingest_folder
from airshed.plans.loading import LoadResult, adopt, compact
from airshed.plans.reconciliation import reconcile_load
from airshed.scratch import get_scratch_folder
from airshed.sources.parquet import ParquetTable
from airshed.sources.response_files import save_responses
from airshed.sources.warehouse import Warehouse
from tests.samples import (
    aqi_body,
    air_quality_row,
    aqi_record_row,
    make_responses,
    weather_hourly_row,
    weather_batch_row,
    weather_body,
)
from tests.support import (
    at,
    list_data_files,
    make_df,
    sort_rows,
    reopen_warehouse,
    collect_rows,
    count_parquet_rows,
    collect_values,
)

RUN_TIME = at("03-22 08:00")


def seed_weather_table(warehouse, *rows):
    adopt(warehouse, WEATHER_HOURLY, make_df(warehouse.spark, "weather_hourly", *rows))


def load(warehouse, *rows, run_time=RUN_TIME):
    return ingest.ingest_weather_rows(
        warehouse, make_df(warehouse.spark, "weather_batches", *rows), run_time
    )


def weather(warehouse, *columns):
    return collect_rows(warehouse.read(WEATHER_HOURLY.relation), *columns)


def test_upsert_overwrites_with_nulls_and_preserves_id_and_created_at(warehouse):
    seed_weather_table(
        warehouse,
        weather_hourly_row(5, "03-10 02:00", 1.0),
        weather_hourly_row(9, "03-10 03:00", 2.0),
    )
    result = load(
        warehouse,
        weather_batch_row(1, "03-15", "03-10 02:00", 7.0, humidity=None),
        weather_batch_row(2, "03-15", "03-10 02:00", 8.0, city="Åby"),
    )
    assert result == LoadResult(
        inserted=1, revised=1, rejected=0, days=[date(2024, 3, 10)]
    )
    revised, unchanged, inserted = weather(
        warehouse, "id", "city", "temperature", "humidity", "created_at"
    )
    assert revised == (5, "ÅBY", 7.0, None, at("01-01"))
    assert unchanged == (9, "ÅBY", 2.0, 50.0, at("01-01"))
    assert inserted[0] > 9 and inserted[1:] == ("Åby", 8.0, 50.0, RUN_TIME)


def test_stale_or_replayed_fetch_leaves_rows_and_files_unchanged(warehouse):
    newer_row = weather_batch_row(1, "03-16", "03-10", 2.0)
    older_row = weather_batch_row(2, "03-15", "03-10", 1.0)
    load(warehouse, newer_row)
    state_before = weather(warehouse), list_data_files(warehouse.root)
    reopened = reopen_warehouse(warehouse)
    load(reopened, older_row, run_time=at("04-01"))
    load(reopened, newer_row, older_row, run_time=at("04-02"))
    assert (weather(reopened), list_data_files(warehouse.root)) == state_before


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.data())
def test_upsert_handles_split_duplicate_and_out_of_order_batches(spark, data):
    fetch_strategy = st.tuples(
        st.sampled_from(["03-15", "03-16"]),
        st.sampled_from(["03-09", "03-10 02:00"]),
        st.none() | st.floats(-9, 9),
    )
    rows = [
        weather_batch_row(n, *fetch)
        for n, fetch in enumerate(
            data.draw(st.lists(fetch_strategy, min_size=6, max_size=9))
        )
    ]
    incoming_rows = data.draw(st.permutations(rows + rows[:2]))
    warehouse = Warehouse.scratch(spark)
    for offset in range(3):
        load(warehouse, *incoming_rows[offset::3])

    latest_by_timestamp = {
        row[2]: row[4] for row in sorted(rows, key=lambda row: (row[1], row[0]))
    }
    assert weather(warehouse, "timestamp", "temperature") == sort_rows(
        latest_by_timestamp.items()
    )
    assert len(set(weather(warehouse, "id"))) == len(latest_by_timestamp)


def test_payload_deduplication_keeps_last_entry_per_hour(spark, warehouse):
    ingest.ingest_weather(
        warehouse,
        make_responses(spark, weather_body(["2024-03-10T02:00"] * 12, list(range(12)))),
    )
    assert weather(warehouse, "timestamp", "temperature") == [(at("03-10 02:00"), 11.0)]


def test_invalid_rows_are_quarantined_once_without_blocking_valid_rows(warehouse):
    batch = [
        weather_batch_row(1, "03-15", None, 1.0, city=None),
        weather_batch_row(2, "03-15", None, 1.0, city=None),
        weather_batch_row(3, "03-15", "03-10", 1.0, city=None),
        weather_batch_row(4, "03-16", "03-10", 1.0, city="𝔸" * 101),
        weather_batch_row(5, "03-16", "03-10", None, city="𝔸" * 100),
    ]
    for expected_inserts in (1, 0):
        assert load(warehouse, *batch, *batch) == LoadResult(
            expected_inserts, revised=0, rejected=4, days=[date(2024, 3, 10)]
        )
    assert weather(warehouse, "source_id") == [(5,)]
    assert collect_rows(
        warehouse.read(WEATHER_HOURLY.quarantine), "source_id", "reject_reason"
    ) == [
        (1, "null_timestamp"),
        (2, "null_timestamp"),
        (3, "null_city"),
        (4, "city_too_long"),
    ]


def test_rejected_revision_does_not_supersede_valid_record(spark, warehouse):
    records = [
        aqi_record_row(1, "03-15", "03-10", 1.0),
        aqi_record_row(2, "03-16", "03-10", 2.0, unit="u" * 21),
    ]
    ingest.ingest_aqi_records(warehouse, make_df(spark, "aqi_records", *records))
    assert collect_values(warehouse.read(AIR_QUALITY.relation), "value") == [1.0]
    assert collect_values(warehouse.read(AIR_QUALITY.quarantine), "reject_reason") == [
        "unit_too_long"
    ]


def test_upsert_preserves_existing_rows_with_duplicate_keys(spark, warehouse):
    existing_rows = [
        air_quality_row(n, "03-10", 1.0, station)
        for n, station in enumerate(["Mill", "Mill", None, None])
    ]
    adopt(warehouse, AIR_QUALITY, make_df(spark, "air_quality", *existing_rows))
    ingest.ingest_aqi_records(
        warehouse,
        make_df(spark, "aqi_records", aqi_record_row(1, "03-15", "03-10", 5.0)),
    )
    assert collect_rows(warehouse.read(AIR_QUALITY.relation), "id", "value") == [
        (0, 5.0),
        (1, 5.0),
        (2, 1.0),
        (3, 1.0),
    ]


def test_load_writes_only_changed_rows_and_cleans_up_scratch_files(spark, warehouse):
    days = [f"03-{day:02}" for day in range(1, 11)]
    seed_weather_table(
        warehouse,
        *(
            weather_hourly_row(n, days[n % 10], 1.0, city=f"CITY {n // 10}")
            for n in range(1_000)
        ),
    )
    files_before = list_data_files(warehouse.root)
    scratch_before = get_scratch_folder(spark).children()
    assert load(warehouse) == LoadResult(0, 0, 0, [])
    assert list_data_files(warehouse.root) == files_before
    revisions = [
        weather_batch_row(n, "03-15", day, 2.0, city="CITY 7")
        for n, day in enumerate(days)
    ]
    load(warehouse, *revisions, weather_batch_row(10, "03-15", "03-01", 3.0))
    assert (
        files_before < list_data_files(warehouse.root)
        and count_parquet_rows(list_data_files(warehouse.root) - files_before) == 11
    )
    assert weather(warehouse, count("*"), F.sum("temperature")) == [(1_001, 1_013)]
    assert get_scratch_folder(spark).children() == scratch_before


def test_quarantine_preserves_raw_unparseable_timestamp(spark, warehouse):
    ingest.ingest_weather(
        warehouse,
        make_responses(
            spark, weather_body(["2024-02-30T02:00", "2024-03-10T02:00"], [1, 2])
        ),
    )
    quarantine_df = warehouse.read(WEATHER_HOURLY.quarantine)
    assert collect_rows(quarantine_df, "reject_reason", "unreadable_time") == [
        ("null_timestamp", "2024-02-30T02:00")
    ]


def test_interrupted_loads_resume_idempotently_for_edge_case_and_empty_batches(
    warehouse, monkeypatch
):
    def crash_after_upsert(*args):
        original_upsert(*args)
        raise SystemError("killed")

    original_upsert = loading._upsert
    seed_weather_table(
        warehouse,
        *[weather_hourly_row(1, "03-09", 1.0)] * 2,
        (2, None, "ÅBY", 1.0, None, None, None, None),
    )
    hourly_rows = [
        weather_batch_row(n, "03-15", timestamp, 7.0)
        for n, timestamp in enumerate(["03-09", "03-10", None])
    ]
    for batch in (hourly_rows * 2, []):
        with monkeypatch.context() as patch, pytest.raises(SystemError):
            patch.setattr(loading, "_upsert", crash_after_upsert)
            load(warehouse, *batch)
        loading.resume_interrupted_load(
            warehouse := reopen_warehouse(warehouse), WEATHER_HOURLY
        )
        assert not warehouse.pending(WEATHER_HOURLY.relation).unfinished()
    assert weather(warehouse, "id", "temperature") == [
        (1, 7.0),
        (1, 7.0),
        (2, 1.0),
        (3, 7.0),
    ]
    assert collect_values(
        warehouse.read(WEATHER_HOURLY.quarantine), "reject_reason"
    ) == ["null_timestamp"]


def seed_twice_revised_table(warehouse):
    """Seed three rows, revise the key shared by two of them twice, and insert a fourth. Return the first batch."""
    seed_weather_table(
        warehouse,
        weather_hourly_row(1, "03-08", 1.0),
        weather_hourly_row(2, "03-09", 1.0),
        weather_hourly_row(3, "03-09", 1.0),
    )
    first_batch = [
        weather_batch_row(1, "03-15", "03-09", 2.0),
        weather_batch_row(2, "03-15", "03-09 01:00", 5.0),
    ]
    load(warehouse, *first_batch)
    load(warehouse, weather_batch_row(3, "03-16", "03-09", None))
    assert weather(warehouse, "id", "temperature") == [
        (1, 1.0),
        (2, None),
        (3, None),
        (4, 5.0),
    ]
    return first_batch


def test_compaction_stores_each_row_once_and_preserves_data(warehouse):
    first_batch = seed_twice_revised_table(warehouse)
    rows_before = weather(warehouse)
    files_before = list_data_files(warehouse.root)
    assert compact(warehouse, WEATHER_HOURLY) == 1
    files_after = list_data_files(warehouse.root)
    assert weather(warehouse) == rows_before and count_parquet_rows(files_after) == 4
    assert [path.parent.name for path in files_before & files_after] == [
        "partition_day=2024-03-08"
    ]
    load(warehouse, *first_batch)
    assert compact(reopen_warehouse(warehouse), WEATHER_HOURLY) == 0
    assert (weather(warehouse), list_data_files(warehouse.root)) == (
        rows_before,
        files_after,
    )


def test_compaction_preserves_null_keys_and_duplicate_ids(spark, warehouse):
    null_timestamp_row = (3, None, "ÅBY", "Mill", "PM25", 1.0, None, None)
    existing_rows = [
        air_quality_row(1, "03-10", 1.0),
        air_quality_row(2, "03-10", None, station=None),
        null_timestamp_row,
    ]
    adopt(
        warehouse,
        AIR_QUALITY,
        make_df(spark, "air_quality", *existing_rows, *existing_rows),
    )
    ingest.ingest_aqi_records(
        warehouse,
        make_df(spark, "aqi_records", aqi_record_row(1, "03-15", "03-10", 5.0)),
    )
    assert compact(warehouse, AIR_QUALITY) == 1
    assert collect_rows(warehouse.read(AIR_QUALITY.stored), "id", "value") == sort_rows(
        [(1, 5.0), (2, None), (3, 1.0)] * 2
    )


def test_interrupted_compaction_preserves_data(warehouse, monkeypatch):
    def crash_during_partition_write(*_):
        next(
            path
            for path in list_data_files(warehouse.root / "stored")
            if "03-09" in path.parent.name
        ).unlink()
        raise SystemError("killed")

    def crash(*_):
        raise SystemError("killed")

    seed_twice_revised_table(warehouse)
    rows_before = weather(warehouse)
    for method_name, failing_stub in [
        ("_write_back", crash_during_partition_write),
        ("rebuild", crash),
    ]:
        with monkeypatch.context() as patch, pytest.raises(SystemError):
            patch.setattr(ParquetTable, method_name, failing_stub)
            compact(reopen_warehouse(warehouse), WEATHER_HOURLY)
        assert weather(reopen_warehouse(warehouse)) == rows_before
    compact(warehouse := reopen_warehouse(warehouse), WEATHER_HOURLY)
    assert (
        weather(warehouse) == rows_before
        and warehouse.read(WEATHER_HOURLY.revisions).isEmpty()
    )


def test_adopt_discards_previous_revisions(warehouse):
    seed_twice_revised_table(warehouse)
    seed_weather_table(warehouse, weather_hourly_row(7, "03-09", 9.0))
    assert weather(warehouse, "id", "temperature") == [(7, 9.0)]


def test_reconciliation_assigns_one_outcome_per_item(spark):
    timestamps = [f"2024-03-10T0{hour}:00" for hour in (0, 1, 2, 3, 3, 4)]
    responses_df = make_responses(
        spark,
        weather_body(
            [*timestamps, "never"], [1.004, 2, 3, 4, 4, None, 5], precipitation=[0] * 7
        ),
    )
    readings = [("03-10 00:00", 1.0), ("03-10 01:00", 2.0), ("03-10 01:00", 2.001)]
    existing_rows = [
        weather_hourly_row(row_id, *reading, humidity=60.0)
        for row_id, reading in enumerate(readings)
    ]
    outcomes_df = reconcile_load(
        responses_df.union(responses_df),
        make_responses(
            spark,
            aqi_body(station="Mill", pm25=3, o3=-1),
            city="åby",
            fetched="03-16 23:59:59",
        ),
        make_df(spark, "weather_hourly", *existing_rows),
        make_df(spark, "air_quality", air_quality_row(1, "03-10 02:00", 3.0)),
    )
    assert collect_rows(
        outcomes_df, "table_name", F.day("fetch_date"), "outcome", "items"
    ) == [
        ("air_quality", 16, "dropped", 1),
        ("air_quality", 16, "unchanged", 1),
        ("weather_hourly", 15, "dropped", 1),
        ("weather_hourly", 15, "inserted", 2),
        ("weather_hourly", 15, "rejected", 1),
        ("weather_hourly", 15, "revised", 1),
        ("weather_hourly", 15, "superseded", 1),
        ("weather_hourly", 15, "unchanged", 1),
    ]


def test_ingest_folder_loads_single_and_multi_response_files_and_reports_unreadable_bodies(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "saved bodies"
    timestamps = ["2024-03-10T02:00"]
    # The truncated and malformed response bodies are synthetic.
    files = {
        "weather/ÅBY + 100%/20240316T080000_7.json": weather_body(
            timestamps, [2]
        ).replace(", ", ",\r\n"),
        "weather/ÅBY + 100%/20240315T080000.json": weather_body(timestamps, [1]),
        "weather/today.json": weather_body(timestamps, [3]),
        "weather/cut.json": weather_body(timestamps, [4])[:-1],
        "aqi/øvre-åby/now.json": aqi_body(pm25=5),
        "aqi/stray.json": aqi_body(pm25=6),
    }
    for name, body in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(body.encode())
    batched_bodies = [aqi_body(o3=7).replace(", ", ",\n"), aqi_body(no2=8) + "\x1e"]
    save_responses(
        make_responses(spark, *batched_bodies, city="åby"), str(folder), "aqi"
    )

    for expected_inserts in (2, 0):
        assert [
            result.inserted for result in ingest_folder(warehouse, str(folder))
        ] == [expected_inserts] * 2
    assert weather(warehouse, "city", "temperature") == [
        ("NEW YORK", 3),
        ("ÅBY + 100%", 2),
    ]
    assert collect_rows(warehouse.read(AIR_QUALITY.relation), "city", "value") == [
        ("ÅBY", 7),
        ("ØVRE ÅBY", 5),
    ]
    faults = {
        (row.fault, row.file[-8:])
        for row in warehouse.read(UNREADABLE_BODIES).collect()
    }
    assert faults == {
        ("malformed", "cut.json"),
        ("no_city", "ray.json"),
        ("malformed", "c000.txt"),
    }


def test_load_tolerates_task_retries(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    rows = [
        weather_batch_row(n, "03-15", "03-10", 1.0, city=f"CITY {n}")
        for n in range(200)
    ]
    batch_df = make_df(spark, "weather_batches", *rows)
    ingest.ingest_weather_rows(
        warehouse, batch_df.mapInArrow(fail_first_attempt, batch_df.schema)
    )
    assert weather(warehouse, "id") == [(n,) for n in range(1, 201)]
    assert weather(warehouse, count_distinct("city")) == [(200,)]


def test_backfill_inserts_only_missing_rows(spark, warehouse):
    seed_weather_table(
        warehouse, weather_hourly_row(1, "02-01 00:00", None, city=" åby")
    )
    files_before = list_data_files(warehouse.root)
    archive_df = make_df(
        spark,
        "weather_archive",
        ("Åby", at("02-01 00:00"), 1.0, 1.0, "50", False, at("03-01")),
        ("Åby ", at("02-01 01:00"), 9.0, 1.0, "50", False, None),
        ("åby", at("02-01 01:00"), 2.0, 1.0, "n/a", None, at("03-01")),
        ("åby", at("02-01 02:00"), 3.0, 1.0, "50", True, at("03-01")),
    )
    assert [ingest.backfill_weather(warehouse, archive_df) for _ in range(2)] == [1, 0]
    assert weather(
        warehouse, "id", "city", "temperature", "humidity", "precipitation"
    ) == [
        (1, " åby", None, 50.0, 0.0),
        (2, "ÅBY", 2.0, None, None),
    ]
    assert files_before < list_data_files(warehouse.root)
