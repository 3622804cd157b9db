"""Tests for streaming jobs, processing one file at a time with a restart after each."""

from decimal import Decimal
from pathlib import Path

from airshed.models.marts import COMBINED_DAILY, DAILY_AQI
from airshed.models.raw import AIR_QUALITY, WEATHER_HOURLY
from airshed.sources.tables import read_table, stream_files
from airshed.streaming import ingest, marts, monitoring
from airshed.streaming.replay import replay_as_stream
from airshed.streaming.runner import start_job
from tests.samples import (
    aqi_body,
    air_quality_row,
    aqi_record_row,
    make_responses,
    weather_batch_row,
    weather_body,
)
from tests.support import (
    at,
    list_data_files,
    make_df,
    reopen_warehouse,
    collect_rows,
    collect_values,
)


class StreamingJobHarness:
    """Run a streaming job against its landing folders, restarting from on-disk state each time."""

    def __init__(self, warehouse, folder, start, *tables, **options):
        self.warehouse = warehouse
        self.start = start
        self.options = options
        self.folders = {table: folder / table for table in tables}
        for landing_folder in self.folders.values():
            landing_folder.mkdir()

    def land(self, *rows, table=None):
        table = table or next(iter(self.folders))
        make_df(self.warehouse.spark, table, *rows).coalesce(1).write.parquet(
            str(self.folders[table]), mode="append"
        )
        return self.run()

    def run(self):
        """Run the job to completion and return the number of non-empty micro-batches."""
        self.warehouse = reopen_warehouse(self.warehouse)
        streams = [
            stream_files(self.warehouse.spark, str(path), table)
            for table, path in self.folders.items()
        ]
        query = self.start(self.warehouse, *streams, **self.options)
        query.awaitTermination()
        self.rows_read = sum(progress.numInputRows for progress in query.recentProgress)
        return sum(progress.numInputRows > 0 for progress in query.recentProgress)

    def repeat_last_batch(self):
        """Replay the last micro-batch, simulating a crash between its write and the checkpoint commit."""
        (commits_folder,) = Path(str(self.warehouse.root).removeprefix("file:")).glob(
            "_streams/*/commits"
        )
        last_batch_id = max(int(path.name) for path in commits_folder.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_folder / name).unlink()
        assert self.run() == 1

    def rows(self, name, *columns):
        return collect_rows(self.warehouse.read(name), *columns)


def test_weather_ingest_reads_only_new_files_and_ignores_stale_updates(
    spark, warehouse, tmp_path
):
    job = StreamingJobHarness(
        warehouse, tmp_path, ingest.start_weather_ingest, "weather_payloads"
    )
    newer_payload = weather_body(["2024-03-10T02:00"], [5])
    older_payload = weather_body(
        ["2024-03-10T02:00", "2024-03-10T03:00", "never"], [1, 2, 3]
    )
    assert (
        job.land(*make_responses(spark, newer_payload, fetched="03-16").collect()) == 1
    )
    assert job.run() == 0
    assert job.land(*make_responses(spark, older_payload, first_id=1).collect()) == 1
    rows_before = job.rows(WEATHER_HOURLY.relation)
    job.repeat_last_batch()
    assert job.rows(WEATHER_HOURLY.relation) == rows_before
    assert job.rows(WEATHER_HOURLY.relation, "temperature") == [(2.0,), (5.0,)]
    assert job.rows(WEATHER_HOURLY.quarantine, "reject_reason") == [("null_timestamp",)]


def test_aqi_ingest_quarantines_and_ignores_empty_batches(spark, warehouse, tmp_path):
    job = StreamingJobHarness(
        warehouse, tmp_path, ingest.start_aqi_ingest, "aqi_payloads"
    )
    job.land(
        *make_responses(
            spark, aqi_body(pm25=3, o3=-1), aqi_body(station="s" * 201, no2=1)
        ).collect()
    )
    job.land()
    assert job.rows(AIR_QUALITY.relation, "parameter", "value") == [("PM25", 3.0)]
    assert job.rows(AIR_QUALITY.quarantine, "reject_reason") == [("location_too_long",)]


def test_daily_aqi_includes_late_readings_without_double_counting(warehouse, tmp_path):
    job = StreamingJobHarness(warehouse, tmp_path, marts.start_daily_aqi, "air_quality")
    job.land(
        air_quality_row(1, "01-01", 1.0, parameter=None),
        air_quality_row(2, "01-01", 8.0),
        air_quality_row(3, "03-10 02:00", 5.0),
    )
    job.land(air_quality_row(4, "01-01 23:00", 2.01, parameter=None))
    job.repeat_last_batch()
    assert job.rows(
        DAILY_AQI, "date", "pollutant_type", "avg_value", "reading_count"
    ) == [
        (at("01-01"), None, Decimal("1.51"), 2),
        (at("01-01"), "PM25", 8, 1),
        (at("03-10"), "PM25", 5, 1),
    ]


def test_combined_daily_applies_revisions_from_both_streams(warehouse, tmp_path):
    job = StreamingJobHarness(
        warehouse,
        tmp_path,
        marts.start_combined_daily,
        "weather_batches",
        "aqi_records",
    )
    table_and_columns = (COMBINED_DAILY, "date", "max_temperature", "max_pm25")
    job.land(aqi_record_row(1, "03-15", "03-10", 90.0), table="aqi_records")
    assert job.rows(*table_and_columns) == []
    job.land(
        weather_batch_row(1, "03-15", "03-10", 30.0),
        weather_batch_row(2, "03-15", "03-11", 1.0),
    )
    assert job.rows_read == 2
    assert job.rows(*table_and_columns) == [
        (at("03-10"), 30, 90),
        (at("03-11"), 1, None),
    ]
    job.land(
        weather_batch_row(3, "03-16", "03-10", 20.0),
        weather_batch_row(4, "03-16", "03-11", None),
    )
    job.land(aqi_record_row(2, "03-16", "03-10", 9.0), table="aqi_records")
    job.repeat_last_batch()
    assert job.rows(*table_and_columns) == [(at("03-10"), 20, 9)]


def test_record_quality_deduplicates_arbitrarily_late_records(warehouse, tmp_path):
    job = StreamingJobHarness(
        warehouse, tmp_path, monitoring.start_record_quality, "aqi_records"
    )
    duplicate_row = aqi_record_row(1, "03-10 02:10", "03-10", 1.0)
    job.land(duplicate_row, duplicate_row, aqi_record_row(2, "12-31", "03-10", -1.0))
    job.land(duplicate_row, aqi_record_row(3, "03-10 02:59", "03-10", 1.0))
    job.repeat_last_batch()
    assert job.rows(monitoring.RECORD_QUALITY) == [
        (at("03-10 02:00"), "ok", 2),
        (at("12-31"), "bad_value", 1),
    ]


def test_late_readings_split_shorten_and_cancel_outages(warehouse, tmp_path):
    job = StreamingJobHarness(
        warehouse,
        tmp_path,
        monitoring.start_station_outages,
        "air_quality",
        as_of=at("03-14"),
    )
    table_and_columns = (monitoring.STATION_OUTAGES, "last_seen", "resumed_at")
    job.land(
        air_quality_row(1, "03-06", 1.0),
        air_quality_row(2, "03-11", 1.0),
        air_quality_row(3, "03-08", None),
    )
    assert job.rows(*table_and_columns) == [
        (at("03-06"), at("03-11")),
        (at("03-11"), None),
    ]
    job.land(air_quality_row(4, "03-09", -1.0, station=" Mill ", parameter="O3"))
    assert job.rows(*table_and_columns) == [
        (at("03-06"), at("03-09")),
        (at("03-09"), at("03-11")),
        (at("03-11"), None),
    ]
    job.land(
        air_quality_row(5, "03-10", 1.0),
        air_quality_row(6, "03-07 23:59:59", 1.0),
        air_quality_row(7, "03-07", 1.0),
    )
    job.land(air_quality_row(8, "03-12", 1.0), air_quality_row(9, "03-13", 1.0))
    job.repeat_last_batch()
    assert job.rows(*table_and_columns) == [(at("03-07 23:59:59"), at("03-09"))]


def test_new_reading_does_not_rewrite_other_outage_files(warehouse, tmp_path):
    job = StreamingJobHarness(
        warehouse, tmp_path, monitoring.start_station_outages, "air_quality"
    )
    job.land(*(air_quality_row(day, f"03-{day:02}", 1.0) for day in (1, 4, 7, 10)))
    files_before = list_data_files(warehouse.root / "monitoring")
    job.land(air_quality_row(11, "03-10 01:00", 1.0))
    preserved_partitions = {
        path.parent.name[-5:] for path in files_before & list_data_files(warehouse.root)
    }
    assert (
        preserved_partitions == {"03-01", "03-04", "03-07", "03-10"}
        and job.rows_read == 1
    )
    assert job.rows(monitoring.STATION_OUTAGES, "last_seen", "resumed_at")[-1] == (
        at("03-10 01:00"),
        None,
    )


def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, warehouse, small_data, tmp_path
):
    source_df = read_table(spark, small_data, "aqi_records")
    batches = []
    stream = replay_as_stream(source_df, str(tmp_path / "landing"), batches=3)
    query = start_job(
        warehouse,
        "probe",
        stream,
        lambda batch_df: batches.append(collect_values(batch_df, "record_id")),
    )
    query.awaitTermination()
    assert len(batches) == 3
    assert sorted(sum(batches, [])) == collect_values(source_df, "record_id")


def test_replay_writes_one_file_per_core_per_batch(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    replay_as_stream(
        spark.range(0, 30 * cores, 1, cores), str(tmp_path / "landing"), batches=3
    )
    assert len(list_data_files(tmp_path / "landing")) == 3 * cores


def test_job_with_trigger_interval_stays_active_and_preserves_session_config(
    spark, warehouse, tmp_path
):
    conf_before, processed_ids = spark.conf.getAll, []
    (tmp_path / "landing").mkdir()
    stream = stream_files(spark, str(tmp_path / "landing"), "air_quality")
    query = start_job(
        warehouse,
        "probe",
        stream,
        lambda batch_df: processed_ids.extend(collect_values(batch_df, "id")),
        every="1 second",
    )
    try:
        make_df(spark, "air_quality", air_quality_row(7, "03-10", 1.0)).write.parquet(
            str(tmp_path / "landing"), mode="append"
        )
        query.processAllAvailable()
        assert query.isActive and processed_ids == [7]
    finally:
        query.stop()
    assert spark.conf.getAll == conf_before
