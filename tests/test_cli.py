"""Test the CLI. Each command gets an empty catalog, simulating a new process without a metastore."""

import pytest

from airshed import cli
from airshed.models.marts import COMBINED_DAILY, DAILY_AQI
from airshed.models.raw import AIR_QUALITY
from airshed.plans.audit import DECLARED_REPORT
from airshed.queries.models import MART_DAILY_AQI_SQL
from airshed.queries.runs import DAILY_RUN_SQL
from airshed.scratch import unique_name
from airshed.sources.tables import read_table, table_path
from tests.samples import aqi_body, make_responses, weather_body
from tests.support import assert_matches_sql, reopen_warehouse, collect_rows


@pytest.fixture
def run(warehouse):
    def run_command(*args):
        options = [
            "--warehouse",
            str(warehouse.root),
            "--schema-prefix",
            unique_name("cli") + "_",
        ]
        return cli.main([*map(str, args), *options])

    return run_command


@pytest.fixture
def json_feeds(spark, tmp_path):
    make_responses(spark, weather_body(["2024-03-10T02:00"], [3])).write.json(
        str(tmp_path / "weather")
    )
    make_responses(spark, aqi_body(pm25=4)).write.json(str(tmp_path / "aqi"))
    return [
        "--weather",
        tmp_path / "weather",
        "--aqi",
        tmp_path / "aqi",
        "--format",
        "json",
    ]


def test_individual_commands_produce_same_result_as_daily_run(
    run, warehouse, small_data, capsys
):
    for table in ("weather_hourly", "air_quality"):
        assert run("adopt", table, table_path(small_data, table)) == cli.SUCCESS
    for feed in ("aqi", "weather"):
        assert (
            run("ingest", feed, table_path(small_data, f"{feed}_payloads"))
            == cli.SUCCESS
        )
    assert run("build") == cli.SUCCESS
    assert_matches_sql(
        reopen_warehouse(warehouse).read(COMBINED_DAILY), small_data, DAILY_RUN_SQL
    )

    assert run("backfill", table_path(small_data, "weather_archive")) == cli.SUCCESS
    assert run("check") == cli.CHECKS_FAILED
    assert run("census") == cli.SUCCESS
    assert capsys.readouterr().out.count("populated") == 7


def test_exit_code_reflects_run_outcome(run, json_feeds, caplog):
    assert run("bootstrap", *json_feeds) == cli.SUCCESS
    assert run("daily", *json_feeds, "--min-rows", 2) == cli.JOB_FAILED
    assert "stopped in stage row_count_gate" in caplog.text


def test_saved_responses_are_ingested_compacted_and_validated_with_checks_file(
    run, warehouse, json_feeds, tmp_path, capsys
):
    (tmp_path / "bodies/weather").mkdir(parents=True)
    (tmp_path / "bodies/weather/today.json").write_text(
        weather_body(["2024-03-10T02:00"], [30])
    )
    assert run("ingest-folder", tmp_path / "bodies", "--city", "ÅBY") == cli.SUCCESS
    assert (
        run("compact", "weather_hourly") == run("reconcile", *json_feeds) == cli.SUCCESS
    )
    assert "revised" in capsys.readouterr().out

    checks_path = tmp_path / "checks.toml"
    check_options = "table = 'raw.weather_hourly', column = 'temperature', maximum = 25"
    checks_path.write_text(
        f"check = [{{name = 'mild', kind = 'accepted_range', {check_options}, error_above = 1}}]"
    )
    assert run("check", "--file", checks_path) == cli.SUCCESS
    kinds = [
        "'accepted_range'",
        "'accepted_range', where = 'humidity > 90'",
        "'not_null'",
        "'odd'",
    ]
    checks_path.write_text(
        f"check = [{', '.join(f'{{kind = {kind}, {check_options}}}' for kind in kinds)}]"
    )
    assert run("check", "--file", checks_path) == cli.CHECKS_FAILED
    report = collect_rows(
        reopen_warehouse(warehouse).read(DECLARED_REPORT),
        "check_name",
        "status",
        "error",
    )
    assert [status for _, status, _ in report] == ["fail", "pass", "error", "error"]
    assert "maximum" in report[2][2] and "'odd'" in report[3][2]


def test_table_round_trips_through_jdbc(spark, run, warehouse, small_data):
    readings_df = read_table(spark, small_data, "air_quality")
    jdbc_url = f"jdbc:derby:memory:{unique_name('cli')};create=true"
    run("adopt", "air_quality", table_path(small_data, "air_quality"))
    run("export", AIR_QUALITY.relation, "--to", jdbc_url)
    run("adopt", "air_quality", jdbc_url)
    assert collect_rows(
        reopen_warehouse(warehouse).read(AIR_QUALITY.relation), *readings_df.columns
    ) == collect_rows(readings_df)


def test_stream_processes_landing_directory(
    spark, run, warehouse, small_data, tmp_path
):
    read_table(spark, small_data, "air_quality").repartition(2).write.parquet(
        str(tmp_path / "landing")
    )
    assert (
        run("stream", "daily-aqi", tmp_path / "landing", "--files-per-batch", 1)
        == cli.SUCCESS
    )
    assert_matches_sql(
        reopen_warehouse(warehouse).read(DAILY_AQI), small_data, MART_DAILY_AQI_SQL
    )
    with pytest.raises(SystemExit):
        run("stream", "combined-daily", tmp_path / "landing")


def test_queries_are_listed_and_run_by_name(spark, small_data, tmp_path, capsys):
    assert cli.main(["queries"]) == cli.SUCCESS
    assert "url_hosts" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "url_hosts", small_data, "--output", str(tmp_path / "hosts")]
        )
        == cli.SUCCESS
    )
    assert spark.read.parquet(str(tmp_path / "hosts")).columns == [
        "station_id",
        "url",
        "host",
    ]
