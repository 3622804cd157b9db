"""How many rows and bytes the warehouse's jobs shuffle and write."""

import re
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import bit_xor, count, expr, input_file_name, xxhash64

from airshed.models.raw import WEATHER_HOURLY
from airshed.plans import ingest, loading, reconciliation
from airshed.runtime import run_concurrently
from airshed.sources.parquet import ByDay
from tests.samples import make_responses, weather_batch_row, weather_body
from tests.support import (
    list_data_files,
    make_df,
    plan_of,
    collect_rows,
    count_parquet_rows,
)

CITIES = 60_000


@pytest.fixture
def history(spark):
    """Return one hour of weather history for a large number of cities."""
    return spark.range(0, CITIES, 1, 2).selectExpr(
        "id",
        "timestamp_ntz '2024-03-09 00:00' AS timestamp",
        "concat('CITY ', id) AS city",
        *(f"sin(id) AS {name}" for name in WEATHER_HOURLY.values),
        "timestamp_ntz '2024-03-09 01:00' AS created_at",
    )


@pytest.fixture
def rows_given_to(monkeypatch):
    """Return a helper that spies on a function and records the row count of its first argument on each call."""

    def spy_on(target, name):
        row_counts, original = [], getattr(target, name)

        def wrapper(df, *args):
            row_counts.append(df.count())
            return original(df, *args)

        monkeypatch.setattr(target, name, wrapper)
        return row_counts

    return spy_on


def load(warehouse, *hours_and_cities):
    rows = [
        weather_batch_row(n, "03-15", hour, 7.0, city=city)
        for n, (hour, city) in enumerate(hours_and_cities)
    ]
    return ingest.ingest_weather_rows(
        warehouse, make_df(warehouse.spark, "weather_batches", *rows)
    )


def count_and_checksum(warehouse):
    return collect_rows(
        warehouse.read(WEATHER_HOURLY.relation), count("*"), bit_xor(xxhash64("*"))
    )


def test_compaction_shuffles_only_revised_rows_and_rows_from_small_files(
    configure, warehouse, history, rows_given_to
):
    configure({"spark.sql.shuffle.partitions": 1})
    loading.adopt(warehouse, WEATHER_HOURLY, history)
    load(warehouse, ("03-09", "CITY 5"), ("03-09", "ÅBY"))
    before = count_and_checksum(warehouse)
    shuffled_counts = rows_given_to(type(history), "repartitionByRange")
    assert loading.compact(warehouse, WEATHER_HOURLY) == 1
    assert shuffled_counts == [2]
    assert (
        count_and_checksum(warehouse) == before
        and warehouse.read(WEATHER_HOURLY.revisions).isEmpty()
    )
    assert loading.compact(warehouse, WEATHER_HOURLY) == 0


def test_compaction_splits_stored_rows_once_and_gets_file_sizes_without_spark_job(
    spark, warehouse, history
):
    loading.adopt(warehouse, WEATHER_HOURLY, history)
    days = load(warehouse, ("03-09", "CITY 5"), ("03-09", "ÅBY")).days
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    plan = plan_of(loading._get_compacted_rows(warehouse, WEATHER_HOURLY, days))
    assert (
        len(re.findall(r"FileScan parquet \S*stored\.", plan)),
        plan.count("LeftSemi"),
    ) == (3, 1)
    assert max(get_job_ids()) == last_job_id
    stored_bytes = sum(
        path.stat().st_size for path in list_data_files(warehouse.root / "stored")
    )
    assert warehouse.day_sizes(WEATHER_HOURLY.stored, days) == [stored_bytes]


@pytest.mark.parametrize(
    "settings", [{}, {"spark.sql.maxConcurrentOutputFileWriters": 2}]
)
def test_concurrent_writes_preserve_session_config(
    spark, configure, warehouse, settings
):
    configure(settings)
    df = spark.range(0, 80, 1, 1).selectExpr(
        "id", "date '2024-01-01' + int(id % 40) AS time"
    )
    original_conf = spark.conf.getAll
    layout = ByDay("time", arranged=True)
    run_concurrently(
        spark,
        *(
            lambda n=n: warehouse.replace(f"marts.table_{n}", df, layout)
            for n in range(2)
        ),
    )
    assert spark.conf.getAll == original_conf
    assert (
        collect_rows(warehouse.read("marts.table_1")) == collect_rows(df)
        and len(list_data_files(warehouse.root)) == 80
    )


def test_read_shuffles_only_revised_rows_with_auto_broadcast_disabled(
    configure, warehouse, history, capsys
):
    loading.adopt(warehouse, WEATHER_HOURLY, history)
    load(warehouse, *(("03-09", f"CITY {n}") for n in range(500)))
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    df = warehouse.read(WEATHER_HOURLY.relation)
    temperatures = df.toArrow()["temperature"].to_pylist()
    assert (len(temperatures), temperatures.count(7.0)) == (CITIES, 500)
    df.explain("formatted")
    shuffled_counts = re.findall(
        r"ShuffleQueryStage [^\n]*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffled_counts)) < 1_000


def test_adopt_shuffles_only_if_rows_are_not_clustered_by_day(
    warehouse, history, rows_given_to
):
    shuffled_counts = rows_given_to(type(history), "repartitionByRange")
    loading.adopt(warehouse, WEATHER_HOURLY, history)
    assert (shuffled_counts, count_and_checksum(warehouse)[0][0]) == ([], CITIES)
    unclustered_df = history.withColumn(
        "timestamp", expr("timestamp + make_dt_interval(id % 20)")
    )
    assert not ByDay("timestamp").unless_scattered(unclustered_df).arranged


def test_load_joins_only_candidate_rows(warehouse, history, rows_given_to):
    loading.adopt(warehouse, WEATHER_HOURLY, history)
    join_input_counts = rows_given_to(loading, "find_changes")
    result = load(warehouse, ("03-09", "CITY 5"), ("03-09", "ÅBY"), ("03-10", "CITY 5"))
    assert (result.inserted, result.revised, join_input_counts) == (2, 1, [1])


def test_each_load_step_reads_only_relevant_batch_files(
    warehouse, history, monkeypatch
):
    def spy_on(name, arg_index):
        def wrapper(*args):
            files = args[arg_index].select(input_file_name()).distinct().collect()
            scanned_counts[name] = count_parquet_rows(
                unquote(urlparse(file).path) for (file,) in files
            )
            return original(*args)

        original = getattr(loading, name)
        monkeypatch.setattr(loading, name, wrapper)

    loading.adopt(warehouse, WEATHER_HOURLY, history)
    scanned_counts = {}
    spy_on("insert_missing", 2)
    spy_on("find_changes", 1)
    result = load(
        warehouse,
        ("03-09", "CITY 5"),
        ("03-09", "ÅBY"),
        ("03-10", "CITY 5"),
        ("03-09", None),
    )
    assert (result.inserted, result.revised, result.rejected) == (2, 1, 1)
    assert scanned_counts == {"insert_missing": 1, "find_changes": 2}


@pytest.mark.parametrize(
    ("ids", "last"), [("id", CITIES - 1), ("nullif(id % 3, 0)", 2), ("bigint(null)", 0)]
)
def test_reserve_ids_returns_max_id_without_reading_raw_table(
    warehouse, history, monkeypatch, ids, last
):
    loading.adopt(warehouse, WEATHER_HOURLY, history.withColumn("id", expr(ids)))
    monkeypatch.setattr(warehouse, "read", lambda name: pytest.fail(f"{name} was read"))
    assert warehouse.reserve_ids(WEATHER_HOURLY.stored, 1) == last


def test_hex_keys_compress_to_about_half_their_length(spark, warehouse):
    warehouse.replace(
        "marts.keys", spark.range(CITIES).selectExpr("md5(string(id)) AS key")
    )
    assert (
        sum(path.stat().st_size for path in list_data_files(warehouse.root))
        < 20 * CITIES
    )


def test_reconciliation_joins_only_candidate_stored_rows(spark, history, rows_given_to):
    join_input_counts = rows_given_to(reconciliation, "lookup_join")
    responses_df = make_responses(
        spark,
        weather_body(["2024-03-09T00:00", "2024-03-09T01:00"], [7, 8]),
        city="CITY 5",
    )
    outcomes_df = reconciliation.reconcile_load(
        responses_df, make_responses(spark), history, make_df(spark, "air_quality")
    )
    assert collect_rows(outcomes_df, "outcome", "items") == [
        ("inserted", 1),
        ("revised", 1),
    ]
    assert sorted(join_input_counts) == [0, 1]
