"""Tests for tables in file-backed and database-backed warehouses."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from airshed.scratch import unique_name
from airshed.sources import discovery, parquet
from airshed.sources.parquet import ByDay, ParquetTable
from airshed.sources.settings import WarehouseSettings
from airshed.sources.warehouse import UnknownRelation, Warehouse
from tests.support import (
    at,
    list_data_files,
    make_df,
    reopen_warehouse,
    collect_rows,
    collect_values,
)

TABLE = "marts.figures"
BY_DAY = ByDay("time")


def make_figures_df(spark, *days_and_ids):
    return make_df(
        spark,
        "time timestamp_ntz, id bigint",
        *((day and at(day), row_id) for day, row_id in days_and_ids),
    )


def with_task_failure(df):
    """Rows whose computation fails in a task, after the write has begun."""
    return df.repartition(2).withColumn(
        "id", when(col("id") < 0, col("id")).otherwise(raise_error("stop"))
    )


@pytest.fixture(params=["folder", "database"])
def store(request, spark, tmp_path):
    """Return a file-backed or database-backed warehouse. The database is embedded in the test process."""
    name = unique_name("store")
    location = (
        str(tmp_path)
        if request.param == "folder"
        else f"jdbc:derby:memory:{name};create=true"
    )
    return WarehouseSettings(location, schema_prefix=f"{name}_").open(spark)


def test_round_trip_preserves_values_and_types(spark, store):
    rows = [
        (1, at("03-10 02:00"), " Åby\t", 0.1 + 0.2),
        (900, at("02-29 23:59:59.999999"), "", -1e-300),
        (None, None, None, None),
    ]
    df = make_df(
        spark, "id bigint, timestamp timestamp_ntz, city string, value double", *rows
    )
    store.replace("raw.readings", df.limit(1))
    store.replace("raw.readings", df)
    assert store.read("raw.readings").dtypes == df.dtypes
    assert collect_rows(store.read("raw.readings")) == collect_rows(df)


def test_reading_unknown_relation_raises(spark, store):
    store.replace(TABLE, make_figures_df(spark))
    assert store.read(TABLE).isEmpty()
    for name in ("marts.other", "other.figures"):
        with pytest.raises(UnknownRelation, match=name):
            store.read(name)


def test_failed_replace_preserves_existing_table(spark, store):
    store.replace(TABLE, make_figures_df(spark, ("03-01", 1)))
    with pytest.raises(Exception, match="stop"):
        store.replace(TABLE, with_task_failure(make_figures_df(spark, ("03-01", 2))))
    assert collect_values(store.read(TABLE), "id") == [1]


@pytest.mark.parametrize("store", ["database"], indirect=True)
def test_jdbc_read_is_partitioned_across_connections(spark, store):
    store.replace(TABLE, spark.range(100))
    assert store.read(TABLE).rdd.getNumPartitions() == store.connections
    assert collect_values(store.read(TABLE), "id") == list(range(100))


def test_credentials_load_from_environment_and_repr_hides_password(monkeypatch):
    # These are dummy credentials for the test.
    monkeypatch.setenv("AIRSHED_DB_USER", "reader")
    monkeypatch.setenv("AIRSHED_DB_PASSWORD", "not-a-real-password")
    settings = WarehouseSettings.from_environment("jdbc:postgresql://db.example/air")
    assert (settings.is_database, settings.user, settings.password) == (
        True,
        "reader",
        "not-a-real-password",
    )
    assert settings.password not in repr(settings)


@pytest.mark.parametrize(
    "name", ["figures", "a.b.c", "raw./etc", "raw.", "raw._pending", "raw.a b"]
)
def test_invalid_relation_name_is_rejected(spark, warehouse, name):
    with pytest.raises(ValueError, match="layer.name"):
        warehouse.replace(name, make_figures_df(spark))


def test_replace_overwrites_all_partitions_and_schema(spark, warehouse):
    warehouse.replace(
        TABLE, make_figures_df(spark, ("03-01", 1), ("03-02", 2), (None, 3)), BY_DAY
    )
    assert collect_values(warehouse.read(TABLE), "id") == [1, 2, 3]
    extra_column_df = make_figures_df(spark, ("03-02", 4), ("03-03", 5)).withColumn(
        "note", lit("new")
    )
    warehouse.replace(TABLE, extra_column_df, BY_DAY)
    assert (
        collect_rows(warehouse.read(TABLE))
        == collect_rows(reopen_warehouse(warehouse).read(TABLE))
        == collect_rows(extra_column_df)
    )


def test_failed_replace_leaves_partitioned_table_readable(spark, warehouse):
    warehouse.replace(TABLE, make_figures_df(spark, ("03-01", 1), ("03-02", 2)), BY_DAY)
    with pytest.raises(Exception, match="stop"):
        warehouse.replace(
            TABLE,
            with_task_failure(make_figures_df(spark, ("03-01", -1), ("03-02", 3))),
            BY_DAY,
        )
    assert warehouse.resume(TABLE)
    assert collect_values(warehouse.read(TABLE), "id") == [1, 2]


@pytest.mark.parametrize("layout", [BY_DAY, None], ids=["dated", "whole"])
def test_replace_is_atomic_at_every_failure_point(
    spark, warehouse, monkeypatch, layout
):
    def fail(*_):
        raise SystemError("stop")

    def write_then_fail(*args):
        fail(original_write(*args))

    original_write = parquet._write
    new_df = make_figures_df(spark, ("03-09", 20))
    warehouse.replace(TABLE, make_figures_df(spark, ("03-07", 0)), layout)
    warehouse.replace(TABLE, make_figures_df(spark, ("03-08", 1), ("03-09", 2)), layout)
    failure_cases = {
        "before the write": (new_df, (parquet, "_write", fail), [1, 2]),
        "during the write": (
            with_task_failure(new_df),
            (parquet, "_write", original_write),
            [1, 2],
        ),
        "after the write": (new_df, (parquet, "_write", write_then_fail), [1, 2]),
        "before the catalog is told": (
            new_df,
            (Warehouse, "_register_files", fail),
            [20],
        ),
    }
    for failure_point, (df, patch_args, expected) in failure_cases.items():
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stop"):
            patch.setattr(*patch_args)
            warehouse.replace(TABLE, df, layout)
        same_catalog_warehouse = Warehouse(
            spark, str(warehouse.root), warehouse.schema_prefix
        )
        for reader in (reopen_warehouse(warehouse), same_catalog_warehouse):
            assert collect_values(reader.read(TABLE), "id") == expected, failure_point
        assert (
            collect_values(spark.read.parquet(warehouse.folder(TABLE)), "id")
            == expected
        ), failure_point


def test_view_persists_across_catalogs_and_is_read_only(spark, warehouse):
    warehouse.replace(TABLE, make_figures_df(spark, ("03-01", 1), ("03-02", 2)))
    warehouse.publish_view(
        "staging.large", "SELECT id FROM {marts.figures} WHERE id > 1"
    )
    reopened = reopen_warehouse(warehouse)
    assert (
        reopened.kind("staging.large"),
        collect_values(reopened.read("staging.large"), "id"),
    ) == ("view", [2])
    with pytest.raises(ValueError, match="is a view"):
        reopened.replace("staging.large", make_figures_df(spark))


def test_replace_days_does_not_rewrite_other_partitions(spark, warehouse):
    warehouse.replace(
        TABLE, make_figures_df(spark, ("03-01", 1), ("03-02", 2), ("03-03", 3)), BY_DAY
    )
    files_before = list_data_files(warehouse.root)
    days = [date(2024, 3, 2), date(2024, 3, 3)]
    revised_df = (
        warehouse.read(TABLE, days).filter("id = 2").withColumn("id", col("id") * 10)
    )
    warehouse.replace_days(TABLE, revised_df, BY_DAY, days)
    assert collect_values(warehouse.read(TABLE), "id") == [1, 20]
    assert [
        path.parent.name for path in files_before & list_data_files(warehouse.root)
    ] == ["partition_day=2024-03-01"]
    assert not list_data_files(warehouse.root / "_pending")


def test_resume_completes_interrupted_write(spark, warehouse, monkeypatch):
    warehouse.replace(TABLE, make_figures_df(spark, ("03-01", 1), ("03-02", 9)), BY_DAY)

    def delete_files_then_fail(*_):
        for path in list_data_files(warehouse.root / "marts"):
            path.unlink()
        raise SystemError("killed")

    with monkeypatch.context() as patch, pytest.raises(SystemError):
        patch.setattr(ParquetTable, "_write_back", delete_files_then_fail)
        df = (
            warehouse.read(TABLE)
            .filter("id = 1")
            .union(make_figures_df(spark, ("03-01", 2)))
        )
        warehouse.replace_days(TABLE, df, BY_DAY, [date(2024, 3, 1), date(2024, 3, 2)])

    restarted = reopen_warehouse(warehouse)
    assert (
        collect_values(warehouse.read(TABLE), "id")
        == collect_values(restarted.read(TABLE), "id")
        == [1, 2]
    )
    assert restarted.resume(TABLE)
    assert collect_values(restarted.read(TABLE), "id") == [1, 2]
    restarted.replace(TABLE, make_figures_df(spark, ("03-01", 3)), BY_DAY)
    restarted.resume(TABLE)
    assert collect_values(restarted.read(TABLE), "id") == [3]


def test_uncommitted_files_from_interrupted_append_are_not_published(spark, warehouse):
    warehouse.append(TABLE, make_figures_df(spark, ("03-01", 1)), BY_DAY)
    # Hadoop's output committer stages a completed task's files here until the job commits.
    task_output_path = "marts/figures/_temporary/0/task_20240301_0001_m_000000/partition_day=2024-03-01"
    make_figures_df(spark, ("03-01", 2)).write.parquet(
        str(warehouse.root / task_output_path)
    )
    warehouse.append(TABLE, make_figures_df(spark, ("03-01", 2)), BY_DAY)
    assert collect_values(warehouse.read(TABLE), "id") == [1, 2]


def test_empty_partitioned_table_preserves_schema_across_sessions(spark, warehouse):
    warehouse.replace(TABLE, make_figures_df(spark), BY_DAY)
    reopened = reopen_warehouse(warehouse)
    assert reopened.names() == [TABLE]
    assert reopened.read(TABLE).dtypes == make_figures_df(spark).dtypes
    reopened.append(TABLE, make_figures_df(spark, ("03-01", 1)), BY_DAY)
    assert collect_values(reopened.read(TABLE, [date(2024, 3, 1)]), "id") == [1]


def test_writes_reject_mismatched_schema_or_partitioning(spark, warehouse):
    df = make_figures_df(spark, ("03-01", 1))
    warehouse.replace(TABLE, df, BY_DAY)
    with pytest.raises(ValueError, match="columns"):
        warehouse.append(TABLE, df.withColumn("id", lit("one")), BY_DAY)
    with pytest.raises(ValueError, match="columns"):
        warehouse.append(TABLE, df)
    with pytest.raises(ValueError, match="stored by day"):
        warehouse.replace(TABLE, df)
    assert collect_rows(warehouse.read(TABLE)) == collect_rows(df)


def test_external_table_files_are_never_modified(spark, warehouse, tmp_path):
    make_figures_df(spark, ("03-01", 1)).write.parquet(str(tmp_path / "source"))
    files_before = list_data_files(tmp_path / "source")
    warehouse.link(TABLE, str(tmp_path / "source"), "time timestamp_ntz, id bigint")
    with pytest.raises(ValueError, match="not stored in the warehouse"):
        warehouse.append(TABLE, make_figures_df(spark, ("03-01", 2)))
    warehouse.replace(
        TABLE, warehouse.read(TABLE).union(make_figures_df(spark, ("03-01", 2)))
    )
    assert collect_values(warehouse.read(TABLE), "id") == [1, 2]
    assert list_data_files(tmp_path / "source") == files_before


def test_reserved_ids_are_not_reused(spark, warehouse):
    warehouse.replace(TABLE, make_figures_df(spark, ("03-01", 7)))
    assert [warehouse.reserve_ids(TABLE, 3), warehouse.reserve_ids(TABLE, 1)] == [7, 10]
    warehouse.replace(TABLE, make_figures_df(spark, ("03-01", 70)))
    assert warehouse.reserve_ids(TABLE, 1) == 70


def test_two_warehouses_cannot_share_a_schema(spark, warehouse, tmp_path):
    warehouse.replace(TABLE, make_figures_df(spark))
    other_warehouse = Warehouse(
        spark, str(Path(tmp_path, "other")), warehouse.schema_prefix
    )
    with pytest.raises(ValueError, match="another schema prefix"):
        other_warehouse.replace(TABLE, make_figures_df(spark))


def test_tables_are_found_by_pattern(spark, warehouse):
    for row_id, name in enumerate(
        ["east.shard_1", "east.shard_2", "east.shard_old", "west.shard_1", "west.other"]
    ):
        warehouse.replace(name, make_figures_df(spark, ("03-01", row_id)))
    assert discovery.find_relations(warehouse, "SHARD__", "e%") == [
        "east.shard_1",
        "east.shard_2",
    ]
    union_df = discovery.read_matching(
        warehouse, "shard%", exclude="%old", columns=["id"]
    )
    assert collect_rows(union_df) == [
        ("east.shard_1", 0),
        ("east.shard_2", 1),
        ("west.shard_1", 3),
    ]
    with pytest.raises(UnknownRelation):
        discovery.read_matching(warehouse, "shard")


def test_get_column_values_falls_back_to_default(spark, warehouse):
    assert collect_rows(
        discovery.column_values(warehouse, TABLE, "id", default=[8, 9])
    ) == [(8, 0), (9, 0)]
    assert discovery.column_values(warehouse, TABLE, "id", default=[]).isEmpty()
    with pytest.raises(UnknownRelation):
        discovery.column_values(warehouse, TABLE, "id")
    warehouse.replace(TABLE, make_figures_df(spark, ("03-01", 1)))
    assert collect_values(
        discovery.column_values(warehouse, TABLE, "id", default=[8]), "value"
    ) == [1]
    assert collect_values(
        discovery.column_values(warehouse, TABLE, "id", "id > 1", default=[8]), "value"
    ) == [8]
