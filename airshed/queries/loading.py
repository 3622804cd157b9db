"""Queries that load landed data into copies of the stored tables."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airshed.functions.columns import as_literal
from airshed.models.raw import AIR_QUALITY, RAW_TABLES, WEATHER_HOURLY
from airshed.models.staging import STG_AIR_QUALITY, STG_WEATHER, StagingModel
from airshed.plans import ingest
from airshed.plans.folder_ingest import ingest_folder
from airshed.plans.loading import LoadResult, compact, describe_quarantine
from airshed.plans.reconciliation import compute_control_totals, reconcile_load
from airshed.queries.common import (
    RUN_TIME,
    create_writable_warehouse,
    run_job_on_table_copy,
)
from airshed.queries.payloads import (
    CLEAN_RECORDS_SQL,
    FETCHED_RECORDS_SQL,
    WEATHER_CLEAN_SQL,
    WEATHER_UNNEST_SQL,
)
from airshed.queries.sql_fragments import (
    RUN_TIME_SQL,
    parse_finite_number,
    with_initial_load,
    over,
    round_two_decimals,
)
from airshed.runtime import run_concurrently
from airshed.scratch import Workspace, get_scratch_folder, unique_name
from airshed.sources.response_files import save_responses
from airshed.sources.settings import WarehouseSettings
from airshed.sources.tables import read_table
from airshed.sources.warehouse import Warehouse

SECOND_LOAD_FROM = datetime(2024, 3, 18)


def raw_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a weather batch into accepted and quarantine tables, and return their union."""
    warehouse = Warehouse.scratch(spark)
    validated_df = WEATHER_HOURLY.judge(read_table(spark, data_dir, "weather_batches"))
    is_accepted = col("reject_reason").isNull()
    accepted_table = "raw.weather_batches"
    quarantine_table = "quarantine.weather_batches"
    run_concurrently(
        spark,
        lambda: warehouse.replace(
            accepted_table, validated_df.filter(is_accepted).drop("reject_reason")
        ),
        lambda: warehouse.replace(quarantine_table, validated_df.filter(~is_accepted)),
    )
    return warehouse.read(accepted_table).unionByName(
        warehouse.read(quarantine_table), allowMissingColumns=True
    )


RAW_CONSTRAINTS_SQL = """
SELECT *, CASE WHEN timestamp IS NULL THEN 'null_timestamp' WHEN city IS NULL THEN 'null_city'
               WHEN length(city) > 100 THEN 'city_too_long' END AS reject_reason
FROM weather_batches
"""


def weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert flat weather rows into the hourly table, keeping the latest revision per city and hour."""
    batch_df = read_table(spark, data_dir, "weather_batches")
    return run_job_on_table_copy(
        spark,
        data_dir,
        WEATHER_HOURLY,
        lambda w: ingest.ingest_weather_rows(w, batch_df, RUN_TIME),
    )


WEATHER_UPSERT_SQL = f"""
WITH winners AS (
    SELECT * FROM weather_batches WHERE timestamp IS NOT NULL AND length(city) <= 100
    QUALIFY row_number() OVER (PARTITION BY timestamp, city ORDER BY fetched_at DESC, row_id DESC) = 1)
SELECT timestamp, city,
       if(w.fetched_at IS NULL, s.temperature, w.temperature) AS temperature,
       if(w.fetched_at IS NULL, s.humidity, w.humidity) AS humidity,
       if(w.fetched_at IS NULL, s.windspeed, w.windspeed) AS windspeed,
       if(w.fetched_at IS NULL, s.precipitation, w.precipitation) AS precipitation,
       s.id AS stored_id, if(s.id IS NULL, {RUN_TIME_SQL}, s.created_at) AS created_at
FROM weather_hourly s FULL JOIN winners w USING (timestamp, city)
"""


def aqi_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and upsert flat air-quality records, keeping the latest revision per key."""
    records_df = read_table(spark, data_dir, "aqi_records")
    return run_job_on_table_copy(
        spark,
        data_dir,
        AIR_QUALITY,
        lambda w: ingest.ingest_aqi_records(w, records_df, RUN_TIME),
    )


AQI_UPSERT_SQL = f"""
WITH winners AS (
    SELECT * FROM ({CLEAN_RECORDS_SQL})
    WHERE length(city) <= 100 AND length(location) <= 200 AND length(parameter) <= 50 AND length(unit) <= 20
    QUALIFY row_number() OVER (
        PARTITION BY timestamp, city, parameter, location ORDER BY fetched_at DESC, record_id DESC) = 1)
SELECT timestamp, city, location, parameter, coalesce(w.value, s.value) AS value,
       coalesce(w.unit, s.unit) AS unit, s.id AS stored_id,
       if(s.id IS NULL, {RUN_TIME_SQL}, s.created_at) AS created_at
FROM air_quality s FULL JOIN winners w USING (timestamp, city, location, parameter)
"""


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed weather responses into the hourly table: parse, clean, validate and upsert."""
    payloads_df = read_table(spark, data_dir, "weather_payloads")
    return run_job_on_table_copy(
        spark,
        data_dir,
        WEATHER_HOURLY,
        lambda w: ingest.ingest_weather(w, payloads_df, RUN_TIME),
    )


WEATHER_INGEST_SQL = over(
    WEATHER_UPSERT_SQL,
    weather_batches=f"SELECT *, [payload_id, position] AS row_id FROM ({WEATHER_CLEAN_SQL})",
)


def aqi_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed air-quality snapshots into the raw table: parse, flatten, clean, validate and upsert."""
    payloads_df = read_table(spark, data_dir, "aqi_payloads")
    return run_job_on_table_copy(
        spark,
        data_dir,
        AIR_QUALITY,
        lambda w: ingest.ingest_aqi(w, payloads_df, RUN_TIME),
    )


_SNAPSHOT_RECORDS = f"SELECT *, payload_id AS record_id FROM ({FETCHED_RECORDS_SQL})"
AQI_INGEST_SQL = over(AQI_UPSERT_SQL, aqi_records=_SNAPSHOT_RECORDS)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds and count quarantined rows by table, fetch date and reject reason."""
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: ingest.ingest_weather(
            warehouse, read_table(spark, data_dir, "weather_payloads"), RUN_TIME
        ),
        lambda: ingest.ingest_aqi(
            warehouse, read_table(spark, data_dir, "aqi_payloads"), RUN_TIME
        ),
    )
    return describe_quarantine(warehouse)


INGEST_QUARANTINE_SQL = f"""
SELECT table_name, fetched_at::DATE AS fetch_date, reject_reason, count(*) AS rejected_rows FROM (
    SELECT 'weather_hourly' AS table_name, fetched_at, reject_reason
    FROM ({over(RAW_CONSTRAINTS_SQL, weather_batches=WEATHER_CLEAN_SQL)})
    UNION ALL
    SELECT 'air_quality', fetched_at,
           CASE WHEN length(city) > 100 THEN 'city_too_long' WHEN length(location) > 200 THEN 'location_too_long' END
    FROM ({over(CLEAN_RECORDS_SQL, aqi_records=_SNAPSHOT_RECORDS)}))
WHERE reject_reason IS NOT NULL GROUP BY ALL
"""


def response_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds' response bodies to files, ingest them into empty raw tables, and union the tables."""
    warehouse = Warehouse.scratch(spark)
    with Workspace(spark) as workspace:
        folder = workspace.new_folder()
        payloads_by_feed = {
            feed: read_table(spark, data_dir, f"{feed}_payloads")
            for feed in ("weather", "aqi")
        }
        run_concurrently(
            spark,
            *(
                partial(save_responses, df, folder, feed)
                for feed, df in payloads_by_feed.items()
            ),
        )
        ingest_folder(warehouse, folder, RUN_TIME)
    weather_df, aqi_df = (
        warehouse.read(table.relation).select(
            lit(table.name).alias("table_name"), *table.key, *table.values
        )
        for table in RAW_TABLES
    )
    return aqi_df.unionByName(weather_df, allowMissingColumns=True)


_BOTH_TABLES = """
SELECT 'air_quality' AS table_name, timestamp, city, location, parameter, value, unit FROM air_quality
UNION ALL BY NAME
SELECT 'weather_hourly' AS table_name, timestamp, city, temperature, humidity, windspeed, precipitation
FROM weather_hourly
"""
RESPONSE_FOLDER_INGEST_SQL = with_initial_load(
    _BOTH_TABLES, weather_hourly=WEATHER_INGEST_SQL, air_quality=AQI_INGEST_SQL
)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and count incoming records by table, fetch date and outcome."""
    tables = ("weather_payloads", "aqi_payloads", "weather_hourly", "air_quality")
    return reconcile_load(*(read_table(spark, data_dir, table) for table in tables))


LOAD_RECONCILIATION_SQL = f"""
WITH hours AS (
    SELECT u.fetched_at, c.* EXCLUDE (fetched_at), c.timestamp IS NULL OR length(c.city) > 100 AS rejected,
           row_number() OVER (PARTITION BY c.timestamp, c.city
                              ORDER BY u.fetched_at DESC, u.payload_id DESC, u.position DESC) AS rank
    FROM ({WEATHER_UNNEST_SQL}) u
    LEFT JOIN ({WEATHER_CLEAN_SQL}) c ON c.payload_id = u.payload_id AND c.position = u.position),
readings AS (
    SELECT u.fetched_at, c.* EXCLUDE (fetched_at), length(c.city) > 100 OR length(c.location) > 200 AS rejected,
           row_number() OVER (PARTITION BY c.timestamp, c.city, c.location, c.parameter
                              ORDER BY u.fetched_at DESC, u.payload_id DESC) AS rank
    FROM ({FETCHED_RECORDS_SQL}) u
    LEFT JOIN ({over(CLEAN_RECORDS_SQL, aqi_records=_SNAPSHOT_RECORDS)}) c
           ON c.record_id = u.payload_id AND c.parameter = u.pollutant_type),
items AS (
    SELECT 'weather_hourly' AS table_name, fetched_at, temperature IS NULL AS dropped, rejected, rank,
           (SELECT bool_and([s.temperature, s.humidity, s.windspeed, s.precipitation]
                            IS NOT DISTINCT FROM [h.temperature, h.humidity, h.windspeed, h.precipitation])
            FROM weather_hourly s WHERE s.timestamp = h.timestamp AND s.city = h.city) AS same
    FROM hours h
    UNION ALL
    SELECT 'air_quality', fetched_at, value IS NULL, rejected, rank,
           (SELECT bool_and(s.value IS NOT DISTINCT FROM r.value AND s.unit IS NOT DISTINCT FROM r.unit)
            FROM air_quality s
            WHERE s.timestamp = r.timestamp AND s.city = r.city AND s.location = r.location
              AND s.parameter = r.parameter)
    FROM readings r)
SELECT table_name, fetched_at::DATE AS fetch_date,
       CASE WHEN dropped THEN 'dropped' WHEN rejected THEN 'rejected' WHEN rank > 1 THEN 'superseded'
            WHEN same IS NULL THEN 'inserted' WHEN same THEN 'unchanged' ELSE 'revised' END AS outcome,
       count(*) AS items
FROM items GROUP BY ALL
"""


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both raw tables in two batches, compact them, replay the first batch, and return daily control totals."""
    warehouse = create_writable_warehouse(spark, data_dir, *RAW_TABLES)
    is_first_batch = col("fetched_at") < as_literal(SECOND_LOAD_FROM)

    def load_and_compute_totals(
        model: StagingModel, input_table: str, load: Callable[..., LoadResult]
    ) -> DataFrame:
        input_df = read_table(spark, data_dir, input_table)
        last_stored_id = warehouse.reserve_ids(model.source.stored, 0)
        load(warehouse, input_df.filter(is_first_batch), RUN_TIME)
        load(warehouse, input_df.filter(~is_first_batch), RUN_TIME)
        compact(warehouse, model.source)
        load(warehouse, input_df.filter(is_first_batch), RUN_TIME)
        return compute_control_totals(
            model, warehouse.read(model.source.relation), last_stored_id
        )

    weather_totals_df, aqi_totals_df = run_concurrently(
        spark,
        lambda: load_and_compute_totals(
            STG_WEATHER, "weather_batches", ingest.ingest_weather_rows
        ),
        lambda: load_and_compute_totals(
            STG_AIR_QUALITY, "aqi_records", ingest.ingest_aqi_records
        ),
    )
    return weather_totals_df.union(aqi_totals_df)


RAW_COMPACTION_SQL = f"""
SELECT table_name, timestamp::DATE AS date, count(*) AS row_count,
       count(*) FILTER (stored_id IS NULL) AS inserted_rows, sum(measure)::DECIMAL(28, 2) AS control_total
FROM (SELECT 'weather_hourly' AS table_name, timestamp, stored_id, {round_two_decimals("temperature")} AS measure
      FROM ({WEATHER_UPSERT_SQL})
      UNION ALL
      SELECT 'air_quality', timestamp, stored_id, if(value >= 0, {round_two_decimals("value")}, NULL) FROM ({AQI_UPSERT_SQL}))
GROUP BY ALL
"""


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing hourly weather from an archived export without overwriting existing rows."""
    archive_df = read_table(spark, data_dir, "weather_archive")
    backfilled_df = run_job_on_table_copy(
        spark,
        data_dir,
        WEATHER_HOURLY,
        lambda w: ingest.backfill_weather(w, archive_df, RUN_TIME),
    )
    return backfilled_df.drop("created_at")


ARCHIVE_BACKFILL_SQL = f"""
WITH observed AS (
    SELECT timestamp, upper(trim(city, ' ')) AS city, temperature, {parse_finite_number("humidity")} AS humidity,
           windspeed, exported_at
    FROM weather_archive WHERE timestamp IS NOT NULL AND isfinite(temperature) AND is_forecast IS NOT TRUE)
SELECT timestamp, city, temperature, humidity, windspeed, precipitation, id AS stored_id FROM weather_hourly
UNION ALL
SELECT timestamp, city, temperature, humidity, windspeed, NULL, NULL FROM observed o
WHERE length(city) <= 100 AND NOT EXISTS (
    SELECT 1 FROM weather_hourly s WHERE s.timestamp = o.timestamp AND upper(trim(s.city, ' ')) = o.city)
QUALIFY row_number() OVER (PARTITION BY timestamp, city ORDER BY exported_at DESC NULLS LAST,
                           temperature DESC, windspeed DESC NULLS LAST, humidity DESC NULLS LAST) = 1
"""


def warehouse_table_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the air-quality readings to a named table in the raw layer and read them back by name."""
    name = unique_name("warehouse")
    warehouse = WarehouseSettings(
        str(get_scratch_folder(spark) / name), schema_prefix=f"{name}_"
    ).open(spark)
    warehouse.replace(
        AIR_QUALITY.relation, read_table(spark, data_dir, AIR_QUALITY.name)
    )
    return warehouse.read(AIR_QUALITY.relation)


WAREHOUSE_TABLE_IO_SQL = "SELECT * FROM air_quality"
