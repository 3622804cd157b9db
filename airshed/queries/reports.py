"""Warehouse-level data quality reports: check suites, the row-count gate and row counts per relation."""

from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from airshed import quality
from airshed.models import marts
from airshed.models.raw import AIR_QUALITY, RAW_TABLES, WEATHER_HOURLY
from airshed.models.staging import STAGING_MODELS
from airshed.plans import layers
from airshed.plans.audit import (
    DECLARED_REPORT,
    QUALITY_REPORT,
    audit,
    run_declared_audit,
)
from airshed.quality import Check, above, volumes
from airshed.queries import checks
from airshed.queries.common import (
    CHECK_TIME,
    aqi_days,
    create_linked_warehouse,
    weather_days,
)
from airshed.queries.models import MODELS_SQL
from airshed.queries.sql_fragments import POLLUTANT_LIST
from airshed.runtime import run_concurrently
from airshed.scratch import Workspace
from airshed.sources.tables import read_table
from airshed.sources.warehouse import Warehouse

_WITH_MODELS = "WITH " + ", ".join(
    f"{name} AS ({model})" for name, model in MODELS_SQL.items()
)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, run the 22 standard data quality checks, and return the result of each."""
    warehouse = Warehouse.scratch(spark)
    models = {
        model.relation: model.apply(read_table(spark, data_dir, model.source.name))
        for model in STAGING_MODELS
    }
    with Workspace(spark) as workspace:
        tasks = (
            partial(workspace.keep, build_daily(spark, data_dir))
            for build_daily in (weather_days, aqi_days)
        )
        weather_df, aqi_df = run_concurrently(spark, *tasks)
        models |= dict(
            zip(
                marts.MARTS,
                (weather_df, aqi_df, marts.combined_daily(weather_df, aqi_df)),
            )
        )
        audit(warehouse, read=lambda name: models[name])
    return warehouse.read(QUALITY_REPORT).drop("status", "error")


QUALITY_REPORT_SQL = f"""
{_WITH_MODELS},
counted(relation, column_name, check_name, failures) AS (
    SELECT 'stg_weather', unnest(['measured_at', 'city_name', 'temperature_celsius', 'humidity_pct']), 'not_null',
           count(*) - unnest([count(measured_at), count(city_name), count(temperature_celsius),
                              count(humidity_pct)])
    FROM stg_weather
    UNION ALL
    SELECT 'stg_air_quality', unnest(['measured_at', 'city_name', 'pollutant_type', 'measurement_value']),
           'not_null', count(*) - unnest([count(measured_at), count(city_name), count(pollutant_type),
                                          count(measurement_value)])
    FROM stg_air_quality
    UNION ALL
    SELECT 'mart_daily_weather', unnest(['date', 'city_name', 'avg_temperature', 'avg_humidity']), 'not_null',
           count(*) - unnest([count(date), count(city_name), count(avg_temperature), count(avg_humidity)])
    FROM mart_daily_weather
    UNION ALL
    SELECT 'mart_daily_aqi', unnest(['date', 'pollutant_type', 'avg_value']), 'not_null',
           count(*) - unnest([count(date), count(pollutant_type), count(avg_value)])
    FROM mart_daily_aqi
    UNION ALL
    SELECT 'mart_combined_daily', unnest(['date', 'city_name']), 'not_null',
           count(*) - unnest([count(date), count(city_name)])
    FROM mart_combined_daily
    UNION ALL
    SELECT 'stg_air_quality', 'pollutant_type', 'accepted_values', count(DISTINCT pollutant_type)
    FROM stg_air_quality WHERE pollutant_type NOT IN {POLLUTANT_LIST}
    UNION ALL
    SELECT 'mart_daily_aqi', 'pollutant_type', 'accepted_values', count(DISTINCT pollutant_type)
    FROM mart_daily_aqi WHERE pollutant_type NOT IN {POLLUTANT_LIST}
    UNION ALL
    SELECT 'mart_daily_weather', 'avg_humidity', 'accepted_range', count(*)
    FROM mart_daily_weather WHERE avg_humidity NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT 'mart_daily_aqi', 'avg_value', 'accepted_range', count(*) FROM mart_daily_aqi WHERE avg_value < 0
    UNION ALL
    SELECT 'mart_daily_weather', 'date', 'unique', count(*)
    FROM (SELECT 1 FROM mart_daily_weather GROUP BY date, city_name HAVING count(*) > 1))
SELECT *, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM counted
"""


def custom_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a check suite with row filters and custom thresholds on the raw tables, storing the failing rows."""
    warehouse = create_linked_warehouse(
        spark, data_dir, "air_quality", "weather_hourly", "cities"
    )
    aqi_table = AIR_QUALITY.relation
    weather_table = WEATHER_HOURLY.relation
    error_threshold = above(1_000)
    known_city = quality.Relationship("city", warehouse.read("raw.cities"), "city")
    humidity_range = quality.AcceptedRange("humidity", 0, 100)
    suite = [
        Check(
            "pm25_filled",
            aqi_table,
            quality.NotNull("value"),
            where="parameter = 'PM25'",
            error_if=error_threshold,
        ),
        Check(
            "known_pollutant",
            aqi_table,
            quality.AcceptedValues("parameter", marts.POLLUTANTS),
        ),
        Check(
            "reading_key",
            aqi_table,
            quality.UniqueCombination(AIR_QUALITY.key),
            error_if=error_threshold,
        ),
        Check("known_city", aqi_table, known_city, error_if=error_threshold),
        Check(
            "humidity_range",
            weather_table,
            humidity_range,
            where="temperature IS NOT NULL",
            error_if=error_threshold,
        ),
        Check(
            "weather_fresh",
            weather_table,
            quality.Recency("timestamp", "day", 1, as_of=CHECK_TIME),
        ),
    ]
    audit(warehouse, suite, store_failures=True)
    return warehouse.read(QUALITY_REPORT).select(
        "check_name", "failures", "should_warn", "should_error"
    )


CUSTOM_QUALITY_SUITE_SQL = f"""
WITH counted(check_name, tolerated, failures) AS (
    SELECT 'pm25_filled', 1000, count(*) FROM air_quality WHERE parameter = 'PM25' AND value IS NULL
    UNION ALL
    SELECT 'known_pollutant', 0, count(DISTINCT parameter) FROM air_quality WHERE parameter NOT IN {POLLUTANT_LIST}
    UNION ALL
    SELECT 'reading_key', 1000, count(*)
    FROM (SELECT 1 FROM air_quality GROUP BY timestamp, city, parameter, location HAVING count(*) > 1)
    UNION ALL
    SELECT 'known_city', 1000, count(*) FROM air_quality ANTI JOIN cities USING (city)
    UNION ALL
    SELECT 'humidity_range', 1000, count(*) FROM weather_hourly
    WHERE temperature IS NOT NULL AND (humidity < 0 OR humidity > 100 OR isnan(humidity))
    UNION ALL
    SELECT 'weather_fresh', 0, if(max(timestamp) < TIMESTAMP '2024-03-14 08:00', 1, 0) FROM weather_hourly)
SELECT check_name, failures, failures > 0 AS should_warn, failures > tolerated AS should_error FROM counted
"""


def declared_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a TOML-defined suite of every check type, reporting execution errors without aborting."""
    tables = (
        "air_quality",
        "weather_hourly",
        "weather_archive",
        "aqi_records",
        "cities",
        "sensor_periods",
    )
    warehouse = create_linked_warehouse(spark, data_dir, *tables)
    run_declared_audit(
        warehouse,
        resources.files(__package__).joinpath("raw_checks.toml").read_text("utf-8"),
    )
    return warehouse.read(DECLARED_REPORT).select("check_name", "failures", "status")


_FAILURE_COUNTS = {
    "check_equal_rowcount": "sum(diff_count)",
    "check_fewer_rows_than": "sum(row_count_delta)",
    "check_equality": "count(*) + abs(sum(if(which_diff = 'a_minus_b', 1, -1)))",
}
_COUNTED_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, coalesce({_FAILURE_COUNTS.get(name, 'count(*)')}, 0)::BIGINT AS failures "
    f"FROM ({getattr(checks, f'{name.upper()}_SQL')})"
    for name in vars(checks)
    if name.startswith("check_")
)
DECLARED_SUITE_RUN_SQL = f"""
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN check_name = 'check_sequential_ids' THEN 'warn'
               ELSE 'fail' END AS status
FROM ({_COUNTED_VIOLATIONS})
UNION ALL SELECT unnest(['missing_table', 'missing_column']), NULL, 'error'
"""


def row_count_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both raw tables are non-empty."""
    return volumes.row_count_gate(
        {table.name: read_table(spark, data_dir, table.name) for table in RAW_TABLES}
    )


ROW_COUNT_GATE_SQL = """
SELECT *, 1::BIGINT AS min_rows, row_count >= 1 AS passed FROM (
    SELECT 'weather_hourly' AS table_name, count(*) AS row_count FROM weather_hourly
    UNION ALL SELECT 'air_quality', count(*) FROM air_quality)
"""


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and count rows per relation, reporting a missing relation without aborting."""
    warehouse = create_linked_warehouse(
        spark, data_dir, "weather_hourly", "air_quality"
    )
    layers.publish_staging(warehouse)
    layers.build_marts(warehouse)
    return volumes.report_row_counts(
        spark, warehouse.read, [*layers.ALL_RELATIONS, "marts.mart_missing"]
    )


ROW_COUNTS_SQL = f"{_WITH_MODELS} " + " UNION ALL ".join(
    f"SELECT '{name}' AS relation, count(*) AS row_count FROM {name}"
    for name in ("weather_hourly", "air_quality", *MODELS_SQL)
)
TABLE_CENSUS_SQL = f"""
SELECT *, if(row_count > 0, 'populated', 'empty') AS status FROM ({ROW_COUNTS_SQL})
UNION ALL SELECT 'mart_missing', NULL, 'error'
"""
