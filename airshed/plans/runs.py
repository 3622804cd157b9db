"""Daily and bootstrap pipeline runs, from landed payloads to validated marts.

Every stage is idempotent, so an interrupted run can be restarted from the beginning. Data-quality
checks run last: a failed check affects the verdict but does not block publishing. The outcome of
each run is appended to the `RUN_LOG` table.
"""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from airshed.functions.times import utc_now
from airshed.models.raw import RAW_TABLES
from airshed.plans.audit import audit
from airshed.plans.ingest import ingest_aqi, ingest_weather
from airshed.plans.layers import ALL_RELATIONS, Days, build_marts, publish_staging
from airshed.plans.loading import LoadResult, prepare_raw_table
from airshed.quality.suite import Report
from airshed.quality.volumes import enforce_row_counts
from airshed.runtime import run_concurrently, create_small_df
from airshed.sources.warehouse import Warehouse, split_relation_name

logger = logging.getLogger(__name__)

RUN_LOG = "audit.run_log"
_RUN_LOG_SCHEMA = "job string, started_at timestamp_ntz, ended_at timestamp_ntz, verdict string, failed_stage string"


class StageFailed(RuntimeError):
    """Raised when a pipeline stage fails. `stage` holds its name, and the original exception is chained."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage {stage} failed: {cause}")
        self.stage = stage


@dataclass(frozen=True)
class RunResult:
    """The load results and data-quality report of a completed run."""

    weather: LoadResult
    aqi: LoadResult
    report: Report


def daily_run(
    warehouse: Warehouse,
    weather_payloads: DataFrame,
    aqi_payloads: DataFrame,
    run_time: datetime | None = None,
    *,
    min_rows: int = 1,
    incremental: bool = False,
) -> RunResult:
    """Ingest both feeds, enforce a minimum row count on both raw tables, then publish and check the models.

    `incremental` rebuilds the marts only for the days affected by these payloads. This assumes that the
    marts were already up to date and that an interrupted run is retried with the same payloads. The checks
    always cover all days.
    """

    def run_stages() -> RunResult:
        weather, aqi = run_concurrently(
            warehouse.spark,
            _track_stage("ingest_weather")(
                lambda: ingest_weather(warehouse, weather_payloads, run_time)
            ),
            _track_stage("ingest_aqi")(
                lambda: ingest_aqi(warehouse, aqi_payloads, run_time)
            ),
        )
        with _track_stage("row_count_gate"):
            # Revisions neither add nor remove rows, so counting the base tables is enough.
            enforce_row_counts(
                {table.name: warehouse.read(table.stored) for table in RAW_TABLES},
                min_rows,
            )
        days = {*weather.days, *aqi.days} if incremental else None
        return RunResult(weather, aqi, _publish_and_check(warehouse, run_time, days))

    return _run_with_logging(warehouse, "daily", run_stages)


def bootstrap_run(
    warehouse: Warehouse,
    weather_payloads: DataFrame,
    aqi_payloads: DataFrame,
    run_time: datetime | None = None,
) -> RunResult:
    """Set up a warehouse and run the initial load. Row counts are not enforced, so relations may be empty."""

    def run_stages() -> RunResult:
        with _track_stage("create_tables"):
            run_concurrently(
                warehouse.spark,
                *(partial(prepare_raw_table, warehouse, table) for table in RAW_TABLES),
            )
        with _track_stage("ingest_weather"):
            weather = ingest_weather(warehouse, weather_payloads, run_time)
        with _track_stage("ingest_aqi"):
            aqi = ingest_aqi(warehouse, aqi_payloads, run_time)
        return RunResult(
            weather, aqi, _publish_and_check(warehouse, run_time, days=None)
        )

    return _run_with_logging(warehouse, "bootstrap", run_stages)


def describe_run(warehouse: Warehouse, run: RunResult) -> DataFrame:
    """Return the published row count, check count and failed check count for each relation."""
    row_counts = run_concurrently(
        warehouse.spark, *(warehouse.read(name).count for name in ALL_RELATIONS)
    )
    rows = []
    for name, row_count in zip(ALL_RELATIONS, row_counts):
        failure_counts = [
            result.failures
            for result in run.report.results
            if result.check.relation == name
        ]
        rows.append(
            (
                split_relation_name(name)[1],
                row_count,
                len(failure_counts),
                sum(n != 0 for n in failure_counts),
            )
        )
    schema = "relation string, row_count bigint, checks bigint, failed_checks bigint"
    return create_small_df(warehouse.spark, rows, schema)


def _publish_and_check(
    warehouse: Warehouse, run_time: datetime | None, days: Days
) -> Report:
    with _track_stage("staging"):
        publish_staging(warehouse, loaded_at=run_time)
    with _track_stage("marts"):
        build_marts(warehouse, days)
    with _track_stage("checks"):
        return audit(warehouse)


@contextmanager
def _track_stage(name: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        raise StageFailed(name, error) from error
    logger.info("Stage %s took %.1f s", name, time.monotonic() - start_time)


def _run_with_logging(
    warehouse: Warehouse, job: str, run_stages: Callable[[], RunResult]
) -> RunResult:
    started_at = utc_now()

    def write_run_log(verdict: str | None, failed_stage: str | None) -> None:
        # This write may fail for the same reason as the run, and must not mask the original exception.
        try:
            entry = (job, started_at, utc_now(), verdict, failed_stage)
            warehouse.append(
                RUN_LOG, create_small_df(warehouse.spark, [entry], _RUN_LOG_SCHEMA)
            )
        except Exception:
            logger.exception("The %s run could not be added to %s", job, RUN_LOG)

    try:
        run = run_stages()
    except StageFailed as error:
        write_run_log(None, error.stage)
        raise
    write_run_log(run.report.verdict, None)
    return run
