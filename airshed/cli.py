"""Run the weather and air-quality warehouse jobs.

The exit status is 0 on success, 1 if a job failed, 2 for invalid arguments, and 3 if the job
finished and published its data but a quality check reached its error threshold.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airshed.models.marts import MARTS
from airshed.models.raw import RAW_TABLES
from airshed.plans import ingest, layers, runs
from airshed.plans.audit import audit, run_declared_audit
from airshed.plans.folder_ingest import UNREADABLE_BODIES, ingest_folder
from airshed.plans.loading import adopt, compact, describe_quarantine
from airshed.plans.reconciliation import reconcile_load
from airshed.quality.suite import Report
from airshed.quality.volumes import report_row_counts
from airshed.queries.catalog import QUERIES
from airshed.session import get_session
from airshed.sources.files import StoragePath
from airshed.sources.settings import WarehouseSettings
from airshed.sources.tables import read_files, stream_files
from airshed.sources.warehouse import Warehouse
from airshed.streaming.ingest import start_aqi_ingest, start_weather_ingest
from airshed.streaming.marts import start_combined_daily, start_daily_aqi
from airshed.streaming.monitoring import start_record_quality, start_station_outages

logger = logging.getLogger("airshed")

SUCCESS, JOB_FAILED, CHECKS_FAILED = 0, 1, 3

# Maps each job name to its function and the input table that defines the schema of its files.
_INGEST_JOBS = {
    "weather": (ingest.ingest_weather, "weather_payloads"),
    "aqi": (ingest.ingest_aqi, "aqi_payloads"),
    "weather-rows": (ingest.ingest_weather_rows, "weather_batches"),
    "aqi-records": (ingest.ingest_aqi_records, "aqi_records"),
}
_STREAMING_JOBS = {
    "weather": (start_weather_ingest, ["weather_payloads"]),
    "aqi": (start_aqi_ingest, ["aqi_payloads"]),
    "daily-aqi": (start_daily_aqi, ["air_quality"]),
    "combined-daily": (start_combined_daily, ["weather_batches", "aqi_records"]),
    "record-quality": (start_record_quality, ["aqi_records"]),
    "station-outages": (start_station_outages, ["air_quality"]),
}
_RAW_TABLES = {table.name: table for table in RAW_TABLES}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        print(
            "\n".join(f"{name:32} {query.summary}" for name, query in QUERIES.items())
        )
        return SUCCESS
    if args.command == "stream" and len(args.folders) != len(
        _STREAMING_JOBS[args.job][1]
    ):
        parser.error(
            f"{args.job} needs one folder for each of: {', '.join(_STREAMING_JOBS[args.job][1])}"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return args.run(get_session(), args) or SUCCESS
    except runs.StageFailed as error:
        logger.exception("The run stopped in stage %s", error.stage)
        return JOB_FAILED


def _bootstrap(spark: SparkSession, args: Namespace) -> int:
    """Create the raw tables, load both feeds, then build and check all models."""
    warehouse = _get_warehouse(spark, args)
    run = runs.bootstrap_run(warehouse, *_payloads(spark, args))
    runs.describe_run(warehouse, run).show(truncate=False)
    return _get_exit_code(spark, run.report)


def _daily(spark: SparkSession, args: Namespace) -> int:
    """Load both feeds, fail if a raw table has too few rows, then build and check all models."""
    options = {"min_rows": args.min_rows, "incremental": args.incremental}
    return _get_exit_code(
        spark,
        runs.daily_run(
            _get_warehouse(spark, args), *_payloads(spark, args), **options
        ).report,
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load one kind of landed data into its raw table."""
    job, table = _INGEST_JOBS[args.kind]
    job(_get_warehouse(spark, args), read_files(spark, args.path, table, args.format))


def _ingest_folder(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of saved response bodies, and show those that could not be read."""
    warehouse = _get_warehouse(spark, args)
    ingest_folder(warehouse, args.folder, city=args.city)
    warehouse.read(UNREADABLE_BODIES).show(truncate=False)


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Dry-run a load of both feeds and show the outcomes for the incoming records."""
    warehouse = _get_warehouse(spark, args)
    outcomes = reconcile_load(
        *_payloads(spark, args),
        *(warehouse.read(table.relation) for table in RAW_TABLES),
    )
    outcomes.orderBy(*outcomes.columns).show(outcomes.count(), truncate=False)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge a raw table's revisions into its base rows and compact small files. Query results are unchanged."""
    compact(_get_warehouse(spark, args), _RAW_TABLES[args.table])


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a raw table with existing readings imported from files or a database's raw schema."""
    table = _RAW_TABLES[args.table]
    source = WarehouseSettings.from_environment(args.source)
    if source.is_database:
        source_df = source.open(spark).read(table.relation)
    else:
        source_df = read_files(spark, args.source, table.name, args.format)
    adopt(_get_warehouse(spark, args), table, source_df)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing hourly weather from an export without overwriting existing rows."""
    archive = read_files(spark, args.path, "weather_archive", args.format)
    logger.info(
        "%d hours inserted",
        ingest.backfill_weather(_get_warehouse(spark, args), archive),
    )


def _build(spark: SparkSession, args: Namespace) -> None:
    """Publish the staging views and rebuild the marts."""
    warehouse = _get_warehouse(spark, args)
    if args.layer != "marts":
        layers.publish_staging(warehouse)
    if args.layer != "staging":
        layers.build_marts(warehouse, args.day)


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run the standard checks, or those defined in a file, on the published models and write the report."""
    warehouse = _get_warehouse(spark, args)
    if args.file is None:
        return _get_exit_code(
            spark, audit(warehouse, store_failures=args.store_failures)
        )
    if not (checks_file := StoragePath(spark, args.file)).exists():
        raise FileNotFoundError(args.file)
    return _get_exit_code(
        spark,
        run_declared_audit(
            warehouse, checks_file.read_text(), store_failures=args.store_failures
        ),
    )


def _census(spark: SparkSession, args: Namespace) -> None:
    """Show row counts for every relation and for quarantined records."""
    warehouse = _get_warehouse(spark, args)
    report_row_counts(spark, warehouse.read, layers.ALL_RELATIONS).show(truncate=False)
    describe_quarantine(warehouse).orderBy("fetch_date", ascending=False).show(
        truncate=False
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export relations (the marts by default) to a database or another folder."""
    warehouse = _get_warehouse(spark, args)
    target = WarehouseSettings.from_environment(
        args.to, f"{args.schema_prefix}export_"
    ).open(spark)
    for name in args.relations or MARTS:
        target.replace(name, warehouse.read(name))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Process the files that have landed since the job last ran."""
    start_query, tables = _STREAMING_JOBS[args.job]
    streams = [
        stream_files(spark, folder, table, args.format, args.files_per_batch)
        for folder, table in zip(args.folders, tables)
    ]
    start_query(
        _get_warehouse(spark, args), *streams, every=args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    result = QUERIES[args.name].run(spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.schema_prefix)


def _payloads(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    return (
        read_files(spark, args.weather, "weather_payloads", args.format),
        read_files(spark, args.aqi, "aqi_payloads", args.format),
    )


def _get_exit_code(spark: SparkSession, report: Report) -> int:
    report.to_frame(spark).show(len(report.results), truncate=False)
    print(f"Verdict: {report.verdict}")
    return CHECKS_FAILED if report.verdict == "error" else SUCCESS


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the warehouse's folder"
    )
    warehouse_parser.add_argument(
        "--schema-prefix",
        default="",
        help="put before the layers' names in the catalog",
    )
    format_parser = argparse.ArgumentParser(add_help=False)
    format_parser.add_argument(
        "--format",
        default="parquet",
        help="format of the input files (default: parquet)",
    )
    feeds_parser = argparse.ArgumentParser(add_help=False)
    feeds_parser.add_argument(
        "--weather", required=True, help="landed weather responses"
    )
    feeds_parser.add_argument(
        "--aqi", required=True, help="landed air-quality snapshots"
    )

    parser = argparse.ArgumentParser(prog="airshed", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        return command_parser

    add_command("bootstrap", _bootstrap, warehouse_parser, feeds_parser, format_parser)

    subparser = add_command(
        "daily", _daily, warehouse_parser, feeds_parser, format_parser
    )
    subparser.add_argument(
        "--min-rows", type=int, default=1, help="rows that each raw table must hold"
    )
    subparser.add_argument(
        "--incremental",
        action="store_true",
        help="rebuild the marts only on the days loaded",
    )

    subparser = add_command("ingest", _ingest, warehouse_parser, format_parser)
    subparser.add_argument("kind", choices=_INGEST_JOBS)
    subparser.add_argument("path")

    subparser = add_command("ingest-folder", _ingest_folder, warehouse_parser)
    subparser.add_argument(
        "folder", help="holds weather/<city>/*.json and aqi/<city>/*.json"
    )
    subparser.add_argument(
        "--city", help="the city of files that lie in no city's folder"
    )

    add_command("reconcile", _reconcile, warehouse_parser, feeds_parser, format_parser)

    add_command("compact", _compact, warehouse_parser).add_argument(
        "table", choices=_RAW_TABLES
    )

    subparser = add_command("adopt", _adopt, warehouse_parser, format_parser)
    subparser.add_argument("table", choices=_RAW_TABLES)
    subparser.add_argument("source", help="a path or a JDBC URL")

    add_command("backfill", _backfill, warehouse_parser, format_parser).add_argument(
        "path"
    )

    subparser = add_command("build", _build, warehouse_parser)
    subparser.add_argument(
        "--layer", choices=["staging", "marts"], help="build only this layer"
    )
    subparser.add_argument(
        "--day",
        type=date.fromisoformat,
        action="append",
        help="rebuild only this day; repeatable",
    )

    subparser = add_command("check", _check, warehouse_parser)
    subparser.add_argument(
        "--file", help="a TOML file of checks to run in place of the standard ones"
    )
    subparser.add_argument(
        "--store-failures",
        action="store_true",
        help="keep each check's failing rows as a table",
    )

    add_command("census", _census, warehouse_parser)

    subparser = add_command("export", _export, warehouse_parser)
    subparser.add_argument("relations", nargs="*", metavar="layer.name")
    subparser.add_argument("--to", required=True, help="a folder or a JDBC URL")

    subparser = add_command("stream", _stream, warehouse_parser, format_parser)
    subparser.add_argument("job", choices=_STREAMING_JOBS)
    subparser.add_argument("folders", nargs="+", help="where the job's input lands")
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument(
        "--every",
        help='keep running and look for files at this interval, such as "5 minutes"',
    )

    subparser = add_command("query", _query)
    subparser.add_argument("name", choices=QUERIES, metavar="name")
    subparser.add_argument(
        "data_dir", help="a folder with one <table>.parquet per input table"
    )
    subparser.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )

    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser
