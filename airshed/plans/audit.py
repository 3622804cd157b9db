"""Run data quality checks on a warehouse and store the results in its audit layer."""

import logging
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from airshed.functions.text import to_identifier
from airshed.quality.declarations import parse_checks
from airshed.quality.standard import STANDARD_CHECKS
from airshed.quality.suite import Check, Reader, Report, run_checks
from airshed.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

QUALITY_REPORT = "audit.quality_report"
DECLARED_REPORT = "audit.declared_report"


def audit(
    warehouse: Warehouse,
    checks: Sequence[Check] = STANDARD_CHECKS,
    *,
    report_name: str = QUALITY_REPORT,
    store_failures: bool = False,
    read: Reader | None = None,
) -> Report:
    """Run a check suite, write the report to the table `report_name`, and return it with its verdict.

    With `store_failures`, each check's violations are written to the table `failure_table(check)`.
    Relations are read from the warehouse; pass `read` to check models that are not published yet.
    """

    def store_violations(check: Check, violations: DataFrame) -> DataFrame:
        warehouse.replace(failure_table(check), violations)
        return warehouse.read(failure_table(check))

    if store_failures:
        duplicate_tables = [
            name
            for name, count in Counter(map(failure_table, checks)).items()
            if count > 1
        ]
        if duplicate_tables:
            raise ValueError(
                f"Several checks would store their failures in {duplicate_tables}; name them apart"
            )
    report = run_checks(
        warehouse.spark,
        read or warehouse.read,
        checks,
        store_violations if store_failures else None,
    )
    warehouse.replace(report_name, report.to_frame(warehouse.spark).coalesce(1))
    level = logging.INFO if report.verdict == "pass" else logging.WARNING
    logger.log(level, "%d checks ran, verdict: %s", len(checks), report.verdict)
    return report


def run_declared_audit(
    warehouse: Warehouse,
    declarations: str,
    *,
    report_name: str = DECLARED_REPORT,
    store_failures: bool = False,
) -> Report:
    """Call `audit` with the checks declared in a TOML string. See `quality.declarations` for the format."""
    checks = parse_checks(declarations, warehouse.read)
    return audit(
        warehouse, checks, report_name=report_name, store_failures=store_failures
    )


def failure_table(check: Check) -> str:
    """Return the name of the table that stores a check's violations."""
    parts = (check.relation.replace(".", " "), check.column, check.name)
    return "failures." + to_identifier(" ".join(part for part in parts if part))
