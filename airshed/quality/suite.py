"""Run data quality checks concurrently and aggregate the results into a report."""

import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from airshed.functions.columns import as_expression
from airshed.quality.rule import RowRule, Rule
from airshed.runtime import run_concurrently, create_small_df

logger = logging.getLogger(__name__)

Reader = Callable[[str], DataFrame]

_REPORT_SCHEMA = (
    "relation string, column_name string, check_name string, failures bigint, should_warn boolean, "
    "should_error boolean, status string, error string"
)


def above(limit: int) -> Callable[[int], bool]:
    """Return a predicate that is true when the failure count exceeds `limit`."""
    return lambda failures: failures > limit


@dataclass(frozen=True, eq=False)
class Check:
    """A rule applied to a named relation, filtered by `where`."""

    name: str
    relation: str
    rule: Rule
    column: str | None = None
    where: Column | str = "true"
    warn_if: Callable[[int], bool] = above(0)
    error_if: Callable[[int], bool] = above(0)


FailureWriter = Callable[[Check, DataFrame], DataFrame]


@dataclass(frozen=True)
class Result:
    """A check's failure count, or the error message if it could not run."""

    check: Check
    failures: int | None
    error: str | None = None

    @property
    def should_warn(self) -> bool:
        """Whether the warning threshold is reached or the check could not run."""
        return self.failures is None or self.check.warn_if(self.failures)

    @property
    def should_error(self) -> bool:
        """Whether the error threshold is reached or the check could not run."""
        return self.failures is None or self.check.error_if(self.failures)

    @property
    def status(self) -> str:
        """The check status: "pass", "warn" or "fail", or "error" if it could not run."""
        if self.failures is None:
            return "error"
        return "fail" if self.should_error else "warn" if self.should_warn else "pass"


@dataclass(frozen=True)
class Report:
    """The results of a suite, in the same order as its checks."""

    results: Sequence[Result]

    @property
    def verdict(self) -> str:
        """The most severe outcome across all checks: "error", "warn" or "pass"."""
        if any(result.should_error for result in self.results):
            return "error"
        return "warn" if any(result.should_warn for result in self.results) else "pass"

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, with the layer prefix stripped from relation names."""
        rows = [
            (
                result.check.relation.rpartition(".")[2],
                result.check.column,
                result.check.name,
                result.failures,
                result.should_warn,
                result.should_error,
                result.status,
                result.error,
            )
            for result in self.results
        ]
        return create_small_df(spark, rows, _REPORT_SCHEMA)


def run_checks(
    spark: SparkSession,
    read: Reader,
    checks: Sequence[Check],
    keep: FailureWriter | None = None,
) -> Report:
    """Run all checks, loading relations with `read`. An error in one check does not affect the others.

    Row rules on the same relation share a single scan, and scans run concurrently. Only failure
    counts are collected to the driver. If `keep` is given, it is called to store each check's
    violations, and failures are counted on the stored rows it returns.
    """
    checks_by_scan = defaultdict(list)
    for check in checks:
        shares_scan = keep is None and isinstance(check.rule, RowRule)
        checks_by_scan[check.relation if shares_scan else check].append(check)
    scan_results = run_concurrently(
        spark,
        *(
            partial(_run_isolated, read, batch, keep)
            for batch in checks_by_scan.values()
        ),
    )
    results_by_check = {
        result.check: result for results in scan_results for result in results
    }
    return Report([results_by_check[check] for check in checks])


def _run_isolated(
    read: Reader, checks: Sequence[Check], keep: FailureWriter | None
) -> list[Result]:
    try:
        return [
            Result(check, count)
            for check, count in zip(checks, _count_failures(read, checks, keep))
        ]
    except Exception as error:
        if len(checks) > 1:
            return [
                result
                for check in checks
                for result in _run_isolated(read, [check], keep)
            ]
        logger.warning(
            "Check %s on %s could not run: %s",
            checks[0].name,
            checks[0].relation,
            error,
        )
        return [
            Result(checks[0], None, f"{type(error).__name__}: {error}".splitlines()[0])
        ]


def _count_failures(
    read: Reader, checks: Sequence[Check], keep: FailureWriter | None
) -> Sequence[int]:
    df = read(checks[0].relation)
    if len(checks) > 1:
        return df.agg(
            *(c.rule.tally(as_expression(c.where) & c.rule.broken(df)) for c in checks)
        ).first()
    (check,) = checks
    violations_df = check.rule.violations(df.filter(check.where))
    return (
        (keep(check, violations_df) if keep else violations_df)
        .agg(check.rule.failures())
        .first()
    )
