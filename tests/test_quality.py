"""Tests for data quality rules and their options, check suites, and row count enforcement and reporting."""

import math
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from airshed import quality
from airshed.plans.audit import QUALITY_REPORT, audit, failure_table
from airshed.quality import Check, above, run_checks, volumes
from tests.support import at, list_data_files, make_df, collect_rows, collect_values

RANGE_SCHEMA = "low int, high int"


@pytest.fixture
def table(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 3, " "),
        ("a", 3, ""),
        ("b", None, "\t"),
        (None, 9, None),
        (None, None, None),
    ]
    return make_df(spark, "site string, n int, note string", *rows)


def failures(rule, df):
    return rule.violations(df).agg(rule.failures()).first()[0]


RULES = [
    (quality.NotNull("n"), 2),
    (quality.AcceptedRange("n", 1, 9), 0),
    (quality.AcceptedRange("n", 1, 9, inclusive=False), 2),
    (quality.AcceptedRange("n", minimum=3), 1),
    (quality.AcceptedRange("n", maximum=2), 3),
    (quality.AcceptedRange("n"), 0),
    (quality.ExpressionIsTrue("n < 9 OR site = 'z'"), 0),
    (quality.ExpressionIsTrue("= 3", column="n"), 2),
    (quality.NotEmptyString("note"), 2),
    (quality.NotEmptyString("note", trim=False), 1),
    (quality.AcceptedValues("n", [1, 3, 9]), 0),
    (quality.AcceptedValues("n", [1]), 2),
    (quality.AcceptedValues("n", []), 3),
    (quality.NotAcceptedValues("site", ["A", "z"]), 0),
    (quality.NotAcceptedValues("site", ["a"]), 1),
    (quality.Unique("note"), 0),
    (quality.Unique("n"), 1),
    (quality.UniqueCombination(["site", "n", "note"]), 0),
    (quality.UniqueCombination(["site", "note"]), 1),
    (quality.AtLeastOne("n"), 0),
    (quality.AtLeastOne("n", group_by=["site"]), 1),
    (quality.NotConstant("n"), 0),
    (quality.NotConstant("n", group_by=["site"]), 1),
    (quality.NotNullProportion("n", 0.6), 0),
    (quality.NotNullProportion("n", 0.5, group_by=["site"]), 1),
    (quality.NotNullProportion("n", 0.5, at_most=0.9, group_by=["site"]), 2),
    (quality.SequentialValues("n", step=2), 2),
    (quality.SequentialValues("n", step=2, group_by=["site"]), 1),
    (quality.Custom(lambda df: df.filter("n > 2")), 3),
]


@pytest.mark.parametrize(
    ("rule", "expected"), RULES, ids=lambda value: type(value).__name__
)
def test_individual_rule_failure_counts(table, rule, expected):
    assert failures(rule, table) == expected


def test_row_rules_share_one_scan_without_changing_failure_counts(spark, table):
    reads = []
    checks = [
        Check(f"check_{index}", "t", rule) for index, (rule, _) in enumerate(RULES)
    ]
    report = run_checks(spark, lambda name: reads.append(name) or table, checks)
    assert [result.failures for result in report.results] == [
        expected for _, expected in RULES
    ]
    assert len(reads) == 1 + sum(
        not isinstance(rule, quality.RowRule) for rule, _ in RULES
    )


def test_empty_table_fails_only_ungrouped_at_least_one_rule(spark, table):
    report = run_checks(
        spark,
        lambda _: table.limit(0),
        [Check("check", "t", rule) for rule, _ in RULES],
    )
    assert [result.check.rule for result in report.results if result.failures != 0] == [
        quality.AtLeastOne("n")
    ]


def test_accepted_range_supports_column_bound(spark):
    assert (
        failures(
            quality.AcceptedRange("low", maximum=col("high")),
            make_df(spark, RANGE_SCHEMA, (1, 2), (3, 2)),
        )
        == 1
    )


def test_accepted_range_flags_nan_omitted_from_parquet_statistics(spark, tmp_path):
    pq.write_table(
        pa.table({"humidity": [40.0, math.nan, 60.0]}), tmp_path / "t.parquet"
    )
    assert (
        failures(
            quality.AcceptedRange("humidity", 0, 100), spark.read.parquet(str(tmp_path))
        )
        == 1
    )


def test_recency_by_time_and_by_date(spark):
    df = make_df(spark, "seen timestamp_ntz", at("03-01"), at("03-09 02:00"))
    now = at("03-10 08:00")
    assert collect_rows(quality.Recency("seen", "day", 1, now).violations(df)) == [
        (at("03-09 02:00"), at("03-09 08:00"))
    ]
    assert failures(quality.Recency("seen", "hour", 30, now), df) == 0
    assert failures(quality.Recency("seen", "day", 1, now, by_date=True), df) == 0
    assert failures(quality.Recency("seen", "day", 1), df) == 1


def test_sequential_values_handles_dates_and_bigint_limits(spark):
    months_df = make_df(
        spark,
        "month date",
        date(2024, 1, 1),
        date(2024, 2, 1),
        date(2024, 3, 1),
        date(2024, 5, 1),
    )
    gaps_df = quality.SequentialValues("month", period="month").violations(months_df)
    assert collect_rows(gaps_df, "previous_month", "month") == [
        (date(2024, 3, 1), date(2024, 5, 1))
    ]
    bigint_limits_df = make_df(
        spark, "id bigint", -(2**63), 2**63 - 2, 2**63 - 1, 2**63 - 1
    )
    assert failures(quality.SequentialValues("id"), bigint_limits_df) == 2


@pytest.mark.parametrize(
    ("options", "failing"),
    [
        ({}, [2, 7]),
        ({"allow_zero_length": True}, [2]),
        ({"gaps": "not_allowed", "allow_zero_length": True}, [2, 3]),
        ({"gaps": "required", "allow_zero_length": True}, [0, 2]),
    ],
)
def test_mutually_exclusive_ranges_applies_gap_and_zero_length_options(
    spark, options, failing
):
    ranges_df = make_df(spark, RANGE_SCHEMA, (0, 2), (2, 4), (3, 5), (7, 7))
    violations_df = quality.MutuallyExclusiveRanges(
        "low", "high", **options
    ).violations(ranges_df)
    assert collect_values(violations_df, "lower_bound") == failing


def test_mutually_exclusive_ranges_supports_expression_bounds_and_validates_options(
    spark,
):
    open_ended_df = make_df(spark, RANGE_SCHEMA, (0, 2), (2, None))
    assert failures(quality.MutuallyExclusiveRanges("low", "high"), open_ended_df) == 1
    assert (
        failures(
            quality.MutuallyExclusiveRanges("low", "coalesce(high, 99)"), open_ended_df
        )
        == 0
    )
    with pytest.raises(ValueError, match="gaps"):
        quality.MutuallyExclusiveRanges("low", "high", gaps="sometimes")


def test_cross_table_rule_failure_counts(spark):
    df = make_df(spark, "k int", 1, 1, 2, 4, None)
    reference_df = make_df(spark, "k int", 1, 3, 3, 3, None)
    expectations = [
        (quality.EqualRowCount(reference_df), 0),
        (quality.EqualRowCount(reference_df, ["k"]), 6),
        (quality.FewerRowsThan(reference_df), 1),
        (quality.FewerRowsThan(reference_df.union(reference_df)), 0),
        (quality.FewerRowsThan(reference_df, ["k"]), 4),
        (quality.Equality(df.distinct()), 0),
        (quality.Equality(reference_df), 4),
        (quality.CardinalityEquality("k", df.toDF("other"), "other"), 0),
        (quality.CardinalityEquality("k", reference_df, "k"), 5),
        (quality.Relationship("k", reference_df, "k"), 2),
        (quality.Relationship("k", reference_df, "k", child_where="k < 2"), 0),
        (quality.Relationship("k", reference_df, "k", parent_where="k > 1"), 4),
    ]
    assert [failures(rule, df) for rule, _ in expectations] == [
        expected for _, expected in expectations
    ]


@pytest.mark.parametrize(
    ("warn_above", "error_above", "verdict"),
    [(1, 1, "pass"), (0, 1, "warn"), (0, 0, "error")],
)
def test_filters_and_thresholds_determine_verdict(
    spark, table, warn_above, error_above, verdict
):
    thresholds = {"warn_if": above(warn_above), "error_if": above(error_above)}
    checks = [
        Check("filled", "t", quality.NotNull("n"), where="site = 'b'", **thresholds),
        Check("positive", "t", quality.AcceptedRange("n", minimum=0)),
    ]
    assert run_checks(spark, lambda _: table, checks).verdict == verdict


def test_check_execution_error_does_not_block_other_checks(table, warehouse):
    warehouse.replace("raw.t", table)
    checks = [
        Check("no_column", "raw.t", quality.NotNull("absent")),
        Check("no_table", "raw.absent", quality.NotNull("n")),
        Check("crashes", "raw.t", quality.ExpressionIsTrue("1 / (n - 3) > 0")),
        Check("runs", "raw.t", quality.NotNull("n")),
    ]
    assert audit(warehouse, checks).verdict == "error"
    report_df = warehouse.read(QUALITY_REPORT)
    assert collect_rows(
        report_df, "check_name", "failures", "should_error", col("error").isNull()
    ) == [
        ("crashes", None, True, False),
        ("no_column", None, True, False),
        ("no_table", None, True, False),
        ("runs", 2, True, True),
    ]


def test_audit_stores_failing_rows_and_overwrites_them_on_rerun(table, warehouse):
    check = Check("filled", "raw.t", quality.NotNull("n"))
    for df, failing_sites in [(table, [None, "b"]), (table.dropna(), [])]:
        warehouse.replace("raw.t", df)
        audit(warehouse, [check], store_failures=True)
        assert (
            collect_values(warehouse.read(failure_table(check)), "site")
            == failing_sites
        )
    with pytest.raises(ValueError, match="name them apart"):
        audit(
            warehouse,
            [check, Check("Filled", "raw.t", quality.NotNull("site"))],
            store_failures=True,
        )


def test_row_count_error_includes_table_name_count_and_minimum(table):
    volumes.enforce_row_counts({"readings": table}, min_rows=6)
    with pytest.raises(
        volumes.RowCountError, match="readings has 6 rows, the minimum is 7"
    ):
        volumes.enforce_row_counts({"readings": table}, min_rows=7)


def test_report_row_counts_continues_after_unreadable_relations(
    spark, table, warehouse
):
    for name, df in [
        ("raw.damaged", table),
        ("raw.empty", table.limit(0)),
        ("raw.full", table),
    ]:
        warehouse.replace(name, df)
    # Simulate corrupt Parquet files.
    for path in list_data_files(warehouse.root / "raw/damaged"):
        path.write_text("not Parquet")
    report_df = volumes.report_row_counts(
        spark, warehouse.read, ["raw.absent", "raw.damaged", "raw.empty", "raw.full"]
    )
    assert collect_rows(report_df) == [
        ("absent", None, "error"),
        ("damaged", None, "error"),
        ("empty", 0, "empty"),
        ("full", 6, "populated"),
    ]
