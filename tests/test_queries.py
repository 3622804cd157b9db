"""Tests comparing each query with its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from airshed.plans.runs import StageFailed
from airshed.queries.catalog import QUERIES
from airshed.sources.tables import read_table
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql

EMPTY_INPUT_ERRORS = {
    "generate_series": (ValueError, "must be positive"),
    "daily_run": (StageFailed, "row_count_gate"),
}
COMPARISONS = [
    (dataset, name)
    for dataset in ("realistic", "awkward", "empty")
    for name, query in QUERIES.items()
    if query.sql and not (dataset == "empty" and name in EMPTY_INPUT_ERRORS)
]


@pytest.fixture(scope="module")
def folders(spark, medium_data, tmp_path_factory):
    return {
        "realistic": medium_data,
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def started(request, spark, folders):
    """Run the selected comparisons concurrently and yield their futures. A serial run would leave most cores idle."""

    def run_comparison(tables, name):
        query = QUERIES[name]
        return assert_matches_sql(
            query.run(spark, folders[tables]), folders[tables], query.sql
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_matches_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), COMPARISONS)
def test_matches_sql(started, tables, name):
    matched_row_count = started[tables, name].result()
    assert matched_row_count > 0 or tables == "empty"


@pytest.mark.parametrize("name", EMPTY_INPUT_ERRORS)
def test_queries_requiring_rows_raise_on_empty_input(spark, folders, name):
    error_type, message = EMPTY_INPUT_ERRORS[name]
    with pytest.raises(error_type, match=message):
        QUERIES[name].run(spark, folders["empty"])


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not query.sql]
)
def test_approximate_queries_accept_empty_tables(spark, folders, name):
    expected_row_counts = {"approx_column_profile": 8, "pm25_weather_regression": 5}
    assert len(
        QUERIES[name].run(spark, folders["empty"]).collect()
    ) == expected_row_counts.get(name, 0)


@pytest.mark.parametrize(
    "name", ["mart_daily_weather", "mart_daily_aqi", "mart_combined_daily"]
)
def test_marts_are_sorted_by_date_descending(spark, small_data, name):
    dates = [row.date for row in QUERIES[name].run(spark, small_data).collect()]
    assert dates == sorted(dates, reverse=True)


@pytest.mark.parametrize(
    "change", ["value + 1e-6 AS value", "nullif(unit, '') AS unit", "id::INTEGER AS id"]
)
def test_assert_matches_sql_detects_small_differences(spark, folders, change):
    readings_df = read_table(spark, folders["awkward"], "air_quality")
    assert_matches_sql(readings_df, folders["awkward"], "SELECT * FROM air_quality")
    with pytest.raises(AssertionError):
        assert_matches_sql(
            readings_df,
            folders["awkward"],
            f"SELECT * REPLACE ({change}) FROM air_quality",
        )
