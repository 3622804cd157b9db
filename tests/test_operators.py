"""Tests for DataFrame operators, using handwritten rows and pure Python reference implementations."""

import operator
import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sum_distinct

from airshed.operators import (
    frequencies,
    joins,
    merge,
    neighbours,
    reshape,
    series,
    union,
)
from airshed.scratch import Workspace
from tests.support import (
    at,
    make_df,
    sort_rows,
    collect_rows,
    collect_values,
    resolve_revisions,
)


@pytest.fixture
def flags(spark):
    return make_df(
        spark,
        "size string, colour string, n int",
        ("S", "red", 2),
        ("S", "red", 2),
        ("M", "blue's", 5),
    )


def test_select_except_ignores_case_and_handles_special_characters(spark):
    df = make_df(spark, "Id int, `a.b` int, `c``d` int", (1, 2, 3))
    assert reshape.select_except(df, ["ID", "absent"], "x_", "_y").first().asDict() == {
        "x_a.b_y": 2,
        "x_c`d_y": 3,
    }
    with pytest.raises(ValueError):
        reshape.select_except(df, df.columns)


def test_empty_text_to_null_replaces_only_empty_strings(spark):
    df = make_df(spark, "a string, `b.c` string, n int", ("", "", 0), (" ", "x", 1))
    assert collect_rows(reshape.empty_text_to_null(df)) == [
        (None, None, 0),
        (" ", "x", 1),
    ]
    assert collect_rows(reshape.empty_text_to_null(df, ["A"])) == [
        (None, "", 0),
        (" ", "x", 1),
    ]


def test_unpivot_casts_mixed_types_and_keeps_nulls(spark):
    df = make_df(
        spark,
        "id int, noise int, open boolean, size int, note string",
        (1, 0, True, 7, None),
    )
    long_df = reshape.unpivot(
        df, keep=["id"], remove=["NOISE"], field_name="field", value_name="text"
    )
    assert collect_rows(long_df, "id", "field", "text") == [
        (1, "note", None),
        (1, "open", "true"),
        (1, "size", "7"),
    ]


def test_pivot_counts_by_default_and_fills_missing_with_zero(flags):
    wide_df = reshape.pivot(
        flags, ["size"], "colour", ["red", "blue's"], plain_names=True
    )
    assert collect_rows(wide_df, "size", "red", "blues") == [("M", 0, 1), ("S", 2, 0)]


def test_pivot_supports_custom_comparison_and_aggregate(flags):
    options = {
        "compare": operator.ge,
        "aggregate": sum_distinct,
        "then_value": col("n"),
    }
    wide_df = reshape.pivot(
        flags, [], "n", [1, 3], prefix="from ", suffix=" up", **options
    )
    assert wide_df.first().asDict() == {"from 1 up": 7, "from 3 up": 5}


def test_union_uses_first_seen_column_type_unless_overridden(spark):
    tables = {
        "a": make_df(spark, "id int, x string", (1, "pi")),
        "b": make_df(spark, "X int, ID int, y int", (7, 2, 0)),
    }
    assert collect_rows(union.union_relations(tables)) == [
        ("a", 1, "pi", None),
        ("b", 2, "7", 0),
    ]
    numeric_df = union.union_relations(
        tables, include=["X"], column_types={"x": "double"}, source_column=None
    )
    assert collect_rows(numeric_df) == [(None,), (7.0,)]
    assert collect_rows(
        union.union_relations(tables, exclude=["Id", "y"], where="id > 1")
    ) == [("b", "7")]


@pytest.mark.parametrize(
    "options", [{"include": ["n"], "exclude": ["size"]}, {"include": ["absent"]}]
)
def test_union_rejects_invalid_column_selection(flags, options):
    with pytest.raises(ValueError):
        union.union_relations({"flags": flags}, **options)


def test_generate_series_starts_at_one(spark):
    assert collect_values(series.generate_series(spark, 3), "generated_number") == [
        1,
        2,
        3,
    ]
    assert series.generate_series(spark, 10**11).rdd.getNumPartitions() >= 1_000


@pytest.mark.parametrize(
    ("period", "start", "end", "expected"),
    [
        (
            "day",
            date(2024, 2, 28),
            date(2024, 3, 1),
            [date(2024, 2, 28), date(2024, 2, 29)],
        ),
        (
            "hour",
            at("03-10 01:00"),
            at("03-10 03:00"),
            [at("03-10 01:00"), at("03-10 02:00")],
        ),
        (
            "week",
            date(2024, 3, 4),
            date(2024, 3, 12),
            [date(2024, 3, 4), date(2024, 3, 11)],
        ),
        (
            "month",
            date(2024, 1, 31),
            date(2024, 4, 1),
            [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)],
        ),
        (
            "quarter",
            at("01-15 06:00"),
            at("07-15 06:00"),
            [at("01-15 06:00"), at("04-15 06:00")],
        ),
    ],
)
def test_date_spine_includes_start_and_excludes_end(
    spark, period, start, end, expected
):
    assert (
        collect_values(series.date_spine(spark, period, start, end), f"date_{period}")
        == expected
    )


@pytest.mark.parametrize(
    ("period", "end"), [("day", date(2024, 1, 1)), ("fortnight", date(2024, 2, 1))]
)
def test_date_spine_rejects_empty_range_or_unknown_period(spark, period, end):
    with pytest.raises(ValueError):
        series.date_spine(spark, period, date(2024, 1, 1), end)


def test_count_per_period_supports_mid_month_start(spark):
    timestamps = ["01-14", "01-15", "02-14 23:59:59", "03-15", "04-14", "04-15"]
    df = make_df(spark, "seen timestamp_ntz", *map(at, timestamps), None)
    counts_df = series.count_per_period(
        df, "seen", "month", date(2024, 1, 15), date(2024, 4, 15)
    )
    assert collect_rows(counts_df) == [
        (date(2024, 1, 15), 2),
        (date(2024, 2, 15), 0),
        (date(2024, 3, 15), 2),
    ]


def test_top_values_breaks_ties_by_value_with_nulls_last(spark):
    df = make_df(
        spark,
        "v string, n int",
        (None, 1),
        ("b", 2),
        ("a", 3),
        ("Z", 4),
        ("c", 0),
        ("c", 0),
    )
    top_df = frequencies.top_values(frequencies.value_counts(df, "v"), 4)
    assert collect_rows(top_df) == [(1, "c", 2), (2, "Z", 1), (3, "a", 1), (4, "b", 1)]
    by_max_n_df = frequencies.value_counts(
        df, "v", where="n > 0", order_by=[F.max("n").desc()]
    )
    assert [row.value for row in by_max_n_df.collect()] == ["Z", "a", "b", None]


def test_histogram_assigns_boundary_values_to_upper_bucket(spark):
    df = make_df(
        spark, "v double", 19.0, 20.0, 39.999, 40.0, 60.0, 1e9, float("nan"), None
    )
    assert collect_rows(frequencies.histogram(df, "v", 20, 60, 4)) == [
        (None, 2),
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (5, 2),
    ]


def test_deduplicate_keeps_whole_rows_and_null_keys(spark):
    df = make_df(
        spark,
        "k int, v int, note string",
        (None, 2, None),
        (None, 1, "a"),
        (1, None, "b"),
        (1, 5, None),
    )
    assert collect_rows(merge.deduplicate(df, ["k"], ["v"])) == [
        (None, 1, "a"),
        (1, 5, None),
    ]
    assert collect_rows(merge.latest_per_key(df, ["k"], ["v"])) == [
        (None, 2, None),
        (1, 5, None),
    ]


def test_find_changes_is_null_safe_and_returns_only_new_keys_and_newer_versions(spark):
    schema = "k string, v int, version int"
    existing_df = make_df(
        spark, schema, (None, 1, None), ("same", 1, 5), ("newer", 1, 6)
    )
    incoming_df = make_df(
        spark, schema, (None, None, 5), ("", 2, 5), ("same", 2, 5), ("newer", 2, 5)
    )
    changes_df = merge.find_changes(existing_df, incoming_df, ["k"], ["version"])
    assert collect_rows(changes_df) == [(None, None, 5, False), ("", 2, 5, True)]
    dfs_with_day = (df.withColumn("day", lit(1)) for df in (existing_df, incoming_df))
    revised_df = resolve_revisions(*dfs_with_day, ["day", "k"], ["v"], ["version"])
    assert collect_rows(revised_df.drop("day")) == [
        (None, None, 5),
        ("newer", 1, 6),
        ("same", 1, 5),
    ]


def test_row_numbers_are_contiguous_across_skewed_partitions(spark):
    with Workspace(spark) as workspace:
        numbered_df, row_count = merge.add_row_numbers(
            spark.range(0, 90, 1, 9).filter("id > 24 AND id % 40 < 25"), "n", workspace
        )
        assert (row_count, collect_values(numbered_df, "n")) == (35, list(range(1, 36)))


@pytest.mark.parametrize("slices", [1, 7, 150])
@pytest.mark.parametrize("direction", [neighbours.PREVIOUS, neighbours.NEXT])
def test_filter_by_neighbour_is_independent_of_partition_count(
    spark, configure, slices, direction
):
    configure(
        {
            "spark.sql.shuffle.partitions": slices,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng = random.Random(slices)
    rows = [
        (rng.choice([1, 1, 1, 2, 3, None]), rng.choice([*range(30), *[7] * 20, None]))
        for _ in range(120)
    ]
    expected = []
    for group_key, group_rows in groupby(sort_rows(rows), key=lambda row: row[0]):
        values = sorted(
            (value for _, value in group_rows), key=lambda value: (value is None, value)
        )[::-direction]
        expected += [
            (group_key, value, neighbour)
            for neighbour, value in zip(values, values[1:])
            if neighbour is None or neighbour % 3
        ]

    def condition(neighbour):
        return neighbour.isNotNull() & ~(neighbour["value"] % 3).eqNullSafe(0)

    filtered_df = neighbours.filter_by_neighbour(
        make_df(spark, "g int, v int", *rows), ["g"], ["v"], "v", direction, condition
    )
    assert collect_rows(filtered_df, "g", "v", "neighbour.value") == sort_rows(expected)


@pytest.mark.parametrize(
    "tolerance", [timedelta(0), timedelta(hours=3), timedelta(days=2)]
)
def test_as_of_join_matches_brute_force_search(spark, tolerance):
    rng = random.Random(3)

    def generate_timestamp():
        return at("03-08") + timedelta(
            hours=rng.randrange(120), microseconds=rng.choice([0, 0, 0, 1, -1])
        )

    states = sorted({(rng.choice("ab"), generate_timestamp()) for _ in range(60)})
    events = [(n, rng.choice("abc"), generate_timestamp()) for n in range(500)]
    expected = [
        (
            n,
            max(
                (
                    since
                    for k, since in states
                    if k == key and event_time - tolerance <= since <= event_time
                ),
                default=None,
            ),
        )
        for n, key, event_time in events
    ]
    joined_df = joins.as_of_join(
        make_df(spark, "n int, key string, time timestamp_ntz", *events),
        make_df(spark, "key string, since timestamp_ntz", *states),
        ["key"],
        "time",
        "since",
        tolerance,
    )
    assert collect_rows(joined_df, "n", "since") == expected
