"""Tests for column expression functions."""

import hashlib
import math
import sys
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from airshed.functions import geo, hundredths, keys, numbers, text, times, urls
from airshed.functions.columns import as_literal
from tests.support import at, make_df

DST_GAP_TIME = at("03-10 02:30:15.250000")


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


def apply(spark, function, inputs, data_type="string"):
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", *inputs)
        .select(function("x"))
        .collect()
    ]


def test_tidy_name_trims_only_spaces(spark):
    assert apply(spark, text.tidy_name, [" åby ", "\tby", "", None]) == [
        "ÅBY",
        "\tBY",
        "",
        None,
    ]


def test_strip_white_space_handles_all_unicode_whitespace(spark):
    separators = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)).startswith("Z")
    ]
    padded = [f"{space}a b{space}{space}" for space in [*separators, *"\t\n\v\f\r\x85"]]
    assert set(apply(spark, text.strip_white_space, padded)) == {"a b"}
    assert apply(spark, text.strip_white_space, ["\u200ba", "\xa0\t"]) == [
        "\u200ba",
        "",
    ]


@pytest.mark.parametrize(
    ("label", "name"),
    [("blue's", "blues"), ("PM2.5 - raw", "pm25_raw"), ("2 m", "_2_m"), ("a_b", "a_b")],
)
def test_to_identifier_sanitizes_labels(label, name):
    assert text.to_identifier(label) == name


def test_parse_number_accepts_only_finite_decimals(spark):
    assert apply(spark, numbers.parse_number, ["15.5", "-3", "1e2", " 7 "]) == [
        15.5,
        -3,
        100,
        7,
    ]
    invalid_inputs = [
        "-",
        "",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "7d",
        "7f",
        "0x1p3",
        "1,5",
        None,
    ]
    assert set(apply(spark, numbers.parse_number, invalid_inputs)) == {None}


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("100.00", 20_001, "0.00"),
        ("5000000000.00", 10**12 + 1, "0.00"),
        ("19999999999999999.98", 2, "9999999999999999.99"),
    ],
)
def test_rounded_mean_rounds_half_up_without_double_rounding(spark, total, count, mean):
    total = lit(Decimal(total) * 100)
    assert evaluate(
        spark, hundredths.rounded_mean(total, lit(count).cast("bigint"))
    ) == Decimal(mean)


def test_hundredths_round_trip_matches_decimal_cast_across_magnitudes(spark):
    thousandths_df = spark.range(-100_000, 100_000).selectExpr("id / 1000 AS x")
    magnitudes_df = spark.range(200_000).selectExpr(
        "round((rand(1) - 0.5) * pow(10, id % 20), 2)"
    )
    boundary_values = [
        math.nextafter(x, towards)
        for x in (1.005, 0.29, 1e7, 1e16)
        for towards in (0, x, math.inf)
    ]
    df = thousandths_df.union(magnitudes_df).union(
        make_df(spark, "x double", *boundary_values, math.nan, -math.inf, -0.0, None)
    )
    converted = hundredths.from_hundredths(hundredths.to_hundredths("x"))
    assert (
        df.filter(~converted.eqNullSafe(col("x").try_cast("decimal(18,2)"))).collect()
        == []
    )


def test_exact_sum_and_mean_handle_totals_beyond_bigint_range(spark):
    values = [9e15] * 30 + [-0.01, -12_345_678.91, None]
    amount = hundredths.to_hundredths("x")
    aggregated_df = make_df(spark, "x double", *values).agg(
        hundredths.exact_sum(amount), hundredths.exact_mean(amount)
    )
    assert aggregated_df.first() == (
        Decimal("269999999987654321.08"),
        Decimal("8437499999614197.53"),
    )


def test_safe_arithmetic(spark):
    df = make_df(
        spark,
        "a int, b int, c int",
        (1, None, 3),
        (None, None, 2),
        (None, None, None),
        (7, 2, 0),
    )
    result_df = df.select(
        numbers.safe_add(["a", "b", "c"]),
        numbers.safe_subtract(["a", "b", "c"]),
        numbers.safe_divide("a", "b"),
        numbers.safe_divide("b", "c"),
    )
    assert result_df.collect() == [
        (4, -2, None, None),
        (2, -2, None, None),
        (0, 0, None, None),
        (9, 5, 3.5, None),
    ]


@pytest.mark.parametrize(
    "function", [numbers.safe_add, numbers.safe_subtract, keys.surrogate_key]
)
def test_multi_column_functions_reject_bare_string(spark, function):
    with pytest.raises(TypeError):
        function("abc")


def test_wall_clock_times_ignore_daylight_saving(spark):
    timestamp = as_literal(DST_GAP_TIME)
    assert evaluate(spark, timestamp) == DST_GAP_TIME
    assert evaluate(spark, times.truncate_to_hour(timestamp)) == at("03-10 02:00")
    assert evaluate(spark, times.truncate_to_day(timestamp)) == at("03-10")
    assert evaluate(spark, times.format_timestamp(timestamp)) == "2024-03-10 02:30:15"
    seconds_in_day = times.wall_clock_seconds(
        as_literal(at("03-11"))
    ) - times.wall_clock_seconds(as_literal(at("03-10")))
    assert evaluate(spark, seconds_in_day) == 86_400


def test_parse_timestamp_is_strict(spark):
    def parse(column):
        return times.parse_timestamp(column, times.ISO_MINUTES)

    assert apply(spark, parse, ["2024-03-10T02:00", "2024-02-29T23:59:59"]) == [
        at("03-10 02:00"),
        at("02-29 23:59:59"),
    ]
    invalid_inputs = [
        "2024-03-10 02:00",
        "2024-03-10T02:00Z",
        "2024-03-10T02:00\n",
        "2023-02-29T00:00",
        "0000-01-01T00:00",
    ]
    assert set(apply(spark, parse, invalid_inputs)) == {None}


def test_surrogate_key_distinguishes_null_from_empty_except_in_legacy_mode(spark):
    df = make_df(
        spark, "a string, b string, c int", ("å", "b", 1), ("å", None, 1), ("å", "", 1)
    )
    default_keys, legacy_keys = zip(
        *df.select(
            keys.surrogate_key(df.columns), keys.surrogate_key(df.columns, "")
        ).collect()
    )
    assert default_keys[0] == hashlib.md5("å-b-1".encode()).hexdigest()
    assert (
        default_keys[1]
        == hashlib.md5(f"å-{keys.NULL_MARKER}-1".encode()).hexdigest()
        != default_keys[2]
    )
    assert legacy_keys[1] == legacy_keys[2] == default_keys[2]


@pytest.mark.parametrize(
    ("url", "host", "path", "parameter"),
    [
        ("https://a.example:81/x/y/?id=5&z=1", "a.example:81", "x/y/", "5"),
        ("a.example", "a.example", "a.example", None),
        ("a.example?uid=7#top", "a.example", "", "7#top"),
        ("http://a.example/x#top", "a.example", "x#top", None),
        ("HTTPS://a.example/?id=", "HTTPS:", "/a.example/", None),
        ("android-app://a.example/x?id=1id=2", "a.example", "/a.example/x", "1"),
        ("", "", "", None),
        (None, None, None, None),
    ],
)
def test_url_parts(spark, url, host, path, parameter):
    parts = [
        urls.url_host("url"),
        urls.url_path("url"),
        urls.url_parameter("url", "id"),
    ]
    assert make_df(spark, "url string", url).select(parts).first() == (
        host,
        path,
        parameter,
    )


@pytest.mark.parametrize(
    ("ends", "degrees"),
    [
        ((5, 7, 5, 7), 0),
        ((0, 179.5, 0, -179.5), 1),
        ((89, 0, 89, 180), 2),
        ((12.3, 40, -12.3, -140), 180),
    ],
)
def test_great_circle_distances(spark, ends, degrees):
    miles, km = (
        evaluate(spark, geo.great_circle_distance(*map(lit, ends), unit))
        for unit in ("mi", "km")
    )
    assert miles == pytest.approx(3961 * math.radians(degrees))
    assert km == pytest.approx(miles * 1.60934)


def test_great_circle_distance_propagates_nulls_and_rejects_unknown_unit(spark):
    zero = lit(0.0)
    null_coordinate = lit(None).cast("double")
    assert (
        evaluate(spark, geo.great_circle_distance(zero, zero, null_coordinate, zero))
        is None
    )
    with pytest.raises(ValueError, match="unit"):
        geo.great_circle_distance(zero, zero, zero, zero, "furlong")


def test_round_to_hundredths_matches_spark_round(spark):
    edge_cases_df = make_df(
        spark,
        "x double",
        None,
        -0.0,
        -0.001,
        1.005,
        1e7,
        1e17,
        1e308,
        5e-324,
        math.inf,
        math.nan,
    )
    df = edge_cases_df.union(
        spark.range(-50_000, 50_000).selectExpr(
            "explode(array(id / 1000, id * 199.99d))"
        )
    )
    actual = hundredths.round_to_hundredths("x").cast("string")
    expected = F.round("x", 2).cast("string")
    assert df.filter(~actual.eqNullSafe(expected)).isEmpty()
