"""Test parsing of raw feed responses. All payloads, valid or malformed, are synthetic."""

import json
import math
import random

import pytest

from airshed.sources import aqi_feed, weather_feed
from airshed.sources.responses import parse_responses
from tests.samples import aqi_body, make_responses, weather_body
from tests.support import at, make_df, collect_rows, collect_values

HOURS = ["2024-03-10T01:00", "2024-03-10T02:00", "2024-03-10T03:00"]


def parse_and_clean_hours(spark, body, city="ÅBY"):
    return weather_feed.clean_hours(
        weather_feed.unnest_hours(make_responses(spark, body, city=city))
    )


def is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


@pytest.mark.parametrize(
    ("scan", "body"),
    [
        (weather_feed.scan_payloads, weather_body(HOURS, [1.5, "2", None])),
        (aqi_feed.scan_payloads, aqi_body(pm25=3)),
    ],
    ids=["weather", "aqi"],
)
def test_malformed_payload_detection_matches_strict_json_parser(spark, scan, body):
    rng = random.Random(1)
    fuzzed_bodies = [body[:length] for length in range(len(body) + 1)]
    fuzzed_bodies += [
        body + suffix
        for suffix in [
            " \n",
            "x",
            "}",
            "]",
            ",",
            ",{}",
            body,
            ',"a":1',
            '],"a":[1',
            "]}",
        ]
    ]
    fuzzed_bodies += [
        body + ",{}]}",
        body + ',{"_end_of_payload":true}]} junk',
        '],"documents":[' + body,
    ]
    fuzzed_bodies += [
        '{}],"documents":[' + body,
        '{"status":"error","data":"Unknown","hourly":7,"x":1,"x":2}',
    ]
    for _ in range(3_000):
        position = rng.randrange(len(body))
        replacement = rng.choice([*"{}[],:\"' 0\t", "", "NaN", "null"])
        fuzzed_bodies.append(
            body[:position] + replacement + body[position + rng.choice([0, 1, 4]) :]
        )
    outcomes = collect_rows(
        scan(make_responses(spark, *fuzzed_bodies)), "payload_id", "outcome"
    )
    mismatches = [
        fuzzed_bodies[n]
        for n, outcome in outcomes
        if (outcome != "malformed") != is_json_object(fuzzed_bodies[n])
    ]
    assert mismatches == []


def test_duplicate_json_key_with_type_mismatch_does_not_drop_valid_readings(spark):
    def add_duplicate_key(body):
        return body.removesuffix("}") + ', "x": 1, "x": 2}'

    bodies = [
        '{"status": "error", "data": "Unknown"}',
        aqi_body(pm25=3, o3=5).replace('{"v": 5}', "5"),
    ]
    aqi_df = make_responses(spark, *map(add_duplicate_key, bodies))
    assert collect_rows(aqi_feed.scan_payloads(aqi_df), "payload_id", "outcome") == [
        (0, "bad_status"),
        (1, "ok"),
    ]
    assert collect_rows(aqi_feed.unnest_records(aqi_df), "pollutant_type", "value") == [
        ("PM25", 3)
    ]
    weather_df = make_responses(
        spark, add_duplicate_key(weather_body(HOURS, [1, 2, 3], precipitation="dry"))
    )
    assert collect_values(weather_feed.scan_payloads(weather_df), "outcome") == [
        "no_hours"
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    parsed_df = parse_responses(
        make_responses(spark, '{"a": "text", "b": "kept"}'), "a array<string>, b string"
    )
    assert collect_rows(parsed_df, "body.a", "body.b", "fault") == [
        (None, "kept", None)
    ]


@pytest.mark.parametrize("status", [None, 500])
def test_valid_body_is_ignored_on_http_error(spark, status):
    responses_df = make_responses(spark, weather_body(HOURS, [1, 2, 3]), status=status)
    assert collect_rows(
        weather_feed.scan_payloads(responses_df), "outcome", "hours", "ragged"
    ) == [("http_error", 0, False)]
    assert weather_feed.unnest_hours(responses_df).isEmpty()


def test_arrays_are_zipped_to_shortest_length(spark):
    body = weather_body(HOURS, [1, 2, 3], relative_humidity_2m=[60, 61])
    assert collect_rows(
        weather_feed.scan_payloads(make_responses(spark, body)), "hours", "ragged"
    ) == [(2, True)]
    assert collect_rows(
        parse_and_clean_hours(spark, body),
        "position",
        "timestamp",
        "temperature",
        "humidity",
    ) == [
        (0, at("03-10 01:00"), 1, 60),
        (1, at("03-10 02:00"), 2, 61),
    ]


@pytest.mark.parametrize("array", [None, [], "dry", {"0": 1}])
def test_invalid_or_empty_array_yields_no_hourly_rows(spark, array):
    body = weather_body(HOURS, [1, 2, 3], precipitation=array)
    assert collect_values(
        weather_feed.scan_payloads(make_responses(spark, body)), "outcome"
    ) == ["no_hours"]
    assert parse_and_clean_hours(spark, body).isEmpty()


def test_invalid_array_element_does_not_affect_other_elements(spark):
    body = weather_body(
        [HOURS[0], HOURS[1], "soon"],
        ["1.005", "-", -1.005],
        windspeed_10m=["calm", 1, 2.675],
    )
    assert collect_rows(
        parse_and_clean_hours(spark, body, city=None),
        "timestamp",
        "temperature",
        "windspeed",
        "city",
    ) == [
        (None, -1.01, 2.68, "NEW YORK"),
        (at("03-10 01:00"), 1.01, None, "NEW YORK"),
    ]


def test_snapshot_outcomes(spark):
    bodies = [
        '{"status": "error", "data": "No such place"}',
        '{"status": "OK"}',
        '{"status": "ok"}',
        aqi_body(),
    ]
    assert collect_rows(
        aqi_feed.scan_payloads(make_responses(spark, *bodies)),
        "payload_id",
        "outcome",
        "station_name",
    ) == [
        (0, "bad_status", None),
        (1, "bad_status", None),
        (2, "no_time", None),
        (3, "ok", "Café 1"),
    ]


def test_city_name_and_missing_station_name_are_derived_from_slug(spark):
    responses_df = make_responses(
        spark, aqi_body(station=None, pm25="21", o3=-1, co=4, no2="-"), city="øvre-åby"
    )
    assert collect_rows(
        aqi_feed.unnest_records(responses_df),
        "pollutant_type",
        "value",
        "city_name",
        "station_name",
    ) == [
        ("O3", -1, "ØVRE ÅBY", "ØVRE ÅBY"),
        ("PM25", 21, "ØVRE ÅBY", "ØVRE ÅBY"),
    ]


def test_validation_rules_apply_in_order_and_valid_records_are_cleaned(spark):
    def make_record(record_id, time="2024-03-10 02:00:00", value=0.0, unit="ppb"):
        return (
            record_id,
            at("03-15"),
            time,
            value,
            " o3\t",
            "\xa0åby\n",
            "\tMill ",
            unit,
        )

    invalid_records = [
        make_record(1, "n/a", unit=None),
        make_record(2, "2024-02-30 00:00:00", -1.0),
        make_record(3, value=math.nan),
    ]
    records_df = make_df(spark, "aqi_records", *invalid_records, make_record(4))
    outcomes = [
        row[0] for row in records_df.select(aqi_feed.record_outcome()).collect()
    ]
    assert outcomes == ["missing_field", "bad_time", "bad_value", "ok"]
    cleaned_df = aqi_feed.clean_records(records_df)
    assert collect_rows(cleaned_df) == [
        (4, at("03-15"), at("03-10 02:00"), 0.0, "O3\t", "ÅBY", "Mill", "ppb")
    ]
    assert (
        aqi_feed.clean_records(make_df(spark, "aqi_records")).dtypes
        == cleaned_df.dtypes
    )
