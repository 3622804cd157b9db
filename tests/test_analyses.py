"""Test report queries on small inputs against hand-calculated results."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from airshed.queries.catalog import QUERIES
from tests.awkward_data import write_tables
from tests.samples import aqi_body, air_quality_row, weather_hourly_row, weather_body
from tests.support import at, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name].run(
        spark, write_tables(tmp_path, tables)
    )


def march(day):
    return date(2024, 3, day)


def response_row(
    payload_id,
    fetched_at,
    body=None,
    status=200,
    url="https://a.example/v1?x=1",
    city="ÅBY",
):
    return (payload_id, city, at(fetched_at), url, status, body)


def test_feed_health_deduplicates_responses_and_groups_by_calendar_day(run):
    ok_response = response_row(1, "03-15")
    weather = [
        ok_response,
        ok_response,
        response_row(2, "03-15", status=204),
        response_row(3, "03-15", status=None),
        response_row(4, "03-15 23:59:59"),
    ]
    null_url_response = response_row(1, "03-15", url=None)
    health_df = run(
        "feed_health",
        weather_payloads=[*weather, response_row(5, "03-16")],
        aqi_payloads=[null_url_response],
    )
    assert collect_rows(health_df) == [
        ("aqi", None, march(15), 1, 1, 0, 0, 1.0),
        ("weather", "a.example", march(15), 4, 2, 1, 1, 0.5),
        ("weather", "a.example", march(16), 1, 1, 0, 0, 1.0),
    ]


def test_hour_reverting_to_original_temperature_counts_as_refetched_not_revised(run):
    hours = [f"2024-03-10T0{hour}:00" for hour in range(3)]
    first_response = response_row(9, "03-15", weather_body(hours, [1, 5, 7]))
    later_responses = [
        response_row(n, "03-16", weather_body(hours[:2], values))
        for n, values in enumerate([[4, 9], [1.004, 3.5]])
    ]
    audit_df = run(
        "weather_revision_audit",
        weather_payloads=[first_response, first_response, *later_responses],
    )
    assert collect_rows(audit_df) == [("ÅBY", 3, 2, 1, 0.75, 1.5)]


def test_complete_day_requires_24_hours_and_at_least_one_station(run):
    complete_day = [
        weather_hourly_row(hour, f"03-10 {hour:02}:00", 1.0) for hour in range(24)
    ]
    incomplete_day = [
        weather_hourly_row(24 + hour, f"03-11 {hour:02}:00", 1.0 if hour else None)
        for hour in range(24)
    ]
    values = [("03-10", 0.0), ("03-10", 1.0, " Mill"), ("03-11", 1.0), ("03-12", -1.0)]
    completeness_df = run(
        "city_day_completeness",
        cities=[
            (1, "ÅBY", "åby", 0.0, 0.0, True),
            (2, "GONE", "gone", 0.0, 0.0, False),
        ],
        weather_hourly=[
            *complete_day,
            *incomplete_day,
            weather_hourly_row(48, "03-11 05:00", 1.0, city=" åby"),
        ],
        air_quality=[
            air_quality_row(row_id, *value) for row_id, value in enumerate(values)
        ],
    )
    assert collect_rows(
        completeness_df.filter("date BETWEEN '2024-03-10' AND '2024-03-12'")
    ) == [
        (1, march(10), 24, 1, True),
        (1, march(11), 23, 1, False),
        (1, march(12), 0, 0, False),
    ]


def test_mean_on_band_boundary_is_assigned_to_upper_band(run):
    bands = [
        (1, "PM25", "low", 0.0, 12.0),
        (2, "PM25", "high", 12.0, None),
        (3, "O3", "any", 0.0, None),
    ]
    values = [("02-29", 11.994), ("03-01", 11.995), ("03-02", 900.0), ("03-03", 0.0)]
    readings = [air_quality_row(row_id, *value) for row_id, value in enumerate(values)]
    band_days_df = run(
        "pollutant_band_days", air_quality=readings, pollutant_bands=bands
    )
    assert collect_rows(band_days_df, "month", "band", "days", "peak_value") == [
        (date(2024, 2, 1), "low", 1, Decimal("11.99")),
        (march(1), "high", 2, 900),
        (march(1), "low", 1, 0),
    ]


def test_episode_ends_on_day_at_threshold_or_without_readings(run):
    values = [
        ("02-28", 35.01),
        ("02-29", 80.0),
        ("03-01", 80.0),
        ("03-02", 35.0),
        ("03-03", 40.0),
        ("03-05", 50.0),
    ]
    assert collect_rows(
        run(
            "pm25_episodes",
            air_quality=[air_quality_row(n, *value) for n, value in enumerate(values)],
        )
    ) == [
        ("ÅBY", date(2024, 2, 28), march(1), 3, 80, date(2024, 2, 29)),
        ("ÅBY", march(3), march(3), 1, 40, march(3)),
        ("ÅBY", march(5), march(5), 1, 50, march(5)),
    ]


def test_wide_dashboard_keeps_single_feed_days_and_drops_days_with_only_unknown_pollutants(
    run,
):
    values = [
        ("03-10", 1.0, "pm25"),
        ("03-10", 2.01, "PM25"),
        ("03-11", 7.0, "SO2"),
        ("03-12", 1.0, "NH3"),
    ]
    wide_df = run(
        "combined_daily_all_pollutants",
        weather_hourly=[
            weather_hourly_row(1, "03-09", 4.0),
            weather_hourly_row(2, "03-10", 5.0),
        ],
        air_quality=[
            air_quality_row(n, day, value, parameter=pollutant)
            for n, (day, value, pollutant) in enumerate(values)
        ],
    )
    assert collect_rows(wide_df, "date", "avg_temperature", "avg_pm25", "avg_so2") == [
        (at("03-09"), 4, None, None),
        (at("03-10"), 5, Decimal("1.51"), None),
        (at("03-11"), None, None, 7),
    ]


def test_observations_keep_zeros_and_negative_temperatures_but_drop_nulls_and_negative_pollutant_values(
    run,
):
    invalid_readings = [
        air_quality_row(2, "03-10", -0.004),
        air_quality_row(3, "03-10", 1.0, parameter=None),
    ]
    observations_df = run(
        "observations_long",
        weather_hourly=[weather_hourly_row(1, "03-10", -2.005, humidity=None)],
        air_quality=[
            air_quality_row(1, "03-10", 0.0, " Mill", "o3"),
            *invalid_readings,
        ],
    )
    assert collect_rows(
        observations_df, "source", "station_name", "measure", "value", "unit"
    ) == [
        ("air", "Mill", "O3", 0, "µg/m³"),
        ("weather", None, "precipitation", 0, "mm"),
        ("weather", None, "temperature", -2.005, "°C"),
        ("weather", None, "windspeed", 10, "km/h"),
    ]
    assert (
        observations_df.filter("source = 'air'").first().observation_key
        == hashlib.md5(b"air-1-O3").hexdigest()
    )


def test_quarantine_report_counts_rows_just_over_length_limit_once(run):
    over_limit_response = response_row(
        1,
        "03-15",
        weather_body(["2024-03-10T02:00", "soon", "later"], [1, 2, None]),
        city="C" * 101,
    )
    at_limit_response = response_row(
        2, "03-15", weather_body(["2024-03-10T02:00"], [1]), city="C" * 100
    )
    snapshots = [
        response_row(length, "03-16", aqi_body(station="s" * length, pm25=1, o3=2))
        for length in (200, 201)
    ]
    report_df = run(
        "ingest_quarantine",
        weather_payloads=[over_limit_response, over_limit_response, at_limit_response],
        aqi_payloads=snapshots,
    )
    assert collect_rows(report_df) == [
        ("air_quality", march(16), "location_too_long", 2),
        ("weather_hourly", march(15), "city_too_long", 1),
        ("weather_hourly", march(15), "null_timestamp", 1),
    ]
