"""Builders for test input rows. All API responses are synthetic."""

import json

from pyspark.sql import DataFrame

from tests.support import at, make_df


def weather_body(times, temperatures, **overrides) -> str:
    """Build a weather response body, using default values for any hourly arrays not provided."""
    hourly = {"time": times, "temperature_2m": temperatures}
    for name, default in [
        ("relative_humidity_2m", 60),
        ("windspeed_10m", 10),
        ("precipitation", 0.5),
    ]:
        hourly[name] = overrides.get(name, [default] * len(times))
    return json.dumps({"hourly": hourly})


def aqi_body(time="2024-03-10 02:00:00", station="Café 1", **pollutants) -> str:
    """Build an air-quality response body with the given pollutant values."""
    iaqi = {key: {"v": value} for key, value in pollutants.items()}
    return json.dumps(
        {
            "status": "ok",
            "data": {"city": {"name": station}, "iaqi": iaqi, "time": {"s": time}},
        }
    )


def make_responses(
    spark, *bodies, city="ÅBY", status=200, fetched="03-15", first_id=0
) -> DataFrame:
    """Build a DataFrame of raw responses with the given bodies and sequential IDs."""
    rows = [
        (row_id, city, at(fetched), None, status, body)
        for row_id, body in enumerate(bodies, first_id)
    ]
    return make_df(spark, "weather_payloads", *rows)


def weather_hourly_row(row_id, time, temperature, city="ÅBY", humidity=50.0):
    """Build a `weather_hourly` row."""
    return (row_id, at(time), city, temperature, humidity, 10.0, 0.0, at("01-01"))


def weather_batch_row(row_id, fetched, time, temperature, city="ÅBY", humidity=50.0):
    """Build a `weather_batches` row."""
    return (
        row_id,
        at(fetched),
        time and at(time),
        city,
        temperature,
        humidity,
        10.0,
        0.0,
    )


def air_quality_row(row_id, time, value, station="Mill", parameter="PM25", city="ÅBY"):
    """Build an `air_quality` row."""
    return (row_id, at(time), city, station, parameter, value, "µg/m³", at("01-01"))


def aqi_record_row(row_id, fetched, time, value, station="Mill", unit="µg/m³"):
    """Build an `aqi_records` row."""
    return (row_id, at(fetched), str(at(time)), value, "pm25", "åby", station, unit)
