"""A small set of input tables in which nearly every row is an edge case.

All data is synthetic, including the malformed JSON and the error pages.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.sources.tables import SCHEMAS
from tests.support import at

CITIES = [
    "ÅBY",
    "ÅBY",
    " åby ",
    "Åby",
    "PORT L'EAU",
    "PORT L'EAU",
    "\tÅBY",
    "",
    "É" * 100,
    "É" * 101,
]
STATIONS = [
    "Mill 1",
    "Mill 1",
    " Mill 1",
    "Mill 1\xa0",
    "東駅",
    "",
    "  ",
    "\t",
    "s" * 201,
    None,
]
PARAMETERS = [
    "PM25",
    "PM25",
    "PM25",
    "pm25",
    " pm25",
    "PM10",
    "O3",
    "NO2",
    "CO",
    "bc",
    "",
    "p" * 51,
    None,
]
UNITS = ["µg/m³", "µg/m³", "ppb", "PPB", "", "u" * 21, None]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.004,
    1.005,
    -1.005,
    2.675,
    1e16,
    -99.9,
    200.0,
    10.0,
]
EDGE_CASE_ELEMENTS = [
    None,
    "12.5",
    "-",
    "",
    "NaN",
    "Infinity",
    "7d",
    "1e1",
    1.005,
    -2.675,
    True,
    [1],
    {"v": 1},
]
# Covers New York's DST gap, a leap day, times not on the hour, and both reporting period boundaries.
TIMES = [
    *(at("03-10 00:00") + timedelta(hours=hours) for hours in range(5)),
    *(at("02-25 23:00") + timedelta(days=days) for days in range(19)),
    at("03-10 02:30:15.250000"),
    at("03-09 23:59:59.999999"),
    at("01-01 00:00") - timedelta(hours=1),
    at("03-22 00:00"),
]
FETCH_TIMES = [
    at("03-10 02:10"),
    at("03-15 06:00"),
    at("03-15 06:00"),
    at("03-16 23:59:59"),
]
BAD_TIME_TEXTS = [
    None,
    "",
    "n/a",
    "2024-02-30{}01:00:00",
    "2024-03-10{}24:00:00",
    "2024-3-1{}1:00:00",
    "2024-03-10",
]
BAD_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    "{}",
    "<html>Try later</html>",
    '{"hourly": 3, "data": "x"}',
]
URLS = [
    None,
    "",
    "a.example",
    "a.example?id=1",
    "HTTPS://a.example/",
    "android-app://a.example/x/",
    "https://a.example:8080/p/q#top",
    "http://a.example/?uid=7&utm_source=&utm_medium=x#f",
    "https://a.example/go?to=http://b.example/c&id=1id=2",
    "a.example?next=/p?q",
]
POSITIONS = [
    *[(10.0, 179.9995), (10.0, -179.9998), (10.0003, -179.9992), (10.2, 179.9)],
    *[(89.9996, 10.0), (89.9997, -160.0), (0.0, 0.0), (0.0, 0.0), (0.3, 0.1)],
    *[(None, 3.0), (-999.0, -999.0), (math.nan, 0.0), (5.0, 180.5)],
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to `folder`. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table. Ids are unique, except for exact duplicates in the landing tables."""
    rng = random.Random(seed)
    pick = rng.choice

    def make_number():
        return (
            pick(EDGE_CASE_NUMBERS)
            if rng.random() < 0.3
            else round(rng.uniform(0, 110), 3)
        )

    def make_measures():
        return [make_number() for _ in range(4)]

    def make_element():
        return (
            pick(EDGE_CASE_ELEMENTS)
            if rng.random() < 0.3
            else round(rng.uniform(-5, 40), 3)
        )

    def make_time_string(separator, precisions):
        if rng.random() < 0.2:
            text = pick(BAD_TIME_TEXTS)
            return text and text.format(separator)
        return pick(TIMES).isoformat(separator, pick(precisions))

    def serialize_with_corruption(document):
        text = json.dumps(document, ensure_ascii=rng.random() < 0.5)
        return pick(
            [
                text[:-1],
                text[: len(text) // 2],
                text + "}",
                text + text,
                pick(BAD_BODIES),
                *[text] * 15,
            ]
        )

    def make_weather_body():
        def pick_length():
            return pick([6, 6, 6, 6, 5, 7])

        names = [
            "temperature_2m",
            "relative_humidity_2m",
            "windspeed_10m",
            "precipitation",
        ]
        hourly = {
            name: [make_element() for _ in range(pick_length())] for name in names
        }
        hourly["time"] = [
            make_time_string("T", ["minutes", "seconds"]) for _ in range(pick_length())
        ]
        if rng.random() < 0.2:
            hourly[pick(list(hourly))] = pick([None, [], "none", {"a": [1]}])
        return serialize_with_corruption({"elevation": 3, "hourly": hourly})

    def make_aqi_body():
        data = {
            "city": pick(
                [*({"name": name} for name in STATIONS), {}, None, "somewhere"]
            ),
            "iaqi": {
                key: pick([{"v": make_element()}] * 5 + [{}, 5, None])
                for key in ["pm25", "t", "o3", "no2", "PM10"]
            },
            "time": pick([{"s": make_time_string(" ", ["seconds"])}] * 8 + [{}, None]),
        }
        return serialize_with_corruption(
            {
                "data": pick([data] * 9 + ["No such place"]),
                "status": pick(["ok"] * 8 + ["OK", "error", None]),
            }
        )

    def make_responses(cities, make_body):
        statuses = [200] * 10 + [500, None]
        return [
            (
                n,
                pick(cities),
                pick(FETCH_TIMES),
                pick(URLS),
                pick(statuses),
                make_body(),
            )
            for n in range(120)
        ]

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    def pick_or_none(choices):
        return pick([*choices, None])

    weather_keys = sorted({(pick(TIMES), pick(CITIES)) for _ in range(300)})
    return {
        "weather_hourly": [
            (3 * n - 5, *key, *make_measures(), pick_or_none(TIMES))
            for n, key in enumerate(weather_keys)
        ],
        "air_quality": [
            (
                n,
                pick(TIMES),
                pick(CITIES),
                pick(STATIONS),
                pick(PARAMETERS),
                make_number(),
                pick(UNITS),
                pick_or_none(TIMES),
            )
            for n in rng.sample(range(2_200), 2_000)
        ],
        "weather_payloads": add_duplicates(
            make_responses([*CITIES, None], make_weather_body)
        ),
        "aqi_payloads": add_duplicates(
            make_responses(
                ["åby", "port-l'eau", "-åby\n", "", "é" * 101], make_aqi_body
            )
        ),
        "weather_batches": add_duplicates(
            [
                (
                    n,
                    pick(FETCH_TIMES),
                    pick_or_none(TIMES[:12]),
                    pick_or_none(CITIES),
                    *make_measures(),
                )
                for n in range(200)
            ]
        ),
        "aqi_records": add_duplicates(
            [
                (
                    n,
                    pick(FETCH_TIMES),
                    make_time_string(" ", ["seconds"]),
                    make_number(),
                    pick(PARAMETERS),
                )
                + (pick_or_none(CITIES), pick(STATIONS), pick(UNITS))
                for n in range(1_500)
            ]
        ),
        "weather_archive": add_duplicates(
            [
                (
                    pick_or_none([*CITIES, "old town"]),
                    pick_or_none(TIMES),
                    make_number(),
                    make_number(),
                    pick_or_none(["55", "61.5", "n/a", "NaN"]),
                )
                + (pick_or_none([True, False]), pick_or_none(FETCH_TIMES))
                for _ in range(600)
            ]
        ),
        "cities": [
            (
                n,
                pick(CITIES[:6]),
                None,
                *pick(POSITIONS),
                pick_or_none([True, True, False]),
            )
            for n in range(20)
        ],
        "stations": [
            (n, pick_or_none(range(23)), pick(STATIONS), *pick(POSITIONS), pick(URLS))
            for n in range(60)
        ],
        "sensor_periods": [
            (
                n,
                pick([1, 2, 3]),
                pick_or_none(["O3"]),
                pick_or_none(TIMES[:6]),
                pick_or_none(TIMES[:6]),
            )
            for n in range(80)
        ],
        "pollutant_bands": [
            (1, "PM25", "low", None, 10.0),
            (2, "PM25", "middle", 10.0, 60.0),
            (3, "PM25", None, 50.0, None),
            (4, None, "any", None, None),
            (5, "O3", "any", None, None),
        ],
    }
