"""Ingest a folder of saved response bodies, for users without a landing table."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from airshed.plans.ingest import ingest_aqi, ingest_weather
from airshed.plans.loading import LoadResult
from airshed.runtime import run_concurrently
from airshed.scratch import Workspace
from airshed.sources.files import StoragePath
from airshed.sources.response_files import read_responses
from airshed.sources.responses import parse_responses
from airshed.sources.warehouse import Warehouse

UNREADABLE_BODIES = "audit.unreadable_bodies"


def ingest_folder(
    warehouse: Warehouse,
    folder: str,
    run_time: datetime | None = None,
    city: str | None = None,
) -> tuple[LoadResult, LoadResult]:
    """Load the `weather` and `aqi` subfolders of `folder`. See `sources.response_files` for the layout.

    Bodies are parsed, cleaned, quarantined and merged like landed responses, so the load is
    idempotent. The `UNREADABLE_BODIES` table is then overwritten with the source file of each body
    that is not a single complete JSON object, and of each air-quality body whose city is unknown.
    """
    spark = warehouse.spark
    if not {"weather", "aqi"} & set(StoragePath(spark, folder).children()):
        raise FileNotFoundError(
            f"{folder} has neither a subfolder weather nor one named aqi"
        )

    with Workspace(spark) as workspace:

        def load_feed(
            feed: str, ingest: Callable[..., LoadResult]
        ) -> tuple[LoadResult, DataFrame]:
            responses = workspace.keep(read_responses(spark, folder, feed, city))
            return ingest(warehouse, responses, run_time), responses.withColumn(
                "feed", lit(feed)
            )

        (weather_result, weather_bodies), (aqi_result, aqi_bodies) = run_concurrently(
            spark,
            lambda: load_feed("weather", ingest_weather),
            lambda: load_feed("aqi", ingest_aqi),
        )
        warehouse.replace(
            UNREADABLE_BODIES, _find_unreadable_bodies(weather_bodies.union(aqi_bodies))
        )
    return weather_result, aqi_result


def _find_unreadable_bodies(bodies: DataFrame) -> DataFrame:
    no_city_fault = when((col("feed") == "aqi") & col("city").isNull(), "no_city")
    parsed_df = parse_responses(bodies, "status string").withColumn(
        "fault", coalesce("fault", no_city_fault)
    )
    return parsed_df.filter(col("fault").isNotNull()).select(
        "feed", "file", "payload_id", "fault"
    )
