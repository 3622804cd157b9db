"""Spatial analysis of air-quality stations: distances to cities and clustering into sites."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from airshed.functions.geo import great_circle_distance, is_valid_position
from airshed.operators.joins import lookup_join
from airshed.operators.spatial import cluster_by_distance, nearest_within


def distances_to_city(stations: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute each station's distance to its city centre; null unless both have valid coordinates."""
    is_valid = is_valid_position("latitude", "longitude")
    city_centres = cities.filter(is_valid).select(
        "city_id", struct("latitude", "longitude").alias("centre")
    )
    coords = ("latitude", "longitude", "centre.latitude", "centre.longitude")
    return lookup_join(stations, city_centres, ["city_id"]).select(
        "station_id",
        "city_id",
        *(
            when(is_valid, great_circle_distance(*coords, unit)).alias(
                f"distance_{unit}"
            )
            for unit in ("mi", "km")
        ),
    )


def find_nearest_city(
    stations: DataFrame, cities: DataFrame, max_km: float = 50.0
) -> DataFrame:
    """Find each station's nearest active city by coordinates only, for use when names and ids are unreliable."""
    candidates = _select_coordinates(cities.filter("is_active"), "city_id")
    nearest = nearest_within(
        _select_coordinates(stations, "station_id"), candidates, max_km
    )
    return nearest.withColumnsRenamed(
        {"id": "station_id", "nearest_id": "nearest_city_id"}
    )


def station_sites(stations: DataFrame, link_km: float = 0.1) -> DataFrame:
    """Cluster stations into sites by transitively linking those within `link_km` of each other."""
    sites = cluster_by_distance(_select_coordinates(stations, "station_id"), link_km)
    return sites.withColumnsRenamed(
        {"id": "station_id", "cluster_id": "site_id", "cluster_size": "site_size"}
    )


def _select_coordinates(df: DataFrame, id_column: str) -> DataFrame:
    return df.select(col(id_column).alias("id"), "latitude", "longitude")
