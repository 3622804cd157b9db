"""Geospatial distance queries for stations and cities."""

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import stations
from airshed.queries.sql_fragments import distance_miles, has_valid_coordinates
from airshed.sources.tables import read_table


def geo_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each station to its city centre."""
    return stations.distances_to_city(
        read_table(spark, data_dir, "stations"), read_table(spark, data_dir, "cities")
    )


GEO_DISTANCES_SQL = f"""
SELECT station_id, s.city_id,
       if({has_valid_coordinates("s")} AND {has_valid_coordinates("c")}, {distance_miles("s", "c")}, NULL) AS distance_mi,
       distance_mi * 1.60934 AS distance_km
FROM stations s LEFT JOIN cities c ON s.city_id = c.city_id
"""


def nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest active city within 50 km of each station."""
    return stations.find_nearest_city(
        read_table(spark, data_dir, "stations"), read_table(spark, data_dir, "cities")
    )


NEAREST_CITY_SQL = f"""
WITH measured AS (
    SELECT station_id, c.city_id AS nearest_city_id, {distance_miles("s", "c")} * 1.60934 AS distance_km
    FROM stations s JOIN cities c ON c.latitude BETWEEN s.latitude - 1 AND s.latitude + 1
    WHERE c.is_active AND {has_valid_coordinates("s")} AND {has_valid_coordinates("c")})
SELECT station_id, nearest_city_id, distance_km
FROM stations LEFT JOIN (SELECT * FROM measured WHERE distance_km <= 50) USING (station_id)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY distance_km, nearest_city_id) = 1
"""


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into sites using connected components, linking stations at most 100 m apart."""
    return stations.station_sites(read_table(spark, data_dir, "stations"))


STATION_SITES_SQL = f"""
WITH RECURSIVE links AS (
    SELECT a.station_id AS here, b.station_id AS there
    FROM stations a JOIN stations b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE {has_valid_coordinates("a")} AND {has_valid_coordinates("b")} AND {distance_miles("a", "b")} * 1.60934 <= 0.1),
reachable(station_id, here) AS (
    SELECT station_id, station_id FROM stations
    UNION SELECT station_id, there FROM reachable JOIN links USING (here))
SELECT station_id, min(here) AS site_id, count(*) AS site_size FROM reachable GROUP BY 1
"""
