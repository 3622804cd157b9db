"""Coordinate and distance functions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    lit,
    radians,
    signum,
    sin,
    sqrt,
    when,
)

from airshed.functions.columns import ColumnOrName, as_column

# Earth radius used for all distance calculations.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934
EARTH_RADIUS_KM = EARTH_RADIUS_MI * KM_PER_MILE
_EARTH_RADIUS_BY_UNIT = {"mi": EARTH_RADIUS_MI, "km": EARTH_RADIUS_KM}


def is_valid_position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check that both coordinates are non-null and in range. Never returns null."""
    in_range = as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )
    return coalesce(in_range, lit(False))


def great_circle_distance(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Compute the haversine distance, in "mi" or "km", between two points given in degrees."""
    if unit not in _EARTH_RADIUS_BY_UNIT:
        raise ValueError(
            f"unit must be one of {sorted(_EARTH_RADIUS_BY_UNIT)}, not {unit!r}"
        )
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    half_chord = sqrt(
        _haversine(lat2 - lat1) + cos_lat_product * _haversine(lon2 - lon1)
    )
    # For antipodal points, rounding error can push the value above 1, outside the domain of asin.
    # Avoid least(1, ...): it skips nulls, so missing coordinates would give half the Earth's circumference.
    return (
        2
        * _EARTH_RADIUS_BY_UNIT[unit]
        * asin(when(half_chord > 1, signum(half_chord)).otherwise(half_chord))
    )


def to_cartesian(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred x, y and z columns, in km."""
    latitude = radians(latitude)
    longitude = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(latitude)
    return {
        "x": xy_radius * cos(longitude),
        "y": xy_radius * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def chord_km(arc_km: float) -> float:
    """Convert the great-circle distance `arc_km` to a straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)
