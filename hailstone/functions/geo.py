"""Distances between points, represented as structs of ``lon`` and ``lat`` in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hailstone.functions.values import ColumnOrName, as_column

# Radius of the spherical Earth model used for distances, in statute miles.
EARTH_RADIUS_MILES = 3958.747716


def has_finite_coordinates(point: ColumnOrName) -> Column:
    """Check that both coordinates are finite. Spark orders NaN above infinity, so NaN fails too."""
    point = as_column(point)
    return (F.abs(point["lon"]) < math.inf) & (F.abs(point["lat"]) < math.inf)


def great_circle_miles(
    start: ColumnOrName, end: ColumnOrName, radius: float = EARTH_RADIUS_MILES
) -> Column:
    """Compute the haversine distance; null if any coordinate is null or not finite."""
    start, end = as_column(start), as_column(end)

    def haversine(axis: str) -> Column:
        return F.pow(F.sin((F.radians(end[axis]) - F.radians(start[axis])) / 2), 2)

    cos_lat_product = F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"]))
    half_chord = F.sqrt(F.abs(haversine("lat") + cos_lat_product * haversine("lon")))
    miles = 2 * radius * F.asin(F.least(half_chord, F.lit(1.0)))
    return F.when(has_finite_coordinates(start) & has_finite_coordinates(end), miles)
