"""Geospatial distances and postal code conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import cos, expr, radians, sin, sqrt

from flatmarket.functions.numeric import double_sql

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 111.0
# Longitude and latitude of the city centre.
CITY_CENTER = (2.3384444444444446, 48.86152777777778)


def haversine_km(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Return the great-circle distance in kilometres between two points given in degrees."""
    sin_half_dlat = f"sin(radians({lat_b} - {lat_a}) / 2)"
    sin_half_dlon = f"sin(radians({lon_b} - {lon_a}) / 2)"
    haversine = f"pow({sin_half_dlat}, 2) + cos(radians({lat_a})) * cos(radians({lat_b})) * pow({sin_half_dlon}, 2)"
    return expr(
        f"asin(sqrt(least(greatest({haversine}, 0D), 1D))) * {2 * EARTH_RADIUS_KM}D"
    )


def unit_vector(longitude: str, latitude: str) -> tuple[Column, Column, Column]:
    """Convert coordinates to a 3D unit vector, which avoids edge cases at the poles and the antimeridian."""
    lon = radians(longitude)
    lat = radians(latitude)
    return cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)


def squared_degrees_to(longitude: float, latitude: float) -> Column:
    """Return the squared Euclidean distance from each row's coordinates to a fixed point, in squared degrees."""
    dlon = f"(longitude - {double_sql(longitude)})"
    dlat = f"(latitude - {double_sql(latitude)})"
    return expr(f"{dlon} * {dlon} + {dlat} * {dlat}")


def planar_distance_km(longitude: float, latitude: float) -> Column:
    """Return the planar distance in kilometres, without latitude correction, as the saved models expect."""
    return sqrt(squared_degrees_to(longitude, latitude)) * KM_PER_DEGREE


def insee_to_postal(code: Column) -> Column:
    """Convert a district's INSEE code to its postal code by zeroing the hundreds digit, e.g. 75104 to 75004."""
    return code - code % 1000 + code % 100
