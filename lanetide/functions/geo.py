"""Geohash and great-circle expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asin,
    cos,
    floor,
    getbit,
    least,
    lit,
    position,
    radians,
    reverse,
    sin,
    split,
    sqrt,
    struct,
)

# The standard geohash base32 alphabet; each character's index is its five-bit value.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
EARTH_RADIUS_KM = 6371.0


def is_geohash(text: Column) -> Column:
    return text.isNotNull() & text.rlike(rf"^[{GEOHASH_ALPHABET}]+\z")


def geohash_centre(geohash: Column) -> Column:
    """Decode a valid geohash of any length into a struct with the `lat` and `lon` of its centre.

    Each character selects a sub-cell in an 8x4 grid, with the axes swapped at each level.
    Folding from the last character to the first therefore needs neither bit strings nor a length limit.
    """

    def decode_char(acc: Column, char: Column) -> Column:
        code = position(char, lit(GEOHASH_ALPHABET)) - 1
        bits = [getbit(code, lit(i)) for i in range(5)]
        major_offset = (bits[4] * 4 + bits[2] * 2 + bits[0] + acc["across"]) / 8
        minor_offset = (bits[3] * 2 + bits[1] + acc["along"]) / 4
        return struct(major_offset.alias("along"), minor_offset.alias("across"))

    def to_degrees(offsets: Column) -> Column:
        return struct(
            (offsets["across"] * 180 - 90).alias("lat"),
            (offsets["along"] * 360 - 180).alias("lon"),
        )

    cell_centre = struct(lit(0.5).alias("along"), lit(0.5).alias("across"))
    return aggregate(reverse(split(geohash, "")), cell_centre, decode_char, to_degrees)


def great_circle_km(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    hav_angle = haversine(to_lat - lat) + cos(radians(lat)) * cos(
        radians(to_lat)
    ) * haversine(to_lon - lon)
    return asin(sqrt(least(hav_angle, lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def spatial_grid_cell(lat: Column, lon: Column, cell_size_km: float) -> Column:
    """Return the (x, y, z) indices of a point's cell in an Earth-centred cubic grid.

    Points within `cell_size_km` of each other fall in the same or adjacent cells, including at the poles and
    across the date line.
    """
    lat_rad, lon_rad = radians(lat), radians(lon)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return array(
        *(
            floor(component * (EARTH_RADIUS_KM / cell_size_km))
            for component in unit_vector
        )
    )
