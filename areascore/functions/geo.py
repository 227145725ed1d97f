"""Geospatial expressions for coordinates in degrees of latitude and longitude."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from areascore.config import Anchor, Box

# The Earth's mean radius.
EARTH_RADIUS_KM = 6371.0088


def midpoint(low: Column, high: Column) -> Column:
    """Return the midpoint of a bounding box along one axis."""
    return (low + high) / 2


def in_box(lat: Column, lon: Column, box: Box) -> Column:
    """Check whether a point lies in ``box``, bounds inclusive. Null and NaN never match."""
    return lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)


def haversine_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the great-circle distance between two points in kilometres."""
    lat_term = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    half_chord = F.sqrt(
        lat_term + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * F.asin(half_chord)


def km_to_anchor(lat: Column, lon: Column, anchor: Anchor) -> Column:
    """Return the great-circle distance from a point to ``anchor`` in kilometres."""
    return haversine_km(lat, lon, F.lit(anchor.lat), F.lit(anchor.lon))


def unit_vector(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to unit-sphere ``x``, ``y`` and ``z``, avoiding pole and antimeridian edge cases."""
    phi, lam = F.radians(lat), F.radians(lon)
    return {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}


def z_order(lat: Column, lon: Column) -> Column:
    """Return a point's Z-order (Morton) code, a sort key that preserves spatial locality."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 interleaves them with zero bits.
        return F.conv(F.bin(F.floor(fraction * (2**31 - 1))), 4, 10).cast("bigint")

    return spread_bits((lat + 90) / 360) * 2 + spread_bits((lon + 180) / 360)
