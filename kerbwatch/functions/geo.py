"""Column expressions for coordinates and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbwatch.functions.numbers import clamp

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_195.0


def has_position(lat: str, lon: str) -> Column:
    """Check for a GPS fix: neither coordinate is null, NaN or 0. Never returns null."""
    return F.expr(
        " AND ".join(
            f"{c} IS NOT NULL AND {c} != 0 AND NOT isnan({c})" for c in (lat, lon)
        )
    )


def is_valid_coordinate(lat: str, lon: str) -> Column:
    """Check that both coordinates are in range. Nulls follow SQL three-valued logic."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def great_circle_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the haversine distance between two positions, in metres."""
    lat_term = F.sin(F.radians(F.col(lat2) - F.col(lat1)) / 2)
    lon_term = F.sin(F.radians(F.col(lon2) - F.col(lon1)) / 2)
    haversine = (
        lat_term**2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term**2
    )
    # For antipodal points, rounding error can push the sum above 1, where asin returns NaN.
    half_angle = F.nanvl(F.asin(F.sqrt(haversine)), F.pi() / 2)
    return half_angle * (2 * EARTH_RADIUS_M)


def to_ecef_m(lat: str, lon: str) -> tuple[Column, Column, Column]:
    """Convert to ECEF x, y, z in metres, avoiding edge cases at the poles and antimeridian."""
    axis_distance = F.cos(F.radians(lat)) * EARTH_RADIUS_M
    return (
        axis_distance * F.cos(F.radians(lon)),
        axis_distance * F.sin(F.radians(lon)),
        F.sin(F.radians(lat)) * EARTH_RADIUS_M,
    )


def metres_per_degree_east(lat: Column | str) -> Column:
    """Return the length in metres of one degree of longitude at the given latitude."""
    return F.cos(F.radians(lat)) * METRES_PER_DEGREE


def project_onto_segment(
    x: Column, y: Column, dx: Column, dy: Column
) -> tuple[Column, Column]:
    """Project the origin onto a segment; return the fraction along it (0 to 1) and the distance.

    The segment runs from (``x``, ``y``) to (``x + dx``, ``y + dy``) and may have zero length.
    """
    projected = F.try_divide(-(x * dx + y * dy), dx * dx + dy * dy)
    fraction = clamp(projected, 0.0, 1.0)
    return fraction, F.sqrt((x + fraction * dx) ** 2 + (y + fraction * dy) ** 2)
