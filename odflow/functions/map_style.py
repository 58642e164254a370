"""Map styling of a flow line: width, arrow position, size and heading, as Column expressions.

Geometry is planar in degrees; points are (lat, lon).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line width range and arrow constants of the map.
MIN_WIDTH = 0.5
MAX_WIDTH = 8.0
ARROW_FRACTION = 0.8
ARROW_SCALE = 1.5
ARROW_MIN_SIZE = 4.0
ARROW_MAX_SIZE = 12.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flow_width(count: Column | str = "count", max_count: Column | str = "max_count") -> Column:
    """max(0.5, 8 ln(1 + count) / ln(1 + max_count)): log-scaled, the largest flow gets 8."""
    return F.greatest(
        F.lit(MIN_WIDTH),
        F.lit(MAX_WIDTH) * F.log1p(_c(count).cast("double")) / F.log1p(_c(max_count).cast("double")),
    )


def arrow_position(origin: Column | str, dest: Column | str, t: float = ARROW_FRACTION) -> Column:
    """origin + t (dest - origin), for one coordinate."""
    o = _c(origin)
    return o + F.lit(float(t)) * (_c(dest) - o)


def arrow_size(width: Column | str = "width") -> Column:
    """1.5 times the line width, clamped to [4, 12]."""
    return F.least(
        F.lit(ARROW_MAX_SIZE), F.greatest(F.lit(ARROW_MIN_SIZE), F.lit(ARROW_SCALE) * _c(width))
    )


def arrow_angle(
    origin_lat: Column | str = "origin_lat",
    origin_lon: Column | str = "origin_lon",
    dest_lat: Column | str = "dest_lat",
    dest_lon: Column | str = "dest_lon",
) -> Column:
    """Planar heading in degrees, north 0, east 90, south 180, west -90: atan2(dlon, dlat)."""
    return F.degrees(F.atan2(_c(dest_lon) - _c(origin_lon), _c(dest_lat) - _c(origin_lat)))
