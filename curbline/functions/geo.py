"""Geospatial helpers: points in degrees, bounding boxes and great-circle distances."""

from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, lit, radians, sin, sqrt

from curbline.functions.numeric import bin_index, is_finite

EARTH_RADIUS_KM = 6371.0

End = Literal["pickup", "dropoff"]
ENDS: tuple[End, End] = ("pickup", "dropoff")


class Point(NamedTuple):
    """A pair of coordinate columns."""

    longitude: Column
    latitude: Column

    @classmethod
    def of(cls, end: End | None = None) -> "Point":
        """Reference a trip endpoint's columns, or by default ``longitude`` and ``latitude``."""
        prefix = f"{end}_" if end else ""
        return cls(col(f"{prefix}longitude"), col(f"{prefix}latitude"))

    @classmethod
    def at(cls, longitude: float, latitude: float) -> "Point":
        """Create a point from literal coordinates."""
        return cls(lit(longitude), lit(latitude))

    def named(self, prefix: str) -> tuple[Column, Column]:
        """Alias the coordinates as ``PREFIX_longitude`` and ``PREFIX_latitude``."""
        longitude, latitude = self
        return longitude.alias(f"{prefix}_longitude"), latitude.alias(
            f"{prefix}_latitude"
        )

    def is_known(self) -> Column:
        """Check whether both coordinates are finite."""
        return is_finite(self.longitude) & is_finite(self.latitude)

    def cell(self, width: float) -> tuple[Column, Column]:
        """Return the point's column and row in a grid whose cells are ``width`` degrees wide."""
        return bin_index(self.longitude, width), bin_index(self.latitude, width)

    def in_space(self) -> tuple[Column, Column, Column]:
        """Convert to Earth-centered Cartesian coordinates in kilometers."""
        longitude = radians(self.longitude)
        latitude = radians(self.latitude)
        xy_radius = EARTH_RADIUS_KM * cos(latitude)
        return (
            xy_radius * cos(longitude),
            xy_radius * sin(longitude),
            EARTH_RADIUS_KM * sin(latitude),
        )


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive longitude and latitude bounds."""

    west: float
    east: float
    south: float
    north: float

    def contains(self, point: Point) -> Column:
        """Check whether the point is within bounds. Never true for a null or NaN coordinate."""
        in_longitude_range = point.longitude.between(self.west, self.east)
        return in_longitude_range & point.latitude.between(self.south, self.north)


def great_circle_km(start: Point, end: Point) -> Column:
    """Compute the haversine distance in kilometers. Null and NaN coordinates propagate."""
    cos_product = cos(radians(start.latitude)) * cos(radians(end.latitude))
    hav_longitude = _haversine(end.longitude - start.longitude)
    hav_angle = _haversine(end.latitude - start.latitude) + cos_product * hav_longitude
    # abs() guards against floating-point error pushing the term above 1 for antipodal points.
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(hav_angle), sqrt(F.abs(1 - hav_angle)))


def _haversine(degrees: Column) -> Column:
    return sin(radians(degrees) / 2) ** 2
