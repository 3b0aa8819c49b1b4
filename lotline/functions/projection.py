"""Lambert conformal conic projection, based on Snyder, "Map Projections: A Working Manual" (1987), chapter 15."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coordinate systems where x is longitude and y is latitude. They differ by less than the layers' accuracy.
GEOGRAPHIC_SRIDS = (4269, 4326)


@dataclass(frozen=True)
class ConicProjection:
    """A projection with two standard parallels. Angles are in degrees and lengths are in map units."""

    srid: int
    semi_major_axis: float
    inverse_flattening: float
    standard_parallels: tuple[float, float]
    origin_latitude: float
    central_meridian: float
    false_easting: float
    false_northing: float

    @property
    def _eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    def _isometric_latitude(self, latitude: float) -> float:
        sin_lat = math.sin(math.radians(latitude))
        return math.atanh(sin_lat) - self._eccentricity * math.atanh(
            self._eccentricity * sin_lat
        )

    def _parallel_radius(self, latitude: float) -> float:
        lat_rad = math.radians(latitude)
        return (
            self.semi_major_axis
            * math.cos(lat_rad)
            / math.sqrt(1 - (self._eccentricity * math.sin(lat_rad)) ** 2)
        )

    def _cone(self) -> tuple[float, float, float]:
        """Return the cone constant ``n``, the projected radius of the equator and the y coordinate of the apex."""
        lat1, lat2 = self.standard_parallels
        n = math.log(self._parallel_radius(lat1) / self._parallel_radius(lat2)) / (
            self._isometric_latitude(lat2) - self._isometric_latitude(lat1)
        )
        equator_radius = (
            self._parallel_radius(lat1)
            / n
            * math.exp(n * self._isometric_latitude(lat1))
        )
        apex_y = self.false_northing + equator_radius * math.exp(
            -n * self._isometric_latitude(self.origin_latitude)
        )
        return n, equator_radius, apex_y

    def project(self, point: Column) -> Column:
        """Convert a longitude/latitude point to projected coordinates."""
        n, equator_radius, apex_y = self._cone()
        sin_lat = F.sin(F.radians(point["y"]))
        isometric_lat = F.atanh(sin_lat) - self._eccentricity * F.atanh(
            self._eccentricity * sin_lat
        )
        radius = equator_radius * F.exp(-n * isometric_lat)
        angle = n * F.radians(point["x"] - self.central_meridian)
        x = self.false_easting + radius * F.sin(angle)
        y = apex_y - radius * F.cos(angle)
        return F.struct(x.alias("x"), y.alias("y"))

    def unproject(self, point: Column) -> Column:
        """Convert a projected point to ``[longitude, latitude]`` using a series accurate to 1e-9 degrees."""
        n, equator_radius, apex_y = self._cone()
        dx = point["x"] - self.false_easting
        dy = apex_y - point["y"]
        conformal_lat = F.atan(F.sinh(F.log(equator_radius / F.hypot(dx, dy)) / n))
        e2 = self._eccentricity**2
        coefficients = (
            e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360,
            7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520,
            7 * e2**3 / 120 + 81 * e2**4 / 1120,
            4279 * e2**4 / 161280,
        )
        latitude = sum(
            (c * F.sin(2 * k * conformal_lat) for k, c in enumerate(coefficients, 1)),
            conformal_lat,
        )
        return F.array(
            F.degrees(F.atan2(dx, dy) / n) + self.central_meridian, F.degrees(latitude)
        )


# EPSG:2256 on the GRS 80 ellipsoid, in international feet.
STATE_PLANE = ConicProjection(
    srid=2256,
    semi_major_axis=6378137 / 0.3048,
    inverse_flattening=298.257222101,
    standard_parallels=(49.0, 45.0),
    origin_latitude=44.25,
    central_meridian=-109.5,
    false_easting=1968503.937,
    false_northing=0.0,
)
