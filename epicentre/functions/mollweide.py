"""Mollweide equal-area projection as Spark column expressions.

Sphere of radius R = 6378137 m, central meridian 0.  For latitude phi the
auxiliary angle u solves u + sin u = pi sin phi (Snyder, Map Projections: A
Working Manual, 1987); then x = (2 sqrt 2 / pi) R lambda cos(u/2) and
y = sqrt 2 R sin(u/2).  Newton's method runs a fixed number of steps inside
one ``aggregate`` expression, so it stays a single JVM-side projection.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6378137.0
NEWTON_STEPS = 6


def _aux_angle(lat_deg: Column) -> Column:
    phi = F.radians(lat_deg)
    target = F.lit(math.pi) * F.sin(phi)
    # Start near the answer: a series start at low latitudes, the polar
    # expansion above 60 degrees where the derivative 1 + cos u vanishes.
    polar = F.signum(phi) * (F.lit(math.pi) - F.pow(
        F.lit(6 * math.pi) * (F.lit(1.0) - F.abs(F.sin(phi))), F.lit(1.0 / 3.0)))
    start = F.when(F.abs(lat_deg) > 60, polar).otherwise(F.lit(math.pi / 2) * F.sin(phi))
    refined = F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)),
        start,
        lambda u, _i: F.when(
            F.lit(1.0) + F.cos(u) > F.lit(1e-15),
            u - (u + F.sin(u) - target) / (F.lit(1.0) + F.cos(u)),
        ).otherwise(u),
    )
    pole = F.abs(lat_deg) >= 90
    return F.when(pole, F.signum(phi) * F.lit(math.pi)).otherwise(refined)


def mollweide_x(lon_deg: Column | str, lat_deg: Column | str) -> Column:
    lon = F.col(lon_deg) if isinstance(lon_deg, str) else lon_deg
    lat = F.col(lat_deg) if isinstance(lat_deg, str) else lat_deg
    u = _aux_angle(lat)
    x = F.lit(2 * math.sqrt(2) / math.pi * EARTH_RADIUS_M) * F.radians(lon) * F.cos(u / 2)
    return F.when(F.abs(lat) >= 90, F.lit(0.0)).otherwise(x)


def mollweide_y(lat_deg: Column | str) -> Column:
    lat = F.col(lat_deg) if isinstance(lat_deg, str) else lat_deg
    return F.lit(math.sqrt(2) * EARTH_RADIUS_M) * F.sin(_aux_angle(lat) / 2)


def with_mollweide(df, lon_deg: str, lat_deg: str, x_name: str = "x",
                   y_name: str = "y"):
    """Add projected x and y columns, solving for the auxiliary angle once.

    The Newton iteration stays one ``aggregate`` expression: unrolled into
    successive projections, the optimizer may inline the steps into each
    other and the expression tree grows geometrically with the step count.
    """
    aux = "__mollweide_u"
    lon, lat = F.col(lon_deg), F.col(lat_deg)
    df = df.withColumn(aux, _aux_angle(lat))
    u = F.col(aux)
    x = F.lit(2 * math.sqrt(2) / math.pi * EARTH_RADIUS_M) * F.radians(lon) * F.cos(u / 2)
    x = F.when(F.abs(lat) >= 90, F.lit(0.0)).otherwise(x)
    y = F.lit(math.sqrt(2) * EARTH_RADIUS_M) * F.sin(u / 2)
    return df.withColumn(x_name, x).withColumn(y_name, y).drop(aux)
