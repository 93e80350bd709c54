"""Country and region boundary layers as named multipolygons.

A layer row holds GeoJSON coordinate text.  ``from_json`` parses it straight
into ``array<array<array<array<double>>>>`` (part, ring, vertex, [lon, lat]);
a Polygon's text is wrapped in one more bracket first so both geometry types
land in the same column type.  Rings that do not repeat their first vertex
at the end are closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

LAYER_COUNTRY = "country"
LAYER_REGION = "region"


def parse_geometry(geometry_type: Column, coordinates: Column) -> Column:
    """MultiPolygon column from a geometry type and its coordinate text."""
    text = F.when(geometry_type == "Polygon", F.concat(F.lit("["), coordinates, F.lit("]"))) \
            .otherwise(coordinates)
    parsed = F.from_json(text, MULTIPOLYGON)
    return F.transform(parsed, lambda rings: F.transform(rings, _close_ring))


def _close_ring(ring: Column) -> Column:
    first = F.element_at(ring, 1)
    last = F.element_at(ring, -1)
    return F.when((F.size(ring) > 0) & ~(first == last),
                  F.concat(ring, F.array(first))).otherwise(ring)


def country_layer(admin0: DataFrame) -> DataFrame:
    """(layer, shape_id, country, region, geometry) of country shapes."""
    return admin0.select(
        F.lit(LAYER_COUNTRY).alias("layer"), "shape_id",
        F.col("admin").alias("country"), F.lit(None).cast("string").alias("region"),
        parse_geometry(F.col("geometry_type"), F.col("coordinates")).alias("geometry"))


def region_layer(admin1: DataFrame) -> DataFrame:
    """(layer, shape_id, country, region, geometry) of region shapes.

    Names are kept as they are: no trimming, case kept, the text 'nan' kept.
    """
    return admin1.select(
        F.lit(LAYER_REGION).alias("layer"), "shape_id",
        F.col("admin").alias("country"), F.col("name").alias("region"),
        parse_geometry(F.col("geometry_type"), F.col("coordinates")).alias("geometry"))


def boundary_layers(admin0: DataFrame, admin1: DataFrame) -> DataFrame:
    """Both layers in one table of named multipolygons."""
    return country_layer(admin0).unionByName(region_layer(admin1))
