"""Reverse geocoding: a country and a region for every event point.

Country: the country polygon containing the point (longitude-latitude
plane), else the nearest country polygon after Mollweide projection.
Region: the named region polygon containing the point, else the nearest
region (named or not) of the assigned country, else null.  The text 'nan'
counts as no name.  Exact matches beat nearest ones; ties go to the smallest
name.  Each step adds columns to the event rows, so the row count never
changes and the events are never shuffled: every polygon index is a
measured broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epicentre.functions.mollweide import with_mollweide
from epicentre.operators.geometry import (
    BandIndex, FiledEdges, band_index, canonical_edges, containing_parts, edges_of, file_edges, nearest_edges,
)
from epicentre.session import cut_lineage, keep
from epicentre.sources.layers import country_layer, region_layer

# Band heights of the containment indexes: one degree, and 2^17 m (about
# 1.2 degrees of latitude) in the projected plane.  Powers of two keep band
# numbers exact.
DEGREE_BAND = 1.0
METRE_BAND = float(2 ** 17)

SOURCE_EXACT = "exact"
SOURCE_NEAREST = "nearest"
SOURCE_NONE = "none"


def is_named(name: Column) -> Column:
    """A usable region name: neither null nor the text 'nan'."""
    return name.isNotNull() & (name != F.lit("nan"))


@dataclass
class GeoIndex:
    """Indexes built once from the two boundary layers."""

    countries: BandIndex          # degrees; payload country
    regions: BandIndex            # degrees; payload region, country; named only
    countries_m: BandIndex        # metres; payload country
    regions_m: BandIndex          # metres; group __grp (country); payload region
    country_edges_m: FiledEdges   # metres
    region_edges_m: FiledEdges    # metres; grouped by country


def _project_edges(edges: DataFrame) -> DataFrame:
    e = with_mollweide(edges, "x1", "y1", "mx1", "my1")
    e = with_mollweide(e, "x2", "y2", "mx2", "my2")
    keep = [c for c in edges.columns if c not in ("x1", "y1", "x2", "y2")]
    return canonical_edges(e.select(
        *keep, F.col("mx1").alias("x1"), F.col("my1").alias("y1"),
        F.col("mx2").alias("x2"), F.col("my2").alias("y2")))


def build_index(admin0: DataFrame, admin1: DataFrame, materialize: bool = True) -> GeoIndex:
    """Parse both layers and build the containment and distance indexes.

    With ``materialize`` the containment indexes are checkpointed too and their
    size measured once, so lookups reuse them without rebuilding or measuring.
    The layers are bounded (administrative boundaries), so the indexes are
    small next to the event tables.
    """
    countries = country_layer(admin0)
    regions = region_layer(admin1)
    c_edges = edges_of(countries, ["shape_id", "country"])
    r_edges = edges_of(regions, ["shape_id", "country", "region"])
    c_edges_m = _project_edges(c_edges)
    r_edges_m = _project_edges(r_edges).withColumnRenamed("country", "__grp")
    index = GeoIndex(
        countries=band_index(c_edges, ["country"], DEGREE_BAND),
        regions=band_index(r_edges.where(is_named(F.col("region"))),
                           ["region", "country"], DEGREE_BAND),
        countries_m=band_index(c_edges_m, ["country"], METRE_BAND),
        regions_m=band_index(r_edges_m, ["region"], METRE_BAND, group_cols=["__grp"]),
        country_edges_m=file_edges(c_edges_m, "country"),
        region_edges_m=file_edges(r_edges_m, "region", "__grp"),
    )
    if materialize:
        index.countries = index.countries.materialized()
        index.regions = index.regions.materialized()
        index.countries_m = index.countries_m.materialized()
        index.regions_m = index.regions_m.materialized()
    return index


def exact_country(points: DataFrame, index: GeoIndex, lon: str, lat: str,
                  out: str = "country_exact") -> DataFrame:
    """Add the smallest name among countries containing the point."""
    df = containing_parts(points, index.countries, lon, lat, "__hits")
    return df.withColumn(out, F.array_min(F.col("__hits").getField("country"))).drop("__hits")


def exact_region(points: DataFrame, index: GeoIndex, lon: str, lat: str,
                 out: str = "region_exact", out_country: str = "region_exact_country") -> DataFrame:
    """Add the containing named region (smallest name, then country)."""
    df = containing_parts(points, index.regions, lon, lat, "__hits")
    best = F.array_min(F.transform("__hits", lambda h: F.struct(
        h.region.alias("region"), h.country.alias("country"))))
    return (df.withColumn("__best", best)
              .withColumn(out, F.col("__best.region"))
              .withColumn(out_country, F.col("__best.country"))
              .drop("__hits", "__best"))


def _pick(hits: Column, payload: str, best: Column) -> Column:
    """Closest of: projected containment hits (distance 0) and the best edge."""
    inside = F.transform(hits, lambda h: F.struct(
        F.lit(0.0).alias("d"), h[payload].isNull().alias("null_name"),
        h[payload].alias("name")))
    return F.array_min(F.concat(inside, F.array(best)))


def nearest_country(points: DataFrame, index: GeoIndex, mx: str, my: str, need: Column,
                    out: str = "country_nearest", out_d: str = "country_nearest_m",
                    held: list | None = None, places: DataFrame | None = None) -> DataFrame:
    """Add the nearest country by projected planar distance (0 inside)."""
    df = containing_parts(points, index.countries_m, mx, my, "__hits")
    df = df.withColumn("__hits", F.when(need, F.col("__hits")).otherwise(F.array()))
    df = nearest_edges(df, index.country_edges_m, mx, my, need, out="__best", held=held,
                       places=places)
    pick = _pick(F.col("__hits"), "country", F.col("__best"))
    return (df.withColumn("__pick", F.when(need, pick))
              .withColumn(out, F.col("__pick.name"))
              .withColumn(out_d, F.col("__pick.d"))
              .drop("__hits", "__best", "__pick"))


def nearest_region(points: DataFrame, index: GeoIndex, mx: str, my: str, country: str,
                   need: Column, out: str = "region_nearest",
                   out_d: str = "region_nearest_m", held: list | None = None) -> DataFrame:
    """Add the nearest region of the point's own country (named or not).

    Equal distances go to the smallest name, unnamed last; a winning 'nan'
    becomes null.  No region in that country: null name and distance.
    """
    df = points.withColumn("__grp", F.col(country))
    df = containing_parts(df, index.regions_m, mx, my, "__hits")
    df = df.withColumn("__hits", F.when(need, F.col("__hits")).otherwise(F.array()))
    df = nearest_edges(df, index.region_edges_m, mx, my, need, group_col="__grp", out="__best", held=held)
    pick = _pick(F.col("__hits"), "region", F.col("__best"))
    name = F.col("__pick.name")
    return (df.withColumn("__pick", F.when(need, pick))
              .withColumn(out, F.when(is_named(name), name))
              .withColumn(out_d, F.col("__pick.d"))
              .drop("__hits", "__best", "__pick", "__grp"))


def geocode_detail(points: DataFrame, index: GeoIndex, lon: str = "longitude",
                   lat: str = "latitude", checkpoint: bool = False,
                   held: list | None = None) -> DataFrame:
    """All geocoding columns added to the event rows.

    Adds country_exact, country_nearest, country_nearest_m, country,
    country_source, region_exact, region_exact_country, region_nearest,
    region_nearest_m, region and region_source.  The rows are persisted
    after the country stage, since the region search reads them twice;
    persisted frames are recorded in ``held`` so the caller can release
    them once it has materialised its result.
    """
    df = with_mollweide(points, lon, lat, "__mx", "__my")
    places = df.select("__mx", "__my")
    df = exact_country(df, index, lon, lat)
    df = nearest_country(df, index, "__mx", "__my", F.col("country_exact").isNull(), held=held, places=places)
    df = (df.withColumn("country", F.coalesce("country_exact", "country_nearest"))
            .withColumn("country_source", F.when(F.col("country_exact").isNotNull(), SOURCE_EXACT)
                        .when(F.col("country_nearest").isNotNull(), SOURCE_NEAREST)))
    df = exact_region(df, index, lon, lat)
    df = cut_lineage(df) if checkpoint else keep(df, held)
    df = nearest_region(df, index, "__mx", "__my", "country", F.col("region_exact").isNull(),
                        held=held)
    df = (df.withColumn("region", F.coalesce("region_exact", "region_nearest"))
            .withColumn("region_source", F.when(F.col("region_exact").isNotNull(), SOURCE_EXACT)
                        .when(F.col("region_nearest").isNotNull(), SOURCE_NEAREST)
                        .otherwise(SOURCE_NONE)))
    return df.drop("__mx", "__my")


def reverse_geocode(points: DataFrame, index: GeoIndex, lon: str = "longitude",
                    lat: str = "latitude", checkpoint: bool = False,
                    held: list | None = None) -> DataFrame:
    """The event rows with ``country`` and ``region`` set (replacing any)."""
    base = points.drop("country", "region")
    detail = geocode_detail(base, index, lon, lat, checkpoint, held)
    return detail.select(*base.columns, "country", "region")
