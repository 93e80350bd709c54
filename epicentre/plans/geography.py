"""Bring stored geography in line with changed boundary layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicentre.functions.keys import surrogate_key
from epicentre.operators.geocode import GeoIndex, reverse_geocode
from epicentre.plans import star
from epicentre.schema import LANDED_COLUMNS
from epicentre.session import release, stored
from epicentre.sources.snapshots import SnapshotTable


def refresh_geography(spark: SparkSession, landed: SnapshotTable, geo: GeoIndex, star_dir: str) -> DataFrame:
    """Reassign country and region of all landed events; returns the events that changed.

    The landed table switches to its new content in one commit.  Then the star
    tables below ``star_dir`` are rebuilt from it; failing data tests keep no
    table from being rebuilt.  Without a change nothing is written, unless the
    star tables were left behind by an interrupted refresh, which shows in
    their locations.
    """
    held: list = []
    before = landed.read(spark).withColumnsRenamed({"country": "old_country", "region": "old_region"})
    rows = stored(reverse_geocode(before, geo, held=held), "regeocoded")
    release(held)
    same = F.col("country").eqNullSafe(F.col("old_country")) & F.col("region").eqNullSafe(F.col("old_region"))
    changed = rows.where(~same)
    if not changed.isEmpty():
        landed.replace(rows.select(*LANDED_COLUMNS))
    if not locations_match(spark, landed.read(spark), star_dir):
        star.build_star(spark, landed.read(spark), star_dir, mode="overwrite", skip_downstream=False)
    return changed.select(
        "event_id", "old_country", "old_region", surrogate_key("old_country", "old_region").alias("old_location_key"),
        F.col("country").alias("new_country"), F.col("region").alias("new_region"),
        surrogate_key("country", "region").alias("new_location_key"))


def locations_match(spark: SparkSession, landed: DataFrame, star_dir: str) -> bool:
    """Whether the stored fact places every landed event where the landed table does."""
    fact = spark.read.parquet(star.table_dir(star_dir, star.FACT)).select("event_id", F.col("location_key").alias("stored"))
    own = landed.select("event_id", surrogate_key("country", "region").alias("key"))
    return own.join(fact, "event_id", "full").where(~F.col("key").eqNullSafe(F.col("stored"))).isEmpty()
