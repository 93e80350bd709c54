"""Publish the curated catalogue: every real event once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicentre.operators.geocode import GeoIndex, reverse_geocode
from epicentre.operators.same_events import same_events
from epicentre.session import release, stored
from epicentre.sources.snapshots import SnapshotTable

# Taken from the row that stands for an event, after its id.
VALUES = ["event_time", "updated_time", "magnitude", "magnitude_type", "longitude", "latitude", "depth", "place",
          "event_type", "status"]


def release_catalogue(spark: SparkSession, rows: DataFrame, geo: GeoIndex, folder: str) -> DataFrame:
    """Write the release made of ``rows`` to the snapshot table in ``folder`` and return it.

    ``rows`` holds the newest version of every event id, with ``ids``, the
    ids listed with it.  Rows that report the same event become one: the row
    updated last that is not 'deleted', the smallest id among equals.  An
    event whose rows are all deleted is left out; nothing else removes one.
    ``reported_ids`` lists all its rows.  Country and region are those of the
    present layers.  Readers see the earlier release until this one is whole.
    """
    rows = stored(rows.select("event_id", "ids", *VALUES), "release-rows")
    groups = same_events(rows).select("event_id", "group_id")
    # The smallest of these is the newest row, so a group is reduced before it is shuffled.
    age = -F.unix_micros(F.col("updated_time").cast("timestamp"))
    newest = F.min(F.when(~F.col("status").eqNullSafe("deleted"), F.struct(age.alias("age"), "event_id", *VALUES)))
    events = (rows.join(groups, "event_id").groupBy("group_id")
                  .agg(newest.alias("row"), F.sort_array(F.collect_list("event_id")).alias("reported_ids"))
                  .where(F.col("row").isNotNull())
                  .select("row.event_id", "reported_ids", *[f"row.{c}" for c in VALUES]))
    held: list = []
    placed = reverse_geocode(stored(events, "released-events"), geo, held=held)
    table = SnapshotTable(folder, placed.schema)
    table.replace(placed)
    release(held)
    return table.read(spark)
