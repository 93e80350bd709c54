"""Messages that could not be loaded, kept until they can be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicentre.operators.dedupe import first_per_key, new_rows
from epicentre.operators.geocode import GeoIndex
from epicentre.operators.quality import with_constraint_check
from epicentre.plans.load import append_new
from epicentre.schema import LOG_SCHEMA, RECORD_COLUMNS
from epicentre.session import stored
from epicentre.sources.landed import LandedTable
from epicentre.sources.log import MESSAGE_COLUMNS, decode_log
from epicentre.sources.snapshots import SnapshotTable

PLACE = ["partition", "offset"]


def quarantine_table(folder: str) -> SnapshotTable:
    return SnapshotTable(folder, LOG_SCHEMA)


def replay(spark: SparkSession, quarantine: SnapshotTable, schemas: DataFrame, geo: GeoIndex,
           landed: LandedTable) -> DataFrame:
    """Try all messages of one topic's quarantine again; returns (partition, offset, event_id, outcome).

    'undecodable' and 'rejected' messages (those that violate the landed
    table's constraints) stay.  The earliest message of an event that the
    landed table lacks is 'loaded'; the others are 'present'.  Both leave the
    quarantine once the new rows are stored, so a replay that was interrupted
    in between finds its events present and loads nothing twice.
    """
    decoded = stored(with_constraint_check(decode_log(quarantine.read(spark), schemas)), "replayed")
    loadable = decoded.where(F.col("reason").isNull() & F.col("accepted"))
    order = ["timestamp", *PLACE]
    first = first_per_key(loadable.select(*order, *RECORD_COLUMNS), "event_id", order)
    fresh = stored(new_rows(first, landed.ids(spark), "event_id"), "replayed-events")
    loaded = fresh.select(*PLACE, F.lit(True).alias("loaded"))
    outcome = (F.when(F.col("reason").isNotNull(), "undecodable").when(~F.col("accepted"), "rejected")
                .when(F.col("loaded"), "loaded").otherwise("present"))
    result = stored(decoded.join(loaded, PLACE, "left").withColumn("outcome", outcome), "replay-outcomes")
    if not fresh.isEmpty():
        append_new(spark, fresh, geo, landed)
    if not result.where(F.col("outcome").isin("loaded", "present")).isEmpty():
        quarantine.replace(result.where(F.col("outcome").isin("undecodable", "rejected")).select(*MESSAGE_COLUMNS))
    return result.select(*PLACE, "event_id", "outcome")
