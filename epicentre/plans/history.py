"""Every version of every event, with the time that each was valid.

The history is append-only: an update writes the whole histories of the
events that it touches, marked with its number, and the highest number of an
event counts.  Other events are neither read beyond their keys nor rewritten,
and an update that fails midway changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicentre.functions.timeparts import with_event_times
from epicentre.operators.quality import accepted_rows
from epicentre.schema import LANDED_FIELDS, RECORD_COLUMNS
from epicentre.session import stored
from epicentre.sources.log import valid_messages
from epicentre.sources.snapshots import SnapshotTable

HISTORY_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in LANDED_FIELDS if n in RECORD_COLUMNS]
    + [T.StructField("version", T.IntegerType()), T.StructField("valid_to", T.TimestampNTZType()),
       T.StructField("is_current", T.BooleanType()), T.StructField("update", T.LongType())])
HISTORY_COLUMNS = ["event_id", "version", *RECORD_COLUMNS[1:], "valid_to", "is_current"]
VERSION_KEY = ["event_id", "updated_time"]
# The order in which records were received: the landed table came first.
RECEIVED = ["received_from", "received_at", "partition", "offset"]


def history_table(folder: str) -> SnapshotTable:
    return SnapshotTable(folder, HISTORY_SCHEMA)


def landed_versions(landed: DataFrame) -> DataFrame:
    """Stored events as received versions."""
    return landed.select(*RECORD_COLUMNS, F.lit(0).alias("received_from"), F.lit(None).cast("timestamp").alias("received_at"),
                         F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"))


def logged_versions(log: DataFrame, schemas: DataFrame) -> DataFrame:
    """Messages that decode and pass the load constraints as received versions."""
    valid = accepted_rows(valid_messages(log, schemas))
    return with_event_times(valid).select(*RECORD_COLUMNS, F.lit(1).alias("received_from"),
                                          F.col("timestamp").alias("received_at"), "partition", "offset")


def current_history(spark: SparkSession, table: SnapshotTable) -> DataFrame:
    """The latest history of each event, with the number of its update."""
    rows = table.read(spark)
    latest = rows.groupBy("event_id").agg(F.max("update").alias("update"))
    return rows.join(latest, ["event_id", "update"], "left_semi")


def add_versions(spark: SparkSession, table: SnapshotTable, versions: DataFrame) -> DataFrame:
    """Add received ``versions`` to the history and return it.

    An event has one version per update time; of several records with the same
    one the first received stays, and a stored one always stays.  A version
    that arrives late takes its place by its update time.  Versions that are
    all known change nothing.
    """
    rest = [c for c in RECORD_COLUMNS if c not in VERSION_KEY]
    first = versions.groupBy(*VERSION_KEY).agg(F.min(F.struct(*RECEIVED, *rest)).alias("first")).select(
        *VERSION_KEY, *[F.col(f"first.{c}").alias(c) for c in rest])
    known = current_history(spark, table)
    fresh = stored(first.join(known.select(*VERSION_KEY), VERSION_KEY, "left_anti"), "new-versions")
    if not fresh.isEmpty():
        touched = known.join(fresh.select("event_id"), "event_id", "left_semi")
        by_time = Window.partitionBy("event_id").orderBy("updated_time")
        following = F.lead("updated_time").over(by_time)
        number = max(table.commits(spark), default=0) + 1
        table.append(touched.select(*RECORD_COLUMNS).unionByName(fresh.select(*RECORD_COLUMNS)).select(
            *RECORD_COLUMNS, F.row_number().over(by_time).alias("version"), following.alias("valid_to"),
            following.isNull().alias("is_current"), F.lit(number).cast("long").alias("update")))
    return current_history(spark, table).select(*HISTORY_COLUMNS)
