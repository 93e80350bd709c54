"""Keep the landed table current from the log as an unbounded stream.

The log is read with Structured Streaming from its earliest offsets (a file
stream over the Parquet log here; a Kafka stream with a broker).  Each
micro-batch is handled in ``foreachBatch``: bad frames go to a quarantine
folder, valid messages passing the load constraints are reduced to the first
version per event (earliest timestamp, then partition, offset), events the
landed table already holds are dropped, and the rest is geocoded and
appended.  Progress lives in the checkpoint location, so a restarted query
resumes after the last committed micro-batch; a micro-batch that is replayed
after a failure finds its events already loaded and inserts nothing twice.

A long backlog is better read a few files at a time, but files come in any
order, and the first version of an event may lie in the last one.
``load_backlog`` therefore only holds what each micro-batch finds, and loads
the first version of every event once all files are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicentre.operators.dedupe import first_per_key, new_rows
from epicentre.operators.geocode import GeoIndex
from epicentre.operators.quality import accepted_rows
from epicentre.plans.load import append_new, pending_messages, set_aside
from epicentre.schema import LOG_SCHEMA, RECORD_COLUMNS, RECORD_FIELDS
from epicentre.sources.landed import RUN, LandedTable
from epicentre.sources.log import decode_log, run_day
from epicentre.session import cut_lineage
from epicentre.sources.snapshots import SnapshotTable
from epicentre.sources.tables import is_single_file


ORDER = ["timestamp", "partition", "offset"]
HELD_SCHEMA = T.StructType([LOG_SCHEMA[c] for c in ORDER] + [T.StructField(n, t) for n, t in RECORD_FIELDS])


def first_versions(spark: SparkSession, batch: DataFrame, schemas: DataFrame, landed: LandedTable,
                   quarantine_dir: str) -> DataFrame:
    """The first loadable version of each event in a micro-batch; the other messages are set aside."""
    decoded = cut_lineage(decode_log(pending_messages(spark, batch, landed), schemas))
    set_aside(decoded, quarantine_dir)
    valid = decoded.where(F.col("reason").isNull())
    return first_per_key(accepted_rows(valid.select(*ORDER, *RECORD_COLUMNS)), "event_id", ORDER)


def load_versions(spark: SparkSession, first: DataFrame, geo: GeoIndex, landed: LandedTable) -> None:
    """Append the events that the landed table lacks."""
    fresh = new_rows(first, landed.ids(spark), "event_id")
    append_new(spark, fresh.withColumn(RUN, run_day("timestamp")), geo, landed)


def log_stream(spark: SparkSession, log_path: str, max_files: int | None = None) -> DataFrame:
    """The log as a stream of its files, at most ``max_files`` in a micro-batch."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_single_file(spark, log_path):
        # A file stream watches a folder; a single-file log is watched through
        # its folder, restricted to that file's name.
        reader = reader.option("pathGlobFilter", os.path.basename(log_path))
        log_path = os.path.dirname(log_path)
    return reader.parquet(log_path)


def start_log_stream(spark: SparkSession, log_path: str, schemas: DataFrame, geo: GeoIndex,
                     landed: LandedTable, checkpoint_dir: str, quarantine_dir: str,
                     available_now: bool = True):
    """Start the streaming load; returns the StreamingQuery.

    With ``available_now`` the query processes everything present and stops,
    which is how a scheduled run uses it; otherwise it keeps running.
    """
    def handle(batch: DataFrame, _batch_id: int) -> None:
        load_versions(spark, first_versions(spark, batch, schemas, landed, quarantine_dir), geo, landed)

    writer = (log_stream(spark, log_path).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def held_versions(folder: str) -> SnapshotTable:
    """Versions read from a backlog and not loaded yet."""
    return SnapshotTable(folder, HELD_SCHEMA)


def load_backlog(spark: SparkSession, log_path: str, schemas: DataFrame, geo: GeoIndex, landed: LandedTable,
                 checkpoint_dir: str, quarantine_dir: str, held: SnapshotTable, max_files: int) -> None:
    """Read all new files of the log, ``max_files`` at a time, then load the first version of every event.

    If it is stopped, the next call reads the remaining files and loads what
    was held before as well; a version held or loaded twice counts once.  Once
    it has returned, ``start_log_stream`` can go on from the same checkpoint.
    """
    def handle(batch: DataFrame, _batch_id: int) -> None:
        held.append(first_versions(spark, batch, schemas, landed, quarantine_dir))

    (log_stream(spark, log_path, max_files).writeStream.foreachBatch(handle)
     .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination())
    first = cut_lineage(first_per_key(held.read(spark), "event_id", ORDER))
    load_versions(spark, first, geo, landed)
    held.replace(first.limit(0))


def stream_dirs(work_dir: str) -> dict[str, str]:
    """Checkpoint, quarantine and target folders of a streaming load."""
    return {name: os.path.join(work_dir, name)
            for name in ("checkpoint", "quarantine", "landed")}
