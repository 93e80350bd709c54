"""Loading events into the landed table, and publishing them to the log.

All loads follow one pattern: select the candidate records, keep the first
version of each event, materialise those candidates once (the selection
includes decoding and would otherwise run again for every later action),
remove events the landed table already holds (an anti join on the id column
only), and only then convert times and geocode the remaining new events.  New rows are materialised (checkpointed to the shared
checkpoint folder) before they are appended, so the anti join is never
evaluated again against a table that already holds them; a rerun therefore
inserts nothing.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicentre.functions.avro import encode_framed
from epicentre.functions.timeparts import with_event_times
from epicentre.operators.dedupe import first_per_key, new_rows
from epicentre.operators.geocode import GeoIndex, reverse_geocode
from epicentre.operators.numbering import numbered
from epicentre.operators.quality import accepted_rows, rejected_rows, with_constraint_check
from epicentre.schema import LANDED_COLUMNS, RECORD_COLUMNS
from epicentre.sources.feed import flatten_features, time_window
from epicentre.sources.landed import RUN, LandedTable
from epicentre.sources.log import decode_log, read_log, run_batch, run_day, run_days_between
from epicentre.session import cut_lineage, release, stored
from epicentre.sources.tables import path_exists

DEFAULT_SCHEMA_ID = 41


def to_landed(records: DataFrame, geo: GeoIndex, extra: list[str] | None = None,
              held: list | None = None) -> DataFrame:
    """The 34 landed columns from 28-field records (times converted, geocoded)."""
    extra = extra or []
    df = with_event_times(records.select(*RECORD_COLUMNS, *extra))
    df = reverse_geocode(df, geo, held=held)
    return df.select(*LANDED_COLUMNS, *extra)


def landed_rows_of(records: DataFrame, geo: GeoIndex, extra: list[str] | None = None) -> DataFrame:
    """``to_landed``, materialised (checkpoint) with its intermediates released.

    Geocoding reads the records several times, so what they are made from,
    such as decoding and joins, is done once before.
    """
    records = stored(records.select(*RECORD_COLUMNS, *(extra or [])), "new-records")
    held: list = []
    rows = cut_lineage(to_landed(records, geo, extra, held))
    release(held)
    return rows


def append_new(spark: SparkSession, records: DataFrame, geo: GeoIndex,
               landed: LandedTable) -> DataFrame:
    """Build landed rows of ``records``, materialise, append and return them.

    A ``run_day`` of the records is stored with the rows.
    """
    fresh = landed_rows_of(records, geo, [RUN] if RUN in records.columns else None)
    landed.append(fresh)
    return fresh.select(*LANDED_COLUMNS)


def pending_messages(spark: SparkSession, log: DataFrame, landed: LandedTable) -> DataFrame:
    """The messages of all runs that have not been withdrawn from the landed table."""
    withdrawn = landed.loaded.content(spark).withdrawn
    return log.where(~run_day("timestamp").isin(*[F.lit(d).cast("date") for d in withdrawn])) if withdrawn else log


def stored_places(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of the messages stored in ``folder``; none if it holds only an interrupted write."""
    return spark.read.schema("topic string, partition int, offset bigint").parquet(folder)


def set_aside(decoded: DataFrame, folder: str) -> None:
    """Store the messages of a load that cannot be loaded, each once.

    Keeps key, value, position and ``reasons``: why the message does not
    decode, or the landed table's constraints that its record violates.  What
    an earlier attempt stored already is not stored again.
    """
    spark = decoded.sparkSession
    place = ["topic", "partition", "offset"]
    checked = with_constraint_check(decoded).where(F.col("reason").isNotNull() | ~F.col("accepted"))
    bad = checked.select(*place, "timestamp", "key", "value", "schema_id", F.when(
        F.col("reason").isNotNull(), F.array("reason")).otherwise(F.col("reasons")).alias("reasons"))
    if path_exists(spark, folder):
        bad = cut_lineage(bad.join(stored_places(spark, folder), place, "left_anti"))
    bad.write.mode("append").parquet(folder)


def log_batch_candidates(log: DataFrame, schemas: DataFrame, order: list[str],
                         rejects_dir: str | None = None) -> DataFrame:
    """Valid messages passing the load constraints, first version per event.

    The others are stored in ``rejects_dir`` when it is given.
    """
    decoded = decode_log(log, schemas).withColumn("run_day", run_day("timestamp"))
    if rejects_dir:
        decoded = stored(decoded, "decoded-messages")
        set_aside(decoded, rejects_dir)
    records = decoded.where(F.col("reason").isNull()).select(*order, *RECORD_COLUMNS)
    return first_per_key(accepted_rows(records), "event_id", order)


def load_log_batch(spark: SparkSession, log: DataFrame, schemas: DataFrame, geo: GeoIndex,
                   landed: LandedTable, day: str, rejects_dir: str | None = None) -> DataFrame:
    """Load one producer run; returns the inserted rows.

    Reads only the run's manifest offset ranges, sets aside undecodable and
    constraint-violating messages in ``rejects_dir``, keeps the lowest (partition, offset) per
    event and inserts only events the table lacks.  An empty batch or a
    missing target is no error, a rerun inserts nothing, and a run that was
    withdrawn from the table is not loaded again.
    """
    return load_messages(spark, run_batch(log, day), schemas, geo, landed, rejects_dir)


def load_messages(spark: SparkSession, batch: DataFrame, schemas: DataFrame, geo: GeoIndex,
                  landed: LandedTable, rejects_dir: str | None = None) -> DataFrame:
    """Load the messages of one run, as ``load_log_batch`` does; returns the inserted rows."""
    first = stored(log_batch_candidates(
        pending_messages(spark, batch, landed), schemas, ["partition", "offset", RUN], rejects_dir), "first-versions")
    fresh = new_rows(first, landed.ids(spark), "event_id")
    return append_new(spark, fresh, geo, landed)


def insert_if_absent(spark: SparkSession, log: DataFrame, schemas: DataFrame, geo: GeoIndex,
                     landed: LandedTable, first_day: str, last_day: str,
                     rejects_dir: str | None = None) -> DataFrame:
    """Insert first versions of runs first_day..last_day that the table lacks.

    Candidates are the first version per event (lowest partition, then
    offset) that pass the constraints.  Returns the whole table afterwards.
    """
    log = pending_messages(spark, log, landed)
    decoded = decode_log(log.where(run_days_between(first_day, last_day)), schemas).withColumn(RUN, run_day("timestamp"))
    if rejects_dir:
        decoded = stored(decoded, "decoded-messages")
        set_aside(decoded, rejects_dir)
    valid = decoded.where(F.col("reason").isNull())
    order = ["partition", "offset", RUN]
    first = first_per_key(valid.select(*order, *RECORD_COLUMNS), "event_id", order)
    candidates = cut_lineage(accepted_rows(first))
    fresh = new_rows(candidates, landed.ids(spark), "event_id")
    append_new(spark, fresh, geo, landed)
    return landed.read(spark)


def backfill(spark: SparkSession, features: DataFrame, geo: GeoIndex, landed: LandedTable,
             first_day: str, last_day: str, rejects_dir: str | None = None) -> DataFrame:
    """Load days first_day..last_day straight from the feed in one job.

    Event times in [first_day, last_day + 1 day) UTC.  Per event the row with
    the earliest feed day, then fetch time, then update time wins, as
    day-by-day runs in order would keep.  Constraint violations are written
    to ``rejects_dir`` when given.  Returns the inserted rows.
    """
    start_ms, end_ms = day_range_ms(first_day, last_day)
    flat = flatten_features(time_window(features, start_ms, end_ms))
    if rejects_dir:
        rejected_rows(flat).write.mode("append").parquet(rejects_dir)
    candidates = cut_lineage(first_per_key(
        accepted_rows(flat).select("feed_day", "fetched_at", *RECORD_COLUMNS),
        "event_id", ["feed_day", "fetched_at", "updated_time"]))
    fresh = new_rows(candidates, landed.ids(spark), "event_id")
    return append_new(spark, fresh, geo, landed)


def day_range_ms(first_day: str, last_day: str) -> tuple[int, int]:
    """Epoch milliseconds of [first_day 00:00, last_day + 1 day 00:00) UTC."""
    start = datetime.datetime.fromisoformat(first_day).replace(tzinfo=datetime.timezone.utc)
    end = (datetime.datetime.fromisoformat(last_day).replace(tzinfo=datetime.timezone.utc)
           + datetime.timedelta(days=1))
    return int(start.timestamp() * 1000), int(end.timestamp() * 1000)


# ---------------------------------------------------------------- catch-up

def completed_runs(spark: SparkSession, progress_dir: str) -> str | None:
    """Last completed run day recorded in ``progress_dir`` (None if none)."""
    if not path_exists(spark, progress_dir):
        return None
    row = spark.read.schema("run_day date").parquet(progress_dir).agg(F.max("run_day").alias("d")).first()
    return None if row["d"] is None else row["d"].isoformat()


def catch_up(spark: SparkSession, log: DataFrame, schemas: DataFrame, geo: GeoIndex,
             landed: LandedTable, progress_dir: str, last_completed: str | None,
             today: str, rejects_dir: str | None = None) -> DataFrame:
    """Load every run after the last completed one up to ``today``.

    The last completed run is the later of ``last_completed`` and what
    ``progress_dir`` records.  Runs are applied as one job that is equal to
    loading them one after another: per event the valid message of the
    earliest run wins (then partition, offset).  Progress is recorded after
    the rows are appended; a run interrupted before that is redone, and the
    anti join makes the redo insert nothing twice.  Returns inserted rows
    with their ``run_day``.
    """
    recorded = completed_runs(spark, progress_dir)
    start = max([d for d in (last_completed, recorded) if d], default=None)
    rd = run_day("timestamp")
    first_day = (datetime.date.fromisoformat(start) + datetime.timedelta(days=1)).isoformat() \
        if start else "0001-01-01"
    pending = pending_messages(spark, log, landed).where(run_days_between(first_day, today))
    first = stored(log_batch_candidates(
        pending, schemas, [RUN, "partition", "offset"], rejects_dir), "first-versions")
    fresh = new_rows(first, landed.ids(spark), "event_id")
    inserted = landed_rows_of(fresh, geo, extra=[RUN])
    landed.append(inserted)
    runs = pending.select(rd.alias(RUN)).distinct()
    runs.write.mode("append").parquet(progress_dir)
    return inserted


# ---------------------------------------------------------------- publish

def publish_window(spark: SparkSession, features: DataFrame, schemas: DataFrame,
                   start_ms: int, end_ms: int, partitions: int, log_dir: str,
                   manifest_dir: str, topic: str = "quake-events",
                   schema_id: int = DEFAULT_SCHEMA_ID) -> DataFrame:
    """Publish the feed events of [start, end) to the log as framed Avro.

    Records failing the load constraints are not published; records equal
    in all 28 fields are published once.  The partition is
    ``pmod(hash(key), partitions)``; offsets continue each partition's
    existing offsets without gaps.  The versions of an event follow each other
    by feed day, fetch time, update time and value, so that a load keeps the
    first.  A manifest for the run is written with
    first and last offset per partition, an idle partition getting an empty
    range (start = next offset, end = start - 1).  Returns the published
    messages.
    """
    flat = flatten_features(time_window(features, F.lit(start_ms), F.lit(end_ms)))
    records = accepted_rows(flat)
    registry = schemas.where(F.col("schema_id") == schema_id).select("schema_id", "schema_text")
    with_schema = records.withColumn("schema_id", F.lit(schema_id).cast("bigint")).join(
        F.broadcast(registry), "schema_id")
    with_key = with_schema.withColumn("key", F.encode("event_id", "UTF-8")) \
                          .withColumn("partition", F.pmod(F.hash("key"), F.lit(partitions)))
    framed = encode_framed(with_key, "schema_id", "schema_text", RECORD_COLUMNS,
                           ["event_id", "key", "schema_id", "partition", "feed_day", "fetched_at", "updated_time"])
    # Compared as bytes, since columns take -0.0 and 0.0 for equal.
    framed = framed.groupBy("value", "event_id", "key", "schema_id", "partition", "updated_time").agg(
        F.min(F.struct("feed_day", "fetched_at")).alias("fetched"))
    if path_exists(spark, log_dir):
        base = read_log(spark, log_dir).groupBy("partition").agg(
            (F.max("offset") + 1).alias("__next"))
    else:
        base = spark.createDataFrame([], "partition int, __next bigint")
    placed = numbered(framed, "partition", ["event_id", "fetched", "updated_time", "value"], "place")
    messages = placed.join(F.broadcast(base), "partition", "left").select(
        "event_id", "key", "schema_id", "value", F.col("partition").cast("int").alias("partition"),
        (F.coalesce("__next", F.lit(0)) + F.col("place")).alias("offset"))
    messages = cut_lineage(messages)
    (messages.select("key", "value", F.lit(topic).alias("topic"), "partition", "offset",
                     F.current_timestamp().alias("timestamp"),
                     F.lit(0).alias("timestampType"))
             .write.mode("append").parquet(log_dir))
    ranges = messages.groupBy("partition").agg(
        F.min("offset").alias("start_offset"), F.max("offset").alias("end_offset"))
    all_parts = spark.range(partitions).select(F.col("id").cast("int").alias("partition"))
    manifest = (all_parts.join(ranges, "partition", "left")
                         .join(F.broadcast(base), "partition", "left")
                         .select(F.lit(topic).alias("topic"), "partition",
                                 F.coalesce("start_offset", F.coalesce("__next", F.lit(0)))
                                  .alias("start_offset"),
                                 F.coalesce("end_offset", F.coalesce("__next", F.lit(0)) - 1)
                                  .alias("end_offset")))
    manifest.coalesce(1).write.mode("overwrite").json(window_manifest(manifest_dir, start_ms, end_ms))
    return messages


def window_manifest(manifest_dir: str, start_ms: int, end_ms: int) -> str:
    """Where the manifest of a published window lies."""
    return os.path.join(manifest_dir, f"run={start_ms}-{end_ms}")
