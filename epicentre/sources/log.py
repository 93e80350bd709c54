"""The keyed message log: frames, decoding, manifests and bounded scans.

The log has the columns of a Kafka topic read (key, value, topic, partition,
offset, timestamp, timestampType).  Offline it is a Parquet table; with a
broker, ``read_kafka`` gives the same shape.  A producer run is the UTC
calendar day of a message's timestamp; its manifest holds the first and last
offset per partition, both inclusive.
"""

from __future__ import annotations

import datetime
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicentre.functions.avro import (
    REASON_MAGIC, REASON_SCHEMA, decode_framed, frame_is_well_formed, frame_schema_id,
    spark_fields,
)
from epicentre.functions.timeparts import utc_date
from epicentre.operators.sizing import maybe_broadcast
from epicentre.schema import LOG_SCHEMA, RECORD_FIELDS
from epicentre.session import stored

MESSAGE_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The log stored as Parquet, read with its fixed schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", ending_offsets: str = "latest",
               options: dict[str, str] | None = None) -> DataFrame:
    """Bounded read of a Kafka topic (needs the Kafka connector on the classpath).

    Offsets are the JSON texts ``manifest_offsets_json`` produces.
    """
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("endingOffsets", ending_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*MESSAGE_COLUMNS)


def run_day(ts: Column | str = "timestamp") -> Column:
    """The producer run a message belongs to: UTC date of its timestamp."""
    return utc_date(ts)


def run_days_between(first_day: str, last_day: str, ts: str = "timestamp") -> Column:
    """Messages of runs first_day..last_day, as timestamp bounds.

    Plain comparisons on the timestamp column reach the Parquet scan as
    pushed filters, unlike a condition on the derived run day.
    """
    start = datetime.datetime.fromisoformat(first_day).replace(tzinfo=datetime.timezone.utc)
    end = (datetime.datetime.fromisoformat(last_day).replace(tzinfo=datetime.timezone.utc)
           + datetime.timedelta(days=1))
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end))


# ---------------------------------------------------------------- decoding

def with_frame(log: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add schema_id, frame_error ('magic', 'schema' or null) and writer, the schema to read the body with.

    The registry side is a broadcast after its size is measured (it holds
    one row per registered schema version).
    """
    registry = schemas.select(F.col("schema_id").alias("__sid"), F.col("schema_text").isNotNull().alias("__known"))
    registry, _ = maybe_broadcast(registry)
    framed = log.withColumn("schema_id", frame_schema_id(F.col("value")))
    joined = framed.join(registry, F.col("schema_id") == F.col("__sid"), "left").drop("__sid")
    error = (F.when(~frame_is_well_formed(F.col("value")), F.lit(REASON_MAGIC))
              .when(~F.coalesce("__known", F.lit(False)), F.lit(REASON_SCHEMA)))
    return joined.withColumn("frame_error", error).withColumn(
        "writer", F.when(F.col("frame_error").isNull(), F.col("schema_id"))).drop("__known")


def decode_log(log: DataFrame, schemas: DataFrame,
               reader_fields: list[tuple[str, T.DataType]] | None = None,
               passthrough: list[str] | None = None) -> DataFrame:
    """Every message with ``reason`` (null when valid) and decoded fields.

    Checks run in order: frame ('magic'), registry ('schema'), then the
    record body ('record').  The body is decoded only for messages passing
    the first two checks.  Fields resolve by name against ``reader_fields``
    (default: the 28 event record fields).
    """
    reader_fields = RECORD_FIELDS if reader_fields is None else reader_fields
    passthrough = MESSAGE_COLUMNS if passthrough is None else passthrough
    framed = with_frame(log, schemas)
    decoded = decode_framed(framed, "value", "writer", schemas, reader_fields,
                            passthrough + ["schema_id", "frame_error"])
    reason = F.coalesce("frame_error", "decode_error")
    names = [n for n, _ in reader_fields]
    return decoded.select(*passthrough, "schema_id", reason.alias("reason"), *names)


def valid_messages(log: DataFrame, schemas: DataFrame,
                   reader_fields: list[tuple[str, T.DataType]] | None = None) -> DataFrame:
    """Decoded messages that pass all checks (see ``decode_log``)."""
    return decode_log(log, schemas, reader_fields).where(F.col("reason").isNull()).drop("reason")


def quarantined_messages(log: DataFrame, schemas: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the first failed check."""
    framed = with_frame(log, schemas)
    checked = decode_framed(framed, "value", "writer", schemas, [],
                            ["partition", "offset", "key", "schema_id", "frame_error"])
    reason = F.coalesce("frame_error", "decode_error")
    return checked.where(reason.isNotNull()).select(
        "partition", "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("event_key"),
        "schema_id", reason.alias("reason"))


def schema_fields(schemas: DataFrame, schema_id: int) -> list[tuple[str, T.DataType]]:
    """Spark fields of one registered schema (a single small registry row)."""
    row = schemas.where(F.col("schema_id") == schema_id).select("schema_text").first()
    if row is None:
        raise KeyError(f"schema {schema_id} is not registered")
    return spark_fields(row["schema_text"])


# ---------------------------------------------------------------- manifests

def offset_ranges(log: DataFrame) -> DataFrame:
    """Per (run_day, topic, partition): first and last offset and the count.

    Every message counts, valid or not.  Partial aggregation keeps the
    shuffle to one row per partition and run per task.
    """
    return (log.groupBy(run_day("timestamp").alias("run_day"), "topic", "partition")
               .agg(F.min("offset").alias("start_offset"), F.max("offset").alias("end_offset"),
                    F.count(F.lit(1)).alias("messages")))


def write_manifests(ranges: DataFrame, path: str) -> None:
    """One manifest folder per run day (JSON rows), replacing only those days."""
    (ranges.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("run_day").json(path))


def read_manifest(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """Manifest rows (run_day, topic, partition, start_offset, end_offset, messages)."""
    schema = T.StructType([
        T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()), T.StructField("end_offset", T.LongType()),
        T.StructField("messages", T.LongType()), T.StructField("run_day", T.DateType()),
    ])
    df = spark.read.schema(schema).json(path)
    return df.where(F.col("run_day") == F.lit(day).cast("date")) if day else df


def scan_bounds(log: DataFrame, day: str) -> DataFrame:
    """Per (topic, partition) of the log: [starting, ending) offsets of run ``day``.

    A partition idle on that day gets an empty range at its next offset, the
    count of its messages stamped before the end of the day.
    """
    d = F.lit(day).cast("date")
    rd = run_day("timestamp")
    agg = log.groupBy("topic", "partition").agg(
        F.min(F.when(rd == d, F.col("offset"))).alias("first"),
        F.max(F.when(rd == d, F.col("offset"))).alias("last"),
        F.count(F.when(rd <= d, F.lit(1))).alias("before_end"))
    return agg.select(
        "topic", "partition",
        F.coalesce("first", "before_end").alias("starting_offset"),
        F.coalesce(F.col("last") + 1, F.col("before_end")).alias("ending_offset"))


def bounds_json(bounds: DataFrame) -> tuple[str, str]:
    """Kafka ``startingOffsets`` and ``endingOffsets`` texts for a bounded read.

    The bounds table has one row per partition, so it is small by nature.
    """
    start: dict[str, dict[str, int]] = {}
    end: dict[str, dict[str, int]] = {}
    for row in bounds.collect():
        start.setdefault(row["topic"], {})[str(row["partition"])] = row["starting_offset"]
        end.setdefault(row["topic"], {})[str(row["partition"])] = row["ending_offset"]
    return json.dumps(start), json.dumps(end)


def bounded_scan(log: DataFrame, manifest: DataFrame) -> DataFrame:
    """Messages whose offset lies in a manifest range of their partition.

    Semi join, so a message inside two overlapping ranges appears once.  The
    manifest (one row per partition and run) is computed once and broadcast
    after measuring it.  Its lowest and highest partition and offset, four
    numbers whatever its length, are pushed into the scan, so that Parquet
    skips row groups outside them.
    """
    ranges = stored(manifest.select(
        F.col("topic").alias("__t"), F.col("partition").alias("__p"),
        F.col("start_offset").alias("__s"), F.col("end_offset").alias("__e")), "manifest")
    edge = ranges.agg(F.min("__p").alias("p0"), F.max("__p").alias("p1"),
                      F.min("__s").alias("s"), F.max("__e").alias("e")).first()
    log = log.where(F.lit(False)) if edge["p0"] is None else log.where(
        F.col("partition").between(edge["p0"], edge["p1"]) & F.col("offset").between(edge["s"], edge["e"]))
    ranges, _ = maybe_broadcast(ranges)
    cond = ((log["topic"] == ranges["__t"]) & (log["partition"] == ranges["__p"])
            & log["offset"].between(ranges["__s"], ranges["__e"]))
    return log.join(ranges, cond, "left_semi")


def run_batch(log: DataFrame, day: str) -> DataFrame:
    """Messages of one producer run, through that run's manifest ranges.

    The offset ranges come from the log's own timestamps; the bounded scan
    then reads exactly those offsets, which is what a Kafka read with the
    manifest's offsets returns.
    """
    manifest = offset_ranges(log.where(run_days_between(day, day)))
    return bounded_scan(log, manifest)
