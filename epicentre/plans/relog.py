"""Move a message log to a topic with other partitions and one record schema.

The number of partitions of a topic cannot change without breaking the order
of the messages that share a key, and a log that has lived long holds records
of several schemas.  Both are put right by writing the log anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicentre.functions.avro import encode_framed
from epicentre.operators.numbering import numbered
from epicentre.session import stored
from epicentre.sources.log import MESSAGE_COLUMNS, decode_log, offset_ranges, schema_fields, write_manifests
from epicentre.sources.snapshots import SnapshotTable


def repartition_log(spark: SparkSession, log: DataFrame, schemas: DataFrame, schema_id: int, partitions: int,
                    topic: str, target: SnapshotTable, manifest_dir: str, quarantine: SnapshotTable) -> DataFrame:
    """Write every message of ``log`` that decodes to ``target``, encoded under ``schema_id``.

    Equal keys share one of ``partitions`` partitions.  In each the offsets
    follow the timestamps (then the old partition and offset) without gaps, so
    the versions of an event keep their order and a producer run stays one
    range of offsets, which a manifest per run day records.  Fields that an
    old record lacks are null.  What does not decode is kept in
    ``quarantine``.  Both tables are replaced as a whole, the log last, so a
    move that was interrupted is simply done again.

    Returns the new messages with source_partition and source_offset, their
    old place.
    """
    fields = schema_fields(schemas, schema_id)
    names = [name for name, _ in fields]
    decoded = decode_log(log, schemas, fields)
    # A record's old bytes are needed only if it cannot be decoded.
    decoded = stored(decoded.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))), "decoded-log")
    quarantine.replace(decoded.where(F.col("reason").isNotNull()).select(*MESSAGE_COLUMNS))

    registered = schemas.where(F.col("schema_id") == schema_id).select("schema_id", "schema_text")
    records = decoded.where(F.col("reason").isNull()).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "timestamp",
        "timestampType", F.pmod(F.hash("key"), F.lit(partitions)).alias("partition"),
        F.lit(schema_id).cast("bigint").alias("schema_id"), *names).join(F.broadcast(registered), "schema_id")
    framed = encode_framed(records, "schema_id", "schema_text", names, [
        "source_partition", "source_offset", "key", "timestamp", "timestampType", "partition"])
    moved = numbered(framed, "partition", ["timestamp", "source_partition", "source_offset"], "offset")
    messages = moved.withColumn("topic", F.lit(topic)).select(*MESSAGE_COLUMNS)
    write_manifests(offset_ranges(messages), manifest_dir)
    target.replace(messages)
    return moved.select("source_partition", "source_offset", "key", "value", "timestamp", "partition", "offset")
