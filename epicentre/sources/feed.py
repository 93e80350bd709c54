"""The GeoJSON event feed: scan, time window and flattening.

The feed arrives either as landed feature rows (one feature per row, Parquet)
or as raw GeoJSON documents holding a ``features`` array.  Both are read with
an explicit schema, so a missing property is null instead of an error and no
schema inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicentre.schema import FEED_PROPERTIES_SCHEMA, FEED_PROPERTY_OF, FEED_SCHEMA, RECORD_FIELDS
from epicentre.session import stored
from epicentre.sources.tables import path_exists

_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("properties", FEED_PROPERTIES_SCHEMA),
        T.StructField("geometry", FEED_SCHEMA["geometry"].dataType),
    ]))),
])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed features (Parquet), one feature per row."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_feed_documents(spark: SparkSession, path: str) -> DataFrame:
    """(document, text) of every file in a folder of raw feed responses."""
    return spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("document"),
                                                        F.col("value").alias("text"))


def ingest_documents(docs: DataFrame, unreadable_dir: str) -> DataFrame:
    """The 28 record fields of every feature in readable documents (document, text).

    A document that is no complete, valid JSON or has no array of features is
    stored whole in ``unreadable_dir``, once however often it is ingested, and
    gives no row.  Missing fields are null and unknown ones ignored; numbers
    that are not finite become null.
    """
    spark = docs.sparkSession
    parsed = stored(docs.select("document", "text", F.from_json("text", _DOCUMENT_SCHEMA).alias("parsed"),
                                F.try_parse_json("text").isNotNull().alias("valid")), "feed-documents")
    readable = F.col("valid") & F.col("parsed.features").isNotNull()
    known = (spark.read.schema("document string").parquet(unreadable_dir) if path_exists(spark, unreadable_dir)
             else spark.createDataFrame([], "document string"))
    bad = parsed.where(~F.coalesce(readable, F.lit(False))).select("document", "text")
    stored(bad.join(known, "document", "left_anti"), "unreadable-documents").write.mode("append").parquet(unreadable_dir)
    rows = parsed.where(readable).select(F.explode("parsed.features").alias("f")).select(
        "f.id", "f.properties", "f.geometry", F.lit(None).alias("feed_day"), F.lit(None).alias("fetched_at"))
    flat = flatten_features(rows)
    return flat.select(*[F.when(~F.isnan(n) & (F.abs(n) != float("inf")), F.col(n)).alias(n)
                         if isinstance(t, T.DoubleType) else F.col(n) for n, t in RECORD_FIELDS])


def time_window(features: DataFrame, start_ms: Column | int, end_ms: Column | int) -> DataFrame:
    """Features whose event time lies in [start, end), epoch milliseconds."""
    t = F.col("properties.time")
    return features.where((t >= start_ms) & (t < end_ms))


def flatten_features(features: DataFrame) -> DataFrame:
    """The 28 record fields, plus ``feed_day`` and ``fetched_at``.

    Properties are renamed to record names and the coordinate array is split
    into longitude, latitude and depth; a short array or a null geometry
    gives nulls (``get`` never throws on a missing element).  Values are not
    trimmed, recased or rounded.
    """
    coords = F.col("geometry.coordinates")
    cols = []
    for name, dtype in RECORD_FIELDS:
        if name == "event_id":
            cols.append(F.col("id").cast(dtype).alias(name))
        elif name in FEED_PROPERTY_OF:
            cols.append(F.col("properties").getField(FEED_PROPERTY_OF[name]).cast(dtype).alias(name))
        else:
            index = ("longitude", "latitude", "depth").index(name)
            cols.append(F.get(coords, index).cast(dtype).alias(name))
    return features.select(*cols, "feed_day", "fetched_at")
