"""Pack documents into shards that are balanced in several measures at once.

Documents with equal texts form a group and travel together.  Groups are
gathered into parcels, a fixed number of them by hash; a group too large for
a parcel becomes parcels of its own.  The parcels, each a vector of bytes,
tokens and rows, are then packed largest first: each goes to the shard where
its vector has the largest dot product with the capacity still left.  The
driver packs parcels only, so its work does not grow with the documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicentre.session import stored

# Parcels per shard that ordinary groups are hashed into.
PARCELS_PER_SHARD = 400
MEASURES = ["bytes", "tokens", "rows"]
# How much each measure counts in the dot product: even sizes matter most.
IMPORTANCE = np.array([16.0, 1.0, 1.0])


def pack(parcels: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every parcel; ``parcels`` has one row of measures each."""
    total = parcels.sum(axis=0)
    share = parcels / np.where(total > 0, total, 1)
    left = np.full((shards, share.shape[1]), 1 / shards)
    result = np.zeros(len(parcels), np.int64)
    for n in np.argsort(-share.max(axis=1), kind="stable"):
        result[n] = np.argmax(left @ (IMPORTANCE * share[n]))
        left[result[n]] -= share[n]
    return result


def sharded(docs: DataFrame, shards: int, row_bytes: int = 16, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text in UTF-8 bytes (null: none) plus ``row_bytes``;
    ``slot`` numbers the documents of a shard from 0 without gaps.  Equal
    texts share a shard unless their group exceeds a whole shard's capacity in
    some measure; such a group is dealt in even parts, else no balance could
    hold.  Null and empty texts are groups like any other.  Equal rows
    and rows without an id are documents of their own.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + row_bytes).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text, F.crc32(text.cast("binary"))).alias("group"),
        (F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1).cast("long").alias("tokens")), "shard-sizes")
    measures = [F.sum("size").alias("bytes"), F.sum("tokens").alias("tokens"),
                F.count(F.lit(1)).alias("rows")]
    total = narrow.agg(*measures).first()
    parcels = shards * PARCELS_PER_SHARD
    groups = narrow.groupBy("group").agg(*measures)
    weight = F.greatest(*[F.col(m) * parcels / max(total[m] or 0, 1) for m in MEASURES])
    # Groups over 8 parcels' share, at most 3/8 as many as there are parcels.
    large = groups.where(weight > 8).select(
        "group", F.when(weight <= PARCELS_PER_SHARD, 1).otherwise(
            F.ceil(4 * weight / PARCELS_PER_SHARD)).cast("int").alias("parts"))
    placed = narrow.join(F.broadcast(large), "group", "left").withColumn(
        "parcel", F.when(F.col("parts").isNull(), F.pmod("group", F.lit(parcels))).otherwise(
            F.xxhash64("group", F.pmod(F.xxhash64("id"), "parts")))) \
        .withColumn("own", F.col("parts").isNotNull())
    table = placed.groupBy("own", "parcel").agg(*measures).orderBy("own", "parcel").toPandas()
    where = pack(table[MEASURES].to_numpy(float), shards) if len(table) else np.zeros(0, np.int64)
    table["shard"] = where
    table["before"] = table.groupby("shard")["rows"].cumsum() - table["rows"]
    plan = spark.createDataFrame(
        [(bool(o), int(p), int(s), int(b)) for o, p, s, b in
         table[["own", "parcel", "shard", "before"]].itertuples(index=False)],
        "own boolean, parcel long, shard int, before long")
    order = Window.partitionBy("own", "parcel").orderBy("id", "crc")
    return placed.join(F.broadcast(plan), ["own", "parcel"]).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("before") + F.row_number().over(order) - 1).alias("slot"))
