"""Where events got lost on their way from the feed through the log to the landed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicentre.operators.quality import with_constraint_check
from epicentre.sources.log import decode_log

# What the rows of an event add up to.
COUNTS = ["feature_rows", "messages"]
MARKS = ["publishable", "decodes", "loadable", "landed"]


def event_losses(records: DataFrame, log: DataFrame, schemas: DataFrame, landed: DataFrame) -> DataFrame:
    """(event_id, outcome, feature_rows, messages) for every event of the feed or the log.

    ``records`` are flattened feed features.  A message that decodes counts
    for its record's event, any other for its key.  The outcome is how far
    the event came: 'landed', 'waiting' in the log to be loaded, 'rejected'
    by the landed table's constraints, 'undecodable', 'unpublished' though the
    log would take it, or 'unpublishable'.  All rows meet in one aggregate,
    which adds up within each task first, so that an event with very many
    messages burdens no single one.
    """
    decodes = F.col("reason").isNull()
    fed = with_constraint_check(records).select("event_id", F.lit(1).alias("feature_rows"), F.col("accepted").alias("publishable"))
    sent = with_constraint_check(decode_log(log, schemas)).select(
        F.when(decodes, F.col("event_id")).otherwise(F.make_valid_utf8(F.col("key").cast("string"))).alias("event_id"),
        F.lit(1).alias("messages"), decodes.alias("decodes"), (decodes & F.col("accepted")).alias("loadable"))
    stored = landed.select("event_id", F.lit(True).alias("landed"))
    rows = fed.unionByName(sent, allowMissingColumns=True).unionByName(stored, allowMissingColumns=True)
    events = rows.groupBy("event_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS],
        *[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in MARKS])
    outcome = (F.when(F.col("landed"), "landed").when(F.col("loadable"), "waiting").when(F.col("decodes"), "rejected")
                .when(F.col("messages") > 0, "undecodable").when(F.col("publishable"), "unpublished")
                .otherwise("unpublishable"))
    return events.where((F.col("feature_rows") > 0) | (F.col("messages") > 0)).select(
        "event_id", outcome.alias("outcome"), *COUNTS)
