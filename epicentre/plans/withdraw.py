"""Take a faulty producer run back out of the landed table and the star schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicentre.operators.dedupe import first_per_key
from epicentre.operators.geocode import GeoIndex
from epicentre.operators.quality import accepted_rows
from epicentre.operators.sizing import maybe_broadcast
from epicentre.plans import star
from epicentre.plans.load import landed_rows_of, pending_messages
from epicentre.schema import RECORD_COLUMNS
from epicentre.session import stored
from epicentre.sources.landed import RUN, LandedTable
from epicentre.sources.log import run_day, valid_messages
from epicentre.sources.tables import path_exists


def withdraw_run(spark: SparkSession, log: DataFrame, schemas: DataFrame, geo: GeoIndex, landed: LandedTable,
                 day: str, star_dir: str) -> DataFrame:
    """Undo the load of run ``day``; returns what became of each event that it had inserted.

    An event that later runs delivered again gets the row that the earliest of
    them would have inserted ('replaced'); the others are gone ('removed').
    Only the rows of that run are exchanged, in one commit, which also keeps
    the run from being loaded again.  Then the star tables are rebuilt from
    the landed table.  A second call finds nothing to do, or finishes the star
    tables if the first was interrupted before.
    """
    taken = stored(landed.loaded.read(spark, wanted=lambda run: run == day), "withdrawn-rows")
    # Decoded before the events are chosen, as it is the record that says which event a message is about.
    later = pending_messages(spark, log, landed).where(run_day("timestamp") > F.lit(day).cast("date"))
    events, _ = maybe_broadcast(taken.select("event_id"))
    records = accepted_rows(valid_messages(later, schemas)).join(events, "event_id", "left_semi")
    order = [RUN, "partition", "offset"]
    first = first_per_key(records.withColumn(RUN, run_day("timestamp")).select(*order, *RECORD_COLUMNS), "event_id", order)
    instead = landed_rows_of(first, geo, extra=[RUN])
    if day not in landed.loaded.content(spark).withdrawn:
        landed.loaded.withdraw(day, instead)
    bring_star_in_line(spark, landed, star_dir)
    new = instead.select("event_id", F.col("updated_time").alias("new_updated_time"), F.col(RUN).alias("replaced_by"))
    return taken.join(new, "event_id", "left").select(
        "event_id", F.when(F.col("replaced_by").isNull(), "removed").otherwise("replaced").alias("outcome"),
        F.col("updated_time").alias("old_updated_time"), "new_updated_time", "replaced_by")


def bring_star_in_line(spark: SparkSession, landed: LandedTable, star_dir: str) -> None:
    """Rebuild the star tables unless they were built from the landed table as it is now.

    The number of the landed table's commit is written last, so tables that an
    interrupted build left half done are built again.
    """
    source = os.path.join(star_dir, "built-from")
    commit = max(landed.loaded.commits(spark), default=0)
    if path_exists(spark, os.path.join(source, "_SUCCESS")) and \
            spark.read.schema("commit bigint").json(source).first()["commit"] == commit:
        return
    star.build_star(spark, landed.read(spark), star_dir, mode="overwrite", skip_downstream=False)
    spark.range(1).select(F.lit(commit).alias("commit")).coalesce(1).write.mode("overwrite").json(source)
