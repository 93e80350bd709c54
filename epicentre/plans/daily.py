"""One scheduled day from the feed to the star schema.

The day is a chain of stages that write: publish, load, update the star, test.
Each finds out from what is stored whether it has work left, so a day can be
stopped after any stage and run again, and a finished day adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicentre.operators.geocode import GeoIndex
from epicentre.plans import load, star
from epicentre.session import stored
from epicentre.sources.landed import LandedTable
from epicentre.sources.log import bounded_scan, read_log
from epicentre.sources.tables import path_exists

MANIFEST = "topic string, partition int, start_offset bigint, end_offset bigint"


def run_day(spark: SparkSession, features: DataFrame, schemas: DataFrame, geo: GeoIndex, landed: LandedTable,
            folder: str, day: str, partitions: int = 8) -> DataFrame:
    """Publish, load and model the events of ``day``; returns the fact rows that were added.

    ``folder`` holds the log, manifests, rejected messages, the star tables
    and the results of their tests for each day.  A failing test stops
    nothing.
    """
    def within(name: str) -> str:
        return os.path.join(folder, name)

    start, end = load.day_range_ms(day, day)
    manifest = load.window_manifest(within("manifests"), start, end)
    # Written last, the manifest says that the day's messages are all in the log.
    if not path_exists(spark, os.path.join(manifest, "_SUCCESS")):
        load.publish_window(spark, features, schemas, start, end, partitions, within("log"), within("manifests"))
    batch = bounded_scan(read_log(spark, within("log")), spark.read.schema(MANIFEST).json(manifest))
    load.load_messages(spark, batch, schemas, geo, landed, within("rejected"))
    fact = star.table_dir(within("star"), star.FACT)
    before = stored(spark.read.parquet(fact).select("event_id"), "fact-ids")
    star.update_star(spark, landed.read(spark), within("star"))
    results = star.test_results(star.read_star(spark, within("star")))
    results.coalesce(1).write.mode("overwrite").json(os.path.join(within("test-results"), f"day={day}"))
    return spark.read.parquet(fact).join(before, "event_id", "left_anti")
