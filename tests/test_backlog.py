"""A backlog read in several micro-batches, its newest files first."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from epicentre import jobs
from epicentre.sources.landed import LandedTable
from epicentre.streaming.log_stream import held_versions, load_backlog


def test_first_versions_win_whatever_the_order_of_files(spark, sf001, scratch):
    log, registry, geo = jobs.message_log(spark, sf001), jobs.schemas(spark, sf001), jobs.geo_index(spark, sf001)
    # Made-up revisions: every event once more, a day earlier, under other offsets and in the file that is read last.
    earlier = log.withColumns({"timestamp": F.col("timestamp") - F.expr("interval 1 day"), "offset": F.col("offset") + 10_000})
    folder = os.path.join(scratch, "log")
    for part in (log.where("offset % 2 = 0"), log.where("offset % 2 = 1"), earlier):
        part.coalesce(1).write.mode("append").parquet(folder)

    landed, held = LandedTable(target=os.path.join(scratch, "landed")), held_versions(os.path.join(scratch, "held"))
    args = (spark, folder, registry, geo, landed, os.path.join(scratch, "checkpoint"), os.path.join(scratch, "quarantine"), held)
    load_backlog(*args, max_files=1)
    stored = landed.loaded.read(spark)
    first = jobs.avro_decode_log(spark, sf001).groupBy("event_id").agg(F.min("timestamp").alias("t"))
    expected = first.select("event_id", F.to_date(F.col("t") - F.expr("interval 1 day")).alias("run_day"))
    got = stored.select("event_id", "run_day")
    assert got.count() == got.select("event_id").distinct().count() > 0
    assert got.exceptAll(expected).isEmpty()
    assert len([f for f in os.listdir(os.path.join(scratch, "checkpoint", "commits")) if f.isdigit()]) == 3

    # A made-up event that an interrupted run had held is loaded by the next one, even without new files.
    assert held.read(spark).isEmpty()
    record = jobs.avro_decode_log(spark, sf001).limit(1).withColumn("event_id", F.lit("left-over"))
    held.append(record)
    held.append(record)
    count = got.count()
    load_backlog(*args, max_files=1)
    assert held.read(spark).isEmpty()
    assert landed.loaded.read(spark).count() == count + 1
