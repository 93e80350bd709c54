"""Rejected log messages are kept once; bounded scans work with any manifest."""

from pyspark.sql import functions as F

from epicentre import jobs
from epicentre.functions.avro import frame_header
from epicentre.plans.load import log_batch_candidates, set_aside
from epicentre.operators.quality import accepted_rows
from epicentre.sources.log import bounded_scan, decode_log


def test_batch_adds_up_and_a_rerun_stores_nothing_twice(spark, sf01, scratch):
    log, schemas = jobs.message_log(spark, sf01), jobs.schemas(spark, sf01)
    # A made-up message whose first number does not fit 64 bits.
    bad = bytearray(frame_header(41) + b"\x00" + b"\xff" * 9 + b"\x7f" * 40)
    log = log.unionByName(log.limit(1).withColumn("value", F.lit(bad)).withColumn("offset", F.lit(10**9)))
    decoded = decode_log(log, schemas)
    folder = f"{scratch}/rejected"
    log_batch_candidates(log, schemas, ["partition", "offset"], folder)
    kept = spark.read.parquet(folder)
    assert kept.where("offset = 1000000000").first()["reasons"] == ["record"]
    good = accepted_rows(decoded.where("reason is null")).count()
    assert good + kept.count() == log.count()
    set_aside(decoded, folder)
    assert spark.read.parquet(folder).count() == kept.count() == log.count() - good


def test_bounded_scan_with_thousands_of_ranges(spark, sf001):
    log = jobs.message_log(spark, sf001)
    ranges = spark.range(5000).select(F.lit("quake-events").alias("topic"), (F.col("id") % 40).cast("int").alias("partition"),
                                      (F.col("id") * 2).alias("start_offset"), (F.col("id") * 2).alias("end_offset"))
    wanted = {(r["partition"], r["start_offset"]) for r in ranges.collect()}
    expected = {(r["partition"], r["offset"]) for r in log.collect()} & wanted
    found = [(r["partition"], r["offset"]) for r in bounded_scan(log, ranges).collect()]
    assert expected and sorted(found) == sorted(expected)
    assert bounded_scan(log, ranges.limit(0)).count() == 0
