"""Loads into the landed table: first version wins, reruns insert nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from epicentre import jobs
from epicentre.plans import load
from epicentre.schema import RECORD_COLUMNS
from epicentre.sources.landed import LandedTable, create_if_absent, describe_columns
from epicentre.sources.log import run_day


def landed_for(tables: str, work: str) -> LandedTable:
    return LandedTable(target=os.path.join(work, "landed"),
                       base=[os.path.join(tables, "quake_landed.parquet")])


def test_load_batch_is_idempotent_and_first_version_wins(spark, sf01, scratch):
    lg, sc, geo = jobs.message_log(spark, sf01), jobs.schemas(spark, sf01), jobs.geo_index(spark, sf01)
    day = jobs.run_day_span(spark, sf01)[0]
    landed = landed_for(sf01, scratch)
    before = landed.read(spark).count()
    first = load.load_log_batch(spark, lg, sc, geo, landed, day)
    inserted = first.count()
    assert inserted > 0
    assert landed.read(spark).count() == before + inserted
    assert landed.read(spark).groupBy("event_id").count().where("count > 1").count() == 0
    again = load.load_log_batch(spark, lg, sc, geo, landed, day)
    assert again.count() == 0
    # Every inserted row is the lowest (partition, offset) valid message of its event.
    valid = jobs.avro_decode_log(spark, sf01).where(run_day("timestamp") == F.lit(day).cast("date"))
    lowest = valid.groupBy("event_id").agg(F.min(F.struct("partition", "offset")).alias("k")) \
        .join(valid, "event_id").where((F.col("k.partition") == F.col("partition"))
                                       & (F.col("k.offset") == F.col("offset")))
    check = first.join(lowest.select("event_id", F.col("updated_time").alias("u")), "event_id")
    assert check.count() == inserted
    assert check.where(F.unix_millis(F.col("updated_time").cast("timestamp"))
                       != F.col("u") - F.col("u") % 1000).count() == 0


def test_load_skips_stored_events_even_when_newer(spark, sf01, scratch):
    lg, sc, geo = jobs.message_log(spark, sf01), jobs.schemas(spark, sf01), jobs.geo_index(spark, sf01)
    landed = landed_for(sf01, scratch)
    stored = landed.read(spark).select("event_id")
    first, last = jobs.run_day_span(spark, sf01)
    out = load.insert_if_absent(spark, lg, sc, geo, landed, first, last)
    assert out.groupBy("event_id").count().where("count > 1").count() == 0
    original = spark.read.parquet(os.path.join(sf01, "quake_landed.parquet"))
    kept = out.join(original.select("event_id", F.col("magnitude").alias("m0")), "event_id")
    assert kept.count() == stored.count()
    assert kept.where(~F.col("magnitude").eqNullSafe(F.col("m0"))).count() == 0


def test_new_records_are_made_once(spark, sf001):
    """However often geocoding reads them."""
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    valid = jobs.first_version_per_event(spark, sf001).select(*RECORD_COLUMNS)
    rows = load.landed_rows_of(valid.mapInArrow(counted, valid.schema), jobs.geo_index(spark, sf001))
    assert made.value == rows.count() > 0


def test_missing_target_and_empty_batch(spark, sf001, scratch):
    lg, sc, geo = jobs.message_log(spark, sf001), jobs.schemas(spark, sf001), jobs.geo_index(spark, sf001)
    landed = LandedTable(target=os.path.join(scratch, "nothing-here"))
    assert landed.read(spark).count() == 0
    assert load.load_log_batch(spark, lg, sc, geo, landed, "1999-01-01").count() == 0
    assert landed.read(spark).count() == 0


def test_catch_up_restart_matches_single_run(spark, sf01, scratch):
    lg, sc, geo = jobs.message_log(spark, sf01), jobs.schemas(spark, sf01), jobs.geo_index(spark, sf01)
    first, last = jobs.run_day_span(spark, sf01)
    import datetime
    before_first = (datetime.date.fromisoformat(first) - datetime.timedelta(days=1)).isoformat()
    middle = (datetime.date.fromisoformat(first) + datetime.timedelta(days=30)).isoformat()
    one = landed_for(sf01, os.path.join(scratch, "one"))
    whole = load.catch_up(spark, lg, sc, geo, one, os.path.join(scratch, "one-progress"),
                          before_first, last)
    two = landed_for(sf01, os.path.join(scratch, "two"))
    progress = os.path.join(scratch, "two-progress")
    part1 = load.catch_up(spark, lg, sc, geo, two, progress, before_first, middle)
    assert load.completed_runs(spark, progress) <= middle
    part2 = load.catch_up(spark, lg, sc, geo, two, progress, before_first, last)
    cols = [c for c in whole.columns]
    combined = part1.select(*cols).unionByName(part2.select(*cols))
    assert combined.count() == whole.count()
    assert combined.exceptAll(whole).count() == 0
    assert load.catch_up(spark, lg, sc, geo, two, progress, before_first, last).count() == 0


def test_stream_restart_inserts_nothing_twice(spark, sf001, scratch):
    from epicentre.streaming.log_stream import start_log_stream
    sc, geo = jobs.schemas(spark, sf001), jobs.geo_index(spark, sf001)
    landed = landed_for(sf001, scratch)
    args = (spark, os.path.join(sf001, "quake_log.parquet"), sc, geo, landed,
            os.path.join(scratch, "ckpt"), os.path.join(scratch, "quarantine"))
    start_log_stream(*args).awaitTermination()
    after_first = LandedTable(target=landed.target).read(spark).count()
    assert after_first > 0
    start_log_stream(*args).awaitTermination()
    assert LandedTable(target=landed.target).read(spark).count() == after_first
    expected = jobs.catch_up_missed_runs(spark, sf001)
    assert expected.count() == after_first


def test_backfill_equals_day_by_day_and_reruns_add_nothing(spark, sf001, scratch):
    feats, geo = jobs.features(spark, sf001), jobs.geo_index(spark, sf001)
    first, _ = jobs.feed_day_span(spark, sf001)
    import datetime
    days = [(datetime.date.fromisoformat(first) + datetime.timedelta(days=i)).isoformat()
            for i in range(6)]
    whole_table = landed_for(sf001, os.path.join(scratch, "whole"))
    whole = load.backfill(spark, feats, geo, whole_table, days[0], days[-1])
    daily_table = landed_for(sf001, os.path.join(scratch, "daily"))
    for d in days:
        load.backfill(spark, feats, geo, daily_table, d, d)
    daily = LandedTable(target=daily_table.target).read(spark)
    assert daily.count() == whole.count()
    assert daily.exceptAll(whole).count() == 0
    assert load.backfill(spark, feats, geo, whole_table, days[0], days[-1]).count() == 0


def test_publish_offsets_and_manifest(spark, sf001, scratch):
    feats, sc = jobs.features(spark, sf001), jobs.schemas(spark, sf001)
    first, last = jobs.feed_day_span(spark, sf001)
    start, end = load.day_range_ms(first, last)
    log_dir, man_dir = os.path.join(scratch, "log"), os.path.join(scratch, "man")
    msgs = load.publish_window(spark, feats, sc, start, end, 64, log_dir, man_dir)
    per_part = msgs.groupBy("partition").agg(F.min("offset").alias("a"), F.max("offset").alias("b"),
                                             F.count(F.lit(1)).alias("n")).collect()
    assert all(r.a == 0 and r.b == r.n - 1 for r in per_part)
    assert msgs.groupBy("key").agg(F.countDistinct("partition").alias("p")).where("p > 1").count() == 0
    manifest = spark.read.json(man_dir).collect()
    assert len(manifest) == 64
    idle = [r for r in manifest if r.end_offset < r.start_offset]
    assert len(idle) == 64 - len(per_part)
    again = load.publish_window(spark, feats, sc, start, end, 64, log_dir, man_dir)
    assert again.agg(F.min("offset")).first()[0] > 0
    assert load.publish_window(spark, feats, sc, 0, 1, 64, os.path.join(scratch, "l2"),
                               os.path.join(scratch, "m2")).count() == 0


def test_create_landed_table_only_when_absent(spark, sf001, scratch):
    location = os.path.join(scratch, "landed")
    assert create_if_absent(spark, location)
    assert not create_if_absent(spark, location)
    cols = describe_columns(spark, location).collect()
    assert len(cols) == 34 and cols[3].data_type == "timestamp_ntz"
    assert [c.column_name for c in cols if c.required] == [
        "event_id", "event_time", "updated_time", "tsunami", "significance", "longitude",
        "latitude", "depth", "year", "month", "day", "hour"]
    original = os.path.join(sf001, "quake_landed.parquet")
    n = spark.read.parquet(original).count()
    assert not create_if_absent(spark, original)
    assert spark.read.parquet(original).count() == n


def test_id_scan_of_a_missing_table_is_empty(spark, scratch):
    from epicentre.sources.landed import read_ids
    assert read_ids(spark, os.path.join(scratch, "no-table")).count() == 0
