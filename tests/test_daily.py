"""A scheduled day from feed to star, and replays of messages set aside."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from epicentre import jobs
from epicentre.plans import daily, load, quarantine, star
from epicentre.sources.feed import flatten_features, time_window
from epicentre.operators.quality import accepted_rows
from epicentre.sources.landed import LandedTable
from epicentre.sources.log import valid_messages


def test_a_day_runs_once_and_keeps_first_versions(spark, sf001, scratch):
    day = jobs.features(spark, sf001).groupBy(F.to_date(F.timestamp_millis("properties.time")).alias("d")).count() \
        .orderBy(F.desc("count")).first()["d"].isoformat()
    landed = LandedTable(target=f"{scratch}/landed", base=[jobs.table_path(sf001, "quake_landed")])
    star.build_star(spark, landed.read(spark), f"{scratch}/star", skip_downstream=False)
    known = {r[0] for r in landed.ids(spark).collect()}
    args = (spark, jobs.features(spark, sf001), jobs.schemas(spark, sf001), jobs.geo_index(spark, sf001), landed, scratch, day)
    start, end = load.day_range_ms(day, day)
    # An earlier attempt that stopped after publishing.
    load.publish_window(spark, *args[1:3], start, end, 8, f"{scratch}/log", f"{scratch}/manifests")
    added = {r["event_id"]: r for r in daily.run_day(*args).collect()}
    want = {}
    rows = accepted_rows(flatten_features(time_window(args[1], start, end))).collect()
    for r in sorted(rows, key=lambda r: (r["feed_day"], r["fetched_at"], r["updated_time"])):
        want.setdefault(r["event_id"], r)
    want = {e: r for e, r in want.items() if e not in known}
    assert want and set(added) == set(want)
    assert all(added[e]["longitude"] == r["longitude"] and added[e]["magnitude"] == r["magnitude"] for e, r in want.items())
    assert len(os.listdir(f"{scratch}/test-results")) == 1
    assert daily.run_day(*args).count() == 0


def test_replayed_messages_load_once(spark, sf001, scratch):
    log, schemas, geo = jobs.message_log(spark, sf001), jobs.schemas(spark, sf001), jobs.geo_index(spark, sf001)
    messages = valid_messages(log, schemas).where("schema_id = 41").select(*log.columns).orderBy("timestamp", "partition", "offset")
    # Made up: valid messages, one of them cut off, set aside because their schema was missing.
    held = quarantine.quarantine_table(f"{scratch}/quarantine")
    some = messages.limit(40).withColumn("value", F.when(F.col("offset") == 0, F.expr("substring(value, 1, 9)")).otherwise(F.col("value")))
    held.append(some)
    landed = LandedTable(target=f"{scratch}/landed")
    none = schemas.where("schema_id = 57")
    assert {r["outcome"] for r in quarantine.replay(spark, held, none, geo, landed).collect()} == {"undecodable"}
    rows = quarantine.replay(spark, held, schemas, geo, landed).collect()
    loaded = [r["event_id"] for r in rows if r["outcome"] == "loaded"]
    assert len(rows) == 40 and len(set(loaded)) == len(loaded) == landed.read(spark).count() > 0
    left = held.read(spark).count()
    assert left == sum(r["outcome"] in ("undecodable", "rejected") for r in rows) > 0
    held.append(messages.limit(5))
    again = quarantine.replay(spark, held, schemas, geo, landed).collect()
    assert len(again) == left + 5 and landed.read(spark).count() <= len(loaded) + 5
