"""Moving the log to other partitions and one schema."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from epicentre import jobs
from epicentre.plans.quarantine import quarantine_table
from epicentre.plans.relog import repartition_log
from epicentre.schema import LOG_SCHEMA
from epicentre.sources.log import read_manifest, schema_fields, valid_messages
from epicentre.sources.snapshots import SnapshotTable


def test_moved_log_keeps_records_and_order(spark, sf001, scratch):
    log, registry = jobs.message_log(spark, sf001), jobs.schemas(spark, sf001)
    # Made-up damage: copies in a partition of their own whose records are cut off.
    cut = log.where("offset < 3").withColumns({"value": F.expr("substring(value, 1, length(value) - 9)"),
                                              "offset": F.col("offset") + 10 * F.col("partition"), "partition": F.lit(90)})
    log = log.unionByName(cut)
    target = SnapshotTable(os.path.join(scratch, "log"), LOG_SCHEMA)
    held, manifests = quarantine_table(os.path.join(scratch, "held")), os.path.join(scratch, "manifests")
    for _ in range(2):      # the second move replaces the first
        moved = repartition_log(spark, log, registry, 57, 5, "moved", target, manifests, held)
    rows = moved.drop("value").collect()

    fields = schema_fields(registry, 57)
    names = [name for name, _ in fields]
    old, new = valid_messages(log, registry, fields), valid_messages(target.read(spark), registry, fields)
    assert "mag_error" in names and {r["schema_id"] for r in new.select("schema_id").distinct().collect()} == {57}
    assert len(rows) == old.count() == new.count() == log.count() - held.read(spark).count() < log.count()
    there = moved.join(new.drop("key", "value", "timestamp"), ["partition", "offset"]).select(
        F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"), "key", "timestamp", *names)
    assert there.exceptAll(old.select(*there.columns)).isEmpty()

    homes = {}
    for r in rows:
        homes.setdefault(bytes(r["key"]), set()).add(r["partition"])
    assert all(len(p) == 1 for p in homes.values())
    assert {r["partition"] for r in rows} == set(range(5))
    for p in range(5):
        own = sorted((r for r in rows if r["partition"] == p), key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == list(range(len(own)))
        places = [(r["timestamp"], r["source_partition"], r["source_offset"]) for r in own]
        assert places == sorted(places)
    ranges = read_manifest(spark, manifests).collect()
    assert sum(r["messages"] for r in ranges) == len(rows)
    assert all(r["end_offset"] - r["start_offset"] + 1 == r["messages"] for r in ranges)


def test_an_empty_log_moves_to_an_empty_log(spark, sf001, scratch):
    target = SnapshotTable(os.path.join(scratch, "log"), LOG_SCHEMA)
    moved = repartition_log(spark, jobs.message_log(spark, sf001).limit(0), jobs.schemas(spark, sf001), 57, 5, "moved",
                            target, os.path.join(scratch, "manifests"), quarantine_table(os.path.join(scratch, "held")))
    assert moved.isEmpty() and target.read(spark).isEmpty()
