"""Version history, refreshed geography, table snapshots and loads after interrupted writes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from epicentre import jobs
from epicentre.operators.quality import accepted_rows
from epicentre.plans import geography, history, load, star
from epicentre.schema import LANDED_SCHEMA, RECORD_COLUMNS
from epicentre.sources.landed import LandedTable
from epicentre.sources.log import run_day, valid_messages
from epicentre.sources.snapshots import Commit, CommitTaken, SnapshotTable


def received(spark, tables):
    return (history.landed_versions(jobs.landed_rows(spark, tables)),
            history.logged_versions(jobs.message_log(spark, tables), jobs.schemas(spark, tables)))


def plain_history(rows):
    """{(event, version): (updated, valid_to, current, magnitude)} from received records."""
    first = {}
    for r in sorted(rows, key=lambda r: (r["received_from"], str(r["received_at"]), r["partition"] or 0, r["offset"] or 0)):
        first.setdefault(r["event_id"], {}).setdefault(r["updated_time"], r["magnitude"])
    out = {}
    for event, versions in first.items():
        times = sorted(versions)
        for n, at in enumerate(times):
            last = n == len(times) - 1
            out[event, n + 1] = (at, None if last else times[n + 1], last, versions[at])
    return out


def as_dict(frame):
    rows = frame.collect()
    found = {(r["event_id"], r["version"]): (r["updated_time"], r["valid_to"], r["is_current"], r["magnitude"])
             for r in rows}
    assert len(found) == len(rows)
    return found


def test_history_run_by_run_equals_all_at_once(spark, sf001, scratch):
    landed, logged = (f.cache() for f in received(spark, sf001))
    want = plain_history(landed.collect() + logged.collect())
    assert as_dict(jobs.event_version_history(spark, sf001)) == want
    table = history.history_table(f"{scratch}/history")
    history.add_versions(spark, table, landed)
    days = sorted(r[0] for r in logged.select(run_day("received_at")).distinct().collect())
    cuts = [days[0], days[len(days) // 3], days[2 * len(days) // 3]]
    for start, end in zip(cuts, [*cuts[1:], None]):
        day = run_day("received_at")
        result = history.add_versions(spark, table, logged.where((day >= F.lit(start)) & (
            F.lit(True) if end is None else day < F.lit(end))))
    assert as_dict(result) == want
    before = table.commits(spark)
    assert as_dict(history.add_versions(spark, table, logged)) == want and table.commits(spark) == before


def test_refreshed_geography_reaches_the_star(spark, sf001, scratch):
    landed = SnapshotTable(f"{scratch}/landed", LANDED_SCHEMA)
    landed.append(jobs.landed_rows(spark, sf001))
    star.build_star(spark, landed.read(spark), f"{scratch}/star", skip_downstream=False)
    geo = jobs.geo_index(spark, sf001)
    changed = {r["event_id"]: r for r in geography.refresh_geography(spark, landed, geo, f"{scratch}/star").collect()}
    places = {r["event_id"]: (r["country"], r["region"]) for r in jobs.reverse_geocode(spark, sf001).collect()}
    old = {r["event_id"]: r for r in jobs.landed_rows(spark, sf001).collect()}
    assert set(changed) == {e for e, r in old.items() if (r["country"], r["region"]) != places[e]}
    new = {r["event_id"]: r for r in landed.read(spark).collect()}
    assert {e: (r["country"], r["region"]) for e, r in new.items()} == places
    assert all(tuple(new[e])[:-2] == tuple(old[e])[:-2] for e in old)
    fact = {r["event_id"]: r["location_key"] for r in spark.read.parquet(f"{scratch}/star/{star.FACT}").collect()}
    assert all(fact[e] == r["new_location_key"] != r["old_location_key"] for e, r in changed.items())
    assert geography.refresh_geography(spark, landed, geo, f"{scratch}/star").count() == 0


def test_snapshots_show_whole_changes_only(spark, scratch):
    table = SnapshotTable(f"{scratch}/table", spark.range(1).schema)
    assert table.read(spark).count() == 0
    table.append(spark.range(3))
    table.append(spark.range(3, 5))
    # Made up: what an interrupted write leaves behind.
    spark.range(90, 99).write.parquet(f"{scratch}/table/parts/half")
    assert sorted(r[0] for r in table.read(spark).collect()) == [0, 1, 2, 3, 4]
    table.replace(table.read(spark).where("id > 2"))
    assert table.read(spark).count() == 2 and table.read(spark, commit=1).count() == 3
    with pytest.raises(CommitTaken):
        table._commit(spark, 2, Commit())


def test_loads_go_on_after_an_interrupted_write(spark, sf001, scratch):
    # Made up: folders in which a first write was cut off before any file was complete.
    for name in ("rejected", "progress", "landed", "log"):
        os.makedirs(f"{scratch}/{name}/_temporary/0")
    log, schemas, geo = jobs.message_log(spark, sf001), jobs.schemas(spark, sf001), jobs.geo_index(spark, sf001)
    first, last = jobs.run_day_span(spark, sf001)
    landed = LandedTable(target=f"{scratch}/landed")
    loaded = load.catch_up(spark, log, schemas, geo, landed, f"{scratch}/progress", None, last, f"{scratch}/rejected")
    events = accepted_rows(valid_messages(log, schemas).select(*RECORD_COLUMNS)).select("event_id").distinct()
    assert loaded.count() == events.count() == landed.read(spark).count()
    assert load.load_log_batch(spark, log, schemas, geo, landed, first, f"{scratch}/rejected").count() == 0
    start, end = load.day_range_ms(*jobs.feed_day_span(spark, sf001))
    sent = load.publish_window(spark, jobs.features(spark, sf001), schemas, start, end, 3, f"{scratch}/log", f"{scratch}/m")
    assert sent.count() > 0 and sent.agg(F.min("offset")).first()[0] == 0
