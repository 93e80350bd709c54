"""Earlier states of the landed table, and runs taken out of it again."""

from __future__ import annotations

from pyspark.sql import functions as F

from epicentre import jobs
from epicentre.plans import load, star, withdraw
from epicentre.sources.landed import LandedTable
from epicentre.sources.log import run_day


def inputs(spark, tables):
    return jobs.message_log(spark, tables), jobs.schemas(spark, tables), jobs.geo_index(spark, tables)


def rows_of(frame):
    found = {r["event_id"]: tuple(r) for r in frame.collect()}
    assert len(found) == frame.count()
    return found


def busiest_runs(log):
    days = log.groupBy(run_day("timestamp").alias("d")).count().orderBy(F.desc("count"), "d").limit(3).collect()
    return sorted(r["d"].isoformat() for r in days)


def test_every_earlier_state_stays_readable(spark, sf001, scratch):
    log, schemas, geo = inputs(spark, sf001)
    landed = LandedTable(f"{scratch}/landed", base=[jobs.table_path(sf001, "quake_landed")])
    days = busiest_runs(log)
    states = {"2000-01-01": rows_of(landed.read(spark))}
    for day in days:
        load.load_log_batch(spark, log, schemas, geo, landed, day)
        states[day] = rows_of(landed.read(spark))
    # Made up: complete files of a load that stopped before its commit.
    landed.read(spark).limit(5).write.parquet(f"{scratch}/landed/parts/half/value={days[0]}")
    load.load_log_batch(spark, log, schemas, geo, landed, days[0])
    sizes = [len(s) for s in states.values()]
    assert sizes == sorted(set(sizes))
    for day, state in states.items():
        assert rows_of(landed.read(spark, as_of=day)) == state
    assert rows_of(landed.read(spark)) == states[days[-1]]


def test_a_withdrawn_run_leaves_what_the_other_runs_load(spark, sf01, scratch):
    log, schemas, geo = inputs(spark, sf01)
    base = [jobs.table_path(sf01, "quake_landed")]
    last = jobs.run_day_span(spark, sf01)[1]
    revised = jobs.dropped_revisions(spark, sf01)
    assert not revised.isEmpty()
    day = busiest_runs(log)[0]
    landed, without = LandedTable(f"{scratch}/landed", base), LandedTable(f"{scratch}/without", base)
    load.catch_up(spark, log, schemas, geo, landed, f"{scratch}/p1", None, last)
    load.catch_up(spark, log.where(run_day("timestamp") != day), schemas, geo, without, f"{scratch}/p2", None, last)
    before, want = rows_of(landed.read(spark)), rows_of(without.read(spark))
    args = (spark, log, schemas, geo, landed, day, f"{scratch}/star")
    out = {r["event_id"]: r for r in withdraw.withdraw_run(*args).collect()}
    after = rows_of(landed.read(spark))
    assert after == want
    assert {e for e, r in out.items() if r["outcome"] == "removed"} == set(before) - set(after)
    replaced = {e: r for e, r in out.items() if r["outcome"] == "replaced"}
    assert replaced and all(r["replaced_by"].isoformat() > day for r in replaced.values())
    updated = landed.read(spark).columns.index("updated_time")
    assert all((r["old_updated_time"], r["new_updated_time"]) == (before[e][updated], after[e][updated])
               for e, r in replaced.items())
    assert set(rows_of(spark.read.parquet(f"{scratch}/star/{star.FACT}"))) == set(after)
    assert withdraw.withdraw_run(*args).count() == 0
    assert load.load_log_batch(spark, log, schemas, geo, landed, day).count() == 0
    assert rows_of(landed.read(spark)) == want
