"""Log reports against plain-Python computations over the decoded messages."""

from __future__ import annotations

import datetime
from collections import defaultdict

from epicentre import jobs
from epicentre.schema import RECORD_COLUMNS


def decoded(spark, tables):
    return jobs.avro_decode_log(spark, tables).collect()


def run_day(ts: datetime.datetime) -> datetime.date:
    return ts.date()   # sessions run in UTC


def test_first_version_per_event(spark, odd):
    rows = decoded(spark, odd)
    best = {}
    for r in rows:
        if r.event_id not in best or (r.partition, r.offset) < (best[r.event_id].partition, best[r.event_id].offset):
            best[r.event_id] = r
    got = {r.event_id: r for r in jobs.first_version_per_event(spark, odd).collect()}
    assert set(got) == set(best)
    for eid, r in best.items():
        assert (got[eid].partition, got[eid].offset) == (r.partition, r.offset)


def test_dropped_revisions(spark, odd):
    rows = decoded(spark, odd)
    by_event = defaultdict(list)
    for r in rows:
        by_event[r.event_id].append(r)
    expected = set()
    for eid, msgs in by_event.items():
        kept = min(msgs, key=lambda m: (run_day(m.timestamp), m.partition, m.offset))
        for m in msgs:
            if (m.partition, m.offset) == (kept.partition, kept.offset):
                continue
            if any(m[c] != kept[c] for c in RECORD_COLUMNS):
                expected.add((eid, m.partition, m.offset, kept.updated_time, m.updated_time,
                              m.magnitude != kept.magnitude))
    got = {(r.event_id, r.partition, r.offset, r.kept_updated_time, r.dropped_updated_time,
            r.magnitude_changed) for r in jobs.dropped_revisions(spark, odd).collect()}
    assert got == expected


def test_late_arrivals(spark, sf01):
    rows = decoded(spark, sf01)
    agg = defaultdict(lambda: [0, 0, None])
    for r in rows:
        rd = run_day(r.timestamp)
        secs = int(r.event_time / 1000) if r.event_time >= 0 else -int(-r.event_time / 1000)
        ed = (datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=secs)).date()
        a = agg[rd]
        a[0] += 1
        a[1] += ed < rd - datetime.timedelta(days=1)
        delay = (rd - ed).days
        a[2] = delay if a[2] is None else max(a[2], delay)
    got = {r.run_day: [r.messages, r.late, r.max_delay_days]
           for r in jobs.late_arrivals_per_run(spark, sf01).collect()}
    assert got == dict(agg)


def test_quarantine_by_reason_counts_every_bad_message(spark, sf01):
    per_reason = jobs.quarantine_by_reason(spark, sf01).collect()
    assert sum(r.messages for r in per_reason) == jobs.bad_frame_quarantine(spark, sf01).count()
    assert {r.reason for r in per_reason} <= {"magic", "schema", "record"}
