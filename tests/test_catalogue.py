"""Declustering and merging of ids against plain one-by-one versions."""

from __future__ import annotations

import datetime
import math
import random

from epicentre import jobs
from epicentre.operators import decluster
from epicentre.operators.decluster import declustered
from epicentre.operators.same_events import same_events


def plain_declustering(rows):
    """{id: (mainshock, role)} for (id, magnitude, time, latitude, longitude), in rank order."""
    mains, out = [], {}
    for e in sorted(rows, key=lambda r: (-r[1], r[2], r[0])):
        for m in mains:
            days = 10 ** (0.032 * m[1] + 2.7389) if m[1] >= 6.5 else 10 ** (0.5409 * m[1] - 0.547)
            a, b = math.radians(m[3]), math.radians(e[3])
            half = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(e[4] - m[4]) / 2) ** 2
            if (abs((e[2] - m[2]).total_seconds()) <= days * 86400
                    and 2 * 6371 * math.asin(min(1, math.sqrt(half))) <= 10 ** (0.1238 * m[1] + 0.983)):
                out[e[0]] = (m[0], "foreshock" if e[2] < m[2] else "aftershock")
                break
        else:
            mains.append(e)
            out[e[0]] = (e[0], "mainshock")
    return out


def found(frame):
    rows = frame.collect()
    assert len({r["event_id"] for r in rows}) == len(rows)
    return {r["event_id"]: (r["mainshock_id"], r["role"]) for r in rows}


def test_declustering_matches_one_by_one(spark):
    # Made-up events: a dense cluster with ties, both sides of the date line, a pole, extreme magnitudes.
    rng = random.Random(3)
    start = datetime.datetime(2026, 1, 1)
    rows = []
    for n in range(700):
        lat, lon = [(10 + rng.random(), 20 + rng.random()), (rng.uniform(-1, 1), rng.choice([-179.9, 179.9])),
                    (89.95, rng.uniform(-180, 180)), (rng.uniform(-60, 60), rng.uniform(-180, 180))][n % 4]
        rows.append((f"e{n:03d}", rng.choice([-2.0, 1.0, 2.5, 2.5, 4.1, 6.4, 6.5]) if n else 12.0,
                     start + datetime.timedelta(hours=rng.randrange(3000)), lat, lon))
    schema = "event_id string, magnitude double, event_time timestamp_ntz, latitude double, longitude double"
    for own in (rows[1:], rows[:40]):
        assert found(declustered(spark.createDataFrame(own, schema))) == plain_declustering(own)
    assert declustered(spark.createDataFrame([], schema)).count() == 0


def test_declustering_of_the_landed_table(spark, sf01):
    rows = [(r["event_id"], r["magnitude"], r["event_time"], r["latitude"], r["longitude"])
            for r in jobs.landed_rows(spark, sf01).where("event_type = 'earthquake' and magnitude is not null").collect()
            if math.isfinite(r["magnitude"])]
    assert found(jobs.decluster_catalogue(spark, sf01)) == plain_declustering(rows)


def plain_groups(rows):
    """{id: (group, size)} by union-find."""
    above = {}

    def top(x):
        above.setdefault(x, x)
        while above[x] != x:
            x = above[x]
        return x

    for own, ids in rows:
        for other in filter(None, (ids or "").split(",")):
            a, b = sorted((top(own), top(other)))
            above[b] = a
    groups = {}
    for own, _ in rows:
        groups.setdefault(top(own), []).append(own)
    return {own: (min(g), len(g)) for g in groups.values() for own in g}


def test_same_events_match_union_find(spark):
    # Made-up lists: one id that a third of the rows list, chains, repeats, empty parts.
    rng = random.Random(4)
    rows = [(f"b{n:03d}", ",hot," if n % 3 == 0 else rng.choice([None, "", f",b{rng.randrange(300):03d},x{n // 5},,"]))
            for n in range(300)] + [("é", ",a,"), ("a", "a,a")]
    frame = spark.createDataFrame(rows, "event_id string, ids string")
    got = {r["event_id"]: (r["group_id"], r["group_size"]) for r in same_events(frame).collect()}
    assert got == plain_groups(rows)
    assert same_events(frame.limit(0)).count() == 0


def test_declustering_broadcasts_numbers_only(spark, monkeypatch):
    sent, original = [], decluster.maybe_broadcast

    def watched(frame):
        sent.append(frame.schema.simpleString())
        return original(frame)

    monkeypatch.setattr(decluster, "maybe_broadcast", watched)
    events = spark.sql("SELECT concat('made-up-', id) AS event_id, double(id % 3) AS magnitude, "
                       "timestamp_ntz'2026-01-01 00:00:00' AS event_time, double(id) AS latitude, 0D AS longitude FROM range(9)")
    assert decluster.declustered(events).count() == 9
    assert sent and not any("string" in columns for columns in sent)


def test_declustering_shuffles_large_tables(spark):
    assert decluster.maybe_broadcast(spark.range(1_000))[1]
    assert not decluster.maybe_broadcast(spark.range(1_000_000))[1]
