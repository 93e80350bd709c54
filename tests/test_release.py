"""The published catalogue holds every real event once."""

from __future__ import annotations

import datetime

from epicentre import jobs
from epicentre.plans.release import release_catalogue

FIELDS = ("event_id string, ids string, updated_time timestamp_ntz, status string, magnitude double, "
          "event_time timestamp_ntz, magnitude_type string, longitude double, latitude double, depth double, "
          "place string, event_type string")


def test_rows_of_one_event_become_its_newest_that_is_not_deleted(spark, sf001, scratch):
    def row(event, ids, hour, status, magnitude):
        at = datetime.datetime(2026, 3, 1, hour)
        return (event, ids, at, status, magnitude, at, "ml", 10.0, 20.0, 5.0, "here", "quarry blast")

    rows = spark.createDataFrame([
        row("a1", ",a1,b1,", 1, "reviewed", 1.0), row("b1", "b1,c1", 3, "deleted", 2.0), row("c1", "c1", 2, None, None),
        row("d1", "x,d1", 5, "automatic", 4.0), row("d2", ",,x", 5, "odd", 5.0),      # linked by an id without a row
        row("e1", None, 1, "deleted", 6.0), row("f1", None, 1, "Deleted", 7.0),
    ], FIELDS)
    geo = jobs.geo_index(spark, sf001)
    found = {r["event_id"]: r for r in release_catalogue(spark, rows, geo, f"{scratch}/release").collect()}
    assert {e: (r["reported_ids"], r["magnitude"]) for e, r in found.items()} == {
        "c1": (["a1", "b1", "c1"], None), "d1": (["d1", "d2"], 4.0), "f1": (["f1"], 7.0)}
    assert all(r["country"] for r in found.values())
    again = release_catalogue(spark, rows.where("event_id = 'f1'"), geo, f"{scratch}/release")
    assert [r["event_id"] for r in again.collect()] == ["f1"]
