"""The fate of every event, against a plain count of its rows and messages."""

from __future__ import annotations

from collections import Counter

from epicentre import jobs
from epicentre.operators.quality import with_constraint_check
from epicentre.plans.losses import event_losses
from epicentre.sources.log import decode_log


def test_every_event_has_the_outcome_of_its_best_row(spark, odd):
    # Half the landed table and part of the feed's rows are left out, so that every outcome can occur.
    log, schemas, records = jobs.message_log(spark, odd), jobs.schemas(spark, odd), jobs.flat_features(spark, odd)
    log = log.where("offset % 3 > 0")
    landed = jobs.landed_rows(spark, odd).where("hour % 2 = 0")
    fed = with_constraint_check(records).collect()
    sent = with_constraint_check(decode_log(log, schemas)).collect()
    event = {id(m): m["event_id"] if m["reason"] is None else bytes(m["key"]).decode("utf-8", "replace") for m in sent}
    groups = [("landed", {r["event_id"] for r in landed.collect()}),
              ("waiting", {event[id(m)] for m in sent if m["reason"] is None and m["accepted"]}),
              ("rejected", {event[id(m)] for m in sent if m["reason"] is None}),
              ("undecodable", set(event.values())),
              ("unpublished", {r["event_id"] for r in fed if r["accepted"]}),
              ("unpublishable", {r["event_id"] for r in fed})]
    rows, messages = Counter(r["event_id"] for r in fed), Counter(event.values())
    want = {e: (next(name for name, members in groups if e in members), rows[e], messages[e]) for e in {*rows, *messages}}
    found = event_losses(records, log, schemas, landed).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == want and len(found) == len(want)
    assert {"landed", "waiting", "unpublished"} <= {w[0] for w in want.values()}
