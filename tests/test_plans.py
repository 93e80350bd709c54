"""Physical plan properties that matter at scale."""

from __future__ import annotations

import os

from epicentre import jobs
from epicentre.operators.dedupe import new_rows
from epicentre.sources import log as log_src
from epicentre.sources.landed import LandedTable


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_batch_pushes_offset_ranges_into_the_scan(spark, sf001):
    lg = jobs.message_log(spark, sf001)
    day = jobs.run_day_span(spark, sf001)[0]
    plan = physical(log_src.run_batch(lg, day))
    scans = [line for line in plan.split("\n") if "FileScan parquet [key" in line]
    assert scans and "offset" in scans[0].split("DataFilters")[1]


def test_anti_join_reads_only_ids_and_broadcasts_batch_keys(spark, sf001):
    landed = LandedTable(target="/nonexistent-target",
                         base=[os.path.join(sf001, "quake_landed.parquet")])
    batch = jobs.first_version_per_event(spark, sf001)
    plan = physical(new_rows(batch, landed.ids(spark), "event_id"))
    assert "LeftSemi" in plan and "BroadcastExchange" in plan
    landed_scans = [line for line in plan.split("\n")
                    if "FileScan parquet" in line and "quake_landed" in line]
    assert landed_scans and all("[event_id#" in line for line in landed_scans)
