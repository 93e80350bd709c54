"""Geography reports, schema evolution, star refresh and empty inputs, job by job."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from epicentre import jobs
from epicentre.schema import FEED_SCHEMA, LOG_SCHEMA, RECORD_COLUMNS
from epicentre.sources.tables import read_table


@pytest.fixture(scope="module")
def geocoded(spark, sf001):
    return jobs.geocoded_landed(spark, sf001).collect()


def test_geography_reports_count_the_geocoded_events(spark, sf001, geocoded):
    summary = {(r.country_source, r.region_source): r.events
               for r in jobs.geocode_match_summary(spark, sf001).collect()}
    assert summary == Counter((r.country_source, r.region_source) for r in geocoded)
    needing = {r.country: r.events for r in jobs.countries_needing_regions(spark, sf001).collect()}
    assert needing == Counter(r.country for r in geocoded if r.region_exact is None)
    other = {(r.event_id, r.country, r.region, r.region_country)
             for r in jobs.layer_disagreements(spark, sf001).collect()}
    assert other == {(r.event_id, r.country, r.region, r.region_exact_country) for r in geocoded
                     if r.region_source == "exact" and r.region_exact_country != r.country}


def test_boundary_layers_hold_every_shape(spark, sf001):
    found = {(r.layer, r.shape_id): r for r in jobs.boundary_layers(spark, sf001).collect()}
    for layer, table in (("country", "admin0_shapes"), ("region", "admin1_shapes")):
        shapes = read_table(spark, sf001, table).collect()
        assert sum(key[0] == layer for key in found) == len(shapes)
        for shape in shapes:
            parts = json.loads(shape.coordinates)
            parts = [parts] if shape.geometry_type == "Polygon" else parts
            closed = [[ring if ring[0] == ring[-1] else ring + ring[:1] for ring in part] for part in parts]
            assert found[layer, shape.shape_id].geometry == closed


def test_schema_evolution_keeps_old_rows_and_adds_the_new_column(spark, sf01):
    got = {(r.partition, r.offset): r for r in jobs.schema_evolution_append(spark, sf01).collect()}
    messages = jobs.avro_decode_log(spark, sf01).collect()
    assert len(got) == len(messages)
    assert {m.schema_id for m in messages} == {jobs.SCHEMA_V1, jobs.SCHEMA_V2}
    for m in messages:
        row = got[m.partition, m.offset]
        assert all(row[c] == m[c] for c in RECORD_COLUMNS)
        assert m.schema_id == jobs.SCHEMA_V2 or row.mag_error is None
    assert any(r.mag_error is not None for r in got.values())


def test_full_refresh_leaves_each_landed_event_once(spark, sf001):
    fact = [r.event_id for r in jobs.full_refresh_star(spark, sf001).select("event_id").collect()]
    landed = [r.event_id for r in jobs.landed_rows(spark, sf001).select("event_id").collect()]
    assert sorted(fact) == sorted(landed)


def test_an_empty_log_and_feed_give_no_rows(spark, sf001, scratch):
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(os.path.join(scratch, "quake_log.parquet"))
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(os.path.join(scratch, "quake_features.parquet"))
    read_table(spark, sf001, "avro_schemas").write.parquet(os.path.join(scratch, "avro_schemas.parquet"))
    assert jobs.offset_bounded_scan(spark, scratch).isEmpty()
    assert jobs.first_version_per_event(spark, scratch).isEmpty()
    assert jobs.manifest_scan_bounds(spark, scratch).isEmpty()
    assert jobs.dropped_revisions(spark, scratch).isEmpty()
    assert jobs.publish_window_to_log(spark, scratch).isEmpty()
