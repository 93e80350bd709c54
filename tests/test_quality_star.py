"""Quality checks find planted violations; star builds skip and update correctly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicentre import jobs
from epicentre.operators import quality
from epicentre.plans import star
from epicentre.schema import RECORD_FIELDS


def records(spark, rows):
    schema = T.StructType([T.StructField(n, t) for n, t in RECORD_FIELDS])
    full = [{**{n: None for n, _ in RECORD_FIELDS}, **r} for r in rows]
    return spark.createDataFrame([tuple(r[n] for n, _ in RECORD_FIELDS) for r in full], schema)


def base(i, **over):
    row = dict(event_id=f"ev{i}", event_time=1000 * i, updated_time=1000 * i, tsunami=0,
               significance=1, longitude=1.0, latitude=2.0, depth=3.0, status="reviewed",
               code=f"c{i}", network="nn")
    row.update(over)
    return row


def test_planted_violations_are_found(spark):
    df = records(spark, [
        base(1),
        base(2, longitude=None),                       # two coordinates only
        base(3, event_id="x" * 51),                    # id too long
        base(4, tsunami=2, status="draft"),
        base(5, status=None),
        base(6, code="c1", network="other"),           # code shared by two networks
        base(7, status="Reviewed", alert="a" * 21),
    ])
    nulls = {r.column_name: r.failures for r in quality.null_counts(
        df, ["event_id", "longitude", "latitude"]).collect()}
    assert nulls == {"event_id": 0, "longitude": 1, "latitude": 0}
    dup = quality.duplicate_values(df, "code").collect()
    assert [(r.value, r.occurrences) for r in dup] == [("c1", 2)]
    bad_status = {r.value for r in quality.unaccepted_values(
        df, "status", ["automatic", "reviewed", "deleted"]).collect()}
    assert bad_status == {"draft", "Reviewed"}
    bad_flag = quality.unaccepted_values(df, "tsunami", [0, 1]).collect()
    assert [(r.value, r.occurrences) for r in bad_flag] == [("2", 1)]
    reasons = {r.event_id: r.reasons for r in quality.with_constraint_check(df).collect()}
    assert reasons["ev1"] == [] and reasons["ev2"] == ["null:longitude"]
    assert reasons["x" * 51] == ["length:event_id"]
    assert reasons["ev7"] == ["length:alert"]
    assert quality.rejected_rows(df).count() == 3


def test_orphans_and_contracts(spark):
    child = spark.createDataFrame([("a", "k1"), ("b", "k9"), ("c", None)], "event_id string, k string")
    parent = spark.createDataFrame([("k1",)], "k string")
    assert [(r.event_id, r.key_value) for r in quality.orphans(child, "k", parent, "k", ["event_id"]).collect()] == [("b", "k9")]
    contract = [("a", T.StringType()), ("b", T.LongType()), ("c", T.IntegerType())]
    actual = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType()),
                           T.StructField("d", T.DoubleType())])
    diffs = sorted(quality.schema_differences(actual, contract))
    assert diffs == [("b", "type", "bigint", "int"), ("c", "missing", "int", None),
                     ("d", "extra", None, "double")]


def planted_landed(spark, sf001):
    landed = spark.read.parquet(os.path.join(sf001, "quake_landed.parquet"))
    ids = [r.event_id for r in landed.select("event_id").orderBy("event_id").limit(2).collect()]
    # Made up for the test: two events share a network event code across networks.
    return landed.withColumn("code", F.when(F.col("event_id").isin(ids), F.lit("shared-code"))
                             .otherwise(F.col("code"))) \
                 .withColumn("network", F.when(F.col("event_id") == ids[0], F.lit("aa"))
                             .when(F.col("event_id") == ids[1], F.lit("bb")).otherwise(F.col("network")))


def test_build_skips_models_downstream_of_a_failed_test(spark, sf001, scratch):
    results = star.build_star(spark, planted_landed(spark, sf001), os.path.join(scratch, "star"))
    rows = {(r.model, r.test, r.column_name): r for r in results.collect()}
    assert len(rows) == 40
    assert rows[("network_dim", "unique", "network_event_code")].status == "fail"
    fact = [r for k, r in rows.items() if k[0] == "fact_table"]
    assert fact and all(r.status == "skipped" and r.failures is None for r in fact)
    assert rows[("date_dim", "not_null", "date_key")].status == "pass"
    assert not os.path.exists(os.path.join(scratch, "star", "fact_table"))


def test_incremental_update_adds_only_missing_keys(spark, sf001, scratch):
    landed = spark.read.parquet(os.path.join(sf001, "quake_landed.parquet"))
    star_dir = os.path.join(scratch, "star")
    early = landed.where(F.col("event_time") < F.lit("2026-02-01").cast("timestamp_ntz"))
    star.build_star(spark, early, star_dir, skip_downstream=False)
    first = {r.table_name: r for r in star.update_star(spark, landed, star_dir).collect()}
    assert first["fact_table"].rows_after == landed.count()
    assert first["staging_table"].rows_added == landed.count() - early.count()
    second = {r.table_name: r for r in star.update_star(spark, landed, star_dir).collect()}
    null_codes = star.network_dim(star.staging_model(landed)).where(
        F.col("network_event_code").isNull()).count()
    for name, r in second.items():
        assert r.rows_added == (null_codes if name == "network_dim" else 0), name
    fact = spark.read.parquet(star.table_dir(star_dir, "fact_table"))
    assert fact.groupBy("event_id").count().where("count > 1").count() == 0


def test_star_suite_counts_on_real_tables(spark, sf01):
    results = {(r.model, r.test, r.column_name): r for r in jobs.star_test_suite(spark, sf01).collect()}
    assert len(results) == 40
    fact_nn = results[("fact_table", "not_null", "location_key")]
    assert fact_nn.failures == 0 and fact_nn.status == "pass"
