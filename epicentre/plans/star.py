"""Star schema over the landed events: staging, four dimensions and a fact.

Every model is a DataFrame function of its inputs.  The build writes the
tables in dependency order, checks each against its column contract before
writing it, runs the declared tests after writing it, and skips a model when
a test failed on a table it reads.  Incremental maintenance appends only
rows whose key a table lacks and never changes stored rows.

Join strategy of the fact: the date and location dimensions are bounded by
the calendar and by the boundary layers, so they are broadcast after their
size is measured; the network dimension grows with the events, so it is a
shuffle join, with null codes routed around it (they can never match, and
hashing them all to one partition would skew the join).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicentre.functions.keys import date_key, surrogate_key
from epicentre.operators.quality import require_contract
from epicentre.operators.sizing import maybe_broadcast
from epicentre.schema import (
    ACCEPTED_STATUS, ACCEPTED_TSUNAMI, FACT_FIELDS, STAGING_RENAMES, STAR_CONTRACTS, STAR_KEYS,
)
from epicentre.session import cut_lineage

STAGING = "staging_table"
DATE_DIM = "date_dim"
NETWORK_DIM = "network_dim"
LOCATION_DIM = "location_dim"
EVENT_INFO_DIM = "event_info_dim"
FACT = "fact_table"
BUILD_ORDER = [STAGING, DATE_DIM, NETWORK_DIM, LOCATION_DIM, EVENT_INFO_DIM, FACT]
DIMENSIONS = [DATE_DIM, NETWORK_DIM, LOCATION_DIM, EVENT_INFO_DIM]

# Tables each model reads; a failed test on any of them skips the model.
UPSTREAM = {
    STAGING: [],
    DATE_DIM: [STAGING], NETWORK_DIM: [STAGING], LOCATION_DIM: [STAGING],
    EVENT_INFO_DIM: [STAGING],
    FACT: [STAGING, DATE_DIM, NETWORK_DIM, LOCATION_DIM],
}


# ---------------------------------------------------------------- models

def staging_model(landed: DataFrame) -> DataFrame:
    """The 32 staging columns: landed columns renamed; tz and alert dropped."""
    return landed.select(*[F.col(old).alias(new) for old, new in STAGING_RENAMES])


def date_dim(staging: DataFrame) -> DataFrame:
    """Observed event dates only, keyed by yyyyMMdd text."""
    return staging.select(
        date_key("event_time").alias("date_key"),
        F.to_date("event_time").alias("full_date"),
        F.col("event_year").alias("the_year"),
        F.col("event_month").alias("the_month"),
        F.col("event_day").alias("the_day"),
    ).distinct()


def network_dim(staging: DataFrame) -> DataFrame:
    """Distinct (code, network, sources); a code shared by networks repeats."""
    return staging.select("network_event_code", "source_network", "id_sources").distinct()


def location_dim(staging: DataFrame) -> DataFrame:
    """Distinct (country, region) pairs, nulls kept, with an MD5 key."""
    pairs = staging.select("country", "region").distinct()
    return pairs.select(surrogate_key("country", "region").alias("location_key"),
                        "country", "region")


def event_info_dim(staging: DataFrame) -> DataFrame:
    """Descriptive attributes, one row per event."""
    return staging.select(
        "event_id", "event_status", "event_type", "event_title", "magnitude_type",
        "available_data_types", "associated_ids").distinct()


def fact_table(staging: DataFrame, dates: DataFrame, networks: DataFrame,
               locations: DataFrame) -> DataFrame:
    """One row per staged event with date, network and location keys."""
    ev = staging.withColumn("__date_key", date_key("event_time"))

    d = dates.select(F.col("date_key").alias("__dk")).distinct()
    d, _ = maybe_broadcast(d)
    ev = ev.join(d, ev["__date_key"] == d["__dk"], "left")

    codes = networks.select(F.col("network_event_code").alias("__code")) \
                    .where(F.col("__code").isNotNull()).distinct()
    with_code = ev.where(F.col("network_event_code").isNotNull())
    no_code = ev.where(F.col("network_event_code").isNull()).withColumn("__code", F.lit(None).cast("string"))
    with_code = with_code.join(codes, with_code["network_event_code"] == codes["__code"], "left")
    ev = with_code.unionByName(no_code)

    loc = locations.select(F.col("location_key").alias("__lk"), F.col("country").alias("__c"),
                           F.col("region").alias("__r"))
    loc, _ = maybe_broadcast(loc)
    ev = ev.join(loc, ev["country"].eqNullSafe(loc["__c"]) & ev["region"].eqNullSafe(loc["__r"]),
                 "left")
    measures = [n for n, _ in FACT_FIELDS[4:]]
    return ev.select(
        "event_id", F.col("__dk").alias("date_key"), F.col("__code").alias("network_event_code"),
        F.col("__lk").alias("location_key"), *measures)


DIMENSIONS = {DATE_DIM: date_dim, NETWORK_DIM: network_dim, LOCATION_DIM: location_dim,
              EVENT_INFO_DIM: event_info_dim}


def fact_of(staging: DataFrame) -> DataFrame:
    """The fact rows of staged events, with keys from their own dimensions."""
    return fact_table(staging, date_dim(staging), network_dim(staging), location_dim(staging))


def build_models(landed: DataFrame) -> dict[str, DataFrame]:
    """All six models as lazy DataFrames from landed rows."""
    stg = staging_model(landed)
    return {STAGING: stg, **{name: model(stg) for name, model in DIMENSIONS.items()}, FACT: fact_of(stg)}


# ---------------------------------------------------------------- tests

@dataclass(frozen=True)
class StarTest:
    model: str
    test: str
    column: str
    accepted: tuple = ()
    parent: str = ""
    parent_column: str = ""


def _not_null(model: str, *cols: str) -> list[StarTest]:
    return [StarTest(model, "not_null", c) for c in cols]


# The forty declared tests of the six models.
STAR_TESTS: list[StarTest] = (
    _not_null(STAGING, "event_id", "event_time", "updated_time", "tsunami_flag",
              "significance_score", "longitude", "latitude", "depth", "event_year",
              "event_month", "event_day", "event_hour")
    + [StarTest(STAGING, "unique", "event_id"),
       StarTest(STAGING, "accepted_values", "tsunami_flag", tuple(ACCEPTED_TSUNAMI))]
    + _not_null(DATE_DIM, "date_key", "full_date", "the_year", "the_month", "the_day")
    + _not_null(NETWORK_DIM, "network_event_code")
    + [StarTest(NETWORK_DIM, "unique", "network_event_code")]
    + _not_null(LOCATION_DIM, "location_key")
    + [StarTest(LOCATION_DIM, "unique", "location_key")]
    + _not_null(EVENT_INFO_DIM, "event_id")
    + [StarTest(EVENT_INFO_DIM, "unique", "event_id"),
       StarTest(EVENT_INFO_DIM, "accepted_values", "event_status", tuple(ACCEPTED_STATUS))]
    + _not_null(FACT, "event_id", "date_key", "location_key", "event_time", "updated_time",
                "tsunami_flag", "significance_score", "depth", "longitude", "latitude")
    + [StarTest(FACT, "unique", "event_id"),
       StarTest(FACT, "accepted_values", "tsunami_flag", tuple(ACCEPTED_TSUNAMI)),
       StarTest(FACT, "relationships", "date_key", parent=DATE_DIM, parent_column="date_key"),
       StarTest(FACT, "relationships", "location_key", parent=LOCATION_DIM,
                parent_column="location_key")]
)

RESULT_SCHEMA = "model string, test string, column_name string, failures bigint, status string"


def _test_frames(model: str, tables: dict[str, DataFrame]) -> list[DataFrame]:
    """One single-row frame (model, test, column_name, failures) per test.

    Not-null and accepted-values tests of a table share one scan.
    """
    tests = [t for t in STAR_TESTS if t.model == model]
    table = tables[model]
    frames = []
    scan_tests = [t for t in tests if t.test in ("not_null", "accepted_values")]
    if scan_tests:
        measures = []
        for i, t in enumerate(scan_tests):
            c = F.col(t.column)
            if t.test == "not_null":
                measures.append(F.count_if(c.isNull()).alias(f"m{i}"))
            else:
                measures.append(F.count_distinct(
                    F.when(c.isNotNull() & ~c.isin(list(t.accepted)), c)).alias(f"m{i}"))
        counts = table.agg(*measures)
        rows = F.array(*[F.struct(F.lit(t.test).alias("test"), F.lit(t.column).alias("column_name"),
                                  F.col(f"m{i}").cast("bigint").alias("failures"))
                         for i, t in enumerate(scan_tests)])
        frames.append(counts.select(F.explode(rows).alias("r"))
                            .select(F.lit(model).alias("model"), "r.*"))
    for t in tests:
        if t.test == "unique":
            dup = (table.where(F.col(t.column).isNotNull()).groupBy(t.column).count()
                        .where("count > 1"))
            frames.append(dup.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(model).alias("model"), F.lit(t.test).alias("test"),
                F.lit(t.column).alias("column_name"), "failures"))
        elif t.test == "relationships":
            parent = tables[t.parent].select(F.col(t.parent_column).alias("__pk"))
            orphans = (table.where(F.col(t.column).isNotNull())
                            .join(parent, F.col(t.column) == F.col("__pk"), "left_anti"))
            frames.append(orphans.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(model).alias("model"), F.lit(t.test).alias("test"),
                F.lit(t.column).alias("column_name"), "failures"))
    return frames


def test_results(tables: dict[str, DataFrame], models: list[str] | None = None) -> DataFrame:
    """(model, test, column_name, failures, status) of the declared tests."""
    frames = []
    for model in models or BUILD_ORDER:
        frames += _test_frames(model, tables)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


# ---------------------------------------------------------------- storage

def table_dir(star_dir: str, name: str) -> str:
    return os.path.join(star_dir, name)


def read_star(spark: SparkSession, star_dir: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(table_dir(star_dir, n)) for n in names or BUILD_ORDER}


def build_star(spark: SparkSession, landed: DataFrame, star_dir: str,
               mode: str = "errorifexists", skip_downstream: bool = True) -> DataFrame:
    """Write all six tables in order, testing each; returns the test results.

    With ``skip_downstream`` a model is skipped (its tests reported
    'skipped') when a test failed on a table it reads; without it every
    table is written and all tests still run.  ``mode='overwrite'`` replaces
    earlier contents (a full refresh).
    """
    results: list[tuple] = []
    failed: set[str] = set()
    skipped: set[str] = set()
    written: dict[str, DataFrame] = {}
    for name in BUILD_ORDER:
        if skip_downstream and any(up in failed or up in skipped for up in UPSTREAM[name]):
            skipped.add(name)
            results += [(t.model, t.test, t.column, None, "skipped")
                        for t in STAR_TESTS if t.model == name]
            continue
        if name == FACT:
            df = fact_table(written[STAGING], written[DATE_DIM], written[NETWORK_DIM],
                            written[LOCATION_DIM])
        elif name == STAGING:
            df = staging_model(landed)
        else:
            df = DIMENSIONS[name](written[STAGING])
        require_contract(df, STAR_CONTRACTS[name], name)
        df.write.mode(mode).parquet(table_dir(star_dir, name))
        written[name] = spark.read.parquet(table_dir(star_dir, name))
        rows = test_results(written, [name]).collect()
        results += [(r["model"], r["test"], r["column_name"], r["failures"], r["status"])
                    for r in rows]
        if any(r["status"] == "fail" for r in rows):
            failed.add(name)
    order = {(t.model, t.test, t.column): i for i, t in enumerate(STAR_TESTS)}
    results.sort(key=lambda r: order[(r[0], r[1], r[2])])
    return spark.createDataFrame(
        results, "model string, test string, column_name string, failures bigint, status string"
    ).select("model", "test", "column_name", "status", "failures")


def update_star(spark: SparkSession, landed: DataFrame, star_dir: str) -> DataFrame:
    """Append to each table the candidate rows whose key it lacks.

    Candidates are the models built from ``landed``; a candidate with a null
    key is always added, stored rows never change, and dimensions are written
    before the fact.  New rows are materialised before each append, so the
    anti join is not evaluated again after the table has grown.  Fact rows are
    built only for events that the fact lacks.  Returns
    (table_name, rows_before, rows_added, rows_after).
    """
    staging = staging_model(landed)
    stats = []
    for name in BUILD_ORDER:
        path = table_dir(star_dir, name)
        key = STAR_KEYS[name]
        current = spark.read.parquet(path)
        before = current.count()
        keys = current.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull())
        cand = staging if name in (STAGING, FACT) else DIMENSIONS[name](staging)
        fresh = cand.join(keys, cand[key] == keys["__k"], "left_anti")
        if name == FACT:
            fresh = fact_of(cut_lineage(fresh))
        require_contract(fresh, STAR_CONTRACTS[name], name)
        fresh = cut_lineage(fresh)
        added = fresh.count()
        if added:
            fresh.write.mode("append").parquet(path)
        stats.append((name, before, added, before + added))
    return spark.createDataFrame(
        stats, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the landed table registered as ``quake_landed``; the tests
# compare the models above with these results.

STAGING_MODEL_SQL = """
SELECT event_id, magnitude, place, event_time, updated_time, felt AS felt_reports,
       cdi AS community_intensity, mmi AS mercalli_intensity, status AS event_status,
       tsunami AS tsunami_flag, significance AS significance_score, network AS source_network,
       code AS network_event_code, ids AS associated_ids, sources AS id_sources,
       types AS available_data_types, nst AS station_count, dmin AS nearest_station_distance,
       rms AS rms_residual, gap AS azimuthal_gap, magnitude_type, event_type, title AS event_title,
       longitude, latitude, depth, country, region, year AS event_year, month AS event_month,
       day AS event_day, hour AS event_hour
FROM quake_landed
"""

DATE_DIM_SQL = """
SELECT DISTINCT strftime(event_time, '%Y%m%d') AS date_key, CAST(event_time AS DATE) AS full_date,
       year AS the_year, month AS the_month, day AS the_day
FROM quake_landed
"""

NETWORK_DIM_SQL = """
SELECT DISTINCT code AS network_event_code, network AS source_network, sources AS id_sources
FROM quake_landed
"""

LOCATION_DIM_SQL = """
SELECT md5(coalesce(country, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(region, '_dbt_utils_surrogate_key_null_')) AS location_key, country, region
FROM (SELECT DISTINCT country, region FROM quake_landed)
"""

EVENT_INFO_DIM_SQL = """
SELECT DISTINCT event_id, status AS event_status, event_type, title AS event_title,
       magnitude_type, types AS available_data_types, ids AS associated_ids
FROM quake_landed
"""

FACT_TABLE_SQL = """
SELECT l.event_id, strftime(l.event_time, '%Y%m%d') AS date_key,
       CASE WHEN l.code IN (SELECT code FROM quake_landed WHERE code IS NOT NULL)
            THEN l.code END AS network_event_code,
       md5(coalesce(l.country, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(l.region, '_dbt_utils_surrogate_key_null_')) AS location_key,
       l.event_time, l.updated_time, l.magnitude, l.felt AS felt_reports,
       l.cdi AS community_intensity, l.mmi AS mercalli_intensity, l.tsunami AS tsunami_flag,
       l.significance AS significance_score, l.nst AS station_count,
       l.dmin AS nearest_station_distance, l.rms AS rms_residual, l.gap AS azimuthal_gap,
       l.depth, l.longitude, l.latitude
FROM quake_landed l
"""
