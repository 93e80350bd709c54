"""Job entry points: each takes a Spark session and a tables folder.

A tables folder holds the system's Parquet tables (``quake_features``,
``quake_log``, ``quake_landed``, ``admin0_shapes``, ``admin1_shapes``,
``avro_schemas``).  Every job reads whole tables and returns a DataFrame.
Jobs that take run days or windows use the full span present in the data
unless told otherwise.  Jobs that write (loads, star builds, publishing)
write under a fresh folder of the shared checkpoint folder
(``spark.checkpoint.dir``) and never into the tables folder; the landed
table they extend is the given ``quake_landed`` snapshot plus that folder.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicentre.functions.avro import decode_framed, encode_framed
from epicentre.functions.mollweide import with_mollweide
from epicentre.functions.timeparts import epoch_ms_to_ntz, with_event_times
from epicentre.operators import quality
from epicentre.operators.decluster import declustered
from epicentre.operators.dedupe import first_per_key
from epicentre.operators.geocode import GeoIndex, build_index, geocode_detail
from epicentre.plans import daily, geography, history, load, relog, reports, seismicity, star, withdraw
from epicentre.plans.quarantine import quarantine_table
from epicentre.schema import (
    ACCEPTED_STATUS, ACCEPTED_TSUNAMI, FEED_SCHEMA, LANDED_SCHEMA, LOG_SCHEMA, RECORD_COLUMNS, RECORD_FIELDS,
    REQUIRED_RECORD_FIELDS,
)
from epicentre.session import checkpoint_root, fresh_work_dir
from epicentre.sources import landed as landed_src
from epicentre.sources import layers as layer_src
from epicentre.sources import log as log_src
from epicentre.sources.feed import flatten_features
from epicentre.sources.snapshots import SnapshotTable
from epicentre.sources.tables import read_table, table_path
from epicentre.streaming.log_stream import start_log_stream, stream_dirs

SCHEMA_V1 = 41
SCHEMA_V2 = 57
PUBLISH_PARTITIONS = 8


# ---------------------------------------------------------------- inputs

def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quake_features", FEED_SCHEMA)


def flat_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_features(features(spark, tables_dir))


def message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_src.read_log(spark, table_path(tables_dir, "quake_log"))


def schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "avro_schemas")


def landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quake_landed")


_GEO_INDEXES: dict[tuple, GeoIndex] = {}


def geo_index(spark: SparkSession, tables_dir: str) -> GeoIndex:
    """The index of the boundary layers, built once per application for each content."""
    layers = [read_table(spark, tables_dir, name) for name in ("admin0_shapes", "admin1_shapes")]
    content = [layer.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*layer.columns).cast("decimal(38,0)"))).first()
               for layer in layers]
    key = (spark.sparkContext.applicationId, *map(tuple, content))
    if key not in _GEO_INDEXES:
        checkpoint_root(spark)
        _GEO_INDEXES[key] = build_index(*layers)
    return _GEO_INDEXES[key]


def writable_landed(spark: SparkSession, tables_dir: str, work: str) -> landed_src.LandedTable:
    """The landed snapshot of the tables folder, extended under ``work``."""
    return landed_src.LandedTable(target=os.path.join(work, "landed"),
                                  base=[table_path(tables_dir, "quake_landed")])


def _span(first: datetime.date | None, last: datetime.date | None) -> tuple[str, str]:
    """Both days as text; without rows the first day of the epoch, on which nothing happened."""
    nothing = datetime.date(1970, 1, 1)
    return (first or nothing).isoformat(), (last or nothing).isoformat()


def run_day_span(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """First and last producer run day present in the log."""
    row = message_log(spark, tables_dir).agg(
        F.min(log_src.run_day("timestamp")).alias("a"),
        F.max(log_src.run_day("timestamp")).alias("b")).first()
    return _span(row["a"], row["b"])


def feed_day_span(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """First and last UTC event date in the feed."""
    t = F.col("properties.time")
    row = features(spark, tables_dir).agg(
        F.to_date(F.min(epoch_ms_to_ntz(t))).alias("a"),
        F.to_date(F.max(epoch_ms_to_ntz(t))).alias("b")).first()
    return _span(row["a"], row["b"])


def _required_present(df: DataFrame) -> DataFrame:
    cond = None
    for c in REQUIRED_RECORD_FIELDS:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


# ---------------------------------------------------------------- ingest

def feed_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed features as 28-field records plus feed_day and fetched_at."""
    return flat_features(spark, tables_dir)


def avro_encode_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Framed Avro values (schema 41) of feed records with all required fields."""
    records = _required_present(flat_features(spark, tables_dir)).select(*RECORD_COLUMNS)
    registry = schemas(spark, tables_dir).where(F.col("schema_id") == SCHEMA_V1) \
        .select("schema_id", "schema_text")
    joined = records.withColumn("schema_id", F.lit(SCHEMA_V1).cast("bigint")) \
                    .join(F.broadcast(registry), "schema_id")
    framed = encode_framed(joined, "schema_id", "schema_text", RECORD_COLUMNS, ["event_id"])
    return framed.select("event_id", F.encode("event_id", "UTF-8").alias("key"), "value")


def avro_decode_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid log messages decoded to the 28 record fields."""
    valid = log_src.valid_messages(message_log(spark, tables_dir), schemas(spark, tables_dir))
    return valid.select("partition", "offset", "timestamp", "schema_id", *RECORD_COLUMNS)


def avro_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records encoded to framed Avro and decoded again, field by field."""
    encoded = avro_encode_frame(spark, tables_dir)
    framed = encoded.withColumn("schema_id", log_src.frame_schema_id(F.col("value")))
    decoded = decode_framed(framed.withColumn("value_bytes", F.length("value")), "value", "schema_id",
                            schemas(spark, tables_dir), RECORD_FIELDS, ["schema_id", "value_bytes"])
    return decoded.select(*RECORD_COLUMNS, "schema_id", F.col("value_bytes").cast("int"))


def bad_frame_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be decoded, with the first failed check."""
    return log_src.quarantined_messages(message_log(spark, tables_dir), schemas(spark, tables_dir))


def quarantine_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable log messages per producer run and reason, to watch producer health."""
    decoded = log_src.decode_log(message_log(spark, tables_dir), schemas(spark, tables_dir), [])
    return (decoded.where(F.col("reason").isNotNull())
                   .groupBy(log_src.run_day("timestamp").alias("run_day"), "reason")
                   .agg(F.count(F.lit(1)).alias("messages")))


def event_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages with whole-second UTC times and calendar parts."""
    valid = avro_decode_log(spark, tables_dir)
    return with_event_times(valid.select("partition", "offset", "event_id", "event_time",
                                         "updated_time"))


def log_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run day and partition: first and last offset; one manifest per day."""
    checkpoint_root(spark)
    ranges = log_src.offset_ranges(message_log(spark, tables_dir))
    out = os.path.join(fresh_work_dir(spark, "manifests"), "manifest")
    log_src.write_manifests(ranges, out)
    return log_src.read_manifest(spark, out).select(
        "run_day", "topic", "partition", "start_offset", "end_offset", "messages")


def manifest_scan_bounds(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """[starting, ending) offsets per partition for one run (default: the last)."""
    day = day or run_day_span(spark, tables_dir)[1]
    return log_src.scan_bounds(message_log(spark, tables_dir), day)


def offset_bounded_scan(spark: SparkSession, tables_dir: str, first_day: str | None = None,
                        last_day: str | None = None) -> DataFrame:
    """Messages inside the manifests of runs first..last (default: all runs)."""
    lg = message_log(spark, tables_dir)
    if first_day is None or last_day is None:
        first_day, last_day = run_day_span(spark, tables_dir)
    manifest = log_src.offset_ranges(lg.where(log_src.run_days_between(first_day, last_day)))
    return log_src.bounded_scan(lg, manifest)


def first_version_per_event(spark: SparkSession, tables_dir: str, first_day: str | None = None,
                            last_day: str | None = None) -> DataFrame:
    """One message per event id of runs first..last: lowest partition, then offset."""
    if first_day is None or last_day is None:
        first_day, last_day = run_day_span(spark, tables_dir)
    lg = message_log(spark, tables_dir).where(log_src.run_days_between(first_day, last_day))
    valid = log_src.valid_messages(lg, schemas(spark, tables_dir))
    return first_per_key(valid.select("partition", "offset", *RECORD_COLUMNS),
                         "event_id", ["partition", "offset"])


def dropped_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later versions of events that first-version-wins loading ignores."""
    valid = log_src.valid_messages(message_log(spark, tables_dir), schemas(spark, tables_dir))
    return reports.dropped_revisions(valid)


def late_arrivals_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer run: messages, late events and the largest delay in days."""
    valid = log_src.valid_messages(message_log(spark, tables_dir), schemas(spark, tables_dir))
    return reports.late_arrivals_per_run(valid)


def publish_window_to_log(spark: SparkSession, tables_dir: str, start_ms: int | None = None,
                          end_ms: int | None = None,
                          partitions: int = PUBLISH_PARTITIONS) -> DataFrame:
    """Publish feed events of [start, end) to a fresh log, with a manifest per run."""
    checkpoint_root(spark)
    if start_ms is None or end_ms is None:
        first, last = feed_day_span(spark, tables_dir)
        start_ms, end_ms = load.day_range_ms(first, last)
    work = fresh_work_dir(spark, "publish")
    return load.publish_window(spark, features(spark, tables_dir), schemas(spark, tables_dir),
                               start_ms, end_ms, partitions, os.path.join(work, "log"),
                               os.path.join(work, "manifests"))


def repartition_log(spark: SparkSession, tables_dir: str, partitions: int = 12) -> DataFrame:
    """Move the log to a topic with other partitions and the newest schema; the new messages."""
    checkpoint_root(spark)
    work = fresh_work_dir(spark, "relog")
    return relog.repartition_log(
        spark, message_log(spark, tables_dir), schemas(spark, tables_dir), SCHEMA_V2, partitions, "quake-events-v2",
        SnapshotTable(os.path.join(work, "log"), LOG_SCHEMA), os.path.join(work, "manifests"),
        quarantine_table(os.path.join(work, "quarantine")))


# ---------------------------------------------------------------- geography

def boundary_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both boundary layers as one table of named multipolygons."""
    return layer_src.boundary_layers(read_table(spark, tables_dir, "admin0_shapes"),
                                     read_table(spark, tables_dir, "admin1_shapes"))


def _landed_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_rows(spark, tables_dir).select("event_id", "longitude", "latitude")


def geocoded_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed event with all geocoding columns (stored geography ignored)."""
    checkpoint_root(spark)
    return geocode_detail(_landed_points(spark, tables_dir), geo_index(spark, tables_dir))


def country_exact_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country polygon containing each landed event, if any."""
    from epicentre.operators.geocode import exact_country
    df = exact_country(_landed_points(spark, tables_dir), geo_index(spark, tables_dir),
                       "longitude", "latitude", out="country")
    return df.select("event_id", "country")


def region_exact_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named region polygon containing each landed event, with its country."""
    from epicentre.operators.geocode import exact_region
    df = exact_region(_landed_points(spark, tables_dir), geo_index(spark, tables_dir),
                      "longitude", "latitude", out="region", out_country="region_country")
    return df.select("event_id", "region", "region_country")


def mollweide_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mollweide x and y in metres of each landed event."""
    return with_mollweide(_landed_points(spark, tables_dir), "longitude", "latitude") \
        .select("event_id", "x", "y")


def country_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest country, by projected distance, of events no country contains."""
    detail = geocoded_landed(spark, tables_dir)
    return detail.where(F.col("country_exact").isNull()).select(
        "event_id", F.col("country_nearest").alias("country"),
        F.col("country_nearest_m").alias("distance_m"))


def region_nearest_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest region of the assigned country for events without an exact region."""
    detail = geocoded_landed(spark, tables_dir)
    return detail.where(F.col("region_exact").isNull()).select(
        "event_id", "country", F.col("region_nearest").alias("region"),
        F.col("region_nearest_m").alias("distance_m"))


def countries_needing_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assigned countries of events lacking an exact region, with counts."""
    return reports.countries_needing_regions(geocoded_landed(spark, tables_dir))


def region_fallback_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the reach of nearest-region fallbacks over landed events."""
    return reports.region_fallback_distances(geocoded_landed(spark, tables_dir))


def reverse_geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country and region of every landed event, with how each was found."""
    return geocoded_landed(spark, tables_dir).select(
        "event_id", "country", "region", "country_source", "region_source")


def geocode_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per way their country and region were found."""
    return reports.geocode_match_summary(geocoded_landed(spark, tables_dir))


def layer_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose exact region belongs to another country than assigned."""
    return reports.layer_disagreements(geocoded_landed(spark, tables_dir))


# ---------------------------------------------------------------- loads

def load_log_batch(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Load one producer run (default: the last) into the landed table."""
    checkpoint_root(spark)
    day = day or run_day_span(spark, tables_dir)[1]
    work = fresh_work_dir(spark, "load")
    return load.load_log_batch(spark, message_log(spark, tables_dir), schemas(spark, tables_dir),
                               geo_index(spark, tables_dir),
                               writable_landed(spark, tables_dir, work), day,
                               rejects_dir=os.path.join(work, "rejected"))


def insert_if_absent_landed(spark: SparkSession, tables_dir: str, first_day: str | None = None,
                            last_day: str | None = None) -> DataFrame:
    """The landed table after inserting first versions it lacks (default: all runs)."""
    checkpoint_root(spark)
    if first_day is None or last_day is None:
        first_day, last_day = run_day_span(spark, tables_dir)
    work = fresh_work_dir(spark, "insert")
    return load.insert_if_absent(spark, message_log(spark, tables_dir),
                                 schemas(spark, tables_dir), geo_index(spark, tables_dir),
                                 writable_landed(spark, tables_dir, work), first_day, last_day,
                                 rejects_dir=os.path.join(work, "rejected"))


def backfill_date_range(spark: SparkSession, tables_dir: str, first_day: str | None = None,
                        last_day: str | None = None) -> DataFrame:
    """Load a range of days from the feed (default: every day in it)."""
    checkpoint_root(spark)
    if first_day is None or last_day is None:
        first_day, last_day = feed_day_span(spark, tables_dir)
    work = fresh_work_dir(spark, "backfill")
    return load.backfill(spark, features(spark, tables_dir), geo_index(spark, tables_dir),
                         writable_landed(spark, tables_dir, work), first_day, last_day,
                         rejects_dir=os.path.join(work, "rejected"))


def catch_up_missed_runs(spark: SparkSession, tables_dir: str, last_completed: str | None = None,
                         today: str | None = None) -> DataFrame:
    """Load every run after the last completed one (default: all runs)."""
    checkpoint_root(spark)
    first, last = run_day_span(spark, tables_dir)
    if last_completed is None:
        last_completed = (datetime.date.fromisoformat(first) - datetime.timedelta(days=1)).isoformat()
    today = today or last
    work = fresh_work_dir(spark, "catchup")
    return load.catch_up(spark, message_log(spark, tables_dir), schemas(spark, tables_dir),
                         geo_index(spark, tables_dir), writable_landed(spark, tables_dir, work),
                         os.path.join(work, "progress"), last_completed, today,
                         rejects_dir=os.path.join(work, "rejected"))


def stream_log_to_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the whole log into the landed table; returns the inserted rows."""
    checkpoint_root(spark)
    work = fresh_work_dir(spark, "stream")
    dirs = stream_dirs(work)
    landed = writable_landed(spark, tables_dir, work)
    query = start_log_stream(spark, table_path(tables_dir, "quake_log"),
                             schemas(spark, tables_dir), geo_index(spark, tables_dir), landed,
                             dirs["checkpoint"], dirs["quarantine"])
    query.awaitTermination()
    return landed_src.LandedTable(target=landed.target).read(spark)


def daily_feed_to_star(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Run one day (default: the feed's last) from the feed to the star; the fact rows it adds."""
    checkpoint_root(spark)
    day = day or feed_day_span(spark, tables_dir)[1]
    work = fresh_work_dir(spark, "daily")
    landed = writable_landed(spark, tables_dir, work)
    star.build_star(spark, landed.read(spark), os.path.join(work, "star"), skip_downstream=False)
    return daily.run_day(spark, features(spark, tables_dir), schemas(spark, tables_dir),
                         geo_index(spark, tables_dir), landed, work, day)


def create_landed_table(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Create the landed table if absent; describe its columns afterwards."""
    location = location or table_path(tables_dir, "quake_landed")
    landed_src.create_if_absent(spark, location)
    return landed_src.describe_columns(spark, location)


def loaded_ids_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct event ids already in the landed table."""
    return landed_src.read_ids(spark, table_path(tables_dir, "quake_landed"))


def schema_evolution_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append schema-57 messages (with mag_error) to a table of schema-41 ones."""
    checkpoint_root(spark)
    lg, sc = message_log(spark, tables_dir), schemas(spark, tables_dir)
    v2_fields = log_src.schema_fields(sc, SCHEMA_V2)
    # Each message is decoded once, under its own schema.
    schema_id = log_src.frame_schema_id(F.col("value"))
    target = os.path.join(fresh_work_dir(spark, "evolve"), "messages")
    old = log_src.valid_messages(lg.where(schema_id == SCHEMA_V1), sc).select(
        "partition", "offset", *RECORD_COLUMNS)
    old.write.parquet(target)
    batch = log_src.valid_messages(lg.where(schema_id == SCHEMA_V2), sc, v2_fields).select(
        "partition", "offset", *[n for n, _ in v2_fields])
    from epicentre.operators.incremental import append_widening
    return append_widening(spark, batch, target)


def _landed_after_all_runs(spark: SparkSession, tables_dir: str, work: str) -> landed_src.LandedTable:
    """The landed table with every producer run of the log loaded."""
    landed = writable_landed(spark, tables_dir, work)
    load.catch_up(spark, message_log(spark, tables_dir), schemas(spark, tables_dir), geo_index(spark, tables_dir),
                  landed, os.path.join(work, "progress"), None, run_day_span(spark, tables_dir)[1])
    return landed


def landed_as_of_run(spark: SparkSession, tables_dir: str, day: str = "2026-04-15") -> DataFrame:
    """The landed table as it was after the last run up to ``day``, though all runs are loaded by now."""
    checkpoint_root(spark)
    return _landed_after_all_runs(spark, tables_dir, fresh_work_dir(spark, "as-of")).read(spark, as_of=day)


def withdraw_run(spark: SparkSession, tables_dir: str, day: str = "2026-03-09") -> DataFrame:
    """Take the run of ``day`` out of the landed table and the star; what became of each of its events."""
    checkpoint_root(spark)
    work = fresh_work_dir(spark, "withdraw")
    landed = _landed_after_all_runs(spark, tables_dir, work)
    return withdraw.withdraw_run(spark, message_log(spark, tables_dir), schemas(spark, tables_dir),
                                 geo_index(spark, tables_dir), landed, day, os.path.join(work, "star"))


def event_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of all events from the landed table and the log, with validity intervals."""
    checkpoint_root(spark)
    table = history.history_table(fresh_work_dir(spark, "history"))
    received = history.landed_versions(landed_rows(spark, tables_dir)).unionByName(
        history.logged_versions(message_log(spark, tables_dir), schemas(spark, tables_dir)))
    return history.add_versions(spark, table, received)


def refresh_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed events whose country or region the current layers change, with both places."""
    checkpoint_root(spark)
    work = fresh_work_dir(spark, "geography")
    landed = SnapshotTable(os.path.join(work, "landed"), LANDED_SCHEMA)
    landed.append(landed_rows(spark, tables_dir))
    star_dir = os.path.join(work, "star")
    star.build_star(spark, landed.read(spark), star_dir, skip_downstream=False)
    return geography.refresh_geography(spark, landed, geo_index(spark, tables_dir), star_dir)


# ---------------------------------------------------------------- catalogue

def _earthquakes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed earthquakes of known magnitude."""
    magnitude = F.col("magnitude")
    return landed_rows(spark, tables_dir).where(
        (F.col("event_type") == "earthquake") & magnitude.isNotNull() & ~F.isnan(magnitude)
        & (F.abs(magnitude) != float("inf"))).select("event_id", "magnitude", "event_time", "latitude", "longitude")


def decluster_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mainshocks, foreshocks and aftershocks among the earthquakes of the landed table."""
    checkpoint_root(spark)
    return declustered(_earthquakes(spark, tables_dir))


def smoothed_seismicity_map(spark: SparkSession, tables_dir: str, least_magnitude: float = 2.0) -> DataFrame:
    """Mainshocks of at least a magnitude per cell of a fine grid, counted and smoothed."""
    mains = decluster_catalogue(spark, tables_dir).where("role = 'mainshock'").select("event_id")
    strong = _earthquakes(spark, tables_dir).where(F.col("magnitude") >= least_magnitude)
    return seismicity.smoothed_map(spark, strong.join(mains, "event_id", "left_semi"))


# ---------------------------------------------------------------- quality

def dq_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of the required fields of feed records."""
    return quality.null_counts(flat_features(spark, tables_dir), REQUIRED_RECORD_FIELDS)


def dq_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated event ids and codes among feed records."""
    flat = flat_features(spark, tables_dir)
    return quality.duplicate_values(flat, "event_id").unionByName(
        quality.duplicate_values(flat, "code"))


def dq_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed statuses and tsunami flags outside their accepted sets."""
    flat = flat_features(spark, tables_dir)
    return quality.unaccepted_values(flat, "status", ACCEPTED_STATUS).unionByName(
        quality.unaccepted_values(flat, "tsunami", ACCEPTED_TSUNAMI))


def dq_load_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed record with whether the landed constraints accept it, and why not."""
    checked = quality.with_constraint_check(flat_features(spark, tables_dir))
    return checked.select("event_id", "feed_day", "fetched_at", "accepted", "reasons")


def dq_schema_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between schema-57 messages and the 28-field record contract."""
    lg, sc = message_log(spark, tables_dir), schemas(spark, tables_dir)
    contract = log_src.schema_fields(sc, SCHEMA_V1)
    v2_fields = log_src.schema_fields(sc, SCHEMA_V2)
    table = log_src.decode_log(lg, sc, v2_fields).where(
        F.col("reason").isNull() & (F.col("schema_id") == SCHEMA_V2)
    ).select(*[n for n, _ in v2_fields])
    diffs = quality.schema_differences(table.schema, contract)
    return spark.createDataFrame(diffs, quality.SCHEMA_DIFFERENCE_TYPE)


def dq_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows (all events) whose keys are missing from dimensions of pre-2026 events."""
    landed = landed_rows(spark, tables_dir)
    models = star.build_models(landed)
    early = star.build_models(landed.where(F.col("event_time") < F.lit("2026-01-01").cast("timestamp_ntz")))
    fact = models[star.FACT]
    date_orphans = quality.orphans(fact, "date_key", early[star.DATE_DIM], "date_key", ["event_id"])
    loc_orphans = quality.orphans(fact, "location_key", early[star.LOCATION_DIM], "location_key",
                                  ["event_id"])
    return (date_orphans.select(F.lit("date_key").alias("column_name"), "event_id", "key_value")
            .unionByName(loc_orphans.select(F.lit("location_key").alias("column_name"),
                                            "event_id", "key_value")))


def star_test_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forty declared tests over the six tables built from the landed table."""
    tables = star.build_models(landed_rows(spark, tables_dir))
    return star.test_results(tables).select("model", "test", "column_name", "failures", "status")


def network_code_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes used by more than one network in the landed table."""
    return reports.network_code_collisions(landed_rows(spark, tables_dir))


def location_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location keys shared by distinct (country, region) pairs."""
    return reports.location_key_collisions(landed_rows(spark, tables_dir))


# ---------------------------------------------------------------- star

def staging_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.staging_model(landed_rows(spark, tables_dir))


def date_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.date_dim(staging_model(spark, tables_dir))


def network_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.network_dim(staging_model(spark, tables_dir))


def location_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.location_dim(staging_model(spark, tables_dir))


def event_info_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.event_info_dim(staging_model(spark, tables_dir))


def fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.build_models(landed_rows(spark, tables_dir))[star.FACT]


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and test all six star tables into a fresh folder; the test results."""
    checkpoint_root(spark)
    star_dir = fresh_work_dir(spark, "star")
    return star.build_star(spark, landed_rows(spark, tables_dir), star_dir)


def full_refresh_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite star tables left by an earlier run with a full build; the fact after."""
    checkpoint_root(spark)
    star_dir = fresh_work_dir(spark, "star")
    landed = landed_rows(spark, tables_dir)
    earlier = landed.where(F.col("event_time") < F.lit("2026-02-01").cast("timestamp_ntz"))
    star.build_star(spark, earlier, star_dir, skip_downstream=False)
    star.build_star(spark, landed, star_dir, mode="overwrite", skip_downstream=False)
    return spark.read.parquet(star.table_dir(star_dir, star.FACT))


def incremental_star_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star built from events before February 2026, then brought up to date."""
    checkpoint_root(spark)
    star_dir = fresh_work_dir(spark, "star")
    landed = landed_rows(spark, tables_dir)
    earlier = landed.where(F.col("event_time") < F.lit("2026-02-01").cast("timestamp_ntz"))
    star.build_star(spark, earlier, star_dir, skip_downstream=False)
    return star.update_star(spark, landed, star_dir)


def country_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and largest magnitude per country and day."""
    return reports.country_day_summary(landed_rows(spark, tables_dir))


def region_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, region and month from the star: counts, magnitudes, tsunamis."""
    models = star.build_models(landed_rows(spark, tables_dir))
    return reports.region_month_summary(models[star.FACT], models[star.LOCATION_DIM],
                                        models[star.DATE_DIM])


def network_day_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per reporting network and day from the staging table."""
    return reports.network_day_activity(staging_model(spark, tables_dir))



# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables registered under their names; the tests compare
# the jobs above with these results.

_FLAT_FEED = """
WITH flat AS (
SELECT id AS event_id,
       properties."mag" AS magnitude,
       properties."place" AS place,
       properties."time" AS event_time,
       properties."updated" AS updated_time,
       properties."tz" AS tz,
       properties."felt" AS felt,
       properties."cdi" AS cdi,
       properties."mmi" AS mmi,
       properties."alert" AS alert,
       properties."status" AS status,
       properties."tsunami" AS tsunami,
       properties."sig" AS significance,
       properties."net" AS network,
       properties."code" AS code,
       properties."ids" AS ids,
       properties."sources" AS sources,
       properties."types" AS types,
       properties."nst" AS nst,
       properties."dmin" AS dmin,
       properties."rms" AS rms,
       properties."gap" AS gap,
       properties."magType" AS magnitude_type,
       properties."type" AS event_type,
       properties."title" AS title,
       geometry.coordinates[1] AS longitude,
       geometry.coordinates[2] AS latitude,
       geometry.coordinates[3] AS depth,
       feed_day,
       fetched_at
FROM quake_features)
"""

FEED_FLATTEN_SQL = _FLAT_FEED + "SELECT * FROM flat"

DQ_NOT_NULL_SQL = _FLAT_FEED + """
SELECT 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS failures FROM flat
UNION ALL SELECT 'event_time' AS column_name, count(*) FILTER (WHERE event_time IS NULL) AS failures FROM flat
UNION ALL SELECT 'updated_time' AS column_name, count(*) FILTER (WHERE updated_time IS NULL) AS failures FROM flat
UNION ALL SELECT 'tsunami' AS column_name, count(*) FILTER (WHERE tsunami IS NULL) AS failures FROM flat
UNION ALL SELECT 'significance' AS column_name, count(*) FILTER (WHERE significance IS NULL) AS failures FROM flat
UNION ALL SELECT 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL) AS failures FROM flat
UNION ALL SELECT 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL) AS failures FROM flat
UNION ALL SELECT 'depth' AS column_name, count(*) FILTER (WHERE depth IS NULL) AS failures FROM flat
"""

DQ_UNIQUE_SQL = _FLAT_FEED + """
SELECT 'event_id' AS column_name, event_id AS value, count(*) AS occurrences
FROM flat WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'code', code, count(*) FROM flat WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
"""

DQ_ACCEPTED_VALUES_SQL = _FLAT_FEED + """
SELECT 'status' AS column_name, status AS value, count(*) AS occurrences FROM flat
WHERE status IS NOT NULL AND status NOT IN ('automatic', 'reviewed', 'deleted') GROUP BY status
UNION ALL
SELECT 'tsunami', CAST(tsunami AS VARCHAR), count(*) FROM flat
WHERE tsunami IS NOT NULL AND tsunami NOT IN (0, 1) GROUP BY tsunami
"""

DQ_LOAD_CONSTRAINTS_SQL = _FLAT_FEED + """
SELECT event_id, feed_day, fetched_at, len(reasons) = 0 AS accepted, reasons FROM (
  SELECT event_id, feed_day, fetched_at,
         list_sort(list_filter([
         CASE WHEN event_id IS NULL THEN 'null:event_id' END,
         CASE WHEN event_time IS NULL THEN 'null:event_time' END,
         CASE WHEN updated_time IS NULL THEN 'null:updated_time' END,
         CASE WHEN tsunami IS NULL THEN 'null:tsunami' END,
         CASE WHEN significance IS NULL THEN 'null:significance' END,
         CASE WHEN longitude IS NULL THEN 'null:longitude' END,
         CASE WHEN latitude IS NULL THEN 'null:latitude' END,
         CASE WHEN depth IS NULL THEN 'null:depth' END,
         CASE WHEN length(event_id) > 50 THEN 'length:event_id' END,
         CASE WHEN length(code) > 50 THEN 'length:code' END,
         CASE WHEN length(event_type) > 50 THEN 'length:event_type' END,
         CASE WHEN length(alert) > 20 THEN 'length:alert' END,
         CASE WHEN length(status) > 20 THEN 'length:status' END,
         CASE WHEN length(network) > 20 THEN 'length:network' END,
         CASE WHEN length(magnitude_type) > 20 THEN 'length:magnitude_type' END], lambda r: r IS NOT NULL)) AS reasons
  FROM flat)
"""

LOADED_IDS_SCAN_SQL = "SELECT DISTINCT event_id FROM quake_landed"

LOG_OFFSET_RANGES_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS run_day, topic, "partition",
       min("offset") AS start_offset, max("offset") AS end_offset, count(*) AS messages
FROM quake_log GROUP BY 1, 2, 3
"""

MANIFEST_SCAN_BOUNDS_SQL = """
WITH d AS (SELECT max(CAST(timezone('UTC', "timestamp") AS DATE)) AS day FROM quake_log),
m AS (SELECT topic, "partition", CAST(timezone('UTC', "timestamp") AS DATE) AS run_day, "offset"
      FROM quake_log)
SELECT topic, "partition",
       coalesce(min("offset") FILTER (WHERE run_day = d.day),
                count(*) FILTER (WHERE run_day <= d.day)) AS starting_offset,
       coalesce(max("offset") FILTER (WHERE run_day = d.day) + 1,
                count(*) FILTER (WHERE run_day <= d.day)) AS ending_offset
FROM m, d GROUP BY topic, "partition", d.day
"""

OFFSET_BOUNDED_SCAN_SQL = "SELECT * FROM quake_log"

DQ_RELATIONSHIPS_SQL = """
WITH early AS (SELECT * FROM quake_landed WHERE event_time < TIMESTAMP '2026-01-01 00:00:00'),
dates AS (SELECT DISTINCT strftime(event_time, '%Y%m%d') AS k FROM early),
locs AS (SELECT DISTINCT md5(coalesce(country, '_dbt_utils_surrogate_key_null_') || '-' ||
                             coalesce(region, '_dbt_utils_surrogate_key_null_')) AS k FROM early),
fact AS (SELECT event_id, strftime(event_time, '%Y%m%d') AS date_key,
                md5(coalesce(country, '_dbt_utils_surrogate_key_null_') || '-' ||
                    coalesce(region, '_dbt_utils_surrogate_key_null_')) AS location_key
         FROM quake_landed)
SELECT 'date_key' AS column_name, event_id, date_key AS key_value FROM fact
WHERE date_key NOT IN (SELECT k FROM dates)
UNION ALL
SELECT 'location_key', event_id, location_key FROM fact WHERE location_key NOT IN (SELECT k FROM locs)
"""
