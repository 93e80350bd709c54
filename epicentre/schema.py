"""Table shapes of the seismic event system, declared once.

Every other form (read schemas, contracts, DDL-like descriptions) is derived
from the lists below, so a column is renamed or retyped in one place only.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 fields of an event record, in Avro field order, with their Spark types.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_id", T.StringType()),
    ("magnitude", T.DoubleType()),
    ("place", T.StringType()),
    ("event_time", T.LongType()),
    ("updated_time", T.LongType()),
    ("tz", T.IntegerType()),
    ("felt", T.IntegerType()),
    ("cdi", T.DoubleType()),
    ("mmi", T.DoubleType()),
    ("alert", T.StringType()),
    ("status", T.StringType()),
    ("tsunami", T.IntegerType()),
    ("significance", T.IntegerType()),
    ("network", T.StringType()),
    ("code", T.StringType()),
    ("ids", T.StringType()),
    ("sources", T.StringType()),
    ("types", T.StringType()),
    ("nst", T.IntegerType()),
    ("dmin", T.DoubleType()),
    ("rms", T.DoubleType()),
    ("gap", T.DoubleType()),
    ("magnitude_type", T.StringType()),
    ("event_type", T.StringType()),
    ("title", T.StringType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("depth", T.DoubleType()),
]
RECORD_COLUMNS = [name for name, _ in RECORD_FIELDS]

# Fields a valid record always carries.
REQUIRED_RECORD_FIELDS = [
    "event_id", "event_time", "updated_time", "tsunami",
    "significance", "longitude", "latitude", "depth",
]

# Character limits of the landed table's text columns.
LENGTH_LIMITS: list[tuple[str, int]] = [
    ("event_id", 50), ("code", 50), ("event_type", 50),
    ("alert", 20), ("status", 20), ("network", 20), ("magnitude_type", 20),
]

# Feed property name for each record field taken from `properties`.
FEED_PROPERTY_OF: dict[str, str] = {
    "magnitude": "mag",
    "place": "place",
    "event_time": "time",
    "updated_time": "updated",
    "tz": "tz",
    "felt": "felt",
    "cdi": "cdi",
    "mmi": "mmi",
    "alert": "alert",
    "status": "status",
    "tsunami": "tsunami",
    "significance": "sig",
    "network": "net",
    "code": "code",
    "ids": "ids",
    "sources": "sources",
    "types": "types",
    "nst": "nst",
    "dmin": "dmin",
    "rms": "rms",
    "gap": "gap",
    "magnitude_type": "magType",
    "event_type": "type",
    "title": "title",
}

FEED_PROPERTIES_SCHEMA = T.StructType(
    [T.StructField(FEED_PROPERTY_OF[name], dtype) for name, dtype in RECORD_FIELDS
     if name in FEED_PROPERTY_OF]
)

# One feed feature per row, as landed from the GeoJSON feed.
FEED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("feed_day", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("properties", FEED_PROPERTIES_SCHEMA),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ])),
])

# The keyed message log, in the shape of a Kafka topic read.
LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LANDED_FIELDS: list[tuple[str, T.DataType]] = (
    [(n, T.TimestampNTZType() if n in ("event_time", "updated_time") else t)
     for n, t in RECORD_FIELDS]
    + [("year", T.IntegerType()), ("month", T.IntegerType()),
       ("day", T.IntegerType()), ("hour", T.IntegerType()),
       ("country", T.StringType()), ("region", T.StringType())]
)
LANDED_COLUMNS = [name for name, _ in LANDED_FIELDS]
LANDED_REQUIRED = REQUIRED_RECORD_FIELDS + ["year", "month", "day", "hour"]
LANDED_SCHEMA = T.StructType(
    [T.StructField(n, t, n not in LANDED_REQUIRED) for n, t in LANDED_FIELDS]
)

# Landed column -> staging column, in staging order; tz and alert are dropped.
STAGING_RENAMES: list[tuple[str, str]] = [
    ("event_id", "event_id"),
    ("magnitude", "magnitude"),
    ("place", "place"),
    ("event_time", "event_time"),
    ("updated_time", "updated_time"),
    ("felt", "felt_reports"),
    ("cdi", "community_intensity"),
    ("mmi", "mercalli_intensity"),
    ("status", "event_status"),
    ("tsunami", "tsunami_flag"),
    ("significance", "significance_score"),
    ("network", "source_network"),
    ("code", "network_event_code"),
    ("ids", "associated_ids"),
    ("sources", "id_sources"),
    ("types", "available_data_types"),
    ("nst", "station_count"),
    ("dmin", "nearest_station_distance"),
    ("rms", "rms_residual"),
    ("gap", "azimuthal_gap"),
    ("magnitude_type", "magnitude_type"),
    ("event_type", "event_type"),
    ("title", "event_title"),
    ("longitude", "longitude"),
    ("latitude", "latitude"),
    ("depth", "depth"),
    ("country", "country"),
    ("region", "region"),
    ("year", "event_year"),
    ("month", "event_month"),
    ("day", "event_day"),
    ("hour", "event_hour"),
]

_LANDED_TYPE = dict(LANDED_FIELDS)
STAGING_FIELDS = [(new, _LANDED_TYPE[old]) for old, new in STAGING_RENAMES]
_STAGING_TYPE = dict(STAGING_FIELDS)

DATE_DIM_FIELDS = [
    ("date_key", T.StringType()), ("full_date", T.DateType()),
    ("the_year", T.IntegerType()), ("the_month", T.IntegerType()),
    ("the_day", T.IntegerType()),
]
NETWORK_DIM_FIELDS = [
    ("network_event_code", T.StringType()), ("source_network", T.StringType()),
    ("id_sources", T.StringType()),
]
LOCATION_DIM_FIELDS = [
    ("location_key", T.StringType()), ("country", T.StringType()),
    ("region", T.StringType()),
]
EVENT_INFO_DIM_FIELDS = [
    (n, _STAGING_TYPE[n]) for n in (
        "event_id", "event_status", "event_type", "event_title",
        "magnitude_type", "available_data_types", "associated_ids")
]
FACT_FIELDS = [("event_id", T.StringType()), ("date_key", T.StringType()),
               ("network_event_code", T.StringType()),
               ("location_key", T.StringType())] + [
    (n, _STAGING_TYPE[n]) for n in (
        "event_time", "updated_time", "magnitude", "felt_reports",
        "community_intensity", "mercalli_intensity", "tsunami_flag",
        "significance_score", "station_count", "nearest_station_distance",
        "rms_residual", "azimuthal_gap", "depth", "longitude", "latitude")
]

# Column contracts of the six star tables, checked before every write.
STAR_CONTRACTS: dict[str, list[tuple[str, T.DataType]]] = {
    "staging_table": STAGING_FIELDS,
    "date_dim": DATE_DIM_FIELDS,
    "network_dim": NETWORK_DIM_FIELDS,
    "location_dim": LOCATION_DIM_FIELDS,
    "event_info_dim": EVENT_INFO_DIM_FIELDS,
    "fact_table": FACT_FIELDS,
}

# Natural key of each star table, used for insert-if-absent maintenance.
STAR_KEYS: dict[str, str] = {
    "staging_table": "event_id",
    "date_dim": "date_key",
    "network_dim": "network_event_code",
    "location_dim": "location_key",
    "event_info_dim": "event_id",
    "fact_table": "event_id",
}

# Accepted event statuses and tsunami flags.
ACCEPTED_STATUS = ["automatic", "reviewed", "deleted"]
ACCEPTED_TSUNAMI = [0, 1]


def struct_of(fields: list[tuple[str, T.DataType]], nullable: bool = True) -> T.StructType:
    """Build a StructType from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, nullable) for n, t in fields])
