"""Time conversion, surrogate keys and the Mollweide projection."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from brute_geo import mollweide as mollweide_reference
from epicentre.functions.mollweide import with_mollweide
from epicentre.functions.timeparts import epoch_ms_to_ntz, with_event_times


def test_epoch_ms_truncates_toward_zero_in_any_session_zone(spark):
    values = [(1704067199999,), (-1500,), (-1,), (None,)]
    expected = ["2023-12-31 23:59:59", "1969-12-31 23:59:59", "1970-01-01 00:00:00", None]
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame(values, "ms bigint")
        got = [r[0] for r in df.select(epoch_ms_to_ntz("ms").cast("string")).collect()]
        assert got == expected, zone
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar_parts(spark):
    df = spark.createDataFrame([(1704067199999, 0)], "event_time bigint, updated_time bigint")
    row = with_event_times(df).first()
    assert (row.year, row.month, row.day, row.hour) == (2023, 12, 31, 23)
    assert str(row.updated_time) == "1970-01-01 00:00:00"


def test_mollweide_known_values(spark):
    known = [((180, 0), (18040095.7, 0)), ((0, 90), (0, 9020047.8)),
             ((90, 45), (7269322.4, 5340244.9)), ((-120, -60), (-7782767.2, -6876759.0))]
    df = spark.createDataFrame([(float(a), float(b)) for (a, b), _ in known], "lon double, lat double")
    got = with_mollweide(df, "lon", "lat").collect()
    for row, (_, (x, y)) in zip(got, known):
        assert abs(row.x - x) <= max(0.1, 1e-6 * abs(x))
        assert abs(row.y - y) <= max(0.1, 1e-6 * abs(y))


def test_mollweide_matches_bisection_over_all_latitudes(spark):
    lats = [i / 10.0 for i in range(-900, 901, 7)] + [89.999, -89.9999, 60.0001, 59.9999]
    df = spark.createDataFrame([(123.4, lat) for lat in lats], "lon double, lat double")
    for row in with_mollweide(df, "lon", "lat").collect():
        x, y = mollweide_reference(row.lon, row.lat)
        assert abs(row.x - x) <= max(0.01, 1e-6 * abs(x)), row
        assert abs(row.y - y) <= max(0.01, 1e-6 * abs(y)), row
