"""Avro framing, encoding and decoding."""

from __future__ import annotations

import json
import math
import struct

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epicentre import jobs
from epicentre.functions import avro
from epicentre.functions.avro_bodies import decode_bodies, encode_bodies
from epicentre.schema import RECORD_COLUMNS
from epicentre.sources import log as log_src
from plain_avro import AvroDecodeError, decode_body, encode_body

SMALL_SCHEMA = json.dumps({"type": "record", "name": "Small", "fields": [
    {"name": "id", "type": "string"},
    {"name": "mag", "type": ["null", "double"], "default": None},
    {"name": "t", "type": "long"},
    {"name": "felt", "type": ["null", "int"], "default": None},
]})


def test_known_encodings():
    fields = avro.parse_record_schema(SMALL_SCHEMA)
    one = encode_body({"id": "ev1", "mag": 4.5, "t": 1704067199999, "felt": None}, fields)
    assert one.hex() == "06657631020000000000001240fecf8fa5986300"
    two = encode_body({"id": "ev2", "mag": None, "t": -1500, "felt": 3}, fields)
    assert two.hex() == "0665763200b7170206"
    assert avro.frame_header(7).hex() == "0000000007"


def test_decode_checks_leftover_and_truncation():
    fields = avro.parse_record_schema(SMALL_SCHEMA)
    body = encode_body({"id": "ev2", "mag": None, "t": -1500, "felt": 3}, fields)
    assert decode_body(body, fields) == {"id": "ev2", "mag": None, "t": -1500, "felt": 3}
    for bad in (body + b"\x00", body[:-1], body[:3]):
        try:
            decode_body(bad, fields)
        except AvroDecodeError:
            continue
        raise AssertionError(f"decoded bad body {bad.hex()}")


record = st.fixed_dictionaries({
    "id": st.text(max_size=30),
    "mag": st.one_of(st.none(), st.floats(allow_nan=False)),
    "t": st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1),
    "felt": st.one_of(st.none(), st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1)),
})


@settings(max_examples=300, deadline=None)
@given(record)
def test_decode_inverts_encode(rec):
    fields = avro.parse_record_schema(SMALL_SCHEMA)
    assert decode_body(encode_body(rec, fields), fields) == rec


EVERY_KIND = [("id", ["string"]), ("mag", ["null", "double"]), ("t", ["long"]), ("felt", ["int", "null"]),
              ("flag", ["boolean"]), ("raw", ["null", "bytes"]), ("small", ["float"])]
KIND_TYPES = {"id": pa.string(), "mag": pa.float64(), "t": pa.int64(), "felt": pa.int32(), "flag": pa.bool_(),
              "raw": pa.binary(), "small": pa.float32()}
wide_record = st.builds(lambda r, flag, raw, small: {**r, "flag": flag, "raw": raw, "small": small}, record,
                        st.booleans(), st.one_of(st.none(), st.binary(max_size=200)), st.floats(width=32, allow_nan=False))


@settings(max_examples=200, deadline=None)
@given(st.lists(wide_record, max_size=12), st.data())
def test_batches_match_one_by_one(records, data):
    columns = {n: pa.array([r[n] for r in records], t) for n, t in KIND_TYPES.items()}
    values = encode_bodies(columns, EVERY_KIND, pa.array([b"12345"] * len(records), pa.binary())).to_pylist()
    assert values == [b"12345" + encode_body(r, EVERY_KIND) for r in records]
    # Made-up damage: some records are cut off, have bytes changed or bytes too many.
    for n, value in enumerate(values):
        damage = data.draw(st.sampled_from(["none", "cut", "change", "more"]))
        at = data.draw(st.integers(5, len(value) - 1))
        values[n] = {"none": value, "cut": value[:at], "more": value + b"\0",
                     "change": value[:at] + data.draw(st.binary(min_size=1, max_size=12)) + value[at + 1:]}[damage]
    whole, got = decode_bodies(pa.array(values, pa.binary()), EVERY_KIND, KIND_TYPES, 5)
    for n, value in enumerate(values):
        try:
            expected = decode_body(value, EVERY_KIND, 5)
        except AvroDecodeError:
            expected = None
        assert whole[n] == (expected is not None)
        assert repr({c: got[c][n].as_py() for c in got}) == repr(expected or dict.fromkeys(KIND_TYPES))


def test_frame_checks_on_planted_messages(spark):
    fields = avro.parse_record_schema(SMALL_SCHEMA)
    good = avro.frame_header(7) + encode_body(
        {"id": "ev1", "mag": 1.0, "t": 5, "felt": None}, fields)
    # Made-up messages for the test: valid, wrong magic byte, too short,
    # unregistered schema id, truncated record, bytes left over.
    values = [good, b"\x01" + good[1:], b"\x00\x00", avro.frame_header(9) + good[5:],
              good[:-2], good + b"\x00"]
    rows = [(f"k{i}".encode(), v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    log = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp, timestampType int")
    registry = spark.createDataFrame([(7, SMALL_SCHEMA)], "schema_id bigint, schema_text string")
    fields_spark = avro.spark_fields(SMALL_SCHEMA)
    decoded = log_src.decode_log(log, registry, fields_spark).orderBy("offset").collect()
    assert [r["reason"] for r in decoded] == [None, "magic", "magic", "schema", "record", "record"]
    assert decoded[0]["id"] == "ev1" and decoded[0]["mag"] == 1.0
    bad = log_src.quarantined_messages(log, registry).orderBy("offset").collect()
    assert [(r["offset"], r["reason"], r["schema_id"]) for r in bad] == [
        (1, "magic", 7), (2, "magic", None), (3, "schema", 9), (4, "record", 7), (5, "record", 7)]


def test_every_message_is_decoded_or_quarantined(spark, sf01):
    valid = jobs.avro_decode_log(spark, sf01).select("partition", "offset")
    bad = jobs.bad_frame_quarantine(spark, sf01).select("partition", "offset")
    total = jobs.message_log(spark, sf01).count()
    both = valid.unionByName(bad)
    assert both.count() == total
    assert both.distinct().count() == total


def test_roundtrip_is_lossless(spark, odd):
    records = jobs._required_present(jobs.flat_features(spark, odd)).select(*RECORD_COLUMNS)
    back = jobs.avro_roundtrip(spark, odd)
    assert back.count() == records.count()
    assert back.where(F.col("schema_id") != 41).count() == 0

    def key(row):
        return tuple(struct.pack("<d", v).hex() if isinstance(v, float) else v
                     for v in (row[c] for c in RECORD_COLUMNS))
    from collections import Counter
    assert Counter(map(key, back.select(*RECORD_COLUMNS).collect())) == Counter(
        map(key, records.collect()))
    sizes = back.select("value_bytes").collect()
    assert all(r["value_bytes"] > 5 for r in sizes)
    assert not any(math.isnan(r["magnitude"]) for r in back.select("magnitude").collect()
                   if r["magnitude"] is not None)


def test_schema_texts_are_sent_without_nulls(spark, sf001):
    """A batch that ends with many nulls in a column of lists takes time that grows with their number squared."""
    sent = spark.range(0, 1000, 1, 2).select(avro._texts_once(jobs.schemas(spark, sf001)).alias("texts"))
    sizes = [r["n"] for r in sent.select(F.size("texts").alias("n")).collect()]
    assert sent.where("texts is null").isEmpty()
    assert [i for i, n in enumerate(sizes) if n] == [0, 500] and sizes[0] == jobs.schemas(spark, sf001).count()
