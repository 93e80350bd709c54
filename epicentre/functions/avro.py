"""Framed Avro values for the message log, as table operations.

A log value is a 5-byte frame (magic byte 0, then the writer schema id as a
4-byte big-endian integer) followed by one Avro binary record.  The frame is
checked with Spark expressions.  To be read, a message carries only the id of
its writer schema: a schema's text is several times as long as a message, so
each task gets the texts once.  Only the record body is handled in Python, inside
Arrow batches (``mapInArrow``): Spark has no built-in Avro codec without the
external ``spark-avro`` package.  A batch's records are read and written field
by field, all of them at once (``avro_bodies``).

The codec covers flat records whose fields are primitives (null, boolean,
int, long, float, double, bytes, string) or unions of them, which is what
event records use.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epicentre.functions.avro_bodies import Scattered, decode_bodies, encode_bodies
from epicentre.session import ship_package

MAGIC_BYTE = 0
FRAME_BYTES = 5

# Decode outcomes, in the order the checks run; valid messages have none.
REASON_MAGIC = "magic"
REASON_SCHEMA = "schema"
REASON_RECORD = "record"

_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}
_SPARK_TYPE = {
    "boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(),
    "float": T.FloatType(), "double": T.DoubleType(), "bytes": T.BinaryType(),
    "string": T.StringType(),
}
_ARROW_TYPE = {
    "boolean": pa.bool_(), "int": pa.int32(), "long": pa.int64(),
    "float": pa.float32(), "double": pa.float64(), "bytes": pa.binary(),
    "string": pa.string(),
}


def parse_record_schema(schema_text: str) -> list[tuple[str, list[str]]]:
    """Return (field name, union branches) pairs of a flat record schema.

    A plain type becomes a one-branch union, so every field is read the same
    way: an optional field is ``["null", T]``.
    """
    doc = json.loads(schema_text)
    if doc.get("type") != "record":
        raise ValueError("only record schemas are supported")
    fields = []
    for field in doc["fields"]:
        ftype = field["type"]
        branches = ftype if isinstance(ftype, list) else [ftype]
        branches = [b["type"] if isinstance(b, dict) else b for b in branches]
        unknown = [b for b in branches if b not in _PRIMITIVES]
        if unknown:
            raise ValueError(f"field {field['name']} has unsupported types {unknown}")
        fields.append((field["name"], branches))
    return fields


def spark_fields(schema_text: str) -> list[tuple[str, T.DataType]]:
    """Spark (name, type) pairs of a record schema, in field order."""
    out = []
    for name, branches in parse_record_schema(schema_text):
        kinds = [b for b in branches if b != "null"]
        if len(kinds) != 1:
            raise ValueError(f"field {name} is not a single optional type")
        out.append((name, _SPARK_TYPE[kinds[0]]))
    return out


def frame_header(schema_id: int) -> bytes:
    return bytes([MAGIC_BYTE]) + struct.pack(">I", schema_id)


# ---------------------------------------------------------------- columns

def frame_schema_id(value: Column) -> Column:
    """Writer schema id from bytes 2 to 5 (big-endian); null when too short."""
    return F.when(
        F.length(value) >= FRAME_BYTES,
        F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint"),
    )


def frame_is_well_formed(value: Column) -> Column:
    """At least five bytes and a zero magic byte."""
    return (F.length(value) >= FRAME_BYTES) & (
        F.substring(value, 1, 1) == F.lit(bytearray([MAGIC_BYTE])))


def _by_schema(texts: pa.Array, usable: np.ndarray) -> Iterator[tuple[list, np.ndarray]]:
    """The parsed schemas of a batch, each with the usable rows that have it."""
    distinct = texts.dictionary_encode()
    codes = distinct.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    for code, text in enumerate(distinct.dictionary.to_pylist()):
        rows = np.flatnonzero((codes == code) & usable)
        if len(rows):
            yield parse_record_schema(text), rows


def _texts_once(schemas: DataFrame) -> Column:
    """The registered (id, text) pairs in the first row of every task, none in the others.

    None is an empty list: before each row, the size of an Arrow batch is
    asked, which takes the longer the more nulls end a column of lists.
    """
    pairs = schemas.where(F.col("schema_text").isNotNull()).agg(F.collect_list(F.struct(
        F.col("schema_id").cast("bigint").alias("id"), F.col("schema_text").alias("text")))).scalar()
    # The lower 33 bits of these ids count the rows of a task.
    return F.when(F.monotonically_increasing_id().bitwiseAND(F.lit(2 ** 33 - 1)) == 0, pairs).otherwise(
        F.array().cast("array<struct<id: bigint, text: string>>"))


def decode_framed(df: DataFrame, value_col: str, schema_id_col: str, schemas: DataFrame,
                  reader_fields: list[tuple[str, T.DataType]],
                  passthrough: list[str]) -> DataFrame:
    """Decode ``value_col`` with the writer schema that ``schema_id_col`` has in ``schemas``.

    Output: the ``passthrough`` columns unchanged, ``decode_error`` (null when
    the body decoded completely, else ``'record'``) and ``reader_fields``
    resolved by name as Avro readers do: a reader field the writer lacks is
    null, a writer field the reader lacks is dropped.  Rows whose schema id is
    null or not registered are returned with a null ``decode_error`` and null
    fields; frame checks belong to the caller.
    """
    ship_package(df.sparkSession)
    carried = passthrough if value_col in passthrough else [*passthrough, value_col]
    sent = df.select(*carried, F.col(schema_id_col).cast("bigint").alias("__writer"), _texts_once(schemas).alias("__texts"))
    out_schema = T.StructType(
        [sent.schema[i] for i in range(len(passthrough))]
        + [T.StructField("decode_error", T.StringType())]
        + [T.StructField(n, t) for n, t in reader_fields]
    )
    wanted = {n: _arrow_type(t) for n, t in reader_fields}
    n_pass, value_at, writer_at = len(passthrough), carried.index(value_col), len(carried)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[int, str] = {}
        for batch in batches:
            if not texts and batch.num_rows:
                texts = {pair["id"]: pair["text"] for pair in batch.column(writer_at + 1)[0].as_py() or []}
            values, writers = batch.column(value_at), batch.column(writer_at)
            usable = pc.and_(values.is_valid(), writers.is_valid()).to_numpy(zero_copy_only=False)
            ids = writers.fill_null(0).to_numpy()
            failed = np.zeros(batch.num_rows, bool)
            parts: dict[str, Scattered] = {n: Scattered(batch.num_rows, t) for n, t in wanted.items()}
            for writer in np.unique(ids[usable]).tolist():
                if writer not in texts:
                    continue
                rows = np.flatnonzero(usable & (ids == writer))
                whole, columns = decode_bodies(values.take(pa.array(rows)), parse_record_schema(texts[writer]), wanted,
                                               FRAME_BYTES)
                failed[rows[~whole]] = True
                for name, column in columns.items():
                    parts[name].put(rows, column)
            arrays = [batch.column(i) for i in range(n_pass)]
            arrays.append(pa.array(np.where(failed, REASON_RECORD, None), pa.string()))
            arrays += [part.array() for part in parts.values()]
            yield pa.RecordBatch.from_arrays(arrays, schema=_arrow_schema(out_schema, batch, n_pass))

    return sent.mapInArrow(run, out_schema)


def encode_framed(df: DataFrame, schema_id_col: str, schema_text_col: str,
                  record_cols: list[str], passthrough: list[str]) -> DataFrame:
    """Framed Avro value of each row's ``record_cols`` under its writer schema.

    Output: the ``passthrough`` columns and ``value`` (binary).  A record that
    the schema cannot hold (a null in a required field) fails the task.
    """
    ship_package(df.sparkSession)
    cols = passthrough + [schema_id_col, schema_text_col] + record_cols
    in_schema = df.select(*cols).schema
    out_schema = T.StructType(
        [in_schema[c] for c in passthrough] + [T.StructField("value", T.BinaryType())])
    n_pass = len(passthrough)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(n_pass).to_numpy(zero_copy_only=False)
            framed = Scattered(batch.num_rows, pa.binary())
            for fields, rows in _by_schema(batch.column(n_pass + 1), np.ones(batch.num_rows, bool)):
                place = pa.array(rows)
                headers = pa.array([frame_header(int(i)) for i in ids[rows]], pa.binary())
                record = {name: batch.column(n_pass + 2 + i).take(place) for i, name in enumerate(record_cols)}
                framed.put(rows, encode_bodies(record, fields, headers))
            arrays = [batch.column(i) for i in range(n_pass)]
            arrays.append(framed.array())
            yield pa.RecordBatch.from_arrays(arrays, schema=_arrow_schema(out_schema, batch, n_pass))

    return df.select(*cols).mapInArrow(run, out_schema)


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    return next(_ARROW_TYPE[kind] for kind, spark_type in _SPARK_TYPE.items() if spark_type == dtype)


def _arrow_schema(out_schema: T.StructType, batch: pa.RecordBatch, n_pass: int) -> pa.Schema:
    return pa.schema([batch.schema.field(i) for i in range(n_pass)]
                     + [pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields[n_pass:]])
