"""WARC web archives as a Spark data source.

``register`` makes the format ``warc`` known to a session.  Writing a
DataFrame makes one archive per task and, once all tasks are done, a manifest
of the complete ones, so what a lost or repeated task leaves behind is never
read.  Reading plans partitions from the files and their sizes, parses the
headers of a record first and goes on from there: records that the pushed
filters on headers exclude, and payloads that no column asks for, are skipped
without being decoded.

A page is stored as a ``response``, or as a ``revisit`` of another page with
the same payload, which holds the response's headers only.  ``archived`` adds
what that takes to a table of pages.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition,
                                    IsNotNull, WriterCommitMessage)
from pyspark.sql.types import StructType

from epicentre.llm.storage import located
from epicentre.operators.sizing import maybe_broadcast
from epicentre.session import ship_package

VERSION = b"WARC/1.1"
MANIFEST = "manifest.json"
COLUMNS = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
           "refers_to string, content_length long, payload_bytes long, payload binary")
# The header that each of the columns above comes from.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 16 << 20


def base32(sha1: str) -> str:
    """A SHA-1 given in hexadecimal, in base 32 as archives write it."""
    return base64.b32encode(bytes.fromhex(sha1)).decode()


def head(first: bytes, fields: dict[str, str | None]) -> bytes:
    """A first line and header lines; line breaks in values become blanks, nulls are left out."""
    lines = [f"{name}: {' '.join(value.split())}".encode() for name, value in fields.items() if value is not None]
    return b"\r\n".join([first, *lines, b"", b""])


def record(fields: dict[str, str | None], block: bytes) -> bytes:
    return head(VERSION, fields | {"Content-Length": str(len(block))}) + block + b"\r\n\r\n"


def bracketed(uri: str | None) -> str | None:
    return None if uri is None else f"<{uri}>"


def page_record(row: dict) -> bytes:
    """The record of a row with the columns that ``archived`` makes."""
    revisit = row["record_type"] == "revisit"
    http = head(b"HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8",
                                     "Content-Length": str(row["payload_bytes"])})
    return record({
        "WARC-Type": row["record_type"], "WARC-Record-ID": bracketed(row["record_id"]), "WARC-Date": row["date"],
        "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": f"sha1:{base32(row['payload_sha1'])}",
        "WARC-Refers-To": bracketed(row["refers_to"]), "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }, http if revisit else http + (row["payload"] or b""))


@dataclass
class WrittenArchive(WriterCommitMessage):
    """An archive that a task has completed; no name if it had no rows."""

    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive per task; each record is compressed by itself."""

    def __init__(self, options: dict[str, str]):
        self.folder, self.plain = options["path"], options.get("compression", "gzip") == "none"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenArchive:
        batches = (b for b in iterator if b.num_rows)
        first = next(batches, None)
        if first is None:
            return WrittenArchive(None)
        date = first.column("date")[0].as_py()
        files, root = located(self.folder)
        files.create_dir(root, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc" + ("" if self.plain else ".gz")
        packed = bytes if self.plain else lambda data: gzip.compress(data, 5, mtime=0)
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            out.write(packed(record({"WARC-Type": "warcinfo", "WARC-Record-ID": bracketed(f"urn:uuid:{uuid.uuid4()}"),
                                     "WARC-Date": date, "WARC-Filename": name,
                                     "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n")))
            for batch in chain([first], batches):
                for start in range(0, batch.num_rows, 100):
                    for row in batch.slice(start, 100).to_pylist():
                        out.write(packed(page_record(row)))
        return WrittenArchive(name)

    def commit(self, messages: list[WrittenArchive | None]) -> None:
        """Name the complete archives; those of earlier writes stay."""
        files, root = located(self.folder)
        files.create_dir(root, recursive=True)
        names = (complete_archives(self.folder) or []) + [m.name for m in messages if m and m.name]
        with files.open_output_stream(f"{root}/{MANIFEST}") as out:
            out.write(json.dumps(names).encode())

    def abort(self, messages: list[WrittenArchive | None]) -> None:
        """Nothing to undo: archives that the manifest does not name are not read."""


def complete_archives(folder: str) -> list[str] | None:
    """The archives that the manifest of ``folder`` names; None without a manifest."""
    files, root = located(folder)
    if not files.get_file_info(f"{root}/{MANIFEST}").is_file:
        return None
    with files.open_input_stream(f"{root}/{MANIFEST}") as manifest:
        return json.loads(manifest.read())


@dataclass
class Archives(InputPartition):
    """Archives that one task reads."""

    names: list[str]


class WarcReader(DataSourceReader):
    """Reads the columns of ``schema`` from the records that pushed filters let through."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self.columns = schema.names
        self.folder, self.verify = options["path"], options.get("verify", "false") == "true"
        self.most = int(options.get("partitionbytes", PARTITION_BYTES))
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters):
        """Take over equality with header values; Spark applies the others."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 else None
            if column in HEADERS and isinstance(f, (EqualTo, In)):
                values = set(f.value if isinstance(f, In) else [f.value])
                self.wanted[column] = self.wanted.get(column, values) & values
            if column not in self.wanted:
                yield f

    def partitions(self) -> list[Archives]:
        """Small archives together, large ones alone."""
        files, root = located(self.folder)
        names = complete_archives(self.folder)
        if names is None:
            found = files.get_file_info(FileSelector(root))
            names = [i.base_name for i in found if i.base_name.endswith((".warc", ".warc.gz"))]
        sizes = {n: files.get_file_info(f"{root}/{n}").size for n in sorted(names)}
        parts, held = [], self.most
        for name, size in sizes.items():
            if held + size > self.most:
                parts.append(Archives([]))
                held = 0
            parts[-1].names.append(name)
            held += size
        return parts or [Archives([])]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        files, root = located(self.folder)
        for name in partition.names:
            with files.open_input_file(f"{root}/{name}") as raw:
                stream = io.BufferedReader(gzip.open(raw) if name.endswith(".gz") else raw, 1 << 20)
                yield from self.batches(stream)

    def batches(self, stream: io.BufferedReader) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for row in self.rows(stream):
            rows.append(row)
            held += 200 + len(row.get("payload") or b"")
            if held >= BATCH_BYTES:
                yield self.batch(rows)
                rows, held = [], 0
        if rows:
            yield self.batch(rows)

    def batch(self, rows: list[dict]) -> pa.RecordBatch:
        kinds = {"content_length": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], kinds.get(c, pa.string()))
                                           for c in self.columns], self.columns)

    def rows(self, stream: io.BufferedReader) -> Iterator[dict]:
        while (fields := record_fields(stream)) is not None:
            length = int(fields["content-length"])
            row = {column: plain_value(fields.get(header)) for column, header in HEADERS.items()}
            if any(row[column] not in values for column, values in self.wanted.items()):
                skip(stream, length + 4)
                continue
            row["content_length"] = length
            left = length
            if fields.get("content-type", "").startswith("application/http") and length:
                http, size = header_lines(stream)
                left -= size
                row["payload_bytes"] = int(http.get("content-length", left))
            else:
                row["payload_bytes"] = length
            if "payload" in self.columns or self.verify:
                row["payload"] = exactly(stream, left)
                self.check(row)
                left = 0
            skip(stream, left + 4)
            yield row

    def check(self, row: dict) -> None:
        if self.verify and row["record_type"] == "response" and (
                len(row["payload"]) != row["payload_bytes"] or base32(hashlib.sha1(row["payload"]).hexdigest()) != row["payload_digest"]):
            raise ValueError(f"the payload of {row['record_id']} does not match its digest")


def plain_value(value: str | None) -> str | None:
    """A header's value without the brackets of a URI or the name of the hash."""
    return None if value is None else value.strip("<>").removeprefix("sha1:")


def exactly(stream: io.BufferedReader, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ValueError("an archive ends within a record")
    return data


def skip(stream: io.BufferedReader, size: int) -> None:
    """Go on by ``size`` bytes; in plain archives they are not even read."""
    stream.seek(size, io.SEEK_CUR)


def header_lines(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Headers up to the empty line, by lower-case name, and the bytes they take."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            return fields, size
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    raise ValueError("an archive ends within the headers of a record")


def record_fields(stream: io.BufferedReader) -> dict[str, str] | None:
    """The headers of the next record, or None at the end of the archive."""
    first = stream.readline()
    if not first:
        return None
    if not first.startswith(b"WARC/"):
        raise ValueError("no WARC record where one should start")
    return header_lines(stream)[0]


class WarcDataSource(DataSource):
    """The format ``warc``: a folder of archives, read from and written to ``path``.

    A schema chosen for reading names the columns wanted, out of ``COLUMNS``.
    Options: ``verify`` checks payloads against their digests,
    ``partitionBytes`` sets how many bytes of small archives a task reads, and
    ``compression`` is ``gzip`` or ``none``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to ``spark``, with filters pushed down."""
    ship_package(spark)
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archived(pages: DataFrame, date: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
             html_col: str = "html", id_prefix: str = "urn:page:") -> DataFrame:
    """The columns that ``warc`` writes, for every page: a response, or a revisit of an equal page.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with
    the largest id is the response; the others revisit it and carry no payload.
    Smaller payloads are always responses.  A null text is an empty payload.
    Pages without an id are responses that nothing refers to, and so is every
    row of the largest id if it repeats.  ``date`` is when the pages were
    fetched, as WARC writes it.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"),
                       F.sha1(payload).alias("sha1"), F.length(payload).cast("long").alias("payload_bytes"))
    # Reduced inside every task, so a payload that a third of all pages share is no hot spot.
    repeated = (own.where((F.col("payload_bytes") >= least_bytes) & F.col("id").isNotNull())
                   .groupBy(F.col("sha1").alias("__sha1")).agg(F.max("id").alias("newest"), F.count("id").alias("n"))
                   .where("n > 1").drop("n"))
    repeated, _ = maybe_broadcast(repeated)
    revisit = F.coalesce(F.col("id") < F.col("newest"), F.lit(False))
    return own.join(repeated, own["sha1"] == repeated["__sha1"], "left").select(
        F.concat(F.lit(id_prefix), F.col("id").cast("string")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.lit(date).alias("date"), F.col("sha1").alias("payload_sha1"),
        F.when(revisit, F.concat(F.lit(id_prefix), F.col("newest").cast("string"))).alias("refers_to"),
        "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))
