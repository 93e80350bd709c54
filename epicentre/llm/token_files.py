"""Token ids as length-delimited binary records with an offset index.

A data file holds one record per document: the payload length (8 bytes), a
masked checksum of those 8 bytes, the payload, and a masked checksum of the
payload (4 bytes each, all little-endian).  The payload is the document id
(8 bytes), the bytes that each token id takes (1 byte: 2 for vocabularies up
to 65,536 entries, else 4) and the token ids.  Beside it, an index file holds
the position of every record, so that a training job can read records in any
order.  The checksum is CRC-32; masking it (a rotation and a constant) keeps
records that themselves hold checksums safe.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epicentre.llm.bpe import broadcast_tokenizer, packed_word, worker_encoder, worker_memory
from epicentre.session import ship_package, stored

MASK = 0xA282EAD8
HEADER = 12
MANIFEST = "file string, first_id long, n_docs long, n_tokens long"


def masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return ((((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF).to_bytes(4, "little")


def framed(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return length + masked_checksum(length) + payload + masked_checksum(payload)


def read_record(stream) -> bytes | None:
    """The next payload, or None at the end of the file; damage raises ValueError."""
    header = stream.read(HEADER)
    if not header:
        return None
    length = header[:8]
    if len(header) < HEADER or header[8:] != masked_checksum(length):
        raise ValueError("damaged record length")
    size = int.from_bytes(length, "little")
    body = stream.read(size + 4)
    if len(body) < size + 4 or body[size:] != masked_checksum(body[:size]):
        raise ValueError("damaged record")
    return body[:size]


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode ``docs`` and write them to ``folder`` in ascending id order.

    Every document ends with ``end_id``; a null text is empty.  Documents are
    dealt to files by ranges of ids, equal ids next to each other.  Rows
    without an id have no place in that order and are left out.  Returns the
    manifest, one row per file; only files it names are complete, so what a
    lost or repeated task leaves behind is never read.  ``folder`` may be on
    any storage that the executors share.
    """
    ship_package(docs.sparkSession)
    spec = broadcast_tokenizer(docs, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = worker_memory(spec, packed_word)
        width = np.dtype(worker_encoder(spec).id_type).itemsize
        end = end_id.to_bytes(width, "little")
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name = f"{root}/tokens-{TaskContext.get().taskAttemptId():08d}"
        first, tokens, offsets, at = None, 0, [], 0
        with files.open_output_stream(f"{name}.rec") as out:
            for batch in batches:
                for doc, text in zip(batch.column(0), batch.column(1)):
                    ids = b"".join(map(memory.__getitem__, (text.as_py() or b"").split())) + end
                    doc = doc.as_py()
                    first = doc if first is None else first
                    tokens += len(ids) // width
                    offsets.append(at)
                    record = framed(doc.to_bytes(8, "little", signed=True) + bytes([width]) + ids)
                    at += len(record)
                    out.write(record)
        if offsets:
            with files.open_output_stream(f"{name}.idx") as out:
                out.write(np.array(offsets, "<u8").tobytes())
            yield pa.RecordBatch.from_pylist([{
                "file": f"{name}.rec", "first_id": first, "n_docs": len(offsets), "n_tokens": tokens}])

    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    return stored(ordered.mapInArrow(run, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """What the files of a manifest hold, one row per document.

    ``start`` is the number of ids of all documents before it, ``n_tokens``
    counts its own with the end id, and ``token_ids`` has them as packed
    little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, so this running total is a small table's.
    placed = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_stream(row["file"], buffer_size=1 << 20) as stream:
                    yield from _documents(stream, row["start"])

    return (placed.repartition(max(1, manifest.count()), "file")
                  .mapInArrow(run, "doc_id long, start long, n_tokens long, token_ids binary"))


def unpacked(payload: bytes) -> tuple[int, np.ndarray]:
    """Document id and token ids of a record."""
    return int.from_bytes(payload[:8], "little", signed=True), np.frombuffer(payload, f"<u{payload[8]}", offset=9)


def _documents(stream, start: int, batch_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    columns = ["doc_id", "start", "n_tokens", "token_ids"]
    rows, held = [], 0
    while (payload := read_record(stream)) is not None:
        doc, ids = unpacked(payload)
        count = len(ids)
        rows.append((doc, start, count, ids.astype("<u4").tobytes()))
        start, held = start + count, held + len(payload)
        if held >= batch_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], columns)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], columns)


def read_token_record(folder: str, file: str, number: int) -> tuple[int, np.ndarray]:
    """Document id and token ids of one record, found through the offset index."""
    files, _ = FileSystem.from_uri(folder)
    with files.open_input_file(f"{file.removesuffix('.rec')}.idx") as index:
        offset = int.from_bytes(index.read_at(8, 8 * number), "little")
    with files.open_input_file(file) as data:
        data.seek(offset)
        payload = read_record(data)
    return unpacked(payload)
