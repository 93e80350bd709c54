"""Avro binary records of a whole batch, read and written field by field.

Fields of a record follow each other without an index, so where one begins is
known only after those before it.  Reading therefore keeps one position per
record and moves all of them past a field at once, with array operations; the
number of Python steps depends on the number of fields, not of records.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The longest encoded number; a buffer is padded by this much, so that a read never leaves it.
LONGEST = 10


class Scattered:
    """A column put together from values for some of its rows; the rest is null."""

    def __init__(self, rows: int, dtype: pa.DataType):
        self.dtype = dtype
        self.parts = [pa.nulls(1, dtype)]
        self.place = np.zeros(rows, np.int64)
        self.filled = 1

    def put(self, rows: np.ndarray, values: pa.Array) -> None:
        self.place[rows] = self.filled + np.arange(len(rows))
        self.parts.append(values.cast(self.dtype))
        self.filled += len(rows)

    def clear(self, rows: np.ndarray) -> None:
        self.place[rows] = 0

    def array(self) -> pa.Array:
        return pa.concat_arrays(self.parts).take(pa.array(self.place))


class Reader:
    """A position in each record of a batch; ``whole`` marks those read without a fault so far."""

    def __init__(self, values: pa.Array, start: int):
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
        self.bytes = np.concatenate([np.frombuffer(data or b"", np.uint8), np.zeros(LONGEST, np.uint8)])
        self.end = offsets[1:]
        self.at = offsets[:-1] + start
        self.whole = self.at <= self.end
        self.at = np.minimum(self.at, self.end)

    def keep(self, rows: np.ndarray, good: np.ndarray) -> np.ndarray:
        """Give up the rows that are not ``good``; returns the others."""
        self.whole[rows[~good]] = False
        return rows[good]

    def longs(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next number of each row: (rows that have one, numbers)."""
        at, raw = self.at[rows], np.zeros(len(rows), np.uint64)
        good, going = np.ones(len(rows), bool), np.arange(len(rows))
        for n in range(LONGEST):
            byte = self.bytes[at[going]]
            raw[going] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * n)
            at[going] += 1
            if n == LONGEST - 1:
                # Only one of 64 bits is left.
                good[going[byte > 1]] = False
            going = going[byte > 0x7F]
            if not len(going):
                break
        good &= at <= self.end[rows]
        rows = self.keep(rows, good)
        self.at[rows] = at[good]
        raw = raw[good]
        return rows, (raw >> np.uint64(1)).view(np.int64) ^ -(raw & np.uint64(1)).view(np.int64)

    def fixed(self, rows: np.ndarray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
        """The next value of a type of fixed width."""
        width = np.dtype(dtype).itemsize
        rows = self.keep(rows, self.at[rows] + width <= self.end[rows])
        values = self.bytes[self.at[rows][:, None] + np.arange(width)].reshape(-1).view(dtype)
        self.at[rows] += width
        return rows, values

    def strings(self, rows: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """The next sequence of bytes, which its length precedes."""
        rows, size = self.longs(rows)
        good = (size >= 0) & (size <= self.end[rows] - self.at[rows])
        rows, size = self.keep(rows, good), size[good]
        if not len(rows):
            return rows, pa.array([], pa.large_binary())
        # Records lie in the buffer in order: every second piece between these bounds is a value.
        bounds = np.stack([self.at[rows], self.at[rows] + size], axis=1).reshape(-1)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(self.bytes)])
        self.at[rows] += size
        return rows, pieces.take(pa.array(np.arange(0, len(bounds), 2)))

    def values(self, kind: str, rows: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """The next value of each row: (rows that have one, values)."""
        if kind in ("int", "long"):
            rows, numbers = self.longs(rows)
            if kind == "int":
                good = numbers == numbers.astype(np.int32)
                rows, numbers = self.keep(rows, good), numbers[good]
            return rows, pa.array(numbers)
        if kind in ("float", "double"):
            rows, numbers = self.fixed(rows, "<f4" if kind == "float" else "<f8")
            return rows, pa.array(numbers)
        if kind == "boolean":
            rows, flags = self.fixed(rows, "u1")
            good = flags <= 1
            return self.keep(rows, good), pa.array(flags[good] == 1)
        rows, texts = self.strings(rows)
        if kind == "string":
            try:
                texts = texts.cast(pa.large_string())
            except pa.ArrowInvalid:
                good = np.array([is_text(t) for t in texts.to_pylist()], bool)
                rows, texts = self.keep(rows, good), texts.filter(pa.array(good)).cast(pa.large_string())
        return rows, texts


def is_text(value: bytes) -> bool:
    try:
        value.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


def decode_bodies(values: pa.Array, fields: list[tuple[str, list[str]]], wanted: dict[str, pa.DataType],
                  start: int = 0) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """(whole, columns) of record bodies that begin at byte ``start`` of ``values``.

    ``whole`` tells which records decode completely, with no byte left over;
    the others are null in every column.  A wanted field that the schema lacks
    has no column.
    """
    reader = Reader(values, start)
    columns = {}
    for name, branches in fields:
        rows = np.flatnonzero(reader.whole)
        branch = np.zeros(len(rows), np.int64)
        if len(branches) > 1:
            rows, branch = reader.longs(rows)
            good = (branch >= 0) & (branch < len(branches))
            rows, branch = reader.keep(rows, good), branch[good]
        column = columns[name] = Scattered(len(values), wanted[name]) if name in wanted else None
        for n, kind in enumerate(branches):
            if kind != "null":
                found, read = reader.values(kind, rows[branch == n])
                if column is not None:
                    column.put(found, read)
    reader.whole &= reader.at == reader.end
    for column in filter(None, columns.values()):
        column.clear(~reader.whole)
    return reader.whole, {name: column.array() for name, column in columns.items() if column is not None}


# ---------------------------------------------------------------- encoding

def packed(cells: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Binary values of the given sizes from their bytes, one after another."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(cells))])


def encoded_longs(numbers: np.ndarray) -> pa.Array:
    """Numbers in groups of seven bits, lowest first; all but the last have the high bit set."""
    raw = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    groups = raw[:, None] >> (np.uint64(7) * np.arange(LONGEST, dtype=np.uint64))
    sizes = np.maximum((groups != 0).sum(axis=1), 1)
    place = np.arange(LONGEST)
    cells = (groups & np.uint64(0x7F)).astype(np.uint8) | np.where(place < sizes[:, None] - 1, 0x80, 0).astype(np.uint8)
    return packed(cells[place < sizes[:, None]], sizes)


def encoded_values(kind: str, values: pa.Array) -> list[pa.Array]:
    """The pieces that make up each value; ``values`` holds no null."""
    if kind in ("int", "long"):
        return [encoded_longs(values.cast(pa.int64()).to_numpy(zero_copy_only=False))]
    if kind in ("string", "bytes"):
        raw = values.cast(pa.large_binary())
        return [encoded_longs(pc.binary_length(raw).cast(pa.int64()).to_numpy(zero_copy_only=False)), raw]
    dtype = {"float": "<f4", "double": "<f8", "boolean": "u1"}[kind]
    cells = values.to_numpy(zero_copy_only=False).astype(dtype)
    return [packed(cells.view(np.uint8), np.full(len(values), cells.itemsize))]


def encode_bodies(record: dict[str, pa.Array], fields: list[tuple[str, list[str]]], headers: pa.Array) -> pa.Array:
    """Each header followed by the encoded record; a null needs a null branch."""
    pieces = [headers.cast(pa.large_binary())]
    for name, branches in fields:
        values = record.get(name, pa.nulls(len(headers)))
        present = values.is_valid().to_numpy(zero_copy_only=False)
        if not present.all() and "null" not in branches:
            raise ValueError(f"required field {name} is null")
        kind = next((b for b in branches if b != "null"), "null")
        if len(branches) > 1:
            pieces.append(encoded_longs(np.where(present, branches.index(kind), branches.index("null") if "null" in branches else 0)))
        if present.any():
            for piece in encoded_values(kind, values.drop_null()):
                column = Scattered(len(headers), pa.large_binary())
                column.put(np.flatnonzero(present), piece)
                pieces.append(column.array().fill_null(b""))
    return pc.binary_join_element_wise(*pieces, pa.scalar(b"", pa.large_binary()))
