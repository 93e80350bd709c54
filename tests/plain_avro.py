"""Avro records decoded and encoded one by one."""

from __future__ import annotations

import struct


class AvroDecodeError(ValueError):
    """A record body that does not decode completely under its schema."""


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        byte = buf[pos]
        pos += 1
        acc |= (byte & 0x7F) << shift
        if not byte & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroDecodeError("varint longer than 10 bytes")
    if acc >> 64:
        raise AvroDecodeError("long out of range")
    return (acc >> 1) ^ -(acc & 1), pos


def _read_value(kind: str, buf: bytes, pos: int):
    if kind == "null":
        return None, pos
    if kind in ("long", "int"):
        value, pos = _read_long(buf, pos)
        if kind == "int" and not -(1 << 31) <= value < (1 << 31):
            raise AvroDecodeError("int out of range")
        return value, pos
    if kind == "double":
        if pos + 8 > len(buf):
            raise AvroDecodeError("truncated double")
        return struct.unpack_from("<d", buf, pos)[0], pos + 8
    if kind == "float":
        if pos + 4 > len(buf):
            raise AvroDecodeError("truncated float")
        return struct.unpack_from("<f", buf, pos)[0], pos + 4
    if kind == "boolean":
        byte = buf[pos]
        if byte > 1:
            raise AvroDecodeError("bad boolean")
        return byte == 1, pos + 1
    size, pos = _read_long(buf, pos)
    if size < 0 or pos + size > len(buf):
        raise AvroDecodeError("truncated bytes")
    raw = bytes(buf[pos:pos + size])
    if kind == "string":
        try:
            return raw.decode("utf-8"), pos + size
        except UnicodeDecodeError as exc:
            raise AvroDecodeError("string is not UTF-8") from exc
    return raw, pos + size


def decode_body(buf: bytes, fields: list[tuple[str, list[str]]], start: int = 0) -> dict:
    """Decode one record body from ``start``; every byte must be consumed."""
    pos = start
    out = {}
    try:
        for name, branches in fields:
            if len(branches) == 1:
                out[name], pos = _read_value(branches[0], buf, pos)
            else:
                index, pos = _read_long(buf, pos)
                if not 0 <= index < len(branches):
                    raise AvroDecodeError("union branch out of range")
                out[name], pos = _read_value(branches[index], buf, pos)
    except IndexError as exc:
        raise AvroDecodeError("truncated record") from exc
    if pos != len(buf):
        raise AvroDecodeError("bytes left over after the record")
    return out



def _write_long(out: bytearray, value: int) -> None:
    value = (value << 1) ^ (value >> 63)
    while value & ~0x7F:
        out.append((value & 0x7F) | 0x80)
        value >>= 7
    out.append(value)


def _write_value(kind: str, value, out: bytearray) -> None:
    if kind in ("long", "int"):
        _write_long(out, int(value))
    elif kind == "double":
        out += struct.pack("<d", value)
    elif kind == "float":
        out += struct.pack("<f", value)
    elif kind == "boolean":
        out.append(1 if value else 0)
    elif kind == "string":
        raw = value.encode("utf-8")
        _write_long(out, len(raw))
        out += raw
    elif kind == "bytes":
        _write_long(out, len(value))
        out += value


def encode_body(record: dict, fields: list[tuple[str, list[str]]]) -> bytes:
    """Avro binary encoding of one record; a null needs a null branch."""
    out = bytearray()
    for name, branches in fields:
        value = record.get(name)
        if len(branches) == 1:
            if value is None:
                raise ValueError(f"required field {name} is null")
            _write_value(branches[0], value, out)
            continue
        if value is None:
            index = branches.index("null")
            _write_long(out, index)
            continue
        index = next(i for i, b in enumerate(branches) if b != "null")
        _write_long(out, index)
        _write_value(branches[index], value, out)
    return bytes(out)
