"""Framed Avro records coded one by one, to compare the column codec with."""

from __future__ import annotations

import struct
from collections.abc import Sequence

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _zigzag_varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while z > 0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def _read_varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    shift = 0
    z = 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise ValueError("varint runs past the end")
        b = buf[pos]
        pos += 1
        z |= (b & 0x7F) << shift
        if not b & 0x80:
            return (z >> 1) ^ -(z & 1), pos
        shift += 7
    raise ValueError("varint too long")


def encode_record(values: Sequence, fields: Sequence[tuple[str, str]], schema_id: int) -> bytes:
    """Framed Avro bytes of one flat record."""
    out = bytearray(b"\x00" + struct.pack(">I", schema_id))
    for v, (_, kind) in zip(values, fields):
        if kind == "int":
            out += _zigzag_varint(int(v))
        elif kind == "float":
            out += struct.pack("<f", float(v))
        elif kind == "string":
            data = str(v).encode("utf-8")
            out += _zigzag_varint(len(data)) + data
        else:
            raise ValueError(f"unsupported Avro type {kind}")
    return bytes(out)


def decode_record(buf: bytes, fields: Sequence[tuple[str, str]], schema_id: int) -> tuple | None:
    """Values of one framed record, or None unless the bytes decode exactly."""
    if buf is None or len(buf) < 5 or buf[0] != 0 or struct.unpack(">I", buf[1:5])[0] != schema_id:
        return None
    pos = 5
    values = []
    try:
        for _, kind in fields:
            if kind == "int":
                v, pos = _read_varint(buf, pos, 5)
                if not INT_MIN <= v <= INT_MAX:
                    return None
            elif kind == "float":
                if pos + 4 > len(buf):
                    return None
                v = struct.unpack("<f", buf[pos : pos + 4])[0]
                pos += 4
            elif kind == "string":
                n, pos = _read_varint(buf, pos, 10)
                if n < 0 or pos + n > len(buf):
                    return None
                v = buf[pos : pos + n].decode("utf-8")
                pos += n
            else:
                return None
            values.append(v)
    except (ValueError, UnicodeDecodeError):
        return None
    return tuple(values) if pos == len(buf) else None


def ride_text(total: float) -> str:
    """Shortest decimal text that reads back as the same double ('23.99', '5.0')."""
    return repr(float(total))
