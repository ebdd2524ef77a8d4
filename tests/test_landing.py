"""Landed CSV files: Spark scans against a plain-Python reading of the same files."""

from __future__ import annotations

import datetime as dt
import gzip
import re
import zlib

import pyarrow.parquet as pq
import pytest

from farelake import schemas
from farelake.sources.tables import table_path

TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
NUMBER = re.compile(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$")


def py_lines(content: bytes):
    """(status, lines) of one landed file, decoded by hand."""
    if not content:
        return "empty", None
    if content[:2] != b"\x1f\x8b":
        return "not_gzip", None
    out = b""
    data = content
    while data[:2] == b"\x1f\x8b":
        d = zlib.decompressobj(16 + zlib.MAX_WBITS)
        try:
            out += d.decompress(data)
        except zlib.error:
            return "truncated", None
        if not d.eof:
            return "truncated", None
        data = d.unused_data
    lines = out.split(b"\n")
    if lines and lines[-1] == b"":
        lines = lines[:-1]
    return "ok", [ln[:-1] if ln.endswith(b"\r") else ln for ln in lines]


def py_value(text, kind):
    if text is None:
        return None, True
    if kind in ("int", "bigint"):
        if not NUMBER.match(text) or "e" in text.lower():
            return None, False
        try:
            from decimal import Decimal, InvalidOperation

            v = Decimal(text.strip())
        except (InvalidOperation, ValueError):
            return None, False
        if not v.is_finite() or v != v.to_integral_value():
            return None, False
        return int(v), True
    if kind == "double":
        if not NUMBER.match(text):
            return None, False
        return float(text), True
    if kind == "timestamp_ntz":
        if not TIME.match(text):
            return None, False
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), True
        except ValueError:
            return None, False
    return text, True


def py_typed(path, lines, schema, encoding="utf-8"):
    """Typed rows (path, line_number, accepted, values...) bound by header name."""
    decode = (lambda b: b.decode(encoding, "replace")) if encoding == "utf-8" else (lambda b: b.decode(encoding))
    header = decode(lines[0]).lower().split(",")
    out = []
    for i, raw in enumerate(lines[1:], start=2):
        fields = decode(raw).split(",")
        values, ok = [], len(fields) == len(header)
        for f in schema.fields:
            pos = header.index(f.name.lower()) if f.name.lower() in header else -1
            text = fields[pos] if 0 <= pos < len(fields) else None
            text = None if text == "" else text
            v, good = py_value(text, f.dataType.simpleString())
            ok = ok and good
            values.append(v)
        out.append((path, i, ok, *values))
    return out


@pytest.fixture(scope="module")
def landed(sf01):
    return pq.read_table(table_path(sf01, "landed_files")).to_pylist()


def _compare_typed(got_rows, want_rows):
    def norm(r):
        return tuple(round(v, 9) if isinstance(v, float) else v for v in r)

    assert sorted(map(norm, got_rows), key=repr) == sorted(map(norm, want_rows), key=repr)


def _gz(text: bytes) -> bytes:
    return gzip.compress(text)


def _landed(spark, bodies: dict[str, bytes]):
    rows = [(p, dt.datetime(2024, 1, 1 + i), len(b), bytearray(b)) for i, (p, b) in enumerate(bodies.items())]
    return spark.createDataFrame(rows, schemas.LANDED_FILES)


def _fhv(*bases: str) -> bytes:
    """A made-up landed file with one trip for each base."""
    header = ",".join(f.name for f in schemas.FHV.fields)
    return _gz("\n".join([header, *[f"{b},2019-01-01 00:00:01,2019-01-01 00:10:00,1,2,," for b in bases]]).encode())


def test_lists_of_two_writers_keep_both_changes(spark, scratch):
    from farelake.sources import versions

    folder = f"{scratch}/lists"
    assert versions.latest(spark, folder) == (0, {})
    calls = []

    def first(known: dict) -> dict:
        # Another writer publishes while this one makes its list.
        if not calls:
            calls.append(versions.publish(spark, folder, lambda k: k | {"other": 1}))
        return known | {"own": 2}

    assert versions.publish(spark, folder, first) == 2 and calls == [1]
    assert versions.latest(spark, folder) == (2, {"other": 1, "own": 2})
