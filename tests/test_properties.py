"""Property checks of small pure helpers against plain-Python versions."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import plain_avro
from farelake.functions import columns as C
from farelake.operators.dedupe import keep_first
from farelake.streaming import avro

ints = st.integers(min_value=-(2**31), max_value=2**31 - 1)
floats32 = st.floats(width=32, allow_nan=False, allow_infinity=False)
text = st.text(max_size=30)


records = st.lists(st.tuples(ints, ints, floats32, ints, text), min_size=1, max_size=8)


@settings(deadline=None)
@given(records, st.binary(max_size=24), st.integers(0, 40), st.booleans())
def test_avro_columns_equal_single_records(rows, noise, place, longer):
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.int32(), pa.int32(), pa.float32(), pa.int32(), pa.string()))]
    framed = avro.encode_columns(columns, avro.VALUE_FIELDS, avro.VALUE_SCHEMA_ID).to_pylist()
    assert framed == [plain_avro.encode_record(r, avro.VALUE_FIELDS, avro.VALUE_SCHEMA_ID) for r in rows]
    # Whole messages, and ones damaged at some place for the test.
    damaged = [m[:place] + noise + (m[place + len(noise) :] if longer else b"") for m in framed]
    for messages in (framed, damaged, [*damaged, None, b""]):
        good, found = avro.decode_columns(pa.array(messages, pa.binary()), avro.VALUE_FIELDS, avro.VALUE_SCHEMA_ID)
        for message, ok, values in zip(messages, good, zip(*(c.to_pylist() for c in found))):
            want = plain_avro.decode_record(message, avro.VALUE_FIELDS, avro.VALUE_SCHEMA_ID)
            try:
                got = (*values[:4], values[4].decode()) if ok else None
            except UnicodeDecodeError:
                got = None
            assert repr(got) == repr(want)


def _base_id(base):
    if base is None:
        return None
    tail = base.strip()[1:]
    try:
        n = int(tail.strip())
    except ValueError:
        return None
    prefix = "s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/"
    return prefix + format(n, "03x")


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=99999), min_size=1, max_size=20))
def test_base_ids_match_plain_python(spark, numbers):
    bases = [f"B{n:05d}" for n in numbers]
    df = spark.createDataFrame([(b,) for b in bases], "b string")
    got = [r.id for r in df.select(C.base_id(F.col("b")).alias("id")).collect()]
    assert got == [_base_id(b) for b in bases]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet="ab-1", max_size=4)), st.one_of(st.none(), st.integers(0, 300))), min_size=1, max_size=10))
def test_surrogate_key_matches_md5(spark, rows):
    df = spark.createDataFrame(rows, "a string, b int")
    got = [r.k for r in df.select(C.surrogate_key(F.col("a"), F.col("b")).alias("k")).collect()]
    want = [hashlib.md5(f"{a or ''}-{'' if b is None else b}".encode()).hexdigest() for a, b in rows]
    assert got == want



small = st.one_of(st.none(), st.integers(0, 2))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(small, st.integers(0, 1), small, small, st.one_of(st.none(), st.sampled_from(["a", "b"]))), min_size=1, max_size=25))
def test_keep_first_matches_brute_force(spark, rows):
    """Made-up rows: (vendor, pickup, dropoff, x, y); many ties and NULLs on purpose."""
    df = spark.createDataFrame(rows, "vendor int, pickup int, dropoff int, x int, y string")
    def nulls_last(row):
        return tuple((v is None, v if v is not None else 0) for v in row)

    got = sorted((tuple(r) for r in keep_first(df, ["vendor", "pickup"], ["dropoff"]).collect()), key=nulls_last)
    by_key = {}
    for r in rows:
        by_key.setdefault((r[0], r[1]), []).append(r)
    want = sorted((min(group, key=lambda r: nulls_last(r[2:])) for group in by_key.values()), key=nulls_last)
    assert got == want


numeric_text = st.text(alphabet="0123456789.-+eE n/a", min_size=1, max_size=8)


def _py_int(text):
    import re
    from decimal import Decimal, InvalidOperation

    if not re.match(r"^\s*[-+]?(\d+\.?\d*|\.\d+)\s*$", text):
        return None
    try:
        v = Decimal(text.strip())
    except (InvalidOperation, ValueError):
        return None
    if not v.is_finite() or v != v.to_integral_value() or abs(v) > 2**31 - 1:
        return None
    return int(v)


def _py_double(text):
    import re

    if not re.match(r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$", text):
        return None
    return float(text)


time_text = st.builds(
    lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
    st.integers(1999, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
)


json_value = st.one_of(
    st.integers(-5, 5),
    st.integers(2**31 - 2, 2**31 + 2),
    st.integers(2**63 - 2, 2**63 + 2),
    st.floats(-100, 100, allow_nan=False).map(lambda v: round(v, 2)),
    st.none(),
    st.booleans(),
    st.integers(0, 99).map(str),
)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.dictionaries(st.sampled_from(["vendor_id", "passenger_count", "trip_distance", "payment_type", "total_amount", "note"]), json_value), st.integers(0, 3)), min_size=1, max_size=15))
def test_json_ride_validity_matches_plain_python(spark, cases):
    """Made-up ride messages, some cut short, checked against Python's json module."""
    import datetime as dt
    import json

    from farelake import schemas
    from farelake.streaming import rides

    texts = []
    for record, cut in cases:
        text = json.dumps(record)
        texts.append(text[: len(text) - cut] if cut else text)
    rows = [(bytearray(b"k"), bytearray(t.encode()), "yellow_rides_json", 0, i, dt.datetime(2024, 3, 4), 0) for i, t in enumerate(texts)]
    decoded = {r.offset: r for r in rides.decode_json_rides(spark.createDataFrame(rows, schemas.ENVELOPE)).collect()}

    def whole(v, bits):
        return isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)

    def number(v):
        return isinstance(v, (int, float)) and not isinstance(v, bool)

    for i, text in enumerate(texts):
        try:
            obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            obj = None
        valid = (
            isinstance(obj, dict)
            and whole(obj.get("vendor_id"), 64)
            and whole(obj.get("passenger_count"), 32)
            and whole(obj.get("payment_type"), 32)
            and number(obj.get("trip_distance"))
            and number(obj.get("total_amount"))
        )
        assert decoded[i].valid == valid, text
        if valid:
            assert decoded[i].vendor_id == str(obj["vendor_id"]) and decoded[i].passenger_count == obj["passenger_count"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60))
def test_exact_median_matches_numpy(spark, values):
    import numpy as np

    from farelake.ml.stats import exact_medians

    df = spark.createDataFrame([(v,) for v in values], "x double")
    present = [v for v in values if v is not None]
    got = exact_medians(df, ["x"], accuracy=10, most_collected=3)["x"]
    if not present:
        assert got is None
    else:
        assert got == float(np.median(present)) or abs(got - float(np.median(present))) <= 1e-9 * max(1.0, abs(got))


def test_text_after_a_json_ride_makes_it_invalid(spark):
    from farelake.streaming import rides

    ride = '{"vendor_id":1,"passenger_count":1,"trip_distance":1.5,"payment_type":1,"total_amount":5}'
    # Deliberately broken copies of a made-up ride.
    broken = [f"{ride} x", ride + ride, f"{ride}] 5", f"{ride}] {{}}", f'{ride}, "x": 2', ride.replace('"', "'"), ride[:-3]]
    rows = spark.createDataFrame([(v.encode(),) for v in [ride, f" {ride} ", *broken]], "value binary")
    assert [r.valid for r in rides.decode_json_rides(rows).collect()] == [True, True] + [False] * len(broken)
