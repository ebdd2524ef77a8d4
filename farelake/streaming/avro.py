"""Avro ride messages framed with schema ids.

A framed message is a zero byte, a 4-byte big-endian schema id, then the Avro
binary body. Spark's ``to_avro`` / ``from_avro`` need the spark-avro package, which
is not assumed to be installed, so a small codec handles the flat int, float and string
records rides use. It works on whole Arrow columns, without a loop over rows. The field layouts and schema ids are constants
below.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_SCHEMA_ID = 101
VALUE_SCHEMA_ID = 102
KEY_FIELDS = (("vendor_id", "int"),)
VALUE_FIELDS = (
    ("vendor_id", "int"),
    ("passenger_count", "int"),
    ("trip_distance", "float"),
    ("payment_type", "int"),
    ("total_amount", "string"),
)
AVRO_TOPIC = "yellow_rides_avro"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column end to end, and where each row starts (and the end)."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _int_bytes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each 32-bit number as an Avro int: a row of five bytes, of which the first few count, and how many do."""
    folded = ((values << 1) ^ (values >> 63)).view(np.uint64)
    groups = folded[:, None] >> np.arange(0, 35, 7, dtype=np.uint64)
    sizes = np.maximum(1, (groups > 0).sum(axis=1))
    more = np.where(np.arange(5) < sizes[:, None] - 1, np.uint64(0x80), np.uint64(0))
    return ((groups & np.uint64(0x7F)) | more).astype(np.uint8), sizes


def encode_columns(columns: Sequence[pa.Array], fields: Sequence[tuple[str, str]], schema_id: int) -> pa.Array:
    """Framed Avro bytes of flat records, given one column without nulls for each field."""
    rows = len(columns[0])
    frame = np.frombuffer(b"\x00" + struct.pack(">I", schema_id), dtype=np.uint8)
    parts = [(np.tile(frame, (rows, 1)), np.full(rows, len(frame)))]
    for column, (_, kind) in zip(columns, fields):
        if kind == "int":
            parts.append(_int_bytes(column.cast(pa.int64()).to_numpy()))
        elif kind == "float":
            parts.append((column.cast(pa.float32()).to_numpy().astype("<f4").view(np.uint8).reshape(rows, 4), np.full(rows, 4)))
        else:
            data, bounds = _buffer(column)
            lengths = np.diff(bounds)
            parts.append(_int_bytes(lengths))
            text = np.zeros((rows, int(lengths.max(initial=0))), dtype=np.uint8)
            text[np.arange(text.shape[1]) < lengths[:, None]] = data
            parts.append((text, lengths))
    whole = np.hstack([values for values, _ in parts])
    used = np.hstack([np.arange(values.shape[1]) < sizes[:, None] for values, sizes in parts])
    ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(ends), pa.py_buffer(whole[used])])


class _Records:
    """Binary records read field by field, all at once; ``good`` tells which ones fit so far."""

    def __init__(self, column: pa.Array, schema_id: int):
        data, bounds = _buffer(column.fill_null(b""))
        # Zeros behind the last record let every read stay inside the buffer.
        self.data = np.concatenate([data, np.zeros(16, dtype=np.uint8)])
        self.place, self.ends = bounds[:-1].copy(), bounds[1:]
        self.good = self.ends - self.place >= 5
        frame = np.frombuffer(b"\x00" + struct.pack(">I", schema_id), dtype=np.uint8)
        self.good &= (self._bytes(5) == frame).all(axis=1)
        self._step(np.full(len(column), 5))

    def _bytes(self, count: int) -> np.ndarray:
        return self.data[self.place[:, None] + np.arange(count)]

    def _step(self, sizes: np.ndarray) -> None:
        self.good &= (sizes >= 0) & (sizes <= self.ends - self.place)
        self.place = np.where(self.good, self.place + sizes, self.place)

    def integers(self, most: int) -> np.ndarray:
        """The next number of each record, of at most ``most`` bytes."""
        found = self._bytes(most).astype(np.uint64)
        last = found < 0x80
        sizes = np.argmax(last, axis=1) + 1
        self.good &= last.any(axis=1)
        if most == 10:
            # The tenth byte has room for one bit.
            self.good &= (sizes < 10) | (found[:, 9] < 2)
        own = np.where(np.arange(most) < sizes[:, None], found & np.uint64(0x7F), np.uint64(0))
        folded = np.bitwise_or.reduce(own << np.arange(0, 7 * most, 7, dtype=np.uint64), axis=1)
        self._step(sizes)
        return (folded >> np.uint64(1)).view(np.int64) ^ -(folded & np.uint64(1)).view(np.int64)

    def floats(self) -> np.ndarray:
        values = np.ascontiguousarray(self._bytes(4)).view("<f4").ravel()
        self._step(np.full(len(values), 4))
        return values

    def texts(self) -> pa.Array:
        lengths = self.integers(10)
        starts = self.place
        self._step(lengths)
        lengths = np.where(self.good, lengths, 0)
        ends = np.cumsum(lengths)
        inside = np.arange(int(lengths.sum())) + np.repeat(starts - (ends - lengths), lengths)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[inside])])


def decode_columns(column: pa.Array, fields: Sequence[tuple[str, str]], schema_id: int) -> tuple[np.ndarray, list[pa.Array]]:
    """Which framed records decode exactly, and one column for each field; texts are bytes, not checked as UTF-8."""
    records = _Records(column, schema_id)
    found = []
    for _, kind in fields:
        if kind == "int":
            values = records.integers(5)
            records.good &= (values >= INT_MIN) & (values <= INT_MAX)
            found.append(values)
        else:
            found.append(records.floats() if kind == "float" else records.texts())
    good = records.good & (records.place == records.ends)
    types = {"int": pa.int32(), "float": pa.float32(), "string": pa.binary()}
    whole = pa.array(good)
    return good, [
        pc.if_else(whole, values if kind == "string" else pa.array(np.where(good, values, 0)).cast(types[kind]), pa.scalar(None, types[kind]))
        for values, (_, kind) in zip(found, fields)
    ]


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        vendor, passengers, distance, payment, total = (batch.column(c) for c in REQUIRED)
        # Shortest decimal text that reads back as the same double ('23.99', '5.0').
        text = pa.array(total.cast(pa.float64()).to_numpy().astype("U32").astype(object), pa.string())
        keys = encode_columns([vendor], KEY_FIELDS, KEY_SCHEMA_ID)
        yield pa.RecordBatch.from_pydict({"key": keys, "value": encode_columns([vendor, passengers, distance, payment, text], VALUE_FIELDS, VALUE_SCHEMA_ID)})


REQUIRED = ("VendorID", "passenger_count", "trip_distance", "payment_type", "total_amount")


def encode_avro_rides(yellow: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages, skipped): framed Avro key and value per complete trip, and the trips
    with a NULL among the five ride fields, which cannot be encoded.

    Ids outside the 32-bit range are skipped too, as Avro ints cannot hold them.
    """
    complete = F.lit(True)
    for c in REQUIRED:
        complete = complete & F.col(c).isNotNull()
    for c in ("VendorID", "passenger_count", "payment_type"):
        complete = complete & F.col(c).between(INT_MIN, INT_MAX)
    rides = yellow.select(*REQUIRED)
    good = rides.where(complete)
    skipped = rides.where(~F.coalesce(complete, F.lit(False)))
    return good.mapInArrow(_encode_batches, "key binary, value binary"), skipped


DECODED_SCHEMA = (
    "topic string, partition int, offset bigint, ok boolean, key_vendor_id int, vendor_id int, "
    "passenger_count int, trip_distance float, payment_type int, total_amount binary"
)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good_key, (vendor,) = decode_columns(batch.column("key"), KEY_FIELDS, KEY_SCHEMA_ID)
        good, values = decode_columns(batch.column("value"), VALUE_FIELDS, VALUE_SCHEMA_ID)
        columns = {c: batch.column(c) for c in ("topic", "partition", "offset")} | {"ok": pa.array(good & good_key), "key_vendor_id": vendor}
        yield pa.RecordBatch.from_pydict(columns | {name: column for (name, _), column in zip(VALUE_FIELDS, values)})


def decode_avro_rides(messages: DataFrame) -> DataFrame:
    """Typed rows of framed Avro ride messages with topic, partition, offset and ``ok``.

    Messages with another schema id, or whose bytes do not decode exactly, have
    ``ok`` false and NULL fields.
    """
    found = messages.select("topic", "partition", "offset", "key", "value").mapInArrow(_decode_batches, DECODED_SCHEMA)
    text = F.col("total_amount").cast("string")
    ok = F.col("ok") & F.coalesce(F.is_valid_utf8(text), F.lit(False))
    fields = ["key_vendor_id", *[name for name, _ in VALUE_FIELDS]]
    whole = found.withColumn("ok", ok).withColumn("total_amount", text)
    return whole.select("topic", "partition", "offset", "ok", *[F.when(F.col("ok"), F.col(c)).alias(c) for c in fields])
