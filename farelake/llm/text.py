"""Words, lines and hashes of whole Arrow text columns, worked out on their UTF-8 bytes.

Jobs that look at every word of a corpus would spend most of their time creating
Python strings. These helpers stay on the column's byte buffer instead: a word, a line
or a run of words is a 64-bit hash and a position. Scratch arrays cover about a
quarter of a megabyte of text at a time, so a very long text needs little more memory than itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import shared_root

SLICE_BYTES = 1 << 18
BATCH_ROWS = 2048
_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_STEP = np.uint64(0xD6E8FEB86659FD93)
# The ASCII white space that separates words: blank, tab, newline, VT, FF, CR.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def staging_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run's staged rows on the storage all executors share."""
    return f"{shared_root(spark)}/farelake/llm/{name}-{uuid.uuid4().hex}"


def set_aside(rows: DataFrame, *used: str) -> tuple[DataFrame, dict[str, str]]:
    """The rows with neutral names for all columns but those used, and the old names of the new ones.

    A job can then add columns of any name beside them.
    """
    names = {c: f"column_{i}" for i, c in enumerate(rows.columns) if c not in used}
    return rows.toDF(*[names.get(c, c) for c in rows.columns]), {new: old for old, new in names.items()}


def put_back(rows: DataFrame, columns: list[str], names: dict[str, str], *added: str) -> DataFrame:
    """The columns under their old names and in their old order, then the added ones, which replace equal names."""
    now = {old: new for new, old in names.items()}
    return rows.select(*[F.col(f"`{now.get(c, c)}`").alias(c) for c in columns if c not in added], *added)


def discard(spark: SparkSession, path: str) -> None:
    """Remove staged rows of this run that nothing will read again."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def short_lived_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, the shuffle files of a query go when the query ends.

    Otherwise they stay until the driver collects garbage, so a job of many steps holds those
    of all steps at once. Meant for steps whose rows are stored: a frame made here and run
    twice shuffles twice.
    """
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Within it, Python tasks get BATCH_ROWS texts at a time, not ten thousand.

    A batch is held several times over: by Spark, on its way, and in Python. It holds for queries that run here.
    """
    return _setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def then_release(found: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; after the last one, Arrow returns the memory they took.

    Python workers outlive their tasks, and otherwise hold it while Spark needs the room for other work.
    """
    yield from found
    pa.default_memory_pool().release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and where each row starts (and the end).

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal, different ones differ."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def segment_hashes(data: np.ndarray, starts: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of each segment of ``data``, from each start to the next one.

    Bytes whose code is 0 add nothing, so trailing separators don't change a hash.
    """
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES)))
        begin, end = int(starts[first]), int(starts[last]) if last < len(starts) else len(data)
        own = starts[first:last] - begin
        lengths = np.diff(own, append=end - begin)
        powers = np.ones(int(lengths.max()), dtype=np.uint64)
        powers[1:] = _STEP
        np.multiply.accumulate(powers, out=powers)
        place = np.arange(end - begin, dtype=np.int64) - np.repeat(own, lengths)
        hashes[first:last] = np.add.reduceat(codes[data[begin:end]] * powers[place], own)
        first = last
    return mix(hashes)


def row_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A mask of the bytes at which a row begins."""
    mask = np.zeros(len(data) + 1, dtype=bool)
    mask[bounds[:-1]] = True
    return mask[:-1]


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: their hashes, first bytes, and the first word of each row.

    With ``lower``, A-Z count as a-z.
    """
    blank = BLANK[data]
    before = np.empty_like(blank)
    before[1:] = blank[:-1]
    before[:1] = True
    starts = np.flatnonzero(~blank & (before | row_starts(data, bounds)))
    codes = np.where(BLANK, np.uint64(0), _BYTE_CODES)
    if lower:
        codes = codes[LOWER]
    return segment_hashes(data, starts, codes), starts, np.searchsorted(starts, bounds)


def line_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines between newlines (the newline left out): their hashes and first bytes."""
    after = np.empty(len(data), dtype=bool)
    after[1:] = data[:-1] == 10
    after[:1] = True
    starts = np.flatnonzero(after | row_starts(data, bounds))
    codes = _BYTE_CODES.copy()
    codes[10] = 0
    return segment_hashes(data, starts, codes), starts


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values; runs may cross rows."""
    count = max(0, len(values) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * _WINDOW_STEP + values[i : i + count]
    return mix(total)


def inside_rows(firsts: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` consecutive words lie within one row, given each row's first word."""
    total = int(firsts[-1])
    ends = np.repeat(firsts[1:], np.diff(firsts))
    return np.arange(max(0, total - size + 1)) + size <= ends[: max(0, total - size + 1)]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each row, given where each row starts (and the end)."""
    totals = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=totals[1:])
    return totals[bounds[1:]] - totals[bounds[:-1]]
