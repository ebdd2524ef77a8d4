"""Remove passages that repeat across a corpus, sentence by sentence.

Every run of several consecutive sentences is hashed and looked up among the runs of all
documents. The first occurrence stays (lowest document id, then place); sentences that any
other occurrence covers are cut out. A sentence ends at ``.``, ``!``, ``?`` or a newline. Where
none comes for ``WINDOW`` words, it is also cut after the word with the smallest hash, so that
a passage pasted into the middle of a sentence still lines up with its source. No sentence
is longer than ``WINDOW`` words, so every repeated passage of more than 50 words holds a
whole run, whatever surrounds it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.membership import bitmap, may_hold
from farelake.llm.text import BLANK, discard, inside_rows, mix, put_back, set_aside, short_lived_shuffles, staging_dir, text_bytes, word_hashes

LEAST_SENTENCES = 3
LEAST_WORDS = 25
WINDOW = 8
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".!?"]] = True
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(step: int, count: int) -> np.ndarray:
    powers = np.full(count, step, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def smallest_in_window(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Which values, all above 0, are the smallest of any ``WINDOW`` consecutive ones of their row."""
    if len(values) < WINDOW:
        return np.zeros(len(values), dtype=bool)
    # The smallest value of each window, then for each value the largest of those of its windows. The steps add up to WINDOW - 1.
    least = values
    for step in (1, 2, 4):
        least = np.minimum(least[:-step], least[step:])
    most = np.pad(np.where(inside_rows(firsts, WINDOW), least, np.uint64(0)), WINDOW - 1)
    for step in (1, 2, 4):
        most = np.maximum(most[:-step], most[step:])
    return values == most


def sentences(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the first word and first byte of each sentence, and the first sentence of each row."""
    words, starts, firsts = word_hashes(data, bounds)
    if not len(words):
        return words, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(len(bounds), dtype=np.int64)
    # The last visible byte before each word, and whether a newline lies between.
    seen = np.maximum.accumulate(np.where(BLANK[data], 0, np.arange(len(data))))
    newlines = np.append(0, np.cumsum(data == 10))
    before = seen[starts[1:] - 1]
    ends = np.ones(len(words), dtype=bool)
    ends[:-1] = _ENDS[data[before]] | (newlines[starts[1:]] > newlines[starts[:-1]])
    ends[firsts[1:][firsts[1:] > 0] - 1] = True
    # A window that holds the end of a sentence needs no other cut.
    ends |= smallest_in_window(np.where(ends, np.uint64(1), words | np.uint64(2)), firsts)
    at = np.flatnonzero(np.append(True, ends[:-1]))
    return words, at, starts[at], np.searchsorted(at, firsts)


def span_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of sentences that is long enough: its hash, row, first sentence in the row, and number of sentences."""
    words, at, _, firsts = sentences(data, bounds)
    count = len(at)
    if not count:
        none = np.zeros(0, dtype=np.int64)
        return words, none, none, none
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    last = np.maximum(np.searchsorted(at, at + LEAST_WORDS), np.arange(count) + LEAST_SENTENCES)
    ends = np.append(at, len(words))
    # A row's last sentences may end with it, short of the next sentence's start.
    fits = (last <= firsts[1:][row]) & (ends[np.minimum(last, count)] - at >= LEAST_WORDS)
    begin, last = np.flatnonzero(fits), last[fits]
    # The last run of a row may stop short of its end; one more run takes in what is left.
    final = np.append(row[begin][1:] != row[begin][:-1], True)[: len(begin)] & (last < firsts[1:][row[begin]])
    begin, last = np.append(begin, begin[final]), np.append(last, firsts[1:][row[begin[final]]])
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _powers(_STEP, len(words)), out=sums[1:])
    hashes = mix((sums[ends[last]] - sums[at[begin]]) * _powers(_BACK, len(words))[at[begin]])
    return hashes, row[begin], begin - firsts[:-1][row[begin]], last - begin


def _hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 512):
            yield pa.RecordBatch.from_pydict({"span": span_hashes(*text_bytes(batch.column(0).slice(at, 512)))[0].view(np.int64)})


def _candidates(batches: Iterable[pa.RecordBatch], filled: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 512):
            rows = batch.slice(at, 512)
            spans, row, first, count = span_hashes(*text_bytes(rows.column(2)))
            kept = may_hold(filled, spans)
            own = pa.array(row[kept])
            columns = {"span": spans[kept].view(np.int64), "_id": rows.column(0).take(own), "_text_hash": rows.column(1).take(own)}
            yield pa.RecordBatch.from_pydict(columns | {"first": first[kept].astype(np.int32), "count": count[kept].astype(np.int32)})


def _cut(texts: pa.Array, removed: pa.Array) -> tuple[pa.Array, list[int]]:
    """Texts without the sentences that the removed spans cover, and the number of sentences cut out."""
    data, bounds = text_bytes(texts)
    _, _, starts, firsts = sentences(data, bounds)
    out, counts = texts.to_pylist(), [0] * len(texts)
    for k, spans in enumerate(removed.to_pylist()):
        if not spans:
            continue
        own = starts[firsts[k] : firsts[k + 1]]
        gone = np.zeros(len(own), dtype=bool)
        for span in spans:
            gone[span["first"] : span["first"] + span["count"]] = True
        ends = np.append(own[1:], bounds[k + 1])
        out[k] = b"".join([data[a:b].tobytes() for a, b in zip(own[~gone].tolist(), ends[~gone].tolist())]).decode()
        counts[k] = int(gone.sum())
    return pa.array(out, pa.string()), counts


def _cut_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 512):
            rows = batch.slice(at, 512)
            names = rows.schema.names
            text, counts = _cut(rows.column("_text"), rows.column("_removed"))
            columns = {n: rows.column(n) for n in names if n not in ("_text", "_removed")}
            yield pa.RecordBatch.from_pydict(columns | {"_text": text, "_sentences_removed": pa.array(counts, pa.int64())})


def _stored_repeats(docs: DataFrame, id_column: str, text_column: str) -> str:
    """Store the spans to remove from each document that has any; return the folder."""
    spark = docs.sparkSession
    spans = docs.select(F.col(text_column).alias("text")).mapInArrow(_hashes, "span long")
    repeated = spans.groupBy("span").count().where("count > 1").select("span")
    filled = spark.sparkContext.broadcast(bitmap(repeated, "span"))
    keys = docs.select(F.col(id_column).alias("_id"), F.xxhash64(text_column).alias("_text_hash"), F.col(text_column).alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"span long, _id {id_type}, _text_hash long, first int, count int"
    path = staging_dir(spark, "repeated-spans")
    keys.mapInArrow(lambda batches: _candidates(batches, filled.value), schema).write.parquet(f"{path}/found")
    found = spark.read.parquet(f"{path}/found")
    place = F.struct("_id", "_text_hash", "first")
    source = found.groupBy("span").agg(F.min(place).alias("source"), F.max(place).alias("latest")).where("source < latest").select("span", "source")
    # Between two stored tables Spark can split a span that very many places share.
    source.write.parquet(f"{path}/source")
    source = spark.read.parquet(f"{path}/source")
    later = found.join(source, "span").where(place > F.col("source"))
    removed = later.groupBy("_id", "_text_hash").agg(F.collect_set(F.struct("first", "count")).alias("_removed"))
    removed.withColumnsRenamed({"_id": "_own_id", "_text_hash": "_own_hash"}).write.parquet(f"{path}/removed")
    for done in ("found", "source"):
        discard(spark, f"{path}/{done}")
    return f"{path}/removed"


def remove_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents with repeated passages cut from their text, and the number of sentences removed.

    Returns every row with all its columns and ``sentences_removed``. Text that stays is
    unchanged. An input column named ``sentences_removed`` is replaced. A copy of an earlier document loses all its text and becomes empty. Rows
    equal in id and text count as one document. Null and empty texts stay as they are; a
    null id comes before all others. The input is read three times, so pass stored rows.
    """
    with short_lived_shuffles(docs.sparkSession):
        path = _stored_repeats(docs, id_column, text_column)
    removed = docs.sparkSession.read.parquet(path)
    rows, names = set_aside(docs, id_column, text_column)
    joined = rows.withColumnRenamed(text_column, "_text").join(
        removed, (F.xxhash64("_text") == F.col("_own_hash")) & F.col(id_column).eqNullSafe(F.col("_own_id")), "left"
    )
    joined = joined.drop("_own_id", "_own_hash")
    others = [c for c in rows.columns if c != text_column]
    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others)
    cut = joined.select(*[F.col(f"`{c}`") for c in others], "_text", "_removed").mapInArrow(_cut_batches, f"{schema}, _text string, _sentences_removed long")
    cut = cut.withColumnsRenamed({"_text": text_column, "_sentences_removed": "sentences_removed"})
    return put_back(cut, docs.columns, names, "sentences_removed")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has already."""
    return remove_repeated_spans(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
