"""Token ids of a corpus in compact files that can be decoded in parallel.

A segment is one row of the files: whole documents, in ascending id order, about four
million tokens at a time. Its tokens are cut into blocks of equal length, and each block
is coded on its own by a range asymmetric numeral system in ``LANES`` interleaved lanes.
All blocks of a segment share one static table of token frequencies. Every ``SPAN`` steps
a block keeps a checkpoint (the lanes' states and the place in its stream), so a reader
decodes all spans at once, or only those it needs. A checksum guards each block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.text import staging_dir
from farelake.llm.tokens import tokenizer_file, with_end, worker_encoder

SEGMENT_TOKENS = 1 << 22
BLOCK_TOKENS = 1 << 16
LANES = 32
SPAN = 256
SCALE = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(SCALE)

SEGMENT_SCHEMA = (
    "part int, tokens_before long, doc_ids array<long>, lengths array<long>, n_tokens long, steps int, "
    "symbols binary, frequencies binary, blocks array<struct<words: binary, states: binary, places: binary, crc32: long>>"
)


def frequency_table(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens that occur, ascending, and their frequencies scaled to a sum of 2^SCALE, each 1 or more."""
    symbols, counts = np.unique(tokens, return_counts=True)
    total = 1 << SCALE
    if len(symbols) > total // 2:
        raise ValueError(f"a segment with {len(symbols)} different tokens is more than its frequency table holds")
    scaled = np.maximum(1, counts * (total - len(symbols)) // counts.sum())
    scaled[np.argmax(counts)] += total - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def encode_segment(tokens: np.ndarray) -> dict:
    """Code a run of tokens; ``decode_segment`` gives it back."""
    if not len(tokens):
        return {"n_tokens": 0, "steps": 0, "symbols": b"", "frequencies": b"", "blocks": []}
    symbols, frequencies = frequency_table(tokens)
    blocks = -(-len(tokens) // BLOCK_TOKENS)
    steps = -(-len(tokens) // (blocks * LANES))
    coded = np.full(blocks * steps * LANES, np.argmax(frequencies), dtype=np.int64)
    coded[: len(tokens)] = np.searchsorted(symbols, tokens)
    coded = coded.reshape(blocks, steps, LANES).transpose(1, 0, 2)
    wide = frequencies.astype(np.uint64)
    below = np.cumsum(wide) - wide
    state = np.full((blocks, LANES), _LOW, dtype=np.uint64)
    words = np.zeros((steps, blocks, LANES), dtype=np.uint32)
    sent = np.zeros((steps, blocks, LANES), dtype=bool)
    marks = list(range(0, steps, SPAN))
    states = np.empty((len(marks), blocks, LANES), dtype=np.uint64)
    for step in range(steps - 1, -1, -1):
        own = wide[coded[step]]
        full = state >= own << np.uint64(63 - SCALE)
        words[step] = state.astype(np.uint32)
        sent[step] = full
        state = np.where(full, state >> _WORD, state)
        whole = state // own
        state = (whole << _BITS) + (state - whole * own) + below[coded[step]]
        if step % SPAN == 0:
            states[step // SPAN] = state
    counts = np.zeros((steps + 1, blocks), dtype=np.int64)
    np.cumsum(sent.sum(axis=2), axis=0, out=counts[1:])
    size = steps * LANES
    return {
        "n_tokens": len(tokens),
        "steps": steps,
        "symbols": symbols.astype("<u4").tobytes(),
        "frequencies": frequencies.astype("<u4").tobytes(),
        "blocks": [
            {
                "words": words[:, b][sent[:, b]].astype("<u4").tobytes(),
                "states": states[:, b].astype("<u8").tobytes(),
                "places": counts[marks, b].astype("<u4").tobytes(),
                "crc32": zlib.crc32(tokens[b * size : (b + 1) * size].astype("<u4").tobytes()),
            }
            for b in range(blocks)
        ],
    }


def decode_segment(row: dict, first: int = 0, last: int | None = None) -> np.ndarray:
    """The tokens from ``first`` up to ``last`` of a segment; only the spans that hold them are decoded.

    A block that is decoded whole must match its checksum.
    """
    total, steps = row["n_tokens"], row["steps"]
    last = total if last is None else min(last, total)
    if first >= last:
        return np.zeros(0, dtype=np.uint32)
    symbols = np.frombuffer(row["symbols"], dtype="<u4")
    wide = np.frombuffer(row["frequencies"], dtype="<u4").astype(np.uint64)
    below = np.cumsum(wide) - wide
    owner = np.repeat(np.arange(len(wide), dtype=np.uint32), wide.astype(np.int64))
    spans = -(-steps // SPAN)
    size = steps * LANES
    wanted = [
        (b, s)
        for b in range(first // size, -(-last // size))
        for s in range(spans)
        if b * size + s * SPAN * LANES < last and b * size + min(steps, (s + 1) * SPAN) * LANES > first
    ]
    blocks = sorted({b for b, _ in wanted})
    streams = {b: np.frombuffer(row["blocks"][b]["words"], dtype="<u4") for b in blocks}
    bases = dict(zip(blocks, accumulate((len(streams[b]) for b in blocks), initial=0)))
    stream = np.concatenate([*streams.values(), np.zeros(1, dtype=np.uint32)]).astype(np.uint64)
    state = np.stack([np.frombuffer(row["blocks"][b]["states"], dtype="<u8").reshape(spans, LANES)[s] for b, s in wanted])
    place = np.array([bases[b] + int(np.frombuffer(row["blocks"][b]["places"], dtype="<u4")[s]) for b, s in wanted])
    out = np.zeros((len(wanted), min(SPAN, steps), LANES), dtype=np.uint32)
    mask = np.uint64((1 << SCALE) - 1)
    for step in range(out.shape[1]):
        slot = state & mask
        found = owner[slot]
        out[:, step] = found
        state = wide[found] * (state >> _BITS) + slot - below[found]
        short = state < _LOW
        rank = np.cumsum(short, axis=1)
        at = np.minimum(place[:, None] + rank - 1, len(stream) - 1)
        state = np.where(short, state << _WORD | stream[at], state)
        place += rank[:, -1]
    pieces, kept = [], {}
    for k, (b, s) in enumerate(wanted):
        steps_here = min(steps - s * SPAN, SPAN)
        tokens = symbols[out[k, :steps_here].ravel()]
        begin = b * size + s * SPAN * LANES
        kept.setdefault(b, []).append(tokens[: max(0, total - begin)])
        pieces.append(tokens[max(0, first - begin) : max(0, last - begin)])
    for b, parts in kept.items():
        if len(parts) == spans and zlib.crc32(np.concatenate(parts).astype("<u4").tobytes()) != row["blocks"][b]["crc32"]:
            raise ValueError(f"block {b} of the segment does not match its checksum")
    return np.concatenate(pieces)


def _segments(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple[np.ndarray, np.ndarray, list]] = []
    part, before = 0, 0

    def flush() -> pa.RecordBatch:
        nonlocal before
        tokens = np.concatenate([w[0] for w in waiting])
        lengths = np.concatenate([w[1] for w in waiting])
        row = {"part": part, "tokens_before": before, "doc_ids": [i for w in waiting for i in w[2]], "lengths": lengths.tolist()}
        before += len(tokens)
        waiting.clear()
        return pa.RecordBatch.from_pylist([row | encode_segment(tokens)], schema=schema)

    for batch in batches:
        # A few hundred documents at a time keep a segment near its size and memory low.
        for at in range(0, len(batch), 512):
            rows = batch.slice(at, 512)
            part = rows.column(0)[0].as_py()
            ids, lengths = with_end(*worker_encoder(tokenizer).rows(rows.column(2)), end_id)
            waiting.append((ids, lengths, rows.column(1).to_pylist()))
            if sum(len(w[0]) for w in waiting) >= SEGMENT_TOKENS:
                yield flush()
    if waiting:
        yield flush()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write the ids, each document closed by ``end_id``, in ascending id order.

    ``tokenizer`` is the path of a ``tokenizers`` file on every executor. A null text counts
    as empty; a null id comes first; rows with equal ids follow each other by text. An empty
    table gives files without segments. Other columns are ignored.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(SEGMENT_SCHEMA))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text").select(F.spark_partition_id().alias("part"), "id", "text")
    coded = rows.mapInArrow(lambda batches: _segments(batches, tokenizer, end_id, schema), SEGMENT_SCHEMA)
    coded.write.option("compression", "none").parquet(path)


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            row = batch.slice(k, 1).to_pylist()[0]
            tokens = decode_segment(row).astype("<u4")
            ends = list(accumulate(row["lengths"]))
            starts = [e - n for e, n in zip(ends, row["lengths"])]
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([row["part"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array([row["tokens_before"] + s for s in starts], pa.int64()),
                    "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids": pa.array([tokens[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()),
                }
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written token files: id, ids of all documents before it, count, and ids as little-endian 32-bit integers."""
    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row per written part, however many documents there are.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = list(accumulate((r["n"] for r in parts), initial=0))
    offsets = spark.createDataFrame([(r["part"], b) for r, b in zip(parts, before)], "part int, part_start long")
    rows = stored.mapInArrow(_documents, "part int, doc_id long, start long, n_tokens long, ids binary")
    return rows.join(F.broadcast(offsets), "part").select("doc_id", (F.col("part_start") + F.col("start")).alias("start"), "n_tokens", "ids")


def token_digests(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the documents' tokens to new files and return, read back from them, each document's place and checksum."""
    path = staging_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer, end_id)
    return read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store all documents as byte-level BPE ids, each closed by id 2, and check them from the files."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
