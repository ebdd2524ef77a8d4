"""Pack tokenized documents into training sequences of a fixed length with little padding.

Each task packs a pool of documents at a time by best-fit decreasing: documents longer
than a window are first cut into full windows, then the remaining pieces, longest first,
go into the open window they fill best. A segment tree over remaining capacities finds
that window in a few steps. Pools hold millions of tokens, so the few windows a pool
leaves partly empty cost next to nothing, and no document ever waits for another task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.text import then_release
from farelake.llm.tokens import forget_pieces, tokenizer_file, with_end, worker_encoder

POOL_TOKENS = 1 << 22
PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Windows with room left, found by the least remaining capacity that is large enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: dict[int, list[int]] = {}

    def add(self, room: int, window: int) -> None:
        self.windows.setdefault(room, []).append(window)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest window with room for ``size``, as (room, window)."""
        node = size + self.leaves
        if not self.count[node]:
            # Up to the first larger sibling that holds a window, then down to its least room.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Place texts of these lengths into windows of ``capacity``.

    Returns pieces as (text, start, length, window, offset), each text's in order, and the
    number of windows. A text of length 0 has no piece.
    """
    placed, rest, windows = [], [], 0
    for text, length in enumerate(lengths):
        full = length // capacity * capacity
        for start in range(0, full, capacity):
            placed.append((text, start, capacity, windows, 0))
            windows += 1
        if length > full:
            rest.append((length - full, text, full))
    open_windows = OpenWindows(capacity)
    for length, text, start in sorted(rest, key=lambda piece: (-piece[0], piece[1])):
        found = open_windows.take(length)
        room, window = found or (capacity, windows)
        windows += found is None
        placed.append((text, start, length, window, capacity - room))
        if room > length:
            open_windows.add(room - length, window)
    return sorted(placed), windows


def _pieces(batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, capacity: int, remember: bool = True) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple[np.ndarray, np.ndarray, list]] = []
    part, windows = 0, 0

    def flush() -> pa.RecordBatch:
        nonlocal windows
        tokens = np.concatenate([w[0] for w in waiting]).astype("<u4", copy=False)
        lengths = np.concatenate([w[1] for w in waiting])
        docs = [i for w in waiting for i in w[2]]
        waiting.clear()
        first = np.cumsum(lengths) - lengths
        placed, used = best_fit_decreasing(lengths.tolist(), capacity)
        text, start, length, window, offset = (np.array(c, dtype=np.int64) for c in zip(*placed))
        # In this order the pieces lie end to end, so the ids need no copy.
        ends = np.append(first[text] + start, len(tokens)) * 4
        columns = {
            "doc_id": pa.array([docs[t] for t in text.tolist()], pa.int64()),
            "start": start,
            "length": length,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(text), [None, pa.py_buffer(ends), pa.py_buffer(tokens)]).cast(pa.binary()),
            "doc_tokens": lengths[text],
            "sequence_id": (part << 36) + windows + window,
            "offset": offset,
        }
        windows += used
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        for at in range(0, len(batch), 512):
            rows = batch.slice(at, 512)
            part = rows.column(0)[0].as_py()
            ids, lengths = with_end(*worker_encoder(tokenizer).rows(rows.column(2)), end_id)
            waiting.append((ids, lengths, rows.column(1).to_pylist()))
            if sum(len(w[0]) for w in waiting) >= POOL_TOKENS:
                yield flush()
    if not remember:
        forget_pieces()
    if waiting:
        yield flush()


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
    remember: bool = True,
) -> DataFrame:
    """Tokenize whole texts, close each with ``end_id``, and place them in sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: its ids as little-endian 32-bit integers, where
    it starts in the document, the document's token count, its sequence and its place there.
    Every id lies in exactly one piece and a sequence has no gaps. A null text counts as
    empty and gives a piece with the end id alone; repeated rows are packed each; an empty
    table gives no rows; other columns are ignored.

    Python workers ``remember`` the ids of words from task to task, which saves time. Where other work
    follows in the session, that memory is better freed at the end of each task.
    """
    rows = docs.select(F.spark_partition_id().alias("part"), F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(lambda batches: then_release(_pieces(batches, tokenizer, end_id, capacity, remember)), PIECE_SCHEMA)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents, as lower-case word BPE ids closed by id 1, into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return piece_digests(pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1))
