"""Byte-level BPE encoding and decoding as SQL that DuckDB runs inside each Spark task.

A word is a set of (position, token) rows. A recursive query joins neighbouring tokens
with the merge table and contracts each word's leftmost pair of minimum rank until no
pair is left. Decoding joins ids with the vocabulary and puts the pieces of a text
together by an ordered aggregation. Spark spreads the texts; each task encodes a word once.
"""

from __future__ import annotations

import base64
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.tokens import PieceEncoder, tokenizer_file

# How the rank files split a text into words before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A pair's rank is the id of the token it makes. Each step looks up all neighbouring pairs
# and contracts each word's best one, the lowest rank and then the leftmost; a word without
# a pair takes no further step.
ENCODE_SQL = """
WITH RECURSIVE state(word, tokens) USING KEY (word) AS (
    SELECT word, list(token ORDER BY place) FROM symbols GROUP BY word
    UNION
    SELECT word, tokens[:(best & 4294967295) - 1] || [best >> 32] || tokens[(best & 4294967295) + 2:]
    FROM (
        SELECT word, any_value(tokens) AS tokens, min((rank << 32) | place) AS best
        FROM (
            SELECT word, tokens, unnest(tokens[:-2]) AS a, unnest(tokens[2:]) AS b, unnest(range(1, len(tokens))) AS place
            FROM state
        ) JOIN merges USING (a, b)
        GROUP BY word
    )
)
SELECT tokens FROM state ORDER BY word
"""

DECODE_SQL = """
SELECT doc, string_agg(piece, '' ORDER BY place) AS text
FROM ids JOIN vocabulary USING (token)
GROUP BY doc ORDER BY doc
"""

# Longer words are merged in overlapping pieces of this many bytes, several times the longest token.
PIECE_BYTES = 128
# The database works on about this many bytes or ids at a time, which bounds its memory.
MOST_ROWS = 1 << 20

_WORKER_PAIRS: dict[str, BytePairs] = {}


class BytePairs:
    """A connection that holds the merge table and vocabulary of a rank file, and this worker's known words."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        ranks = self.ranks
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "250MB", "temp_directory": ""})
        left, right, rank = (pa.array(c, pa.int64()) for c in zip(*merges))
        self._load("merges", {"a": left, "b": right, "rank": rank})
        # One character per byte: a token may hold part of a character only.
        self._load("vocabulary", {"token": pa.array(ranks.values(), pa.int64()), "piece": pa.array([t.decode("latin-1") for t in ranks], pa.string())})
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.pieces = PieceEncoder(self.encode, most=2_000_000)

    def _load(self, name: str, columns: dict) -> None:
        self.database.register("loaded", pa.table(columns))
        self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM loaded")
        self.database.unregister("loaded")

    def _ask(self, name: str, columns: dict, sql: str) -> pa.Table:
        self.database.register(name, pa.table(columns))
        try:
            return self.database.sql(sql).to_arrow_table()
        finally:
            self.database.unregister(name)

    def _contracted(self, words: list[bytes]) -> Iterator[list[int]]:
        """Ids of each word, from the recursive query."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        groups = np.cumsum(sizes) // MOST_ROWS
        for at in np.split(np.arange(len(words)), np.flatnonzero(np.diff(groups)) + 1) if words else ():
            own = sizes[at]
            data = np.frombuffer(b"".join(words[at[0] : at[-1] + 1]), dtype=np.uint8)
            place = np.arange(len(data)) - np.repeat(np.cumsum(own) - own, own)
            yield from self._ask("symbols", {"word": np.repeat(at, own), "place": place, "token": self.bytes[data]}, ENCODE_SQL).column("tokens").to_pylist()

    def _merged(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word; every step of a merge reads the whole word, so long words are merged piece by piece."""
        step = PIECE_BYTES // 2
        places = [range(0, max(len(word) - step, 1), step) for word in words]
        different = list(dict.fromkeys(word[at : at + PIECE_BYTES] for word, own in zip(words, places) for at in own))
        known = dict(zip(different, self._contracted(different)))
        return [known[word] if len(own) == 1 else self._joined(word, own, known) for word, own in zip(words, places)]

    def _joined(self, word: bytes, places: range, known: dict[bytes, list[int]]) -> list[int]:
        """Ids of a long word from those of its overlapping pieces, which begin at ``places``.

        A run of equal characters may be cut into tokens elsewhere in a piece than in the word. Then a
        piece that begins at a known token's edge leads on; in such runs these pieces repeat too.
        """
        ids: list[int] = []
        starts: list[int] = []
        for place in places:
            end, size = place + PIECE_BYTES, PIECE_BYTES
            while not self._extended(ids, starts, place, known[word[place:end]]):
                place = starts[max(bisect_right(starts, end - size) - 1, 0)]
                size *= 4
                if word[place:end] not in known:
                    known[word[place:end]] = next(self._contracted([word[place:end]]))
        return ids

    def _extended(self, ids: list[int], starts: list[int], place: int, piece: list[int]) -> bool:
        """Lead ``ids``, the tokens of a word's first bytes, on with those of the piece at ``place``, if they share one.

        A merge across an edge of a token would show in any piece that holds the tokens on both sides.
        So where both have the same token in the same place, the ids up to it and those after it
        are the ids of all these bytes together.
        """
        own = (place + np.cumsum([0, *(self.lengths[i] for i in piece[:-1])])).tolist()
        at = shared = 0
        if place:
            tokens = {token: k for k, token in enumerate(zip(own, piece))}
            first = bisect_left(starts, place)
            at = next((k for k in range(len(ids) - 1, first - 1, -1) if (starts[k], ids[k]) in tokens), None)
            if at is None:
                return False
            shared = tokens[starts[at], ids[at]]
        ids[at:], starts[at:] = piece[shared:], own[shared:]
        return True

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; every different word among them is merged once."""
        split = [self.split(text) for text in texts]
        words = {word: None for found in split for word in found}
        waiting = []
        for word in words:
            raw = word.encode()
            if raw in self.ranks:
                words[word] = [self.ranks[raw]]
            else:
                waiting.append((word, raw))
        words |= zip((word for word, _ in waiting), self._merged([raw for _, raw in waiting]))
        return [words[found[0]] if len(found) == 1 else [i for word in found for i in words[word]] for found in split]

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The bytes of each row of ids."""
        docs = np.repeat(np.arange(len(lengths)), lengths)
        texts: list[list[bytes]] = [[] for _ in lengths]
        for at in range(0, len(ids), MOST_ROWS):
            own = ids[at : at + MOST_ROWS].astype(np.int64)
            found = self._ask("ids", {"doc": docs[at : at + MOST_ROWS], "place": np.arange(len(own)), "token": own}, DECODE_SQL)
            for doc, text in zip(found.column("doc").to_pylist(), found.column("text").to_pylist()):
                texts[doc].append(text.encode("latin-1"))
        return [b"".join(parts) for parts in texts]


def worker_pairs(path: str) -> BytePairs:
    """This Python worker's tables for a rank file."""
    if path not in _WORKER_PAIRS:
        _WORKER_PAIRS[path] = BytePairs(path)
    return _WORKER_PAIRS[path]


def _encoded(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1024):
            rows = batch.slice(at, 1024)
            ids, lengths = worker_pairs(path).pieces.rows(rows.column(1))
            ends = np.cumsum(lengths).tolist()
            ids = ids.astype("<u4")
            cut = [ids[a:b].tobytes() for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column(0), "n_tokens": lengths, "ids": pa.array(cut, pa.binary())})


def _decoded(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            rows = batch.slice(at, 256)
            packed = rows.column("ids").to_pylist()
            ids = np.frombuffer(b"".join(p or b"" for p in packed), dtype="<u4")
            found = worker_pairs(path).decode(ids, np.array([len(p or b"") // 4 for p in packed], dtype=np.int64))
            yield pa.RecordBatch.from_pydict({n: rows.column(n) for n in rows.schema.names} | {"decoded": pa.array(found, pa.binary())})


def encode_documents(docs: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers) of every whole text.

    ``ranks`` is the path of a rank file on every executor. Special tokens inside a text are
    ordinary text. A null text counts as empty and has no ids; repeated rows give
    repeated rows. The time for a very long run of characters without a break grows with its length only.
    """
    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return rows.mapInArrow(lambda batches: _encoded(batches, ranks), "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for; null ids give none."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(lambda batches: _decoded(batches, ranks), f"{schema}, decoded binary")


def document_byte_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents with the ranks for many languages, decode them again, and return checksums of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = decode_documents(encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks), ranks)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
