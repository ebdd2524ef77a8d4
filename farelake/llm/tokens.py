"""Token ids of whole text columns with a public tokenizer file.

Most words of a corpus repeat. Texts are cut where every supported tokenizer starts a
new word anyway, each different piece is encoded once per worker, and a text's ids are
put together from those of its pieces. The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa

from farelake.llm.text import row_starts, segment_hashes, text_bytes

_WORKER_ENCODERS: dict[str, PieceEncoder] = {}
# An encoding takes far more memory than its ids, and a worker tends to keep the most it ever needed.
PIECES_AT_ONCE = 2048

# Byte classes for cutting: white space, ASCII letters, ASCII punctuation but the apostrophe.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[c for c in range(0x21, 0x7F) if not chr(c).isalnum() and chr(c) != "'"]] = True
# Second bytes of the letters U+00C0 to U+00FF; the two others are the signs for times and divided by.
_LATIN = np.zeros(256, dtype=bool)
_LATIN[[c for c in range(0x80, 0xC0) if c not in (0x97, 0xB7)]] = True


def cut_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First bytes of the pieces that can be encoded apart.

    A piece starts at a row's start, at a blank after a visible character, after a
    newline that follows a visible character, and at a punctuation mark after a Latin
    letter. Where the character before can't be told from its last two bytes, the text
    isn't cut. It isn't cut after longer white space either: tokenizers split off the last
    character of white space only when a word follows.
    """
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    last, second = np.zeros_like(data), np.zeros_like(data)
    last[1:] = data[:-1]
    second[2:] = data[:-2]
    latin = (second == 0xC3) & _LATIN[last]
    visible = (last > 0x20) & (last < 0x7F) | latin
    cut = (data == 0x20) & visible
    after_line = (last == 0x0A) & (data < 0x80) & ~_SPACE[data]
    after_line[1:] &= visible[:-1]
    cut |= after_line
    cut |= _MARK[data] & (_LETTER[last] | latin)
    return np.flatnonzero(cut | row_starts(data, bounds))


class PieceEncoder:
    """Encodes text columns; remembers the ids of up to ``most`` different pieces."""

    def __init__(self, encode, most: int = 3_000_000):
        """``encode`` turns a list of texts into a list of id lists."""
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int64)
        self.ids, self.used = np.zeros(1 << 16, dtype=np.uint32), 0

    def learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        found = self.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())])
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        total = int(lengths.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(max(self.used, total) + total, dtype=np.uint32)])
        self.ids[self.used : self.used + total] = np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=total)
        at = self.used + np.cumsum(lengths) - lengths
        self.used += total
        order = np.argsort(hashes)
        place = np.searchsorted(self.known, hashes[order])
        self.known = np.insert(self.known, place, hashes[order])
        self.at = np.insert(self.at, place, at[order])
        self.lengths = np.insert(self.lengths, place, lengths[order])

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash is, or would be, among the known ones; looked up in order, which is faster."""
        order = np.argsort(hashes)
        place = np.empty(len(hashes), dtype=np.int64)
        place[order] = np.searchsorted(self.known, hashes[order])
        return place

    def rows(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column end to end, and the number of ids of each row."""
        data, bounds = text_bytes(column)
        starts = cut_points(data, bounds)
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(bounds) - 1, dtype=np.int64)
        codes, different = pd.factorize(segment_hashes(data, starts))
        place = self.places(different)
        new = np.ones(len(different), dtype=bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != different[inside]
        if new.any():
            if len(self.known) + int(new.sum()) > self.most:
                self.forget()
                new[:] = True
            sample = np.empty(len(different), dtype=np.int64)
            sample[codes[::-1]] = np.arange(len(codes))[::-1]
            sample = sample[new]
            ends = np.append(starts[1:], len(data))
            self.learn(different[new], data, starts[sample], ends[sample])
            place = self.places(different)
        at, lengths = self.at[place][codes], self.lengths[place][codes]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(at - (ends - lengths), lengths) + np.arange(int(ends[-1]))]
        totals = np.append(0, ends)[np.searchsorted(starts, bounds)]
        return ids, np.diff(totals)


def worker_encoder(path: str) -> PieceEncoder:
    """This Python worker's encoder of a ``tokenizers`` file; it lives as long as the worker."""
    if path not in _WORKER_ENCODERS:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        # The strings of special tokens inside a text are ordinary text.
        tokenizer.encode_special_tokens = True

        def encode(texts: list[str]) -> list[list[int]]:
            parts = (texts[at : at + PIECES_AT_ONCE] for at in range(0, len(texts), PIECES_AT_ONCE))
            return [found.ids for part in parts for found in tokenizer.encode_batch_fast(part, add_special_tokens=False)]

        _WORKER_ENCODERS[path] = PieceEncoder(encode)
    return _WORKER_ENCODERS[path]


def forget_pieces() -> None:
    """Drop the ids that this Python worker's encoders remember; the encoders stay."""
    for encoder in _WORKER_ENCODERS.values():
        encoder.forget()


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same rows with ``end_id`` after each."""
    return np.insert(ids, np.cumsum(lengths), np.uint32(end_id)), lengths + 1


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
