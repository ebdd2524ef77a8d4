"""Token files, packing and byte pairs give the ids that the public libraries give for whole texts."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import byte_pairs, packing, token_store
from farelake.llm.tokens import tokenizer_file, worker_encoder


def library_ids(name: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_as_whole_texts(name):
    rng = random.Random(5)
    letters = [" ", "  ", "\n", "\t", "a", "B", "'s", "'", ".", ",", "é", "́", " ", "　", "日", "Σ", "7", "<|endoftext|>", "×", "\x1c", "🙂"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 30))) for _ in range(400)]
    texts += ["One.\n\nTwo", "One.\nTwo", "é\nTwo", "\n\nTwo", *[f"One.{a}{b}Two" for a in (" ", "\t", "\r", "\u3000", "\n") for b in ("\n", "\n" * 2, "\n" * 3, "\n" * 8)]]
    ids, lengths = worker_encoder(tokenizer_file(name)).rows(pa.array(texts))
    found = np.split(ids, np.cumsum(lengths)[:-1])
    assert [f.tolist() for f in found] == [library_ids(name, t) for t in texts]


def test_segment_round_trip_and_ranges():
    rng = np.random.default_rng(3)
    for size in (0, 1, 33, 70_000, 200_001):
        tokens = (rng.zipf(1.3, size) % 50_000).astype(np.uint32)
        row = token_store.encode_segment(tokens)
        assert (token_store.decode_segment(row) == tokens).all()
        if size > 1000:
            assert (token_store.decode_segment(row, 9_000, 69_000) == tokens[9_000:69_000]).all()
            assert sum(len(b["words"]) for b in row["blocks"]) < tokens.nbytes
    row["blocks"][0]["crc32"] += 1
    with pytest.raises(ValueError, match="checksum"):
        token_store.decode_segment(row)


def test_token_files(spark, scratch, odd_docs, no_docs, odd_texts):
    path = os.path.join(scratch, "token-files")
    token_store.write_tokens(odd_docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    start = 0
    rows = token_store.read_tokens(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(odd_texts)
    for row in rows:
        expected = [*library_ids("byte_bpe_50k.json", odd_texts[row.doc_id]), 2]
        assert (row.start, row.n_tokens) == (start, len(expected))
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == expected
        start += len(expected)
    assert token_store.token_digests(no_docs, tokenizer_file("byte_bpe_50k.json"), 2).count() == 0


def test_best_fit_takes_the_tightest_window():
    windows = packing.OpenWindows(10)
    for room, window in ((7, 1), (3, 2), (5, 3)):
        windows.add(room, window)
    assert windows.take(4) == (5, 3)
    assert windows.take(4) == (7, 1)
    assert windows.take(4) is None
    assert windows.take(3) == (3, 2)
    placed, count = packing.best_fit_decreasing([25, 5, 0, 10, 4, 1], 10)
    assert count == 5 and sum(p[2] for p in placed) == 45


def test_packing_can_free_the_words_it_remembers():
    path = tokenizer_file("word_bpe_49k.json")
    # More different words than are encoded at once.
    texts = [" ".join(f"w{i}x" for i in range(3000)), None, "w1x again"]
    batch = pa.RecordBatch.from_pydict({"part": pa.array([0, 0, 0]), "id": pa.array([1, 2, None]), "text": pa.array(texts, pa.string())})
    found = []
    for remember in (True, False):
        found.append([row for b in packing._pieces([batch], path, 1, 2048, remember) for row in b.to_pylist()])
        assert (len(worker_encoder(path).known) > 0) == remember
    assert found[0] == found[1]
    for doc_id, text in zip((1, 2, None), texts):
        ids = b"".join(row["ids"] for row in found[0] if row["doc_id"] == doc_id)
        assert np.frombuffer(ids, "<u4").tolist() == [*library_ids("word_bpe_49k.json", text), 1]


def test_packed_pieces_hold_every_id_once(odd_docs, no_docs, odd_texts):
    rows = packing.pack_documents(odd_docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=256).collect()
    docs, sequences = {}, {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.start == len(docs.setdefault(row.doc_id, []))
        docs[row.doc_id] += np.frombuffer(row.ids, dtype="<u4").tolist()
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert docs == {i: [*library_ids("word_bpe_49k.json", t), 1] for i, t in odd_texts.items()}
    for pieces in sequences.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 256
    assert packing.pack_documents(no_docs, tokenizer_file("word_bpe_49k.json"), 1).count() == 0


@pytest.fixture(scope="module")
def library():
    """The public library's encoding for the ranks for many languages."""
    import tiktoken

    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_long_words_equal_the_library(library):
    pairs = byte_pairs.worker_pairs(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    # One piece holds several of the longest tokens, as pieces must share one.
    assert max(map(len, pairs.ranks)) < byte_pairs.PIECE_BYTES // 2
    rng = random.Random(8)
    texts = ["=" * 100_000, "-" + "=" * 100_000, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000)), "─" * 9001 + "━" * 333, " " * 5001 + "x"]
    for letters in ("ab", "ACGT", "=-#", "的一是不", "абвг"):
        for size in (40, 64, 65, 127, 128, 129, 191, 192, 193, 700):
            runs = "".join(rng.choice(letters) * rng.choice([1, 1, 2, 150]) for _ in range(size // 20))
            texts += ["".join(rng.choices(letters, k=size)), runs]
    for text, ids in zip(texts, pairs.encode(texts)):
        assert ids == library.encode_ordinary(text), text[:50]


def test_decoding_in_parts(library, monkeypatch):
    pairs = byte_pairs.worker_pairs(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    monkeypatch.setattr(byte_pairs, "MOST_ROWS", 7)
    texts = ["", "A text of more than seven tokens, 日本語 and 🙂 included.", "", "short"]
    found = pairs.encode(texts)
    assert found == [library.encode_ordinary(text) for text in texts]
    ids = np.array([i for own in found for i in own], dtype=np.uint32)
    assert pairs.decode(ids, np.array([len(own) for own in found])) == [text.encode() for text in texts]


def test_byte_pairs_equal_the_library_and_decode(library, odd_docs, odd_texts, no_docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = byte_pairs.decode_documents(byte_pairs.encode_documents(odd_docs, path), path).collect()
    assert len(rows) == len(odd_texts)
    for row in rows:
        text = odd_texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded.decode() == text
    assert byte_pairs.encode_documents(no_docs, path).count() == 0
