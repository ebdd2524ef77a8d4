"""Tell the language of documents, word by word, with a linear-chain conditional random field.

A word's features are its letter n-grams (those at its edges are its affixes) and, for
words of the learned lexicon, the word itself. Learned transitions make neighbours
agree, so the words of a text that switches languages get the language of their passage.
Forward-backward gives each word's probabilities; a document gets the language
with the highest mean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.text import BLANK, LOWER, mix, put_back, segment_sums, set_aside, text_bytes, then_release, word_hashes

TABLE_BITS = 18
CHUNK = 64
PER_LANGUAGE = 80
MOST_BYTES = 20_000
LEXICON_COUNT = 5
UNKNOWN = "und"
_KINDS = np.arange(1, 6, dtype=np.uint64) << np.uint64(56)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray


def _slots(values: np.ndarray, kind: int) -> np.ndarray:
    return (mix(values + _KINDS[kind]) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def word_features(data: np.ndarray, starts: np.ndarray, hashes: np.ndarray, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of the words that begin at ``starts``, end to end, and where each word's begin.

    N-grams of two, three and four bytes include the blank on either side of the word.
    """
    padded = np.append(np.where(BLANK[data], 32, LOWER[data]).astype(np.uint64), np.full(4, 32, dtype=np.uint64))
    blank = np.append(BLANK[data], True)
    stops = np.flatnonzero(blank)
    lengths = stops[np.searchsorted(stops, starts)] - starts
    sizes = lengths + 1
    at = np.repeat(starts - 1 - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
    first = np.where(at < 0, np.uint64(32), padded[at])
    pair = first << np.uint64(8) | padded[at + 1]
    triple = pair << np.uint64(8) | padded[at + 2]
    own = mix(hashes + np.uint64(7))
    known = np.isin(own, lexicon)
    # Each word's n-grams, then its lexicon entry; slot 0 is for words the lexicon lacks.
    slots = np.empty((len(at), 3), dtype=np.int64)
    slots[:, 0], slots[:, 1] = _slots(pair, 0), _slots(triple, 1)
    slots[:, 2] = _slots(triple << np.uint64(8) | padded[at + 3], 2)
    ends = np.cumsum(sizes) * 3
    flat = np.insert(slots.ravel(), ends, np.where(known, _slots(own, 3), 0))
    return flat, ends - sizes * 3 + np.arange(len(starts))


def marginals(emissions: np.ndarray, transitions: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, Callable[[], np.ndarray]]:
    """Each word's label probabilities by forward-backward, and a function that sums those of label pairs.

    ``begins`` marks the first word of each text; texts don't influence each other. All words form
    one chain that is worked off in chunks at once: the product of each chunk's step
    matrices carries the messages from chunk to chunk.
    """
    count, labels = emissions.shape
    chunks = -(-count // CHUNK)
    # Steps first and chunks last: each step is a few small products over all chunks.
    local = np.ones((chunks * CHUNK, labels), dtype=np.float32)
    local[:count] = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    fresh = np.ones(chunks * CHUNK, dtype=bool)
    fresh[:count] = begins
    local = np.ascontiguousarray(local.reshape(chunks, CHUNK, labels).transpose(1, 2, 0))
    fresh = np.ascontiguousarray(fresh.reshape(chunks, CHUNK).T)
    moves = np.exp(transitions).astype(np.float32)
    product = np.repeat(np.eye(labels, dtype=np.float32)[:, :, None], chunks, axis=2)
    for t in range(CHUNK):
        kept = product.sum(axis=1)
        product = moves.T @ product
        own = np.flatnonzero(fresh[t])
        product[:, :, own] = kept[:, None, own]
        product *= local[t]
        product /= product.sum(axis=(0, 1))
    steps = np.ascontiguousarray(product.transpose(2, 0, 1))
    entry, leave = np.empty((chunks, labels), dtype=np.float32), np.empty((chunks, labels), dtype=np.float32)
    message = np.full(labels, 1 / labels, dtype=np.float32)
    for c in range(chunks):
        entry[c] = message
        message = message @ steps[c]
        message /= message.sum()
    message = np.ones(labels, dtype=np.float32)
    for c in range(chunks - 1, -1, -1):
        leave[c] = message
        message = steps[c] @ message
        message /= message.sum()
    before, forward, backward = np.empty_like(local), np.empty_like(local), np.empty_like(local)
    message = entry.T
    for t in range(CHUNK):
        before[t] = message
        message = np.where(fresh[t], np.float32(1), moves.T @ message) * local[t]
        message /= message.sum(axis=0)
        forward[t] = message
    message = leave.T
    for t in range(CHUNK - 1, -1, -1):
        backward[t] = message
        message = local[t] * message
        message = np.where(fresh[t], message.sum(axis=0), moves @ message)
        message /= message.sum(axis=0)
    found = forward * backward
    found /= found.sum(axis=1, keepdims=True)

    def in_order(values: np.ndarray) -> np.ndarray:
        return values.transpose(2, 0, 1).reshape(-1, labels)[:count]

    return in_order(found), lambda: _pairs(in_order(before)[~begins], in_order(local * backward)[~begins], moves)


def _pairs(before: np.ndarray, after: np.ndarray, moves: np.ndarray) -> np.ndarray:
    scale = ((before @ moves) * after).sum(axis=1, keepdims=True)
    return moves * (before.T @ (after / scale))


def fit(texts: list[str], labels: list[str], rounds: int = 12, rate: float = 0.1) -> LanguageModel:
    """Learn a model from texts of one language each.

    The texts are cut into passages that are then mixed, so the model sees languages change.
    Without texts the model knows no language.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, 0), dtype=np.float32), np.zeros((0, 0)), np.zeros(0, dtype=np.uint64))
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    hashes, starts, firsts = word_hashes(data, bounds, lower=True)
    truth = np.repeat([languages.index(x) for x in labels], np.diff(firsts))
    keys, counts = np.unique(mix(hashes + np.uint64(7)), return_counts=True)
    lexicon = keys[counts >= LEXICON_COUNT]
    passages = np.arange(len(hashes)) // 40 + np.repeat(np.arange(len(texts)), np.diff(firsts)) * (len(hashes) + 1)
    order = np.argsort(mix(passages.astype(np.uint64)), kind="stable")
    truth = truth[order]
    _, distinct, codes = np.unique(hashes, return_index=True, return_inverse=True)
    slots, at = word_features(data, starts[distinct], hashes[distinct], lexicon)
    sizes = np.diff(np.append(at, len(slots)))
    codes = codes[order]
    shape = (1 << TABLE_BITS, len(languages))
    weights, seen = np.zeros(shape), np.full(shape, 1e-6)
    transitions, moved = np.zeros((len(languages),) * 2), np.full((len(languages),) * 2, 1e-6)
    begins = np.arange(len(codes)) % 2000 == 0
    wanted = np.eye(len(languages))[truth]
    inner = ~begins[1:]
    pairs = np.zeros_like(transitions)
    np.add.at(pairs, (truth[:-1][inner], truth[1:][inner]), 1)
    for _ in range(rounds if len(codes) else 0):
        emissions = np.add.reduceat(weights[slots], at, axis=0)[codes]
        found, expected = marginals(emissions, transitions, begins)
        missed = [np.bincount(codes, column, len(distinct)) for column in (wanted - found).T]
        slope = np.stack([np.bincount(slots, np.repeat(column, sizes), shape[0]) for column in missed], axis=1) / len(codes) - 1e-6 * weights
        seen += slope**2
        weights += rate * slope / np.sqrt(seen)
        slope = (pairs - expected()) / len(codes) - 1e-6 * transitions
        moved += slope**2
        transitions += rate * slope / np.sqrt(moved)
    weights[0] = 0
    return LanguageModel(languages, weights.astype(np.float32), transitions, lexicon)


def label_rows(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text the number of the likeliest language, its mean probability over the words, and the mean of each word's highest.

    Texts without words get -1 and zeros.
    """
    data, bounds = text_bytes(column)
    hashes, starts, firsts = word_hashes(data, bounds, lower=True)
    best, score, certainty = np.full(len(bounds) - 1, -1), np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
    if not len(hashes):
        return best, score, certainty
    codes, different = pd.factorize(hashes)
    sample = np.empty(len(different), dtype=np.int64)
    sample[codes[::-1]] = np.arange(len(codes))[::-1]
    order = np.argsort(sample)
    slots, at = word_features(data, starts[sample[order]], different[order], model.lexicon)
    emissions = np.empty((len(different), len(model.languages)), dtype=np.float32)
    emissions[order] = np.add.reduceat(model.weights[slots], at, axis=0)
    begins = np.zeros(len(hashes), dtype=bool)
    begins[firsts[:-1][np.diff(firsts) > 0]] = True
    found, _ = marginals(emissions[codes], model.transitions, begins)
    # Sums of whole numbers, so a text's score doesn't depend on its neighbours in the batch.
    sums = np.stack([segment_sums(np.rint(found[:, k] * 1e9).astype(np.int64), firsts) for k in range(found.shape[1])], axis=1)
    filled = np.diff(firsts) > 0
    best[filled] = sums[filled].argmax(axis=1)
    score[filled] = np.minimum(1.0, sums[filled].max(axis=1) / 1e9 / np.diff(firsts)[filled])
    highest = segment_sums(np.rint(found.max(axis=1) * 1e9).astype(np.int64), firsts)
    certainty[filled] = np.minimum(1.0, highest[filled] / 1e9 / np.diff(firsts)[filled])
    return best, score, certainty


def _labelled(batches: Iterable[pa.RecordBatch], text_column: str, model: LanguageModel) -> Iterator[pa.RecordBatch]:
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    for batch in batches:
        for at in range(0, len(batch), 256):
            rows = batch.slice(at, 256)
            best, score, certainty = label_rows(rows.column(text_column), model)
            bare = ~rows.column("_letters").fill_null(False).to_numpy(zero_copy_only=False)
            best[bare], score[bare], certainty[bare] = -1, 0, 0
            columns = {n: rows.column(n) for n in rows.schema.names if n != "_letters"}
            yield pa.RecordBatch.from_pydict(columns | {"lang_pred": pa.array(names[best], pa.string()), "score": score, "certainty": certainty})


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Every row with all its columns, ``lang_pred`` (a learned language), ``score`` and ``certainty`` (0 to 1).

    The score is the share of that language; the certainty tells how clear the words' own
    languages are, so it is also high for a text in several languages. A null text, or one
    without any letter, gets ``und`` and 0. The whole text counts. Input columns with the names of
    results are replaced by them; an empty table stays empty.
    """
    added = ("lang_pred", "score", "certainty")
    rows, names = set_aside(docs, text_column)
    if not model.languages:
        found = rows.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "certainty": F.lit(0.0)})
        return put_back(found, docs.columns, names, *added)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    letters = rows.withColumn("_letters", F.col(text_column).rlike(r"\p{L}"))
    schema = f"{schema}, lang_pred string, score double, certainty double"
    found = letters.mapInArrow(lambda batches: then_release(_labelled(batches, text_column, shared.value)), schema)
    return put_back(found, docs.columns, names, *added)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by a checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def learn_languages(docs: DataFrame, per_language: int = PER_LANGUAGE, most_bytes: int = MOST_BYTES) -> LanguageModel:
    """Fit a model on labelled documents outside the held-out quarter.

    The fit takes at most ``per_language`` documents of each ``lang``, chosen by a hash of their
    id, first from those of at most ``most_bytes`` bytes. Of a longer document it takes a passage from
    the middle that keeps this bound, so a language with only long documents is learned
    too. The bounds keep the fit on one machine.
    """
    fits = F.octet_length("text") <= most_bytes
    # A character has at most four bytes.
    size = most_bytes // 4
    middle = F.substring("text", F.expr(f"int((char_length(text) - {size}) / 2) + 1"), F.lit(size))
    usable = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("_long", F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang", (~fits).alias("_long")).withColumn("_rank", rank).where(F.col("_rank") <= per_language).select("doc_id")
    rows = usable.join(F.broadcast(chosen.distinct()), "doc_id").select("doc_id", F.when(fits, F.col("text")).otherwise(middle).alias("text"), "lang").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_language(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
