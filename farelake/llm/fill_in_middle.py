"""Reorder documents so that a model learns to fill in a missing middle.

A text is cut into units: runs of letters A-Z, and every other character on its own. Two
places chosen by a hash of the document's id part it into prefix, middle and suffix, and
markers tell which is which. Every step works on whole Arrow columns: all units of a batch lie
in one list array, and a piece is what is left of it after a filter by the units' places.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARKERS = ("<P>", "<S>", "<M>")
SLICE_BYTES = 1 << 20
# One unit in UTF-8: letters A-Z, another ASCII character, or a longer character with all its bytes.
_UNIT = rb"[A-Za-z]+|[\x00-\x7f]|[\xc0-\xff][\x80-\xbf]*"
# A byte that UTF-8 never uses.
_END = b"\xff"
_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def split_units(texts: pa.Array) -> pa.ListArray:
    """The units of each text, and an empty one behind the last."""
    marked = pc.replace_substring_regex(texts.cast(pa.large_binary()), pattern=_UNIT, replacement=rb"\0" + _END)
    return pc.split_pattern(marked, pattern=_END)


def _remainder(values: pa.Array, by: pa.Array | int) -> pa.Array:
    return pc.subtract(values, pc.multiply(pc.divide(values, by), by))


def _piece(units: pa.Array, owners: pa.Array, places: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
    """The units from place ``low`` up to ``high`` of each row, joined into one text."""
    inside = pc.and_(pc.greater_equal(places, pc.take(low, owners)), pc.less(places, pc.take(high, owners)))
    starts = pa.concat_arrays([pa.array([0], pa.int64()), pc.cumulative_sum(pc.subtract(high, low))])
    lists = pa.ListArray.from_arrays(starts.cast(pa.int32()), pc.filter(units, inside))
    return pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).cast(pa.large_string())


def reorder(texts: pa.Array, hashes: list[pa.Array], markers: tuple[str, str, str], percent: int, suffix_first_percent: int) -> dict[str, pa.Array]:
    """Units, form, lengths and output of each text, given four hashes for each."""
    texts = texts.fill_null("").cast(pa.large_string())
    lists = split_units(texts)
    units, owners = pc.list_flatten(lists), pc.list_parent_indices(lists)
    lengths = pc.list_value_length(lists).cast(pa.int64())
    starts = pc.subtract(pc.cumulative_sum(lengths), lengths)
    running = pc.subtract(pc.cumulative_sum(pa.repeat(1, len(units))), 1)
    places = pc.subtract(running, pc.take(starts, owners))
    # The empty unit behind the last one has place n and so is in no piece.
    n = pc.subtract(lengths, 1)
    cuts = [_remainder(h, lengths) for h in hashes[:2]]
    first, second = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
    none = pc.multiply(n, 0)
    prefix, middle, suffix = (_piece(units, owners, places, low, high) for low, high in ((none, first), (first, second), (second, n)))

    plain = pc.or_(pc.equal(n, 0), pc.greater_equal(_remainder(hashes[2], 100), percent))
    for marker in markers:
        plain = pc.or_(plain, pc.match_substring(texts, marker))
    suffix_first = pc.less(_remainder(hashes[3], 100), suffix_first_percent)
    p, s, m = (pa.scalar(x, pa.large_string()) for x in markers)
    nothing = pa.scalar("", pa.large_string())
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, nothing)
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, nothing)
    absent = pa.scalar(None, pa.int64())
    return {
        "n": n,
        "form": pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
        "prefix_chars": pc.if_else(plain, absent, pc.utf8_length(prefix)),
        "middle_chars": pc.if_else(plain, absent, pc.utf8_length(middle)),
        "output": pc.if_else(plain, texts, pc.if_else(suffix_first, spm, psm)).cast(pa.string()),
    }


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about a megabyte of text; a longer text is a part of its own."""
    start, held = 0, 0
    for row, size in enumerate(pc.binary_length(batch.column("text")).fill_null(0).to_pylist()):
        if held and held + size > SLICE_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < len(batch):
        yield batch.slice(start)


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    markers: tuple[str, str, str] = MARKERS,
    percent: int = 90,
    suffix_first_percent: int = 20,
    seed: int = 1,
) -> DataFrame:
    """``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` of every document.

    ``percent`` of the documents are reordered: most into prefix, suffix, middle (form ``psm``),
    ``suffix_first_percent`` of them into suffix, prefix, middle (``spm``). The others are ``plain``
    and keep their text, as do empty texts and those that hold a marker; their character counts
    are null. A null text counts as empty. Rows that repeat an id are cut by the same hashes, and
    rows without an id share theirs. Other columns of the input are left out; an empty table gives
    no rows. Markers must begin with a character that they hold nowhere else.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    hashes = [F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k}") for k in range(4)]
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), digest.alias("digest")).select("doc_id", "text", *hashes)

    def reordered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                found = reorder(part.column("text"), [part.column(f"h{k}") for k in range(4)], markers, percent, suffix_first_percent)
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | found)

    return rows.mapInArrow(reordered, _SCHEMA)


def original_text(output: str = "output", form: str = "form", markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text before it was reordered, from the output and its form alone."""
    pieces = F.split(output, "|".join(f"\\Q{m}\\E" if re.search(r"\W", m) else m for m in markers))
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    text = F.when(F.col(form) == "plain", F.col(output))
    for name, places in in_order.items():
        text = text.when(F.col(form) == name, F.concat(*[F.get(pieces, F.lit(k)) for k in places]))
    return text


def reordered_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reorder all documents for filling in the middle; digests of each output and of the text rebuilt from it."""
    found = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    digests = [F.sha2("output", 256).alias("output_sha256"), F.sha2(original_text(), 256).alias("restored_sha256")]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
