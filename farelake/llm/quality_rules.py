"""Quality rules for documents: counts over whole texts, and a decision list learned from labels.

The list is learned by sequential covering. A rule for bad documents grows one threshold
condition at a time on two thirds of the labelled rows, loses the conditions that don't
help on the last third, and is kept if it is nearly always right there; the rows it
covers are then set aside and the next rule grows. The result reads as text and runs as
one ordered Spark conditional expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.text import BLANK, inside_rows, line_hashes, mix, segment_sums, small_batches, staging_dir, text_bytes, window_hashes, word_hashes

REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEAT_PERCENT = 30
LABELLED_ROWS = 20_000
STATS_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long, n_exclamations long, n_pipes long"
)
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
# Shares that don't depend on a document's length.
FEATURES = {
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "pipes_per_word": "n_pipes / n_words",
    "exclamations_per_word": "n_exclamations / n_words",
    "capitals_per_char": "n_capitals / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}


def _row_stats(column: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = text_bytes(column)
    rows = len(bounds) - 1
    words, _, firsts = word_hashes(data, bounds)
    lines, line_starts = line_hashes(data, bounds)
    visible = ~BLANK[data]
    own = np.searchsorted(bounds, line_starts, side="right") - 1
    told = np.append(0, np.cumsum(visible))
    filled = told[np.append(line_starts[1:], len(data))] > told[line_starts] if len(lines) else np.zeros(0, dtype=bool)
    lines, own = lines[filled], own[filled]
    again = pd.Series(mix(lines + mix(own.astype(np.uint64) + np.uint64(1)))).duplicated().to_numpy()
    inside = inside_rows(firsts, REPEAT_WINDOW)
    row = np.repeat(np.arange(rows), np.diff(firsts))[: len(inside)]
    keys = mix(window_hashes(words, REPEAT_WINDOW) + mix(row.astype(np.uint64) + np.uint64(1)))
    at = np.flatnonzero(inside)
    at = at[pd.Series(keys[at]).duplicated(keep=False).to_numpy()]
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + REPEAT_WINDOW, -1)
    repeated = np.cumsum(edges)[:-1] > 0
    return {
        "n_words": np.diff(firsts),
        "word_chars": segment_sums(visible & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": segment_sums(_SYMBOLS[data], bounds),
        "n_dup_lines": np.bincount(own[again], minlength=rows),
        "n_repeat_words": segment_sums(repeated, firsts),
        "n_lines": np.bincount(own, minlength=rows),
        "n_capitals": segment_sums((data >= 65) & (data <= 90), bounds),
        "n_exclamations": segment_sums(data == ord("!"), bounds),
        "n_pipes": segment_sums(data == ord("|"), bounds),
    }


def _stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            rows = batch.slice(at, 256)
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column(0), **{k: v.astype(np.int64) for k, v in _row_stats(rows.column(1)).items()}})


def document_stats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts over each whole text.

    Words are runs without ASCII white space; ``word_chars`` counts their code points,
    ``n_symbols`` the characters of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that
    equal an earlier line, and ``n_repeat_words`` the words in runs of eight that occur twice
    or more in the text. A null or empty text has 0 everywhere. One row per input row;
    other columns are ignored.
    """
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(_stats, STATS_SCHEMA)


def base_failed() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        found = values[self.feature] > self.threshold
        return found if self.above else ~found


def _covered(rule: list[Condition], values: dict[str, np.ndarray], size: int) -> np.ndarray:
    found = np.ones(size, dtype=bool)
    for condition in rule:
        found &= condition.holds(values)
    return found


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the highest information gain for bad rows among those given."""
    best, chosen = 0.0, None
    before = np.log2(bad.mean())
    for name, column in values.items():
        cuts = np.unique(np.quantile(column, np.linspace(0, 1, 65), method="lower"))[:-1]
        order = np.argsort(column, kind="stable")
        below = np.searchsorted(column[order], cuts, side="right")
        bads = np.append(0, np.cumsum(bad[order]))
        for above in (True, False):
            hits = bads[-1] - bads[below] if above else bads[below]
            rows = len(bad) - below if above else below
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(hits > 0, hits * (np.log2(hits / rows) - before), 0)
            if len(gain) and gain.max() > best + 1e-9:
                best, chosen = float(gain.max()), Condition(name, above, float(cuts[gain.argmax()]))
    return best, chosen


def learn_rules(
    values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, most_rules: int = 16, most_conditions: int = 4, least_rows: int = 5
) -> list[list[Condition]]:
    """Ordered rules for bad rows; each is a conjunction of thresholds.

    A rule must cover ``least_rows`` rows and be right for ``precision`` of those it covers,
    both where it grew and on the rows held back for pruning. Rows of one kind only, or
    none, give no rules.
    """
    rules: list[list[Condition]] = []
    held = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), dtype=bool)
    while len(rules) < most_rules:
        grow, prune = left & ~held, left & held
        own, kind = {k: v[grow] for k, v in values.items()}, bad[grow]
        rule: list[Condition] = []
        while len(rule) < most_conditions and len(kind) and 0 < kind.sum() < len(kind):
            gain, condition = _best_condition(own, kind)
            if condition is None:
                break
            rule.append(condition)
            inside = condition.holds(own)
            own, kind = {k: v[inside] for k, v in own.items()}, kind[inside]
        check = {k: v[prune] for k, v in values.items()}

        def worth(candidate: list[Condition]) -> float:
            found = _covered(candidate, check, int(prune.sum()))
            right = int(bad[prune][found].sum())
            return (2 * right - int(found.sum())) / max(1, int(found.sum()))

        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=[])
        covered = _covered(rule, values, len(bad)) & left
        parts = [covered & grow, covered & prune]
        if not rule or covered.sum() < least_rows or any(p.any() and bad[p].mean() < precision for p in parts):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """True for documents that no rule rejects; the first rule that holds decides."""
    branches = "".join(f" WHEN {' AND '.join(map(str, rule))} THEN false" for rule in rules)
    return F.expr(f"CASE{branches} ELSE true END") if rules else F.lit(True)


def _with_features(stats: DataFrame) -> DataFrame:
    return stats.withColumns({name: F.expr(f"coalesce(double(try_divide({of.replace(' / ', ', ')})), 0D)") for name, of in FEATURES.items()})


def judge_documents(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """The counts of every document, whether the base limits reject it, and whether it is kept.

    ``labels`` has ``doc_id`` and ``quality`` (0: bad). Rules are learned from at most
    ``labelled_rows`` labelled documents, chosen by a hash of their id; rows without an id or
    label take no part. Without labels only the base limits decide.
    """
    path = staging_dir(docs.sparkSession, "document-stats")
    with small_batches(docs.sparkSession):
        document_stats(docs).write.parquet(path)
    stats = _with_features(docs.sparkSession.read.schema(STATS_SCHEMA).parquet(path))
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(labelled_rows)
    known = stats.where(~base_failed()).join(chosen, "doc_id").select("doc_id", "quality", *FEATURES)
    # The join adds no rows unless ids repeat; the limit keeps the bound in that case too.
    table = known.orderBy(F.xxhash64("doc_id"), *known.columns).limit(labelled_rows).toPandas()
    rules = learn_rules({name: table[name].to_numpy(dtype=float) for name in FEATURES}, table["quality"].to_numpy() == 0)
    return stats.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by the base limits and the rules learned from the labels table."""
    judged = judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
