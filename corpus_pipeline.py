"""Turn raw documents into packed training sequences.

Documents pass the quality rules, get a language, lose their near copies and the passages
they repeat, and are packed. Every stage works on all rows that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.language import UNKNOWN, identify_language, learn_languages
from farelake.llm.packing import pack_documents, piece_digests
from farelake.llm.quality_rules import judge_documents
from farelake.llm.repeated_spans import remove_repeated_spans
from farelake.llm.similar_documents import similar_documents
from farelake.llm.text import put_back, set_aside, staging_dir
from farelake.llm.tokens import tokenizer_file

# With four languages the words of a text without any evidence have a certainty of 0.25.
LEAST_CERTAINTY = 0.4

# Two million ids fill a sixteenth of the 64 bits in each of these rows; the table takes some 20 MB at most.
ROW_BITS = 19

# The columns that stages read or change; others pass through, whatever their names.
USED = ("doc_id", "text", "lang", "n_chars")


def _place(doc_id: Column) -> tuple[Column, Column]:
    """The row of an id in a table of 2^ROW_BITS rows, and its bit among the 64 there."""
    code = F.xxhash64(doc_id.cast("long"))
    return F.shiftrightunsigned(code, 64 - ROW_BITS), F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(63).cast("int"))


def _only(docs: DataFrame, judged: DataFrame, kept: str) -> DataFrame:
    """The documents whose id has a judged row that meets the condition ``kept``; every document has been judged.

    Texts are large, so few should travel. A table of fixed size, broadcast, tells which hashes of
    ids have kept rows and which have dropped ones. It decides about nearly all documents where they
    are; those whose hash has both are joined by id. The fuller the table, the more are joined.
    """
    row, bit = _place(F.col("doc_id"))
    marks = judged.groupBy(row.alias("row")).agg(
        F.bit_or(F.when(F.expr(kept), bit).otherwise(0)).alias("kept"),
        F.bit_or(F.when(F.expr(kept), 0).otherwise(bit)).alias("dropped"),
    )
    marks = F.broadcast(marks)
    row, bit = _place(docs["doc_id"])
    found = (marks["row"] == row) & (marks["kept"].bitwiseAND(bit) != 0)
    alone = marks["dropped"].bitwiseAND(bit) == 0
    ids = judged.where(kept).select(F.col("doc_id").alias("kept_id"))
    unsure = docs.join(marks, found & ~alone, "left_semi").join(ids, docs["doc_id"].eqNullSafe(ids["kept_id"]), "left_semi")
    return docs.join(marks, found & alone, "left_semi").union(unsure)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base limits and the rules learned from the labels."""
    judged = judge_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _only(docs, judged, "kept")


def documents_in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose words clearly belong to languages found in the corpus, be it one or several."""
    rows, names = set_aside(docs, *USED)
    found = identify_language(rows, learn_languages(rows))
    found = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("certainty") >= LEAST_CERTAINTY))
    return put_back(found, docs.columns, names)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and all documents without an id."""
    named = docs.where("doc_id IS NOT NULL")
    return _only(named, similar_documents(named), "doc_id = component_id").unionByName(docs.where("doc_id IS NULL"))


def documents_without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has; their character counts follow the text."""
    rows, names = set_aside(docs, *USED)
    found = remove_repeated_spans(rows)
    found = found.withColumn("n_chars", F.when(F.col("sentences_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
    return put_back(found, docs.columns, names)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 2048 tokens."""
    return piece_digests(pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, remember=False))


STAGES = [
    ("quality rules", good_documents),
    ("language", documents_in_a_language),
    ("near copies", one_of_each_group),
    ("repeated passages", documents_without_repeats),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's rows are written and read again."""
    path = staging_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
