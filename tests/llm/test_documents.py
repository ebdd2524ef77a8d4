"""Document jobs against brute-force versions, on made-up texts with odd rows."""

from __future__ import annotations

import glob
import os
import re
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from farelake.llm import language, quality_rules, repeated_spans, shards, similar_documents
from farelake.llm.text import text_bytes
from farelake.session import shared_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_stats_equal_a_plain_count(odd_docs, odd_texts):
    for row in quality_rules.document_stats(odd_docs).collect():
        text = odd_texts[row.doc_id] or ""
        words, seen, repeated, again = WORD.findall(text), set(), defaultdict(list), 0
        for line in text.split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        for i in range(len(words) - 7):
            repeated[tuple(words[i : i + 8])].append(i)
        covered = {j for places in repeated.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected


def test_rules_find_planted_thresholds():
    rng = np.random.default_rng(1)
    values = {"one": rng.random(3000), "two": rng.random(3000)}
    bad = (values["one"] > 0.8) & (values["two"] <= 0.5)
    rules = quality_rules.learn_rules(values, bad)
    rejected = np.zeros(3000, dtype=bool)
    for rule in rules:
        rejected |= np.logical_and.reduce([c.holds(values) for c in rule])
    assert (rejected == bad).mean() > 0.98
    assert quality_rules.learn_rules(values, np.zeros(3000, dtype=bool)) == []


def test_documents_are_judged_without_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge_documents(odd_docs, labels).where("kept").collect()}
    assert 5 in kept and not kept & {0, 1, 2, 3, 10, 11}
    assert quality_rules.judge_documents(no_docs, labels).count() == 0


def test_schedule_gives_the_next_group_to_the_emptiest_shard():
    assert shards.schedule([(1, 5), (2, 4), (3, 3), (4, 3)], 2) == {1: 0, 2: 1, 3: 1, 4: 0}


def test_shards_are_even_and_keep_groups(spark, odd_docs):
    rows = spark.range(4000).selectExpr("id", "IF(id % 3 = 0, 7L, id) AS g", "id % 11 AS bytes", "'own' AS shard_name")
    found = shards.balance_shards(rows, "g", "bytes", "id", 5, bundles=64).collect()
    loads, slots, places = defaultdict(int), defaultdict(list), defaultdict(set)
    for row in found:
        loads[row.shard] += row.bytes
        slots[row.shard].append(row.slot)
        places[row.g].add(row.shard)
    assert len(found) == 4000 and all(len(p) == 1 for p in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    others = [loads[s] for s in loads if s not in places[7]]
    assert max(others) - min(others) < sum(loads.values()) / 32
    assert shards.balance_shards(rows.where("false"), "g", "bytes", "id", 5).count() == 0


def brute_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    smallest = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if smallest[b] < smallest[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    smallest[a], changed = smallest[b], True
    return {i: (len(sets[i]), smallest[i]) for i in texts}


def test_similar_documents_equal_all_comparisons(spark, scratch, odd_docs, odd_texts, no_docs):
    texts = dict(odd_texts)
    base = odd_texts[30].split()
    # A chain of copies: each is close to the next, the ends are not close to each other.
    for k in range(12):
        texts[100 + k] = " ".join(base[2 * k :] + [f"new{j}" for j in range(2 * k)])
    path = f"{scratch}/similar"
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.mode("overwrite").parquet(path)
    found = similar_documents.similar_documents(spark.read.parquet(path)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(texts)
    assert similar_documents.similar_documents(no_docs).count() == 0


def files_left(spark, job):
    """The shuffle files and the names of staged tables that a job leaves on disk, once Spark had time to remove some."""
    folders = list(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    root = shared_root(spark).removeprefix("file:")
    shuffled = lambda: {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}
    staged = lambda: set(glob.glob(f"{root}/farelake/llm/*/*"))
    shuffled_before, staged_before = shuffled(), staged()
    found = job()
    for _ in range(50):
        if shuffled() <= shuffled_before:
            break
        time.sleep(0.2)
    return found, shuffled() - shuffled_before, {os.path.basename(f) for f in staged() - staged_before}


def test_similar_documents_free_their_disk(spark, odd_docs):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    found, shuffled, staged = files_left(spark, lambda: similar_documents.similar_documents(odd_docs))
    assert not shuffled and "components" in staged and not staged & {"prefixes", "single", "shared", "nearest", "other"}
    assert spark.conf.get(name) == before and found.count() == odd_docs.count()


def test_repeated_passages_leave_once(spark, scratch, odd_docs, odd_texts):
    passage = " ".join(f"w{i}" + "." * (i % 11 == 10) for i in range(70))
    rows = [(1, f"{odd_texts[20]} {passage} {odd_texts[21]}", "own"), (2, f"{odd_texts[22]} {passage} {odd_texts[23]}", "own"), (3, None, "own"), (4, "", "own")]
    rows += [(5, odd_texts[24], "own"), (6, odd_texts[24], "own")]
    path = f"{scratch}/passages"
    spark.createDataFrame(rows, "doc_id long, text string, span string").write.mode("overwrite").parquet(path)
    found = {r.doc_id: r for r in repeated_spans.remove_repeated_spans(spark.read.parquet(path)).collect()}
    before = {r[0]: r[1] for r in rows}
    assert all(found[i].text == before[i] for i in (1, 3, 4, 5)) and {r.span for r in found.values()} == {"own"}
    assert found[6].text == ""
    assert "w30" not in found[2].text and odd_texts[22][:200] in found[2].text and odd_texts[23][-200:] in found[2].text


def test_repeated_passages_free_their_disk(spark, odd_docs):
    found, shuffled, staged = files_left(spark, lambda: repeated_spans.remove_repeated_spans(odd_docs))
    assert not shuffled and staged == {"removed"} and found.count() == odd_docs.count()


def test_every_cut_equals_a_plain_search(odd_docs, odd_texts):
    seen, expected = set(), {}
    for doc, text in sorted(odd_texts.items()):
        data, bounds = text_bytes(pa.array([text], pa.string()))
        starts = repeated_spans.sentences(data, bounds)[2].tolist()
        spans, _, firsts, counts = (part.tolist() for part in repeated_spans.span_hashes(data, bounds))
        gone = set()
        for first, span, count in sorted(zip(firsts, spans, counts)):
            if span in seen:
                gone |= set(range(first, first + count))
            seen.add(span)
        raw = (text or "").encode()
        kept = b"".join(raw[a:b] for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(raw)])) if k not in gone)
        expected[doc] = (kept.decode() if gone else text, len(gone))
    found = {r.doc_id: (r.text, r.sentences_removed) for r in repeated_spans.remove_repeated_spans(odd_docs).collect()}
    assert found == expected
    assert sum(count > 0 for _, count in expected.values()) >= 3


def test_short_passages_inside_sentences_leave_once(spark, scratch):
    rng = np.random.default_rng(8)

    def words(count: int) -> str:
        return " ".join(f"w{i}" for i in rng.integers(0, 1 << 40, count))

    passages = [words(51) for _ in range(300)]
    rows = [(2 * i + k, f"{words(20)} {p} {words(20)}") for i, p in enumerate(passages) for k in (0, 1)]
    path = f"{scratch}/short-passages"
    spark.createDataFrame(rows, "doc_id long, text string").write.mode("overwrite").parquet(path)
    found = {r.doc_id: r.text for r in repeated_spans.remove_repeated_spans(spark.read.parquet(path)).collect()}
    for i, passage in enumerate(passages):
        middle = passage.split()[8:33]
        assert found[2 * i] == rows[2 * i][1]
        assert not set(middle) & set(found[2 * i + 1].split())


def test_forward_backward_equals_all_paths():
    rng = np.random.default_rng(2)
    emissions, transitions = rng.normal(size=(200, 3)), rng.normal(size=(3, 3))
    begins = np.isin(np.arange(200), [0, 1, 90])
    found, pairs = language.marginals(emissions, transitions, begins)
    for first, last in ((0, 1), (1, 90), (90, 200)):
        forward, backward = np.exp(emissions[first:last]), np.ones((last - first, 3))
        for t in range(1, last - first):
            forward[t] *= forward[t - 1] @ np.exp(transitions)
            forward[t] /= forward[t].sum()
        for t in range(last - first - 2, -1, -1):
            backward[t] = np.exp(transitions) @ (backward[t + 1] * np.exp(emissions[first + t + 1]))
            backward[t] /= backward[t].sum()
        expected = forward * backward
        assert np.allclose(found[first:last], expected / expected.sum(axis=1, keepdims=True), atol=1e-4)
    assert np.isclose(pairs().sum(), 197, atol=1e-2)


def test_language_of_held_out_documents(spark, sf01, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language.learn_languages(docs)
    found = language.identify_language(docs, model).where(language.held_out() & F.col("lang").isNotNull() & (F.col("lang_pred") != "und"))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97
    odd = {r.doc_id: r for r in language.identify_language(odd_docs, model).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (0, 1, 2)) and odd[9].id == "own"
    assert language.identify_language(no_docs, model).count() == 0
    assert language.identify_language(odd_docs, language.learn_languages(no_docs)).where("lang_pred <> 'und'").count() == 0


def test_documents_in_several_languages_stay(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = docs.where("lang IS NOT NULL AND n_chars > 600").groupBy("lang").agg(F.min_by("text", "doc_id").alias("text")).orderBy("lang").collect()
    mixed = " ".join(r.text[:600] for r in rows)
    more = spark.createDataFrame([(-1, mixed)], "doc_id long, text string")
    found = language.identify_language(more, language.learn_languages(docs)).first()
    assert len(rows) > 2 and found.score < 0.4 < 0.8 < found.certainty
    stored = docs.unionByName(more, allowMissingColumns=True)
    assert corpus_pipeline.documents_in_a_language(spark, stored, sf01).where("doc_id = -1").count() == 1


def test_a_language_with_only_long_documents_is_learned(spark):
    rows = [(i, "short words of one language " * 5, "one") for i in range(8)] + [(i, "ŝajna lingvo ĉiam longa " * 2000, "two") for i in range(8, 16)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["one", "two"]


def test_input_columns_may_have_any_name(spark, odd_docs, odd_texts):
    names = ["score", "lang_pred", "certainty", "_letters", "sentences_removed", "_text", "_removed", "_own_id", "_group", "shard", "slot", "kept_id", "column_0"]
    docs = odd_docs.select("doc_id", "text", "lang", "source", "n_chars", *[F.lit(n).alias(n) for n in names])
    # Stored, as the jobs ask for.
    docs.write.mode("overwrite").saveAsTable("documents_with_any_names")
    docs = spark.table("documents_with_any_names")
    found = language.identify_language(docs, language.learn_languages(docs)).collect()
    assert {r.lang_pred for r in found} <= {"a", "b", "und"} and {r._letters for r in found} == {"_letters"}
    cut = repeated_spans.remove_repeated_spans(docs).collect()
    assert len(cut) == len(odd_texts) and {r.score for r in cut} == {"score"} and sum(r.sentences_removed for r in cut) > 0
    dealt = shards.balance_shards(docs, "doc_id", "n_chars", "doc_id", 3).collect()
    assert len(dealt) == len(odd_texts) and {r.shard for r in dealt} <= {0, 1, 2} and {r._group for r in dealt} == {"_group"}
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        assert {tuple(r)[5:] for r in kept.collect()} == {tuple(names)}, name
