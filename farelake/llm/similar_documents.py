"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Two sets that similar share at least ``k`` tokens among the first few of each, in any order
common to all documents; the more tokens a prefix holds, the larger ``k`` may be. Tokens are
ordered from rare to frequent. A document whose prefix holds frequent tokens would meet
many candidates, so its prefix is lengthened and candidates must share more of it.

Only groups matter to the caller, so the join never lists all pairs of a group of near copies:
first each document is compared with a typical one among those that share its prefix; then only
pairs from different groups are candidates. All candidates are compared on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.components import connected_components
from farelake.llm.membership import bitmap, may_hold
from farelake.llm.text import discard, inside_rows, mix, short_lived_shuffles, small_batches, staging_dir, text_bytes, window_hashes, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
FREQUENT_TOKENS = 200_000
MOST_SHARED = 8
COMPARE_COST = 8.0
# What a token outside the table of frequent ones is taken to add to the candidates of its document.
RARE_COUNT = 0.05


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and hash of every distinct shingle, in order of both.

    A text of one to four words is one shingle; one without words has none. A-Z count as a-z.
    """
    data, bounds = text_bytes(column)
    words, _, firsts = word_hashes(data, bounds, lower=True)
    sizes = np.diff(firsts)
    inside = np.flatnonzero(inside_rows(firsts, SHINGLE_WORDS))
    rows, tokens = [np.repeat(np.arange(len(sizes)), sizes)[inside]], [window_hashes(words, SHINGLE_WORDS)[inside]]
    for size in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(sizes == size)
        if len(short):
            rows.append(short)
            tokens.append(mix(window_hashes(words, size)[firsts[short]] + np.uint64(size)))
    row, token = np.concatenate(rows), np.concatenate(tokens)
    order = np.lexsort((token, row))
    row, token = row[order], token[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (token[1:] != token[:-1])
    return row[new], token[new]


def _repeated_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens that occur twice or more within a few hundred documents, and how often.

    A token that is frequent in the corpus is also found in some such part of it.
    """
    for batch in batches:
        for at in range(0, len(batch), 2048):
            parts = [shingles(batch.column(0).slice(at + k, 512))[1] for k in range(0, min(2048, len(batch) - at), 512)]
            found, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_pydict({"token": found[counts > 1].view(np.int64), "n": counts[counts > 1]})


def prefixes(row: np.ndarray, token: np.ndarray, rows: int, frequent: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each row's set size, number of tokens to share, and the rows and tokens of all prefixes.

    ``frequent`` holds the frequent tokens ascending, ``counts`` how often each occurs.
    """
    weight = np.zeros(len(token), dtype=np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, token), len(frequent) - 1)
        hit = frequent[at] == token
        weight[hit] = counts[at[hit]]
    order = np.lexsort((token, weight, row))
    token, weight = token[order], weight[order]
    sizes = np.bincount(row, minlength=rows)
    firsts = np.cumsum(sizes) - sizes
    least = -(-PERCENT * sizes // 100)
    sums = np.append(0, np.cumsum(weight + RARE_COUNT))
    share, cost = np.minimum(1, sizes), np.full(rows, np.inf)
    for k in range(1, MOST_SHARED + 1):
        length = np.minimum(sizes - least + k, sizes)
        # At most this many documents can share k of the prefix's tokens; each extra token costs a row.
        own = COMPARE_COST * (sums[firsts + length] - sums[firsts]) / k + length
        better = (own < cost) & (k <= least)
        share[better], cost[better] = k, own[better]
    length = np.where(sizes > 0, sizes - least + share, 0)
    kept = np.arange(len(token)) - firsts[row] < length[row]
    return sizes, share, row[kept], token[kept]


def set_ids(token: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """An id for each row's set of shingles; it is the same for every text with that set."""
    marks = np.zeros(len(token) + 1, dtype=np.uint64)
    np.cumsum(mix(token + np.uint64(11)), out=marks[1:])
    ends = np.cumsum(sizes)
    return mix(marks[ends] - marks[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _prefix_rows(batches: Iterable[pa.RecordBatch], frequent: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 512):
            part = batch.slice(at, 512)
            row, token = shingles(part.column(1))
            sizes, share, rows, tokens = prefixes(row, token, len(part), frequent, counts)
            bounds = np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32)
            columns = {"doc_id": part.column(0), "set_id": set_ids(token, sizes), "n_shingles": sizes, "share": share.astype(np.int32)}
            yield pa.RecordBatch.from_pydict(columns | {"tokens": pa.ListArray.from_arrays(bounds, pa.array(tokens.view(np.int64)))})


def _shared_tokens(batches: Iterable[pa.RecordBatch], filled: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each set with the prefix tokens that another set may have too, and the share of its shingles that they are."""
    for batch in batches:
        lists = batch.column("tokens")
        tokens = lists.flatten().to_numpy()
        lengths = lists.value_lengths().to_numpy()
        place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        kept = may_hold(filled, tokens)
        bounds = np.append(0, np.cumsum(kept))[np.append(0, np.cumsum(lengths))].astype(np.int32)
        own = pa.StructArray.from_arrays([pa.array(tokens[kept]), pa.array(place[kept].astype(np.int32))], ["token", "place"])
        columns = {n: batch.column(n) for n in ("set_id", "n_shingles")}
        columns |= {"typical": np.diff(bounds) / batch.column("n_shingles").to_numpy(), "tokens": pa.ListArray.from_arrays(bounds, own)}
        found = pa.RecordBatch.from_pydict(columns)
        yield found.filter(pa.array(np.diff(bounds) > 0))


def _wanted_texts(batches: Iterable[pa.RecordBatch], filled: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The texts whose ids may be wanted, under the ids of their sets."""
    for batch in batches:
        ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        wanted = np.flatnonzero(may_hold(filled, mix(ids.view(np.uint64))))
        for at in range(0, len(wanted), 256):
            own = batch.column(1).take(pa.array(wanted[at : at + 256]))
            row, token = shingles(own)
            yield pa.RecordBatch.from_pydict({"set_id": set_ids(token, np.bincount(row, minlength=len(own))), "text": own})


def similar_texts(one: pa.Array, two: pa.Array) -> np.ndarray:
    """For each row, whether the sets of shingles of its two texts are similar enough."""
    (row_a, token_a), (row_b, token_b) = shingles(one), shingles(two)
    row, token = np.concatenate([row_a, row_b]), np.concatenate([token_a, token_b])
    order = np.lexsort((token, row))
    row, token = row[order], token[order]
    both = (row[1:] == row[:-1]) & (token[1:] == token[:-1])
    common = np.bincount(row[1:][both], minlength=len(one))
    return 100 * common >= PERCENT * (np.bincount(row, minlength=len(one)) - common)


def _similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            kept = pa.array(similar_texts(part.column("one"), part.column("two")))
            yield pa.RecordBatch.from_pydict({n: part.column(n).filter(kept) for n in ("a", "b")})


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, name: str) -> DataFrame:
    """The pairs of set ids whose whole sets are similar enough.

    Texts travel, not their shingles: they compress, and a set of hashes is several times larger.
    """
    spark = pairs.sparkSession
    path = staging_dir(spark, name)
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    wanted = wanted.join(sets, "set_id").select(F.col("own_id").alias("key"))
    filled = spark.sparkContext.broadcast(bitmap(wanted.mapInArrow(_mixed, "key long"), "key"))
    # A few texts that nobody asked for come through too, so copies of one set are dropped here.
    whole = texts.mapInArrow(lambda batches: _wanted_texts(batches, filled.value), "set_id long, text string").dropDuplicates(["set_id"])
    joined = pairs.join(whole.select(F.col("set_id").alias("a"), F.col("text").alias("one")), "a")
    joined = joined.join(whole.select(F.col("set_id").alias("b"), F.col("text").alias("two")), "b")
    joined.mapInArrow(_similar, "a long, b long").write.parquet(f"{path}/links")
    discard(spark, f"{path}/pairs")
    return spark.read.parquet(f"{path}/links")


def _mixed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"key": mix(batch.column("key").to_numpy().view(np.uint64)).view(np.int64)})


def _enough_left() -> Column:
    """Whether two sets that share a token still hold, from there on, all that they need in common."""
    needed = PERCENT * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    left = [(100 + PERCENT) * (F.col(f"n_shingles_{k}") - F.col(f"place_{k}")) >= needed for k in "ab"]
    return left[0] & left[1]


def _pairs_that_fit(shared: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of sets from different parts with a common token early enough in both.

    From the first token they share on, each set must still hold all that the two need in
    common. For the smaller set of a pair that leaves about half of its prefix.
    """
    small, large = (shared.select("token", *[F.col(c).alias(f"{c}_{k}") for c in ("set_id", "place", "n_shingles", "part")]) for k in "ab")
    small = small.where((100 + PERCENT) * (F.col("n_shingles_a") - F.col("place_a")) >= 2 * PERCENT * F.col("n_shingles_a"))
    large = large.where(100 * (F.col("n_shingles_b") - F.col("place_b")) >= PERCENT * F.col("n_shingles_b"))
    ordered = F.struct("n_shingles_a", "part_a") < F.struct("n_shingles_b", "part_b")
    found = small.join(large, "token").where(ordered & (F.col("part_a") != F.col("part_b")) & _enough_left())
    return found.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()


def _pairs_that_share(pairs: DataFrame, rows: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose prefixes share as many tokens as both ask for, without missing too many in between."""
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct().join(sets, "set_id")
    lists = rows.withColumnRenamed("doc_id", "own_id").join(wanted, ["set_id", "own_id"])
    for k in "ab":
        pairs = pairs.join(lists.select(F.col("set_id").alias(k), *[F.col(c).alias(f"{c}_{k}") for c in ("n_shingles", "share", "tokens")]), k)
    pairs = pairs.withColumn("common", F.array_intersect("tokens_a", "tokens_b")).withColumn("n", F.size("common"))
    # Up to the last shared token, every token that isn't shared is missing from the other set.
    few = [
        (100 + PERCENT) * (F.col(f"n_shingles_{k}") - F.array_position(f"tokens_{k}", F.try_element_at("common", F.lit(-1))) + F.col("n")) >= PERCENT * (F.col("n_shingles_a") + F.col("n_shingles_b"))
        for k in "ab"
    ]
    return pairs.where((F.col("n") >= F.least("share_a", "share_b")) & few[0] & few[1]).select("a", "b")


def _stored_components(texts: DataFrame) -> str:
    """Store the set size and component of every document; return the folder."""
    spark = texts.sparkSession
    counted = texts.select("text").mapInArrow(_repeated_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # The order of tokens only decides how many candidates there are, so a bounded table of the most frequent will do.
    top = counted.orderBy(F.desc("n"), "token").limit(FREQUENT_TOKENS).toPandas()
    frequent, counts = top["token"].to_numpy(dtype=np.int64).view(np.uint64), top["n"].to_numpy(dtype=np.int64)
    order = np.argsort(frequent)
    table = spark.sparkContext.broadcast((frequent[order], counts[order]))
    path = staging_dir(spark, "similar-documents")
    schema = "doc_id long, set_id long, n_shingles long, share int, tokens array<long>"
    texts.mapInArrow(lambda batches: _prefix_rows(batches, *table.value), schema).write.parquet(f"{path}/prefixes")
    rows = spark.read.schema(schema).parquet(f"{path}/prefixes")
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("own_id"))

    # From here on copies of a set don't count, nor do the prefix tokens, most of them, that belong to one set only.
    # A set's tokens travel as one row wherever sets are joined; they part only to meet those of others.
    single = rows.where("n_shingles > 0").join(sets.select(F.col("own_id").alias("doc_id")), "doc_id", "left_semi").select("set_id", "n_shingles", "tokens")
    single.write.parquet(f"{path}/single")
    single = spark.read.parquet(f"{path}/single")
    tokens = single.select(F.explode("tokens").alias("token")).groupBy("token").count()
    filled = spark.sparkContext.broadcast(bitmap(tokens.where("count > 1").select("token"), "token"))
    schema = "set_id long, n_shingles long, typical double, tokens array<struct<token: long, place: int>>"
    single.mapInArrow(lambda batches: _shared_tokens(batches, filled.value), schema).write.parquet(f"{path}/shared")
    discard(spark, f"{path}/single")
    shared_sets = spark.read.parquet(f"{path}/shared")
    shared = shared_sets.select("set_id", "n_shingles", "typical", F.inline("tokens"))

    # One comparison for each set: with the most typical set among those that share its tokens.
    # Rare tokens come first in a prefix, so the source of many variants shares more of its own than they do.
    own = ("set_id", "n_shingles", "place")
    leaders = shared.groupBy("token").agg(F.max(F.struct("typical", *own)).alias("leader"))
    leaders = leaders.select("token", *[F.col(f"leader.{c}").alias(f"{c}_b") for c in own])
    met = shared.select("token", *[F.col(c).alias(f"{c}_a") for c in own]).join(leaders, "token").where(F.col("set_id_a") != F.col("set_id_b"))
    near = met.where(_enough_left()).groupBy(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).agg(F.count("*").alias("n"))
    near.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b")).write.parquet(f"{path}/nearest")
    nearest = _pairs_that_share(spark.read.parquet(f"{path}/nearest"), rows, sets)
    links = _verified(nearest, sets, texts, "nearest-sets")
    groups = connected_components(links)

    # Every other pair that shares a prefix token, unless the two are in one group already.
    grouped = shared_sets.join(groups, shared_sets["set_id"] == groups["node"], "left")
    grouped = grouped.select("set_id", "n_shingles", F.coalesce("component", "set_id").alias("part"), F.inline("tokens"))
    mixed = grouped.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("token")
    other = _pairs_that_fit(grouped.join(mixed, "token"))
    other.write.parquet(f"{path}/other")
    pairs = _pairs_that_share(spark.read.parquet(f"{path}/other"), rows, sets)
    links = links.unionByName(_verified(pairs, sets, texts, "other-sets"))
    for done in ("shared", "nearest", "other"):
        discard(spark, f"{path}/{done}")

    found = connected_components(links)
    labelled = rows.join(found, rows["set_id"] == found["node"], "left").select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("part"))
    smallest = labelled.where("n_shingles > 0").groupBy("part").agg(F.min("doc_id").alias("smallest"))
    linked = labelled.join(smallest, "part", "left")
    linked = linked.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))
    linked.write.parquet(f"{path}/components")
    discard(spark, f"{path}/prefixes")
    return f"{path}/components"


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when their sets of shingles have a similarity of 0.8 or more;
    ``component_id`` is the smallest id that links lead to. Documents without words have no
    shingles and no links. Ids are integers, unique and not null. An empty table gives no rows. The
    input is read several times, so pass stored rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    with short_lived_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        path = _stored_components(texts)
    return docs.sparkSession.read.parquet(path)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents that are near copies of each other."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
