"""Exact search for the vectors with the highest inner products.

Vectors are dealt into shards of a fixed size. Each shard holds a ball tree, and a query goes
through it best node first, by the highest inner product that any vector inside the
node's ball can have. A search ends when no node can beat the query's current k-th
score. That score is shared: each query first searches one shard, and enters all the
others with the score it has reached there.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.text import staging_dir

SHARD_ROWS = 16_384
QUERY_ROWS = 1024
LEAF_ROWS = 128
_EXACT = 2.0**53


@dataclass
class BallTree:
    """Rows in leaf order, and for each node its center, radius, range of rows and children."""

    ids: np.ndarray
    rows: np.ndarray
    centers: np.ndarray
    radii: np.ndarray
    spans: np.ndarray
    children: np.ndarray


def build_tree(ids: np.ndarray, rows: np.ndarray) -> BallTree:
    order = np.arange(len(ids))
    centers, radii, spans, children = [], [], [], []
    waiting = [(0, len(ids), -1)]
    while waiting:
        first, last, parent = waiting.pop()
        own = rows[order[first:last]]
        center = own.mean(axis=0)
        away = ((own - center) ** 2).sum(axis=1)
        node = len(centers)
        centers.append(center)
        radii.append(np.sqrt(away.max()))
        spans.append((first, last))
        children.append([-1, -1])
        if parent >= 0:
            children[parent][children[parent][0] >= 0] = node
        if last - first > LEAF_ROWS and away.max() > 0:
            # Split halfway along the line between two far rows.
            one = own[away.argmax()]
            two = own[((own - one) ** 2).sum(axis=1).argmax()]
            middle = (first + last) // 2
            order[first:last] = order[first:last][np.argpartition(own @ (two - one), middle - first)]
            waiting += [(first, middle, node), (middle, last, node)]
    return BallTree(ids[order], rows[order], np.array(centers), np.array(radii), np.array(spans), np.array(children))


def _products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products; exact where they fit 64 bits."""
    if np.abs(rows).max(initial=0) * np.abs(query).max(initial=0) * len(query) < _EXACT:
        return (rows @ query).astype(np.int64)
    return rows.astype(np.int64) @ query.astype(np.int64)


def search_tree(tree: BallTree, own_id: int, query: np.ndarray, k: int, least: int | None) -> list[tuple[int, int]]:
    """The k best (score, id) with a score of ``least`` or more, ties to the smaller id, without ``own_id``."""
    bounds = tree.centers @ query + tree.radii * np.sqrt(query @ query)
    # Rounding must not make a bound too low.
    bounds += 1e-9 * (np.abs(bounds) + 1)
    best: list[tuple[int, int]] = []
    nodes = [(-bounds[0], 0)]
    while nodes:
        bound, node = heapq.heappop(nodes)
        floor = best[0][0] if len(best) == k else least
        if floor is not None and -bound < floor:
            break
        left, right = tree.children[node]
        if left >= 0:
            heapq.heappush(nodes, (-bounds[left], left))
            heapq.heappush(nodes, (-bounds[right], right))
            continue
        first, last = tree.spans[node]
        scores = _products(tree.rows[first:last], query)
        kept = np.flatnonzero(scores >= floor) if floor is not None else np.arange(last - first)
        for score, found in zip(scores[kept].tolist(), tree.ids[first:last][kept].tolist()):
            if found == own_id:
                continue
            if len(best) < k:
                heapq.heappush(best, (score, -found))
            elif (score, -found) > best[0]:
                heapq.heapreplace(best, (score, -found))
    return [(score, -found) for score, found in best]


def _packed(batches: Iterable[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Rows of one shard or block as one row with two byte columns; a partition may hold several."""
    waiting: dict[int, list[pd.DataFrame]] = {}
    for batch in batches:
        for group, rows in batch.groupby("group"):
            waiting.setdefault(group, []).append(rows)
    for group, parts in waiting.items():
        rows = pd.concat(parts)
        width = int(rows["vector"].map(len).max())
        values = np.zeros((len(rows), width))
        for k, vector in enumerate(rows["vector"]):
            values[k, : len(vector)] = vector
        yield pd.DataFrame({"group": [group], "width": [width], "ids": [rows["id"].to_numpy(dtype="<i8").tobytes()], "vectors": [values.astype("<f8").tobytes()]})


def _search(batches: Iterable[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    shard, tree = None, None
    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.group != shard:
                ids = np.frombuffer(row.ids, dtype="<i8")
                shard, tree = row.group, build_tree(ids, np.frombuffer(row.vectors, dtype="<f8").reshape(len(ids), row.width))
            queries = np.frombuffer(row.query_ids, dtype="<i8")
            vectors = np.frombuffer(row.query_vectors, dtype="<f8").reshape(len(queries), row.query_width)
            width = max(row.width, row.query_width)
            if tree.rows.shape[1] < width:
                tree.rows = np.pad(tree.rows, ((0, 0), (0, width - tree.rows.shape[1])))
                tree.centers = np.pad(tree.centers, ((0, 0), (0, width - tree.centers.shape[1])))
            vectors = np.pad(vectors, ((0, 0), (0, tree.rows.shape[1] - vectors.shape[1])))
            least = np.frombuffer(row.least, dtype="<f8") if row.least is not None else np.full(len(queries), np.nan)
            found = [
                (query, item, score)
                for query, vector, floor in zip(queries.tolist(), vectors, least.tolist())
                for score, item in search_tree(tree, query, vector, k, None if np.isnan(floor) else int(floor))
            ]
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")


def top_products(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query the ``k`` vectors with the highest integer inner product, ties to the smaller id.

    Components become floor(256 * x). A query never finds its own id. Null vectors, and those
    with null or non-finite components, take no part; a shorter vector counts as if it
    ended in zeros. Ids must be unique. Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    """
    spark = vectors.sparkSession

    def stored(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        sound = F.col(vector_column).isNotNull() & F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * 256).cast("double"))
        rows = rows.where(sound & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), whole.alias("vector"))
        groups = max(1, -(-rows.count() // size))
        dealt = rows.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).repartition(groups, "group")
        path = staging_dir(spark, name)
        dealt.mapInPandas(lambda batches: _packed(batches, size), "group int, width int, ids binary, vectors binary").write.parquet(path)
        return spark.read.parquet(path), groups

    shards, count = stored(vectors, SHARD_ROWS, "vector-shards")
    blocks, _ = stored(queries, QUERY_ROWS, "query-blocks")
    blocks = blocks.select(F.col("group").alias("block"), F.col("width").alias("query_width"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    schema = "query_id long, vec_id long, score long"
    # Each block of queries searches one shard first, then carries its scores to the others.
    home = F.pmod("block", F.lit(count)).cast("int")
    first = blocks.withColumn("group", home).withColumn("least", F.lit(None).cast("binary")).join(shards, "group").mapInPandas(lambda batches: _search(batches, k), schema)
    path = staging_dir(spark, "first-scores")
    first.write.parquet(path)
    first = spark.read.schema(schema).parquet(path)
    reached = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k).drop("n")
    shared = blocks.mapInPandas(_listed, "block int, place int, query_id long").join(reached, "query_id", "left")
    shared = shared.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "least"))).alias("floors"))
    others = blocks.join(shared, "block").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).where(F.col("group") != home)
    others = others.repartition("group", "block").join(shards, "group")
    rest = others.mapInPandas(lambda batches: _search(_with_floors(batches), k), schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _listed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            ids = np.frombuffer(row.query_ids, dtype="<i8")
            yield pd.DataFrame({"block": row.block, "place": np.arange(len(ids)), "query_id": ids})


def _with_floors(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        floors = [np.array([np.nan if f["least"] is None else f["least"] for f in row], dtype="<f8").tobytes() for row in batch["floors"]]
        yield batch.assign(least=floors)


def nearest_embeddings(spark: SparkSession, sf_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The 5 best matches among all embeddings for each whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
