"""Approximate search for the vectors with the highest inner products, over learned partitions.

A sample of bounded size is linked into a graph of nearest neighbours, which is halved again and
again into equal parts that cut few links. A small classifier then learns from a vector where its
neighbours lie. It places every vector of the table, and sends each query to its most
probable partitions, as many as held-out queries need for the recall asked for. There all
vectors are compared with the query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.text import staging_dir
from farelake.llm.whitening import sound

SAMPLE_ROWS = 8192
HELD_OUT = 512
PARTITIONS = 64
LINKS = 20
RECALL = 0.95
BLOCK_ROWS = 8192
QUERY_ROWS = 1024


@dataclass
class Router:
    """A linear classifier of partitions, and how many of the most probable ones a query visits."""

    weights: np.ndarray
    biases: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """The partitions of each vector, the most probable first."""
        width = len(self.weights)
        vectors = np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))[:, :width]
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.argsort(-(vectors / np.where(lengths > 0, lengths, 1) @ self.weights + self.biases), axis=1, kind="stable")


def neighbours(vectors: np.ndarray, queries: np.ndarray, k: int, own: int | None = None) -> np.ndarray:
    """The rows with the ``k`` highest inner products for each query; query i is not row ``own`` + i."""
    found = np.empty((len(queries), k), dtype=np.int64)
    for at in range(0, len(queries), 1024):
        scores = queries[at : at + 1024] @ vectors.T
        if own is not None:
            scores[np.arange(len(scores)), own + at + np.arange(len(scores))] = -np.inf
        found[at : at + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return found


def halve(one: np.ndarray, two: np.ndarray, size: int) -> np.ndarray:
    """Part a graph's nodes into two halves with few links between them; tells who is in the second.

    ``one`` and ``two`` are the ends of its links, each link in both directions. A random
    signal, averaged over neighbours many times, keeps only the slowest change across the
    graph; its median parts the nodes. Then pairs change sides while that saves links.
    """
    degree = np.maximum(np.bincount(one, minlength=size), 1)
    signal = np.random.default_rng(size).standard_normal(size)
    for _ in range(60):
        signal -= (signal * degree).sum() / degree.sum()
        signal = (signal + np.bincount(one, signal[two], size) / degree) / 2
        signal /= np.linalg.norm(signal) or 1
    second = np.zeros(size, dtype=bool)
    second[np.argsort(signal, kind="stable")[size // 2 :]] = True
    for _ in range(60):
        gain = 2 * np.bincount(one, second[one] != second[two], size) - degree
        left, right = (side[np.argsort(-gain[side], kind="stable")] for side in (np.flatnonzero(~second), np.flatnonzero(second)))
        pairs = min(len(left), len(right))
        better = int((gain[left[:pairs]] + gain[right[:pairs]] > 0).sum())
        if not better:
            break
        # Only the best quarter moves, as neighbours that swap together gain nothing.
        moved = max(1, better // 4)
        second[left[:moved]], second[right[:moved]] = True, False
    return second


def balanced_partitions(links: np.ndarray, parts: int) -> np.ndarray:
    """A partition from 0 for each node of a graph; sizes differ by one at most, if ``parts`` is a power of two."""
    found = np.zeros(len(links), dtype=np.int64)
    width = 1
    while width < parts:
        for part in range(width):
            nodes = np.flatnonzero(found == part)
            place = np.full(len(links), -1)
            place[nodes] = np.arange(len(nodes))
            one, two = np.repeat(np.arange(len(nodes)), links.shape[1]), place[links[nodes]].ravel()
            one, two = one[two >= 0], two[two >= 0]
            second = halve(np.concatenate([one, two]), np.concatenate([two, one]), len(nodes))
            found[nodes[second]] += width
        width *= 2
    return found


def learn_classifier(vectors: np.ndarray, shares: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases of a softmax regression from vectors of length 1 to shares of partitions."""
    rng = np.random.default_rng(len(vectors))
    rows = np.column_stack([vectors, np.ones(len(vectors))])
    weights, speed, spread = (np.zeros((rows.shape[1], shares.shape[1])) for _ in range(3))
    step = 0
    for _ in range(rounds):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), 256):
            own = order[at : at + 256]
            scores = rows[own] @ weights
            guess = np.exp(scores - scores.max(axis=1, keepdims=True))
            slope = rows[own].T @ (guess / guess.sum(axis=1, keepdims=True) - shares[own]) / len(own)
            step += 1
            speed += (slope - speed) / 10
            spread += (slope**2 - spread) / 1000
            weights -= 0.03 * speed / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], weights[-1]


def learn_router(vectors: np.ndarray, k: int, parts: int = PARTITIONS, recall: float = RECALL) -> Router:
    """Partitions and a router for them from a sample in random order."""
    while parts > 1 and len(vectors) < 16 * parts:
        parts //= 2
    held = min(HELD_OUT, len(vectors) // 8)
    known = vectors[held:]
    near = min(LINKS, len(known) - 1)
    if parts == 1 or near < 1:
        return Router(np.zeros((vectors.shape[1], 1)), np.zeros(1), 1)
    links = neighbours(known, known, near, own=0)
    placed = balanced_partitions(links, parts)
    shares = np.zeros((len(known), parts))
    np.add.at(shares, (np.repeat(np.arange(len(known)), near), placed[links].ravel()), 1 / near)
    lengths = np.linalg.norm(known, axis=1, keepdims=True)
    router = Router(*learn_classifier(known / lengths, shares), parts)
    # Which of a held-out query's partitions hold its neighbours, where the router itself places them.
    homes = router.ranked(known)[:, 0][neighbours(known, vectors[:held], min(k, near))]
    order = np.argsort(router.ranked(vectors[:held]), axis=1)
    reached = np.bincount(np.take_along_axis(order, homes, axis=1).ravel(), minlength=parts).cumsum() / homes.size
    router.visits = 1 + int(np.searchsorted(reached, recall))
    return router


def _matrix(column: pa.ListArray, width: int = 0) -> np.ndarray:
    lengths = column.value_lengths().to_numpy()
    width = max(width, int(lengths.max(initial=0)))
    values = np.zeros((len(column), width))
    values[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return values


def _packed(batches: Iterable[pa.RecordBatch], keep: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by partition and block, as one row for each block.

    Of equal vectors only those with the ``keep`` smallest ids can ever be among the nearest, so
    only they are stored.
    """
    waiting: list[pa.RecordBatch] = []

    def packed() -> pa.RecordBatch:
        rows = pa.Table.from_batches(waiting).combine_chunks()
        vectors, ids = _matrix(rows["vector"].combine_chunks()), rows["id"].to_numpy()
        _, same = np.unique(vectors.view(np.dtype((np.void, vectors.shape[1] * 8))).ravel(), return_inverse=True)
        order = np.lexsort((ids, same))
        firsts = np.flatnonzero(np.diff(same[order], prepend=-1))
        place = np.arange(len(order)) - np.repeat(firsts, np.diff(firsts, append=len(order)))
        order = np.sort(order[place < keep])
        columns = {"width": [vectors.shape[1]], "ids": [ids[order].tobytes()], "vectors": [vectors[order].tobytes()]}
        return pa.RecordBatch.from_pydict({c: rows[c][:1].combine_chunks() for c in ("part", "block")} | {"width": pa.array(columns["width"], pa.int32())} | {c: columns[c] for c in ("ids", "vectors")})

    for batch in batches:
        keys = np.column_stack([batch.column("part").to_numpy(), batch.column("block").to_numpy()])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if waiting and a < b and (waiting[-1].column("part")[0], waiting[-1].column("block")[0]) != (batch.column("part")[a], batch.column("block")[a]):
                yield packed()
                waiting.clear()
            if a < b:
                waiting.append(batch.slice(a, b - a))
    if waiting:
        yield packed()


def _search(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, own = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "query_ids"))
            vectors, queries = (np.frombuffer(row[c], dtype=float).reshape(len(i), -1) for c, i in (("vectors", ids), ("query_vectors", own)))
            width = max(vectors.shape[1], queries.shape[1])
            vectors, queries = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) if m.shape[1] < width else m for m in (vectors, queries))
            scores = queries @ vectors.T
            # One more than asked for, as the query's own row may be among them. Sums of a matrix product
            # may differ in their last digits for equal vectors, so scores are summed anew, row by row.
            floor = np.partition(scores, -k - 1, axis=1)[:, -k - 1] if len(ids) > k + 1 else np.full(len(own), -np.inf)
            query, item = np.nonzero(scores >= (floor - 1e-12 * np.abs(floor))[:, None] if len(ids) > k + 1 else np.isfinite(scores))
            other = own[query] != ids[item]
            query, item = query[other], item[other]
            exact = np.concatenate([(queries[query[a : a + 65536]] * vectors[item[a : a + 65536]]).sum(axis=1) for a in range(0, len(query), 65536)] or [np.zeros(0)])
            order = np.lexsort((ids[item], -exact, query))
            firsts = np.searchsorted(query[order], np.arange(len(own)))
            best = order[np.arange(len(order)) - firsts[query[order]] < k]
            yield pa.RecordBatch.from_pydict({"query_id": own[query[best]], "vec_id": ids[item[best]], "score": exact[best]})


def near_products(
    vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding", recall: float = RECALL
) -> DataFrame:
    """For each query nearly all of the ``k`` vectors with the highest inner products, the best first.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact product; ties go to the
    smaller id. A query never finds its own id. Null vectors, zero vectors and those with null or
    non-finite entries take no part; a shorter vector counts as if it ended in zeros. Ids
    must be unique. Where fewer than ``k`` others exist all are found. Other columns are left
    out, and empty tables give no rows. The router learns from ``SAMPLE_ROWS`` vectors; every vector is
    indexed.
    """
    spark = vectors.sparkSession

    def taking_part(rows: DataFrame) -> DataFrame:
        rows = rows.where(sound(vector_column) & F.exists(vector_column, lambda x: x != 0) & F.col(id_column).isNotNull())
        return rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))

    rows = taking_part(vectors)

    def learned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            router = learn_router(_matrix(pa.Table.from_batches(parts)["vector"].combine_chunks()), k, recall=recall)
            yield pa.RecordBatch.from_pydict({"weights": [router.weights.ravel()], "biases": [router.biases], "visits": pa.array([router.visits], pa.int32())})

    # The rows with the smallest hashes; a first cut leaves tasks few rows to sort and send.
    share = min(1.0, 2 * SAMPLE_ROWS / max(1, rows.count()))
    cut = F.lit(min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63)))
    sample = rows.where(F.xxhash64("id") <= cut).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    found = sample.mapInArrow(learned, "weights array<double>, biases array<double>, visits int").collect()
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    biases = np.array(found[0].biases)
    router = spark.sparkContext.broadcast(Router(np.array(found[0].weights).reshape(-1, len(biases)), biases, found[0].visits))

    def homes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                home = router.value.ranked(_matrix(batch.column("vector")))[:, 0].astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home)], names=["id", "vector", "part"])

    path = staging_dir(spark, "learned-index")
    rows.mapInArrow(homes, "id long, vector array<double>, part int").write.parquet(f"{path}/rows")
    placed = spark.read.parquet(f"{path}/rows")
    sizes = np.zeros(len(biases), dtype=np.int64)
    for row in placed.groupBy("part").count().collect():
        sizes[row.part] = row["count"]
    # A partition that holds much of the table is many blocks, dealt by id.
    blocks = np.maximum(1, -(-sizes // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("id"), F.get(F.lit(blocks.tolist()), F.col("part"))).cast("int")
    dealt = placed.withColumn("block", block).repartition("part", "block").sortWithinPartitions("part", "block")
    dealt.mapInArrow(lambda batches: _packed(batches, k + 1), "part int, block int, width int, ids binary, vectors binary").write.parquet(f"{path}/blocks")
    index = spark.read.parquet(f"{path}/blocks").drop("width")

    def routed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries packed by the partitions they visit, once for each block there."""
        for batch in batches:
            for at in range(0, len(batch), QUERY_ROWS):
                own = batch.slice(at, QUERY_ROWS)
                ids, values = own.column("id").to_numpy(), _matrix(own.column("vector"))
                ranked = router.value.ranked(values)
                # Further partitions as long as those before hold too few vectors.
                before = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
                visited = (np.arange(ranked.shape[1]) < router.value.visits) | (before < k + 1)
                for part in np.flatnonzero(sizes):
                    goes = ((ranked == part) & visited).any(axis=1)
                    if goes.any():
                        count = int(blocks[part])
                        yield pa.RecordBatch.from_pydict(
                            {
                                "part": pa.array([part] * count, pa.int32()),
                                "block": pa.array(range(count), pa.int32()),
                                "query_ids": [ids[goes].tobytes()] * count,
                                "query_vectors": [values[goes].tobytes()] * count,
                            }
                        )

    packs = taking_part(queries).mapInArrow(routed, "part int, block int, query_ids binary, query_vectors binary")
    near = packs.join(index, ["part", "block"]).mapInArrow(lambda batches: _search(batches, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str, every: int = 20, k: int = 20) -> DataFrame:
    """The 20 nearest found among all embeddings for each whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return near_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
