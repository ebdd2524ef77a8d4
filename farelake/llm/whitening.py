"""Whiten embedding vectors: turn them onto their principal components, each with variance 1.

Entries are rounded down to whole 64ths, so the sums of all products of two entries, taken
over the whole table in one pass, are exact integers. The components follow from the exact
characteristic polynomial of that matrix; its remainders modulo many primes are worked out
by as many tasks. What reaches the driver depends on the number of dimensions only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.characteristic import coefficient_bound, combine, largest_roots, null_vector, polynomial_modulo, primes

STEPS = 64
_EXACT = 1 << 53


@dataclass
class Whitening:
    """What whitening a table needs: all in whole steps of 1/64.

    ``components`` holds unit vectors as rows, by falling variance; ``variances`` are theirs and
    ``explained`` their shares of the total variance.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def sound(vector: str) -> Column:
    """Whether a vector and all its entries are there and finite."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _steps(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * STEPS))
    return vectors.where(sound(vector_column)).select(F.col(id_column).cast("long").alias("vec_id"), whole.alias("steps"))


def _matrix(lists: pa.ListArray, width: int = 0) -> np.ndarray:
    """The rows of a list column as one matrix, shorter ones ended with zeros."""
    lengths = lists.value_lengths().to_numpy()
    width = max(width, int(lengths.max(initial=0)))
    values = np.zeros((len(lists), width), dtype=np.int64)
    values[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return values


def _products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the rows of a task of all products of two entries, with a 1 before the first entry."""
    total = np.zeros((0, 0), dtype=object)
    for batch in batches:
        rows = _matrix(batch.column("steps"))
        rows = np.column_stack([np.ones(len(rows), dtype=np.int64), rows])
        if rows.shape[1] > len(total):
            narrow, total = total, np.zeros((rows.shape[1], rows.shape[1]), dtype=object)
            total[: len(narrow), : len(narrow)] = narrow
        largest = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))))
        # So many rows have exact sums in floating point.
        size = _EXACT // max(1, largest * largest)
        for at in range(0, len(rows), max(1, size)):
            part = rows[at : at + max(1, size)]
            part = part.astype(float) if size else part.astype(object)
            found = part.T @ part
            total[: len(found), : len(found)] += found.astype(np.int64).astype(object) if size else found
    i, j = np.triu_indices(len(total))
    sums = pa.array([Decimal(int(x)) for x in total[i, j]], pa.decimal128(38, 0))
    yield pa.RecordBatch.from_pydict({"i": i.astype(np.int32), "j": j.astype(np.int32), "total": sums})


def fit_whitening(vectors: DataFrame, most: int = 32, id_column: str = "vec_id", vector_column: str = "embedding") -> Whitening:
    """The ``most`` components with the largest variances, from every sound vector.

    Vectors that are null or hold null or non-finite entries take no part; a shorter vector
    counts as if it ended in zeros. Repeated rows count each time. Components without any
    variance are left out, so an empty table, or one with equal rows only, has none.
    """
    spark = vectors.sparkSession
    steps = _steps(vectors, id_column, vector_column)
    found = steps.mapInArrow(_products, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    size = max((row.j for row in found), default=0)
    sums = np.zeros((size + 1, size + 1), dtype=object)
    for row in found:
        sums[row.i, row.j] = sums[row.j, row.i] = int(row.total)
    n, totals = int(sums[0, 0]), sums[0, 1:]
    # n squared times the covariance, in integers.
    scatter = n * sums[1:, 1:] - np.outer(totals, totals)
    trace = int(np.trace(scatter)) if size else 0
    if not trace:
        return Whitening(n, totals, np.zeros((0, size)), np.zeros(0), np.zeros(0))

    chosen = primes(coefficient_bound(scatter).bit_length() // 30 + 1)
    shared = spark.sparkContext.broadcast(scatter)

    def remainders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("prime").to_pylist()
            yield pa.RecordBatch.from_pydict({"prime": own, "remainders": [polynomial_modulo(shared.value, p).tolist() for p in own]})

    tasks = min(len(chosen), spark.sparkContext.defaultParallelism)
    dealt = spark.createDataFrame([(p,) for p in chosen], "prime long").repartition(tasks)
    polynomial = combine({r.prime: r.remainders for r in dealt.mapInArrow(remainders, "prime long, remainders array<long>").collect()})
    roots, bits = largest_roots(polynomial, most)
    components = np.zeros((0, size))
    for root in roots:
        components = np.vstack([components, null_vector(scatter, root, bits, components)])
    variances = np.array([root / (n * n << bits) for root in roots])
    return Whitening(n, totals, components, variances, np.array([root / (trace << bits) for root in roots]))


def _centred(rows: np.ndarray, fitted: Whitening) -> np.ndarray:
    """n times each row minus the sums of all rows: whole numbers, kept exact."""
    largest = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))))
    bound = fitted.n * largest + max((abs(int(s)) for s in fitted.sums), default=0)
    if bound * bound * max(1, rows.shape[1]) < 1 << 63:
        return fitted.n * rows - fitted.sums.astype(np.int64)
    return fitted.n * rows.astype(object) - fitted.sums


def _whitened(centred: np.ndarray, fitted: Whitening) -> np.ndarray:
    return (centred / fitted.n).astype(float) @ (fitted.components.T / np.sqrt(fitted.variances))


def whiten(vectors: DataFrame, fitted: Whitening, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` of every sound vector that is no longer than those fitted.

    ``whitened`` lists the vector's coordinates on the components, each over its standard
    deviation. ``deviation`` is the sum of the squares of n times the entry minus the sum of
    all entries of its dimension, an exact integer. Other columns are left out.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            centred = _centred(_matrix(batch.column("steps"), len(model.sums)), model)
            found = _whitened(centred, model)
            bounds = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            squares = pa.array([Decimal(int(x)) for x in (centred * centred).sum(axis=1)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "deviation": squares, "whitened": pa.ListArray.from_arrays(bounds, found.ravel())})

    steps = _steps(vectors, id_column, vector_column).where(F.size("steps") <= len(fitted.sums))
    return steps.mapInArrow(rows, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity; 0 without any."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("whitened").flatten().to_numpy().reshape(len(batch), -1)
            values = np.column_stack([np.ones(len(values)), values])
            i, j = np.indices((values.shape[1], values.shape[1]), dtype=np.int32)
            yield pa.RecordBatch.from_pydict({"i": i.ravel(), "j": j.ravel(), "total": (values.T @ values).ravel()})

    found = whitened.select("whitened").mapInArrow(products, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    if found.empty or not found["i"].max():
        return 0.0
    sums = found.pivot(index="i", columns="j", values="total").to_numpy()
    means = sums[0, 1:] / sums[0, 0]
    return float(np.abs(sums[1:, 1:] / sums[0, 0] - np.outer(means, means) - np.eye(len(means))).max())


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten all embeddings onto 32 components; one row per vector and component, with the fit's quality."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    fitted = fit_whitening(vectors)
    found = whiten(vectors, fitted)
    explained = F.lit(fitted.explained.tolist()) if len(fitted.explained) else F.array().cast("array<double>")
    rows = found.select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error(found)).alias("identity_error"),
    )
