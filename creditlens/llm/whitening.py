"""Whitened embeddings: uncorrelated components of equal variance, from a pivoted Cholesky factor of the scatter."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Components in the whitened table.
COMPONENTS = 32
#: Steps of one unit of an embedding entry, and the offset, in the whole numbers that are whitened.
STEPS, OFFSET = 64, 1_000_000
PRECISION = float(np.finfo(float).eps)


@dataclass(frozen=True)
class Whitening:
    """Size and mean of the fitted vectors, unit components (columns) with falling variances, and the total variance."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is complete: not null, only finite entries, and as long as most vectors are."""
    whole = vectors.where(F.col(column).isNotNull() & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usual = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(column) == (usual["size"] if usual else 0))


def covariance(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, mean and covariance (divisor: the number) of equally long vectors, centred before multiplying.

    Every task sums the products of its own rows, so what is shuffled is one matrix a task and what
    comes back is one matrix.  No vectors give 0 and empty arrays.
    """
    first = vectors.select(F.size(column)).first()
    if not first:
        return 0, np.zeros(0), np.zeros((0, 0))
    counted = _summed(vectors, column, lambda x: np.append(x.sum(0), len(x))[None, :], (1, first[0] + 1))[0]
    n, mean = int(counted[-1]), counted[:-1] / counted[-1]

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return np.vstack([centred.T @ centred, centred.sum(0)])

    scatter = _summed(vectors, column, products, (first[0] + 1, first[0]))
    # the last line is zero but for the rounding of the mean, which this takes out again
    return n, mean, (scatter[:-1] - np.outer(scatter[-1], scatter[-1]) / n) / n


def _summed(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Sum of ``part`` over blocks of all vectors: within each task, then line by line across tasks."""

    def table(sums: dict[int, np.ndarray]) -> pd.DataFrame:
        return pd.DataFrame({"line": pd.Series(list(sums), dtype="int32"), "total": [total.tobytes() for total in sums.values()]})

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            if len(batch):
                total += part(np.stack(batch[column].to_list()).astype(float))
        yield table(dict(enumerate(total)))

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, total in zip(batch["line"], batch["total"], strict=True):
                sums[line] = sums.get(line, 0) + np.frombuffer(total)
        yield table(sums)

    lines = vectors.select(column).mapInPandas(own, "line int, total binary").repartition("line").mapInPandas(across, "line int, total binary")
    return np.array([np.frombuffer(row["total"]) for row in sorted(lines.collect())])


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-trapezoidal factor and row order of a positive semidefinite matrix, as many columns as its rank.

    ``matrix[order][:, order]`` equals ``factor @ factor.T``.  The largest remaining diagonal entry comes first.
    """
    rest, order = matrix.copy(), np.arange(len(matrix))
    factor = np.zeros_like(rest)
    for k in range(len(rest)):
        pivot = k + int(np.argmax(np.diag(rest)[k:]))
        if rest[pivot, pivot] <= len(rest) * PRECISION * max(factor[0, 0] ** 2, np.finfo(float).tiny):
            return factor[:, :k], order
        swap = [k, pivot], [pivot, k]
        rest[swap[0]], order[swap[0]], factor[swap[0]] = rest[swap[1]], order[swap[1]], factor[swap[1]]
        rest[:, swap[0]] = rest[:, swap[1]]
        factor[k:, k] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k:, k:] -= np.outer(factor[k:, k], factor[k:, k])
    return factor, order


def jacobi(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated against each other until all are orthogonal.

    A sweep meets every pair of columns once, in rounds of disjoint pairs that turn together.
    """
    turned = factor.copy()
    size = turned.shape[1] + turned.shape[1] % 2
    seats = np.arange(size)
    for _ in range(60):
        largest = 0.0
        for _ in range(size - 1):
            one, two = seats[: size // 2], seats[: size // 2 - 1 : -1]
            met = (one < turned.shape[1]) & (two < turned.shape[1])
            one, two = one[met], two[met]
            p, q = turned[:, one], turned[:, two]
            a, b, c = (p * p).sum(0), (q * q).sum(0), (p * q).sum(0)
            angle = np.abs(c) / np.maximum(np.sqrt(a * b), np.finfo(float).tiny)
            largest = max(largest, angle.max(initial=0.0))
            turn = angle > PRECISION
            zeta = np.where(turn, (b - a) / np.where(turn, 2 * c, 1), 0)
            tangent = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            cosine = 1 / np.hypot(1, tangent)
            turned[:, one], turned[:, two] = cosine * (p - tangent * q), cosine * (q + tangent * p)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if largest <= len(factor) * PRECISION:
            break
    return turned


def fit(vectors: DataFrame, column: str) -> Whitening:
    """Whitening of all ``usable`` vectors.  Directions without variance have no component; no vectors, none at all."""
    n, mean, spread = covariance(vectors, column)
    factor, order = pivoted_cholesky(spread)
    turned = np.empty_like(factor)
    turned[order] = jacobi(factor)
    norms = np.linalg.norm(turned, axis=0)
    falling = np.argsort(-norms, kind="stable")
    return Whitening(n, mean, (turned / norms)[:, falling], norms[falling] ** 2, float(np.trace(spread)))


def whitened(vector: Column, fitted: Whitening, components: int = COMPONENTS) -> Column:
    """The leading whitened components of a vector column, as an array of doubles."""
    axes = fitted.components[:, :components] / np.sqrt(fitted.variances[:components])

    @F.pandas_udf("array<double>")
    def project(rows: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(rows.to_list()) - fitted.mean) @ axes) if len(rows) else [], dtype=object)

    return project(vector)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitening job: a row for each component of every embedding, with what an auditor needs to check it.

    Entries are whitened as whole numbers (``STEPS`` a unit, plus ``OFFSET``), so sums over them are exact.
    ``deviation`` is a vector's squared distance from the mean times the squared number of vectors; it fails
    rather than overflow.  ``identity_error`` says how far the result's covariance is from the identity.
    Null vectors and such with null, NaN or infinite entries are left out; null ids and repeated rows stay.
    """
    table = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + OFFSET)
    vectors = usable(table, "embedding").select("vec_id", whole.alias("x"))
    fitted = fit(vectors, "x")
    sums = F.array(*(F.lit(round(m * fitted.n)).cast("long") for m in fitted.mean)).cast("array<bigint>")
    squares = F.zip_with("x", sums, lambda x, s: (x * fitted.n - s) * (x * fitted.n - s))
    rows = vectors.select("vec_id", whitened(F.col("x"), fitted).alias("values"),
                          F.aggregate(squares, F.lit(0).cast("long"), lambda total, s: total + s).alias("deviation"))
    _, _, spread = covariance(rows.select("values"), "values")
    error = float(np.abs(spread - np.eye(len(spread))).max(initial=0.0))
    explained = F.array(*(F.lit(float(v / fitted.total)) for v in fitted.variances[:COMPONENTS])).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
