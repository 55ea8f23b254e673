"""Whiten embedding vectors: uncorrelated components of variance one, the widest direction first.

Entries are first rounded down to whole steps of 1/64, so that counts and sums
are exact and don't depend on the order of rows. The leading eigenvectors of the
vectors' covariance are then found without ever holding it: Spark multiplies it
with a thin block of directions in one pass over the rows. A Chebyshev
polynomial of such products damps the directions that are not wanted, the block
is made orthonormal, and Rayleigh-Ritz reads eigenvalues and eigenvectors off
it. This repeats until the residuals certify every component; a block that
gains too little is widened, at last to the whole space.

Vectors take no part if they are null or empty, hold a null or non-finite entry
or one beyond ``MOST`` in size, or differ in length from most of the others.
Directions in which the vectors don't vary are no components, so equal vectors,
a single one or an empty table give none. Repeated rows count repeatedly.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcensus.sources.tables import read_table

COMPONENTS = 32
#: Steps per unit, and the number that zero becomes.
STEPS, ZERO = 64, 1_000_000
#: Largest entry; sums of a batch then fit 64 bits.
MOST = 2.0**33
#: Directions that are carried beside the wanted ones, and products in one polynomial.
GUARD, DEGREE = 16, 8
#: Largest residual of a certified component, as a share of the largest eigenvalue.
RESIDUAL = 1e-13
#: Eigenvalues below this share of the largest one are rounding errors.
FLAT = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Exact sums of the vectors, and the directions that whiten them (one column per component)."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows of ``table`` whose vector can be whitened."""
    entries = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= MOST))
    found = table.where(F.coalesce(entries & (F.size(vector) > 0), F.lit(False)))
    lengths = found.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head(1)
    return found.where(F.size(vector) == (lengths[0]["length"] if lengths else 0))


def _steps(column: pa.ListArray) -> np.ndarray:
    """The vectors of a batch in whole steps, one row each."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(STEPS * entries).astype(np.int64) + ZERO).reshape(len(column), -1)


def _total(vectors: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of_batch`` over all rows of ``vectors``; only sums of partitions leave their task."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of_batch(_steps(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": pa.array([pickle.dumps(total)], pa.binary())})

    sums = vectors.mapInArrow(partial, "total binary").rdd.map(lambda row: pickle.loads(row.total))
    return sums.treeReduce(np.add)


def centred(steps: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``steps`` less the mean; whole steps are taken off first, so that nothing but the last digit is rounded."""
    whole = sums // n
    return (steps - whole.astype(np.int64)) - ((sums - whole * n) / n).astype(np.float64)


def deviations(steps: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """For each row the exact sum of ``(n * x - sum)`` squared; None where it does not fit 64 bits."""
    whole = sums // n
    near = steps - whole.astype(np.int64)
    size = ((near.astype(float) - ((sums - whole * n) / n).astype(float)) ** 2).sum(1) * float(n) ** 2
    rest = sums - whole * n
    out: list[int | None] = []
    safe = size < 2.0**62
    with np.errstate(over="ignore"):
        exact = ((near * np.int64(n) - rest.astype(np.int64)) ** 2).sum(1)
    for i, fits in enumerate(safe):
        value = int(exact[i]) if fits else sum((n * int(x) - int(r)) ** 2 for x, r in zip(near[i], rest))
        out.append(value if value < 2**63 else None)
    return out


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance and their unit eigenvectors, by falling eigenvalue.

    ``multiply`` gives the covariance times a block of columns. At most ``count`` are returned.
    """
    random = np.random.default_rng(64)
    count = min(count, size)
    block = np.linalg.qr(random.standard_normal((size, min(size, count + GUARD))))[0]
    before = np.inf
    while True:
        product = multiply(block)
        projected = block.T @ product
        values, turn = np.linalg.eigh((projected + projected.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        top = values[0]
        if top <= 0:
            return np.empty(0), np.empty((size, 0))
        residual = np.linalg.norm(product - block * values, axis=0)[:count].max() / top
        if residual <= RESIDUAL or block.shape[1] == size:
            wanted = (np.arange(len(values)) < count) & (values > FLAT * top)
            return values[wanted], block[:, wanted]
        width = block.shape[1]
        block = _damped(multiply, block, product, top, max(values[-1], FLAT * top))
        if residual > before / 10:
            width = min(size, 2 * width)
            block = np.hstack([block / np.linalg.norm(block, axis=0), random.standard_normal((size, width - block.shape[1]))])
        before = residual
        block = np.linalg.qr(block)[0]


def _damped(multiply, block: np.ndarray, product: np.ndarray, top: float, edge: float) -> np.ndarray:
    """``block`` under a Chebyshev polynomial that is small from 0 to ``edge`` and one at ``top``."""
    half = edge / 2
    first = scale = half / max(top - half, half)
    last, now = block, (product - half * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        last, now = now, 2 * (multiply(now) - half * now) * (following / half) - scale * following * last
        scale = following
    return now


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, vector: str = "embedding") -> Whitening | None:
    """Learn to whiten from all rows of ``vectors``, which ``usable_vectors`` gave; None if there are none."""
    column = vectors.select(vector).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if column.isEmpty():
            return None
        counted = _total(column, lambda steps: np.array([len(steps), *steps.sum(0).tolist()], dtype=object))
        n, sums = int(counted[0]), counted[1:]
        spread = float(_total(column, lambda steps: np.array((centred(steps, n, sums) ** 2).sum()))) / n

        def multiply(block: np.ndarray) -> np.ndarray:
            def product(steps: np.ndarray) -> np.ndarray:
                rows = centred(steps, n, sums)
                return rows.T @ (rows @ block)

            return _total(column, product) / n

        values, found = leading_components(multiply, len(sums), components)
        if not len(values):
            return Whitening(n, sums, found, values, 0.0)
        directions = found / np.sqrt(values)
        error = np.abs(directions.T @ multiply(directions) - np.eye(len(values))).max()
        return Whitening(n, sums, directions, values / spread, float(error))
    finally:
        column.unpersist()


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key, deviation, whitened`` for every row of ``vectors``: its squared distance from the mean, in exact
    steps times the number of vectors, and its components (an array of doubles)."""
    n, sums, directions = model.n, model.sums, model.directions

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            steps = _steps(batch.column(1))
            white = centred(steps, n, sums) @ directions
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviations(steps, n, sums), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))],
                [key, "deviation", "whitened"],
            )

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, vector).mapInArrow(apply, f"`{key}` {kind}, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every stored vector's leading whitened components, one row each, with what they explain."""
    vectors = usable_vectors(read_table(spark, root, "embeddings"))
    model = fit_whitening(vectors)
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    shares = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
    return rows.select(
        "*", (F.col("_at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.get(shares, F.col("_at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    ).select(*columns)
