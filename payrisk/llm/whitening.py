"""Whitening of embeddings: centred, turned onto their principal components and scaled to deviation 1.

The components come from a Golub-Kahan-Lanczos bidiagonalisation. Each step multiplies the centred rows
X by one direction and the result by X transposed, in one pass over the data, and what travels is as
long as a vector. Left vectors, which have an entry for each row, are never stored: each is X times a
short vector, and that is what the full reorthogonalisation works on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.llm.vectors import common_length, is_finite
from payrisk.session import new_run_dir

COMPONENTS = 32
#: Entries are rounded down to a multiple of 1/SCALE and kept as integers above OFFSET, so that their
#: sums are exact in whatever order they are added.
SCALE, OFFSET = 64, 1_000_000
#: Deviations below this share of the largest are rounding errors of directions without any variance.
NO_DEVIATION = 1e-9
CONVERGED = 1e-14


def on_grid(vector: Column, scale: int = SCALE, offset: int = OFFSET) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset)


def centred(x: pa.Array, n: int, sums: np.ndarray) -> np.ndarray:
    """Integer vectors less the mean of all ``n``. The difference is taken between integers, so it is exact."""
    return (x.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(sums)) * n - sums) / n


@dataclass(frozen=True)
class GridRows:
    """Integer vectors in column ``x`` of a stored table, their number and the sum of each dimension."""
    table: DataFrame
    n: int
    sums: np.ndarray

    def total(self, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all centred rows of what ``of_rows`` makes of some: a flat array of fixed length."""
        n, sums = self.n, self.sums

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            value = None
            for batch in batches:
                if batch.num_rows:
                    part = of_rows(centred(batch["x"], n, sums))
                    value = part if value is None else value + part
            if value is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(value))), pa.array(value)], ["at", "value"])

        totals = self.table.select("x").mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
        return np.array([row["value"] for row in sorted(totals.collect())])


def principal_directions(rows: GridRows, components: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray, float]:
    """``(directions, variances, total variance)``: a unit direction in each column, by falling variance.

    There are as many passes over the rows as dimensions, or fewer once the directions wanted stand still
    and what no step has reached yet is too little to hold another one. Where the steps run out, as they
    do with equal variances, a new random direction continues them.
    """
    size, random = len(rows.sums), np.random.default_rng(seed)
    right, short, back = np.zeros((3, size, 0))  # v_j, and w_j and X'u_j of u_j = X w_j
    bidiagonal, beta, energy = np.zeros((size, size)), 0.0, 0.0
    v = random.standard_normal(size)
    v /= np.linalg.norm(v)
    for k in range(size):
        w = v - beta * short[:, -1] if k else v

        def products(x, w=w, short=short):
            u = x @ w
            return np.concatenate([x.T @ u, (x @ short).T @ u, [u @ u, (x * x).sum()]])

        sums = rows.total(products)
        product, overlap, (norm, energy) = sums[:size], sums[size:-2], sums[-2:]
        alpha = np.sqrt(max(norm - overlap @ overlap, 0.0))
        if alpha <= NO_DEVIATION * np.sqrt(energy):
            alpha, w, product = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, product = (w - short @ overlap) / alpha, (product - back @ overlap) / alpha
        right, short, back = np.c_[right, v], np.c_[short, w], np.c_[back, product]
        bidiagonal[k, k] = alpha
        if k + 1 == size:
            break
        v = product - alpha * v
        for _ in range(2):
            v -= right @ (right.T @ v)
        beta = np.linalg.norm(v)
        if beta <= NO_DEVIATION * np.sqrt(energy):
            beta, v = 0.0, random.standard_normal(size)
            for _ in range(2):
                v -= right @ (right.T @ v)
                v /= np.linalg.norm(v)
        else:
            v /= beta
        bidiagonal[k, k + 1] = beta
        if k + 1 >= components:
            left, deviations, _ = np.linalg.svd(bidiagonal[:k + 1, :k + 1])
            unreached = energy - (bidiagonal[:k + 1, :k + 1] ** 2).sum()
            if (beta * np.abs(left[-1, :components]) <= CONVERGED * deviations[0]).all() and unreached < deviations[components - 1] ** 2:
                break
    steps = right.shape[1]
    _, deviations, turned = np.linalg.svd(bidiagonal[:steps, :steps])
    real = (deviations[:components] > NO_DEVIATION * deviations[0]).sum()
    return right @ turned[:real].T, deviations[:real] ** 2 / rows.n, energy / rows.n


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Input rows with ``n, x, sums, whitened, explained, identity_error`` instead of their vectors.

    ``x`` is the vector on the integer grid, ``sums`` has the dimensions' sums over all ``n`` vectors.
    ``whitened`` has an entry for each component, by falling variance, and ``explained`` its share of the
    total variance. ``identity_error`` is the largest entry by which the covariance of the whitened
    vectors differs from the identity.

    Null and empty vectors, those with null or non-finite entries, and those of another length than most
    take no part and are left out. Repeated rows count as often as they occur. Directions in which no
    vector differs have no component, so the arrays are empty if all vectors are equal. An empty table
    gives an empty result. Input columns named like an output give way to it. Entries must stay below
    10^16.
    """
    spark, path = vectors.sparkSession, f"{new_run_dir(vectors.sparkSession, 'whitening')}/grid"
    vector, length = vectors[f"`{vector_col}`"], common_length(vectors, vector_col)
    outputs = {"n", "x", "sums", "whitened", "explained", "identity_error", vector_col.lower()}
    others = [c for c in vectors.columns if c.lower() not in outputs]
    vectors.filter(is_finite(vector) & (F.size(vector) == length)).select(
        *[vectors[f"`{c}`"] for c in others], on_grid(vector).alias("x")).write.parquet(path)
    stored = spark.read.parquet(path)
    totals = stored.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(
        F.sum("x").alias("sum"), F.count("*").alias("n")).orderBy("at").collect()  # a row for each dimension
    n, sums = (totals[0]["n"] if totals else 0), [row["sum"] for row in totals]
    sums = np.array(sums, np.int64)
    rows = GridRows(stored, n, sums)
    directions, variances, total = principal_directions(rows, min(components, length)) if n else (np.zeros((0, 0)), np.zeros(0), 0.0)
    scaled = directions / np.sqrt(variances)
    size = len(variances)

    def moments(x: np.ndarray) -> np.ndarray:
        z = x @ scaled
        return np.concatenate([(z.T @ z).ravel(), z.sum(axis=0)])

    error = None
    if size:
        found = rows.total(moments) / n
        error = float(np.abs(found[:-size].reshape(size, size) - np.outer(found[-size:], found[-size:]) - np.eye(size)).max())

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def projected(x: pa.Array) -> pa.Array:
        z = centred(x, n, sums) @ scaled if len(x) else np.zeros((0, size))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * size), pa.array(z.ravel()))

    return stored.select(*[F.col(f"`{c}`") for c in others], F.lit(n).cast("long").alias("n"), "x",
                         F.lit(sums.tolist()).cast("array<long>").alias("sums"), projected(F.col("x")).alias("whitened"),
                         F.lit((variances / total).tolist() if size else []).cast("array<double>").alias("explained"), F.lit(error).cast("double").alias("identity_error"))
