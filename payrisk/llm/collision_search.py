"""Nearest neighbours by collision-counting hashing.

Each hash is the projection of a vector on one random direction, kept in a sorted array. A query opens a
window around its own place in every array; a vector that lies in enough of the windows is verified by
its true distance. Widening the windows is the whole of rehashing to a larger radius. A search ends when
its windows are as wide as the farthest neighbour found: a vector nearer than that misses the count with
a chance of ``MISS`` at most, whatever the data look like.

The vectors are indexed in parts that fit a task, and the queries visit all parts, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.vectors import common_length, is_finite
from payrisk.session import new_run_dir

PROJECTIONS = 64
MISS = 0.02
#: How much wider the windows get from one look to the next, at most.
GROWTH = 1.5
#: Vectors in one index: 12 MB of sorted arrays.
INDEX_VECTORS = 20_000
#: Queries sent to all indexes together.
BLOCK_QUERIES = 10_000


def collisions_needed(projections: int = PROJECTIONS, miss: float = MISS) -> int:
    """The most collisions that a vector within the radius reaches but for a chance of ``miss``.

    Windows reach as far to both sides as the radius, so a projection of such a vector, normal with a
    deviation of the radius at most, falls inside with a chance of 0.68.
    """
    inside, below = math.erf(1 / math.sqrt(2)), 0.0
    for count in range(projections + 1):
        below += math.comb(projections, count) * inside ** count * (1 - inside) ** (projections - count)
        if below > miss:
            return count
    return projections


class Index:
    """Sorted projections of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray):
        self.ids, self.vectors, self.directions = ids, vectors, directions
        hashes = vectors @ directions
        self.order = np.argsort(hashes, axis=0, kind="stable").T.copy()
        ordered = np.take_along_axis(hashes.T, self.order, axis=1)
        self.least, self.most = ordered[:, 0], ordered[:, -1]
        # One array, the projections end to end, so that one search finds the place in all of them.
        self.gap = 2 * (self.most - self.least).max() + 1
        self.shift = np.arange(len(ordered)) * self.gap - self.least
        self.line = (ordered + self.shift[:, None]).ravel()
        self.order = self.order.ravel()
        self.needed = collisions_needed(directions.shape[1])

    def _places(self, values: np.ndarray, side: str) -> np.ndarray:
        """Where values lie in the projections' arrays; those beyond an array's ends lie at its ends."""
        inside = np.clip(values, self.least - self.gap / 8, self.most + self.gap / 8)
        return np.searchsorted(self.line, inside + self.shift, side)

    def nearest(self, query_id, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors found, the nearest first, smaller ids first among
        equals. Vectors with the query's own id don't count."""
        n, centre = len(self.ids), query @ self.directions
        counts, waiting = np.zeros(n, np.int64), self.ids != query_id
        total = int(waiting.sum())
        found, distances = np.zeros(0, np.int64), np.zeros(0)
        low = high = self._places(centre, "left")
        offsets = np.abs(self.line[np.minimum(low, len(self.line) - 1)] - self.shift - centre)
        radius = max(float(np.median(offsets)), (self.most - self.least).max() / n, 1e-12)
        while len(found) < total:
            new_low, new_high = self._places(centre - radius, "left"), self._places(centre + radius, "right")
            new_low, new_high = np.minimum(new_low, low), np.maximum(new_high, high)
            pieces = [self.order[a:b] for a, b in zip(np.r_[new_low, high], np.r_[low, new_high], strict=True) if a < b]
            low, high = new_low, new_high
            if pieces:
                counts += np.bincount(np.concatenate(pieces), minlength=n)
                hits = np.flatnonzero(waiting & (counts >= self.needed))
                waiting[hits] = False
                found = np.r_[found, hits]
                distances = np.r_[distances, np.sqrt(((self.vectors[hits] - query) ** 2).sum(axis=1))]
            farthest = np.partition(distances, k - 1)[k - 1] if len(found) >= k else np.inf
            if farthest <= radius:
                break
            radius = min(radius * GROWTH, farthest)
        best = np.lexsort((self.ids[found], distances))[:k]
        return self.ids[found][best], distances[best]


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype(np.float64)


def _search(queries, directions: np.ndarray, k: int, index_vectors: int):
    """Rows ``vec_id, vector`` in, the neighbours of every query in each index out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, points = queries.value

        def answers(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            index = Index(table["vec_id"].to_numpy(), _matrix(table["vector"].combine_chunks(), len(directions)), directions)
            for at in range(0, len(query_ids), 1000):
                some = [(q, *index.nearest(q, p, k)) for q, p in zip(query_ids[at:at + 1000], points[at:at + 1000], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([np.full(len(ids), q, np.int64) for q, ids, _ in some])),
                    pa.array(np.concatenate([ids for _, ids, _ in some])),
                    pa.array(np.concatenate([d for _, _, d in some]))], ["query_id", "vec_id", "score"])

        held, rows = [], 0
        for batch in batches:
            held, rows = [*held, batch], rows + batch.num_rows
            if rows >= index_vectors:
                yield from answers(held)
                held, rows = [], 0
        if rows:
            yield from answers(held)
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                       projections: int = PROJECTIONS, index_vectors: int = INDEX_VECTORS, block_queries: int = BLOCK_QUERIES,
                       seed: int = 0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors`` to each of ``queries``.

    Both tables have an integer id and a vector. The score is the Euclidean distance in double
    precision. Nearest come first, ranks begin at 1, and of equal distances the smaller id is nearer. A
    vector isn't a neighbour of a query with its own id. A query with fewer than ``k`` candidates gets
    them all. Null, empty and zero vectors, those with null or non-finite entries, those of another
    length than most, and those without an id take no part. Repeated rows are candidates each; a repeated
    query is asked once, with the vector that comes first in order. Empty tables give an empty result.
    """
    spark, run = vectors.sparkSession, new_run_dir(vectors.sparkSession, "collision-search")
    length = common_length(vectors, vector_col)

    def usable(df: DataFrame) -> DataFrame:
        vector, id_ = df[f"`{vector_col}`"], df[f"`{id_col}`"]
        return df.filter(is_finite(vector) & (F.size(vector) == length) & F.exists(vector, lambda x: x != 0) & id_.isNotNull()).select(
            id_.cast("long").alias("vec_id"), vector.cast("array<double>").alias("vector"))

    candidates = usable(vectors)
    parts = max(1, math.ceil(candidates.count() / index_vectors))
    candidates.repartition(parts).write.parquet(f"{run}/vectors")
    asked = usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, math.ceil(asked.count() / block_queries))
    asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).write.partitionBy("block").parquet(f"{run}/queries")
    directions = np.random.default_rng(seed).standard_normal((length, projections))
    found = "query_id long, vec_id long, score double"
    spark.createDataFrame([], found).write.parquet(f"{run}/found")
    for block in range(blocks):
        # A block has about block_queries queries, however many there are.
        table = spark.read.schema("vec_id long, vector array<double>, block int").parquet(f"{run}/queries").filter(F.col("block") == block).toArrow()
        if table.num_rows:
            shared = spark.sparkContext.broadcast((table["vec_id"].to_numpy(), _matrix(table["vector"].combine_chunks(), length)))
            spark.read.parquet(f"{run}/vectors").mapInArrow(_search(shared, directions, k, index_vectors), found) \
                .write.mode("append").parquet(f"{run}/found")
            shared.unpersist()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return spark.read.parquet(f"{run}/found").withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
