"""Nearest vectors by inner product, exact.

Queries and candidates are cut into groups, and each pair of groups is a tile of the large matrix of
all their products. A tile's queries are held by one task while its candidates stream past. Most products
are only estimated, from vectors rounded to 8-bit numbers: how much each vector lost by that bounds the error of a
product, so only pairs that may still be among the nearest are computed again from the original values.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.runtime import read_table

#: Queries that a task holds, with the heaps of their nearest candidates.
HELD_QUERIES = 32_768
#: Candidates of a tile, at most on average. They are never held together; this bounds a task's time.
TILE_CANDIDATES = 4_000_000
#: Queries and candidates whose products are estimated at once.
QUERY_STEP, CANDIDATE_STEP = 1_024, 2_048


class _Rounded:
    """Vectors as multiples of a scale of their own, from -127 to 127, and the length of what that left out."""

    def __init__(self, vectors: np.ndarray, exact: type):
        self.scale = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
        codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        rounded = codes * self.scale[:, None]
        self.codes = codes.astype(exact)
        self.lost = np.linalg.norm(vectors - rounded, axis=1)
        self.length = np.linalg.norm(rounded, axis=1)


class _Tile:
    """The queries of a tile, each with a heap of its nearest candidates so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        # Products of codes are whole numbers; 32-bit floats hold them exactly up to 2^24, and multiply fastest.
        self.exact = np.float32 if vectors.shape[1] * 127**2 < 1 << 24 else np.float64
        self.rounded = _Rounded(vectors, self.exact)
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.least = np.full(len(ids), -np.inf)
        self.last, self.copies = np.zeros((0, vectors.shape[1])), 0

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare candidates with all queries. Equal vectors must come together, by ascending id."""
        # Of equal vectors, only the k + 1 with the least ids can be among the k nearest of any query.
        fresh = np.ones(len(ids), bool)
        fresh[1:] = (vectors[1:] != vectors[:-1]).any(axis=1)
        fresh[0] = not len(self.last) or (vectors[0] != self.last[0]).any()
        place = np.arange(len(ids))
        begin = np.maximum.accumulate(np.where(fresh, place, -self.copies))
        self.last, self.copies = vectors[-1:], place[-1] - begin[-1] + 1
        kept = place - begin <= self.k
        ids, vectors = ids[kept], vectors[kept]
        for at in range(0, len(ids), CANDIDATE_STEP):
            step = slice(at, at + CANDIDATE_STEP)
            rounded = _Rounded(vectors[step], self.exact)
            for first in range(0, len(self.ids), QUERY_STEP):
                self._compare(slice(first, first + QUERY_STEP), ids[step], vectors[step], rounded)

    def _compare(self, some: slice, ids: np.ndarray, vectors: np.ndarray, rounded: _Rounded) -> None:
        own = self.rounded
        largest = rounded.scale.max()
        estimates = own.codes[some] @ rounded.codes.T
        estimates *= (rounded.scale / largest).astype(self.exact)
        unit = own.scale[some] * largest
        # |<q, c> - estimate| <= |q's loss| |c| + |rounded q| |c's loss|, and a little for the scaling.
        error = (own.lost[some] * (rounded.length + rounded.lost).max() + own.length[some] * rounded.lost.max()) / unit
        error += vectors.shape[1] * 127**2 * 2.0**-22
        bar = self.least[some] / unit - error
        if np.isinf(bar).any() and len(ids) > self.k + 1:
            # No full heap yet: at least k candidates of this step, and the query itself, reach this estimate less its error.
            reached = np.partition(estimates, len(ids) - self.k - 1, axis=1)[:, len(ids) - self.k - 1]
            bar = np.maximum(bar, reached - 2 * error)
        query, candidate = np.nonzero(estimates >= bar.astype(self.exact)[:, None])
        query += some.start
        other = self.ids[query] != ids[candidate]
        query, candidate = query[other], candidate[other]
        for at in range(0, len(query), 1 << 16):
            self._take(query[at : at + (1 << 16)], ids, vectors, candidate[at : at + (1 << 16)])

    def _take(self, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, candidate: np.ndarray) -> None:
        """Compute products in full and put those that belong there into the heaps."""
        scores = np.einsum("ij,ij->i", self.vectors[query], vectors[candidate])
        good = scores >= self.least[query]
        query, scores, found = query[good], scores[good], ids[candidate[good]]
        order = np.lexsort((found, -scores, query))
        query, scores, found = query[order], scores[order], found[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < self.k
        for q, item in zip(query[best].tolist(), zip(scores[best].tolist(), (-found[best]).tolist())):
            heap = self.heaps[q]
            if len(heap) < self.k:
                heappush(heap, item)
            elif item > heap[0]:
                heapreplace(heap, item)
            if len(heap) == self.k:
                self.least[q] = heap[0][0]

    def results(self) -> Iterator[pa.RecordBatch]:
        for first in range(0, len(self.ids), QUERY_STEP):
            heaps = self.heaps[first : first + QUERY_STEP]
            query = np.repeat(self.ids[first : first + QUERY_STEP], [len(h) for h in heaps])
            score, found = np.array([item for heap in heaps for item in heap], object).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(-found.astype(np.int64)), pa.array(score.astype(float))], names=["query_id", "vec_id", "score"])


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows come by tile, its queries first."""
    current, held, tile = None, [], None
    for batch in batches:
        key, candidate, ids = (batch.column(i).to_numpy() for i in range(3))
        edges = np.flatnonzero((np.diff(key) != 0) | (np.diff(candidate) != 0)) + 1
        for a, b in zip([0, *edges], [*edges, len(key)]):
            if key[a] != current:
                if tile:
                    yield from tile.results()
                current, held, tile = key[a], [], None
            vectors = batch.column(3).slice(a, b - a).flatten().to_numpy().astype(float).reshape(b - a, -1)
            if not candidate[a]:
                held.append((ids[a:b], vectors))
            elif held:
                tile = tile or _Tile(*map(np.concatenate, zip(*held)), k)
                tile.add(ids[a:b], vectors)
    if tile:
        yield from tile.results()


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Vectors whose components are all finite and not all zero."""
    vector = F.col(vector_col)
    return vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))


def find_nearest(queries: DataFrame, candidates: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query: ``query_id, rank, vec_id, score``.

    Scores are computed in double precision from the original vectors; of equal scores, the smaller id comes
    first. Both tables need whole numbers as ids and arrays of numbers as vectors. Rows without an id, and null,
    empty or zero vectors and those with null or non-finite components, take no part. A query isn't its
    own neighbour: candidates of its id are left out. If several queries share an id, the least vector of them
    searches; candidates that share one are found one by one. Vectors of different lengths aren't compared.
    """
    spark = queries.sparkSession
    candidates = _usable(candidates, id_col, vector_col)
    queries = _usable(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    query_groups = -(-queries.count() // HELD_QUERIES) or 1
    # Enough tiles for all cores, and more if their candidates would be too many.
    candidate_groups = max(-(-spark.sparkContext.defaultParallelism // query_groups), -(-candidates.count() // TILE_CANDIDATES))

    def group(number: int, *key: str | Column) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(number)).cast("int")

    def every_group(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    left = queries.select("id", "vector", group(query_groups, "id").alias("q"), every_group(candidate_groups).alias("c"), F.lit(0).alias("candidate"))
    # The partition is part of the hash, so that even rows of one id are spread.
    own = group(candidate_groups, "id", F.spark_partition_id())
    right = candidates.select("id", "vector", every_group(query_groups).alias("q"), own.alias("c"), F.lit(1).alias("candidate"))
    tile = F.col("q") * candidate_groups + F.col("c")
    rows = left.unionByName(right).select(tile.alias("tile"), F.size("vector").alias("length"), "candidate", "id", "vector")
    rows = rows.repartitionById(query_groups * candidate_groups, "tile").sortWithinPartitions("tile", "length", "candidate", F.xxhash64("vector"), "id")
    key = F.col("tile").cast("long") * (1 << 31) + F.col("length")
    found = rows.select(key, "candidate", "id", "vector").mapInArrow(lambda b: _search(b, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, sf_dir: str, every: int = 20) -> DataFrame:
    """The nearest neighbours of each ``every``-th stored vector among all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return find_nearest(vectors.where(F.col("vec_id") % every == 0), vectors)
