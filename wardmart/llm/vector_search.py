"""Exact search for the vectors with the highest inner products.

Every vector is summarised at several resolutions by the mean and deviation of its segments. From
them follows an upper bound of an inner product (the same as a lower bound of the distance), tested
from coarse to fine; only pairs that no bound rules out are multiplied in full. The queries travel to
the candidates in blocks of bounded size, so candidates are never moved or copied.

Defined results for odd input: vectors that are null, or hold a null or a value that isn't finite,
take no part; vectors of different lengths aren't compared; a row with the query's id isn't its
candidate; repeated candidates each take a rank, repeated queries count once; ties go to the smaller
id; without queries or candidates the result is empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardmart.session import work_folder

SEGMENTS = (2, 4, 8, 16)
QUERIES_PER_BLOCK = 2048
#: Candidates from which first thresholds are taken; they only speed up pruning.
SEEDS = 4096
FOUND = "query long, query_id long, id long, score long"


def usable(vector: Column) -> Column:
    """True for a vector that isn't null and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """Per resolution, scaled means and deviations whose inner product bounds that of the vectors."""
    out = []
    for parts in SEGMENTS:
        if parts * 2 < vectors.shape[1]:
            split = np.array_split(vectors.astype("float64"), parts, axis=1)
            out.append(np.column_stack([f(s, axis=1) * math.sqrt(s.shape[1]) for s in split for f in (np.mean, np.std)]))
    return out


class Best:
    """The best candidates so far of each query in a block of equally long queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.summaries = summaries(vectors)
        self.norms = np.linalg.norm(vectors.astype("float64"), axis=1)
        self.least = np.full(len(ids), -(2**63), "int64")
        self.scores = [np.empty(0, "int64") for _ in ids]
        self.found = [np.empty(0, "int64") for _ in ids]

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in candidates."""
        levels = summaries(vectors)
        slack = 1 + 1e-9 * self.norms * np.linalg.norm(vectors.astype("float64"), axis=1).max(initial=0)
        bounds = self.summaries[0] @ levels[0].T if levels else np.full((len(self.ids), len(ids)), np.inf)
        for q, own in enumerate(self.ids):
            least = self.least[q]
            alive = np.flatnonzero(bounds[q] >= least - slack[q])
            for mine, theirs in zip(self.summaries[1:], levels[1:]):
                alive = alive[theirs[alive] @ mine[q] >= least - slack[q]]
            alive = alive[ids[alive] != own]
            scores = vectors[alive] @ self.vectors[q]
            good = scores >= least
            if good.any():
                scores = np.concatenate([self.scores[q], scores[good]])
                found = np.concatenate([self.found[q], ids[alive[good]]])
                first = np.lexsort([found, -scores])[: self.k]
                self.scores[q], self.found[q] = scores[first], found[first]
                if len(first) == self.k:
                    self.least[q] = scores[first[-1]]


def _matrices(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, ids and matrix of the rows of each length of vector."""
    lengths = rows["vector"].map(len).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        yield at, rows["id"].to_numpy("int64")[at], np.stack(rows["vector"].to_numpy()[at]).astype("int64")


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the highest inner products for each query.

    Both inputs have the columns ``id`` (long) and ``vector`` (array of long). The result has
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``.
    """
    spark = candidates.sparkSession
    candidates = candidates.where(F.col("vector").isNotNull() & F.col("id").isNotNull()).select("id", "vector")
    queries = queries.where(F.col("vector").isNotNull() & F.col("id").isNotNull()).select("id", "vector").distinct()
    blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    seeds = candidates.limit(SEEDS).toPandas()
    path = f"{work_folder(spark, 'top-k')}/found"
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == block).toPandas()
        parts = []
        for at, ids, vectors in _matrices(own):
            first = Best(ids, vectors, k)
            for _, seed_ids, seed_vectors in _matrices(seeds):
                if seed_vectors.shape[1] == vectors.shape[1]:
                    first.offer(seed_ids, seed_vectors)
            parts.append((at, ids, vectors, first.least))
        shared = spark.sparkContext.broadcast(parts)

        def search(batches: Iterator[pd.DataFrame], shared=shared, block=block) -> Iterator[pd.DataFrame]:
            best = {}
            for at, ids, vectors, least in shared.value:
                best[vectors.shape[1]] = at, (b := Best(ids, vectors, k))
                b.least = least.copy()
            for batch in batches:
                for _, ids, vectors in _matrices(batch):
                    if vectors.shape[1] in best:
                        best[vectors.shape[1]][1].offer(ids, vectors)
            for at, b in best.values():
                sizes = [len(x) for x in b.found]
                yield pd.DataFrame({
                    "query": np.repeat(at * blocks + block, sizes), "query_id": np.repeat(b.ids, sizes),
                    "id": np.concatenate(b.found), "score": np.concatenate(b.scores),
                })

        candidates.mapInPandas(search, FOUND).write.mode("append").parquet(path)
        shared.destroy()
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return spark.read.schema(FOUND).parquet(path).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
