"""Nearest neighbours by collision counting over single projections.

Vectors are dealt into blocks.  A block keeps its vectors' values on a number of
random lines, each line sorted.  Around a query's own value a window is opened
on every line; a vector that falls into enough windows is a candidate and its
inner product is computed exactly.  The windows widen (which stands for hashing
anew with wider buckets) until the wanted number of candidates lies within the
radius that the windows stand for.

Largest inner products are nearest points once every vector gets one more
component that brings it to the length of the longest one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096
# Queries whose collisions are counted together.
BATCH_QUERIES = 64
LINES = 48
# Half a window's width, as a multiple of the radius it stands for; a vector at
# just that radius falls into a window with probability 0.77.
WIDTH, INSIDE = 1.2, 0.77
# A candidate falls into so many windows: 1.5 standard deviations below the mean.
COLLISIONS = int(LINES * INSIDE - 1.5 * (LINES * INSIDE * (1 - INSIDE)) ** 0.5)
GROWTH = 1.2
SAMPLE = 1024
# Matrix products may differ from exact sums by this part of the largest one.
ROUNDING = 1e-9


class LineIndex:
    """The sorted projections of one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        n = len(vectors)
        self.vectors = vectors
        squares = (vectors**2).sum(axis=1)
        self.longest = float(np.sqrt(squares.max()))
        rest = np.sqrt(np.maximum(0, self.longest**2 - squares))
        self.lines = random.normal(size=(vectors.shape[1] + 1, LINES))
        values = (vectors @ self.lines[:-1] + rest[:, None] * self.lines[-1]).T
        self.sorted = np.sort(values, axis=1)
        # Every vector's place on every line; a window on a line is a range of places.
        self.places = np.empty((LINES, n), dtype=np.uint16 if n < 2**16 else np.uint32)
        np.put_along_axis(self.places, np.argsort(values, axis=1), np.arange(n, dtype=self.places.dtype)[None, :], axis=1)
        self.sample = vectors[random.permutation(n)[:SAMPLE]]

    def _collisions(self, at: np.ndarray, half: np.ndarray) -> np.ndarray:
        """How many windows, ``half`` to each side of a query's projections, hold each vector."""
        hits = np.zeros((len(at), self.places.shape[1]), dtype=np.uint8)
        for values, places, own in zip(self.sorted, self.places, at.T, strict=True):
            left = np.searchsorted(values, own - half).astype(places.dtype)
            width = np.searchsorted(values, own + half, "right").astype(places.dtype) - left
            # Places before the window wrap around to numbers above its width.
            hits += places[None, :] - left[:, None] < width[:, None]
        return hits

    def search(self, queries: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query, candidates and their inner products, the ``count`` nearest with high probability among them."""
        n = len(self.vectors)
        if n <= 4 * count:
            return [(np.arange(n), scores) for scores in queries @ self.vectors.T]
        lengths = (queries**2).sum(axis=1) + self.longest**2
        nth = max(2, count * len(self.sample) // n)
        near = -np.partition(-(queries @ self.sample.T), nth - 1, axis=1)[:, nth - 1]
        radius = np.maximum(np.sqrt(np.maximum(0, lengths - 2 * near)), 1e-6 * np.sqrt(lengths))
        at = queries @ self.lines[:-1]
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, int), np.empty(0))] * len(queries)
        searching = np.arange(len(queries))
        while len(searching):
            candidates = self._collisions(at[searching], WIDTH * radius[searching]) >= COLLISIONS
            # The candidates of all these queries are verified in one matrix product.
            some = np.flatnonzero(candidates.any(axis=0))
            products = queries[searching] @ self.vectors[some].T
            unfinished = []
            for query, own, scores in zip(searching, candidates[:, some], products, strict=True):
                rows, scores = found[query] = some[own], scores[own]
                if len(rows) == n:
                    continue
                if len(rows) < count or lengths[query] - 2 * np.partition(scores, -count)[-count] > radius[query] ** 2:
                    unfinished.append(query)
            searching = np.array(unfinished, dtype=int)
            radius[searching] *= GROWTH
        return found


def _search_block(count: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        data, queries = rows[~rows["is_query"]], rows[rows["is_query"]]
        if len(data) and len(queries):
            ids = data["vec_id"].to_numpy()
            index = LineIndex(np.stack(data["vector"].to_numpy()).astype(np.float64))
            asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
            asking = queries["vec_id"].to_numpy()
            for first in range(0, len(asked), BATCH_QUERIES):
                # One more is searched for, as the query itself may be found.
                answers = index.search(asked[first : first + BATCH_QUERIES], count + 1)
                for row, (found, score) in enumerate(answers, first):
                    own = asking[row]
                    others = ids[found] != own
                    found, score = found[others], score[others]
                    if len(found) > count:
                        found = found[score >= np.partition(score, -count)[-count] - ROUNDING * np.abs(score).max()]
                    # Summed alike for every row, so equal vectors get equal scores.
                    score = (index.vectors[found] * asked[row]).sum(axis=1)
                    best = np.lexsort((ids[found], -score))[:count]
                    parts.append((np.full(len(best), own), ids[found][best], score[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*parts)))))

    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The ``count`` vectors with the largest inner products for every query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties going
    to the smaller id; fewer rows if there are fewer candidates.  A query's own id
    is no candidate, and repeated rows count once.  Vectors that are null, zero,
    without an id or hold null or non-finite components take no part, and
    vectors are compared with those of their own length only.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = vectors.where("vec_id is not null").where(sound).where(
        F.exists("embedding", lambda x: x != 0)
    ).select(
        "vec_id", F.col("embedding").alias("vector"), F.size("embedding").alias("length"),
        is_query.alias("is_query"),
    ).dropDuplicates(["vec_id", "vector"])
    total, asked = clean.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, parts = max(1, -(-total // BLOCK_VECTORS)), max(1, -(-asked // BLOCK_QUERIES))
    spread = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Each block of vectors meets each part of the queries in one task.
    data = clean.select("vec_id", "vector", "length", F.lit(False).alias("is_query"), spread(blocks).alias("block"), every(parts).alias("part"))
    queries = clean.where("is_query").select("vec_id", "vector", "length", "is_query", every(blocks).alias("block"), spread(parts).alias("part"))
    found = data.union(queries.select(*data.columns)).groupBy("length", "block", "part").applyInPandas(
        _search_block(count), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score"
    )
