"""Approximate nearest neighbours by inner product, with vantage-point trees.

Equal vectors become one, and the different ones are dealt over shards by hash. A shard is halved again and again by
the distance to a vantage point, and the range of distances in each half is kept. By the triangle inequality, the
distance from a query to a vantage point then bounds how near any vector of a half can be. A query visits the leaves
of the tree by this bound and stops when it lies beyond its k-th nearest vector so far. Bounds are multiplied by
``factor`` first: at one nothing is missed; above one, leaves that could only just hold a nearer vector are left out.

The largest inner product is no smallest distance. It becomes one when every vector gets a further component that
brings it to the length of the longest, and every query is scaled to that length.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusrank.llm.sharded import as_matrix, search_shards
from corpusrank.session import fresh_dir, materialize

ROWS_PER_SHARD = 1 << 14
ROWS_PER_LEAF = 256
#: Room for rounding in distances and scores, as a share of the longest vector.
ROUNDING = 1e-7


class VantageTree:
    """A tree over vectors (one a row), whose leaves are neighbouring rows of ``vectors``; ``order`` has their old rows."""

    def __init__(self, vectors: np.ndarray):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.reach = math.sqrt(squares.max())
        points = np.column_stack([vectors, np.sqrt(np.maximum(0, self.reach**2 - squares))])
        order = np.arange(len(points))
        self.ends = np.array([0, len(points)])
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(points) / (len(self.ends) - 1) > ROWS_PER_LEAF:
            vantages, ranges, ends = [], [], [0]
            for first, last in zip(self.ends[:-1].tolist(), self.ends[1:].tolist()):
                here = points[order[first:last]]
                vantage = here[np.argmax(_distances(here, here.mean(0)))]
                distances = _distances(here, vantage)
                by_distance = np.argsort(distances, kind="stable")
                order[first:last] = order[first:last][by_distance]
                middle = (last - first) // 2
                sorted_distances = distances[by_distance]
                ranges.append(sorted_distances[[0, middle - 1, middle, -1]])
                vantages.append(vantage[:-1])
                ends += [first + middle, last]
            self.levels.append((np.array(vantages), np.array(ranges)))
            self.ends = np.array(ends)
        self.order, self.vectors = order, vectors[order]

    def bounds(self, aimed: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """For each query and leaf, a distance that no vector of the leaf falls below."""
        bounds = np.zeros((len(aimed), 1))
        for vantages, ranges in self.levels:
            distance = np.sqrt(np.maximum(0, squares[:, None] + self.reach**2 - 2 * aimed @ vantages.T))
            halves = [np.maximum(ranges[:, i] - distance, distance - ranges[:, i + 1]) for i in (0, 2)]
            bounds = np.maximum(np.repeat(bounds, 2, axis=1), np.stack(halves, axis=2).reshape(len(aimed), -1))
        return np.maximum(0, bounds - ROUNDING * self.reach)

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``query, row, score`` of at least the ``k`` best vectors found for each query; ties for the last place stay."""
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        aimed = queries * (self.reach / np.where(lengths > 0, lengths, 1))[:, None]
        squares = np.where(lengths > 0, self.reach**2, 0)
        bounds = self.bounds(aimed, squares)
        turns = np.argsort(bounds, axis=1, kind="stable")
        best = np.full((len(queries), k), -np.inf)
        margin = ROUNDING**2 * self.reach**2
        going, found = np.arange(len(queries)), []
        for turn in range(turns.shape[1]):
            leaves = turns[going, turn]
            farthest = np.sqrt(np.maximum(0, squares[going] + self.reach**2 - 2 * best[going, 0]))
            reached = bounds[going, leaves] * factor <= farthest
            going, leaves = going[reached], leaves[reached]
            by_leaf = np.argsort(leaves, kind="stable")
            cuts = np.flatnonzero(np.diff(leaves[by_leaf])) + 1
            for asking in np.split(going[by_leaf], cuts) if len(going) else ():
                leaf = turns[asking[0], turn]
                first, last = self.ends[leaf], self.ends[leaf + 1]
                scores = aimed[asking] @ self.vectors[first:last].T
                best[asking] = np.partition(np.hstack([best[asking], scores]), -k, axis=1)[:, -k:]
                query, row = np.nonzero(scores >= best[asking, :1] - margin)
                found.append((asking[query], first + row, scores[query, row]))
        query, row, score = (np.concatenate(parts) for parts in zip(*found))
        kept = score >= best[query, 0] - margin
        query, row = query[kept], row[kept]
        return query, self.order[row], np.einsum("ij,ij->i", queries[query], self.vectors[row])


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = points - point
    return np.sqrt(np.einsum("ij,ij->i", apart, apart))


def complete_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the rows that have an id and a vector other than zero with finite components."""
    chosen = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return chosen.where("vec_id is not null and vector is not null").where(~broken & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query, both ``vec_id, embedding``.

    Returns ``query_id, rank, vec_id, score``, nearest first, equal scores by the smaller id; a query is no candidate
    for itself. With ``factor`` one the result is exact; the higher it is, the less is searched and the more is missed.
    Vectors that are null, zero or hold null or non-finite components take no part, a shorter vector counts as filled
    up with zeros, a repeated row counts once, and an empty table gives no rows.
    """
    if factor < 1:
        raise ValueError("a factor below one searches more than an exact search")
    # Of equal vectors no result can hold more than k, besides the query itself.
    first_ids = Window.partitionBy("vector").orderBy("vec_id")
    different = complete_vectors(vectors).withColumn("place", F.dense_rank().over(first_ids)).where(F.col("place") <= k + 1)
    different = materialize(
        different.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")),
        fresh_dir(vectors.sparkSession, "different-vectors"),
    )
    shards = math.ceil(different.count() / ROWS_PER_SHARD) or 1
    asked = complete_vectors(queries).distinct().select(F.array("vec_id").alias("ids"), "vector")

    def build(rows: pd.DataFrame) -> tuple[VantageTree, list[np.ndarray]]:
        return VantageTree(as_matrix(rows["vector"].tolist())), rows["ids"].tolist()

    def search(index: tuple[VantageTree, list[np.ndarray]], asking: pd.DataFrame) -> pd.DataFrame:
        tree, ids = index
        wanted = as_matrix(asking["vector"].tolist(), width=tree.vectors.shape[1])
        query, row, score = tree.search(wanted, k + 1, factor)
        query_ids = np.array([row[0] for row in asking["ids"]], dtype=np.int64)
        return _best(query_ids[query], score, [ids[n] for n in row], k + 1)

    shard = F.pmod(F.xxhash64("vector"), F.lit(shards))
    schema = "query_id bigint, score double, ids array<bigint>"
    found = search_shards(different.select("ids", "vector"), asked, shards, shard, build, search, schema)
    found = found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _best(query_ids: np.ndarray, scores: np.ndarray, ids: list[np.ndarray], k: int) -> pd.DataFrame:
    """The ``k`` best rows of each query; equal scores by the smallest id."""
    order = np.lexsort(([row[0] for row in ids], -scores, query_ids))
    sorted_ids = query_ids[order]
    firsts = np.flatnonzero(np.append(True, sorted_ids[1:] != sorted_ids[:-1]))[: len(order)]
    place = np.arange(len(order)) - np.repeat(firsts, np.diff(np.append(firsts, len(order))))
    kept = order[place < k]
    return pd.DataFrame({"query_id": query_ids[kept], "score": scores[kept], "ids": [ids[n] for n in kept]})
