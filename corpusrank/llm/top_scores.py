"""Exact top-k search by inner product over an impact-ordered index.

The rows are dealt into blocks. In each block the components of all vectors are postings, sorted into segments by
the size of their value, its impact. A query goes through the segments from the largest impact down and adds up
partial scores. What the segments still to come can add to a vector is bounded, so once few vectors can still reach
the k-th score, these are scored exactly and all others are proven to be out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusrank.llm.sharded import as_matrix, search_shards

ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 64
#: A search ends early once so many vectors for each wanted result are left.
LEFT_PER_RESULT = 4
#: Room for the rounding of partial scores in each dimension, as a share of the product of two vectors' lengths.
ROUNDING = 2.5e-7
LARGEST = 2**63 - 1
NOTHING = -9999


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, v``: each component times ``scale``, rounded down; vectors with missing components are left out."""
    value = F.transform("embedding", lambda x: x.cast("double"))
    broken = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(~broken).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(value, lambda x: F.floor(scale * x)).alias("v")
    )


def _scaled(vectors: np.ndarray, axis: int | None) -> np.ndarray:
    """Vectors over the largest value of all, or each over its own."""
    values = vectors.astype(np.float64)
    largest = np.abs(values).max(axis=axis, keepdims=True, initial=0)
    return (values / np.where(largest > 0, largest, 1)).astype(np.float32)


class ImpactIndex:
    """The postings of one block in segments of descending impact, with the length of what follows each segment."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        # Partial scores only compare vectors, so the largest value may count as one.
        values = _scaled(matrix, None).T
        impact = np.where(matrix.T != 0, np.frexp(np.abs(values))[1], NOTHING)
        self.lengths = np.sqrt((values**2).sum(0))
        self.segments: list[tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray]] = []
        for level in np.unique(impact[impact > NOTHING])[::-1]:
            postings = []
            for dim in np.flatnonzero((impact == level).any(1)).tolist():
                rows = np.flatnonzero(impact[dim] == level)
                postings.append((dim, rows, values[dim, rows]))
            rest = np.sqrt(np.where(impact < level, values**2, 0).sum(0))
            self.segments.append((postings, rest))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """``query, vector, score`` of the ``k`` best vectors for each query, other than the query itself."""
        wanted = _scaled(queries, 1)
        lengths = np.sqrt((wanted**2).sum(1))
        itself = self.ids[:, None] == query_ids[None, :]
        partial, possible = np.zeros(itself.shape, dtype=np.float32), ~itself
        k = min(k, len(self.ids))
        for postings, rest in self.segments:
            for dim, rows, values in postings:
                partial[rows] += values[:, None] * wanted[:, dim]
            bound = (rest + ROUNDING * len(wanted[0]) * self.lengths)[:, None] * lengths
            surely = np.where(itself, -np.inf, partial - bound)
            threshold = np.partition(surely, -k, axis=0)[-k]
            possible = (partial + bound >= threshold) & ~itself
            if possible.sum() <= LEFT_PER_RESULT * k * len(query_ids):
                break
        largest = int(np.abs(self.matrix).max(initial=0).astype(object)) * self.matrix.shape[1]
        for number, query_id in enumerate(query_ids.tolist()):
            members, query = np.flatnonzero(possible[:, number]), queries[number]
            vectors = self.matrix[members]
            if largest * int(np.abs(query).max(initial=0)) > LARGEST:  # whole numbers of any size
                vectors, query = vectors.astype(object), query.astype(object)
            scores = vectors @ query
            best = sorted(zip((-scores).tolist(), self.ids[members].tolist()))[:k]
            for score, member in best:
                yield query_id, member, max(-LARGEST, min(LARGEST, -score))


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, both ``vec_id, embedding``.

    Components are multiplied by ``scale`` and rounded down, so scores are whole numbers. Returns ``query_id, rank,
    vec_id, score``; equal scores are ranked by the smaller id, and a query is no candidate for itself. Vectors that
    are null or hold null or non-finite components take no part; a shorter vector counts as filled up with zeros.
    Numbers beyond 64 bits become the largest that fit. An empty table gives no rows.
    """
    rows, asked = whole_vectors(vectors, scale), whole_vectors(queries, scale)
    blocks = math.ceil(rows.count() / ROWS_PER_BLOCK) or 1

    def build(block: pd.DataFrame) -> ImpactIndex:
        return ImpactIndex(block["vec_id"].to_numpy(), as_matrix(block["v"].tolist(), np.int64))

    def search(index: ImpactIndex, asking: pd.DataFrame) -> pd.DataFrame:
        ids, width = asking["vec_id"].to_numpy(), index.matrix.shape[1]
        wanted = as_matrix(asking["v"].tolist(), np.int64, width)
        found = []
        for first in range(0, len(ids), QUERIES_PER_BLOCK):
            found += index.search(ids[first : first + QUERIES_PER_BLOCK], wanted[first : first + QUERIES_PER_BLOCK], k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    schema = "query_id bigint, vec_id bigint, score bigint"
    found = search_shards(rows, asked, blocks, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), build, search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
