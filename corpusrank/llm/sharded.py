"""Searches of streamed queries against an index that each task builds over its own shard of the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_matrix(vectors: list[np.ndarray], dtype: type = np.float64, width: int | None = None) -> np.ndarray:
    """Vectors as rows of one width, filled up with zeros or cut."""
    width = width or max(map(len, vectors))
    matrix = np.zeros((len(vectors), width), dtype=dtype)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector[:width]
    return matrix


def search_shards(
    rows: DataFrame,
    queries: DataFrame,
    shards: int,
    shard: Column,
    build: Callable[[pd.DataFrame], Any],
    search: Callable[[Any, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Build an index over each shard of ``rows`` and search it for all ``queries``; both have the same columns.

    In each task the rows come first, so the index stands when the queries stream by, and nothing but the shard is held.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held, index = None, [], None
        for batch in batches:
            for (at, asks), part in batch.groupby(["shard", "asks"]):
                if at != current:
                    current, held, index = at, [], None
                if not asks:
                    held.append(part)
                    continue
                if held:
                    index, held = build(pd.concat(held, ignore_index=True)), []
                if index is not None:
                    yield search(index, part)

    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    dealt = rows.select(shard.cast("int").alias("shard"), F.lit(False).alias("asks"), "*").unionByName(
        queries.select(everywhere.alias("shard"), F.lit(True).alias("asks"), "*")
    )
    return dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "asks").mapInPandas(run, schema)
