"""Connected components of a graph given as edges, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusrank.session import fresh_dir, materialize


def _stars(edges: DataFrame) -> DataFrame:
    """Link every node of an edge table ``u, v`` (u > v) to the smallest node around it.

    First each node's larger neighbours, then its smaller ones move to that node's smallest neighbour. Both steps
    keep the components and shorten the paths, and neither gathers a node's neighbours in one row.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    outer = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = outer.groupBy("u").agg(F.min("v").alias("m"))
    inner = outer.join(least, "u")
    moved = inner.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that an edge touches; the component is its smallest node.

    Every round is written to the work folder, so a lost executor costs one round at most.
    """
    folder = fresh_dir(edges.sparkSession, "components")
    pairs = edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("u"), F.least(left, right).alias("v")
    )
    current, before, step = materialize(pairs.distinct(), f"{folder}/0"), None, 0
    while True:
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before or state[0] == 0:
            break
        before, step = state, step + 1
        current = materialize(_stars(current), f"{folder}/{step}")
    roots = current.select(F.col("v").alias("node")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
