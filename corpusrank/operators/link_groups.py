"""Groups of pages that can all reach one another by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusrank.session import fresh_dir, materialize

#: Dead ends are taken off again while this share of the links goes with them.
WORTH_TRIMMING = 0.01


def _trimmed(links: DataFrame, folder: str) -> DataFrame:
    """Links without those of pages that only send or only receive: no way leads back to such a page."""
    step, before = 0, links.count()
    while before:
        inner = links.select(F.col("src").alias("id")).intersect(links.select(F.col("dst").alias("id")))
        inner = materialize(inner, f"{folder}/inner-{step}")
        kept = links.join(inner.withColumnRenamed("id", "src"), "src", "left_semi")
        links = materialize(kept.join(inner.withColumnRenamed("id", "dst"), "dst", "left_semi"), f"{folder}/trimmed-{step}")
        after = links.count()
        if before - after <= WORTH_TRIMMING * before:
            break
        step, before = step + 1, after
    return links


def _least_origins(links: DataFrame, folder: str) -> DataFrame:
    """``id, origin, moved``: for every page the smallest id from which it can be reached, its own included."""
    pages = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    origins = materialize(pages.select("id", F.col("id").alias("origin"), F.lit(True).alias("moved")), f"{folder}/origins-0")
    step = 0
    while not (moved := origins.where("moved")).isEmpty():
        step += 1
        sent = links.join(moved.select(F.col("id").alias("src"), "origin"), "src")
        least = sent.groupBy(F.col("dst").alias("id")).agg(F.min("origin").alias("least"))
        smaller = F.coalesce(F.col("least") < F.col("origin"), F.lit(False))
        origins = materialize(
            origins.drop("moved").join(least, "id", "left").select(
                "id", F.when(smaller, F.col("least")).otherwise(F.col("origin")).alias("origin"), smaller.alias("moved")
            ),
            f"{folder}/origins-{step}",
        )
    return origins


def _returning(links: DataFrame, origins: DataFrame, folder: str) -> DataFrame:
    """``id, origin`` of the pages that can also reach their origin, itself included; ``links`` join equal origins."""
    spark = links.sparkSession
    paths = [f"{folder}/returning-0"]
    last = materialize(origins.where("id = origin").select("id", "origin"), paths[0])
    while not last.isEmpty():
        found = links.join(last.withColumnRenamed("id", "dst"), "dst").select(F.col("src").alias("id"), "origin").distinct()
        new = found.join(spark.read.parquet(*paths), "id", "left_anti")
        paths.append(f"{folder}/returning-{len(paths)}")
        last = materialize(new, paths[-1])
    return spark.read.parquet(*paths)


def strongly_connected(edge_rows: DataFrame) -> DataFrame:
    """Group the pages of ``src, dst`` that can all reach one another: ``id, group_id, group_size``.

    ``group_id`` is the smallest id of a group; a page that shares none is a group of its own. Each round spreads the
    smallest id that reaches a page along the links. Pages of one group get the same one, so links between others are
    out, and those that find back to it are its group. What is left goes through another round. Every step is one join
    and is written, so a lost executor costs one step; the number of steps follows the longest of the shortest ways.
    """
    spark = edge_rows.sparkSession
    folder = fresh_dir(spark, "strong-groups")
    links = materialize(edge_rows.where("src != dst").select("src", "dst").distinct(), f"{folder}/links")
    pages = edge_rows.select(F.col("src").alias("id")).union(edge_rows.select("dst")).distinct()
    groups = spark.createDataFrame([], "id bigint, origin bigint")
    step = 0
    while not links.isEmpty():
        here = f"{folder}/{step}"
        links = _trimmed(links, here)
        origins = _least_origins(links, here)
        of = lambda end: origins.select(F.col("id").alias(end), F.col("origin").alias(f"{end}_origin"))
        same = links.join(of("src"), "src").join(of("dst"), "dst").where("src_origin = dst_origin").select("src", "dst")
        same = materialize(same, f"{here}/same")
        found = _returning(same, origins, here)
        groups = groups.unionByName(found)
        rest = same.join(found.select(F.col("id").alias("src")), "src", "left_anti")
        links = materialize(rest.join(found.select(F.col("id").alias("dst")), "dst", "left_anti"), f"{here}/rest")
        step += 1
    grouped = pages.join(groups, "id", "left").select("id", F.coalesce("origin", "id").alias("group_id"))
    grouped = materialize(grouped, f"{folder}/groups")
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_id").select("id", "group_id", "group_size")
