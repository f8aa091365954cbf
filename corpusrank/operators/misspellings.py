"""Titles that differ by a few typing errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusrank.session import fresh_dir, materialize


def _shortened(titles: DataFrame, deletions: int) -> DataFrame:
    """``page, key``: hashes of each title and of all that is left of it after up to so many deletions.

    Characters are deleted from left to right, and of equal neighbours only the first, so one rest rarely comes up twice.
    """
    rest, at = F.col("rest"), F.col("at")
    level = titles.select("page", F.col("title").alias("rest"), F.lit(1).alias("at"))
    levels = level
    for _ in range(deletions):
        places = level.where(at <= F.length(rest)).select(
            "page", "rest", F.col("at").alias("first"), F.explode(F.sequence(at, F.length(rest))).alias("at")
        )
        differs = F.substring(rest, at, F.lit(1)) != F.substring(rest, at - 1, F.lit(1))
        level = places.where((at == F.col("first")) | differs).select(
            "page", F.concat(F.substring(rest, F.lit(1), at - 1), F.substring(rest, at + 1, F.length(rest))).alias("rest"), "at"
        )
        levels = levels.unionByName(level)
    return levels.select("page", F.xxhash64("rest").alias("key"))


def misspelled_titles(titles: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of ``id, title`` rows whose titles are 1 to ``edits`` edits apart: ``page_id, title, similar_id, similar_title, edits``.

    An edit inserts, deletes or replaces one character; titles are compared as stored. Two titles so close have a rest in
    common once up to ``edits`` characters of each are deleted. Pages meet by the hashes of these rests, so only titles that
    are alike in nearly all characters are compared. A title of ``n`` characters has about ``n ** edits / edits`` rests.
    Equal titles are compared as one and make no pair; each of their pages pairs with the pages of the other title.
    """
    spark = titles.sparkSession
    folder = fresh_dir(spark, "misspellings")
    pages = titles.where("id IS NOT NULL AND title IS NOT NULL").select("id", "title").distinct()
    distinct = materialize(pages.groupBy("title").agg(F.min("id").alias("page")), f"{folder}/titles")
    keys = materialize(_shortened(distinct, edits), f"{folder}/keys")
    met = keys.join(keys.withColumnRenamed("page", "other"), "key").where("page < other").select("page", "other").distinct()
    named = met.join(distinct, "page").join(distinct.select(F.col("page").alias("other"), F.col("title").alias("similar")), "other")
    close = named.select("title", "similar", F.levenshtein("title", "similar", edits).alias("edits")).where("edits > 0")
    similar = pages.select(F.col("id").alias("similar_id"), F.col("title").alias("similar"))
    pairs = close.join(pages, "title").join(similar, "similar")
    one, two = F.struct("id", "title"), F.struct(F.col("similar_id").alias("id"), F.col("similar").alias("title"))
    return pairs.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b"), "edits").select(
        F.col("a.id").alias("page_id"), "a.title", F.col("b.id").alias("similar_id"), F.col("b.title").alias("similar_title"), "edits"
    )
