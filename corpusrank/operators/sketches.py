"""One-pass estimates with bounded memory: vocabulary size and heavy terms.

Every task builds a sketch. The sketches are merged in groups of tasks and the groups' sketches at the end, so the last
task receives a fixed number of them however large the corpus is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusrank.functions import text as T

# HyperLogLog precision: 2^17 registers give a relative standard error of about 0.3%, for a bound of 2%.
HLL_LG_K = 17

# Frequent-items sketch capacity. Its error is at most about 3.5 / capacity of all occurrences, which keeps a term at
# 0.09% of all occurrences within 0.8% of its count.
HEAVY_TRACKED = 500_000

GROUPS = 64


def _occurrences(articles: DataFrame) -> DataFrame:
    """``term`` of every occurrence, and the group of the task that read it."""
    terms = articles.select(F.explode(T.terms(F.col("text"))).alias("term"))
    return terms.withColumn("_group", F.pmod(F.spark_partition_id(), F.lit(GROUPS)))


def approx_vocabulary_size(articles: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row, ``approx_terms``: a HyperLogLog estimate of the number of distinct terms."""
    groups = _occurrences(articles).groupBy("_group").agg(F.hll_sketch_agg("term", lg_k).alias("_sketch"))
    estimate = F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_sketch")), F.lit(0))
    return groups.agg(estimate.cast("double").alias("approx_terms"))


def heavy_terms(
    articles: DataFrame, share: float = 0.001, slack: float = 0.05, tracked: int = HEAVY_TRACKED
) -> DataFrame:
    """Terms making up at least ``share`` of all occurrences, with approximate counts: ``term, approx_freq``.

    A term is reported when its estimate reaches ``share * (1 - slack)`` of the total, which keeps every term at
    ``share`` or above and no term below ``share * (1 - 2 * slack)``, given the sketch's error bound. No more terms
    than fit above that lower bound can be reported.
    """
    most_reported = int(1 / (share * (1 - 2 * slack))) + 1
    groups = _occurrences(articles).groupBy("_group").agg(
        F.expr(f"approx_top_k_accumulate(term, {tracked})").alias("_sketch"), F.count(F.lit(1)).alias("_n")
    )
    merged = groups.agg(F.expr(f"approx_top_k_combine(_sketch, {tracked})").alias("_sketch"), F.sum("_n").alias("_total"))
    top = merged.select(F.expr(f"approx_top_k_estimate(_sketch, {most_reported})").alias("_top"), "_total")
    return (
        top.select(F.explode("_top").alias("_item"), "_total")
        .where(F.col("_item.count") >= F.lit(share * (1 - slack)) * F.col("_total"))
        .select(F.col("_item.item").alias("term"), F.col("_item.count").cast("double").alias("approx_freq"))
    )
