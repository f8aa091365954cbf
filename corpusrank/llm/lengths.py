"""Exact token counts of a corpus for every context limit, from one histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusrank.llm.tokens import encoder
from corpusrank.session import fresh_dir, materialize

LENGTHS_PER_BAND = 4096


def token_lengths(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """The number of tokens of each document as ``tokens``; a null text has none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_path).encode
        for batch in batches:
            yield pd.DataFrame({"tokens": [len(ids) // 4 for ids in encode(batch["text"].tolist())]}, dtype="int64")

    return documents.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(count, "tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Answers for every context limit at which something changes: one row per length that occurs.

    ``context_limit``: the length; ``documents``: documents of exactly that length; ``documents_within`` and
    ``documents_over``: those that fit and those cut off; ``tokens_within``: tokens of those that fit;
    ``tokens_kept``: tokens left when every document is truncated to the limit; ``tokens_lost``: the rest;
    ``share_within``: the share of documents that fit, so the first row at or above q is the q-quantile.
    A limit between two rows has the counts of the row below it, and keeps ``documents_over`` more tokens for
    each step. An empty table gives no rows.

    Sums over longer documents are taken in bands of lengths: within each band, and over the bands' totals, so
    no task holds the whole histogram.
    """
    histogram = lengths.groupBy("tokens").agg(F.count("*").alias("documents"))
    histogram = materialize(histogram, fresh_dir(lengths.sparkSession, "length-histogram"))
    banded = histogram.withColumn("band", F.floor(F.col("tokens") / LENGTHS_PER_BAND))
    bands = banded.groupBy("band").agg(
        F.sum("documents").alias("n"), F.sum(F.col("documents") * F.col("tokens")).alias("t")
    )
    longer_bands = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    bands = bands.select(
        "band",
        F.coalesce(F.sum("n").over(longer_bands), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("t").over(longer_bands), F.lit(0)).alias("t_above"),
        F.sum("n").over(everything).alias("n_all"),
        F.sum("t").over(everything).alias("t_all"),
    )
    longer = Window.partitionBy("band").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("n_above")
    tokens_over = F.coalesce(F.sum(F.col("documents") * F.col("tokens")).over(longer), F.lit(0)) + F.col("t_above")
    summed = banded.join(bands, "band").select(
        "*", over.alias("documents_over"), tokens_over.alias("tokens_over")
    )
    kept = F.col("t_all") - F.col("tokens_over") + F.col("documents_over") * F.col("tokens")
    return summed.select(
        F.col("tokens").alias("context_limit"),
        "documents",
        (F.col("n_all") - F.col("documents_over")).alias("documents_within"),
        "documents_over",
        (F.col("t_all") - F.col("tokens_over")).alias("tokens_within"),
        kept.alias("tokens_kept"),
        (F.col("t_all") - kept).alias("tokens_lost"),
        ((F.col("n_all") - F.col("documents_over")) / F.col("n_all")).alias("share_within"),
    )
