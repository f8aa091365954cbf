"""Streaming jobs run to completion over a landing folder of Parquet files.

Each function processes every file present in ``source`` (all at once, or in batches of ``files_per_batch`` files),
keeps its checkpoint and result log in ``state`` (a fresh folder in the shared work folder by default),
and returns the result table. Calling it again with the same ``state`` after more files have landed
continues from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusrank.session import fresh_dir
from corpusrank.streaming import jobs

DUMP_LINES_SCHEMA = "line_id bigint, dump_file string, line_no bigint, line string, fetched_at timestamp"
LINK_LINES_SCHEMA = "line_id bigint, line string"


def corpus_term_counts_stream(
    spark: SparkSession, source: str, state: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    state = state or fresh_dir(spark, "streaming_corpus_term_counts")
    jobs.stream_corpus_term_counts(
        spark, source, DUMP_LINES_SCHEMA, f"{state}/counts", f"{state}/checkpoint", files_per_batch
    )
    return jobs.read_corpus_term_counts(spark, f"{state}/counts")


def term_bursts_stream(
    spark: SparkSession, source: str, state: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    state = state or fresh_dir(spark, "streaming_term_bursts")
    jobs.stream_term_bursts(
        spark, source, DUMP_LINES_SCHEMA, f"{state}/counts", f"{state}/bursts", f"{state}/checkpoint", files_per_batch
    )
    return jobs.read_term_bursts(spark, f"{state}/bursts")


def current_articles_stream(
    spark: SparkSession, source: str, state: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    state = state or fresh_dir(spark, "streaming_current_articles")
    jobs.stream_current_articles(
        spark, source, DUMP_LINES_SCHEMA, f"{state}/articles", f"{state}/checkpoint", files_per_batch
    )
    return jobs.read_articles(spark, f"{state}/articles")


def dump_quarantine_stream(
    spark: SparkSession, source: str, state: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Returns the quarantine; the article rows are in ``state``/articles (see ``valid_articles_of``)."""
    state = state or fresh_dir(spark, "streaming_dump_quarantine")
    jobs.stream_dump_quarantine(
        spark, source, DUMP_LINES_SCHEMA, f"{state}/articles", f"{state}/quarantine", f"{state}/checkpoint",
        files_per_batch,
    )
    return jobs.read_quarantine(spark, f"{state}/quarantine")


def valid_articles_of(spark: SparkSession, state: str) -> DataFrame:
    return jobs.read_valid_articles(spark, f"{state}/articles")


def adjacency_merge_stream(
    spark: SparkSession, source: str, state: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    state = state or fresh_dir(spark, "streaming_adjacency_merge")
    jobs.stream_adjacency_merge(
        spark, source, LINK_LINES_SCHEMA, f"{state}/lists", f"{state}/checkpoint", files_per_batch
    )
    return jobs.read_adjacency_merge(spark, f"{state}/lists")
