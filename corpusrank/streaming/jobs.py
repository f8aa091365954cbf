"""Structured Streaming jobs over dump and link lines arriving as files.

Each job reads a folder of Parquet files as a stream, keeps its progress in a checkpoint folder, and writes
every micro-batch into a batch log (see :mod:`corpusrank.sources.tables`) or merges it into a table, so a stop and
restart neither loses nor double-counts a row. Running aggregates are kept in Spark's state store and emitted in update
mode as absolute values; writing an absolute value again is harmless, so a retried batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpusrank.operators.bursts import daily_term_counts, term_bursts
from corpusrank.operators.graph import merge_adjacency
from corpusrank.operators.profiles import corpus_term_counts
from corpusrank.operators.quality import dump_line_quarantine
from corpusrank.sources.current_articles import merge_current_articles, read_current_articles
from corpusrank.sources.dump import valid_articles
from corpusrank.sources.links import read_adjacency
from corpusrank.sources.tables import append_batch, read_batches, read_snapshot, write_snapshot

COUNTS_SCHEMA = "term string, freq bigint, _batch bigint"
DAILY_COUNTS_SCHEMA = "day date, term string, freq bigint"
BURSTS_SCHEMA = "day date, term string, freq bigint, earlier_freq bigint"
ARTICLES_SCHEMA = "doc_id bigint, line_id bigint, title string, text string, fetched_at timestamp"
VALID_SCHEMA = "line_id bigint, doc_id bigint, title string, text string"
QUARANTINE_SCHEMA = "line_id bigint, dump_file string, line_no bigint, reason string"
ADJACENCY_SCHEMA = "src bigint, dsts array<bigint>"


def _source(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_corpus_term_counts(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep running corpus term counts of the dump lines arriving in ``source``."""
    counts = corpus_term_counts(valid_articles(_source(spark, source, schema, files_per_batch)))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.withColumn("_batch", F.lit(batch_id).cast("bigint")), table, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_corpus_term_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current counts: per term, the value of the latest batch that updated it."""
    rows = read_batches(spark, table, COUNTS_SCHEMA)
    return rows.groupBy("term").agg(F.max_by("freq", "_batch").alias("freq"))


def stream_term_bursts(
    spark: SparkSession, source: str, schema: StructType, counts_table: str, bursts_table: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep the table of term bursts up to date as dump lines arrive.

    The counts of each day and term only grow, so of several batches that wrote one the largest is current. A late line
    can turn any later day's terms into bursts or back; every batch therefore derives the bursts anew from the counts, not
    from the texts, and writes them as the next version of their table. There is no watermark: however late a line is, it
    counts on its own day.
    """
    counts = daily_term_counts(valid_articles(_source(spark, source, schema, files_per_batch)))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, counts_table, batch_id)
        written = read_batches(batch.sparkSession, counts_table, DAILY_COUNTS_SCHEMA)
        current = written.groupBy("day", "term").agg(F.max("freq").alias("freq"))
        write_snapshot(term_bursts(current), bursts_table)

    _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def read_term_bursts(spark: SparkSession, table: str) -> DataFrame:
    """The bursts over all batches written so far."""
    bursts = read_snapshot(spark, table)
    return spark.createDataFrame([], BURSTS_SCHEMA) if bursts is None else bursts


def stream_current_articles(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Upsert each batch into the current-articles table; late captures never win, and a retried batch changes nothing."""
    lines = _source(spark, source, schema, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_current_articles(valid_articles(batch), table)

    _run(lines.writeStream.foreachBatch(write), checkpoint)


def read_articles(spark: SparkSession, table: str) -> DataFrame:
    """The latest capture of each article over all batches written so far."""
    articles = read_current_articles(spark, table)
    return spark.createDataFrame([], ARTICLES_SCHEMA) if articles is None else articles


def stream_dump_quarantine(
    spark: SparkSession, source: str, schema: StructType, articles_table: str, quarantine_table: str,
    checkpoint: str, files_per_batch: int | None = None,
) -> None:
    """Send every arriving non-empty line to the article log or the quarantine log, each exactly once."""
    lines = _source(spark, source, schema, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            append_batch(valid_articles(batch).select("line_id", "doc_id", "title", "text"), articles_table, batch_id)
            append_batch(dump_line_quarantine(batch), quarantine_table, batch_id)
        finally:
            batch.unpersist()

    _run(lines.writeStream.foreachBatch(write), checkpoint)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, QUARANTINE_SCHEMA)


def read_valid_articles(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table, VALID_SCHEMA)


def stream_adjacency_merge(
    spark: SparkSession, source: str, schema: StructType, table: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep merged link lists up to date as link lines arrive.

    The state holds each distinct parsed line once, so a line repeated in a later batch is not written again, and a
    source with very many lines is spread over all tasks.
    """
    lines = read_adjacency(_source(spark, source, schema, files_per_batch)).select("src", "dsts").dropDuplicates()

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table, batch_id)

    _run(lines.writeStream.foreachBatch(write), checkpoint)


def read_adjacency_merge(spark: SparkSession, table: str) -> DataFrame:
    """The merged lists of all lines written so far, sources without targets left out."""
    return merge_adjacency(read_batches(spark, table, ADJACENCY_SCHEMA))
