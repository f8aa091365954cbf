"""The operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusrank.llm import (
    credentials,
    lengths,
    line_quality,
    main_text,
    mixing,
    nearest,
    packing,
    phrases,
    repeats,
    simhash,
    top_scores,
    variants,
    warc,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The lower-casing word BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: the place, ids and checksum of each piece."""
    packed = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_path(), capacity=4096, end_id=1)
    return packed.withColumn("ids_crc32", F.crc32("ids"))


def context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document and token totals of the corpus at every context limit."""
    return lengths.length_histogram(lengths.token_lengths(table(spark, data_dir, "documents"), tokenizer_path()))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, repeated or dropped so that every source weighs the same."""
    return mixing.mix_sources(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back, repeated payloads as revisits."""
    return warc.archive_pages(table(spark, data_dir, "pages"), smallest=1000)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts and verdict of every document, and its text without the lines that many others have."""
    judged = line_quality.judge_documents(table(spark, data_dir, "documents"))
    return judged.select("document.doc_id", *judged.columns[2:], "document.text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash over three-word shingles and its group of near-duplicates."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), words_per_shingle=3, most_bits=3)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every vector whose id is divisible by 50."""
    vectors = table(spark, data_dir, "embeddings")
    return top_scores.top_scores(vectors, vectors.where("vec_id % 50 = 0"), k=5, scale=256)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, as counts and spans."""
    return credentials.summarised_secrets(credentials.find_secrets(table(spark, data_dir, "documents")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once."""
    return repeats.remove_repeats(table(spark, data_dir, "documents"), length=400)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every vector whose id is divisible by 20.

    At this factor, 99.9 % of the true neighbours were found among ten thousand random directions of 64 dimensions,
    which are the hardest case for a tree.
    """
    vectors = table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20, factor=4.0)


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 phrases of every language whose words belong together most."""
    return phrases.phrase_table(table(spark, data_dir, "documents"), least=30, covered_percent=80, most=2000)


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the documents with the more frequent spelling that it varies; one word in 97 loses a letter first."""
    documents = table(spark, data_dir, "documents")
    return variants.spelling_variants(documents, shortest=5, least=3, more_frequent=2, one_in=97)
