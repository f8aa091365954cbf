"""From raw documents to packed training sequences: quality rules, near-duplicates, secrets, mixing, packing.

``run(spark, data_dir)`` applies the stages to ``documents.parquet`` of a data folder. Every stage is written to the work
folder before the next one reads it, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusrank.llm import credentials, line_quality, mixing, packing, queries, simhash
from corpusrank.session import fresh_dir, materialize


def _chosen(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is among ``ids``; a null id matches a null id."""
    ids = ids.select(F.col("doc_id").alias("chosen_id"))
    return documents.join(ids, documents["doc_id"].eqNullSafe(ids["chosen_id"]), "left_semi")


def quality_rules(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that many others have, and documents that are too short, too repetitive, or little but such lines.

    ``n_chars`` follows the text. A null text has no words and goes; repeated rows are judged alike; an empty table stays
    empty.
    """
    kept = line_quality.judge_documents(documents).where("kept")
    shortened = F.col("n_words_left") < F.col("n_words")
    n_chars = F.when(shortened, F.length("document.text").cast("bigint")).otherwise(F.col("document.n_chars"))
    return kept.select(F.col("document").withField("n_chars", n_chars).alias("document")).select("document.*")


def near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Texts that are null or empty are one group. Ids name documents: rows that share one stay or go together.
    """
    groups = simhash.near_duplicates(documents, words_per_shingle=3, most_bits=3)
    return _chosen(documents, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def secret_scan(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in a text by its kind; ``n_chars`` follows the text. All documents stay.

    A null text stays null. Rows with the same id are told apart by their texts.
    """
    found = credentials.find_secrets(documents).where(F.size("found") > 0).dropDuplicates(["doc_id", "text_hash"])
    found = found.select(F.col("doc_id").alias("found_id"), "text_hash", "found")
    same = documents["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(documents["text"]) == found["text_hash"])
    joined = documents.join(found, same, "left").withColumn("text", F.coalesce(credentials.masked(F.col("text"), F.col("found")), "text"))
    n_chars = F.when(F.col("found").isNotNull(), F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return joined.withColumn("n_chars", n_chars).select(*documents.columns)


def source_mix(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that all sources weigh the same, in a shuffled order. A null source is one source."""
    return mixing.mix_sources(documents)


def packed(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in training sequences of 4096 tokens; a null text is its end token alone."""
    return packing.pack_documents(documents, queries.tokenizer_path(), capacity=4096, end_id=1)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("secret_scan", secret_scan),
    ("source_mix", source_mix),
    ("packed", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    documents = queries.table(spark, data_dir, "documents")
    folder = fresh_dir(spark, "pipeline")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, data_dir), f"{folder}/{name}")
    return documents
