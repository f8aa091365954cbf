"""Relevance: corpus size, document frequency, IDF, augmented TF and TF-IDF.

The formulas are the project's own, not MLlib's: ``idf = log10(N div df)`` with truncating division and no
smoothing by default, and ``tf = 0.5 + 0.5 * freq / max_freq``. Postings are computed once, each document's together with
its maximum; the per-term document frequency is an aggregate joined back, and the corpus size is a scalar subquery
computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusrank.functions import text as T
from corpusrank.operators.numbering import sequence_number
from corpusrank.operators.profiles import document_term_counts
from corpusrank.session import fresh_dir, materialize
from corpusrank.sources.dump import parse_dump_lines, valid_articles

N_MODES = ("rows", "ids", "tokenized")

# A document on more article rows than this is spread over several tasks.
LINES_PER_PART = 1 << 13


def document_ids(lines: DataFrame) -> DataFrame:
    """Distinct integer ids of non-empty lines whose second field is all digits, whatever their length."""
    parsed = parse_dump_lines(lines.where(F.col("line") != ""))
    return parsed.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()


def document_count(lines: DataFrame) -> DataFrame:
    """Corpus size under three definitions, one row: ``n_rows, n_ids, n_tokenized``.

    ``n_rows`` counts non-empty lines, ``n_ids`` distinct all-digit ids of any non-empty line, and
    ``n_tokenized`` distinct ids of article rows whose body has a term.
    """
    parsed = parse_dump_lines(lines.where(F.col("line") != ""))
    article = (F.col("n_fields") >= 3) & F.col("doc_id").isNotNull()
    has_term = article & (F.size(T.terms(F.col("text"))) > 0)
    return parsed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("doc_id").alias("n_ids"),
        F.count_distinct(F.when(has_term, F.col("doc_id"))).alias("n_tokenized"),
    )


def corpus_size(lines: DataFrame, mode: str = "ids") -> DataFrame:
    """One row, one column ``n_docs``: the corpus size under ``mode`` ('rows', 'ids' or 'tokenized')."""
    if mode == "rows":
        return lines.where(F.col("line") != "").agg(F.count(F.lit(1)).alias("n_docs"))
    if mode == "ids":
        return document_ids(lines).agg(F.count(F.lit(1)).alias("n_docs"))
    if mode == "tokenized":
        articles = valid_articles(lines)
        return (
            articles.where(F.size(T.terms(F.col("text"))) > 0)
            .agg(F.count_distinct("doc_id").alias("n_docs"))
        )
    raise ValueError(f"mode must be one of {N_MODES}")


def document_frequency(postings: DataFrame) -> DataFrame:
    """Number of distinct documents holding each term: ``term, df``."""
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def inverse_document_frequency(df: DataFrame, n_docs: DataFrame, division: str = "integer") -> DataFrame:
    """``term, df, idf`` with ``idf = log10(N div df)`` ('integer') or ``log10(N / df)`` ('real').

    ``n_docs`` is a one-row frame; its value enters as a scalar subquery, computed once.
    """
    n = n_docs.select("n_docs").scalar()
    if division == "integer":
        ratio = ((n - n % F.col("df")) / F.col("df")).cast("double")
    elif division == "real":
        ratio = n / F.col("df")
    else:
        raise ValueError("division must be 'integer' or 'real'")
    return df.select("term", "df", F.log10(ratio).alias("idf"))


def large_documents(articles: DataFrame, lines_per_part: int = LINES_PER_PART) -> DataFrame:
    """Documents on more than ``lines_per_part`` article rows, and how many parts of that size they make: ``doc_id, _parts``.

    They are few, no more than the corpus has such parts, and are broadcast.
    """
    rows = articles.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_lines")).where(F.col("_lines") > lines_per_part)
    parts = rows.select("doc_id", F.ceil(F.col("_lines") / F.lit(lines_per_part)).cast("int").alias("_parts"))
    return F.broadcast(materialize(parts, fresh_dir(articles.sparkSession, "large-documents")))


def document_postings(articles: DataFrame, lines_per_part: int = LINES_PER_PART) -> DataFrame:
    """Term counts of every document, next to its largest: ``doc_id, term, freq, max_freq``.

    A document's texts are brought together before they are cut into terms, as texts are smaller than rows of terms. Only
    the terms of large documents are counted where they lie first.
    """
    large = large_documents(articles, lines_per_part)
    texts = articles.select("doc_id", "text")
    partitions = int(articles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = document_term_counts(texts.join(large, "doc_id", "left_anti").repartition(partitions, "doc_id"))
    spread = document_term_counts(texts.join(large, "doc_id", "left_semi"))
    largest = F.max("freq").over(Window.partitionBy("doc_id"))
    return whole.withColumn("max_freq", largest).unionByName(spread.withColumn("max_freq", largest))


def augmented_tf(postings: DataFrame) -> DataFrame:
    """``doc_id, term, freq, max_freq, tf`` with ``tf = 0.5 + 0.5 * freq / max_freq`` per document.

    ``max_freq`` is worked out where the postings lack it.
    """
    if "max_freq" not in postings.columns:
        postings = postings.join(postings.groupBy("doc_id").agg(F.max("freq").alias("max_freq")), "doc_id")
    return postings.select(
        "doc_id",
        "term",
        "freq",
        "max_freq",
        (F.lit(0.5) + F.lit(0.5) * F.col("freq") / F.col("max_freq")).alias("tf"),
    )


def tfidf_from_postings(postings: DataFrame, n_docs: DataFrame, division: str = "integer") -> DataFrame:
    """TF-IDF of every posting, zero weights kept: ``doc_id, term, freq, tf, df, idf, tfidf``.

    The terms' IDF is written first. So its size is known, and postings stay where they are if it is small.
    """
    tf = augmented_tf(postings)
    idf = inverse_document_frequency(document_frequency(postings), n_docs, division)
    idf = materialize(idf, fresh_dir(postings.sparkSession, "idf"))
    return tf.join(idf, "term").select(
        "doc_id", "term", "freq", "tf", "df", "idf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def tfidf(lines: DataFrame, n_mode: str = "ids", division: str = "integer", written: bool = True) -> DataFrame:
    """TF-IDF over the article rows of raw dump lines, with the corpus size taken under ``n_mode``.

    The postings feed two branches (document frequency and the final join). With
    ``written`` they are computed once and written to the shared work folder, which also cuts the lineage
    back to the raw text; otherwise each branch recomputes them.
    """
    postings = document_postings(valid_articles(lines))
    if written:
        postings = materialize(postings, fresh_dir(lines.sparkSession, "postings"))
    if n_mode == "tokenized":
        n_docs = postings.agg(F.count_distinct("doc_id").alias("n_docs"))
    else:
        n_docs = corpus_size(lines, n_mode)
    return tfidf_from_postings(postings, n_docs, division)


def number_documents(lines: DataFrame) -> DataFrame:
    """Number the distinct all-digit ids 1..N in binary order of their decimal text: ``doc_id, seq``."""
    ids = document_ids(lines).withColumn("_text", F.col("doc_id").cast("string"))
    return sequence_number(ids, ["_text"]).select("doc_id", "seq")


def top_terms(weights: DataFrame, k: int = 5, precision: int = 9) -> DataFrame:
    """The ``k`` heaviest terms of each document: ``doc_id, rank, term, tfidf``.

    Weights are compared rounded to ``precision`` places, ties broken by term. The window keeps at most
    ``k`` rows per document in each task before the shuffle, so a large document costs ``k`` rows.
    """
    order = Window.partitionBy("doc_id").orderBy(F.desc(F.round("tfidf", precision)), F.asc("term"))
    return (
        weights.select("doc_id", "term", "tfidf")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("doc_id", F.col("rank").cast("int").alias("rank"), "term", "tfidf")
    )
