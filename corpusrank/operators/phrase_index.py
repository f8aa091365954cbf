"""Exact phrase search through a stored index of term positions.

The index holds one row for each term of each article row, with all its positions, ordered by term. A search reads only
the parts of the files whose range of terms holds one that it asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusrank.functions import text as T
from corpusrank.operators.relevance import document_postings


def term_positions(articles: DataFrame) -> DataFrame:
    """The places of each term in each article row, ordered by term: ``term, line_id, doc_id, places``.

    Terms are shuffled once: in the order of the index, all places of a term in a row already lie together.
    """
    places = articles.select("line_id", "doc_id", F.posexplode(T.terms(F.col("text"))).alias("place", "term"))
    positions = places.repartitionByRange("term", "line_id").groupBy("term", "line_id", "doc_id").agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )
    return positions.sortWithinPartitions("term", "line_id")


def write_phrase_index(articles: DataFrame, n_docs: DataFrame, path: str) -> None:
    """Index articles (``line_id, doc_id, text``) below ``path``; ``n_docs`` has the corpus size as its one row.

    A term with very many rows is spread over several files, as these are cut by term and article row.
    """
    term_positions(articles).write.parquet(f"{path}/positions")
    document_postings(articles).groupBy("doc_id").agg(F.max("max_freq").alias("max_freq")).write.parquet(f"{path}/documents")
    n_docs.write.parquet(f"{path}/size")


def _common_starts(found: Column) -> Column:
    """Where a phrase begins: the places of all its terms, each less its own place in the phrase, have these in common."""
    starts = F.transform(found, lambda f: F.transform(f["places"], lambda place: place - f["at"]))
    return F.aggregate(F.slice(starts, 2, F.size(starts)), F.get(starts, 0), F.array_intersect)


def search_phrases(spark: SparkSession, path: str, phrases: list[str], k: int = 10, precision: int = 9) -> DataFrame:
    """The ``k`` best articles for each phrase: ``phrase, rank, doc_id, matches, score``.

    A phrase matches where its terms follow one another in one article row; case and punctuation don't matter. An article's
    score is the augmented TF of its matches times the IDF of the phrase, as for a single term. Equal scores, rounded to
    ``precision`` places, are ranked by id. Phrases without terms find nothing.
    """
    asked = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", T.terms(F.col("phrase")).alias("terms")).where(F.size("terms") > 0)
    # The caller's phrases are few; their terms become a filter that the scan can use to skip files.
    terms = sorted({term for row in asked.collect() for term in row.terms})
    postings = spark.read.parquet(f"{path}/positions").where(F.col("term").isin(terms))
    wanted = asked.select("phrase", F.size("terms").alias("n_terms"), F.posexplode("terms").alias("at", "term"))
    found = postings.join(F.broadcast(wanted), "term").groupBy("phrase", "n_terms", "line_id", "doc_id").agg(
        F.collect_list(F.struct("at", "places")).alias("found")
    )
    matched = found.where(F.size("found") == F.col("n_terms")).select(
        "phrase", "doc_id", F.size(_common_starts(F.col("found"))).alias("matches")
    )
    matched = matched.where("matches > 0").groupBy("phrase", "doc_id").agg(F.sum("matches").alias("matches"))
    documents = spark.read.parquet(f"{path}/documents")
    n_docs = spark.read.parquet(f"{path}/size").select("n_docs").scalar()
    frequency = matched.groupBy("phrase").agg(F.count("*").alias("df"))
    tf = F.lit(0.5) + F.lit(0.5) * F.col("matches") / F.col("max_freq")
    idf = F.log10(((n_docs - n_docs % F.col("df")) / F.col("df")).cast("double"))
    scored = matched.join(documents, "doc_id").join(F.broadcast(frequency), "phrase").withColumn("score", tf * idf)
    best = Window.partitionBy("phrase").orderBy(F.desc(F.round("score", precision)), "doc_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "phrase", "rank", "doc_id", "matches", "score"
    )
