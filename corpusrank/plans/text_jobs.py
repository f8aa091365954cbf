"""Text jobs over a data folder's dump lines: parsing, word profiles, TF-IDF, summaries and sketches.

Every function takes a session and a data folder (see :mod:`corpusrank.plans.tables`) and returns a
DataFrame. Jobs that export files write them to ``out``, by default a fresh folder below the shared work folder,
and return the rows read back from what they wrote, in the order of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from corpusrank.operators import phrase_index, profiles, relevance, similarity, sketches, summary, topics
from corpusrank.plans.tables import dump_lines
from corpusrank.session import fresh_dir, materialize
from corpusrank.sources import dump
from corpusrank.sources.delimited import DASH, EQUALS, TAB, read_delimited, write_delimited
from corpusrank.sources.exports import read_shards, write_document_shards, write_sorted_shards
from corpusrank.sources.tables import newest_version


def _articles(spark: SparkSession, data_dir: str, exact: bool = False) -> DataFrame:
    return dump.valid_articles(dump_lines(spark, data_dir), exact=exact)


# ---------------------------------------------------------------- parsing


def read_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dump.read_articles(dump_lines(spark, data_dir))


def valid_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _articles(spark, data_dir).select("line_id", "doc_id", "title", "text")


def valid_articles_exact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _articles(spark, data_dir, exact=True).select("line_id", "doc_id", "title", "text")


def raw_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.raw_tokens(dump_lines(spark, data_dir))


def tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.tokens(_articles(spark, data_dir))


def sentences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.sentences(_articles(spark, data_dir))


# ---------------------------------------------------------------- word profiles


def vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.vocabulary(_articles(spark, data_dir))


def corpus_term_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.corpus_term_counts(_articles(spark, data_dir))


def document_term_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.document_term_counts(_articles(spark, data_dir))


def bigram_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.ngram_counts(_articles(spark, data_dir), n=2)


def document_bigram_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.ngram_counts(_articles(spark, data_dir), n=2, per_document=True)


def trigram_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus frequency of each run of three adjacent terms within a line."""
    return profiles.ngram_counts(_articles(spark, data_dir), n=3)


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which adjacent terms belong together."""
    return profiles.collocations(_articles(spark, data_dir))


def document_lengths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length of each article in terms and sentences."""
    return profiles.document_lengths(_articles(spark, data_dir))


def article_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captures of each article in order, with the terms added and removed."""
    return profiles.revisions(_articles(spark, data_dir))


def raw_word_count_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Count raw tokens of every dump line and write them as 'token TAB freq' lines."""
    counts = profiles.word_count(dump_lines(spark, data_dir), text_col="line")
    out = out or fresh_dir(spark, "raw_word_count")
    write_delimited(counts, out, ["token", "freq"])
    schema = StructType([StructField("token", StringType()), StructField("freq", LongType())])
    return read_delimited(spark, out, schema)


def vocabulary_profile_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The vocabulary in five first-character shards, each written as its own sorted file set."""
    vocab = profiles.vocabulary(_articles(spark, data_dir))
    sharded = vocab.withColumn("shard", profiles.vocabulary_shard(F.col("term")))
    out = out or fresh_dir(spark, "vocabulary_profile")
    write_sorted_shards(sharded, out, "shard", [F.col("term")], ["term"])
    return read_shards(spark, out, "shard").select("shard", F.col("value").alias("term")).orderBy("shard", "term")


def document_profile_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Postings by id, most frequent term first, written as 'doc_id TAB term TAB freq' in that order."""
    postings = profiles.document_term_counts(_articles(spark, data_dir))
    ordered = postings.orderBy("doc_id", F.desc("freq"), "term")
    out = out or fresh_dir(spark, "document_profile")
    write_delimited(ordered, out, ["doc_id", "term", "freq"])
    schema = StructType(
        [StructField("doc_id", LongType()), StructField("term", StringType()), StructField("freq", LongType())]
    )
    return read_delimited(spark, out, schema).orderBy("doc_id", F.desc("freq"), "term")


def corpus_profile_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """All terms by frequency descending, written as 'term TAB freq' in one global order."""
    counts = profiles.corpus_term_counts(_articles(spark, data_dir))
    out = out or fresh_dir(spark, "corpus_profile")
    write_delimited(counts.orderBy(F.desc("freq"), "term"), out, ["term", "freq"])
    schema = StructType([StructField("term", StringType()), StructField("freq", LongType())])
    return read_delimited(spark, out, schema).orderBy(F.desc("freq"), "term")


def frequency_bands_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Corpus counts in six frequency bands, each band written as its own ordered file set."""
    counts = profiles.corpus_term_counts(_articles(spark, data_dir))
    banded = counts.withColumn("band", profiles.frequency_band(F.col("freq")).cast("int"))
    out = out or fresh_dir(spark, "frequency_bands")
    write_sorted_shards(banded, out, "band", [F.desc("freq"), F.col("term")], ["term", "freq"])
    parts = F.split(F.col("value"), TAB, -1)
    return read_shards(spark, out, "band").select(
        "band", F.get(parts, 0).alias("term"), F.get(parts, 1).cast("bigint").alias("freq")
    ).orderBy("band", F.desc("freq"), "term")


def document_shards_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Postings in 20 document shards, each document whole in one shard, written in order."""
    postings = profiles.document_term_counts(_articles(spark, data_dir))
    out = out or fresh_dir(spark, "document_shards")
    write_document_shards(postings, out, n=20)
    parts = F.split(F.col("value"), TAB, -1)
    return read_shards(spark, out, "shard").select(
        "shard",
        F.get(parts, 0).cast("bigint").alias("doc_id"),
        F.get(parts, 1).alias("term"),
        F.get(parts, 2).cast("bigint").alias("freq"),
    ).orderBy("shard", "doc_id", F.desc("freq"), "term")


# ---------------------------------------------------------------- relevance


def document_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return relevance.document_count(dump_lines(spark, data_dir))


def number_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return relevance.number_documents(dump_lines(spark, data_dir))


def document_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return relevance.document_frequency(profiles.document_term_counts(_articles(spark, data_dir)))


def _idf(spark: SparkSession, data_dir: str, division: str) -> DataFrame:
    lines = dump_lines(spark, data_dir)
    df = relevance.document_frequency(profiles.document_term_counts(dump.valid_articles(lines)))
    return relevance.inverse_document_frequency(df, relevance.corpus_size(lines, "ids"), division)


def idf_integer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _idf(spark, data_dir, "integer")


def idf_real_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _idf(spark, data_dir, "real")


def augmented_tf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return relevance.augmented_tf(profiles.document_term_counts(_articles(spark, data_dir)))


def tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return relevance.tfidf(dump_lines(spark, data_dir), n_mode="ids", division="integer")


def similar_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar other articles of each article, by the weighted terms they share."""
    return similarity.similar_articles(tfidf_job(spark, data_dir), k=10)


def latent_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten main themes of the corpus, as weights of all terms."""
    return topics.latent_topics(tfidf_job(spark, data_dir), k=10)


def tfidf_real_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return relevance.tfidf(dump_lines(spark, data_dir), n_mode="ids", division="real")


def _tfidf_table(spark: SparkSession, data_dir: str, n_mode: str, name: str, out: str | None) -> tuple[DataFrame, str]:
    out = out or fresh_dir(spark, name)
    table = materialize(relevance.tfidf(dump_lines(spark, data_dir), n_mode=n_mode), f"{out}/table")
    return table, out


def tfidf_by_line_count_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """TF-IDF with the number of non-empty lines as corpus size; writes the TF and TF-IDF tables."""
    table, out = _tfidf_table(spark, data_dir, "rows", "tfidf_by_line_count", out)
    write_delimited(table, f"{out}/tf", ["doc_id", "freq", "tf", "term"], TAB)
    write_delimited(table, f"{out}/tfidf", ["doc_id", "freq", "tf", "tfidf", "term"], DASH)
    return table


def tfidf_by_distinct_ids_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """TF-IDF with the number of distinct ids as corpus size; writes the TF and TF-IDF tables."""
    table, out = _tfidf_table(spark, data_dir, "ids", "tfidf_by_distinct_ids", out)
    write_delimited(table, f"{out}/tf", ["doc_id", "freq", "tf", "term"], TAB)
    write_delimited(table, f"{out}/tfidf", ["doc_id", "freq", "tf", "tfidf", "term"], EQUALS)
    return table


def tfidf_by_tokenized_docs_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Three-stage TF-IDF whose corpus size counts ids with a term; the TF-IDF file set is in nine term
    shards."""
    table, out = _tfidf_table(spark, data_dir, "tokenized", "tfidf_by_tokenized_docs", out)
    table = table.withColumn("shard", profiles.term_shard_nine(F.col("term")).cast("int"))
    write_delimited(table, f"{out}/counts", ["doc_id", "term", "freq"], TAB)
    write_delimited(table, f"{out}/tf", ["doc_id", "term", "tf"], TAB)
    write_sorted_shards(table, f"{out}/tfidf", "shard", [F.col("term"), F.col("doc_id")], ["doc_id", "term", "tfidf"])
    return table


TFIDF_TEXT_SCHEMA = StructType(
    [StructField("doc_id", LongType()), StructField("term", StringType()), StructField("tfidf", DoubleType())]
)


def write_tfidf_text(spark: SparkSession, data_dir: str, path: str, overwrite: bool = False) -> None:
    """Write the TF-IDF table as 'doc_id TAB term TAB tfidf' lines."""
    weights = relevance.tfidf(dump_lines(spark, data_dir))
    write_delimited(weights, path, ["doc_id", "term", "tfidf"], TAB, overwrite=overwrite)


def tfidf_text_export_job(
    spark: SparkSession, data_dir: str, out: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Export the TF-IDF table as text and return the lines; with ``overwrite``, an existing export gets a new version."""
    out = out or fresh_dir(spark, "tfidf_text_export")
    write_tfidf_text(spark, data_dir, out, overwrite)
    return spark.read.text(newest_version(spark, out)).select(F.col("value").alias("line"))


def read_tfidf_text(spark: SparkSession, path: str) -> DataFrame:
    """Reload a 'doc_id TAB term TAB tfidf' export as typed rows."""
    return read_delimited(spark, path, TFIDF_TEXT_SCHEMA)


def top_terms_per_document_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return relevance.top_terms(relevance.tfidf(dump_lines(spark, data_dir)), k=5)


def phrase_search_job(
    spark: SparkSession, data_dir: str, phrases: tuple[str, ...] = ("a o", "En de", "o, a en", "ka"), k: int = 10
) -> DataFrame:
    """Index all articles and find the ten best for each phrase through the stored index."""
    lines = dump_lines(spark, data_dir)
    index = fresh_dir(spark, "phrase-index")
    phrase_index.write_phrase_index(dump.valid_articles(lines), relevance.corpus_size(lines, "ids"), index)
    return phrase_index.search_phrases(spark, index, list(phrases), k)


# ---------------------------------------------------------------- sentences and summaries


def _weighted_articles(spark: SparkSession, data_dir: str, n_mode: str) -> tuple[DataFrame, DataFrame]:
    """Article rows (``line_id, doc_id, text``) and their term weights, from one pass over the raw dump.

    The parsed lines are written first; postings, corpus size, sentences and texts read the columns they need from there.
    """
    parsed = dump.parse_dump_lines(dump_lines(spark, data_dir).where(F.col("line") != ""))
    text = F.when(F.col("doc_id").isNotNull(), F.col("text"))
    parsed = materialize(parsed.select("line_id", "doc_id", text.alias("text")), fresh_dir(spark, "parsed-dump"))
    articles = parsed.where("text IS NOT NULL")
    postings = materialize(relevance.document_postings(articles), fresh_dir(spark, "postings"))
    size = F.count_distinct("doc_id") if n_mode == "ids" else F.count(F.lit(1))
    weights = relevance.tfidf_from_postings(postings, parsed.agg(size.alias("n_docs")))
    return articles, weights.select("doc_id", "term", "tfidf")


def sentence_term_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.sentence_term_weights(*_weighted_articles(spark, data_dir, "ids"))


def document_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.document_weights(*_weighted_articles(spark, data_dir, "ids"))


def _scores(spark: SparkSession, data_dir: str, scoring: str, n_mode: str) -> DataFrame:
    return summary.sentence_scores(*_weighted_articles(spark, data_dir, n_mode), scoring)


def sentence_scores_top5_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir, "top5", "rows").select("line_id", "doc_id", "pos", "score")


def sentence_scores_top3_distinct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(spark, data_dir, "top3_distinct", "ids").select("line_id", "doc_id", "pos", "score")


def top_sentences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.top_sentences(_scores(spark, data_dir, "top5", "rows"), k=3)


def _summaries(spark: SparkSession, data_dir: str, scoring: str, ties: str, n_mode: str, name: str, out: str | None) -> DataFrame:
    result = summary.summarize(*_weighted_articles(spark, data_dir, n_mode), 3, scoring, ties)
    out = out or fresh_dir(spark, name)
    table = materialize(result, f"{out}/table")
    write_delimited(table, f"{out}/summaries", ["doc_id", "summary"], TAB, escape=True)
    return table


def article_summaries_top5_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Three-sentence summaries under five-heaviest-term scoring; writes 'doc_id TAB summary' lines."""
    return _summaries(spark, data_dir, "top5", "collapse", "rows", "article_summaries_top5", out)


def article_summaries_top3_distinct_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Three-sentence summaries under three-largest-distinct-weight scoring; writes 'doc_id TAB summary'."""
    return _summaries(spark, data_dir, "top3_distinct", "collapse", "ids", "article_summaries_top3_distinct", out)


def article_summaries_keep_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summarize(*_weighted_articles(spark, data_dir, "rows"), 3, "top5", "keep")


# ---------------------------------------------------------------- sketches


def approx_vocabulary_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_vocabulary_size(_articles(spark, data_dir))


def heavy_terms_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_terms(_articles(spark, data_dir), share=0.001)
