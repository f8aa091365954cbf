"""Word profiles: raw word counts, normalised terms, vocabularies, corpus and per-document counts.

Counting is ``groupBy().count()``, which Spark splits into a partial aggregate before the shuffle and a
final one after it, so a hot term or a page captured on many lines costs one row per task, not one row per
occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusrank.functions import text as T
from corpusrank.operators.numbering import sequence_number
from corpusrank.session import fresh_dir, materialize


def raw_tokens(lines: DataFrame, text_col: str = "line", key: str = "line_id") -> DataFrame:
    """One row per whitespace token of each line: ``key, pos, token``; case and punctuation kept."""
    return lines.select(key, F.posexplode(T.raw_tokens(F.col(text_col))).alias("pos", "token"))


def word_count(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of every raw token: ``token, freq``."""
    tokens = lines.select(F.explode(T.raw_tokens(F.col(text_col))).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("freq"))


def tokens(articles: DataFrame) -> DataFrame:
    """One row per normalised term occurrence: ``line_id, doc_id, pos, term``."""
    return articles.select("line_id", "doc_id", F.posexplode(T.terms(F.col("text"))).alias("pos", "term"))


def vocabulary(articles: DataFrame) -> DataFrame:
    """The distinct normalised terms: ``term``."""
    return articles.select(F.explode(T.terms(F.col("text"))).alias("term")).distinct()


def corpus_term_counts(articles: DataFrame) -> DataFrame:
    """Occurrences of every term over all article rows: ``term, freq``."""
    occurrences = articles.select(F.explode(T.terms(F.col("text"))).alias("term"))
    return occurrences.groupBy("term").agg(F.count(F.lit(1)).alias("freq"))


def document_term_counts(articles: DataFrame) -> DataFrame:
    """Occurrences of every term per article id, summed over all lines of the id: ``doc_id, term, freq``."""
    occurrences = articles.select("doc_id", F.explode(T.terms(F.col("text"))).alias("term"))
    return occurrences.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("freq"))


def ngram_counts(articles: DataFrame, n: int = 2, per_document: bool = False) -> DataFrame:
    """Occurrences of runs of ``n`` adjacent terms within one line, joined by single spaces.

    Runs never cross lines. ``per_document`` counts per article id: ``doc_id, ngram, freq``; otherwise
    over the corpus: ``ngram, freq``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    keys = ["doc_id"] if per_document else []
    words = articles.select(*keys, T.terms(F.col("text")).alias("_words"))
    occurrences = words.select(*keys, F.explode(T.ngrams(F.col("_words"), n)).alias("ngram"))
    return occurrences.groupBy(*keys, "ngram").agg(F.count(F.lit(1)).alias("freq"))


def vocabulary_shard(term: Column) -> Column:
    """Five first-character shards: 0 for a-d, 1 for e-k, 2 for l-p, 3 for q-z, 4 for anything else."""
    first = F.substring(term, 1, 1)
    return (
        F.when(first.between("a", "d"), 0)
        .when(first.between("e", "k"), 1)
        .when(first.between("l", "p"), 2)
        .when(first.between("q", "z"), 3)
        .otherwise(4)
    )


def term_shard_nine(term: Column) -> Column:
    """Nine first-character shards: 0 for a digit or a-c, then d-f, g-i, j-l, m-o, p-r, s-u, v-x, y-z."""
    first = F.substring(term, 1, 1)
    return (
        F.when(first.between("0", "9") | first.between("a", "c"), 0)
        .when(first.between("d", "f"), 1)
        .when(first.between("g", "i"), 2)
        .when(first.between("j", "l"), 3)
        .when(first.between("m", "o"), 4)
        .when(first.between("p", "r"), 5)
        .when(first.between("s", "u"), 6)
        .when(first.between("v", "x"), 7)
        .otherwise(8)
    )


def frequency_band(freq: Column) -> Column:
    """Six bands with inclusive upper bounds: above 10000, 100, 10, 5 and 3, and the rest."""
    return (
        F.when(freq > 10000, 0)
        .when(freq > 100, 1)
        .when(freq > 10, 2)
        .when(freq > 5, 3)
        .when(freq > 3, 4)
        .otherwise(5)
    )


def collocations(articles: DataFrame) -> DataFrame:
    """How much more often two terms stand side by side than chance: ``first_term, second_term, freq, pmi``.

    ``pmi`` is the base-2 logarithm of a pair's count over the count expected from its first and second terms.
    """
    words = F.split("ngram", " ")
    pairs = ngram_counts(articles, n=2).select(words[0].alias("first_term"), words[1].alias("second_term"), "freq")
    pairs = materialize(pairs, fresh_dir(articles.sparkSession, "pairs"))
    first = pairs.groupBy("first_term").agg(F.sum("freq").alias("_a"))
    second = pairs.groupBy("second_term").agg(F.sum("freq").alias("_b"))
    total = pairs.agg(F.sum("freq")).scalar()
    pmi = F.log2(F.col("freq").cast("double") * total / (F.col("_a").cast("double") * F.col("_b")))
    return pairs.join(first, "first_term").join(second, "second_term").select(
        "first_term", "second_term", "freq", F.round(pmi, 6).alias("pmi")
    )


def document_lengths(articles: DataFrame) -> DataFrame:
    """Terms, sentences and sentences of more than five terms of each id, summed over its lines."""
    sizes = F.transform(T.sentences(F.col("text")), lambda sentence: F.size(T.terms(sentence)))
    return articles.select("doc_id", F.size(T.terms(F.col("text"))).alias("_terms"), sizes.alias("_sizes")).groupBy("doc_id").agg(
        F.sum("_terms").alias("n_terms"),
        F.sum(F.size("_sizes")).alias("n_sentences"),
        F.sum(F.size(F.filter("_sizes", lambda n: n > 5))).alias("n_scored_sentences"),
    )


def revisions(articles: DataFrame) -> DataFrame:
    """The captures of each article in order, with the terms that each added and removed.

    Returns ``line_id, doc_id, revision, n_terms, added, removed``. Only line ids are put in order; each text
    then learns which capture follows it, so its terms are counted for both in one shuffle.
    """
    spark = articles.sparkSession
    in_order = F.struct(F.col("fetched_at").isNotNull().alias("timed"), "fetched_at", "line_id")
    captures = articles.select("doc_id", "line_id", in_order.alias("_at"))
    numbered = sequence_number(captures, ["doc_id", "_at"], name="_n").drop("_at")
    numbered = materialize(numbered, fresh_dir(spark, "captures"))
    firsts = numbered.groupBy("doc_id").agg(F.min("_n").alias("_first"))
    numbered = numbered.join(firsts, "doc_id")
    following = numbered.where(F.col("_n") > F.col("_first")).select((F.col("_n") - 1).alias("_n"), F.col("line_id").alias("_next"))
    following = numbered.select("_n", "line_id").join(following, "_n").select("line_id", "_next")
    nexts = following.groupBy("line_id").agg(F.collect_list("_next").alias("_nexts"))
    # Each term counts for its own capture, and against the one that follows.
    own = F.array(F.struct("line_id", F.lit(1).alias("_here"), F.lit(1).alias("_change")))
    against = F.transform("_nexts", lambda n: F.struct(n.alias("line_id"), F.lit(0).alias("_here"), F.lit(-1).alias("_change")))
    texts = articles.select("line_id", "text").join(nexts, "line_id", "left")
    texts = texts.select("text", F.when(F.col("_nexts").isNull(), own).otherwise(F.concat(own, against)).alias("_counted"))
    changes = texts.select("_counted", F.explode(T.terms(F.col("text"))).alias("term")).select("term", F.inline("_counted"))
    per_term = changes.groupBy("line_id", "term").agg(F.sum("_here").alias("_here"), F.sum("_change").alias("_change"))
    totals = per_term.groupBy("line_id").agg(
        F.sum("_here").alias("n_terms"),
        F.sum(F.greatest("_change", F.lit(0))).alias("added"),
        F.sum(F.greatest(-F.col("_change"), F.lit(0))).alias("removed"),
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return numbered.join(totals, "line_id", "left").select(
        "line_id", "doc_id", (F.col("_n") - F.col("_first") + 1).alias("revision"), zero("n_terms"), zero("added"), zero("removed")
    )
