"""Laws that hold on real test tables, whatever their layout."""

import math

from pyspark.sql import functions as F

from corpusrank.operators import graph, profiles, relevance
from corpusrank.sources import dump
from corpusrank.sources.links import read_adjacency


def load(spark, data_root, name):
    return spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")


def test_document_counts_sum_to_corpus_counts(spark, data_root):
    articles = dump.valid_articles(load(spark, data_root, "dump_lines"))
    per_doc = profiles.document_term_counts(articles).groupBy("term").agg(F.sum("freq").alias("freq"))
    corpus = profiles.corpus_term_counts(articles)
    assert sorted(tuple(r) for r in per_doc.collect()) == sorted(tuple(r) for r in corpus.collect())


def test_tf_and_df_bounds(spark, data_root):
    lines = load(spark, data_root, "dump_lines")
    n = relevance.document_count(lines).first().n_ids
    stats = relevance.tfidf(lines).agg(
        F.min("tf"), F.max("tf"), F.min("df"), F.max("df"), F.min("idf"), F.min("tfidf")
    ).first()
    assert 0.5 < stats[0] and stats[1] == 1.0
    assert 1 <= stats[2] and stats[3] <= n
    assert stats[4] >= 0 and stats[5] >= 0


def test_results_do_not_depend_on_input_layout(spark, data_root):
    lines = load(spark, data_root, "dump_lines")
    shuffled = lines.orderBy(F.xxhash64("line_id")).repartition(7)
    first = relevance.tfidf(lines).select("doc_id", "term", "tfidf").collect()
    second = relevance.tfidf(shuffled).select("doc_id", "term", "tfidf").collect()
    a = {(r.doc_id, r.term): r.tfidf for r in first}
    b = {(r.doc_id, r.term): r.tfidf for r in second}
    assert a.keys() == b.keys()
    assert all(math.isclose(a[k], b[k], rel_tol=1e-12, abs_tol=1e-15) for k in a)


def test_taxed_ranks_are_at_least_the_base_and_edges_match_degrees(spark, data_root):
    adjacency = read_adjacency(load(spark, data_root, "link_lines"))
    edge_rows = graph.edges(adjacency)
    ranks = graph.pagerank(edge_rows, 25, graph.DAMPING)
    assert ranks.agg(F.min("rank")).first()[0] >= 0.15
    degrees = graph.out_degree(edge_rows).agg(F.sum("out_degree")).first()[0]
    assert degrees == edge_rows.count() == graph.in_degree(edge_rows).agg(F.sum("in_degree")).first()[0]
    contributions = graph.rank_contributions(edge_rows, graph.initial_ranks(edge_rows))
    sums = contributions.groupBy("src").agg(F.sum("contribution").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0) for r in sums)
