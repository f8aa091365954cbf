"""Parsing, terms, counts and TF-IDF on small hand-written dumps."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import dump_frame
from corpusrank.functions import text as T
from corpusrank.operators import profiles, relevance
from corpusrank.sources import dump

CORPUS = [
    "A<====>0<====>Apple apple banana.",
    "B<====>1<====>apple Cherry cherry cherry",
    "C<====>2<====>apple, banana 42",
    "D<====>3<====>Don't re-use",
    "E<====>4<====>zebra",
]


def terms_of(spark, text):
    return spark.createDataFrame([(text,)], "t string").select(T.terms(F.col("t")).alias("x")).first().x


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Don't re-use U.S. 3.14", ["dont", "reuse", "us", "314"]),
        ("café ---", ["caf"]),
        ("x\ty", ["x", "y"]),
        ("a\x0bb", ["ab"]),
        ("c d", ["cd"]),
        ("K", []),
        ("", []),
        (None, []),
    ],
)
def test_terms_keep_ascii_letters_and_digits(spark, text, expected):
    assert terms_of(spark, text) == expected


def test_raw_tokens_keep_case_punctuation_and_vertical_tab(spark):
    df = spark.createDataFrame([("Ab,c  d\x0be\tF\r",)], "t string")
    assert df.select(T.raw_tokens(F.col("t")).alias("x")).first().x == ["Ab,c", "d\x0be", "F"]


def test_sentences_split_at_period_space(spark):
    df = spark.createDataFrame(
        [("a. b. ",), ("a.. ",), ("a. . b",), (". ",), ("U.S. is.\r",)], "t string"
    )
    got = [r.x for r in df.select(T.sentences(F.col("t")).alias("x")).collect()]
    assert got == [["a", "b"], ["a."], ["a", "", "b"], [], ["U.S", "is.\r"]]


def test_field_parsing_drops_trailing_empty_fields(spark):
    lines = [
        "A<====>1<====>one two",
        "",
        "B<====>2<====>",
        "C<====>3<====>kept<====>dropped",
        "D<====>4<====>!!!",
        "A<====>1<====>two",
        "   ",
        "E<====> 5<====>body",
        "F<====>6<====>body<====>",
        "<====><====>",
    ]
    parsed = {r.line_id: r for r in dump.read_articles(dump_frame(spark, lines)).collect()}
    assert 2 not in parsed
    assert (parsed[3].n_fields, parsed[3].doc_id, parsed[3].text) == (2, 2, None)
    assert (parsed[4].n_fields, parsed[4].text) == (4, "kept")
    assert (parsed[7].title, parsed[7].n_fields, parsed[7].doc_id) == ("   ", 1, None)
    assert parsed[8].doc_id is None
    assert parsed[9].n_fields == 3
    assert parsed[10].n_fields == 0
    loose = sorted(r.line_id for r in dump.valid_articles(dump_frame(spark, lines)).collect())
    exact = sorted(r.line_id for r in dump.valid_articles(dump_frame(spark, lines), exact=True).collect())
    assert loose == [1, 4, 5, 6, 9]
    assert exact == [1, 5, 6, 9]


def test_document_count_three_definitions(spark):
    lines = [
        "A<====>1<====>one two",
        "",
        "B<====>2<====>",
        "C<====>3<====>kept<====>dropped",
        "D<====>4<====>!!!",
        "A<====>1<====>two",
    ]
    row = relevance.document_count(dump_frame(spark, lines)).first()
    assert (row.n_rows, row.n_ids, row.n_tokenized) == (5, 4, 2)
    postings = sorted(
        tuple(r) for r in profiles.document_term_counts(dump.valid_articles(dump_frame(spark, lines))).collect()
    )
    assert postings == [(1, "one", 1), (1, "two", 2), (3, "kept", 1)]


def test_counts_and_profiles(spark):
    articles = dump.valid_articles(dump_frame(spark, CORPUS))
    counts = {r.term: r.freq for r in profiles.corpus_term_counts(articles).collect()}
    assert counts == {"apple": 4, "cherry": 3, "banana": 2, "42": 1, "dont": 1, "reuse": 1, "zebra": 1}
    shards = sorted(
        (r.shard, r.term)
        for r in profiles.vocabulary(articles).select(profiles.vocabulary_shard(F.col("term")).alias("shard"), "term").collect()
    )
    assert shards == [(0, "apple"), (0, "banana"), (0, "cherry"), (0, "dont"), (3, "reuse"), (3, "zebra"), (4, "42")]


EXPECTED_TFIDF = {
    (0, "apple"): (2, 1.0, 3, 0.0, 0.221849),
    (0, "banana"): (1, 0.75, 2, 0.225772, 0.298455),
    (1, "cherry"): (3, 1.0, 1, 0.698970, 0.698970),
    (1, "apple"): (1, 0.666667, 3, 0.0, 0.147899),
    (2, "42"): (1, 1.0, 1, 0.698970, 0.698970),
    (2, "apple"): (1, 1.0, 3, 0.0, 0.221849),
    (2, "banana"): (1, 1.0, 2, 0.301030, 0.397940),
    (3, "dont"): (1, 1.0, 1, 0.698970, 0.698970),
    (3, "reuse"): (1, 1.0, 1, 0.698970, 0.698970),
    (4, "zebra"): (1, 1.0, 1, 0.698970, 0.698970),
}


@pytest.mark.parametrize("division, column", [("integer", 3), ("real", 4)])
def test_tfidf_both_divisions(spark, division, column):
    rows = relevance.tfidf(dump_frame(spark, CORPUS), "ids", division).collect()
    assert len(rows) == len(EXPECTED_TFIDF)
    for r in rows:
        freq, tf, df, integer, real = EXPECTED_TFIDF[(r.doc_id, r.term)]
        assert (r.freq, r.df) == (freq, df)
        assert math.isclose(r.tf, tf, abs_tol=1e-6)
        assert math.isclose(r.tfidf, (integer, real)[column - 3], abs_tol=1e-6)
        assert 0.5 < r.tf <= 1


def test_document_zero_is_ordinary(spark):
    rows = relevance.augmented_tf(
        profiles.document_term_counts(dump.valid_articles(dump_frame(spark, ["Z<====>0<====>a a b"])))
    ).collect()
    assert sorted((r.term, r.tf) for r in rows) == [("a", 1.0), ("b", 0.75)]


def test_number_documents_in_text_order(spark):
    lines = [f"T<====>{i}<====>x" for i in (9, 10, 100, 2, 11)] + ["T<====>7", "T<====>x1<====>y"]
    got = sorted((r.seq, r.doc_id) for r in relevance.number_documents(dump_frame(spark, lines)).collect())
    assert got == [(1, 10), (2, 100), (3, 11), (4, 2), (5, 7), (6, 9)]


def test_bigrams_stay_within_a_line(spark):
    lines = ["A<====>1<====>a b. c", "A<====>1<====>d e"]
    rows = profiles.ngram_counts(dump.valid_articles(dump_frame(spark, lines)), 2, per_document=True).collect()
    assert sorted((r.doc_id, r.ngram, r.freq) for r in rows) == [(1, "a b", 1), (1, "b c", 1), (1, "d e", 1)]


def test_trigrams_stay_within_a_line(spark):
    articles = dump.valid_articles(dump_frame(spark, ["A<====>1<====>x y z x y z", "A<====>1<====>y z"]))
    found = {tuple(r) for r in profiles.ngram_counts(articles, 3).collect()}
    assert found == {("x y z", 2), ("y z x", 1), ("z x y", 1)}


def test_nine_term_shards(spark):
    firsts = {"0": 0, "9": 0, "a": 0, "c": 0, "d": 1, "f": 1, "g": 2, "i": 2, "j": 3, "l": 3, "m": 4, "o": 4,
              "p": 5, "r": 5, "s": 6, "u": 6, "v": 7, "x": 7, "y": 8, "z": 8}
    terms = spark.createDataFrame([(first + "q",) for first in firsts], "term string")
    shards = terms.select("term", profiles.term_shard_nine(F.col("term"))).collect()
    assert {term[0]: shard for term, shard in shards} == firsts


def test_top_terms_break_ties_by_term(spark):
    rows = [(1, "b", 0.5), (1, "a", 0.5 - 1e-12), (1, "c", 0.7), (2, "z", 0.0)]
    weights = spark.createDataFrame(rows, "doc_id bigint, term string, tfidf double")
    found = relevance.top_terms(weights, k=2).select("doc_id", "rank", "term").collect()
    assert sorted(map(tuple, found)) == [(1, 1, "c"), (1, 2, "a"), (2, 1, "z")]
