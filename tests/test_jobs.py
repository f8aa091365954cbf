"""Whole jobs over small data folders: order of results, text inputs, output paths, reruns and empty tables."""

import glob
import math

import pytest

from corpusrank import session
from corpusrank.operators import profiles
from corpusrank.plans import graph_jobs, text_jobs
from tests.helpers import dump_frame, without_broadcast

LINES = [
    "Kites<====>7<====>The kite flies. A kite, a string and some wind make a kite fly. End",
    "Ropes<====>12<====>rope rope kite 42",
    "Kites<====>7<====>The kite sank",
    "short<====>9", "", "Bad<====>x1<====>text",
]


@pytest.fixture()
def folder(spark, scratch):
    dump_frame(spark, LINES).write.parquet(f"{scratch}/dump_lines.parquet")
    return scratch


ORDERS = {
    "vocabulary_profile": lambda r: (r.shard, r.term),
    "document_profile": lambda r: (r.doc_id, -r.freq, r.term),
    "corpus_profile": lambda r: (-r.freq, r.term),
    "frequency_bands": lambda r: (r.band, -r.freq, r.term),
    "document_shards": lambda r: (r.shard, r.doc_id, -r.freq, r.term),
}


@pytest.mark.parametrize("name", ORDERS)
def test_results_come_in_order(spark, data_root, name):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = getattr(text_jobs, f"{name}_job")(spark, f"{data_root}/sf0.001").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows) > 100 and rows == sorted(rows, key=ORDERS[name])


@pytest.mark.parametrize("name", ORDERS)
def test_empty_dump(spark, scratch, name):
    dump_frame(spark, ["x"]).where("false").write.parquet(f"{scratch}/dump_lines.parquet")
    assert getattr(text_jobs, f"{name}_job")(spark, scratch).collect() == []


def test_text_files_feed_the_same_jobs(spark, folder, scratch):
    other = f"{scratch}/text"
    dump_frame(spark, LINES).coalesce(1).select("line").write.text(f"{other}/dump_lines.txt")
    spark.createDataFrame([("7: 12 12",), ("12: 7",)], "line string").write.text(f"{other}/link_lines.txt")
    spark.createDataFrame([("a",), ("b",)], "line string").coalesce(1).write.text(f"{other}/page_titles.txt")
    for job in (text_jobs.tfidf_job, text_jobs.article_revisions_job, text_jobs.sentences_job):
        assert sorted(map(repr, job(spark, other).collect())) == sorted(map(repr, job(spark, folder).collect()))
    assert {r.id: r.rank for r in graph_jobs.pagerank_job(spark, other).collect()} == {7: 1.0, 12: 1.0}
    rows = graph_jobs.publish_views_job(spark, other).collect()
    assert sorted(map(tuple, rows)) == [(1, "a", 0, None), (2, "b", 0, None)]


def test_exports_go_where_the_caller_says(spark, folder, scratch):
    text_jobs.tfidf_by_line_count_job(spark, folder, f"{scratch}/out").count()
    lines = [line.rstrip("\n") for part in glob.glob(f"{scratch}/out/tf/part-*") for line in open(part)]
    assert "12\t2\t1.0\trope" in lines
    text_jobs.raw_word_count_job(spark, folder, f"{scratch}/words").count()
    with pytest.raises(Exception, match="(?i)already exists"):
        text_jobs.raw_word_count_job(spark, folder, f"{scratch}/words")


def test_lengths_and_revisions(spark, folder):
    assert sorted(map(tuple, text_jobs.document_lengths_job(spark, folder).collect())) == [(7, 18, 4, 1), (12, 4, 1, 0)]
    # From the first capture to the second, "sank" is new and 13 of 15 occurrences are gone.
    assert sorted(map(tuple, text_jobs.article_revisions_job(spark, folder).collect())) == [
        (1, 7, 1, 15, 15, 0), (2, 12, 1, 4, 4, 0), (3, 7, 2, 3, 1, 13)
    ]


def test_revisions_shuffle_each_term_once(spark):
    rows = [(i, i % 3, "a b c", None) for i in range(9)]
    articles = spark.createDataFrame(rows, "line_id bigint, doc_id bigint, text string, fetched_at timestamp")
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    with without_broadcast(spark):
        plan = profiles.revisions(articles)._jdf.queryExecution().explainString(formatted)
    exchanges = [part for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0] and "term#" in part]
    assert len(exchanges) == 1


def test_collocations(spark, folder):
    rows = {(r.first_term, r.second_term): r for r in text_jobs.collocations_job(spark, folder).collect()}
    # 19 pairs in all; "the kite" occurs twice, "the" starts two pairs and "kite" ends five.
    assert sum(r.freq for r in rows.values()) == 19
    assert rows["the", "kite"].freq == 2
    assert math.isclose(rows["the", "kite"].pmi, math.log2(2 * 19 / (2 * 5)), abs_tol=1e-6)


def test_rank_change_has_gapless_positions(spark, data_root):
    rows = graph_jobs.pagerank_rank_change_job(spark, f"{data_root}/sf0.001").collect()
    for place, rank in (("position_ideal", "rank_ideal"), ("position_taxed", "rank_taxed")):
        ordered = sorted(rows, key=lambda r: (-round(r[rank], 9), r.id))
        assert [r[place] for r in ordered] == list(range(1, len(rows) + 1))
    assert sum(r.change for r in rows) == 0


def test_a_session_without_a_work_folder_is_refused():
    class Bare:
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_dir(Bare())


def written(path):
    return {line.rstrip("\n") for part in glob.glob(f"{path}/**/part-*", recursive=True) for line in open(part)}


def test_layout_of_written_weights(spark, folder, scratch):
    # "rope" is in one document; the corpus counts 5 non-empty lines, 3 ids and 2 documents with terms.
    text_jobs.tfidf_by_line_count_job(spark, folder, f"{scratch}/lines")
    assert f"12-2-1.0-{math.log10(5)}-rope" in written(f"{scratch}/lines/tfidf")
    text_jobs.tfidf_by_distinct_ids_job(spark, folder, f"{scratch}/ids")
    assert "12\t2\t1.0\trope" in written(f"{scratch}/ids/tf")
    assert f"12=2=1.0={math.log10(3)}=rope" in written(f"{scratch}/ids/tfidf")
    text_jobs.tfidf_by_tokenized_docs_job(spark, folder, f"{scratch}/docs")
    assert "12\trope\t2" in written(f"{scratch}/docs/counts")
    assert "12\trope\t1.0" in written(f"{scratch}/docs/tf")
    assert f"12\trope\t{math.log10(2)}" in written(f"{scratch}/docs/tfidf/shard=5")


@pytest.mark.parametrize("name", ["article_summaries_top5", "article_summaries_top3_distinct"])
def test_layout_of_written_summaries(spark, folder, scratch, name):
    getattr(text_jobs, f"{name}_job")(spark, folder, f"{scratch}/{name}")
    lines = written(f"{scratch}/{name}/summaries")
    assert len(lines) == 3 and {"12\trope rope kite 42. ", "7\tThe kite sank. "} < lines
