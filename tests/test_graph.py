"""Link lists, PageRank and link injection on small graphs with results worked out by hand."""

import math
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tests.helpers import link_frame, title_frame, without_broadcast
from corpusrank import fs
from corpusrank.operators import graph
from corpusrank.sources.links import read_adjacency

# Every page links on, one of them twice to the same page.
CLOSED = ["10: 20", "20: 10 30 30", "30: 10 20"]
# Nobody links to 4, 5 links to itself, 6 has its line twice, and 7 links nowhere.
LEAKING = ["4: 6", "5: 5 6 6 7", "6: 5 7", "6: 5 7"]
# No page that is linked to links on.
DEAD_ENDS = ["1: 2", "3: 2 4", "5: 4 6 6 7"]


def edges_of(spark, lines):
    return graph.edges(read_adjacency(link_frame(spark, lines)))


def ranks_of(spark, lines, rounds, damping=None, scratch=None):
    state = f"{scratch}/state" if scratch else None
    return {r.id: r.rank for r in graph.pagerank(edges_of(spark, lines), rounds, damping, state).collect()}


def test_parse_link_lines(spark):
    lines = ["17:", "17: ", "5:  1  2 ", "x: 1", "6:1 2", "7a: 1", "8: 3 x 4", "9:\t1"]
    got = {r.line_id: (r.src, r.dsts) for r in read_adjacency(link_frame(spark, lines)).collect()}
    assert got == {2: (17, []), 3: (5, [1, 2]), 7: (8, [3, 4]), 8: (9, [1])}


def test_merge_keeps_repeats_and_joins_lines(spark):
    merged = {r.src: r.dsts for r in graph.merge_adjacency(read_adjacency(link_frame(spark, LEAKING + ["5: 9", "4: "]))).collect()}
    assert merged == {4: [6], 5: [5, 6, 6, 7, 9], 6: [5, 7]}


@pytest.mark.parametrize(
    "rounds, ideal, taxed",
    [(1, (5 / 6, 3 / 2, 2 / 3), (0.858333, 1.425, 0.716667)), (2, (5 / 6, 7 / 6, 1), (0.858333, 1.184167, 0.9575)),
     (40, (6 / 7, 9 / 7, 6 / 7), (0.874651, 1.260861, 0.864488))],
)
def test_graph_without_dead_ends(spark, rounds, ideal, taxed):
    for damping, expected in ((None, ideal), (0.85, taxed)):
        ranks = ranks_of(spark, CLOSED, rounds, damping)
        assert all(math.isclose(ranks[p], e, abs_tol=1e-5) for p, e in zip((10, 20, 30), expected))
        assert math.isclose(sum(ranks.values()), 3.0, abs_tol=1e-9)


@pytest.mark.parametrize(
    "rounds, ideal, taxed",
    [(1, (0.75, 1.5, 0.75), (0.7875, 1.425, 0.7875)),
     (2, (0.9375, 0.375, 0.9375), (0.922969, 0.484688, 0.922969)),
     (40, (0.0, 0.0, 0.0), (0.352214, 0.299691, 0.352214))],
)
def test_repeats_self_link_and_dead_end(spark, rounds, ideal, taxed):
    for damping, expected in ((None, ideal), (0.85, taxed)):
        ranks = ranks_of(spark, LEAKING, rounds, damping)
        assert sorted(ranks) == [5, 6, 7]
        assert all(math.isclose(ranks[p], e, abs_tol=1e-6) for p, e in zip((5, 6, 7), expected))
        if damping:
            assert min(ranks.values()) >= 0.15


def test_only_dead_ends(spark):
    one = ranks_of(spark, DEAD_ENDS, 1)
    assert one == {2: 1.5, 4: 0.75, 6: 0.5, 7: 0.25}
    assert ranks_of(spark, DEAD_ENDS, 2) == {}


def test_resume_from_saved_round(spark, scratch):
    edge_rows = edges_of(spark, CLOSED)
    state = f"{scratch}/resume"
    graph.pagerank(edge_rows, 10, None, state, checkpoint_every=5)
    assert list(graph.saved_rounds(spark, state)) == [5, 10]
    # A run that was stopped while it saved round 15 leaves a folder without a success marker.
    spark.range(3).write.parquet(f"{state}/round-0015/attempt-stopped")
    os.remove(f"{state}/round-0015/attempt-stopped/_SUCCESS")
    resumed = {r.id: r.rank for r in graph.pagerank(edge_rows, 25, None, state, checkpoint_every=5).collect()}
    fresh = ranks_of(spark, CLOSED, 25)
    assert list(graph.saved_rounds(spark, state)) == [5, 10, 15, 20, 25]
    assert all(math.isclose(resumed[k], fresh[k], rel_tol=1e-12) for k in fresh)


def test_mass_by_round(spark):
    rows = graph.pagerank_mass_by_round(edges_of(spark, DEAD_ENDS), 3).collect()
    got = {(r.variant, r.round): (r.n_pages, r.total_rank) for r in rows}
    assert got[("ideal", 0)] == (3, 3.0)
    assert got[("ideal", 1)] == (4, 3.0)
    assert got[("ideal", 2)] == (0, 0.0)
    assert got[("taxed", 3)] == (0, 0.0)


TOPIC_TITLES = ["Windsurfing", "Body_surfing", "Surfing", "Ocean", "Target_Park"]
TOPIC_LINKS = ["1: 2 3", "2: 1 4 5", "3: 1", "4: 3"]


def test_link_injection(spark):
    adjacency = read_adjacency(link_frame(spark, TOPIC_LINKS))
    titles = title_frame(spark, TOPIC_TITLES)
    merged = graph.merge_adjacency(adjacency)
    topic = graph.topic_subgraph(merged, titles)
    injected = {r.src: r.dsts for r in graph.inject_links(topic, graph.resolve_title(titles, "Target_Park")).collect()}
    assert injected == {1: [2, 3, 5], 2: [1, 4, 5, 5]}
    ranks = {r.id: r.rank for r in graph.link_bomb(adjacency, titles, "%surfing%", "Target_Park").collect()}
    assert math.isclose(ranks[5], 0.25)
    assert all(math.isclose(ranks[p], 1 / 12) for p in (1, 2, 3, 4))


def test_underscore_matches_any_character_and_lowest_id_wins(spark):
    titles = title_frame(spark, ["x", "Rocky Mountain-National Park", "Rocky_Mountain_National_Park"])
    assert graph.resolve_title(titles).first().id == 2


def test_missing_target_fails_clearly(spark):
    titles = title_frame(spark, ["Windsurfing"])
    with pytest.raises(Exception, match="no page title is LIKE"):
        graph.resolve_title(titles, "Nowhere").collect()


def test_graph_profile_and_dead_ends(spark):
    edge_rows = edges_of(spark, LEAKING)
    titles = title_frame(spark, ["one", "two", "three", "four", "five", "six"])
    p = graph.graph_profile(edge_rows, titles).first()
    assert (p.n_titles, p.n_sources, p.n_edges, p.n_targets, p.n_dead_ends) == (6, 3, 7, 3, 1)
    assert (p.n_self_links, p.n_repeated_edges, p.n_unlinked_sources, p.n_untitled) == (1, 1, 1, 1)
    ends = [tuple(r) for r in graph.dead_end_pages(edge_rows, titles).collect()]
    assert ends == [(7, None, 2)]


def test_top_titles_cut_before_join(spark):
    ranks = spark.createDataFrame([(1, 3.0), (2, 2.0), (9, 1.0)], "id bigint, rank double")
    titles = title_frame(spark, ["one", "two"])
    assert [r.id for r in graph.ranked_titles(ranks, titles, k=2).collect()] == [1, 2]
    assert [r.id for r in graph.ranked_titles(ranks, titles, k=None).collect()] == [1, 2]
    assert sorted(r.id for r in graph.top_titles(ranks, titles, k=3).collect()) == [1, 2]


def test_state_folder_helpers(spark, scratch):
    assert fs.child_names(spark, f"{scratch}/none") == []
    assert not fs.exists(spark, f"{scratch}/none")
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{scratch}/none").collect()


def test_publish_views_answers_sql(spark, data_root):
    from corpusrank.plans.graph_jobs import publish_views

    assert publish_views(spark, f"{data_root}/sf0.001") == ["linktbl", "titletbl", "ranktbl"]
    best = spark.sql(
        "SELECT r.id FROM ranktbl r JOIN titletbl t USING (id) ORDER BY round(r.rank, 9) DESC, r.id LIMIT 1"
    ).first()
    top = graph.top_ranks(spark.table("ranktbl"), k=1).first()
    assert best.id == top.id


def test_views_of_text_files_of_any_name(spark, scratch):
    from corpusrank.plans.graph_jobs import publish_views

    links, names = Path(scratch) / "who links where.lst", Path(scratch) / "names"
    links.write_text("1: 2 3\n2: 1\n3: 1 1\n3: 2\n")
    names.write_text("Fen\nReed\nMoor\n")
    publish_views(spark, link_list=str(links), title_list=str(names))
    rows = spark.sql("SELECT t.title, size(l.to) n, r.rank > 0 ranked FROM titletbl t, linktbl l, ranktbl r WHERE t.id = l.from AND t.id = r.id")
    assert sorted(map(tuple, rows.collect())) == [("Fen", 2, True), ("Moor", 3, True), ("Reed", 1, True)]
    with pytest.raises(ValueError):
        publish_views(spark, link_list=str(links))


def test_hot_sources_are_split_without_changing_ranks(spark):
    hot = ["1: " + " ".join(str(2 + i % 7) for i in range(40)), "2: 1 3", "3: 1", "4: 1 2 3", "5: 5 1", "6: 9", "7: 1"]
    edge_rows = edges_of(spark, hot)
    plain = {r.id: r.rank for r in graph.pagerank(edge_rows, 6, 0.85).collect()}
    split = {r.id: r.rank for r in graph.pagerank(edge_rows, 6, 0.85, links_per_split=3).collect()}
    assert sorted(plain) == sorted(split)
    assert all(math.isclose(plain[k], split[k], rel_tol=1e-12) for k in plain)


def test_link_bomb_fails_clearly_without_a_target(spark):
    adjacency = read_adjacency(link_frame(spark, TOPIC_LINKS))
    titles = title_frame(spark, ["Windsurfing", "Body_surfing", "Surfing", "Ocean", "Elsewhere"])
    with pytest.raises(Exception, match="no page title is LIKE 'Rocky_Mountain_National_Park'"):
        graph.link_bomb(adjacency, titles).collect()


def test_rank_change_by_injected_links(spark):
    adjacency = read_adjacency(link_frame(spark, TOPIC_LINKS))
    titles = title_frame(spark, TOPIC_TITLES)
    rows = graph.link_bomb_rank_change(adjacency, titles, "%surfing%", "Target_Park").collect()
    # Without the injected links every page ends at 1/6.
    assert {r.title: (round(6 * r.rank_before, 9), round(12 * r.rank_after, 9)) for r in rows} == {
        title: (1, 3 if title == "Target_Park" else 1) for title in TOPIC_TITLES
    }


def test_a_round_of_ranks_does_not_move_the_links(spark):
    edge_rows = spark.range(200).selectExpr("id AS src", "(id + 1) % 200 AS dst")
    place = lambda df: {r.dst: r.task for r in df.withColumn("task", F.spark_partition_id()).collect()}
    with without_broadcast(spark):
        links, splits = graph.split_links(edge_rows, 8, 10)
        before = place(links)
        after = place(graph.split_contributions(links, splits, graph.initial_ranks(edge_rows)))
    links.unpersist()
    assert len(set(before.values())) == 8 and after == before
