"""Link-graph jobs over a data folder's link lines and title dictionary.

The 25-round PageRank jobs keep their saved rounds in a state folder named after the inputs and the
parameters, below the shared work folder, so a job stopped part-way resumes from its last saved round the
next time it runs on the same inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusrank import fs
from corpusrank.operators import bridges, graph, link_density, link_groups, link_scores, mentions, misspellings
from corpusrank.plans.tables import LINK_LINES, adjacency, dump_lines, input_path, titles
from corpusrank.session import fresh_dir, materialize, work_dir
from corpusrank.sources.delimited import write_delimited
from corpusrank.sources.dump import valid_articles
from corpusrank.sources.links import read_adjacency
from corpusrank.sources.text_files import read_numbered_lines, read_titles

ROUNDS = 25
STATE_VERSION = 3


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.edges(adjacency(spark, data_dir))


def _state_dir(spark: SparkSession, path: str, variant: str, rounds: int) -> str:
    digest = fs.fingerprint(spark, [path])
    return f"{work_dir(spark)}/corpusrank/pagerank-state/{variant}-{rounds}-v{STATE_VERSION}-{digest}"


def ranks(spark: SparkSession, data_dir: str, taxed: bool = False, rounds: int = ROUNDS) -> DataFrame:
    """PageRank of the data folder's link graph, resumable through its state folder."""
    return _ranks(spark, _edges(spark, data_dir), input_path(spark, data_dir, LINK_LINES), taxed, rounds)


def _ranks(spark: SparkSession, edge_rows: DataFrame, path: str, taxed: bool = False, rounds: int = ROUNDS) -> DataFrame:
    """PageRank of ``edge_rows``, which come from the link list at ``path``."""
    damping = graph.DAMPING if taxed else None
    state = _state_dir(spark, path, "taxed" if taxed else "ideal", rounds)
    return graph.pagerank(edge_rows, rounds, damping, state_dir=state, checkpoint_every=5)


def _written(ranked: DataFrame, name: str, out: str | None) -> DataFrame:
    """Write titled ranks, best first, as 'id TAB title TAB rank' lines below ``out`` and return them in that order."""
    out = out or fresh_dir(ranked.sparkSession, name)
    table = graph.best_first(materialize(ranked, f"{out}/table"))
    write_delimited(table, f"{out}/lines", ["id", "title", "rank"], escape=True)
    return table


# ---------------------------------------------------------------- link lists


def read_adjacency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjacency(spark, data_dir)


def merge_adjacency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.merge_adjacency(adjacency(spark, data_dir))


def edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _edges(spark, data_dir)


def out_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.out_degree(_edges(spark, data_dir))


def in_degree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.in_degree(_edges(spark, data_dir))


def initial_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.initial_ranks(_edges(spark, data_dir))


def rank_contributions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    edge_rows = _edges(spark, data_dir)
    return graph.rank_contributions(edge_rows, graph.initial_ranks(edge_rows))


def rank_step_ideal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    edge_rows = _edges(spark, data_dir)
    return graph.rank_step(edge_rows, graph.initial_ranks(edge_rows))


def rank_step_taxed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    edge_rows = _edges(spark, data_dir)
    return graph.rank_step(edge_rows, graph.initial_ranks(edge_rows), graph.DAMPING)


# ---------------------------------------------------------------- PageRank


def pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranks(spark, data_dir)


def pagerank_taxed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranks(spark, data_dir, taxed=True)


def top_ranks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.top_ranks(ranks(spark, data_dir), k=10)


def ranked_titles_all_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.ranked_titles(ranks(spark, data_dir), titles(spark, data_dir), k=None)


def pagerank_top_titles_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The PageRank entry point: ten best pages with title and rank after 25 ideal rounds."""
    best = graph.ranked_titles(ranks(spark, data_dir), titles(spark, data_dir), k=10)
    return _written(best, "pagerank_top_titles", out)


def pagerank_taxed_top_titles_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    best = graph.ranked_titles(ranks(spark, data_dir, taxed=True), titles(spark, data_dir), k=10)
    return _written(best, "pagerank_taxed_top_titles", out)


def rank_top_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.top_titles(ranks(spark, data_dir), titles(spark, data_dir), k=10)


def rank_taxed_top_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.top_titles(ranks(spark, data_dir, taxed=True), titles(spark, data_dir), k=10)


def pagerank_rank_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ideal and taxed ranks of every page, its places by both, and the change that taxation causes."""
    return graph.rank_change(ranks(spark, data_dir), ranks(spark, data_dir, taxed=True))


def pagerank_mass_by_round_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pagerank_mass_by_round(_edges(spark, data_dir), ROUNDS)


# ---------------------------------------------------------------- topic ranking after link injection


def search_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.search_titles(titles(spark, data_dir))


def resolve_title_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.resolve_title(titles(spark, data_dir))


def topic_subgraph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = graph.merge_adjacency(adjacency(spark, data_dir))
    return graph.topic_subgraph(merged, titles(spark, data_dir))


def inject_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    page_titles = titles(spark, data_dir)
    topic = graph.topic_subgraph(graph.merge_adjacency(adjacency(spark, data_dir)), page_titles)
    return graph.inject_links(topic, graph.resolve_title(page_titles))


def link_bomb_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The link-injection entry point: rank the surfing topic for two rounds after every topic page gains
    a link to the target, and list all ranked pages with their titles."""
    return _written(graph.link_bomb(adjacency(spark, data_dir), titles(spark, data_dir)), "link_bomb", out)


def link_bomb_rank_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.link_bomb_rank_change(adjacency(spark, data_dir), titles(spark, data_dir))


# ---------------------------------------------------------------- graph shape


def graph_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_profile(_edges(spark, data_dir), titles(spark, data_dir))


def dead_end_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.dead_end_pages(_edges(spark, data_dir), titles(spark, data_dir))


def clicks_to_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clicks each page is away from the link-injection target, over all pages that can reach it."""
    page_titles = titles(spark, data_dir)
    clicks = link_scores.clicks_to(_edges(spark, data_dir), graph.resolve_title(page_titles))
    return clicks.join(page_titles, "id", "left").select("id", "title", "clicks")


def hubs_and_authorities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as a hub, which links to good authorities, and as an authority, which good hubs link to."""
    scores = link_scores.hubs_and_authorities(_edges(spark, data_dir), ROUNDS)
    return scores.join(titles(spark, data_dir), "id", "left").select("id", "title", "hub", "authority")


def related_pages_job(spark: SparkSession, data_dir: str, pattern: str = graph.TOPIC_PATTERN) -> DataFrame:
    """How close every page is to the pages of a topic, for a reader who starts at these and keeps clicking."""
    page_titles = titles(spark, data_dir)
    scores = link_scores.related_pages(_edges(spark, data_dir), graph.search_titles(page_titles, pattern))
    return scores.join(page_titles, "id", "left").select("id", "title", "score")


def bridge_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each page connects the rest: the share of all shortest click paths that lead through it."""
    scores = bridges.bridge_pages(_edges(spark, data_dir))
    return scores.join(titles(spark, data_dir), "id", "left").select("id", "title", "score")


def link_triangles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many triangles of linked pages each page is part of, and how densely its neighbours are linked."""
    found = link_density.link_triangles(_edges(spark, data_dir))
    return found.join(titles(spark, data_dir), "id", "left").select("id", "title", "triangles", "clustering")


def core_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each page sits in the link network: the dense core that it still belongs to."""
    cores = link_density.core_numbers(_edges(spark, data_dir))
    return cores.join(titles(spark, data_dir), "id", "left").select("id", "title", "core")


def misspelled_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose titles are one or two typing errors apart."""
    return misspellings.misspelled_titles(titles(spark, data_dir))


def strongly_connected_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of pages that can all reach one another: the connected core of the link graph and what lies outside."""
    groups = link_groups.strongly_connected(_edges(spark, data_dir))
    return groups.join(titles(spark, data_dir), "id", "left").select("id", "title", "group_id", "group_size")


def link_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that articles lack: pages they name by title but do not link to."""
    articles = valid_articles(dump_lines(spark, data_dir))
    return mentions.link_suggestions(articles, titles(spark, data_dir), _edges(spark, data_dir))


# ---------------------------------------------------------------- SQL access


def publish_views(
    spark: SparkSession, data_dir: str | None = None, link_list: str | None = None, title_list: str | None = None
) -> list[str]:
    """Register the graph as temporary views for SQL: ``linktbl`` (from, to: a page and its merged link list),
    ``titletbl`` (id, title) and ``ranktbl`` (id, rank, after 25 ideal rounds). Returns the view names.

    ``link_list`` and ``title_list`` are text files, or folders of them, of any name; what is not given is taken from
    ``data_dir``.
    """
    if data_dir is None and not (link_list and title_list):
        raise ValueError("give a data folder, or both a link list and a title list")
    lists = read_adjacency(read_numbered_lines(spark, link_list)) if link_list else adjacency(spark, data_dir)
    ranked = _ranks(spark, graph.edges(lists), link_list or input_path(spark, data_dir, LINK_LINES))
    views = {
        "linktbl": graph.merge_adjacency(lists).select(F.col("src").alias("from"), F.col("dsts").alias("to")),
        "titletbl": read_titles(spark, title_list) if title_list else titles(spark, data_dir),
        "ranktbl": ranked,
    }
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return list(views)


TITLED_PAGES = """
SELECT t.id, t.title, coalesce(cast(size(l.to) AS bigint), 0) AS links, r.rank
FROM titletbl t LEFT JOIN linktbl l ON l.from = t.id LEFT JOIN ranktbl r ON r.id = t.id
"""


def publish_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views and answer from them: every titled page with its number of links and its rank."""
    publish_views(spark, data_dir)
    return spark.sql(TITLED_PAGES)
