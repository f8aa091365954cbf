"""Link analysis: merged link lists, edges, degrees, PageRank (ideal and taxed), topic ranking after link
injection, and graph profiles.

PageRank iterates over edge rows, never adjacency arrays, so a page with a huge list is spread over many
tasks. The weighted edges are hash-partitioned by source and split once and persisted, so a round shuffles only the
ranks and the partially aggregated contributions. Ranks are written to the shared work folder every
few rounds; a later run with the same state folder resumes from the last saved round.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusrank import fs
from corpusrank.operators.numbering import sequence_number
from corpusrank.session import fresh_dir, materialize

# The default topic pattern and injection target; both are case-sensitive SQL LIKE patterns.
TOPIC_PATTERN = "%surfing%"
TARGET_PATTERN = "Rocky_Mountain_National_Park"

TAX_BASE = 0.15
DAMPING = 0.85


# ---------------------------------------------------------------- link lists and edges


def distinct_lines(adjacency: DataFrame) -> DataFrame:
    """Parsed link lines with identical (src, dsts) counted once: ``src, dsts``."""
    return adjacency.select("src", "dsts").distinct()


def merge_adjacency(adjacency: DataFrame) -> DataFrame:
    """One list per source: identical lines once, a source's other lines joined, empty lists gone.

    ``dsts`` is the multiset of targets, sorted ascending; repeats and self-links stay.
    """
    return (
        distinct_lines(adjacency)
        .where(F.size("dsts") > 0)
        .groupBy("src")
        .agg(F.sort_array(F.flatten(F.collect_list("dsts"))).alias("dsts"))
    )


def edges(adjacency: DataFrame) -> DataFrame:
    """One row per link occurrence of the merged graph: ``src, dst``."""
    return distinct_lines(adjacency).select("src", F.explode("dsts").alias("dst"))


def out_degree(edge_rows: DataFrame) -> DataFrame:
    """Out-link occurrences per source, repeats included: ``src, out_degree``."""
    return edge_rows.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def in_degree(edge_rows: DataFrame) -> DataFrame:
    """Incoming link occurrences per linked page: ``id, in_degree``."""
    return edge_rows.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def initial_ranks(edge_rows: DataFrame) -> DataFrame:
    """Rank 1.0 (not 1/N) for every page with out-links: ``id, rank``."""
    return edge_rows.select(F.col("src").alias("id")).distinct().select("id", F.lit(1.0).alias("rank"))


def weighted_links(edge_rows: DataFrame) -> DataFrame:
    """Edges with the out-degree of their source: ``src, dst, out_degree``."""
    return edge_rows.join(out_degree(edge_rows), "src")


def rank_contributions(edge_rows: DataFrame, ranks: DataFrame) -> DataFrame:
    """The rank share each link occurrence carries: ``src, dst, contribution = rank / out_degree``."""
    return _contributions(weighted_links(edge_rows), ranks)


def _contributions(links: DataFrame, ranks: DataFrame) -> DataFrame:
    return links.join(ranks, links["src"] == ranks["id"]).select(
        "src", "dst", (F.col("rank") / F.col("out_degree")).alias("contribution")
    )


def _step(links: DataFrame, ranks: DataFrame, damping: float | None) -> DataFrame:
    received = _contributions(links, ranks).groupBy("dst").agg(F.sum("contribution").alias("_sum"))
    if damping is None:
        rank = F.col("_sum")
    else:
        rank = F.lit(1.0 - damping) + F.lit(damping) * F.col("_sum")
    return received.select(F.col("dst").alias("id"), rank.alias("rank"))


def rank_step(edge_rows: DataFrame, ranks: DataFrame, damping: float | None = None) -> DataFrame:
    """One round: pages receiving a contribution get its sum (ideal) or ``0.15 + 0.85 * sum`` (taxed).

    Pages receiving nothing drop out, even when they held a rank before.
    """
    return _step(weighted_links(edge_rows), ranks, damping)


# ---------------------------------------------------------------- PageRank


def saved_rounds(spark, state_dir: str) -> dict[int, str]:
    """Rounds whose ranks were completely written below ``state_dir``, each with a complete attempt's folder.

    Every save goes to an attempt folder of its own, so what a stopped run left half-written is never in the way.
    """
    rounds = {}
    for name in fs.child_names(spark, state_dir):
        if not name.startswith("round-"):
            continue
        for attempt in fs.child_names(spark, f"{state_dir}/{name}"):
            if fs.exists(spark, f"{state_dir}/{name}/{attempt}/_SUCCESS"):
                rounds[int(name.split("-", 1)[1])] = f"{state_dir}/{name}/{attempt}"
    return dict(sorted(rounds.items()))


# A source's edges are split over partitions in parts of at most about this many.
LINKS_PER_SPLIT = 1 << 20


def split_links(edge_rows: DataFrame, partitions: int, links_per_split: int) -> tuple[DataFrame, DataFrame | None]:
    """Weighted edges partitioned by (src, split), and the sources that have several splits, None if no source does.

    A source with ``d`` out-links gets ``ceil(d / links_per_split)`` splits; its edges are dealt to the splits
    by a hash of the target (the same after any recomputation), so a source's edges spread over its splits
    as evenly as its distinct targets allow. Both frames are persisted; the caller unpersists them.

    The edges lie in the order and the partitions that :func:`split_contributions` joins them in, so that a round moves
    ranks, not edges. Without splits this is by source alone.
    """
    degrees = out_degree(edge_rows).withColumn(
        "_splits", F.ceil(F.col("out_degree") / F.lit(links_per_split)).cast("int")
    )
    splits = degrees.where(F.col("_splits") > 1).select(F.col("src").alias("id"), "_splits")
    splits = None if splits.isEmpty() else splits.persist(StorageLevel.MEMORY_AND_DISK)
    keys = ["src"] if splits is None else ["src", "_split"]
    links = (
        edge_rows.join(degrees, "src")
        .withColumn("_split", F.pmod(F.xxhash64("dst"), F.col("_splits")).cast("int"))
        .select("src", "_split", "dst", "out_degree")
        .repartition(partitions, *keys)
        .sortWithinPartitions(*keys)
    )
    return links.persist(StorageLevel.MEMORY_AND_DISK), splits


def split_contributions(links: DataFrame, splits: DataFrame | None, ranks: DataFrame) -> DataFrame:
    """What every split link carries, ``dst, contribution``: every rank goes to each split of its page."""
    if splits is None:
        sent, same = ranks, links["src"] == ranks["id"]
    else:
        last = F.coalesce(F.col("_splits"), F.lit(1)) - 1
        sent = ranks.join(splits, "id", "left").select("id", "rank", F.explode(F.sequence(F.lit(0), last)).alias("_split"))
        same = (links["src"] == sent["id"]) & (links["_split"] == sent["_split"])
    return links.join(sent, same).select("dst", (F.col("rank") / F.col("out_degree")).alias("contribution"))


def _split_step(links: DataFrame, splits: DataFrame | None, ranks: DataFrame, damping: float | None) -> DataFrame:
    """One round over split links."""
    received = split_contributions(links, splits, ranks).groupBy("dst").agg(F.sum("contribution").alias("_sum"))
    rank = F.col("_sum") if damping is None else F.lit(1.0 - damping) + F.lit(damping) * F.col("_sum")
    return received.select(F.col("dst").alias("id"), rank.alias("rank"))


def pagerank(
    edge_rows: DataFrame,
    iterations: int = 25,
    damping: float | None = None,
    state_dir: str | None = None,
    checkpoint_every: int = 5,
    on_round: Callable[[int, DataFrame], None] | None = None,
    links_per_split: int = LINKS_PER_SPLIT,
    kept: list[DataFrame] | None = None,
) -> DataFrame:
    """PageRank over edge rows for a fixed number of rounds: ``id, rank``.

    Every source starts at 1.0. Each round, every ranked page sends ``rank / out_degree`` along each of its
    out-link occurrences; only pages that receive something keep a rank, so dead ends leak rank mass and
    the result may be empty. ``damping=None`` is the ideal form; ``damping=0.85`` gives
    ``0.15 + 0.85 * sum`` (the base is not divided by the page count). There is no normalising and no
    convergence test.

    Ranks are written to ``state_dir`` (a fresh folder in the shared work folder by default) every
    ``checkpoint_every`` rounds and after the last one; a run whose ``state_dir`` already holds saved
    rounds resumes from the latest one. ``on_round`` sees every round's ranks, round 0 included. When
    ``kept`` is a list, every computed round's ranks are persisted and appended to it, so that later reads
    of intermediate rounds need no recomputation; the caller unpersists them.

    The edges are written once, so the link lines are parsed once. A source's edges are split into parts of about
    ``links_per_split`` and its rank is sent to each, so no task carries a hot source.
    """
    spark = edge_rows.sparkSession
    state_dir = state_dir or fresh_dir(spark, "pagerank")
    every = max(1, checkpoint_every)
    done = {r: path for r, path in saved_rounds(spark, state_dir).items() if r <= iterations}
    start = max(done, default=0)
    if start == iterations and done:
        ranks = spark.read.parquet(done[start])
        if on_round is not None:
            on_round(start, ranks)
        return ranks

    edge_rows = materialize(edge_rows.select("src", "dst"), fresh_dir(spark, "pagerank-edges"))
    ranks = spark.read.parquet(done[start]) if done else initial_ranks(edge_rows)
    links, splits = split_links(edge_rows, int(spark.conf.get("spark.sql.shuffle.partitions")), links_per_split)
    try:
        if on_round is not None and start == 0:
            on_round(0, ranks)
        for round_no in range(start + 1, iterations + 1):
            ranks = _split_step(links, splits, ranks, damping)
            if kept is not None:
                ranks = ranks.persist(StorageLevel.MEMORY_AND_DISK)
                kept.append(ranks)
            if round_no % every == 0 or round_no == iterations:
                ranks = materialize(ranks, f"{state_dir}/round-{round_no:04d}/attempt-{uuid.uuid4().hex}")
            if on_round is not None:
                on_round(round_no, ranks)
    finally:
        links.unpersist()
        if splits is not None:
            splits.unpersist()
    return ranks


def pagerank_mass_by_round(edge_rows: DataFrame, iterations: int = 25, state_root: str | None = None) -> DataFrame:
    """Per variant ('ideal', 'taxed') and round 0..iterations: ``n_pages`` holding a rank and ``total_rank``.

    Each round's ranks stay persisted while the rounds run (saved every five rounds as usual). All rounds
    are then tagged and aggregated together in one shuffle, and rounds where no page kept a rank get zeros
    from a grid of every (variant, round).
    """
    spark = edge_rows.sparkSession
    state_root = state_root or fresh_dir(spark, "pagerank-mass")
    tagged: list[DataFrame] = []
    kept: list[DataFrame] = []
    for variant, damping in (("ideal", None), ("taxed", DAMPING)):

        def record(round_no: int, ranks: DataFrame, variant=variant) -> None:
            tagged.append(ranks.select(F.lit(variant).alias("variant"), F.lit(round_no).alias("round"), "rank"))

        pagerank(edge_rows, iterations, damping, f"{state_root}/{variant}", on_round=record, kept=kept)
    rows = tagged[0]
    for part in tagged[1:]:
        rows = rows.unionByName(part)
    stats = rows.groupBy("variant", "round").agg(
        F.count(F.lit(1)).alias("n_pages"), F.sum("rank").alias("total_rank")
    )
    per_variant = iterations + 1
    grid = spark.range(0, 2 * per_variant).select(
        F.when(F.col("id") < per_variant, F.lit("ideal")).otherwise(F.lit("taxed")).alias("variant"),
        (F.col("id") % per_variant).cast("int").alias("round"),
    )
    result = grid.join(stats, ["variant", "round"], "left").select(
        "variant",
        "round",
        F.coalesce(F.col("n_pages"), F.lit(0)).cast("bigint").alias("n_pages"),
        F.coalesce(F.col("total_rank"), F.lit(0.0)).alias("total_rank"),
    )
    try:
        return materialize(result, f"{state_root}/stats")
    finally:
        for frame in kept:
            frame.unpersist()


def best_first(ranks: DataFrame, precision: int = 9) -> DataFrame:
    return ranks.orderBy(F.desc(F.round("rank", precision)), F.asc("id"))


def top_ranks(ranks: DataFrame, k: int | None = 10, precision: int = 9) -> DataFrame:
    """The ``k`` best pages (all when ``k`` is None), best first: ``id, rank``.

    Ranks are compared rounded to ``precision`` places; equal ones go to the smaller id.
    """
    ordered = best_first(ranks, precision)
    return ordered.limit(k) if k is not None else ordered


def ranked_titles(ranks: DataFrame, titles: DataFrame, k: int | None = 10, precision: int = 9) -> DataFrame:
    """Best pages with their titles, best first: ``id, title, rank``.

    The top ``k`` is cut before the join, so an untitled page shortens the list.
    """
    best = top_ranks(ranks, k, precision)
    return best_first(best.join(titles, "id").select("id", "title", "rank"), precision)


def top_titles(ranks: DataFrame, titles: DataFrame, k: int = 10, precision: int = 9) -> DataFrame:
    """Titles whose id is among the ``k`` best-ranked pages: ``id, title``, in no defined order."""
    best = top_ranks(ranks, k, precision).select("id")
    return titles.join(F.broadcast(best), "id", "left_semi").select("id", "title")


def rank_positions(ranks: DataFrame, name: str, precision: int = 9) -> DataFrame:
    """Add ``name``, the 1-based place of each page by rank, best first; equal ranks go by the smaller id."""
    keyed = ranks.withColumn("_place", F.struct((-F.round("rank", precision)).alias("r"), "id"))
    return sequence_number(keyed, ["_place"], name=name).drop("_place")


def rank_change(ideal: DataFrame, taxed: DataFrame) -> DataFrame:
    """Both ranks of every page, its places by them, and how far taxation lifts it."""
    left = rank_positions(ideal, "position_ideal").withColumnRenamed("rank", "rank_ideal")
    right = rank_positions(taxed, "position_taxed").withColumnRenamed("rank", "rank_taxed")
    return left.join(right, "id").select(
        "id", "rank_ideal", "rank_taxed", "position_ideal", "position_taxed",
        (F.col("position_ideal") - F.col("position_taxed")).alias("change"),
    )


# ---------------------------------------------------------------- topic ranking after link injection


def search_titles(titles: DataFrame, pattern: str = TOPIC_PATTERN) -> DataFrame:
    """Titles matching a case-sensitive SQL LIKE pattern: ``id, title``."""
    return titles.where(F.col("title").like(pattern)).select("id", "title")


def resolve_title(titles: DataFrame, pattern: str = TARGET_PATTERN) -> DataFrame:
    """One row: the smallest id whose whole title is LIKE ``pattern``; fails clearly when none matches."""
    message = F.lit(f"no page title is LIKE '{pattern}'")
    return (
        titles.where(F.col("title").like(pattern))
        .agg(F.min("id").alias("_id"))
        .select(F.coalesce(F.col("_id"), F.raise_error(message).cast("bigint")).alias("id"))
    )


def topic_subgraph(merged: DataFrame, titles: DataFrame, pattern: str = TOPIC_PATTERN) -> DataFrame:
    """Merged lists of the sources whose title matches ``pattern``; targets are not filtered."""
    topic = search_titles(titles, pattern).select(F.col("id").alias("src"))
    return merged.join(topic, "src", "left_semi")


def inject_links(topic_lists: DataFrame, target: DataFrame) -> DataFrame:
    """Every list gains one more occurrence of the target, even when already present (sorted multiset).

    ``target`` is the one-row frame of :func:`resolve_title`; it enters as a scalar subquery.
    """
    return topic_lists.select("src", F.sort_array(F.array_append("dsts", target.select("id").scalar())).alias("dsts"))


def _topic_edges(adjacency: DataFrame, titles: DataFrame, pattern: str) -> DataFrame:
    topic = search_titles(titles, pattern).select(F.col("id").alias("src"))
    return edges(adjacency).join(topic, "src", "left_semi")


def _injected_edges(topic_edges: DataFrame, target: DataFrame) -> DataFrame:
    extra = topic_edges.select("src").distinct().select("src", target.select("id").scalar().alias("dst"))
    return topic_edges.unionByName(extra)


def link_bomb_ranks(
    adjacency: DataFrame,
    titles: DataFrame,
    pattern: str = TOPIC_PATTERN,
    target_pattern: str = TARGET_PATTERN,
    iterations: int = 2,
    inject: bool = True,
    state_dir: str | None = None,
) -> DataFrame:
    """Ideal ranks of the topic subgraph after ``iterations`` rounds, with or without the injected links."""
    topic_edges = _topic_edges(adjacency, titles, pattern)
    graph = _injected_edges(topic_edges, resolve_title(titles, target_pattern)) if inject else topic_edges
    return pagerank(graph, iterations, None, state_dir)


def link_bomb(
    adjacency: DataFrame,
    titles: DataFrame,
    pattern: str = TOPIC_PATTERN,
    target_pattern: str = TARGET_PATTERN,
    iterations: int = 2,
    state_dir: str | None = None,
) -> DataFrame:
    """Every page ranked in the injected topic graph, with its title, best first: ``id, title, rank``."""
    ranks = link_bomb_ranks(adjacency, titles, pattern, target_pattern, iterations, True, state_dir)
    return ranked_titles(ranks, titles, k=None)


def link_bomb_rank_change(
    adjacency: DataFrame,
    titles: DataFrame,
    pattern: str = TOPIC_PATTERN,
    target_pattern: str = TARGET_PATTERN,
    iterations: int = 2,
) -> DataFrame:
    """Each page ranked with or without the injected links: ``id, title, rank_before, rank_after``."""
    before = link_bomb_ranks(adjacency, titles, pattern, target_pattern, iterations, inject=False)
    after = link_bomb_ranks(adjacency, titles, pattern, target_pattern, iterations, inject=True)
    both = before.select("id", F.col("rank").alias("rank_before")).join(
        after.select("id", F.col("rank").alias("rank_after")), "id", "full_outer"
    )
    return both.join(titles, "id", "left").select("id", "title", "rank_before", "rank_after")


# ---------------------------------------------------------------- graph profile


def graph_profile(edge_rows: DataFrame, titles: DataFrame) -> DataFrame:
    """One row describing the graph's shape before ranking."""
    nodes = (
        edge_rows.select(F.col("src").alias("id"), F.lit(True).alias("_out"), F.lit(False).alias("_in"))
        .unionByName(edge_rows.select(F.col("dst").alias("id"), F.lit(False).alias("_out"), F.lit(True).alias("_in")))
        .groupBy("id")
        .agg(F.max("_out").alias("_out"), F.max("_in").alias("_in"))
    )
    titled = nodes.join(titles.select("id", F.lit(True).alias("_titled")).distinct(), "id", "left")
    node_stats = titled.agg(
        F.sum(F.col("_out").cast("long")).alias("n_sources"),
        F.sum(F.col("_in").cast("long")).alias("n_targets"),
        F.sum((F.col("_in") & ~F.col("_out")).cast("long")).alias("n_dead_ends"),
        F.sum((F.col("_out") & ~F.col("_in")).cast("long")).alias("n_unlinked_sources"),
        F.sum(F.col("_titled").isNull().cast("long")).alias("n_untitled"),
    )
    pairs = edge_rows.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_n"))
    edge_stats = pairs.agg(
        F.sum("_n").alias("n_edges"),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("_n")).otherwise(0)).alias("n_self_links"),
        F.sum(F.col("_n") - 1).alias("n_repeated_edges"),
    )
    title_stats = titles.agg(F.count(F.lit(1)).alias("n_titles"))
    columns = [
        (title_stats, "n_titles"), (node_stats, "n_sources"), (edge_stats, "n_edges"), (node_stats, "n_targets"),
        (node_stats, "n_dead_ends"), (edge_stats, "n_self_links"), (edge_stats, "n_repeated_edges"),
        (node_stats, "n_unlinked_sources"), (node_stats, "n_untitled"),
    ]
    return one_row(titles.sparkSession, columns)


def one_row(spark, columns: list[tuple[DataFrame, str]]) -> DataFrame:
    """One row of named values, each taken from a one-row frame as a scalar subquery (0 when null).

    Subqueries over the same frame are merged by the optimizer, so each frame is computed once.
    """
    values = [F.coalesce(frame.select(name).scalar(), F.lit(0)).cast("bigint").alias(name) for frame, name in columns]
    return spark.range(1).select(*values)


def dead_end_pages(edge_rows: DataFrame, titles: DataFrame) -> DataFrame:
    """Pages that receive links but link nowhere: ``id, title, in_degree`` (title null when untitled)."""
    sources = edge_rows.select(F.col("src").alias("id")).distinct()
    ends = in_degree(edge_rows).join(sources, "id", "left_anti")
    return ends.join(titles, "id", "left").select("id", "title", "in_degree")
