"""DuckDB reference SQL for the link-graph jobs, over views ``link_lines`` and ``page_titles``.

PageRank is a recursive CTE: each step joins the previous round's ranks to the weighted edges and sums
what every target receives, so pages receiving nothing drop out exactly as in the Spark job.
"""

from __future__ import annotations

from corpusrank.plans.text_sql import TERMS

# Well-formed link lines, parsed: source, the rest after the colon and white space, and its pieces.
LINK_ROWS = r"""
link_rows AS (
  SELECT line_id, line,
         regexp_full_match(line, '[0-9]+:[ \t\n\x0B\f\r]+[\s\S]*') AS valid,
         regexp_extract(line, '^[0-9]+:[ \t\n\x0B\f\r]+([\s\S]*)$', 1) AS rest
  FROM link_lines
),
parsed_links AS (
  SELECT line_id, TRY_CAST(regexp_extract(line, '^([0-9]+):', 1) AS BIGINT) AS src,
         CASE WHEN rest = '' THEN []::VARCHAR[] ELSE string_split(rest, ' ') END AS pieces
  FROM link_rows WHERE valid
),
adjacency AS (
  SELECT line_id, src,
         list_transform(list_filter(pieces, lambda p: regexp_full_match(p, '[0-9]+')), lambda p: CAST(p AS BIGINT))
           AS dsts
  FROM parsed_links WHERE src IS NOT NULL
),
distinct_lines AS (SELECT DISTINCT src, dsts FROM adjacency),
edges AS (SELECT src, unnest(dsts) AS dst FROM distinct_lines),
degrees AS (SELECT src, count(*) AS out_degree FROM edges GROUP BY src),
weighted AS (SELECT e.src, e.dst, d.out_degree FROM edges e JOIN degrees d USING (src)),
titles AS (SELECT page_id AS id, title FROM page_titles)"""


def _pagerank(base: float | None, rounds: int, weighted: str = "weighted", sources: str = "degrees") -> str:
    """A CTE ``pr(round, id, rank)`` holding every round 0..rounds."""
    step = "sum(pr.rank / w.out_degree)" if base is None else f"{base} + {1 - base} * sum(pr.rank / w.out_degree)"
    return f""",
pr(round, id, rank) AS (
  SELECT 0, src, CAST(1.0 AS DOUBLE) FROM {sources}
  UNION ALL
  SELECT pr.round + 1, w.dst, {step}
  FROM pr JOIN {weighted} w ON w.src = pr.id
  WHERE pr.round < {rounds}
  GROUP BY pr.round, w.dst
)"""


def _final(base: float | None, rounds: int = 25) -> str:
    return f"WITH RECURSIVE {LINK_ROWS}{_pagerank(base, rounds)}"


READ_ADJACENCY_SQL = f"WITH {LINK_ROWS} SELECT line_id, src, dsts FROM adjacency"

MERGE_ADJACENCY_SQL = f"""
WITH {LINK_ROWS}
SELECT src, list_sort(flatten(list(dsts))) AS dsts FROM distinct_lines WHERE len(dsts) > 0 GROUP BY src
"""

EDGES_SQL = f"WITH {LINK_ROWS} SELECT src, dst FROM edges"

OUT_DEGREE_SQL = f"WITH {LINK_ROWS} SELECT src, out_degree FROM degrees"

IN_DEGREE_SQL = f"WITH {LINK_ROWS} SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst"

INITIAL_RANKS_SQL = f"WITH {LINK_ROWS} SELECT src AS id, CAST(1.0 AS DOUBLE) AS rank FROM degrees"

RANK_CONTRIBUTIONS_SQL = f"WITH {LINK_ROWS} SELECT src, dst, 1.0 / out_degree AS contribution FROM weighted"

RANK_STEP_IDEAL_SQL = f"WITH {LINK_ROWS} SELECT dst AS id, sum(1.0 / out_degree) AS rank FROM weighted GROUP BY dst"

RANK_STEP_TAXED_SQL = (
    f"WITH {LINK_ROWS} SELECT dst AS id, 0.15 + 0.85 * sum(1.0 / out_degree) AS rank FROM weighted GROUP BY dst"
)

PAGERANK_SQL = _final(None) + " SELECT id, rank FROM pr WHERE round = 25"

PAGERANK_TAXED_SQL = _final(0.15) + " SELECT id, rank FROM pr WHERE round = 25"

TOP_RANKS_SQL = _final(None) + """
SELECT id, rank FROM pr WHERE round = 25 ORDER BY round(rank, 9) DESC, id LIMIT 10
"""


def _top_titles(base: float | None) -> str:
    return _final(base) + """,
best AS (SELECT id, rank FROM pr WHERE round = 25 ORDER BY round(rank, 9) DESC, id LIMIT 10)
SELECT b.id, t.title, b.rank FROM best b JOIN titles t USING (id) ORDER BY round(b.rank, 9) DESC, b.id
"""


def _top_title_names(base: float | None) -> str:
    return _final(base) + """,
best AS (SELECT id FROM pr WHERE round = 25 ORDER BY round(rank, 9) DESC, id LIMIT 10)
SELECT id, title FROM titles WHERE id IN (SELECT id FROM best)
"""


PAGERANK_TOP_TITLES_SQL = _top_titles(None)

PAGERANK_TAXED_TOP_TITLES_SQL = _top_titles(0.15)

RANK_TOP_TITLES_SQL = _top_title_names(None)

RANK_TAXED_TOP_TITLES_SQL = _top_title_names(0.15)

RANKED_TITLES_ALL_SQL = _final(None) + """
SELECT p.id, t.title, p.rank FROM pr p JOIN titles t USING (id) WHERE p.round = 25 ORDER BY round(p.rank, 9) DESC, p.id
"""

PAGERANK_MASS_BY_ROUND_SQL = f"""
WITH RECURSIVE {LINK_ROWS}{_pagerank(None, 25).replace("pr(round", "ideal(round").replace("pr.", "ideal.").replace("FROM pr JOIN", "FROM ideal JOIN")}
{_pagerank(0.15, 25).replace("pr(round", "taxed(round").replace("pr.", "taxed.").replace("FROM pr JOIN", "FROM taxed JOIN")},
rounds AS (SELECT range AS round FROM range(0, 26)),
stats AS (
  SELECT 'ideal' AS variant, round, count(*) AS n_pages, sum(rank) AS total_rank FROM ideal GROUP BY round
  UNION ALL
  SELECT 'taxed', round, count(*), sum(rank) FROM taxed GROUP BY round
)
SELECT g.variant, CAST(g.round AS INTEGER) AS round, coalesce(s.n_pages, 0) AS n_pages,
       coalesce(s.total_rank, 0.0) AS total_rank
FROM (SELECT v.variant, r.round FROM (SELECT 'ideal' AS variant UNION ALL SELECT 'taxed') v, rounds r) g
LEFT JOIN stats s ON s.variant = g.variant AND s.round = g.round
"""

SEARCH_TITLES_SQL = f"WITH {LINK_ROWS} SELECT id, title FROM titles WHERE title LIKE '%surfing%'"

RESOLVE_TITLE_SQL = f"WITH {LINK_ROWS} SELECT min(id) AS id FROM titles WHERE title LIKE 'Rocky_Mountain_National_Park'"

TOPIC = """,
merged AS (SELECT src, list_sort(flatten(list(dsts))) AS dsts FROM distinct_lines WHERE len(dsts) > 0 GROUP BY src),
topic AS (SELECT * FROM merged WHERE src IN (SELECT id FROM titles WHERE title LIKE '%surfing%')),
target AS (SELECT min(id) AS id FROM titles WHERE title LIKE 'Rocky_Mountain_National_Park')"""

TOPIC_SUBGRAPH_SQL = f"WITH {LINK_ROWS}{TOPIC} SELECT src, dsts FROM topic"

INJECT_LINKS_SQL = f"""
WITH {LINK_ROWS}{TOPIC}
SELECT src, list_sort(list_append(dsts, (SELECT id FROM target))) AS dsts FROM topic
"""

BOMB = """,
before_edges AS (SELECT src, unnest(dsts) AS dst FROM topic),
after_edges AS (SELECT src, dst FROM before_edges UNION ALL SELECT src, (SELECT id FROM target) FROM topic),
before_w AS (
  SELECT e.src, e.dst, d.n AS out_degree FROM before_edges e
  JOIN (SELECT src, count(*) AS n FROM before_edges GROUP BY src) d USING (src)
),
after_w AS (
  SELECT e.src, e.dst, d.n AS out_degree FROM after_edges e
  JOIN (SELECT src, count(*) AS n FROM after_edges GROUP BY src) d USING (src)
),
topic_sources AS (SELECT src FROM topic)"""


def _bomb_rounds(name: str, weighted: str) -> str:
    return (
        _pagerank(None, 2, weighted, "topic_sources")
        .replace("pr(round", f"{name}(round")
        .replace("pr.", f"{name}.")
        .replace("FROM pr JOIN", f"FROM {name} JOIN")
    )


LINK_BOMB_SQL = f"""
WITH RECURSIVE {LINK_ROWS}{TOPIC}{BOMB}{_bomb_rounds("after_pr", "after_w")}
SELECT p.id, t.title, p.rank FROM after_pr p JOIN titles t USING (id) WHERE p.round = 2
ORDER BY round(p.rank, 9) DESC, p.id
"""

LINK_BOMB_RANK_CHANGE_SQL = f"""
WITH RECURSIVE {LINK_ROWS}{TOPIC}{BOMB}{_bomb_rounds("before_pr", "before_w")}{_bomb_rounds("after_pr", "after_w")},
b AS (SELECT id, rank FROM before_pr WHERE round = 2),
a AS (SELECT id, rank FROM after_pr WHERE round = 2)
SELECT coalesce(b.id, a.id) AS id, t.title, b.rank AS rank_before, a.rank AS rank_after
FROM b FULL OUTER JOIN a ON a.id = b.id LEFT JOIN titles t ON t.id = coalesce(b.id, a.id)
"""

GRAPH_PROFILE_SQL = f"""
WITH {LINK_ROWS},
sources AS (SELECT DISTINCT src AS id FROM edges),
targets AS (SELECT DISTINCT dst AS id FROM edges),
nodes AS (SELECT id FROM sources UNION SELECT id FROM targets),
pairs AS (SELECT src, dst, count(*) AS n FROM edges GROUP BY src, dst)
SELECT (SELECT count(*) FROM page_titles) AS n_titles,
       (SELECT count(*) FROM sources) AS n_sources,
       (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM targets) AS n_targets,
       (SELECT count(*) FROM targets WHERE id NOT IN (SELECT id FROM sources)) AS n_dead_ends,
       (SELECT count(*) FROM edges WHERE src = dst) AS n_self_links,
       (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM pairs) AS n_repeated_edges,
       (SELECT count(*) FROM sources WHERE id NOT IN (SELECT id FROM targets)) AS n_unlinked_sources,
       (SELECT count(*) FROM nodes WHERE id NOT IN (SELECT id FROM titles)) AS n_untitled
"""

DEAD_END_PAGES_SQL = f"""
WITH {LINK_ROWS}
SELECT e.dst AS id, t.title, count(*) AS in_degree
FROM edges e LEFT JOIN titles t ON t.id = e.dst
WHERE e.dst NOT IN (SELECT src FROM edges)
GROUP BY e.dst, t.title
"""

DUPLICATE_TITLES_SQL = """
SELECT title, count(*) AS n_ids, min(page_id) AS min_id FROM page_titles GROUP BY title HAVING count(*) >= 2
"""

READ_TITLES_SQL = "SELECT row_number() OVER (ORDER BY page_id) AS id, title FROM page_titles"

STREAMING_ADJACENCY_MERGE_SQL = MERGE_ADJACENCY_SQL

LINK_SUGGESTIONS_SQL = f"""
WITH {TERMS}, {LINK_ROWS},
named AS (
  SELECT id, title,
         regexp_extract_all(lower(regexp_replace(replace(title, '_', ' '), '[^A-Za-z0-9 \\t\\n\\r\\f]', '', 'g')), '[a-z0-9]+') AS words
  FROM titles
),
found AS (
  SELECT o.doc_id, n.id AS page_id, n.title
  FROM occurrences o JOIN named n ON o.term = n.words[1] JOIN termed t ON t.line_id = o.line_id
  WHERE t.terms[o.pos + 1:o.pos + len(n.words)] = n.words
)
SELECT doc_id, page_id, title, count(*) AS mentions
FROM found
WHERE doc_id <> page_id AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.src = doc_id AND e.dst = page_id)
GROUP BY doc_id, page_id, title
"""

LINK_TRIANGLES_SQL = f"""
WITH {LINK_ROWS},
pages AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
near AS (SELECT src AS a, dst AS b FROM edges WHERE src != dst UNION SELECT dst, src FROM edges WHERE src != dst),
degree AS (SELECT a AS id, count(*) AS n FROM near GROUP BY a),
found AS (
  SELECT x.a AS id, count(*) AS triangles
  FROM near x JOIN near y ON x.a = y.a AND x.b < y.b JOIN near z ON z.a = x.b AND z.b = y.b GROUP BY x.a
)
SELECT id, title, coalesce(triangles, 0) AS triangles,
       CASE WHEN n > 1 THEN 2.0 * coalesce(triangles, 0) / (n * (n - 1)) ELSE 0.0 END::DOUBLE AS clustering
FROM pages LEFT JOIN degree USING (id) LEFT JOIN found USING (id) LEFT JOIN titles USING (id)
"""
