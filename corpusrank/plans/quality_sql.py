"""DuckDB reference SQL for the input-check and upkeep jobs."""

from __future__ import annotations

from corpusrank.plans.graph_sql import LINK_ROWS
from corpusrank.plans.text_sql import ARTICLES, PARSED

CLASSIFIED = PARSED + """,
classified AS (
  SELECT *,
         CASE WHEN line = '' THEN 'empty'
              WHEN n_fields < 3 THEN 'short'
              WHEN NOT coalesce(regexp_full_match(f[2], '[0-9]+'), false) OR TRY_CAST(f[2] AS BIGINT) IS NULL
                THEN 'bad_id'
              ELSE 'article' END AS kind
  FROM parsed
)"""

DUMP_LINE_QUARANTINE_SQL = f"""
WITH {CLASSIFIED}
SELECT line_id, dump_file, line_no, kind AS reason FROM classified WHERE kind IN ('short', 'bad_id')
"""

DUMP_LINE_AUDIT_SQL = f"""
WITH {CLASSIFIED},
flags AS (
  SELECT *,
         line_id > min(line_id) OVER (PARTITION BY line) AS repeated,
         fetched_at < max(fetched_at) OVER (PARTITION BY dump_file ORDER BY line_no
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
  FROM classified
)
SELECT dump_file,
       count(*) AS n_lines,
       count(*) FILTER (WHERE kind = 'empty') AS n_empty,
       count(*) FILTER (WHERE kind = 'short') AS n_short,
       count(*) FILTER (WHERE kind = 'bad_id') AS n_bad_id,
       count(*) FILTER (WHERE kind = 'article') AS n_valid,
       count(*) FILTER (WHERE kind = 'article' AND n_fields >= 4) AS n_extra,
       count(*) FILTER (WHERE repeated) AS n_repeated,
       count(*) FILTER (WHERE late) AS n_late,
       count(*) FILTER (WHERE fetched_at IS NULL) AS n_no_time
FROM flags GROUP BY dump_file
"""

LINK_LINE_AUDIT_SQL = f"""
WITH {LINK_ROWS},
valid_lines AS (
  SELECT p.line_id, p.src, a.dsts, p.pieces FROM parsed_links p JOIN adjacency a USING (line_id)
),
line_counts AS (SELECT src, dsts, count(*) AS n FROM valid_lines GROUP BY src, dsts)
SELECT (SELECT count(*) FROM link_lines) AS n_lines,
       (SELECT count(*) FROM link_lines) - (SELECT count(*) FROM valid_lines) AS n_malformed,
       (SELECT count(*) FROM valid_lines WHERE len(dsts) = 0) AS n_no_target,
       (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM line_counts) AS n_repeated,
       (SELECT count(*) FROM (SELECT src FROM line_counts WHERE len(dsts) > 0 GROUP BY src HAVING count(*) >= 2))
         AS n_split_sources,
       (SELECT CAST(coalesce(sum(len(list_filter(pieces, lambda p: NOT regexp_full_match(p, '[0-9]+')))), 0) AS BIGINT)
          FROM valid_lines) AS n_skipped_tokens
"""

CURRENT_ARTICLES_SQL = f"""
WITH {ARTICLES}
SELECT doc_id, line_id, title, text, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id
                               ORDER BY fetched_at IS NOT NULL DESC, fetched_at DESC, line_id DESC) AS r
  FROM articles
) WHERE r = 1
"""

STREAMING_CURRENT_ARTICLES_SQL = CURRENT_ARTICLES_SQL

STREAMING_DUMP_QUARANTINE_SQL = DUMP_LINE_QUARANTINE_SQL
