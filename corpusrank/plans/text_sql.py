"""DuckDB reference SQL for the text jobs, over a view ``dump_lines``.

Each constant states, in plain SQL, what the job of the same name returns; the tests run both and compare.
The SQL re-derives the parsing rules independently: trailing empty fields are dropped by stripping
trailing separators, and terms are ASCII letters and digits after deleting everything else.
"""

from __future__ import annotations

# Parsed dump lines: all fields, and the field count once trailing empty fields are dropped.
PARSED = r"""
parsed AS (
  SELECT line_id, dump_file, line_no, line, fetched_at,
         string_split(line, '<====>') AS f,
         CASE WHEN regexp_replace(line, '(<====>)+$', '') = '' THEN 0
              ELSE len(string_split(regexp_replace(line, '(<====>)+$', ''), '<====>')) END AS n_fields
  FROM dump_lines
)"""

ARTICLES = PARSED + r""",
articles AS (
  SELECT line_id, TRY_CAST(f[2] AS BIGINT) AS doc_id, f[1] AS title, f[3] AS text, fetched_at, n_fields
  FROM parsed
  WHERE n_fields >= 3 AND regexp_full_match(f[2], '[0-9]+')
)"""

TERMS = ARTICLES + r""",
termed AS (
  SELECT line_id, doc_id,
         regexp_extract_all(lower(regexp_replace(text, '[^A-Za-z0-9 \t\n\r\f]', '', 'g')), '[a-z0-9]+') AS terms
  FROM articles
),
occurrences AS (
  SELECT line_id, doc_id, unnest(terms) AS term, generate_subscripts(terms, 1) - 1 AS pos FROM termed
)"""

POSTINGS = TERMS + r""",
postings AS (SELECT doc_id, term, count(*) AS freq FROM occurrences GROUP BY doc_id, term),
peaks AS (SELECT doc_id, max(freq) AS max_freq FROM postings GROUP BY doc_id),
dfs AS (SELECT term, count(*) AS df FROM postings GROUP BY term),
ids AS (
  SELECT DISTINCT TRY_CAST(f[2] AS BIGINT) AS doc_id FROM parsed
  WHERE line <> '' AND n_fields >= 2 AND regexp_full_match(f[2], '[0-9]+')
),
n_rows AS (SELECT count(*) AS n FROM dump_lines WHERE line <> ''),
n_ids AS (SELECT count(*) AS n FROM ids),
n_tokenized AS (SELECT count(DISTINCT doc_id) AS n FROM termed WHERE len(terms) > 0)"""


def _tfidf(n_table: str, division: str) -> str:
    n = f"(SELECT n FROM {n_table})"
    ratio = f"CAST({n} // d.df AS DOUBLE)" if division == "integer" else f"{n} / d.df"
    return f"""
WITH {POSTINGS}
SELECT p.doc_id, p.term, p.freq,
       0.5 + 0.5 * p.freq / k.max_freq AS tf,
       d.df,
       log10({ratio}) AS idf,
       (0.5 + 0.5 * p.freq / k.max_freq) * log10({ratio}) AS tfidf
FROM postings p JOIN peaks k USING (doc_id) JOIN dfs d USING (term)
"""


READ_ARTICLES_SQL = f"""
WITH {PARSED}
SELECT line_id, f[1] AS title,
       CASE WHEN n_fields >= 2 AND regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS doc_id,
       CASE WHEN n_fields >= 3 THEN f[3] END AS text,
       CAST(n_fields AS INTEGER) AS n_fields
FROM parsed WHERE line <> ''
"""

VALID_ARTICLES_SQL = f"WITH {ARTICLES} SELECT line_id, doc_id, title, text FROM articles"

VALID_ARTICLES_EXACT_SQL = f"WITH {ARTICLES} SELECT line_id, doc_id, title, text FROM articles WHERE n_fields = 3"

RAW_TOKENS_SQL = r"""
WITH toks AS (SELECT line_id, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM dump_lines)
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token FROM toks
"""

TOKENS_SQL = f"WITH {TERMS} SELECT line_id, doc_id, CAST(pos AS INTEGER) AS pos, term FROM occurrences"

SENTENCE_SPLIT = r"""
split_sentences AS (
  SELECT line_id, doc_id,
         CASE WHEN regexp_replace(text, '(\. )+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(text, '(\. )+$', ''), '. ') END AS s
  FROM articles
),
sentence_rows AS (
  SELECT line_id, doc_id, CAST(generate_subscripts(s, 1) - 1 AS INTEGER) AS pos, unnest(s) AS sentence
  FROM split_sentences
)"""

SENTENCES_SQL = f"WITH {ARTICLES}, {SENTENCE_SPLIT} SELECT line_id, doc_id, pos, sentence FROM sentence_rows"

VOCABULARY_SQL = f"WITH {TERMS} SELECT DISTINCT term FROM occurrences"

CORPUS_TERM_COUNTS_SQL = f"WITH {TERMS} SELECT term, count(*) AS freq FROM occurrences GROUP BY term"

DOCUMENT_TERM_COUNTS_SQL = f"WITH {TERMS} SELECT doc_id, term, count(*) AS freq FROM occurrences GROUP BY doc_id, term"

DOCUMENT_COUNT_SQL = f"""
WITH {POSTINGS}
SELECT (SELECT n FROM n_rows) AS n_rows, (SELECT n FROM n_ids) AS n_ids, (SELECT n FROM n_tokenized) AS n_tokenized
"""

NUMBER_DOCUMENTS_SQL = f"""
WITH {POSTINGS}
SELECT doc_id, row_number() OVER (ORDER BY CAST(doc_id AS VARCHAR) COLLATE "binary") AS seq FROM ids
"""

BIGRAMS = r""",
bigram_rows AS (
  SELECT line_id, doc_id,
         unnest(list_transform(range(1, len(terms)), lambda i: terms[i] || ' ' || terms[i + 1])) AS ngram
  FROM termed
)"""

BIGRAM_COUNTS_SQL = f"WITH {TERMS}{BIGRAMS} SELECT ngram, count(*) AS freq FROM bigram_rows GROUP BY ngram"

DOCUMENT_BIGRAM_COUNTS_SQL = (
    f"WITH {TERMS}{BIGRAMS} SELECT doc_id, ngram, count(*) AS freq FROM bigram_rows GROUP BY doc_id, ngram"
)

TRIGRAM_COUNTS_SQL = f"""
WITH {TERMS}
SELECT ngram, count(*) AS freq FROM (
  SELECT unnest(list_transform(range(1, len(terms) - 1),
                               lambda i: terms[i] || ' ' || terms[i + 1] || ' ' || terms[i + 2])) AS ngram
  FROM termed
) GROUP BY ngram
"""

RAW_WORD_COUNT_SQL = r"""
SELECT token, count(*) AS freq
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS token FROM dump_lines)
GROUP BY token
"""

VOCABULARY_SHARD = """
CASE WHEN substr(term, 1, 1) BETWEEN 'a' AND 'd' THEN 0
     WHEN substr(term, 1, 1) BETWEEN 'e' AND 'k' THEN 1
     WHEN substr(term, 1, 1) BETWEEN 'l' AND 'p' THEN 2
     WHEN substr(term, 1, 1) BETWEEN 'q' AND 'z' THEN 3
     ELSE 4 END"""

VOCABULARY_PROFILE_SQL = f"WITH {TERMS} SELECT DISTINCT CAST({VOCABULARY_SHARD} AS INTEGER) AS shard, term FROM occurrences"

DOCUMENT_PROFILE_SQL = DOCUMENT_TERM_COUNTS_SQL

CORPUS_PROFILE_SQL = CORPUS_TERM_COUNTS_SQL

FREQUENCY_BANDS_SQL = f"""
WITH {TERMS}, counts AS (SELECT term, count(*) AS freq FROM occurrences GROUP BY term)
SELECT CAST(CASE WHEN freq > 10000 THEN 0 WHEN freq > 100 THEN 1 WHEN freq > 10 THEN 2
                 WHEN freq > 5 THEN 3 WHEN freq > 3 THEN 4 ELSE 5 END AS INTEGER) AS band, term, freq
FROM counts
"""

DOCUMENT_SHARDS_SQL = f"""
WITH {TERMS}
SELECT CAST(doc_id % 20 AS INTEGER) AS shard, doc_id, term, count(*) AS freq FROM occurrences GROUP BY doc_id, term
"""

DOCUMENT_FREQUENCY_SQL = f"WITH {POSTINGS} SELECT term, df FROM dfs"

IDF_INTEGER_SQL = f"WITH {POSTINGS} SELECT term, df, log10(CAST((SELECT n FROM n_ids) // df AS DOUBLE)) AS idf FROM dfs"

IDF_REAL_SQL = f"WITH {POSTINGS} SELECT term, df, log10((SELECT n FROM n_ids) / df) AS idf FROM dfs"

AUGMENTED_TF_SQL = f"""
WITH {POSTINGS}
SELECT doc_id, term, freq, max_freq, 0.5 + 0.5 * freq / max_freq AS tf FROM postings JOIN peaks USING (doc_id)
"""

TFIDF_SQL = _tfidf("n_ids", "integer")

TFIDF_REAL_SQL = _tfidf("n_ids", "real")

TFIDF_BY_LINE_COUNT_SQL = _tfidf("n_rows", "integer")

TFIDF_BY_DISTINCT_IDS_SQL = TFIDF_SQL

TERM_SHARD_NINE = """
CASE WHEN substr(term, 1, 1) BETWEEN '0' AND '9' OR substr(term, 1, 1) BETWEEN 'a' AND 'c' THEN 0
     WHEN substr(term, 1, 1) BETWEEN 'd' AND 'f' THEN 1
     WHEN substr(term, 1, 1) BETWEEN 'g' AND 'i' THEN 2
     WHEN substr(term, 1, 1) BETWEEN 'j' AND 'l' THEN 3
     WHEN substr(term, 1, 1) BETWEEN 'm' AND 'o' THEN 4
     WHEN substr(term, 1, 1) BETWEEN 'p' AND 'r' THEN 5
     WHEN substr(term, 1, 1) BETWEEN 's' AND 'u' THEN 6
     WHEN substr(term, 1, 1) BETWEEN 'v' AND 'x' THEN 7
     ELSE 8 END"""

TFIDF_BY_TOKENIZED_DOCS_SQL = f"""
SELECT *, CAST({TERM_SHARD_NINE} AS INTEGER) AS shard FROM ({_tfidf("n_tokenized", "integer")})
"""

TFIDF_TEXT_RELOAD_SQL = f"SELECT doc_id, term, tfidf FROM ({TFIDF_SQL})"

TOP_TERMS_PER_DOCUMENT_SQL = f"""
SELECT doc_id, CAST(rank AS INTEGER) AS rank, term, tfidf FROM (
  SELECT doc_id, term, tfidf,
         row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 9) DESC, term COLLATE "binary") AS rank
  FROM ({TFIDF_SQL})
) WHERE rank <= 5
"""


def _sentence_weights(n_table: str) -> str:
    """Per term occurrence of each sentence, its document's weight under corpus size ``n_table``."""
    return f"""
WITH {POSTINGS}, {SENTENCE_SPLIT},
weights AS (
  SELECT p.doc_id, p.term,
         (0.5 + 0.5 * p.freq / k.max_freq) * log10(CAST((SELECT n FROM {n_table}) // d.df AS DOUBLE)) AS tfidf
  FROM postings p JOIN peaks k USING (doc_id) JOIN dfs d USING (term)
),
sentence_terms AS (
  SELECT line_id, doc_id, pos,
         regexp_extract_all(lower(regexp_replace(sentence, '[^A-Za-z0-9 \\t\\n\\r\\f]', '', 'g')), '[a-z0-9]+') AS t
  FROM sentence_rows
),
occurrence_weights AS (
  SELECT o.line_id, o.doc_id, o.pos, o.term_pos, o.term, coalesce(w.tfidf, 0.0) AS tfidf
  FROM (SELECT line_id, doc_id, pos, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS term_pos, unnest(t) AS term
        FROM sentence_terms) o
  LEFT JOIN weights w ON w.doc_id = o.doc_id AND w.term = o.term
),
ranked_weights AS (
  SELECT line_id, pos, tfidf,
         row_number() OVER (PARTITION BY line_id, pos ORDER BY tfidf DESC) AS r,
         count(*) OVER (PARTITION BY line_id, pos) AS n_occ,
         dense_rank() OVER (PARTITION BY line_id, pos ORDER BY tfidf DESC) AS dr
  FROM occurrence_weights
),
top5 AS (
  SELECT line_id, pos, CASE WHEN max(n_occ) > 5 THEN sum(tfidf) FILTER (WHERE r <= 5) ELSE 0.0 END AS score
  FROM ranked_weights GROUP BY line_id, pos
),
top3_distinct AS (
  SELECT line_id, pos, sum(tfidf) AS score FROM (
    SELECT DISTINCT line_id, pos, tfidf, dr FROM ranked_weights WHERE dr <= 3
  ) GROUP BY line_id, pos
)"""


SENTENCE_TERM_WEIGHTS_SQL = _sentence_weights("n_ids") + """
SELECT line_id, doc_id, pos, term_pos, term, tfidf FROM occurrence_weights
"""


def _scores(n_table: str, scoring: str) -> str:
    return _sentence_weights(n_table) + f""",
scores AS (
  SELECT s.line_id, s.doc_id, s.pos, s.sentence, round(coalesce(t.score, 0.0), 9) AS score
  FROM sentence_rows s LEFT JOIN {scoring} t USING (line_id, pos)
)"""


SENTENCE_SCORES_TOP5_SQL = _scores("n_rows", "top5") + " SELECT line_id, doc_id, pos, score FROM scores"

SENTENCE_SCORES_TOP3_DISTINCT_SQL = (
    _scores("n_ids", "top3_distinct") + " SELECT line_id, doc_id, pos, score FROM scores"
)

CHOSEN_COLLAPSE = """,
placed AS (
  SELECT *, min(pos) OVER (PARTITION BY line_id, sentence) AS placed_pos FROM scores
),
best AS (
  SELECT line_id, doc_id, score, arg_max(placed_pos, pos) AS pos, arg_max(sentence, pos) AS sentence
  FROM placed GROUP BY line_id, doc_id, score
),
chosen AS (
  SELECT line_id, doc_id, CAST(pos AS INTEGER) AS pos, sentence, score FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY score DESC) AS r FROM best
  ) WHERE r <= 3
)"""

CHOSEN_KEEP = """,
chosen AS (
  SELECT line_id, doc_id, pos, sentence, score FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, pos) AS r FROM scores
  ) WHERE r <= 3
)"""

SUMMARY = """
SELECT a.line_id, a.doc_id,
       coalesce((SELECT string_agg(c.sentence || '. ', '' ORDER BY c.pos) FROM chosen c WHERE c.line_id = a.line_id), '')
         AS summary
FROM articles a
"""

TOP_SENTENCES_SQL = _scores("n_rows", "top5") + CHOSEN_COLLAPSE + " SELECT * FROM chosen"

ARTICLE_SUMMARIES_TOP5_SQL = _scores("n_rows", "top5") + CHOSEN_COLLAPSE + SUMMARY

ARTICLE_SUMMARIES_TOP3_DISTINCT_SQL = _scores("n_ids", "top3_distinct") + CHOSEN_COLLAPSE + SUMMARY

ARTICLE_SUMMARIES_KEEP_TIES_SQL = _scores("n_rows", "top5") + CHOSEN_KEEP + SUMMARY

READ_LINES_SQL = r"""
WITH pieces AS (SELECT regexp_split_to_array(line || chr(10), '\r\n|\r|\n') AS p FROM dump_lines)
SELECT unnest(p[1:len(p) - 1]) AS text FROM pieces
"""

STREAMING_CORPUS_TERM_COUNTS_SQL = CORPUS_TERM_COUNTS_SQL

STREAMING_TERM_BURSTS_SQL = f"""
WITH {TERMS},
daily AS (
  SELECT CAST(l.fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, o.term, count(*) AS freq
  FROM occurrences o JOIN dump_lines l USING (line_id) WHERE l.fetched_at IS NOT NULL GROUP BY ALL
),
totals AS (SELECT day, sum(freq) AS total FROM daily GROUP BY day),
earlier AS (
  SELECT d.day, d.term, d.freq, t.total,
         coalesce((SELECT sum(e.freq) FROM daily e WHERE e.term = d.term AND e.day < d.day), 0) AS earlier_freq,
         (SELECT sum(e.total) FROM totals e WHERE e.day < d.day) AS earlier_total
  FROM daily d JOIN totals t USING (day) WHERE d.freq >= 10
)
SELECT day, term, freq, CAST(earlier_freq AS BIGINT) AS earlier_freq
FROM earlier WHERE freq * earlier_total >= 3 * earlier_freq * total
"""
