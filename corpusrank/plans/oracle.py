"""DuckDB reference SQL for the jobs, keyed by job name, over views named after the raw tables
(``dump_lines``, ``link_lines``, ``page_titles``)."""

from __future__ import annotations

from corpusrank.plans import graph_sql as G
from corpusrank.plans import quality_sql as Q
from corpusrank.plans import text_sql as T

REFERENCE_SQL: dict[str, str] = {
    "read_lines": T.READ_LINES_SQL,
    "read_articles": T.READ_ARTICLES_SQL,
    "valid_articles": T.VALID_ARTICLES_SQL,
    "valid_articles_exact": T.VALID_ARTICLES_EXACT_SQL,
    "read_adjacency": G.READ_ADJACENCY_SQL,
    "read_titles": G.READ_TITLES_SQL,
    "tfidf_text_reload": T.TFIDF_TEXT_RELOAD_SQL,
    "document_shards": T.DOCUMENT_SHARDS_SQL,
    "frequency_bands": T.FREQUENCY_BANDS_SQL,
    "pagerank_top_titles": G.PAGERANK_TOP_TITLES_SQL,
    "pagerank_taxed_top_titles": G.PAGERANK_TAXED_TOP_TITLES_SQL,
    "rank_top_titles": G.RANK_TOP_TITLES_SQL,
    "rank_taxed_top_titles": G.RANK_TAXED_TOP_TITLES_SQL,
    "link_bomb": G.LINK_BOMB_SQL,
    "pagerank": G.PAGERANK_SQL,
    "pagerank_taxed": G.PAGERANK_TAXED_SQL,
    "top_ranks": G.TOP_RANKS_SQL,
    "ranked_titles_all": G.RANKED_TITLES_ALL_SQL,
    "link_bomb_rank_change": G.LINK_BOMB_RANK_CHANGE_SQL,
    "pagerank_mass_by_round": G.PAGERANK_MASS_BY_ROUND_SQL,
    "merge_adjacency": G.MERGE_ADJACENCY_SQL,
    "edges": G.EDGES_SQL,
    "out_degree": G.OUT_DEGREE_SQL,
    "in_degree": G.IN_DEGREE_SQL,
    "initial_ranks": G.INITIAL_RANKS_SQL,
    "rank_contributions": G.RANK_CONTRIBUTIONS_SQL,
    "rank_step_ideal": G.RANK_STEP_IDEAL_SQL,
    "rank_step_taxed": G.RANK_STEP_TAXED_SQL,
    "search_titles": G.SEARCH_TITLES_SQL,
    "resolve_title": G.RESOLVE_TITLE_SQL,
    "topic_subgraph": G.TOPIC_SUBGRAPH_SQL,
    "inject_links": G.INJECT_LINKS_SQL,
    "link_suggestions": G.LINK_SUGGESTIONS_SQL,
    "link_triangles": G.LINK_TRIANGLES_SQL,
    "graph_profile": G.GRAPH_PROFILE_SQL,
    "dead_end_pages": G.DEAD_END_PAGES_SQL,
    "streaming_corpus_term_counts": T.STREAMING_CORPUS_TERM_COUNTS_SQL,
    "streaming_term_bursts": T.STREAMING_TERM_BURSTS_SQL,
    "streaming_current_articles": Q.STREAMING_CURRENT_ARTICLES_SQL,
    "streaming_dump_quarantine": Q.STREAMING_DUMP_QUARANTINE_SQL,
    "streaming_adjacency_merge": G.STREAMING_ADJACENCY_MERGE_SQL,
    "document_frequency": T.DOCUMENT_FREQUENCY_SQL,
    "idf_integer": T.IDF_INTEGER_SQL,
    "idf_real": T.IDF_REAL_SQL,
    "augmented_tf": T.AUGMENTED_TF_SQL,
    "tfidf": T.TFIDF_SQL,
    "tfidf_real": T.TFIDF_REAL_SQL,
    "sentence_term_weights": T.SENTENCE_TERM_WEIGHTS_SQL,
    "sentence_scores_top5": T.SENTENCE_SCORES_TOP5_SQL,
    "sentence_scores_top3_distinct": T.SENTENCE_SCORES_TOP3_DISTINCT_SQL,
    "top_sentences": T.TOP_SENTENCES_SQL,
    "top_terms_per_document": T.TOP_TERMS_PER_DOCUMENT_SQL,
    "raw_word_count": T.RAW_WORD_COUNT_SQL,
    "vocabulary_profile": T.VOCABULARY_PROFILE_SQL,
    "document_profile": T.DOCUMENT_PROFILE_SQL,
    "corpus_profile": T.CORPUS_PROFILE_SQL,
    "tfidf_by_line_count": T.TFIDF_BY_LINE_COUNT_SQL,
    "tfidf_by_distinct_ids": T.TFIDF_BY_DISTINCT_IDS_SQL,
    "tfidf_by_tokenized_docs": T.TFIDF_BY_TOKENIZED_DOCS_SQL,
    "article_summaries_top5": T.ARTICLE_SUMMARIES_TOP5_SQL,
    "article_summaries_top3_distinct": T.ARTICLE_SUMMARIES_TOP3_DISTINCT_SQL,
    "article_summaries_keep_ties": T.ARTICLE_SUMMARIES_KEEP_TIES_SQL,
    "raw_tokens": T.RAW_TOKENS_SQL,
    "tokens": T.TOKENS_SQL,
    "sentences": T.SENTENCES_SQL,
    "vocabulary": T.VOCABULARY_SQL,
    "corpus_term_counts": T.CORPUS_TERM_COUNTS_SQL,
    "document_term_counts": T.DOCUMENT_TERM_COUNTS_SQL,
    "document_count": T.DOCUMENT_COUNT_SQL,
    "number_documents": T.NUMBER_DOCUMENTS_SQL,
    "bigram_counts": T.BIGRAM_COUNTS_SQL,
    "document_bigram_counts": T.DOCUMENT_BIGRAM_COUNTS_SQL,
    "trigram_counts": T.TRIGRAM_COUNTS_SQL,
}
