import math
import random
import re
from collections import Counter

from corpusrank.operators.phrase_index import search_phrases, term_positions
from corpusrank.plans import text_jobs
from tests.helpers import dump_frame


def terms(text):
    return [t for t in (re.sub("[^A-Za-z0-9]", "", piece).lower() for piece in re.split("[ \t\n\r\f]", text)) if t]


def plain(articles, n_docs, phrases, k):
    counts, bodies = {}, {}
    for doc_id, text in articles:
        counts.setdefault(doc_id, Counter()).update(terms(text))
        bodies.setdefault(doc_id, []).append(terms(text))
    out = []
    for phrase in phrases:
        wanted = terms(phrase)
        matches = {
            doc_id: sum(body[i : i + len(wanted)] == wanted for body in rows for i in range(len(body))) if wanted else 0
            for doc_id, rows in bodies.items()
        }
        matches = {doc_id: n for doc_id, n in matches.items() if n}
        scores = [
            ((0.5 + 0.5 * n / max(counts[d].values())) * math.log10(n_docs // len(matches)), d, n) for d, n in matches.items()
        ]
        best = sorted(scores, key=lambda s: (-round(s[0], 9), s[1]))[:k]
        out += [(phrase, rank, d, n, round(score, 9)) for rank, (score, d, n) in enumerate(best, 1)]
    return sorted(out)


def test_phrases_are_found_as_in_a_plain_search(spark, scratch):
    rng = random.Random(4)
    words = ["a", "A,", "o", "en", "de.", "re-use", "-", "\t"]
    articles = [(rng.randint(1, 25), " ".join(rng.choices(words, k=rng.randint(1, 40))) + " x") for _ in range(60)]
    articles.append(articles[0])
    dump_frame(spark, [f"T<====>{i}<====>{text}" for i, text in articles] + ["only<====>99"]).write.parquet(
        f"{scratch}/dump_lines.parquet"
    )
    phrases = ["a o", "En, de", "a a", "a a a", "reuse", "o", "absent", "...", "a o"]
    got = text_jobs.phrase_search_job(spark, scratch, tuple(phrases), k=4).collect()
    n_docs = len({i for i, _ in articles} | {99})
    assert sorted((*tuple(r)[:4], round(r.score, 9)) for r in got) == plain(articles, n_docs, phrases[:-1], 4)


def test_one_term_scores_as_in_the_weight_table(spark, data_root):
    found = text_jobs.phrase_search_job(spark, f"{data_root}/sf0.001", ("ka", "de"), k=1000)
    weights = text_jobs.tfidf_job(spark, f"{data_root}/sf0.001").where("term in ('ka', 'de')")
    rows = lambda df, *names: sorted((r[0], r[1], r[2], round(r[3], 9)) for r in df.select(*names).collect())
    assert rows(found, "phrase", "doc_id", "matches", "score") == rows(weights, "term", "doc_id", "freq", "tfidf")


def test_terms_are_shuffled_once_for_the_index(spark):
    articles = spark.createDataFrame([(1, 7, "b a b"), (2, 7, "a")], "line_id bigint, doc_id bigint, text string")
    positions = term_positions(articles)
    assert positions._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted(map(tuple, positions.collect())) == [("a", 1, 7, [1]), ("a", 2, 7, [0]), ("b", 1, 7, [0, 2])]
