import math
import random

import numpy as np

from corpusrank.llm import top_scores as module
from corpusrank.llm.top_scores import top_scores


def plain(rows, queries, k):
    whole = {
        i: [math.floor(256 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for query in queries:
        if query in whole:
            scores = [(-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query]
            out += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "extra") for i, v in rows], "vec_id bigint, embedding array<float>, score string")


def test_results_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "ROWS_PER_BLOCK", 64)
    monkeypatch.setattr(module, "QUERIES_PER_BLOCK", 8)
    rng = random.Random(3)
    rows = []
    for i in range(400):
        scale = rng.choice([0.01, 0.1, 1.0])
        rows.append((i, [round(rng.gauss(0, scale) * 64) / 64 for _ in range(12)]))
    rows += [(400 + i, rows[7][1]) for i in range(8)]
    rows += [(500, None), (550, [float("nan")] * 12), (600, [None] + [1.0] * 11), (650, [float("inf")] * 12), (700, [0.0] * 12)]
    df = vectors(spark, rows)
    asked = [i for i, _ in rows if i % 50 == 0]
    got = sorted(tuple(r) for r in top_scores(df, df.where("vec_id % 50 = 0")).collect())
    assert got == plain(rows, asked, 5)


def test_few_or_no_vectors(spark):
    df = vectors(spark, [(0, [1.0, 2.0]), (1, [0.5, -1.0]), (2, [1.0, 2.0])])
    assert sorted(tuple(r) for r in top_scores(df, df.where("vec_id = 0")).collect()) == [
        (0, 1, 2, 5 * 256 * 256), (0, 2, 1, (128 - 512) * 256)
    ]
    assert top_scores(df.where("false"), df.where("false")).count() == 0


def test_large_components_keep_their_digits(spark):
    rows = [(0, [1000000.0, 1.0]), (1, [1000000.0, 1 / 256]), (2, [1000000.0, 3 / 256]), (3, [3e30, -1.0]), (4, [-3e30, 1.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = [tuple(r) for r in top_scores(df, df.where("vec_id = 0"), k=5).orderBy("rank").collect()]
    square = (256 * 1000000) ** 2
    largest = 2**63 - 1
    assert got == [(0, 1, 3, largest), (0, 2, 2, square + 3 * 256), (0, 3, 1, square + 256), (0, 4, 4, -largest)]


def test_a_search_stops_before_the_last_segment(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = np.where(rng.random((400, 6)) < 0.5, rng.integers(-3, 4, (400, 6)), rng.integers(-9000, 9000, (400, 6)))
    index = module.ImpactIndex(np.arange(400), matrix)
    reached = []
    index.segments = [(_Seen(postings, reached), rest) for postings, rest in index.segments]
    found = list(index.search(np.arange(3), matrix[:3], 5))
    expected = []
    for query in range(3):
        scores = sorted((-int(matrix[i] @ matrix[query]), i) for i in range(400) if i != query)[:5]
        expected += [(query, i, -score) for score, i in scores]
    assert found == expected and len(reached) < len(index.segments)


class _Seen(list):
    """Postings that note when they are read."""

    def __init__(self, postings, reached):
        super().__init__(postings)
        self.reached = reached

    def __iter__(self):
        self.reached.append(1)
        return super().__iter__()
