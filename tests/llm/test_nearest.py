import math
import random

import numpy as np
import pytest

from corpusrank.llm import nearest as module
from corpusrank.llm.nearest import nearest_neighbours


def plain(rows, queries, k):
    whole = {i: v for i, v in rows if v and any(v) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for query in queries:
        if query in whole:
            scores = [(-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query]
            out += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id bigint, embedding array<float>, shard int")


def sample(seed, size, width, rng_scale=(0.25, 1.0, 4.0)):
    """Vectors of multiples of 1/64, so that scores are exact and ties occur."""
    rng = random.Random(seed)
    return [(i, [round(rng.gauss(0, rng.choice(rng_scale)) * 8) / 64 for _ in range(width)]) for i in range(size)]


def test_factor_one_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "ROWS_PER_SHARD", 150)
    monkeypatch.setattr(module, "ROWS_PER_LEAF", 8)
    rows = sample(3, 500, 5)
    rows += [(1000 + i, rows[40][1]) for i in range(60)] + [(2000 + i, rows[7][1][:3]) for i in range(3)]
    rows += [(3000, None), (3020, [float("nan")] * 5), (3040, [None] + [1.0] * 4), (3060, [float("inf")] * 5), (3080, [0.0] * 5)]
    df = vectors(spark, rows)
    asked = [i for i, _ in rows if i % 20 == 0]
    got = sorted(tuple(r) for r in nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=20).collect())
    assert got == plain(rows, asked, 20)
    twice = df.unionByName(df)
    assert sorted(tuple(r) for r in nearest_neighbours(twice, twice.where("vec_id % 20 = 0"), k=20).collect()) == got


def test_higher_factors_search_less_and_find_most():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6000, 64))
    queries = points[:200]
    tree = module.VantageTree(points)
    best = np.argsort(-(queries @ points.T), axis=1)[:, :20]
    recall = {}
    for factor in (1.0, 4.0, 20.0):
        query, row, _ = tree.search(queries, 20, factor)
        found = set(zip(query.tolist(), row.tolist()))
        recall[factor] = np.mean([(i, j) in found for i, near in enumerate(best) for j in near.tolist()])
    assert recall[1.0] == 1 and recall[4.0] > 0.95 and recall[20.0] < recall[4.0]


def test_few_or_no_vectors(spark):
    df = vectors(spark, [(0, [1.0, 2.0]), (1, [0.5, -1.0]), (2, [1.0, 2.0])])
    assert [tuple(r) for r in nearest_neighbours(df, df.where("vec_id = 0")).orderBy("rank").collect()] == [
        (0, 1, 2, 5.0), (0, 2, 1, -1.5)
    ]
    assert nearest_neighbours(df.where("false"), df).count() == 0
    with pytest.raises(ValueError):
        nearest_neighbours(df, df, factor=0.5)
