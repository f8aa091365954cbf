"""Scores from links, compared with plain loops over small graphs."""

import random

import numpy as np
import pytest
from corpusrank.plans.graph_jobs import clicks_to_target_job, hubs_and_authorities_job


def edge_table(spark, links):
    return spark.createDataFrame(links, "src bigint, dst bigint")


def test_jobs_on_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    clicks = clicks_to_target_job(spark, folder)
    assert [row.id for row in clicks.where("clicks = 0").collect()] == [9]
    assert clicks.count() == clicks.select("id").distinct().count()
    scores = hubs_and_authorities_job(spark, folder).toPandas()
    assert scores["id"].is_unique
    assert (scores["hub"] ** 2).sum() == pytest.approx(1) and (scores["authority"] ** 2).sum() == pytest.approx(1)


def stationary(edges, starts, follow=0.85):
    """Exact shares of a reader's steps, by solving for the chain's fixed point."""
    pages = sorted({p for e in edges for p in e} | set(starts))
    place = {p: i for i, p in enumerate(pages)}
    moves, jump = np.zeros((len(pages), len(pages))), np.zeros(len(pages))
    jump[[place[p] for p in starts]] = 1 / len(starts)
    for a, b in edges:
        moves[place[a], place[b]] += 1
    for row in moves:
        row[:] = follow * row / row.sum() + (1 - follow) * jump if row.sum() else jump
    system = np.vstack([moves.T - np.eye(len(pages)), np.ones(len(pages))])
    shares = np.linalg.lstsq(system, np.append(np.zeros(len(pages)), 1), rcond=None)[0]
    return dict(zip(pages, shares))
