import random

import pytest

from corpusrank.operators.link_groups import strongly_connected


def plain(edges):
    """The same groups by following all links from every page."""
    pages = {page for edge in edges for page in edge}
    ways = {page: {b for a, b in edges if a == page} for page in pages}
    reached = {}
    for page in pages:
        found, waiting = {page}, [page]
        while waiting:
            new = ways[waiting.pop()] - found
            found |= new
            waiting += new
        reached[page] = found
    groups = {page: {other for other in reached[page] if page in reached[other]} for page in pages}
    return sorted((page, min(group), len(group)) for page, group in groups.items())


def edge_rows(spark, edges):
    return spark.createDataFrame([(a, b, 0) for a, b in edges], "src bigint, dst bigint, origin int")


@pytest.mark.parametrize("seed, links", [(1, 60), (2, 90)])
def test_groups_of_random_links(spark, seed, links):
    rng = random.Random(seed)
    edges = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(links)] + [(70, 70), (71, 72), (71, 72)]
    # Two rings, the later one with the smaller ids, so that one id reaches both.
    edges += [(82, 83), (83, 82), (83, 80), (80, 81), (81, 80)]
    rows = sorted(map(tuple, strongly_connected(edge_rows(spark, edges)).collect()))
    assert rows == plain(edges)
    back = strongly_connected(edge_rows(spark, [(b, a) for a, b in edges])).collect()
    assert sorted(map(tuple, back)) == rows


def test_no_links(spark):
    assert strongly_connected(edge_rows(spark, [])).count() == 0
