import random

import pytest
import xxhash
from pyspark.sql import functions as F

from corpusrank.llm import simhash
from corpusrank.llm.components import connected_components
from corpusrank.llm.simhash import fingerprint, near_duplicates, near_links
from tests.llm.samples import documents, prose


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values, most_bits=3):
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= most_bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprints_match_a_plain_version():
    for text in ["", " \n", "One", "one TWO", "É é a b c", "a b c a b c a b c", prose(1, 300), prose(2, 40000)]:
        assert fingerprint(text, 3) == plain_fingerprint(text)


@pytest.mark.parametrize("compared_in_task", [simhash.COMPARED_IN_TASK, 2])
def test_links_connect_exactly_what_is_close(spark, monkeypatch, compared_in_task):
    monkeypatch.setattr(simhash, "COMPARED_IN_TASK", compared_in_task)
    rng = random.Random(5)
    values = []
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            values.append(value)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                value ^= 1 << bit
    values += [0, 7, 1 << 63, (1 << 64) - 1]
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"))
    found = {row.node: row.component for row in connected_components(links, "a", "b").collect()}
    expected = plain_groups(values)
    groups = [found.get(v, v) for v in signed]
    pairs = [(i, j) for i in range(len(values)) for j in range(i)]
    assert all((groups[i] == groups[j]) == (expected[i] == expected[j]) for i, j in pairs)


def test_a_crowded_signature_is_split_over_several_tasks(spark):
    """A hundred thousand fingerprints with one half in common."""
    rng = random.Random(3)
    low = {rng.getrandbits(32) for _ in range(50_000)}
    low |= {value ^ 1 << rng.randrange(32) for value in low}
    prints = spark.createDataFrame([(5 << 32 | value,) for value in low], "fingerprint bigint")
    split = simhash.split_signatures(prints.select(F.lit(33 << 32 | 5).cast("bigint").alias("a"), F.col("fingerprint").alias("b")))
    sizes = split.groupBy("signature").count()
    assert sizes.count() == 4 * 256 and sizes.agg(F.max("count")).first()[0] < len(low) / 100
    links = near_links(prints)
    found = {row.node: row.component for row in connected_components(links, "a", "b").collect()}
    alone = [v for v in low if 5 << 32 | v not in found]
    assert not alone
    for value in rng.sample(sorted(low), 2000):
        for bit in range(32):
            if value ^ 1 << bit in low:
                assert found[5 << 32 | value] == found[5 << 32 | value ^ 1 << bit]


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, i) for i in range(1001, 1100)] + [(5000, 5000)]
    rows = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect()
    assert {row.node: row.component for row in rows} == {i: 0 for i in range(61)} | {i: 1000 for i in range(1000, 1100)}


def test_documents_are_grouped_by_their_smallest_id(spark):
    text = prose(1, 400)
    texts = [prose(9, 50), text, None, text + " more", text.upper().replace("É", "é"), " ", prose(8, 60)]
    rows = {row.doc_id: row for row in near_duplicates(documents(spark, texts)).collect()}
    values = [plain_fingerprint(t or "") for t in texts]
    assert [rows[i].fingerprint for i in range(7)] == [f"{v:016x}" for v in values]
    assert [rows[i].component_id for i in range(7)] == plain_groups(values)
    assert near_duplicates(documents(spark, texts).where("false")).count() == 0
