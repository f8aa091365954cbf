from collections import Counter

from pyspark.sql import functions as F

from corpusrank.llm.mixing import mix_sources, repetitions
from tests.llm.samples import collected, documents, prose


def test_repetitions_follow_a_poisson_distribution(spark):
    for mean in (0.3, 2.5, 70.0):
        n = repetitions(F.lit(mean), 42, F.col("id"))
        row = spark.range(20000).select(n.alias("n")).agg(F.avg("n"), F.var_pop("n"), F.avg((F.col("n") == 0).cast("int"))).first()
        assert abs(row[0] - mean) < 0.05 * mean + 0.01
        assert abs(row[1] - mean) < 0.08 * mean + 0.01
        assert abs(row[2] - 2.718281828 ** -mean) < 0.02
    assert spark.range(10).select(repetitions(F.lit(0.0), 42, F.col("id")).alias("n")).agg(F.sum("n")).first()[0] == 0


def test_sources_reach_their_weights(spark):
    texts = [prose(i, 20) for i in range(3000)]
    sources = ["big" if i % 10 else "small" for i in range(3000)]
    docs = documents(spark, texts, sources)
    size = {s: sum(len(t) for t, x in zip(texts, sources) if x == s) for s in ("big", "small")}
    for weights, share in ((None, 0.5), ({"big": 1, "small": 3}, 0.75), ({"small": 2}, 1.0)):
        mixed = mix_sources(docs, weights)
        assert mixed.columns == docs.columns
        chars = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
        assert abs(chars["small"] / sum(chars.values()) - share) < 0.05
        assert abs(sum(chars.values()) / sum(size.values()) - 1) < 0.15


def test_a_rerun_gives_the_same_shuffled_mix(spark):
    docs = documents(spark, [None, "", *[prose(i, 5) for i in range(200)]], [None] * 100 + ["b"] * 102)
    first, second = mix_sources(docs), mix_sources(docs.repartition(7))
    assert collected(first) == collected(second)
    ids = [row.doc_id for row in first.collect()]
    assert ids != sorted(ids) and max(Counter(ids).values()) > 1
    assert mix_sources(docs.where("false")).count() == 0
