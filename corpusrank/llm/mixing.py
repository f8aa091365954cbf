"""Mix sources to target weights by repeating each document a Poisson-distributed number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusrank.session import fresh_dir, materialize

#: A Poisson variable of mean up to 30 exceeds its mean by 10 standard deviations with a chance below 1e-15.
MEAN_PER_DRAW = 30


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) that depends only on the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def poisson_count(mean: Column, draw: Column) -> Column:
    """The Poisson variable of mean ``mean`` (at most ``MEAN_PER_DRAW``) whose distribution function covers ``draw``.

    Adds up the probabilities of 0, 1, 2, ... and counts the partial sums that ``draw`` has passed.
    """
    most = F.ceil(mean + 10 * F.sqrt(mean) + 10).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("below"), F.lit(0).alias("n"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(
            p.alias("p"), (state["below"] + p).alias("below"), (state["n"] + (draw >= state["below"]).cast("int")).alias("n")
        )

    return F.aggregate(F.sequence(F.lit(1), most), start, step, lambda state: state["n"])


def repetitions(mean: Column, seed: int, *identity: Column) -> Column:
    """How often a row of this identity occurs when its expected number is ``mean``.

    A sum of Poisson variables is one itself, so a large mean is drawn in equal parts.
    """
    parts = F.greatest(F.ceil(mean / MEAN_PER_DRAW), F.lit(1)).cast("int")
    return F.aggregate(
        F.sequence(F.lit(1), parts),
        F.lit(0),
        lambda total, part: total + poisson_count(mean / parts, uniform(F.lit(seed), part, *identity)),
    )


def source_rates(documents: DataFrame, weights: dict[str, float] | None, source: str, text: str) -> DataFrame:
    """The mean number of repetitions of each source's documents, as ``mix_source, mix_rate``.

    A rate is the source's target share of all characters over its present share, so the mix stays about as
    large as the corpus. ``weights`` gives target weights by source, 0 for sources that it leaves out; without
    it, all sources weigh the same. A source without any text keeps a rate of 1.
    """
    sizes = documents.groupBy(F.col(source).alias("mix_source")).agg(
        F.sum(F.coalesce(F.length(text), F.lit(0))).alias("chars")
    )
    weight = F.lit(1.0)
    if weights is not None:
        listed = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        weight = F.coalesce(listed[F.col("mix_source")], F.lit(0.0))
    weighed = sizes.withColumn("weight", weight)
    filled = weighed.where("chars > 0").agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weights"))
    total = filled.select(F.struct("all_chars", "all_weights")).scalar()
    rate = F.col("weight") / total["all_weights"] * total["all_chars"] / F.col("chars")
    return weighed.select(
        "mix_source", F.when(F.col("chars") > 0, F.coalesce(rate, F.lit(0.0))).otherwise(F.lit(1.0)).alias("mix_rate")
    )


def mix_sources(
    documents: DataFrame,
    weights: dict[str, float] | None = None,
    seed: int = 42,
    identity: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights, in a shuffled order.

    Each document occurs a Poisson-distributed number of times around its source's rate. The number follows
    from the seed, the document's identity and its text alone, so any rerun gives the same mix. Returns the
    columns of ``documents``; a null source is a source of its own, and repeated rows are repeated alike.
    """
    spark = documents.sparkSession
    rates = materialize(source_rates(documents, weights, source, text), fresh_dir(spark, "source-rates"))
    columns = [F.col(f"mixed.{name}") for name in documents.columns]
    joined = documents.select(F.struct(*documents.columns).alias("mixed")).join(
        rates, F.col(f"mixed.{source}").eqNullSafe(F.col("mix_source"))
    )
    key = (F.col(f"mixed.{identity}"), F.col(f"mixed.{text}"))
    count = repetitions(F.col("mix_rate"), seed, *key)
    copies = joined.withColumn("mix_count", count).where("mix_count > 0").select(
        "mixed", F.explode(F.sequence(F.lit(1), F.col("mix_count"))).alias("mix_copy")
    )
    place = copies.withColumn("mix_place", F.xxhash64(F.lit(seed + 1), "mix_copy", *key))
    return place.repartition("mix_place").sortWithinPartitions("mix_place").select(*columns)
