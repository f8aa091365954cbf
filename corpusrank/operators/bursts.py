"""Terms that suddenly become frequent from one day to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusrank.functions import text as T

SECONDS_PER_DAY = 86400


def daily_term_counts(articles: DataFrame) -> DataFrame:
    """Occurrences of each term on each UTC day of ``fetched_at``: ``day, term, freq``; articles without a time are left out."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / SECONDS_PER_DAY).cast("int"))
    terms = articles.where("fetched_at IS NOT NULL").select(day.alias("day"), F.explode(T.terms(F.col("text"))).alias("term"))
    return terms.groupBy("day", "term").agg(F.count(F.lit(1)).alias("freq"))


def term_bursts(counts: DataFrame, least: int = 10, growth: int = 3) -> DataFrame:
    """Terms that make up at least ``growth`` times their earlier share of all terms: ``day, term, freq, earlier_freq``.

    ``counts`` holds ``day, term, freq``. A burst has at least ``least`` occurrences on its day; the earlier share is that of
    all earlier days together, so the first day has no bursts and a term new on a later day is one if it is frequent enough.
    Shares are compared exactly, by products of whole numbers. The windows hold one row for each day.
    """
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = counts.groupBy("day").agg(F.sum("freq").alias("total"))
    days = days.withColumn("earlier_total", F.sum("total").over(before)).where("earlier_total IS NOT NULL")
    earlier = F.coalesce(F.sum("freq").over(before.partitionBy("term")), F.lit(0))
    compared = counts.withColumn("earlier_freq", earlier).where(F.col("freq") >= least).join(days, "day")
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    grown = whole("freq") * whole("earlier_total") >= F.lit(growth) * (whole("earlier_freq") * whole("total"))
    return compared.where(grown).select("day", "term", "freq", "earlier_freq")
