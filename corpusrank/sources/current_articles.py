"""The table of current articles: the latest capture of each, kept across runs without rewriting it for every change.

It is a snapshot table (see :mod:`corpusrank.sources.tables`) with the changes since its newest version beside it, a
snapshot table too. A merge writes only the changes. Readers take a changed article from there and all others from the
version itself, so texts are never shuffled. Once the changes reach a share of the table, both become its next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusrank.operators.quality import capture_order, latest_captures
from corpusrank.session import fresh_dir, materialize
from corpusrank.sources.tables import newest_version, read_snapshot, write_snapshot

#: The changes become part of the table once they have this share of its articles.
MOST_CHANGED = 0.25


def _changes_path(spark: SparkSession, table: str) -> str:
    """Where the changes to the newest version are kept."""
    return f"{table}/changes/{newest_version(spark, table).rsplit('/', 1)[1]}"


def _replaced(articles: DataFrame, changes: DataFrame | None) -> DataFrame:
    if changes is None:
        return articles
    return articles.join(changes.select("doc_id"), "doc_id", "left_anti").unionByName(changes)


def read_current_articles(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest capture of each article, or None when nothing was merged yet."""
    articles = read_snapshot(spark, table)
    return None if articles is None else _replaced(articles, read_snapshot(spark, _changes_path(spark, table)))


def merge_current_articles(candidates: DataFrame, table: str, most_changed: float = MOST_CHANGED) -> DataFrame:
    """Upsert article captures into the current-articles table at ``table`` and return it.

    New ids are inserted; a stored capture is replaced only by a later one. So a rerun over the same input, in any
    order, writes nothing. Merges into one table must follow one another.
    """
    spark = candidates.sparkSession
    found = latest_captures(candidates)
    current = read_current_articles(spark, table)
    if current is None:
        return write_snapshot(found, table)
    stored = current.select("doc_id", capture_order().alias("stored"))
    later = F.col("stored").isNull() | (capture_order() > F.col("stored"))
    newer = found.join(stored, "doc_id", "left").where(later).drop("stored")
    newer = materialize(newer, fresh_dir(spark, "newer-articles"))
    if newer.isEmpty():
        return current
    earlier = read_snapshot(spark, _changes_path(spark, table))
    changes = write_snapshot(newer if earlier is None else _replaced(earlier, newer), _changes_path(spark, table))
    articles = read_snapshot(spark, table)
    if changes.count() > most_changed * articles.count():
        return write_snapshot(_replaced(articles, changes), table)
    return _replaced(articles, changes)
