"""Link-list lines: ``src: dst dst ...``, a page id, a colon, white space, then target ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusrank.functions.text import DIGITS, LINK_SPACE

# A well-formed link line: ASCII-digit source, a colon, one or more white-space characters, the rest.
LINK_LINE = rf"(?s)^([0-9]+):{LINK_SPACE}+(.*)\z"


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Add ``valid``, ``src``, ``rest``, ``pieces`` (rest split at every single space) and ``dsts``.

    ``dsts`` keeps the all-digit pieces in their order, as bigints; empty and other pieces are skipped.
    """
    valid = F.coalesce(F.col("line").rlike(LINK_LINE), F.lit(False))
    rest = F.regexp_extract("line", LINK_LINE, 2)
    pieces = F.when(F.col("rest") == "", F.array().cast("array<string>")).otherwise(F.split("rest", " ", -1))
    return (
        lines.withColumn("valid", valid)
        .withColumn("src", F.when(F.col("valid"), F.regexp_extract("line", LINK_LINE, 1).try_cast("bigint")))
        .withColumn("rest", F.when(F.col("valid"), rest))
        .withColumn("pieces", F.when(F.col("valid"), pieces))
        .withColumn(
            "dsts",
            F.transform(
                F.filter("pieces", lambda p: p.rlike(DIGITS)),
                lambda p: p.try_cast("bigint"),
            ),
        )
    )


def read_adjacency(lines: DataFrame) -> DataFrame:
    """One row per well-formed link line: ``line_id, src, dsts``; malformed lines are absent."""
    return (
        parse_link_lines(lines)
        .where(F.col("valid") & F.col("src").isNotNull())
        .select("line_id", "src", F.filter("dsts", lambda d: d.isNotNull()).alias("dsts"))
    )
