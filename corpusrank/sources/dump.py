"""Article dump lines: ``title<====>id<====>body``, one article capture per line.

The raw lines arrive as a table (``line_id``, ``dump_file``, ``line_no``, ``line``, ``fetched_at``) or as
plain text files. Parsing is a single projection, so Catalyst prunes the unused columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusrank.functions import text as T

# Why a non-empty dump line cannot be used as an article.
REASON_SHORT = "short"
REASON_BAD_ID = "bad_id"


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields of ``line`` to every row, empty lines included.

    Adds ``title`` (field 1, or the whole line when it has no separator), ``id_field`` (field 2 as text),
    ``doc_id`` (field 2 when it is all ASCII digits, else null), ``text`` (field 3, null when absent) and
    ``n_fields`` (fields left after dropping trailing empty ones).
    """
    fields = T.dump_fields(F.col("line"))
    n_fields = T.field_count(fields)
    return (
        lines.withColumn("_fields", fields)
        .withColumn("n_fields", n_fields)
        .withColumn("title", F.element_at("_fields", 1))
        .withColumn("id_field", F.when(F.col("n_fields") >= 2, F.get("_fields", 1)))
        .withColumn("doc_id", T.digits_to_long(F.col("id_field")))
        .withColumn("text", F.when(F.col("n_fields") >= 3, F.get("_fields", 2)))
        .drop("_fields")
    )


def read_articles(lines: DataFrame) -> DataFrame:
    """One row per non-empty dump line: ``line_id, title, doc_id, text, n_fields``.

    Lines of spaces only are kept; validation is left to :func:`valid_articles`.
    """
    return (
        parse_dump_lines(lines.where(F.col("line") != ""))
        .select("line_id", "title", "doc_id", "text", F.col("n_fields").cast("int").alias("n_fields"))
    )


def valid_articles(lines: DataFrame, exact: bool = False) -> DataFrame:
    """Article rows: at least three fields (exactly three when ``exact``) and an all-digit id.

    Lines that share an id and exact repeats stay as rows of their own. The test needs no field count:
    at least three fields remain exactly when some field from the third on is non-empty.
    """
    fields = T.dump_fields(F.col("line"))
    enough = T.has_field_from(fields, 3)
    if exact:
        enough = enough & ~T.has_field_from(fields, 4)
    doc_id = T.digits_to_long(F.get(fields, 1))
    keep = [c for c in ("fetched_at",) if c in lines.columns]
    return (
        lines.select("line_id", "line", *keep, doc_id.alias("doc_id"))
        .where(F.col("doc_id").isNotNull() & enough)
        .select(
            "line_id",
            "doc_id",
            F.element_at(T.dump_fields(F.col("line")), 1).alias("title"),
            F.get(T.dump_fields(F.col("line")), 2).alias("text"),
            *keep,
        )
    )


def classify_dump_lines(lines: DataFrame) -> DataFrame:
    """Every row with ``kind``: 'empty', 'short', 'bad_id' or 'article', plus the parsed fields."""
    parsed = parse_dump_lines(lines)
    kind = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(F.col("n_fields") < 3, F.lit(REASON_SHORT))
        .when(F.col("doc_id").isNull(), F.lit(REASON_BAD_ID))
        .otherwise(F.lit("article"))
    )
    return parsed.withColumn("kind", kind)
