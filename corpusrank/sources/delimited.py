"""Delimited text sinks and sources: one line per row, fields joined by a separator, no header, no quoting.

Because nothing is quoted or escaped, a value holding the separator or a line break would corrupt the
file; the writer refuses such a value (the job fails) instead of writing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corpusrank.sources.tables import newest_version, next_version

# Separators of the stored layouts: TAB for counts and tables, '-' and '=' for the TF-IDF dumps.
TAB = "\t"
DASH = "-"
EQUALS = "="


def escaped(value):
    """``value`` with backslash, TAB, LF and CR written as two-character escapes (\\\\, \\t, \\n, \\r)."""
    for raw, code in (("\\\\", "\\\\\\\\"), ("\t", "\\\\t"), ("\n", "\\\\n"), ("\r", "\\\\r")):
        value = F.regexp_replace(value, raw, code)
    return value


def delimited_column(columns: list[str], sep: str = TAB, escape: bool = False):
    """The columns as text joined by ``sep``.

    Without ``escape``, a value holding ``sep`` or a line break raises an error when the job runs. With it,
    free text is written with backslash escapes, so every row stays one line.
    """
    fields = []
    for name in columns:
        value = F.col(name).cast("string")
        if escape:
            fields.append(escaped(value))
            continue
        bad = value.contains(sep) | value.contains("\n") | value.contains("\r")
        message = F.concat(F.lit(f"value of column '{name}' holds the separator or a line break: "), value)
        fields.append(F.when(bad, F.raise_error(message).cast("string")).otherwise(value))
    return F.concat_ws(sep, *fields)


def write_delimited(
    df: DataFrame,
    path: str,
    columns: list[str] | None = None,
    sep: str = TAB,
    partition_by: list[str] | None = None,
    escape: bool = False,
    overwrite: bool = False,
) -> None:
    """Write ``df`` as delimited text at ``path``; fails when ``path`` exists.

    With ``overwrite``, the rows become a new version below an existing path instead. Readers here take the newest
    version, and the older files stay.

    ``partition_by`` writes one folder per value of those columns; rows keep the order they have within
    each task, so a range-partitioned, locally sorted frame gives sorted part files. ``escape`` writes
    free text with backslash escapes instead of refusing separators and line breaks.
    """
    partition_by = partition_by or []
    columns = columns or [c for c in df.columns if c not in partition_by]
    out = df.select(*partition_by, delimited_column(columns, sep, escape).alias("value"))
    writer = out.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(next_version(df.sparkSession, path, overwrite))


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = TAB) -> DataFrame:
    """Read delimited text, its newest version, with a fixed schema, splitting only at ``sep``.

    A line with the wrong number of fields, or a number that does not parse, fails the job.
    """
    n = len(schema.fields)
    parts = F.split(F.col("value"), _literal(sep), -1)
    lines = spark.read.text(newest_version(spark, path)).select(F.col("value"), parts.alias("_parts"))
    checked = lines.select(
        F.when(F.size("_parts") == n, F.col("_parts"))
        .otherwise(F.raise_error(F.concat(F.lit(f"expected {n} fields: "), F.col("value"))).cast("array<string>"))
        .alias("_parts")
    )
    columns = []
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("_parts"), i)
        if field.dataType.simpleString() == "string":
            columns.append(raw.alias(field.name))
        else:
            typed = raw.try_cast(field.dataType)
            message = F.concat(F.lit(f"field '{field.name}' does not parse: "), raw)
            columns.append(
                F.when(typed.isNull(), F.raise_error(message).cast(field.dataType)).otherwise(typed).alias(field.name)
            )
    return checked.select(*columns)


def _literal(sep: str) -> str:
    """``sep`` as a regular expression matching itself."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
