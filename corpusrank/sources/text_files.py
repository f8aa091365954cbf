"""Plain text file sets: lines, and title dictionaries numbered by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusrank.operators.numbering import sequence_number


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of a text file, directory or glob: column ``text``.

    Lines end at LF, CR or CR LF; the end is not part of the text. Nothing else changes.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(F.col("value").alias("text"))


def _numbered(spark: SparkSession, paths: str | list[str], ranges: int | None) -> DataFrame:
    """``file, text`` and ``id``, the 1-based line number over the whole file set, in path order.

    The position of a line inside its split comes from the scan itself, so no task ever holds a whole file.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.option("recursiveFileLookup", "true").text(paths).select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_scan_pos"),
    )
    return sequence_number(lines, ["file", "_block", "_scan_pos"], name="id", ranges=ranges)


def read_titles(spark: SparkSession, paths: str | list[str], ranges: int | None = None) -> DataFrame:
    """A title dictionary whose id is the 1-based line number over the whole file set; a blank line uses up an id."""
    return _numbered(spark, paths, ranges).select("id", F.col("text").alias("title"))


def read_numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw lines of text files in the form of the line tables: ``line_id, dump_file, line_no, line, fetched_at``.

    ``line_id`` numbers the lines of all files, ``line_no`` those of each file, empty lines included. ``dump_file`` is
    the file's path, and the capture time is unknown.
    """
    lines = _numbered(spark, paths, None)
    before = lines.groupBy("file").agg((F.min("id") - 1).alias("_before"))
    return lines.join(before, "file").select(
        F.col("id").alias("line_id"),
        F.col("file").alias("dump_file"),
        (F.col("id") - F.col("_before")).alias("line_no"),
        F.col("text").alias("line"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
    )
