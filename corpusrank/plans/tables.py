"""Where a data folder keeps the three raw inputs, and how the jobs load them.

A data folder holds ``dump_lines.parquet`` (article dump lines), ``link_lines.parquet`` (link-list lines)
and ``page_titles.parquet`` (the title dictionary, ``page_id, title``). Each of them can be text instead: a file, or a
folder of files, named ``dump_lines.txt``, ``link_lines.txt`` or ``page_titles.txt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusrank import fs
from corpusrank.sources.links import read_adjacency
from corpusrank.sources.text_files import read_numbered_lines, read_titles

DUMP_LINES = "dump_lines"
LINK_LINES = "link_lines"
PAGE_TITLES = "page_titles"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where an input lies: its text if there is one, else its Parquet table."""
    text = f"{data_dir.rstrip('/')}/{name}.txt"
    return text if fs.exists(spark, text) else table_path(data_dir, name)


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = input_path(spark, data_dir, name)
    return read_numbered_lines(spark, path) if path.endswith(".txt") else spark.read.parquet(path)


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir, DUMP_LINES)


def link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir, LINK_LINES)


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed well-formed link lines: ``line_id, src, dsts``."""
    return read_adjacency(link_lines(spark, data_dir))


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title dictionary as ``id, title``."""
    path = input_path(spark, data_dir, PAGE_TITLES)
    if path.endswith(".txt"):
        return read_titles(spark, path)
    return spark.read.parquet(path).select(F.col("page_id").alias("id"), "title")
