"""Tables kept in a folder across runs, without a table format library.

A *snapshot table* is a folder of numbered versions, ``v-000001-<tag>`` and up; a version counts once
its ``_SUCCESS`` marker exists, and readers take the newest. A merge writes a new version beside the old ones,
so a failed run leaves the table as it was.

Exports and imports lie at the path that the caller names. Written again, they become versions below it.

A *batch log* is a folder of ``batch-N`` entries written by a streaming job, each holding one or more
complete attempts of that micro-batch. A retried batch has the same content as its first attempt, so
readers take exactly one complete attempt per batch: every batch counts once, however often it ran.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from corpusrank import fs
from corpusrank.session import materialize


def _versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Complete versions as (number, folder name), oldest first."""
    found = []
    for name in fs.child_names(spark, table):
        parts = name.split("-")
        if len(parts) == 3 and parts[0] == "v" and parts[1].isdigit():
            if fs.exists(spark, f"{table}/{name}/_SUCCESS"):
                found.append((int(parts[1]), name))
    return sorted(found)


def newest_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version below ``path``, or ``path`` itself when it has none."""
    versions = _versions(spark, path)
    return f"{path}/{versions[-1][1]}" if versions else path


def next_version(spark: SparkSession, path: str, overwrite: bool = False) -> str:
    """Where to write a result: ``path`` itself, or, with ``overwrite``, a new version below it once it exists."""
    if not fs.exists(spark, path):
        return path
    if not overwrite:
        raise FileExistsError(f"{path} already exists")
    return _version_path(spark, path)


def _version_path(spark: SparkSession, table: str) -> str:
    versions = _versions(spark, table)
    return f"{table}/v-{versions[-1][0] + 1 if versions else 1:06d}-{uuid.uuid4().hex[:8]}"


def read_snapshot(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a snapshot table, or None when it has none."""
    path = newest_version(spark, table)
    return spark.read.parquet(path) if fs.exists(spark, f"{path}/_SUCCESS") else None


def write_snapshot(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the next version of a snapshot table and return it read back."""
    return materialize(df, _version_path(df.sparkSession, table))


def append_batch(df: DataFrame, log: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt of ``batch-<batch_id>`` in a batch log."""
    df.write.parquet(f"{log}/batch-{batch_id:012d}/attempt-{uuid.uuid4().hex}")


def batch_paths(spark: SparkSession, log: str) -> list[str]:
    """One complete attempt per batch of a batch log."""
    paths = []
    for batch in fs.child_names(spark, log):
        if not batch.startswith("batch-"):
            continue
        for attempt in fs.child_names(spark, f"{log}/{batch}"):
            if fs.exists(spark, f"{log}/{batch}/{attempt}/_SUCCESS"):
                paths.append(f"{log}/{batch}/{attempt}")
                break
    return paths


def read_batches(spark: SparkSession, log: str, schema) -> DataFrame:
    """All counted rows of a batch log (an empty frame of ``schema`` when there are none)."""
    paths = batch_paths(spark, log)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
