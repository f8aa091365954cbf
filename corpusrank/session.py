"""Spark session settings and the shared work folder.

Every job that cuts lineage or exports files writes below one shared folder: the one that the session names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "corpusrank",
    conf: dict[str, str] | None = None,
    work_folder: str | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    ``work_folder`` is a folder that all executors share; leave it out where the cluster sets
    ``spark.checkpoint.dir`` already.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    work = {"spark.checkpoint.dir": work_folder} if work_folder else {}
    for key, value in {**DEFAULT_CONF, **work, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, as ``spark.checkpoint.dir`` names it."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir, or pass work_folder to build_session: a folder all executors share")
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the work folder, unique to this call."""
    return f"{work_dir(spark)}/corpusrank/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back, cutting its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
