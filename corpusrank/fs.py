"""Small file-system checks through Hadoop's FileSystem, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _resolve(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it does not exist."""
    fs, hpath = _resolve(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and modification times of all files below ``paths``."""
    import hashlib

    digest = hashlib.sha256()
    for path in sorted(paths):
        fs, hpath = _resolve(spark, path)
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:20]
