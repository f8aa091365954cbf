"""Helpers for building small input tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import date

import pandas as pd


@contextmanager
def without_broadcast(spark):
    """Joins as they are for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def dump_frame(spark, lines, files=None, times=None):
    """A dump-line table from raw lines: line_id and line_no count from 1, one dump file by default."""
    rows = []
    for i, line in enumerate(lines):
        rows.append((i + 1, (files or ["dump-a.txt"] * len(lines))[i], i + 1, line, (times or [None] * len(lines))[i]))
    return spark.createDataFrame(
        rows, "line_id bigint, dump_file string, line_no bigint, line string, fetched_at timestamp"
    )


def link_frame(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_id bigint, line string")


def title_frame(spark, titles):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(titles)], "id bigint, title string")


def normalise(value, places=6):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, places)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, places)) for k, v in value.items()))
    if isinstance(value, pd.Timestamp):
        return value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
    if isinstance(value, date):
        return pd.Timestamp(value)
    return value


def as_rows(pdf: pd.DataFrame, columns, places=6):
    return sorted((tuple(normalise(r[c], places) for c in columns) for _, r in pdf.iterrows()), key=repr)


def close_rows(got, expected, tolerance=1e-9):
    """True when two sorted row lists match, floats within a relative ``tolerance``."""
    if len(got) != len(expected):
        return False
    for a, b in zip(got, expected):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=tolerance, abs_tol=tolerance):
                    return False
            elif x != y:
                return False
    return True
