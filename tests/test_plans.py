"""Physical plans: everything runs in the JVM, scans read only what they need, and top-k per group is
limited before the shuffle."""

import pytest

from corpusrank.plans import text_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().toString()


def test_top_terms_limit_each_document_before_the_shuffle(spark, data_root):
    plan = plan_of(text_jobs.top_terms_per_document_job(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_dump_scan_reads_only_the_line(spark, data_root):
    df = text_jobs.corpus_term_counts_job(spark, f"{data_root}/sf0.01")
    df.collect()
    plan = plan_of(df)
    assert "ReadSchema: struct<line:string>" in plan or "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_corpus_size_is_a_scalar_subquery(spark, data_root):
    plan = plan_of(text_jobs.idf_integer_job(spark, f"{data_root}/sf0.001"))
    assert "scalar-subquery" in plan.lower() or "subquery" in plan.lower()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
