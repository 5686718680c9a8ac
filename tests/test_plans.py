"""Plan shape of the main jobs: JVM-only operators, no cartesian products, pruned scans."""

from __future__ import annotations

import os
import re

import pytest

from ontology_analytics.plans import counts as C
from ontology_analytics.plans import ontology as O
from ontology_analytics.plans import sketches as K

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [C.association_counts_job, C.batch_association_counts_job, C.all_disease_counts_job, K.approx_association_counts_job],
    ids=["association_counts", "batch_association_counts", "all_disease_counts", "approx_association_counts"],
)
def test_no_python_and_no_cartesian(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(C.association_counts_job(spark, os.path.join(data_root, "sf0.001")))
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert "struct<gene_id:string,disease_id:string>" in schemas
    assert all("datasource" not in s and "score" not in s and "source:" not in s for s in schemas)


def test_hot_keys_are_bounded_before_broadcast(spark, data_root):
    plan = _plan(C.association_counts_job(spark, os.path.join(data_root, "sf0.001")))
    assert "TakeOrderedAndProject(limit=32" in plan


def test_descendant_counts_have_no_python(spark, data_root):
    plan = _plan(O.descendant_gene_counts_job(spark, os.path.join(data_root, "sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan


def test_score_filter_reaches_the_scan(spark, data_root):
    plan = _plan(C.scored_association_counts_job(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(score,0.5)" in plan
