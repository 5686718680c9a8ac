"""Reports and input checks on small tables whose answers are worked out by hand."""

from __future__ import annotations

import os

import pytest

from ontology_analytics.operators.contract import SchemaViolation, require_columns
from ontology_analytics.plans.counts import association_counts, association_counts_by_source, single_query_count
from ontology_analytics.plans.pipelines import counts_from_paths
from ontology_analytics.plans.quality import association_profile
from ontology_analytics.plans.requests import batch_summary, query_profile

from .conftest import rows_of

ASSOCIATION = "gene_id string, disease_id string, datasource string, score double"
REQUEST = "request_id bigint, batch_id bigint, submitted_at timestamp, pair array<string>"


@pytest.fixture(scope="module")
def evidence(spark):
    rows = [("g1", "d", "curated_panel", 0.9), ("g2", "child", "text", 0.2), ("g2", "d", "text", None), ("g3", "far", "text", 1.0)]
    return spark.createDataFrame(rows, ASSOCIATION)


@pytest.fixture(scope="module")
def hierarchy(spark):
    return spark.createDataFrame([("child", "d"), ("far", "child")], "disease_id_child string, disease_id_parent string")


def test_single_query_counts_the_neighbourhood(evidence, hierarchy):
    assert rows_of(single_query_count(evidence, hierarchy, "g", "d")) == [("(g, d)", 2)]
    assert rows_of(single_query_count(evidence, hierarchy, None, "far")) == [(None, 2)]
    assert rows_of(single_query_count(evidence, hierarchy, "g", "unknown")) == []
    assert rows_of(single_query_count(evidence, hierarchy, "g", None)) == []


def test_counts_by_source(spark, evidence, hierarchy):
    queries = spark.createDataFrame([("g", "d"), ("g", "far")], "gene_id string, disease_id string")
    count = lambda *sources: rows_of(association_counts_by_source(queries, evidence, hierarchy, sources))
    assert count() == []
    assert count("curated_panel") == [("(g, d)", 1)]
    assert count("curated_panel", "text") == rows_of(association_counts(queries, evidence, hierarchy))


def test_batch_summary_and_empty_profiles(spark, evidence, hierarchy):
    sent = "timestamp'2024-01-01 00:00:00'"
    requests = spark.sql(
        f"""select * from values (1L, 1L, {sent}, array('g', 'd')), (1L, 1L, {sent}, array('g', 'd')),
        (2L, 1L, {sent}, array('g', 'unknown')), (3L, 1L, {sent}, array('g')), (4L, 2L, {sent}, null)
        as t(request_id, batch_id, submitted_at, pair)"""
    )
    summary = batch_summary(requests, evidence, hierarchy)
    assert sorted(r[:4] for r in rows_of(summary)) == [(1, 3, 2, 1), (2, 1, 0, 0)]
    assert rows_of(query_profile(spark.createDataFrame([], REQUEST)))[0][:3] == (0, 0, 0)
    assert rows_of(association_profile(spark.createDataFrame([], ASSOCIATION))) == [(0,) * 8]


def test_checks_name_every_violation_of_both_tables(spark, evidence, hierarchy):
    queries = spark.createDataFrame([("g", "d")], "gene_id string, disease_id string")
    with pytest.raises(SchemaViolation) as error:
        association_counts(queries, evidence.drop("gene_id"), hierarchy.drop("disease_id_parent"))
    assert len(error.value.violations) == 2


def test_names_that_differ_by_case_are_told_apart(spark, scratch, hierarchy):
    both = spark.createDataFrame([("wrong", "right", "d")], "GENE_ID string, gene_id string, disease_id string")
    assert rows_of(require_columns(both, [("gene_id", "string"), ("disease_id", "string")])) == [("right", "d")]
    folder = os.path.join(scratch, "names-by-case")
    os.makedirs(folder)
    associations, edges = os.path.join(folder, "associations.csv"), os.path.join(folder, "edges.csv")
    with open(associations, "w") as file:
        file.write("GENE_ID,gene_id,disease_id\nx,g1,d\ny,g1,d\n")
    with open(edges, "w") as file:
        file.write("disease_id_child,disease_id_parent\nchild,d\n")
    counts = counts_from_paths(spark, [("g", "d")], associations_path=associations, hierarchy_path=edges)
    assert rows_of(counts) == [("(g, d)", 1)]
