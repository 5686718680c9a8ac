"""The maintained lookup table: partitions in any order, twice, and after a stop equal a full count."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ontology_analytics.operators import skew
from ontology_analytics.plans import counts, lookup
from ontology_analytics.sources.versions import versions

from .conftest import as_bag, rows_of


@pytest.fixture
def tables(spark):
    rng = random.Random(9)
    ids = [f"d{i}" for i in range(12)] + [None]
    parts = [
        [(rng.choice([None, *(f"g{i}" for i in range(30))]), rng.choice([*ids, f"new{k}"])) for _ in range(60)] for k in range(5)
    ]
    edges = [(rng.choice(ids[:-1]), rng.choice(ids)) for _ in range(14)] + [("e1", "e2")]
    evidence = [spark.createDataFrame(x, "gene_id string, disease_id string") for x in parts]
    return evidence, spark.createDataFrame(edges, "disease_id_child string, disease_id_parent string")


def test_refreshes_equal_a_full_count(spark, scratch, tables):
    evidence, hierarchy = tables
    folder = os.path.join(scratch, "lookup")
    assert lookup.disease_counts(spark, folder).count() == 0
    so_far = None
    for part in evidence:
        so_far = part if so_far is None else so_far.unionByName(part)
        got = lookup.refresh_disease_counts(folder, part, hierarchy, merge_after=2)
        assert as_bag(rows_of(got)) == as_bag(rows_of(counts.all_disease_counts(so_far, hierarchy)))
    again = lookup.refresh_disease_counts(folder, evidence[1], hierarchy)
    assert as_bag(rows_of(again)) == as_bag(rows_of(got))
    newest = versions(spark, folder, lookup.COUNTS)[-1]
    assert spark.read.parquet(f"{newest}/{lookup.GAINED}").count() == 0


def test_a_stopped_refresh_changes_nothing(spark, scratch, tables, monkeypatch):
    evidence, hierarchy = tables
    folder = os.path.join(scratch, "stopped-lookup")
    before = rows_of(lookup.refresh_disease_counts(folder, evidence[0], hierarchy))
    publish = lookup.publish

    def stop_after_first_table(session, path, tables):
        publish(session, path, dict(list(tables.items())[:1]))
        raise PySparkException("stopped")

    monkeypatch.setattr(lookup, "publish", stop_after_first_table)
    with pytest.raises(PySparkException):
        lookup.refresh_disease_counts(folder, evidence[1], hierarchy)
    monkeypatch.undo()
    assert as_bag(rows_of(lookup.disease_counts(spark, folder))) == as_bag(before)
    got = lookup.refresh_disease_counts(folder, evidence[1], hierarchy)
    assert as_bag(rows_of(got)) == as_bag(rows_of(counts.all_disease_counts(evidence[0].union(evidence[1]), hierarchy)))


def test_genes_are_compared_in_more_partitions_the_more_there_are(spark, scratch, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    # A chain of diseases with 20 genes each; rows come twice, and some lack a gene or a disease.
    rows = [(f"g{20 * i + j}", f"d{i}") for i in range(50) for j in range(20)] * 2 + [(None, "d0"), (None, "bare"), ("g0", None)]
    evidence = spark.createDataFrame(rows, "gene_id string, disease_id string")
    hierarchy = spark.createDataFrame([(f"d{i}", f"d{i + 1}") for i in range(49)], "disease_id_child string, disease_id_parent string")
    folder = os.path.join(scratch, "large-lookup")
    counted = dict(rows_of(lookup.refresh_disease_counts(folder, evidence, hierarchy)))
    assert counted == {f"d{i}": 40 if i in (0, 49) else 60 for i in range(50)} | {"bare": 0}

    gained = spark.read.parquet(f"{versions(spark, folder, lookup.COUNTS)[-1]}/{lookup.GAINED}")
    assert gained.count() == 2960
    assert gained.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 100

    few = spark.createDataFrame([("new", "d0"), ("g1", "d0"), ("g0", "d9")], "gene_id string, disease_id string")
    counted |= {"d0": 41, "d1": 61} | {f"d{i}": 61 for i in (8, 9, 10)}
    assert dict(rows_of(lookup.refresh_disease_counts(folder, few, hierarchy))) == counted
