"""Reusable operators against plain Spark equivalents on small rows with a hot key and nulls."""

from __future__ import annotations

import pytest

from ontology_analytics.operators.neighborhood import neighborhood, relations
from ontology_analytics.operators.skew import salted_join, top_keys

from .conftest import as_bag, rows_of


@pytest.fixture()
def skewed(spark):
    # One key holds a third of the large side; some keys are null or missing on the small side.
    large = [("hot", f"g{i % 50}", i) for i in range(300)]
    large += [(f"k{i % 40}", f"g{i}", i) for i in range(560)]
    large += [(None, "g0", -1), ("only_large", "g1", -2), ("hot", "g3", 7)]
    small = [("hot", "x1"), ("hot", "x2"), ("k1", "y"), ("k2", "z"), (None, "n"), ("only_small", "w")]
    return (
        spark.createDataFrame(large, "key string, gene string, n int"),
        spark.createDataFrame(small, "key string, payload string"),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(skewed, how):
    large, small = skewed
    expected = rows_of(large.join(small, "key", how).select("key", "gene", "n", "payload"))
    got = rows_of(salted_join(large, small, "key", "gene", how=how, hot_keys=3, buckets=5).select("key", "gene", "n", "payload"))
    assert as_bag(got) == as_bag(expected)


def test_salted_join_with_dedupe(skewed):
    large, small = skewed
    pairs = large.select("key", "gene")
    expected = rows_of(pairs.distinct().join(small, "key"))
    got = rows_of(salted_join(pairs, small, "key", "gene", distinct=True, hot_keys=2, buckets=7))
    assert as_bag(got) == as_bag(expected)


def test_top_keys_is_bounded_and_ordered(skewed):
    large, _ = skewed
    got = [r[0] for r in top_keys(large, "key", 3).collect()]
    assert len(got) == 3 and got[0] == "hot" and None not in got


def test_relations_emit_both_directions(spark):
    h = spark.createDataFrame([("c", "p"), ("c", "p"), ("x", None), ("s", "s")], "disease_id_child string, disease_id_parent string")
    got = as_bag(rows_of(relations(h)))
    assert got == as_bag([
        ("p", "c", "child"), ("c", "p", "parent"), ("p", "c", "child"), ("c", "p", "parent"),
        ("s", "s", "child"), ("s", "s", "parent"),
    ])


def test_neighborhood_keeps_self_for_unknown_seed(spark):
    h = spark.createDataFrame([("c", "p")], "disease_id_child string, disease_id_parent string")
    seeds = spark.createDataFrame([("p",), ("zz",), (None,)], "disease_id string")
    got = as_bag(rows_of(neighborhood(seeds, h)))
    assert got == as_bag([("p", "p", "self"), ("p", "c", "child"), ("zz", "zz", "self")])


def test_salt_buckets_follow_shuffle_partitions(spark, skewed):
    from ontology_analytics.operators.skew import default_buckets

    large, _ = skewed
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert default_buckets(large) == 16
        spark.conf.set("spark.sql.shuffle.partitions", "4000")
        assert default_buckets(large) == 250
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_counts_do_not_list_the_genes_of_a_broad_disease_for_each_child(spark):
    from ontology_analytics.operators.counting import further_genes, grouped_counts, largest_related, seed_gene_counts

    children = [f"c{i}" for i in range(30)]
    # Children know one gene of the broad disease and one of their own; c0 has a row without a gene.
    rows = [(f"g{i}", "broad") for i in range(200)] + [(g, c) for c in children for g in ("g7", f"only-{c}")] + [(None, "c0"), (None, "bare")]
    evidence = spark.createDataFrame(rows * 2, "gene_id string, disease_id string")
    related = [(x, x) for x in [*children, "broad", "bare"]] + [(c, "broad") for c in children] + [("broad", c) for c in children]
    reach = spark.createDataFrame(related, "disease_id string, related_disease string")

    assert further_genes(largest_related(reach, evidence), evidence).count() == 60
    expected = {c: 201 for c in children} | {"broad": 230, "bare": 0}
    assert dict(rows_of(seed_gene_counts(reach, evidence))) == expected
    asked = [("(a, c1)", "c1"), (None, "c1"), (None, "c2"), (None, "bare"), ("(b, bare)", "bare"), ("(b, none)", "none")]
    queries = spark.createDataFrame(asked, "Query string, disease_id string")
    assert dict(rows_of(grouped_counts(queries, reach, evidence, ["Query"]))) == {"(a, c1)": 201, None: 202, "(b, bare)": 0}


@pytest.fixture()
def small_tasks(spark, monkeypatch):
    """Tasks of 50 rows and no broadcasts, so that a few thousand rows are a large table."""
    from ontology_analytics.operators import skew

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture()
def broad_evidence(spark):
    # Each disease has 20 genes; every gene row comes twice.
    rows = [(f"g{(7 * i + j) % 500}", f"d{i}") for i in range(100) for j in range(20)] * 2
    return spark.createDataFrame(rows, "gene_id string, disease_id string")


def most_rows_of_a_partition(df):
    from pyspark.sql import functions as F

    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_evidence_is_compared_in_more_partitions_the_more_rows_it_has(spark, small_tasks, broad_evidence):
    from ontology_analytics.operators.counting import evidence_pairs

    pairs = evidence_pairs(broad_evidence)
    assert pairs.count() == 2000
    assert most_rows_of_a_partition(pairs) <= 50


def test_counts_are_the_same_in_many_partitions(spark, small_tasks, broad_evidence):
    from ontology_analytics.operators.counting import grouped_counts, seed_gene_counts

    related = [(f"d{i}", f"d{j}") for i in range(100) for j in (i, (i + 1) % 100)]
    reach = spark.createDataFrame(related, "disease_id string, related_disease string")
    # The next disease starts 7 genes further on; the last one and the first share none.
    assert dict(rows_of(seed_gene_counts(reach, broad_evidence))) == {f"d{i}": 27 for i in range(99)} | {"d99": 40}
    queries = spark.createDataFrame([(f"(a, d{i})", f"d{i}") for i in range(90)] + [(None, "d0"), (None, "d1")], "Query string, disease_id string")
    expected = {f"(a, d{i})": 27 for i in range(90)} | {None: 34}
    assert dict(rows_of(grouped_counts(queries, reach, broad_evidence, ["Query"]))) == expected
