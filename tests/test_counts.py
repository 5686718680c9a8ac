"""Association counts on small hand-built tables with hand-derived answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ontology_analytics.operators.contract import SchemaViolation
from ontology_analytics.plans import counts as C
from ontology_analytics.sources.queries import queries_from_list

from .conftest import as_bag, rows_of

# The worked example of the problem statement: five associations and the
# eight hierarchy edges that touch the queried diseases.
GOLDEN_ASSOCIATIONS = [
    ("ENSG00000101347", "MONDO:0015574"),
    ("ENSG00000101342", "MONDO:0019557"),
    ("ENSG00000213689", "MONDO:0019557"),
    ("ENSG00000184584", "MONDO:0018827"),
    ("ENSG00000213689", "MONDO:0018827"),
]
GOLDEN_EDGES = [
    ("MONDO:0015574", "EFO:0003834"),
    ("MONDO:0019557", "MONDO:0000603"),
    ("MONDO:0019557", "MONDO:0015574"),
    ("MONDO:0019557", "MONDO:0019293"),
    ("MONDO:0018827", "MONDO:0018782"),
    ("MONDO:0018827", "MONDO:0019557"),
    ("MONDO:0018827", "MONDO:0023603"),
    ("MONDO:0018827", "MONDO:0100118"),
]
GOLDEN_QUERIES = [
    ("ENSG00000101342", "MONDO:0019557"),
    ("ENSG00000101347", "MONDO:0015574"),
    ("ENSG00000213689", "MONDO:0019557"),
    ("ENSG00000213689", "MONDO:0018827"),
]
GOLDEN_RESULT = [
    ("(ENSG00000101342, MONDO:0019557)", 4),
    ("(ENSG00000213689, MONDO:0019557)", 4),
    ("(ENSG00000101347, MONDO:0015574)", 3),
    ("(ENSG00000213689, MONDO:0018827)", 3),
]

# Edge cases: a small ontology with a grandchild, a duplicated edge, a
# self-loop, a two-node cycle, a null parent, and evidence with null IDs.
EDGE_HIERARCHY = [
    ("B", "A"), ("C", "A"), ("D", "B"), ("D", "B"), ("D", "C"),
    ("L", "L"), ("X", "Y"), ("Y", "X"), ("E", "F"), ("B", None),
]
EDGE_ASSOCIATIONS = [
    ("g0", "A"), ("g1", "A"), ("g2", "B"), ("g2", "B"), ("g3", "C"), ("g1", "D"), ("g4", "D"),
    ("g5", "L"), ("g6", "X"), ("g7", "Y"), ("g8", "O"), (None, "N"), ("g9", None),
]
EDGE_QUERIES = [
    ("q", "A"), ("q", "A"), ("g4", "A"), ("q", "B"), ("q", "D"), ("q", "L"), ("q", "X"), ("q", "O"),
    ("q", "N"), ("q", "E"), ("q", "Z"), ("q", None), ("q", "a"), (None, "L"), (None, "O"),
]


def _tables(spark, associations, edges):
    a = spark.createDataFrame(associations, "gene_id string, disease_id string")
    h = spark.createDataFrame(edges, "disease_id_child string, disease_id_parent string")
    return a, h


def test_golden_example_in_order(spark):
    a, h = _tables(spark, GOLDEN_ASSOCIATIONS, GOLDEN_EDGES)
    q = queries_from_list(spark, GOLDEN_QUERIES)
    assert [tuple(r) for r in C.association_counts(q, a, h).collect()] == GOLDEN_RESULT


def test_result_schema(spark):
    a, h = _tables(spark, GOLDEN_ASSOCIATIONS, GOLDEN_EDGES)
    out = C.association_counts(queries_from_list(spark, GOLDEN_QUERIES), a, h)
    assert out.dtypes == [("Query", "string"), ("Result", "bigint")]


def test_edge_cases_in_order(spark):
    a, h = _tables(spark, EDGE_ASSOCIATIONS, EDGE_HIERARCHY)
    q = queries_from_list(spark, EDGE_QUERIES)
    got = [tuple(r) for r in C.association_counts(q, a, h).collect()]
    assert got == [
        ("(g4, A)", 4),  # the query gene adds nothing
        ("(q, A)", 4),  # grandchild D excluded; asked twice, one row
        ("(q, B)", 4),  # sibling C excluded; g1 and g2 counted once
        ("(q, D)", 4),  # two parents, a repeated edge, grandparent excluded
        (None, 2),  # null-gene queries share the null label and pool L and O
        ("(q, X)", 2),  # two-node cycle
        ("(q, L)", 1),  # self-loop
        ("(q, O)", 1),  # disease absent from the hierarchy
        ("(q, N)", 0),  # only a null gene reached
    ]


def test_pair_counts_keep_null_genes_apart(spark):
    a, h = _tables(spark, EDGE_ASSOCIATIONS, EDGE_HIERARCHY)
    q = queries_from_list(spark, EDGE_QUERIES)
    got = as_bag(rows_of(C.pair_counts(q, a, h)))
    assert (None, "L", 1) in got and (None, "O", 1) in got
    assert ("q", "E", None) not in [(g, d, None) for g, d, _ in got]
    assert len(got) == 10


def test_with_zero_keeps_every_label(spark):
    a, h = _tables(spark, EDGE_ASSOCIATIONS, EDGE_HIERARCHY)
    q = queries_from_list(spark, EDGE_QUERIES)
    got = dict(rows_of(C.association_counts_with_zero(q, a, h)))
    assert got["(q, E)"] == 0 and got["(q, Z)"] == 0 and got["(q, a)"] == 0
    assert got[None] == 2 and got["(q, A)"] == 4
    assert len(got) == 12


def test_request_counts_do_not_pool(spark):
    a, h = _tables(spark, EDGE_ASSOCIATIONS, EDGE_HIERARCHY)
    rows = [(i, 7, g, d) for i, (g, d) in enumerate(EDGE_QUERIES)] + [(0, 7, "q", "A")]
    q = spark.createDataFrame(rows, "request_id bigint, batch_id bigint, gene_id string, disease_id string")
    got = {r[0]: r[3] for r in C.request_counts(q, a, h).collect()}
    assert got[0] == 4 and got[13] == 1 and got[14] == 1 and 8 in got and got[8] == 0
    assert 9 not in got and 10 not in got and 11 not in got and 12 not in got


def test_batches_are_answered_alone(spark):
    a, h = _tables(spark, EDGE_ASSOCIATIONS, EDGE_HIERARCHY)
    rows = [(1, None, "L"), (2, None, "O"), (2, "q", "A")]
    q = spark.createDataFrame(rows, "batch_id bigint, gene_id string, disease_id string")
    got = as_bag(rows_of(C.batch_association_counts(q, a, h)))
    assert got == as_bag([(1, None, 1), (2, None, 1), (2, "(q, A)", 4)])


def test_all_disease_counts_match_queries(spark):
    a, h = _tables(spark, EDGE_ASSOCIATIONS, EDGE_HIERARCHY)
    got = dict(rows_of(C.all_disease_counts(a, h)))
    assert got["A"] == 4 and got["E"] == 0 and got["F"] == 0 and got["N"] == 0 and got["X"] == 2
    assert None not in got


def test_labels_attached_without_changing_rows(spark):
    a, h = _tables(spark, GOLDEN_ASSOCIATIONS, GOLDEN_EDGES)
    q = queries_from_list(spark, GOLDEN_QUERIES)
    gl = spark.createDataFrame([("ENSG00000101342", "TP53 ")], "gene_id string, label string")
    dl = spark.createDataFrame([("MONDO:0019557", "Some Disease")], "disease_id string, label string")
    got = [tuple(r) for r in C.labelled_association_counts(q, a, h, gl, dl).collect()]
    assert [r[:2] for r in got] == GOLDEN_RESULT
    assert got[0][2:] == ("TP53 ", "Some Disease")
    assert got[1][2:] == (None, "Some Disease")


def test_single_query_count(spark):
    a, h = _tables(spark, EDGE_ASSOCIATIONS, EDGE_HIERARCHY)
    assert rows_of(C.single_query_count(a, h, "x", "A")) == [("(x, A)", 4)]
    assert rows_of(C.single_query_count(a, h, "x", "E")) == []
    assert rows_of(C.single_query_count(a, h, "x", None)) == []
    assert rows_of(C.single_query_count(a, h, None, "N")) == [(None, 0)]


def test_empty_query_list_gives_empty_result(spark):
    a, h = _tables(spark, GOLDEN_ASSOCIATIONS, GOLDEN_EDGES)
    out = C.association_counts(queries_from_list(spark, []), a, h)
    assert out.collect() == [] and out.columns == ["Query", "Result"]


@pytest.mark.parametrize("bad", [[("g",)], [("g", "d", "x")], ["gd"]])
def test_query_tuples_must_be_pairs(spark, bad):
    with pytest.raises(ValueError):
        queries_from_list(spark, bad)


def test_extra_and_reordered_columns_are_ignored(spark):
    a = spark.createDataFrame(
        [(d, "x", g) for g, d in GOLDEN_ASSOCIATIONS], "disease_id string, Query string, gene_id string"
    )
    h = spark.createDataFrame([(p, c, "src") for c, p in GOLDEN_EDGES], "disease_id_parent string, disease_id_child string, source string")
    out = C.association_counts(queries_from_list(spark, GOLDEN_QUERIES), a, h)
    assert [tuple(r) for r in out.collect()] == GOLDEN_RESULT


def test_schema_violations_are_listed_together(spark):
    a = spark.createDataFrame([(1, True)], "gene_id bigint, disease_id boolean")
    _, h = _tables(spark, GOLDEN_ASSOCIATIONS, GOLDEN_EDGES)
    with pytest.raises(SchemaViolation) as err:
        C.association_counts(queries_from_list(spark, GOLDEN_QUERIES), a, h)
    assert len(err.value.violations) == 2


def test_properties_hold(spark):
    """Duplicating rows, reversing every edge or changing query genes keeps counts; more input never lowers them."""
    a, h = _tables(spark, EDGE_ASSOCIATIONS, EDGE_HIERARCHY)
    q = queries_from_list(spark, [(f"g{i}", d) for i, (_, d) in enumerate(EDGE_QUERIES)])
    base = {r[0].split(", ")[1]: r[1] for r in C.association_counts(q, a, h).collect()}
    doubled = {r[0].split(", ")[1]: r[1] for r in C.association_counts(q, a.unionAll(a), h.unionAll(h)).collect()}
    reversed_h = h.select(F.col("disease_id_parent").alias("disease_id_child"), F.col("disease_id_child").alias("disease_id_parent"))
    flipped = {r[0].split(", ")[1]: r[1] for r in C.association_counts(q, a, reversed_h).collect()}
    q2 = queries_from_list(spark, [("other", d) for _, d in EDGE_QUERIES])
    regened = {r[0].split(", ")[1]: r[1] for r in C.association_counts(q2, a, h).collect()}
    assert base == doubled == flipped == regened
    more_a = a.unionAll(spark.createDataFrame([("g10", "E")], "gene_id string, disease_id string"))
    more_h = h.unionAll(spark.createDataFrame([("O", "A")], "disease_id_child string, disease_id_parent string"))
    grown = {r[0].split(", ")[1]: r[1] for r in C.association_counts(q, more_a, more_h).collect()}
    assert all(grown[k] >= v for k, v in base.items())
