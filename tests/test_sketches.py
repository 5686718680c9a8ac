"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os

from ontology_analytics.plans import counts as C
from ontology_analytics.plans import quality as Q
from ontology_analytics.plans import sketches as K
from ontology_analytics.sources.queries import valid_queries
from ontology_analytics.sources.tables import read_associations_table, read_hierarchy_table, read_query_pairs_table, read_table


def _within_bounds(pairs):
    """At least 95% within 10% relative, all within 25% plus 2."""
    close = sum(1 for est, exact in pairs if abs(est - exact) <= 0.10 * exact)
    assert all(abs(est - exact) <= 0.25 * exact + 2 for est, exact in pairs)
    assert close >= 0.95 * len(pairs)


def test_approx_association_counts(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    q = valid_queries(read_query_pairs_table(spark, d))
    a, h = read_associations_table(spark, d), read_hierarchy_table(spark, d)
    exact = dict(C.association_counts(q, a, h).collect())
    approx_rows = [tuple(r) for r in K.approx_association_counts(q, a, h).collect()]
    approx = dict(approx_rows)
    assert set(approx) == set(exact)
    _within_bounds([(approx[k], exact[k]) for k in exact])
    expected_order = sorted(approx_rows, key=lambda r: (-r[1], r[0] is not None, r[0] or ""))
    assert approx_rows == expected_order


def test_approx_gene_count_per_disease(spark, data_root):
    a = read_table(spark, os.path.join(data_root, "odd"), "associations")
    exact = {r[0]: (r[1], r[2]) for r in Q.gene_count_per_disease(a).collect()}
    approx = {r[0]: (r[1], r[2]) for r in K.approx_gene_count_per_disease(a).collect()}
    assert set(approx) == set(exact)
    assert all(approx[k][1] == exact[k][1] for k in exact)
    _within_bounds([(approx[k][0], exact[k][0]) for k in exact])


def test_approx_heavy_diseases(spark, data_root):
    a = read_table(spark, os.path.join(data_root, "sf0.01"), "associations")
    n = a.count()
    exact = {r[0]: r[1] for r in K.disease_row_counts(a).collect()}
    got = {r[0]: (r[1], r[2]) for r in K.approx_heavy_diseases(a).collect()}
    assert {d for d, rows in exact.items() if rows >= 0.015 * n} <= set(got)
    assert not {d for d in got if exact[d] < 0.005 * n}
    assert all(abs(est - exact[d]) <= 0.005 * n and abs(share - est / n) < 1e-12 for d, (est, share) in got.items())


def test_hub_diseases_rank_exactly(spark, data_root):
    a = read_table(spark, os.path.join(data_root, "odd"), "associations")
    n = a.count()
    exact = sorted(((r[0], r[1]) for r in K.disease_row_counts(a).collect()), key=lambda r: (-r[1], r[0]))[:20]
    got = [tuple(r) for r in K.hub_diseases(a).collect()]
    assert [(r[1], r[2]) for r in got] == exact
    assert [r[0] for r in got] == list(range(1, len(exact) + 1))
    assert all(abs(r[3] - r[2] / n) < 1e-12 for r in got)
