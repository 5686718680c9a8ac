"""Similar meaning, redundant edges and suggested associations against brute force."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random

import pytest

from ontology_analytics.operators.pairing import pairs_within
from ontology_analytics.plans import meaning

SCORED = "gene_id string, disease_id string, datasource string, score double"
EDGES = "disease_id_child string, disease_id_parent string"


def _hierarchy(seed, size=14):
    """Edges mostly upwards, with repeats, nulls, a self-loop and a few that close cycles."""
    rng = random.Random(seed)
    ids = [f"d{i:02d}" for i in range(size)]
    up = [tuple(sorted(rng.sample(ids, 2), reverse=True)) for _ in range(2 * size)]
    back = [tuple(rng.sample(ids, 2)) for _ in range(seed % 3)]
    return ids, [*up, *up[:3], *back, ("d03", "d03"), ("d05", None)]


def _above(edges):
    up = collections.defaultdict(set)
    for child, parent in edges:
        if parent is not None:
            up[child].add(parent)
    changed = True
    while changed:
        changed = False
        for node in list(up):
            more = set().union(up[node], *(up.get(p, set()) for p in up[node]))
            changed |= more != up[node]
            up[node] = more
    return up


@pytest.mark.parametrize("seed", range(4))
def test_redundant_edges_equal_brute_force(spark, seed):
    ids, edges = _hierarchy(seed)
    up = _above(edges)
    expected = {}
    for c, p in {e for e in edges if None not in e}:
        via = [m for m in ids if m in up[c] and p in up[m] and c not in up[m] and m not in up[p]]
        if via:
            expected[c, p] = min(via)
    got = meaning.redundant_hierarchy_edges(spark.createDataFrame(edges, EDGES)).collect()
    assert {(r[0], r[1]): r.via for r in got} == expected and len(got) == len(expected) > 0
    assert _above([e for e in edges if e not in expected]) == {n: a for n, a in up.items() if a}


@pytest.mark.parametrize("seed,rows_at_once", [(0, 1000), (1, 1000), (2, 2)])
def test_similar_meaning_equals_brute_force(spark, seed, rows_at_once):
    ids, edges = _hierarchy(seed, 20)
    rng = random.Random(seed)
    evidence = [(f"g{int(rng.random() ** 2 * 60)}", rng.choice([*ids[6:], "outside", None])) for _ in range(70)] + [(None, "d07")]
    up, genes = _above(edges), collections.defaultdict(set)
    for g, d in evidence:
        if g and d:
            for a in up.get(d, set()) | {d}:
                genes[a].add(g)
    total = len(set().union(*genes.values()))
    content = {d: -math.log(len(x) / total) for d, x in genes.items()}
    expected = {}
    for a, b in itertools.combinations(sorted(content), 2):
        common = (up.get(a, set()) | {a}) & (up.get(b, set()) | {b})
        if common and content[a] + content[b] > 0:
            nearest = min(common, key=lambda m: (len(genes[m]), m))
            similarity_ = 2 * content[nearest] / (content[a] + content[b])
            if similarity_ >= 0.5:
                expected[a, b] = (nearest, pytest.approx(similarity_, rel=1e-12))
    tables = spark.createDataFrame(evidence, "gene_id string, disease_id string"), spark.createDataFrame(edges, EDGES)
    got = meaning.semantic_disease_similarity(*tables, rows_at_once=rows_at_once).collect()
    assert {(r.disease_a, r.disease_b): (r.common_ancestor, r.similarity) for r in got} == expected
    assert len(got) == len(expected) > 0


def test_pairs_within_meets_every_two_rows_once(spark):
    rows = spark.createDataFrame([("big", i) for i in range(40)] + [("one", 1), ("two", 1), ("two", 2)], "k string, i int")
    got = collections.Counter((r.k, *sorted((r.x.i, r.y.i))) for r in pairs_within(rows, "k", "i", rows_at_once=7).collect())
    assert got == collections.Counter([("big", *p) for p in itertools.combinations(range(40), 2)] + [("two", 1, 2)])
