"""Graph jobs against brute-force Python on small hierarchies with cycles, self-loops and repeats."""

from __future__ import annotations

import itertools
import random
from collections import deque

import pytest

from ontology_analytics.plans import ontology as O
from ontology_analytics.sources.queries import queries_from_list

from .conftest import as_bag, rows_of

# A small ontology: a DAG with a diamond, a repeated edge, a self-loop, a
# two-node cycle, a three-node cycle hanging off a root, a null-parent row
# and an isolated node that appears only with a null parent.
EDGES = [
    ("b", "a"), ("c", "a"), ("d", "b"), ("d", "c"), ("d", "c"), ("e", "d"),
    ("s", "s"), ("s", "a"), ("x", "y"), ("y", "x"), ("p", "q"), ("q", "r"), ("r", "p"), ("p", "z"),
    ("lone", None), ("b", None),
]


def _edges(rows):
    return {(c, p) for c, p in rows if c is not None and p is not None}


def _nodes(rows):
    return {v for row in rows for v in row if v is not None}


def _bfs(start, step):
    dist = {}
    queue = deque([(start, 0)])
    while queue:
        node, d = queue.popleft()
        for nxt in step.get(node, ()):
            if nxt not in dist:
                dist[nxt] = d + 1
                queue.append((nxt, d + 1))
    return dist


def _up(edges):
    up = {}
    for c, p in edges:
        up.setdefault(c, set()).add(p)
    return up


def _down(edges):
    down = {}
    for c, p in edges:
        down.setdefault(p, set()).add(c)
    return down


def brute_closure(rows):
    e = _edges(rows)
    return {(n, a, d) for n in _nodes(rows) for a, d in _bfs(n, _up(e)).items()}


def brute_depth(rows):
    e = _edges(rows)
    proper = {(c, p) for c, p in e if c != p}
    nodes = _nodes(rows)
    roots = nodes - {c for c, _ in proper}
    down = _down(proper)
    best = {r: 0 for r in roots}
    for r in roots:
        for n, d in _bfs(r, down).items():
            best[n] = min(best.get(n, d), d)
    parents = {n: len({p for c, p in proper if c == n}) for n in nodes}
    return {(n, best.get(n), parents[n]) for n in nodes}


def brute_cycles(rows):
    e = _edges(rows)
    up = _up(e)
    reach = {n: set(_bfs(n, up)) for n in _nodes(rows)}
    out = set()
    for n in _nodes(rows):
        scc = {m for m in reach[n] if m != n and n in reach.get(m, set())}
        if scc:
            out.add((n, min(scc | {n}), len(scc) + 1))
    return out


def brute_components(rows):
    e = _edges(rows)
    nbr = {}
    for c, p in e:
        nbr.setdefault(c, set()).add(p)
        nbr.setdefault(p, set()).add(c)
    out = set()
    for n in _nodes(rows):
        comp = set(_bfs(n, nbr)) | {n}
        out.add((n, min(comp), len(comp)))
    return out


def _hierarchy(spark, rows):
    return spark.createDataFrame(rows, "disease_id_child string, disease_id_parent string")


def _random_rows(seed):
    rng = random.Random(seed)
    names = [f"n{i}" for i in range(12)]
    rows = [(rng.choice(names), rng.choice(names)) for _ in range(18)]
    return rows + [(rng.choice(names), None)]


GRAPHS = [EDGES, _random_rows(1), _random_rows(2)]


@pytest.mark.parametrize("rows", GRAPHS, ids=["handmade", "random1", "random2"])
def test_ancestor_closure(spark, rows):
    assert as_bag(rows_of(O.ancestor_closure(_hierarchy(spark, rows)))) == as_bag(brute_closure(rows))


@pytest.mark.parametrize("rows", GRAPHS, ids=["handmade", "random1", "random2"])
def test_disease_depth(spark, rows):
    assert as_bag(rows_of(O.disease_depth(_hierarchy(spark, rows)))) == as_bag(brute_depth(rows))


@pytest.mark.parametrize("rows", GRAPHS, ids=["handmade", "random1", "random2"])
def test_hierarchy_cycles(spark, rows):
    assert as_bag(rows_of(O.hierarchy_cycles(_hierarchy(spark, rows)))) == as_bag(brute_cycles(rows))


@pytest.mark.parametrize("rows", GRAPHS, ids=["handmade", "random1", "random2"])
def test_hierarchy_components(spark, rows):
    assert as_bag(rows_of(O.hierarchy_components(_hierarchy(spark, rows)))) == as_bag(brute_components(rows))


def test_handmade_expectations(spark):
    h = _hierarchy(spark, EDGES)
    cycles = {r[0]: r[1:] for r in rows_of(O.hierarchy_cycles(h))}
    assert cycles == {"x": ("x", 2), "y": ("x", 2), "p": ("p", 3), "q": ("p", 3), "r": ("p", 3)}
    depth = {r[0]: r[1] for r in rows_of(O.disease_depth(h))}
    assert depth["a"] == 0 and depth["e"] == 3 and depth["s"] == 1 and depth["lone"] == 0
    assert depth["x"] is None and depth["p"] == 1 and depth["r"] == 2 and depth["q"] == 3


def test_descendant_gene_counts(spark):
    rows = EDGES
    h = _hierarchy(spark, rows)
    assoc = [("g1", "e"), ("g2", "d"), ("g2", "d"), ("g3", "b"), (None, "c"), ("g4", "x"), ("g5", "q"), ("g6", "zz")]
    a = spark.createDataFrame(assoc, "gene_id string, disease_id string")
    down = _down(_edges(rows))
    expected = set()
    for n in _nodes(rows):
        covered = set(_bfs(n, down)) | {n}
        genes = {g for g, d in assoc if g is not None and d in covered}
        own = {g for g, d in assoc if g is not None and d == n}
        expected.add((n, len(genes), len(own)))
    assert as_bag(rows_of(O.descendant_gene_counts(a, h))) == as_bag(expected)


@pytest.mark.parametrize("k", [1, 2, 3])
def test_k_hop_counts_match_brute_force(spark, k):
    rows = EDGES
    h = _hierarchy(spark, rows)
    assoc = [("g1", "e"), ("g2", "d"), ("g3", "b"), ("g4", "a"), ("g5", "q"), ("g6", "s"), ("g7", "lone")]
    a = spark.createDataFrame(assoc, "gene_id string, disease_id string")
    pairs = [("g", d) for d in sorted(_nodes(rows))] + [("g", "unknown")]
    e = _edges(rows)
    up, down = _up(e), _down(e)
    expected = []
    for g, d in pairs:
        near = {d}
        for step in (up, down):
            near |= {n for n, dist in _bfs(d, step).items() if dist <= k}
        genes = {gene for gene, dis in assoc if dis in near}
        if any(dis in near for _, dis in assoc):
            expected.append((f"({g}, {d})", len(genes)))
    expected.sort(key=lambda r: (-r[1], r[0]))
    got = rows_of(O.k_hop_association_counts(queries_from_list(spark, pairs), a, h, k=k))
    assert got == expected


def test_one_hop_equals_association_counts(spark):
    from ontology_analytics.plans.counts import association_counts

    h = _hierarchy(spark, EDGES)
    a = spark.createDataFrame([("g1", "e"), ("g2", "d"), ("g3", "b"), ("g4", "a")], "gene_id string, disease_id string")
    q = queries_from_list(spark, [("g", n) for n in sorted(_nodes(EDGES))])
    assert rows_of(O.k_hop_association_counts(q, a, h, k=1)) == rows_of(association_counts(q, a, h))


def test_closure_is_transitive(spark):
    got = {(n, a) for n, a, _ in rows_of(O.ancestor_closure(_hierarchy(spark, EDGES)))}
    for (n, a), (m, b) in itertools.product(got, got):
        if a == m:
            assert (n, b) in got
