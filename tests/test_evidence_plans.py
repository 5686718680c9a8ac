"""Target scores, similar diseases, enrichment, release changes and ID repair against independent calculations."""

from __future__ import annotations

import collections
import itertools
import os
import random

import pytest

from ontology_analytics.plans import releases, repair

from .conftest import as_bag, norm, rows_of

SCORED = "gene_id string, disease_id string, datasource string, score double"
EDGES = "disease_id_child string, disease_id_parent string"


def _random_tables(spark, seed, genes=12, diseases=10, rows=400):
    """Evidence with repeats, nulls and equal scores, and a hierarchy with cycles."""
    rng = random.Random(seed)
    g, d = [f"g{i}" for i in range(genes)] + [None], [f"d{i}" for i in range(diseases)] + [None, "outside"]
    scores = [None, float("nan"), 0.0, 1.0, *(rng.random() for _ in range(30))]
    evidence = [(rng.choice(g), rng.choice(d), rng.choice("abc"), rng.choice(scores)) for _ in range(rows)]
    edges = [(rng.choice(d[:-2]), rng.choice(d[:-1])) for _ in range(diseases)] + [("d0", "d1"), ("d1", "d0"), ("d2", "d2")]
    return evidence, edges, spark.createDataFrame(evidence, SCORED), spark.createDataFrame(edges, EDGES)


def _ancestors(edges):
    up = collections.defaultdict(set)
    for c, p in edges:
        if c and p:
            up[c].add(p)
    while True:
        more = {c: ps | {q for p in ps for q in up.get(p, ())} for c, ps in up.items()}
        if more == up:
            return up
        up = collections.defaultdict(set, more)


def test_release_changes_equal_brute_force_and_swap(spark):
    evidence, edges, a, h = _random_tables(spark, 3, genes=40, rows=120)
    evidence.append(("only here", "alone", "a", 0.5)), evidence.append(("only there", "alone", "b", 0.5))
    a = spark.createDataFrame(evidence, SCORED)
    near = collections.defaultdict(set)
    for c, p in edges:
        if c and p:
            near[c].add(p), near[p].add(c)

    def genes(disease, source):
        return {g for g, d, s, _ in evidence if g and d in near[disease] | {disease} and s != source}

    expected = set()
    for d in {x[1] for x in evidence} | {x for e in edges for x in e}:
        old, new = (genes(d, "b"), genes(d, "a")) if d else (set(), set())
        if old != new:
            expected.add((d, len(old), len(new), len(new - old), len(old - new)))
    old, new = a.where("datasource != 'b'"), a.where("datasource != 'a'")
    got = [tuple(r) for r in releases.release_changes(old, new, h).collect()]
    swapped = [(r[0], r[2], r[1], r[4], r[3]) for r in releases.release_changes(new, old, h).collect()]
    assert ("alone", 1, 1, 1, 1) in expected
    assert len(got) == len(expected) and set(got) == set(swapped) == expected


def test_repaired_ids(spark):
    good = "ENSG00000000001"
    rows = [
        (good, "MONDO:1", "a", 0.5), (f" {good.lower()}.12 ", "mondo_1　", "a", None),
        ("ＥNSG00000000001；" + f"{good};; bad", "EFO：2", "b", 0.1), (None, "EFO:2", "b", 0.1),
        (good, None, "c", 0.2), (good + "1", "EFO:2", "c", 0.2), (good, "EFO 2", "c", 0.2), ("", "", "c", 0.3),
        (f"{good}.1.2", "EFO:2", "d", 0.4), (good, "ÉFO:2", "d", 0.4),
    ]
    fixed, bad = repair.repair_associations(spark.createDataFrame(rows, SCORED))
    assert as_bag(rows_of(fixed)) == as_bag(
        [(good, "MONDO:1", "a", 0.5, False), (good, "MONDO:1", "a", None, True), (good, "EFO:2", "b", 0.1, True), (good, "EFO:2", "b", 0.1, True)]
    )
    assert collections.Counter(r.gene_part for r in bad.collect()) == {
        "": 2, " bad": 1, None: 1, good: 3, good + "1": 1, f"{good}.1.2": 1
    }
    again, none = repair.repair_associations(fixed.drop("repaired"))
    assert none.count() == 0 and not any(r.repaired for r in again.collect()) and again.count() == 4
