"""Random small inputs: the flagship count equals a brute-force Python count."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ontology_analytics.plans import counts as C
from ontology_analytics.sources.queries import queries_from_list

# IDs with ', ' inside make different pairs share a label: ('g1', 'A, B') and
# ('g1, A', 'B') are both '(g1, A, B)' and must pool.
DISEASES = st.sampled_from(["A", "B", "C", "D", "E", "a", " A", "A, B"])
MAYBE_DISEASE = st.one_of(st.none(), DISEASES)
GENES = st.one_of(st.none(), st.sampled_from(["g1", "g2", "g3", "g4", "g1, A"]))

tables = st.tuples(
    st.lists(st.tuples(GENES, MAYBE_DISEASE), max_size=12),
    st.lists(st.tuples(DISEASES, MAYBE_DISEASE), max_size=10),
    st.lists(st.tuples(GENES, MAYBE_DISEASE), min_size=1, max_size=8),
)


def brute_force(associations, edges, queries):
    def related(d):
        out = {d}
        out |= {c for c, p in edges if p == d and c is not None}
        out |= {p for c, p in edges if c == d and p is not None}
        return out

    groups = {}
    for g, d in queries:
        if d is None:
            continue
        label = None if g is None else f"({g}, {d})"
        groups.setdefault(label, set()).update(related(d))
    result = []
    for label, diseases in groups.items():
        hits = [gene for gene, dis in associations if dis is not None and dis in diseases]
        if hits:
            result.append((label, len({x for x in hits if x is not None})))
    result.sort(key=lambda r: (-r[1], r[0] is not None, r[0] or ""))
    return result


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=tables)
def test_counts_equal_brute_force(spark, data):
    associations, edges, queries = data
    a = spark.createDataFrame(associations, "gene_id string, disease_id string")
    h = spark.createDataFrame(edges, "disease_id_child string, disease_id_parent string")
    got = [tuple(r) for r in C.association_counts(queries_from_list(spark, queries), a, h).collect()]
    assert got == brute_force(associations, edges, queries)
