"""One-hop expansion of diseases over the child-to-parent hierarchy.

``relations`` reads the edge list once and emits every edge in both
directions, so the hierarchy is scanned a single time however many relation
kinds a job needs. Edges with a null end add nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontology_analytics import schemas as S

SELF = "self"
CHILD = "child"
PARENT = "parent"
ALL_RELATIONS = (SELF, CHILD, PARENT)


def edges(hierarchy: DataFrame) -> DataFrame:
    """Distinct ``(disease_id_child, disease_id_parent)`` edges with both ends non-null."""
    return (
        hierarchy.select(S.CHILD, S.PARENT)
        .where(F.col(S.CHILD).isNotNull() & F.col(S.PARENT).isNotNull())
        .distinct()
    )


def relations(hierarchy: DataFrame) -> DataFrame:
    """Every edge from both ends: ``disease_id, related_disease, relation``.

    For an edge ``c -> p`` it yields ``(p, c, 'child')`` and ``(c, p, 'parent')``
    from one scan via ``inline`` over a two-element array. Repeated edges are
    kept; callers deduplicate after narrowing to the diseases they need.
    """
    h = hierarchy.select(S.CHILD, S.PARENT).where(
        F.col(S.CHILD).isNotNull() & F.col(S.PARENT).isNotNull()
    )
    return h.select(
        F.inline(
            F.array(
                F.struct(
                    F.col(S.PARENT).alias(S.DISEASE),
                    F.col(S.CHILD).alias(S.RELATED),
                    F.lit(CHILD).alias(S.RELATION),
                ),
                F.struct(
                    F.col(S.CHILD).alias(S.DISEASE),
                    F.col(S.PARENT).alias(S.RELATED),
                    F.lit(PARENT).alias(S.RELATION),
                ),
            )
        )
    )


def seeds_of(queries: DataFrame) -> DataFrame:
    """Distinct non-null ``disease_id`` of a query table."""
    return queries.select(S.DISEASE).where(F.col(S.DISEASE).isNotNull()).distinct()


def self_relations(seeds: DataFrame) -> DataFrame:
    """``disease_id, related_disease, relation``: each non-null seed related to itself."""
    return (
        seeds.select(S.DISEASE)
        .where(F.col(S.DISEASE).isNotNull())
        .select(S.DISEASE, F.col(S.DISEASE).alias(S.RELATED), F.lit(SELF).alias(S.RELATION))
    )


def neighborhood(
    seeds: DataFrame,
    hierarchy: DataFrame,
    kinds: Sequence[str] = ALL_RELATIONS,
) -> DataFrame:
    """Distinct ``disease_id, related_disease, relation`` for every seed disease.

    ``self`` rows exist for every seed, even one absent from the hierarchy;
    ``child`` and ``parent`` rows come from one hop of edges. The edge side is
    semi-joined to the seeds before deduplication, so only edges that touch a
    seed are shuffled further.
    """
    seeds = seeds.select(S.DISEASE).where(F.col(S.DISEASE).isNotNull())
    parts = []
    hop_kinds = [k for k in kinds if k != SELF]
    if hop_kinds:
        rel = relations(hierarchy)
        if len(hop_kinds) == 1:
            rel = rel.where(F.col(S.RELATION) == hop_kinds[0])
        parts.append(rel.join(seeds, S.DISEASE, "left_semi"))
    if SELF in kinds:
        parts.append(self_relations(seeds))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def reach(seeds: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Distinct ``disease_id, related_disease``: the one-hop set R(d) of every seed, d included."""
    return neighborhood(seeds, hierarchy).select(S.DISEASE, S.RELATED).distinct()


def child_diseases(seeds: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Distinct ``disease_id, child_id`` one hop down from every seed."""
    return neighborhood(seeds, hierarchy, (CHILD,)).select(S.DISEASE, F.col(S.RELATED).alias("child_id"))


def parent_diseases(seeds: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Distinct ``disease_id, parent_id`` one hop up from every seed."""
    return neighborhood(seeds, hierarchy, (PARENT,)).select(S.DISEASE, F.col(S.RELATED).alias("parent_id"))
