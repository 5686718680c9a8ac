"""Diseases close in meaning, and hierarchy edges that say nothing new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontology_analytics import schemas as S
from ontology_analytics.operators import graph as G
from ontology_analytics.operators.contract import require_columns, require_tables
from ontology_analytics.operators.counting import evidence_pairs
from ontology_analytics.operators.neighborhood import edges
from ontology_analytics.operators.pairing import ROWS_AT_ONCE, pairs_within
from ontology_analytics.plans.ontology import propagated_gene_counts
from ontology_analytics.session import checkpointed
from ontology_analytics.sources.tables import read_associations_table, read_hierarchy_table

# More than the rounding errors of a similarity; only used where an exact test follows.
_TINY = 1e-9


def redundant_hierarchy_edges(hierarchy: DataFrame) -> DataFrame:
    """``disease_id_child, disease_id_parent, via``: edges that a longer path implies.

    ``via`` is the smallest disease strictly between the two ends. Diseases of one cycle
    are not strictly above each other, so no edge within a cycle is listed, and all listed
    edges can go at once without any disease losing an ancestor.
    """
    hierarchy = require_columns(hierarchy, S.HIERARCHY_REQUIRED)
    proper = edges(hierarchy).where(F.col(S.CHILD) != F.col(S.PARENT))
    # The longer path starts with another edge of the same child.
    several = proper.groupBy(S.CHILD).agg(F.count(F.lit(1)).alias("_parents")).where("_parents > 1").select(S.CHILD)
    closure = G.ancestor_closure(hierarchy).select(G.NODE, G.ANCESTOR)
    between = (
        proper.join(several, S.CHILD, "left_semi")
        .join(closure.toDF(S.CHILD, "via"), S.CHILD)
        .join(closure.toDF("via", S.PARENT), ["via", S.PARENT], "left_semi")
        .join(closure.toDF("via", S.CHILD), ["via", S.CHILD], "left_anti")
        .join(closure.toDF(S.PARENT, "via"), [S.PARENT, "via"], "left_anti")
    )
    return between.groupBy(S.CHILD, S.PARENT).agg(F.min("via").alias("via"))


def semantic_disease_similarity(
    associations: DataFrame, hierarchy: DataFrame, min_similarity: float = 0.5, rows_at_once: int = ROWS_AT_ONCE
) -> DataFrame:
    """``disease_a, disease_b, common_ancestor, similarity`` for diseases close in meaning.

    A disease says more the fewer genes it has with all diseases below it: its information
    content is ``-ln(genes / all genes)``. The similarity of two diseases is that of their
    most specific common ancestor (one of the two included) over the mean of their own.

    A broad ancestor can only make broad diseases similar. So each disease is listed just
    under the ancestors that are specific enough for it, and the pairs under a root, nearly
    all there are, never arise. An ancestor with many diseases is split into blocks.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    associations, hierarchy = require_tables(
        {
            S.ASSOCIATIONS_TABLE: (associations, S.ASSOCIATIONS_REQUIRED),
            S.HIERARCHY_TABLE: (hierarchy, S.HIERARCHY_REQUIRED),
        }
    )
    closure = G.ancestor_closure(hierarchy).select(G.NODE, G.ANCESTOR)
    nodes = G.nodes(hierarchy)
    all_genes = evidence_pairs(associations).where(F.col(S.GENE).isNotNull()).select(S.GENE).distinct().count()
    counts = propagated_gene_counts(associations, nodes, closure).where("genes > 0")
    content = checkpointed(
        counts.select(F.col(S.DISEASE).alias(G.NODE), "genes", (-F.log(F.col("genes") / F.lit(all_genes))).alias("content"))
    )
    lines = closure.where(F.col(G.NODE) != F.col(G.ANCESTOR)).unionByName(nodes.select(G.NODE, F.col(G.NODE).alias(G.ANCESTOR)))
    above = content.where("content > 0").select(F.col(G.NODE).alias(G.ANCESTOR), F.col("genes").alias("_genes"), F.col("content").alias("shared"))
    listed = (
        lines.join(content.select(G.NODE, "content"), G.NODE)
        .join(above, G.ANCESTOR)
        .where(F.col("content") <= F.col("shared") * (2 / min_similarity - 1) + _TINY)
    )
    both = F.col("x.content") + F.col("y.content")
    met = pairs_within(listed, G.ANCESTOR, G.NODE, rows_at_once).where(2 * F.col("x.shared") >= min_similarity * both - _TINY)
    nearest = F.min(F.struct("x._genes", F.col(G.ANCESTOR), "x.shared")).alias("_nearest")
    pairs = met.groupBy(
        F.least(f"x.{G.NODE}", f"y.{G.NODE}").alias("disease_a"), F.greatest(f"x.{G.NODE}", f"y.{G.NODE}").alias("disease_b")
    ).agg(nearest, F.min(both).alias("_both"))
    return pairs.select(
        "disease_a",
        "disease_b",
        F.col(f"_nearest.{G.ANCESTOR}").alias("common_ancestor"),
        (2 * F.col("_nearest.shared") / F.col("_both")).alias("similarity"),
    ).where(F.col("similarity") >= min_similarity)


def redundant_hierarchy_edges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the hierarchy that curators can remove."""
    return redundant_hierarchy_edges(read_hierarchy_table(spark, tables_dir))


def semantic_disease_similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diseases with a similarity of at least one half."""
    return semantic_disease_similarity(read_associations_table(spark, tables_dir), read_hierarchy_table(spark, tables_dir))
