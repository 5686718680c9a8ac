"""Whole-ontology jobs: closure, depth, cycles, components, propagated and k-hop counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontology_analytics import schemas as S
from ontology_analytics.functions.labels import query_label
from ontology_analytics.operators import graph as G
from ontology_analytics.operators.contract import require_columns
from ontology_analytics.operators.counting import evidence_partitions, grouped_counts, order_results
from ontology_analytics.operators.neighborhood import seeds_of
from ontology_analytics.operators.skew import salted_join, spread_by
from ontology_analytics.sources.queries import valid_queries
from ontology_analytics.sources.tables import (
    read_associations_table,
    read_hierarchy_table,
    read_query_pairs_table,
)

DEFAULT_K = 2


def ancestor_closure(hierarchy: DataFrame) -> DataFrame:
    """``disease_id, ancestor_id, distance`` with the fewest steps up."""
    hierarchy = require_columns(hierarchy, S.HIERARCHY_REQUIRED)
    return G.ancestor_closure(hierarchy).select(
        F.col(G.NODE).alias(S.DISEASE),
        F.col(G.ANCESTOR).alias("ancestor_id"),
        F.col(G.DISTANCE).cast("int").alias("distance"),
    )


def descendant_gene_counts(associations: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """``disease_id, genes, own_genes``: evidence propagated up the ontology.

    Each distinct ``(disease, gene)`` pair is sent to the disease itself and
    every ancestor through the closure, then distinct genes are counted per
    receiving node. The join on the evidence side is salted, because a broad
    disease can carry a large share of all pairs.
    """
    associations = require_columns(associations, S.ASSOCIATIONS_REQUIRED)
    hierarchy = require_columns(hierarchy, S.HIERARCHY_REQUIRED)
    return propagated_gene_counts(associations, G.nodes(hierarchy), G.ancestor_closure(hierarchy))


def propagated_gene_counts(associations: DataFrame, all_nodes: DataFrame, closure: DataFrame) -> DataFrame:
    """The counts of ``descendant_gene_counts`` from a closure that the caller has already."""
    closure = closure.select(G.NODE, G.ANCESTOR)
    upward = closure.unionByName(all_nodes.select(G.NODE, F.col(G.NODE).alias(G.ANCESTOR))).distinct()
    evidence = associations.select(F.col(S.DISEASE).alias(G.NODE), S.GENE).where(
        F.col(G.NODE).isNotNull() & F.col(S.GENE).isNotNull()
    )
    partitions = evidence_partitions(associations, upward, G.NODE)
    propagated = salted_join(evidence, upward, G.NODE, S.GENE, distinct=True, partitions=partitions)
    if partitions is not None:
        propagated = spread_by(propagated, partitions, G.ANCESTOR, S.GENE)
    own = F.max((F.col(G.NODE) == F.col(G.ANCESTOR)).cast("int")).alias("own")
    genes = (
        propagated.groupBy(F.col(G.ANCESTOR), S.GENE)
        .agg(own)
        .groupBy(F.col(G.ANCESTOR).alias(G.NODE))
        .agg(F.count(F.lit(1)).alias("genes"), F.sum("own").alias("own_genes"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        all_nodes.join(genes, G.NODE, "left")
        .select(
            F.col(G.NODE).alias(S.DISEASE),
            F.coalesce(F.col("genes"), zero).alias("genes"),
            F.coalesce(F.col("own_genes"), zero).alias("own_genes"),
        )
    )


def disease_depth(hierarchy: DataFrame) -> DataFrame:
    """``disease_id, depth, parents`` for every node."""
    return G.disease_depth(require_columns(hierarchy, S.HIERARCHY_REQUIRED))


def hierarchy_cycles(hierarchy: DataFrame) -> DataFrame:
    """``disease_id, cycle_group, cycle_size`` for nodes on directed cycles."""
    return G.hierarchy_cycles(require_columns(hierarchy, S.HIERARCHY_REQUIRED))


def hierarchy_components(hierarchy: DataFrame) -> DataFrame:
    """``disease_id, component_id, component_size`` of the undirected hierarchy."""
    return G.connected_components(require_columns(hierarchy, S.HIERARCHY_REQUIRED))


def k_hop_association_counts(
    queries: DataFrame, associations: DataFrame, hierarchy: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Association counts over ancestors and descendants up to ``k`` steps; k=1 is the one-hop count."""
    associations = require_columns(associations, S.ASSOCIATIONS_REQUIRED)
    hierarchy = require_columns(hierarchy, S.HIERARCHY_REQUIRED)
    labelled = queries.select(query_label().alias(S.QUERY), S.DISEASE)
    reach = G.k_hop_reach(seeds_of(queries), hierarchy, k)
    return order_results(grouped_counts(labelled, reach, associations, [S.QUERY]))


# ---------------------------------------------------------------- jobs


def ancestor_closure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ancestor relations of the hierarchy."""
    return ancestor_closure(read_hierarchy_table(spark, tables_dir))


def descendant_gene_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genes of every disease and its descendants."""
    return descendant_gene_counts(read_associations_table(spark, tables_dir), read_hierarchy_table(spark, tables_dir))


def disease_depth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth of every disease."""
    return disease_depth(read_hierarchy_table(spark, tables_dir))


def hierarchy_cycles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diseases on directed cycles."""
    return hierarchy_cycles(read_hierarchy_table(spark, tables_dir))


def hierarchy_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disconnected sub-ontologies."""
    return hierarchy_components(read_hierarchy_table(spark, tables_dir))


def k_hop_association_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-hop association counts for every valid request."""
    return k_hop_association_counts(
        valid_queries(read_query_pairs_table(spark, tables_dir)),
        read_associations_table(spark, tables_dir),
        read_hierarchy_table(spark, tables_dir),
    )


# ------------------------------------------------------ reference SQL
# Recursive walks bounded by the node count, reduced to shortest distances.

_GRAPH = """
WITH RECURSIVE e AS (
  SELECT DISTINCT disease_id_child AS c, disease_id_parent AS p FROM disease_hierarchy
  WHERE disease_id_child IS NOT NULL AND disease_id_parent IS NOT NULL
), nodes AS (
  SELECT disease_id_child AS d FROM disease_hierarchy WHERE disease_id_child IS NOT NULL
  UNION SELECT disease_id_parent FROM disease_hierarchy WHERE disease_id_parent IS NOT NULL
), walk(n, a) AS (
  SELECT c, p FROM e
  UNION SELECT walk.n, e.p FROM walk JOIN e ON e.c = walk.a
)
"""

ANCESTOR_CLOSURE_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT disease_id_child AS c, disease_id_parent AS p FROM disease_hierarchy
  WHERE disease_id_child IS NOT NULL AND disease_id_parent IS NOT NULL
), walk(n, a, dist) AS (
  SELECT c, p, 1 FROM e
  UNION
  SELECT walk.n, e.p, walk.dist + 1 FROM walk JOIN e ON e.c = walk.a
  WHERE walk.dist < (SELECT count(*) FROM e)
)
SELECT n AS disease_id, a AS ancestor_id, CAST(min(dist) AS INTEGER) AS distance FROM walk GROUP BY n, a
"""

DESCENDANT_GENE_COUNTS_SQL = _GRAPH + """
, up AS (SELECT n, a FROM walk UNION SELECT d, d FROM nodes)
SELECT nodes.d AS disease_id,
  (SELECT count(DISTINCT x.gene_id) FROM up JOIN associations x ON x.disease_id = up.n WHERE up.a = nodes.d) AS genes,
  (SELECT count(DISTINCT x.gene_id) FROM associations x WHERE x.disease_id = nodes.d) AS own_genes
FROM nodes
"""

HIERARCHY_CYCLES_SQL = _GRAPH + """
, m AS (
  SELECT w1.n, w1.a FROM walk w1 JOIN walk w2 ON w2.n = w1.a AND w2.a = w1.n WHERE w1.n <> w1.a
)
SELECT n AS disease_id, least(min(a), n) AS cycle_group, count(*) + 1 AS cycle_size FROM m GROUP BY n
"""

HIERARCHY_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT disease_id_child AS c, disease_id_parent AS p FROM disease_hierarchy
  WHERE disease_id_child IS NOT NULL AND disease_id_parent IS NOT NULL
), u AS (SELECT c AS x, p AS y FROM e UNION SELECT p, c FROM e
), nodes AS (
  SELECT disease_id_child AS d FROM disease_hierarchy WHERE disease_id_child IS NOT NULL
  UNION SELECT disease_id_parent FROM disease_hierarchy WHERE disease_id_parent IS NOT NULL
), r(n, m) AS (
  SELECT d, d FROM nodes
  UNION SELECT r.n, u.y FROM r JOIN u ON u.x = r.m
), comp AS (SELECT n, min(m) AS component_id FROM r GROUP BY n)
SELECT n AS disease_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""

DISEASE_DEPTH_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT disease_id_child AS c, disease_id_parent AS p FROM disease_hierarchy
  WHERE disease_id_child IS NOT NULL AND disease_id_parent IS NOT NULL AND disease_id_child <> disease_id_parent
), nodes AS (
  SELECT disease_id_child AS d FROM disease_hierarchy WHERE disease_id_child IS NOT NULL
  UNION SELECT disease_id_parent FROM disease_hierarchy WHERE disease_id_parent IS NOT NULL
), roots AS (SELECT d FROM nodes WHERE d NOT IN (SELECT c FROM e)
), bfs(n, dist) AS (
  SELECT d, 0 FROM roots
  UNION SELECT e.c, bfs.dist + 1 FROM bfs JOIN e ON e.p = bfs.n WHERE bfs.dist < (SELECT count(*) FROM nodes)
)
SELECT nodes.d AS disease_id, CAST((SELECT min(dist) FROM bfs WHERE bfs.n = nodes.d) AS INTEGER) AS depth,
  (SELECT count(*) FROM e WHERE e.c = nodes.d) AS parents
FROM nodes
"""

K_HOP_ASSOCIATION_COUNTS_SQL = """
WITH q AS (
  SELECT pair[2] AS disease_id, '(' || pair[1] || ', ' || pair[2] || ')' AS Query
  FROM query_pairs WHERE pair IS NOT NULL AND len(pair) = 2
), e AS (
  SELECT DISTINCT disease_id_child AS c, disease_id_parent AS p FROM disease_hierarchy
  WHERE disease_id_child IS NOT NULL AND disease_id_parent IS NOT NULL
), rel AS (
  SELECT disease_id AS d, disease_id AS r FROM q WHERE disease_id IS NOT NULL
  UNION SELECT e.c, e.p FROM e
  UNION SELECT e1.c, e2.p FROM e e1 JOIN e e2 ON e2.c = e1.p
  UNION SELECT e.p, e.c FROM e
  UNION SELECT e2.p, e1.c FROM e e1 JOIN e e2 ON e2.c = e1.p
)
SELECT q.Query, count(DISTINCT a.gene_id) AS Result
FROM q JOIN rel ON rel.d = q.disease_id JOIN associations a ON a.disease_id = rel.r
GROUP BY q.Query
ORDER BY Result DESC, Query ASC NULLS FIRST
"""
