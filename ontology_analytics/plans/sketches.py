"""Skew reports and sketch-based approximate counts.

Approximate counts use mergeable HyperLogLog sketches (``hll_sketch_agg``):
one sketch per disease is built with a map-side partial aggregation, then
sketches are unioned per query instead of joining every gene to every query.
The join then moves a few kilobytes per related disease rather than one row
per gene, which is what makes very large query batches cheap.

Heavy-disease reports use exact per-disease row counts: with partial
aggregation the cost is one scan of the disease column and a shuffle of one
row per disease and task, which no sampling scheme undercuts on a columnar
scan. Exact counts meet any stated error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontology_analytics import schemas as S
from ontology_analytics.functions.labels import names_one_pair, query_label
from ontology_analytics.operators.contract import require_columns
from ontology_analytics.operators.counting import order_results
from ontology_analytics.operators.neighborhood import reach, seeds_of
from ontology_analytics.operators.skew import salted_join
from ontology_analytics.sources.queries import valid_queries
from ontology_analytics.sources.tables import (
    read_associations_table,
    read_hierarchy_table,
    read_query_pairs_table,
    read_table,
)

# log2 of the number of HLL buckets: 2^12 buckets give about 1.6% relative
# standard error in a sketch of a few kilobytes.
SKETCH_LG_K = 12
# Diseases at or above this share of rows are reported as heavy; it sits
# between the share that must be reported and the one that must not.
HEAVY_SHARE = 0.01

_SK = "__sketch"


def _total_rows(df: DataFrame):
    """Row count of ``df`` as a scalar subquery column (no join, no driver round trip)."""
    return df.select(F.count(F.lit(1))).scalar()


def disease_row_counts(associations: DataFrame) -> DataFrame:
    """``disease_id, rows`` per non-null disease, combined map-side."""
    return (
        associations.where(F.col(S.DISEASE).isNotNull())
        .groupBy(S.DISEASE)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def hub_diseases(associations: DataFrame, n: int = 20) -> DataFrame:
    """``rank, disease_id, rows, share`` of the ``n`` diseases with the most rows."""
    total = _total_rows(associations)
    top = disease_row_counts(associations).orderBy(F.desc("rows"), F.asc(S.DISEASE)).limit(n)
    # ``top`` is cut to n rows by the limit, so one ordered window partition is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(S.DISEASE))).cast("int"))
    return ranked.select("rank", S.DISEASE, "rows", (F.col("rows") / total).alias("share"))


def approx_heavy_diseases(associations: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """``disease_id, est_rows, est_share`` for diseases holding at least ``min_share`` of rows.

    At most ``1 / min_share`` diseases can qualify, so the result has a
    proven size bound and can be broadcast to salt joins.
    """
    total = _total_rows(associations)
    counts = disease_row_counts(associations)
    return counts.where(F.col("rows") >= F.lit(min_share) * total).select(
        S.DISEASE, F.col("rows").alias("est_rows"), (F.col("rows") / total).alias("est_share")
    )


def disease_sketches(associations: DataFrame) -> DataFrame:
    """``disease_id, __sketch``: one HLL sketch of non-null genes per disease with evidence."""
    return (
        associations.where(F.col(S.DISEASE).isNotNull())
        .groupBy(S.DISEASE)
        .agg(F.hll_sketch_agg(S.GENE, SKETCH_LG_K).alias(_SK))
    )


def approx_gene_count_per_disease(associations: DataFrame) -> DataFrame:
    """``disease_id, genes, rows``: estimated distinct genes and exact rows per disease."""
    return (
        associations.where(F.col(S.DISEASE).isNotNull())
        .groupBy(S.DISEASE)
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(S.GENE, SKETCH_LG_K)).alias("genes"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def approx_association_counts(queries: DataFrame, associations: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Association counts with HLL estimates; same rows and order rule as the exact counts.

    Per seed disease the sketches of its neighbourhood are unioned once;
    labels naming one pair read that estimate, labels that can pool several
    diseases union their seeds' sketches.
    """
    associations = require_columns(associations, S.ASSOCIATIONS_REQUIRED)
    hierarchy = require_columns(hierarchy, S.HIERARCHY_REQUIRED)
    labelled = (
        queries.select(query_label().alias(S.QUERY), S.DISEASE)
        .where(F.col(S.DISEASE).isNotNull())
        .distinct()
    )
    sketches = disease_sketches(associations).withColumnRenamed(S.DISEASE, S.RELATED)
    seed_sketches = (
        reach(seeds_of(queries), hierarchy)
        .join(sketches, S.RELATED)
        .groupBy(S.DISEASE)
        .agg(F.hll_union_agg(_SK, True).alias(_SK))
    )
    one = names_one_pair(S.QUERY)
    estimates = seed_sketches.select(S.DISEASE, F.hll_sketch_estimate(_SK).alias(S.RESULT))
    single = salted_join(labelled.where(one), estimates, S.DISEASE, S.QUERY).select(S.QUERY, S.RESULT)
    pooled = (
        labelled.where(~one)
        .join(seed_sketches, S.DISEASE)
        .groupBy(S.QUERY)
        .agg(F.hll_sketch_estimate(F.hll_union_agg(_SK, True)).alias(S.RESULT))
    )
    return order_results(single.unionByName(pooled))


# ---------------------------------------------------------------- jobs


def hub_diseases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 diseases with the most evidence rows."""
    return hub_diseases(read_table(spark, tables_dir, S.ASSOCIATIONS_TABLE))


def approx_heavy_diseases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diseases holding a large share of evidence rows."""
    return approx_heavy_diseases(read_table(spark, tables_dir, S.ASSOCIATIONS_TABLE))


def approx_gene_count_per_disease_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct genes per disease."""
    return approx_gene_count_per_disease(read_table(spark, tables_dir, S.ASSOCIATIONS_TABLE))


def approx_association_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated association counts for every valid request."""
    return approx_association_counts(
        valid_queries(read_query_pairs_table(spark, tables_dir)),
        read_associations_table(spark, tables_dir),
        read_hierarchy_table(spark, tables_dir),
    )


# ------------------------------------------------------ reference SQL

HUB_DISEASES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, disease_id) AS INTEGER) AS rank,
       disease_id, count(*) AS rows, count(*) / (SELECT count(*) FROM associations) AS share
FROM associations WHERE disease_id IS NOT NULL
GROUP BY disease_id ORDER BY rows DESC, disease_id LIMIT 20
"""
