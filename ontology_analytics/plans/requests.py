"""Reports on the query requests: labels, quarantine, repeats and monitoring.

Requests can be redelivered; copies share a ``request_id`` and every other
value, so counting distinct ``request_id`` (or deduplicating by it first) makes
every report immune to redelivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontology_analytics import schemas as S
from ontology_analytics.operators.contract import require_columns
from ontology_analytics.operators.neighborhood import reach, seeds_of
from ontology_analytics.operators.skew import salted_join
from ontology_analytics.plans.counts import all_diseases
from ontology_analytics.sources import queries as Q
from ontology_analytics.sources.tables import (
    read_associations_table,
    read_hierarchy_table,
    read_query_pairs_table,
)


def query_labels(requests: DataFrame) -> DataFrame:
    """``Query, gene_id, disease_id`` for every valid request, repeats kept."""
    return Q.with_query_label(Q.queries_from_pairs(requests))


def _per_request(requests: DataFrame) -> DataFrame:
    """One row per request_id with the number of delivered copies.

    Redelivered copies are identical in every column, so grouping by all four
    gives one group per request as a hash aggregation with a map-side combine.
    """
    is_pair = F.col(S.PAIR).isNotNull() & (F.size(F.col(S.PAIR)) == 2)
    return (
        requests.groupBy(S.REQUEST, S.BATCH, S.SUBMITTED, S.PAIR)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("valid", F.coalesce(is_pair, F.lit(False)))
        .withColumn(S.GENE, F.when(F.col("valid"), F.get(F.col(S.PAIR), 0)))
        .withColumn(S.DISEASE, F.when(F.col("valid"), F.get(F.col(S.PAIR), 1)))
    )


def repeated_queries(requests: DataFrame) -> DataFrame:
    """Pairs asked by two or more distinct requests, with batches and first and last time."""
    per_request = _per_request(requests).where(F.col("valid"))
    return (
        per_request.groupBy(S.GENE, S.DISEASE)
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct(S.BATCH).alias("batches"),
            F.min(S.SUBMITTED).alias("first_at"),
            F.max(S.SUBMITTED).alias("last_at"),
        )
        .where(F.col("requests") >= 2)
    )


def query_profile(requests: DataFrame) -> DataFrame:
    """One-row report: rows, requests, batches, bad tuples, nulls, distinct pairs, time span."""
    per_request = _per_request(requests)
    valid = F.col("valid")
    return per_request.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(S.BATCH).alias("batches"),
        F.count(F.when(~valid, True)).alias("bad_shape"),
        F.count(F.when(valid, True)).alias("valid"),
        F.count(F.when(valid & F.col(S.GENE).isNull(), True)).alias("null_gene"),
        F.count(F.when(valid & F.col(S.DISEASE).isNull(), True)).alias("null_disease"),
        F.count_distinct(F.when(valid, F.struct(S.GENE, S.DISEASE))).alias("distinct_pairs"),
        F.min(S.SUBMITTED).alias("first_at"),
        F.max(S.SUBMITTED).alias("last_at"),
    )


def batch_summary(requests: DataFrame, associations: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Per batch: distinct requests, valid ones, answered ones, first and last time.

    Whether a disease gets an answer depends only on which diseases have evidence,
    so genes are never read.
    """
    associations = require_columns(associations, S.ASSOCIATIONS_REQUIRED)
    hierarchy = require_columns(hierarchy, S.HIERARCHY_REQUIRED)
    per_request = _per_request(requests)
    with_evidence = associations.select(F.col(S.DISEASE).alias(S.RELATED)).distinct()
    answered = (
        reach(seeds_of(per_request.where(F.col("valid"))), hierarchy)
        .join(with_evidence, S.RELATED, "left_semi")
        .select(S.DISEASE, F.lit(True).alias("answered"))
        .distinct()
    )
    return (
        salted_join(per_request, answered, S.DISEASE, S.REQUEST, how="left")
        .groupBy(S.BATCH)
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("valid"), True)).alias("valid"),
            F.count(F.when(F.col("answered"), True)).alias("answered"),
            F.min(S.SUBMITTED).alias("first_at"),
            F.max(S.SUBMITTED).alias("last_at"),
        )
    )


def unknown_queries(requests: DataFrame, associations: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Distinct pairs whose gene or disease is null or outside the input ID space."""
    associations = require_columns(associations, S.ASSOCIATIONS_REQUIRED)
    hierarchy = require_columns(hierarchy, S.HIERARCHY_REQUIRED)
    pairs = (
        Q.queries_from_pairs(requests)
        .groupBy(S.GENE, S.DISEASE)
        .agg(F.count_distinct(S.REQUEST).alias("requests"))
    )
    genes = (
        associations.select(S.GENE)
        .where(F.col(S.GENE).isNotNull())
        .distinct()
        .withColumn("gene_known", F.lit(True))
    )
    diseases = all_diseases(associations, hierarchy).withColumn("disease_known", F.lit(True))
    with_genes = salted_join(pairs, genes, S.GENE, S.DISEASE, how="left")
    flagged = (
        salted_join(with_genes, diseases, S.DISEASE, S.GENE, how="left")
        .select(
            S.GENE,
            S.DISEASE,
            F.coalesce(F.col("gene_known"), F.lit(False)).alias("gene_known"),
            F.coalesce(F.col("disease_known"), F.lit(False)).alias("disease_known"),
            "requests",
        )
    )
    return flagged.where(~F.col("gene_known") | ~F.col("disease_known"))


# ---------------------------------------------------------------- jobs


def query_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of every valid request."""
    return query_labels(read_query_pairs_table(spark, tables_dir))


def queries_from_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The query table of every request whose tuple is a pair."""
    return Q.queries_from_pairs(read_query_pairs_table(spark, tables_dir))


def query_pair_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of requests whose tuple is not a pair."""
    return Q.query_pair_rejects(read_query_pairs_table(spark, tables_dir))


def repeated_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs asked more than once."""
    return repeated_queries(read_query_pairs_table(spark, tables_dir))


def query_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row report on the requests."""
    return query_profile(read_query_pairs_table(spark, tables_dir))


def batch_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch monitoring of requests and answers."""
    return batch_summary(
        read_query_pairs_table(spark, tables_dir),
        read_associations_table(spark, tables_dir),
        read_hierarchy_table(spark, tables_dir),
    )


def unknown_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries outside the input gene and disease space."""
    return unknown_queries(
        read_query_pairs_table(spark, tables_dir),
        read_associations_table(spark, tables_dir),
        read_hierarchy_table(spark, tables_dir),
    )


# ------------------------------------------------------ reference SQL

QUERY_LABEL_SQL = """
SELECT '(' || pair[1] || ', ' || pair[2] || ')' AS Query, pair[1] AS gene_id, pair[2] AS disease_id
FROM query_pairs WHERE pair IS NOT NULL AND len(pair) = 2
"""

QUERIES_FROM_PAIRS_SQL = """
SELECT request_id, batch_id, pair[1] AS gene_id, pair[2] AS disease_id
FROM query_pairs WHERE pair IS NOT NULL AND len(pair) = 2
"""

QUERY_PAIR_REJECTS_SQL = """
SELECT request_id, batch_id, submitted_at, pair,
       CASE WHEN pair IS NULL THEN 'null' ELSE 'length_' || CAST(len(pair) AS VARCHAR) END AS reason
FROM query_pairs WHERE pair IS NULL OR len(pair) <> 2
"""

REPEATED_QUERIES_SQL = """
SELECT pair[1] AS gene_id, pair[2] AS disease_id, count(DISTINCT request_id) AS requests,
       count(DISTINCT batch_id) AS batches, min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM query_pairs WHERE pair IS NOT NULL AND len(pair) = 2
GROUP BY pair[1], pair[2] HAVING count(DISTINCT request_id) >= 2
"""

QUERY_PROFILE_SQL = """
WITH v AS (
  SELECT *, pair IS NOT NULL AND len(pair) = 2 AS ok FROM query_pairs
)
SELECT count(*) AS rows, count(DISTINCT request_id) AS requests, count(DISTINCT batch_id) AS batches,
  count(DISTINCT CASE WHEN NOT ok THEN request_id END) AS bad_shape,
  count(DISTINCT CASE WHEN ok THEN request_id END) AS valid,
  count(DISTINCT CASE WHEN ok AND pair[1] IS NULL THEN request_id END) AS null_gene,
  count(DISTINCT CASE WHEN ok AND pair[2] IS NULL THEN request_id END) AS null_disease,
  count(DISTINCT CASE WHEN ok THEN [pair[1], pair[2]] END) AS distinct_pairs,
  min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM v
"""

BATCH_SUMMARY_SQL = """
WITH q AS (
  SELECT request_id, batch_id, pair[2] AS d FROM query_pairs WHERE pair IS NOT NULL AND len(pair) = 2
), rel AS (
  SELECT d, d AS r FROM q WHERE d IS NOT NULL
  UNION SELECT disease_id_parent, disease_id_child FROM disease_hierarchy
        WHERE disease_id_parent IS NOT NULL AND disease_id_child IS NOT NULL
  UNION SELECT disease_id_child, disease_id_parent FROM disease_hierarchy
        WHERE disease_id_parent IS NOT NULL AND disease_id_child IS NOT NULL
), ans AS (
  SELECT DISTINCT q.request_id FROM q JOIN rel ON rel.d = q.d JOIN associations a ON a.disease_id = rel.r
)
SELECT batch_id, count(DISTINCT request_id) AS requests,
  count(DISTINCT CASE WHEN pair IS NOT NULL AND len(pair) = 2 THEN request_id END) AS valid,
  count(DISTINCT CASE WHEN request_id IN (SELECT request_id FROM ans) THEN request_id END) AS answered,
  min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM query_pairs GROUP BY batch_id
"""

UNKNOWN_QUERIES_SQL = """
WITH q AS (
  SELECT request_id, pair[1] AS g, pair[2] AS d FROM query_pairs WHERE pair IS NOT NULL AND len(pair) = 2
), genes AS (SELECT DISTINCT gene_id FROM associations WHERE gene_id IS NOT NULL
), diseases AS (
  SELECT disease_id AS d FROM associations WHERE disease_id IS NOT NULL
  UNION SELECT disease_id_child FROM disease_hierarchy WHERE disease_id_child IS NOT NULL
  UNION SELECT disease_id_parent FROM disease_hierarchy WHERE disease_id_parent IS NOT NULL
), p AS (
  SELECT g, d, count(DISTINCT request_id) AS requests FROM q GROUP BY g, d
), f AS (
  SELECT g AS gene_id, d AS disease_id,
    coalesce(g IN (SELECT gene_id FROM genes), false) AS gene_known,
    coalesce(d IN (SELECT d FROM diseases), false) AS disease_known, requests
  FROM p
)
SELECT * FROM f WHERE NOT gene_known OR NOT disease_known
"""
