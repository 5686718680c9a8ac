"""Association counts: distinct genes over a disease and its direct parents and children.

For a query ``(g, d)`` the result is the number of distinct genes associated
with any disease in R(d) = {d} plus its direct children and direct parents.
The gene g only names the query. Queries that reach no association give no
row; reaching only null genes gives 0. Queries sharing a display label pool
their diseases, which matters for the null label of queries with a null gene.

Each function here takes DataFrames; the ``*_job`` functions read a tables
folder and are what the command line and schedulers call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontology_analytics import schemas as S
from ontology_analytics.functions.labels import names_one_pair, query_label
from ontology_analytics.operators.contract import require_columns, require_tables
from ontology_analytics.operators.counting import (
    grouped_counts,
    order_results,
    seed_gene_counts,
)
from ontology_analytics.operators.neighborhood import reach, seeds_of
from ontology_analytics.operators.skew import distinct_rows, partitions_for, salted_join
from ontology_analytics.sources.queries import valid_queries
from ontology_analytics.sources.tables import (
    read_associations_table,
    read_hierarchy_table,
    read_query_pairs_table,
    read_table,
)

# Evidence sources that users trust most.
TRUSTED_SOURCES = ("curated_panel", "assoc_study", "rare_variant")

# Evidence score at or above which an association counts as strong.
DEFAULT_MIN_SCORE = 0.5


def _inputs(associations: DataFrame, hierarchy: DataFrame) -> tuple[DataFrame, DataFrame]:
    associations, hierarchy = require_tables(
        {
            S.ASSOCIATIONS_TABLE: (associations, S.ASSOCIATIONS_REQUIRED),
            S.HIERARCHY_TABLE: (hierarchy, S.HIERARCHY_REQUIRED),
        }
    )
    return associations, hierarchy


def _reach_and_evidence(queries: DataFrame, associations: DataFrame, hierarchy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The diseases related to every distinct queried disease, and the checked associations."""
    associations, hierarchy = _inputs(associations, hierarchy)
    return reach(seeds_of(queries), hierarchy), associations


def association_counts(queries: DataFrame, associations: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """``Query, Result`` ranked by Result descending, then Query ascending (null first).

    ``queries`` needs ``gene_id`` and ``disease_id``; extra columns are ignored.
    """
    labelled = queries.select(query_label().alias(S.QUERY), S.DISEASE)
    related = _reach_and_evidence(queries, associations, hierarchy)
    return order_results(grouped_counts(labelled, *related, [S.QUERY]))


def scored_association_counts(
    queries: DataFrame, associations: DataFrame, hierarchy: DataFrame, min_score: float = DEFAULT_MIN_SCORE
) -> DataFrame:
    """Association counts over evidence with ``score >= min_score`` only.

    Curators often trust only stronger evidence; rows with a null or lower
    score are left out before anything else, and the filter reaches the
    parquet scan. Rows, labels and order follow :func:`association_counts`.
    """
    require_columns(associations, S.ASSOCIATIONS_REQUIRED + [(S.SCORE, "double")])
    strong = associations.where(F.col(S.SCORE) >= F.lit(min_score))
    return association_counts(queries, strong, hierarchy)


def association_counts_by_source(
    queries: DataFrame, associations: DataFrame, hierarchy: DataFrame, sources: Sequence[str] = TRUSTED_SOURCES
) -> DataFrame:
    """Association counts over evidence whose ``datasource`` is one of ``sources`` exactly.

    The filter reaches the parquet scan. Without any source there are no rows; one
    more source never lowers a count.
    """
    require_columns(associations, S.ASSOCIATIONS_REQUIRED + [(S.DATASOURCE, "string")])
    return association_counts(queries, associations.where(F.col(S.DATASOURCE).isin(list(sources))), hierarchy)


def distinct_gene_count(queries: DataFrame, associations: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """``Query, Result``: distinct non-null genes per label, before any ordering."""
    labelled = queries.select(query_label().alias(S.QUERY), S.DISEASE)
    return grouped_counts(labelled, *_reach_and_evidence(queries, associations, hierarchy), [S.QUERY])


def batch_association_counts(queries: DataFrame, associations: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """``batch_id, Query, Result``: every batch counted as if it were submitted alone.

    A disease's count does not depend on the batch, so all batches share one
    pass over the evidence; only pooled labels are batch-specific.
    """
    keyed = queries.select(S.BATCH, query_label().alias(S.QUERY), S.DISEASE)
    related = _reach_and_evidence(queries, associations, hierarchy)
    return grouped_counts(keyed, *related, [S.BATCH, S.QUERY]).orderBy(
        F.asc(S.BATCH), F.desc(S.RESULT), F.asc_nulls_first(S.QUERY)
    )


def request_counts(queries: DataFrame, associations: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """``request_id, batch_id, Query, Result`` with each request's own disease count.

    Redelivered copies of a request are identical, so ``distinct`` collapses
    them with a hash aggregation; requests never pool.
    """
    partitions = partitions_for(queries.sparkSession, queries.count())
    requests = distinct_rows(queries.select(S.REQUEST, S.BATCH, S.GENE, S.DISEASE), partitions)
    counts = seed_gene_counts(*_reach_and_evidence(queries, associations, hierarchy))
    return salted_join(requests.where(F.col(S.DISEASE).isNotNull()), counts, S.DISEASE, S.REQUEST, partitions=partitions).select(
        S.REQUEST, S.BATCH, query_label().alias(S.QUERY), S.RESULT
    )


def pair_counts(queries: DataFrame, associations: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """``gene_id, disease_id, Result`` per distinct query pair; a null gene is its own pair."""
    partitions = partitions_for(queries.sparkSession, queries.count())
    pairs = distinct_rows(queries.select(S.GENE, S.DISEASE).where(F.col(S.DISEASE).isNotNull()), partitions)
    counts = seed_gene_counts(*_reach_and_evidence(queries, associations, hierarchy))
    return salted_join(pairs, counts, S.DISEASE, S.GENE, partitions=partitions).select(S.GENE, S.DISEASE, S.RESULT)


def association_counts_with_zero(queries: DataFrame, associations: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Like :func:`association_counts`, but every label appears, with 0 when nothing is reached."""
    labelled = queries.select(query_label().alias(S.QUERY), S.DISEASE)
    related = _reach_and_evidence(queries, associations, hierarchy)
    counts = grouped_counts(labelled, *related, [S.QUERY])
    labels = labelled.select(S.QUERY).distinct()
    joined = labels.join(counts, labels[S.QUERY].eqNullSafe(counts[S.QUERY]), "left").select(
        labels[S.QUERY], F.coalesce(counts[S.RESULT], F.lit(0).cast("bigint")).alias(S.RESULT)
    )
    return order_results(joined)


def labelled_association_counts(
    queries: DataFrame,
    associations: DataFrame,
    hierarchy: DataFrame,
    gene_labels: DataFrame,
    disease_labels: DataFrame,
) -> DataFrame:
    """Association counts with ``gene_label`` and ``disease_label`` attached.

    Labels are looked up by exact ID with left joins on unique keys, so no row
    is added or lost. The null label keeps null names.
    """
    labelled = queries.select(query_label().alias(S.QUERY), S.GENE, S.DISEASE)
    related = _reach_and_evidence(queries, associations, hierarchy)
    counts = grouped_counts(labelled, *related, [S.QUERY])
    # A label that names one pair carries its gene and disease; for the rare
    # labels built from several pairs (', ' inside an ID) the smallest is used.
    one = names_one_pair(S.QUERY)
    partitions = partitions_for(queries.sparkSession, queries.count())
    names = (
        distinct_rows(labelled.where(one).select(S.QUERY, S.GENE, S.DISEASE), partitions)
        .unionByName(
            labelled.where(~one & F.col(S.QUERY).isNotNull())
            .groupBy(S.QUERY)
            .agg(F.min(F.struct(S.GENE, S.DISEASE)).alias("pair"))
            .select(S.QUERY, F.col("pair.gene_id").alias(S.GENE), F.col("pair.disease_id").alias(S.DISEASE))
        )
    )
    gl = gene_labels.select(S.GENE, F.col(S.LABEL).alias("gene_label"))
    dl = disease_labels.select(S.DISEASE, F.col(S.LABEL).alias("disease_label"))
    # A popular gene or disease names many labels, so both lookups are salted.
    with_gene = salted_join(names, gl, S.GENE, S.QUERY, how="left", partitions=partitions)
    named = salted_join(with_gene, dl, S.DISEASE, S.QUERY, how="left", partitions=partitions).select(S.QUERY, "gene_label", "disease_label")
    out = counts.join(named, S.QUERY, "left").select(S.QUERY, S.RESULT, "gene_label", "disease_label")
    return order_results(out)


def all_diseases(associations: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Distinct non-null disease IDs of the associations and both hierarchy columns."""
    return (
        associations.select(F.col(S.DISEASE))
        .unionByName(hierarchy.select(F.col(S.CHILD).alias(S.DISEASE)))
        .unionByName(hierarchy.select(F.col(S.PARENT).alias(S.DISEASE)))
        .where(F.col(S.DISEASE).isNotNull())
        .distinct()
    )


def all_disease_counts(associations: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """``disease_id, gene_count`` for every disease known to the inputs, 0 when none.

    A lookup table: any later query on a listed disease reads its count here.
    """
    associations, hierarchy = _inputs(associations, hierarchy)
    diseases = all_diseases(associations, hierarchy)
    counts = seed_gene_counts(reach(diseases, hierarchy), associations, "gene_count")
    return diseases.join(counts, S.DISEASE, "left").select(
        S.DISEASE, F.coalesce(F.col("gene_count"), F.lit(0).cast("bigint")).alias("gene_count")
    )


def top_diseases_by_gene_count(associations: DataFrame, hierarchy: DataFrame, n: int = 100) -> DataFrame:
    """``rank, disease_id, gene_count`` of the ``n`` diseases reaching the most genes.

    The top-n is taken per partition and merged (``TakeOrderedAndProject``);
    only those ``n`` rows are ranked.
    """
    top = all_disease_counts(associations, hierarchy).orderBy(F.desc("gene_count"), F.asc(S.DISEASE)).limit(n)
    return _ranked(top, [F.desc("gene_count"), F.asc(S.DISEASE)]).select("rank", S.DISEASE, "gene_count")


def _ranked(top: DataFrame, order) -> DataFrame:
    # ``top`` is already cut to a handful of rows by a limit, so one ordered
    # window partition is bounded.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def single_query_count(
    associations: DataFrame, hierarchy: DataFrame, gene: str | None, disease: str | None
) -> DataFrame:
    """At most one row ``Query, Result`` for one query given as parameters.

    Evidence is cut to the diseases related to the queried one before anything is
    shuffled, so the cost follows that neighbourhood and not the whole table.
    """
    associations, hierarchy = _inputs(associations, hierarchy)
    seed = associations.sparkSession.createDataFrame([(disease,)], f"{S.DISEASE} string")
    related = reach(seeds_of(seed), hierarchy).select(F.col(S.RELATED).alias(S.DISEASE))
    label = None if gene is None or disease is None else f"({gene}, {disease})"
    return (
        associations.join(related, S.DISEASE, "left_semi")
        .agg(F.count(F.lit(1)).alias("evidence"), F.count_distinct(S.GENE).alias(S.RESULT))
        .where("evidence > 0")
        .select(F.lit(label).cast("string").alias(S.QUERY), S.RESULT)
    )


# ---------------------------------------------------------------- jobs


def _job_inputs(spark: SparkSession, tables_dir: str):
    return (
        valid_queries(read_query_pairs_table(spark, tables_dir)),
        read_associations_table(spark, tables_dir),
        read_hierarchy_table(spark, tables_dir),
    )


def association_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: counts for every valid request of ``query_pairs``, ranked."""
    return association_counts(*_job_inputs(spark, tables_dir))


def scored_association_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts for every valid request over evidence scored at least 0.5."""
    queries, _, hierarchy = _job_inputs(spark, tables_dir)
    return scored_association_counts(queries, read_table(spark, tables_dir, S.ASSOCIATIONS_TABLE), hierarchy)


def association_counts_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts for every valid request over evidence of the trusted sources."""
    queries, _, hierarchy = _job_inputs(spark, tables_dir)
    return association_counts_by_source(queries, read_table(spark, tables_dir, S.ASSOCIATIONS_TABLE), hierarchy)


def distinct_gene_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered distinct-gene counts per label of ``query_pairs``."""
    return distinct_gene_count(*_job_inputs(spark, tables_dir))


def order_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct-gene counts put in result order: Result descending, then Query."""
    return order_results(distinct_gene_count(*_job_inputs(spark, tables_dir)))


def batch_association_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per query batch of ``query_pairs``."""
    return batch_association_counts(*_job_inputs(spark, tables_dir))


def request_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts attached to every request of ``query_pairs``."""
    return request_counts(*_job_inputs(spark, tables_dir))


def pair_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per distinct query pair of ``query_pairs``."""
    return pair_counts(*_job_inputs(spark, tables_dir))


def association_counts_with_zero_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts for every label of ``query_pairs``, zero included."""
    return association_counts_with_zero(*_job_inputs(spark, tables_dir))


def labelled_association_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts with gene and disease display names."""
    return labelled_association_counts(
        *_job_inputs(spark, tables_dir),
        read_table(spark, tables_dir, S.GENE_LABELS_TABLE),
        read_table(spark, tables_dir, S.DISEASE_LABELS_TABLE),
    )


def all_disease_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup table of counts for every known disease."""
    return all_disease_counts(read_associations_table(spark, tables_dir), read_hierarchy_table(spark, tables_dir))


def top_diseases_by_gene_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 diseases reaching the most genes."""
    return top_diseases_by_gene_count(
        read_associations_table(spark, tables_dir), read_hierarchy_table(spark, tables_dir)
    )


# ------------------------------------------------------ reference SQL
# DuckDB SQL over the tables registered as views under their own names. Each
# states the same result by brute force over all queries, as a test oracle.

QUERIES_CTE = """
WITH q AS (
  SELECT request_id, batch_id, submitted_at, pair[1] AS gene_id, pair[2] AS disease_id,
         '(' || pair[1] || ', ' || pair[2] || ')' AS Query
  FROM query_pairs WHERE pair IS NOT NULL AND len(pair) = 2
), rel AS (
  SELECT disease_id AS d, disease_id AS r FROM q WHERE disease_id IS NOT NULL
  UNION SELECT disease_id_parent, disease_id_child FROM disease_hierarchy
        WHERE disease_id_parent IS NOT NULL AND disease_id_child IS NOT NULL
  UNION SELECT disease_id_child, disease_id_parent FROM disease_hierarchy
        WHERE disease_id_parent IS NOT NULL AND disease_id_child IS NOT NULL
)
"""

ASSOCIATION_COUNTS_SQL = QUERIES_CTE + """
SELECT q.Query, count(DISTINCT a.gene_id) AS Result
FROM q JOIN rel ON rel.d = q.disease_id JOIN associations a ON a.disease_id = rel.r
GROUP BY q.Query
ORDER BY Result DESC, Query ASC NULLS FIRST
"""

SCORED_ASSOCIATION_COUNTS_SQL = QUERIES_CTE + """
SELECT q.Query, count(DISTINCT a.gene_id) AS Result
FROM q JOIN rel ON rel.d = q.disease_id JOIN associations a ON a.disease_id = rel.r
WHERE a.score >= 0.5
GROUP BY q.Query
ORDER BY Result DESC, Query ASC NULLS FIRST
"""

ASSOCIATION_COUNTS_BY_SOURCE_SQL = QUERIES_CTE + """
SELECT q.Query, count(DISTINCT a.gene_id) AS Result
FROM q JOIN rel ON rel.d = q.disease_id JOIN associations a ON a.disease_id = rel.r
WHERE a.datasource IN ('curated_panel', 'assoc_study', 'rare_variant')
GROUP BY q.Query
ORDER BY Result DESC, Query ASC NULLS FIRST
"""

DISTINCT_GENE_COUNT_SQL = QUERIES_CTE + """
SELECT q.Query, count(DISTINCT a.gene_id) AS Result
FROM q JOIN rel ON rel.d = q.disease_id JOIN associations a ON a.disease_id = rel.r
GROUP BY q.Query
"""

BATCH_ASSOCIATION_COUNTS_SQL = QUERIES_CTE + """
SELECT q.batch_id, q.Query, count(DISTINCT a.gene_id) AS Result
FROM q JOIN rel ON rel.d = q.disease_id JOIN associations a ON a.disease_id = rel.r
GROUP BY q.batch_id, q.Query
ORDER BY batch_id, Result DESC, Query ASC NULLS FIRST
"""

REQUEST_COUNTS_SQL = QUERIES_CTE + """
SELECT q.request_id, any_value(q.batch_id) AS batch_id, any_value(q.Query) AS Query,
       count(DISTINCT a.gene_id) AS Result
FROM q JOIN rel ON rel.d = q.disease_id JOIN associations a ON a.disease_id = rel.r
GROUP BY q.request_id
"""

PAIR_COUNTS_SQL = QUERIES_CTE + """
SELECT q.gene_id, q.disease_id, count(DISTINCT a.gene_id) AS Result
FROM q JOIN rel ON rel.d = q.disease_id JOIN associations a ON a.disease_id = rel.r
GROUP BY q.gene_id, q.disease_id
"""

ASSOCIATION_COUNTS_WITH_ZERO_SQL = QUERIES_CTE + """
SELECT q.Query, count(DISTINCT a.gene_id) AS Result
FROM q LEFT JOIN rel ON rel.d = q.disease_id LEFT JOIN associations a ON a.disease_id = rel.r
GROUP BY q.Query
ORDER BY Result DESC, Query ASC NULLS FIRST
"""

LABELLED_ASSOCIATION_COUNTS_SQL = QUERIES_CTE + """
, c AS (
  SELECT q.Query, count(DISTINCT a.gene_id) AS Result, min(q.gene_id) AS g, min(q.disease_id) AS d
  FROM q JOIN rel ON rel.d = q.disease_id JOIN associations a ON a.disease_id = rel.r
  GROUP BY q.Query
)
SELECT c.Query, c.Result,
       CASE WHEN c.Query IS NULL THEN NULL ELSE gl.label END AS gene_label,
       CASE WHEN c.Query IS NULL THEN NULL ELSE dl.label END AS disease_label
FROM c LEFT JOIN gene_labels gl ON gl.gene_id = c.g LEFT JOIN disease_labels dl ON dl.disease_id = c.d
ORDER BY Result DESC, Query ASC NULLS FIRST
"""

ALL_DISEASES_CTE = """
WITH nodes AS (
  SELECT disease_id AS d FROM associations WHERE disease_id IS NOT NULL
  UNION SELECT disease_id_child FROM disease_hierarchy WHERE disease_id_child IS NOT NULL
  UNION SELECT disease_id_parent FROM disease_hierarchy WHERE disease_id_parent IS NOT NULL
), rel AS (
  SELECT d, d AS r FROM nodes
  UNION SELECT disease_id_parent, disease_id_child FROM disease_hierarchy
        WHERE disease_id_parent IS NOT NULL AND disease_id_child IS NOT NULL
  UNION SELECT disease_id_child, disease_id_parent FROM disease_hierarchy
        WHERE disease_id_parent IS NOT NULL AND disease_id_child IS NOT NULL
), counts AS (
  SELECT nodes.d AS disease_id, count(DISTINCT a.gene_id) AS gene_count
  FROM nodes JOIN rel ON rel.d = nodes.d LEFT JOIN associations a ON a.disease_id = rel.r
  GROUP BY nodes.d
)
"""

ALL_DISEASE_COUNTS_SQL = ALL_DISEASES_CTE + "SELECT disease_id, gene_count FROM counts"

TOP_DISEASES_BY_GENE_COUNT_SQL = ALL_DISEASES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY gene_count DESC, disease_id) AS INTEGER) AS rank,
       disease_id, gene_count
FROM counts ORDER BY gene_count DESC, disease_id LIMIT 100
"""
