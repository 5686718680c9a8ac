"""Data-quality reports over the raw inputs, to run before counting.

Associations are dirty by nature: repeated evidence, null or malformed IDs,
case and white-space variants, diseases missing from the hierarchy. These
reports find such rows without changing what the counts compute. Each one
pre-aggregates on the widest useful key before any join, so a disease that
holds a large share of evidence is combined map-side instead of landing in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontology_analytics import schemas as S
from ontology_analytics.functions.ids import is_disease_id, is_gene_id, normalized_id
from ontology_analytics.plans.counts import all_diseases
from ontology_analytics.sources.tables import read_query_pairs_table, read_table

_N = "__n"


def _row_counts(associations: DataFrame) -> DataFrame:
    """Distinct full association rows with their multiplicity (nulls equal to nulls)."""
    return associations.groupBy(S.GENE, S.DISEASE, S.DATASOURCE, S.SCORE).agg(F.count(F.lit(1)).alias(_N))


def association_profile(associations: DataFrame) -> DataFrame:
    """One-row health report: size, repeats, nulls and distinct genes and diseases."""
    rows = _row_counts(associations)
    both = F.col(S.GENE).isNotNull() & F.col(S.DISEASE).isNotNull()
    return rows.agg(
        F.coalesce(F.sum(_N), F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce(F.sum(_N), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col(S.GENE).isNull(), F.col(_N))), F.lit(0)).cast("bigint").alias("null_gene_rows"),
        F.coalesce(F.sum(F.when(F.col(S.DISEASE).isNull(), F.col(_N))), F.lit(0)).cast("bigint").alias("null_disease_rows"),
        F.count_distinct(F.when(both, F.struct(S.GENE, S.DISEASE))).alias("distinct_pairs"),
        F.count_distinct(S.GENE).alias("distinct_genes"),
        F.count_distinct(S.DISEASE).alias("distinct_diseases"),
        F.coalesce(F.sum(F.when(F.col(S.SCORE).isNull(), F.col(_N))), F.lit(0)).cast("bigint").alias("null_score_rows"),
    )


def hierarchy_profile(hierarchy: DataFrame) -> DataFrame:
    """One-row health report: edges, nodes, roots, leaves, repeats, self-loops, multi-parent nodes.

    Row, edge and node facts are unioned into one tagged table and reduced by
    a single aggregation, so no one-row results are joined together.
    """
    h = hierarchy.select(S.CHILD, S.PARENT)
    edge_rows = h.where(F.col(S.CHILD).isNotNull() & F.col(S.PARENT).isNotNull())
    edges = edge_rows.groupBy(S.CHILD, S.PARENT).agg(F.count(F.lit(1)).alias(_N))
    proper = edges.where(F.col(S.CHILD) != F.col(S.PARENT))
    up = proper.groupBy(F.col(S.CHILD).alias("node")).agg(F.count(F.lit(1)).alias("parents"))
    down = proper.groupBy(F.col(S.PARENT).alias("node")).agg(F.lit(True).alias("has_child"))
    nodes = (
        h.select(F.col(S.CHILD).alias("node"))
        .unionByName(h.select(F.col(S.PARENT).alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    node_facts = nodes.join(up, "node", "left").join(down, "node", "left").select(
        F.lit("node").alias("kind"),
        F.col("parents").isNull().alias("a"),
        F.col("has_child").isNull().alias("b"),
        (F.coalesce(F.col("parents"), F.lit(0)) >= 2).alias("c"),
        F.lit(1).cast("bigint").alias(_N),
    )
    row_facts = h.select(
        F.lit("row").alias("kind"),
        F.col(S.PARENT).isNull().alias("a"),
        F.lit(False).alias("b"),
        F.lit(False).alias("c"),
        F.lit(1).cast("bigint").alias(_N),
    )
    edge_facts = edges.select(
        F.lit("edge").alias("kind"),
        (F.col(S.CHILD) == F.col(S.PARENT)).alias("a"),
        F.lit(False).alias("b"),
        F.lit(False).alias("c"),
        F.col(_N).cast("bigint").alias(_N),
    )
    facts = row_facts.unionByName(edge_facts).unionByName(node_facts)
    kind = F.col("kind")

    def n(cond):
        return F.count(F.when(cond, True)).cast("bigint")

    return facts.agg(
        n(kind == "row").alias("rows"),
        n((kind == "row") & F.col("a")).alias("null_parent_rows"),
        n(kind == "edge").alias("edges"),
        F.coalesce(F.sum(F.when(kind == "edge", F.col(_N) - 1)), F.lit(0)).cast("bigint").alias("repeated_edges"),
        n((kind == "edge") & F.col("a")).alias("self_loops"),
        n(kind == "node").alias("nodes"),
        n((kind == "node") & F.col("a")).alias("roots"),
        n((kind == "node") & F.col("b")).alias("leaves"),
        n((kind == "node") & F.col("c")).alias("multi_parent"),
    )


def duplicate_associations(associations: DataFrame) -> DataFrame:
    """Pairs on two or more rows: rows, exact repeats, distinct sources, best score."""
    rows = _row_counts(associations.where(F.col(S.GENE).isNotNull() & F.col(S.DISEASE).isNotNull()))
    return (
        rows.groupBy(S.GENE, S.DISEASE)
        .agg(
            F.sum(_N).cast("bigint").alias("rows"),
            (F.sum(_N) - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
            F.count_distinct(S.DATASOURCE).alias("sources"),
            F.max(S.SCORE).alias("max_score"),
        )
        .where(F.col("rows") >= 2)
    )


def gene_count_per_disease(associations: DataFrame) -> DataFrame:
    """Per disease: distinct genes, evidence rows and distinct sources, no expansion."""
    return (
        associations.where(F.col(S.DISEASE).isNotNull())
        .groupBy(S.DISEASE)
        .agg(
            F.count_distinct(S.GENE).alias("genes"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(S.DATASOURCE).alias("sources"),
        )
    )


def disease_count_per_gene(associations: DataFrame) -> DataFrame:
    """Per gene: distinct diseases, evidence rows and mean non-null score."""
    return (
        associations.where(F.col(S.GENE).isNotNull())
        .groupBy(S.GENE)
        .agg(
            F.count_distinct(S.DISEASE).alias("diseases"),
            F.count(F.lit(1)).alias("rows"),
            F.avg(S.SCORE).alias("mean_score"),
        )
    )


def orphan_diseases(associations: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Diseases with evidence but absent from the hierarchy, with rows and distinct genes.

    Evidence is reduced to one row per disease before the anti-join, so the
    join sees diseases, not evidence rows.
    """
    per_disease = (
        associations.where(F.col(S.DISEASE).isNotNull())
        .groupBy(S.DISEASE)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(S.GENE).alias("genes"))
    )
    h = hierarchy.select(S.CHILD, S.PARENT)
    nodes = (
        h.select(F.col(S.CHILD).alias(S.DISEASE))
        .unionByName(h.select(F.col(S.PARENT).alias(S.DISEASE)))
        .where(F.col(S.DISEASE).isNotNull())
        .distinct()
    )
    return per_disease.join(nodes, S.DISEASE, "left_anti")


def _blank(col):
    return F.regexp_replace(col, r"[\s\p{Z}]", "") == ""


def label_coverage(
    associations: DataFrame, hierarchy: DataFrame, gene_labels: DataFrame, disease_labels: DataFrame
) -> DataFrame:
    """``kind, id, reason``: used IDs whose label is missing, null or blank."""

    def lacking(used: DataFrame, labels: DataFrame, id_col: str, kind: str) -> DataFrame:
        lab = labels.select(F.col(id_col).alias("id"), F.col(S.LABEL), F.lit(True).alias("_has"))
        return (
            used.join(lab, "id", "left")
            .select(
                F.lit(kind).alias("kind"),
                "id",
                F.when(F.col("_has").isNull(), "missing")
                .when(F.col(S.LABEL).isNull(), "null")
                .when(_blank(F.col(S.LABEL)), "blank")
                .alias("reason"),
            )
            .where(F.col("reason").isNotNull())
        )

    genes = associations.select(F.col(S.GENE).alias("id")).where(F.col("id").isNotNull()).distinct()
    diseases = all_diseases(associations, hierarchy).select(F.col(S.DISEASE).alias("id"))
    return lacking(genes, gene_labels, S.GENE, "gene").unionByName(
        lacking(diseases, disease_labels, S.DISEASE, "disease")
    )


def hierarchy_anomalies(hierarchy: DataFrame) -> DataFrame:
    """Suspicious edges: ``repeated``, ``self_loop``, ``two_cycle`` and ``null_parent``, with rows."""
    groups = hierarchy.groupBy(S.CHILD, S.PARENT).agg(F.count(F.lit(1)).alias("rows"))
    reverse = (
        groups.where(F.col(S.PARENT).isNotNull())
        .select(F.col(S.PARENT).alias(S.CHILD), F.col(S.CHILD).alias(S.PARENT))
        .withColumn("_rev", F.lit(True))
    )
    flagged = groups.join(reverse, [S.CHILD, S.PARENT], "left")
    tags = F.array(
        F.when(F.col("rows") >= 2, F.lit("repeated")),
        F.when(F.col(S.CHILD) == F.col(S.PARENT), F.lit("self_loop")),
        F.when(F.col("_rev") & (F.col(S.CHILD) != F.col(S.PARENT)), F.lit("two_cycle")),
        F.when(F.col(S.PARENT).isNull(), F.lit("null_parent")),
    )
    return (
        flagged.select(S.CHILD, S.PARENT, "rows", F.explode(tags).alias("anomaly"))
        .where(F.col("anomaly").isNotNull())
        .select(S.CHILD, S.PARENT, "anomaly", "rows")
    )


def _id_values(associations: DataFrame, hierarchy: DataFrame, requests: DataFrame) -> DataFrame:
    """``column_name, value`` for every checked identifier cell, nulls included."""
    pairs = requests.where(F.col(S.PAIR).isNotNull() & (F.size(S.PAIR) == 2))
    return (
        associations.select(F.inline(F.array(
            F.struct(F.lit("associations.gene_id").alias("column_name"), F.col(S.GENE).alias("value")),
            F.struct(F.lit("associations.disease_id").alias("column_name"), F.col(S.DISEASE).alias("value")),
        )))
        .unionByName(hierarchy.select(F.inline(F.array(
            F.struct(F.lit("disease_hierarchy.disease_id_child").alias("column_name"), F.col(S.CHILD).alias("value")),
            F.struct(F.lit("disease_hierarchy.disease_id_parent").alias("column_name"), F.col(S.PARENT).alias("value")),
        ))))
        .unionByName(pairs.select(F.inline(F.array(
            F.struct(F.lit("query_pairs.gene").alias("column_name"), F.get(F.col(S.PAIR), 0).alias("value")),
            F.struct(F.lit("query_pairs.disease").alias("column_name"), F.get(F.col(S.PAIR), 1).alias("value")),
        ))))
    )


def malformed_ids(associations: DataFrame, hierarchy: DataFrame, requests: DataFrame) -> DataFrame:
    """``column_name, value, row_count`` for every non-null identifier breaking its format."""
    values = _id_values(associations, hierarchy, requests)
    gene_cols = F.col("column_name").isin("associations.gene_id", "query_pairs.gene")
    ok = F.when(gene_cols, is_gene_id("value")).otherwise(is_disease_id("value"))
    return (
        values.where(F.col("value").isNotNull() & ~ok)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def id_variants(associations: DataFrame, hierarchy: DataFrame, requests: DataFrame) -> DataFrame:
    """``normalized, variant, rows``: spellings that differ only by case or outer white space."""
    per_value = (
        _id_values(associations, hierarchy, requests)
        .where(F.col("value").isNotNull())
        .groupBy(F.col("value").alias("variant"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", normalized_id("variant"))
    )
    shared = (
        per_value.groupBy("normalized")
        .agg(F.count(F.lit(1)).alias("_variants"))
        .where(F.col("_variants") >= 2)
        .select("normalized")
    )
    return per_value.join(shared, "normalized", "left_semi").select("normalized", "variant", "rows")


def association_rejects(associations: DataFrame) -> DataFrame:
    """Rows with a null or malformed gene or disease, all columns kept, with the first reason."""
    reason = (
        F.when(F.col(S.GENE).isNull(), "null_gene")
        .when(F.col(S.DISEASE).isNull(), "null_disease")
        .when(~is_gene_id(S.GENE), "bad_gene")
        .when(~is_disease_id(S.DISEASE), "bad_disease")
    )
    return associations.select(S.GENE, S.DISEASE, S.DATASOURCE, S.SCORE, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def clean_associations(associations: DataFrame) -> DataFrame:
    """Distinct well-formed pairs with rows, sorted distinct sources and best score."""
    ok = is_gene_id(S.GENE) & is_disease_id(S.DISEASE)
    return (
        associations.where(F.col(S.GENE).isNotNull() & F.col(S.DISEASE).isNotNull() & ok)
        .groupBy(S.GENE, S.DISEASE)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set(S.DATASOURCE)).alias("sources"),
            F.max(S.SCORE).alias("max_score"),
        )
    )


# ---------------------------------------------------------------- jobs


def _assoc(spark, tables_dir):
    return read_table(spark, tables_dir, S.ASSOCIATIONS_TABLE)


def _hier(spark, tables_dir):
    return read_table(spark, tables_dir, S.HIERARCHY_TABLE)


def association_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health report of the association table."""
    return association_profile(_assoc(spark, tables_dir))


def hierarchy_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health report of the hierarchy."""
    return hierarchy_profile(_hier(spark, tables_dir))


def duplicate_associations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs backed by several rows."""
    return duplicate_associations(_assoc(spark, tables_dir))


def gene_count_per_disease_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own evidence per disease."""
    return gene_count_per_disease(_assoc(spark, tables_dir))


def disease_count_per_gene_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evidence per gene."""
    return disease_count_per_gene(_assoc(spark, tables_dir))


def orphan_diseases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diseases with evidence but no place in the hierarchy."""
    return orphan_diseases(_assoc(spark, tables_dir), _hier(spark, tables_dir))


def label_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Used IDs without a usable label."""
    return label_coverage(
        _assoc(spark, tables_dir),
        _hier(spark, tables_dir),
        read_table(spark, tables_dir, S.GENE_LABELS_TABLE),
        read_table(spark, tables_dir, S.DISEASE_LABELS_TABLE),
    )


def hierarchy_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspicious hierarchy edges."""
    return hierarchy_anomalies(_hier(spark, tables_dir))


def malformed_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers breaking their format, in every input."""
    return malformed_ids(_assoc(spark, tables_dir), _hier(spark, tables_dir), read_query_pairs_table(spark, tables_dir))


def id_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case and white-space variants of one identifier."""
    return id_variants(_assoc(spark, tables_dir), _hier(spark, tables_dir), read_query_pairs_table(spark, tables_dir))


def association_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined association rows."""
    return association_rejects(_assoc(spark, tables_dir))


def clean_associations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, distinct association pairs."""
    return clean_associations(_assoc(spark, tables_dir))


# ------------------------------------------------------ reference SQL

ASSOCIATION_PROFILE_SQL = """
SELECT count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT gene_id, disease_id, datasource, score FROM associations)) AS repeated_rows,
  count(*) FILTER (WHERE gene_id IS NULL) AS null_gene_rows,
  count(*) FILTER (WHERE disease_id IS NULL) AS null_disease_rows,
  (SELECT count(*) FROM (SELECT DISTINCT gene_id, disease_id FROM associations
                         WHERE gene_id IS NOT NULL AND disease_id IS NOT NULL)) AS distinct_pairs,
  count(DISTINCT gene_id) AS distinct_genes, count(DISTINCT disease_id) AS distinct_diseases,
  count(*) FILTER (WHERE score IS NULL) AS null_score_rows
FROM associations
"""

HIERARCHY_PROFILE_SQL = """
WITH e AS (
  SELECT disease_id_child AS c, disease_id_parent AS p, count(*) AS n FROM disease_hierarchy
  WHERE disease_id_child IS NOT NULL AND disease_id_parent IS NOT NULL GROUP BY 1, 2
), nodes AS (
  SELECT disease_id_child AS d FROM disease_hierarchy WHERE disease_id_child IS NOT NULL
  UNION SELECT disease_id_parent FROM disease_hierarchy WHERE disease_id_parent IS NOT NULL
)
SELECT (SELECT count(*) FROM disease_hierarchy) AS rows,
  (SELECT count(*) FROM disease_hierarchy WHERE disease_id_parent IS NULL) AS null_parent_rows,
  (SELECT count(*) FROM e) AS edges,
  (SELECT sum(n) - count(*) FROM e) AS repeated_edges,
  (SELECT count(*) FROM e WHERE c = p) AS self_loops,
  (SELECT count(*) FROM nodes) AS nodes,
  (SELECT count(*) FROM nodes WHERE d NOT IN (SELECT c FROM e WHERE c <> p)) AS roots,
  (SELECT count(*) FROM nodes WHERE d NOT IN (SELECT p FROM e WHERE c <> p)) AS leaves,
  (SELECT count(*) FROM (SELECT c FROM e WHERE c <> p GROUP BY c HAVING count(*) >= 2)) AS multi_parent
"""

DUPLICATE_ASSOCIATIONS_SQL = """
WITH r AS (
  SELECT gene_id, disease_id, datasource, score, count(*) AS n FROM associations
  WHERE gene_id IS NOT NULL AND disease_id IS NOT NULL GROUP BY ALL
)
SELECT gene_id, disease_id, sum(n) AS rows, sum(n) - count(*) AS exact_repeats,
       count(DISTINCT datasource) AS sources, max(score) AS max_score
FROM r GROUP BY gene_id, disease_id HAVING sum(n) >= 2
"""

GENE_COUNT_PER_DISEASE_SQL = """
SELECT disease_id, count(DISTINCT gene_id) AS genes, count(*) AS rows, count(DISTINCT datasource) AS sources
FROM associations WHERE disease_id IS NOT NULL GROUP BY disease_id
"""

DISEASE_COUNT_PER_GENE_SQL = """
SELECT gene_id, count(DISTINCT disease_id) AS diseases, count(*) AS rows, avg(score) AS mean_score
FROM associations WHERE gene_id IS NOT NULL GROUP BY gene_id
"""

ORPHAN_DISEASES_SQL = """
SELECT disease_id, count(*) AS rows, count(DISTINCT gene_id) AS genes
FROM associations
WHERE disease_id IS NOT NULL
  AND disease_id NOT IN (SELECT disease_id_child FROM disease_hierarchy WHERE disease_id_child IS NOT NULL)
  AND disease_id NOT IN (SELECT disease_id_parent FROM disease_hierarchy WHERE disease_id_parent IS NOT NULL)
GROUP BY disease_id
"""

LABEL_COVERAGE_SQL = """
WITH genes AS (SELECT DISTINCT gene_id AS id FROM associations WHERE gene_id IS NOT NULL
), diseases AS (
  SELECT disease_id AS id FROM associations WHERE disease_id IS NOT NULL
  UNION SELECT disease_id_child FROM disease_hierarchy WHERE disease_id_child IS NOT NULL
  UNION SELECT disease_id_parent FROM disease_hierarchy WHERE disease_id_parent IS NOT NULL
), g AS (
  SELECT 'gene' AS kind, genes.id,
    CASE WHEN l.gene_id IS NULL THEN 'missing' WHEN l.label IS NULL THEN 'null'
         WHEN regexp_replace(l.label, '\\s', '', 'g') = '' THEN 'blank' END AS reason
  FROM genes LEFT JOIN gene_labels l ON l.gene_id = genes.id
), d AS (
  SELECT 'disease' AS kind, diseases.id,
    CASE WHEN l.disease_id IS NULL THEN 'missing' WHEN l.label IS NULL THEN 'null'
         WHEN regexp_replace(l.label, '\\s', '', 'g') = '' THEN 'blank' END AS reason
  FROM diseases LEFT JOIN disease_labels l ON l.disease_id = diseases.id
)
SELECT * FROM g WHERE reason IS NOT NULL UNION ALL SELECT * FROM d WHERE reason IS NOT NULL
"""

HIERARCHY_ANOMALIES_SQL = """
WITH g AS (
  SELECT disease_id_child AS c, disease_id_parent AS p, count(*) AS rows FROM disease_hierarchy GROUP BY ALL
)
SELECT c AS disease_id_child, p AS disease_id_parent, 'repeated' AS anomaly, rows FROM g WHERE rows >= 2
UNION ALL SELECT c, p, 'self_loop', rows FROM g WHERE c = p
UNION ALL SELECT c, p, 'two_cycle', rows FROM g
  WHERE c <> p AND EXISTS (SELECT 1 FROM g r WHERE r.c = g.p AND r.p = g.c)
UNION ALL SELECT c, p, 'null_parent', rows FROM g WHERE p IS NULL
"""

_ID_VALUES = """
WITH v AS (
  SELECT 'associations.gene_id' AS column_name, gene_id AS value FROM associations
  UNION ALL SELECT 'associations.disease_id', disease_id FROM associations
  UNION ALL SELECT 'disease_hierarchy.disease_id_child', disease_id_child FROM disease_hierarchy
  UNION ALL SELECT 'disease_hierarchy.disease_id_parent', disease_id_parent FROM disease_hierarchy
  UNION ALL SELECT 'query_pairs.gene', pair[1] FROM query_pairs WHERE pair IS NOT NULL AND len(pair) = 2
  UNION ALL SELECT 'query_pairs.disease', pair[2] FROM query_pairs WHERE pair IS NOT NULL AND len(pair) = 2
)
"""

MALFORMED_IDS_SQL = _ID_VALUES + """
SELECT column_name, value, count(*) AS row_count FROM v
WHERE value IS NOT NULL AND NOT (
  CASE WHEN column_name IN ('associations.gene_id', 'query_pairs.gene')
       THEN regexp_full_match(value, 'ENSG[0-9]{11}')
       ELSE regexp_full_match(value, '[A-Za-z]+:[0-9]+') END)
GROUP BY column_name, value
"""

ID_VARIANTS_SQL = _ID_VALUES + """
, c AS (
  SELECT value AS variant, count(*) AS rows,
         upper(regexp_replace(value, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS normalized
  FROM v WHERE value IS NOT NULL GROUP BY value
)
SELECT normalized, variant, rows FROM c
WHERE normalized IN (SELECT normalized FROM c GROUP BY normalized HAVING count(*) >= 2)
"""

ASSOCIATION_REJECTS_SQL = """
SELECT gene_id, disease_id, datasource, score,
  CASE WHEN gene_id IS NULL THEN 'null_gene' WHEN disease_id IS NULL THEN 'null_disease'
       WHEN NOT regexp_full_match(gene_id, 'ENSG[0-9]{11}') THEN 'bad_gene'
       WHEN NOT regexp_full_match(disease_id, '[A-Za-z]+:[0-9]+') THEN 'bad_disease' END AS reason
FROM associations
WHERE gene_id IS NULL OR disease_id IS NULL OR NOT regexp_full_match(gene_id, 'ENSG[0-9]{11}')
   OR NOT regexp_full_match(disease_id, '[A-Za-z]+:[0-9]+')
"""

CLEAN_ASSOCIATIONS_SQL = """
SELECT gene_id, disease_id, count(*) AS rows, list_sort(list(DISTINCT datasource)) AS sources,
       max(score) AS max_score
FROM associations
WHERE regexp_full_match(gene_id, 'ENSG[0-9]{11}') AND regexp_full_match(disease_id, '[A-Za-z]+:[0-9]+')
GROUP BY gene_id, disease_id
"""
