"""A maintained lookup table of related-gene counts for all diseases.

Each refresh reads the new evidence and the genes already counted, never the old
evidence. It publishes a new version of the table with higher counts for the diseases
that gained genes and the old counts for all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontology_analytics import schemas as S
from ontology_analytics.operators.contract import require_tables
from ontology_analytics.operators.counting import evidence_pairs, evidence_partitions, reached_genes
from ontology_analytics.operators.neighborhood import reach
from ontology_analytics.operators.skew import partitions_for
from ontology_analytics.plans.counts import all_diseases
from ontology_analytics.session import checkpointed
from ontology_analytics.sources.versions import publish, versions

COUNT = "gene_count"

# Refreshes after which the genes already counted are written together again.
MERGE_AFTER = 20

# Tables of a version: genes newly counted for diseases, all counted genes where they are written together, counts.
GAINED, ALL_COUNTED, COUNTS = "gained", "counted", "counts"

_COUNTED_SCHEMA = f"{S.DISEASE} string, {S.GENE} string"


def disease_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of the lookup table ``disease_id, gene_count``."""
    done = versions(spark, folder, COUNTS)
    if not done:
        return spark.createDataFrame([], f"{S.DISEASE} string, {COUNT} bigint")
    return spark.read.parquet(f"{done[-1]}/{COUNTS}")


def _counted_genes(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """``disease_id, gene_id`` of all genes counted so far, and in how many parts they are stored."""
    merged = versions(spark, folder, ALL_COUNTED)
    done = versions(spark, folder, COUNTS)
    start = max((i for i, x in enumerate(done) if x in merged), default=-1)
    parts = [f"{done[start]}/{ALL_COUNTED}"] if start >= 0 else []
    parts += [f"{x}/{GAINED}" for x in done[start + 1 :]]
    return (spark.read.schema(_COUNTED_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], _COUNTED_SCHEMA)), len(parts)


def _partitions(new_pairs: DataFrame, related: DataFrame, before: DataFrame) -> int | None:
    """Partitions for the genes that new evidence reaches or for those counted before, whichever are more."""
    # Each counted gene is one row and adds one to the count of its disease.
    counted = partitions_for(new_pairs.sparkSession, before.agg(F.sum(COUNT)).first()[0] or 0)
    return max(filter(None, (evidence_partitions(new_pairs, related), counted)), default=None)


def refresh_disease_counts(
    folder: str, new_evidence: DataFrame, hierarchy: DataFrame, merge_after: int = MERGE_AFTER
) -> DataFrame:
    """Count ``new_evidence`` into the lookup table of ``folder`` and return the new version.

    The first call builds the table. A disease gains the genes of new evidence on itself, its
    direct parents and its direct children, unless they are counted already; so evidence that
    arrives twice changes nothing and no count ever falls. The result equals a count of all
    evidence so far. The hierarchy must stay the same between calls. A refresh that stops half-way
    leaves the table as it was and can be repeated.
    """
    spark = new_evidence.sparkSession
    new_evidence, hierarchy = require_tables(
        {
            S.ASSOCIATIONS_TABLE: (new_evidence, S.ASSOCIATIONS_REQUIRED),
            S.HIERARCHY_TABLE: (hierarchy, S.HIERARCHY_REQUIRED),
        }
    )
    counted, parts = _counted_genes(spark, folder)
    new_pairs = checkpointed(evidence_pairs(new_evidence))
    touched = new_pairs.select(S.DISEASE).distinct()
    # Being related is mutual, so the diseases to recount are those related to the touched ones.
    related = checkpointed(reach(touched, hierarchy).select(F.col(S.RELATED).alias(S.DISEASE), F.col(S.DISEASE).alias(S.RELATED)))
    before = disease_counts(spark, folder)
    found = reached_genes(related, new_pairs, partitions=_partitions(new_pairs, related, before)).where(F.col(S.GENE).isNotNull())
    zero = F.lit(0).cast("bigint")

    def gained(version: str) -> DataFrame:
        return spark.read.schema(_COUNTED_SCHEMA).parquet(f"{version}/{GAINED}")

    def counts(version: str) -> DataFrame:
        more = gained(version).groupBy(S.DISEASE).agg(F.count(F.lit(1)).alias("_more"))
        listed = before.unionByName(all_diseases(new_pairs, hierarchy).withColumn(COUNT, zero))
        raised = listed.groupBy(S.DISEASE).agg(F.max(COUNT).alias(COUNT)).join(more, S.DISEASE, "left")
        return raised.select(S.DISEASE, (F.col(COUNT) + F.coalesce("_more", zero)).alias(COUNT))

    tables = {GAINED: found.join(counted, [S.DISEASE, S.GENE], "left_anti")}
    if parts >= merge_after:
        tables[ALL_COUNTED] = lambda version: counted.unionByName(gained(version))
    tables[COUNTS] = counts
    publish(spark, folder, tables)
    return disease_counts(spark, folder)
