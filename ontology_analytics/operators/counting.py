"""Distinct-gene counting over related diseases.

The count for a query depends only on its disease. A broad disease is related to
thousands of others, and each of them reaches all of its genes, so the pairs of a
disease and a reached gene grow much faster than the evidence. Counts therefore
never list them:

1. ``largest_related``: of the diseases related to a seed, the one with the most
   evidence. All of its genes count, and their number is known.
2. ``further_genes``: the genes that only the other related diseases bring.
3. ``seed_gene_counts``: the sum of both numbers, which is the exact distinct count.
4. ``grouped_counts``: query groups (a label, or a batch and a label) that name
   one disease take that disease's count by an equi-join; groups that pool
   several diseases (the null label, labels with ', ' inside an ID) start from the
   count of the disease that reaches the most genes and add what the others bring.

``reached_genes`` lists the pairs themselves for reports that show them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontology_analytics import schemas as S
from ontology_analytics.functions.labels import names_one_pair
from ontology_analytics.operators.skew import DEFAULT_HOT_KEYS, distinct_rows, partitions_for, salted_join, spread_by
from ontology_analytics.session import checkpointed


def evidence_partitions(associations: DataFrame, related: DataFrame | None = None, key: str = S.RELATED) -> int | None:
    """Partitions for the association rows, or for those that each disease in column ``key`` of ``related`` meets."""
    spark, rows = associations.sparkSession, associations.count()
    if related is not None:
        held = associations.groupBy(F.col(S.DISEASE).alias(key)).agg(F.count(F.lit(1)).alias("_rows"))
        rows = max(rows, related.select(key).join(held, key).agg(F.sum("_rows")).first()[0] or 0)
    return partitions_for(spark, rows)


def evidence_pairs(associations: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct ``disease_id, gene_id`` of the associations with a non-null disease.

    A null gene is kept as a value: it records that the disease carries
    evidence even when no gene of it can be counted.
    """
    partitions = partitions or evidence_partitions(associations)
    return distinct_rows(associations.select(S.DISEASE, S.GENE).where(F.col(S.DISEASE).isNotNull()), partitions)


def reached_genes(
    reach: DataFrame,
    associations: DataFrame,
    *,
    hot_keys: int = DEFAULT_HOT_KEYS,
    buckets: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Distinct ``disease_id, gene_id``: genes on any disease related to each seed.

    ``reach`` holds ``disease_id, related_disease`` rows (a seed and one member
    of its neighbourhood). Seeds that reach no association have no row.
    ``partitions`` is the number of partitions to join and compare in, if Spark's own is too low.
    """
    evidence = associations.select(F.col(S.DISEASE).alias(S.RELATED), S.GENE).where(F.col(S.RELATED).isNotNull())
    joined = salted_join(
        evidence,
        reach.select(S.DISEASE, S.RELATED),
        S.RELATED,
        S.GENE,
        distinct=True,
        hot_keys=hot_keys,
        buckets=buckets,
        partitions=partitions,
    )
    return distinct_rows(joined.select(S.DISEASE, S.GENE), partitions)


def largest_related(reach: DataFrame, associations: DataFrame) -> DataFrame:
    """``disease_id, related_disease, largest``: members of each neighbourhood that carry evidence.

    ``largest`` is the member with the most association rows. Counts are right whichever
    member it is, and rows can be counted without a shuffle of the evidence. The result is
    written once, since counts read it several times.
    """
    sizes = associations.where(F.col(S.DISEASE).isNotNull()).groupBy(F.col(S.DISEASE).alias(S.RELATED)).agg(F.count(F.lit(1)).alias("_rows"))
    top = F.max(F.struct("_rows", S.RELATED)).over(Window.partitionBy(S.DISEASE))
    members = reach.select(S.DISEASE, S.RELATED).join(sizes, S.RELATED).withColumn("_top", top)
    return checkpointed(members.select(S.DISEASE, S.RELATED, F.col(f"_top.{S.RELATED}").alias("largest")))


def _others(members: DataFrame) -> DataFrame:
    return members.where(F.col(S.RELATED) != F.col("largest"))


def _genes_not_on(members: DataFrame, associations: DataFrame, columns: Sequence[str], partitions: int | None) -> DataFrame:
    """Distinct ``*columns, largest, gene_id``: genes on ``related_disease`` that ``largest`` lacks.

    Rows are shuffled by ``(largest, gene)``, which spreads a broad disease by its genes
    and serves both the deduplication and the comparison.
    """
    pairs = evidence_pairs(associations, partitions).where(F.col(S.GENE).isNotNull())
    brought = salted_join(
        associations.select(F.col(S.DISEASE).alias(S.RELATED), S.GENE).where(F.col(S.RELATED).isNotNull() & F.col(S.GENE).isNotNull()),
        _others(members).select(*columns, "largest", S.RELATED),
        S.RELATED,
        S.GENE,
        distinct=True,
        partitions=partitions,
    )
    genes = spread_by(brought.select(*columns, "largest", S.GENE), partitions, "largest", S.GENE).distinct()
    return genes.join(pairs.withColumnRenamed(S.DISEASE, "largest"), ["largest", S.GENE], "left_anti")


def further_genes(members: DataFrame, associations: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct ``disease_id, gene_id`` reached by a seed, but not through its largest related disease.

    ``members`` comes from :func:`largest_related`.
    """
    partitions = partitions or evidence_partitions(associations, _others(members))
    return _genes_not_on(members, associations, [S.DISEASE], partitions).select(S.DISEASE, S.GENE)


def seed_gene_counts(reach: DataFrame, associations: DataFrame, name: str = S.RESULT, members: DataFrame | None = None) -> DataFrame:
    """``disease_id, <name>``: distinct non-null genes on any disease related to each seed.

    Seeds that reach no association have no row; those that reach only null genes have 0.
    ``members`` is the result of :func:`largest_related`, if the caller has it already.
    """
    members = largest_related(reach, associations) if members is None else members
    partitions = evidence_partitions(associations, _others(members))
    pairs = evidence_pairs(associations, partitions).where(F.col(S.GENE).isNotNull())
    sizes = pairs.groupBy(F.col(S.DISEASE).alias("largest")).agg(F.count(F.lit(1)).alias("genes"))
    largest = members.where(F.col(S.RELATED) == F.col("largest")).select(S.DISEASE, "largest")
    known = largest.join(sizes, "largest", "left").select(S.DISEASE, F.coalesce("genes", F.lit(0).cast("bigint")).alias("genes"))
    further = further_genes(members, associations, partitions).select(S.DISEASE, F.lit(1).cast("bigint").alias("genes"))
    return known.unionByName(further).groupBy(S.DISEASE).agg(F.sum("genes").alias(name))


def pooled_counts(
    members: DataFrame,
    reach: DataFrame,
    associations: DataFrame,
    seed_counts: DataFrame,
    group_cols: Sequence[str],
    around: DataFrame | None = None,
) -> DataFrame:
    """``*group_cols, Result`` for groups of any number of diseases, given in ``members``.

    The disease that reaches the most genes gives its count. Only diseases that are
    related to others of the group, but not to this one, can add genes to it. ``around`` is
    the result of :func:`largest_related` for ``reach``, if the caller has it already.
    """
    group = F.struct(*group_cols).alias("_group")
    reaching = members.select(group, S.DISEASE).join(seed_counts, S.DISEASE)
    top = F.max(F.struct(S.RESULT, S.DISEASE)).over(Window.partitionBy("_group"))
    reaching = reaching.withColumn("_top", top).select("_group", S.DISEASE, F.col(f"_top.{S.DISEASE}").alias("_first"), F.col(f"_top.{S.RESULT}").alias(S.RESULT))
    first = reaching.where(F.col(S.DISEASE) == F.col("_first")).select("_group", S.RESULT)
    reach = reach.select(S.DISEASE, S.RELATED)
    others = (
        reaching.where(F.col(S.DISEASE) != F.col("_first"))
        .join(reach, S.DISEASE)
        .select("_group", "_first", S.RELATED)
        .distinct()
        .join(reach.withColumnRenamed(S.DISEASE, "_first"), ["_first", S.RELATED], "left_anti")
    )
    firsts = reaching.select(F.col("_first").alias(S.DISEASE)).distinct()
    if around is None:
        around = largest_related(reach.join(firsts, S.DISEASE, "left_semi"), associations)
    else:
        around = around.join(firsts, S.DISEASE, "left_semi")
    largest = around.where(F.col(S.RELATED) == F.col("largest")).select(F.col(S.DISEASE).alias("_first"), "largest")
    others = checkpointed(others.join(largest, "_first"))
    partitions = evidence_partitions(associations, _others(others))
    more = (
        _genes_not_on(others, associations, ["_group", "_first"], partitions)
        .join(further_genes(around, associations, partitions).withColumnRenamed(S.DISEASE, "_first"), ["_first", S.GENE], "left_anti")
        .select("_group", F.lit(1).cast("bigint").alias(S.RESULT))
    )
    counts = first.unionByName(more).groupBy("_group").agg(F.sum(S.RESULT).alias(S.RESULT))
    return counts.select(*[F.col("_group")[c].alias(c) for c in group_cols], S.RESULT)


def grouped_counts(keyed_queries: DataFrame, reach: DataFrame, associations: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``*group_cols, Result`` for every query group that reaches some association.

    ``keyed_queries`` holds the group columns, the label among them, and ``disease_id``;
    ``reach`` the diseases related to each. A group's Result is the number of distinct
    non-null genes reached from the union of its diseases. Group columns may be null; null
    groups pool like any other.
    """
    around = largest_related(reach, associations)
    seed_counts = checkpointed(seed_gene_counts(reach, associations, members=around))
    partitions = partitions_for(associations.sparkSession, keyed_queries.count())
    q = distinct_rows(keyed_queries.select(*group_cols, S.DISEASE).where(F.col(S.DISEASE).isNotNull()), partitions)
    # A label that names one pair names one disease: its groups read that
    # disease's count; only the null label and labels with ', ' inside an
    # ID can pool several diseases.
    one = names_one_pair(S.QUERY)
    single = salted_join(q.where(one), seed_counts, S.DISEASE, S.QUERY, partitions=partitions).select(*group_cols, S.RESULT)
    return single.unionByName(pooled_counts(q.where(~one), reach, associations, seed_counts, group_cols, around))


def order_results(counts: DataFrame) -> DataFrame:
    """Result descending, then Query ascending with the null label first."""
    return counts.orderBy(F.desc(S.RESULT), F.asc_nulls_first(S.QUERY))
