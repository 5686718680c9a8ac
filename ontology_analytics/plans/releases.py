"""Differences between two releases of the evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontology_analytics import schemas as S
from ontology_analytics.operators.contract import require_tables
from ontology_analytics.operators.neighborhood import reach
from ontology_analytics.operators.skew import salted_join
from ontology_analytics.plans.counts import all_diseases


def release_changes(old: DataFrame, new: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """``disease_id, old_count, new_count, gained, lost`` for diseases whose related genes differ.

    Related genes are those on the disease, its direct parents or its direct children.
    ``gained`` counts those that only ``new`` has, ``lost`` those that only ``old`` has, so
    a disease also appears when its number of genes stays the same. Both releases go through
    one join: each gene of a disease carries a mark for each release that has it. Changes of
    source or score, and repeated rows, make no difference.
    """
    old, new, hierarchy = require_tables(
        {
            "old associations": (old, S.ASSOCIATIONS_REQUIRED),
            "new associations": (new, S.ASSOCIATIONS_REQUIRED),
            S.HIERARCHY_TABLE: (hierarchy, S.HIERARCHY_REQUIRED),
        }
    )
    in_old, in_new = F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new")
    both = old.select("*", F.lit(True).alias("in_old"), F.lit(False).alias("in_new")).unionByName(
        new.select("*", F.lit(False).alias("in_old"), F.lit(True).alias("in_new"))
    )
    known = both.where(F.col(S.GENE).isNotNull() & F.col(S.DISEASE).isNotNull())
    known = known.groupBy(F.col(S.DISEASE).alias(S.RELATED), S.GENE).agg(in_old, in_new)
    related = reach(all_diseases(both, hierarchy), hierarchy)
    genes = salted_join(known, related, S.RELATED, S.GENE).groupBy(S.DISEASE, S.GENE).agg(in_old, in_new)
    counts = genes.groupBy(S.DISEASE).agg(
        F.count_if("in_old").alias("old_count"),
        F.count_if("in_new").alias("new_count"),
        F.count_if(F.col("in_new") & ~F.col("in_old")).alias("gained"),
        F.count_if(F.col("in_old") & ~F.col("in_new")).alias("lost"),
    )
    return counts.where("gained + lost > 0")
