"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontology_analytics.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of the links ``a, b`` (bigint): the smallest node reachable.

    Every node takes the smallest label of itself and its neighbours, then the
    label of that label, so rounds grow with the logarithm of the longest path.
    Labels only fall, hence an unchanged sum of labels ends the loop. Null ends
    are ignored; an empty table gives an empty result.
    """
    links = links.select("a", "b").where("a != b")
    both = saved(links.union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    total = _sum(labels)
    while total is not None:
        offered = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        near = saved(labels.union(offered).groupBy("node").agg(F.min("component").alias("component")), "labels")
        jump = near.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = saved(near.join(jump, "component").select("node", F.col("further").alias("component")), "labels")
        before, total = total, _sum(labels)
        if total == before:
            break
    return labels


def _sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
